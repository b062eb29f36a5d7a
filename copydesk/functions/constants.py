"""Small Python values as Spark literals, for use inside array expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    crc32,
    expr,
    from_json,
    get,
    lit,
    try_element_at,
)


def constant(value: Any, data_type: str) -> Column:
    """Encode a nested value as a single literal to avoid one plan node per element."""
    return from_json(lit(json.dumps(value)), data_type)


def lookup(
    mapping: Mapping[Any, Any], key: Column, value_type: str = "string"
) -> Column:
    """Look up a string or integer ``key`` in ``mapping``, returning null if it is missing."""
    return make_lookup(mapping, value_type)(key)


def make_lookup(
    mapping: Mapping[Any, Any], value_type: str = "string"
) -> Callable[[Column], Column]:
    """Return a ``lookup`` function whose literal is built once and can be reused across plans.

    Array elements cannot be joined without exploding and regrouping the rows, and Spark scans
    map literals linearly. The mapping is therefore split into small hash buckets using CRC32,
    which Python and Spark compute identically, so lookup cost is independent of the mapping size.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(len(mapping) + 1)]
    for map_key, value in mapping.items():
        buckets[zlib.crc32(str(map_key).encode()) % len(buckets)][str(map_key)] = value
    hash_table = constant(buckets, f"array<map<string,{value_type}>>")

    def get_value(key: Column) -> Column:
        key_str = key.cast("string")
        bucket_index = (crc32(key_str.cast("binary")) % (len(mapping) + 1)).cast("int")
        return try_element_at(get(hash_table, bucket_index), key_str)

    return get_value


def keep_words(tokens: Column, words: Iterable[str]) -> Column:
    """Keep only the tokens found in ``words``, preserving order and duplicates."""
    return _filter_by_list(tokens, "IN", words)


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Remove the tokens found in ``words``, preserving order and duplicates in the rest."""
    return _filter_by_list(tokens, "NOT IN", words)


def _filter_by_list(tokens: Column, operator: str, words: Iterable[str]) -> Column:
    # Passing the list as SQL takes one JVM call, whereas ``Column.isin`` takes several per word.
    in_list = ", ".join(
        f"CAST(X'{word.encode().hex()}' AS STRING)" for word in sorted(words)
    )
    predicate = (
        f"token {operator} ({in_list})" if in_list else str(operator == "NOT IN")
    )
    return call_function("filter", tokens, expr(f"token -> {predicate}"))
