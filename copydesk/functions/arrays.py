"""Array helpers that prevent Spark from re-evaluating expensive expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` references it repeatedly."""
    return transform(array(value), func)[0]


def explode_computed(column: str) -> Column:
    """Apply ``explode`` to a computed column without re-evaluating it.

    Before exploding a plain column reference, Spark adds an empty-array filter that evaluates the
    column two more times. It skips this filter for expressions, hence the ``concat``.
    """
    return explode(concat(column))


def posexplode_computed(column: str) -> Column:
    """Apply ``posexplode`` to a computed column; see ``explode_computed``."""
    return posexplode(concat(column))


def count_term_frequencies(terms: Column | str) -> Column:
    """Return one ``(term, n)`` struct per distinct term in each row's array."""

    def run_length_encode(sorted_terms: Column) -> Column:
        end_markers = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i),
        )
        return bind(
            array_compact(end_markers),
            lambda run_ends: transform(
                run_ends,
                lambda end, i: struct(
                    get(sorted_terms, end).alias("term"),
                    (end - coalesce(get(run_ends, i - 1), lit(-1))).alias("n"),
                ),
            ),
        )

    return bind(sort_array(terms), run_length_encode)
