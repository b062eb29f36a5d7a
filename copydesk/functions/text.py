"""Normalization and tokenization of raw article text into lowercase ASCII tokens."""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)

from copydesk.functions.constants import lookup

ASCII = frozenset(map(chr, range(128)))
CODE_POINT = r"\P{ASCII}"
WHITE_SPACE = frozenset(filter(str.isspace, ASCII))


def _char_class(characters: Iterable[str]) -> str:
    """Build a regex character class. Java matches explicit lists several times faster than ranges."""
    return (
        "["
        + "".join(f"\\x{ord(character):02x}" for character in sorted(characters))
        + "]"
    )


_NON_DIGITS = ASCII - set(string.digits)
_TOKEN = _char_class(_NON_DIGITS - WHITE_SPACE - set(string.punctuation)) + "+"


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def article_text(separator: str = "") -> Column:
    """Concatenate ``headline`` and ``body_text``, treating nulls as empty.

    Messages and saved models use no separator, so the last headline word and first body word merge.
    """
    return concat_ws(separator, "headline", "body_text")


def non_ascii_symbols(text: Column, symbol_pattern: str = CODE_POINT) -> Column:
    """Extract non-ASCII symbols in order. ``symbol_pattern`` matches a single symbol."""
    return _extract_matches(text, symbol_pattern)


def _fold(
    text: Column,
    replacements: Mapping[str, str],
    ascii_pattern: str,
    symbol_pattern: str = CODE_POINT,
) -> Column:
    segments = transform(
        _extract_matches(text, f"{ascii_pattern}+|{symbol_pattern}"),
        lambda segment: when(F.ascii(segment) < 128, segment).otherwise(
            coalesce(lookup(replacements, segment), lit(" "))
        ),
    )
    return array_join(segments, "")


def fold_to_ascii(
    text: Column, replacements: Mapping[str, str], symbol_pattern: str = CODE_POINT
) -> Column:
    """Replace each non-ASCII symbol using ``replacements``, defaulting to a single space."""
    return _fold(text, replacements, r"\p{ASCII}", symbol_pattern)


def _lower_ascii_without_digits(
    text: Column, replacements: Mapping[str, str]
) -> Column:
    """Fold to ASCII and remove digits in a single pass, then lowercase."""
    digit_free_replacements = {
        symbol: "".join(
            character for character in replacement if character not in string.digits
        )
        for symbol, replacement in replacements.items()
    }
    return lower(_fold(text, digit_free_replacements, _char_class(_NON_DIGITS)))


def normalize(text: Column, replacements: Mapping[str, str]) -> Column:
    """Fold to ASCII, lowercase, remove digits and replace each punctuation mark with a space."""
    return regexp_replace(
        _lower_ascii_without_digits(text, replacements), r"\p{Punct}", " "
    )


def tokenize(text: Column, replacements: Mapping[str, str]) -> Column:
    """Return the whitespace-delimited tokens of ``normalize(text, replacements)``."""
    return _extract_matches(_lower_ascii_without_digits(text, replacements), _TOKEN)


def split_terms(cleaned_text: str = "cleaned_text") -> Column:
    """Split already cleaned text on ASCII whitespace. Null text yields an empty array."""
    text = coalesce(cleaned_text, lit(""))
    # Splitting on one character is much faster than on a character class, and usually sufficient.
    tokens = when(text.rlike(r"^[ -~]*\z"), split(text, " ")).otherwise(
        split(text, r"\s")
    )
    return array_remove(tokens, "")
