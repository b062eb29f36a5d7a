"""Language detection based on function words."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    size,
    split,
    struct,
    transform,
    when,
)

from copydesk.functions.arrays import bind, count_term_frequencies
from copydesk.functions.constants import keep_words

UNDETERMINED = "und"


def extract_letter_tokens(text: Column) -> Column:
    """Lowercase the text and split it on non-letters to get tokens for language detection."""
    return split(lower(coalesce(text, lit(""))), r"\P{L}")


def detect_language(text: Column, profiles: Mapping[str, Collection[str]]) -> Column:
    """Return a ``(lang, hits)`` struct for the profile with the most distinct words in the raw text.

    Ties are broken alphabetically by language code. Text with no matches is labelled ``und``.
    """
    vocabulary = {word for profile in profiles.values() for word in profile if word}

    def select_best_match(matched_words: Column) -> Column:
        scores = [
            _verdict(lit(language), size(keep_words(matched_words, profiles[language])))
            for language in sorted(profiles)
        ]
        return _select_top_language(array(_verdict(lit(UNDETERMINED), lit(0)), *scores))

    return bind(
        array_distinct(keep_words(extract_letter_tokens(text), vocabulary)),
        select_best_match,
    )


def detect_language_from_entries(text: Column, entries: Column) -> Column:
    """Like ``detect_language``, but read profiles from an array of distinct ``(token, lang)``."""
    words = array_remove(extract_letter_tokens(text), "")
    hits = bind(
        words,
        lambda tokens: F.filter(entries, lambda e: array_contains(tokens, e["token"])),
    )
    counts = count_term_frequencies(hits["lang"])
    return _select_top_language(
        transform(counts, lambda count: _verdict(count["term"], count["n"]))
    )


def _select_top_language(scores: Column) -> Column:
    return aggregate(
        scores,
        _verdict(lit(UNDETERMINED), lit(0)),
        lambda best, score: when(score["hits"] > best["hits"], score).otherwise(best),
    )


def _verdict(language: Column, hits: Column) -> Column:
    return struct(language.alias("lang"), hits.alias("hits"))
