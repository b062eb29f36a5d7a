"""Lookup tables for text cleaning. Their size depends on the language, not on article volume."""

from __future__ import annotations

import sys
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from copydesk.concurrency import run_concurrently
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.lemmas import build_inflection_table, build_inflection_map
from copydesk.operators.sizing import TooLargeError, collect_bounded
from copydesk.sinks.scratch import stage
from copydesk.sources.tables import read_table

MAX_WORDS = 200_000


def _read_rows(spark: SparkSession, data_dir: str, name: str, limit: int) -> list:
    table = collect_bounded(read_table(spark, data_dir, name), limit, f"rows in {name}")
    return list(zip(*table.to_pydict().values()))


def load_stop_words(
    spark: SparkSession, data_dir: str
) -> dict[str, list[str]] | DataFrame:
    """Load stop words by language as a dict, or as a DataFrame if too large to collect."""
    try:
        rows = _read_rows(spark, data_dir, "stop_words", MAX_WORDS)
    except TooLargeError:
        return read_table(spark, data_dir, "stop_words").withColumnRenamed(
            "word", "token"
        )
    words_by_language = defaultdict(list)
    for language, word in sorted(set(rows)):
        words_by_language[language].append(word)
    return dict(words_by_language)


def load_fold_map(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """Load the ASCII folding map. Its size is bounded by the number of Unicode code points."""
    return dict(_read_rows(spark, data_dir, "ascii_folds", sys.maxunicode))


def load_lemmas(
    spark: SparkSession, data_dir: str, max_nouns: int = MAX_WORDS
) -> dict[str, str] | DataFrame:
    """Load the inflection-to-lemma lookup as a dict, or as a DataFrame if too large to collect."""
    try:
        nouns, exceptions = run_concurrently(
            spark,
            lambda: _read_rows(spark, data_dir, "noun_lexicon", max_nouns),
            lambda: _read_rows(spark, data_dir, "noun_exceptions", max_nouns),
        )
    except TooLargeError:
        lexicon = read_table(spark, data_dir, "noun_lexicon")
        return stage(
            build_inflection_table(
                lexicon, read_table(spark, data_dir, "noun_exceptions")
            )
        )
    return build_inflection_map((noun for (noun,) in nouns), exceptions)


def load_cleaner(
    spark: SparkSession, data_dir: str, language: str = "en"
) -> TextCleaner:
    """Build a ``TextCleaner`` from the four lookup tables in ``data_dir``."""
    stop_words, fold_map, lemmas = run_concurrently(
        spark,
        lambda: load_stop_words(spark, data_dir),
        lambda: load_fold_map(spark, data_dir),
        lambda: load_lemmas(spark, data_dir),
    )
    return TextCleaner(stop_words, fold_map, lemmas, language)
