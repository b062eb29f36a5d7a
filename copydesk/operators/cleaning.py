"""Language filtering and text cleaning shared by training and serving."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    explode,
    transform,
    when,
)

from copydesk.functions.arrays import bind
from copydesk.functions.constants import drop_words, make_lookup
from copydesk.functions.language import (
    detect_language,
    detect_language_from_entries,
    extract_letter_tokens,
)
from copydesk.functions.text import tokenize
from copydesk.operators.lemmas import lemmatize_by_join
from copydesk.operators.sizing import with_token_matches
from copydesk.sinks import files

_OWN_STOP_WORDS = "_stop_words"
_WORD_TABLES = ("stop_words", "lemmas")


@dataclass(frozen=True)
class TextCleaner:
    """Converts raw text to ``terms``: lemmatized ASCII tokens with stop words removed.

    ``stop_words`` maps language codes to stop words and is also used for language detection.
    ``lemmas`` maps inflected forms to lemmas. When both are mappings, cleaning needs no joins.
    Either can instead be a DataFrame of any size, with columns ``token`` and ``lang`` or
    ``token`` and ``lemma``, which is joined to the input.
    """

    stop_words: Mapping[str, Sequence[str]] | DataFrame
    folds: Mapping[str, str] = field(default_factory=dict)
    lemmas: Mapping[str, str] | DataFrame = field(default_factory=dict)
    language: str = "en"

    def prepare(self, df: DataFrame) -> DataFrame:
        """Join the stop word table, if any. Call this before using the column expressions below."""
        if not isinstance(self.stop_words, DataFrame):
            return df
        words = concat(extract_letter_tokens(col("text")), self.tokens(col("text")))
        return with_token_matches(df, words, self.stop_words, _OWN_STOP_WORDS)

    def detect(self, text: Column) -> Column:
        """Detect the language of raw text, returning ``lang`` and its stop word ``hits``."""
        if isinstance(self.stop_words, DataFrame):
            return detect_language_from_entries(text, col(_OWN_STOP_WORDS))
        return detect_language(text, self.stop_words)

    def accepts(self, text: Column) -> Column:
        """Return whether the raw text is in the configured language."""
        return self.detect(text)["lang"].eqNullSafe(self.language)

    def tokens(self, text: Column) -> Column:
        return tokenize(text, self.folds)

    def without_stop_words(self, tokens: Column) -> Column:
        if isinstance(self.stop_words, DataFrame):
            row_stop_words = F.filter(
                _OWN_STOP_WORDS, lambda entry: entry["lang"] == self.language
            )["token"]
            return bind(
                row_stop_words,
                lambda words: F.filter(tokens, lambda t: ~array_contains(words, t)),
            )
        return drop_words(tokens, self.stop_words.get(self.language, ()))

    @cached_property
    def _lemma_of(self) -> Callable[[Column], Column]:
        return make_lookup(self.lemmas)

    def with_terms(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Remove stop words, then lemmatize into ``terms``. Lemmas that are stop words are kept."""
        filtered_tokens = self.without_stop_words(tokens)
        if isinstance(self.lemmas, DataFrame):
            return lemmatize_by_join(
                df.withColumn("terms", filtered_tokens), "terms", self.lemmas
            )
        terms = transform(
            filtered_tokens, lambda token: coalesce(self._lemma_of(token), token)
        )
        return df.withColumn("terms", terms)

    def clean(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the configured language and replace ``text`` with ``terms``."""
        text = col("text")
        # Use a generator because Spark would push a filter down below the upstream repartition.
        accepted_text = explode(when(self.accepts(text), array(text)))
        accepted_df = self.prepare(df).withColumn("text", accepted_text)
        return self.with_terms(accepted_df, self.tokens(text)).drop(
            "text", _OWN_STOP_WORDS
        )

    def clean_or_null(self, df: DataFrame) -> DataFrame:
        """Like ``clean``, but keep rows in other languages with null ``terms``."""
        text = col("text")
        tokens = when(self.accepts(text), self.tokens(text))
        return self.with_terms(self.prepare(df), tokens).drop("text", _OWN_STOP_WORDS)

    def cleans_like(self, other: TextCleaner) -> bool:
        """Return whether both cleaners have the same serialized settings and word tables."""
        (settings, tables), (other_settings, other_tables) = (
            self._parts(),
            other._parts(),
        )
        serialized = {
            json.dumps(config, sort_keys=True) for config in (settings, other_settings)
        }
        return len(serialized) == 1 and all(
            table.subtract(other_tables[name])
            .union(other_tables[name].subtract(table))
            .isEmpty()
            for name, table in tables.items()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        settings, tables = self._parts()
        for name, table in tables.items():
            table.write.parquet(f"{path}/{name}")
        files.write_text(spark, f"{path}/settings.json", json.dumps(settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextCleaner:
        settings = json.loads(files.read_text(spark, f"{path}/settings.json"))
        table_names = (name for name in _WORD_TABLES if name not in settings)
        return cls(
            **settings,
            **{name: spark.read.parquet(f"{path}/{name}") for name in table_names},
        )

    def _parts(self) -> tuple[dict, dict[str, DataFrame]]:
        """Split the fields into plain settings and DataFrames."""
        values = {f.name: getattr(self, f.name) for f in fields(self)}
        tables = {
            name: value
            for name, value in values.items()
            if isinstance(value, DataFrame)
        }
        return {
            name: value for name, value in values.items() if name not in tables
        }, tables
