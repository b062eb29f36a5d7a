"""Noun lemmatization using a lexicon, a table of irregular forms and suffix rules.

A token's candidates are the token itself plus its irregular lemmas or, if it has none, the result
of applying each suffix rule separately. The lemma is the shortest candidate in the lexicon, with
ties broken alphabetically. If no candidate is in the lexicon, the token is left unchanged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    length,
    lit,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    when,
)

from copydesk.functions.arrays import bind
from copydesk.operators.sizing import with_token_matches

# (plural suffix, singular replacement) pairs for English nouns.
SUFFIX_RULES = (
    ("s", ""),
    ("ses", "s"),
    ("ves", "f"),
    ("xes", "x"),
    ("zes", "z"),
    ("ches", "ch"),
    ("shes", "sh"),
    ("men", "man"),
    ("ies", "y"),
)


def _apply_suffix_rules(word: Column, rules: Iterable[tuple[str, str]]) -> Column:
    forms = [
        when(word.endswith(old), concat(left(word, length(word) - len(old)), lit(new)))
        for old, new in rules
    ]
    return array_compact(array(*forms))


def with_lemmas(
    tokens: DataFrame, lexicon: DataFrame, exceptions: DataFrame
) -> DataFrame:
    """Add ``lemma`` and ``in_lexicon`` to a table with one row per distinct ``token``."""
    irregular = exceptions.groupBy(col("word_form").alias("token")).agg(
        collect_set("lemma").alias("irregular")
    )
    base_forms = coalesce("irregular", _apply_suffix_rules(col("token"), SUFFIX_RULES))
    candidates = tokens.join(irregular, "token", "left").select(
        *tokens.columns,
        explode(array_append(base_forms, col("token"))).alias("candidate"),
    )
    joined_df = candidates.join(lexicon, col("candidate") == col("lemma"), "left")
    sort_key = when(col("lemma").isNotNull(), struct(length("lemma"), "lemma"))
    best_matches = joined_df.groupBy(*tokens.columns).agg(
        F.min(sort_key)["lemma"].alias("best")
    )
    return best_matches.select(
        *tokens.columns,
        coalesce("best", "token").alias("lemma"),
        col("best").isNotNull().alias("in_lexicon"),
    )


def build_inflection_table(lexicon: DataFrame, exceptions: DataFrame) -> DataFrame:
    """List every ``token`` that differs from its ``lemma`` by applying the suffix rules in reverse.

    The table is corpus-independent, so it also covers words not seen during training.
    """
    plurals = _apply_suffix_rules(
        col("lemma"), [(new, old) for old, new in SUFFIX_RULES]
    )
    forms = lexicon.select(explode(plurals).alias("token")).union(
        exceptions.select("word_form")
    )
    lemmatized_df = with_lemmas(forms.distinct(), lexicon, exceptions)
    return lemmatized_df.where(col("token") != col("lemma")).select("token", "lemma")


def build_inflection_map(
    lexicon: Iterable[str], exceptions: Iterable[tuple[str, str]]
) -> dict[str, str]:
    """Build the dict equivalent of ``build_inflection_table`` from in-memory word lists."""
    nouns = set(lexicon)
    regular = defaultdict(set)
    irregular = defaultdict(set)
    for plural, singular in SUFFIX_RULES:
        for noun in nouns:
            if noun.endswith(singular):
                regular[noun.removesuffix(singular) + plural].add(noun)
    for form, lemma in exceptions:
        irregular[form].add(lemma)

    lemmas = {}
    for form, base_forms in sorted((regular | irregular).items()):
        lemma = min(sorted((base_forms | {form}) & nouns), key=len, default=form)
        if lemma != form:
            lemmas[form] = lemma
    return lemmas


def lemmatize_by_join(
    df: DataFrame, tokens_col: str, inflections: DataFrame
) -> DataFrame:
    """Lemmatize an array column by joining it to the output of ``build_inflection_table``."""
    lemmas = bind(
        map_from_entries("_inflected"),
        lambda lemma_map: transform(
            tokens_col, lambda word: coalesce(try_element_at(lemma_map, word), word)
        ),
    )
    joined_df = with_token_matches(
        df, col(tokens_col), inflections.select("token", "lemma"), "_inflected"
    )
    return joined_df.withColumn(tokens_col, lemmas).drop("_inflected")
