"""Funnel metrics showing how much of the archive remains after each cleaning stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    count,
    lit,
    posexplode_outer,
    when,
    zeroifnull,
)

from copydesk.operators.articles import article_texts
from copydesk.operators.cleaning import TextCleaner


def build_cleaning_funnel(articles: DataFrame, cleaner: TextCleaner) -> DataFrame:
    """Count input rows, distinct articles, accepted articles, tokens and terms per section."""
    deduplicated_df = cleaner.prepare(
        article_texts(articles, "section_name", count_as="copies")
    )
    tokens = when(cleaner.accepts(col("text")), cleaner.tokens(col("text")))
    tokenized_df = deduplicated_df.withColumn("tokens", tokens).drop("text")
    n_terms = zeroifnull(array_size("terms"))
    metrics = {
        "n_rows": col("copies"),
        "n_articles": lit(1),
        "n_english": col("tokens").isNotNull().cast("int"),
        "n_with_terms": (n_terms > 0).cast("int"),
        "n_tokens": zeroifnull(array_size("tokens")),
        "n_terms": n_terms,
    }
    metrics_df = cleaner.with_terms(tokenized_df, col("tokens")).withColumns(metrics)
    # Count each article's metrics on its first exploded term, so the text is cleaned only once.
    distinct_terms = posexplode_outer(array_distinct("terms")).alias("_pos", "term")
    is_first = coalesce("_pos", lit(0)) == 0
    per_term = (
        metrics_df.select("section_name", *metrics, distinct_terms)
        .groupBy("section_name", "term")
        .agg(
            *(
                F.sum(when(is_first, col(name)).otherwise(0)).alias(name)
                for name in metrics
            )
        )
    )
    return per_term.groupBy("section_name").agg(
        *(F.sum(name).alias(name) for name in metrics),
        count("term").alias("n_distinct_terms"),
    )
