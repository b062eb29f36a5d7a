"""Train/test splits and cross-validation folds for articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from copydesk.operators.ordered import with_row_index
from copydesk.operators.sizing import lookup_join
from copydesk.periods import Period, require_disjoint
from copydesk.sinks.scratch import stage


def assign_temporal_split(
    train_period: Period, test_period: Period, timestamp_col: str = "published_at"
) -> Column:
    """Assign ``train``, ``test`` or ``unused`` by timestamp. Raise if the periods overlap."""
    require_disjoint(train_period, test_period)
    return (
        when(train_period.contains(timestamp_col), "train")
        .when(test_period.contains(timestamp_col), "test")
        .otherwise("unused")
    )


def compute_section_coverage(articles: DataFrame, split: Column) -> DataFrame:
    """Count articles per section and split, and flag sections present in test but not in train."""
    counts = articles.groupBy("section_name").agg(
        *(
            count_if(split == name).alias(f"n_{name}")
            for name in ("train", "test", "unused")
        )
    )
    return counts.withColumn("unseen", (col("n_test") > 0) & (col("n_train") == 0))


def assign_stratified_folds(articles: DataFrame, num_folds: int = 3) -> DataFrame:
    """Assign each section's articles to folds round-robin, in publication order.

    Every ``fold`` spans the whole period, and fold sizes differ by at most one per section.
    A section is flagged ``too_rare`` if it has fewer than ``num_folds`` articles.
    """
    articles = stage(articles)
    section_sizes = stage(
        articles.groupBy("section_name").agg(count("*").alias("_size"))
    )
    indexed_df = with_row_index(
        articles, "_place", ["published_at", "article_id"], by=["section_name"]
    )
    return lookup_join(
        indexed_df, section_sizes, "section_name", frequency="_size"
    ).select(
        *articles.columns,
        (col("_place") % num_folds).cast("int").alias("fold"),
        (col("_size") < num_folds).alias("too_rare"),
    )
