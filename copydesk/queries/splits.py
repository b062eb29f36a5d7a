"""Train/test splits and cross-validation folds for the article archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from copydesk.functions.sampling import assign_split
from copydesk.operators.splits import (
    compute_section_coverage,
    assign_stratified_folds,
    assign_temporal_split,
)
from copydesk.plans.archive import split_by_time
from copydesk.queries.inputs import POST_TRAINING_PERIOD, TRAINING_PERIOD, published_in
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.tables import read_table


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article to a deterministic 90/10 train/test split based only on its id."""
    articles = read_table(spark, data_dir, "news_articles").select(
        "article_id", "section_name"
    )
    return articles.distinct().withColumn("side", assign_split("article_id"))


def split_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a temporal train/test split and count each section's articles in each set."""
    articles = read_table(spark, data_dir, "news_articles")
    split_by_time(
        articles,
        TRAINING_PERIOD,
        POST_TRAINING_PERIOD,
        make_scratch_folder(spark, "split"),
    )
    distinct_articles = articles.select(
        "article_id", "section_name", "published_at"
    ).distinct()
    return compute_section_coverage(
        distinct_articles, assign_temporal_split(TRAINING_PERIOD, POST_TRAINING_PERIOD)
    )


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training article to a cross-validation fold, stratified by section."""
    condition = published_in(TRAINING_PERIOD) & col("section_name").isNotNull()
    articles = read_table(spark, data_dir, "news_articles").where(condition)
    distinct_articles = articles.select(
        "article_id", "section_name", "published_at"
    ).distinct()
    return assign_stratified_folds(distinct_articles).select(
        "article_id", "section_name", "fold", "too_rare"
    )
