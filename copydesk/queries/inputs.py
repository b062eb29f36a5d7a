"""Date ranges and input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from copydesk.concurrency import run_concurrently
from copydesk.functions.text import split_terms
from copydesk.models.bundle import ModelBundle
from copydesk.models.linear import load_model
from copydesk.operators.articles import article_texts
from copydesk.operators.labels import (
    LabelMapping,
    build_label_mapping,
    collect_label_mapping,
)
from copydesk.operators.sizing import spread
from copydesk.periods import Period
from copydesk.sources.pages import filter_valid_results, validate_results
from copydesk.sources.tables import read_table
from copydesk.sources.words import load_cleaner

TRAINING_PERIOD = Period.parse("2018-10-03", "2018-11-03")
POST_TRAINING_PERIOD = TRAINING_PERIOD.afterwards()
PUBLISHING_PERIOD = Period.parse("2019-01-01", "2019-01-01")


def published_in(period: Period) -> Column:
    return period.contains("published_at")


def load_archive_texts(
    spark: SparkSession, data_dir: str, *extra_cols: str, where: Column | None = None
) -> DataFrame:
    """Load one row per archived article, with its id, ``extra_cols`` and ``text``."""
    articles = read_table(spark, data_dir, "news_articles")
    return article_texts(
        articles if where is None else articles.where(where), *extra_cols
    )


def load_english_articles(
    spark: SparkSession, data_dir: str, *extra_cols: str, where: Column | None = None
) -> DataFrame:
    """Load one row per English article, with its id, ``extra_cols`` and ``terms``."""
    return load_cleaner(spark, data_dir).clean(
        load_archive_texts(spark, data_dir, *extra_cols, where=where)
    )


def load_labelled_examples(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    """Load a period's English articles that have a section, using its name as ``label``."""
    condition = published_in(period) & col("section_name").isNotNull()
    articles = load_english_articles(
        spark, data_dir, "published_at", "section_name", where=condition
    )
    return articles.withColumnRenamed("section_name", "label")


def load_logged_terms(
    spark: SparkSession, data_dir: str, *required_cols: str
) -> DataFrame:
    """Load prediction log entries with no nulls in ``required_cols`` and add their ``terms``."""
    entries = read_table(spark, data_dir, "prediction_log")
    for column in required_cols:
        entries = entries.where(col(column).isNotNull())
    return spread(entries).withColumn("terms", split_terms())


def load_stored_label_mapping(spark: SparkSession, data_dir: str) -> LabelMapping:
    return collect_label_mapping(read_table(spark, data_dir, "section_labels"))


def build_label_mapping_from_pages(spark: SparkSession, data_dir: str) -> LabelMapping:
    """Build the section-to-label mapping that a training job would derive from the search pages."""
    results = filter_valid_results(
        validate_results(spread(read_table(spark, data_dir, "search_pages")))
    )
    return build_label_mapping(results.where(published_in(TRAINING_PERIOD)))


def load_saved_model(
    spark: SparkSession, data_dir: str, model_name: str
) -> ModelBundle:
    """Bundle a model from ``saved_models`` with a text cleaner built from the word tables."""
    classifier, cleaner = run_concurrently(
        spark,
        lambda: load_model(read_table(spark, data_dir, "saved_models"), model_name),
        lambda: load_cleaner(spark, data_dir),
    )
    return ModelBundle(classifier, cleaner)
