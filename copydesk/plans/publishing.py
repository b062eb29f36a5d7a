"""Producer jobs that publish fetched articles to a topic as labelled messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from copydesk.operators.articles import newest
from copydesk.operators.labels import LabelMapping, section_to_label, read_label_mapping
from copydesk.operators.messages import encode_messages
from copydesk.periods import Period
from copydesk.plans.intake import stage_valid_results
from copydesk.sinks.tables import VersionedTable
from copydesk.sources.pages import read_pages
from copydesk.sources.topic import Topic
from copydesk.streaming.ingest import PageLoader


def publish_articles(
    spark: SparkSession,
    period: Period,
    pages_dir: str,
    dictionary_path: str,
    topic: Topic,
    report_dir: str,
    only_newest: int | None = None,
) -> DataFrame:
    """Publish one message for each valid result in the period whose section has a label.

    Writes the ``quarantine`` and ``unknown_sections`` tables to ``report_dir`` and returns the
    latter, which lists the articles dropped for having no label. Raises if a send fails.
    """
    label_mapping = read_label_mapping(spark, dictionary_path)
    results = stage_valid_results(
        read_pages(spark, pages_dir),
        period.contains("published_at"),
        f"{report_dir}/quarantine",
    )
    return _publish_results(results, label_mapping, topic, report_dir, only_newest)


def publish_ingested(
    spark: SparkSession,
    period: Period,
    articles_dir: str,
    dictionary_path: str,
    topic: Topic,
    report_dir: str,
    only_newest: int | None = None,
) -> DataFrame:
    """Like ``publish_articles``, but read only the period's partitions of a ``PageLoader`` table."""
    results = PageLoader(spark, articles_dir).articles(period)
    return _publish_results(
        results,
        read_label_mapping(spark, dictionary_path),
        topic,
        report_dir,
        only_newest,
    )


def _publish_results(
    results: DataFrame,
    label_mapping: LabelMapping,
    topic: Topic,
    report_dir: str,
    only_newest: int | None,
) -> DataFrame:
    if only_newest is not None:
        results = newest(results, only_newest)
    labelled = results.withColumn("label", section_to_label(label_mapping))
    has_label = col("label").isNotNull()

    unknown_sections = VersionedTable(
        results.sparkSession, f"{report_dir}/unknown_sections"
    )
    unknown_sections.replace(
        labelled.where(~has_label).select(
            "fetch_id", "pos", "article_id", "section_name"
        )
    )
    topic.send(encode_messages(labelled.where(has_label)))
    return unknown_sections.read()
