"""Ingestion queries for search pages, label mappings, the message topic and the producer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length

from copydesk.operators import labels
from copydesk.operators.articles import newest
from copydesk.operators.crawls import crawl_report
from copydesk.operators.messages import decode_messages
from copydesk.operators.sizing import spread
from copydesk.periods import Period
from copydesk.plans.archive import update_archive
from copydesk.plans.intake import validate_pages
from copydesk.plans.publishing import publish_articles
from copydesk.queries.inputs import (
    PUBLISHING_PERIOD,
    build_label_mapping_from_pages,
    published_in,
    load_stored_label_mapping,
)
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.pages import explode_page_results
from copydesk.sources.tables import read_table, stream_table, table_path
from copydesk.sources.topic import FolderTopic
from copydesk.streaming.ingest import MessageCollector, PageLoader

FIRST_PAGE_PERIOD = Period.parse("2018-11-03", "2018-12-24")
PAGE_SIZE = 200


def _read_search_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_pages")


def scan_article_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode parseable search pages into one row per result, with its source page and position."""
    return explode_page_results(spread(_read_search_pages(spark, data_dir)))


def validate_page_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid results and return the quarantined malformed pages and incomplete results."""
    _, quarantine = validate_pages(
        _read_search_pages(spark, data_dir), make_scratch_folder(spark, "results")
    )
    return quarantine.drop("raw")


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream pages into a table partitioned by day and return counts per day and section."""
    loader = PageLoader(spark, make_scratch_folder(spark, "articles"))
    loader.catch_up(stream_table(spark, data_dir, "search_pages"))
    grouped = loader.articles().groupBy("published_day", "section_name")
    return grouped.agg(
        count("*").alias("n_results"),
        count_distinct("article_id").alias("n_articles"),
        count_distinct("fetch_id").alias("n_pages"),
        F.sum(length("headline") + length("body_text")).alias("n_chars"),
    )


def merge_pages_into_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all fetched articles and return the archive with each article's merge action."""
    archive = read_table(spark, data_dir, "news_articles")
    return update_archive(
        _read_search_pages(spark, data_dir),
        make_scratch_folder(spark, "archive"),
        seed=archive,
    )


def crawl_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's fetched pages, results and expected pages that are missing."""
    return crawl_report(spread(_read_search_pages(spark, data_dir)))


def build_label_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index training-period sections in first-seen order and round-trip the mapping via JSON."""
    path = f"{make_scratch_folder(spark, 'labels')}/labels.json"
    labels.write_label_mapping(
        spark, path, build_label_mapping_from_pages(spark, data_dir)
    )
    return labels.to_table(spark, labels.read_label_mapping(spark, path))


def label_dict_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a rebuilt label mapping with the one used by the saved models."""
    rebuilt_labels = labels.to_table(
        spark, build_label_mapping_from_pages(spark, data_dir)
    )
    return labels.compare_label_mappings(
        read_table(spark, data_dir, "section_labels"), rebuilt_labels
    )


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived article's stored label, or the reason the producer would drop it."""
    articles = read_table(spark, data_dir, "news_articles").select(
        "article_id", "section_name"
    )
    stored_labels = read_table(spark, data_dir, "section_labels")
    return labels.encode_sections(articles.distinct(), stored_labels)


def newest_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the producer's first page: the period's 200 latest articles, minus unlabelled ones."""
    articles = read_table(spark, data_dir, "news_articles").where(
        published_in(FIRST_PAGE_PERIOD)
    )
    first_page = newest(articles.drop("modified_at", "body_text"), PAGE_SIZE)
    return first_page.join(
        read_table(spark, data_dir, "section_labels"), "section_name"
    ).select(
        "article_id",
        "recency_rank",
        "published_at",
        "section_name",
        "label",
        "headline",
    )


def publish_articles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer for one day of fetched articles, and read its messages back."""
    scratch_dir = make_scratch_folder(spark, "producer")
    mapping_path = f"{scratch_dir}/labels.json"
    topic = FolderTopic(f"{scratch_dir}/topic")
    labels.write_label_mapping(
        spark, mapping_path, load_stored_label_mapping(spark, data_dir)
    )

    pages_dir = table_path(data_dir, "search_pages")
    publish_articles(
        spark,
        PUBLISHING_PERIOD,
        pages_dir,
        mapping_path,
        topic,
        f"{scratch_dir}/report",
    )
    return topic.read(spark).select(col("msg_value").cast("string"), "event_ts")


def wire_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stored message into its label and text, or report why it is malformed."""
    decoded = decode_messages(read_table(spark, data_dir, "topic_messages"))
    return decoded.select("message_id", "label", "text", "reason")


def stream_collect_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a corpus partitioned by day and return statistics per day and label."""
    collector = MessageCollector(spark, make_scratch_folder(spark, "collected"))
    collector.catch_up(stream_table(spark, data_dir, "topic_messages"))
    grouped = collector.corpus().groupBy("event_day", "label")
    return grouped.agg(
        count("*").alias("n_messages"),
        F.sum(length("text")).alias("n_chars"),
        F.min("message_id").alias("first_message_id"),
        F.max("message_id").alias("last_message_id"),
    )
