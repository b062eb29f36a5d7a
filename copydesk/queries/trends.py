"""Batch and streaming queries for tag clouds and trends."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from copydesk.functions.times import utc_day
from copydesk.operators import labels, terms, trends
from copydesk.queries.inputs import (
    load_logged_terms,
    load_saved_model,
    load_stored_label_mapping,
)
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.tables import ALL_FILES, read_table, stream_table
from copydesk.streaming.trends import (
    FinalizedWindowCounts,
    Dashboard,
    SectionTrends,
    TagClouds,
)
from copydesk.streaming.windows import SlidingWindows

CLOUD_SIZE = 20


def term_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each logged term's occurrence count, document frequency and share for tag clouds."""
    shares = terms.compute_term_shares(load_logged_terms(spark, data_dir))
    return shares.withColumnRenamed("doc_freq", "n_entries")


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent terms for each predicted section."""
    term_counts = terms.count_terms(
        load_logged_terms(spark, data_dir, "prediction"), "prediction"
    )
    ranked_terms = terms.rank_terms(term_counts, ["prediction"], CLOUD_SIZE)
    return labels.with_section_names(
        ranked_terms, read_table(spark, data_dir, "section_labels")
    ).select("prediction", "term_rank", "predicted_section", "term", "n_occurrences")


def _terms_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    log_entries = load_logged_terms(spark, data_dir, "event_ts", "cleaned_text")
    return log_entries.withColumn("event_day", utc_day("event_ts"))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's frequent terms with a sketch, accurate to 0.1% of the total count."""
    return terms.estimate_frequent_terms(_terms_by_day(spark, data_dir), "event_day")


def rising_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 terms by day-over-day growth."""
    ranked_terms = trends.top_rising_terms(
        _terms_by_day(spark, data_dir), "event_day", CLOUD_SIZE
    )
    return ranked_terms.select(
        "event_day", "term_rank", "term", "n_entries", "n_before", "growth"
    )


def section_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each section's volume, share and week-over-week growth in sliding 7-day windows."""
    articles = read_table(spark, data_dir, "news_articles")
    deduplicated = (
        articles.select("article_id", "published_at", "section_name")
        .dropna()
        .distinct()
    )
    return trends.compute_section_trends(deduplicated, utc_day("published_at"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of message lateness, to help choose a watermark for trend windows."""
    return trends.build_lateness_report(read_table(spark, data_dir, "topic_messages"))


def stream_category_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into counts and accuracy per sliding one-hour window and predicted section."""
    label_mapping = load_stored_label_mapping(spark, data_dir)
    job = SectionTrends(spark, make_scratch_folder(spark, "trends"), label_mapping)
    job.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return job.read()


def stream_closed_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count articles per section in sliding 10-minute windows, each written once when finalized."""
    windows = SlidingWindows(minutes=10, slide_minutes=5)
    job = FinalizedWindowCounts(
        spark, make_scratch_folder(spark, "windows"), windows, lateness="10 minutes"
    )
    # A stored table's files may not be in arrival order, so splitting them across micro-batches
    # could make rows appear late.
    job.catch_up(
        stream_table(spark, data_dir, "prediction_log", files_per_batch=ALL_FILES)
    )
    return job.read()


def stream_tag_cloud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the top 20 terms per sliding one-hour window."""
    job = TagClouds(spark, make_scratch_folder(spark, "clouds"), size=CLOUD_SIZE)
    job.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return job.read()


def stream_dashboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the topic stream and build per-section counts and tag clouds.

    Results are aggregated over sliding one-hour windows.
    """
    label_mapping = load_stored_label_mapping(spark, data_dir)
    model = replace(load_saved_model(spark, data_dir, "lr"), dictionary=label_mapping)
    job = Dashboard(spark, make_scratch_folder(spark, "dashboard"), model)
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.read()
