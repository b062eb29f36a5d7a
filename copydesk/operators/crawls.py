"""Crawl completeness checks against the page count reported by the search service."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    size,
    when,
)

from copydesk.functions.times import try_parse_day
from copydesk.operators.sizing import lookup_join
from copydesk.sinks.scratch import stage
from copydesk.sources.pages import parse_pages


def crawl_report(pages: DataFrame) -> DataFrame:
    """Summarize each crawl: date range, fetches, results, and expected, landed and missing pages.

    If a page was fetched more than once, its results come from the latest successful fetch.
    """
    per_page = stage(_count_per_page(pages))
    per_crawl = per_page.groupBy("crawl_id").agg(
        F.sum("n_fetches").alias("crawl_fetches"),
        F.max("announced").alias("pages_announced"),
    )
    is_landed = col("n_results").isNotNull()
    is_expected = col("page_no").between(1, col("pages_announced"))
    n_expected = F.max("pages_announced")
    n_missing = greatest(n_expected, lit(0)) - count_if(is_landed & is_expected)
    return (
        lookup_join(per_page, per_crawl, "crawl_id", frequency="crawl_fetches")
        .groupBy("crawl_id")
        .agg(
            F.min("from_day").alias("from_day"),
            F.max("to_day").alias("to_day"),
            F.sum("n_fetches").alias("n_fetches"),
            F.sum("n_bad").alias("n_bad"),
            n_expected.alias("pages_announced"),
            count_if(is_landed).alias("pages_landed"),
            when(n_expected.isNotNull(), n_missing).alias("pages_missing"),
            coalesce(F.sum("n_results"), lit(0)).alias("n_results"),
        )
    )


def _count_per_page(pages: DataFrame) -> DataFrame:
    is_valid = col("results").isNotNull()
    return (
        parse_pages(pages)
        .groupBy("crawl_id", "page_no")
        .agg(
            F.min(try_parse_day(col("from_date"))).alias("from_day"),
            F.max(try_parse_day(col("to_date"))).alias("to_day"),
            count("*").alias("n_fetches"),
            count_if(~is_valid).alias("n_bad"),
            F.max("pages_announced").alias("announced"),
            max_by(size("results"), when(is_valid, col("fetch_id"))).alias("n_results"),
        )
    )
