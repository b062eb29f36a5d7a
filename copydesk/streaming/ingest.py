"""Exactly-once ingestion of pages and messages into tables partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from copydesk.functions.times import utc_day
from copydesk.operators.messages import (
    decode_messages,
    rejected_messages,
    filter_valid_messages,
)
from copydesk.periods import Period
from copydesk.sinks.quarantine import ACCEPTED, QUARANTINED, status, filter_by_status
from copydesk.sources.pages import (
    filter_valid_results,
    validate_results,
    rejected_results,
)
from copydesk.streaming.job import StreamJob


def _with_partition_columns(
    validated: DataFrame, timestamp_col: str, day_col: str
) -> DataFrame:
    # Rejected rows are rare, so they share one partition to avoid a small file per day.
    accepted_day = when(col("reason").isNull(), utc_day(timestamp_col))
    return validated.select("*", status(), accepted_day.alias(day_col))


class _DailyLoader(StreamJob):
    """Appends through Spark's file sink, so ``<folder>/table`` is an ordinary Parquet table."""

    schema: str
    day: str

    def _append(self, rows: DataFrame) -> DataStreamWriter:
        writer = rows.writeStream.format("parquet").partitionBy("status", self.day)
        return writer.option("path", f"{self.folder}/table")

    def _stored(self, row_status: str, period: Period | None = None) -> DataFrame:
        """Read rows with the given status, pruning partitions to ``period`` if provided."""
        rows = self.spark.read.schema(self.schema).parquet(f"{self.folder}/table")
        if period:
            rows = rows.where(period.contains_day(self.day))
        return filter_by_status(rows, row_status)


class PageLoader(_DailyLoader):
    """Ingests valid results from incoming search pages, partitioned by ``published_day``."""

    schema = (
        "fetch_id bigint, pos int, page_no int, article_id bigint, published_at timestamp,"
        " modified_at timestamp, section_name string, headline string, body_text string,"
        " raw string, reason string, status string, published_day date"
    )
    day = "published_day"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        rows = _with_partition_columns(
            validate_results(stream), "published_at", self.day
        )
        # Crawls for many days arrive together, so every task would write a file for every day.
        # Rebalancing groups rows by day and splits large days across as many tasks as needed.
        return self._append(rows.hint("rebalance", self.day))

    def articles(self, period: Period | None = None) -> DataFrame:
        return filter_valid_results(self._stored(ACCEPTED, period))

    def quarantine(self) -> DataFrame:
        return rejected_results(self._stored(QUARANTINED))


class MessageCollector(_DailyLoader):
    """Ingests valid topic messages, partitioned by ``event_day``, as an offline training corpus."""

    schema = (
        "message_id bigint, event_ts timestamp, label bigint, text string, reason string,"
        " raw binary, status string, event_day date"
    )
    day = "event_day"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return self._append(
            _with_partition_columns(decode_messages(stream), "event_ts", self.day)
        )

    def corpus(self, period: Period | None = None) -> DataFrame:
        return filter_valid_messages(self._stored(ACCEPTED, period))

    def quarantine(self) -> DataFrame:
        return rejected_messages(self._stored(QUARANTINED))
