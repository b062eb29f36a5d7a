"""Streaming jobs over the prediction log: running accuracy, batch metrics and the article index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when
from pyspark.sql.streaming import DataStreamWriter

from copydesk.operators import metrics
from copydesk.operators.ordered import top_k
from copydesk.sinks.commits import CommitLog, numbered
from copydesk.sinks.tables import CountTable, ReportTable, UpsertTable
from copydesk.streaming.job import StreamJob, advance_state


class RunningAccuracy(StreamJob):
    """Publishes cumulative accuracy counters after each micro-batch, using one row of state."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._published = CommitLog(spark, f"{output_dir}/counters")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counters = metrics.with_accuracies(stream.agg(*metrics.accuracy_counters()))
        return counters.writeStream.outputMode("complete").foreachBatch(self._publish)

    def read(self) -> DataFrame:
        return self._published.read_latest()

    def _publish(self, counters: DataFrame, batch_id: int) -> None:
        if numbered(batch_id) in self._published:
            advance_state(counters)
        self._published.write(numbered(batch_id), counters)


class DeliveryMetrics(StreamJob):
    """Reports accuracy, precision, recall and F1 for each ``batch_id`` in the prediction log.

    A logged batch may span several micro-batches, so its confusion counts are persisted and its
    report row is replaced whenever they change.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._cells = CountTable(
            spark, f"{output_dir}/confusion", clustered_by="batch_id"
        )
        self._report = ReportTable(spark, f"{output_dir}/report", "batch_id")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        predictions = stream.select("batch_id", "label", "prediction")
        return predictions.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._report.read()

    def _update(self, batch_df: DataFrame, micro_batch_id: int) -> None:
        batch_counts = batch_df.groupBy(*batch_df.columns).agg(count("*").alias("n"))
        self._cells.upsert(batch_counts, micro_batch_id)
        changed_batch_ids = self._cells.changes(micro_batch_id).select("batch_id")
        min_batch_id = changed_batch_ids.agg(F.min("batch_id")).first()[0]
        recent_counts = self._cells.segments().where(
            col("batch_id") >= lit(min_batch_id)
        )
        confusion_counts = recent_counts.join(
            changed_batch_ids, "batch_id", "left_semi"
        )

        totals = confusion_counts.groupBy("batch_id").agg(F.sum("n").alias("n_seen"))
        metrics_df = metrics.overall(confusion_counts, "batch_id", weight="n")
        report = totals.join(metrics_df, "batch_id", "left").fillna(
            0, ["n_scored", "n_correct"]
        )
        self._report.replace_groups(report, micro_batch_id)


def newest_per_article(documents: DataFrame) -> DataFrame:
    """Keep the document with the highest ``entry_id`` per article, and all with no article ID."""
    fallback_key = when(col("article_id").isNull(), col("entry_id"))
    return top_k(
        documents, ["article_id", fallback_key], [desc("entry_id")], 1, "_age"
    ).drop("_age")


class ArticleIndex(StreamJob):
    """Upserts predictions by article ID, so a rescored article keeps only its latest document."""

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        super().__init__(spark, output_dir)
        self._documents = UpsertTable(
            spark, f"{output_dir}/documents", newest_per_article
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = stream.where(col("prediction").isNotNull()).select(
            "*", metrics.correctness_score()
        )
        return scored_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._documents.upsert(
                newest_per_article(batch_df), batch_id
            )
        )

    def read(self) -> DataFrame:
        return self._documents.read()
