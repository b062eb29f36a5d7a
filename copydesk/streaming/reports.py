"""Model quality reports for a consumer run, computed from its stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, timestamp_seconds, try_divide, when

from copydesk.concurrency import run_concurrently
from copydesk.operators import metrics
from copydesk.operators.labels import LabelMapping, label_to_section
from copydesk.sinks.commits import CommitLog, numbered
from copydesk.sinks.tables import CountTable, ReportTable
from copydesk.streaming.consumer import REJECTED, AfterBatchCallback, MessageIndex
from copydesk.streaming.windows import SlidingWindows

_HOURLY_WINDOWS = SlidingWindows(minutes=60, slide_minutes=60)


class RunReport:
    """Accuracy, precision and recall of the index's current run, per UTC hour and per section.

    Each consumer batch is aggregated into confusion counts once. Only the hours it affects are
    recomputed, no matter how late its messages arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        index: MessageIndex,
        dictionary: LabelMapping,
    ) -> None:
        run_dir = f"{output_dir}/{index.generation}"
        self._spark = spark
        self._index = index
        self._dictionary = dictionary
        self._cells = CountTable(spark, f"{run_dir}/counts", clustered_by="hour")
        self._hours = ReportTable(spark, f"{run_dir}/hours", "batch_start")
        self._confusion = CommitLog(spark, f"{run_dir}/confusion")
        self._sections = CommitLog(spark, f"{run_dir}/sections")

    def catch_up(self) -> None:
        """Process the batches stored since the last call. Idempotent across restarts."""
        for batch_id in self._index.batch_ids():
            if batch_id not in self._hours or numbered(batch_id) not in self._sections:
                self._add(batch_id)

    def by_hour(self) -> DataFrame:
        """Return one row per ``batch_start``, which is null for messages without a timestamp."""
        return self._hours.read()

    def by_section(self) -> DataFrame:
        return self._sections.read_latest()

    def confusion_matrix(self) -> DataFrame:
        return self._confusion.read_latest()

    def _add(self, batch_id: int) -> None:
        grouped_records = self._index.records(batch_id).groupBy(
            _HOURLY_WINDOWS.pane("event_ts").alias("hour"),
            (col("outcome") == REJECTED).alias("rejected"),
            "label",
            "prediction",
        )
        self._cells.upsert(grouped_records.agg(count("*").alias("n")), batch_id)
        run_concurrently(
            self._spark,
            lambda: self._report_hours(batch_id),
            lambda: self._report_run(batch_id),
        )

    def _report_hours(self, batch_id: int) -> None:
        changed_hours = (
            self._cells.changes(batch_id).select("hour").distinct().toArrow()["hour"]
        )
        is_changed = col("hour").isin(changed_hours.drop_null().to_pylist())
        if changed_hours.null_count:
            is_changed |= col("hour").isNull()
        confusion_counts = self._cells.segments().where(is_changed)

        totals = confusion_counts.groupBy(col("hour").alias("start")).agg(
            F.sum(when(col("rejected"), col("n")).otherwise(0)).alias("n_rejected"),
            F.sum(when(col("rejected"), 0).otherwise(col("n"))).alias("n_seen"),
        )
        metrics_df = metrics.overall(confusion_counts, "hour", weight="n")
        joined_df = totals.join(
            metrics_df, col("start").eqNullSafe(col("hour")), "left"
        )
        report = joined_df.fillna(0, ["n_scored", "n_correct"]).select(
            timestamp_seconds("start").alias("batch_start"),
            *("n_rejected", "n_seen", "n_scored", "n_correct"),
            try_divide("n_correct", "n_seen").alias("accuracy_seen"),
            *("accuracy", "weighted_precision", "weighted_recall", "weighted_f1"),
        )
        self._hours.replace_groups(report, batch_id)

    def _report_run(self, batch_id: int) -> None:
        commit_name = numbered(batch_id)
        columns = ["label", "prediction", "n"]
        counts = (
            self._cells.changes(batch_id).where(metrics.is_scored()).select(columns)
        )
        if batch_id > 0:
            counts = counts.union(
                self._confusion.read(numbered(batch_id - 1)).select(columns)
            )
        section = label_to_section(self._dictionary, "label").alias("section_name")
        predicted_section = label_to_section(self._dictionary, "prediction").alias(
            "predicted_section"
        )
        totals = counts.groupBy("label", "prediction").agg(F.sum("n").alias("n"))
        self._confusion.write(
            commit_name, totals.select(section, predicted_section, "*")
        )
        metrics_df = metrics.compute_class_metrics(
            self._confusion.read(commit_name), weight="n"
        )
        self._sections.write(commit_name, metrics_df.select(section, "*"))


def make_report_callback(
    spark: SparkSession, output_dir: str, dictionary: LabelMapping
) -> AfterBatchCallback:
    """Return a callback that updates the ``RunReport`` in ``output_dir`` after each batch."""
    reports: dict[str, RunReport] = {}

    def update_report(index: MessageIndex, batch_id: int) -> None:
        if index.generation not in reports:
            reports[index.generation] = RunReport(spark, output_dir, index, dictionary)
        reports[index.generation].catch_up()

    return update_report
