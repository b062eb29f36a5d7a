"""Streaming trends over sliding windows: section counts, tag clouds and a combined dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from copydesk.functions.text import split_terms
from copydesk.models.bundle import ModelBundle
from copydesk.operators.labels import LabelMapping, label_to_section
from copydesk.operators.messages import (
    decode_messages,
    rejected_messages,
    filter_valid_messages,
)
from copydesk.operators.metrics import is_correct
from copydesk.operators.ordered import top_k
from copydesk.operators.sizing import spread
from copydesk.operators.terms import rank_terms
from copydesk.sinks.tables import AppendTable, ReportTable
from copydesk.streaming.job import StreamJob, advance_state
from copydesk.streaming.windows import SlidingWindows, WindowedTermCounts

HOURLY_WINDOWS = SlidingWindows(minutes=60, slide_minutes=15)


class SectionTrends(StreamJob):
    """Article counts and accuracy per window and predicted section, updated as rows arrive.

    By default all late rows are counted, at the cost of one state row per window and section.
    Setting ``lateness`` (e.g. ``"3 days"``) adds a watermark that finalizes older windows and
    evicts their state.
    """

    keeps_state_per_window = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        dictionary: LabelMapping,
        windows: SlidingWindows = HOURLY_WINDOWS,
        lateness: str | None = None,
    ) -> None:
        super().__init__(spark, output_dir)
        self._trends = ReportTable(
            spark, f"{output_dir}/trends", "window_start", "prediction"
        )
        self._dictionary = dictionary
        self._windows = windows
        self._lateness = lateness

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        scored_df = stream.dropna(subset=["event_ts", "prediction"])
        if self._lateness:
            scored_df = scored_df.withWatermark("event_ts", self._lateness)
        counts = scored_df.groupBy(self._windows.of("event_ts"), "prediction").agg(
            count("*").alias("n_articles"), count_if(is_correct()).alias("n_correct")
        )
        trends = counts.select(
            col("window.start").alias("window_start"),
            "prediction",
            col("window.end").alias("window_end"),
            label_to_section(self._dictionary, "prediction").alias("predicted_section"),
            "n_articles",
            "n_correct",
            (col("n_correct") / col("n_articles")).alias("accuracy"),
        )
        return trends.writeStream.outputMode("update").foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._trends.read()

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id in self._trends:
            advance_state(batch_df)
        self._trends.replace_groups(batch_df, batch_id)


class FinalizedWindowCounts(StreamJob):
    """Appends each window's article counts once, when the ``lateness`` watermark passes its end.

    The window's state is then evicted, and any late rows for it are dropped.
    """

    SCHEMA = "window_start timestamp, prediction bigint, window_end timestamp, n_articles bigint"
    keeps_state_per_window = True

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        windows: SlidingWindows,
        lateness: str,
    ) -> None:
        super().__init__(spark, output_dir)
        self._windows = windows
        self._lateness = lateness

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        counts = (
            stream.dropna(subset=["event_ts", "prediction"])
            .withWatermark("event_ts", self._lateness)
            .groupBy(self._windows.of("event_ts"), "prediction")
            .agg(count("*").alias("n_articles"))
        )
        finalized_counts = counts.select(
            col("window.start").alias("window_start"),
            "prediction",
            col("window.end").alias("window_end"),
            "n_articles",
        )
        writer = finalized_counts.writeStream.outputMode("append").format("parquet")
        return writer.option("path", f"{self.folder}/windows")

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.folder}/windows")


class TagClouds(StreamJob):
    """Tracks the ``size`` most frequent terms in ``cleaned_text`` for each window."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        windows: SlidingWindows = HOURLY_WINDOWS,
        size: int = 20,
    ) -> None:
        super().__init__(spark, output_dir)
        self._counts = WindowedTermCounts(spark, f"{output_dir}/counts", windows)
        self._clouds = ReportTable(spark, f"{output_dir}/clouds", "window_start")
        self._size = size

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        texts = stream.select("event_ts", "cleaned_text").dropna()
        return texts.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._clouds.read().select(
            "window_start", "term_rank", "term", "n_occurrences"
        )

    def _update(self, texts: DataFrame, batch_id: int) -> None:
        term_counts = self._counts.add(spread(texts), split_terms(), batch_id)
        self._clouds.replace_groups(
            rank_terms(term_counts, ["window_start"], self._size), batch_id
        )


class Dashboard(StreamJob):
    """Builds an article count and tag cloud per window and predicted section from raw messages."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        model: ModelBundle,
        windows: SlidingWindows = HOURLY_WINDOWS,
        size: int = 10,
    ) -> None:
        super().__init__(spark, output_dir)
        self._quarantine = AppendTable(spark, f"{output_dir}/quarantine")
        self._counts = WindowedTermCounts(
            spark, f"{output_dir}/counts", windows, "prediction"
        )
        self._panels = ReportTable(
            spark, f"{output_dir}/dashboard", "window_start", "prediction"
        )
        self._model = model
        self._size = size

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._update)

    def read(self) -> DataFrame:
        return self._panels.read()

    def quarantine(self) -> DataFrame:
        return self._quarantine.read()

    def _update(self, messages: DataFrame, batch_id: int) -> None:
        self._quarantine.upsert(rejected_messages(decode_messages(messages)), batch_id)

        valid_df = filter_valid_messages(decode_messages(spread(messages))).dropna(
            subset=["event_ts"]
        )
        predictions = self._model.classifier.predict(
            self._model.cleaner.clean(valid_df)
        )
        # Append one null sentinel term per article, so its count equals the number of articles.
        terms_with_sentinel = array_append("terms", lit(None).cast("string"))
        self._panels.replace_groups(
            self._summarize(
                self._counts.add(predictions, terms_with_sentinel, batch_id)
            ),
            batch_id,
        )

    def _summarize(self, term_counts: DataFrame) -> DataFrame:
        group_cols = ["window_start", "prediction"]
        is_term = col("term").isNotNull()
        order_by = [is_term, desc("n_occurrences"), "term"]
        top_terms = top_k(term_counts, group_cols, order_by, self._size + 1, "rank")
        sorted_terms = sort_array(collect_list(when(is_term, struct("rank", "term"))))
        panels = top_terms.groupBy(*group_cols).agg(
            F.max(when(~is_term, col("n_occurrences"))).alias("n_articles"),
            array_join(sorted_terms["term"], " ").alias("top_terms"),
        )
        section = label_to_section(self._model.dictionary, "prediction").alias(
            "predicted_section"
        )
        return panels.select(*group_cols, section, "n_articles", "top_terms")
