"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_MIN_STATE_PARTITIONS = 4
_CORES_PER_STATE_PARTITION = 16


class StreamJob(ABC):
    """A streaming job that keeps its output and checkpoint in one folder and resumes on restart."""

    keeps_state_per_window = False

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to ``stream`` and configure its sink."""

    def checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``"1 minute"``, else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.writer(stream).trigger(**trigger)
        with (
            _limit_state_partitions(stream.sparkSession)
            if self.keeps_state_per_window
            else nullcontext()
        ):
            return writer.start(checkpointLocation=self.checkpoint())

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run. Raises if a batch fails."""
        self.start(stream).awaitTermination()


@contextmanager
def _limit_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions so that a query starts with fewer state partitions.

    Every state partition is checkpointed in every batch, which would dominate the cost of keeping
    a few counters per window. The query copies the setting on start, so it can then be restored.
    """
    original = spark.conf.get(_SHUFFLE_PARTITIONS_KEY)
    limit = max(
        _MIN_STATE_PARTITIONS,
        spark.sparkContext.defaultParallelism // _CORES_PER_STATE_PARTITION,
    )
    spark.conf.set(_SHUFFLE_PARTITIONS_KEY, min(int(original), limit))
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, original)


def advance_state(rows: DataFrame) -> None:
    """Evaluate a replayed batch to update the state store without writing its output again."""
    rows.write.format("noop").mode("append").save()
