"""Event-time sliding windows."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)

from copydesk.operators.sizing import MAX_BROADCAST_ROWS
from copydesk.sinks.tables import CountTable

_SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class SlidingWindows:
    """UTC-aligned windows of length ``minutes`` that start every ``slide_minutes``.

    Equal values produce tumbling windows.
    """

    minutes: int = 60
    slide_minutes: int = 15

    def __post_init__(self) -> None:
        if not 0 < self.slide_minutes <= self.minutes:
            raise ValueError(
                "windows must slide by more than nothing and at most their length"
            )

    @property
    def pane_seconds(self) -> int:
        return 60 * math.gcd(self.minutes, self.slide_minutes)

    def of(self, timestamp_col: str) -> Column:
        return window(
            timestamp_col, f"{self.minutes} minutes", f"{self.slide_minutes} minutes"
        )

    def pane(self, timestamp_col: str) -> Column:
        """Return the start of the timestamp's pane, in epoch seconds.

        A pane is a fixed time interval that never crosses a window boundary.
        """
        epoch_seconds = unix_seconds(timestamp_col)
        return epoch_seconds - pmod(epoch_seconds, lit(self.pane_seconds))

    def starts(self, pane_col: str) -> Column:
        """Return the start of every window that contains the pane, in epoch seconds."""
        slide_seconds = 60 * self.slide_minutes
        latest_start = col(pane_col) - pmod(pane_col, lit(slide_seconds))
        return sequence(
            latest_start, col(pane_col) - 60 * self.minutes + 1, lit(-slide_seconds)
        )

    def panes(self, start_col: str) -> Column:
        """Return the start of every pane in the window, in epoch seconds."""
        return sequence(
            start_col, col(start_col) + 60 * self.minutes - 1, lit(self.pane_seconds)
        )


class WindowedTermCounts:
    """Term counts per sliding window and group, with support for arbitrarily late data.

    The counts never expire and grow with the vocabulary, so they are kept in a table instead of
    the state store. They are stored once per pane rather than per overlapping window, and are
    partitioned by day. A batch reads only the partitions of the windows it affects, and shuffles
    only their panes.
    """

    def __init__(
        self, spark: SparkSession, root: str, windows: SlidingWindows, *by: str
    ) -> None:
        self._panes = CountTable(spark, root, clustered_by="pane", partition_by=["day"])
        self._windows = windows
        self._by = by

    def add(self, batch_df: DataFrame, terms: Column, batch_id: int) -> DataFrame:
        """Upsert a batch's term counts and return total ``n_occurrences`` for affected windows."""
        with_pane_df = batch_df.withColumn("pane", self._windows.pane("event_ts"))
        occurrences = with_pane_df.select(
            "pane", *self._by, explode(terms).alias("term")
        )
        counts = occurrences.groupBy(*occurrences.columns).agg(count("*").alias("n"))
        day = floor(col("pane") / _SECONDS_PER_DAY)
        self._panes.upsert(counts.withColumn("day", day), batch_id)

        changed_panes = (
            self._panes.changes(batch_id).select("day", "pane", *self._by).distinct()
        )
        days, max_panes = self._reach(changed_panes)
        window_start = explode(self._windows.starts("pane")).alias("start")
        changed_windows = changed_panes.select(window_start, *self._by).distinct()
        required_panes = changed_windows.select(
            explode(self._windows.panes("start")).alias("pane"), *self._by
        )
        if max_panes <= MAX_BROADCAST_ROWS:
            changed_windows = broadcast(changed_windows)
            required_panes = broadcast(required_panes)

        # Repartition by term before exploding, so each count is shuffled once, not once per window.
        return (
            self._panes.segments()
            .where(col("day").isin(days))
            .join(required_panes, ["pane", *self._by], "left_semi")
            .repartition(*self._by, "term")
            .select(window_start, *self._by, "term", "n")
            .join(changed_windows, ["start", *self._by], "left_semi")
            .groupBy(
                timestamp_seconds("start").alias("window_start"), *self._by, "term"
            )
            .agg(F.sum("n").alias("n_occurrences"))
        )

    def _reach(self, changed_panes: DataFrame) -> tuple[list[int], int]:
        """Return the affected windows' day partitions and an upper bound on their pane count."""
        window_seconds = 60 * self._windows.minutes
        daily_stats = (
            changed_panes.groupBy("day")
            .agg(F.min("pane"), F.max("pane"), count("*"))
            .collect()
        )
        days = {
            day
            for _, first, last, _ in daily_stats
            for day in range(
                (first - window_seconds) // _SECONDS_PER_DAY,
                (last + window_seconds) // _SECONDS_PER_DAY + 1,
            )
        }
        windows_per_pane = math.ceil(
            self._windows.minutes / self._windows.slide_minutes
        )
        max_windows = windows_per_pane * sum(n_panes for *_, n_panes in daily_stats)
        return sorted(days), max_windows * (
            window_seconds // self._windows.pane_seconds
        )
