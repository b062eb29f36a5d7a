"""Table sinks that support full overwrites, partition overwrites and per-batch upserts."""

from __future__ import annotations

import math
from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank

from copydesk.periods import Period
from copydesk.sinks import files
from copydesk.sinks.commits import CommitLog, numbered


class VersionedTable:
    """A table that is fully overwritten on each write. Readers see the latest committed version."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._commits = CommitLog(spark, root)

    def exists(self) -> bool:
        return bool(self._commits.names())

    def replace(self, rows: DataFrame, *partition_by: str) -> None:
        self._commits.write(numbered(len(self._commits.names())), rows, partition_by)

    def read(self) -> DataFrame:
        return self._commits.read_latest()


class DailyTable:
    """A table partitioned by day, where each write overwrites only the days in a given period."""

    def __init__(self, spark: SparkSession, root: str, day: str) -> None:
        self._commits = CommitLog(spark, root)
        self._day = day

    def replace(self, period: Period, rows: DataFrame) -> None:
        """Overwrite ``period`` with ``rows``. Days in the period that have no rows are cleared."""
        # Rebalancing coalesces small days into few files and splits large days across tasks.
        rebalanced = rows.where(period.contains_day(self._day)).hint(
            "rebalance", self._day
        )
        name = f"{numbered(len(self._commits.names()))}_{period.first or ''}_{period.last or ''}"
        self._commits.write(name, rebalanced, [self._day])

    def read(self) -> DataFrame:
        """Read the latest version of each day. Partition pruning skips overwritten days."""
        intact_commits = []
        partial_dfs = []
        newer_periods = []
        for name in reversed(self._commits.names()):
            period = Period.parse(*name.split("_")[1:])
            overlapping = list(filter(period.overlaps, newer_periods))
            if not overlapping:
                intact_commits.append(name)
            elif period not in overlapping:
                day_filters = (~other.contains_day(self._day) for other in overlapping)
                partial_dfs.append(
                    reduce(DataFrame.where, day_filters, self._commits.read(name))
                )
            newer_periods.append(period)
        return reduce(
            DataFrame.unionByName, partial_dfs, self._commits.read(*intact_commits)
        )


class PartitionedTable:
    """A table where each write overwrites a set of partitions without rewriting the others.

    Partitions are identified by their string value, or None. Each commit stores the partitions it
    has rows for, plus a manifest that maps every other partition to its latest commit.
    """

    def __init__(self, spark: SparkSession, root: str, partition_col: str) -> None:
        self._commits = CommitLog(spark, root)
        self._column = partition_col

    def n_writes(self) -> int:
        return len(self._commits.names())

    def replace(self, values: Collection[str | None], rows: DataFrame) -> None:
        """Overwrite the partitions in ``rows`` and clear any in ``values`` that have no rows."""
        name = numbered(self.n_writes())
        manifest = self._holders() | dict.fromkeys(map(self._folder_name, values), name)
        rebalanced = rows.hint("rebalance", self._column)
        self._commits.write(name, rebalanced, [self._column], note=lambda: manifest)

    def read(self, values: Collection[str | None] | None = None) -> DataFrame:
        """Read the current rows of the given partitions, or of all partitions by default."""
        manifest = self._holders()
        requested = (
            manifest.keys() if values is None else set(map(self._folder_name, values))
        )
        folders = [
            f"{self._commits.folder_of(name)}/{partition}"
            for name in sorted(
                {manifest[partition] for partition in requested & manifest.keys()}
            )
            for partition in self._partitions_of(name)
            if partition in requested and manifest.get(partition) == name
        ]
        return self._commits.read(*self._commits.names()[-1:], folders=folders)

    def _holders(self) -> dict[str, str]:
        if not self.n_writes():
            return {}
        latest = self._commits.names()[-1]
        return self._commits.note(latest) | dict.fromkeys(
            self._partitions_of(latest), latest
        )

    def _partitions_of(self, name: str) -> list[str]:
        entries = files.list_names(self._commits.spark, self._commits.folder_of(name))
        return [folder for folder in entries if folder.startswith(f"{self._column}=")]

    def _folder_name(self, value: str | None) -> str:
        return (
            f"{self._column}={'__HIVE_DEFAULT_PARTITION__' if value is None else value}"
        )


class UpsertTable:
    """A table for streaming upserts, whose write cost scales with batch size, not table size.

    ``merge`` combines rows that share a key, by keeping the latest or by summing them. Each batch
    is stored as a segment, and segments are merged on read. Every ``fan_in`` segments that span
    the same number of batches are compacted into one, so the number of segments to read grows
    logarithmically with the number of batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        merge: Callable[[DataFrame], DataFrame],
        fan_in: int = 8,
        partition_by: Sequence[str] = (),
    ) -> None:
        self._commits = CommitLog(spark, root)
        self._merge = merge
        self._fan_in = fan_in
        self._partition_by = partition_by

    def __contains__(self, batch_id: int) -> bool:
        return self._segment(batch_id, batch_id) in self._commits

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Apply a batch's changes, which must already be merged. Replaying a batch is a no-op."""
        self._commits.write(
            self._segment(batch_id, batch_id), changes, self._partition_by
        )
        span = self._fan_in
        while (batch_id + 1) % span == 0:
            first = batch_id + 1 - span
            merged = self._merge(self._commits.read(*self._cover(first, batch_id)))
            self._commits.write(
                self._segment(first, batch_id), merged, self._partition_by
            )
            span *= self._fan_in

    def changes(self, batch_id: int) -> DataFrame:
        """Read the changes written by one batch."""
        return self._commits.read(self._segment(batch_id, batch_id))

    def segments(self) -> DataFrame:
        """Read the active segments without merging them."""
        return self._commits.read(*self._cover())

    def read(self) -> DataFrame:
        """Read the current rows, merging segments if needed."""
        return (
            self._merge(self.segments()) if len(self._cover()) > 1 else self.segments()
        )

    def obsolete_folders(self) -> list[str]:
        """List the segment folders no longer needed by new readers or a restarted stream."""
        active_segments = self._cover()
        return [
            self._commits.folder_of(name)
            for name in self._commits.names()
            # Keep the segments compacted into the latest one, as its last batch may be replayed.
            if name not in active_segments
            and name < active_segments[-1].partition("-")[0]
        ]

    def _cover(self, start: int = 0, end: float = math.inf) -> list[str]:
        """Return the fewest segments that cover batches ``start`` to ``end`` exactly once."""
        spans = [tuple(map(int, name.split("-"))) for name in self._commits.names()]
        selected = []
        for first, last in sorted(spans, key=lambda span: (span[0], -span[1])):
            if start <= first and last <= end:
                selected.append(self._segment(first, last))
                start = last + 1
        return selected

    @staticmethod
    def _segment(first: int, last: int) -> str:
        return f"{numbered(first)}-{numbered(last)}"


class AppendTable(UpsertTable):
    """An append-only table for small batches. Merging only compacts rows into fewer files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, lambda rows: rows.hint("rebalance"))

    def read(self) -> DataFrame:
        return self.segments()


class CountTable(UpsertTable):
    """A table of running counts in column ``n``, keyed by all other columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clustered_by: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        def sum_counts(counts: DataFrame) -> DataFrame:
            totals = counts.groupBy(*counts.drop("n").columns).agg(
                F.sum("n").alias("n")
            )
            # Sorted files let queries for recent keys skip the row groups of older keys.
            return totals.sortWithinPartitions(*partition_by, clustered_by)

        super().__init__(spark, root, sum_counts, partition_by=partition_by)


class ReportTable(UpsertTable):
    """A table of small groups of rows, where each batch overwrites the groups it contains."""

    def __init__(self, spark: SparkSession, root: str, *group: str) -> None:
        def keep_latest_batch(rows: DataFrame) -> DataFrame:
            batch_rank = rank().over(Window.partitionBy(*group).orderBy(desc("_batch")))
            return (
                rows.withColumn("_age", batch_rank).where(col("_age") == 1).drop("_age")
            )

        super().__init__(spark, root, keep_latest_batch)

    def replace_groups(self, rows: DataFrame, batch_id: int) -> None:
        self.upsert(rows.withColumn("_batch", lit(batch_id).cast("bigint")), batch_id)

    def read(self) -> DataFrame:
        return super().read().drop("_batch")
