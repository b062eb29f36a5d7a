"""External search indexes that the consumer forwards documents to."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from copydesk.sinks.commits import CommitLog, numbered


class OutsideIndex(Protocol):
    def deliver(self, documents: DataFrame, delivery_id: str) -> None:
        """Add documents. Must be idempotent, as the same ``delivery_id`` may be retried."""

    def clear(self, empty_df: DataFrame) -> None:
        """Overwrite the index with ``empty_df``, creating the index if it does not exist."""


class FolderIndex:
    """A folder of JSON documents used in place of a search engine.

    Each delivery is a numbered commit. Clearing appends an empty commit that hides earlier ones.
    """

    _CLEARING = "clearing"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._commits = CommitLog(spark, root, "json")

    def deliver(self, documents: DataFrame, delivery_id: str) -> None:
        if delivery_id not in (name.partition("_")[2] for name in self._current()):
            self._append(documents, delivery_id)

    def clear(self, empty_df: DataFrame) -> None:
        self._append(empty_df, self._CLEARING)

    def read(self) -> DataFrame:
        """Read all documents currently in the index."""
        return self._commits.read(*self._current())

    def _append(self, documents: DataFrame, delivery_id: str) -> None:
        self._commits.write(
            f"{numbered(len(self._commits.names()))}_{delivery_id}", documents
        )

    def _current(self) -> list[str]:
        names = self._commits.names()
        start = max(
            (name for name in names if name.endswith(f"_{self._CLEARING}")), default=""
        )
        return [name for name in names if name >= start]


@dataclass(frozen=True)
class ConnectorIndex:
    """A search engine index accessed through its Spark connector.

    ``options`` should set ``message_id`` as the document id, so that retries are idempotent.
    """

    data_source: str
    options: Mapping[str, str]

    def deliver(self, documents: DataFrame, delivery_id: str) -> None:
        documents.write.format(self.data_source).mode("append").options(
            **self.options
        ).save()

    def clear(self, empty_df: DataFrame) -> None:
        if "path" in map(str.lower, self.options):
            raise ValueError(
                "a reset would delete whatever is at that path; forward to a folder index"
            )
        empty_df.write.format(self.data_source).mode("overwrite").options(
            **self.options
        ).save()
