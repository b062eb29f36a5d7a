"""Atomic writes on plain file systems.

Each write goes to its own folder and is committed only once a marker file references that folder.
A job that fails mid-write therefore leaves no visible output, duplicate writes are skipped, and
data is never overwritten or deleted. Each root supports one writer at a time and any number of
concurrent readers.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from copydesk.sinks import files

# By default, Spark's JSON writer drops microseconds and uses the session time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


class CommitLog:
    """A log of named commits under a root path.

    An instance sees the commits that existed when it was created, plus its own writes.
    """

    def __init__(
        self, spark: SparkSession, root: str, file_format: str = "parquet"
    ) -> None:
        self.spark = spark
        self.root = root
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self._attempts = {
            attempt_id.rpartition(".")[0]: attempt_id
            for attempt_id in files.list_names(spark, f"{root}/_commits")
            if not attempt_id.startswith(".")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._attempts

    def names(self) -> list[str]:
        return sorted(self._attempts)

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        note: Callable[[], Mapping[str, Any]] = dict,
    ) -> None:
        """Commit ``rows`` as ``name`` with metadata from ``note()``. Skip if the commit exists."""
        if name in self:
            return
        attempt_id = f"{name}.{uuid.uuid4().hex[:12]}"
        writer = rows.write.format(self._format).options(**self._options)
        writer.partitionBy(*partition_by).save(self._folder(attempt_id))
        marker = {"schema": rows.schema.jsonValue(), "note": note()}
        files.write_text(
            self.spark, f"{self.root}/_commits/{attempt_id}", json.dumps(marker)
        )
        self._attempts[name] = attempt_id

    def read(self, *names: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read the named commits, optionally restricted to the given partition ``folders``."""
        if not names:
            raise FileNotFoundError(f"nothing has been written to {self.root}")
        schema = StructType.fromJson(self._marker(names[-1])["schema"])
        paths = (
            [self.folder_of(name) for name in names]
            if folders is None
            else list(folders)
        )
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        reader = self.spark.read.format(self._format).schema(schema)
        return reader.load(paths, basePath=self.root, **self._options).select(
            *schema.names
        )

    def read_latest(self) -> DataFrame:
        return self.read(*self.names()[-1:])

    def note(self, name: str) -> dict[str, Any]:
        return self._marker(name)["note"]

    def folder_of(self, name: str) -> str:
        return self._folder(self._attempts[name])

    def _folder(self, attempt_id: str) -> str:
        return f"{self.root}/commit={attempt_id}"

    def _marker(self, name: str) -> dict[str, Any]:
        path = f"{self.root}/_commits/{self._attempts[name]}"
        return json.loads(files.read_text(self.spark, path))


def numbered(number: int) -> str:
    """Return a zero-padded commit name that sorts in numeric order."""
    return f"{number:010d}"
