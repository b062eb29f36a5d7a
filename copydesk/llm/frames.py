"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from copydesk.llm.arrays import Columns, iter_chunks, to_batch
from copydesk.operators.sizing import configure_arrow_batch_size
from copydesk.sinks.scratch import stage

PassthroughColumns = Sequence[Column | str]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_LEAST_SCAN_TASKS = "spark.sql.files.minPartitionNum"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each write, limiting disk usage to that of the largest step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def task_per_file(stored: DataFrame) -> Iterator[None]:
    """Scan a table with about one task per file instead of packing several into one partition."""
    conf = stored.sparkSession.conf
    cores = stored.sparkSession.sparkContext.defaultParallelism
    previous_value = conf.get(_LEAST_SCAN_TASKS, None)
    conf.set(
        _LEAST_SCAN_TASKS, max(len(stored.inputFiles()), int(previous_value or cores))
    )
    try:
        yield
    finally:
        if previous_value is None:
            conf.unset(_LEAST_SCAN_TASKS)
        else:
            conf.set(_LEAST_SCAN_TASKS, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize rows in shared scratch storage and clean up the shuffle files this produces."""
    with freeing_shuffles(rows.sparkSession):
        return stage(rows)


def to_valid_utf8(name: str = "text") -> Column:
    """Cast a column to string, substituting replacement characters for invalid UTF-8 bytes."""
    return make_valid_utf8(col(name).cast("string")).alias(name)


def has_unique_ids(docs: DataFrame) -> bool:
    id_counts = docs.groupBy("doc_id").count()
    return id_counts.where(col("doc_id").isNull() | (col("count") > 1)).isEmpty()


def document_key(unique_ids: bool) -> Column:
    """Return a document's join key: its id if ids are unique, else a hash of its id and text."""
    key = col("doc_id") if unique_ids else xxhash64("doc_id", "text")
    return key.cast("bigint").alias("key")


def hash_sample(rows: DataFrame, size: int, *by: Column | str) -> DataFrame:
    """Sample the ``size`` rows whose ``by`` columns hash lowest, regardless of partitioning."""
    n_rows = max(rows.count(), 1)
    row_hash = xxhash64(*by)
    # Without the filter, every task would send its own ``size`` lowest rows to be merged.
    candidates = rows.where(pmod(row_hash, n_rows) < 2 * size + 100)
    return candidates.orderBy(pmod(row_hash, n_rows), row_hash).limit(size)


def find_duplicate_fingerprints(rows: DataFrame) -> DataFrame:
    """Return the rows whose ``fingerprint`` occurs more than once, using a single shuffle.

    ``copy`` holds the ``copy_numbers`` of the fingerprints in each chunk. It flags duplicates
    within the chunk and salts all but the first, so no group receives more than one row per chunk,
    however skewed the fingerprints are. A retried task must see its rows in the same order, as it
    does when it reads files.
    """
    window = Window.partitionBy("fingerprint", greatest("copy", lit(1)))
    is_duplicate = (col("copy") > 0) | (count("*").over(window) > 1)
    return (
        rows.withColumn("shared", is_duplicate).where("shared").drop("shared", "copy")
    )


def map_chunks(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str | StructType
) -> DataFrame:
    """Apply ``func`` to each chunk of rows with a ``text``. It returns columns of any length."""
    configure_arrow_batch_size(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield to_batch(func(chunk), arrow_schema)

    return rows.mapInArrow(process_batches, spark_schema)


def annotate(
    docs: DataFrame,
    passthrough: PassthroughColumns,
    func: Callable[..., Columns],
    schema: str,
    inputs: Sequence[str] = (),
) -> DataFrame:
    """Return each row's passthrough columns plus those computed by ``func(text, *inputs)``."""
    passthrough_fields = docs.select(*passthrough).schema.toNullable().fields
    names = [field.name for field in passthrough_fields]

    def annotate_chunk(chunk: pa.RecordBatch) -> Columns:
        return [
            *chunk.select(names).columns,
            *func(*chunk.select(["text", *inputs]).columns),
        ]

    output_schema = StructType(passthrough_fields + StructType.fromDDL(schema).fields)
    return map_chunks(
        docs.select(*passthrough, to_valid_utf8(), *inputs),
        annotate_chunk,
        output_schema,
    )


def pack_columns(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``; pack all but the text in ``aside`` to avoid name clashes."""
    renamed = docs.toDF(*(f"c{i}" for i in range(len(docs.columns))))
    doc_id, text = (
        renamed.columns[docs.columns.index(name)] for name in ("doc_id", "text")
    )
    packed = struct(*(name for name in renamed.columns if name != text))
    return renamed.select(doc_id, to_valid_utf8(text), packed).toDF(
        "doc_id", "text", "aside"
    )


def unpack_columns(
    rows: DataFrame, docs: DataFrame, edited: Column | None = None
) -> DataFrame:
    """Reverse ``pack_columns(docs)``, recomputing ``n_chars`` where ``edited`` is true."""
    columns = [col(f"aside.c{i}") for i in range(len(docs.columns))]
    columns[docs.columns.index("text")] = col("text")
    if edited is not None and "n_chars" in docs.columns:
        i = docs.columns.index("n_chars")
        columns[i] = when(edited, length("text")).otherwise(columns[i])
    return rows.select(*columns).toDF(*docs.columns)
