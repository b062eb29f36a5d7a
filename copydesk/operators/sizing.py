"""Size-aware helpers for collecting, broadcasting, joining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from copydesk.sinks import files

MAX_BROADCAST_BYTES = 64 * 2**20
MAX_BROADCAST_ROWS = 1_000_000
BLOOM_FILTER_WORDS = 2**21
SMALL_BATCH_BYTES = 3 * 2**19
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_FEW_TASKS = 16
_SALTS = 1024


class TooLargeError(ValueError):
    """Raised when a table that must fit in memory exceeds its size limit."""


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect all rows as an Arrow table. Above ``max_rows``, raise ``TooLargeError``; never truncate."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"more than {max_rows:,} {description}")
    return table


def create_local_dataframe(
    spark: SparkSession, columns: Mapping[str, Sequence], schema: str
) -> DataFrame:
    """Create a small in-memory DataFrame whose size is known to the optimizer."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(columns, schema=to_arrow_schema(spark_schema)), spark_schema
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan or micro-batch that would otherwise run on only a few tasks.

    Larger inputs are returned unchanged, so skew in ``keys`` is not a concern.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    threshold = min(n_cores // 2, _FEW_TASKS)
    n_tasks = df.rdd.getNumPartitions()
    if threshold < n_tasks <= n_cores:
        # Each Parquet row group is read by one task, regardless of how many splits its file has.
        paths = df.inputFiles()
        if 0 < len(paths) <= threshold and all(
            path.endswith(".parquet") for path in paths
        ):
            n_tasks = sum(files.count_row_groups(spark, path) for path in paths)
    return (
        df.repartition(min(n_cores, _FEW_TASKS * threshold), *keys)
        if 0 < n_tasks <= threshold
        else df
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``SMALL_BATCH_BYTES`` unless the session already sets a size.

    By default a batch of texts takes tens of megabytes, and the JVM and the Python worker each
    hold several off-heap copies. This setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, SMALL_BATCH_BYTES)


def lookup_join(
    facts: DataFrame,
    table: DataFrame,
    key: str,
    frequency: str,
    row_bytes: int = 64,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Inner-join facts to a materialized lookup table with unique keys, handling any size or skew.

    A small table is broadcast in full. Otherwise only its hot keys, identified by the ``frequency``
    column, are broadcast: at most n keys can each account for 1/n of the total. The remaining keys
    use a shuffle join, and none of them has enough facts to overload a task.
    """
    row_size = octet_length(col(key).cast("string")) + row_bytes
    table_bytes, weighted_bytes = table.agg(
        F.sum(row_size), F.sum(row_size * col(frequency))
    ).first()
    if (table_bytes or 0) <= max_broadcast_bytes:
        return facts.join(broadcast(table), key)

    # Hot rows must fit the broadcast limit, or their weighted size would exceed the table's total.
    is_hot = col(frequency) > weighted_bytes / max_broadcast_bytes
    hot_lookup_df = table.where(is_hot)
    cold_facts = facts.join(broadcast(hot_lookup_df.select(key)), key, "left_anti")
    cold_joined_df = cold_facts.join(table.where(~is_hot), key)
    return facts.join(broadcast(hot_lookup_df), key).unionByName(cold_joined_df)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if it is within ``MAX_BROADCAST_ROWS``."""
    return broadcast(table) if table.count() <= MAX_BROADCAST_ROWS else table


def prefiltered_join(wide_df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Inner-join a wide DataFrame to a narrow, materialized table holding a subset of its keys.

    ``keys_df`` is broadcast if small. Otherwise a Bloom filter prunes ``wide_df`` before the shuffle.
    """
    hinted_df = broadcast_if_small(keys_df)
    if hinted_df is keys_df:
        wide_df, _ = split_by_bloom_filter(wide_df, keys_df, key)
    return wide_df.join(hinted_df, key)


def salted_join(
    facts: DataFrame, table: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Inner-join facts to a large table, salting the join key to handle unknown hot keys.

    Facts are salted with a hash of ``salt_by``, and each table row is replicated only for the salt
    values used by its matching facts.
    """
    salted_df = facts.withColumn("_salt", pmod(xxhash64(salt_by), lit(_SALTS)))
    replicated_df = salted_df.select(key, "_salt").distinct().join(table, key)
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")


def content_key(rows: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` into a key for joining derived results back to their source rows.

    Unlike a row number, the key is stable across recomputation, so the rows need no staging.
    It is salted with the integer ID columns so that frequently repeated content does not cause skew.
    """
    id_cols = [name for name, dtype in rows.dtypes if dtype in ("int", "bigint")]
    salt = pmod(xxhash64(lit(0), *id_cols), lit(_SALTS))
    return unhex(md5(to_json(struct(*columns, salt))))


def with_token_matches(
    rows: DataFrame, tokens: Column, table: DataFrame, name: str
) -> DataFrame:
    """Look up each row's ``tokens`` in a large word table and add the matches as an array of structs."""
    tokens_df = rows.withColumn("_tokens", array_distinct(tokens))
    keyed_df = tokens_df.withColumn("_row", content_key(tokens_df, "_tokens"))
    exploded_df = keyed_df.select("_row", explode("_tokens").alias("token"))
    matches = salted_join(exploded_df, table, "token", salt_by="_row")
    matches_per_row = matches.groupBy("_row").agg(
        collect_set(struct(*table.columns)).alias(name)
    )
    matches_or_empty = coalesce(name, array()).alias(name)
    return keyed_df.join(matches_per_row, "_row", "left").select(
        *rows.columns, matches_or_empty
    )


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches for ``keys_df`` and definite non-matches, without shuffling them.

    The Bloom filter is a table of at most ``BLOOM_FILTER_WORDS`` rows regardless of the number of
    keys, so its false positive rate rises as more keys are added.
    """
    word_index = pmod(xxhash64(key), lit(BLOOM_FILTER_WORDS))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, hash(`{key}`, {seed}) & 63)" for seed in range(3))
    )
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    probed_df = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_hit = col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed_df.where(is_hit).select(*rows.columns), probed_df.where(
        ~is_hit
    ).select(*rows.columns)
