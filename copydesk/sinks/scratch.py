"""Scratch space for intermediate tables on the cluster's shared storage."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

from copydesk.sinks import files

SHARED_FOLDER_CONF_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_CONF_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="copydesk-"))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return files.make_temporary_folder(spark, get_shared_folder(spark), prefix)


def stage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder and read it back.

    Unlike a cache, the table survives executor loss, and later reads benefit from column pruning.
    """
    spark = df.sparkSession
    path = f"{make_scratch_folder(spark, 'stage')}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
