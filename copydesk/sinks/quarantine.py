"""Helpers for storing accepted and quarantined rows as two partitions of a single write.

This parses the input only once and ensures a failure cannot leave the two outputs out of sync.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

ACCEPTED, QUARANTINED = "accepted", "quarantined"


def status() -> Column:
    """Return the ``status`` partition column. Rows with a non-null ``reason`` are quarantined."""
    return when(col("reason").isNull(), ACCEPTED).otherwise(QUARANTINED).alias("status")


def filter_by_status(df: DataFrame, target_status: str) -> DataFrame:
    return df.where(col("status") == target_status).drop("status")
