"""Rankings and running totals that avoid sending a whole table or a skewed group to one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from copydesk.sinks.scratch import stage

Keys = Sequence[Column | str]


def top_k(df: DataFrame, by: Keys, order_by: Keys, k: int, rank_col: str) -> DataFrame:
    """Return the first ``k`` rows of each group, with a one-based rank in ``rank_col``.

    Spark applies the limit within each task before the shuffle, for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, so large groups do not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= k)


def with_running_totals(
    df: DataFrame,
    order_by: Keys,
    by: Sequence[str] = (),
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the named cumulative sums and maxima within each group, including the current row.

    ``order_by`` must be unique within a group, and summed values must not be null. Rows are
    range-partitioned into roughly equal sizes. Running totals are computed within each range, then
    combined with an offset from the preceding ranges, which needs only one summary row per range.
    """
    aggregations = {
        **{name: (value, F.sum, _add) for name, value in (sums or {}).items()},
        **{name: (value, F.max, greatest) for name, value in (maxima or {}).items()},
    }
    # Range boundaries are sampled. Stage the result so both passes below see the same partitions.
    partitioned_df = stage(
        df.repartitionByRange(*by, *order_by).withColumn(
            "_range", struct(*by, spark_partition_id().alias("_number"))
        )
    )
    per_range = partitioned_df.groupBy("_range").agg(
        *(
            agg_fn(value).alias(name)
            for name, (value, agg_fn, _) in aggregations.items()
        )
    )
    preceding_window = (
        Window.partitionBy(*(col("_range")[key] for key in by))
        .orderBy("_range._number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = struct(
        *(
            agg_fn(name).over(preceding_window).alias(name)
            for name, (_, agg_fn, _) in aggregations.items()
        )
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: combine_fn(agg_fn(value).over(running_window), col("_carried")[name])
        for name, (value, agg_fn, combine_fn) in aggregations.items()
    }
    joined_df = partitioned_df.join(
        per_range.select("_range", offsets.alias("_carried")), "_range"
    )
    return joined_df.withColumns(totals).drop("_range", "_carried")


def _add(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def with_row_index(
    df: DataFrame, output_col: str, order_by: Keys, by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, zero-based row index within each group."""
    numbered_df = with_running_totals(df, order_by, by, sums={output_col: lit(1)})
    return numbered_df.withColumn(output_col, col(output_col) - 1)
