"""Trend reports on stored data: section growth, rising terms and message lateness."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    date_add,
    desc,
    explode,
    explode_outer,
    lit,
    sequence,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from copydesk.operators.ordered import with_running_totals, top_k
from copydesk.sinks.scratch import stage

# Inclusive upper bound of each delay band.
DELAY_BANDS = {
    "in_order": timedelta(0),
    "up_to_10_minutes": timedelta(minutes=10),
    "up_to_1_hour": timedelta(hours=1),
    "up_to_1_day": timedelta(days=1),
}


def compute_section_trends(
    articles: DataFrame, day: Column, window_days: int = 7
) -> DataFrame:
    """Return each section's article count, share and growth in windows that slide by one day.

    Growth is relative to the ``window_days`` days before the window starts.
    """
    daily = articles.groupBy(day.alias("day"), "section_name").count()
    # A day counts toward the windows with shift <= 0, and toward the baseline of the later ones.
    shifted = daily.withColumn(
        "shift", explode(sequence(lit(1 - window_days), lit(window_days)))
    )
    in_window = col("shift") <= 0
    window_counts = (
        shifted.groupBy(date_add("day", "shift").alias("window_start"), "section_name")
        .agg(
            F.sum(when(in_window, col("count")).otherwise(0)).alias("n_articles"),
            F.sum(when(~in_window, col("count")).otherwise(0)).alias("n_before"),
        )
        .where(col("n_articles") > 0)
    )
    window_total = F.sum("n_articles").over(Window.partitionBy("window_start"))
    return window_counts.select(
        "window_start",
        "section_name",
        "n_articles",
        (col("n_articles") / window_total).alias("share"),
        "n_before",
        try_divide("n_articles", "n_before").alias("growth"),
    )


def top_rising_terms(df: DataFrame, day_col: str, k: int) -> DataFrame:
    """Return each day's top ``k`` terms by day-over-day growth in document frequency.

    Both counts use add-one smoothing. A day is excluded if the previous day has no rows, since
    there is no baseline to compare against.
    """
    # explode_outer emits a null term for rows without terms, so their day still counts as present.
    exploded = df.select(day_col, explode_outer(array_distinct("terms")).alias("term"))
    daily_counts = stage(
        exploded.groupBy(day_col, "term").agg(count("*").alias("n_entries"))
    )
    next_day = date_add(day_col, 1).alias(day_col)
    previous_counts = daily_counts.select(
        next_day, "term", col("n_entries").alias("n_before")
    )
    growth_df = (
        daily_counts.where(col("term").isNotNull())
        .join(previous_counts.select(day_col).distinct(), day_col, "left_semi")
        .join(previous_counts, [day_col, "term"], "left")
        .withColumn("n_before", zeroifnull("n_before"))
        .withColumn("growth", (col("n_entries") + 1) / (col("n_before") + 1))
    )
    return top_k(
        growth_df,
        [day_col],
        [desc("growth"), desc("n_entries"), "term"],
        k,
        "term_rank",
    )


def build_lateness_report(messages: DataFrame) -> DataFrame:
    """Count messages per delay ``band``, relative to the running maximum event time on arrival."""
    event_times = messages.select("message_id", unix_micros("event_ts").alias("micros"))
    watermarked = with_running_totals(
        event_times, ["message_id"], maxima={"newest": col("micros")}
    )
    delay = col("newest") - col("micros")
    band = when(delay.isNull(), "no_time")
    for name, max_delay in DELAY_BANDS.items():
        band = band.when(delay <= max_delay // timedelta(microseconds=1), name)
    band_counts = watermarked.groupBy(band.otherwise("over_1_day").alias("band")).agg(
        count("*").alias("n_messages"), F.max(delay).alias("max_delay_us")
    )
    total_messages = F.sum("n_messages").over(Window.partitionBy())
    share = (col("n_messages") / total_messages).alias("share")
    return band_counts.select("band", "n_messages", share, "max_delay_us")
