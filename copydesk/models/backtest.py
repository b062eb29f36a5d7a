"""Rolling-window backtest of a naive Bayes model that is retrained every Monday.

Weeks are indexed from a fixed Monday. Each day belongs to one ``week`` and is training data for the
following weeks up to ``last_trained``. These two keys partition each week into two slices, which
are aggregated once and then summed for every model whose training window covers them.
"""

from __future__ import annotations

import math
from datetime import date
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_add, date_diff, floor, lit

from copydesk.functions.constants import lookup
from copydesk.models.linear import MAX_BROADCAST_WEIGHTS, predict_by_key
from copydesk.models.naive_bayes import NaiveBayes, collect_totals
from copydesk.operators import metrics
from copydesk.operators.features import hash_terms
from copydesk.sinks.scratch import stage

_FIRST_MONDAY = date(1970, 1, 5)
_SLICE_KEYS = ("week", "last_trained")


def weekly_backtest(
    df: DataFrame,
    history_days: int,
    trainer: NaiveBayes,
    max_weights: int = MAX_BROADCAST_WEIGHTS,
) -> DataFrame:
    """Evaluate each week of staged examples, by ``day``, with a model fit on the preceding days.

    The weekly models are fitted and applied together, in batches if they do not all fit in memory.
    """
    elapsed = date_diff("day", lit(_FIRST_MONDAY))
    sliced = df.withColumns(
        {
            "week": floor(elapsed / 7),
            "last_trained": floor((elapsed + history_days) / 7),
        }
    )
    sizes = sliced.groupBy(*_SLICE_KEYS, "label").count().toArrow().to_pandas()
    n_train = {
        week: int(_get_training_slices(sizes, week)["count"].sum())
        for week in set(sizes["week"])
    }
    weeks = sorted(week for week, n in n_train.items() if n)

    totals_per_week = 2 * max(1, sizes["label"].nunique()) * (trainer.num_buckets + 1)
    batch_size = max(1, max_weights // totals_per_week - math.ceil(history_days / 7))
    if len(weeks) <= batch_size:
        scores = _evaluate_weeks(sliced, weeks, trainer)
    else:
        batches = [
            weeks[start : start + batch_size]
            for start in range(0, len(weeks), batch_size)
        ]
        scores = reduce(
            DataFrame.union,
            [stage(_evaluate_weeks(sliced, batch, trainer)) for batch in batches],
        )

    return scores.select(
        date_add(lit(_FIRST_MONDAY), (7 * col("week")).cast("int")).alias("week_start"),
        lookup(n_train, col("week"), "bigint").alias("n_train"),
        *scores.drop("week").columns,
    )


def _get_training_slices(slices: pd.DataFrame, week: int) -> pd.DataFrame:
    return slices[(slices["week"] < week) & (slices["last_trained"] >= week)]


def _evaluate_weeks(
    sliced: DataFrame, weeks: list[int], trainer: NaiveBayes
) -> DataFrame:
    first = min(weeks, default=0)
    last = max(weeks, default=0)
    train_df = sliced.where((col("week") < last) & (col("last_trained") >= first))
    totals = collect_totals(hash_terms(train_df, trainer.num_buckets), *_SLICE_KEYS)
    models = {
        str(week): trainer.from_totals(_get_training_slices(totals, week))
        for week in weeks
    }
    test_df = hash_terms(
        sliced.where(col("week").between(first, last)), trainer.num_buckets
    )
    return metrics.overall(predict_by_key(test_df, models, "week"), "week")
