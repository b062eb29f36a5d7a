"""Area under the ROC curve (AUC): the fraction of positive-negative pairs ranked correctly.

Pairs are never materialized. Rows are aggregated by score, and each positive contributes the number
of lower-scoring negatives plus half the number of tied negatives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    col,
    count_if,
    floor,
    isnan,
    log,
    posexplode,
    try_divide,
    when,
    zeroifnull,
)

from copydesk.operators.ordered import with_running_totals
from copydesk.sinks.scratch import stage

# Log-odds of doubles lie within +/-750 and their asinh within +/-7.4, giving about 30,000 bins.
_MAX_LOG_ODDS = 750.0
_BINS_PER_UNIT = 2048


def _filter_valid_scores(df: DataFrame) -> DataFrame:
    score = col("score")
    return df.where(col("positive").isNotNull() & score.isNotNull() & ~isnan(score))


def binary_scores(df: DataFrame, score: Column, *by: str) -> DataFrame:
    """Convert a multiclass problem to a binary one, treating every label above 0 as positive."""
    return _filter_valid_scores(
        df.select(*by, score.alias("score"), (col("label") > 0).alias("positive"))
    )


def one_vs_rest_scores(df: DataFrame, *by: str) -> DataFrame:
    """Explode ``probability`` into one binary problem per class, identified by ``label``."""
    scores = df.select(*by, "label", posexplode("probability").alias("class", "score"))
    is_positive = (col("label") == col("class")).alias("positive")
    return _filter_valid_scores(
        scores.select(
            *by, col("class").cast("bigint").alias("label"), "score", is_positive
        )
    )


def _class_counts() -> list[Column]:
    is_positive = col("positive")
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _pair_fraction(negatives_per_positive: Column) -> Column:
    """Compute a fraction of all positive-negative pairs, using doubles to avoid bigint overflow."""
    n_pairs = F.sum("positives").cast("double") * F.sum("negatives")
    return try_divide(
        F.sum(col("positives").cast("double") * negatives_per_positive), n_pairs
    )


def _auc_aggregates() -> list[Column]:
    outranked_negatives = col("negatives_so_far") - col("negatives") / 2
    return [
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        _pair_fraction(outranked_negatives).alias("auc"),
    ]


def exact_auc(scores: DataFrame, *by: str) -> DataFrame:
    """Compute ``auc`` per group from ``score`` and ``positive``; null if either class is absent."""
    score_counts = scores.groupBy(*by, "score").agg(*_class_counts())
    cumulative_df = with_running_totals(
        score_counts, ["score"], by, sums={"negatives_so_far": col("negatives")}
    )
    return cumulative_df.groupBy(*by).agg(*_auc_aggregates())


def binned_auc(scores: DataFrame, *by: str) -> DataFrame:
    """Estimate AUC from a histogram of probabilities, avoiding the sort in ``exact_auc``.

    Only pairs in the same bin can be misranked, which determines each group's ``max_error``.
    """
    score = col("score")
    log_odds = (
        when(score >= 1, _MAX_LOG_ODDS)
        .when(score > 0, log(score / (1 - score)))
        .otherwise(-_MAX_LOG_ODDS)
    )
    bins = scores.groupBy(
        *by, floor(asinh(log_odds) * _BINS_PER_UNIT).alias("level")
    ).agg(*_class_counts(), (F.min(score) < F.max(score)).alias("mixed"))
    running_window = Window.partitionBy(*by).orderBy("level")
    error_bound = _pair_fraction(when(col("mixed"), col("negatives") / 2).otherwise(0))
    return (
        bins.withColumn("negatives_so_far", F.sum("negatives").over(running_window))
        .groupBy(*by)
        .agg(*_auc_aggregates(), zeroifnull(error_bound).alias("max_error"))
    )


def approximate_auc(scores: DataFrame, *by: str, tolerance: float = 0.01) -> DataFrame:
    """Use ``binned_auc``, falling back to ``exact_auc`` where ``max_error`` exceeds ``tolerance``."""
    estimates = stage(binned_auc(scores, *by))
    accepted_estimates = estimates.where(col("max_error") <= tolerance).drop(
        "max_error"
    )
    fallback_groups = estimates.where(col("max_error") > tolerance).select(*by)
    if fallback_groups.isEmpty():
        return accepted_estimates
    return accepted_estimates.unionByName(
        exact_auc(scores.join(fallback_groups, list(by), "left_semi"), *by)
    )
