"""Grouped classification metrics for DataFrames with ``label`` and ``prediction`` columns.

Classes may be numbers or names. Functions that take ``weight`` also accept confusion matrix counts,
so streaming jobs can store aggregates instead of individual rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    floor,
    inline,
    least,
    lit,
    posexplode,
    size,
    try_divide,
    when,
)

from copydesk.operators.ordered import with_running_totals
from copydesk.sinks.scratch import stage

NUM_CONFIDENCE_BANDS = 10


def is_scored() -> Column:
    return col("label").isNotNull() & col("prediction").isNotNull()


def is_correct() -> Column:
    """Return whether the prediction equals the label; false if either is null."""
    return coalesce(col("label") == col("prediction"), lit(False))


def correctness_score() -> Column:
    """Return the ``score`` of a prediction document: 1.0 if correct, else 0.0."""
    return is_correct().cast("double").alias("score")


def _safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def compute_confusion_matrix(df: DataFrame, *by: str) -> DataFrame:
    """Count ``n_entries`` per group, label and prediction, with their ``share`` of the label total."""
    counts = df.groupBy(*by, "label", "prediction").agg(count("*").alias("n_entries"))
    label_total = F.sum("n_entries").over(Window.partitionBy(*by, "label"))
    return counts.withColumn("share", col("n_entries") / label_total)


def compute_class_metrics(
    df: DataFrame, *by: str, weight: str | None = None
) -> DataFrame:
    """Compute support, precision, recall and F1 for each actual or predicted class in a group."""
    row_weight = col(weight) if weight else lit(1)
    # Every row is counted twice: first under its label, then under its prediction.
    roles = posexplode(array("label", "prediction")).alias("_role", "_class")
    is_label = col("_role") == 0

    def weighted_count(condition: Column) -> Column:
        return F.sum(when(condition, row_weight).otherwise(0))

    counts = (
        df.where(is_scored())
        .select("*", roles)
        .groupBy(*by, "_class")
        .agg(
            weighted_count(is_label).alias("support"),
            weighted_count(~is_label).alias("n_predicted"),
            weighted_count(is_label & is_correct()).alias("n_correct"),
        )
    )
    return counts.withColumnRenamed("_class", "label").withColumns(
        {
            "precision": _safe_divide("n_correct", "n_predicted"),
            "recall": _safe_divide("n_correct", "support"),
            "f1": _safe_divide(
                2 * col("n_correct"), col("support") + col("n_predicted")
            ),
        }
    )


def overall(df: DataFrame, *by: str, weight: str | None = None) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per group with scored rows."""
    n_scored = F.sum("support")
    weighted_metrics = [
        try_divide(F.sum(col(name) * col("support")), n_scored).alias(
            f"weighted_{name}"
        )
        for name in ("precision", "recall", "f1")
    ]
    return (
        compute_class_metrics(df, *by, weight=weight)
        .groupBy(*by)
        .agg(
            n_scored.alias("n_scored"),
            F.sum("n_correct").alias("n_correct"),
            try_divide(F.sum("n_correct"), n_scored).alias("accuracy"),
            *weighted_metrics,
        )
    )


def compare_models(df: DataFrame) -> DataFrame:
    """Compute ``overall`` per ``model_name`` and count the rows only that model predicts correctly.

    Each input row has a ``label`` and ``predictions``, an array of ``(model_name, prediction)``.
    """
    n_correct_models = size(
        F.filter("predictions", lambda entry: entry["prediction"] == col("label"))
    )
    counts = stage(
        df.withColumn("_one_right", n_correct_models == 1)
        .select("label", "_one_right", inline("predictions"))
        .groupBy("model_name", "label", "prediction", "_one_right")
        .agg(count("*").alias("_n"))
    )
    n_only_correct = when(col("_one_right") & is_correct(), col("_n")).otherwise(0)
    only_correct_df = counts.groupBy("model_name").agg(
        F.sum(n_only_correct).alias("n_only_correct")
    )
    return overall(counts, "model_name", weight="_n").join(
        only_correct_df, "model_name"
    )


def compute_calibration(df: DataFrame, *by: str) -> DataFrame:
    """Compute accuracy per ``band`` of confidence, the highest ``probability`` value in [0, 1]."""
    valid_probabilities = F.filter("probability", lambda value: value.between(0, 1))
    confidence = col("confidence")
    band = least(
        floor(confidence * NUM_CONFIDENCE_BANDS), lit(NUM_CONFIDENCE_BANDS - 1)
    )
    return (
        df.where(is_scored())
        .withColumn("confidence", array_max(valid_probabilities))
        .where(confidence.isNotNull())
        .groupBy(*by, band.cast("int").alias("band"))
        .agg(
            count("*").alias("n_entries"),
            count_if(is_correct()).alias("n_correct"),
            (count_if(is_correct()) / count("*")).alias("accuracy"),
            avg(confidence).alias("mean_confidence"),
        )
    )


def _counter_conditions() -> dict[str, Column]:
    return {
        "n_seen": lit(True),
        "n_scored": col("prediction").isNotNull(),
        "n_correct": is_correct(),
    }


def accuracy_counters() -> list[Column]:
    """Return aggregate expressions for ``n_seen``, ``n_scored`` and ``n_correct``."""
    return [
        count_if(condition).alias(name)
        for name, condition in _counter_conditions().items()
    ]


def with_accuracies(counters: DataFrame) -> DataFrame:
    """Add accuracy over all messages (unscored ones count as incorrect) and over scored ones only."""
    return counters.withColumns(
        {
            "accuracy_seen": try_divide("n_correct", "n_seen"),
            "accuracy_scored": try_divide("n_correct", "n_scored"),
        }
    )


def compute_running_accuracy(df: DataFrame, order_col: str) -> DataFrame:
    """Compute cumulative counters and accuracies per row, ordered by the unique ``order_col``."""
    flags = df.select(
        order_col,
        *(flag.cast("int").alias(name) for name, flag in _counter_conditions().items()),
    )
    return with_accuracies(
        with_running_totals(
            flags, [order_col], sums={n: col(n) for n in _counter_conditions()}
        )
    )
