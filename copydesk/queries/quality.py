"""Evaluation metrics for deployed models, computed from the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from copydesk.operators import metrics, roc
from copydesk.operators.labels import with_section_names
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.tables import read_table, stream_table
from copydesk.streaming.monitoring import DeliveryMetrics, RunningAccuracy


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy and support-weighted precision, recall and F1 per deployed model."""
    return metrics.overall(_read_prediction_log(spark, data_dir), "model_name")


def class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute support, precision, recall and F1 per deployed model and section."""
    per_class_metrics = metrics.compute_class_metrics(
        _read_prediction_log(spark, data_dir), "model_name"
    )
    section_labels = read_table(spark, data_dir, "section_labels")
    return with_section_names(
        per_class_metrics, section_labels, "label", "section_name"
    ).select(
        "model_name",
        "label",
        "section_name",
        *per_class_metrics.drop("model_name", "label").columns,
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's confusion matrix of actual versus predicted sections."""
    matrix = metrics.compute_confusion_matrix(
        _read_prediction_log(spark, data_dir).where(metrics.is_scored()), "model_name"
    )
    section_labels = read_table(spark, data_dir, "section_labels")
    return with_section_names(
        with_section_names(matrix, section_labels, "label", "section_name"),
        section_labels,
    ).select(
        "model_name",
        "label",
        "prediction",
        "section_name",
        "predicted_section",
        "n_entries",
        "share",
    )


def running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative accuracy at each prediction log entry."""
    return metrics.compute_running_accuracy(
        _read_prediction_log(spark, data_dir), "entry_id"
    )


def evaluate_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact binary AUC per model from label 1's probability; labels > 0 are positive."""
    scores = roc.binary_scores(
        _read_prediction_log(spark, data_dir), get("probability", 1), "model_name"
    )
    return roc.exact_auc(scores, "model_name")


def approx_class_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the one-vs-rest AUC per model and section to within 0.01."""
    scores = roc.one_vs_rest_scores(_read_prediction_log(spark, data_dir), "model_name")
    return roc.approximate_auc(scores, "model_name", "label").where(
        col("auc").isNotNull()
    )


def accuracy_by_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each model's calibration as its accuracy in ten equal-width confidence bins."""
    return metrics.compute_calibration(
        _read_prediction_log(spark, data_dir), "model_name"
    )


def stream_running_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the full prediction log and return the final accuracy counters."""
    job = RunningAccuracy(spark, make_scratch_folder(spark, "accuracy"))
    job.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return job.read()


def stream_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log and return accuracy, precision, recall and F1 per delivery batch."""
    job = DeliveryMetrics(spark, make_scratch_folder(spark, "deliveries"))
    job.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return job.read()
