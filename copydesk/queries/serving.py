"""Serving queries that run inference with saved models and maintain prediction indexes."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from copydesk.models.examples import predict_with_models
from copydesk.models.linear import load_model, load_models
from copydesk.operators.labels import label_to_section, with_known_label
from copydesk.operators.metrics import compare_models
from copydesk.plans.export import export_documents
from copydesk.queries.inputs import (
    load_archive_texts,
    load_saved_model,
    load_stored_label_mapping,
)
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.tables import read_table, stream_table
from copydesk.sources.words import load_cleaner
from copydesk.streaming.consumer import Consumer
from copydesk.streaming.drill import crash_and_resume
from copydesk.streaming.monitoring import ArticleIndex


def score_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each English article's section and confidence with the saved logistic regression."""
    model = load_saved_model(spark, data_dir, "lr")
    texts = load_archive_texts(spark, data_dir, "section_name")
    predictions = model.classifier.predict(model.cleaner.clean(texts))
    section = label_to_section(load_stored_label_mapping(spark, data_dir), "prediction")
    return predictions.select(
        "article_id",
        "section_name",
        "prediction",
        section.alias("predicted_section"),
        "confidence",
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all saved models on the same archived articles to help select one for serving."""
    models = load_models(read_table(spark, data_dir, "saved_models"))
    texts = load_archive_texts(spark, data_dir, "section_name")
    labelled = with_known_label(texts, load_stored_label_mapping(spark, data_dir))
    predictions = predict_with_models(
        load_cleaner(spark, data_dir).clean(labelled), models
    )
    return compare_models(predictions).select(
        "model_name",
        "n_scored",
        "n_correct",
        "n_only_correct",
        "accuracy",
        "weighted_precision",
        "weighted_f1",
    )


def prediction_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the logged predictions as JSON lines for a search index, and read them back."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    return export_documents(
        prediction_log, f"{make_scratch_folder(spark, 'export')}/documents"
    )


def index_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log into an index, upserting the latest document per article."""
    index = ArticleIndex(spark, make_scratch_folder(spark, "index"))
    index.catch_up(stream_table(spark, data_dir, "prediction_log"))
    return index.read().select(
        "entry_id",
        "article_id",
        "model_name",
        "event_ts",
        "label",
        "prediction",
        "score",
    )


def stream_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the full topic with the saved logistic regression and return indexed documents."""
    scratch_dir = make_scratch_folder(spark, "consumer")
    model = load_saved_model(spark, data_dir, "lr")
    consumer = Consumer(
        spark, model, "lr", f"{scratch_dir}/index", f"{scratch_dir}/checkpoint"
    )
    consumer.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return consumer.index.documents().drop(
        "model_name", "probability", "probability_labels"
    )


def stream_classify_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash and restart the consumer mid-stream, then return per-message outcomes and totals."""
    index = crash_and_resume(
        read_table(spark, data_dir, "topic_messages"),
        load_saved_model(spark, data_dir, "lr"),
        "lr",
        make_scratch_folder(spark, "drill"),
    )
    counters = index.counters()
    return index.records().select(
        "message_id",
        "outcome",
        "prediction",
        lit(counters.n_seen).cast("bigint").alias("total_seen"),
        lit(counters.n_correct).cast("bigint").alias("total_correct"),
    )


def reindex_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the topic with logistic regression, reindex with naive Bayes and compare results."""
    scratch_dir = make_scratch_folder(spark, "consumer")
    consumer_paths = f"{scratch_dir}/index", f"{scratch_dir}/checkpoint"
    topic = stream_table(spark, data_dir, "topic_messages")
    lr_model = load_saved_model(spark, data_dir, "lr")
    saved_models = read_table(spark, data_dir, "saved_models")
    nb_model = replace(lr_model, classifier=load_model(saved_models, "nb"))

    lr_consumer = Consumer(spark, lr_model, "lr", *consumer_paths)
    lr_consumer.catch_up(topic)
    previous_predictions = lr_consumer.index.documents().select(
        "message_id", col("prediction").alias("previous_prediction")
    )
    nb_consumer = Consumer(spark, nb_model, "nb", *consumer_paths)
    nb_consumer.reset()
    nb_consumer.catch_up(topic)
    return (
        nb_consumer.index.documents()
        .select("message_id", "model_name", "prediction", "confidence")
        .join(previous_predictions, "message_id", "left")
        .withColumn("changed", col("prediction") != col("previous_prediction"))
    )
