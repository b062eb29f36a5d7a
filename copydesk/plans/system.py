"""End-to-end pipelines that train, publish and serve in one run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull

from copydesk.models.bundle import ModelBundle, dictionary_path
from copydesk.models.examples import Trainer
from copydesk.operators import labels
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.metrics import accuracy_counters
from copydesk.periods import Period, require_disjoint
from copydesk.plans.publishing import publish_articles, publish_ingested
from copydesk.plans.training import train_on_collected, train_on_pages
from copydesk.sources.pages import stream_pages
from copydesk.sources.topic import FolderTopic, Topic
from copydesk.streaming.consumer import Consumer, MessageIndex
from copydesk.streaming.ingest import MessageCollector, PageLoader


def train_publish_classify(
    spark: SparkSession,
    training: Period,
    publishing: Period,
    pages_dir: str,
    output_dir: str,
    cleaner: TextCleaner,
    candidates: Sequence[Trainer],
) -> DataFrame:
    """Run the full pipeline and return published, scored and correct message counts per section.

    Stages share data only through directories under ``output_dir``, as they would as separate jobs.
    """
    require_disjoint(training, publishing)
    model_dir = f"{output_dir}/model"
    topic = FolderTopic(f"{output_dir}/topic")

    train_on_pages(spark, training, pages_dir, model_dir, cleaner, candidates)
    publish_articles(
        spark,
        publishing,
        pages_dir,
        dictionary_path(model_dir),
        topic,
        f"{output_dir}/producer",
    )
    model = ModelBundle.load(spark, model_dir)
    consumer = Consumer(
        spark, model, "model", f"{output_dir}/index", f"{output_dir}/checkpoint"
    )
    consumer.catch_up(topic.stream(spark))

    label_counts = consumer.index.records().groupBy("label").agg(*accuracy_counters())
    section_counts = labels.to_table(spark, model.dictionary).join(
        label_counts, "label", "left"
    )
    return section_counts.select(
        "section_name",
        "label",
        zeroifnull("n_seen").alias("n_published"),
        zeroifnull("n_scored").alias("n_scored"),
        zeroifnull("n_correct").alias("n_correct"),
    )


def collect_train_serve(
    spark: SparkSession,
    period: Period,
    pages_dir: str,
    live_topic: Topic,
    tables_dir: str,
    model_dir: str,
    index_dir: str,
    cleaner: TextCleaner,
    label_mapping: labels.LabelMapping,
    candidates: Sequence[Trainer],
) -> tuple[ModelBundle, MessageIndex]:
    """Ingest pages, publish one period, train on the collected messages, and score a live topic.

    Each stage reads only the previous stage's output under ``tables_dir``, restricted to the
    period's partitions. The live topic is not used for training.
    """
    articles_dir = f"{tables_dir}/articles"
    collected_dir = f"{tables_dir}/collected"
    training_topic = FolderTopic(f"{tables_dir}/topic")
    labels_path = dictionary_path(tables_dir)
    labels.write_label_mapping(spark, labels_path, label_mapping)

    PageLoader(spark, articles_dir).catch_up(stream_pages(spark, pages_dir))
    publish_ingested(
        spark,
        period,
        articles_dir,
        labels_path,
        training_topic,
        f"{tables_dir}/producer",
    )
    MessageCollector(spark, collected_dir).catch_up(training_topic.stream(spark))
    model = train_on_collected(
        spark, period, collected_dir, model_dir, cleaner, label_mapping, candidates
    )
    consumer = Consumer(spark, model, "model", index_dir, f"{tables_dir}/checkpoint")
    consumer.catch_up(live_topic.stream(spark))
    return model, consumer.index
