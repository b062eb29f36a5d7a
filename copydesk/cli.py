"""Command-line interface. Run with ``python -m copydesk <command>`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, time, timezone
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from copydesk.models.bundle import ModelBundle, resolve_model_dir
from copydesk.models.imported import ImportedPipeline
from copydesk.models.linear import load_model
from copydesk.models.naive_bayes import NaiveBayes
from copydesk.models.tuning import GRIDS, METRICS, WEIGHTINGS, build_param_grid
from copydesk.operators import metrics
from copydesk.operators.labels import read_label_mapping
from copydesk.periods import Period, parse_day, require_disjoint
from copydesk.plans.archive import (
    prepare_corpus,
    read_archive,
    read_corpus,
    update_archive,
)
from copydesk.plans.publishing import publish_articles, publish_ingested
from copydesk.plans.retraining import retrain_and_promote
from copydesk.plans.system import collect_train_serve, train_publish_classify
from copydesk.plans.training import (
    train_on_collected,
    train_on_corpus,
    train_on_messages,
    train_on_pages,
)
from copydesk.queries.catalog import all_queries
from copydesk.queries.inputs import load_stored_label_mapping
from copydesk.session import build_session
from copydesk.sources.pages import read_pages, stream_pages
from copydesk.sources.tables import SCHEMAS, read_table, stream_table
from copydesk.sources.topic import open_topic
from copydesk.sources.words import load_cleaner
from copydesk.streaming.consumer import Consumer, MessageIndex
from copydesk.streaming.forwarding import ConnectorIndex, FolderIndex, OutsideIndex
from copydesk.streaming.handover import HandoverConsumer
from copydesk.streaming.ingest import MessageCollector, PageLoader
from copydesk.streaming.job import StreamJob
from copydesk.streaming.learning import OnlineNaiveBayes
from copydesk.streaming.monitoring import ArticleIndex, DeliveryMetrics, RunningAccuracy
from copydesk.streaming.reports import RunReport, make_report_callback
from copydesk.streaming.trends import (
    FinalizedWindowCounts,
    Dashboard,
    SectionTrends,
    TagClouds,
)
from copydesk.streaming.windows import SlidingWindows

Arguments = argparse.Namespace


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load landing search pages into an article table by day."""
    pages = stream_pages(spark, args.pages)
    PageLoader(spark, args.output).start(pages, args.every).awaitTermination()


def merge(spark: SparkSession, args: Arguments) -> None:
    """Upsert the articles of landed search pages into the archive."""
    seed = (
        spark.read.schema(SCHEMAS["news_articles"]).parquet(args.seed)
        if args.seed
        else None
    )
    merged = update_archive(read_pages(spark, args.pages), args.archive, seed)
    merged.groupBy("action").count().show()


def corpus(spark: SparkSession, args: Arguments) -> None:
    """Store a period of the archive as a labelled, cleaned corpus."""
    prepare_corpus(
        read_archive(spark, args.archive, Period(*args.days)),
        read_label_mapping(spark, args.labels),
        load_cleaner(spark, args.tables),
        Period(*args.days),
        args.output,
    )


def train(spark: SparkSession, args: Arguments) -> None:
    """Tune and save a section classifier from landed search pages."""
    test_period = Period(*args.test_days) if args.test_days else None
    predictions = train_on_pages(
        spark,
        Period(*args.days),
        args.pages,
        args.model,
        load_cleaner(spark, args.tables),
        build_param_grid(args.classifier, args.weighting),
        args.metric,
        test_period,
    )
    if test_period:
        eval_df = predictions.select("section_name", "predicted_section").toDF(
            "label", "prediction"
        )
        metrics.overall(eval_df).show()


def train_from_topic(spark: SparkSession, args: Arguments) -> None:
    """Save a TF-IDF naive Bayes classifier of a topic's messages, and test it on later ones."""
    train_period = Period(*args.days)
    predictions = train_on_messages(
        spark,
        train_period,
        Period(*args.test_days) if args.test_days else train_period.afterwards(),
        open_topic(args.topic),
        args.model,
        load_cleaner(spark, args.tables),
        NaiveBayes(use_idf=True),
    )
    metrics.overall(predictions).show()


def train_from_collected(spark: SparkSession, args: Arguments) -> None:
    """Tune and save a classifier from some days of the collected messages."""
    train_on_collected(
        spark,
        Period(*args.days),
        args.collected,
        args.model,
        load_cleaner(spark, args.tables),
        read_label_mapping(spark, args.labels),
        build_param_grid(args.classifier, args.weighting),
        args.metric,
    )


def train_from_corpus(spark: SparkSession, args: Arguments) -> None:
    """Tune and save a classifier from some days of the stored, cleaned corpus."""
    train_period = Period(*args.days)
    param_grid = build_param_grid(args.classifier, args.weighting)
    if args.test_days:
        require_disjoint(train_period, Period(*args.test_days))
    model = train_on_corpus(
        spark, train_period, args.corpus, args.model, param_grid, args.metric
    )
    if args.test_days:
        test_df = read_corpus(spark, args.corpus, Period(*args.test_days))
        metrics.overall(model.classifier.predict(test_df)).show()


def retrain(spark: SparkSession, args: Arguments) -> None:
    """Train naive Bayes on newer articles, and serve it from now on if it beats the model."""
    train_period = Period(*args.days)
    test_period = (
        Period(*args.test_days) if args.test_days else train_period.afterwards()
    )
    articles = read_archive(spark, args.archive, train_period).union(
        read_archive(spark, args.archive, test_period)
    )
    trainer = NaiveBayes(use_idf=args.weighting == "tfidf")
    result = retrain_and_promote(
        articles, train_period, test_period, args.model, args.output, trainer
    )
    result.show(args.rows, truncate=False)


def import_model(spark: SparkSession, args: Arguments) -> None:
    """Save a model of the table saved_models as a model folder that can be served."""
    ModelBundle(
        load_model(read_table(spark, args.tables, "saved_models"), args.name),
        load_cleaner(spark, args.tables),
        load_stored_label_mapping(spark, args.tables),
    ).save(spark, args.model)


def import_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Save a fitted MLlib pipeline over cleaned_text as a model folder that can be served."""
    ModelBundle(
        ImportedPipeline.load(spark, args.pipeline),
        load_cleaner(spark, args.tables),
        read_label_mapping(spark, args.labels),
    ).save(spark, args.model)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Send a period's fetched articles to the topic as labelled messages."""
    topic = open_topic(args.topic)
    publish_fn = publish_articles if args.pages else publish_ingested
    source = args.pages or args.articles
    dropped = publish_fn(
        spark, Period(*args.days), source, args.labels, topic, args.output, args.newest
    )
    print(f"dropped {dropped.count()} articles of unknown sections")


def collect(spark: SparkSession, args: Arguments) -> None:
    """Store the topic's messages as a corpus by day."""
    messages = open_topic(args.topic).stream(spark)
    MessageCollector(spark, args.output).start(messages, args.every).awaitTermination()


def _get_external_index(spark: SparkSession, args: Arguments) -> OutsideIndex | None:
    if args.forward_format:
        return ConnectorIndex(args.forward_format, dict(args.forward_option))
    return FolderIndex(spark, args.forward_folder) if args.forward_folder else None


def _load_model_with_name(spark: SparkSession, path: str) -> tuple[ModelBundle, str]:
    model_dir = resolve_model_dir(spark, path)
    return ModelBundle.load(spark, model_dir), PurePosixPath(model_dir).name


def classify(spark: SparkSession, args: Arguments) -> None:
    """Classify the topic's messages with a saved model and index the predictions."""
    model, model_name = _load_model_with_name(spark, args.model)
    report_callback = (
        make_report_callback(spark, args.report_to, model.dictionary)
        if args.report_to
        else None
    )
    external_index = _get_external_index(spark, args)
    consumer = Consumer(
        spark,
        model,
        model_name,
        args.index,
        args.checkpoint,
        report_callback,
        external_index,
    )
    if args.reset:
        consumer.reset()
    messages = open_topic(args.topic).stream(spark)
    if args.test_days:
        messages = messages.where(Period(*args.test_days).contains("event_ts"))
    consumer.start(messages, args.every).awaitTermination()
    _print_accuracy(consumer.index)


def report(spark: SparkSession, args: Arguments) -> None:
    """Show accuracy, precision and recall per hour and section of what the consumer has stored."""
    index = MessageIndex(spark, args.index)
    run_report = RunReport(
        spark, args.output, index, read_label_mapping(spark, args.labels)
    )
    run_report.catch_up()
    run_report.by_hour().orderBy("batch_start").show(args.rows)
    run_report.by_section().orderBy("label").show(args.rows, truncate=False)


def handover(spark: SparkSession, args: Arguments) -> None:
    """Classify the topic while learning from it, and serve the learned model from some day on."""
    cutover_time = datetime.combine(args.day, time.min, timezone.utc)
    consumer = HandoverConsumer(
        spark,
        *_load_model_with_name(spark, args.model),
        args.index,
        args.checkpoint,
        args.output,
        cutover_time,
    )
    consumer.start(open_topic(args.topic).stream(spark), args.every).awaitTermination()


def dashboard(spark: SparkSession, args: Arguments) -> None:
    """Keep article counts and tag clouds per sliding window and predicted section."""
    job = Dashboard(
        spark,
        args.output,
        ModelBundle.load(spark, args.model),
        SlidingWindows(*args.window),
    )
    job.start(open_topic(args.topic).stream(spark), args.every).awaitTermination()


def learn(spark: SparkSession, args: Arguments) -> None:
    """Keep a naive Bayes model current from the topic's labelled messages, ready to be served."""
    label_mapping = load_stored_label_mapping(spark, args.tables)
    job = OnlineNaiveBayes(
        spark, args.output, load_cleaner(spark, args.tables), label_mapping
    )
    job.start(open_topic(args.topic).stream(spark), args.every).awaitTermination()


_MONITORS: dict[str, Callable[[SparkSession, Arguments], StreamJob]] = {
    "accuracy": lambda spark, args: RunningAccuracy(spark, args.output),
    "deliveries": lambda spark, args: DeliveryMetrics(spark, args.output),
    "articles": lambda spark, args: ArticleIndex(spark, args.output),
    "clouds": lambda spark, args: TagClouds(
        spark, args.output, SlidingWindows(*args.window)
    ),
    "trends": lambda spark, args: SectionTrends(
        spark,
        args.output,
        load_stored_label_mapping(spark, args.tables),
        SlidingWindows(*args.window),
        args.lateness,
    ),
    "closed-trends": lambda spark, args: FinalizedWindowCounts(
        spark, args.output, SlidingWindows(*args.window), args.lateness or "10 minutes"
    ),
}


def monitor(spark: SparkSession, args: Arguments) -> None:
    """Follow the prediction log and keep one of the live reports on it current."""
    job = _MONITORS[args.report](spark, args)
    job.start(
        stream_table(spark, args.tables, "prediction_log"), args.every
    ).awaitTermination()
    job.read().show(args.rows, truncate=60)


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Train, publish a later period and classify it, in one run."""
    train_publish_classify(
        spark,
        Period(*args.days),
        Period(*args.publish_days),
        args.pages,
        args.output,
        load_cleaner(spark, args.tables),
        build_param_grid(args.classifier, args.weighting),
    ).orderBy("label").show(args.rows, truncate=False)


def run_stored(spark: SparkSession, args: Arguments) -> None:
    """Ingest, publish, collect and train by way of stored tables, then classify a topic."""
    _, index = collect_train_serve(
        spark,
        Period(*args.days),
        args.pages,
        open_topic(args.topic),
        args.output,
        args.model,
        args.index,
        load_cleaner(spark, args.tables),
        load_stored_label_mapping(spark, args.tables),
        build_param_grid(args.classifier, args.weighting),
    )
    _print_accuracy(index)


def _print_accuracy(index: MessageIndex) -> None:
    counters = index.counters()
    print(
        f"{counters.n_correct} of {counters.n_seen} messages were classified correctly"
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a ready-made query over a folder of tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=60)


def _date_range_option(help_text: str, required: bool = True) -> dict:
    return dict(
        nargs=2,
        type=parse_day,
        metavar=("FROM", "TO"),
        required=required,
        help=help_text,
    )


def _key_value_option(help_text: str) -> dict:
    def parse_key_value(text: str) -> tuple[str, str]:
        key, value = text.split("=", 1)
        return key, value

    return dict(
        action="append",
        default=[],
        type=parse_key_value,
        metavar="KEY=VALUE",
        help=help_text,
    )


_OPTIONS = {
    "days": _date_range_option("first and last UTC day, such as 2018-10-3 2018-11-3"),
    "test-days": _date_range_option(
        "other days to measure the model on", required=False
    ),
    "publish-days": _date_range_option("other days to publish and classify"),
    "pages": dict(required=True, help="Parquet file or folder of landed search pages"),
    "day": dict(
        required=True, type=parse_day, help="first UTC day of the learned model"
    ),
    "articles": dict(required=True, help="folder that ingest has written"),
    "collected": dict(required=True, help="folder that collect has written"),
    "corpus": dict(required=True, help="folder that corpus has written"),
    "tables": dict(
        required=True, help="folder of the input tables, such as the word tables"
    ),
    "archive": dict(required=True, help="folder of the article archive"),
    "seed": dict(help="Parquet table of articles from which a new archive starts"),
    "model": dict(required=True, help="folder of the saved model"),
    "name": dict(required=True, help="name of the model in the table"),
    "pipeline": dict(required=True, help="folder of a saved MLlib PipelineModel"),
    "labels": dict(
        required=True, help="label dictionary, such as a model's labels.json"
    ),
    "topic": dict(
        required=True, help="kafka://host:port/name, or a folder in its place"
    ),
    "index": dict(required=True, help="folder of the prediction index"),
    "checkpoint": dict(
        required=True, help="folder in which the stream records its progress"
    ),
    "output": dict(required=True, help="folder for what the job writes"),
    "save": dict(
        help="write the result to this new Parquet folder instead of showing it"
    ),
    "classifier": dict(
        choices=GRIDS, default="lr", help="kind of classifier (default: lr)"
    ),
    "weighting": dict(
        choices=WEIGHTINGS, help="raw counts or TF-IDF (default: tfidf for svm only)"
    ),
    "metric": dict(choices=METRICS, default=METRICS[0], help="what tuning maximizes"),
    "newest": dict(type=int, help="publish only this many of the newest articles"),
    "every": dict(
        help='keep running, with a batch every "30 seconds" say (default: catch up)'
    ),
    "reset": dict(
        action="store_true", help="empty the indexes and read the topic from its start"
    ),
    "report-to": dict(help="folder in which to keep the quality report current"),
    "forward-folder": dict(help="folder that stands in for an outside search index"),
    "forward-format": dict(
        help="Spark data source, such as a search engine's, to copy to"
    ),
    "forward-option": _key_value_option("an option of that data source"),
    "report": dict(required=True, choices=_MONITORS, help="which report to keep"),
    "window": dict(
        nargs=2, type=int, default=[60, 15], metavar="MINUTES", help="length and slide"
    ),
    "lateness": dict(
        help='how long trend windows wait for late rows, such as "2 days"'
    ),
    "conf": _key_value_option("a Spark setting, in place of the library's default"),
    "rows": dict(type=int, default=50, help="number of rows to show"),
}
_COMMANDS: dict[Callable[[SparkSession, Arguments], None], str] = {
    ingest: "pages output every",
    merge: "pages archive seed",
    corpus: "days archive labels tables output",
    train: "days pages model tables classifier weighting metric test-days",
    train_from_corpus: "days corpus model classifier weighting metric test-days",
    train_from_collected: "days collected model tables labels classifier weighting metric",
    train_from_topic: "days topic model tables test-days",
    retrain: "days archive model output test-days weighting rows",
    import_model: "tables name model",
    import_pipeline: "pipeline labels tables model",
    publish: "days pages|articles labels topic output newest",
    collect: "topic output every",
    classify: "topic model index checkpoint every reset test-days report-to"
    " forward-folder forward-format forward-option",
    report: "index labels output rows",
    handover: "topic model index checkpoint output day every",
    dashboard: "topic model output window every",
    learn: "topic tables output every",
    monitor: "report tables output window lateness every rows",
    run_all: "days publish-days pages tables output classifier weighting rows",
    run_stored: "days pages topic tables output model index classifier weighting",
    query: "tables save rows",
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "copydesk", description="Classify news and track its trends."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for option in [*options.split(), "conf"]:
            if "|" in option:
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                for name in option.split("|"):
                    exclusive_group.add_argument(
                        f"--{name}", **_OPTIONS[name] | {"required": False}
                    )
            else:
                subparser.add_argument(f"--{option}", **_OPTIONS[option])

    queries = all_queries()
    subparsers.choices["query"].add_argument("name", choices=queries, metavar="name")
    subparsers.choices["query"].epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {inspect.getdoc(query_fn)}"
        for name, query_fn in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("copydesk").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession() or build_session(settings=dict(args.conf)), args
    )
