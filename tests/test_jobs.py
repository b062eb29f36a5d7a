"""End-to-end job tests run through the CLI."""

import json
import re

import numpy as np
import pytest
from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, Tokenizer

from copydesk import cli
from copydesk.models.bundle import ModelBundle, resolve_model_dir
from copydesk.models.tuning import build_param_grid
from copydesk.periods import Period
from copydesk.plans.archive import read_corpus
from copydesk.plans.training import train_on_collected
from copydesk.sinks.tables import DailyTable, VersionedTable
from copydesk.sources.topic import FolderTopic
from copydesk.sources.words import load_cleaner
from copydesk.streaming.consumer import AccuracyCounters, MessageIndex
from copydesk.streaming.forwarding import FolderIndex
from copydesk.streaming.ingest import MessageCollector, PageLoader
from copydesk.streaming.reports import RunReport
from copydesk.streaming.trends import Dashboard
from tests.support import assert_rows_equal, make_search_page, result, create_input_df

NEW_YEAR_TIMESTAMP = "2019-01-01T09:00:00Z"
TRAIN_ARGS = "--days 2018-10-3 2018-11-3 --pages {0}/pages --tables {1}"
PUBLISH_ARGS = (
    "publish --pages {0}/pages --labels {0}/model/labels.json --output {0}/report"
)
DAYS_ARGS = " --days 2018-10-1 2018-10-31"
OCTOBER = Period.parse("2018-10-1", "2018-10-31")


def assert_prunes_day_partitions(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*_day#", plan)


@pytest.fixture
def run(spark, data_dir, tmp_path):
    politics_fields = dict(
        section="Politics", headline="The votes ", bodyText="of the party"
    )
    pages = [
        make_search_page(1, [result(1, "Ausland", headline="der ", bodyText="und")]),
        make_search_page(
            2,
            [
                result(n) if n % 2 else result(n, **politics_fields)
                for n in range(11, 31)
            ],
        ),
        make_search_page(3, payload="<html>"),
        make_search_page(
            4,
            [
                result(40, published=NEW_YEAR_TIMESTAMP),
                result(41, published=NEW_YEAR_TIMESTAMP, **politics_fields),
            ],
        ),
        make_search_page(
            5,
            [
                result(42, "Food", NEW_YEAR_TIMESTAMP),
                result(43, published=NEW_YEAR_TIMESTAMP, bodyText=None),
            ],
        ),
    ]
    create_input_df(spark, "search_pages", pages).write.parquet(str(tmp_path / "pages"))
    return lambda command: cli.main(command.format(tmp_path, data_dir).split())


def test_pipeline_from_pages_to_index_and_dashboard(spark, run, tmp_path):
    run(
        "train --model {0}/model --classifier nb --test-days 2019-1-1 2019-1-1 "
        + TRAIN_ARGS
    )
    labels = json.loads((tmp_path / "model/labels.json").read_text())
    assert labels == {"Ausland": 0, "Sport": 1, "Politics": 2}
    quarantine_df = VersionedTable(spark, f"{tmp_path}/model/quarantine").read()
    assert_rows_equal(
        quarantine_df.select("fetch_id", "reason"), [(3, "bad_page"), (5, "no_body")]
    )
    with pytest.raises(FileExistsError):
        run("train --model {0}/model " + TRAIN_ARGS)

    run(PUBLISH_ARGS + " --days 2019-1-1 2019-1-1 --topic {0}/topic")
    unknown_sections_df = VersionedTable(
        spark, f"{tmp_path}/report/unknown_sections"
    ).read()
    assert_rows_equal(unknown_sections_df, [(5, 0, 42, "Food")])

    run(
        "classify --topic {0}/topic --model {0}/model --index {0}/index --checkpoint {0}/progress"
    )
    assert MessageIndex(spark, f"{tmp_path}/index").counters() == AccuracyCounters(
        2, 2, 2
    )

    run(
        "dashboard --topic {0}/topic --model {0}/model --output {0}/board --window 60 60"
    )
    dashboard = Dashboard(
        spark, f"{tmp_path}/board", ModelBundle.load(spark, f"{tmp_path}/model")
    )
    assert_rows_equal(
        dashboard.read().select("predicted_section"), [("Politics",), ("Sport",)]
    )

    run("collect --topic {0}/topic --output {0}/collected")
    assert MessageCollector(spark, f"{tmp_path}/collected").corpus().count() == 2


def test_publish_with_empty_period_newest_limit_and_unwritable_topic(
    spark, run, tmp_path
):
    (tmp_path / "model").mkdir()
    (tmp_path / "model/labels.json").write_text('{"Sport": 4, "Politics": 5}')
    topic = FolderTopic(f"{tmp_path}/topic")

    run(PUBLISH_ARGS + " --days 2019-2-1 2019-2-1 --topic {0}/topic")
    assert topic.read(spark).isEmpty()
    run(PUBLISH_ARGS + " --days 2018-1-1 2019-2-1 --topic {0}/topic --newest 1")
    assert_rows_equal(
        topic.read(spark).select("msg_value"), [(b"4||The goals of the match",)]
    )
    with pytest.raises((Py4JError, PySparkException)):
        run(
            PUBLISH_ARGS
            + " --days 2019-1-1 2019-1-1 --topic {0}/model/labels.json/below"
        )


def test_overlapping_periods_fail_fast(run, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run("run-all --output {0}/out --publish-days 2018-11-3 2018-11-4 " + TRAIN_ARGS)
    with pytest.raises(ValueError, match="overlaps"):
        run(
            "train-from-topic --days 2019-1-1 2019-1-2 --test-days 2019-1-2 2019-1-3"
            " --topic {1}/topic_messages.parquet --model {0}/out --tables {1}"
        )
    assert not (tmp_path / "out").exists()


def test_pipeline_from_pages_to_archive_and_corpus(spark, run, tmp_path):
    run("ingest --pages {0}/pages --output {0}/articles")
    assert PageLoader(spark, f"{tmp_path}/articles").articles().count() == 24

    (tmp_path / "labels.json").write_text('{"Sport": 4}')
    run("merge --pages {0}/pages --archive {0}/archive")
    corpus_cmd = (
        "corpus --archive {0}/archive --labels {0}/labels.json --output {0}/corpus"
    )
    for date_range in (
        "2018-10-1 2018-10-31",
        "2019-1-1 2019-1-1",
        "2018-10-5 2018-10-5",
    ):
        run(corpus_cmd + " --tables {1} --days " + date_range)
    assert DailyTable(spark, f"{tmp_path}/corpus", "published_day").read().count() == 11
    assert_prunes_day_partitions(read_corpus(spark, f"{tmp_path}/corpus", OCTOBER))

    train_cmd = "train-from-corpus --corpus {0}/corpus --model {0}/model"
    run(train_cmd + " --classifier svm --weighting tf" + DAYS_ARGS)
    saved_bundle = ModelBundle.load(spark, f"{tmp_path}/model")
    assert (saved_bundle.dictionary, saved_bundle.provenance["n_examples"]) == (
        {"Sport": 4},
        10,
    )
    assert saved_bundle.classifier.idf is None

    retrain_cmd = (
        "retrain --archive {0}/archive --model {0}/model" + DAYS_ARGS + " --output {0}/"
    )
    run(retrain_cmd + "better")
    run(retrain_cmd + "no_better")
    assert resolve_model_dir(spark, f"{tmp_path}/model") == f"{tmp_path}/better"
    promoted_bundle = ModelBundle.load(spark, f"{tmp_path}/model")
    assert promoted_bundle.dictionary == {"Sport": 4, "Ausland": 5, "Politics": 6}

    (tmp_path / "labels.json").write_text('{"Sport": 0}')
    with pytest.raises(ValueError, match="differently"):
        run(corpus_cmd + " --tables {1}" + DAYS_ARGS)


def test_training_on_collected_messages_matches_training_on_topic(
    spark, run, data_dir, tmp_path
):
    (tmp_path / "labels.json").write_text('{"Sport": 4, "Politics": 9}')
    run("ingest --pages {0}/pages --output {0}/articles")
    publish_cmd = (
        "publish --articles {0}/articles --labels {0}/labels.json --output {0}/report"
    )
    run(publish_cmd + " --days 2018-1-1 2019-2-1 --topic {0}/topic")
    run("collect --topic {0}/topic --output {0}/collected")
    assert_prunes_day_partitions(
        PageLoader(spark, f"{tmp_path}/articles").articles(OCTOBER)
    )
    assert_prunes_day_partitions(
        MessageCollector(spark, f"{tmp_path}/collected").corpus(OCTOBER)
    )

    run("train-from-topic --topic {0}/topic --model {0}/raw --tables {1}" + DAYS_ARGS)
    paths = (f"{tmp_path}/collected", f"{tmp_path}/stored")
    candidates = build_param_grid("nb", "tfidf")[-1:]
    collected_bundle = train_on_collected(
        spark, OCTOBER, *paths, load_cleaner(spark, data_dir), {}, candidates
    )
    topic_bundle = ModelBundle.load(spark, f"{tmp_path}/raw")
    assert np.array_equal(
        collected_bundle.classifier.count_weights, topic_bundle.classifier.count_weights
    )


def test_learned_model_supports_serving_reporting_forwarding_and_reset(
    spark, run, tmp_path, capsys
):
    (tmp_path / "model").mkdir()
    (tmp_path / "model/labels.json").write_text('{"Sport": 4, "Politics": 9}')
    run(PUBLISH_ARGS + " --days 2018-1-1 2019-2-1 --topic {0}/topic")
    run("learn --topic {0}/topic --tables {1} --output {0}/learned")
    classify_cmd = (
        "classify --topic {0}/topic --model {0}/learned --index {0}/index --reset"
        " --checkpoint {0}/progress --forward-folder {0}/outside"
    )
    run(classify_cmd + " --report-to {0}/quality")
    documents = FolderIndex(spark, f"{tmp_path}/outside").read().collect()
    assert len(documents) == 22
    for row in documents:
        assert (
            dict(zip(row.probability_labels, row.probability))[row.prediction]
            == row.confidence
        )
    report = RunReport(
        spark, f"{tmp_path}/quality", MessageIndex(spark, f"{tmp_path}/index"), {}
    )
    hourly_metrics_df = report.by_hour().select(
        "n_scored", "weighted_precision", "weighted_recall"
    )
    assert_rows_equal(hourly_metrics_df, [(20, 1.0, 1.0), (2, 1.0, 1.0)])

    run(classify_cmd + " --test-days 2019-1-1 2019-1-1")
    assert_rows_equal(
        FolderIndex(spark, f"{tmp_path}/outside").read().select("run_no"), [(2,), (2,)]
    )
    run("report --index {0}/index --labels {0}/model/labels.json --output {0}/quality")
    assert "Politics" in capsys.readouterr().out


def test_imports_model_from_table(spark, run, tmp_path):
    run("import-model --tables {1} --name nb --model {0}/model")
    bundle = ModelBundle.load(spark, f"{tmp_path}/model")
    assert sorted(bundle.dictionary.values()) == bundle.classifier.labels


def test_imports_and_serves_mllib_pipeline(spark, run, tmp_path):
    examples = [("goals match", 0), ("votes party", 1)]
    train_df = spark.createDataFrame(examples, "cleaned_text string, label int")
    stages = [
        Tokenizer(inputCol="cleaned_text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=100),
        NaiveBayes(),
    ]
    Pipeline(stages=stages).fit(train_df).save(f"{tmp_path}/mllib")
    (tmp_path / "labels.json").write_text('{"Sport": 0, "Politics": 1}')

    source_args = "--pipeline {0}/mllib --labels {0}/labels.json --tables {1}"
    run("import-pipeline --model {0}/model " + source_args)
    run(PUBLISH_ARGS + " --days 2019-1-1 2019-1-1 --topic {0}/topic")
    run(
        "classify --topic {0}/topic --model {0}/model --index {0}/index --checkpoint {0}/progress"
    )
    assert MessageIndex(spark, f"{tmp_path}/index").counters() == AccuracyCounters(
        2, 2, 2
    )


@pytest.mark.parametrize("report", ["accuracy", "trends"])
def test_monitor_prints_report(run, capsys, report):
    run("monitor --tables {1} --output {0}/monitor --report " + report)
    assert "n_correct" in capsys.readouterr().out


def test_saves_query_result_as_parquet(spark, run, tmp_path):
    run("query overall_metrics --tables {1} --save {0}/metrics")
    assert "weighted_f1" in spark.read.parquet(f"{tmp_path}/metrics").columns
