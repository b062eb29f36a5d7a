"""Streaming jobs restarted between batches must produce the same output as an uninterrupted run."""

import json
from collections import Counter
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from copydesk.queries import (
    ingest_sql,
    lifecycle_sql,
    quality_sql,
    serving_sql,
    training_sql,
    trends_sql,
)
from copydesk.queries.inputs import load_saved_model, load_stored_label_mapping
from copydesk.sinks.commits import CommitLog
from copydesk.sources.tables import SCHEMAS, stream_parquet, table_path
from copydesk.streaming.consumer import Consumer, AccuracyCounters
from copydesk.streaming.drill import crash_and_resume
from copydesk.streaming.forwarding import ConnectorIndex, FolderIndex
from copydesk.streaming.handover import HandoverConsumer
from copydesk.streaming.ingest import MessageCollector, PageLoader
from copydesk.streaming.learning import OnlineNaiveBayes
from copydesk.streaming.monitoring import ArticleIndex, DeliveryMetrics, RunningAccuracy
from copydesk.streaming.reports import RunReport
from copydesk.streaming.trends import (
    FinalizedWindowCounts,
    Dashboard,
    SectionTrends,
    TagClouds,
)
from copydesk.streaming.windows import SlidingWindows
from tests.support import (
    assert_rows_equal,
    at,
    connect_duckdb,
    collect_sorted_rows,
    create_input_df,
)

REJECTED_MESSAGES_SQL = f"SELECT message_id, reason FROM ({ingest_sql.WIRE_DECODE}) WHERE reason IS NOT NULL"


class LandingZone:
    """A streaming source directory that receives an input table one Parquet file at a time."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = folder
        self._name = name
        folder.mkdir()

    def land(self, batch):
        pq.write_table(
            batch, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )
        return self.stream()

    def stream(self):
        return stream_parquet(self._spark, str(self._folder), SCHEMAS[self._name], 1)


def split_table_randomly(data_dir, name, n_batches=3):
    table = pq.read_table(table_path(data_dir, name))
    permutation = np.random.default_rng(6).permutation(table.num_rows)
    return [table.take(indices) for indices in np.array_split(permutation, n_batches)]


@pytest.fixture
def run_interrupted(spark, small_data_dir, tmp_path, monkeypatch):
    """Run a job on three out-of-order batches, crashing after each new commit in the second."""
    original_write = CommitLog.write

    def write_and_crash(commit_log, name, *args, **kwargs):
        is_new = name not in commit_log
        original_write(commit_log, name, *args, **kwargs)
        if is_new:
            raise OSError("crash made up for the test")

    def run(make_job, name, writes_per_batch=0):
        landing = LandingZone(spark, tmp_path / "landing", name)
        job_dir = str(tmp_path / "job")
        first_batch, second_batch, third_batch = split_table_randomly(
            small_data_dir, name
        )
        make_job(spark, job_dir).catch_up(landing.land(first_batch))
        landing.land(second_batch)
        with monkeypatch.context() as patch:
            patch.setattr(CommitLog, "write", write_and_crash)
            for _ in range(writes_per_batch):
                with pytest.raises(StreamingQueryException, match="made up"):
                    make_job(spark, job_dir).catch_up(landing.stream())
        make_job(spark, job_dir).catch_up(landing.land(third_batch))
        return make_job(spark, job_dir)

    return run


@pytest.fixture
def assert_as_stated(small_data_dir):
    def assert_matches_sql(actual_df, reference_sql):
        expected = connect_duckdb(small_data_dir).sql(reference_sql).to_arrow_table()
        assert expected.num_rows > 0
        assert_rows_equal(actual_df.select(*expected.column_names), expected)

    return assert_matches_sql


@pytest.fixture(scope="module")
def model(spark, small_data_dir):
    saved_model = load_saved_model(spark, small_data_dir, "lr")
    return replace(
        saved_model, dictionary=load_stored_label_mapping(spark, small_data_dir)
    )


def test_page_loader(run_interrupted, assert_as_stated):
    loader = run_interrupted(PageLoader, "search_pages")
    scanned_sql = ingest_sql.SCAN_ARTICLE_PAGES
    rejected_sql = ingest_sql.VALIDATE_PAGE_RESULTS
    valid_sql = f"FROM ({scanned_sql}) ANTI JOIN ({rejected_sql}) USING (fetch_id, pos)"
    assert_as_stated(loader.articles(), valid_sql)
    assert_as_stated(loader.quarantine(), rejected_sql)


def test_message_collector(run_interrupted, assert_as_stated):
    collector = run_interrupted(MessageCollector, "topic_messages")
    valid_sql = f"SELECT * EXCLUDE (reason) FROM ({ingest_sql.WIRE_DECODE}) WHERE reason IS NULL"
    assert_as_stated(collector.corpus(), valid_sql)
    assert_as_stated(collector.quarantine(), REJECTED_MESSAGES_SQL)


@pytest.mark.parametrize(
    ("job", "writes_per_batch", "statement"),
    [
        (RunningAccuracy, 1, quality_sql.STREAM_RUNNING_ACCURACY),
        (DeliveryMetrics, 2, quality_sql.STREAM_BATCH_METRICS),
        (ArticleIndex, 1, serving_sql.INDEX_PREDICTIONS),
        (TagClouds, 2, trends_sql.STREAM_TAG_CLOUD),
    ],
    ids=["accuracy", "deliveries", "index", "clouds"],
)
def test_prediction_log_jobs(
    run_interrupted, assert_as_stated, job, writes_per_batch, statement
):
    assert_as_stated(
        run_interrupted(job, "prediction_log", writes_per_batch).read(), statement
    )


def test_section_trends(run_interrupted, assert_as_stated, model):
    job = run_interrupted(
        lambda *args: SectionTrends(*args, model.dictionary), "prediction_log", 1
    )
    assert_as_stated(job.read(), trends_sql.STREAM_CATEGORY_TRENDS)


def test_dashboard(run_interrupted, assert_as_stated, model):
    job = run_interrupted(lambda *args: Dashboard(*args, model), "topic_messages", 3)
    assert_as_stated(job.read(), trends_sql.STREAM_DASHBOARD_JOB)
    assert_as_stated(job.quarantine(), REJECTED_MESSAGES_SQL)


def test_online_naive_bayes(run_interrupted, assert_as_stated, model):
    job = run_interrupted(
        lambda *args: OnlineNaiveBayes(*args, model.cleaner), "topic_messages", 2
    )
    parameters_df = job.read().withColumnRenamed("n_documents", "n_messages")
    assert_as_stated(parameters_df, training_sql.STREAM_REFRESH_NAIVE_BAYES)
    log_likelihoods = parameters_df.orderBy("label", "bucket").toArrow()[
        "log_likelihood"
    ]
    assert np.allclose(job.model().weights.ravel(), log_likelihoods)


def test_consumer(run_interrupted, assert_as_stated, small_data_dir, model):
    def make_consumer(spark, job_dir):
        return Consumer(spark, model, "lr", f"{job_dir}/index", f"{job_dir}/checkpoint")

    index = run_interrupted(make_consumer, "topic_messages", 1).index
    assert_as_stated(index.documents(), serving_sql.STREAM_CLASSIFY_JOB)
    assert_as_stated(index.quarantine(), REJECTED_MESSAGES_SQL)
    totals = connect_duckdb(small_data_dir).sql(
        "SELECT max(total_seen), count(prediction), max(total_correct)"
        f" FROM ({serving_sql.STREAM_CLASSIFY_RESTART})"
    )
    assert index.counters() == AccuracyCounters(*totals.fetchall()[0])


def test_report_and_external_index_process_each_batch_exactly_once(
    spark, run_interrupted, assert_as_stated, tmp_path, model
):
    def make_report(index):
        return RunReport(spark, f"{tmp_path}/report", index, model.dictionary)

    def make_consumer(spark, job_dir):
        paths = f"{job_dir}/index", f"{job_dir}/checkpoint"
        external_index = FolderIndex(spark, f"{tmp_path}/outside")
        return Consumer(
            spark,
            model,
            "lr",
            *paths,
            lambda idx, _: make_report(idx).catch_up(),
            external_index,
        )

    index = run_interrupted(make_consumer, "topic_messages", 4).index
    assert_as_stated(
        make_report(index).by_hour(), lifecycle_sql.STREAM_CLASSIFY_REPORT_JOB
    )
    assert_as_stated(
        FolderIndex(spark, f"{tmp_path}/outside").read(),
        serving_sql.STREAM_CLASSIFY_JOB,
    )
    expected_df = index.documents().groupBy("label", "prediction").count()
    assert_rows_equal(
        make_report(index).confusion_matrix().select("label", "prediction", "n"),
        expected_df,
    )
    sections_pdf = make_report(index).by_section().toPandas()
    assert sections_pdf.n_correct.sum() == index.counters().n_correct
    assert set(sections_pdf.section_name.dropna()) <= set(model.dictionary)


def test_model_handover_is_independent_of_batching_and_restarts(
    spark, small_data_dir, assert_as_stated, tmp_path, model
):
    messages = pq.read_table(table_path(small_data_dir, "topic_messages")).sort_by(
        "message_id"
    )
    topic = LandingZone(spark, tmp_path / "topic", "topic_messages")
    paths = [f"{tmp_path}/{name}" for name in ("index", "checkpoint", "learner")]
    for indices in np.array_split(np.arange(messages.num_rows), 3):
        consumer = HandoverConsumer(spark, model, "lr", *paths, at("2019-01-02"))
        consumer.catch_up(topic.land(messages.take(indices)))
    assert_as_stated(
        consumer.index.documents(), lifecycle_sql.STREAM_MODEL_HANDOVER_JOB
    )


def test_model_handover_is_skipped_without_training_examples(spark, tmp_path, model):
    message = dict(message_id=1, msg_value=b"1||the end", event_ts=at("2019-01-03"))
    topic = LandingZone(spark, tmp_path / "topic", "topic_messages")
    paths = [f"{tmp_path}/{name}" for name in ("index", "checkpoint", "learner")]
    consumer = HandoverConsumer(spark, model, "lr", *paths, at("2019-01-02"))
    consumer.catch_up(
        topic.land(create_input_df(spark, "topic_messages", [message]).toArrow())
    )
    assert_rows_equal(
        consumer.index.documents().select("message_id", "model_name"), [(1, "lr")]
    )


@pytest.mark.parametrize("n_splits", [1, 20])
def test_simulated_crash_leaves_both_written_and_unread_messages(
    spark, tmp_path, model, n_splits
):
    messages = [dict(message_id=n, msg_value=b"1||the end") for n in (3, 4, 5, 90)]
    messages_df = create_input_df(spark, "topic_messages", messages).repartition(
        n_splits
    )
    index = crash_and_resume(messages_df, model, "lr", str(tmp_path))
    assert_rows_equal(index.records(0).select("message_id"), [(3,), (4,), (5,)])
    assert_rows_equal(index.records(1).select("message_id"), [(90,)])
    assert index.counters().n_seen == 4


def test_lemma_join_does_not_leak_staged_data(spark, cleaner):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    lemmas_df = spark.createDataFrame([("goals", "goal")], "token string, lemma string")
    texts_df = spark.createDataFrame([("the goals",)] * 2, "text string")
    assert_rows_equal(
        replace(cleaner, lemmas=lemmas_df).clean(texts_df), [(["goal"],)] * 2
    )
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_index_is_cleared_only_on_reset_or_new_checkpoint(spark, tmp_path, model):
    def make_message(message_id, value):
        rows = [dict(message_id=message_id, msg_value=value)]
        return create_input_df(spark, "topic_messages", rows).toArrow()

    def make_consumer(checkpoint, external_index=None):
        paths = str(tmp_path / "index"), str(tmp_path / checkpoint)
        return Consumer(spark, model, "lr", *paths, outside=external_index)

    topic = LandingZone(spark, tmp_path / "topic", "topic_messages")
    make_consumer("first").reset()
    json_index = ConnectorIndex("json", {"path": str(tmp_path / "copy")})
    make_consumer("first", json_index).catch_up(
        topic.land(make_message(1, b"99||the end"))
    )
    make_consumer("first").catch_up(topic.land(make_message(2, b"3||der und")))
    assert make_consumer("first").index.counters() == AccuracyCounters(
        n_seen=2, n_scored=1, n_correct=0
    )
    (line,) = "".join(map(Path.read_text, tmp_path.glob("copy/*.json"))).splitlines()
    assert sum(json.loads(line)["probability"]) == pytest.approx(1)
    with pytest.raises(ValueError, match="would delete"):
        make_consumer("first", json_index).reset()

    make_consumer("first").reset()
    assert make_consumer("first").index.records().isEmpty()
    assert make_consumer("first").index.counters() == AccuracyCounters()
    make_consumer("first").catch_up(topic.stream())
    assert make_consumer("first").index.counters().n_seen == 2

    other_topic = LandingZone(spark, tmp_path / "other", "topic_messages")
    make_consumer("second").catch_up(other_topic.land(make_message(7, b"1||of it")))
    assert_rows_equal(
        make_consumer("second").index.records().select("message_id"), [(7,)]
    )


def test_closed_windows_are_final_and_evicted_from_state(spark, tmp_path):
    midnight = at("2019-01-01")
    landing = LandingZone(spark, tmp_path / "log", "prediction_log")
    job = FinalizedWindowCounts(
        spark, str(tmp_path / "job"), SlidingWindows(10, 5), "10 minutes"
    )
    for minutes in ([1, 7], [40], [2, 36, 41], [120]):
        entries = [
            dict(event_ts=midnight + timedelta(minutes=m), prediction=0)
            for m in minutes
        ]
        unscored = dict(event_ts=at("2030-01-01"))
        batch = create_input_df(spark, "prediction_log", [*entries, unscored]).toArrow()
        query = job.start(landing.land(batch))
        query.awaitTermination()

    counts = {-5: 1, 0: 2, 5: 1, 30: 1, 35: 3, 40: 2}
    expected = [(midnight + timedelta(minutes=start), n) for start, n in counts.items()]
    assert_rows_equal(job.read().select("window_start", "n_articles"), expected)
    (state,) = query.lastProgress["stateOperators"]
    assert state["numRowsTotal"] == 2
    cores = spark.sparkContext.defaultParallelism
    assert state["numShufflePartitions"] == min(8, max(4, cores // 16))
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


@pytest.mark.parametrize(
    "windows", [SlidingWindows(), SlidingWindows(10, 4), SlidingWindows(5, 5)]
)
def test_pane_window_assignment_matches_spark(spark, windows):
    times_df = spark.range(-4000, 4000, 30).selectExpr("timestamp_seconds(id) AS ts")
    expected_df = times_df.select(windows.of("ts")).selectExpr(
        "unix_seconds(window.start)"
    )
    starts_df = times_df.withColumn("pane", windows.pane("ts")).select(
        windows.starts("pane")
    )
    actual = Counter(
        start for (starts,) in collect_sorted_rows(starts_df) for start in starts
    )
    assert actual == Counter(start for (start,) in collect_sorted_rows(expected_df))
