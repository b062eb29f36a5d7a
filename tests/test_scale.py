"""Scalability tests: efficient query plans, bounded broadcasts and data skew handling."""

import itertools
import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    least,
    lit,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    when,
)

from copydesk.operators.articles import article_texts
from copydesk.operators.ordered import with_running_totals
from copydesk.operators.sizing import (
    TooLargeError,
    collect_bounded,
    lookup_join,
    spread,
)
from copydesk.queries import features, ingest, serving, text, training, trends
from copydesk.sinks.scratch import stage
from copydesk.sources.pages import stream_pages
from copydesk.streaming.ingest import PageLoader
from copydesk.streaming.windows import SlidingWindows, WindowedTermCounts
from tests.support import (
    assert_rows_equal,
    make_search_page,
    result,
    count_shuffled_rows,
    settings,
    create_input_df,
)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(
        spark, maxPlanStringLength="100000000", maxMetadataStringLength="1000"
    ):
        yield


@pytest.mark.parametrize(
    ("query", "marker", "times"),
    [
        (text.detect_language, r"\P{L}", 1),
        (text.preprocess_text, r"\P{ASCII}", 1),
        (text.remove_stopwords, r"\P{ASCII}", 1),
        (text.build_lemma_table, r"\P{ASCII}", 1),
        (text.corpus_funnel, r"\P{ASCII}", 1),
        (training.naive_bayes_parameters, r"\P{L}", 1),
        (training.naive_bayes_parameters, r"\P{ASCII}", 1),
        (features.hashing_tf, "UDF(", 1),
        (trends.top_terms, "RLIKE", 1),
        (ingest.scan_article_pages, "from_json", 2),
    ],
    ids=lambda value: getattr(value, "__name__", None),
)
def test_expensive_expressions_run_once_in_jvm(
    spark, small_data_dir, query, marker, times
):
    result_df = query(spark, small_data_dir)
    # Unlike the physical plan, the optimized logical plan prints every operator's expressions.
    assert (
        result_df._jdf.queryExecution().optimizedPlan().toString().count(marker)
        == times
    )
    assert "Python" not in get_executed_plan(result_df)


def test_scoring_adds_no_shuffle_after_deduplication(spark, small_data_dir):
    plan = get_executed_plan(serving.score_articles(spark, small_data_dir))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan.partition("ArrowEvalPython")[0]


@pytest.mark.parametrize(("filter_words", "most_shuffled"), [(2**21, 150), (1, 4_950)])
def test_deduplication_shuffles_only_candidate_duplicates(
    spark, monkeypatch, filter_words, most_shuffled
):
    monkeypatch.setattr("copydesk.operators.sizing.BLOOM_FILTER_WORDS", filter_words)
    row_id = col("id")
    article_id = when(row_id < 200, row_id % 100).otherwise(least(row_id, lit(5_000)))
    ids_df = spark.range(8_000, numPartitions=40).select(article_id.alias("article_id"))
    texts_df = article_texts(
        ids_df.withColumns({"headline": lit("a"), "body_text": F.bin("article_id")})
    )
    assert_rows_equal(
        texts_df, [(n, f"a{n:b}") for n in [*range(100), *range(200, 5_001)]]
    )
    assert most_shuffled - 50 < count_shuffled_rows(texts_df, "string") <= most_shuffled


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, data_dir):
    plan = get_executed_plan(ingest.newest_articles(spark, data_dir))
    assert "GreaterThanOrEqual(published_at" in plan and "LessThan(published_at" in plan
    assert "body_text" not in plan
    assert "TakeOrderedAndProject" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "row_number(), 20, Partial" in get_executed_plan(
        trends.top_terms(spark, data_dir)
    )


def test_running_totals_split_skewed_key_across_tasks(spark):
    key = when(col("id") % 10 > 1, "hot").when(col("id") % 10 == 1, "cold")
    df = spark.range(5000).select(
        "id", key.alias("key"), pmod(F.hash("id"), 997).alias("n")
    )
    with settings(spark, adaptive_coalescePartitions_enabled="false"):
        totals_df = with_running_totals(
            df, ["id"], ["key"], {"sum": col("n")}, {"max": col("n")}
        )
        rows = sorted(totals_df.withColumn("task", spark_partition_id()).collect())

    assert len(rows) == 5000
    assert len({row.task for row in rows if row.key == "hot"}) > 2
    for group_key in ("hot", "cold", None):
        group = [row for row in rows if row.key == group_key]
        values = [row.n for row in group]
        assert [row["sum"] for row in group] == list(itertools.accumulate(values))
        assert [row["max"] for row in group] == list(itertools.accumulate(values, max))


def test_lookup_join_over_broadcast_limit_shuffles_only_non_skewed_keys(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    facts_df = spark.range(9000, numPartitions=8).withColumn("key", key)
    lookup_df = stage(facts_df.where("key < 8000").groupBy("key").count())
    with settings(spark, autoBroadcastJoinThreshold="-1", adaptive_enabled="false"):
        joined_df = lookup_join(
            facts_df, lookup_df, "key", "count", max_broadcast_bytes=1000
        )
        assert "SortMergeJoin" in get_executed_plan(joined_df)
        assert_rows_equal(joined_df, facts_df.join(lookup_df, "key"))
        rows_per_task = (
            joined_df.select(spark_partition_id().alias("task"))
            .toPandas()
            .value_counts()
        )
    assert rows_per_task.max() < 1000


def test_page_loader_coalesces_small_partitions_and_splits_skewed_ones(spark, tmp_path):
    def make_results(n):
        skewed_results = [
            result(n * 1000 + m, bodyText=str(hash((n, m)))) for m in range(200)
        ]
        return [*skewed_results, result(n, published="2018-10-06T00:00:00Z")]

    pages_df = create_input_df(
        spark, "search_pages", [make_search_page(n, make_results(n)) for n in range(16)]
    )
    pages_df.repartition(8).write.parquet(f"{tmp_path}/pages")
    with settings(
        spark, adaptive_advisoryPartitionSizeInBytes="20k", files_maxPartitionBytes="1m"
    ):
        PageLoader(spark, f"{tmp_path}/job").catch_up(
            stream_pages(spark, f"{tmp_path}/pages")
        )
    skewed_day_files, small_day_files = (
        list(tmp_path.glob(f"job/table/*/*-10-0{day}/*.parquet")) for day in (5, 6)
    )
    assert len(skewed_day_files) > 2 and len(small_day_files) == 1


def test_collect_bounded_returns_all_rows_or_raises(spark):
    assert collect_bounded(spark.range(5), 5, "rows").num_rows == 5
    with pytest.raises(TooLargeError):
        collect_bounded(spark.range(6), 5, "rows")


def test_already_parallel_scan_is_not_repartitioned(spark):
    parallel_df = stage(
        spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    )
    assert spread(parallel_df) is parallel_df


def test_on_time_and_late_rows_shuffle_only_panes_of_affected_windows(spark, tmp_path):
    def make_events(quarter_hours_df):
        return quarter_hours_df.select(
            timestamp_seconds(col("id") * 900).alias("event_ts")
        )

    counts = WindowedTermCounts(spark, str(tmp_path), SlidingWindows(60, 15))
    counts.add(make_events(spark.range(8 * 96)), lit(list("abcdefghij")), 0)
    updated_df = counts.add(make_events(spark.range(50, 751, 700)), lit(["a"]), 1)

    assert (
        sorted(row.n_occurrences for row in updated_df.collect()) == [4] * 72 + [5] * 8
    )
    assert count_shuffled_rows(updated_df, "string") == 2 * (7 * 10 + 1)
    assert re.search(
        r"PartitionFilters: \[day#\d+L IN \(0,7\)\]", get_executed_plan(updated_df)
    )
