from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, day, lit

from copydesk.operators.labels import read_label_mapping, write_label_mapping
from copydesk.periods import Period
from copydesk.sinks import files
from copydesk.sinks.commits import CommitLog
from copydesk.sinks.scratch import get_shared_folder, stage
from copydesk.sinks.tables import (
    AppendTable,
    CountTable,
    DailyTable,
    ReportTable,
    UpsertTable,
    VersionedTable,
)
from tests.support import assert_rows_equal


def test_label_mapping_is_overwritten_and_preserves_special_characters(spark, tmp_path):
    path = str(tmp_path / "labels.json")
    label_mapping = {'The "Sunday" file': 0, "Café/bar\\": 1, "Café ": 2, "": 3}
    write_label_mapping(spark, path, {"Old": 0})
    write_label_mapping(spark, path, label_mapping)
    assert read_label_mapping(spark, path) == label_mapping


def test_write_text_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.write_text(spark, str(tmp_path), "text", replace=True)


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in staged_df.inputFiles()
    )
    assert stage(spark.range(0)).isEmpty()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_preserves_previous_version(spark, tmp_path):
    VersionedTable(spark, str(tmp_path)).replace(spark.range(2))
    failing_df = spark.range(100).where(assert_true(col("id") < 99).isNull())
    with pytest.raises(PySparkException):
        VersionedTable(spark, str(tmp_path)).replace(failing_df)
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [(0,), (1,)])

    VersionedTable(spark, str(tmp_path)).replace(spark.range(1))
    assert_rows_equal(VersionedTable(spark, str(tmp_path)).read(), [(0,)])


def test_commit_log_skips_already_committed_name(spark, tmp_path):
    for n_rows in (1, 5):
        CommitLog(spark, str(tmp_path)).write("batch", spark.range(n_rows))
    assert CommitLog(spark, str(tmp_path)).read("batch").count() == 1


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()


def test_daily_table_overwrites_only_days_in_period(spark, tmp_path):
    def write_period(start_day, end_day, days, run_id):
        df = spark.createDataFrame(
            [(date(2018, 10, d), run_id) for d in days], "day date, run int"
        )
        period = Period(date(2018, 10, start_day), date(2018, 10, end_day))
        DailyTable(spark, str(tmp_path), "day").replace(period, df)

    write_period(1, 5, [1, 2, 3, 4, 5], run_id=1)
    write_period(2, 3, [2], run_id=2)
    write_period(5, 6, [], run_id=3)
    stored_df = DailyTable(spark, str(tmp_path), "day").read()
    assert_rows_equal(stored_df.select(day("day"), "run"), [(1, 1), (2, 2), (4, 1)])

    table = DailyTable(spark, str(tmp_path), "day")
    table.replace(Period.parse(None, "2018-10-1"), stored_df.withColumn("run", lit(4)))
    table.replace(Period.parse("2018-10-4", None), stored_df.limit(0))
    assert_rows_equal(table.read().select(day("day"), "run"), [(1, 4), (2, 2)])


def test_compaction_includes_each_batch_exactly_once(spark, tmp_path):
    def sum_ids(df):
        return df.agg(F.sum("id").alias("id"))

    for batch_id in [0, 1, 1, 2, 3, 3, 4]:
        table = UpsertTable(spark, str(tmp_path), sum_ids, fan_in=2)
        table.upsert(
            spark.range(10**batch_id, 10**batch_id + 1, numPartitions=1), batch_id
        )
    assert_rows_equal(table.segments(), [(1111,), (10000,)])
    assert_rows_equal(table.read(), [(11111,)])
    obsolete = table.obsolete_folders()
    assert len(obsolete) == 6
    assert not any(
        folder in path for folder in obsolete for path in table.segments().inputFiles()
    )


def test_append_table_keeps_all_rows_and_compacts_files(spark, tmp_path):
    for batch_id in [*range(8), 7, 8]:
        batch_df = spark.range(2, numPartitions=1).select(lit(batch_id // 2).alias("n"))
        AppendTable(spark, str(tmp_path)).upsert(batch_df, batch_id)
    stored_df = AppendTable(spark, str(tmp_path)).read()
    assert_rows_equal(stored_df, [(batch_id // 2,) for batch_id in range(9)] * 2)
    assert len(stored_df.inputFiles()) == 2


def test_count_table_accumulates_and_report_table_overwrites_groups(spark, tmp_path):
    counts = CountTable(spark, str(tmp_path / "counts"), clustered_by="key")
    report = ReportTable(spark, str(tmp_path / "report"), "key")
    batches = [[(1, "a", 1), (1, None, 2), (2, "a", 4)], [], [(1, None, 8)]]
    for batch_id, rows in enumerate(batches):
        batch_df = spark.createDataFrame(rows, "key int, term string, n bigint")
        counts.upsert(batch_df, batch_id)
        report.replace_groups(batch_df, batch_id)
    assert_rows_equal(counts.read(), [(1, "a", 1), (1, None, 10), (2, "a", 4)])
    assert_rows_equal(report.read(), [(1, None, 8), (2, "a", 4)])
