import math
from datetime import date

import pytest
from pyspark.sql.functions import col

from copydesk.functions.sampling import assign_split
from copydesk.functions.times import utc_day
from copydesk.periods import Period
from copydesk.plans.archive import split_by_time
from copydesk.queries import splits
from tests.support import assert_rows_equal, at, connect_duckdb, create_input_df

OCTOBER = Period.parse("2018-10-1", "2018-10-31")


def test_period_overlap_and_validation():
    assert OCTOBER.overlaps(Period.parse("2018-10-31", None))
    assert OCTOBER.overlaps(Period())
    assert not OCTOBER.overlaps(OCTOBER.afterwards())
    with pytest.raises(ValueError):
        Period.parse("2018-10-2", "2018-10-1")


def test_utc_day_handles_pre_epoch_timestamps(spark):
    timestamps = [
        (at("1969-12-31T23:59:59.999999"),),
        (at("2018-10-03T23:59:59"),),
        (None,),
    ]
    days_df = spark.createDataFrame(timestamps, "ts timestamp").select(utc_day("ts"))
    assert_rows_equal(days_df, [(date(1969, 12, 31),), (date(2018, 10, 3),), (None,)])


def test_temporal_split_writes_train_and_test_and_rejects_overlap(spark, tmp_path):
    times = [
        "2018-09-30T23:59:59.999999",
        "2018-10-01",
        "2018-10-31T23:59:59.999999",
        "2018-11-01",
    ]
    rows = [dict(article_id=n, published_at=at(time)) for n, time in enumerate(times)]
    articles_df = create_input_df(
        spark, "news_articles", [*rows, *rows, dict(article_id=9)]
    )

    train_df, test_df = split_by_time(
        articles_df, OCTOBER, OCTOBER.afterwards(), str(tmp_path)
    )
    assert_rows_equal(train_df.select("article_id"), [(1,), (2,)])
    assert_rows_equal(test_df.select("article_id"), [(3,)])
    with pytest.raises(ValueError, match="overlaps"):
        split_by_time(articles_df, OCTOBER, OCTOBER.onwards(), str(tmp_path))


@pytest.mark.parametrize("stride", [1, 10, 1_000_000, 2**32])
def test_holdout_is_ten_percent_regardless_of_id_stride(spark, stride):
    n = 20_000
    splits_df = spark.range(0, n * stride, stride).select(
        assign_split("id").alias("side")
    )
    assert abs(
        splits_df.where(col("side") == "holdout").count() - n / 10
    ) <= 1.5 * math.sqrt(n)


def test_random_split_assigns_each_article_once_and_is_balanced_across_sections(
    spark, data_dir
):
    splits_pdf = splits.split_random(spark, data_dir).toPandas()
    ids = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT article_id FROM news_articles")
        .df()
        .article_id
    )
    assert sorted(splits_pdf.article_id) == sorted(ids)
    for _, section_pdf in splits_pdf.groupby("section_name", dropna=False):
        n_holdout = (section_pdf.side == "holdout").sum()
        assert abs(n_holdout - len(section_pdf) / 10) <= 2 + 1.5 * math.sqrt(
            len(section_pdf)
        )
