"""Merging into the archive rewrites only the day partitions that change."""

import pytest

from copydesk.operators.articles import newest
from copydesk.periods import Period
from copydesk.plans.archive import read_archive, update_archive
from copydesk.sinks import files
from copydesk.sinks.commits import CommitLog
from tests.support import (
    assert_rows_equal,
    at,
    make_search_page,
    result,
    create_input_df,
)

EDITED_AT = "2018-12-01T00:00:00Z"


def get_files_by_day(archive_df):
    return {
        path.split("published_day=")[1].split("/")[0]: path
        for path in archive_df.inputFiles()
    }


def stop(*args, **kwargs):
    raise OSError("stop made up for the test")


@pytest.mark.parametrize("n_splits", [1, 20])
def test_initial_merge_handles_duplicates_and_nulls_in_one_commit(
    spark, tmp_path, monkeypatch, n_splits
):
    def merge(*results):
        pages_df = create_input_df(
            spark,
            "search_pages",
            [make_search_page(1, results), make_search_page(2, payload=None)],
        )
        merged_df = update_archive(pages_df, str(tmp_path), seed_df)
        return merged_df.select("article_id", "headline", "action")

    article_days = [(1, "10-01"), (2, "10-02"), (3, None), (None, "10-04")] * 2 + [
        (4, "10-05")
    ]
    seed_rows = [
        dict(article_id=n, published_at=day and at(f"2018-{day}"))
        for n, day in article_days
    ]
    seed_df = create_input_df(spark, "news_articles", seed_rows).repartition(n_splits)
    updates = [
        result(2, headline="moved", lastModified=EDITED_AT),
        result(4),
        result(None),
    ]
    updates += [result(5, headline="first"), result(5, headline="last")]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "write_text", stop)
        merge(*updates)
    unchanged_rows = [(n, None, "kept") for n in (1, 3, 4, None)]
    assert_rows_equal(
        merge(*updates),
        [*unchanged_rows, (2, "moved", "updated"), (5, "last", "inserted")],
    )
    assert len(CommitLog(spark, str(tmp_path)).names()) == 1

    assert_rows_equal(
        merge(*updates, result(6, headline="")),
        [
            *unchanged_rows,
            (2, "moved", "kept"),
            (5, "last", "kept"),
            (6, "", "inserted"),
        ],
    )


def test_merge_inserts_into_empty_archive(spark, tmp_path):
    assert (
        update_archive(
            create_input_df(spark, "search_pages", []), str(tmp_path)
        ).collect()
        == []
    )
    merged_df = update_archive(
        create_input_df(spark, "search_pages", [make_search_page(1, [result(1)])]),
        str(tmp_path),
    )
    assert_rows_equal(merged_df.select("article_id", "action"), [(1, "inserted")])


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    def merge(*results):
        return update_archive(
            create_input_df(spark, "search_pages", [make_search_page(1, results)]),
            str(tmp_path),
            seed_df,
        )

    article_days = {1: "2018-10-01", 2: "2018-10-02", 3: "2018-10-03", 4: None, 5: None}
    seed_rows = [
        dict(article_id=n, published_at=day and at(day))
        for n, day in article_days.items()
    ]
    seed_df = create_input_df(spark, "news_articles", seed_rows)
    files_before = get_files_by_day(merge())
    updates = [
        result(n, published="2018-10-03T08:00:00Z", lastModified=EDITED_AT)
        for n in (2, 4)
    ]

    def fail_write(*args, **kwargs):
        raise OSError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made up"):
        patch.setattr(files, "write_text", fail_write)
        merge(*updates)
    assert (
        get_files_by_day(read_archive(spark, str(tmp_path), Period())) == files_before
    )

    merged_df = merge(*updates)
    assert_rows_equal(
        merged_df.select("article_id", "published_at", "action"),
        [
            (1, at("2018-10-01"), "kept"),
            (2, at("2018-10-03T08:00"), "updated"),
            (3, at("2018-10-03"), "kept"),
            (4, at("2018-10-03T08:00"), "updated"),
            (5, None, "kept"),
        ],
    )
    files_after = get_files_by_day(merged_df)
    assert [day for day in files_after if files_after[day] == files_before[day]] == [
        "2018-10-01"
    ]
    assert "2018-10-02" not in files_after


def test_latest_articles_are_ranked_without_body_text_in_top_k(spark):
    article_days = [
        (1, "10-01"),
        (2, "10-03"),
        (2, "10-03"),
        (3, "10-03"),
        (4, None),
        (1, "10-04"),
    ]
    rows = [
        dict(article_id=n, published_at=day and at(f"2018-{day}"), body_text=day)
        for n, day in article_days
    ]
    latest_df = newest(create_input_df(spark, "news_articles", rows), 2)
    assert_rows_equal(
        latest_df.select("article_id", "recency_rank", "body_text"),
        [(1, 1, "10-04"), (2, 2, "10-03")],
    )
    plan_lines = latest_df._jdf.queryExecution().executedPlan().toString().splitlines()
    top_k_lines = [line for line in plan_lines if "TakeOrderedAndProject" in line]
    assert top_k_lines and not any("body_text" in line for line in top_k_lines)
