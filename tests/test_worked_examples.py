"""Query tests on small datasets with hand-calculated expected results."""

from datetime import date, timedelta
from functools import partial
from math import log

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from copydesk.operators.sizing import lookup_join
from copydesk.queries import features, ingest, serving, splits, training, trends
from copydesk.sources.tables import SCHEMAS, table_path
from tests.support import assert_rows_equal, at, make_search_page, result, settings

LATER_DATE = "2018-11-04"


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables. By default, text with the word "the" counts as English."""

    def run_query(query, **tables):
        tables.setdefault("stop_words", [dict(lang="en", word="the")])
        for name, ddl in SCHEMAS.items():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            arrow_table = pa.Table.from_pylist(tables.get(name, []), schema)
            pq.write_table(arrow_table, table_path(str(tmp_path), name))
        return query(spark, str(tmp_path))

    return run_query


def make_article(article_id, text="", section="A", published="2018-10-03"):
    published_at = published and at(published)
    return dict(
        article_id=article_id,
        body_text=text,
        section_name=section,
        published_at=published_at,
    )


def make_log_entry(text, day=None):
    return dict(cleaned_text=text, event_ts=day and at(day))


def labels(*sections):
    return [dict(section_name=name, label=label) for label, name in enumerate(sections)]


def model(name, intercepts, weights):
    """Build rows for a model with one hash bucket, so margins depend only on the term count."""
    class_params = enumerate(zip(intercepts, weights))
    return [
        dict(model_name=name, label=label, intercept=b, weights=[w])
        for label, (b, w) in class_params
    ]


def test_section_trends(run):
    first = make_article(1, published="2018-10-10T23:59:59")
    others = [
        make_article(2, section="B", published="2018-10-10"),
        make_article(3, published="2018-10-17"),
    ]
    ignored = [first, make_article(4, section=None), make_article(5, published=None)]
    days = [date(2018, 10, 4) + timedelta(n) for n in range(14)]
    assert_rows_equal(
        run(trends.section_trends, news_articles=[first, *others, *ignored]),
        [(day, section, 1, 0.5, 0, None) for day in days[:7] for section in "AB"]
        + [(day, "A", 1, 1.0, 1, 1.0) for day in days[7:]],
    )


def test_rising_terms(run):
    filler_terms = [f"t{n:02}" for n in range(25)]
    entries = [
        make_log_entry("old", "2019-01-01"),
        make_log_entry("after a gap", "2019-01-04"),
        make_log_entry("undated"),
    ]
    entries += [
        make_log_entry(text, "2019-01-02") for text in ("old old Z", "old", "old", None)
    ]
    entries += [
        make_log_entry(" ".join(filler_terms), "2019-01-02"),
        make_log_entry(None, "2019-01-03"),
    ]
    expected = [
        ("old", 3, 1, 2.0),
        *((term, 1, 0, 2.0) for term in ["Z", *filler_terms[:18]]),
    ]
    assert_rows_equal(
        run(trends.rising_terms, prediction_log=entries),
        [(date(2019, 1, 2), rank, *row) for rank, row in enumerate(expected, 1)],
    )


def test_late_message_audit(run):
    minute_us = 60_000_000
    delays_us = [
        None,
        0,
        0,
        10 * minute_us,
        10 * minute_us + 1,
        60 * minute_us,
        1440 * minute_us,
        1441 * minute_us,
    ]
    event_times = [
        None if us is None else at("2019-01-02") - timedelta(microseconds=us)
        for us in delays_us
    ]
    messages = [
        dict(message_id=n, event_ts=event_ts) for n, event_ts in enumerate(event_times)
    ]
    assert_rows_equal(
        run(trends.late_message_audit, topic_messages=messages[::-1]),
        [
            ("no_time", 1, 0.125, None),
            ("in_order", 2, 0.25, 0),
            ("up_to_10_minutes", 1, 0.125, 10 * minute_us),
            ("up_to_1_hour", 2, 0.25, 60 * minute_us),
            ("up_to_1_day", 1, 0.125, 1440 * minute_us),
            ("over_1_day", 1, 0.125, 1441 * minute_us),
        ],
    )


def test_label_dict_drift(run):
    later_result = result(9, "Late", published=f"{LATER_DATE}T00:00:00Z")
    pages = [
        make_search_page(2, [result(3, "a"), result(4, "D")]),
        make_search_page(1, [later_result, result(1, "A"), result(2, "C")]),
    ]
    assert_rows_equal(
        run(
            ingest.label_dict_drift,
            search_pages=pages,
            section_labels=labels("A", "B", "C"),
        ),
        [
            ("A", 0, 0, "same", "A"),
            ("B", 1, None, "dropped", None),
            ("C", 2, 1, "renumbered", "B"),
            ("a", None, 2, "added", "C"),
            ("D", None, 3, "added", None),
        ],
    )


def test_hash_collisions(run):
    """With 1000 buckets, "vote" hashes to bucket 214, "the" to 17 and "a" to 467."""
    actual_df = run(
        features.hash_collisions,
        prediction_log=[make_log_entry("the a\tvote the a"), make_log_entry(None)],
    )
    terms = [("vote", 214, 1), ("the", 17, 2), ("a", 467, 2)]
    collision_free_rows = [
        (width, bucket % width, 1, n, term, 1.0)
        for width in (100, 1000)
        for term, bucket, n in terms
    ]
    assert_rows_equal(
        actual_df,
        [(10, 4, 1, 1, "vote", 1.0), (10, 7, 2, 4, "a", 0.5), *collision_free_rows],
    )


def test_article_keywords(run):
    articles = [make_article(n, "the f e d c b a") for n in (1, 1, 2)]
    articles += [
        make_article(3, "the f f e d c b a rare"),
        make_article(4, "the rare"),
        make_article(5, "a rare"),
    ]
    idf = log(5 / 4)
    assert_rows_equal(
        run(features.article_keywords, news_articles=articles),
        [(n, rank, term, idf) for n in (1, 2) for rank, term in enumerate("abcde", 1)]
        + [
            (3, rank, term, idf * (1 + (term == "f")))
            for rank, term in enumerate("fabcd", 1)
        ],
    )


def test_term_vocabulary(run):
    articles = [make_article(n, "the c c b a rare") for n in (1, 1, 2)] + [
        make_article(4, "the")
    ]
    articles += [
        make_article(3, "the a b c", None),
        make_article(5, "the rare", published=LATER_DATE),
    ]
    assert_rows_equal(
        run(features.term_vocabulary, news_articles=articles),
        [
            (term, index, 3, n, log(5 / 4))
            for index, (term, n) in enumerate(zip("cab", (5, 3, 3)))
        ],
    )


def test_compare_saved_models(run):
    models = model("constant", [0.0, 0.0], [0.0, 0.0]) + model(
        "wordy", [0.0, -1.5], [0.0, 1.0]
    )
    labeled_texts = [
        ("the x", "A"),
        ("the x x", "A"),
        ("the x x", "B"),
        ("the x x x", "B"),
        ("x", "A"),
    ]
    articles = [
        make_article(n, *row) for n, row in enumerate([*labeled_texts, ("the", "b")])
    ]
    tables = dict(
        news_articles=articles * 2, saved_models=models, section_labels=labels("A", "B")
    )
    assert_rows_equal(
        run(serving.compare_saved_models, **tables),
        [
            ("constant", 4, 2, 1, 0.5, 0.25, 1 / 3),
            ("wordy", 4, 3, 2, 0.75, 5 / 6, 11 / 15),
        ],
    )


def test_assign_folds(run):
    articles = [make_article(n) for n in (*range(7), 0)] + [
        make_article(n, section="a") for n in (7, 8)
    ]
    articles += [make_article(9, section=None), make_article(10, published=LATER_DATE)]
    folds = run(splits.assign_folds, news_articles=articles).toPandas()
    assert sorted(folds.article_id) == list(range(9))
    assert sorted(folds[~folds.too_rare].fold.value_counts()) == [2, 2, 3]
    assert (
        set(folds[folds.too_rare].article_id) == {7, 8}
        and folds[folds.too_rare].fold.is_unique
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 1])
def test_naive_bayes_holdout_metrics(spark, run, monkeypatch, max_broadcast_bytes):
    """Class priors are equal. P(x|A) = P(y|B) = 2/3 and P(y|A) = P(x|B) = 1/3."""
    patched_join = partial(lookup_join, max_broadcast_bytes=max_broadcast_bytes)
    monkeypatch.setattr("copydesk.models.vocabulary_bayes.lookup_join", patched_join)
    train_rows = [
        ("the x x", "A"),
        ("the x y", "A"),
        ("the y y rare", "B"),
        ("the x y rare", "B"),
    ]
    holdout_rows = [
        ("the x x y", "A"),
        ("the y", "A"),
        ("the x y y", "B"),
        ("the rare", "C"),
    ]
    articles = [make_article(n, *row) for n, row in enumerate(train_rows)]
    articles += [
        make_article(n, *row, LATER_DATE) for n, row in enumerate(holdout_rows, 10)
    ]
    with settings(spark, autoBroadcastJoinThreshold="-1"):
        assert_rows_equal(
            run(training.naive_bayes_holdout_metrics, news_articles=articles * 2),
            [
                ("A", 2, 2, 1, 0.5, 0.5, 0.5),
                ("B", 1, 2, 1, 0.5, 1.0, 2 / 3),
                ("C", 1, 0, 0, 0.0, 0.0, 0.0),
            ],
        )


def test_stream_classify_restart(run):
    payloads = [
        b"0||the x",
        b"1||der x",
        None,
        b"0||the x x",
        b"1||the x x",
        b"one||the",
    ]
    messages = [
        dict(message_id=n, msg_value=payload) for n, payload in enumerate(payloads)
    ]
    tables = dict(
        topic_messages=messages, saved_models=model("lr", [0.0, -1.0], [0.0, 1.0])
    )
    expected_outcomes = [
        ("indexed", 0),
        ("not_english", None),
        ("rejected", None),
        ("indexed", 1),
    ]
    expected_outcomes += [("indexed", 1), ("rejected", None)]
    assert_rows_equal(
        run(serving.stream_classify_restart, **tables),
        [(n, *outcome, 4, 2) for n, outcome in enumerate(expected_outcomes)],
    )
