import numpy as np
import pytest
from pyspark.ml.feature import IDF
from pyspark.sql.functions import array, exp, floor, lit, pmod, xxhash64

from copydesk.operators import features, terms
from copydesk.queries import features as feature_queries
from copydesk.queries import trends as trend_queries
from copydesk.queries.inputs import load_logged_terms
from copydesk.queries.inputs_sql import LOGGED_TERMS, utc_day
from tests.support import assert_rows_equal, connect_duckdb


def test_hash_buckets_stay_compatible_with_saved_models(spark):
    documents = [(["vote", "match", "the", "vote"],), ([],)]
    terms_df = spark.createDataFrame(documents, "terms array<string>")
    assert_rows_equal(
        features.explode_buckets(features.hash_terms(terms_df)),
        [(214, 2), (793, 1), (17, 1)],
    )


def test_idf_matches_mllib(spark, small_data_dir):
    terms_df = load_logged_terms(spark, small_data_dir)
    mllib_model = IDF(minDocFreq=3, inputCol="features").fit(
        features.with_vectors(terms_df, 1000)
    )
    assert np.allclose(
        features.fit_idf(features.hash_terms(terms_df)), mllib_model.idf.toArray()
    )


def test_vocabulary_estimate_is_within_tolerance_and_other_counts_are_exact(
    spark, data_dir
):
    exact_counts = connect_duckdb(data_dir).sql(
        f"""WITH {LOGGED_TERMS}
        SELECT log.label, count(DISTINCT entry_id), count(term), count(DISTINCT term)
        FROM prediction_log log LEFT JOIN terms ON id = entry_id
        WHERE log.label IS NOT NULL AND cleaned_text IS NOT NULL GROUP BY ROLLUP (log.label)"""
    )
    expected = {}
    for label, entry_count, term_count, vocabulary_size in exact_counts.fetchall():
        key = ("all", -1) if label is None else ("label", label)
        expected[key] = (
            entry_count,
            term_count,
            pytest.approx(vocabulary_size, rel=0.05, abs=2),
        )
    estimates = feature_queries.approx_vocabulary_size(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in estimates} == expected


def test_empty_corpus_returns_overall_estimate(spark):
    terms_df = spark.createDataFrame([(1, [])], "label int, terms array<string>")
    assert_rows_equal(
        terms.estimate_vocabulary(terms_df.limit(0), "label"), [(True, None, 0, 0, 0)]
    )
    expected = [(True, None, 1, 0, 0), (False, 1, 1, 0, 0)]
    assert_rows_equal(terms.estimate_vocabulary(terms_df, "label"), expected)


def assert_frequent_terms(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {row.term for row in estimates} >= {
        t for t, n in exact_counts.items() if n >= total / 500
    }
    for row in estimates:
        assert row.total_occurrences == total
        assert exact_counts[row.term] >= total / 1000
        assert abs(row.approx_occurrences - exact_counts[row.term]) <= total / 1000


def test_estimates_frequent_terms_when_vocabulary_exceeds_sketch_size(spark):
    zipf_term = floor(exp(pmod(xxhash64("id"), lit(10**6)) / 10**6 * 16)).cast("string")
    terms_df = spark.range(400_000).select(
        lit(1).alias("day"), array(zipf_term).alias("terms")
    )
    exact_counts = dict(terms.count_terms(terms_df).collect())
    assert len(exact_counts) > 100_000
    assert_frequent_terms(
        terms.estimate_frequent_terms(terms_df, "day").collect(), exact_counts
    )


def test_estimates_frequent_terms_per_day(spark, data_dir):
    daily_counts = connect_duckdb(data_dir).sql(
        f"""WITH {LOGGED_TERMS} SELECT {utc_day("event_ts")}, histogram(term) FROM terms
        WHERE event_ts IS NOT NULL GROUP BY ALL"""
    )
    estimates = trend_queries.approx_top_terms(spark, data_dir).collect()
    for day, exact_counts in daily_counts.fetchall():
        assert_frequent_terms(
            [row for row in estimates if row.event_day == day], exact_counts
        )
