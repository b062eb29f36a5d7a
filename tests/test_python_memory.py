"""Byte n-gram counting and scoring use bounded Python memory regardless of input size."""

import functools
import random
import tracemalloc
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.accumulators import AddingAccumulatorParam
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    lit,
    repeat,
    sequence,
    sha2,
)

from copydesk.models.byte_language import (
    NGRAM_BUCKETS,
    hash_byte_ngrams,
    predict_language,
)
from copydesk.models.linear import LinearModel
from tests.support import assert_rows_equal, settings

MB = 2**20
MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


@pytest.fixture
def calls(spark, monkeypatch):
    """Record each Arrow UDF call's input size (``given``) and peak memory (``peak``) in bytes."""
    accumulator = spark.sparkContext.accumulator([], AddingAccumulatorParam([]))
    original_arrow_udf = arrow_udf

    def make_profiled_udf(schema, func):
        @functools.wraps(func)
        def wrapper(*columns):
            # Warm up first so that PyArrow's lazy import of pandas is excluded from the measurement.
            func(*columns)
            tracemalloc.start()
            try:
                return func(*columns)
            finally:
                _, peak = tracemalloc.get_traced_memory()
                tracemalloc.stop()
                accumulator.add(
                    [{"given": sum(column.nbytes for column in columns), "peak": peak}]
                )

        return original_arrow_udf(wrapper, schema)

    monkeypatch.setattr(
        F, "arrow_udf", lambda schema: functools.partial(make_profiled_udf, schema)
    )
    return accumulator


def get_max_metric(calls, metric):
    return max(call[metric] for call in calls.value)


def test_counts_all_ngrams_of_long_text_in_bounded_memory(spark, calls):
    text_df = spark.range(1).select(repeat(lit("ab"), 4 * MB).alias("text"))
    assert hash_byte_ngrams(text_df).collect()[0].counts == [
        4 * MB,
        4 * MB,
        4 * MB,
        4 * MB - 1,
    ]
    assert get_max_metric(calls, "peak") < 8 * MB


def test_language_detector_processes_large_partition_in_small_batches(spark, calls):
    detector = LinearModel(
        ["de", "en"], np.array([0.0, 1.0]), np.zeros((2, NGRAM_BUCKETS))
    )
    text_col = repeat(sha2(F.bin("id"), 512), 16).alias("text")
    texts_df = spark.newSession().range(8_000, numPartitions=1).select("id", text_col)
    assert_rows_equal(
        predict_language(texts_df, detector), [(n, "en") for n in range(8_000)]
    )
    assert get_max_metric(calls, "given") < 4 * MB


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES_KEY, 32 * MB)
    hash_byte_ngrams(session.range(1).select(lit("a").alias("text")))
    assert session.conf.get(MAX_BATCH_BYTES_KEY) == str(32 * MB)


def test_scores_large_batch_in_bounded_memory(spark, calls):
    model = LinearModel([3, 7], np.zeros(2), np.repeat([[-1.0], [1.0]], 1000, axis=1))
    length = (col("id") % 3 * 500).cast("int")
    session = spark.newSession()
    hashed_df = session.range(5_000, numPartitions=1).select(
        "id",
        F.slice(sequence(lit(0), lit(999)), 1, length).alias("buckets"),
        array_repeat(col("id").cast("double"), length).alias("counts"),
    )
    with settings(session, execution_arrow_maxBytesPerBatch=str(64 * MB)):
        predictions_df = model.predict_hashed(hashed_df).select(
            "id", "prediction", "margin"
        )
        assert_rows_equal(
            predictions_df,
            [(n, 7 if n % 3 else 3, n % 3 * 500.0 * n) for n in range(5_000)],
        )
    assert get_max_metric(calls, "given") > 24 * MB
    assert get_max_metric(calls, "peak") < 8 * MB


@pytest.mark.parametrize("piece_bytes", [1, 7, 2**16])
def test_counts_byte_ngrams_once_across_chunk_boundaries(
    spark, monkeypatch, piece_bytes
):
    monkeypatch.setattr("copydesk.models.byte_language._BYTES_AT_ONCE", piece_bytes)
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab \0éя中😀", k=n % 9)) for n in range(600)]
    texts += [None, ""] * 300

    def count_ngrams(text):
        unigrams = [byte + 1 for byte in (text or "").encode()]
        counts = Counter(
            unigrams + [(a * 257 + b) % NGRAM_BUCKETS for a, b in pairwise(unigrams)]
        )
        return sorted(counts), [float(counts[bucket]) for bucket in sorted(counts)]

    texts_df = spark.createDataFrame(enumerate(texts), "id int, text string").coalesce(
        1
    )
    assert_rows_equal(
        hash_byte_ngrams(texts_df),
        [(n, *count_ngrams(text)) for n, text in enumerate(texts)],
    )
