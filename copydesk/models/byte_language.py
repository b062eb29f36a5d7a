"""A learned language detector: naive Bayes over byte n-grams (Lui and Baldwin, 2012)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from copydesk.models.linear import LinearModel
from copydesk.models.naive_bayes import NaiveBayes, collect_totals
from copydesk.operators.sizing import configure_arrow_batch_size

MAX_NGRAM_LENGTH = 2
# A prime, so that every byte of an n-gram has a say in its bucket.
NGRAM_BUCKETS = 8191
_TEXT_BATCH_SIZE = 512
# Counting takes some tens of bytes for each byte of text.
_BYTES_AT_ONCE = 2**16


def hash_byte_ngrams(rows: DataFrame) -> DataFrame:
    """Replace ``text`` by the ``buckets`` and ``counts`` of all its short UTF-8 byte sequences."""
    configure_arrow_batch_size(rows.sparkSession)

    def count_piece(
        data: np.ndarray, bounds: np.ndarray, firsts: np.ndarray, start: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # A piece counts the n-grams that start in it, and reads on to finish the last of them.
        edges = bounds.clip(start, start + _BYTES_AT_ONCE + MAX_NGRAM_LENGTH - 1)
        octets = data[edges[0] : edges[-1]].astype(np.int32) + 1
        owners = np.repeat(firsts[:-1], np.diff(edges))
        ngrams = octets
        cells = [(owners + octets)[:_BYTES_AT_ONCE]]
        for length in range(1, MAX_NGRAM_LENGTH):
            ngrams = (ngrams[:-1] * 257 + octets[length:]) % NGRAM_BUCKETS
            counted = owners[length:] == owners[:-length]
            counted[_BYTES_AT_ONCE:] = False
            cells.append((owners[length:] + ngrams)[counted])
        return np.unique(np.concatenate(cells), return_counts=True)

    def count_block(texts: pa.Array) -> pa.Array:
        _, offsets, content = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        data = np.frombuffer(content, np.uint8)
        # Each text has a range of cells of its own, so one sort counts the n-grams of many.
        firsts = np.arange(len(texts) + 1, dtype=np.int32) * NGRAM_BUCKETS
        cuts = range(bounds[0], bounds[-1] + 1, _BYTES_AT_ONCE)
        cells, counts = zip(
            *(count_piece(data, bounds, firsts, start) for start in cuts)
        )
        used, places = np.unique(np.concatenate(cells), return_inverse=True)
        times = np.bincount(places, np.concatenate(counts))
        starts = np.searchsorted(used, firsts).astype(np.int32)
        columns = used % NGRAM_BUCKETS, times.astype(np.float64)
        lists = [pa.ListArray.from_arrays(starts, values) for values in columns]
        return pa.StructArray.from_arrays(lists, ["buckets", "counts"])

    # In SQL, every byte of the corpus would become several string objects.
    @arrow_udf("buckets array<int>, counts array<double>")
    def count_ngrams(texts: pa.Array) -> pa.Array:
        wide = texts.cast(pa.large_binary())
        firsts = range(0, len(texts), _TEXT_BATCH_SIZE)
        return pa.concat_arrays(
            [count_block(wide.slice(n, _TEXT_BATCH_SIZE)) for n in firsts]
        )

    hashed = rows.withColumn(
        "_ngrams", count_ngrams(coalesce("text", lit("")).cast("binary"))
    )
    return hashed.select(*rows.drop("text").columns, "_ngrams.*")


def fit_detector(documents: DataFrame) -> LinearModel:
    """Learn ``lang`` from ``text``."""
    hashed = hash_byte_ngrams(documents.select(col("lang").alias("label"), "text"))
    return NaiveBayes(NGRAM_BUCKETS).from_totals(collect_totals(hashed))


def predict_language(documents: DataFrame, detector: LinearModel) -> DataFrame:
    """Replace ``text`` by ``predicted_lang``."""
    predicted = detector.predict_hashed(hash_byte_ngrams(documents))
    language = col("prediction").alias("predicted_lang")
    return predicted.select(*documents.drop("text").columns, language)
