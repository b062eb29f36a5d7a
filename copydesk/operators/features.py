"""Feature hashing and TF-IDF weighting."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.ml.feature import ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    inline,
    lit,
    log,
    posexplode,
    struct,
    unwrap_udt,
    when,
)

from copydesk.functions.constants import constant
from copydesk.operators.sizing import collect_bounded

NUM_BUCKETS = 1000
BUCKET_GRID = (10, 100, 1000)
MIN_DOC_FREQ = 3
# Sentinel bucket added to every document, so one aggregation counts both documents and terms.
ALL_DOCUMENTS_BUCKET = -1


def _vector_column_name(num_buckets: int) -> str:
    return f"vector_{num_buckets}"


def with_vectors(
    df: DataFrame, num_buckets: int, output_col: str = "features"
) -> DataFrame:
    """Add the counts of ``terms`` as an MLlib vector, reusing ``vectorize`` output if present.

    A term's bucket is its 32-bit MurmurHash3 with seed 42, modulo the number of buckets. Saved
    models depend on these indices, which Spark SQL's ``hash`` does not reproduce.
    """
    if _vector_column_name(num_buckets) in df.columns:
        return df.withColumn(output_col, col(_vector_column_name(num_buckets)))
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=num_buckets
    ).transform(df)


def with_weighted_features(
    df: DataFrame, num_buckets: int, weights: np.ndarray | None
) -> DataFrame:
    """Add a ``features`` vector of term counts, scaled by per-bucket ``weights`` if given."""
    if weights is None:
        return with_vectors(df, num_buckets)
    scaler = ElementwiseProduct(
        scalingVec=Vectors.dense(weights), inputCol="_tf", outputCol="features"
    )
    return scaler.transform(with_vectors(df, num_buckets, "_tf")).drop("_tf")


def vectorize(df: DataFrame, vector_sizes: Iterable[int] = (NUM_BUCKETS,)) -> DataFrame:
    """Replace ``terms`` with a precomputed count vector for each of ``vector_sizes``.

    Hashing costs several times as much as reading, so use this for staged data read many times.
    """
    for size in sorted(set(vector_sizes)):
        df = with_vectors(df, size, _vector_column_name(size))
    return df.drop("terms")


def _sparse_vector_columns(vector_col: str) -> list[Column]:
    unwrapped = unwrap_udt(vector_col)
    return [unwrapped["indices"].alias("buckets"), unwrapped["values"].alias("counts")]


def hash_terms(df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Hash ``terms`` and add the non-empty ``buckets``, in ascending order, and their ``counts``."""
    return with_vectors(df, num_buckets, "_vector").select(
        *df.columns, *_sparse_vector_columns("_vector")
    )


def hash_terms_multi_size(df: DataFrame, vector_sizes: Iterable[int]) -> DataFrame:
    """Hash ``terms`` at several sizes in one pass, emitting a row per document and ``num_buckets``."""
    hashed_df, variants = df, []
    for size in sorted(set(vector_sizes)):
        hashed_df = with_vectors(hashed_df, size, f"_at_{size}")
        variants.append(
            struct(
                lit(size).alias("num_buckets"), *_sparse_vector_columns(f"_at_{size}")
            )
        )
    return hashed_df.select(*df.columns, inline(array(*variants)))


def explode_buckets(hashed_df: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per document and non-empty ``bucket``, with its count as ``n_terms``."""
    pairs = inline(arrays_zip("buckets", "counts")).alias("bucket", "n_terms")
    return hashed_df.select(*keep_cols, pairs).withColumn(
        "n_terms", col("n_terms").cast("bigint")
    )


def aggregate_bucket_totals(hashed_df: DataFrame, *by: str) -> DataFrame:
    """Compute ``n_terms`` and ``doc_freq`` per group and bucket, including ``ALL_DOCUMENTS_BUCKET``.

    Totals are additive across disjoint sets of documents; see ``merge_bucket_totals``.
    """
    buckets = posexplode(array_append("buckets", ALL_DOCUMENTS_BUCKET)).alias(
        "_pos", "bucket"
    )
    n_terms = coalesce(get("counts", col("_pos")), lit(0)).cast("bigint")
    return (
        hashed_df.select(*by, "counts", buckets)
        .groupBy(*by, "bucket")
        .agg(F.sum(n_terms).alias("n_terms"), count("*").alias("doc_freq"))
    )


def merge_bucket_totals(totals: DataFrame, *by: str) -> DataFrame:
    return totals.groupBy(*by, "bucket").agg(
        F.sum("n_terms").alias("n_terms"), F.sum("doc_freq").alias("doc_freq")
    )


def idf(
    n_documents: Column, doc_freq: Column, min_doc_freq: int = MIN_DOC_FREQ
) -> Column:
    """Return the smoothed inverse document frequency, or 0 for features below ``min_doc_freq``."""
    weight = log((n_documents + 1) / (doc_freq + 1))
    return when(doc_freq >= min_doc_freq, weight).otherwise(0.0)


def compute_idf_array(n_documents: int, doc_freq: np.ndarray) -> np.ndarray:
    """Compute ``idf`` for a NumPy array of document frequencies."""
    return np.where(
        doc_freq >= MIN_DOC_FREQ, np.log((n_documents + 1) / (doc_freq + 1)), 0.0
    )


def build_idf_table(hashed_df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute ``doc_freq`` and ``idf`` for every ``bucket``, including empty ones."""
    all_buckets = hashed_df.sparkSession.range(num_buckets, numPartitions=1).select(
        col("id").cast("int").alias("bucket"), lit(0).alias("n")
    )
    doc_buckets = hashed_df.select(
        explode(array_append("buckets", ALL_DOCUMENTS_BUCKET)).alias("bucket"),
        lit(1).alias("n"),
    )
    frequencies = (
        doc_buckets.unionByName(all_buckets)
        .groupBy("bucket")
        .agg(F.sum("n").alias("doc_freq"))
    )
    # The unpartitioned window is safe: it holds one row per bucket regardless of corpus size.
    n_documents = F.max("doc_freq").over(Window.partitionBy())
    weights_df = frequencies.withColumn("idf", idf(n_documents, col("doc_freq")))
    return weights_df.where(col("bucket") != ALL_DOCUMENTS_BUCKET)


def fit_idf(hashed_df: DataFrame, num_buckets: int = NUM_BUCKETS) -> np.ndarray:
    """Collect the weights from ``build_idf_table`` into an array indexed by bucket."""
    table = collect_bounded(
        build_idf_table(hashed_df, num_buckets), num_buckets, "buckets"
    )
    return table.sort_by("bucket")["idf"].to_numpy()


def compute_tfidf(
    hashed_df: DataFrame, weights: np.ndarray, *keep_cols: str
) -> DataFrame:
    """Apply ``explode_buckets`` and add ``tfidf``, the term count times the bucket's weight."""
    weight = get(constant(weights.tolist(), "array<double>"), col("bucket"))
    return explode_buckets(hashed_df, *keep_cols).withColumn(
        "tfidf", col("n_terms") * weight
    )


def build_collision_report(
    term_counts: DataFrame, vector_sizes: Iterable[int] = BUCKET_GRID
) -> DataFrame:
    """Report hash collisions per vector size and bucket: term counts, the top term and its share."""
    hashed_df = hash_terms_multi_size(
        term_counts.withColumn("terms", array("term")), vector_sizes
    )
    most_frequent = F.min(struct((-col("n_occurrences")).alias("negated"), "term"))
    return hashed_df.groupBy("num_buckets", col("buckets")[0].alias("bucket")).agg(
        count("*").alias("n_distinct_terms"),
        F.sum("n_occurrences").alias("n_occurrences"),
        most_frequent["term"].alias("top_term"),
        (-most_frequent["negated"] / F.sum("n_occurrences")).alias("top_share"),
    )
