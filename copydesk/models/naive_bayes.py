"""Multinomial naive Bayes with add-one smoothing.

Training needs only the totals per class and bucket, which are additive and do not grow in number
with the corpus. One aggregation can therefore be reused across folds, bucket counts, weightings
and time windows, and a streaming job can update a model incrementally with each batch's totals.
Unlike in MLlib, labels may be strings or non-contiguous integers.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    concat,
    inline,
    lit,
    log,
    sequence,
    struct,
    transform,
)

from copydesk.models.examples import Examples, NoExamplesError
from copydesk.models.linear import LinearModel
from copydesk.operators.features import (
    ALL_DOCUMENTS_BUCKET,
    NUM_BUCKETS,
    aggregate_bucket_totals,
    hash_terms,
    compute_idf_array,
)


def collect_totals(hashed_df: DataFrame, *group_cols: str) -> pd.DataFrame:
    """Collect bucket totals per group and ``label`` to the driver for in-memory training.

    The result size is bounded by the size of the models, regardless of the corpus size.
    """
    return (
        aggregate_bucket_totals(hashed_df, *group_cols, "label").toArrow().to_pandas()
    )


@dataclass(frozen=True)
class NaiveBayes:
    """Naive Bayes trainer that uses raw counts, or TF-IDF if ``use_idf`` is set."""

    num_buckets: int = NUM_BUCKETS
    use_idf: bool = False

    def fit(self, examples: Examples) -> LinearModel:
        return self.from_totals(
            collect_totals(hash_terms(examples.rows, self.num_buckets))
        )

    def from_totals(self, totals: pd.DataFrame) -> LinearModel:
        """Fit a model from ``collect_totals`` output, summing rows with the same label and bucket.

        Without IDF, the totals may use any multiple of the model's bucket count.
        """
        if totals.empty:
            raise NoExamplesError("training needs at least one example")
        class_indices, labels = pd.factorize(totals["label"], sort=True)
        # The extra last column holds the totals for ``ALL_DOCUMENTS_BUCKET``.
        n_terms, doc_freq = np.zeros(
            (2, len(labels), self.num_buckets + 1), dtype=np.int64
        )
        buckets = totals["bucket"].to_numpy()
        indices = class_indices, np.where(
            buckets == ALL_DOCUMENTS_BUCKET, -1, buckets % self.num_buckets
        )
        np.add.at(n_terms, indices, totals["n_terms"].to_numpy())
        np.add.at(doc_freq, indices, totals["doc_freq"].to_numpy())

        class_sizes = doc_freq[:, -1]
        feature_counts = n_terms[:, :-1]
        idf = None
        if self.use_idf:
            idf = compute_idf_array(class_sizes.sum(), doc_freq[:, :-1].sum(axis=0))
            feature_counts = feature_counts * idf
        return LinearModel(
            labels.tolist(),
            _smoothed_log_probs(class_sizes),
            _smoothed_log_probs(feature_counts),
            idf,
        )


def _smoothed_log_probs(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 1) / (counts + 1).sum(axis=-1, keepdims=True))


def parameter_table(totals_df: DataFrame, num_buckets: int = NUM_BUCKETS) -> DataFrame:
    """Compute model parameters from ``aggregate_bucket_totals`` output grouped by ``label``.

    Returns one row per label and bucket with ``log_prior``, ``log_likelihood`` and the underlying
    counts: the label's ``n_documents`` and its ``n_terms`` in the bucket.
    """
    class_totals_df = totals_df.groupBy("label").agg(
        F.max("doc_freq").alias("n_documents"),
        F.sum("n_terms").alias("all_terms"),
        collect_list(struct("bucket", "n_terms")).alias("used"),
    )
    empty_buckets = transform(
        array_except(sequence(lit(0), lit(num_buckets - 1)), col("used.bucket")),
        lambda bucket: struct(
            bucket.alias("bucket"), lit(0).cast("bigint").alias("n_terms")
        ),
    )
    # The unpartitioned window is safe because there is only one row per class.
    smoothed_size = col("n_documents") + 1
    priors_df = class_totals_df.withColumn(
        "log_prior",
        log(smoothed_size / F.sum(smoothed_size).over(Window.partitionBy())),
    )
    likelihood = (col("n_terms") + 1) / (col("all_terms") + num_buckets)
    return (
        priors_df.select("*", inline(concat("used", empty_buckets)))
        .where(col("bucket") != ALL_DOCUMENTS_BUCKET)
        .withColumn("log_likelihood", log(likelihood))
        .select(
            "label", "bucket", "n_documents", "n_terms", "log_prior", "log_likelihood"
        )
    )
