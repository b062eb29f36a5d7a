"""Naive Bayes over unhashed terms, stored as a table because it grows with the vocabulary.

With add-one smoothing, a term's log-likelihood in a class is log(1 + count) minus the log of the
class's smoothed total. The first part is 0 for classes without the term, so each term stores only
the classes it occurs in. The second part is subtracted once per article, for all its known terms.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    collect_list,
    concat,
    inline,
    lit,
    log1p,
    map_from_entries,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)

from copydesk.functions.arrays import count_term_frequencies
from copydesk.functions.constants import constant
from copydesk.models.examples import Examples, index_to_label
from copydesk.models.linear import TIE_TOLERANCE
from copydesk.operators.features import MIN_DOC_FREQ
from copydesk.operators.sizing import lookup_join
from copydesk.operators.terms import compute_term_statistics
from copydesk.sinks.scratch import stage

# Sentinel class added to every term with a gain of 1, so its sum counts in-vocabulary terms.
_KNOWN = -1


def fit_and_predict(
    examples: Examples, df: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Train on ``examples`` and return ``df`` with ``terms`` replaced by a ``prediction``.

    Terms found in fewer than ``min_doc_freq`` examples are ignored. The columns of ``df`` other
    than ``terms`` must form a unique key. Both inputs are read repeatedly, so pass staged tables.
    """
    n_classes = len(examples.labels)
    keys = df.drop("terms").columns
    vocabulary_df = _build_vocabulary(examples, min_doc_freq)
    totals_df = (
        vocabulary_df.select(inline("classes")).groupBy("class").agg(F.sum("count"))
    )
    totals = dict(totals_df.collect())
    log_totals = [
        math.log(totals.get(c, 0) + totals.get(_KNOWN, 1)) for c in range(n_classes)
    ]
    log_priors = [
        math.log((n + 1) / (examples.count + n_classes)) for n in examples.class_sizes
    ]

    term_counts_df = df.select(*keys, inline(count_term_frequencies("terms")))
    joined_df = lookup_join(
        term_counts_df, vocabulary_df, "term", "doc_freq", row_bytes=64 + 40 * n_classes
    )
    gains_df = joined_df.select(*keys, "n", inline("classes")).select(
        *keys, "class", (col("n") * col("gain")).alias("gain")
    )
    sums_df = (
        gains_df.union(df.select(*keys, lit(_KNOWN), lit(0.0)))
        .groupBy(*keys, "class")
        .agg(F.sum("gain").alias("gain"))
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("class", "gain"))).alias("gains"))
    )
    log_normalizers = constant(log_totals, "array<double>")
    n_known = col("gains")[_KNOWN]
    scores = transform(
        constant(log_priors, "array<double>"),
        lambda log_prior, c: log_prior
        + zeroifnull(try_element_at("gains", c))
        - n_known * log_normalizers[c],
    )
    scored_df = sums_df.withColumn("scores", scores).withColumn(
        "best", array_max("scores")
    )
    is_best = transform("scores", lambda score: score >= col("best") - TIE_TOLERANCE)
    prediction = index_to_label(examples.labels, array_position(is_best, True) - 1)
    return scored_df.select(*keys, prediction.alias("prediction"))


def _build_vocabulary(examples: Examples, min_doc_freq: int) -> DataFrame:
    """Return each ``term`` with ``doc_freq`` and the ``count`` and ``gain`` for its ``classes``."""
    count = col("n_occurrences")
    class_entry = struct(
        col("label").alias("class"), count.alias("count"), log1p(count).alias("gain")
    )
    sentinel_entry = struct(
        lit(_KNOWN).alias("class"), lit(1).alias("count"), lit(1.0).alias("gain")
    )
    classes = concat(collect_list(class_entry), array(sentinel_entry)).alias("classes")
    grouped_by_term = compute_term_statistics(examples.numbered(), "label").groupBy(
        "term"
    )
    vocabulary_df = grouped_by_term.agg(F.sum("doc_freq").alias("doc_freq"), classes)
    return stage(vocabulary_df.where(col("doc_freq") >= min_doc_freq))
