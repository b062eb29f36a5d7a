"""Term counts, vocabularies and rankings computed from a corpus's ``terms`` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    posexplode,
    posexplode_outer,
    size,
    spark_partition_id,
    when,
    zeroifnull,
)

from copydesk.functions.arrays import count_term_frequencies, explode_computed
from copydesk.operators.features import MIN_DOC_FREQ, idf
from copydesk.operators.ordered import top_k, with_row_index
from copydesk.operators.sizing import lookup_join
from copydesk.sinks.scratch import stage

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14
_SKETCH_SHARDS = 256


def count_terms(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_occurrences`` per group and ``term``."""
    occurrences = df.select(*group_cols, explode_computed("terms").alias("term"))
    return occurrences.groupBy(*group_cols, "term").agg(
        count("*").alias("n_occurrences")
    )


def compute_term_statistics(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``n_occurrences`` and ``doc_freq`` per group and ``term``.

    Only partial aggregates are shuffled.
    """
    # Append each row's distinct terms to its terms so that one explode yields both counts.
    pos_term = posexplode(concat("terms", array_distinct("terms"))).alias(
        "_pos", "term"
    )
    exploded = df.withColumn("_length", size("terms")).select(
        *group_cols, "_length", pos_term
    )
    is_occurrence = col("_pos") < col("_length")
    return exploded.groupBy(*group_cols, "term").agg(
        count_if(is_occurrence).alias("n_occurrences"),
        count_if(~is_occurrence).alias("doc_freq"),
    )


def compute_term_shares(df: DataFrame) -> DataFrame:
    """Return ``compute_term_statistics`` with each term's ``share`` of all occurrences."""
    counts = stage(compute_term_statistics(df))
    total = counts.agg(F.sum("n_occurrences")).scalar()
    return counts.withColumn("share", col("n_occurrences") / total)


def vocabulary(corpus: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> DataFrame:
    """Return the statistics and ``idf`` of terms found in at least ``min_doc_freq`` documents.

    ``corpus`` is scanned more than once, so stage it first.
    """
    n_documents = corpus.agg(count("*")).scalar()
    frequent_terms = compute_term_statistics(corpus).where(
        col("doc_freq") >= min_doc_freq
    )
    return frequent_terms.withColumn(
        "idf", idf(n_documents, col("doc_freq"), min_doc_freq)
    )


def build_indexed_vocabulary(
    corpus: DataFrame, min_doc_freq: int = MIN_DOC_FREQ
) -> DataFrame:
    """Return ``vocabulary`` with a contiguous ``term_index``, ordered by descending frequency."""
    order_by = [desc("n_occurrences"), "term"]
    return with_row_index(vocabulary(corpus, min_doc_freq), "term_index", order_by)


def rank_terms(counts: DataFrame, group_cols: Sequence[str], k: int) -> DataFrame:
    """Return each group's ``k`` most frequent terms with a ``term_rank``, breaking ties by term."""
    return top_k(counts, group_cols, [desc("n_occurrences"), "term"], k, "term_rank")


def extract_keywords(corpus: DataFrame, key_col: str, k: int) -> DataFrame:
    """Return each document's top ``k`` terms by ``tfidf``. Expects a staged corpus."""
    counts = corpus.select(key_col, inline(count_term_frequencies("terms")))
    weights = stage(vocabulary(corpus).select("term", "doc_freq", "idf"))
    scored = lookup_join(counts, weights, "term", frequency="doc_freq").select(
        key_col, "term", (col("n") * col("idf")).alias("tfidf")
    )
    # Compare to nine decimal places so that floating-point noise does not break ties.
    rounded_score = floor(col("tfidf") * 1e9 + 0.5)
    return top_k(scored, [key_col], [rounded_score.desc(), "term"], k, "term_rank")


def _shard_id() -> Column:
    """Return a shard ID for two-stage aggregation, so that no single task merges every sketch."""
    return (spark_partition_id() % _SKETCH_SHARDS).alias("shard")


def estimate_vocabulary(df: DataFrame, group_col: str) -> DataFrame:
    """Estimate the number of distinct terms per group with HyperLogLog sketches.

    Returns ``approx_terms`` along with exact ``n_entries`` and ``n_occurrences``. An extra row,
    flagged as ``overall``, merges the sketches of all groups.
    """
    exploded = df.select(
        group_col, _shard_id(), posexplode_outer("terms").alias("_pos", "term")
    )
    sketches = exploded.groupBy(group_col, "shard").agg(
        count_if(coalesce("_pos", lit(0)) == 0).alias("n_entries"),
        count("term").alias("n_occurrences"),
        hll_sketch_agg("term", _HLL_PRECISION).alias("sketch"),
    )
    scoped_sketches = sketches.withColumn(
        "overall", explode(array(lit(False), lit(True)))
    )
    placeholder_row = df.sparkSession.range(1, numPartitions=1).select(
        lit(True).alias("overall")
    )
    return (
        scoped_sketches.unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy("overall", when(~col("overall"), col(group_col)).alias(group_col))
        .agg(
            zeroifnull(F.sum("n_entries")).alias("n_entries"),
            zeroifnull(F.sum("n_occurrences")).alias("n_occurrences"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_terms"),
        )
    )


def estimate_frequent_terms(
    df: DataFrame, group_col: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate each group's frequent terms with a sketch sized independently of the vocabulary.

    ``tolerance`` is a fraction of ``total_occurrences``. Terms with a share of at least twice the
    tolerance are always reported, and terms below the tolerance never are. The error in
    ``approx_occurrences`` is bounded by the tolerance.
    """
    max_reported = math.ceil(1 / tolerance)
    # The sketch error is below 3.5 / max_tracked of the total, less than half the tolerance.
    max_tracked = 10 * max_reported
    shard_sketches = (
        df.select(group_col, _shard_id(), explode_computed("terms").alias("term"))
        .groupBy(group_col, "shard")
        .agg(
            expr(f"approx_top_k_accumulate(term, {max_tracked}) AS sketch"),
            count("*").alias("n"),
        )
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {max_reported})"
    top_terms = shard_sketches.groupBy(group_col).agg(
        expr(top_k_sql).alias("top"), F.sum("n").alias("total_occurrences")
    )
    estimates = top_terms.select(
        group_col,
        inline("top").alias("term", "approx_occurrences"),
        "total_occurrences",
    )
    threshold = 1.5 * tolerance * col("total_occurrences")
    return estimates.where(col("approx_occurrences") >= threshold)
