"""Queries that run the corpus operators on full tables, given a SparkSession and data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from copydesk.llm import (
    credentials,
    decontamination,
    jaccard,
    language,
    packing,
    pii,
    quality,
    substrings,
    toxicity,
)
from copydesk.llm.pii_patterns import PATTERN_KINDS
from copydesk.llm.tokens import Tokenizer
from copydesk.operators.sizing import spread
from copydesk.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all documents, sorting after any repartition so task retries see the same row order."""
    docs = read(spark, data_dir, "documents")
    repartitioned = spread(docs, "doc_id")
    return (
        docs
        if repartitioned is docs
        else repartitioned.sortWithinPartitions("doc_id", "text")
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language using a text model trained on the documents."""
    model = language.fit_text_model(documents(spark, data_dir))
    return language.identify_languages(
        spread(read(spark, data_dir, "pages"), "page_id"), model
    )


def secret_ownership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    docs = read(spark, data_dir, "documents")
    scanned = credentials.scan_secrets(docs, owner="source", repository="doc_id")
    kinds = [detector.kind for detector in credentials.BASE_DETECTORS]
    findings = col("findings")
    base_findings = F.filter(findings, lambda finding: finding["kind"].isin(kinds))
    return scanned.select(
        "doc_id",
        *_span_summary(findings, base_findings, kinds),
        *(_count(findings, "verdict", verdict) for verdict in ("live", "example")),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return word counts and a hash of the remaining text."""
    cleaned = substrings.remove_repeated_passages(documents(spark, data_dir), window=35)
    single_spaced = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(single_spaced, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, combining pattern matches with the tagger's predictions."""
    docs = documents(spark, data_dir)
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span["by_pattern"])
    scanned = pii.find_pii(docs, pii.fit_tagger(docs))
    return scanned.select("doc_id", *_span_summary(spans, base_spans, PATTERN_KINDS))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity over three-word shingles."""
    config = jaccard.SimilarityConfig(shingle_words=3, percent=90)
    return jaccard.cluster_near_duplicates(
        documents(spark, data_dir), config, count_links=True
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination: words in a 10-gram shared with a benchmark item."""
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the quality rules."""
    metrics = (
        quality.WORDS,
        quality.WORD_CHARS,
        quality.SYMBOLS,
        quality.DUPLICATE_LINES,
        quality.REPEATED_WORDS,
    )
    too_short = col("n_words") < quality.MIN_WORDS
    repetitive = 100 * col("n_repeat_words") > quality.MAX_REPEATED_PERCENT * col(
        "n_words"
    )
    return quality.evaluate_quality(documents(spark, data_dir), report=metrics).select(
        "doc_id",
        *(metric.name for metric in metrics),
        (too_short | repetitive).alias("base_failed"),
        "kept",
    )


def training_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents and pack them into padded batches of token ids."""
    return packing.pack_batches(documents(spark, data_dir), Tokenizer.load())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    docs = documents(spark, data_dir)
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(
        docs, read(spark, data_dir, "labels").where(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "n_clauses",
    )


def _count(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return size(matching).cast("bigint").alias(f"n_{value}")


def _format_spans(spans: Column) -> Column:
    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    return array_join(transform(spans, format_span), ",")


def _span_summary(
    spans: Column, base_spans: Column, kinds: Sequence[str]
) -> list[Column]:
    """Return per-kind counts and a hash of ``base_spans``, plus all spans as ``kind:start:end``."""
    counts = [_count(base_spans, "kind", kind) for kind in kinds]
    return [
        *counts,
        sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(spans).alias("spans"),
    ]
