"""Five-stage pipeline that turns raw documents into training batches.

Each stage takes a Spark session, the previous stage's output and the input table directory. All
but the last preserve the input columns. Handling of nulls, duplicate rows, empty tables and extra
columns is determined by each stage's underlying operator.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from copydesk.llm import (
    decontamination,
    frames,
    jaccard,
    packing,
    pii,
    quality,
    queries,
)
from copydesk.llm.tokens import Tokenizer
from copydesk.session import build_session
from copydesk.sinks.commits import CommitLog


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all null and empty ones."""
    return quality.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (Jaccard >= 80% on five-word shingles)."""
    return jaccard.keep_one_per_class(
        docs, jaccard.SimilarityConfig(shingle_words=5, percent=80)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that match the benchmark, and drop documents that are mostly contaminated."""
    return decontamination.remove_contamination(
        docs, queries.read(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type. No documents are dropped."""
    return pii.mask_pii(docs, pii.fit_tagger(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents without truncation and return padded batches."""
    return packing.pack_batches(docs, Tokenizer.load())


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing intermediate results as Parquet in the shared directory."""
    docs = queries.documents(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = frames.settle(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> CommitLog:
    """Like ``run``, but checkpoint each stage's output by name so an interrupted run can resume.

    A stage is committed once its output is fully written, and is never recomputed. Raises
    ``ValueError`` if ``output_dir`` contains checkpoints built from a different input directory.
    """
    checkpoints = CommitLog(spark, output_dir)
    source_metadata = {"tables": sf_dir.rstrip("/")}
    if any(checkpoints.note(name) != source_metadata for name in checkpoints.names()):
        raise ValueError(f"{output_dir} holds stages that were not made from {sf_dir}")
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        if name not in checkpoints:
            output_df = stage(spark, docs, sf_dir)
            with frames.freeing_shuffles(spark):
                checkpoints.write(name, output_df, note=lambda: source_metadata)
        docs = checkpoints.read(name)
    return checkpoints


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into batches, or resume doing so."
    )
    parser.add_argument(
        "--tables", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder that receives every stage's rows"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    checkpoints = run_with_checkpoints(spark, args.tables, args.output)
    for name, _ in STAGES:
        print(
            name, checkpoints.read(name).count(), checkpoints.folder_of(name), sep="\t"
        )


if __name__ == "__main__":
    main()
