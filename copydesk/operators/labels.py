"""Label encoding: maps section names to the class labels used in messages and models."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from copydesk.functions.constants import lookup
from copydesk.operators.sizing import collect_bounded, create_local_dataframe
from copydesk.sinks import files
from copydesk.sources.tables import SCHEMAS

MAX_CLASSES = 100_000

LabelMapping = Mapping[str, int]


def build_label_mapping(results: DataFrame) -> dict[str, int]:
    """Assign zero-based labels to the sections in search results, in order of first appearance."""
    first_seen = results.groupBy("section_name").agg(
        F.min(struct("fetch_id", "pos")).alias("first")
    )
    sections = collect_bounded(
        first_seen.select("section_name", "first.*"), MAX_CLASSES, "sections"
    )
    ordered = sections.sort_by([("fetch_id", "ascending"), ("pos", "ascending")])
    return {
        name: label for label, name in enumerate(ordered["section_name"].to_pylist())
    }


def extend_label_mapping(
    mapping: LabelMapping, sections: Iterable[str]
) -> dict[str, int]:
    """Preserve existing labels and label new sections in order, starting after the highest label."""
    new_sections = [
        section for section in dict.fromkeys(sections) if section not in mapping
    ]
    next_label = max(mapping.values(), default=-1) + 1
    return {
        **mapping,
        **{section: label for label, section in enumerate(new_sections, next_label)},
    }


def collect_label_mapping(labels: DataFrame) -> dict[str, int]:
    table = collect_bounded(labels, MAX_CLASSES, "sections").sort_by("label")
    return dict(zip(table["section_name"].to_pylist(), table["label"].to_pylist()))


def to_table(spark: SparkSession, mapping: LabelMapping) -> DataFrame:
    columns = {"section_name": list(mapping), "label": list(mapping.values())}
    return create_local_dataframe(spark, columns, SCHEMAS["section_labels"])


def write_label_mapping(spark: SparkSession, path: str, mapping: LabelMapping) -> None:
    """Write the mapping as a single JSON object, overwriting any existing file."""
    files.write_text(spark, path, json.dumps(mapping), replace=True)


def read_label_mapping(spark: SparkSession, path: str) -> dict[str, int]:
    return json.loads(files.read_text(spark, path))


def section_to_label(
    mapping: LabelMapping, section_col: str = "section_name"
) -> Column:
    """Return the label for ``section_col``, or null if the section is unmapped."""
    return lookup(mapping, col(section_col), "bigint")


def with_known_label(articles: DataFrame, mapping: LabelMapping) -> DataFrame:
    """Add ``label`` and drop articles whose section is unmapped."""
    return articles.withColumn("label", section_to_label(mapping)).where(
        col("label").isNotNull()
    )


def label_to_section(mapping: LabelMapping, label_col: str) -> Column:
    """Return the section name for ``label_col``, or null if the label is unmapped."""
    return lookup({label: name for name, label in mapping.items()}, col(label_col))


def encode_sections(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Add each article's ``label`` and a ``status`` that explains any missing label."""
    status = (
        when(col("label").isNotNull(), "labelled")
        .when(col("section_name").isNull(), "no_section")
        .otherwise("unknown_section")
    )
    labelled_df = articles.withColumn(
        "label", section_to_label(collect_label_mapping(labels))
    )
    return labelled_df.select(*articles.columns, "label", status.alias("status"))


def with_section_names(
    df: DataFrame,
    labels: DataFrame,
    label_col: str = "prediction",
    output_col: str = "predicted_section",
) -> DataFrame:
    """Add the section name for ``label_col`` as ``output_col``, or null if the label is unmapped."""
    section_names = labels.select(
        col("label").alias(label_col), col("section_name").alias(output_col)
    )
    return df.join(section_names, label_col, "left").select(*df.columns, output_col)


def compare_label_mappings(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two label mappings and show how a consumer of the old one would decode each new label."""
    old_label = col("stored_label")
    new_label = col("fresh_label")
    joined_df = old_df.withColumnRenamed("label", "stored_label").join(
        new_df.withColumnRenamed("label", "fresh_label"), "section_name", "full"
    )
    status = (
        when(old_label.isNull(), "added")
        .when(new_label.isNull(), "dropped")
        .when(old_label == new_label, "same")
        .otherwise("renumbered")
    )
    return with_section_names(
        joined_df.withColumn("status", status), old_df, "fresh_label", "read_as"
    )
