"""Export predictions as JSON documents for a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_json, struct, to_json

from copydesk.operators.metrics import correctness_score
from copydesk.sinks.commits import JSON_OPTIONS

DOCUMENT_FIELDS = (
    "entry_id",
    "article_id",
    "event_ts",
    "cleaned_text",
    "label",
    "probability",
    "prediction",
)


def export_documents(log_df: DataFrame, export_dir: str) -> DataFrame:
    """Write the logged predictions to a new directory as JSON Lines.

    Reads the output back and returns each line as ``document``, with its entry ID, label,
    prediction and score. Null fields are omitted. JSON has no NaN, so it is written as the string
    ``"NaN"``.
    """
    document = to_json(struct(*DOCUMENT_FIELDS, correctness_score()), JSON_OPTIONS)
    log_df.where(col("prediction").isNotNull()).select(document).write.text(export_dir)

    summary = from_json(
        "value", "entry_id bigint, label bigint, prediction bigint, score double"
    )
    lines = log_df.sparkSession.read.text(export_dir).select(
        summary.alias("summary"), "value"
    )
    return lines.select("summary.*", col("value").alias("document"))
