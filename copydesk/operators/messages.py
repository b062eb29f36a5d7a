"""Message serialization for the topic: UTF-8 ``<decimal label>||<article text>``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    is_valid_utf8,
    lit,
    octet_length,
    substr,
    substring_index,
    when,
)

from copydesk.functions.text import article_text

DELIMITER = "||"
# Any number of up to 18 digits fits in 64 bits.
_LABEL_PATTERN = r"^[0-9]{1,18}\z"


def encode_messages(articles: DataFrame) -> DataFrame:
    """Encode labelled articles as messages, keyed by article ID to distribute them over partitions."""
    value = concat(col("label").cast("string"), lit(DELIMITER), article_text())
    return articles.select(
        col("article_id").cast("string").cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        col("published_at").alias("event_ts"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Split each message at its first delimiter into ``label`` and ``text``. Supports streaming.

    For malformed messages both are null, ``reason`` holds the error and ``raw`` the original bytes.
    """
    value = col("msg_value").cast("string")
    prefix = substring_index(value, DELIMITER, 1)
    reason = (
        when(value.isNull(), "no_value")
        .when(~is_valid_utf8(value), "bad_utf8")
        .when(~value.contains(DELIMITER), "no_delimiter")
        .when(~prefix.rlike(_LABEL_PATTERN), "bad_label")
    )
    is_valid = col("reason").isNull()
    text = substr(col("msg_value"), octet_length(prefix) + len(DELIMITER) + 1)
    return messages.withColumn("reason", reason).select(
        "message_id",
        "event_ts",
        when(is_valid, prefix.try_cast("bigint")).alias("label"),
        when(is_valid, text.cast("string")).alias("text"),
        "reason",
        when(~is_valid, col("msg_value")).alias("raw"),
    )


def filter_valid_messages(decoded: DataFrame) -> DataFrame:
    return decoded.where(col("reason").isNull()).drop("reason", "raw")


def rejected_messages(decoded: DataFrame) -> DataFrame:
    rejected_df = decoded.where(col("reason").isNotNull())
    return rejected_df.select("message_id", "event_ts", "reason", "raw")
