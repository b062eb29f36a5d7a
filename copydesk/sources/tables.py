"""Input table schemas and readers. Each table is a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from copydesk.sinks import files

SCHEMAS = {
    "news_articles": (
        "article_id bigint, published_at timestamp, modified_at timestamp, section_name string,"
        " headline string, body_text string"
    ),
    "search_pages": (
        "fetch_id bigint, crawl_id bigint, from_date string, to_date string, page_no int,"
        " fetched_at timestamp, payload string"
    ),
    "topic_messages": "message_id bigint, msg_key binary, msg_value binary, event_ts timestamp",
    "prediction_log": (
        "entry_id bigint, batch_id bigint, model_name string, article_id bigint,"
        " event_ts timestamp, cleaned_text string, label bigint, probability array<double>,"
        " prediction bigint"
    ),
    "world_articles": "article_id bigint, headline string, body_text string",
    "section_labels": "section_name string, label bigint",
    "saved_models": "model_name string, label bigint, intercept double, weights array<double>",
    "stop_words": "lang string, word string",
    "noun_lexicon": "lemma string",
    "noun_exceptions": "word_form string, lemma string",
    "ascii_folds": "symbol string, replacement string",
    "documents": "doc_id bigint, text string, lang string",
}
ALL_FILES = 2**31 - 1


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(
        spark, table_path(data_dir, name), SCHEMAS[name], files_per_batch
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive in a folder, or read a single file as a stream.

    By default, each micro-batch is capped at 1 GiB per core, so an interruption loses little work.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", spark.sparkContext.defaultParallelism * 2**30
        )
    if files.is_file(spark, path):
        # File stream sources only accept folders and globs, so turn the file path into a glob.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)
