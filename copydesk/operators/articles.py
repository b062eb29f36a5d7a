"""Article archive operations: deduplication, recency ranking and upsert selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    first,
    lit,
    row_number,
    struct,
    when,
)

from copydesk.functions.text import article_text
from copydesk.functions.times import utc_day
from copydesk.operators.sizing import split_by_bloom_filter, spread

ARTICLE_FIELDS = (
    "published_at",
    "modified_at",
    "section_name",
    "headline",
    "body_text",
)


def deduplicate_articles(df: DataFrame) -> DataFrame:
    """Drop duplicates left by replayed loads. This shuffles, so filter and prune columns first.

    Each task deduplicates locally before the shuffle, so heavy duplication does not inflate it.
    """
    return df.dropDuplicates(["article_id"])


def deduplicate_wide_articles(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate wide article rows, optionally adding each article's row count as ``count_as``.

    Duplicates are detected from the ids alone, and only potential duplicates are shuffled. A scan
    small enough to need repartitioning anyway is deduplicated in that same shuffle.
    """

    def deduplicate_with_count(input_df: DataFrame) -> DataFrame:
        first_values = [
            first(name).alias(name) for name in df.drop("article_id").columns
        ]
        return input_df.groupBy("article_id").agg(
            count("*").alias("_copies"), *first_values
        )

    repartitioned_df = spread(df, "article_id")
    if repartitioned_df is df:
        duplicate_ids_df = df.groupBy("article_id").count().where(col("count") > 1)
        maybe_duplicate_df, unique_df = split_by_bloom_filter(
            df, duplicate_ids_df, "article_id"
        )
        deduped_df = unique_df.withColumn("_copies", lit(1)).unionByName(
            deduplicate_with_count(maybe_duplicate_df)
        )
    else:
        deduped_df = deduplicate_with_count(repartitioned_df)
    return deduped_df.select(
        *df.columns, *([col("_copies").alias(count_as)] if count_as else [])
    )


def article_texts(
    articles_df: DataFrame, *extra_cols: str, count_as: str | None = None
) -> DataFrame:
    """Return one row per stored article with its id, ``extra_cols`` and full ``text``."""
    texts_df = articles_df.select(
        "article_id", *extra_cols, article_text().alias("text")
    )
    return deduplicate_wide_articles(texts_df, count_as)


def newest(articles_df: DataFrame, page_size: int) -> DataFrame:
    """Return the latest articles with a 1-based ``recency_rank``, breaking ties by lowest id.

    Only ids and timestamps are ranked in a single task; the other columns stay distributed. An
    article with several timestamps is ranked by its latest one.
    """
    sort_cols = [desc("published_at"), "article_id"]
    # The top N articles fall within the top N distinct timestamps, so shuffle only those rows.
    timestamps_df = (
        articles_df.select("published_at")
        .distinct()
        .orderBy(sort_cols[0])
        .limit(page_size)
    )
    recent_df = articles_df.where(
        col("published_at") >= timestamps_df.agg(F.min("published_at")).scalar()
    )
    latest_df = recent_df.groupBy("article_id").agg(
        F.max("published_at").alias("published_at")
    )
    page_df = latest_df.orderBy(*sort_cols).limit(page_size)
    ranks_df = page_df.withColumn(
        "recency_rank", row_number().over(Window.orderBy(*sort_cols))
    )
    joined_df = recent_df.dropDuplicates(page_df.columns).join(
        ranks_df, page_df.columns
    )
    return joined_df.select(*articles_df.columns, "recency_rank")


def select_results_to_upsert(archive_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Select the complete search results to upsert into the archive, without reading any text.

    Keeps the most recently modified version. Ties prefer the archived version, then the last one
    fetched. A null ``modified_at`` is treated as oldest. Each output row has its ``fetch_id``,
    ``pos``, ``action`` and the affected ``days``. The archive may contain duplicate articles.
    """
    version = struct(
        "modified_at", "fetch_id", "pos", utc_day("published_at").alias("day")
    )
    fetched_df = results_df.select("article_id", version.alias("new"))
    existing_df = archive_df.select(
        "article_id", struct("modified_at", "published_day").alias("old")
    )
    maybe_matched_df, _ = split_by_bloom_filter(existing_df, results_df, "article_id")
    versions = fetched_df.unionByName(
        maybe_matched_df, allowMissingColumns=True
    ).groupBy("article_id")
    latest_df = versions.agg(
        F.max("new").alias("new"), first("old", ignorenulls=True).alias("old")
    )

    is_new = col("old").isNull()
    is_more_recent = coalesce(
        col("new.modified_at") > col("old.modified_at"),
        col("new.modified_at").isNotNull(),
    )
    days = when(is_new, array("new.day")).otherwise(
        array("new.day", "old.published_day")
    )
    action = when(is_new, "inserted").otherwise("updated")
    upserts_df = latest_df.where(col("new").isNotNull() & (is_new | is_more_recent))
    return upserts_df.select(
        "article_id",
        "new.fetch_id",
        "new.pos",
        action.alias("action"),
        days.alias("days"),
    )
