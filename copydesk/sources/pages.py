"""Raw news search API responses: one row per fetch, with the response body in ``payload``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    size,
    when,
)

from copydesk.functions.arrays import posexplode_computed
from copydesk.functions.times import try_parse_instant
from copydesk.sources.tables import SCHEMAS, stream_parquet

# Parse results as raw JSON strings first, so a malformed result cannot affect the rest of its page.
PAGE_SCHEMA = "struct<response: struct<pages: string, results: array<string>>>"
RESULT_SCHEMA = (
    "id bigint, sectionName string, webPublicationDate string,"
    " fields struct<headline: string, bodyText: string, lastModified: string>"
)
BAD_PAGE = "bad_page"
# Required columns and the rejection reason used when each is null, in order of precedence.
MISSING_FIELD_REASONS = {
    "article_id": "no_id",
    "published_at": "no_date",
    "section_name": "no_section",
    "headline": "no_headline",
    "body_text": "no_body",
}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMAS["search_pages"]).parquet(path)


def stream_pages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    return stream_parquet(spark, path, SCHEMAS["search_pages"], files_per_batch)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add ``pages_announced`` and the raw ``results``, which is null iff the page is invalid.

    A page is valid if it is well-formed JSON and ``response.results`` is an array.
    """
    # Spark stops parsing after the first JSON value, so wrap the payload to detect trailing data.
    envelope = from_json(
        concat(lit('{"pages":['), "payload", lit('],"closed":true}')),
        f"pages array<{PAGE_SCHEMA}>, closed boolean, broken string",
        _STRICT_JSON_OPTIONS,
    )
    parsed = col("_envelope")
    response = get(parsed["pages"], 0)["response"]
    is_valid_json = (
        parsed["broken"].isNull() & parsed["closed"] & (size(parsed["pages"]) == 1)
    )
    is_valid_page = is_valid_json & response["results"].isNotNull()
    columns = {
        "results": when(is_valid_page, response["results"]),
        "pages_announced": when(is_valid_page, response["pages"].try_cast("bigint")),
    }
    return (
        pages.withColumn("_envelope", envelope).withColumns(columns).drop("_envelope")
    )


def validate_results(pages: DataFrame) -> DataFrame:
    """Return one row per result, plus one at ``pos`` -1 per invalid page. Supports streaming.

    ``reason`` is null for valid results. Rejected rows keep their ``raw`` content.
    """
    is_bad_page = col("results").isNull()
    elements = parse_pages(pages).select(
        "fetch_id",
        "page_no",
        is_bad_page.alias("bad_page"),
        coalesce("results", array("payload")).alias("elements"),
    )
    exploded = elements.select(
        "fetch_id",
        "page_no",
        "bad_page",
        posexplode_computed("elements").alias("pos", "raw"),
    )
    result = when(~col("bad_page"), from_json("raw", RESULT_SCHEMA))
    # The generator blocks predicate pushdown, which would re-parse the JSON for each later filter.
    results = exploded.select("*", inline(array(result))).select(
        "fetch_id",
        when(col("bad_page"), -1).otherwise(col("pos")).alias("pos"),
        "page_no",
        col("id").alias("article_id"),
        try_parse_instant(col("webPublicationDate")).alias("published_at"),
        try_parse_instant(col("fields.lastModified")).alias("modified_at"),
        col("sectionName").alias("section_name"),
        col("fields.headline").alias("headline"),
        col("fields.bodyText").alias("body_text"),
        "raw",
    )
    reason = when(col("pos") < 0, BAD_PAGE)
    for column, reason_code in MISSING_FIELD_REASONS.items():
        reason = reason.when(col(column).isNull(), reason_code)
    validated = results.withColumn("reason", reason)
    return validated.withColumn("raw", when(col("reason").isNotNull(), col("raw")))


def explode_page_results(pages: DataFrame) -> DataFrame:
    """Explode valid pages into one row per result, valid or not, with its page and position."""
    return validate_results(pages).where(col("pos") >= 0).drop("reason", "raw")


def filter_valid_results(judged: DataFrame) -> DataFrame:
    """Return the rows from ``validate_results`` that passed validation."""
    return judged.where(col("reason").isNull()).drop("reason", "raw")


def rejected_results(judged: DataFrame) -> DataFrame:
    """Return the rows from ``validate_results`` that should be quarantined."""
    rejected = judged.where(col("reason").isNotNull())
    return rejected.select("fetch_id", "pos", "article_id", "reason", "raw")
