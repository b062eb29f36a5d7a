"""Jobs that maintain the article archive and the tables derived from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, explode, lit, when

from copydesk.functions.text import split_terms
from copydesk.functions.times import utc_day
from copydesk.models.bundle import dictionary_path
from copydesk.operators.articles import (
    ARTICLE_FIELDS,
    article_texts,
    select_results_to_upsert,
    deduplicate_wide_articles,
)
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.labels import (
    LabelMapping,
    read_label_mapping,
    with_known_label,
    write_label_mapping,
)
from copydesk.operators.sizing import broadcast_if_small, spread
from copydesk.periods import Period, require_disjoint
from copydesk.sinks.scratch import stage
from copydesk.sinks.tables import DailyTable, PartitionedTable, VersionedTable
from copydesk.sources.pages import filter_valid_results, validate_results

_PARTITION_COLUMN = "published_day"


def update_archive(
    pages: DataFrame, archive_dir: str, seed: DataFrame | None = None
) -> DataFrame:
    """Upsert the pages' valid results into the archive and return it with each row's ``action``.

    The archive is partitioned by publication day, and only affected partitions are rewritten. They
    are replaced atomically, so an interrupted merge leaves the archive unchanged. A new archive is
    initialized from the articles in ``seed``, if given, and written once with the results already
    merged in.
    """
    table = PartitionedTable(pages.sparkSession, archive_dir, _PARTITION_COLUMN)
    results = stage(filter_valid_results(validate_results(spread(pages))))
    merge_id = table.n_writes()
    is_new = merge_id == 0
    if is_new:
        initial_rows = results.limit(0) if seed is None else seed
        archive = _to_archive_rows(
            initial_rows.withColumn("action", lit("kept")), merge_id
        )
    else:
        archive = table.read()

    upserts = stage(select_results_to_upsert(archive, results))
    affected_days = _collect_distinct_days(upserts.select(explode("days")))
    if affected_days or is_new:
        upserts = broadcast_if_small(upserts.drop("days"))
        incoming = _to_archive_rows(
            results.join(upserts, ["article_id", "fetch_id", "pos"]), merge_id
        )
        existing = (
            deduplicate_wide_articles(archive) if is_new else table.read(affected_days)
        )
        updates = upserts.where(col("action") == "updated")
        unchanged = existing.join(updates, "article_id", "left_anti")
        table.replace(affected_days, unchanged.unionByName(incoming))

    action = when(col("merge") == merge_id, col("action")).otherwise("kept")
    return table.read().select("article_id", *ARTICLE_FIELDS, action.alias("action"))


def read_archive(spark: SparkSession, archive_dir: str, period: Period) -> DataFrame:
    """Read the archived articles for a period, pruning all other partitions."""
    archive = PartitionedTable(spark, archive_dir, _PARTITION_COLUMN).read()
    return archive.where(period.contains_day(_PARTITION_COLUMN)).select(
        "article_id", *ARTICLE_FIELDS
    )


def _to_archive_rows(articles: DataFrame, merge_id: int) -> DataFrame:
    day = utc_day("published_at").alias(_PARTITION_COLUMN)
    return articles.select(
        "article_id", *ARTICLE_FIELDS, "action", lit(merge_id).alias("merge"), day
    )


def _collect_distinct_days(days_df: DataFrame) -> list[str | None]:
    """Collect a single date column's distinct values. Low cardinality keeps the result small."""
    return days_df.distinct().select(days_df[0].cast("string")).toArrow()[0].to_pylist()


def split_by_time(
    articles: DataFrame, training: Period, testing: Period, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write the articles from two disjoint periods to the ``train`` and ``test`` tables."""
    require_disjoint(training, testing)
    splits = []
    for name, period in (("train", training), ("test", testing)):
        table = VersionedTable(articles.sparkSession, f"{output_dir}/{name}")
        table.replace(
            deduplicate_wide_articles(articles.where(period.contains("published_at")))
        )
        splits.append(table.read())
    return tuple(splits)


def prepare_corpus(
    articles: DataFrame,
    label_mapping: LabelMapping,
    cleaner: TextCleaner,
    period: Period,
    corpus_dir: str,
) -> DataFrame:
    """Overwrite one period of the labelled, cleaned corpus and return the full stored corpus.

    The label mapping and cleaner settings are saved with the corpus for models trained on it.
    Later writes must use the same cleaner settings and may add labels, but not renumber them.
    """
    _save_corpus_settings(articles.sparkSession, corpus_dir, label_mapping, cleaner)
    labelled = with_known_label(
        articles.where(period.contains("published_at")), label_mapping
    )
    texts = article_texts(labelled, "published_at", "label")
    corpus = cleaner.clean(texts).select(
        "article_id",
        utc_day("published_at").alias(_PARTITION_COLUMN),
        "label",
        array_join("terms", " ").alias("cleaned_text"),
    )
    table = DailyTable(articles.sparkSession, corpus_dir, _PARTITION_COLUMN)
    table.replace(period, corpus)
    return table.read()


def read_corpus(spark: SparkSession, corpus_dir: str, period: Period) -> DataFrame:
    """Read the corpus for a period with a ``terms`` column, pruning all other partitions."""
    corpus = (
        DailyTable(spark, corpus_dir, _PARTITION_COLUMN)
        .read()
        .where(period.contains_day(_PARTITION_COLUMN))
    )
    return corpus.withColumn("terms", split_terms()).drop("cleaned_text")


def load_corpus_settings(
    spark: SparkSession, corpus_dir: str
) -> tuple[TextCleaner, LabelMapping]:
    label_mapping = read_label_mapping(spark, dictionary_path(corpus_dir))
    return TextCleaner.load(spark, f"{corpus_dir}/cleaning"), label_mapping


def _save_corpus_settings(
    spark: SparkSession,
    corpus_dir: str,
    label_mapping: LabelMapping,
    cleaner: TextCleaner,
) -> None:
    try:
        stored_cleaner, stored_mapping = load_corpus_settings(spark, corpus_dir)
    except FileNotFoundError:
        write_label_mapping(spark, dictionary_path(corpus_dir), label_mapping)
        cleaner.save(spark, f"{corpus_dir}/cleaning")
        return
    if not (
        cleaner.cleans_like(stored_cleaner)
        and stored_mapping.items() <= label_mapping.items()
    ):
        raise ValueError(
            f"{corpus_dir} was cleaned or labelled differently; use a new folder"
        )
    write_label_mapping(spark, dictionary_path(corpus_dir), label_mapping)
