"""Term features: hashed counts, IDF weights, vocabularies and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from copydesk.operators import features, terms
from copydesk.queries.inputs import (
    TRAINING_PERIOD,
    load_english_articles,
    load_logged_terms,
    published_in,
)
from copydesk.sinks.scratch import stage

KEYWORDS_PER_ARTICLE = 5


def hashing_tf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log entry's term counts in 1000 hash buckets, as used by the classifiers."""
    return features.explode_buckets(
        features.hash_terms(load_logged_terms(spark, data_dir)), "entry_id"
    )


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the document frequency and IDF of each of 1000 buckets over the logged texts."""
    return features.build_idf_table(
        features.hash_terms(load_logged_terms(spark, data_dir, "cleaned_text"))
    )


def tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF for all English articles, fitting IDF on the training period only."""
    articles = load_english_articles(spark, data_dir, "published_at")
    hashed = stage(features.hash_terms(articles).drop("terms"))
    weights = features.fit_idf(hashed.where(published_in(TRAINING_PERIOD)))
    return features.compute_tfidf(hashed, weights, "article_id")


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the exact, contiguously indexed training vocabulary as an alternative to hashing."""
    corpus = stage(
        load_english_articles(spark, data_dir, where=published_in(TRAINING_PERIOD))
    )
    vocabulary = terms.build_indexed_vocabulary(corpus)
    return vocabulary.select("term", "term_index", "doc_freq", "n_occurrences", "idf")


def hash_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct terms per hash bucket for 10, 100 and 1000 buckets."""
    return features.build_collision_report(
        terms.count_terms(load_logged_terms(spark, data_dir))
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per label and overall (reported as label -1)."""
    entries = load_logged_terms(spark, data_dir, "label", "cleaned_text")
    return terms.estimate_vocabulary(entries, "label").select(
        when(col("overall"), "all").otherwise("label").alias("scope"),
        coalesce("label", lit(-1)).alias("label"),
        "n_entries",
        "n_occurrences",
        "approx_terms",
    )


def article_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms by TF-IDF for each English article."""
    corpus = stage(load_english_articles(spark, data_dir))
    keywords = terms.extract_keywords(corpus, "article_id", KEYWORDS_PER_ARTICLE)
    return keywords.select("article_id", "term_rank", "term", "tfidf")
