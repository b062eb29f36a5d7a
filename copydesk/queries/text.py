"""Language detection and text preprocessing queries over the article archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from copydesk.functions.sampling import TRAIN, assign_split
from copydesk.functions.text import article_text, normalize
from copydesk.models.byte_language import fit_detector, predict_language
from copydesk.operators import metrics
from copydesk.operators.articles import article_texts
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.funnel import build_cleaning_funnel
from copydesk.operators.lemmas import with_lemmas
from copydesk.operators.sizing import spread
from copydesk.operators.terms import count_terms
from copydesk.operators.transliteration import fold_texts, build_fold_map
from copydesk.plans.archive import prepare_corpus
from copydesk.queries.inputs import (
    TRAINING_PERIOD,
    load_archive_texts,
    load_stored_label_mapping,
)
from copydesk.sinks.scratch import make_scratch_folder
from copydesk.sources.tables import read_table
from copydesk.sources.words import load_cleaner, load_fold_map, load_stop_words


def detect_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each article's language and count the distinct stop words that match it."""
    cleaner = TextCleaner(load_stop_words(spark, data_dir))
    texts = cleaner.prepare(load_archive_texts(spark, data_dir))
    detections = texts.withColumn("verdict", cleaner.detect(col("text")))
    return detections.select("article_id", "verdict.*")


def language_detector_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the language detector's confusion matrix on documents with a known language."""
    cleaner = TextCleaner(load_stop_words(spark, data_dir))
    documents = spread(
        read_table(spark, data_dir, "documents").where(col("lang").isNotNull())
    )
    detected_lang = cleaner.detect(col("text"))["lang"].alias("prediction")
    predictions = cleaner.prepare(documents).select(
        col("lang").alias("label"), detected_lang
    )
    return metrics.compute_confusion_matrix(predictions).toDF(
        "true_lang", "detected_lang", "n_documents", "share"
    )


def detect_language_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a byte n-gram language detector on 90% of the documents and apply it to all of them."""
    labelled_documents = read_table(spark, data_dir, "documents").dropna(
        subset=["text", "lang"]
    )
    documents = spread(labelled_documents).withColumn("side", assign_split("doc_id"))
    return predict_language(
        documents, fit_detector(documents.where(col("side") == TRAIN))
    )


def ascii_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fold each article to ASCII using the fold map, and count its unmapped characters."""
    return fold_texts(
        load_archive_texts(spark, data_dir), load_fold_map(spark, data_dir)
    )


def _transliterate_articles(articles: DataFrame) -> DataFrame:
    fold_map = build_fold_map(spread(articles.select(article_text().alias("text"))))
    return fold_texts(article_texts(articles), fold_map)


def transliterate_any_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate articles from any script to ASCII. Symbols such as emoji become spaces."""
    return _transliterate_articles(read_table(spark, data_dir, "news_articles"))


def transliterate_world_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate the foreign-edition articles to ASCII."""
    return _transliterate_articles(read_table(spark, data_dir, "world_articles"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each article to lowercase ASCII without digits or punctuation."""
    normalized = normalize(col("text"), load_fold_map(spark, data_dir))
    return load_archive_texts(spark, data_dir).select(
        "article_id", normalized.alias("normalized_text")
    )


def _tokenize_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaner = TextCleaner(
        load_stop_words(spark, data_dir), load_fold_map(spark, data_dir)
    )
    texts = cleaner.prepare(load_archive_texts(spark, data_dir))
    tokenized = texts.withColumn("tokens", cleaner.tokens(col("text")))
    return tokenized.withColumn("kept", cleaner.without_stop_words(col("tokens")))


def remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English stop words from each article and report token counts before and after."""
    return _tokenize_articles(spark, data_dir).select(
        "article_id",
        array_join("kept", " ").alias("kept_text"),
        size("tokens").cast("bigint").alias("n_tokens"),
        size("kept").cast("bigint").alias("n_kept"),
    )


def build_lemma_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the noun lemma and occurrence count of each distinct token, excluding stop words."""
    term_counts = count_terms(
        _tokenize_articles(spark, data_dir).withColumnRenamed("kept", "terms")
    )
    lemma_table = with_lemmas(
        term_counts.withColumnRenamed("term", "token"),
        read_table(spark, data_dir, "noun_lexicon"),
        read_table(spark, data_dir, "noun_exceptions"),
    )
    return lemma_table.select("token", "lemma", "in_lexicon", "n_occurrences")


def preprocess_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the models' full preprocessing pipeline to every article, regardless of language."""
    cleaner = load_cleaner(spark, data_dir)
    texts = cleaner.prepare(load_archive_texts(spark, data_dir))
    cleaned = cleaner.with_terms(texts, cleaner.tokens(col("text")))
    return cleaned.select(
        "article_id",
        array_join("terms", " ").alias("cleaned_text"),
        size("terms").cast("bigint").alias("n_terms"),
    )


def prepare_training_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled, cleaned English training corpus partitioned by day, and read it back."""
    return prepare_corpus(
        read_table(spark, data_dir, "news_articles"),
        load_stored_label_mapping(spark, data_dir),
        load_cleaner(spark, data_dir),
        TRAINING_PERIOD,
        make_scratch_folder(spark, "corpus"),
    )


def corpus_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles and tokens left in each section after language filtering and cleaning."""
    articles = read_table(spark, data_dir, "news_articles")
    return build_cleaning_funnel(articles, load_cleaner(spark, data_dir))
