"""Queries that train, tune and compare section classifiers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, pmod, when

from copydesk.functions.sampling import HOLDOUT, TRAIN, assign_fold, assign_split
from copydesk.functions.times import utc_day
from copydesk.models import experiments, tuning, vocabulary_bayes
from copydesk.models.backtest import weekly_backtest
from copydesk.models.examples import Examples, label_to_index
from copydesk.models.forest import Forest
from copydesk.models.logistic import ConvergedLogistic, Logistic
from copydesk.models.naive_bayes import NaiveBayes, parameter_table
from copydesk.models.svm import Svm
from copydesk.operators import metrics
from copydesk.operators.features import (
    BUCKET_GRID,
    NUM_BUCKETS,
    aggregate_bucket_totals,
    hash_terms,
    vectorize,
)
from copydesk.periods import Period
from copydesk.plans.system import train_publish_classify
from copydesk.plans.training import train_on_messages, train_on_pages
from copydesk.queries.inputs import (
    POST_TRAINING_PERIOD,
    PUBLISHING_PERIOD,
    TRAINING_PERIOD,
    build_label_mapping_from_pages,
    published_in,
    load_labelled_examples,
)
from copydesk.sinks.scratch import make_scratch_folder, stage
from copydesk.sources.tables import stream_table, table_path
from copydesk.sources.topic import FolderTopic
from copydesk.sources.words import load_cleaner
from copydesk.streaming.learning import OnlineNaiveBayes

BACKTEST_HISTORY_DAYS = 32
TOPIC_TRAINING = Period.parse(None, "2019-01-01")


def _stage_vectors(
    spark: SparkSession,
    data_dir: str,
    period: Period,
    widths: Iterable[int] = (NUM_BUCKETS,),
) -> DataFrame:
    return stage(vectorize(load_labelled_examples(spark, data_dir, period), widths))


def _split_train_test(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    return corpus.where(published_in(TRAINING_PERIOD)), corpus.where(
        published_in(POST_TRAINING_PERIOD)
    )


def naive_bayes_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute naive Bayes log priors and per-bucket log likelihoods for the training period."""
    hashed = hash_terms(load_labelled_examples(spark, data_dir, TRAINING_PERIOD))
    return parameter_table(aggregate_bucket_totals(hashed, "label")).select(
        col("label").alias("section_name"),
        "bucket",
        "n_terms",
        "log_prior",
        "log_likelihood",
    )


def naive_bayes_holdout_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-section holdout metrics for naive Bayes trained on an unhashed vocabulary."""
    corpus = stage(load_labelled_examples(spark, data_dir, TRAINING_PERIOD.onwards()))
    train_df, test_df = _split_train_test(corpus)
    predictions = vocabulary_bayes.fit_and_predict(
        Examples(train_df), test_df.drop("published_at")
    )
    return metrics.compute_class_metrics(predictions).withColumnRenamed(
        "label", "section_name"
    )


def cross_validate_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three-fold cross-validation of naive Bayes and report scores by bucket count and fold."""
    examples = _stage_vectors(spark, data_dir, TRAINING_PERIOD)
    with_folds = examples.withColumn(
        "fold", pmod("article_id", lit(tuning.FOLDS)).cast("int")
    )
    scores = tuning.cross_validate(with_folds, tuning.GRIDS["nb"])
    return tuning.with_hyperparameters(
        scores, tuning.GRIDS["nb"], num_buckets="int"
    ).select(
        "num_buckets",
        "fold",
        col("n_scored").alias("n_test"),
        "accuracy",
        "weighted_f1",
        col("mean_score").alias("mean_f1"),
        "is_best",
    )


def _assign_random_folds(examples: DataFrame) -> DataFrame:
    return examples.withColumn("fold", assign_fold("article_id", folds=tuning.FOLDS))


def _rank_grid(
    spark: SparkSession, data_dir: str, kind: str, **settings: str
) -> DataFrame:
    examples = _stage_vectors(spark, data_dir, TRAINING_PERIOD, BUCKET_GRID)
    scores = tuning.cross_validate(_assign_random_folds(examples), tuning.GRIDS[kind])
    mean_scores = scores.groupBy("candidate", "mean_score", "is_best").agg(
        F.sum("n_scored").alias("n_articles")
    )
    return tuning.with_hyperparameters(
        mean_scores, tuning.GRIDS[kind], **settings
    ).select(*settings, "n_articles", col("mean_score").alias("mean_f1"), "is_best")


def tune_logistic_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the six logistic regression candidates by cross-validated weighted F1."""
    return _rank_grid(spark, data_dir, "lr", num_buckets="int", penalty="string")


def tune_forest_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three random forest candidates by cross-validated weighted F1."""
    return _rank_grid(spark, data_dir, "rf", num_buckets="int")


def compare_tuning_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare naive Bayes bucket counts under each tuning metric, alongside holdout accuracy."""
    train_df, test_df = _split_train_test(
        _stage_vectors(spark, data_dir, TRAINING_PERIOD.onwards())
    )
    scores = experiments.compare_metrics(
        _assign_random_folds(train_df),
        test_df,
        tuning.GRIDS["nb"],
        build_label_mapping_from_pages(spark, data_dir),
    )
    return tuning.with_hyperparameters(
        scores, tuning.GRIDS["nb"], num_buckets="int"
    ).select("metric", "num_buckets", "mean_score", "is_best", "later_accuracy")


def fit_logistic_to_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression to convergence and return each article's true-class probability."""
    examples = _stage_vectors(spark, data_dir, TRAINING_PERIOD)
    model = ConvergedLogistic().fit(Examples(examples))
    true_class_prob = get("probability", label_to_index(model.labels, "label"))
    return model.predict(examples).select(
        "article_id",
        col("label").alias("section_name"),
        true_class_prob.alias("own_probability"),
    )


def evaluate_random_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on a random 90% of the training period and predict the rest."""
    examples = _stage_vectors(spark, data_dir, TRAINING_PERIOD).withColumn(
        "side", assign_split("article_id")
    )
    train_df = examples.where(col("side") == TRAIN)
    predictions = (
        Logistic()
        .fit(Examples(train_df))
        .predict(examples.where(col("side") == HOLDOUT))
    )
    return predictions.unionByName(train_df, allowMissingColumns=True).select(
        "article_id",
        col("label").alias("section_name"),
        "side",
        col("prediction").alias("predicted_section"),
        "confidence",
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train all four classifier types on the same month and evaluate them on later articles."""
    train_df, test_df = _split_train_test(
        _stage_vectors(spark, data_dir, TRAINING_PERIOD.onwards())
    )
    trainers = {"lr": Logistic(), "nb": NaiveBayes(), "rf": Forest(), "svm": Svm()}
    return experiments.compare_trainers(Examples(train_df), test_df, trainers).select(
        "model_name",
        "n_train",
        col("n_scored").alias("n_test"),
        "accuracy",
        "weighted_precision",
        "weighted_recall",
        "weighted_f1",
    )


def compare_term_weighting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare TF-IDF with raw term counts for naive Bayes at each bucket count."""
    variants = [
        NaiveBayes(num_buckets, use_idf)
        for num_buckets in BUCKET_GRID
        for use_idf in (False, True)
    ]
    corpus = _stage_vectors(spark, data_dir, TRAINING_PERIOD.onwards(), BUCKET_GRID)
    scores = experiments.compare_bayes_variants(*_split_train_test(corpus), variants)
    return tuning.with_hyperparameters(
        scores, variants, num_buckets="int", use_idf="boolean"
    ).select(
        when(col("use_idf"), "tfidf").otherwise("tf").alias("weighting"),
        "num_buckets",
        col("n_scored").alias("n_test"),
        "n_correct",
        "accuracy",
        "weighted_f1",
    )


def rolling_retrain_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest weekly naive Bayes accuracy, retraining each Monday on the previous 32 days."""
    examples = _stage_vectors(spark, data_dir, Period()).withColumn(
        "day", utc_day("published_at")
    )
    return weekly_backtest(examples, BACKTEST_HISTORY_DAYS, NaiveBayes()).select(
        "week_start",
        "n_train",
        col("n_scored").alias("n_test"),
        "n_correct",
        "accuracy",
    )


def _train_and_predict_holdout(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return train_on_pages(
        spark,
        TRAINING_PERIOD,
        table_path(data_dir, "search_pages"),
        make_scratch_folder(spark, "model"),
        load_cleaner(spark, data_dir),
        tuning.GRIDS[kind],
        metric="auc",
        testing=POST_TRAINING_PERIOD,
    )


def _predict_with_tuned_model(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    return _train_and_predict_holdout(spark, data_dir, kind).select(
        "fetch_id",
        "pos",
        "section_name",
        "num_buckets",
        "predicted_section",
        "confidence",
    )


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune logistic regression on search pages, save the model and return holdout predictions."""
    return _predict_with_tuned_model(spark, data_dir, "lr")


def train_naive_bayes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune naive Bayes on search pages, save the model and return holdout predictions."""
    return _predict_with_tuned_model(spark, data_dir, "nb")


def train_random_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune a random forest on search pages, save the model and return holdout predictions."""
    return _predict_with_tuned_model(spark, data_dir, "rf")


def train_svm_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-rest SVM on search pages, save the model and return holdout predictions."""
    return _train_and_predict_holdout(spark, data_dir, "svm").select(
        "fetch_id", "pos", "section_name", "predicted_section", "margin"
    )


def train_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train TF-IDF naive Bayes on earlier topic messages, save it and score the later messages."""
    predictions = train_on_messages(
        spark,
        TOPIC_TRAINING,
        TOPIC_TRAINING.afterwards(),
        FolderTopic(table_path(data_dir, "topic_messages")),
        make_scratch_folder(spark, "model"),
        load_cleaner(spark, data_dir),
        NaiveBayes(use_idf=True),
    )
    return predictions.select("message_id", "label", "prediction")


def stream_refresh_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes incrementally on the full topic stream and return the model parameters."""
    job = OnlineNaiveBayes(
        spark, make_scratch_folder(spark, "model"), load_cleaner(spark, data_dir)
    )
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.read().withColumnRenamed("n_documents", "n_messages")


def train_publish_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes, publish a later day's articles, classify them and report per section."""
    return train_publish_classify(
        spark,
        TRAINING_PERIOD,
        PUBLISHING_PERIOD,
        table_path(data_dir, "search_pages"),
        make_scratch_folder(spark, "system"),
        load_cleaner(spark, data_dir),
        [NaiveBayes()],
    )
