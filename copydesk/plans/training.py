"""Jobs that train and save a model from landed pages, messages or the stored corpus."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, lit

from copydesk.functions.sampling import assign_fold
from copydesk.functions.text import article_text
from copydesk.models.bundle import ModelBundle, require_no_model
from copydesk.models.examples import Classifier, Examples, Trainer
from copydesk.models.tuning import FOLDS, select_best
from copydesk.operators import labels
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.features import vectorize
from copydesk.operators.sizing import spread
from copydesk.periods import Period, require_disjoint
from copydesk.plans.archive import load_corpus_settings, read_corpus
from copydesk.plans.intake import stage_valid_messages, stage_valid_results
from copydesk.sinks.scratch import stage
from copydesk.sources.pages import read_pages
from copydesk.sources.topic import Topic
from copydesk.streaming.ingest import MessageCollector

log = logging.getLogger(__name__)


def _featurize(
    texts: DataFrame, cleaner: TextCleaner, trainers: Sequence[Trainer]
) -> DataFrame:
    """Replace ``text`` with the trainers' feature vectors; flag supported languages as ``readable``."""
    cleaned = cleaner.clean_or_null(texts).withColumns(
        {"readable": col("terms").isNotNull(), "terms": coalesce("terms", array())}
    )
    return vectorize(cleaned, [trainer.num_buckets for trainer in trainers])


def _with_text(results: DataFrame) -> DataFrame:
    return results.withColumn("text", article_text()).drop("headline", "body_text")


def _fit_best_model(
    df: DataFrame,
    key_col: str,
    period: Period,
    candidates: Sequence[Trainer],
    metric: str,
) -> tuple[Classifier, dict]:
    """Select the best candidate, refit it on all rows, and return it with its provenance.

    Folds are assigned by ``key_col`` so that duplicates cannot leak across cross-validation folds.
    """
    examples = Examples(df.withColumn("fold", assign_fold(key_col, folds=FOLDS)))
    best_trainer, scores = select_best(examples.rows, candidates, metric)
    log.info("chose %s by %s", best_trainer, metric)
    return best_trainer.fit(examples), {
        "period": str(period),
        "n_examples": examples.count,
        "trainer": repr(best_trainer),
        metric: {repr(candidate): score for candidate, score in scores.items()},
    }


def train_on_pages(
    spark: SparkSession,
    period: Period,
    pages_dir: str,
    model_dir: str,
    cleaner: TextCleaner,
    candidates: Sequence[Trainer],
    metric: str = "weighted_f1",
    testing: Period | None = None,
) -> DataFrame:
    """Tune, refit and save a section classifier on the results published in a period.

    Reloads the saved model and returns its predictions for the ``testing`` period, if given.
    Invalid pages and incomplete results are written to ``quarantine`` under ``model_dir``.
    """
    require_no_model(spark, model_dir)
    in_training = period.contains("published_at")
    in_testing = lit(False)
    if testing:
        require_disjoint(period, testing)
        in_testing = testing.contains("published_at")
    results = stage_valid_results(
        read_pages(spark, pages_dir),
        in_training | in_testing,
        f"{model_dir}/quarantine",
        lambda validated: _featurize(_with_text(validated), cleaner, candidates),
    )
    # Build the label mapping before the language filter, since all languages are published.
    label_mapping = labels.build_label_mapping(results.where(in_training))
    readable_results = results.where("readable")

    # pos depends on the page's other results, so it must not affect random forest sampling.
    examples = readable_results.where(in_training).drop("pos")
    labelled = examples.withColumn("label", labels.section_to_label(label_mapping))
    classifier, provenance = _fit_best_model(
        labelled, "article_id", period, candidates, metric
    )
    ModelBundle(classifier, cleaner, label_mapping, provenance).save(spark, model_dir)

    model = ModelBundle.load(spark, model_dir)
    return model.classifier.predict(readable_results.where(in_testing)).withColumns(
        {
            "predicted_section": labels.label_to_section(
                model.dictionary, "prediction"
            ),
            "num_buckets": lit(model.classifier.num_buckets),
        }
    )


def train_on_messages(
    spark: SparkSession,
    training: Period,
    testing: Period,
    topic: Topic,
    model_dir: str,
    cleaner: TextCleaner,
    trainer: Trainer,
) -> DataFrame:
    """Fit and save a classifier on one period of a topic, and return predictions for another."""
    require_disjoint(training, testing)
    require_no_model(spark, model_dir)
    in_training = training.contains("event_ts")
    in_testing = testing.contains("event_ts")
    messages = stage_valid_messages(
        topic.read(spark),
        in_training | in_testing,
        f"{model_dir}/quarantine",
        lambda decoded: _featurize(decoded, cleaner, [trainer]),
    ).where("readable")
    classifier = trainer.fit(Examples(messages.where(in_training)))
    provenance = {"period": str(training), "trainer": repr(trainer)}
    ModelBundle(classifier, cleaner, provenance=provenance).save(spark, model_dir)
    return ModelBundle.load(spark, model_dir).classifier.predict(
        messages.where(in_testing)
    )


def train_on_collected(
    spark: SparkSession,
    period: Period,
    collected_dir: str,
    model_dir: str,
    cleaner: TextCleaner,
    label_mapping: labels.LabelMapping,
    candidates: Sequence[Trainer],
    metric: str = "weighted_f1",
) -> ModelBundle:
    """Tune a classifier on one period of a ``MessageCollector`` table, then save and reload it."""
    require_no_model(spark, model_dir)
    cleaned = cleaner.clean(
        spread(MessageCollector(spark, collected_dir).corpus(period))
    )
    examples = stage(
        vectorize(cleaned, [trainer.num_buckets for trainer in candidates])
    )
    classifier, provenance = _fit_best_model(
        examples, "message_id", period, candidates, metric
    )
    ModelBundle(classifier, cleaner, label_mapping, provenance).save(spark, model_dir)
    return ModelBundle.load(spark, model_dir)


def train_on_corpus(
    spark: SparkSession,
    period: Period,
    corpus_dir: str,
    model_dir: str,
    candidates: Sequence[Trainer],
    metric: str = "weighted_f1",
) -> ModelBundle:
    """Tune a classifier on one period of the cleaned corpus, then save and reload it.

    Use ``tuning.build_param_grid`` to generate candidates for any classifier type, on raw counts
    or TF-IDF.
    """
    require_no_model(spark, model_dir)
    corpus = read_corpus(spark, corpus_dir, period)
    examples = stage(vectorize(corpus, [trainer.num_buckets for trainer in candidates]))
    classifier, provenance = _fit_best_model(
        examples, "article_id", period, candidates, metric
    )
    ModelBundle(classifier, *load_corpus_settings(spark, corpus_dir), provenance).save(
        spark, model_dir
    )
    return ModelBundle.load(spark, model_dir)
