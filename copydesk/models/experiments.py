"""Model selection experiments that compare classifiers, features and tuning metrics.

Inputs need ``terms`` and ``label`` columns and are read more than once, so they should be staged.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit

from copydesk.concurrency import run_concurrently
from copydesk.models.examples import Examples, Trainer, predict_with_models
from copydesk.models.linear import predict_by_key
from copydesk.models.naive_bayes import NaiveBayes
from copydesk.models.tuning import (
    METRICS,
    bayes_totals,
    hash_per_candidate,
    predict_out_of_fold,
    rank_candidates,
)
from copydesk.operators import metrics
from copydesk.operators.labels import (
    LabelMapping,
    extend_label_mapping,
    section_to_label,
)
from copydesk.sinks.scratch import stage


def compare_trainers(
    train_examples: Examples, test_df: DataFrame, trainers: Mapping[str, Trainer]
) -> DataFrame:
    """Fit each trainer on the same training set and evaluate it on the same test set."""
    n_train = lit(train_examples.count).cast("bigint")
    fit_jobs = [partial(trainer.fit, train_examples) for trainer in trainers.values()]
    models = dict(zip(trainers, run_concurrently(test_df.sparkSession, *fit_jobs)))
    predicted = predict_with_models(test_df, models).select(
        "label", inline("predictions")
    )
    return metrics.overall(predicted, "model_name").withColumn("n_train", n_train)


def compare_bayes_variants(
    train_df: DataFrame, test_df: DataFrame, candidates: Sequence[NaiveBayes]
) -> DataFrame:
    """Compute metrics for every ``candidate`` index in a single pass over each input."""
    models = {
        str(index): candidates[index].from_totals(totals)
        for index, totals in enumerate(bayes_totals(train_df, candidates))
        if not totals.empty
    }
    hashed = hash_per_candidate(test_df, candidates)
    return metrics.overall(predict_by_key(hashed, models, "candidate"), "candidate")


def compare_metrics(
    train_df: DataFrame,
    test_df: DataFrame,
    candidates: Sequence[NaiveBayes],
    labels: LabelMapping,
) -> DataFrame:
    """Rank the candidates by each tuning ``metric`` and add test accuracy as ``later_accuracy``.

    ``train_df`` needs a ``fold`` column. Binary AUC depends on the label encoding, so ``labels``
    should be the training job's mapping. Unmapped sections are appended to it.
    """
    label_mapping = extend_label_mapping(labels, Examples(train_df).labels)
    encoded_df = train_df.withColumn("label", section_to_label(label_mapping, "label"))
    predicted = stage(predict_out_of_fold(encoded_df, candidates))
    rankings = [
        rank_candidates(predicted, metric).select(
            lit(metric).alias("metric"), "candidate", "mean_score", "is_best"
        )
        for metric in METRICS
    ]
    test_scores = compare_bayes_variants(train_df, test_df, candidates).select(
        "candidate", col("accuracy").alias("later_accuracy")
    )
    return (
        reduce(DataFrame.unionByName, rankings)
        .distinct()
        .join(test_scores, "candidate", "left")
    )
