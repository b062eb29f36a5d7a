"""Cross-validation and model selection.

Unlike MLlib's ``CrossValidator``, this fits all folds concurrently, scores all linear candidates
in one pass, and derives every naive Bayes candidate from a single aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    dense_rank,
    explode,
    floor,
    get,
    inline,
    lit,
    substring_index,
)

from copydesk.concurrency import run_concurrently
from copydesk.functions.constants import constant, lookup
from copydesk.models.examples import Classifier, Examples, Trainer, predict_with_models
from copydesk.models.forest import Forest
from copydesk.models.linear import LinearModel, predict_by_key
from copydesk.models.logistic import Logistic
from copydesk.models.naive_bayes import NaiveBayes, collect_totals
from copydesk.models.svm import Svm
from copydesk.operators import metrics, roc
from copydesk.operators.features import BUCKET_GRID, hash_terms_multi_size
from copydesk.operators.labels import MAX_CLASSES
from copydesk.operators.sizing import collect_bounded

FOLDS = 3
WEIGHTINGS = ("tf", "tfidf")
METRICS = ("weighted_f1", "accuracy", "auc")
GRIDS: dict[str, tuple[Trainer, ...]] = {
    "lr": tuple(
        Logistic(size, penalty) for size in BUCKET_GRID for penalty in (0.1, 0.01)
    ),
    "nb": tuple(NaiveBayes(size) for size in BUCKET_GRID),
    "rf": tuple(Forest(size) for size in BUCKET_GRID),
    "svm": (Svm(use_idf=True),),
}

_AUC_TOLERANCE = 0.001
_MAX_CONCURRENT_FITS = 9
_ROWS_PER_BUSY_CORE = 50_000


def build_param_grid(model_type: str, weighting: str | None = None) -> list[Trainer]:
    """Return a model type's candidates, optionally overriding the weighting (``tf``, ``tfidf``)."""
    if weighting not in (None, *WEIGHTINGS):
        raise ValueError(f"the weighting must be one of {', '.join(WEIGHTINGS)}")
    overrides = {"use_idf": weighting == "tfidf"} if weighting else {}
    return [replace(candidate, **overrides) for candidate in GRIDS[model_type]]


def _source_width(candidate: Trainer, candidates: Sequence[Trainer]) -> int:
    """Return the grid's largest multiple of the candidate's bucket count, e.g. 1000 for 10."""
    return max(
        c.num_buckets for c in candidates if c.num_buckets % candidate.num_buckets == 0
    )


def hash_per_candidate(df: DataFrame, candidates: Sequence[Trainer]) -> DataFrame:
    """Return one row per input row and ``candidate`` index, hashed for that linear model."""
    indices_by_size = defaultdict(list)
    for index, candidate in enumerate(candidates):
        indices_by_size[_source_width(candidate, candidates)].append(index)
    indices = lookup(indices_by_size, col("num_buckets"), "array<int>")
    return hash_terms_multi_size(df, indices_by_size).withColumn(
        "candidate", explode(indices)
    )


def bayes_totals(
    df: DataFrame, candidates: Sequence[NaiveBayes], *group_cols: str
) -> list[pd.DataFrame]:
    """Collect each candidate's per-group bucket totals in a single aggregation."""
    # Term counts can be merged into fewer buckets afterwards, but document frequencies cannot.
    sizes = [
        c.num_buckets if c.use_idf else _source_width(c, candidates) for c in candidates
    ]
    totals = collect_totals(
        hash_terms_multi_size(df, sizes), *group_cols, "num_buckets"
    )
    return [totals[totals["num_buckets"] == size] for size in sizes]


def _fit_bayes_per_fold(
    df: DataFrame, candidates: Sequence[NaiveBayes], folds: int
) -> dict[str, Classifier]:
    models = {}
    for index, totals in enumerate(bayes_totals(df, candidates, "fold")):
        for fold in range(folds):
            train_totals = totals[totals["fold"] != fold]
            if not train_totals.empty:
                models[f"{index}/{fold}"] = candidates[index].from_totals(train_totals)
    return models


def _training_examples_per_fold(df: DataFrame, folds: int) -> dict[int, Examples]:
    counts_df = df.groupBy("fold", "label").count()
    counts = collect_bounded(counts_df, folds * MAX_CLASSES, "classes").to_pandas()
    train_sets = {}
    for fold in range(folds):
        class_sizes = (
            counts[counts["fold"] != fold].groupby("label")["count"].sum().to_dict()
        )
        if class_sizes:
            train_sets[fold] = Examples(df.where(col("fold") != fold), class_sizes)
    return train_sets


def _fit_per_fold(
    df: DataFrame, candidates: Sequence[Trainer], folds: int
) -> dict[str, Classifier]:
    """Fit one classifier per ``candidate/fold``, skipping folds with an empty training set."""
    if all(isinstance(candidate, NaiveBayes) for candidate in candidates):
        return _fit_bayes_per_fold(df, candidates, folds)

    train_sets = _training_examples_per_fold(df, folds)
    tasks = {
        f"{index}/{fold}": partial(candidate.fit, examples)
        for index, candidate in enumerate(candidates)
        for fold, examples in train_sets.items()
    }
    # MLlib caches the examples of each running fit, so run only enough to keep the cluster busy.
    cores = df.sparkSession.sparkContext.defaultParallelism
    rows_per_fit = max((examples.count for examples in train_sets.values()), default=1)
    concurrency = min(
        _MAX_CONCURRENT_FITS, max(2, cores * _ROWS_PER_BUSY_CORE // rows_per_fit)
    )
    return dict(
        zip(
            tasks,
            run_concurrently(df.sparkSession, *tasks.values(), at_most=concurrency),
        )
    )


def predict_out_of_fold(
    df: DataFrame, candidates: Sequence[Trainer], folds: int = FOLDS
) -> DataFrame:
    """Predict each row with each ``candidate``, trained with the row's ``fold`` held out.

    Requires ``terms``, ``label`` and ``fold`` columns. ``score`` is the probability of label 1.
    """
    models = _fit_per_fold(df, candidates, folds)
    if all(isinstance(model, LinearModel) for model in models.values()):
        hashed_df = hash_per_candidate(df, candidates)
        predictions_df = predict_by_key(hashed_df, models, "candidate", "fold")
    else:
        fold_dfs = []
        for fold in range(folds):
            if fold_models := {
                name: model
                for name, model in models.items()
                if name.endswith(f"/{fold}")
            }:
                fold_dfs.append(
                    predict_with_models(
                        df.where(col("fold") == fold), fold_models, "probability"
                    )
                )
        exploded_df = reduce(DataFrame.union, fold_dfs).select(
            "*", inline("predictions")
        )
        candidate_index = substring_index("model_name", "/", 1).cast("int")
        predictions_df = exploded_df.withColumn("candidate", candidate_index)

    positive_indices = {
        name: model.labels.index(1)
        for name, model in models.items()
        if 1 in model.labels
    }
    positive_index = lookup(
        positive_indices, concat_ws("/", "candidate", "fold"), "int"
    )
    score = coalesce(get("probability", positive_index), lit(0.0))
    return predictions_df.select(
        "candidate", "fold", "label", "prediction", score.alias("score")
    )


def cross_validate(
    df: DataFrame,
    candidates: Sequence[Trainer],
    metric: str = "weighted_f1",
    folds: int = FOLDS,
) -> DataFrame:
    """Return scores per ``candidate`` index and ``fold``, with ``mean_score`` and ``is_best``."""
    if metric not in METRICS:
        raise ValueError(f"the metric must be one of {', '.join(METRICS)}")
    return rank_candidates(predict_out_of_fold(df, candidates, folds), metric)


def rank_candidates(predictions_df: DataFrame, metric: str) -> DataFrame:
    """Rank candidates from ``predict_out_of_fold`` output. Ties resolve to the first candidate.

    ``auc`` is the binary ROC AUC of label 1's probability, treating every label above 0 as
    positive. It is not very informative for models with many classes.
    """
    group_cols = ("candidate", "fold")
    if metric == "auc":
        binary_df = roc.binary_scores(predictions_df, col("score"), *group_cols)
        scores_df = roc.approximate_auc(
            binary_df, *group_cols, tolerance=_AUC_TOLERANCE
        )
    else:
        scores_df = metrics.overall(predictions_df, *group_cols)
    # These windows are cheap because there is only one row per candidate and fold.
    means_df = scores_df.withColumn(
        "mean_score", avg(metric).over(Window.partitionBy("candidate"))
    )
    rank_window = Window.orderBy(
        floor(col("mean_score") * 1e12 + 0.5).desc(), "candidate"
    )
    return means_df.withColumn("is_best", dense_rank().over(rank_window) == 1)


def with_hyperparameters(
    scores_df: DataFrame, candidates: Sequence[Trainer], **types: str
) -> DataFrame:
    """Add the named hyperparameters of each row's ``candidate`` as columns of the given types."""
    for name, data_type in types.items():
        values = constant([getattr(c, name) for c in candidates], f"array<{data_type}>")
        scores_df = scores_df.withColumn(name, get(values, col("candidate")))
    return scores_df


def select_best(
    df: DataFrame,
    candidates: Sequence[Trainer],
    metric: str = "weighted_f1",
    folds: int = FOLDS,
) -> tuple[Trainer, dict[Trainer, float | None]]:
    """Return the best candidate (the first if there are no scores) and each one's mean score."""
    if len(candidates) == 1:
        return candidates[0], {}
    scores_df = cross_validate(df, candidates, metric, folds)
    rows = collect_bounded(scores_df, len(candidates) * folds, "scores").to_pylist()
    best_index = next((row["candidate"] for row in rows if row["is_best"]), 0)
    return candidates[best_index], {
        candidates[row["candidate"]]: row["mean_score"] for row in rows
    }
