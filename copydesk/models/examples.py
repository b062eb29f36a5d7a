"""Training examples, and the interfaces and helpers shared by trainers and classifiers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import Protocol

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, lit, struct

from copydesk.functions.constants import constant, lookup
from copydesk.operators.features import fit_idf, hash_terms
from copydesk.operators.labels import MAX_CLASSES
from copydesk.operators.sizing import collect_bounded

Labels = Sequence[int] | Sequence[str]

# With fewer rows per task, scheduling overhead dominates iterative training.
_MIN_ROWS_PER_TASK = 3_000


class NoExamplesError(ValueError):
    """Raised when the training set is empty."""


class Examples:
    """Rows with ``terms`` and a non-null integer or string ``label``.

    Most trainers read the rows several times, so they should be vectorized and then staged.
    """

    def __init__(self, rows: DataFrame, class_sizes: dict | None = None) -> None:
        self.rows = rows
        self._known_sizes = class_sizes

    @cached_property
    def _sizes(self) -> dict:
        sizes = self._known_sizes
        if sizes is None:
            counts = collect_bounded(
                self.rows.groupBy("label").count(), MAX_CLASSES, "classes"
            )
            sizes = dict(zip(*counts.to_pydict().values()))
        if not sizes:
            raise NoExamplesError("training needs at least one example")
        return dict(sorted(sizes.items()))

    @property
    def labels(self) -> list:
        return list(self._sizes)

    @property
    def class_sizes(self) -> list[int]:
        return list(self._sizes.values())

    @property
    def count(self) -> int:
        return sum(self.class_sizes)

    def idf(self, num_buckets: int) -> np.ndarray:
        return fit_idf(hash_terms(self.rows, num_buckets), num_buckets)

    def numbered(self) -> DataFrame:
        """Return the rows with ``label`` encoded as a contiguous index into ``labels``."""
        n_tasks = max(1, self.count // _MIN_ROWS_PER_TASK)
        return self.rows.withColumn(
            "label", label_to_index(self.labels, "label")
        ).coalesce(n_tasks)


class Classifier(Protocol):
    labels: Labels
    num_buckets: int

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, ``confidence`` and ``probability`` to rows with ``terms``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""


class Trainer(Protocol):
    num_buckets: int

    def fit(self, examples: Examples) -> Classifier:
        """Fit a classifier that predicts the examples' labels from their terms."""


def predict_with_models(
    rows: DataFrame, models: Mapping[str, Classifier], *cols: str
) -> DataFrame:
    """Add ``predictions``, one ``(model_name, prediction, *cols)`` per model, in a single pass."""
    predicted, temp_cols = rows, []
    for index, (name, model) in enumerate(models.items()):
        temp_cols.append(f"_verdict_{index}")
        result = struct(lit(name).alias("model_name"), "prediction", *cols)
        predicted = model.predict(predicted).select(
            *predicted.columns, result.alias(temp_cols[-1])
        )
    return predicted.select(*rows.columns, array(*temp_cols).alias("predictions"))


def infer_label_type(labels: Labels) -> str:
    return "string" if isinstance(labels[0], str) else "bigint"


def label_to_index(labels: Labels, column: str) -> Column:
    """Return the zero-based index of the column's value in ``labels``, or null if not found."""
    return lookup(
        {label: index for index, label in enumerate(labels)}, col(column), "int"
    )


def index_to_label(labels: Labels, index: Column) -> Column:
    """Return the label at ``index``; the inverse of ``label_to_index``."""
    return get(
        constant(list(labels), f"array<{infer_label_type(labels)}>"), index.cast("int")
    )
