"""Gradient descent for linear models, with one Spark job per iteration covering all classes."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from copydesk.models.examples import Examples
from copydesk.operators.features import explode_buckets, hash_terms
from copydesk.operators.sizing import TooLargeError, collect_bounded
from copydesk.sinks.scratch import stage

Pair = tuple[np.ndarray, np.ndarray]
# Maps margins and one-hot labels to losses and their derivatives with respect to the margins.
# All four arrays have shape (rows, classes). Runs on the executors.
Loss = Callable[[np.ndarray, np.ndarray], Pair]

_BLOCK_ROWS = 512
_SUMS_PER_TASK = 16
# The optimizer keeps about twenty copies of the weights, and every task returns a full gradient.
MAX_ITERATED_WEIGHTS = 50_000_000


def require_trainable(n_weights: int) -> None:
    """Fail fast if there are too many weights, rather than run out of memory during the fit."""
    if n_weights > MAX_ITERATED_WEIGHTS:
        raise TooLargeError(f"{n_weights:,} weights need fewer buckets, or naive Bayes")


class HashedExamples:
    """Examples as staged bucket counts, with each bucket's ``doc_freq``, ``mean`` and ``variance``.

    Coefficients have one row per class: its weights, then its intercept.
    """

    def __init__(self, examples: Examples, num_buckets: int) -> None:
        require_trainable(len(examples.labels) * num_buckets)
        self._count = examples.count
        hashed = hash_terms(examples.numbered(), num_buckets)
        self._rows = stage(hashed.select("label", "buckets", "counts"))
        self._tasks = self._rows.rdd.getNumPartitions()

        n = col("n_terms").cast("double")
        sums = (
            explode_buckets(self._rows)
            .groupBy("bucket")
            .agg(count("*"), F.sum(n), F.sum(n * n))
        )
        buckets, *columns = collect_bounded(sums, num_buckets, "buckets").columns
        totals = np.zeros((3, num_buckets))
        totals[:, buckets.to_numpy()] = [column.to_numpy() for column in columns]
        self.doc_freq = totals[0]
        self.mean = totals[1] / self._count
        self.variance = totals[2] / self._count - self.mean**2

    def mean_loss(self, coefficients: np.ndarray, loss_fn: Loss) -> Pair:
        """Compute the mean loss per class, as a column vector, and the gradient in one pass."""
        coef_bc = self._rows.sparkSession.sparkContext.broadcast(coefficients)
        shape = (coefficients.shape[0], coefficients.shape[1] + 1)

        # These closures are self-contained, so that executors need only NumPy and PyArrow.
        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(shape)
            for batch in batches:
                for start in range(0, len(batch), _BLOCK_ROWS):
                    block = batch.slice(start, _BLOCK_ROWS)
                    buckets = block["buckets"].flatten().to_numpy()
                    is_active = np.bincount(buckets) > 0
                    active = np.flatnonzero(is_active)
                    index = (
                        block["buckets"].value_parent_indices(),
                        is_active.cumsum()[buckets] - 1,
                    )
                    counts = np.zeros((len(block), len(active)))
                    counts[index] = block["counts"].flatten()

                    margins = counts @ coef_bc.value[:, active].T + coef_bc.value[:, -1]
                    one_hot = block["label"].to_numpy()[:, None] == np.arange(shape[0])
                    losses, margin_grads = loss_fn(margins, one_hot)
                    sums[:, active] += margin_grads.T @ counts
                    sums[:, -2] += margin_grads.sum(axis=0)
                    sums[:, -1] += losses.sum(axis=0)
            yield pa.record_batch({"sums": [sums.tobytes()]})

        def merge_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (
                np.frombuffer(part.as_buffer())
                for batch in batches
                for part in batch["sums"]
            )
            yield pa.record_batch(
                {"sums": [sum(parts, np.zeros(shape).ravel()).tobytes()]}
            )

        # Use tree aggregation so that no single task receives all of the partial sums.
        partials = self._rows.mapInArrow(sum_partition, "sums binary")
        n_tasks = self._tasks
        while n_tasks > _SUMS_PER_TASK:
            n_tasks = math.ceil(n_tasks / _SUMS_PER_TASK)
            partials = partials.repartition(n_tasks).mapInArrow(
                merge_sums, "sums binary"
            )
        (total,) = merge_sums(partials.toArrow().to_batches())
        coef_bc.destroy()
        means = np.frombuffer(total["sums"][0].as_buffer()).reshape(shape) / self._count
        return means[:, -1:], means[:, :-1]

    def preconditioner(
        self, weight_scale: np.ndarray, intercept_scale: np.ndarray | float
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a gradient preconditioner equivalent to centring and then scaling the counts."""

        def precondition(gradient: np.ndarray) -> np.ndarray:
            weights = (gradient[:, :-1] - gradient[:, -1:] * self.mean) * weight_scale
            intercepts = gradient[:, -1] * intercept_scale - weights @ self.mean
            return np.column_stack([weights, intercepts])

        return precondition


def lbfgs(
    objective: Callable[[np.ndarray], Pair],
    point: np.ndarray,
    precondition: Callable[[np.ndarray], np.ndarray],
    history_size: int = 20,
) -> Iterator[Pair]:
    """Yield the point and its gradient at each L-BFGS iteration (Liu and Nocedal, 1989).

    If the objective returns one value per row, the rows are independent problems solved together.
    A problem whose step fails the Armijo condition keeps its point and tries a smaller step in the
    next iteration, so its line search adds no extra data passes for the others.
    """
    value, gradient = objective(point)
    axis = 1 if value.size > 1 else None

    def dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * right).sum(axis=axis, keepdims=True)

    step = np.ones_like(value)
    scale = np.full_like(value, 0.1)
    history = []
    while True:
        yield point, gradient
        direction, alphas = gradient, []
        for s, y, rho in reversed(history):
            alphas.append(rho * dot(s, direction))
            direction = direction - alphas[-1] * y
        direction = scale * precondition(direction)
        for (s, y, rho), alpha in zip(history, reversed(alphas)):
            direction += s * (alpha - rho * dot(y, direction))

        trial_value, trial_gradient = objective(point - step * direction)
        tolerance = 1e-13 * np.abs(value)
        accepted = (
            trial_value <= value - 1e-4 * step * dot(gradient, direction) + tolerance
        )
        s = -step * direction * accepted
        y = (trial_gradient - gradient) * accepted
        point, gradient = point + s, gradient + y
        value = np.where(accepted, trial_value, value)
        step = np.where(accepted, 1.0, step / 4)

        curvature = dot(s, y)
        is_positive = curvature > 0
        rho = np.divide(1.0, curvature, out=np.zeros_like(value), where=is_positive)
        np.divide(curvature, dot(y, precondition(y)), out=scale, where=is_positive)
        history = [*history, (s, y, rho)][-history_size:]
