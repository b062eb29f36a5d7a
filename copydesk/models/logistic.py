"""Multinomial logistic regression.

Minimizes the mean log loss plus ``penalty`` / 2 times the squared L2 norm of the weights on
standardized counts. Because of standardization, IDF affects the fit only by excluding the rarest
buckets.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.ml.classification import LogisticRegression

from copydesk.models.descent import HashedExamples, Pair, lbfgs, require_trainable
from copydesk.models.examples import Examples
from copydesk.models.linear import LinearModel
from copydesk.operators.features import NUM_BUCKETS, with_weighted_features


@dataclass(frozen=True)
class Logistic:
    """Fast MLlib trainer that stops after ``max_iterations`` even if it has not converged."""

    num_buckets: int = NUM_BUCKETS
    penalty: float = 0.1
    max_iterations: int = 10
    use_idf: bool = False

    def fit(self, examples: Examples) -> LinearModel:
        labels = examples.labels
        require_trainable(len(labels) * self.num_buckets)
        if len(labels) == 1:
            return LinearModel(labels, np.zeros(1), np.zeros((1, self.num_buckets)))
        estimator = LogisticRegression(
            family="multinomial", regParam=self.penalty, maxIter=self.max_iterations
        )
        idf = examples.idf(self.num_buckets) if self.use_idf else None
        model = estimator.fit(
            with_weighted_features(examples.numbered(), self.num_buckets, idf)
        )
        return LinearModel(
            labels,
            model.interceptVector.toArray(),
            model.coefficientMatrix.toArray(),
            idf,
        )


@dataclass(frozen=True)
class ConvergedLogistic:
    """Trainer that runs to convergence and raises if that takes more than ``max_iterations``.

    The loss is almost flat along the intercepts of rare classes, so MLlib needs hundreds of
    passes. Preconditioning by class size reduces that to a few dozen.
    """

    num_buckets: int = NUM_BUCKETS
    penalty: float = 0.1
    tolerance: float = 1e-5
    max_iterations: int = 1000

    def fit(self, examples: Examples) -> LinearModel:
        hashed = HashedExamples(examples, self.num_buckets)
        n = examples.count
        priors = np.array(examples.class_sizes) / n
        variance = hashed.variance * n / max(1, n - 1)
        l2_penalty = np.append(self.penalty * variance, 0.0)

        def log_loss(margins: np.ndarray, one_hot: np.ndarray) -> Pair:
            shifted = margins - margins.max(axis=1, keepdims=True)
            exp_margins = np.exp(shifted)
            normalizer = exp_margins.sum(axis=1, keepdims=True)
            return (
                one_hot * (np.log(normalizer) - shifted),
                exp_margins / normalizer - one_hot,
            )

        def objective(coefficients: np.ndarray) -> Pair:
            losses, gradient = hashed.mean_loss(coefficients, log_loss)
            total_loss = (
                losses.sum(keepdims=True) + (l2_penalty * coefficients**2).sum() / 2
            )
            return total_loss, gradient + l2_penalty * coefficients

        # Zero-variance buckets are never updated, so their weights stay 0. In a well-fitted model,
        # an intercept's curvature is about a third of its class prior.
        inv_variance = np.divide(
            1.0, variance, out=np.zeros_like(variance), where=variance > 0
        )
        precondition = hashed.preconditioner(
            inv_variance / (priors[:, None] + self.penalty), 3 / priors
        )
        initial_params = np.zeros((len(priors), self.num_buckets + 1))
        initial_params[:, -1] = np.log(priors)

        for params, gradient in islice(
            lbfgs(objective, initial_params, precondition), self.max_iterations
        ):
            is_stationary = (
                gradient * precondition(gradient)
            ).sum() < self.tolerance**2
            # Rare classes barely affect that sum, so also check each class's predicted proportion.
            if (
                is_stationary
                and np.abs(gradient[:, -1] / priors).max() < 10 * self.tolerance
            ):
                return LinearModel(examples.labels, params[:, -1], params[:, :-1])
        raise RuntimeError(f"no convergence within {self.max_iterations} iterations")
