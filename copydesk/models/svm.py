"""One-vs-rest linear support vector classifiers over raw counts or TF-IDF.

MLlib's ``OneVsRest`` fits each class separately, which takes several hundred passes over the
corpus for 40 sections. This implementation updates all classes in each pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import islice

import numpy as np

from copydesk.models.descent import HashedExamples, Pair, lbfgs
from copydesk.models.examples import Examples
from copydesk.models.linear import LinearModel
from copydesk.operators.features import NUM_BUCKETS, compute_idf_array


@dataclass(frozen=True)
class Svm:
    """Minimizes, per class, the mean squared hinge loss plus ``penalty * ||weights||^2``."""

    num_buckets: int = NUM_BUCKETS
    penalty: float = 1.0
    iterations: int = 8
    use_idf: bool = False

    def fit(self, examples: Examples) -> LinearModel:
        hashed = HashedExamples(examples, self.num_buckets)
        idf = (
            compute_idf_array(examples.count, hashed.doc_freq) if self.use_idf else None
        )
        idf_scale = np.ones(self.num_buckets) if idf is None else idf
        # The optimizer works on raw-count weights, which are the TF-IDF weights times the IDF.
        inv_idf = np.divide(
            1.0, idf_scale, out=np.zeros_like(idf_scale), where=idf_scale > 0
        )
        l2_penalty = np.append(self.penalty * inv_idf**2, 0.0)

        def squared_hinge(margins: np.ndarray, one_hot: np.ndarray) -> Pair:
            signs = np.where(one_hot, 1.0, -1.0)
            slack = np.maximum(0.0, 1 - signs * margins)
            return slack**2 / 2, -signs * slack

        def objective(coefficients: np.ndarray) -> Pair:
            losses, gradient = hashed.mean_loss(coefficients, squared_hinge)
            penalties = (l2_penalty * coefficients**2).sum(axis=1, keepdims=True) / 2
            return losses + penalties, gradient + l2_penalty * coefficients

        initial_params = np.zeros((len(examples.labels), self.num_buckets + 1))
        initial_params[:, -1] = 2 * np.array(examples.class_sizes) / examples.count - 1
        weight_scale = idf_scale**2 / (idf_scale**2 * hashed.variance + self.penalty)
        steps = lbfgs(
            objective, initial_params, hashed.preconditioner(weight_scale, 1.0)
        )
        params, _ = next(islice(steps, self.iterations, None))
        return LinearModel(
            examples.labels, params[:, -1], params[:, :-1] * inv_idf, idf
        )
