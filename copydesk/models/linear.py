"""Linear classifiers over hashed term counts: logistic regression, naive Bayes and linear SVMs.

A model has one weight per class and bucket, so its size does not depend on the corpus. Models
within the size limit are broadcast and applied to Arrow batches without a shuffle. Higher-order
array functions could compute the same margins, but are interpreted and several times slower.
Weights that exceed the broadcast limit are stored in a table and joined to the input by bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    inline,
    lit,
    zeroifnull,
)

from copydesk.functions.constants import constant, lookup
from copydesk.models.examples import infer_label_type
from copydesk.operators.features import hash_terms
from copydesk.operators.sizing import content_key, salted_join
from copydesk.sinks.scratch import stage

MAX_BROADCAST_WEIGHTS = 8_000_000
# Margins within this tolerance are tied, so summation order cannot change a prediction.
TIE_TOLERANCE = 1e-9
_COUNTS_PER_BATCH = 2**17


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A linear classifier with per-class margins ``intercepts + weights @ counts``.

    Counts are scaled by ``idf`` if it is set. ``labels`` are integers or strings in ascending
    order. Ties resolve to the first label.
    """

    labels: Sequence[int] | Sequence[str]
    intercepts: np.ndarray
    weights: np.ndarray
    idf: np.ndarray | None = None
    _scorers: dict[str, _Scorer] = field(default_factory=dict, init=False, repr=False)

    @property
    def num_buckets(self) -> int:
        return self.weights.shape[1]

    @property
    def count_weights(self) -> np.ndarray:
        """The weights to apply to raw counts, including any IDF scaling."""
        return self.weights if self.idf is None else self.weights * self.idf

    def predict(self, df: DataFrame) -> DataFrame:
        """Classify the ``terms`` of each row.

        Adds the ``prediction``, its ``margin``, a softmax ``probability`` array in label order,
        and the predicted label's probability as ``confidence``.
        """
        return self.predict_hashed(hash_terms(df, self.num_buckets))

    def predict_hashed(self, hashed_df: DataFrame) -> DataFrame:
        """Classify rows that already have ``buckets`` and ``counts``. See ``predict``."""
        spark = hashed_df.sparkSession
        # Cache the scorer so weights are distributed once per application, not per micro-batch.
        app_id = spark.sparkContext.applicationId
        if app_id not in self._scorers:
            self._scorers[app_id] = _Scorer(
                spark, [self], infer_label_type(self.labels)
            )
        return self._scorers[app_id].score(hashed_df, lit(0))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``label`` with ``intercept``, ``weights`` and any shared ``idf``."""
        data = {
            "label": self.labels,
            "intercept": self.intercepts,
            "weights": list(self.weights),
        }
        if self.idf is not None:
            data["idf"] = [self.idf] * len(self.labels)
        return spark.createDataFrame(pa.table(data))

    @classmethod
    def from_table(cls, model_df: DataFrame) -> LinearModel:
        return load_models(model_df.withColumn("model_name", lit("")))[""]

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_table(spark).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        return cls.from_table(spark.read.parquet(path))


def load_models(models_df: DataFrame) -> dict[str, LinearModel]:
    """Load all models from a table with one row per ``model_name`` and label."""
    models = {}
    for name, model_pdf in models_df.toArrow().to_pandas().groupby("model_name"):
        model_pdf = model_pdf.drop_duplicates("label").sort_values("label")
        models[name] = LinearModel(
            model_pdf["label"].tolist(),
            model_pdf["intercept"].to_numpy(),
            np.stack(model_pdf["weights"]),
            model_pdf["idf"].iloc[0] if "idf" in model_pdf else None,
        )
    return models


def load_model(models_df: DataFrame, name: str) -> LinearModel:
    models = load_models(models_df.where(col("model_name") == name))
    if name not in models:
        raise KeyError(f"no saved model is named {name!r}")
    return models[name]


def predict_by_key(
    hashed_df: DataFrame, models: Mapping[str, LinearModel], *keys: str
) -> DataFrame:
    """Classify each labelled row with the model matching its keys, dropping unmatched rows.

    Model names are the key column values joined by slashes. Rows may be hashed with any multiple
    of their model's bucket count.
    """
    model_name = concat_ws("/", *(col(column).cast("string") for column in keys))
    model_index = lookup(
        {name: index for index, name in enumerate(models)}, model_name, "int"
    )
    label_type = "string" if dict(hashed_df.dtypes)["label"] == "string" else "bigint"
    scorer = _Scorer(hashed_df.sparkSession, list(models.values()), label_type)
    return scorer.score(hashed_df.where(model_index.isNotNull()), model_index)


class _Scorer:
    """Scores rows using broadcast weights, falling back to a join for large models."""

    def __init__(
        self, spark: SparkSession, models: Sequence[LinearModel], label_type: str
    ) -> None:
        self._shapes = [model.weights.shape for model in models]
        can_broadcast = (
            sum(model.weights.size for model in models) <= MAX_BROADCAST_WEIGHTS
        )
        self._table = None if can_broadcast else _weight_table(spark, models)
        model_params = [
            (
                np.array(m.labels, dtype=object),
                m.intercepts,
                m.count_weights if can_broadcast else None,
            )
            for m in models
        ]
        self._verdict = _make_prediction_udf(
            spark.sparkContext.broadcast(model_params), label_type
        )

    def score(self, hashed_df: DataFrame, model_index: Column) -> DataFrame:
        """Replace ``buckets`` and ``counts`` with predictions from the model at ``model_index``."""
        df = hashed_df.withColumn("_choice", model_index)
        if self._table is not None:
            df = self._weigh_by_join(df)
        scored_df = df.withColumn(
            "_verdict", self._verdict("_choice", "buckets", "counts")
        )
        return scored_df.select(
            *hashed_df.drop("buckets", "counts").columns, "_verdict.*"
        )

    def _weigh_by_join(self, df: DataFrame) -> DataFrame:
        """Join the weight table and replace ``counts`` with their weighted sum for each class."""
        n_classes = max(class_count for class_count, _ in self._shapes)
        num_buckets = constant(
            [bucket_count for _, bucket_count in self._shapes], "array<bigint>"
        )[col("_choice")]
        keyed_df = df.withColumn(
            "_row", content_key(df, "_choice", "buckets", "counts")
        )
        exploded_df = keyed_df.dropDuplicates(["_row"]).select(
            "_row",
            "_choice",
            inline(arrays_zip("buckets", "counts")).alias("bucket", "n"),
        )
        join_key = col("bucket") % num_buckets * len(self._shapes) + col("_choice")
        joined_df = salted_join(
            exploded_df.withColumn("cell", join_key),
            self._table,
            "cell",
            salt_by="_row",
        )
        sums = (
            zeroifnull(F.sum(col("n") * get("weights", c))) for c in range(n_classes)
        )
        sums_df = joined_df.groupBy("_row").agg(array(*sums).alias("_sums"))
        sums_or_zeros = coalesce("_sums", array_repeat(lit(0.0), n_classes))
        return keyed_df.join(sums_df, "_row", "left").withColumn(
            "counts", sums_or_zeros
        )


def _weight_table(spark: SparkSession, models: Sequence[LinearModel]) -> DataFrame:
    """Build a table of per-class ``weights`` keyed by ``cell``, an encoded (bucket, model) pair."""
    weight_dfs = []
    for model_index, model in enumerate(models):
        values = model.count_weights.T.ravel()
        offsets = np.arange(0, len(values) + 1, len(model.labels), dtype=np.int32)
        join_keys = np.arange(model.num_buckets) * len(models) + model_index
        table = pa.table(
            {"cell": join_keys, "weights": pa.ListArray.from_arrays(offsets, values)}
        )
        weight_dfs.append(stage(spark.createDataFrame(table)))
    return reduce(DataFrame.union, weight_dfs)


def _make_prediction_udf(
    broadcast_params: Broadcast, label_type: str
) -> Callable[..., Column]:
    """Build a UDF that predicts from counts, or from weighted sums if weights are not broadcast."""
    arrow_label_type = pa.string() if label_type == "string" else pa.int64()

    # These functions are self-contained so executors need only NumPy and PyArrow, not this package.
    def compute_weighted_sums(
        weights: np.ndarray, buckets: pa.Array, counts: np.ndarray
    ) -> np.ndarray:
        bucket_ids = buckets.flatten().to_numpy().astype(np.intp) % weights.shape[1]
        offsets = buckets.offsets.to_numpy()
        non_empty = np.flatnonzero(np.diff(offsets))
        # Process one class at a time to keep memory usage proportional to the slice size.
        sums = np.zeros((len(buckets), len(weights)))
        for c, class_weights in enumerate(weights):
            sums[non_empty, c] = np.add.reduceat(
                class_weights[bucket_ids] * counts, offsets[non_empty]
            )
        return sums

    def predict_slice(
        model_indices: pa.Array, buckets: pa.Array, counts: pa.Array
    ) -> pa.Array:
        model_indices_np = model_indices.to_numpy()
        results = []
        for model_index in np.unique(model_indices_np):
            labels, intercepts, weights = broadcast_params.value[model_index]
            row_indices = np.flatnonzero(model_indices_np == model_index)
            values = counts.take(row_indices).flatten().to_numpy()
            if weights is None:
                margins = (
                    intercepts + values.reshape(len(row_indices), -1)[:, : len(labels)]
                )
            else:
                margins = intercepts + compute_weighted_sums(
                    weights, buckets.take(row_indices), values
                )

            shifted = margins - margins.max(axis=1, keepdims=True)
            best_indices = np.arange(len(row_indices)), (
                shifted >= -TIE_TOLERANCE
            ).argmax(axis=1)
            exp_margins = np.exp(shifted)
            probability = exp_margins / exp_margins.sum(axis=1, keepdims=True)
            row_offsets = np.arange(
                0, probability.size + 1, len(labels), dtype=np.int32
            )
            fields = {
                "prediction": pa.array(labels[best_indices[1]], arrow_label_type),
                "margin": pa.array(margins[best_indices]),
                "confidence": pa.array(probability[best_indices]),
                "probability": pa.ListArray.from_arrays(
                    row_offsets, probability.ravel()
                ),
            }
            results.append(
                pa.StructArray.from_arrays(list(fields.values()), list(fields))
            )
        return pa.concat_arrays(results).take(
            np.argsort(np.argsort(model_indices_np, kind="stable"))
        )

    @arrow_udf(
        f"prediction {label_type}, margin double, confidence double, probability array<double>"
    )
    def predict_batch(
        model_indices: pa.Array, buckets: pa.Array, counts: pa.Array
    ) -> pa.Array:
        # Scoring copies the counts several times, so slice on row boundaries to limit memory usage.
        _, starts = np.unique(
            counts.offsets.to_numpy()[:-1] // _COUNTS_PER_BATCH, return_index=True
        )
        slices = map(slice, starts, [*starts[1:], len(counts)])
        return pa.concat_arrays(
            [predict_slice(model_indices[s], buckets[s], counts[s]) for s in slices]
        )

    # Marked nondeterministic only to stop the optimizer duplicating the call in downstream filters.
    return predict_batch.asNondeterministic()
