"""Random forest training and inference using MLlib."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, col, xxhash64

from copydesk.functions.sampling import SEED
from copydesk.models.examples import Examples, Labels, index_to_label
from copydesk.operators.features import NUM_BUCKETS, with_weighted_features
from copydesk.sinks import files

_MIN_PARTITIONS = 2
_ROWS_PER_PARTITION = 50_000


@dataclass(frozen=True, eq=False)
class ForestModel:
    labels: Labels
    trees: RandomForestClassificationModel
    idf: np.ndarray | None = None

    @property
    def num_buckets(self) -> int:
        return self.trees.numFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        probability = vector_to_array(col("probability"))
        return self.trees.transform(
            with_weighted_features(df, self.num_buckets, self.idf)
        ).select(
            *df.columns,
            index_to_label(self.labels, col("prediction")).alias("prediction"),
            array_max(probability).alias("confidence"),
            probability.alias("probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.trees.save(f"{path}/trees")
        files.write_text(spark, f"{path}/classes.json", json.dumps(self.labels))
        if self.idf is not None:
            files.write_text(spark, f"{path}/idf.json", json.dumps(self.idf.tolist()))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ForestModel:
        labels = json.loads(files.read_text(spark, f"{path}/classes.json"))
        idf = None
        if files.exists(spark, f"{path}/idf.json"):
            idf = np.array(json.loads(files.read_text(spark, f"{path}/idf.json")))
        return cls(labels, RandomForestClassificationModel.load(f"{path}/trees"), idf)


@dataclass(frozen=True)
class Forest:
    """Random forest trainer, deterministic per seed and dataset on any cluster or partitioning."""

    num_buckets: int = NUM_BUCKETS
    trees: int = 3
    depth: int = 5
    seed: int = SEED
    use_idf: bool = False

    def fit(self, examples: Examples) -> ForestModel:
        # Declaring the number of classes saves MLlib a pass and bypasses its 100-class limit.
        metadata = {
            "ml_attr": {"type": "nominal", "num_vals": max(2, len(examples.labels))}
        }
        indexed_df = examples.numbered().withMetadata("label", metadata)
        estimator = RandomForestClassifier(
            numTrees=self.trees, maxDepth=self.depth, seed=self.seed
        )
        idf = examples.idf(self.num_buckets) if self.use_idf else None
        features_df = _repartition_deterministically(
            with_weighted_features(indexed_df, self.num_buckets, idf), examples.count
        )
        return ForestModel(examples.labels, estimator.fit(features_df), idf)


def _repartition_deterministically(df: DataFrame, row_count: int) -> DataFrame:
    """Return ``label`` and ``features``, partitioned and sorted by a hash of each row's values.

    MLlib samples rows for each tree by their position within a partition. Without this step, the
    model would depend on the input order and on which other rows were stored with the examples.
    """
    non_vector_cols = sorted(
        field.name for field in df.schema if field.dataType != VectorUDT()
    )
    row_hash = xxhash64(*non_vector_cols, "features").alias("_place")
    n_partitions = max(_MIN_PARTITIONS, row_count // _ROWS_PER_PARTITION)
    repartitioned_df = df.select("label", "features", row_hash).repartition(
        n_partitions, "_place"
    )
    return repartitioned_df.sortWithinPartitions("_place")
