"""Inference with an externally trained MLlib classification pipeline."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, array_max, col, struct


@dataclass(frozen=True)
class ImportedPipeline:
    """A pipeline that reads ``cleaned_text`` and whose last stage is a probabilistic classifier."""

    pipeline: PipelineModel

    @property
    def labels(self) -> list[int]:
        return list(range(self.pipeline.stages[-1].numClasses))

    @property
    def num_buckets(self) -> int:
        return self.pipeline.stages[-1].numFeatures

    def predict(self, df: DataFrame) -> DataFrame:
        # Nest the input columns in a struct to avoid name collisions with the stages' outputs.
        nested_df = df.select(
            struct("*").alias("_row"), array_join("terms", " ").alias("cleaned_text")
        )
        classifier = self.pipeline.stages[-1]
        probability = vector_to_array(col(classifier.getProbabilityCol()))
        return self.pipeline.transform(nested_df).select(
            "_row.*",
            col(classifier.getPredictionCol()).cast("bigint").alias("prediction"),
            array_max(probability).alias("confidence"),
            probability.alias("probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImportedPipeline:
        return cls(PipelineModel.load(path))
