"""Incremental model training on the labelled message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from copydesk.models.bundle import ModelBundle, model_exists, set_current_model
from copydesk.models.examples import NoExamplesError
from copydesk.models.linear import LinearModel
from copydesk.models.naive_bayes import NaiveBayes, parameter_table
from copydesk.operators.cleaning import TextCleaner
from copydesk.operators.features import (
    NUM_BUCKETS,
    merge_bucket_totals,
    aggregate_bucket_totals,
    hash_terms,
)
from copydesk.operators.labels import LabelMapping
from copydesk.operators.messages import decode_messages, filter_valid_messages
from copydesk.operators.sizing import spread
from copydesk.sinks.commits import CommitLog, numbered
from copydesk.streaming.job import StreamJob


class OnlineNaiveBayes(StreamJob):
    """Saves a model after each batch, equivalent to retraining on all messages seen so far.

    The job's folder resolves to its latest model, so a consumer can load it like any trained model.
    The only state is the totals per label and bucket, whose size is independent of stream length.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        cleaner: TextCleaner,
        dictionary: LabelMapping | None = None,
        num_buckets: int = NUM_BUCKETS,
    ) -> None:
        super().__init__(spark, folder)
        self._totals = CommitLog(spark, f"{folder}/totals")
        self._parameters = CommitLog(spark, f"{folder}/parameters")
        self._cleaner = cleaner
        self._dictionary = dictionary or {}
        self._trainer = NaiveBayes(num_buckets)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.learn)

    def read(self) -> DataFrame:
        """Read the latest model's ``parameter_table``."""
        return self._parameters.read_latest()

    def model(self) -> LinearModel:
        """Build a classifier from the latest totals."""
        return self._trainer.from_totals(
            self._totals.read_latest().toArrow().to_pandas()
        )

    def learn(self, messages: DataFrame, batch_id: int) -> None:
        """Update the model with the next batch. Idempotent if the batch is replayed."""
        name = numbered(batch_id)
        num_buckets = self._trainer.num_buckets
        examples = self._cleaner.clean(
            filter_valid_messages(decode_messages(spread(messages)))
        )
        totals = aggregate_bucket_totals(hash_terms(examples, num_buckets), "label")
        if batch_id > 0:
            previous_totals = self._totals.read(numbered(batch_id - 1))
            totals = merge_bucket_totals(totals.unionByName(previous_totals), "label")
        self._totals.write(name, totals)
        self._parameters.write(
            name, parameter_table(self._totals.read(name), num_buckets)
        )
        self._save(f"{self.folder}/models/batch-{name}")

    def _save(self, model_dir: str) -> None:
        if not model_exists(self.spark, model_dir):
            try:
                classifier = self.model()
            except NoExamplesError:
                return
            provenance = {"trainer": repr(self._trainer)}
            bundle = ModelBundle(
                classifier, self._cleaner, self._dictionary, provenance
            )
            bundle.save(self.spark, model_dir)
        set_current_model(self.spark, self.folder, model_dir)
