"""A consumer that trains a new model on its input stream, then switches to serving that model."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from copydesk.models.bundle import ModelBundle, resolve_model_dir, model_exists
from copydesk.operators.sizing import spread
from copydesk.sinks import files
from copydesk.streaming.consumer import Consumer, classify_messages
from copydesk.streaming.learning import OnlineNaiveBayes

REFRESHED_MODEL_NAME = "refreshed"


class HandoverConsumer(Consumer):
    """Switches models just before the first message with event time at or after ``handover_at``.

    Earlier messages are classified by the initial model and used to train a naive Bayes model,
    which classifies the rest. If there are no training examples by then, the initial model stays
    in use. Batches must arrive in message id order, but batch boundaries can fall anywhere.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ModelBundle,
        model_name: str,
        index_dir: str,
        checkpoint_dir: str,
        learner_dir: str,
        handover_at: datetime,
    ) -> None:
        super().__init__(spark, model, model_name, index_dir, checkpoint_dir)
        self._learner_dir = learner_dir
        self._handover_at = handover_at
        self._loaded: dict[str, ModelBundle] = {}

    def _classify(self, messages: DataFrame, batch_id: int) -> DataFrame:
        folder = f"{self._learner_dir}/{self.index.generation}"
        handover = self._handover(f"{folder}/handover.json", messages, batch_id)
        before_handover = (
            col("message_id") < handover["message_id"] if handover else lit(True)
        )
        if not handover or handover["batch_id"] == batch_id:
            learner = OnlineNaiveBayes(
                self.spark, folder, self._model.cleaner, self._model.dictionary
            )
            learner.learn(messages.where(before_handover), batch_id)

        model_dir = resolve_model_dir(self.spark, folder)
        if not handover or not model_exists(self.spark, model_dir):
            return super()._classify(messages, batch_id)
        if model_dir not in self._loaded:
            self._loaded = {model_dir: ModelBundle.load(self.spark, model_dir)}
        new_model_records = classify_messages(
            spread(messages.where(~before_handover)),
            self._loaded[model_dir],
            REFRESHED_MODEL_NAME,
        )
        return (
            super()
            ._classify(messages.where(before_handover), batch_id)
            .union(new_model_records)
        )

    def _handover(
        self, path: str, messages: DataFrame, batch_id: int
    ) -> dict[str, int] | None:
        """Return the handover's batch and message ids, persisting them when first determined."""
        if not files.exists(self.spark, path):
            candidates = messages.where(col("event_ts") >= self._handover_at)
            (message_id,) = candidates.agg(F.min("message_id")).first()
            if message_id is None:
                return None
            handover = {"batch_id": batch_id, "message_id": message_id}
            files.write_text(self.spark, path, json.dumps(handover))
        return json.loads(files.read_text(self.spark, path))
