"""Streaming consumer that classifies topic messages, indexes predictions and tracks accuracy."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from copydesk.functions.constants import constant
from copydesk.models.bundle import ModelBundle
from copydesk.operators.messages import decode_messages
from copydesk.operators.metrics import correctness_score, is_correct
from copydesk.operators.sizing import spread
from copydesk.sinks import files
from copydesk.sinks.commits import CommitLog, numbered
from copydesk.streaming.forwarding import OutsideIndex
from copydesk.streaming.job import StreamJob

log = logging.getLogger(__name__)

INDEXED = "indexed"
NOT_ENGLISH = "not_english"
REJECTED = "rejected"
RECORD_SCHEMA = (
    "message_id bigint, event_ts timestamp, label bigint, model_name string, cleaned_text string,"
    " prediction bigint, confidence double, probability array<double>,"
    " probability_labels array<bigint>, score double, reason string, raw binary, outcome string"
)


def classify_messages(
    messages: DataFrame, model: ModelBundle, model_name: str
) -> DataFrame:
    """Return one record per message, with its ``outcome`` and any prediction or rejection reason.

    Labels may be non-contiguous, so ``probability_labels`` gives the label of each ``probability``.
    """
    cleaned = model.cleaner.clean_or_null(decode_messages(messages))
    outcome = (
        when(col("reason").isNotNull(), REJECTED)
        .when(col("terms").isNull(), NOT_ENGLISH)
        .otherwise(INDEXED)
    )
    model_input = cleaned.withColumns(
        {"outcome": outcome, "terms": coalesce("terms", array())}
    )
    document_columns = {
        "model_name": lit(model_name),
        "cleaned_text": array_join("terms", " "),
        "prediction": col("prediction"),
        "confidence": col("confidence"),
        "probability": col("probability"),
        "probability_labels": constant(list(model.classifier.labels), "array<bigint>"),
        "score": correctness_score(),
    }
    is_indexed = col("outcome") == INDEXED
    return model.classifier.predict(model_input).select(
        "message_id",
        "event_ts",
        "label",
        *(
            when(is_indexed, value).alias(name)
            for name, value in document_columns.items()
        ),
        "reason",
        "raw",
        "outcome",
    )


@dataclass(frozen=True)
class AccuracyCounters:
    """Running counts of valid, scored and correctly classified messages."""

    n_seen: int = 0
    n_scored: int = 0
    n_correct: int = 0

    @property
    def accuracy(self) -> float | None:
        """Accuracy over all valid messages. Non-English messages count as incorrect."""
        return self.n_correct / self.n_seen if self.n_seen else None

    def plus(self, delta: dict[str, int]) -> AccuracyCounters:
        return AccuracyCounters(
            **{name: value + delta[name] for name, value in asdict(self).items()}
        )


class MessageIndex:
    """The consumer's output: one JSON line per message, partitioned by outcome, plus counters.

    Each batch's records are committed atomically with the updated counters. A reset starts a new,
    empty generation of the index without deleting the files of earlier generations.
    """

    _PREFIX = "generation-"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._root = root
        self._open(max(self._generations(), default=None))

    def reset(self) -> None:
        name = f"{self._PREFIX}{numbered(self._next_number())}-{uuid.uuid4().hex[:12]}"
        files.make_folder(self._spark, f"{self._root}/{name}")
        self._open(name)

    def add(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch of ``classify_messages`` output, unless it is already committed."""
        observation = Observation()
        observed = records.observe(
            observation,
            count_if(col("outcome") != REJECTED).alias("n_seen"),
            count("prediction").alias("n_scored"),
            count_if(is_correct()).alias("n_correct"),
        )
        self._commits.write(
            numbered(batch_id),
            observed,
            partition_by=["outcome"],
            note=lambda: asdict(self.counters().plus(observation.get)),
        )

    @property
    def run_no(self) -> int:
        """The 1-based run number, incremented on every reset or fresh start."""
        return int(self.generation.split("-")[1]) + 1

    def batch_ids(self) -> list[int]:
        return [int(name) for name in self._commits.names()]

    def counters(self) -> AccuracyCounters:
        names = self._commits.names()
        return (
            AccuracyCounters(**self._commits.note(names[-1]))
            if names
            else AccuracyCounters()
        )

    def records(self, batch_id: int | None = None) -> DataFrame:
        """Read the records of the given batch, or of all batches by default."""
        names = self._commits.names() if batch_id is None else [numbered(batch_id)]
        if not names:
            return self._spark.createDataFrame([], RECORD_SCHEMA)
        return self._commits.read(*names)

    def documents(self, batch_id: int | None = None) -> DataFrame:
        indexed = self.records(batch_id).where(col("outcome") == INDEXED)
        return indexed.drop("reason", "raw", "outcome")

    def quarantine(self) -> DataFrame:
        rejected = self.records().where(col("outcome") == REJECTED)
        return rejected.select("message_id", "event_ts", "reason", "raw")

    def _open(self, generation: str | None) -> None:
        self.generation = generation
        self._commits = CommitLog(self._spark, f"{self._root}/{generation}", "json")

    def _generations(self) -> list[str]:
        names = files.list_names(self._spark, self._root)
        return [name for name in names if name.startswith(self._PREFIX)]

    def _next_number(self) -> int:
        return (
            max((int(name.split("-")[1]) for name in self._generations()), default=-1)
            + 1
        )


AfterBatchCallback = Callable[[MessageIndex, int], None]


class Consumer(StreamJob):
    """Classifies a stream with one model. Starts with an empty index if there is no checkpoint.

    ``after_batch(index, batch_id)`` runs after each batch is committed, and again on replay. If an
    external index is passed as ``outside``, it also receives every document, tagged with its
    ``run_no``. Restarting with a different model preserves the index, counters and checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        model: ModelBundle,
        model_name: str,
        index_dir: str,
        checkpoint_dir: str,
        after_batch: AfterBatchCallback | None = None,
        outside: OutsideIndex | None = None,
    ) -> None:
        super().__init__(spark, checkpoint_dir)
        self.index = MessageIndex(spark, index_dir)
        self._model = model
        self._model_name = model_name
        self._after_batch = after_batch
        self._outside = outside

    def reset(self) -> None:
        """Clear both indexes and the counters. The next run reads the topic from the beginning."""
        if self._outside:
            self._outside.clear(
                self.index.documents().limit(0).withColumn("run_no", lit(0))
            )
        self._begin_run()

    def checkpoint(self) -> str:
        return f"{self.folder}/{self.index.generation}"

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        if self.index.generation is None or not files.exists(
            self.spark, self.checkpoint()
        ):
            self._begin_run()
        return stream.writeStream.foreachBatch(self._serve)

    def _begin_run(self) -> None:
        self.index.reset()
        files.make_folder(self.spark, self.checkpoint())

    def _classify(self, messages: DataFrame, batch_id: int) -> DataFrame:
        return classify_messages(spread(messages), self._model, self._model_name)

    def _serve(self, messages: DataFrame, batch_id: int) -> None:
        self.index.add(self._classify(messages, batch_id), batch_id)
        counters = self.index.counters()
        log.info("accuracy %s after %d messages", counters.accuracy, counters.n_seen)
        if self._outside:
            documents = self.index.documents(batch_id).withColumn(
                "run_no", lit(self.index.run_no)
            )
            self._outside.deliver(documents, f"{self.index.generation}-{batch_id}")
        if self._after_batch:
            self._after_batch(self.index, batch_id)
