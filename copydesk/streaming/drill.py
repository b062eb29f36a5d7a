"""A fault-injection test that verifies consumer crash recovery on a cluster's own storage."""

from __future__ import annotations

import threading

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from copydesk.models.bundle import ModelBundle
from copydesk.sources.topic import FolderTopic
from copydesk.streaming.consumer import Consumer, MessageIndex


class SimulatedCrash(Exception):
    """Raised to abort the first run of the recovery test."""


def crash_and_resume(
    messages: DataFrame, model: ModelBundle, model_name: str, folder: str
) -> MessageIndex:
    """Consume a copy of a topic, simulate a crash partway through, then restart and finish.

    The lower half of the message id range is published first, and the rest just before the crash.
    With at least two messages, some are therefore written and some unread, regardless of how the
    topic is stored. The crash occurs after the first batch is written but before Spark commits it
    to the checkpoint, so the restarted consumer replays that batch.
    """
    spark = messages.sparkSession
    min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
    in_first_half = col("message_id") <= ((min_id or 0) + (max_id or 0)) // 2
    topic = FolderTopic(f"{folder}/topic")
    topic.append(messages.where(in_first_half))
    paths = f"{folder}/index", f"{folder}/checkpoint"
    crashed = threading.Event()

    def simulate_crash(index: MessageIndex, batch_id: int) -> None:
        topic.append(messages.where(~in_first_half))
        crashed.set()
        raise SimulatedCrash(
            f"stopping as planned after {index.counters().n_seen} messages"
        )

    try:
        Consumer(spark, model, model_name, *paths, simulate_crash).catch_up(
            topic.stream(spark)
        )
    except StreamingQueryException:
        if not crashed.is_set():
            raise
    restarted = Consumer(spark, model, model_name, *paths)
    restarted.catch_up(topic.stream(spark))
    return restarted.index
