"""The message topic, backed by Kafka or by a folder of Parquet files.

Both backends return ``message_id``, ``msg_key``, ``msg_value`` and ``event_ts`` on read, and accept
records with the last three columns on send.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, shiftleft

from copydesk.sinks import files
from copydesk.sources.tables import SCHEMAS, stream_parquet

KAFKA_SCHEME = "kafka://"
_PARTITION_BITS = 16
_MESSAGES_PER_CORE = 100_000


@dataclass(frozen=True)
class FolderTopic:
    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(SCHEMAS["topic_messages"]).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(
            spark, self.path, SCHEMAS["topic_messages"], self.files_per_batch
        )

    def send(self, records: DataFrame) -> None:
        """Append records with ids above the current maximum. Not safe for concurrent writers."""
        spark = records.sparkSession
        max_id = None
        if files.exists(spark, self.path):
            max_id = self.read(spark).agg(F.max("message_id")).first()[0]
        message_id = monotonically_increasing_id() + (
            0 if max_id is None else max_id + 1
        )
        self.append(records.withColumn("message_id", message_id))

    def append(self, messages: DataFrame) -> None:
        """Append messages that already have ids, such as those read from another topic."""
        projected = messages.select("message_id", "msg_key", "msg_value", "event_ts")
        projected.write.mode("append").parquet(self.path)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Passes ``options`` to Spark's connector, which must be on the classpath."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.read.format("kafka").load(**self._reading(spark)))

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka(spark.readStream.format("kafka").load(**self._reading(spark)))

    def send(self, records: DataFrame) -> None:
        to_kafka(records).write.format("kafka").save(
            **self._with_defaults(topic=self.name)
        )

    def _reading(self, spark: SparkSession) -> dict[str, str]:
        cores = spark.sparkContext.defaultParallelism
        return self._with_defaults(
            subscribe=self.name,
            startingOffsets="earliest",
            maxOffsetsPerTrigger=str(cores * _MESSAGES_PER_CORE),
            # Producers with a constant key create a hot partition that must be split across tasks.
            minPartitions=str(cores),
        )

    def _with_defaults(self, **defaults: str) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **defaults, **self.options}


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a Kafka topic, anything else as a folder."""
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}host:port/name, got {location}")
    return KafkaTopic(servers, name)


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages with unique ids that increase within each partition."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("message_id"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("event_ts"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert to Kafka records. Spark's connector cannot set timestamps, so send time is used."""
    return records.select(col("msg_key").alias("key"), col("msg_value").alias("value"))
