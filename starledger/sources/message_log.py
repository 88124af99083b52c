"""Append-only message logs backed by Parquet files or a Kafka topic."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starledger.schemas import MESSAGE_SCHEMA
from starledger.sources import files
from starledger.sources.outputs import append_files
from starledger.sources.tables import stream_parquet

MULTIPLE_PARTITIONS_ERROR = (
    "A topic of several partitions has no seq; read it with partition_stream"
)


class MessageLog(Protocol):
    """A log whose messages have a position `seq`, a timestamp `sent_at` and a payload `value`."""

    def read(self) -> DataFrame:
        """Read all messages currently in the log."""

    def stream(self) -> DataFrame:
        """Stream messages, starting from the earliest."""

    def last_position(self) -> int:
        """Return the `seq` that new messages must exceed."""

    def append(self, messages_df: DataFrame) -> None:
        """Append messages without modifying existing ones. Each must include its record's `id`."""


@dataclass(frozen=True)
class FileLog:
    """A single-writer log backed by a Parquet folder. `schema` may include extra columns."""

    spark: SparkSession
    path: str
    schema: StructType = field(default_factory=lambda: MESSAGE_SCHEMA)
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def stream(self) -> DataFrame:
        return stream_parquet(
            self.spark, self.path, MESSAGE_SCHEMA, files_per_batch=self.files_per_batch
        )

    def last_position(self) -> int:
        if not files.exists(self.spark, self.path):
            return 0
        return self.read().agg(F.max("seq")).first()[0] or 0

    def append(self, messages_df: DataFrame) -> None:
        append_files(messages_df.to(self.schema), self.path)


@dataclass(frozen=True)
class KafkaLog:
    """A log backed by a Kafka topic. `format` names the connector, which must be on the classpath.

    Offsets are ordered only within a partition. `read` and `stream` use the offset as `seq`, so
    they reject multi-partition topics. Ingestion and the feed can use `partition_stream` with
    any topic.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: dict[str, str] = field(default_factory=dict)
    format: str = "kafka"

    def read(self) -> DataFrame:
        return from_kafka_rows(self._load(self.spark.read))

    def stream(self) -> DataFrame:
        return from_kafka_rows(self._load(self.spark.readStream))

    def partition_stream(self) -> DataFrame:
        """Stream all partitions from the earliest offsets, with the broker time as `sent_at`."""
        kafka_df = self._load(self.spark.readStream).select(
            "partition", "offset", "timestamp", "value"
        )
        return kafka_df.toDF("log_partition", "log_offset", "sent_at", "value")

    def last_position(self) -> int:
        """Return 0, as the broker assigns offsets and `seq` only orders rows within an append."""
        return 0

    def append(self, messages_df: DataFrame) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }
        to_kafka_rows(messages_df).write.save(
            format=self.format, mode="append", **options
        )

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            **self.options,
        }
        return reader.load(format=self.format, **options)


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka rows to messages. A row from any partition other than 0 raises an error."""
    is_first_partition = F.col("partition") == 0
    seq = F.when(is_first_partition, F.col("offset")).otherwise(
        F.raise_error(MULTIPLE_PARTITIONS_ERROR)
    )
    return kafka_df.select(
        seq.alias("seq"), F.col("timestamp").alias("sent_at"), "value"
    )


def to_kafka_rows(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka rows, keyed by repository id and sent in `seq` order.

    Offsets are ordered only within a partition. The key routes a repository's messages to one
    partition and a single task sends them all, so its latest message gets its highest offset.
    """
    sorted_df = messages_df.repartition("id").sortWithinPartitions("seq")
    return sorted_df.select(F.col("id").cast("string").alias("key"), "value")
