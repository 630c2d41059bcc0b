"""Message logs that carry flows from the publisher to the lake, backed by Kafka or Parquet."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    get,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from flowlake.functions.text import decode_utf8
from flowlake.operators.frames import add_missing_string_columns
from flowlake.sources.location import Location
from flowlake.sources.scratch import splittable_writer

MESSAGE_SCHEMA = (
    "topic string, msg_partition bigint, msg_offset bigint, "
    "msg_key binary, msg_value binary, msg_time timestamp, msg_line_id string"
)
# Kafka header for ``msg_line_id``, which identifies a message's source file and line.
LINE_HEADER = "line-id"

# Per-core rate limits, so that micro-batch size scales with the cluster, not with the backlog.
_MESSAGES_PER_CORE = 250_000
_STORED_BYTES_PER_CORE = 64 * 2**20

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33


class MessageLog(Protocol):
    """Named topics of keyed messages. Reads return DataFrames with ``MESSAGE_SCHEMA``."""

    spark: SparkSession

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        """Read all retained messages from ``topics`` (default: all topics)."""

    def stream(self, topics: Sequence[str]) -> DataFrame:
        """Stream messages from ``topics``, starting at the earliest offset."""

    def send(self, messages: DataFrame, send_id: str) -> None:
        """Write rows with ``topic``, ``msg_key``, ``msg_value`` and optionally ``msg_line_id``.

        Blocks until all are acknowledged. Idempotent implementations skip a repeated ``send_id``.
        """


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed message log with at-least-once delivery. Requires Spark's Kafka connector.

    ``options`` override the defaults that are passed to the data source named by ``connector``.
    """

    spark: SparkSession
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)
    connector: str = "kafka"

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.format(self.connector).options(
            **self.source_options(topics)
        )
        return from_kafka_records(reader.load())

    def stream(self, topics: Sequence[str]) -> DataFrame:
        max_offsets = _MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        options = {
            "maxOffsetsPerTrigger": str(max_offsets),
            **self.source_options(topics),
        }
        reader = self.spark.readStream.format(self.connector).options(**options)
        return from_kafka_records(reader.load())

    def send(self, messages: DataFrame, send_id: str) -> None:
        writer = to_kafka_records(messages).write.format(self.connector).mode("append")
        writer.options(**self.sink_options()).save()

    def source_options(self, topics: Sequence[str] | None) -> dict[str, str]:
        """Return the connector's read options, which split skewed partitions across tasks."""
        subscription = (
            {"subscribePattern": ".*"}
            if topics is None
            else {"subscribe": ",".join(topics)}
        )
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **subscription,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector's write options, which require acks from all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "kafka.acks": "all",
            "kafka.compression.type": "lz4",
            "kafka.linger.ms": "5",
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE_SCHEMA``."""
    line_id_headers = F.filter("headers", lambda header: header["key"] == LINE_HEADER)
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_time"),
        decode_utf8(get(line_id_headers, 0)["value"]).alias("msg_line_id"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    header = f"struct('{LINE_HEADER}' AS key, binary(msg_line_id) AS value)"
    return add_missing_string_columns(messages, ["msg_line_id"]).selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", f"array({header}) AS headers"
    )


@dataclass(frozen=True)
class FolderLog:
    """A Parquet-backed message log, used as a Kafka archive or as a brokerless transport.

    Each send commits one subfolder, atomically and idempotently. Each of its tasks writes one
    log partition. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def read(self, topics: Sequence[str] | None = None) -> DataFrame:
        reader = self.spark.read.schema(MESSAGE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        messages = reader.parquet(self._location.pattern)
        return (
            messages if topics is None else messages.filter(col("topic").isin(*topics))
        )

    def stream(self, topics: Sequence[str]) -> DataFrame:
        max_bytes = _STORED_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        # The default ``maxFileAge`` skips files more than a week older than the newest file.
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA).options(
            recursiveFileLookup=True, maxBytesPerTrigger=max_bytes, maxFileAge="36500d"
        )
        pattern = self._location.pattern
        if self._location.is_file():
            # The streaming file source only accepts a single file as a glob pattern.
            folder, separator, name = pattern.rpartition("/")
            pattern = f"{folder}{separator}{{{name}}}"
        return reader.parquet(pattern).filter(col("topic").isin(*topics))

    def send(self, messages: DataFrame, send_id: str) -> None:
        base_offset = len(self._location.names()) << _ROW_BITS
        row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
        records = add_missing_string_columns(messages, ["msg_line_id"]).select(
            "topic",
            spark_partition_id().cast("bigint").alias("msg_partition"),
            (row_index + base_offset).alias("msg_offset"),
            "msg_key",
            "msg_value",
            current_timestamp().alias("msg_time"),
            "msg_line_id",
        )
        (self._location / f"send-{send_id}").write_once(
            splittable_writer(records).parquet
        )

    def create(self) -> FolderLog:
        """Create the log folder so that it can be read before the first send."""
        self._location.make_folder()
        return self

    @staticmethod
    def send_number() -> Column:
        """Return the zero-based index of the send that wrote each message."""
        return shiftright("msg_offset", _ROW_BITS)

    @property
    def _location(self) -> Location:
        return Location(self.spark, self.path)
