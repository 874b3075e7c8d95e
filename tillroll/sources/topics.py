"""Topics of unkeyed UTF-8 JSON messages, backed by Kafka or a Parquet folder.

Both backends expose the columns `msg_offset`, `arrived_at` and `payload`.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.sources import files, logs

_CONNECTOR = "kafka"
_KAFKA_SCHEME = "kafka://"
_MESSAGES_PER_BATCH = 50_000_000
_PARTITION_BITS = 16
_OFFSET_DIGITS = 19


class Topic(Protocol):
    """The interface that jobs use to read from and publish to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the earliest offset, or resume from a checkpoint."""

    def create(self, spark: SparkSession) -> None:
        """Initialize the topic so it can be read before any message is published."""

    def publish(self, messages: DataFrame, tag: str) -> None:
        """Publish the `payload` column. `tag` identifies the batch so retries can be detected."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet folder. Publishing is idempotent per batch tag.

    The streaming file source reads every visible file, committed or not. Each batch is therefore
    staged in a hidden folder and then moved into place. A retry moves only the remaining files.
    """

    path: str
    files_per_batch: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        return logs.read(spark, self.path, schemas.MESSAGE_SCHEMA)

    def stream(self, spark: SparkSession) -> DataFrame:
        return logs.stream(
            spark, self.path, schemas.MESSAGE_SCHEMA, self.files_per_batch
        )

    def create(self, spark: SparkSession) -> None:
        files.ensure_folder(spark, self.path)

    def publish(self, messages: DataFrame, tag: str) -> None:
        spark = messages.sparkSession
        batch_dir = f"{self.path}/_batches/{tag}"
        base_offset = files.read_marker(
            spark, f"{batch_dir}/start"
        ) or files.get_or_create_marker(
            spark,
            f"{batch_dir}/start",
            f"{self._next_offset(spark):0{_OFFSET_DIGITS}d}",
        )
        staged = files.read_marker(spark, f"{batch_dir}/staged")
        if not staged:
            records = messages.select(
                (F.monotonically_increasing_id() + int(base_offset)).alias(
                    "msg_offset"
                ),
                F.current_timestamp().alias("arrived_at"),
                "payload",
            )
            staged = files.last_name(files.write_once(records, f"{batch_dir}/messages"))
            files.write_marker(spark, f"{batch_dir}/staged", staged)
        _publish_staged_files(
            spark, f"{batch_dir}/{staged}", f"{self.path}/batch={base_offset}-{tag}"
        )

    def _next_offset(self, spark: SparkSession) -> int:
        """Return the next available offset.

        Batch folders are named by base offset, so only the latest one needs to be read.
        """
        visible_paths = files.glob_paths(spark, f"{self.path}/[!_.]*")
        batches = [
            path for path in visible_paths if files.last_name(path).startswith("batch=")
        ]
        if batches:
            scan_path = batches[-1]
            base_offset = int(
                files.last_name(scan_path).removeprefix("batch=")[:_OFFSET_DIGITS]
            )
        elif visible_paths:
            scan_path, base_offset = self.path, 0
        else:
            return 0
        max_offset = (
            logs.read(spark, scan_path, schemas.MESSAGE_SCHEMA)
            .select(F.max("msg_offset"))
            .first()[0]
        )
        return 1 + (base_offset if max_offset is None else max_offset)


def _publish_staged_files(spark: SparkSession, staged: str, target: str) -> None:
    if files.exists(spark, target):
        for path in files.glob_paths(spark, f"{staged}/[!.]*"):
            if not files.exists(
                spark, destination := f"{target}/{files.last_name(path)}"
            ):
                files.rename(spark, path, destination)
    elif files.exists(spark, staged):
        files.rename(spark, staged, target)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once publishing. Requires Spark's Kafka connector.

    `options`, such as security settings, are passed through to the connector.
    """

    servers: str
    name: str
    messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format(_CONNECTOR).load(**self.reader_options())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format(_CONNECTOR).load(**self.reader_options())
        )

    def create(self, spark: SparkSession) -> None:
        """Do nothing, as Kafka topics are created on the broker."""

    def publish(self, messages: DataFrame, tag: str) -> None:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **self.options,
        }
        records = messages.select(F.col("payload").alias("value"))
        records.write.format(_CONNECTOR).mode("append").save(**options)

    def reader_options(self) -> dict[str, str]:
        """Return options that start at the earliest offset and tolerate data lost to retention."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.messages_per_batch or _MESSAGES_PER_BATCH),
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema.

    The partition ID is packed into the low bits of `msg_offset` to make it unique in the topic.
    """
    return records.select(
        (F.shiftleft("offset", _PARTITION_BITS) + F.col("partition")).alias(
            "msg_offset"
        ),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").cast("string").alias("payload"),
    )


def open_topic(
    uri: str, batch_size: int | None = None, options: Mapping[str, str] | None = None
) -> Topic:
    """Return a Kafka topic for `kafka://host:port[,host:port]/name`, otherwise a folder topic.

    `batch_size` limits each micro-batch, in messages for Kafka and in files for a folder.
    """
    if not uri.startswith(_KAFKA_SCHEME):
        return FolderTopic(uri, batch_size)
    servers, _, name = uri.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {uri!r}")
    return KafkaTopic(servers, name, batch_size, dict(options or {}))


def with_topic_names(event_messages: DataFrame, order_messages: DataFrame) -> DataFrame:
    """Union event and order messages (batch or streaming), adding a `topic` column."""
    events = event_messages.withColumn("topic", F.lit(schemas.EVENT_TOPIC))
    return events.unionByName(
        order_messages.withColumn("topic", F.lit(schemas.ORDER_TOPIC))
    )
