"""Kafka and file-backed message topics. Both are read with the ``schemas.MESSAGE`` schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    current_timestamp,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from tapewise import schemas
from tapewise.plans.ordered_scan import row_number, scan_in_order
from tapewise.sources.batch_log import BatchLog, BatchStateStore, get_batch_bytes

DEFAULT_GROUP = "market-analyzer"

# The lower 33 bits of monotonically_increasing_id hold the row number within a task.
_ROWS_PER_TASK = 2**33
_KAFKA_MESSAGES_PER_CORE = 1_000_000


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages."""

    def read_stream(self, spark: SparkSession, group: str = DEFAULT_GROUP) -> DataFrame:
        """Stream from the earliest offset for a consumer group. Any backlog is read in bounded micro-batches."""

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Send rows of ``msg_key`` and ``msg_value`` with no ordering guarantee, blocking until all are written."""

    def send_in_order(
        self, messages: DataFrame, sort_cols: Sequence[str], batch_id: int
    ) -> None:
        """Like ``send``, but ordered by ``sort_cols`` per key. Rows also need ``partition_id`` and ``arrived_at``."""


class FolderTopic:
    """A Parquet-backed topic with a single producer and idempotent batch writes.

    With ``whole_batches``, each trigger reads all available data, so a sent batch is never split across micro-batches.
    """

    def __init__(self, path: str, whole_batches: bool = False) -> None:
        self._whole_batches = whole_batches
        self._log = BatchLog(f"{path}/messages", schemas.MESSAGE)
        self._lengths = BatchStateStore(
            f"{path}/lengths", "partition_id bigint, length bigint"
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self._log.read(spark)

    def read_stream(self, spark: SparkSession, group: str = DEFAULT_GROUP) -> DataFrame:
        return self._log.read_stream(
            spark, None if self._whole_batches else get_batch_bytes(spark)
        )

    def restore(self, messages: DataFrame, batch_id: int) -> None:
        """Append recorded messages, preserving their partitions, offsets and arrival times."""
        self._log.append(messages, batch_id)

    def send(self, messages: DataFrame, batch_id: int) -> None:
        """Write one topic partition per task. Offsets increase monotonically, with gaps between batches."""
        metadata_cols = {
            "partition_id": spark_partition_id().cast("bigint"),
            "msg_offset": batch_id * _ROWS_PER_TASK
            + monotonically_increasing_id() % _ROWS_PER_TASK,
            "arrived_at": current_timestamp(),
        }
        self._log.append(messages.withColumns(metadata_cols), batch_id)

    def send_in_order(
        self, messages: DataFrame, sort_cols: Sequence[str], batch_id: int
    ) -> None:
        """Assign contiguous offsets in sort order, so tasks can write the same partition or key in parallel."""
        spark = messages.sparkSession
        end_offsets = self._lengths.load(spark, before=batch_id)
        counts = (
            messages.groupBy("partition_id").agg(count("*").alias("length")).toArrow()
        )
        messages_with_offsets = (
            scan_in_order(
                messages,
                ["partition_id"],
                sort_cols,
                count=sum(counts["length"].to_pylist()),
                place=row_number(),
            )
            .join(broadcast(end_offsets), "partition_id", "left")
            .withColumn("msg_offset", zeroifnull("length") + col("place") - 1)
        )
        self._log.append(messages_with_offsets, batch_id)
        combined_counts = (
            spark.createDataFrame(counts).unionByName(end_offsets).coalesce(1)
        )
        self._lengths.save(
            combined_counts.groupBy("partition_id").agg(
                F.sum("length").alias("length")
            ),
            batch_id,
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed to the connector, for example ``maxOffsetsPerTrigger`` or ``kafka.security.protocol``.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.load(format="kafka", **self.source_options(spark))
        )

    def read_stream(self, spark: SparkSession, group: str = DEFAULT_GROUP) -> DataFrame:
        return from_kafka_records(
            spark.readStream.load(format="kafka", **self.stream_options(spark, group))
        )

    def send(self, messages: DataFrame, batch_id: int) -> None:
        to_kafka_records(messages).write.save(
            format="kafka", mode="append", **self.sink_options()
        )

    def send_in_order(
        self, messages: DataFrame, sort_cols: Sequence[str], batch_id: int
    ) -> None:
        """Send each key's messages from a single task, since Kafka only guarantees ordering per producer."""
        self.send(
            messages.repartition("msg_key").sortWithinPartitions(*sort_cols), batch_id
        )

    def source_options(self, spark: SparkSession) -> dict[str, str]:
        """Return the Kafka source options. ``minPartitions`` splits hot partitions across tasks to mitigate skew."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(spark.sparkContext.defaultParallelism),
            **self.options,
        }

    def stream_options(
        self, spark: SparkSession, group: str = DEFAULT_GROUP
    ) -> dict[str, str]:
        """Return the streaming source options. Concurrent jobs must use different consumer groups."""
        batch_size = _KAFKA_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism
        return {
            "kafka.group.id": group,
            "maxOffsetsPerTrigger": str(batch_size),
            **self.source_options(spark),
        }

    def sink_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.linger.ms": "100",
            **self.options,
        }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("arrived_at"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Without a ``partition_id`` column, Kafka assigns the partition."""
    partition_cols = (
        [col("partition_id").cast("int").alias("partition")]
        if "partition_id" in messages.columns
        else []
    )
    return messages.select(
        col("msg_key").alias("key"), col("msg_value").alias("value"), *partition_cols
    )


def open_topic(address: str) -> Topic:
    """Open a Kafka topic for ``kafka://host:port/name?option=value``, or a file-backed topic for any other address."""
    url = urlsplit(address)
    if url.scheme == "kafka":
        return KafkaTopic(url.netloc, url.path.lstrip("/"), dict(parse_qsl(url.query)))
    return FolderTopic(address)
