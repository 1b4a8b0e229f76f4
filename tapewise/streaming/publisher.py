"""Streaming job that publishes typed feed ticks to the raw tick topic."""

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, xxhash64

from tapewise import schemas
from tapewise.operators.encoding import encoding_error_reason, tick_messages
from tapewise.sources.topics import Topic
from tapewise.streaming.jobs import Job, Sink

PARTITIONS = 3
SKIPPED_TICK_SCHEMA = f"{schemas.FEED_TICK}, reason string"


def publish_job(
    feed: DataFrame,
    topic: Topic,
    skipped_sink: Sink,
    checkpoint: str,
    partitions: int = PARTITIONS,
) -> Job:
    """Create a job that publishes ticks as JSON, keyed and partitioned by symbol, in arrival order.

    Ticks that cannot be serialized to JSON go to ``skipped_sink`` with a reason. A batch commits only after all of
    its messages are written, so stopping the job leaves none pending.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Filtering and assigning offsets take several passes, so persist to avoid rereading every column each time.
        # Use DISK_ONLY to leave more memory for sorting the messages.
        ticks = batch_df.withColumn("reason", encoding_error_reason()).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            skipped_sink(ticks.filter(col("reason").isNotNull()), batch_id)
            messages = tick_messages(
                ticks.filter(col("reason").isNull()),
                pmod(xxhash64("symbol"), lit(partitions)).alias("partition_id"),
                col("received_at").alias("arrived_at"),
                "tick_id",
                # Duplicate rows may be sent in any order. This tiebreaker spreads them across tasks to avoid skew.
                spark_partition_id().alias("input_split"),
            )
            topic.send_in_order(
                messages, ["arrived_at", "tick_id", "input_split"], batch_id
            )
        finally:
            ticks.unpersist()

    return Job.into_sink(feed, publish_batch, checkpoint)
