"""Consumer groups that track their offsets in a topic independently."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tapewise.operators.parsing import parse_tick_messages
from tapewise.plans.lineage import materialize
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.topics import DEFAULT_GROUP, Topic
from tapewise.streaming.jobs import Job

_READ_LOG_SCHEMA = "batch_id bigint, partition_id bigint, read_count bigint, tick_count bigint, last_offset bigint"


def consume(
    spark: SparkSession, topic: Topic, base_path: str, group: str = DEFAULT_GROUP
) -> DataFrame:
    """Consume a group's unread tick messages. A new group starts from the earliest offset.

    Each group stores its checkpoint and read log in its own subdirectory of ``base_path``.

    Returns:
        One row per partition the group has ever read, with ``read_count`` and ``tick_count`` for this run, and
        ``total_count`` and ``last_offset`` across all runs.
    """
    group_path = f"{base_path}/group={quote(group, safe='').replace('%', '+')}"
    read_log = BatchLog(f"{group_path}/reads", _READ_LOG_SCHEMA)

    def log_progress(batch_df: DataFrame, batch_id: int) -> None:
        partition_stats = batch_df.groupBy("partition_id").agg(
            lit(batch_id).cast("bigint").alias("batch_id"),
            count("*").alias("read_count"),
            count("symbol").alias("tick_count"),
            F.max("msg_offset").alias("last_offset"),
        )
        read_log.append(partition_stats, batch_id)

    start_batch_id = read_log.read(spark).agg(F.max("batch_id") + 1).first()[0] or 0
    parsed = parse_tick_messages(
        topic.read_stream(spark, group), "partition_id", "msg_offset"
    )
    Job.into_sink(
        parsed.select("partition_id", "msg_offset", "symbol"),
        log_progress,
        f"{group_path}/checkpoint",
    ).catch_up()

    is_current_run = (col("batch_id") >= start_batch_id).cast("int")
    run_aggs = (
        F.sum(is_current_run * col(name)).alias(name)
        for name in ("read_count", "tick_count")
    )
    cumulative_aggs = F.sum("read_count").alias("total_count"), F.max(
        "last_offset"
    ).alias("last_offset")
    return materialize(
        read_log.read(spark).groupBy("partition_id").agg(*run_aggs, *cumulative_aggs)
    )


def with_lag(progress: DataFrame, partition_counts: DataFrame) -> DataFrame:
    """Return progress and consumer lag (``count`` minus messages read) for every partition in ``partition_counts``."""
    joined = partition_counts.join(progress, "partition_id", "left").fillna(
        0, ["read_count", "tick_count", "total_count"]
    )
    lag = (col("count") - col("total_count")).alias("lag_count")
    return joined.select("partition_id", "read_count", "tick_count", "last_offset", lag)
