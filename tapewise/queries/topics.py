"""Queries that run the publisher, the main job and their consumers on recorded tables with file-backed topics."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tapewise import schemas
from tapewise.functions.clock import SECOND
from tapewise.operators.parsing import parse_tick_messages, parse_trend_messages
from tapewise.operators.trends import TREND_COLUMNS, merge_total_aggs, with_trend
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import row_number, scan_in_order
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.files import create_scratch_folder
from tapewise.sources.tables import FEED_TICKS, TICK_MESSAGES, TREND_MESSAGES
from tapewise.sources.tick_archive import TickArchive
from tapewise.sources.topics import DEFAULT_GROUP, FolderTopic, Topic
from tapewise.streaming import tables
from tapewise.streaming.consumer_groups import consume, with_lag
from tapewise.streaming.jobs import Job, Sink, Stream
from tapewise.streaming.market import trend_job
from tapewise.streaming.publisher import SKIPPED_TICK_SCHEMA, publish_job
from tapewise.streaming.replay import Replay, stream_files
from tapewise.streaming.sinks import ConsoleLog, alerts_to_topic, fan_out, to_topic
from tapewise.streaming.wall_clock import with_processing_time, stop_when_drained
from tapewise.streaming.windows import arrival_trends

DEFAULT_STOP = datetime(2025, 2, 12, 0, 0, 30, tzinfo=timezone.utc)
DEFAULT_PAUSE = datetime(2025, 2, 11, 23, 30, 50, tzinfo=timezone.utc)

_POSITION_COLUMNS = ["partition_id", "msg_offset"]


def market_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: aggregate raw ticks into one-minute trends, publish them and read the topic back."""
    scratch_dir = create_scratch_folder(spark, "market-trends")
    replay = _create_tick_replay(spark, data_dir)
    trend_topic = FolderTopic(f"{scratch_dir}/trends")
    replay.run(
        _create_analysis_job(
            replay.stream,
            [to_topic(trend_topic), ConsoleLog(f"{scratch_dir}/console")],
            scratch_dir,
        )
    )
    return _read_topic_trends(spark, trend_topic)


def volatility_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job with both a result topic and an alerts topic, and return the alerts."""
    scratch_dir = create_scratch_folder(spark, "alerts")
    replay = _create_tick_replay(spark, data_dir)
    trend_topic = FolderTopic(f"{scratch_dir}/trends")
    alert_topic = FolderTopic(f"{scratch_dir}/alerts")
    replay.run(
        _create_analysis_job(
            replay.stream,
            [to_topic(trend_topic), alerts_to_topic(alert_topic)],
            scratch_dir,
        )
    )
    return _read_topic_trends(spark, alert_topic)


def market_trend_restart(
    spark: SparkSession, data_dir: str, stop: datetime = DEFAULT_STOP
) -> DataFrame:
    """Test checkpoint recovery: stop the main job mid-window, resume it, restart it again and return all output."""
    scratch_dir = create_scratch_folder(spark, "restart")
    replay = _create_tick_replay(spark, data_dir, held_back=_arrives_at_or_after(stop))
    trend_log = BatchLog(f"{scratch_dir}/trends", f"{schemas.TREND}, tick_count bigint")
    job = _create_analysis_job(replay.stream, [trend_log.append], scratch_dir)
    replay.run_until_pause(job)
    replay.run(job)
    job.catch_up()
    return trend_log.read(spark)


def immediate_reject_stream(
    spark: SparkSession, data_dir: str, pause: datetime = DEFAULT_PAUSE
) -> DataFrame:
    """Run the main job with a lagging partition and a pause; return its rejects, flagging those logged by then."""
    lagging_partition = (
        TICK_MESSAGES.read(spark, data_dir).agg(F.min("partition_id")).first()[0]
    )
    replay = _create_tick_replay(
        spark,
        data_dir,
        held_back=_arrives_at_or_after(pause)
        | (col("partition_id") == lagging_partition),
    )
    scratch_dir = create_scratch_folder(spark, "immediate-rejects")
    reject_log, late_log = (
        BatchLog(f"{scratch_dir}/{name}", schemas.TIMED_REJECT)
        for name in ("rejects", "late")
    )
    trend_sink = to_topic(FolderTopic(f"{scratch_dir}/trends"))
    job = trend_job(
        replay.stream,
        [trend_sink],
        reject_log.append,
        f"{scratch_dir}/checkpoint",
        late=late_log.append,
    )
    replay.run_until_pause(job)
    logged_at_pause_df = materialize(
        reject_log.read(spark).select(
            *_POSITION_COLUMNS, lit(True).alias("logged_at_pause")
        )
    )
    replay.run(job)
    return (
        reject_log.read(spark)
        .join(logged_at_pause_df, _POSITION_COLUMNS, "left")
        .fillna(False, "logged_at_pause")
    )


def consumer_group_progress(
    spark: SparkSession, data_dir: str, stop: datetime = DEFAULT_STOP
) -> DataFrame:
    """Report partition progress and lag as one consumer group stops early, another reads all and the first resumes."""
    scratch_dir = create_scratch_folder(spark, "consumer-groups")
    messages_df = TICK_MESSAGES.read_spread(spark, data_dir)
    cutoff_offset = F.min(when(_arrives_at_or_after(stop), col("msg_offset"))).alias(
        "first_later"
    )
    partition_stats_df = materialize(
        messages_df.groupBy("partition_id").agg(
            count("*").alias("count"), cutoff_offset
        )
    )
    is_second_batch = coalesce(col("msg_offset") >= col("first_later"), lit(False))
    topic = FolderTopic(f"{scratch_dir}/ticks")
    messages_df = lookup_join(messages_df, partition_stats_df, ["partition_id"])

    def run_consumer(run_number: int, group_name: str) -> DataFrame:
        progress_df = with_lag(
            consume(spark, topic, scratch_dir, group_name), partition_stats_df
        )
        label_cols = (
            lit(run_number).alias("run_number"),
            "partition_id",
            lit(group_name).alias("group_name"),
        )
        return progress_df.select(*label_cols, *progress_df.columns[1:])

    topic.restore(messages_df.filter(~is_second_batch), batch_id=0)
    first_run_df = run_consumer(1, DEFAULT_GROUP)
    topic.restore(messages_df.filter(is_second_batch), batch_id=1)
    return first_run_df.union(run_consumer(2, "serving")).union(
        run_consumer(3, DEFAULT_GROUP)
    )


def wall_clock_trend_stream(
    spark: SparkSession, data_dir: str, size: timedelta = 2 * SECOND
) -> DataFrame:
    """Run the main job on processing time until its last window closes, then aggregate the windows per symbol."""
    scratch_dir = create_scratch_folder(spark, "wall-clock")
    trend_log = BatchLog(f"{scratch_dir}/trends", schemas.WINDOW_STATS)
    message_stream = with_processing_time(stream_files(spark, TICK_MESSAGES, data_dir))
    stop_when_drained(
        _create_analysis_job(
            message_stream, [trend_log.append], scratch_dir, size=size
        ).start(every=size / 8),
        size,
    )
    totals_df = (
        trend_log.read(spark)
        .groupBy("symbol")
        .agg(*merge_total_aggs(), count("*").alias("window_count"))
    )
    return with_trend(totals_df).select(
        "symbol",
        "tick_count",
        "min_price",
        "max_price",
        "average_price",
        "window_count",
    )


def publish_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feed as keyed JSON messages and read them back with per-symbol sequence numbers."""
    scratch_dir = create_scratch_folder(spark, "publish")
    replay = Replay(spark, FEED_TICKS, data_dir)
    topic = FolderTopic(f"{scratch_dir}/ticks")
    replay.run(
        _create_publish_job(replay.stream, topic, scratch_dir), close_windows=False
    )
    numbered_df = scan_in_order(
        topic.read(spark), ["msg_key"], ["msg_offset"], key_position=row_number()
    )
    metadata_cols = ["msg_key", "key_position", "partition_id"]
    parsed_df = parse_tick_messages(numbered_df, *metadata_cols, "msg_value")
    return parsed_df.select(
        *metadata_cols, col("msg_value").cast("string"), "price", "volume", "tick_time"
    )


def feed_to_trends_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: publish the feed, analyze the tick topic as a stream and return the result topic."""
    scratch_dir = create_scratch_folder(spark, "end-to-end")
    replay = Replay(spark, FEED_TICKS, data_dir)
    tick_topic = FolderTopic(f"{scratch_dir}/ticks", whole_batches=True)
    trend_topic = FolderTopic(f"{scratch_dir}/trends")
    message_stream = Stream(tick_topic.read_stream(spark), replay.stream.heartbeats)
    replay.run(
        _create_publish_job(replay.stream, tick_topic, scratch_dir),
        _create_analysis_job(message_stream, [to_topic(trend_topic)], scratch_dir),
    )
    parsed_df = parse_trend_messages(trend_topic.read(spark), "msg_key", "msg_value")
    return parsed_df.select(*TREND_COLUMNS, "msg_key", col("msg_value").cast("string"))


def trend_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out a trend stream to the result topic, a console log and the alerts topic, and return each sink's rows."""
    scratch_dir = create_scratch_folder(spark, "fan-out")
    replay = Replay(spark, FEED_TICKS, data_dir, ["symbol", "price", "received_at"])
    trend_topic = FolderTopic(f"{scratch_dir}/trends")
    alert_topic = FolderTopic(f"{scratch_dir}/alerts")
    console_log = ConsoleLog(f"{scratch_dir}/console")
    sinks = fan_out(to_topic(trend_topic), console_log, alerts_to_topic(alert_topic))
    replay.run(
        Job.into_sink(
            arrival_trends(replay.stream).select(TREND_COLUMNS),
            sinks,
            f"{scratch_dir}/checkpoint",
        )
    )
    sink_outputs = {
        "topic": _read_topic_trends(spark, trend_topic),
        "console": console_log.read(spark),
        "alerts": _read_topic_trends(spark, alert_topic),
    }
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias("sink"), "*") for name, df in sink_outputs.items()),
    )


def tick_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw topic into a typed, date-partitioned table, log rejects separately and summarize the table."""
    scratch_dir = create_scratch_folder(spark, "archive")
    archive = TickArchive(f"{scratch_dir}/ticks")
    messages_df = stream_files(spark, TICK_MESSAGES, data_dir)
    tables.archive_job(
        messages_df,
        archive,
        _create_reject_sink(scratch_dir),
        f"{scratch_dir}/checkpoint",
    ).catch_up()
    by_symbol_and_date = archive.read(spark).groupBy("symbol", "trade_date")
    return by_symbol_and_date.agg(
        count("*").alias("tick_count"),
        F.sum("volume").alias("total_volume"),
        F.min("tick_time").alias("first_tick_time"),
        F.max("tick_time").alias("last_tick_time"),
    )


def tick_archive_compaction(
    spark: SparkSession, data_dir: str, files: int = 200, min_ticks: int = 10_000
) -> DataFrame:
    """Archive the raw topic in several batches, compact the small files into fewer sorted files and list them."""
    scratch_dir = create_scratch_folder(spark, "compaction")
    replay = _create_tick_replay(spark, data_dir, min_stretches=3)
    archive = TickArchive(f"{scratch_dir}/ticks")
    job = tables.archive_job(
        replay.stream.rows,
        archive,
        _create_reject_sink(scratch_dir),
        f"{scratch_dir}/checkpoint",
    )
    replay.run(job, close_windows=False)
    archive.compact(
        spark,
        max_file_ticks=max(min_ticks, math.ceil(archive.read(spark).count() / files)),
    )
    return archive.file_report(spark)


def latest_tick_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each symbol's latest tick from the raw stream into a table for serving and dashboards."""
    scratch_dir = create_scratch_folder(spark, "latest-ticks")
    table = tables.latest_tick_table(f"{scratch_dir}/table")
    tables.latest_tick_job(
        stream_files(spark, TICK_MESSAGES, data_dir), table, f"{scratch_dir}/checkpoint"
    ).catch_up()
    return table.read(spark).select("symbol", "price", "volume", "tick_time")


def trend_topic_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the result topic and upsert the latest valid trend per symbol and minute into a table."""
    scratch_dir = create_scratch_folder(spark, "published-trends")
    table = tables.published_trend_table(f"{scratch_dir}/table")
    messages_df = stream_files(spark, TREND_MESSAGES, data_dir)
    tables.published_trend_job(
        messages_df,
        table,
        _create_reject_sink(scratch_dir),
        f"{scratch_dir}/checkpoint",
    ).catch_up()
    return table.read(spark).select(*TREND_COLUMNS, "message_count")


def _create_tick_replay(spark: SparkSession, data_dir: str, **settings) -> Replay:
    return Replay(
        spark,
        TICK_MESSAGES,
        data_dir,
        schemas.names(schemas.KEYLESS_MESSAGE),
        **settings,
    )


def _arrives_at_or_after(cutoff: datetime) -> Column:
    return col("arrived_at") >= lit(cutoff)


def _create_analysis_job(
    message_stream: Stream, sinks: Sequence[Sink], scratch_dir: str, **settings
) -> Job:
    return trend_job(
        message_stream,
        sinks,
        _create_reject_sink(scratch_dir),
        f"{scratch_dir}/analysis-checkpoint",
        **settings,
    )


def _create_publish_job(feed: Stream, topic: Topic, scratch_dir: str) -> Job:
    skipped_log = BatchLog(f"{scratch_dir}/skipped", SKIPPED_TICK_SCHEMA)
    return publish_job(
        feed.rows, topic, skipped_log.append, f"{scratch_dir}/publisher-checkpoint"
    )


def _create_reject_sink(scratch_dir: str) -> Sink:
    return BatchLog(f"{scratch_dir}/rejects", schemas.REJECT).append


def _read_topic_trends(spark: SparkSession, topic: Topic) -> DataFrame:
    return parse_trend_messages(topic.read(spark)).select(TREND_COLUMNS)
