"""Command-line interface. See ``python -m tapewise --help``."""

import argparse
import inspect
import signal
import threading
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from tapewise import schemas
from tapewise.functions.clock import MILLISECOND, MINUTE, SECOND, millis
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators import history
from tapewise.queries import catalog
from tapewise.sources.batch_log import BatchLog, get_batch_bytes
from tapewise.sources.tick_archive import TickArchive
from tapewise.sources.topics import DEFAULT_GROUP, open_topic
from tapewise.streaming import tables
from tapewise.streaming.consumer_groups import consume, with_lag
from tapewise.streaming.jobs import Heartbeats, Job, Stream, stop_between_batches
from tapewise.streaming.market import read_open_windows, trend_job
from tapewise.streaming.publisher import PARTITIONS, SKIPPED_TICK_SCHEMA, publish_job
from tapewise.streaming.sinks import (
    ConsoleLog,
    alerts_to_topic,
    fan_out,
    print_rejects,
    print_trends,
    to_topic,
)
from tapewise.streaming.wall_clock import with_processing_time, stop_when_drained

# The default topics.
TICK_TOPIC = "kafka://localhost:9092/raw_stock_ticks"
TREND_TOPIC = "kafka://localhost:9092/analyzed_market_trends"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if getattr(arguments, "flush", False) and not arguments.once:
        parser.error("--flush needs --once")
    arguments.run(arguments)


def _publish_ticks(arguments: argparse.Namespace) -> None:
    """Publish a folder of feed ticks, and what is added to it, to the tick topic."""
    reader = (
        _get_spark_session()
        .readStream.schema(schemas.FEED_TICK)
        .option("maxBytesPerTrigger", get_batch_bytes(_get_spark_session()))
    )
    feed_df = reader.parquet(arguments.feed)
    skipped_log = BatchLog(f"{arguments.work}/skipped", SKIPPED_TICK_SCHEMA)
    job = publish_job(
        feed_df,
        arguments.ticks,
        skipped_log.append,
        f"{arguments.work}/checkpoint",
        arguments.partitions,
    )
    _run_streaming_job(job, arguments.once)


def _analyze_ticks(arguments: argparse.Namespace) -> None:
    """Turn the tick topic into trends and publish them."""
    sinks = [to_topic(arguments.trends)]
    reject_sink = BatchLog(f"{arguments.work}/rejects", schemas.TIMED_REJECT).append
    if arguments.alerts:
        sinks.append(alerts_to_topic(arguments.alerts))
    if arguments.console_log:
        sinks.append(ConsoleLog(arguments.console_log))
    else:
        sinks.append(print_trends)
        reject_sink = fan_out(reject_sink, print_rejects)

    spark = _get_spark_session()
    checkpoint = f"{arguments.work}/checkpoint"
    messages_df = arguments.ticks.read_stream(spark, arguments.group)
    job_args = (sinks, reject_sink, checkpoint, arguments.window, arguments.threshold)
    if arguments.clock == "arrival":
        heartbeats = Heartbeats(spark, f"{arguments.work}/heartbeats")
        job = trend_job(
            Stream(messages_df, heartbeats.stream), *job_args, delay=arguments.delay
        )
        _run_streaming_job(job, arguments.once)
        if arguments.flush and (
            last_window := read_open_windows(spark, checkpoint)
            .orderBy(desc("window_end_ms"))
            .first()
        ):
            heartbeats.send(last_window.window_end_ms + millis(arguments.delay))
            job.catch_up()
    elif arguments.once:
        stop_when_drained(
            trend_job(with_processing_time(messages_df), *job_args).start(),
            arguments.window,
        )
    else:
        _run_streaming_job(
            trend_job(with_processing_time(messages_df), *job_args), once=False
        )


def _store_table(arguments: argparse.Namespace) -> None:
    """Keep a table of all ticks, of each symbol's latest tick, or of the published trends up to date."""
    group = arguments.group or f"{arguments.content}-store"
    messages_df = arguments.topic.read_stream(_get_spark_session(), group)
    checkpoint = f"{arguments.work}/checkpoint"
    reject_sink = BatchLog(f"{arguments.work}/rejects", schemas.REJECT).append
    if arguments.content == "ticks":
        job = tables.archive_job(
            messages_df, TickArchive(arguments.table), reject_sink, checkpoint
        )
    elif arguments.content == "latest-ticks":
        job = tables.latest_tick_job(
            messages_df, tables.latest_tick_table(arguments.table), checkpoint
        )
    else:
        job = tables.published_trend_job(
            messages_df,
            tables.published_trend_table(arguments.table),
            reject_sink,
            checkpoint,
        )
    _run_streaming_job(job, arguments.once)


def _consume_ticks(arguments: argparse.Namespace) -> None:
    """Read what a consumer group has not yet read of the tick topic, and print its progress per partition."""
    progress_df = consume(
        _get_spark_session(), arguments.ticks, arguments.work, arguments.group
    )
    report_df = with_lag(
        progress_df,
        arguments.ticks.read(_get_spark_session()).groupBy("partition_id").count(),
    )
    print(report_df.orderBy("partition_id").toPandas().to_string(index=False))


def _compact_archive(arguments: argparse.Namespace) -> None:
    """Rewrite a tick archive's small files as few ordered ones, and print the folders that are no longer needed."""
    archive = TickArchive(arguments.table)
    archive.compact(_get_spark_session(), arguments.file_ticks)
    for folder in archive.superseded(_get_spark_session()):
        print(folder)


def _backfill_trends(arguments: argparse.Namespace) -> None:
    """Rebuild a dated trend table from all retained ticks, by their own times."""
    trends = history.dated_trend_table(arguments.table)
    quarantine = history.quarantine_table(arguments.quarantine)
    history.backfill(
        arguments.ticks.read(_get_spark_session()),
        trends,
        quarantine,
        arguments.window,
        arguments.threshold,
    )


def _run_query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query over a data folder."""
    result_df = catalog()[arguments.name](_get_spark_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


def _list_queries(arguments: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in catalog().items():
        print(f"{name}: {inspect.getdoc(query)}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tapewise",
        description="Market-tick analytics. A topic is kafka://host:port/name or a folder.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    topic_opts, group_opts, stream_opts, rule_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    topic_opts.add_argument(
        "--ticks",
        type=open_topic,
        default=TICK_TOPIC,
        help="the tick topic (default: %(default)s)",
    )
    group_opts.add_argument(
        "--group",
        default=DEFAULT_GROUP,
        help="the consumer group (default: %(default)s)",
    )
    stream_opts.add_argument(
        "--work",
        required=True,
        help="this job's own folder for its checkpoint and bad records",
    )
    stream_opts.add_argument(
        "--once", action="store_true", help="stop when the available input is processed"
    )
    rule_opts.add_argument(
        "--window",
        type=_parse_window_size,
        default=MINUTE,
        help="window size in seconds (default: 60)",
    )
    rule_opts.add_argument(
        "--threshold",
        type=float,
        default=ANOMALY_THRESHOLD,
        help="anomalous range (default: %(default)s)",
    )

    publish_cmd = add_command("publish", _publish_ticks, topic_opts, stream_opts)
    publish_cmd.add_argument(
        "--feed", required=True, help="folder of Parquet files with feed ticks"
    )
    publish_cmd.add_argument(
        "--partitions",
        type=int,
        default=PARTITIONS,
        help="topic partitions (default: %(default)s)",
    )

    analyze_cmd = add_command(
        "analyze", _analyze_ticks, topic_opts, group_opts, stream_opts, rule_opts
    )
    analyze_cmd.add_argument(
        "--trends",
        type=open_topic,
        default=TREND_TOPIC,
        help="the result topic (default: %(default)s)",
    )
    analyze_cmd.add_argument(
        "--alerts", type=open_topic, help="a further topic for the anomalous trends"
    )
    analyze_cmd.add_argument(
        "--console-log",
        help="print neither trends nor rejects; keep the trend lines in this folder",
    )
    analyze_cmd.add_argument(
        "--clock",
        choices=("wall", "arrival"),
        default="wall",
        help="what picks a tick's window",
    )
    analyze_cmd.add_argument(
        "--delay",
        type=_parse_seconds,
        default=5 * SECOND,
        help="disorder of the arrival clock (default: 5)",
    )
    analyze_cmd.add_argument(
        "--flush",
        action="store_true",
        help="with --once, emit the windows that are still open",
    )

    store_cmd = add_command("store", _store_table, stream_opts)
    store_cmd.add_argument("content", choices=("ticks", "latest-ticks", "trends"))
    store_cmd.add_argument(
        "--topic",
        type=open_topic,
        required=True,
        help="the tick topic, or the result topic for trends",
    )
    store_cmd.add_argument("--table", required=True, help="folder of the table")
    store_cmd.add_argument(
        "--group", help="the consumer group (default: <content>-store)"
    )

    consume_cmd = add_command("consume", _consume_ticks, topic_opts, group_opts)
    consume_cmd.add_argument(
        "--work", required=True, help="folder in which each group keeps its progress"
    )

    compact_cmd = add_command("compact", _compact_archive)
    compact_cmd.add_argument(
        "--table", required=True, help="folder of the tick archive"
    )
    compact_cmd.add_argument(
        "--file-ticks",
        type=int,
        default=10_000_000,
        help="ticks per file (default: %(default)s)",
    )

    backfill_cmd = add_command("backfill", _backfill_trends, topic_opts, rule_opts)
    backfill_cmd.add_argument(
        "--table", required=True, help="folder of the trend table"
    )
    backfill_cmd.add_argument(
        "--quarantine", required=True, help="folder of the table of rejected messages"
    )

    query_cmd = add_command("query", _run_query)
    query_cmd.add_argument(
        "name", choices=catalog(), metavar="name", help="see the list command"
    )
    query_cmd.add_argument(
        "--data", required=True, help="folder with the recorded tables"
    )
    query_cmd.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its first rows",
    )

    add_command("list", _list_queries)
    return parser


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parse_window_size(text: str) -> timedelta:
    if _parse_seconds(text) < MILLISECOND:
        raise argparse.ArgumentTypeError("a window lasts at least a millisecond")
    return _parse_seconds(text)


def _get_spark_session() -> SparkSession:
    return (
        SparkSession.builder.appName("tapewise")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def _run_streaming_job(job: Job, once: bool) -> None:
    """Process the available input if ``once``; otherwise run until SIGINT or SIGTERM and finish the current batch."""
    if once:
        job.catch_up()
        return
    query = job.start()
    stop_requested = threading.Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_requested.set())
    while not query.awaitTermination(1):
        if stop_requested.is_set():
            stop_between_batches(query)
