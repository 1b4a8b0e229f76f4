"""Jobs that incrementally update stored tables. Their results do not depend on input order."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    struct,
    try_divide,
    unix_micros,
    unix_millis,
    when,
)

from tapewise import schemas
from tapewise.functions.clock import MINUTE, to_micros, to_utc_date, window_end_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators.history import MESSAGE_ORDER, latest_trends
from tapewise.operators.parsing import (
    filter_accepted,
    parse_tick_messages,
    parse_trend_messages,
)
from tapewise.operators.ticks import priced, filter_tradable
from tapewise.operators.trends import (
    WINDOW_KEY,
    ticks_to_totals,
    merge_total_aggs,
    with_trend,
)
from tapewise.sources.merging_table import MergingTable
from tapewise.sources.tick_archive import TickArchive
from tapewise.streaming.jobs import Job, Sink
from tapewise.streaming.sinks import fan_out, filtered_sink


def archive_job(
    messages: DataFrame, archive: TickArchive, reject_sink: Sink, checkpoint: str
) -> Job:
    """Write each raw message once: to the archive as a typed tick, or to ``reject_sink`` with a rejection reason."""
    parsed = parse_tick_messages(messages, "partition_id", "msg_offset")
    parsed_with_date = parsed.withColumn(
        "trade_date", to_utc_date(unix_millis("tick_time"))
    )
    return Job.into_sink(
        parsed_with_date, _route_by_validity(archive.append, reject_sink), checkpoint
    )


def latest_tick_table(path: str) -> MergingTable:
    """Return the table that ``latest_tick_job`` maintains, with one row per symbol."""

    def get_latest_ticks(ticks: DataFrame) -> DataFrame:
        latest_tick = F.max(
            struct("tick_time", *MESSAGE_ORDER, "price", "volume")
        ).alias("tick")
        return ticks.groupBy("symbol").agg(latest_tick).select("symbol", "tick.*")

    return MergingTable(
        path, f"{schemas.PARSED_TICK}, arrived_at timestamp", get_latest_ticks
    )


def latest_tick_job(
    messages: DataFrame,
    table: MergingTable,
    checkpoint: str,
    max_clock_skew: timedelta = MINUTE,
) -> Job:
    """Upsert the latest priced tick for each symbol.

    Ticks timestamped more than ``max_clock_skew`` after their arrival are dropped, as they would supersede valid ones.
    """
    clock_skew_us = unix_micros("tick_time") - unix_micros("arrived_at")
    ticks = priced(
        filter_accepted(parse_tick_messages(messages, *MESSAGE_ORDER))
    ).filter(clock_skew_us <= to_micros(max_clock_skew))
    return Job.into_sink(ticks, table.upsert, checkpoint)


def published_trend_table(path: str) -> MergingTable:
    """Return the table that ``published_trend_job`` maintains, with one row per symbol and window."""
    metadata_schema = "arrived_at timestamp, partition_id bigint, msg_offset bigint"
    return MergingTable(
        path, f"{schemas.TREND}, message_count bigint, {metadata_schema}", latest_trends
    )


def published_trend_job(
    messages: DataFrame, table: MergingTable, reject_sink: Sink, checkpoint: str
) -> Job:
    """Consume a result topic, upserting the latest valid trend and the message count per symbol and window."""
    trends = parse_trend_messages(messages, *MESSAGE_ORDER).withColumn(
        "message_count", lit(1)
    )
    return Job.into_sink(
        trends, _route_by_validity(table.upsert, reject_sink), checkpoint
    )


def restated_trend_table(
    path: str, threshold: float = ANOMALY_THRESHOLD
) -> MergingTable:
    """Return the table that ``restating_job`` maintains, with one row per symbol and window."""

    def recompute_trends(partial_totals: DataFrame) -> DataFrame:
        sum_aggs = (F.sum(name).alias(name) for name in ("late_count", "on_time_sum"))
        trends = with_trend(
            partial_totals.groupBy(WINDOW_KEY).agg(*merge_total_aggs(), *sum_aggs),
            threshold,
        )
        return trends.withColumn(
            "on_time_average",
            try_divide("on_time_sum", expr("tick_count - late_count")),
        )

    return MergingTable(
        path,
        f"{schemas.WINDOW_TOTALS}, late_count bigint, on_time_sum double",
        recompute_trends,
    )


def restating_job(
    feed: DataFrame, table: MergingTable, checkpoint: str, size: timedelta = MINUTE
) -> Job:
    """Maintain event-time trends, updating them for late ticks with no limit on lateness.

    Late ticks are merged into the window totals stored in the table, so the job itself is stateless.
    """
    is_late = unix_millis("received_at") >= col("window_end_ms")
    ticks = filter_tradable(feed).withColumn(
        "window_end_ms", window_end_ms("tick_time", size)
    )
    lateness_cols = is_late.cast("int").alias("late_count"), when(
        ~is_late, col("price")
    ).alias("on_time_sum")
    return Job.into_sink(
        ticks_to_totals(ticks, *lateness_cols), table.upsert, checkpoint
    )


def _route_by_validity(valid_sink: Sink, reject_sink: Sink) -> Sink:
    is_valid = col("reason").isNull()
    return fan_out(
        filtered_sink(is_valid, valid_sink), filtered_sink(~is_valid, reject_sink)
    )
