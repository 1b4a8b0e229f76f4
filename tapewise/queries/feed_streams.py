"""Streaming jobs over the typed feed, replayed in arrival order."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewise import schemas
from tapewise.operators.trends import TREND_COLUMNS
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.files import create_scratch_folder
from tapewise.sources.tables import FEED_TICKS, INSTRUMENTS
from tapewise.streaming import sector_index, tables, tick_state, trend_state, windows
from tapewise.streaming.jobs import Job, Stream
from tapewise.streaming.replay import Replay
from tapewise.streaming.sinks import fan_out

_TREND_COLUMNS_WITH_COUNT = [*TREND_COLUMNS, "tick_count"]
_PRICE_COLUMNS = ("symbol", "price")


def event_time_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute event-time trends with bounded allowed lateness. Open windows are not emitted."""
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS, "tick_time")
    return _run_replay(
        spark,
        replay,
        windows.event_time_trends,
        _TREND_COLUMNS_WITH_COUNT,
        close_windows=False,
    )


def deduplicated_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-minute event-time trends, deduplicating resent ticks with bounded state."""
    replay = _create_feed_replay(
        spark, data_dir, *_PRICE_COLUMNS, "volume", "tick_time"
    )
    return _run_replay(
        spark, replay, windows.deduplicated_trends, _TREND_COLUMNS_WITH_COUNT
    )


def sliding_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute trends with a one-minute slide, which also catches swings across minute boundaries."""
    return _run_replay(
        spark,
        _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS),
        windows.sliding_trends,
        _TREND_COLUMNS_WITH_COUNT,
    )


def trading_burst_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends over session windows (trading bursts), which suit thinly traded symbols."""
    columns = [
        "symbol",
        "burst_start",
        "burst_end",
        "tick_count",
        "average_price",
        "is_volatility_anomaly",
    ]
    return _run_replay(
        spark,
        _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS),
        windows.burst_trends,
        columns,
    )


def approx_latency_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's median and tail delivery latency per minute."""
    return _run_replay(
        spark,
        _create_feed_replay(spark, data_dir, "tick_time"),
        windows.latency_quantiles,
        ["*"],
    )


def smoothed_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each minute's mean price, with the symbol's previous mean and an exponential moving average."""
    scratch_dir = create_scratch_folder(spark, "smoothed")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS)
    smoothed_log = BatchLog(
        f"{scratch_dir}/smoothed", trend_state.SMOOTHED_TREND_SCHEMA
    )
    trends_df = windows.arrival_trends(replay.stream)
    replay.run(
        trend_state.smoothing_job(
            trends_df, smoothed_log.append, f"{scratch_dir}/checkpoint"
        )
    )
    return smoothed_log.read(spark)


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one per symbol every five minutes, and return each alert with its decision."""
    scratch_dir = create_scratch_folder(spark, "cooldown")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS)
    alert_log = BatchLog(f"{scratch_dir}/alerts", schemas.WINDOW_STATS)
    decision_log = BatchLog(
        f"{scratch_dir}/decisions", trend_state.ALERT_DECISION_SCHEMA
    )
    notification_log = BatchLog(
        f"{scratch_dir}/notifications", trend_state.ALERT_DECISION_SCHEMA
    )
    alerts_df = windows.arrival_trends(replay.stream).filter("is_volatility_anomaly")
    replay.run(
        Job.into_sink(
            alerts_df, fan_out(alert_log.append), f"{scratch_dir}/alert-checkpoint"
        ),
        trend_state.notification_job(
            alert_log.read_stream(spark),
            decision_log.append,
            notification_log.append,
            f"{scratch_dir}/notifier-checkpoint",
        ),
    )
    return decision_log.read(spark)


def early_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each alert on the tick that breaches the 2% threshold, without waiting for the window to close."""
    scratch_dir = create_scratch_folder(spark, "early-alerts")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS, "tick_id")
    alert_log = BatchLog(f"{scratch_dir}/alerts", tick_state.EARLY_ALERT_SCHEMA)
    job = tick_state.early_alert_job(
        replay.stream.rows, alert_log.append, f"{scratch_dir}/checkpoint"
    )
    replay.run(job, close_windows=False)
    return alert_log.read(spark)


def tick_with_last_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each tick with its symbol's trend from the minute that just closed, for a live feed."""
    scratch_dir = create_scratch_folder(spark, "last-trend")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS, "tick_id")
    tick_log = BatchLog(f"{scratch_dir}/ticks", tick_state.ENRICHED_TICK_SCHEMA)
    job = tick_state.last_trend_job(
        replay.stream.rows, tick_log.append, f"{scratch_dir}/checkpoint"
    )
    replay.run(job, close_windows=False)
    return tick_log.read(spark)


def silent_symbol_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect symbols with no ticks for over five minutes, which trends miss because empty windows emit no rows."""
    replay = _create_feed_replay(spark, data_dir, "symbol")
    monitor = tick_state.SilenceMonitor(create_scratch_folder(spark, "silences"))
    replay.run(monitor.job(replay.stream.rows), close_windows=False)
    return monitor.silences(spark)


def late_tick_trend_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain an event-time trend table, upserting a minute's trend whenever late ticks arrive for it."""
    scratch_dir = create_scratch_folder(spark, "restated")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS, "tick_time")
    table = tables.restated_trend_table(f"{scratch_dir}/table")
    replay.run(
        tables.restating_job(replay.stream.rows, table, f"{scratch_dir}/checkpoint"),
        close_windows=False,
    )
    return table.read(spark).select(
        *_TREND_COLUMNS_WITH_COUNT, "late_count", "on_time_average"
    )


def sector_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a live equal-weighted price index per sector and minute, forward-filling inactive constituents."""
    scratch_dir = create_scratch_folder(spark, "sector-index")
    replay = _create_feed_replay(spark, data_dir, *_PRICE_COLUMNS, "tick_id")
    index_log = BatchLog(f"{scratch_dir}/levels", sector_index.INDEX_LEVEL_SCHEMA)
    instruments_df = INSTRUMENTS.read(spark, data_dir)
    replay.run(
        sector_index.sector_index_job(
            replay.stream, instruments_df, index_log.append, f"{scratch_dir}/checkpoint"
        )
    )
    return index_log.read(spark)


def _create_feed_replay(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    return Replay(spark, FEED_TICKS, data_dir, [*columns, "received_at"])


def _run_replay(
    spark: SparkSession,
    replay: Replay,
    operator: Callable[[Stream], DataFrame],
    columns: list[str],
    close_windows: bool = True,
) -> DataFrame:
    """Replay the feed through a streaming operator, write the output to a table and read it back."""
    scratch_dir = create_scratch_folder(spark, operator.__name__)
    output_df = operator(replay.stream).select(columns)
    replay.run(
        Job.into_table(output_df, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"),
        close_windows=close_windows,
    )
    return spark.read.schema(output_df.schema).parquet(f"{scratch_dir}/table")
