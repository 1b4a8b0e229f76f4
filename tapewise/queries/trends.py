"""Batch trend computation and trend history maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewise.functions.prices import is_finite
from tapewise.operators import clipping, history, trends, window_analysis
from tapewise.operators.encoding import trend_line
from tapewise.operators.parsing import filter_accepted, parse_tick_messages
from tapewise.operators.recovery import TrendStore
from tapewise.operators.ticks import priced, filter_tradable
from tapewise.sources.files import create_scratch_folder
from tapewise.sources.tables import FEED_TICKS, TICK_MESSAGES, TREND_MESSAGES


def trend_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends from raw messages by arrival minute, as the batch equivalent of the main job."""
    ticks_df = filter_accepted(
        parse_tick_messages(TICK_MESSAGES.read_spread(spark, data_dir), "arrived_at")
    )
    return trends.compute_window_stats(ticks_df, "arrived_at").select(
        trends.TREND_COLUMNS
    )


def window_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, min, max and relative range per symbol and arrival minute, including invalid prices."""
    ticks_df = FEED_TICKS.read(spark, data_dir).filter(
        col("symbol").isNotNull() & col("price").isNotNull()
    )
    return trends.compute_window_stats(ticks_df, "received_at")


def trend_console_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trends from the feed's finite prices and add each trend's formatted console line."""
    ticks_df = FEED_TICKS.read(spark, data_dir).filter(
        col("symbol").isNotNull() & is_finite(col("price"))
    )
    return trends.compute_window_stats(ticks_df, "received_at").select(
        *trends.TREND_COLUMNS, trend_line().alias("line")
    )


def trend_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mutually consistent five-minute, hourly and daily trend rollups."""
    return trends.compute_rollups(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def arrival_vs_event_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arrival-time and event-time trends to show where delivery delays distort results."""
    return trends.compare_arrival_and_event_time(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def clipped_window_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 15-minute mean prices, iteratively sigma-clipping outliers until none remain."""
    return clipping.compute_sigma_clipped_trends(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def custom_window_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks more than 2% from their minute's median using a pluggable window analysis."""
    ticks_df = filter_tradable(FEED_TICKS.read(spark, data_dir))
    return window_analysis.analyze_windows(
        ticks_df, window_analysis.median_outlier_analysis()
    )


def trend_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the dated trend table from all raw messages by event time, and quarantine the rejects."""
    scratch_dir = create_scratch_folder(spark, "backfill")
    table = history.dated_trend_table(f"{scratch_dir}/trends")
    quarantine = history.quarantine_table(f"{scratch_dir}/quarantine")
    history.backfill(TICK_MESSAGES.read_spread(spark, data_dir), table, quarantine)
    return table.read(spark)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reprocess quarantined messages missing only a volume or a valid timestamp, and return the restated trends."""
    store = TrendStore(create_scratch_folder(spark, "recovery"))
    store.load(TICK_MESSAGES.read_spread(spark, data_dir))
    return store.replay(spark)


def trend_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load published trends into a history table, upsert the feed's trends and report each row's merge action."""
    table = history.history_table(create_scratch_folder(spark, "history"))
    history.merge_trends(
        table,
        history.get_latest_published_trends(
            TREND_MESSAGES.read_spread(spark, data_dir)
        ),
        merge_id=0,
    )
    history.merge_trends(table, _compute_feed_trends(spark, data_dir), merge_id=1)
    return table.read(spark).select(
        *trends.TREND_COLUMNS, history.merge_action(merge_id=1).alias("merge_action")
    )


def trend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the result topic with recomputed feed trends, reporting missing, unexpected and mismatched rows."""
    published_df = history.get_latest_published_trends(
        TREND_MESSAGES.read_spread(spark, data_dir)
    )
    return history.reconcile(published_df, _compute_feed_trends(spark, data_dir))


def _compute_feed_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.compute_window_stats(
        priced(FEED_TICKS.read(spark, data_dir)), "received_at"
    )
