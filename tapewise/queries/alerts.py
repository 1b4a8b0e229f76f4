"""Historical alert analysis and parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import alerts
from tapewise.operators.parsing import filter_accepted, parse_tick_messages
from tapewise.operators.ticks import filter_tradable
from tapewise.sources.tables import FEED_TICKS, TICK_MESSAGES


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive anomalous minutes into one row per episode."""
    return alerts.find_anomaly_episodes(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def top_volatile_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most volatile symbols per hour."""
    return alerts.rank_most_volatile(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def alert_price_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the price 1, 5 and 15 minutes after each alert to show whether the move persisted."""
    return alerts.compute_post_alert_returns(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def volume_spike_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes with over five times the symbol's recent volume, flagging those that also had a price swing."""
    return alerts.detect_volume_spikes(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def trailing_swing_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find swings above 2% in a trailing 60-second window, flagging those missed by one-minute tumbling windows."""
    return alerts.detect_trailing_anomalies(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def alert_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of three window sizes and four thresholds would raise."""
    return alerts.sweep_thresholds(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def lateness_allowance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ticks, windows and alerts that event-time trends would lose at each allowed lateness."""
    return alerts.sweep_allowed_lateness(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def coerced_price_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's alerts, flagging those caused only by coercing an unparseable price to 0 or 1."""
    parsed_df = parse_tick_messages(
        TICK_MESSAGES.read_spread(spark, data_dir), "arrived_at"
    )
    return alerts.flag_coercion_alerts(filter_accepted(parsed_df))
