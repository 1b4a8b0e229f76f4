"""Price bars and the time series and summaries derived from them. Input ticks must be tradable.

Window functions partitioned by symbol run only after ticks are aggregated into bars. This limits skew: each
symbol has at most one row per minute, regardless of how heavily it trades.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)

from tapewise.functions.clock import (
    HOUR,
    MINUTE,
    to_micros,
    millis,
    to_utc_date,
    window_end_ms,
    count_windows_between,
)
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_anomalous, is_valid_price
from tapewise.operators.ticks import scan_ticks, tick_sort_key, traded_volume
from tapewise.operators.trends import compute_window_stats
from tapewise.plans.ordered_scan import Lag

# The fast average must exceed the slow one by this factor, so rounding in a flat series cannot trigger a crossover.
_CROSSING_MARGIN = 1.000000001


def build_price_bars(ticks: DataFrame, window_size: timedelta = MINUTE) -> DataFrame:
    """Compute OHLC prices, tick count, volume, turnover and VWAP per symbol and event-time window."""
    return (
        ticks.withColumns({"order": tick_sort_key(), "volume": traded_volume()})
        .groupBy(
            "symbol", window_end_ms("tick_time", window_size).alias("window_end_ms")
        )
        .agg(
            min_by("price", "order").alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            max_by("price", "order").alias("close_price"),
            count("*").alias("tick_count"),
            F.sum("volume").alias("total_volume"),
            F.sum(col("price") * col("volume")).alias("turnover"),
        )
        .withColumn("vwap", try_divide("turnover", "total_volume"))
    )


def build_flagged_bars(
    ticks: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Build one-minute bars with an ``is_volatility_anomaly`` flag."""
    anomaly_flag = is_anomalous(col("low_price"), col("high_price"), threshold)
    return build_price_bars(ticks).withColumn("is_volatility_anomaly", anomaly_flag)


def build_daily_summary(
    ticks: DataFrame, instruments: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Summarize each symbol per UTC day, including the ratio of its close to its opening price in ``instruments``."""
    opening_price = col("opening_price")
    return (
        build_flagged_bars(ticks, threshold)
        .groupBy("symbol", to_utc_date(col("window_end_ms") - 1).alias("trade_date"))
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sum("turnover").alias("turnover"),
            max_by("close_price", "window_end_ms").alias("close_price"),
            count_if("is_volatility_anomaly").alias("anomalous_minutes"),
        )
        .join(instruments.select("symbol", opening_price), "symbol", "left")
        .withColumns(
            {
                "is_listed": opening_price.isNotNull(),
                "close_to_opening": when(
                    is_valid_price(opening_price), col("close_price") / opening_price
                ),
            }
        )
        .drop("opening_price")
    )


def fill_gaps(ticks: DataFrame, max_stale_minutes: int = 15) -> DataFrame:
    """Build a regular one-minute series, forward-filling each close for up to ``max_stale_minutes`` empty minutes."""
    window_end = col("window_end_ms")
    stale_minutes = col("stale_minutes")
    empty_minutes = (
        count_windows_between(
            window_end,
            lead(window_end).over(Window.partitionBy("symbol").orderBy(window_end)),
        )
        - 1
    )
    return (
        build_price_bars(ticks)
        .withColumn("reach", least(empty_minutes, lit(max_stale_minutes)))
        .withColumn("stale_minutes", explode(sequence(lit(0), "reach")))
        .select(
            "symbol",
            (window_end + stale_minutes * millis(MINUTE)).alias("window_end_ms"),
            "close_price",
            when(stale_minutes == 0, col("tick_count"))
            .otherwise(0)
            .alias("tick_count"),
            stale_minutes.cast("int"),
        )
    )


def compute_time_weighted_averages(
    ticks: DataFrame, window_size: timedelta = MINUTE
) -> DataFrame:
    """Compute the TWAP per symbol and non-empty window, carrying forward the last price before the window."""
    lagged_ticks = scan_ticks(
        ticks, previous_time=Lag("tick_time"), previous_price=Lag("price")
    )
    tick_time_us = unix_micros("tick_time")
    window_offset_us = pmod(tick_time_us, lit(to_micros(window_size)))
    previous_duration_us = least(
        coalesce(tick_time_us - unix_micros("previous_time"), lit(0)), window_offset_us
    )
    last_duration_us = to_micros(window_size) - F.max(window_offset_us)
    covered_us = F.sum(previous_duration_us) + last_duration_us
    weighted_sum = (
        F.sum(zeroifnull("previous_price") * previous_duration_us)
        + max_by("price", tick_sort_key()) * last_duration_us
    )
    return lagged_ticks.groupBy(
        "symbol", window_end_ms("tick_time", window_size).alias("window_end_ms")
    ).agg((weighted_sum / covered_us).alias("twap"), covered_us.alias("covered_us"))


def detect_crossovers(ticks: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Return the minutes where the ``fast``- and ``slow``-bar moving averages of a symbol's mean price cross."""
    signals = with_crossovers(
        compute_window_stats(ticks, "tick_time"), fast, slow
    ).dropna(subset="direction")
    return signals.select(
        "symbol", "window_end_ms", "direction", "fast_average", "slow_average"
    )


def with_crossovers(minute_bars: DataFrame, fast: int, slow: int) -> DataFrame:
    """Add fast and slow moving averages of ``average_price`` and the crossover ``direction`` (null if none)."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_end_ms")
    is_uptrend = col("fast_average") > col("slow_average") * _CROSSING_MARGIN
    is_crossover = (row_number().over(symbol_window) > slow) & (
        is_uptrend != lag(is_uptrend).over(symbol_window)
    )
    return minute_bars.withColumns(
        {
            "fast_average": avg("average_price").over(
                symbol_window.rowsBetween(1 - fast, 0)
            ),
            "slow_average": avg("average_price").over(
                symbol_window.rowsBetween(1 - slow, 0)
            ),
        }
    ).withColumn(
        "direction", when(is_crossover, when(is_uptrend, "up").otherwise("down"))
    )


def compute_hourly_price_bands(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate each symbol's hourly p5, p50 and p95 prices using mergeable sketches (rank error ``1 / accuracy``)."""
    quantiles = {"p05_price": 0.05, "p50_price": 0.5, "p95_price": 0.95}
    quantile_prices = percentile_approx("price", list(quantiles.values()), accuracy)
    return ticks.groupBy(
        "symbol", window_end_ms("tick_time", HOUR).alias("hour_end_ms")
    ).agg(
        count("*").alias("tick_count"),
        *(quantile_prices[index].alias(name) for index, name in enumerate(quantiles))
    )
