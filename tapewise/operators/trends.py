"""Compute trends: a symbol's average price per window, flagged when volatility exceeds a threshold.

A trend needs only count, sum, min and max, all of which support partial aggregation. Each task therefore
pre-aggregates its ticks before the shuffle, so hot symbols do not cause shuffle skew.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    count,
    explode,
    lit,
    nanvl,
    try_divide,
    when,
)

from tapewise import schemas
from tapewise.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    gcd_window_size,
    enclosing_window_end_ms,
    millis,
    window_end_ms,
)
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_anomalous, volatility

WINDOW_KEY = ["symbol", "window_end_ms"]
TREND_COLUMNS = schemas.names(schemas.TREND)


def price_total_aggs() -> list[Column]:
    """Return the ``tick_count``, ``price_sum``, ``min_price`` and ``max_price`` aggregates. Min and max ignore NaN."""
    non_nan_price = nanvl("price", lit(None))
    return [
        count("price").alias("tick_count"),
        F.sum("price").alias("price_sum"),
        F.min(non_nan_price).alias("min_price"),
        F.max(non_nan_price).alias("max_price"),
    ]


def ticks_to_totals(ticks: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert each tick to price totals that merge with stored ones. Requires ``price`` and ``window_end_ms``."""
    non_nan_price = nanvl("price", lit(None))
    totals = {
        "tick_count": lit(1),
        "price_sum": col("price"),
        "min_price": non_nan_price,
        "max_price": non_nan_price,
    }
    return ticks.withColumns(totals).select(*WINDOW_KEY, *totals, *extra_cols)


def merge_total_aggs() -> list[Column]:
    """Return the aggregates that merge partial price totals into one row."""
    return [
        F.sum("tick_count").alias("tick_count"),
        F.sum("price_sum").alias("price_sum"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def with_trend(totals: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Add ``average_price``, ``volatility`` and ``is_volatility_anomaly`` to price totals."""
    low, high = col("min_price"), col("max_price")
    return totals.withColumns(
        {
            "average_price": try_divide("price_sum", "tick_count"),
            "volatility": volatility(low, high),
            "is_volatility_anomaly": is_anomalous(low, high, threshold),
        }
    )


def compute_window_stats(
    ticks: DataFrame,
    time_col: str,
    window_size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute price totals and the trend per symbol and tumbling window over ``time_col``."""
    grouped = ticks.groupBy(
        "symbol", window_end_ms(time_col, window_size).alias("window_end_ms")
    )
    return with_trend(grouped.agg(*price_total_aggs()), threshold)


def reject_grouping_keys() -> list[Column]:
    """Return grouping keys that put each rejected message in its own group and are null for valid ticks.

    Rejects then pass through the trend aggregation, so both outputs share a single read and parse.
    """
    return [
        when(col("reason").isNotNull(), col(name)).alias(name)
        for name in schemas.names(schemas.REJECT)
    ]


def compute_totals_by_window_size(
    ticks: DataFrame, window_sizes: Sequence[timedelta]
) -> DataFrame:
    """Roll up one fine-grained aggregation into price totals per ``size_ms``, symbol and event-time window."""
    sizes_ms = [millis(size) for size in window_sizes]
    return (
        compute_window_stats(ticks, "tick_time", gcd_window_size(window_sizes))
        .withColumn("size_ms", explode(lit(sizes_ms)))
        .groupBy(
            "size_ms",
            "symbol",
            enclosing_window_end_ms(col("window_end_ms"), col("size_ms")).alias(
                "window_end_ms"
            ),
        )
        .agg(*merge_total_aggs())
    )


def compute_rollups(
    ticks: DataFrame,
    window_sizes: Sequence[timedelta] = (5 * MINUTE, HOUR, DAY),
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute mutually consistent event-time trends for several whole-minute window sizes."""
    return with_trend(
        compute_totals_by_window_size(ticks, window_sizes), threshold
    ).select(
        (col("size_ms") / millis(MINUTE)).cast("int").alias("window_minutes"),
        "symbol",
        "window_end_ms",
        "tick_count",
        "min_price",
        "max_price",
        "average_price",
        "is_volatility_anomaly",
    )


def compare_arrival_and_event_time(
    ticks: DataFrame,
    window_size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return arrival-time and event-time trends side by side for each symbol and window."""
    time_cols = {"arrival": "received_at", "event": "tick_time"}
    window_ends = {
        prefix: window_end_ms(time_col, window_size)
        for prefix, time_col in time_cols.items()
    }
    prices = {
        prefix: when(end == col("window_end_ms"), col("price"))
        for prefix, end in window_ends.items()
    }
    return (
        ticks.withColumn(
            "window_end_ms", explode(array_distinct(array(*window_ends.values())))
        )
        .groupBy("symbol", "window_end_ms")
        .agg(
            *(
                count(price).alias(f"{prefix}_count")
                for prefix, price in prices.items()
            ),
            *(
                avg(price).alias(f"{prefix}_average")
                for prefix, price in prices.items()
            ),
            *(
                is_anomalous(F.min(price), F.max(price), threshold).alias(
                    f"{prefix}_anomaly"
                )
                for prefix, price in prices.items()
            ),
        )
    )
