"""Returns, sector breadth and market betas. All functions expect tradable ticks."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    lag,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from tapewise.functions.clock import MINUTE, millis
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators.bars import build_flagged_bars, build_price_bars
from tapewise.plans.lineage import materialize

RETURN_WINDOW = 5 * MINUTE
MIN_RETURNS = 20


def compute_window_returns(
    ticks: DataFrame, window_size: timedelta = RETURN_WINDOW
) -> DataFrame:
    """Compute each symbol's close-to-close return (``change``) between consecutive windows, skipping gaps."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_end_ms")
    is_adjacent = lag("window_end_ms").over(symbol_window) == col(
        "window_end_ms"
    ) - millis(window_size)
    simple_return = when(
        is_adjacent, col("close_price") / lag("close_price").over(symbol_window) - 1
    )
    returns = build_price_bars(ticks, window_size).select(
        "symbol", "window_end_ms", simple_return.alias("change")
    )
    return returns.filter(col("change").isNotNull())


def collect_return_series(
    ticks: DataFrame, window_size: timedelta = RETURN_WINDOW
) -> DataFrame:
    """Collect each symbol's returns into one row with time-ordered ``windows`` and ``changes`` arrays.

    The arrays have at most one entry per time window, regardless of the symbol's tick count.
    """
    sorted_returns = sort_array(collect_list(struct("window_end_ms", "change")))
    return (
        compute_window_returns(ticks, window_size)
        .groupBy("symbol")
        .agg(sorted_returns.alias("entries"))
        .select(
            "symbol",
            col("entries.window_end_ms").alias("windows"),
            col("entries.change").alias("changes"),
        )
    )


def compute_sector_breadth(
    ticks: DataFrame, instruments: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Count active, anomalous, rising and falling symbols per sector and minute, alongside market-wide totals."""
    open_price = col("open_price")
    close_price = col("close_price")
    sector_counts = materialize(
        build_flagged_bars(ticks, threshold)
        .join(instruments.select("symbol", "sector_id"), "symbol")
        .groupBy("sector_id", "window_end_ms")
        .agg(
            count("*").alias("active_symbols"),
            count_if("is_volatility_anomaly").alias("anomalous_symbols"),
            count_if(close_price > open_price).alias("rising_symbols"),
            count_if(close_price < open_price).alias("falling_symbols"),
        )
    )
    market_counts = sector_counts.groupBy("window_end_ms").agg(
        F.sum("active_symbols").alias("market_active"),
        F.sum("anomalous_symbols").alias("market_anomalous"),
    )
    return (
        sector_counts.filter(col("sector_id").isNotNull())
        .join(market_counts, "window_end_ms")
        .select(*sector_counts.columns, "market_active", "market_anomalous")
    )


def compute_betas(
    ticks: DataFrame, instruments: DataFrame, min_returns: int = MIN_RETURNS
) -> DataFrame:
    """Compute each listed symbol's beta and correlation against the equal-weighted return of all listed symbols."""
    returns = materialize(
        compute_window_returns(ticks).join(instruments, "symbol", "left_semi")
    )
    market_returns = returns.groupBy("window_end_ms").agg(avg("change").alias("market"))
    market_has_variance, symbol_has_variance = (
        F.min(name) < F.max(name) for name in ("market", "change")
    )
    covariance = covar_pop("change", "market")
    beta = when(
        symbol_has_variance, try_divide(covariance, var_pop("market"))
    ).otherwise(0.0)
    correlation = try_divide(covariance, stddev_pop("change") * stddev_pop("market"))
    return (
        returns.join(market_returns, "window_end_ms")
        .groupBy("symbol")
        .agg(
            count("*").alias("return_count"),
            when(market_has_variance, beta).alias("beta"),
            when(market_has_variance & symbol_has_variance, correlation).alias(
                "correlation"
            ),
        )
        .filter(col("return_count") >= min_returns)
    )
