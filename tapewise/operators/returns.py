"""Tick-by-tick metrics per symbol. Ordered scans let a single symbol be processed by multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    log,
    sqrt,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from tapewise.functions.clock import HOUR, window_end_ms
from tapewise.functions.prices import is_finite
from tapewise.operators.ticks import scan_ticks
from tapewise.plans.ordered_scan import (
    Lag,
    row_number,
    running_max,
    running_product,
    scan_in_order,
)


def compound_prices(returns: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compound each listed symbol's opening price into a price per step. Null or non-finite returns count as 0."""
    step_return = col("step_return")
    return_factors = returns.select(
        "symbol",
        lit(True).alias("is_step"),
        "seq",
        when(is_finite(step_return), 1 + step_return).otherwise(1.0).alias("factor"),
    )
    # Use the opening price as each symbol's first factor to avoid joining it to every step.
    opening_factors = instruments.select(
        "symbol",
        lit(False).alias("is_step"),
        lit(0).alias("seq"),
        col("opening_price").alias("factor"),
    )
    prices = scan_in_order(
        return_factors.unionByName(opening_factors),
        ["symbol"],
        ["is_step", "seq"],
        distinct=True,
        price=running_product("factor"),
        is_listed=running_max(~col("is_step")),
    )
    return prices.filter(col("is_step") & col("is_listed")).select(
        "symbol", "seq", "price"
    )


def tick_returns(ticks: DataFrame) -> DataFrame:
    """Number each symbol's tradable ticks and compute the simple return from the previous tick."""
    lagged = scan_ticks(ticks, seq=row_number(), previous_price=Lag("price"))
    step_return = col("price") / col("previous_price") - 1
    return lagged.select(
        "tick_id", "symbol", "seq", "price", step_return.alias("step_return")
    )


def compute_hourly_realized_volatility(ticks: DataFrame) -> DataFrame:
    """Compute the square root of the sum of squared tick-to-tick log returns, per symbol and hour of the later tick."""
    log_return = col("move")
    return (
        scan_ticks(ticks, previous_price=Lag("price"))
        .filter(col("previous_price").isNotNull())
        .withColumn("move", log(col("price") / col("previous_price")))
        .groupBy("symbol", window_end_ms("tick_time", HOUR).alias("hour_end_ms"))
        .agg(
            count("*").alias("return_count"),
            sqrt(F.sum(log_return * log_return)).alias("realized_volatility"),
            F.max(F.abs(log_return)).alias("largest_move"),
        )
    )


def compute_max_drawdowns(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's maximum relative drawdown, with the earliest ticks at its peak and trough."""
    # Negate the timestamp so that the running max breaks price ties in favor of the earliest tick.
    peak_candidate = struct("price", (-unix_micros("tick_time")).alias("negated_us"))
    drawdown = (col("peak.price") - col("price")) / col("peak.price")
    return (
        scan_ticks(ticks, peak=running_max(peak_candidate))
        .groupBy("symbol")
        .agg(
            F.min(
                struct(
                    (-drawdown).alias("change"), "tick_time", "tick_id", "price", "peak"
                )
            ).alias("trough")
        )
        .select(
            "symbol",
            F.abs("trough.change").alias("max_drawdown"),
            col("trough.peak.price").alias("peak_price"),
            timestamp_micros(-col("trough.peak.negated_us")).alias("peak_time"),
            col("trough.price").alias("trough_price"),
            col("trough.tick_time").alias("trough_time"),
        )
    )
