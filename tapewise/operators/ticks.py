"""Filter, order and deduplicate typed ticks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, unix_micros

from tapewise.functions.prices import is_valid_price
from tapewise.plans.ordered_scan import Lag, RunningAggregate, scan_in_order

# Rows that match on these columns are duplicates, regardless of tick ID or receipt time.
TICK_DEDUP_KEY = ["tick_time", "symbol", "price", "volume"]


def priced(ticks: DataFrame) -> DataFrame:
    """Return the ticks that have a symbol and a finite, positive price."""
    return ticks.filter(col("symbol").isNotNull() & is_valid_price(col("price")))


def filter_tradable(ticks: DataFrame) -> DataFrame:
    """Return the priced ticks that also have an event time. These are the input to event-time analyses."""
    return priced(ticks).filter(col("tick_time").isNotNull())


def tick_sort_key(time_col: str = "tick_time") -> Column:
    """Build a single numeric sort key equivalent to ordering by ``(time_col, tick_id)``.

    With a struct key, ``min_by`` and ``max_by`` would force a sort-based aggregation over all ticks.
    """
    return unix_micros(time_col).cast("decimal(18,0)") * lit(str(2**64)).cast(
        "decimal(20,0)"
    ) + col("tick_id")


def scan_ticks(ticks: DataFrame, **scan_exprs: RunningAggregate | Lag) -> DataFrame:
    """Scan each symbol's tradable ticks in ``(tick_time, tick_id)`` order, dropping duplicate rows."""
    df = ticks.select("symbol", "tick_time", "tick_id", "price")
    return scan_in_order(
        df, ["symbol"], ["tick_time", "tick_id"], distinct=True, **scan_exprs
    )


def traded_volume() -> Column:
    """Return a tick's volume as a bigint, treating null and negative volumes as zero."""
    return greatest("volume", lit(0)).cast("bigint")


def latency_us() -> Column:
    """Return the latency from a tick's event time to its receipt, in microseconds."""
    return unix_micros("received_at") - unix_micros("tick_time")


def deduplicate_by_first_receipt(ticks: DataFrame) -> DataFrame:
    """Deduplicate ticks, keeping the earliest received row and adding its ``copy_count``."""
    # Keep the original price in the struct because grouping normalizes -0.0 to 0.0.
    first_received = F.min(struct("received_at", "tick_id", "price")).alias("first")
    return (
        ticks.groupBy(TICK_DEDUP_KEY)
        .agg(first_received, count("*").alias("copy_count"))
        .select(
            "first.tick_id",
            "symbol",
            "first.price",
            "volume",
            "tick_time",
            "first.received_at",
            "copy_count",
        )
    )
