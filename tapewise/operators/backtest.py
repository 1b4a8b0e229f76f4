"""Backtest of a moving average crossover strategy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnull,
    lead,
    max_by,
    min_by,
    product,
)

from tapewise.functions.clock import window_end_ms
from tapewise.functions.columns import make_struct
from tapewise.operators.bars import with_crossovers
from tapewise.operators.ticks import tick_sort_key


def backtest_crossovers(ticks: DataFrame, fast: int = 5, slow: int = 20) -> DataFrame:
    """Backtest buying on upward crossovers and selling on downward ones, long-only and without transaction costs.

    A signal fills at the first tradable tick after its minute, which is the open of the symbol's next bar. Ticks
    are therefore aggregated into bars once and never joined to the signals. An open position is marked to market
    at the symbol's last tick. ``equity`` compounds the symbol's trade returns, starting from 1.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("window_end_ms")
    bars = (
        ticks.withColumn("order", tick_sort_key())
        .groupBy("symbol", window_end_ms("tick_time").alias("window_end_ms"))
        .agg(
            avg("price").alias("average_price"),
            make_struct(time=F.min("tick_time"), price=min_by("price", "order")).alias(
                "open"
            ),
            make_struct(time=F.max("tick_time"), price=max_by("price", "order")).alias(
                "close"
            ),
        )
    )
    signals = with_crossovers(bars, fast, slow).withColumns(
        {
            "entry": lead("open").over(symbol_window),
            "final": F.max("close").over(Window.partitionBy("symbol")),
        }
    )
    # Signals alternate, so the signal after a buy is the matching sell.
    trades = (
        signals.dropna(subset=["direction", "entry"])
        .withColumn("sale", lead("entry").over(symbol_window))
        .filter(col("direction") == "up")
        .withColumn("exit", coalesce("sale", "final"))
    )
    gross_return = col("exit.price") / col("entry.price")
    return trades.select(
        "symbol",
        col("window_end_ms").alias("signal_end_ms"),
        *_time_and_price("entry"),
        *_time_and_price("exit"),
        isnull("sale").alias("is_open"),
        product(gross_return)
        .over(symbol_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("equity"),
    )


def _time_and_price(struct_name: str) -> list[Column]:
    return [
        col(struct_name)[field].alias(f"{struct_name}_{field}")
        for field in ("time", "price")
    ]
