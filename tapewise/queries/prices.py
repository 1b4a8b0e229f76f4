"""Per-symbol price bars, time series and returns."""

from pyspark.sql import DataFrame, SparkSession

from tapewise.operators import backtest, bars, returns
from tapewise.operators.ticks import filter_tradable
from tapewise.sources.tables import FEED_TICKS, INSTRUMENTS, TICK_RETURNS


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLCV bars with the volume-weighted average price (VWAP)."""
    return bars.build_price_bars(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    ).drop("turnover")


def daily_symbol_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tick count, turnover, anomalous minutes and close versus opening price per symbol and day."""
    return bars.build_daily_summary(
        filter_tradable(FEED_TICKS.read(spark, data_dir)),
        INSTRUMENTS.read(spark, data_dir),
    )


def gap_filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular one-minute series for charts, forward-filling each close for up to 15 missing minutes."""
    return bars.fill_gaps(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def time_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per minute to avoid bias from bursts and resends."""
    return bars.compute_time_weighted_averages(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def moving_average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect trend reversals where the moving averages over the last 5 and 20 active minutes cross."""
    return bars.detect_crossovers(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def trend_following_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest trading on the tick after each crossover, listing trades with each symbol's compounded return."""
    return backtest.backtest_crossovers(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's hourly median and price band, which are robust to isolated outliers."""
    return bars.compute_hourly_price_bands(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def compound_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound each listed symbol's returns into a price series, starting from its opening price."""
    return returns.compound_prices(
        TICK_RETURNS.read(spark, data_dir), INSTRUMENTS.read(spark, data_dir)
    )


def returns_from_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each symbol's ticks into returns with sequence numbers (the inverse of compounding)."""
    return returns.tick_returns(filter_tradable(FEED_TICKS.read(spark, data_dir)))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's hourly realized volatility from tick-to-tick returns rather than the price range."""
    return returns.compute_hourly_realized_volatility(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown over its full history."""
    return returns.compute_max_drawdowns(
        filter_tradable(FEED_TICKS.read(spark, data_dir))
    )
