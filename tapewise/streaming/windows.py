"""Windowed aggregations of tick streams.

All use Spark's built-in stateful aggregations in append mode: ticks are partially aggregated before the shuffle,
each window keeps only a few numbers as state, and it is emitted once and evicted when the watermark passes its end.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    percentile_approx,
    session_window,
    timestamp_micros,
    unix_micros,
    unix_millis,
    window,
)

from tapewise.functions.clock import (
    DAY,
    MILLISECOND,
    MINUTE,
    SECOND,
    gcd_window_size,
    to_interval_string,
    to_micros,
    millis,
)
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators.ticks import latency_us, priced, tick_sort_key
from tapewise.operators.trends import merge_total_aggs, price_total_aggs, with_trend
from tapewise.streaming.jobs import NO_DELAY, Stream

# Spark's watermark starts at 1970 and drops earlier rows, so timestamps are shifted 2,000 years ahead for windowing.
_CLOCK_OFFSET = 730_485 * DAY


def tumbling_trends(
    ticks: Stream,
    time_col: str,
    size: timedelta = MINUTE,
    delay: timedelta = NO_DELAY,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute price totals and trends per symbol for each closed tumbling window on ``time_col``."""
    totals = (
        _with_watermark(ticks, time_col, delay)
        .groupBy(_window(size), "symbol")
        .agg(*price_total_aggs())
    )
    return _finalize_trends(totals, threshold)


def arrival_trends(
    feed: Stream, size: timedelta = MINUTE, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute trends of a feed's priced ticks by arrival time."""
    return tumbling_trends(
        feed.transform(priced), "received_at", size, threshold=threshold
    )


def closing_prices(feed: Stream, size: timedelta = MINUTE) -> DataFrame:
    """Return the price of each symbol's last priced tick per arrival-time window, breaking ties by tick ID."""
    windows = _with_watermark(feed.transform(priced), "received_at").groupBy(
        _window(size), "symbol"
    )
    closes = windows.agg(max_by("price", tick_sort_key("received_at")).alias("price"))
    return _with_window_end(closes.filter(col("price").isNotNull()))


def event_time_trends(
    feed: Stream,
    size: timedelta = MINUTE,
    allowed_delay: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute event-time trends, dropping ticks whose event and arrival times differ by more than ``allowed_delay``.

    The filter depends only on a tick's own timestamps, so replay results are independent of batching. The watermark
    delay is twice ``allowed_delay``: one tick may be that far ahead of its arrival time and the next that far behind.
    """
    return tumbling_trends(
        feed.transform(_filter_within_allowed_delay, allowed_delay),
        "tick_time",
        size,
        2 * allowed_delay,
        threshold,
    )


def deduplicated_trends(
    feed: Stream,
    size: timedelta = MINUTE,
    allowed_delay: timedelta = 10 * MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute event-time trends after deduplicating resent ticks. A tick's state is evicted when its window closes."""
    # Unlike streaming dropDuplicates, an aggregation combines duplicates before the shuffle.
    deduplicated = (
        _with_watermark(
            feed.transform(_filter_within_allowed_delay, allowed_delay),
            "tick_time",
            2 * allowed_delay,
        )
        .groupBy(_window(size), "symbol", "price", "volume", unix_micros("tick_time"))
        .count()
    )
    return _finalize_trends(
        deduplicated.groupBy("window", "symbol").agg(*price_total_aggs()), threshold
    )


def sliding_trends(
    feed: Stream,
    size: timedelta = 5 * MINUTE,
    step: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute trends over sliding arrival-time windows that start every ``step``.

    Ticks are pre-aggregated into short tumbling panes, then each closed pane is merged into every window containing it.
    """
    ticks = _with_watermark(feed.transform(priced), "received_at")
    panes = ticks.groupBy(_window(gcd_window_size([size, step])), "symbol").agg(
        *price_total_aggs()
    )
    totals = panes.groupBy(_window(size, step, of="window"), "symbol").agg(
        *merge_total_aggs()
    )
    return _finalize_trends(totals, threshold)


def burst_trends(
    feed: Stream,
    max_pause: timedelta = 30 * SECOND,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Compute trends over per-symbol session windows of ticks that arrive at most ``max_pause`` apart."""
    # Delay the watermark slightly so that the session is still open for a tick arriving after exactly max_pause.
    totals = (
        _with_watermark(feed.transform(priced), "received_at", MILLISECOND)
        .groupBy("symbol", session_window("clock", to_interval_string(max_pause)))
        .agg(
            F.min("received_at").alias("burst_start"),
            F.max("received_at").alias("burst_end"),
            *price_total_aggs(),
        )
    )
    return with_trend(totals.filter(col("tick_count") > 0), threshold).drop(
        "session_window"
    )


def latency_quantiles(
    feed: Stream, size: timedelta = MINUTE, accuracy: int = 2000
) -> DataFrame:
    """Compute p50, p95 and p99 delivery latency per arrival-time window, with a rank error of ``1 / accuracy``."""
    quantiles = {"p50_lag_us": 0.5, "p95_lag_us": 0.95, "p99_lag_us": 0.99}
    latencies = percentile_approx(latency_us(), list(quantiles.values()), accuracy)
    windows = (
        _with_watermark(feed, "received_at")
        .groupBy(_window(size))
        .agg(
            count("tick_time").alias("tick_count"),
            *(latencies[index].alias(name) for index, name in enumerate(quantiles)),
        )
    )
    return _with_window_end(windows.filter(col("tick_count") > 0)).select(
        "window_end_ms", "tick_count", *quantiles
    )


def _with_watermark(
    stream: Stream, time_col: str, delay: timedelta = NO_DELAY
) -> DataFrame:
    """Combine rows with heartbeats and set a shared watermark on the shifted ``clock`` column.

    Drop heartbeats only after aggregating, by filtering out zero counts. Spark would push a filter on a plain
    column below the watermark, so heartbeats would never advance it.
    """
    shifted_time = timestamp_micros(unix_micros(time_col) + to_micros(_CLOCK_OFFSET))
    return (
        stream.with_heartbeats(time_col)
        .withColumn("clock", shifted_time)
        .withWatermark("clock", to_interval_string(delay))
    )


def _window(
    size: timedelta, step: timedelta | None = None, of: str = "clock"
) -> Column:
    step = step or size
    return window(
        of,
        to_interval_string(size),
        to_interval_string(step),
        to_interval_string(_CLOCK_OFFSET % step),
    )


def _filter_within_allowed_delay(
    ticks: DataFrame, allowed_delay: timedelta
) -> DataFrame:
    return priced(ticks).filter(F.abs(latency_us()) <= to_micros(allowed_delay))


def _finalize_trends(totals: DataFrame, threshold: float) -> DataFrame:
    return _with_window_end(with_trend(totals.filter(col("tick_count") > 0), threshold))


def _with_window_end(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "window_end_ms", unix_millis("window.end") - millis(_CLOCK_OFFSET)
    ).drop("window")
