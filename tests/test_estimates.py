"""Test that sketch-based queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, lit, timestamp_micros, timestamp_seconds

from tapewise.operators.audits import estimate_distinct_keys
from tapewise.operators.bars import compute_hourly_price_bands
from tapewise.queries.audits import approx_active_symbols
from tapewise.queries.feed_streams import approx_latency_stream
from tapewise.queries.prices import approx_price_quantiles
from tests.brute_force import group_by, prices, tradable_windows, window_end
from tests.helpers import assert_rows, read_table, to_tuples


def assert_quantiles(values, count, estimates, probabilities, relative_error):
    values = sorted(values)
    assert count == len(values)
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank
        assert (
            min_rank - (relative_error * count + 1)
            <= probability * count
            <= max_rank + (relative_error * count + 1)
        )


def test_price_bands_are_within_error_bounds(spark, awkward):
    hourly_windows = tradable_windows(read_table(awkward, "feed_ticks"), minutes=60)
    bands = to_tuples(approx_price_quantiles(spark, awkward).toArrow())
    assert sorted(band[:2] for band in bands) == sorted(hourly_windows)
    for symbol, end, count, *estimates in bands:
        assert_quantiles(
            prices(hourly_windows[symbol, end]),
            count,
            estimates,
            (0.05, 0.5, 0.95),
            0.001,
        )


def test_price_bands_for_hot_key_merge_across_partitions(spark):
    ticks_df = spark.range(300_000, numPartitions=50).select(
        lit("A").alias("symbol"),
        col("id").cast("double").alias("price"),
        timestamp_micros("id").alias("tick_time"),
    )
    ((_, _, count, *estimates),) = to_tuples(
        compute_hourly_price_bands(ticks_df).toArrow()
    )
    assert_quantiles(range(300_000), count, estimates, (0.05, 0.5, 0.95), 0.001)


@pytest.mark.usefixtures("small_batches")
def test_latency_quantiles_across_batches(spark, awkward):
    timestamped_ticks = (
        row for row in read_table(awkward, "feed_ticks") if row["tick_time"]
    )
    ticks_by_minute = group_by(
        timestamped_ticks, lambda row: window_end(row["received_at"])
    )
    windows = to_tuples(approx_latency_stream(spark, awkward).toArrow())
    assert sorted(window[0] for window in windows) == sorted(ticks_by_minute)
    for end, count, *estimates in windows:
        latencies_us = [
            (row["received_at"] - row["tick_time"]) // timedelta(microseconds=1)
            for row in ticks_by_minute[end]
        ]
        assert_quantiles(latencies_us, count, estimates, (0.5, 0.95, 0.99), 0.0005)


def test_low_cardinality_symbol_counts_are_exact_and_include_empty_key(spark, awkward):
    keyed_messages = [
        row
        for row in read_table(awkward, "tick_messages")
        if row["msg_key"] is not None
    ]
    expected = [
        (minutes, end, len(rows), len({row["msg_key"] for row in rows}))
        for minutes in (1, 60, 1440)
        for end, rows in group_by(
            keyed_messages,
            lambda row, size=minutes: window_end(row["arrived_at"], size),
        ).items()
    ]
    assert_rows(approx_active_symbols(spark, awkward), expected)


def test_high_cardinality_rollups_deduplicate_symbols_across_minutes(spark):
    minute = floor(col("id") / 100_000)
    messages_df = spark.range(300_000).select(
        (col("id") - 50_000 * minute).cast("string").alias("msg_key"),
        timestamp_seconds(60 * minute).alias("arrived_at"),
    )
    windows = estimate_distinct_keys(messages_df).collect()
    assert len(windows) == 5
    for window in windows:
        assert window.active_symbols == pytest.approx(
            100_000 if window.window_minutes == 1 else 200_000, rel=0.03
        )
