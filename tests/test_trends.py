from datetime import timedelta
from math import inf, nan

from tapewise.operators.trends import compute_window_stats
from tests.helpers import START_MS, assert_rows, end_ms, make_dataframe, make_tick

WINDOW_CASES = {
    "single tick": ([150], 150.0, False),
    "calm": ([100, 101, 100.5], 100.5, False),
    "exactly two percent": ([100, 102], 101.0, False),
    "above two percent": ([100, 102.01], 101.005, True),
    "two percent plus rounding": ([1, 1.02], 1.01, True),
    "falling": ([103, 100], 101.5, True),
    "spike and return": ([100, 106, 100], 102.0, True),
    "repeats count": ([100, 100, 103], 101.0, True),
    "zero minimum": ([0, 100], 50.0, True),
    "all zero": ([0, 0], 0.0, True),
    "all negative": ([-10, -5], -7.5, False),
    "mixed signs": ([-1, 0, 100], 33.0, False),
    "one NaN": ([100, nan, 101], nan, False),
    "NaN beside a swing": ([100, nan, 105], nan, True),
    "only NaN": ([nan], nan, False),
    "only infinity": ([inf], inf, True),
    "both infinities": ([-inf, inf], nan, False),
}


def test_window_average_price_and_anomaly_flag(spark):
    ticks = [
        make_tick(name, float(price), 5)
        for name, (prices, _, _) in WINDOW_CASES.items()
        for price in prices
    ]
    trends = compute_window_stats(
        make_dataframe(spark, "feed_ticks", ticks), "tick_time"
    )
    expected = [
        (name, mean, is_anomaly) for name, (_, mean, is_anomaly) in WINDOW_CASES.items()
    ]
    assert_rows(
        trends.select("symbol", "average_price", "is_volatility_anomaly"), expected
    )


def test_window_start_is_inclusive_and_end_is_exclusive(spark):
    ticks = make_dataframe(
        spark,
        "feed_ticks",
        [make_tick("A", 1.0, seconds) for seconds in (-0.000001, 0, 59.999999, 60)],
    )
    counts = compute_window_stats(ticks, "tick_time").select(
        "window_end_ms", "tick_count"
    )
    assert_rows(counts, [(end_ms(0), 1), (end_ms(1), 2), (end_ms(2), 1)])


def test_window_size_and_threshold_are_configurable(spark):
    ticks = make_dataframe(
        spark,
        "feed_ticks",
        [make_tick("A", 100.0, 0), make_tick("A", 101.0, 9), make_tick("A", 200.0, 10)],
    )
    trends = compute_window_stats(
        ticks, "tick_time", timedelta(seconds=10), threshold=0.005
    )
    assert_rows(
        trends.select("window_end_ms", "is_volatility_anomaly"),
        [(START_MS + 10_000, True), (START_MS + 20_000, False)],
    )
