from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tapewise.operators.clipping import compute_sigma_clipped_trends
from tapewise.operators.ticks import filter_tradable
from tapewise.operators.window_analysis import (
    WindowAnalysis,
    analyze_windows,
    median_outlier_analysis,
)
from tapewise.plans.ordered_scan import running_max
from tapewise.queries.trends import clipped_window_trends
from tapewise.sources.tables import FEED_TICKS
from tests.brute_force import prices, tradable_windows
from tests.helpers import (
    make_arrow_table,
    assert_rows,
    at,
    end_ms,
    make_dataframe,
    read_table,
    make_tick,
    to_tuples,
)

PRICES_ABOVE_TEN = WindowAnalysis(
    columns=("price",),
    schema="symbol string, window_end_ms bigint, price double",
    run=lambda windows: windows.ticks.filter("price > 10"),
)


def reference_sigma_clip(ticks):
    for key, rows in tradable_windows(ticks, minutes=15).items():
        inliers, passes = prices(rows), 0
        while True:
            mean, stddev = fmean(inliers), pstdev(inliers)
            remaining = [
                price
                for price in inliers
                if abs(price - mean) <= 3 * stddev + 1e-9 * mean
            ]
            if remaining == inliers:
                break
            inliers, passes = remaining, passes + 1
        yield *key, len(rows), len(inliers), passes, mean, min(inliers), max(inliers)


def test_analysis_can_emit_zero_or_more_rows_per_window(spark):
    ticks = make_dataframe(
        spark,
        "feed_ticks",
        [
            make_tick("A", 11.0, 0),
            make_tick("A", 12.0, 59),
            make_tick("A", 1.0, 60),
            make_tick("B", 13.0, 61),
        ],
    )
    expected = [("A", end_ms(1), 11.0), ("A", end_ms(1), 12.0), ("B", end_ms(2), 13.0)]
    assert_rows(analyze_windows(ticks, PRICES_ABOVE_TEN), expected)


def test_analysis_steps_apply_per_window(spark):
    def find_new_highs(windows):
        multi_tick_windows = windows.having(F.count("*") > 1).scan(
            ["tick_id"], high=running_max("price")
        )
        return multi_tick_windows.join(
            windows.quantile("price", 0.75, "upper")
        ).ticks.filter("price = high")

    rows = [
        ("A", 2.0, 0),
        ("A", 1.0, 1),
        ("A", 4.0, 2),
        ("A", 3.0, 3),
        ("A", 1.5, 60),
        ("A", None, 61),
        ("B", 9.0, 0),
    ]
    analysis = WindowAnalysis(
        ("tick_id", "price"), "price double, upper double", find_new_highs
    )
    result = analyze_windows(
        make_dataframe(spark, "feed_ticks", [make_tick(*row) for row in rows]), analysis
    )
    assert_rows(result, [(2.0, 3.0), (4.0, 3.0), (1.5, 1.5)])


def test_median_outlier_analysis_handles_skewed_window_sizes(spark):
    # Prices increase linearly over [100, 101), except for each window's first tick, which is an outlier.
    def make_window_ticks(symbol, count):
        price = when(col("id") == 0, 200.0).otherwise(100 + col("id") / count)
        return spark.range(count).select(lit(symbol), "id", price, lit(at(0)))

    ticks = (
        make_window_ticks("THIN", 10)
        .union(make_window_ticks("FUND", 300_000))
        .toDF("symbol", "tick_id", "price", "tick_time")
    )
    expected = [
        (0, "THIN", end_ms(1), 200.0, 100.5),
        (0, "FUND", end_ms(1), 200.0, 100.5),
    ]
    assert_rows(analyze_windows(ticks, median_outlier_analysis()), expected)


def test_sigma_clipping_is_consistent_across_execution_paths(spark, recorded):
    distributed_result = compute_sigma_clipped_trends(
        filter_tradable(FEED_TICKS.read(spark, recorded)), max_window_ticks=0
    )
    assert_rows(
        distributed_result, to_tuples(clipped_window_trends(spark, recorded).toArrow())
    )


@pytest.mark.parametrize("market", ["recorded", "awkward"])
def test_sigma_clipping_matches_reference_implementation(spark, request, market):
    data_dir = request.getfixturevalue(market)
    assert_rows(
        clipped_window_trends(spark, data_dir),
        list(reference_sigma_clip(read_table(data_dir, "feed_ticks"))),
    )


@pytest.mark.parametrize("max_window_ticks", [5, 1000])
def test_sigma_clipping_iterates_until_convergence(spark, max_window_ticks):
    windows = {
        "layers": [100.0, 100.1] * 15 + [1.0, 1e4, 1e6, 1e8],
        "exactly three deviations": [0.1] * 9 + [0.7],
        "flat": [0.1] * 20,
        "small": [1.0, 50.0],
    }
    ticks = [
        make_tick(name, price, 0)
        for name, values in windows.items()
        for price in values
    ]
    expected = list(
        reference_sigma_clip(make_arrow_table("feed_ticks", ticks).to_pylist())
    )
    assert [row[4] for row in expected] == [4, 0, 0, 0]
    assert_rows(
        compute_sigma_clipped_trends(
            make_dataframe(spark, "feed_ticks", ticks),
            max_window_ticks=max_window_ticks,
        ),
        expected,
    )
