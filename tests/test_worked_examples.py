"""Operator boundary tests with hand-computed expected results."""

import json
import math

import pytest

from tapewise import schemas
from tapewise.operators import (
    alerts,
    audits,
    backtest,
    bars,
    history,
    market,
    returns,
    trends,
)
from tapewise.operators.parsing import filter_accepted, parse_tick_messages
from tapewise.operators.ticks import deduplicate_by_first_receipt
from tests.helpers import (
    assert_rows,
    at,
    end_ms,
    make_dataframe,
    make_message,
    make_payload,
    make_tick,
)


@pytest.fixture
def feed(spark):
    """Return a tick DataFrame factory taking ``(symbol, price, second[, received_second[, volume]])`` tuples."""
    return lambda *rows: make_dataframe(
        spark,
        "feed_ticks",
        [make_tick(symbol, float(price), *rest) for symbol, price, *rest in rows],
    )


def make_price_swing_ticks(symbol, minute, high=103):
    """Return two ticks, priced at 100 and ``high``, in the minute ending at ``end_ms(minute)``."""
    return (symbol, 100, 60 * minute - 60), (symbol, high, 60 * minute - 1)


def test_anomaly_episode_ends_at_non_anomalous_or_empty_minute(feed):
    ticks = feed(
        *make_price_swing_ticks("A", 1),
        *make_price_swing_ticks("A", 2, 110),
        *make_price_swing_ticks("A", 3, 102),
        *make_price_swing_ticks("A", 4),
        *make_price_swing_ticks("A", 6),
    )
    expected = [(0, 2, 2, 110.0), (3, 4, 1, 103.0), (5, 6, 1, 103.0)]
    result = alerts.find_anomaly_episodes(ticks).select(
        "start_ms", "end_ms", "minute_count", "high_price"
    )
    assert_rows(
        result, [(end_ms(start), end_ms(end), *rest) for start, end, *rest in expected]
    )


def test_volatility_ranking_orders_by_anomalous_minutes_then_peak_then_symbol(feed):
    ticks = feed(
        *make_price_swing_ticks("Z", 1),
        *make_price_swing_ticks("Z", 60),
        *make_price_swing_ticks("C", 1, 150),
        *make_price_swing_ticks("B", 2, 150),
        *make_price_swing_ticks("C", 61),
    )
    ranked = alerts.rank_most_volatile(ticks, places=2).select(
        "hour_end_ms", "place", "symbol"
    )
    assert_rows(
        ranked, [(end_ms(60), 1, "Z"), (end_ms(60), 2, "B"), (end_ms(120), 1, "C")]
    )


def test_post_alert_return_uses_last_price_within_horizon(feed):
    result = alerts.compute_post_alert_returns(
        feed(
            *make_price_swing_ticks("A", 1, 200),
            ("A", 150, 359),
            ("A", 50, 360),
            ("A", 1, 960),
        )
    )
    assert_rows(
        result.select("horizon_minutes", "price_ratio"),
        [(1, None), (5, 0.75), (15, 0.25)],
    )


def test_volume_spike_requires_over_five_times_baseline_and_five_minutes_of_history(
    feed,
):
    volumes_by_symbol = {
        "equal": [10] * 5 + [50],
        "above": [10] * 5 + [51],
        "early": [10] * 4 + [999],
    }
    minute_volumes = [
        (symbol, minute, volume)
        for symbol, volumes in volumes_by_symbol.items()
        for minute, volume in enumerate(volumes)
    ]
    ticks = feed(
        *(
            (symbol, 1, 60 * minute, None, volume)
            for symbol, minute, volume in minute_volumes
        )
    )
    assert_rows(
        alerts.detect_volume_spikes(ticks), [("above", end_ms(6), 51, 5, 50, False)]
    )


def test_threshold_sweep_counts_alerts_strictly_above_each_threshold(feed):
    result = alerts.sweep_thresholds(
        feed(*make_price_swing_ticks("A", 1, 102)), (10, 60), (100, 200)
    )
    assert_rows(
        result,
        [
            (10, 100, 2, 0, 0),
            (10, 200, 2, 0, 0),
            (60, 100, 1, 1, 1),
            (60, 200, 1, 0, 0),
        ],
    )


def test_tick_exactly_at_allowed_lateness_is_dropped(feed):
    result = alerts.sweep_allowed_lateness(
        feed(("A", 100, 0, 59), ("A", 110, 1, 65), ("B", 5, 2, 60)), (0, 5, 6)
    )
    assert_rows(result, [(0, 2, 2, 1, 1), (5, 1, 1, 0, 1), (6, 0, 0, 0, 0)])


def test_trailing_window_excludes_price_exactly_one_minute_old(feed):
    result = alerts.detect_trailing_anomalies(
        feed(("A", 100, 30), ("A", 110, 89.999999), ("B", 100, 30), ("B", 110, 90))
    )
    assert_rows(result, [("A", at(89.999999), 100.0, 110.0, 0.1, True)])


def test_alert_is_false_positive_only_if_caused_by_coerced_price(spark):
    rows = [("A", 100), ("A", None), ("B", 100), ("B", 110), ("B", None), ("C", 100)]
    messages = make_dataframe(
        spark, "tick_messages", [make_message(make_payload(*row)) for row in rows]
    )
    result = alerts.flag_coercion_alerts(
        filter_accepted(parse_tick_messages(messages, "arrived_at"))
    )
    assert_rows(result, [("A", end_ms(1), 2, 1, True), ("B", end_ms(1), 3, 1, False)])


def test_price_bars_break_timestamp_ties_by_id_and_ignore_invalid_volumes(feed):
    ticks = feed(
        ("A", 4, 9, None, 3),
        ("A", 2, 0, None, 1),
        ("A", 1, 0, None, -5),
        ("A", 3, 9, None, None),
    )
    assert_rows(
        bars.build_price_bars(ticks),
        [("A", end_ms(1), 2.0, 4.0, 1.0, 3.0, 4, 4, 14.0, 3.5)],
    )


def test_daily_summary_splits_days_at_midnight_utc(spark, feed):
    ticks = feed(*make_price_swing_ticks("A", 60), ("A", 50, 3600), ("B", 1, 0))
    instruments = make_dataframe(spark, "instruments", [("A", 100.0, 1)])
    summary = bars.build_daily_summary(ticks, instruments).select(
        "symbol", "trade_date", "anomalous_minutes", "close_to_opening"
    )
    assert_rows(
        summary,
        [
            ("A", at(0).date(), 1, 1.03),
            ("A", at(3600).date(), 0, 0.5),
            ("B", at(0).date(), 0, None),
        ],
    )


def test_close_is_forward_filled_up_to_max_stale_minutes(feed):
    filled = bars.fill_gaps(
        feed(("A", 1, 0), ("A", 2, 120), ("A", 3, 360)), max_stale_minutes=2
    )
    expected = [
        (1, 1.0, 0),
        (2, 1.0, 1),
        (3, 2.0, 0),
        (4, 2.0, 1),
        (5, 2.0, 2),
        (7, 3.0, 0),
        (8, 3.0, 1),
        (9, 3.0, 2),
    ]
    assert_rows(
        filled.drop("symbol", "tick_count"),
        [(end_ms(minute), *rest) for minute, *rest in expected],
    )


def test_time_weighted_average_uses_previous_minute_price_until_next_tick(feed):
    averages = bars.compute_time_weighted_averages(
        feed(("A", 10, 30), ("A", 99, 75), ("A", 20, 75))
    )
    assert_rows(
        averages,
        [("A", end_ms(1), 10.0, 30_000_000), ("A", end_ms(2), 17.5, 60_000_000)],
    )


def test_equal_moving_averages_count_as_down_and_signals_fill_at_next_tick(feed):
    means = [10, 10, 12, 15, 15, 18, 20, 30]
    ticks = feed(
        *(("A", price, 120 * step) for step, price in enumerate(means)), ("A", 40, 841)
    )
    crossovers = bars.detect_crossovers(ticks, fast=1, slow=2).select(
        "window_end_ms", "direction"
    )
    assert_rows(
        crossovers, [(end_ms(5), "up"), (end_ms(9), "down"), (end_ms(11), "up")]
    )
    expected_trades = [
        ("A", end_ms(5), at(360), 15.0, at(600), 18.0, False, 1.2),
        ("A", end_ms(11), at(720), 20.0, at(841), 40.0, True, 2.4),
    ]
    assert_rows(backtest.backtest_crossovers(ticks, fast=1, slow=2), expected_trades)


def test_symbol_without_sector_counts_only_toward_market_totals(spark, feed):
    instruments = make_dataframe(
        spark, "instruments", [("UP", 1.0, 7), ("FLAT", 1.0, 7), ("FUND", 1.0, None)]
    )
    ticks = feed(
        *make_price_swing_ticks("UP", 1),
        ("FLAT", 5, 0),
        *make_price_swing_ticks("FUND", 1),
        *make_price_swing_ticks("UNLISTED", 1),
    )
    assert_rows(
        market.compute_sector_breadth(ticks, instruments),
        [(7, end_ms(1), 2, 1, 1, 0, 3, 2)],
    )


def test_beta_is_two_when_only_one_of_two_listed_symbols_moves(spark, feed):
    closes = {"A": [100, 110, 99], "B": [5, 5, 5], "UNLISTED": [1, 9, 1]}
    ticks = feed(
        *(
            (symbol, price, 300 * step)
            for symbol, prices in closes.items()
            for step, price in enumerate(prices)
        )
    )
    instruments = make_dataframe(spark, "instruments", [("A", 1.0, 1), ("B", 1.0, 1)])
    assert_rows(
        market.compute_betas(ticks, instruments, min_returns=2),
        [("A", 2, 2.0, 1.0), ("B", 2, 0.0, None)],
    )


def test_compounding_ignores_invalid_and_duplicate_returns_and_stays_zero_after_total_loss(
    spark,
):
    rows = [
        ("A", 9, 0.5),
        ("A", 2, 0.1),
        ("A", 2, 0.1),
        ("A", 3, math.nan),
        ("A", 7, -1.0),
        ("UNLISTED", 1, 0.1),
    ]
    prices = returns.compound_prices(
        make_dataframe(spark, "tick_returns", rows),
        make_dataframe(spark, "instruments", [("A", 100.0, 1)]),
    )
    assert_rows(
        prices, [("A", 2, 110.0), ("A", 3, 110.0), ("A", 7, 0.0), ("A", 9, 0.0)]
    )


def test_return_is_attributed_to_later_tick(feed):
    ticks = feed(("A", 8, 3600), ("A", 2, 3600), ("A", 4, 3599))
    assert_rows(
        returns.tick_returns(ticks).select("seq", "step_return"),
        [(1, None), (2, 1.0), (3, -0.75)],
    )
    expected = ("A", end_ms(120), 2, math.sqrt(5) * math.log(2), math.log(4))
    assert_rows(returns.compute_hourly_realized_volatility(ticks), [expected])


def test_max_drawdown_breaks_ties_by_earliest_drawdown_and_peak(feed):
    drawdown_ticks = (
        ("A", price, second) for second, price in enumerate([8, 10, 10, 5, 20, 10])
    )
    ticks = feed(*drawdown_ticks, ("B", 1, 0), ("B", 2, 1))
    expected = [("A", 0.5, 10.0, at(1), 5.0, at(3)), ("B", 0.0, 1.0, at(0), 1.0, at(0))]
    assert_rows(returns.compute_max_drawdowns(ticks), expected)


def test_rollups_weight_by_tick_count_and_detect_anomalies_across_minutes(feed):
    rollups = trends.compute_rollups(
        feed(("A", 100, 0), ("A", 100, 299), ("A", 103, 300))
    )
    expected = [
        (5, 100.0, False),
        (5, 103.0, False),
        (60, 101.0, True),
        (1440, 101.0, True),
    ]
    assert_rows(
        rollups.select("window_minutes", "average_price", "is_volatility_anomaly"),
        expected,
    )


def test_late_tick_triggers_alert_in_event_time_but_not_arrival_time(feed):
    comparison = trends.compare_arrival_and_event_time(
        feed(("A", 100, 0), ("A", 110, 59, 60))
    )
    expected = [
        (end_ms(1), 1, 2, 100.0, 105.0, False, True),
        (end_ms(2), 1, 0, 110.0, None, False, False),
    ]
    assert_rows(comparison.drop("symbol"), expected)


def test_duplicate_exactly_at_dedup_horizon_is_detected(feed):
    ticks = feed(
        ("A", 1, 0, 5),
        ("A", 1, 0, 0),
        ("B", 1, 0, 0),
        ("B", 1, 0, 5.000001),
        ("B", 2, 0, 99),
    )
    assert_rows(
        audits.sweep_dedup_horizons(ticks, (0, 5, 6)), [(0, 2, 2), (5, 2, 1), (6, 2, 0)]
    )
    assert_rows(
        deduplicate_by_first_receipt(ticks).select("received_at", "copy_count"),
        [(at(0), 2), (at(0), 2), (at(99), 1)],
    )


def test_trend_is_on_time_if_first_published_within_one_second(spark):
    def make_trend_message(offset, symbol, seconds):
        fields = {
            "symbol": symbol,
            "averagePrice": 1,
            "isVolatilityAnomaly": False,
            "windowEndTimestamp": end_ms(1),
        }
        return 0, offset, json.dumps(fields).encode(), at(seconds)

    messages = make_dataframe(
        spark,
        "trend_messages",
        [
            make_trend_message(0, "A", 60.998),
            make_trend_message(1, "B", 61),
            make_trend_message(2, "A", 90),
        ],
    )
    assert_rows(
        audits.measure_publication_delays(messages), [(end_ms(1), 2, 1, 1, 999.0, 1000)]
    )


def test_quality_summary_accepts_coerced_prices_and_counts_rejects_by_arrival_minute(
    spark,
):
    rows = [
        make_message(make_payload(), 0),
        make_message(make_payload(price=None), 59.999),
        make_message("not JSON", 60),
    ]
    summary = audits.summarize_quality_by_minute(
        make_dataframe(spark, "tick_messages", rows)
    )
    columns = (
        "window_end_ms",
        "message_count",
        "accepted_count",
        "malformed_json_count",
        "coerced_price_count",
    )
    assert_rows(
        summary.select(*columns), [(end_ms(1), 2, 2, 0, 1), (end_ms(2), 1, 0, 1, 0)]
    )


def test_string_price_is_reported_as_schema_drift_from_first_arrival(spark):
    rows = [
        make_message(make_payload(), 0),
        make_message(make_payload(price="7"), 9),
        make_message(make_payload(price="8"), 5),
        make_message("[]", 1),
    ]
    drift = audits.detect_schema_drift(
        make_dataframe(spark, "tick_messages", rows)
    ).filter("field_name = 'price'")
    assert_rows(
        drift,
        [
            ("price", "number", 1, at(0), at(0), True),
            ("price", "string", 2, at(5), at(9), False),
        ],
    )


def test_offset_gaps_are_detected_per_topic_partition(spark):
    positions = [(0, 5, 0), (0, 6, 1), (0, 8, 2), (0, 2**40, 3), (1, 7, 4)]
    ticks = make_dataframe(
        spark,
        "tick_messages",
        [
            (partition, offset, "A", b"", at(second))
            for partition, offset, second in positions
        ],
    )
    gaps = audits.find_offset_gaps(
        {
            "ticks": ticks,
            "trends": make_dataframe(spark, "trend_messages", [(0, 7, b"", at(0))]),
        }
    )
    assert_rows(
        gaps,
        [
            ("ticks", 0, 7, 7, 1, at(1), at(2)),
            ("ticks", 0, 9, 2**40 - 1, 2**40 - 9, at(2), at(3)),
        ],
    )


def test_tick_is_out_of_order_only_if_older_than_previous_tick_in_partition(spark):
    same_partition_rows = [
        make_message(make_payload(seconds=second)) for second in (5, 5, 3, 4)
    ]
    mismatched_key_rows = [
        make_message(make_payload(seconds=0), key=key, partition=1)
        for key in (None, "a")
    ]
    assert_rows(
        audits.audit_symbol_ordering(
            make_dataframe(
                spark, "tick_messages", same_partition_rows + mismatched_key_rows
            )
        ),
        [("A", 6, 2, 2, 1)],
    )


def test_partition_top_key_breaks_ties_alphabetically_and_excludes_nulls(spark):
    rows = [
        make_message("é", key="B"),
        make_message("x", key="A"),
        make_message(None, key=None),
        make_message("yz", key=None, partition=1),
    ]
    expected = [(0, end_ms(1), 3, 3, 0.75, "A", 1), (1, end_ms(1), 1, 2, 0.25, None, 0)]
    assert_rows(
        audits.summarize_partition_load(make_dataframe(spark, "tick_messages", rows)),
        expected,
    )


def test_latency_on_bucket_boundary_falls_in_slower_bucket(feed):
    ticks = feed(
        *(("A", 1, second, 60) for second in (60.000001, 60, 59.000001, 59, 0)),
        ("A", 1, 61, 61),
    )
    assert_rows(
        audits.measure_throughput_and_latency(ticks),
        [(end_ms(2), 6, 5, 1, 3, 1, 1, 0, 60_000_000)],
    )


def test_key_with_exactly_min_percent_of_keyed_messages_is_hot(spark):
    messages = make_dataframe(
        spark,
        "tick_messages",
        [make_message("", key=key) for key in [*"AAAAABBC", None]],
    )
    assert_rows(
        audits.find_hot_keys(messages, min_percent=25),
        [(end_ms(60), "A", 8, 5), (end_ms(60), "B", 8, 2)],
    )


def test_reconcile_compares_only_shared_windows_and_prioritizes_flag_over_price_mismatch(
    spark,
):
    def make_trends(*rows):
        trend_rows = [
            (symbol, end_ms(minute), float(price), is_anomaly)
            for symbol, minute, price, is_anomaly in rows
        ]
        return spark.createDataFrame(trend_rows, schemas.TREND)

    prices = {"on the limit": 125, "beyond": 126, "no number": math.nan, "extra": 100}
    published = make_trends(
        *((symbol, 1, price, False) for symbol, price in prices.items()),
        ("flagged", 1, 200, True),
    )
    symbols = ("on the limit", "beyond", "no number", "flagged", "lost")
    recomputed = make_trends(
        *((symbol, 1, 100, False) for symbol in symbols), ("later", 2, 100, False)
    )
    statuses = ("agrees", "price_differs", "price_differs", "flag_differs", "missing")
    comparison = history.reconcile(published, recomputed, tolerance=0.25).select(
        "symbol", "status"
    )
    assert_rows(comparison, [*zip(symbols, statuses), ("extra", "unexpected")])
