"""Tests for output timing, state retention and batch replay in streaming jobs."""

import json
import math
from datetime import timedelta

import pytest

from tapewise import schemas
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.tick_archive import TickArchive
from tapewise.streaming import sector_index, tables, tick_state, trend_state, windows
from tapewise.streaming.jobs import Job, Stream, stream_settings
from tapewise.streaming.sinks import fan_out
from tests.helpers import (
    START_MS,
    FileStreamSource,
    assert_rows,
    at,
    end_ms,
    delete_last_commit,
    make_dataframe,
    make_message,
    make_payload,
    make_tick,
)


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings("spark.sql.shuffle.partitions", "2")


@pytest.fixture
def feed(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "feed_ticks")


@pytest.fixture
def topic(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "tick_messages")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


@pytest.fixture
def play(checkpoint):
    """Deliver rows to a job, then simulate a failure just before its last commit to force a batch replay."""

    def deliver_and_replay(job, source, *rows):
        source.deliver(*rows)
        job.catch_up()
        delete_last_commit(checkpoint)
        return job.catch_up()

    return deliver_and_replay


def test_event_time_windows_accept_late_ticks_within_allowed_delay_then_close(
    spark, tmp_path, feed, checkpoint, play
):
    trends = BatchLog(f"{tmp_path}/trends", schemas.TREND)
    trend_stream = windows.event_time_trends(
        Stream(feed.rows), allowed_delay=timedelta(seconds=10)
    )
    job = Job.into_sink(trend_stream, fan_out(trends.append), checkpoint)
    play(
        job,
        feed,
        make_tick("A", 100.0, 5),
        make_tick("A", 1.0, 9000, received=6),
        make_tick("B", 7.0, 79, received=69),
    )
    assert_rows(trends.read(spark), [])
    query = play(
        job,
        feed,
        make_tick("A", 103.0, 59, received=69),
        make_tick("A", 1.0, 59, received=70),
        make_tick("B", 7.0, 80),
    )
    assert_rows(trends.read(spark), [("A", end_ms(1), 101.5, True)])
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_pre_epoch_windows_close_normally(spark, tmp_path, feed, checkpoint):
    trend_stream = windows.arrival_trends(Stream(feed.rows), size=timedelta(seconds=11))
    feed.deliver(
        *(
            make_tick("A", 1.0, seconds - START_MS // 1000)
            for seconds in (-23, -22, -12, -11)
        )
    )
    Job.into_table(trend_stream, f"{tmp_path}/trends", checkpoint).catch_up()
    closed_windows_df = spark.read.parquet(f"{tmp_path}/trends").select(
        "window_end_ms", "tick_count"
    )
    assert_rows(closed_windows_df, [(-22_000, 1), (-11_000, 2)])


def test_notifications_are_sent_once_and_suppressed_alerts_do_not_extend_cooldown(
    spark, tmp_path, checkpoint
):
    alerts = BatchLog(
        f"{tmp_path}/alerts", "symbol string, window_end_ms bigint, volatility double"
    )
    decisions, notifications = (
        BatchLog(f"{tmp_path}/{name}", trend_state.ALERT_DECISION_SCHEMA)
        for name in ("decisions", "sent")
    )
    job = trend_state.notification_job(
        alerts.read_stream(spark), decisions.append, notifications.append, checkpoint
    )
    for batch_id, minutes in enumerate([(1, 5), (6, 10)]):
        alert_rows = [("A", end_ms(minute), 0.5) for minute in minutes]
        alerts.append(spark.createDataFrame(alert_rows, alerts.schema), batch_id)
        job.catch_up()
        delete_last_commit(checkpoint)
        job.catch_up()
    assert_rows(
        notifications.read(spark).select("window_end_ms"), [(end_ms(1),), (end_ms(6),)]
    )
    assert decisions.read(spark).count() == 4


def test_cooldowns_persist_across_arrow_and_micro_batches_with_edge_case_rows(
    spark, tmp_path, checkpoint, settings
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    alerts = BatchLog(
        f"{tmp_path}/alerts", "symbol string, window_end_ms bigint, volatility double"
    )
    decisions, notifications = (
        BatchLog(f"{tmp_path}/{name}", trend_state.ALERT_DECISION_SCHEMA)
        for name in ("decisions", "sent")
    )
    # Each tuple is (symbol, minute, volatility, minute of the notification expected to cover the alert).
    batches = [
        [
            ("A", 7, 0.5, 6),
            ("A", 1, 0.5, 1),
            ("A", 1, 0.5, 1),
            ("A", 6, math.inf, 6),
            ("A", 5, None, 1),
        ],
        [(None, 2, 0.5, 2), (None, 3, 0.5, 2), ("", 4, 0.5, 4), ("a", 8, 0.5, 8)],
        [],
        [
            ("A", 2, 0.5, 6),
            ("A", 10, 0.5, 6),
            ("A", 11, 0.5, 11),
            (None, 6, 0.5, 2),
            (None, 7, 0.5, 7),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        alert_rows = [
            (symbol, end_ms(minute), volatility)
            for symbol, minute, volatility, _ in batch
        ]
        alerts.append(spark.createDataFrame(alert_rows, alerts.schema), batch_id)
        trend_state.notification_job(
            alerts.read_stream(spark),
            decisions.append,
            notifications.append,
            checkpoint,
        ).catch_up()
    expected = [
        (
            symbol,
            end_ms(minute),
            volatility,
            minute == notified_minute,
            end_ms(notified_minute),
        )
        for batch in batches
        for symbol, minute, volatility, notified_minute in batch
    ]
    assert_rows(decisions.read(spark), expected)
    assert_rows(notifications.read(spark), [row for row in expected if row[3]])


def test_notification_job_stores_one_row_per_symbol_without_state_operators(
    spark, tmp_path, checkpoint
):
    alerts = BatchLog(
        f"{tmp_path}/alerts", "symbol string, window_end_ms bigint, volatility double"
    )
    decisions, notifications = (
        BatchLog(f"{tmp_path}/{name}", trend_state.ALERT_DECISION_SCHEMA)
        for name in ("decisions", "sent")
    )
    alert_rows = [
        (symbol, end_ms(minute), 0.5) for symbol in "AB" for minute in (1, 6, 7)
    ]
    alerts.append(spark.createDataFrame(alert_rows, alerts.schema), 0)
    query = trend_state.notification_job(
        alerts.read_stream(spark), decisions.append, notifications.append, checkpoint
    ).catch_up()
    assert not query.lastProgress.stateOperators
    assert_rows(
        spark.read.parquet(f"{checkpoint}/last-notified/batch=0"),
        [("A", end_ms(6)), ("B", end_ms(6))],
    )


def test_sector_index_forward_fills_prices_of_inactive_constituents(
    spark, tmp_path, feed, checkpoint, play
):
    instruments_df = make_dataframe(
        spark,
        "instruments",
        [("A", 10.0, 1), ("B", 50.0, 1), ("FREE", 0.0, 1), ("FUND", 1.0, None)],
    )
    levels = BatchLog(f"{tmp_path}/levels", sector_index.INDEX_LEVEL_SCHEMA)
    job = sector_index.sector_index_job(
        Stream(feed.rows), instruments_df, levels.append, checkpoint
    )
    play(
        job,
        feed,
        make_tick("A", 1e300, 0),
        make_tick("A", 9.0, 60),
        make_tick("A", 12.0, 60),
        make_tick("FREE", 1.0, 120),
    )
    play(job, feed, make_tick("B", 25.0, 6000), make_tick("FUND", 1.0, 6060))
    expected = [
        (1, end_ms(1), 5e300, 2, 1),
        (1, end_ms(2), 110.0, 2, 1),
        (1, end_ms(101), 85.0, 2, 1),
    ]
    assert_rows(levels.read(spark), expected)


def test_resent_ticks_are_deduplicated_and_state_is_evicted(
    spark, tmp_path, feed, checkpoint, play
):
    job = Job.into_table(
        windows.deduplicated_trends(Stream(feed.rows)), f"{tmp_path}/trends", checkpoint
    )
    play(job, feed, make_tick("A", 100.0, 5, volume=None), make_tick("A", 101.0, 5))
    feed.deliver(
        make_tick("A", 100.0, 5, received=605, volume=None), make_tick("A", 9.0, 1260)
    )
    query = job.catch_up()
    assert_rows(
        spark.read.parquet(f"{tmp_path}/trends").select("tick_count", "average_price"),
        [(2, 100.5)],
    )
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 1


def test_gap_equal_to_limit_does_not_end_burst(spark, tmp_path, feed, checkpoint, play):
    job = Job.into_table(
        windows.burst_trends(Stream(feed.rows)), f"{tmp_path}/bursts", checkpoint
    )
    play(job, feed, make_tick("A", 1.0, 0), make_tick("B", 1.0, 30))
    play(
        job,
        feed,
        make_tick("A", 1.0, 30),
        make_tick("A", 1.0, 60.000001),
        make_tick("C", 1.0, 999),
    )
    bursts_df = spark.read.parquet(f"{tmp_path}/bursts").select(
        "symbol", "burst_start", "tick_count"
    )
    assert_rows(bursts_df, [("A", at(0), 2), ("A", at(60.000001), 1), ("B", at(30), 1)])


def test_early_alert_is_emitted_once_in_triggering_batch(
    spark, tmp_path, feed, checkpoint, play
):
    alerts = BatchLog(f"{tmp_path}/alerts", tick_state.EARLY_ALERT_SCHEMA)
    job = tick_state.early_alert_job(feed.rows, alerts.append, checkpoint)
    trigger_tick = make_tick("A", 99.0, 3)
    play(job, feed, make_tick("A", 100.0, 1), make_tick("A", 102.0, 2))
    assert_rows(alerts.read(spark), [])
    for ticks in [
        (trigger_tick, make_tick("A", 90.0, 3)),
        (make_tick("A", 50.0, 59), make_tick("A", 100.0, 60)),
    ]:
        play(job, feed, *ticks)
        assert_rows(
            alerts.read(spark), [("A", end_ms(1), trigger_tick[0], at(3), 99.0, 102.0)]
        )


def test_ticks_are_enriched_with_previous_minute_trend_immediately_and_once(
    spark, tmp_path, feed, checkpoint, play
):
    enriched_ticks = BatchLog(f"{tmp_path}/ticks", tick_state.ENRICHED_TICK_SCHEMA)
    job = tick_state.last_trend_job(feed.rows, enriched_ticks.append, checkpoint)
    duplicate_tick = make_tick("A", 30.0, 59)
    play(job, feed, make_tick("A", 10.0, 1), duplicate_tick)
    play(job, feed, make_tick("A", None, 59))
    play(job, feed, duplicate_tick, make_tick("A", 40.0, 60))
    play(job, feed, make_tick("A", 50.0, 119), make_tick("A", 60.0, 180))
    expected = [
        (10.0, None, None),
        (30.0, None, None),
        (40.0, True, 2.0),
        (50.0, True, 2.5),
        (60.0, None, None),
    ]
    assert_rows(
        enriched_ticks.read(spark).select("price", "previous_anomaly", "price_ratio"),
        expected,
    )


def test_silence_is_reported_once_before_symbol_resumes(spark, tmp_path, feed, play):
    monitor = tick_state.SilenceMonitor(str(tmp_path))
    job = monitor.job(feed.rows)
    play(job, feed, make_tick("A", None, 0), make_tick(None, 1.0, 300))
    assert_rows(monitor.silences(spark), [])
    play(job, feed, make_tick(None, 1.0, 300.000001))
    assert_rows(monitor.silences(spark), [("A", at(0), None, 300_000_001)])
    play(job, feed, make_tick("B", 1.0, 700))
    play(job, feed, make_tick("A", 1.0, 800))
    assert_rows(monitor.silences(spark), [("A", at(0), at(800), 800_000_000)])
    assert_rows(
        monitor.notices.read(spark), [("A", at(0), None), ("A", at(0), at(800))]
    )


def test_smoothing_state_persists_across_batches_without_the_symbol(
    spark, tmp_path, feed, checkpoint, play
):
    smoothed_trends = BatchLog(
        f"{tmp_path}/smoothed", trend_state.SMOOTHED_TREND_SCHEMA
    )
    job = trend_state.smoothing_job(
        windows.arrival_trends(Stream(feed.rows)), smoothed_trends.append, checkpoint
    )
    play(job, feed, make_tick("A", 100.0, 0), make_tick("B", 5.0, 60))
    play(job, feed, make_tick("A", 110.0, 6000))
    play(job, feed, make_tick("C", 1.0, 6060))
    expected = [
        ("A", end_ms(1), 100.0, None, 100.0),
        ("B", end_ms(2), 5.0, None, 5.0),
        ("A", end_ms(101), 110.0, 100.0, 102.0),
    ]
    assert_rows(smoothed_trends.read(spark), expected)


def test_late_tick_restates_its_window(spark, tmp_path, feed, checkpoint, play):
    table = tables.restated_trend_table(f"{tmp_path}/table")
    job = tables.restating_job(feed.rows, table, checkpoint)
    columns = [
        "window_end_ms",
        "average_price",
        "is_volatility_anomaly",
        "tick_count",
        "late_count",
        "on_time_average",
    ]
    unchanged_row = (end_ms(121), 7.0, False, 1, 0, 7.0)
    play(job, feed, make_tick("A", 100.0, 5), make_tick("A", 7.0, 7200))
    assert_rows(
        table.read(spark).select(columns),
        [(end_ms(1), 100.0, False, 1, 0, 100.0), unchanged_row],
    )
    play(job, feed, make_tick("A", 110.0, 6, received=90_000))
    assert_rows(
        table.read(spark).select(columns),
        [(end_ms(1), 105.0, True, 2, 1, 100.0), unchanged_row],
    )


def test_latest_tick_job_ignores_late_and_future_dated_ticks(
    spark, tmp_path, topic, checkpoint, play
):
    table = tables.latest_tick_table(f"{tmp_path}/table")
    job = tables.latest_tick_job(topic.rows, table, checkpoint)
    play(
        job,
        topic,
        make_message(make_payload("A", 1.0, 10), 10),
        make_message(make_payload("B", 2.0, 10), 10),
    )
    play(
        job,
        topic,
        *(
            make_message(make_payload(*fields), 20)
            for fields in [("A", 3.0, 9), ("A", 4.0, 81), ("B", 5.0, 80)]
        ),
    )
    assert_rows(table.read(spark).select("symbol", "price"), [("A", 1.0), ("B", 5.0)])


def test_republished_trends_are_upserted_and_counted_once(
    spark, tmp_path, topic, checkpoint, play
):
    def make_trend_message(average_price, seconds):
        fields = {
            "symbol": "A",
            "averagePrice": average_price,
            "isVolatilityAnomaly": False,
            "windowEndTimestamp": -(2**63),
        }
        return make_message(json.dumps(fields), seconds)

    table = tables.published_trend_table(f"{tmp_path}/table")
    rejects = BatchLog(f"{tmp_path}/rejects", schemas.REJECT)
    job = tables.published_trend_job(topic.rows, table, rejects.append, checkpoint)
    for message in [
        make_trend_message("1", 9),
        make_trend_message(2.0, 5),
        make_trend_message(3.0, 4),
    ]:
        play(job, topic, message)
    assert_rows(table.read(spark).select("average_price", "message_count"), [(2.0, 2)])
    assert_rows(rejects.read(spark).select("reason"), [("wrong_type",)])


def test_every_message_is_archived_or_rejected_once(
    spark, tmp_path, topic, checkpoint, play
):
    archive = TickArchive(f"{tmp_path}/archive")
    rejects = BatchLog(f"{tmp_path}/rejects", schemas.REJECT)
    job = tables.archive_job(topic.rows, archive, rejects.append, checkpoint)
    messages = [
        make_message(make_payload(seconds=3599)),
        make_message("{}"),
        make_message(make_payload(seconds=3600)),
    ]
    play(job, topic, *messages[:2])
    play(job, topic, *messages[2:])
    assert_rows(
        archive.read(spark).select("msg_offset"), [(messages[0][1],), (messages[2][1],)]
    )
    assert_rows(
        rejects.read(spark).select("msg_offset", "reason"),
        [(messages[1][1], "missing_field")],
    )
    assert {path.name for path in tmp_path.glob("archive/*/trade_date=*")} == {
        "trade_date=2025-02-11",
        "trade_date=2025-02-12",
    }


@pytest.mark.parametrize(
    ("local", "cores", "partitions"),
    [(True, 8, "8"), (False, 2, "200"), (False, 4000, "4000")],
)
def test_state_partition_count_depends_on_local_mode_and_cores(
    local, cores, partitions
):
    assert stream_settings(local, cores)["spark.sql.shuffle.partitions"] == partitions


def test_starting_job_preserves_session_config(spark, tmp_path, feed, checkpoint):
    original_conf = spark.conf.getAll
    Job.into_table(feed.rows, f"{tmp_path}/table", checkpoint).catch_up()
    assert spark.conf.getAll == original_conf
