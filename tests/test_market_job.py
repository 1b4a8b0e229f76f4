"""Test the main trend job and the tick publisher. Malformed payloads are synthetic test data."""

import json
import math
import threading
import time
from datetime import datetime, timedelta, timezone
from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException

from tapewise import schemas
from tapewise.queries import sql, topics
from tapewise.sources.batch_log import BatchLog
from tapewise.sources.tables import TICK_MESSAGES
from tapewise.sources.topics import FolderTopic
from tapewise.streaming.jobs import Job, Stream, stop_between_batches, stream_settings
from tapewise.streaming.market import read_open_windows, trend_job
from tapewise.streaming.publisher import SKIPPED_TICK_SCHEMA, publish_job
from tapewise.streaming.replay import Replay
from tapewise.streaming.sinks import ConsoleLog, alerts_to_topic, print_trends, to_topic
from tapewise.streaming.wall_clock import with_processing_time, stop_when_drained
from tests.brute_force import group_by, trends_by_receipt
from tests.helpers import (
    START_MS,
    FileStreamSource,
    assert_rows,
    at,
    end_ms,
    delete_last_commit,
    make_message,
    make_payload,
    read_table,
    records,
    run_sql,
    make_tick,
    write_tables,
)


def read_encodable_ticks(data_dir):
    return [
        row
        for row in read_table(data_dir, "feed_ticks")
        if None not in row.values() and math.isfinite(row["price"])
    ]


@pytest.mark.parametrize(
    "local", [True, False], ids=["local settings", "cluster settings"]
)
def test_closed_windows_are_emitted_exactly_once_across_restarts(
    spark, tmp_path, settings, local
):
    for name, value in (
        stream_settings(local, cores=2) | {"spark.sql.shuffle.partitions": "2"}
    ).items():
        settings(name, value)
    source = FileStreamSource(spark, tmp_path, "tick_messages")
    trends = BatchLog(f"{tmp_path}/trends", schemas.TREND)
    rejects = BatchLog(f"{tmp_path}/rejects", schemas.REJECT)

    def run_and_count_input_rows():
        query = trend_job(
            Stream(source.rows),
            [trends.append],
            rejects.append,
            f"{tmp_path}/checkpoint",
        ).catch_up()
        return sum(progress.numInputRows for progress in query.recentProgress)

    source.deliver(
        make_message(make_payload(price=100), 5),
        make_message("{", 6),
        make_message(None, 7),
    )
    assert run_and_count_input_rows() == 3
    assert_rows(trends.read(spark), [])
    assert rejects.read(spark).count() == 2
    assert_rows(
        read_open_windows(spark, f"{tmp_path}/checkpoint"),
        [("A", end_ms(1), 1, 100.0, 100.0, 100.0)],
    )

    source.deliver(
        make_message(make_payload(price=103, seconds=9999), 59),
        make_message(make_payload(price=200), 60),
    )
    assert run_and_count_input_rows() == 2
    assert run_and_count_input_rows() == 0
    assert_rows(trends.read(spark), [("A", end_ms(1), 101.5, True)])
    assert_rows(
        rejects.read(spark).select("payload", "reason"),
        [("{", "malformed_json"), (None, "malformed_json")],
    )


def test_all_messages_are_aggregated_or_rejected_with_lagging_partition_before_epoch(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "tick_messages")
    checkpoint = f"{tmp_path}/checkpoint"
    pre_epoch_start = -START_MS // 1000 - 600
    trends = BatchLog(f"{tmp_path}/trends", schemas.WINDOW_STATS)
    rejects = BatchLog(f"{tmp_path}/rejects", schemas.TIMED_REJECT)
    job = trend_job(Stream(source.rows), [trends.append], rejects.append, checkpoint)
    on_time_messages = [
        make_message(make_payload(), pre_epoch_start + seconds)
        for seconds in (0, 59, 60)
    ]
    late_payloads = [(make_payload(), 59), ("{", 1), (make_payload(), 60)]
    late_messages = [
        make_message(value, pre_epoch_start + seconds, partition=1)
        for value, seconds in late_payloads
    ]
    for messages in on_time_messages, late_messages:
        source.deliver(*messages)
        job.catch_up()
        delete_last_commit(checkpoint)
        job.catch_up()
    assert_rows(
        trends.read(spark).select("window_end_ms", "tick_count"), [(-540_000, 2)]
    )
    assert_rows(
        read_open_windows(spark, checkpoint).select("window_end_ms", "tick_count"),
        [(-480_000, 2)],
    )
    expected = [
        (late_messages[0][1], make_payload(), "window_closed"),
        (late_messages[1][1], "{", "malformed_json"),
    ]
    assert_rows(rejects.read(spark).select("msg_offset", "payload", "reason"), expected)


def test_replay_runs_eight_ordered_batches_in_single_query_run(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        tick_messages=[make_message("", 7 * second % 80) for second in range(80)],
    )
    replay = Replay(
        spark, TICK_MESSAGES, data_dir, ["msg_offset", "arrived_at"], min_stretches=8
    )
    run_ids, batches = set(), []

    def record_batch(batch_df, batch_id):
        run_ids.update(query.runId for query in spark.streams.active)
        batches.append(sorted(row["arrived_at"] for row in records(batch_df)))

    replay.run(
        Job.into_sink(replay.stream.rows, record_batch, f"{tmp_path}/checkpoint")
    )
    assert len(run_ids) == 1 and len(batches) == 8
    assert sum(batches, []) == list(map(at, range(80)))


def test_console_output_is_truncated_for_large_batches(spark, capsys):
    print_trends(
        spark.createDataFrame(
            [("A", end, 1.0, False) for end in range(1005)], schemas.TREND
        ),
        0,
    )
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == 1001 and lines[-1] == "... and 5 more"


def test_sinks_are_consistent_after_recovery_from_sink_failure(spark, tmp_path, capsys):
    source = FileStreamSource(spark, tmp_path, "tick_messages")
    source.deliver(
        *(
            make_message(make_payload(symbol, price))
            for symbol, price in [("A", 50), ("A", 51), ("B", None)]
        ),
        make_message("", 60),
    )
    trends = FolderTopic(f"{tmp_path}/t")
    alerts = FolderTopic(f"{tmp_path}/a")
    console = ConsoleLog(f"{tmp_path}/c")

    def failing_sink(batch_df, batch_id):
        raise OSError("the sink is down")

    def run_job(extra_sink):
        sinks = [to_topic(trends), console, extra_sink, alerts_to_topic(alerts)]
        trend_job(
            Stream(source.rows),
            sinks,
            lambda batch_df, batch_id: None,
            f"{tmp_path}/checkpoint",
        ).catch_up()

    with pytest.raises(StreamingQueryException, match="the sink is down"):
        run_job(failing_sink)
    run_job(print_trends)

    normal_json = f'{{"symbol":"A","averagePrice":50.5,"isVolatilityAnomaly":false,"windowEndTimestamp":{end_ms(1)}}}'.encode()
    alert_json = f'{{"symbol":"B","averagePrice":0.0,"isVolatilityAnomaly":true,"windowEndTimestamp":{end_ms(1)}}}'.encode()
    assert_rows(
        trends.read(spark).select("msg_key", "msg_value"),
        [(None, normal_json), (None, alert_json)],
    )
    assert_rows(alerts.read(spark).select("msg_value"), [(alert_json,)])
    assert_rows(
        console.read(spark),
        [("A", end_ms(1), 50.5, False), ("B", end_ms(1), 0.0, True)],
    )
    assert sorted(capsys.readouterr().out.splitlines()) == [
        f"AnalyzedTrend{{symbol='A', averagePrice=50.5, isVolatilityAnomaly=false, windowEndTimestamp={end_ms(1)}}}",
        f"AnalyzedTrend{{symbol='B', averagePrice=0.0, isVolatilityAnomaly=true, windowEndTimestamp={end_ms(1)}}}",
    ]


def test_processing_time_window_closes_without_new_input(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "tick_messages")
    window_size = timedelta(seconds=2)
    source.deliver(
        make_message(make_payload(price=100), 5),
        make_message(make_payload(price=103, seconds=1800), 1800),
    )
    emitted, started_ms = [], time.time() * 1000

    def record_batch(batch_df, batch_id):
        emitted.extend((trend, time.time() * 1000) for trend in batch_df.collect())

    query = trend_job(
        with_processing_time(source.rows),
        [record_batch],
        record_batch,
        f"{tmp_path}/checkpoint",
        window_size,
    ).start(every=window_size / 8)
    stop_when_drained(query, window_size)

    ((trend, emitted_ms),) = emitted
    assert (trend.average_price, trend.tick_count, trend.window_end_ms % 2000) == (
        101.5,
        2,
        0,
    )
    assert started_ms < trend.window_end_ms <= emitted_ms
    assert read_open_windows(spark, f"{tmp_path}/checkpoint").isEmpty()


def test_graceful_stop_waits_for_running_batch(spark, tmp_path):
    batch_started, events = threading.Event(), []

    def slow_sink(batch_df, batch_id):
        events.append("began")
        batch_started.set()
        batch_df.count()
        time.sleep(1)
        events.append("ended")

    query = Job.into_sink(
        with_processing_time(spark.range(0)).heartbeats,
        slow_sink,
        f"{tmp_path}/checkpoint",
    ).start()
    assert batch_started.wait(60)
    stop_between_batches(query)
    assert events == ["began", "ended"] and (tmp_path / "checkpoint/commits/0").exists()
    assert not query.isActive and query.exception() is None


def test_drain_waits_for_rows_timestamped_after_trigger_window(monkeypatch):
    def make_timestamp(seconds):
        return (
            datetime(2999, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)
        ).isoformat()

    pending_progress = [
        SimpleNamespace(
            numInputRows=num_rows,
            timestamp=make_timestamp(trigger_time),
            eventTime={
                "max": make_timestamp(trigger_time + 0.2),
                "watermark": make_timestamp(watermark),
            },
        )
        for num_rows, trigger_time, watermark in [
            (9, 1.9, 0),
            (1, 2.9, 2.1),
            (1, 3.9, 3.1),
            (1, 4.9, 4.1),
        ]
    ]
    query = SimpleNamespace(recentProgress=[], stop=lambda: None)
    query.awaitTermination = lambda timeout: query.recentProgress.append(
        pending_progress.pop(0)
    )
    monkeypatch.setattr(
        "tapewise.streaming.wall_clock.stop_between_batches",
        lambda active_query: active_query.stop(),
    )
    stop_when_drained(query, timedelta(seconds=2))
    assert not pending_progress


@pytest.mark.usefixtures("small_batches")
def test_processing_time_window_totals_include_all_ticks(spark, awkward):
    parsed_ticks = run_sql(awkward, sql.load_statement("parse_ticks")).to_pylist()
    expected = []
    for symbol, ticks in group_by(parsed_ticks, lambda row: row["symbol"]).items():
        prices = [row["price"] for row in ticks]
        non_nan_prices = [price for price in prices if not math.isnan(price)]
        expected.append(
            (
                symbol,
                len(prices),
                min(non_nan_prices, default=None),
                max(non_nan_prices, default=None),
                sum(prices) / len(prices),
            )
        )
    totals_df = topics.wall_clock_trend_stream(spark, awkward)
    assert_rows(totals_df.drop("window_count"), expected)
    assert all(
        1 <= row["window_count"] <= row["tick_count"] for row in records(totals_df)
    )


def test_publisher_skips_unencodable_ticks_and_assigns_unique_offsets(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "feed_ticks")
    topic = FolderTopic(f"{tmp_path}/ticks")
    skipped = BatchLog(f"{tmp_path}/skipped", SKIPPED_TICK_SCHEMA)
    job = publish_job(
        source.rows, topic, skipped.append, f"{tmp_path}/checkpoint", partitions=1
    )
    for ticks in [
        [make_tick("A", 0.0, 2), make_tick("B", -1.0, 1), make_tick(None, 1.0, 3)],
        [make_tick("A", math.nan, 4)],
        [make_tick("A", 1.0, 5)],
    ]:
        source.deliver(*ticks)
        job.catch_up()
        delete_last_commit(tmp_path / "checkpoint")
        job.catch_up()
    messages_df = topic.read(spark).select(
        "partition_id", "msg_offset", "msg_key", "arrived_at"
    )
    assert_rows(
        messages_df, [(0, 0, "B", at(1)), (0, 1, "A", at(2)), (0, 2, "A", at(5))]
    )
    assert_rows(
        skipped.read(spark).select("received_at", "reason"),
        [(at(3), "null_field"), (at(4), "non_finite_price")],
    )


@pytest.mark.usefixtures("large_data_plans")
def test_publisher_reads_each_tick_once_and_leaves_no_cached_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "feed_ticks")
    topic = FolderTopic(f"{tmp_path}/ticks")
    skipped = BatchLog(f"{tmp_path}/skipped", SKIPPED_TICK_SCHEMA)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    source.deliver(
        *(make_tick("A", 1.0, second) for second in range(20)),
        make_tick("A", math.nan, 20),
    )
    query = publish_job(
        source.rows, topic, skipped.append, f"{tmp_path}/checkpoint"
    ).catch_up()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 21
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before


@pytest.mark.usefixtures("large_data_plans")
def test_publisher_preserves_duplicates_and_handles_empty_batches(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "feed_ticks")
    topic = FolderTopic(f"{tmp_path}/ticks")
    skipped = BatchLog(f"{tmp_path}/skipped", SKIPPED_TICK_SCHEMA)
    job = publish_job(
        source.rows, topic, skipped.append, f"{tmp_path}/checkpoint", partitions=1
    )
    for ticks in [
        [make_tick("A", 1.0, 1), make_tick(None, 1.0, 2)] * 2,
        [],
        [make_tick("", 1.0, 3), make_tick("A", 1.0, 4, volume=None)],
    ]:
        source.deliver(*ticks)
        job.catch_up()
    assert_rows(
        topic.read(spark).select("msg_offset", "msg_key"), [(0, "A"), (1, "A"), (2, "")]
    )
    assert_rows(
        skipped.read(spark).select("symbol", "received_at"),
        [(None, at(2)), (None, at(2)), ("A", at(4))],
    )


@pytest.mark.usefixtures("small_batches", "large_data_plans")
def test_published_ticks_round_trip_exactly_and_in_order(spark, awkward):
    ticks = sorted(
        read_encodable_ticks(awkward),
        key=lambda row: (row["received_at"], row["tick_id"]),
    )
    expected = [
        (symbol, sequence_number, row["price"], row["volume"], row["tick_time"])
        for symbol, rows in group_by(ticks, lambda row: row["symbol"]).items()
        for sequence_number, row in enumerate(rows, 1)
    ]
    published_df = topics.publish_ticks(spark, awkward)
    assert_rows(published_df.drop("partition_id", "msg_value"), expected, tolerance=0)
    for key, rows in group_by(
        records(published_df), lambda row: row["msg_key"]
    ).items():
        assert {row["partition_id"] for row in rows} in ({0}, {1}, {2})
        for payload in (json.loads(row["msg_value"]) for row in rows):
            assert list(payload) == ["symbol", "price", "volume", "timestamp"]
            assert payload["symbol"] == key and payload["timestamp"].endswith("Z")


@pytest.mark.usefixtures("small_batches")
def test_end_to_end_pipeline_matches_reference_trends(spark, awkward):
    trends_df = topics.feed_to_trends_end_to_end(spark, awkward)
    assert_rows(
        trends_df.drop("msg_value"),
        [(*trend, None) for trend in trends_by_receipt(read_encodable_ticks(awkward))],
    )
    for row in records(trends_df):
        assert list(json.loads(row["msg_value"]).items()) == [
            ("symbol", row["symbol"]),
            ("averagePrice", row["average_price"]),
            ("isVolatilityAnomaly", row["is_volatility_anomaly"]),
            ("windowEndTimestamp", row["window_end_ms"]),
        ]
