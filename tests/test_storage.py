from pathlib import Path
from types import SimpleNamespace

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tapewise import schemas
from tapewise.operators import history
from tapewise.operators.recovery import TrendStore
from tapewise.sources import files, merging_table
from tapewise.sources.batch_log import (
    LIVE_BATCH_BYTES_SETTING,
    BatchLog,
    BatchStateStore,
)
from tapewise.sources.merging_table import MergingTable
from tapewise.sources.topics import (
    FolderTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tapewise.sources.versioned_table import VersionedTable
from tapewise.streaming.jobs import Job
from tests.helpers import (
    assert_rows,
    at,
    end_ms,
    make_dataframe,
    make_message,
    make_payload,
)

ROW_SCHEMA = "value int, part int"


def create_df(spark, *rows):
    return spark.createDataFrame(rows, ROW_SCHEMA)


def list_folder_names(path):
    return sorted(folder.name for folder in Path(path).iterdir())


def make_stub_session(master, checkpoint_dir, spark):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir},
        sparkContext=context,
        _jvm=spark._jvm,
        _jsc=spark._jsc,
    )


def test_scratch_folder_is_created_in_checkpoint_dir(spark, tmp_path):
    assert (
        Path(
            files.create_scratch_folder(
                make_stub_session("yarn", str(tmp_path), spark), "test"
            )
        ).parent
        == tmp_path
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        files.create_scratch_folder(make_stub_session("yarn", None, spark), "test")


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(f"{tmp_path}/log", ROW_SCHEMA)
    with pytest.raises(PySparkException):
        log.append(
            create_df(spark, (1, 1), (2, 0)).withColumn(
                "value", col("value") % col("part")
            ),
            0,
        )
    assert_rows(log.read(spark), [])
    log.append(create_df(spark, (1, 1)), 0)
    log.append(create_df(spark, (9, 9)), 0)
    assert_rows(log.read(spark), [(1, 1)])


def test_state_store_deletes_only_its_own_snapshots(spark, tmp_path):
    BatchStateStore(str(tmp_path), ROW_SCHEMA).save(create_df(spark, (0, 0)), 0)
    state_store = BatchStateStore(str(tmp_path), ROW_SCHEMA)
    for batch_id in (2, 9, 10, 14):
        state_store.save(create_df(spark, (batch_id, 0)), batch_id)
    assert list_folder_names(tmp_path) == ["batch=0", "batch=10", "batch=14"]
    assert_rows(state_store.load(spark, before=14), [(10, 0)])
    assert_rows(state_store.load(spark, before=0), [])


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ROW_SCHEMA, "part")
    table.upsert(create_df(spark, (0, 1), (0, 2)), DataFrame.unionByName, 0)
    for batch_id in (1, 2, 3, 3, 1):
        table.upsert(create_df(spark, (batch_id, 2)), DataFrame.unionByName, batch_id)
    assert_rows(table.read(spark), [(0, 1), (0, 2), (1, 2), (2, 2), (3, 2)])
    assert list_folder_names(tmp_path) == ["version=0", "version=2", "version=3"]
    assert [path.parent.name for path in tmp_path.glob("*/part=1")] == ["version=0"]


def test_superseded_versions_from_earlier_runs_are_listed_but_not_deleted(
    spark, tmp_path
):
    for value in range(3):
        table = VersionedTable(str(tmp_path), ROW_SCHEMA, "part")
        table.replace(create_df(spark, (value, 1)))
    assert list_folder_names(tmp_path) == ["version=0", "version=1", "version=2"]
    assert table.superseded(spark) == [f"file:{tmp_path}/version=0"]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(str(tmp_path), ROW_SCHEMA, "part")
    table.replace(create_df(spark, (1, 1)))
    with pytest.raises(PySparkException):
        table.replace(
            create_df(spark, (5, 1), (2, 0)).withColumn(
                "value", col("value") % col("part")
            )
        )
    assert_rows(table.read(spark), [(1, 1)])


def summed(rows):
    return rows.groupBy("part").agg(F.sum("value").cast("int").alias("value"))


@pytest.mark.parametrize("batches", [16, 64])
def test_upsert_write_amplification_is_at_most_3x(
    spark, tmp_path, monkeypatch, batches
):
    original_write = files.write_whole
    written_row_counts = []

    def write_and_count_rows(session, writer, folder):
        original_write(session, writer, folder)
        written_row_counts.append(ds.dataset(folder).count_rows())

    monkeypatch.setattr(files, "write_whole", write_and_count_rows)
    table = MergingTable(str(tmp_path), ROW_SCHEMA, summed)
    for batch_id in [*range(batches), batches - 1, 0]:
        # Each batch inserts nine new keys and updates the oldest key.
        part = when(col("id") > 0, 9 * batch_id + col("id")).otherwise(0).cast("int")
        table.upsert(
            spark.range(10, numPartitions=1).select(
                lit(1).alias("value"), part.alias("part")
            ),
            batch_id,
        )
    assert sum(written_row_counts) <= 3 * 10 * batches
    assert_rows(
        table.read(spark),
        [(0, batches), *((part, 1) for part in range(1, 9 * batches + 1))],
    )


def test_small_upserts_into_large_table_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merging_table, "_MAX_RUNS", 3)
    MergingTable(str(tmp_path), ROW_SCHEMA, summed).upsert(
        create_df(spark, *((1, part) for part in range(50))), 0
    )
    MergingTable(str(tmp_path), ROW_SCHEMA, summed).upsert(create_df(spark, (1, 0)), 1)
    table = MergingTable(str(tmp_path), ROW_SCHEMA, summed)
    for batch_id in range(2, 7):
        table.upsert(create_df(spark, (1, 0)), batch_id)
    assert list_folder_names(tmp_path) == [
        "batches=0-0",
        "batches=1-1",
        "batches=1-5",
        "batches=6-6",
    ]
    assert table.superseded(spark) == [f"{tmp_path}/batches=1-1"]
    assert_rows(table.read(spark).filter("part < 2"), [(0, 7), (1, 1)])


def test_quarantined_ticks_are_recovered_exactly_once_after_partial_replay_failure(
    spark, tmp_path, monkeypatch
):
    def failing_replace(table, rows):
        raise OSError("the store is down")

    # Synthetic payloads with deliberately missing fields.
    invalid_payloads = [
        '{"symbol":"A","price":110}',
        '{"symbol":"B","price":null,"volume":1,"timestamp":5}',
    ]
    unrecoverable_payloads = {'{"symbol":"A"}': "missing_field", "{": "malformed_json"}
    invalid_payloads += unrecoverable_payloads
    store = TrendStore(str(tmp_path))
    store.load(
        make_dataframe(
            spark,
            "tick_messages",
            [
                make_message(payload)
                for payload in (make_payload("A"), make_payload("C"), *invalid_payloads)
            ],
        )
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="is down"):
        patch.setattr(VersionedTable, "replace", failing_replace)
        store.replay(spark)
    assert [store.replay(spark).count() for _ in range(2)] == [2, 0]
    trends_df = store.trends.read(spark).select("symbol", "tick_count", "average_price")
    assert_rows(trends_df, [("A", 2, 105.0), ("B", 1, 0.0), ("C", 1, 100.0)])
    assert_rows(
        store.quarantined(spark).select("payload", "reason"),
        unrecoverable_payloads.items(),
    )


def test_backlog_is_fully_consumed_in_bounded_batches(spark, tmp_path, settings):
    settings(LIVE_BATCH_BYTES_SETTING, "1")
    topic = FolderTopic(f"{tmp_path}/topic")
    batch_sizes = []
    for batch_id in range(3):
        topic.send(
            make_dataframe(
                spark, "tick_messages", [make_message("a"), make_message("b")]
            ).coalesce(1),
            batch_id,
        )
    Job.into_sink(
        topic.read_stream(spark),
        lambda batch_df, _: batch_sizes.append(batch_df.count()),
        f"{tmp_path}/job",
    ).catch_up()
    assert batch_sizes == [2, 2, 2]


def test_backfill_overwrites_only_recomputed_dates(spark, tmp_path):
    def run_backfill(*payloads):
        table = history.dated_trend_table(f"{tmp_path}/trends")
        quarantine = history.quarantine_table(f"{tmp_path}/bad")
        history.backfill(
            make_dataframe(
                spark, "tick_messages", [make_message(payload) for payload in payloads]
            ),
            table,
            quarantine,
        )
        return table.read(spark).select(
            "window_end_ms", "average_price"
        ), quarantine.read(spark).select("reason")

    run_backfill(
        make_payload(price=1, seconds=0), make_payload(price=2, seconds=3600), "{}"
    )
    for _ in range(2):
        trends_df, rejects_df = run_backfill(make_payload(price=3, seconds=3599), "{}")
        assert_rows(trends_df, [(end_ms(60), 3.0), (end_ms(61), 2.0)])
        assert_rows(rejects_df, [("missing_field",)])


def test_merge_trends_is_idempotent(spark, tmp_path):
    table = history.history_table(str(tmp_path))
    existing = [("A", 1, 1.0, True), ("B", 1, 2.0, False)]
    updates = [("A", 1, 3.0, False), ("A", 2, 4.0, False)]
    for merge_id, trends in enumerate([existing, updates, updates]):
        history.merge_trends(
            table, spark.createDataFrame(trends, schemas.TREND), merge_id
        )
    assert_rows(
        table.read(spark).select(schemas.names(schemas.TREND)), [existing[1], *updates]
    )


def test_open_topic_parses_uris(spark):
    assert isinstance(open_topic("hdfs://warehouse/topics/ticks"), FolderTopic)
    topic = open_topic("kafka://one:9092,two:9092/ticks?minPartitions=64")
    common_options = {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "minPartitions": "64",
    }
    assert topic.source_options(spark) == common_options | {
        "subscribe": "ticks",
        "startingOffsets": "earliest",
    }
    assert topic.sink_options() == common_options | {
        "topic": "ticks",
        "kafka.linger.ms": "100",
    }


def test_kafka_stream_options_set_consumer_group_and_batch_limit(spark):
    topic = open_topic("kafka://one:9092/ticks")
    assert topic.stream_options(spark)["kafka.group.id"] == "market-analyzer"
    assert topic.stream_options(spark, "serving")["kafka.group.id"] == "serving"
    assert int(topic.stream_options(spark)["maxOffsetsPerTrigger"]) > 0
    rate_limited_topic = open_topic("kafka://one:9092/ticks?maxOffsetsPerTrigger=9")
    assert rate_limited_topic.stream_options(spark)["maxOffsetsPerTrigger"] == "9"


def test_kafka_records_map_to_messages_and_back(spark):
    kafka_schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    messages_df = from_kafka_records(
        spark.createDataFrame([(b"A", b"{}", "ticks", 2, 7, at(0))], kafka_schema)
    )
    assert messages_df.dtypes == make_dataframe(spark, "tick_messages", []).dtypes
    assert_rows(messages_df, [(2, 7, "A", b"{}", at(0))])
    assert to_kafka_records(messages_df).dtypes == [
        ("key", "string"),
        ("value", "binary"),
        ("partition", "int"),
    ]
    assert to_kafka_records(messages_df.select("msg_key", "msg_value")).columns == [
        "key",
        "value",
    ]
