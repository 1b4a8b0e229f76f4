import json
import subprocess
import sys

import pytest

from tapewise.cli import main
from tapewise.operators.history import dated_trend_table
from tapewise.queries import catalog
from tapewise.sources.tick_archive import TickArchive
from tapewise.sources.topics import FolderTopic
from tapewise.streaming import tables
from tests.helpers import (
    assert_rows,
    end_ms,
    make_dataframe,
    make_message,
    make_payload,
    records,
    make_tick,
    write_tables,
)

TICKS = [
    make_tick("A", 100.0, 1),
    make_tick("A", 101.0, 2),
    make_tick("B", 7.0, 3),
    make_tick("B", 7.0, 70),
]


def test_publish_then_analyze_and_backfill(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path / "data", feed_ticks=TICKS)
    ticks_arg = f"--ticks={tmp_path}/ticks"
    main(
        [
            "publish",
            ticks_arg,
            f"--feed={data_dir}/feed_ticks.parquet",
            f"--work={tmp_path}/publisher",
            "--once",
        ]
    )

    output_args = [
        f"--trends={tmp_path}/trends",
        f"--alerts={tmp_path}/alerts",
        f"--work={tmp_path}/analysis",
    ]
    main(
        [
            "analyze",
            ticks_arg,
            *output_args,
            "--clock=arrival",
            "--threshold=0.005",
            "--once",
        ]
    )
    assert (
        len(capsys.readouterr().out.splitlines())
        == FolderTopic(f"{tmp_path}/trends").read(spark).count()
        == 2
    )
    (alert,) = records(FolderTopic(f"{tmp_path}/alerts").read(spark))
    assert json.loads(alert["msg_value"])["symbol"] == "A"
    main(
        [
            "analyze",
            ticks_arg,
            *output_args,
            "--clock=arrival",
            "--threshold=0.005",
            "--once",
            "--flush",
        ]
    )
    (flushed_line,) = capsys.readouterr().out.splitlines()
    assert "symbol='B'" in flushed_line and str(end_ms(2)) in flushed_line

    main(
        [
            "analyze",
            ticks_arg,
            f"--trends={tmp_path}/live",
            f"--work={tmp_path}/live-analysis",
            "--window=1",
            "--once",
        ]
    )
    assert (
        "AnalyzedTrend{symbol='A', averagePrice=100.5, isVolatilityAnomaly=false"
        in capsys.readouterr().out
    )

    main(
        [
            "backfill",
            ticks_arg,
            f"--table={tmp_path}/table",
            f"--quarantine={tmp_path}/quarantine",
            "--window=120",
        ]
    )
    trends_df = (
        dated_trend_table(f"{tmp_path}/table")
        .read(spark)
        .select("symbol", "window_end_ms", "tick_count")
    )
    assert_rows(trends_df, [("A", end_ms(2), 2), ("B", end_ms(2), 2)])


@pytest.mark.parametrize(
    ("content", "table", "rows"),
    [
        ("ticks", TickArchive, 3),
        ("latest-ticks", tables.latest_tick_table, 2),
        ("trends", tables.published_trend_table, 1),
    ],
)
def test_store_writes_topic_to_table(spark, tmp_path, content, table, rows):
    trend_json = '{"symbol":"A","averagePrice":1.5,"isVolatilityAnomaly":false,"windowEndTimestamp":60000}'
    messages = [
        make_message(value)
        for value in (
            make_payload("A"),
            make_payload("A"),
            make_payload("B"),
            trend_json,
        )
    ]
    FolderTopic(f"{tmp_path}/topic").send(
        make_dataframe(spark, "tick_messages", messages), 0
    )
    main(
        [
            "store",
            content,
            *(f"--{name}={tmp_path}/{name}" for name in ("topic", "table", "work")),
            "--once",
        ]
    )
    assert table(f"{tmp_path}/table").read(spark).count() == rows


def test_consumer_group_resumes_and_archive_is_compacted(spark, tmp_path, capsys):
    messages = [make_message(make_payload("B")), make_message(make_payload("A"))]
    FolderTopic(f"{tmp_path}/topic").restore(
        make_dataframe(spark, "tick_messages", messages), 0
    )
    for expected_count in "2", "0":
        main(
            [
                "consume",
                f"--ticks={tmp_path}/topic",
                f"--work={tmp_path}/groups",
                "--group=../a b",
            ]
        )
        assert capsys.readouterr().out.splitlines()[1].split() == [
            "0",
            expected_count,
            expected_count,
            str(messages[1][1]),
            "0",
        ]
    main(
        [
            "store",
            "ticks",
            *(f"--{name}={tmp_path}/{name}" for name in ("topic", "table", "work")),
            "--once",
        ]
    )
    main(["compact", f"--table={tmp_path}/table"])
    assert (
        capsys.readouterr().out
        == f"file:{tmp_path}/table/batch=0/trade_date=2025-02-11\n"
    )


def test_rejects_are_printed_and_stored(spark, tmp_path, capsys):
    # The payload is intentionally malformed.
    FolderTopic(f"{tmp_path}/ticks").send(
        make_dataframe(spark, "tick_messages", [make_message("ping")]), 0
    )
    path_args = [f"--{name}={tmp_path}/{name}" for name in ("ticks", "trends", "work")]
    main(["analyze", *path_args, "--window=1", "--once"])
    assert '"payload":"ping","reason":"malformed_json"}' in capsys.readouterr().err
    assert spark.read.parquet(f"{tmp_path}/work/rejects").count() == 1


def test_sinks_can_be_created_without_spark_session(pytestconfig):
    script = "from tapewise.cli import *; alerts_to_topic(open_topic('alerts')); ConsoleLog('console')"
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=pytestconfig.rootpath,
        check=True,
        timeout=120,
    )


def test_query_writes_result_to_parquet(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", feed_ticks=TICKS)
    main(["query", "minute_bars", f"--data={data_dir}", f"--output={tmp_path}/bars"])
    assert spark.read.parquet(f"{tmp_path}/bars").count() == 3


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.partition(":")[0] for line in lines] == list(catalog())
    assert all(line.endswith(".") for line in lines)
