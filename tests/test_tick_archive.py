import math

import pytest
from pyspark.sql.functions import col, lit

from tapewise.queries import sql, topics
from tapewise.sources.tick_archive import TickArchive
from tests.brute_force import group_by
from tests.helpers import assert_rows, at, records, run_sql

SECONDS_PER_DAY = 86_400


def ticks(spark, start_offset, count, day=0):
    df = spark.range(start_offset, start_offset + count, numPartitions=3).select(
        lit(0).cast("bigint").alias("partition_id"),
        col("id").alias("msg_offset"),
        (col("id") % 4).cast("string").alias("symbol"),
        lit(1.0).alias("price"),
        lit(1).alias("volume"),
        lit(at(day * SECONDS_PER_DAY)).alias("tick_time"),
    )
    return df.withColumn("trade_date", lit(at(day * SECONDS_PER_DAY).date()))


@pytest.mark.parametrize(("market", "limit"), [("recorded", 900), ("awkward", 10_000)])
def test_compaction_writes_few_files_with_contiguous_sorted_ranges(
    spark, request, market, limit
):
    data_dir = request.getfixturevalue(market)
    parsed_ticks = run_sql(data_dir, sql.load_statement("parse_ticks")).to_pylist()
    parsed_ticks.sort(
        key=lambda row: (
            row["symbol"],
            row["tick_time"],
            row["partition_id"],
            row["msg_offset"],
        )
    )
    ticks_by_day = group_by(
        parsed_ticks, lambda row: row["tick_time"].timestamp() // SECONDS_PER_DAY
    )
    report_df = topics.tick_archive_compaction(
        spark, data_dir, min_ticks=limit
    ).orderBy("trade_date", "file_number")
    files_by_day = group_by(records(report_df), lambda row: row["trade_date"])

    for (_, remaining_rows), files in zip(
        sorted(ticks_by_day.items()), files_by_day.values(), strict=True
    ):
        assert [file["file_number"] for file in files] == list(range(1, len(files) + 1))
        assert len(files) <= 2 * math.ceil(len(remaining_rows) / limit)
        for file in files:
            file_rows, remaining_rows = (
                remaining_rows[: file["tick_count"]],
                remaining_rows[file["tick_count"] :],
            )
            assert 1 <= len(file_rows) == file["tick_count"] <= limit
            assert file["total_volume"] == sum(row["volume"] for row in file_rows)
            for boundary, row in ("first", file_rows[0]), ("last", file_rows[-1]):
                assert (file[f"{boundary}_symbol"], file[f"{boundary}_tick_time"]) == (
                    row["symbol"],
                    row["tick_time"],
                )
        assert not remaining_rows


def test_archiving_resumes_and_compaction_rewrites_only_dates_with_new_ticks(
    spark, tmp_path
):
    archive = TickArchive(str(tmp_path))
    archive.append(ticks(spark, 0, 10).union(ticks(spark, 10, 10, day=1)), 0)
    archive.compact(spark, 100)
    archive.append(ticks(spark, 0, 10), 0)
    archive.append(ticks(spark, 20, 5, day=1), 1)
    assert_rows(archive.read(spark).select("msg_offset"), zip(range(25)))
    archive.compact(spark, 100)
    archive.compact(spark, 100)
    assert_rows(archive.read(spark).select("msg_offset"), zip(range(25)))
    active_partitions = sorted(
        "/".join(path.split("/")[-3:-1]) for path in archive.read(spark).inputFiles()
    )
    assert active_partitions == [
        "compacted=0/trade_date=2025-02-11",
        "compacted=1/trade_date=2025-02-12",
    ]
    assert len(archive.superseded(spark)) == 4


def test_compaction_keeps_original_files_if_output_is_missing_ticks(
    spark, tmp_path, monkeypatch
):
    archive = TickArchive(str(tmp_path))
    archive.append(ticks(spark, 0, 10), 0)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="do not hold"
    ):
        patch.setattr(
            type(spark.range(0)),
            "sortWithinPartitions",
            lambda df, *sort_columns: df.limit(9),
        )
        archive.compact(spark, 100)
    assert archive.superseded(spark) == []
    archive.compact(spark, 100)
    assert_rows(archive.file_report(spark).select("tick_count"), [(10,)])
