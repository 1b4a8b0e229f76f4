"""Tests for the plan helpers that parallelize hot keys, and the query plans that rely on them."""

import math
import random
import time
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, count_if, repeat, spark_partition_id, when

from tapewise.operators.parsing import filter_accepted, parse_tick_messages
from tapewise.operators.ticks import priced
from tapewise.plans.components import find_connected_components
from tapewise.plans.groups import map_groups
from tapewise.plans.lineage import IterationTable
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import (
    Lag,
    row_number,
    running_max,
    running_min,
    running_product,
    scan_in_order,
)
from tapewise.queries import alerts, prices, trends
from tapewise.sources.tables import TICK_MESSAGES
from tests.brute_force import group_by
from tests.helpers import assert_rows


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("copies", [0, 3, 2000])
def test_ordered_scan_matches_reference_loop(spark, copies):
    rng = random.Random(copies)
    rows = [
        (
            rng.choice(["hot", "hot", "warm", f"cold{i % 90}"]),
            i // 7,
            i,
            rng.uniform(0.9, 1.1),
        )
        for i in range(3000)
    ]
    expected = []
    for series in group_by(rows, lambda row: row[0]).values():
        values = [row[3] for row in series]
        for i, row in enumerate(series):
            prefix = values[: i + 1]
            expected.append(
                (
                    *row,
                    i + 1,
                    values[i - 1] if i else None,
                    math.prod(prefix),
                    max(prefix),
                    min(values[i:]),
                )
            )
    rows += [rows[1500]] * copies
    rng.shuffle(rows)

    scanned_df = scan_in_order(
        spark.createDataFrame(rows, "key string, time int, id int, value double"),
        ["key"],
        ["time", "id"],
        distinct=copies > 0,
        place=row_number(),
        before=Lag("value"),
        product=running_product("value"),
        highest=running_max("value"),
        lowest_to_come=running_min("value", backward=True),
    )
    assert_rows(scanned_df, expected)


def test_ordered_scan_balances_partitions_for_single_key_and_timestamp(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(200_000).withColumns({"key": col("id") * 0, "time": col("id") * 0})
    scanned_df = scan_in_order(df, ["key"], ["time", "id"], place=row_number())
    partition_counts_df = scanned_df.groupBy(spark_partition_id()).agg(
        count_if(col("place") == col("id") + 1).alias("right")
    )
    partition_sizes = [row.right for row in partition_counts_df.collect()]
    assert sum(partition_sizes) == 200_000
    assert max(partition_sizes) < 1.5 * 200_000 / 8


@pytest.mark.parametrize("partitions", ["200", "2000"])
def test_ordered_scan_is_planned_quickly_with_many_partitions(
    spark, settings, capsys, partitions
):
    settings("spark.sql.shuffle.partitions", partitions)
    skewed_key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    df = spark.range(300_000, numPartitions=2).withColumn("key", skewed_key)
    scanned_df = scan_in_order(
        df, ["key"], ["id"], place=row_number(), before=Lag("id")
    )
    start_time = time.perf_counter()
    get_query_plan(scanned_df, capsys)
    assert time.perf_counter() - start_time < 2


def test_iteration_table_retains_only_latest_iteration(spark):
    table, df = IterationTable(spark), spark.range(2)
    for _ in range(3):
        df = table.replace(df.withColumn("id", col("id") + 1))
    assert_rows(df, [(3,), (4,)])
    assert len(list(Path(urlsplit(df.inputFiles()[0]).path).parents[1].iterdir())) == 1


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (2**20, False)])
def test_lookup_with_few_rows_is_broadcast_only_if_small_in_bytes(
    spark, settings, capsys, width, is_broadcast
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    lookup_df = spark.range(20).withColumn(
        "name", repeat(col("id").cast("string"), width)
    )
    assert (
        "Broadcast"
        in get_query_plan(lookup_join(spark.range(100), lookup_df, ["id"]), capsys)
    ) == is_broadcast


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_regular_join(spark, how):
    df = spark.createDataFrame(
        [(key, i % 3) for i, key in enumerate([1, 1, 7, 2, None, 3] * 200)],
        "key int, x int",
    )
    lookup_df = spark.createDataFrame(
        [(1, "one"), (2, "two"), (9, "nine"), (None, "none")], "key int, name string"
    )
    assert_rows(
        lookup_join(df, lookup_df, ["key"], how),
        map(tuple, df.join(lookup_df, "key", how).collect()),
    )


@pytest.mark.usefixtures("large_data_plans")
def test_lookup_join_distributes_duplicate_rows_across_partitions(spark, settings):
    settings("spark.sql.adaptive.enabled", "false")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(64_000, numPartitions=64).select((col("id") * 0).alias("id"))
    partition_counts = (
        lookup_join(df, spark.range(10), ["id"])
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert sum(row["count"] for row in partition_counts) == 64_000
    assert max(row["count"] for row in partition_counts) <= 64_000 / 4


def test_map_groups_passes_complete_sorted_groups_across_arrow_batches(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rows = [
        (f"key{value % 3}", int(value**0.3), value) for value in reversed(range(300))
    ]
    df = spark.createDataFrame(rows, "name string, part int, value int")
    result_df = map_groups(
        df,
        ["name", "part"],
        lambda key, columns: [(*key, columns["value"].tolist())],
        "name string, part int, values array<int>",
        order=["value"],
    )
    groups = group_by(rows, lambda row: row[:2])
    assert_rows(
        result_df,
        [
            (*key, sorted(row[2] for row in group_rows))
            for key, group_rows in groups.items()
        ],
    )


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(5).sample(range(24), 24)
    edges = [
        *pairwise(chain),
        *((150, leaf) for leaf in range(100, 130)),
        (200, 201),
        (201, 202),
        (202, 200),
        (7, 7),
    ]
    components_df = find_connected_components(
        spark.createDataFrame(edges + edges[:3], "a int, b int")
    )
    expected = [
        *((node, 0) for node in range(1, 24)),
        *((node, 100) for node in [*range(101, 130), 150]),
    ]
    assert_rows(components_df, [*expected, (201, 200), (202, 200)])


@pytest.mark.parametrize(
    "query",
    [trends.window_price_stats, trends.arrival_vs_event_trends, prices.minute_bars],
)
def test_window_queries_use_hash_aggregation_with_single_shuffle(
    spark, recorded, capsys, query
):
    plan = get_query_plan(query(spark, recorded), capsys)
    assert plan.count("Exchange") == 1
    assert plan.count("HashAggregate") == 2
    assert "PushedFilters: [IsNotNull(" in plan
    assert "Python" not in plan


def test_trend_query_prunes_unused_columns(spark, recorded, capsys):
    plan = get_query_plan(trends.window_price_stats(spark, recorded), capsys)
    assert (
        "ReadSchema: struct<symbol:string,price:double,received_at:timestamp>" in plan
    )


def test_filters_do_not_duplicate_parsing(spark, recorded, capsys):
    plan = get_query_plan(
        priced(
            filter_accepted(parse_tick_messages(TICK_MESSAGES.read(spark, recorded)))
        ),
        capsys,
    )
    assert plan.count("from_json") == plan.count("split(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_rank_limit_is_applied_before_shuffle(spark, recorded, capsys):
    assert "row_number(), 10, Partial" in get_query_plan(
        alerts.top_volatile_symbols(spark, recorded), capsys
    )
