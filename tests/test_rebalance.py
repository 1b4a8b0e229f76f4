import math
from collections import Counter

import pytest

from tapewise.operators.rebalance import assign_target_partitions
from tapewise.queries.audits import hot_symbol_rebalance
from tests.helpers import (
    assert_rows,
    make_dataframe,
    make_message,
    read_table,
    records,
    write_tables,
)

KEY_DISTRIBUTIONS = {
    "one key": {"A": 130},
    "fewer messages than targets": {"A": 3, None: 2, "": 1},
    "keys just short of hot": {f"K{index}": 20 for index in range(50)},
    "a hot third": {
        "HOT": 333,
        None: 15,
        "": 15,
        **{f"K{index}": index % 20 + 1 for index in range(60)},
    },
}


def assert_balanced(spark, data_dir):
    key_counts = Counter(
        row["msg_key"] or "" for row in read_table(data_dir, "tick_messages")
    )
    total = key_counts.total()
    report = records(hot_symbol_rebalance(spark, data_dir))
    assert sorted((row["msg_key"], row["message_count"]) for row in report) == sorted(
        key_counts.items()
    )
    for row in report:
        assert row["is_hot"] == (50 * row["message_count"] > total)
        assert sum(row["target_counts"]) == row["message_count"]
        assert row["is_hot"] or max(row["target_counts"]) == row["message_count"]
    partition_sizes = [
        sum(counts)
        for counts in zip(*(row["target_counts"] for row in report), strict=True)
    ]
    assert len(partition_sizes) == 12
    assert max(partition_sizes) <= math.ceil(total / 12 + total / 50)


def test_rebalances_recorded_topic(spark, recorded):
    assert_balanced(spark, recorded)


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize("load", KEY_DISTRIBUTIONS)
def test_rebalances_edge_case_key_distributions(spark, tmp_path, load):
    messages = [
        make_message("{}", key=key)
        for key, count in KEY_DISTRIBUTIONS[load].items()
        for _ in range(count)
    ]
    assert_balanced(spark, write_tables(tmp_path, tick_messages=messages))


def test_partition_assignment_preserves_messages(spark):
    keys = ["HOT"] * 40 + [None] + [f"K{index}" for index in range(60)]
    messages = [
        make_message(None if i % 9 else bytes([i]), i, key, i % 3)
        for i, key in enumerate(keys)
    ]
    assert_rows(
        assign_target_partitions(make_dataframe(spark, "tick_messages", messages)).drop(
            "target"
        ),
        messages,
    )
