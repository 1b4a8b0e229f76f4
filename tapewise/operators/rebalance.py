"""Rebalance a topic evenly across partitions, splitting only its hot keys."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    when,
    xxhash64,
)

from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import running_sum, scan_in_order

NUM_TARGET_PARTITIONS = 12
# A key is hot when it accounts for more than 1 / HOT_KEY_SHARE_DIVISOR of all messages.
HOT_KEY_SHARE_DIVISOR = 50
_NUM_HASH_BUCKETS = 16
# Splits per hot key, tried in order. The first count is enough unless the topic is tiny.
_SPLIT_COUNTS = (2**10, 2**20, 2**60)


def assign_target_partitions(
    messages: DataFrame,
    num_partitions: int = NUM_TARGET_PARTITIONS,
    hot_share_divisor: int = HOT_KEY_SHARE_DIVISOR,
) -> DataFrame:
    """Assign each message a ``target`` partition. Null keys are treated as empty strings.

    Hot keys are salted into splits by hashing each message's partition and offset; every other key is one split.
    The cumulative message count is divided into equal ranges, one per partition, and each split is assigned whole
    to the range it starts in. No partition therefore exceeds an even share by more than the hot-key threshold.
    Only counts are shuffled and sorted.
    """
    keyed = messages.withColumn("key", coalesce("msg_key", lit("")))
    key_counts = materialize(keyed.groupBy("key").count())
    total = key_counts.agg(F.sum("count")).first()[0] or 0
    is_hot = (col("count") * hot_share_divisor > total) & (col("count") > 1)
    # Safe to collect: by definition there are fewer than hot_share_divisor hot keys.
    has_hot_key = col("key").isin(
        [key for key, _ in key_counts.filter(is_hot).collect()]
    )

    for num_splits in _SPLIT_COUNTS:
        salt = when(
            has_hot_key, pmod(xxhash64("partition_id", "msg_offset"), lit(num_splits))
        ).otherwise(0)
        salted = keyed.withColumn("piece", salt)
        split_sizes = materialize(salted.groupBy("key", "piece").count())
        if split_sizes.filter(is_hot).isEmpty():
            break
    assigned = lookup_join(
        salted,
        _assign_splits_to_partitions(split_sizes, num_partitions),
        ["key", "piece"],
    )
    return assigned.select(*messages.columns, col("target").cast("int"))


def build_placement_report(
    assigned: DataFrame,
    num_partitions: int = NUM_TARGET_PARTITIONS,
    hot_share_divisor: int = HOT_KEY_SHARE_DIVISOR,
) -> DataFrame:
    """Report the message count, hot-key flag and per-partition counts for each key of a rebalanced topic."""
    return assigned.groupBy(coalesce("msg_key", lit("")).alias("msg_key")).agg(
        count("*").alias("message_count"),
        (count("*") * hot_share_divisor > assigned.count()).alias("is_hot"),
        array(
            *(count_if(col("target") == target) for target in range(num_partitions))
        ).alias("target_counts"),
    )


def _assign_splits_to_partitions(
    split_sizes: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign each split a target partition by cumulative message count, ordered by hash bucket, key and salt."""
    split_sizes = split_sizes.withColumn(
        "section", pmod(F.hash("key", "piece"), lit(_NUM_HASH_BUCKETS))
    )
    bucket_sizes = dict(split_sizes.groupBy("section").sum("count").collect())
    running_totals = scan_in_order(
        split_sizes, ["section"], ["key", "piece"], end=running_sum("count")
    )
    start_offset = (
        _group_start_offset("section", bucket_sizes) + col("end") - col("count")
    )
    target = call_function(
        "div", start_offset * num_partitions, lit(max(1, sum(bucket_sizes.values())))
    )
    return materialize(running_totals.select("key", "piece", target.alias("target")))


def _group_start_offset(group_col: str, group_sizes: dict) -> Column:
    """Return the start offset of the row's group: the total size of all groups that sort before it."""
    groups = sorted(group_sizes)
    offsets = accumulate((group_sizes[group] for group in groups), initial=0)
    return coalesce(
        *(
            when(col(group_col) == group, offset)
            for group, offset in zip(groups, offsets)
        ),
        lit(0)
    )
