"""Backfills, upserts and reconciliation for the stored trend history."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    max_by,
    pmod,
    struct,
    unix_millis,
    when,
)

from tapewise import schemas
from tapewise.functions.clock import HOUR, MINUTE, millis, to_utc_date, window_end_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_finite
from tapewise.operators.parsing import (
    filter_accepted,
    parse_tick_messages,
    parse_trend_messages,
    rejected,
)
from tapewise.operators.trends import (
    TREND_COLUMNS,
    WINDOW_KEY,
    price_total_aggs,
    reject_grouping_keys,
    with_trend,
)
from tapewise.plans.lineage import cached, materialize
from tapewise.sources.versioned_table import VersionedTable

# Message sort key: the highest value identifies the latest message.
MESSAGE_ORDER = ["arrived_at", "partition_id", "msg_offset"]

_HOURS_IN_A_YEAR = 366 * 24


def hour_partition() -> Column:
    """Return a trend's partition key for upsert tables: its epoch hour modulo the hours in a leap year.

    A batch touches only a few recent partitions, and outlier timestamps cannot create an unbounded number of them.
    """
    return (
        pmod(floor(col("window_end_ms") / millis(HOUR)), lit(_HOURS_IN_A_YEAR))
        .cast("int")
        .alias("slot")
    )


def dated_trend_table(path: str) -> VersionedTable:
    """Return the trend table rebuilt by ``backfill``, partitioned by trade date."""
    return VersionedTable(
        path, f"{schemas.TREND}, trade_date date, tick_count bigint", "trade_date"
    )


def quarantine_table(path: str) -> VersionedTable:
    """Return the quarantine table for messages rejected by batch jobs, partitioned by arrival date."""
    return VersionedTable(path, f"{schemas.REJECT}, arrival_date date", "arrival_date")


def history_table(path: str) -> VersionedTable:
    """Return the table maintained by ``merge_trends``, which tracks the first and last merge to write each row."""
    return VersionedTable(
        path,
        f"{schemas.TREND}, first_merge bigint, last_merge bigint, slot int",
        "slot",
    )


def with_arrival_date(messages: DataFrame) -> DataFrame:
    """Add the UTC ``arrival_date``."""
    return messages.withColumn("arrival_date", to_utc_date(unix_millis("arrived_at")))


def quarantine_rejects(messages: DataFrame, quarantine: VersionedTable) -> None:
    """Quarantine messages that are not valid ticks, overwriting the affected arrival date partitions."""
    parsed = parse_tick_messages(
        with_arrival_date(messages), "partition_id", "msg_offset", "arrival_date"
    )
    quarantine.replace(rejected(parsed))


def backfill(
    messages: DataFrame,
    trend_table: VersionedTable,
    quarantine: VersionedTable,
    window_size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> None:
    """Rebuild trends from raw messages by event time, overwriting the affected date partitions."""
    totals = (
        parse_tick_messages(
            with_arrival_date(messages), "partition_id", "msg_offset", "arrival_date"
        )
        .groupBy(
            "symbol",
            window_end_ms("tick_time", window_size).alias("window_end_ms"),
            *reject_grouping_keys(),
        )
        .agg(*price_total_aggs(), F.min("arrival_date").alias("arrival_date"))
    )
    with cached(totals):
        trade_date = to_utc_date(col("window_end_ms") - millis(window_size))
        trend_table.replace(
            with_trend(filter_accepted(totals), threshold).withColumn(
                "trade_date", trade_date
            )
        )
        quarantine.replace(rejected(totals))


def latest_trends(published: DataFrame) -> DataFrame:
    """Deduplicate to the latest row per symbol and window, summing ``message_count`` across duplicates."""
    latest = F.max(
        struct(*MESSAGE_ORDER, "average_price", "is_volatility_anomaly")
    ).alias("latest")
    deduplicated = published.groupBy(WINDOW_KEY).agg(
        latest, F.sum("message_count").alias("message_count")
    )
    return deduplicated.select(*WINDOW_KEY, "latest.*", "message_count")


def get_latest_published_trends(messages: DataFrame) -> DataFrame:
    """Return the latest valid trend per symbol and window from a result topic's messages."""
    valid_trends = filter_accepted(parse_trend_messages(messages, *MESSAGE_ORDER))
    return latest_trends(valid_trends.withColumn("message_count", lit(1))).select(
        TREND_COLUMNS
    )


def merge_trends(history: VersionedTable, trends: DataFrame, merge_id: int) -> None:
    """Upsert trends into the history table. The input must have one row per symbol and window.

    ``merge_id`` must be strictly increasing; retrying a completed merge is a no-op.
    """

    def merge(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return (
            existing.unionByName(incoming)
            .groupBy(*WINDOW_KEY, "slot")
            .agg(
                *(
                    max_by(name, "last_merge").alias(name)
                    for name in ("average_price", "is_volatility_anomaly")
                ),
                F.min("first_merge").alias("first_merge"),
                F.max("last_merge").alias("last_merge"),
            )
        )

    merge_id_col = lit(merge_id).cast("bigint")
    changes = trends.select(
        *TREND_COLUMNS,
        merge_id_col.alias("first_merge"),
        merge_id_col.alias("last_merge"),
        hour_partition(),
    )
    history.upsert(changes, merge, merge_id)


def merge_action(merge_id: int) -> Column:
    """Classify a history row as ``inserted``, ``updated`` or ``kept`` by the latest merge."""
    return (
        when(col("first_merge") == merge_id, "inserted")
        .when(col("last_merge") == merge_id, "updated")
        .otherwise("kept")
    )


def reconcile(
    published: DataFrame, recomputed: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Compare published and recomputed trends over the windows present in both."""

    def select_with_prefix(trends: DataFrame, prefix: str) -> DataFrame:
        price = col("average_price")
        anomaly_flag = col("is_volatility_anomaly")
        return trends.select(
            *WINDOW_KEY,
            price.alias(f"{prefix}_price"),
            anomaly_flag.alias(f"{prefix}_flag"),
        )

    published_price = col("published_price")
    recomputed_price = col("recomputed_price")
    joined = materialize(
        select_with_prefix(published, "published").join(
            select_with_prefix(recomputed, "recomputed"), WINDOW_KEY, "full"
        )
    )
    common_windows = (
        joined.groupBy("window_end_ms")
        .agg(least(count(published_price), count(recomputed_price)).alias("fewer"))
        .filter("fewer > 0")
    )
    status = (
        when(published_price.isNull(), "missing")
        .when(recomputed_price.isNull(), "unexpected")
        .when(col("published_flag") != col("recomputed_flag"), "flag_differs")
        .when(
            ~is_finite(published_price)
            | (
                F.abs(published_price - recomputed_price) > tolerance * recomputed_price
            ),
            "price_differs",
        )
        .otherwise("agrees")
    )
    comparable_trends = joined.join(common_windows, "window_end_ms", "left_semi")
    return comparable_trends.select(
        *WINDOW_KEY, published_price, recomputed_price, status.alias("status")
    )
