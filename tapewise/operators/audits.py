"""Feed and topic health audits: data quality, schema drift, offset gaps, ordering, load and latency."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    col,
    count,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    struct,
    try_subtract,
    unix_micros,
    unix_millis,
    when,
    xxhash64,
    zeroifnull,
)

from tapewise.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    SECOND,
    gcd_window_size,
    enclosing_window_end_ms,
    to_micros,
    millis,
    window_end_ms,
)
from tapewise.functions.columns import make_struct
from tapewise.functions.compact_json import is_compact
from tapewise.functions.json_tokens import infer_field_types
from tapewise.operators.parsing import (
    COMPACT_TICK_PATTERNS,
    TICK_REJECT_REASONS,
    filter_accepted,
    parse_tick_messages,
    parse_trend_messages,
)
from tapewise.operators.ticks import TICK_DEDUP_KEY, latency_us
from tapewise.plans.lineage import materialize
from tapewise.plans.ordered_scan import Lag, scan_in_order

# Expected JSON type of each tick field.
EXPECTED_FIELD_TYPES = {
    "symbol": "string",
    "price": "number",
    "volume": "number",
    "timestamp": "string",
}

# HyperLogLog sketches with 2^14 buckets estimate distinct counts with a standard error below 1%.
_SKETCH_BITS = 14


def summarize_quality_by_minute(messages: DataFrame) -> DataFrame:
    """Count accepted messages, rejections by reason and coerced prices per arrival minute."""
    return (
        parse_tick_messages(messages, "arrived_at")
        .groupBy(window_end_ms("arrived_at").alias("window_end_ms"))
        .agg(
            count("*").alias("message_count"),
            count_if(col("reason").isNull()).alias("accepted_count"),
            *(
                count_if(col("reason") == reason).alias(f"{reason}_count")
                for reason in TICK_REJECT_REASONS
            ),
            count_if("is_price_coerced").alias("coerced_price_count"),
        )
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Return each top-level field name and JSON type in the payloads, with its count and first and last seen times."""
    expected_fields = array(
        *(
            make_struct(field_name=lit(name), json_type=lit(json_type))
            for name, json_type in EXPECTED_FIELD_TYPES.items()
        )
    )
    payload = col("msg_value")
    observed_fields = when(
        is_compact(payload, COMPACT_TICK_PATTERNS), expected_fields
    ).otherwise(infer_field_types(payload))
    return (
        messages.select("arrived_at", inline(observed_fields))
        .groupBy("field_name", "json_type")
        .agg(
            count("*").alias("message_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "is_expected",
            array_contains(expected_fields, struct("field_name", "json_type")),
        )
    )


def find_offset_gaps(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Return the missing offset ranges between stored messages in each topic partition."""
    offsets = reduce(
        DataFrame.unionByName,
        (
            messages.select(
                lit(topic).alias("topic"), "partition_id", "msg_offset", "arrived_at"
            )
            for topic, messages in topics.items()
        ),
    )
    lagged_offsets = scan_in_order(
        offsets,
        ["topic", "partition_id"],
        ["msg_offset"],
        previous_offset=Lag("msg_offset"),
        arrived_before=Lag("arrived_at"),
    )
    previous_offset = col("previous_offset")
    current_offset = col("msg_offset")
    return lagged_offsets.filter(current_offset > previous_offset + 1).select(
        "topic",
        "partition_id",
        (previous_offset + 1).alias("first_missing"),
        (current_offset - 1).alias("last_missing"),
        (current_offset - previous_offset - 1).alias("missing_count"),
        "arrived_before",
        col("arrived_at").alias("arrived_after"),
    )


def audit_symbol_ordering(messages: DataFrame) -> DataFrame:
    """Count partitions, message key mismatches and out-of-order ticks per payload symbol."""
    ticks = filter_accepted(
        parse_tick_messages(messages, "partition_id", "msg_offset", "msg_key")
    )
    has_wrong_key = ~col("msg_key").eqNullSafe(col("symbol"))
    ticks = materialize(
        ticks.select(
            "symbol",
            "partition_id",
            "msg_offset",
            "tick_time",
            has_wrong_key.alias("wrong"),
        )
    )
    return (
        scan_in_order(
            ticks,
            ["symbol", "partition_id"],
            ["msg_offset"],
            previous_time=Lag("tick_time"),
        )
        .groupBy("symbol")
        .agg(
            count("*").alias("tick_count"),
            count_if(col("previous_time").isNull()).alias("partition_count"),
            count_if("wrong").alias("wrong_key_count"),
            count_if(col("tick_time") < col("previous_time")).alias(
                "out_of_order_count"
            ),
        )
    )


def summarize_partition_load(messages: DataFrame) -> DataFrame:
    """Return the message count, payload bytes, load share and most frequent key per partition and arrival minute."""
    top_key = F.min(
        when(
            col("msg_key").isNotNull(),
            struct((-col("messages")).alias("negated"), "msg_key"),
        )
    )
    minute_total = F.sum("message_count").over(Window.partitionBy("window_end_ms"))
    return (
        messages.groupBy(
            window_end_ms("arrived_at").alias("window_end_ms"),
            "partition_id",
            "msg_key",
        )
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("bytes"),
        )
        .groupBy("window_end_ms", "partition_id")
        .agg(
            F.sum("messages").alias("message_count"),
            F.sum("bytes").alias("payload_bytes"),
            top_key.alias("top"),
        )
        .select(
            "partition_id",
            "window_end_ms",
            "message_count",
            "payload_bytes",
            (col("message_count") / minute_total).alias("load_share"),
            col("top.msg_key").alias("top_key"),
            zeroifnull(-col("top.negated")).alias("top_key_count"),
        )
    )


def measure_throughput_and_latency(ticks: DataFrame) -> DataFrame:
    """Return the tick count, peak ticks per second and latency distribution per minute of ``received_at``."""
    latency = latency_us()
    latency_buckets = {
        "early_count": latency < 0,
        "sub_second_count": (latency >= 0) & (latency < to_micros(SECOND)),
        "delayed_count": (latency >= to_micros(SECOND)) & (latency < to_micros(MINUTE)),
        "late_count": latency >= to_micros(MINUTE),
        "untimed_count": latency.isNull(),
    }
    return (
        ticks.groupBy(window_end_ms("received_at", SECOND).alias("second_end_ms"))
        .agg(
            count("*").alias("ticks"),
            *(
                count_if(condition).alias(name)
                for name, condition in latency_buckets.items()
            ),
            F.max(latency).alias("max_lag_us"),
        )
        .groupBy(
            enclosing_window_end_ms(col("second_end_ms"), millis(MINUTE)).alias(
                "window_end_ms"
            )
        )
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.max("ticks").alias("peak_per_second"),
            *(F.sum(name).alias(name) for name in latency_buckets),
            F.max("max_lag_us").alias("max_lag_us"),
        )
    )


def measure_publication_delays(
    messages: DataFrame, target_delay: timedelta = SECOND
) -> DataFrame:
    """Measure the delay from window end to each trend's first publication, and count on-time trends per window."""
    # The window end is an arbitrary producer-supplied value, so the subtraction can overflow 64 bits.
    delay = try_subtract(unix_millis(F.min("arrived_at")), col("window_end_ms"))
    return (
        filter_accepted(parse_trend_messages(messages, "arrived_at"))
        .groupBy("window_end_ms", "symbol")
        .agg(delay.alias("delay_ms"), count("*").alias("messages"))
        .groupBy("window_end_ms")
        .agg(
            count("*").alias("trend_count"),
            count_if(col("delay_ms") < millis(target_delay)).alias("prompt_count"),
            count_if(col("messages") > 1).alias("resent_count"),
            avg("delay_ms").alias("mean_delay_ms"),
            F.max("delay_ms").alias("max_delay_ms"),
        )
    )


def sweep_dedup_horizons(
    ticks: DataFrame, horizon_seconds: Sequence[int] = (0, 1, 5, 30, 60, 300, 600, 3600)
) -> DataFrame:
    """For each deduplication horizon, count duplicated ticks and those whose receive times span more than it."""
    received_us = unix_micros("received_at")
    duplicates = (
        ticks.groupBy(TICK_DEDUP_KEY)
        .agg(
            count("*").alias("copies"),
            (F.max(received_us) - F.min(received_us)).alias("span_us"),
        )
        .filter(col("copies") > 1)
    )
    horizon_aggs = (
        make_struct(
            horizon_seconds=lit(seconds),
            repeated_ticks=count("*"),
            missed_ticks=count_if(col("span_us") > to_micros(seconds * SECOND)),
        )
        for seconds in horizon_seconds
    )
    return duplicates.agg(array(*horizon_aggs).alias("horizons")).select(
        inline("horizons")
    )


def estimate_distinct_keys(
    messages: DataFrame, window_sizes: Sequence[timedelta] = (MINUTE, HOUR, DAY)
) -> DataFrame:
    """Estimate distinct keys per arrival window by merging HyperLogLog sketches built at the finest granularity."""
    sizes_ms = [millis(size) for size in window_sizes]
    # Hash the keys first: sketches ignore empty strings, but an empty key must still be counted.
    sketch = hll_sketch_agg(xxhash64("msg_key"), _SKETCH_BITS)
    return (
        messages.filter(col("msg_key").isNotNull())
        .groupBy(
            window_end_ms("arrived_at", gcd_window_size(window_sizes)).alias("end_ms")
        )
        .agg(count("*").alias("messages"), sketch.alias("sketch"))
        .withColumn("size_ms", explode(lit(sizes_ms)))
        .groupBy(
            (col("size_ms") / millis(MINUTE)).cast("int").alias("window_minutes"),
            enclosing_window_end_ms(col("end_ms"), col("size_ms")).alias(
                "window_end_ms"
            ),
        )
        .agg(
            F.sum("messages").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("active_symbols"),
        )
    )


def find_hot_keys(messages: DataFrame, min_percent: float = 1) -> DataFrame:
    """Return the keys that account for at least ``min_percent`` of an hour's keyed messages.

    Counts are exact. Map-side partial aggregation reduces the data enough that a sketch is unnecessary.
    """
    key_counts = (
        messages.filter(col("msg_key").isNotNull() & col("arrived_at").isNotNull())
        .groupBy(window_end_ms("arrived_at", HOUR).alias("hour_end_ms"), "msg_key")
        .agg(count("*").alias("estimated_count"))
    )
    hourly_totals = key_counts.groupBy("hour_end_ms").agg(
        F.sum("estimated_count").alias("hour_messages")
    )
    return (
        key_counts.join(hourly_totals, "hour_end_ms")
        .filter(col("estimated_count") * 100 >= col("hour_messages") * min_percent)
        .select("hour_end_ms", "msg_key", "hour_messages", "estimated_count")
    )
