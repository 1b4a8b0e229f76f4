"""Explicit schemas for the records exchanged between jobs. Schema inference is never used."""

FEED_TICK = "tick_id bigint, symbol string, price double, volume int, tick_time timestamp, received_at timestamp"
MESSAGE = "partition_id bigint, msg_offset bigint, msg_key string, msg_value binary, arrived_at timestamp"
KEYLESS_MESSAGE = (
    "partition_id bigint, msg_offset bigint, msg_value binary, arrived_at timestamp"
)
PARSED_TICK = "partition_id bigint, msg_offset bigint, symbol string, price double, volume int, tick_time timestamp"
REJECT = "partition_id bigint, msg_offset bigint, payload string, reason string"
TIMED_REJECT = "partition_id bigint, msg_offset bigint, arrived_at timestamp, payload string, reason string"
TREND = "symbol string, window_end_ms bigint, average_price double, is_volatility_anomaly boolean"
WINDOW_TOTALS = "symbol string, window_end_ms bigint, tick_count bigint, price_sum double, min_price double, max_price double"
WINDOW_STATS = f"{WINDOW_TOTALS}, average_price double, volatility double, is_volatility_anomaly boolean"
STEP_RETURN = "symbol string, seq bigint, step_return double"
INSTRUMENT = "symbol string, opening_price double, sector_id bigint"


def names(schema: str) -> list[str]:
    """Return the column names of one of the flat DDL schemas above, in order."""
    return [column.split()[0] for column in schema.split(",")]
