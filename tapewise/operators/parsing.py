"""Parse raw messages into ticks and trends. Malformed payloads never raise an error."""

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, get, inline, lit, when

from tapewise.functions.columns import any_null, let, make_struct
from tapewise.functions.compact_json import (
    BIGINT_PATTERN,
    BOOLEAN_PATTERN,
    INT_PATTERN,
    NUMBER_PATTERN,
    STRING_PATTERN,
    split_compact_members,
    extract_member_values,
)
from tapewise.functions.json_tokens import (
    boolean_value,
    extract_field_tokens,
    is_nested,
    mark_json_strings,
    number_value,
    numeric_value,
    string_value,
    decode_utf8,
)
from tapewise.functions.timestamps import (
    PLAIN_INSTANT_PATTERN,
    offset_minutes,
    parse_instant,
)
from tapewise.operators.encoding import TICK_FIELDS, TREND_FIELDS

MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
WRONG_TYPE = "wrong_type"
TICK_REJECT_REASONS = (MALFORMED_JSON, MISSING_FIELD, BAD_TIMESTAMP)

# Field patterns for the compact JSON format that nearly all payloads use.
COMPACT_TICK_PATTERNS = dict(
    zip(
        TICK_FIELDS,
        (STRING_PATTERN, NUMBER_PATTERN, INT_PATTERN, f'"{PLAIN_INSTANT_PATTERN}"'),
        strict=True,
    )
)
COMPACT_TREND_PATTERNS = dict(
    zip(
        TREND_FIELDS,
        (STRING_PATTERN, NUMBER_PATTERN, BOOLEAN_PATTERN, BIGINT_PATTERN),
        strict=True,
    )
)

# JSON numbers cannot represent non-finite averages, so they are serialized as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")


def parse_tick_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each ``msg_value`` as a tick. Supports both batch and streaming DataFrames.

    The result has the ``keep`` columns, followed by ``symbol``, ``price``, ``volume``, ``tick_time`` and
    ``is_price_coerced``. Rejected messages have a ``reason`` and their ``payload`` as text instead.

    A message is rejected only for malformed JSON, a missing field or an invalid timestamp. Other type mismatches
    are coerced: a scalar symbol becomes a string and a nested one becomes empty; a price or volume that is neither
    a number nor a numeric string is 1 for ``true`` and otherwise 0; volumes are truncated, or 0 on 32-bit overflow.
    """
    ticks = _parse_records(messages, keep, _tick_parse_steps())
    value_cols = ("symbol", "price", "volume", "tick_time", "is_price_coerced")
    return _validate_records(
        ticks, keep, value_cols, when(col("tick_time").isNull(), BAD_TIMESTAMP)
    )


def parse_trend_messages(messages: DataFrame, *keep: str) -> DataFrame:
    """Parse each ``msg_value`` as a published trend. Type mismatches are rejected rather than coerced."""
    trends = _parse_records(messages, keep, _trend_parse_steps())
    value_cols = tuple(TREND_FIELDS.values())
    return _validate_records(
        trends, keep, value_cols, when(any_null(value_cols), WRONG_TYPE)
    )


def extract_prices_from_rejects(rejects: DataFrame, *keep: str) -> DataFrame:
    """Return each reject's ``keep`` columns with ``symbol`` and ``price``, coerced as for ticks or null if missing."""
    messages = rejects.withColumn("msg_value", col("payload").cast("binary"))
    return _parse_records(messages, keep, _tick_parse_steps()).select(
        *keep, "symbol", "price"
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that passed validation."""
    return parsed.filter(col("reason").isNull()).drop("reason", "payload")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the parsed messages that failed validation."""
    return parsed.filter(col("reason").isNotNull())


def payload_times(messages: DataFrame) -> DataFrame:
    """Extract string timestamps from payloads, along with the parsed time and UTC offset where valid."""
    keep = ("partition_id", "msg_offset")
    timestamp_text = col("timestamp_text")
    utc_offset = when(
        col("tick_time").isNotNull(), offset_minutes(timestamp_text)
    ).alias("offset_minutes")
    ticks = _parse_records(messages, keep, _tick_parse_steps())
    return ticks.filter(timestamp_text.isNotNull()).select(
        *keep, timestamp_text, "tick_time", utc_offset
    )


# Cached because building these expressions takes hundreds of JVM calls.
@cache
def _tick_parse_steps() -> dict[str, Column]:
    return _build_parse_steps(
        COMPACT_TICK_PATTERNS, _tick_from_texts, _tick_from_tokens
    )


@cache
def _trend_parse_steps() -> dict[str, Column]:
    return _build_parse_steps(
        COMPACT_TREND_PATTERNS, _trend_from_texts, _trend_from_tokens
    )


def _tick_from_texts(
    symbol: Column, price: Column, volume: Column, time: Column
) -> Column:
    return make_struct(
        lacks_field=lit(False),
        symbol=symbol,
        price=price.cast("double"),
        volume=volume.cast("int"),
        timestamp_text=time,
        tick_time=time.try_cast("timestamp"),
        is_price_coerced=lit(False),
    )


def _tick_from_tokens(
    symbol: Column, price: Column, volume: Column, time: Column
) -> Column:
    parsed_price = numeric_value(price)
    timestamp_text = string_value(time)
    return make_struct(
        lacks_field=any_null([symbol, price, volume, time]),
        symbol=coalesce(string_value(symbol), when(is_nested(symbol), ""), symbol),
        price=coalesce(parsed_price, (price == "true").cast("double")),
        volume=coalesce(
            numeric_value(volume).try_cast("int"), (volume == "true").cast("int")
        ),
        timestamp_text=timestamp_text,
        tick_time=let(timestamp_text, parse_instant),
        is_price_coerced=parsed_price.isNull(),
    )


def _trend_from_texts(
    symbol: Column, mean: Column, flag: Column, end: Column
) -> Column:
    return make_struct(
        lacks_field=lit(False),
        symbol=symbol,
        average_price=mean.cast("double"),
        is_volatility_anomaly=flag == "true",
        window_end_ms=end.cast("bigint"),
    )


def _trend_from_tokens(
    symbol: Column, mean: Column, flag: Column, end: Column
) -> Column:
    mean_text = string_value(mean)
    return make_struct(
        lacks_field=any_null([symbol, mean, flag, end]),
        symbol=string_value(symbol),
        average_price=coalesce(
            number_value(mean),
            when(mean_text.isin(*_NON_FINITE), mean_text.cast("double")),
        ),
        is_volatility_anomaly=boolean_value(flag),
        window_end_ms=end.try_cast("bigint"),
    )


def _build_parse_steps(
    patterns: Mapping[str, str],
    from_texts: Callable[..., Column],
    from_tokens: Callable[..., Column],
) -> dict[str, Column]:
    """Build the column expressions that, applied in order, parse a payload into a record.

    Compact payloads take the fast path, so the fallback JSON parser and its downstream steps receive only null.
    """
    payload, members, fast_path_record, tokens = map(
        col, ("msg_value", "_members", "_shortcut", "_tokens")
    )
    fallback_record = from_tokens(
        *(get(tokens, index) for index in range(len(patterns)))
    )
    return {
        "_members": split_compact_members(payload, patterns),
        "_shortcut": when(
            members.isNotNull(), from_texts(*extract_member_values(members, patterns))
        ),
        "_marked": when(fast_path_record.isNull(), mark_json_strings(payload)),
        "_tokens": extract_field_tokens(col("_marked"), list(patterns)),
        "_record": coalesce(
            fast_path_record, when(tokens.isNotNull(), fallback_record)
        ),
    }


def _parse_records(
    messages: DataFrame, keep: tuple[str, ...], steps: Mapping[str, Column]
) -> DataFrame:
    for name, column in steps.items():
        messages = messages.withColumn(name, column)
    # The generator blocks predicate pushdown, which would copy the whole parse into every downstream filter.
    return messages.select(
        *dict.fromkeys([*keep, "msg_value"]), inline(array("_record"))
    )


def _validate_records(
    records: DataFrame,
    keep: tuple[str, ...],
    value_cols: tuple[str, ...],
    invalid_value_reason: Column,
) -> DataFrame:
    """Populate the value columns only for accepted messages, and ``payload`` and ``reason`` only for rejected ones."""
    lacks_field = col("lacks_field")
    reason = (
        when(lacks_field.isNull(), MALFORMED_JSON)
        .when(lacks_field, MISSING_FIELD)
        .otherwise(invalid_value_reason)
    )
    return records.select(
        *keep,
        *(when(reason.isNull(), col(name)).alias(name) for name in value_cols),
        when(reason.isNotNull(), decode_utf8(col("msg_value"))).alias("payload"),
        reason.alias("reason"),
    )
