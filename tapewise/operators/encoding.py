"""Serialization of ticks and trends to JSON messages and human-readable console lines."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_extract,
    struct,
    to_json,
    when,
)

from tapewise.functions.columns import any_null
from tapewise.functions.numbers import format_shortest_double
from tapewise.functions.prices import is_finite
from tapewise.functions.timestamps import has_four_digit_year, format_instant

# Wire formats: JSON field names mapped to their source columns, in serialization order.
TICK_FIELDS = {
    "symbol": "symbol",
    "price": "price",
    "volume": "volume",
    "timestamp": "tick_time",
}
TREND_FIELDS = {
    "symbol": "symbol",
    "averagePrice": "average_price",
    "isVolatilityAnomaly": "is_volatility_anomaly",
    "windowEndTimestamp": "window_end_ms",
}

# Console output formats.
TICK_LINE_TEMPLATE = "StockTick{symbol='%s', price=%s, volume=%s, timestamp=%s}"
TREND_LINE_TEMPLATE = "AnalyzedTrend{symbol='%s', averagePrice=%s, isVolatilityAnomaly=%s, windowEndTimestamp=%s}"


def encoding_error_reason() -> Column:
    """Return the reason a tick cannot be encoded as JSON, or null if it can."""
    return (
        when(any_null(TICK_FIELDS.values()), "null_field")
        .when(~is_finite(col("price")), "non_finite_price")
        .when(~has_four_digit_year(col("tick_time")), "year_out_of_range")
    )


def tick_messages(ticks: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Encode ticks as JSON keyed by symbol, keeping ``passthrough_cols``. Ticks must have no encoding errors."""
    fields = {name: col(column) for name, column in TICK_FIELDS.items()}
    fields["timestamp"] = format_instant(fields["timestamp"])
    return ticks.select(
        col("symbol").alias("msg_key"),
        _encode_json(fields).alias("msg_value"),
        *passthrough_cols,
    )


def trend_messages(trends: DataFrame) -> DataFrame:
    """Encode trends as JSON messages with a null key. A trend with any null field fails the job."""
    payload = _encode_json({name: col(column) for name, column in TREND_FIELDS.items()})
    encoding_error = raise_error(
        concat(lit("cannot encode an incomplete trend: "), payload.cast("string"))
    )
    return trends.select(
        lit(None).cast("string").alias("msg_key"),
        when(any_null(TREND_FIELDS.values()), encoding_error)
        .otherwise(payload)
        .alias("msg_value"),
    )


@cache
def tick_line() -> Column:
    """Format a tick as a console line."""
    values = (
        col("symbol"),
        format_shortest_double(col("price")),
        col("volume"),
        format_instant(col("tick_time")),
    )
    return _format_template(TICK_LINE_TEMPLATE, *values)


@cache
def trend_line() -> Column:
    """Format a trend as a console line."""
    symbol, average_price, anomaly_flag, window_end = map(col, TREND_FIELDS.values())
    return _format_template(
        TREND_LINE_TEMPLATE,
        symbol,
        format_shortest_double(average_price),
        anomaly_flag,
        window_end,
    )


def parse_trend_line(line: Column) -> list[Column]:
    """Parse a console line into trend columns."""
    literal_parts = (rf"\Q{part}\E" for part in TREND_LINE_TEMPLATE.split("%s"))
    pattern = r"(?s)\A{}(.*){}([^,]*){}([^,]*){}([^,]*){}\z".format(*literal_parts)
    symbol, average_price, anomaly_flag, window_end = (
        regexp_extract(line, pattern, group) for group in (1, 2, 3, 4)
    )
    return [
        symbol.alias("symbol"),
        window_end.cast("bigint").alias("window_end_ms"),
        average_price.cast("double").alias("average_price"),
        anomaly_flag.cast("boolean").alias("is_volatility_anomaly"),
    ]


def _encode_json(fields: dict[str, Column]) -> Column:
    return to_json(struct(*(value.alias(name) for name, value in fields.items()))).cast(
        "binary"
    )


def _format_template(template: str, *values: Column) -> Column:
    """Like ``format_string``, but without parsing the template again for every row."""
    prefix, *literal_parts = template.split("%s")
    parts = (
        part
        for value, text in zip(values, literal_parts, strict=True)
        for part in (value.cast("string"), lit(text))
    )
    return concat(lit(prefix), *parts)
