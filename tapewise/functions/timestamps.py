"""Parse and format ISO-8601 timestamps."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    lpad,
    overlay,
    pmod,
    replace,
    right,
    substring,
    substring_index,
    timestamp_add,
    unix_micros,
    unix_seconds,
    when,
)

# Accepted format: date, "T", time with optional seconds and fraction, zone offset, optional region name.
# Spark's cast validates each field's range, but on its own would also accept bare dates and times without a zone.
_DATE_HOUR_MINUTE_PATTERN = r"\d\d\d\d-\d\d-\d\dT\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d{1,9}+)?+"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_REGION_PATTERN = r"\[[^\]]++\]"
_ZONED_INSTANT_PATTERN = rf"\A{_DATE_HOUR_MINUTE_PATTERN}(?:{_SECONDS_PATTERN})?+{_OFFSET_PATTERN}(?:{_REGION_PATTERN})?+\z"

# The subset of accepted timestamps that Spark can cast directly.
PLAIN_INSTANT_PATTERN = _DATE_HOUR_MINUTE_PATTERN + _SECONDS_PATTERN + _OFFSET_PATTERN

_SECONDS_POSITION = len("yyyy-MM-ddTHH:mm") + 1

# Epoch seconds of 0000-01-01T00:00:00Z and 9999-12-31T23:59:59Z.
_FOUR_DIGIT_YEARS = (-62_167_219_200, 253_402_300_799)


def parse_instant(text: Column) -> Column:
    """Parse a timestamp string with a zone offset, truncating to microseconds. Return null for invalid input."""
    without_region = _strip_region(text)
    has_seconds = substring(text, _SECONDS_POSITION, 1) == ":"
    normalized = when(has_seconds, without_region).otherwise(
        overlay(without_region, lit(":00"), _SECONDS_POSITION, 0)
    )
    return when(text.rlike(_ZONED_INSTANT_PATTERN), normalized.try_cast("timestamp"))


def offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset, in minutes, of a string that ``parse_instant`` accepts."""
    offset = right(_strip_region(text), lit(len("+HH:MM")))
    minutes = substring(offset, 2, 2).try_cast("int") * 60 + substring(
        offset, 5, 2
    ).try_cast("int")
    return (
        when(offset.endswith("Z"), 0)
        .when(offset.startswith("-"), -minutes)
        .otherwise(minutes)
    )


def has_four_digit_year(timestamp: Column) -> Column:
    """Return whether the timestamp is within the year range of RFC 3339, 0000 to 9999."""
    return unix_seconds(timestamp).between(*_FOUR_DIGIT_YEARS)


def format_instant(timestamp: Column) -> Column:
    """Format a timestamp as RFC 3339 in UTC, with zero, three or six fractional digits as needed."""
    micros = pmod(unix_micros(timestamp), lit(1_000_000))
    utc_second = timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction_width = (
        when(micros == 0, 0)
        .when(micros % 1000 == 0, len(".SSS"))
        .otherwise(len(".SSSSSS"))
    )
    return concat(
        replace(utc_second.cast("string"), lit(" "), lit("T")),
        left(concat(lit("."), lpad(micros.cast("string"), 6, "0")), fraction_width),
        lit("Z"),
    )


def _strip_region(text: Column) -> Column:
    return substring_index(text, "[", 1)
