import math
import random
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, timestamp_seconds

from tapewise import schemas
from tapewise.functions.numbers import format_shortest_double
from tapewise.operators import encoding
from tapewise.queries.messages import tick_console_lines
from tapewise.queries.trends import trend_console_lines
from tests.brute_force import trends_by_receipt
from tests.helpers import assert_rows, make_dataframe, read_table, records, make_tick


def double_text(value):
    if not math.isfinite(value):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}[repr(value)]
    if value == 0 or 1e-3 <= abs(value) < 1e7:
        return repr(value)
    mantissa, exponent = f"{Decimal(repr(value)).normalize():E}".split("E")
    return f"{mantissa if '.' in mantissa else mantissa + '.0'}E{int(exponent)}"


def format_timestamp(ts):
    precision = (
        "microseconds"
        if ts.microsecond % 1000
        else "milliseconds" if ts.microsecond else "seconds"
    )
    return ts.isoformat(timespec=precision).replace("+00:00", "Z")


def test_doubles_use_shortest_string_representation(spark):
    rng = random.Random(1)
    values = [
        0.0,
        -0.0,
        42.0,
        0.001,
        2e-4,
        1e7,
        9999999.5,
        0.1 + 0.2,
        2e23,
        -1e23,
        2.0**62,
        math.nan,
        -math.inf,
    ]
    values += [math.exp(rng.uniform(-20, 35)) for _ in range(3000)]
    values += [
        float(f"{rng.randrange(1, 10**6)}e{rng.randrange(-300, 300)}")
        for _ in range(3000)
    ]
    values_df = spark.createDataFrame(list(enumerate(values)), "id int, value double")
    formatted_df = values_df.select("id", format_shortest_double(col("value")))
    assert_rows(formatted_df, list(enumerate(map(double_text, values))))


def test_tick_console_lines_match_expected_format(spark, awkward):
    expected = {
        (
            row["tick_id"],
            f"StockTick{{symbol='{row['symbol']}', price={double_text(row['price'])}, volume={row['volume']}, "
            f"timestamp={format_timestamp(row['tick_time'])}}}",
        )
        for row in read_table(awkward, "feed_ticks")
        if None not in row.values()
    }
    assert_rows(tick_console_lines(spark, awkward), expected)


def test_timestamps_are_encoded_as_utc_during_dst_gap(spark):
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 0, micros, timezone.utc)
        for micros in (0, 250_000, 250_100, 1)
    ]
    ticks_df = make_dataframe(
        spark, "feed_ticks", [(0, "A", 1.5, 7, ts, ts) for ts in timestamps]
    )
    expected = [
        (
            f'{{"symbol":"A","price":1.5,"volume":7,"timestamp":"{format_timestamp(ts)}"}}'.encode(),
        )
        for ts in timestamps
    ]
    assert_rows(encoding.tick_messages(ticks_df).select("msg_value"), expected)


def test_year_after_9999_is_reported_as_out_of_range(spark):
    ticks_df = make_dataframe(spark, "feed_ticks", [make_tick("A", 1.0, 0)]).withColumn(
        "tick_time", timestamp_seconds(lit(3e11))
    )
    assert_rows(
        ticks_df.select(encoding.encoding_error_reason()), [("year_out_of_range",)]
    )


def test_trend_console_lines_match_row_values(spark, awkward):
    lines_df = trend_console_lines(spark, awkward)
    ticks = [
        row
        for row in read_table(awkward, "feed_ticks")
        if row["price"] is not None and math.isfinite(row["price"])
    ]
    assert_rows(
        lines_df.drop("line"),
        trends_by_receipt(row for row in ticks if row["symbol"] is not None),
    )
    for row in records(lines_df):
        assert row["line"] == (
            f"AnalyzedTrend{{symbol='{row['symbol']}', averagePrice={double_text(row['average_price'])}, "
            f"isVolatilityAnomaly={str(row['is_volatility_anomaly']).lower()}, "
            f"windowEndTimestamp={row['window_end_ms']}}}"
        )


def test_trend_messages_have_null_key_and_quote_non_finite_averages(spark):
    trends_df = spark.createDataFrame(
        [("AAPL", 60000, 150.25, False), ("B", 0, math.nan, True)], schemas.TREND
    )
    assert_rows(
        encoding.trend_messages(trends_df),
        [
            (
                None,
                b'{"symbol":"AAPL","averagePrice":150.25,"isVolatilityAnomaly":false,"windowEndTimestamp":60000}',
            ),
            (
                None,
                b'{"symbol":"B","averagePrice":"NaN","isVolatilityAnomaly":true,"windowEndTimestamp":0}',
            ),
        ],
    )


def test_encoding_incomplete_trend_raises(spark):
    with pytest.raises(PySparkException, match="cannot encode an incomplete trend"):
        encoding.trend_messages(
            spark.createDataFrame([("A", 60000, None, False)], schemas.TREND)
        ).collect()
