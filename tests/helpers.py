"""Helpers for building small test tables and comparing results."""

import json
import math
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2025, 2, 11, 23, 0, tzinfo=timezone.utc)
START_MS = int(START.timestamp()) * 1000

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_POSITION_FIELDS = [("partition_id", pa.int64()), ("msg_offset", pa.int64())]
SCHEMAS = {
    "feed_ticks": pa.schema(
        [
            ("tick_id", pa.int64()),
            ("symbol", pa.string()),
            ("price", pa.float64()),
            ("volume", pa.int32()),
            ("tick_time", _TIMESTAMP_TYPE),
            ("received_at", _TIMESTAMP_TYPE),
        ]
    ),
    "tick_messages": pa.schema(
        [
            *_POSITION_FIELDS,
            ("msg_key", pa.string()),
            ("msg_value", pa.binary()),
            ("arrived_at", _TIMESTAMP_TYPE),
        ]
    ),
    "trend_messages": pa.schema(
        [*_POSITION_FIELDS, ("msg_value", pa.binary()), ("arrived_at", _TIMESTAMP_TYPE)]
    ),
    "tick_returns": pa.schema(
        [("symbol", pa.string()), ("seq", pa.int64()), ("step_return", pa.float64())]
    ),
    "instruments": pa.schema(
        [
            ("symbol", pa.string()),
            ("opening_price", pa.float64()),
            ("sector_id", pa.int64()),
        ]
    ),
}

_id_counter = count(1)


def at(seconds):
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def end_ms(minute):
    """Return the end of the given minute after ``START`` (1-based), in epoch milliseconds."""
    return START_MS + 60_000 * minute


def make_tick(symbol, price, seconds, received=None, volume=100):
    """Build a ``feed_ticks`` row with an increasing ID. The receive time defaults to the event time."""
    return (
        next(_id_counter),
        symbol,
        price,
        volume,
        at(seconds),
        at(seconds if received is None else received),
    )


def make_payload(symbol="A", price=100.0, seconds=0, volume=10):
    timestamp = at(seconds).isoformat().replace("+00:00", "Z")
    return json.dumps(
        {"symbol": symbol, "price": price, "volume": volume, "timestamp": timestamp},
        separators=",:",
    )


def make_message(value, seconds=0, key="A", partition=0):
    """Build a row of the raw tick topic with an increasing offset."""
    return (
        partition,
        next(_id_counter),
        key,
        value.encode() if isinstance(value, str) else value,
        at(seconds),
    )


def make_arrow_table(name, rows):
    schema = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(data_dir, files=1, **tables):
    """Write all tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        path.mkdir(parents=True)
        for part in range(files):
            pq.write_table(
                make_arrow_table(name, tables.get(name, [])[part::files]),
                path / f"part-{part}.parquet",
            )
    return str(data_dir)


def read_table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
        return connection.sql(statement).to_arrow_table()


class FileStreamSource:
    """A Parquet streaming source that tests append rows to, one file at a time."""

    def __init__(self, spark, base_dir, name):
        self._name = name
        self._folder = Path(base_dir, f"{name}-inbox")
        self._folder.mkdir()
        self.rows = spark.readStream.schema(
            make_dataframe(spark, name, []).schema
        ).parquet(str(self._folder))

    def deliver(self, *rows):
        staging_path = self._folder / f"_{next(_id_counter)}.parquet"
        pq.write_table(make_arrow_table(self._name, rows), staging_path)
        staging_path.rename(staging_path.with_name(staging_path.name.lstrip("_")))


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = Path(checkpoint_dir, "commits")
    last_batch_id = max(
        int(entry.name) for entry in commits_dir.iterdir() if entry.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def records(rows):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return rows.toArrow().to_pylist()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual_df, expected, tolerance=1e-9):
    """Assert that a DataFrame equals the expected tuples, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(to_tuples(actual_df.toArrow()), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            _values_match(a, b, tolerance)
            for a, b in zip(row, expected_row, strict=True)
        ), f"got {row}, wanted {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, wanted {len(expected_rows)}"


def _values_match(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance / 1000) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row):
    value_reprs = [
        repr(value.astimezone(timezone.utc) if isinstance(value, datetime) else value)
        for value in row
    ]
    return [
        text for text, value in zip(value_reprs, row) if not isinstance(value, float)
    ], value_reprs
