"""Deterministic hash-based sampling and fold assignment, independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, lit, pmod, xxhash64

_NUM_HASH_BUCKETS = 2**53
# Oversample slightly so the result is unlikely to have fewer rows than requested.
_SURPLUS_SHARE, _SURPLUS_ROWS = 1.1, 50


def bounded_sample(
    df: DataFrame, key: Column | str, max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``max_rows`` rows from across a DataFrame by hashing ``key``.

    Nearly all other rows are filtered out before the shuffle. ``row_count`` is the approximate input size, if known.
    """
    row_count = df.count() if row_count is None else row_count
    fraction = min(1.0, (_SURPLUS_SHARE * max_rows + _SURPLUS_ROWS) / max(row_count, 1))
    bucket = pmod(xxhash64(key), lit(_NUM_HASH_BUCKETS))
    return (
        df.filter(bucket < int(fraction * _NUM_HASH_BUCKETS))
        .orderBy(bucket)
        .limit(max_rows)
    )


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Return a zero-based fold index: the CRC-32 of the key as a string, modulo ``num_folds``. Null keys give null."""
    return crc32(col(key_col).cast("string").cast("binary")) % num_folds
