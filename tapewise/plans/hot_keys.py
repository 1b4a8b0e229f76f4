"""Detect hot keys that have too many rows for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

# Cap the sample size because statistics derived from it are broadcast.
MAX_SAMPLE_ROWS = 65_535
# Below this input size, no key is worth splitting.
MIN_ROWS_TO_SPLIT = 10_000
_SAMPLES_PER_SHUFFLE_PARTITION = 64
# A key is hot when it would fill at least this fraction of an average shuffle partition.
_HOT_SHARE = 0.125


def sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column, count: int | None = None
) -> DataFrame | None:
    """Return each hot key with its ``_sampled`` row count and sample ``aggregates``, or None for small inputs.

    The sample affects only partitioning, never results. Collect or materialize it before use, because all stages
    and retried tasks must partition the data in the same way. Pass an approximate row ``count``, if known, to
    avoid an extra scan.
    """
    count = rows.count() if count is None else count
    if count < MIN_ROWS_TO_SPLIT:
        return None
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(
        _SAMPLES_PER_SHUFFLE_PARTITION * num_partitions, MAX_SAMPLE_ROWS // 2, count
    )
    return (
        rows.sample(sample_size / count, seed=0)
        .limit(MAX_SAMPLE_ROWS)
        .groupBy(*keys)
        .agg(F.count("*").alias("_sampled"), *aggregates)
        .filter(col("_sampled") >= _HOT_SHARE * sample_size / num_partitions)
    )
