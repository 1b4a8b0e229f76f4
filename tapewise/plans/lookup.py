"""Many-to-one joins that handle skewed join keys.

Adaptive query execution (AQE) also splits skewed joins, but not inside a cached plan, when a downstream operator
reuses the join's partitioning, or when the skewed rows compress well.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from tapewise.plans.hot_keys import sample_hot_keys
from tapewise.plans.lineage import materialize

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 16 * 2**20


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup_df``, which should be materialized or cached. Supports inner, left, semi and anti joins.

    Small lookup tables are broadcast. Otherwise, hot keys are salted and their lookup rows are replicated once
    per salt value.
    """
    if _fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), list(join_keys), how)
    hot_keys = sample_hot_keys(rows, join_keys)
    if hot_keys is None or (hot_keys := materialize(hot_keys)).isEmpty():
        return rows.join(lookup_df, list(join_keys), how)

    sample_counts = broadcast(hot_keys)
    num_salts = coalesce("_sampled", lit(1))
    # Hashing the partition ID spreads duplicate rows across salts. Unlike a random salt, it is stable on task retry.
    salt = pmod(xxhash64(spark_partition_id(), *rows.columns), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    salted = rows.join(sample_counts, list(join_keys), "left").select(
        *rows.columns, salt.alias("_piece")
    )
    replicated = lookup_df.join(sample_counts, list(join_keys), "left").select(
        *lookup_df.columns, all_salts.alias("_piece")
    )
    return salted.join(replicated, [*join_keys, "_piece"], how).drop("_piece")


def _fits_broadcast(df: DataFrame) -> bool:
    non_numeric_cols = (
        df[field.name].cast("string")
        for field in df.schema
        if not isinstance(field.dataType, NumericType)
    )
    row_bytes = 8 * len(df.columns) + octet_length(concat_ws("", *non_numeric_cols))
    row_count, total_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES
