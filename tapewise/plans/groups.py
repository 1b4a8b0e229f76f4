"""Apply NumPy functions to groups of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

Columns = dict[str, np.ndarray]
GroupFunction = Callable[[tuple, Columns], Iterable[tuple]]

# Maximum number of ticks that a task holds in memory for one group.
MAX_GROUP_ROWS = 250_000
_OUTPUT_BATCH_ROWS = 10_000


def split_by_group_size(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the rows in groups of at most ``max_rows`` rows, and the rows in larger groups (None if there are none)."""
    oversized_keys = materialize(
        rows.groupBy(*keys).count().where(col("count") > max_rows).select(*keys)
    )
    if oversized_keys.isEmpty():
        return rows, None
    return lookup_join(rows, oversized_keys, keys, "left_anti"), lookup_join(
        rows, oversized_keys, keys, "left_semi"
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    func: GroupFunction,
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Call ``func(key, columns)`` on each group, sorted by ``order``, and return the rows that it yields.

    Keys must not be null, and the caller must ensure that every group fits in memory. Unlike ``applyInPandas``,
    this sends many groups in each Arrow batch, which reduces overhead when most groups are small.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for key, columns in _iter_groups(batches, keys)
            for row in func(key, columns)
        )
        while chunk := list(islice(results, _OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(
                [list(column) for column in zip(*chunk, strict=True)],
                schema=arrow_schema,
            )

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, Columns]]:
    key_slices = (
        key_slice
        for batch in batches
        if batch.num_rows
        for key_slice in _split_batch_by_key(batch, keys)
    )
    for key, group in groupby(key_slices, key=itemgetter(0)):
        arrays, *rest = (columns for _, columns in group)
        if rest:
            arrays = {
                name: np.concatenate([values, *(part[name] for part in rest)])
                for name, values in arrays.items()
            }
        yield key, arrays


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: Sequence[str]
) -> Iterator[tuple[tuple, Columns]]:
    """Split a sorted batch into contiguous slices, one per key."""
    is_start = np.arange(batch.num_rows) == 0
    for name in keys:
        is_start[1:] |= pc.not_equal(batch[name][1:], batch[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    start_indices = np.flatnonzero(is_start)
    key_values = zip(*(batch[name].take(start_indices).to_pylist() for name in keys))
    columns = {
        name: batch[name].to_numpy(zero_copy_only=False)
        for name in batch.schema.names
        if name not in keys
    }
    for key, (start, stop) in zip(
        key_values, pairwise([*start_indices.tolist(), batch.num_rows])
    ):
        yield key, {name: values[start:stop] for name, values in columns.items()}
