"""Skew-resistant running aggregates and lags.

``Window.partitionBy(key).orderBy(...)`` sorts all rows of a key in one task, and a single index fund can account
for a third of a market. This module splits hot keys into contiguous segments at sampled boundary rows and runs
the window per segment. The lag of a segment's first row comes from the preceding boundary row. The carry-in of a
running aggregate comes from a window over the small set of segment totals. Sampling only determines the
boundaries, so results are exact for any sample.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    product,
    rank,
    sort_array,
    struct,
    when,
)

from tapewise.plans.hot_keys import sample_hot_keys


@dataclass(frozen=True)
class Lag:
    """The previous row's value of a non-null column, or null for the first row of a key."""

    column: str


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over the current row and all preceding rows (following rows if ``backward``).

    ``combine`` merges the partial aggregates of two row ranges; its first argument may be null.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    backward: bool = False
    ignores_repeats: bool = False


def running_sum(value: Column | str, backward: bool = False) -> RunningAggregate:
    """Define a cumulative sum of a non-null value."""
    return RunningAggregate(value, F.sum, lambda acc, x: coalesce(acc + x, x), backward)


def row_number() -> RunningAggregate:
    """Define a 1-based, 64-bit row number within each key."""
    return running_sum(lit(1))


def running_product(value: Column | str) -> RunningAggregate:
    """Define a cumulative product of a non-null value. Once the product reaches zero, it stays zero."""
    return RunningAggregate(
        value, product, lambda acc, x: coalesce(when(acc == 0, 0.0), acc * x, x)
    )


def running_min(value: Column | str, backward: bool = False) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, least, backward, ignores_repeats=True)


def running_max(value: Column | str, backward: bool = False) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, greatest, backward, ignores_repeats=True)


def scan_in_order(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    distinct: bool = False,
    count: int | None = None,
    **specs: RunningAggregate | Lag,
) -> DataFrame:
    """Add one column per lag or running aggregate in ``specs``, computed per key in ascending ``order``.

    Key and order columns must not be null. Rows that tie on both must be exact duplicates, which ``distinct``
    deduplicates. ``rows`` is evaluated several times, so materialize it first if it is expensive, and pass its
    approximate ``count`` if known.
    """
    lags = {name: spec for name, spec in specs.items() if isinstance(spec, Lag)}
    running_aggs = {
        name: spec for name, spec in specs.items() if isinstance(spec, RunningAggregate)
    }
    segment_keys = [*keys, "_segment"]

    boundaries = _sample_boundaries(rows, keys, order, lags, count)
    if (
        distinct
        and boundaries
        and sum(boundaries["_sampled"].to_pylist()) > sum(map(len, boundaries["_cuts"]))
    ):
        # Duplicates always share a segment. A row sampled twice may be heavily duplicated, so deduplicate up front.
        rows, distinct = rows.distinct(), False
    segmented_df = _with_segments(rows, keys, order, lags, boundaries)

    result_df = (
        _drop_adjacent_duplicates(segmented_df, segment_keys, order)
        if distinct
        else segmented_df
    )
    result_df = result_df.withColumns(
        {
            name: coalesce(
                lag(spec.column).over(_ordered_window(segment_keys, order)), name
            )
            for name, spec in lags.items()
        }
        | {
            name: _aggregate_over_window(
                spec, spec.value, segment_keys, order, Window.currentRow
            )
            for name, spec in running_aggs.items()
        }
    )
    if boundaries and running_aggs:
        carry_in_df = _compute_segment_carry_in(
            segmented_df.filter("_is_cut"), keys, running_aggs, distinct
        )
        result_df = result_df.join(
            broadcast(carry_in_df), segment_keys, "left"
        ).withColumns(
            {
                name: spec.combine(col(f"_carried_{name}"), col(name))
                for name, spec in running_aggs.items()
            }
        )
    return result_df.select(*rows.columns, *specs)


def _ordered_window(
    partition_cols: Sequence[str], order: Sequence[str], backward: bool = False
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(
        *map(desc if backward else asc, order)
    )


def _aggregate_over_window(
    spec: RunningAggregate,
    value: Column | str,
    partition_cols: Sequence[str],
    order: Sequence[str],
    frame_end: int,
) -> Column:
    frame = _ordered_window(partition_cols, order, spec.backward).rowsBetween(
        Window.unboundedPreceding, frame_end
    )
    return spec.aggregate(value).over(frame)


def _drop_adjacent_duplicates(
    rows: DataFrame, segment_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate each segment, reusing the sort that the window functions already require."""
    window = _ordered_window(segment_keys, order)
    return rows.withColumn(
        "_is_first", F.row_number().over(window) == rank().over(window)
    ).filter("_is_first")


def _sample_boundaries(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lags: Mapping[str, Lag],
    count: int | None,
) -> pa.Table | None:
    """Sample sorted boundary rows for each hot key, including the lag values needed by the next segment."""
    lag_cols = (col(spec.column).alias(name) for name, spec in lags.items())
    boundary = struct(struct(*order).alias("_position"), *lag_cols)
    hot_keys_df = sample_hot_keys(
        rows, keys, sort_array(collect_set(boundary)).alias("_cuts"), count=count
    )
    return None if hot_keys_df is None else hot_keys_df.toArrow()


def _with_segments(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lags: Mapping[str, Lag],
    boundaries: pa.Table | None,
) -> DataFrame:
    """Add ``_segment`` (the number of preceding boundaries in the key) and the previous boundary's lag values."""
    if not boundaries:
        return rows.withColumns({"_segment": lit(0), **dict.fromkeys(lags, lit(None))})
    segmented_df = rows.join(
        broadcast(rows.sparkSession.createDataFrame(boundaries)), list(keys), "left"
    )
    segmented_df = segmented_df.withColumns(
        {"_position": struct(*order), "_segment": lit(0)}
    )
    for bit in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        candidate = f"_segment + {1 << bit}"
        bisect_expr = f"if(try_element_at(_cuts, {candidate})._position < _position, {candidate}, _segment)"
        segmented_df = segmented_df.withColumn("_segment", expr(bisect_expr))
    # explode acts as an optimizer barrier: inlining every binary search step would create 3^steps expression nodes.
    segmented_df = segmented_df.withColumn("_segment", explode(array("_segment")))
    prev_boundary = get("_cuts", col("_segment") - 1)
    is_segmented = col("_cuts").isNotNull().alias("_is_cut")
    return segmented_df.select(
        *rows.columns,
        "_segment",
        is_segmented,
        *(prev_boundary[name].alias(name) for name in lags),
    )


def _compute_segment_carry_in(
    segmented_df: DataFrame,
    keys: Sequence[str],
    running_aggs: Mapping[str, RunningAggregate],
    distinct: bool,
) -> DataFrame:
    """Compute each running aggregate's carry-in per hot-key segment. Returns at most two rows per boundary."""
    if distinct and not all(spec.ignores_repeats for spec in running_aggs.values()):
        segmented_df = segmented_df.distinct()
    by_segment = segmented_df.groupBy(*keys, "_segment")
    totals_df = by_segment.agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in running_aggs.items())
    )
    carry_in_cols = (
        _aggregate_over_window(spec, name, keys, ["_segment"], -1).alias(
            f"_carried_{name}"
        )
        for name, spec in running_aggs.items()
    )
    return totals_df.select(*keys, "_segment", *carry_in_cols)
