"""Outlier-resistant mean prices, computed by iterating sigma clipping to convergence."""

from collections.abc import Iterator
from datetime import timedelta
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, stddev_pop

from tapewise.functions.clock import MINUTE, window_end_ms
from tapewise.operators.trends import WINDOW_KEY
from tapewise.plans.groups import (
    MAX_GROUP_ROWS,
    Columns,
    map_groups,
    split_by_group_size,
)
from tapewise.plans.lineage import IterationTable, materialize
from tapewise.plans.lookup import lookup_join

Numbers = Column | np.ndarray | float

# Widen the clipping bound by this fraction of the mean, so rounding error alone never removes a price.
_TOLERANCE = 1e-9
_OUTPUT_SCHEMA = (
    "symbol string, window_end_ms bigint, tick_count bigint, kept_count bigint, round_count int, "
    "average_price double, min_price double, max_price double"
)


def compute_sigma_clipped_trends(
    ticks: DataFrame,
    window_size: timedelta = 15 * MINUTE,
    sigmas: float = 3,
    max_window_ticks: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Summarize prices per symbol and event-time window after clipping at ``sigmas`` standard deviations.

    Windows with up to ``max_window_ticks`` ticks run all iterations in one task; larger windows need a Spark job
    per iteration. The limit affects only the execution plan, as both paths apply the same outlier test.
    """
    if sigmas < 1:
        raise ValueError("with sigmas below 1, clipping can remove every price")
    prices = ticks.select(
        "symbol",
        window_end_ms("tick_time", window_size).alias("window_end_ms"),
        "price",
    )
    small_groups, large_groups = split_by_group_size(
        prices, WINDOW_KEY, max_window_ticks
    )
    trends = map_groups(
        small_groups, WINDOW_KEY, partial(_sigma_clip_local, sigmas), _OUTPUT_SCHEMA
    )
    return (
        trends
        if large_groups is None
        else trends.unionByName(
            _sigma_clip_distributed(sigmas, large_groups).to(trends.schema)
        )
    )


def _is_outlier(
    price: Numbers, mean: Numbers, stddev: Numbers, sigmas: float
) -> Numbers:
    bound = sigmas * stddev + _TOLERANCE * mean
    return (price - mean > bound) | (mean - price > bound)


def _sigma_clip_local(sigmas: float, key: tuple, ticks: Columns) -> Iterator[tuple]:
    inliers = np.sort(ticks["price"])
    for iteration in count():
        mean = inliers.sum() / len(inliers)
        deviations = inliers - mean
        is_outlier = _is_outlier(
            inliers, mean, (deviations @ deviations / len(inliers)) ** 0.5, sigmas
        )
        if not (is_outlier[0] or is_outlier[-1]):
            yield *key, len(ticks["price"]), len(inliers), iteration, mean, inliers[
                0
            ], inliers[-1]
            return
        inliers = inliers[~is_outlier]


def _sigma_clip_distributed(sigmas: float, ticks: DataFrame) -> DataFrame:
    """Sigma-clip large windows. Inliers form a price range, so each iteration stores only one row per window."""

    def is_outlier(price_col: str) -> Column:
        return _is_outlier(
            col(price_col), col("average_price"), col("deviation"), sigmas
        )

    def summarize_windows(inliers: DataFrame, iteration: int) -> DataFrame:
        return inliers.groupBy(WINDOW_KEY).agg(
            (F.max("tick_count") if iteration else F.count("*")).alias("tick_count"),
            F.count("*").alias("kept_count"),
            lit(iteration).alias("round_count"),
            avg("price").alias("average_price"),
            stddev_pop("price").alias("deviation"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )

    ticks, state_table = materialize(ticks), IterationTable(ticks.sparkSession)
    window_stats = state_table.replace(summarize_windows(ticks, 0))
    has_outlier = is_outlier("min_price") | is_outlier("max_price")
    is_inlier = col("price").between(col("min_price"), col("max_price")) & ~is_outlier(
        "price"
    )
    for iteration in count(1):
        if window_stats.filter(has_outlier).isEmpty():
            return window_stats
        inliers = lookup_join(
            ticks, window_stats.filter(has_outlier), WINDOW_KEY
        ).filter(is_inlier)
        window_stats = state_table.replace(
            window_stats.filter(~has_outlier).unionByName(
                summarize_windows(inliers, iteration)
            )
        )
