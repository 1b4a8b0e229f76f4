"""Run custom analyses over all ticks of each symbol and window.

An analysis is written once, as DataFrame operations on ``Windows``, and runs the same way on windows of any size.
A window never has to be collected into a single task.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tapewise.functions.clock import MINUTE, window_end_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_anomalous
from tapewise.operators.trends import WINDOW_KEY
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import (
    Lag,
    RunningAggregate,
    running_sum,
    scan_in_order,
)


@dataclass(frozen=True)
class Windows:
    """Per-window operations on ``ticks``, a DataFrame keyed by ``symbol`` and ``window_end_ms``."""

    ticks: DataFrame

    def aggregate(self, *aggregates: Column) -> DataFrame:
        """Aggregate the ticks into one row per window."""
        return self.ticks.groupBy(WINDOW_KEY).agg(*aggregates)

    def quantile(self, column: str, fraction: float, output_col: str) -> DataFrame:
        """Return each window's smallest non-null value with a cumulative share >= ``fraction``, as ``output_col``."""
        value_counts = materialize(
            self.ticks.filter(col(column).isNotNull())
            .groupBy(*WINDOW_KEY, column)
            .count()
        )
        ranked = scan_in_order(
            value_counts,
            WINDOW_KEY,
            [column],
            up_to=running_sum("count"),
            down_to=running_sum("count", backward=True),
        )
        total = col("up_to") + col("down_to") - col("count")
        return (
            ranked.filter(col("up_to") >= fraction * total)
            .groupBy(WINDOW_KEY)
            .agg(F.min(column).alias(output_col))
        )

    def join(self, lookup_df: DataFrame) -> "Windows":
        """Inner join the ticks to ``lookup_df``, which should have at most one row per window."""
        return Windows(lookup_join(self.ticks, materialize(lookup_df), WINDOW_KEY))

    def having(self, condition: Column) -> "Windows":
        """Keep the windows that satisfy an aggregate condition."""
        return self.join(
            self.aggregate(condition.alias("is_wanted"))
            .filter("is_wanted")
            .drop("is_wanted")
        )

    def distinct(self) -> "Windows":
        """Deduplicate the ticks within each window."""
        return Windows(materialize(self.ticks.distinct()))

    def scan(
        self, order: Sequence[str], **scan_exprs: RunningAggregate | Lag
    ) -> "Windows":
        """Add running aggregates or lags over each window's ticks. See ``scan_in_order``."""
        return Windows(scan_in_order(self.ticks, WINDOW_KEY, order, **scan_exprs))


@dataclass(frozen=True)
class WindowAnalysis:
    """An analysis that emits any number of rows for each window.

    Attributes:
        columns: The tick columns that the analysis reads.
        schema: The output schema, as a DDL string.
        run: Transforms the windows into output rows. Columns not in the schema are dropped.
    """

    columns: tuple[str, ...]
    schema: str
    run: Callable[[Windows], DataFrame]


def analyze_windows(
    ticks: DataFrame,
    analysis: WindowAnalysis,
    time_col: str = "tick_time",
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Apply an analysis to each symbol's tumbling windows over ``time_col``."""
    windows = Windows(
        ticks.select(
            "symbol",
            window_end_ms(time_col, window_size).alias("window_end_ms"),
            *analysis.columns
        )
    )
    return analysis.run(windows).to(StructType.fromDDL(analysis.schema))


def median_outlier_analysis(threshold: float = ANOMALY_THRESHOLD) -> WindowAnalysis:
    """Build an analysis that finds tradable ticks deviating from their window's lower median by over ``threshold``."""

    def find_outliers(windows: Windows) -> DataFrame:
        # Deviation from the median is bounded by the price range, so only the few volatile windows need sorting.
        volatile = windows.having(
            is_anomalous(F.min("price"), F.max("price"), threshold)
        ).distinct()
        ticks = volatile.join(volatile.quantile("price", 0.5, "median_price")).ticks
        median = col("median_price")
        return ticks.filter(F.abs(col("price") - median) / median > threshold)

    schema = "tick_id bigint, symbol string, window_end_ms bigint, price double, median_price double"
    return WindowAnalysis(("tick_id", "price"), schema, find_outliers)
