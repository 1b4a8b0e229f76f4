"""Stateful tick-level jobs. They require the feed to be in arrival order.

Each micro-batch is combined, using DataFrame operations, with a few state rows per symbol from the previous batch.
Output is written before state is saved, so a retry after a failure at any point repeats the same computation.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lead,
    least,
    lit,
    row_number,
    struct,
    timestamp_micros,
    unix_micros,
)

from tapewise import schemas
from tapewise.functions.clock import MINUTE, to_micros, millis, window_end_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_anomalous
from tapewise.operators.ticks import priced
from tapewise.operators.trends import (
    WINDOW_KEY,
    merge_total_aggs,
    price_total_aggs,
    with_trend,
)
from tapewise.plans.lineage import cached
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import running_max, running_min, scan_in_order
from tapewise.sources.batch_log import BatchLog, BatchStateStore
from tapewise.streaming.jobs import Job, Sink

EARLY_ALERT_SCHEMA = "symbol string, window_end_ms bigint, tick_id bigint, alerted_at timestamp, low_price double, high_price double"
ENRICHED_TICK_SCHEMA = "tick_id bigint, symbol string, price double, previous_average double, previous_anomaly boolean, price_ratio double"
_PRICE_RANGE_SCHEMA = "symbol string, window_end_ms bigint, low double, high double"


def early_alert_job(
    feed: DataFrame,
    sink: Sink,
    checkpoint: str,
    size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> Job:
    """Emit one alert per symbol and window, in the batch containing the first tick that makes the window anomalous."""
    range_store = BatchStateStore(f"{checkpoint}/open-windows", _PRICE_RANGE_SCHEMA)

    def process_batch(ticks: DataFrame, batch_id: int) -> None:
        prev_state = range_store.load(ticks.sparkSession, before=batch_id)
        ranges = (
            ticks.unionByName(prev_state, allowMissingColumns=True)
            .groupBy(WINDOW_KEY)
            .agg(
                F.min("low").alias("low_before"),
                F.max("high").alias("high_before"),
                F.min(coalesce("price", "low")).alias("low"),
                F.max(coalesce("price", "high")).alias("high"),
            )
        )
        with cached(ranges):
            was_anomalous = is_anomalous(
                col("low_before"), col("high_before"), threshold
            )
            newly_anomalous = ranges.filter(
                is_anomalous(col("low"), col("high"), threshold) & ~was_anomalous
            )
            with cached(newly_anomalous.drop("low", "high")) as windows:
                if not windows.isEmpty():
                    with cached(lookup_join(ticks, windows, WINDOW_KEY)) as candidates:
                        sink(_find_triggering_ticks(candidates, threshold), batch_id)
            range_store.save(_get_latest_windows(ranges, 1), batch_id)

    ticks = priced(feed).select(
        "symbol",
        window_end_ms("received_at", size).alias("window_end_ms"),
        "received_at",
        "tick_id",
        "price",
    )
    return Job.into_sink(ticks, process_batch, checkpoint)


def _find_triggering_ticks(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the first tick per window at which the running price range, including earlier batches, is anomalous."""
    order_cols = ["received_at", "tick_id"]
    low = least("low_before", "low")
    high = greatest("high_before", "high")
    return (
        scan_in_order(
            candidates,
            WINDOW_KEY,
            order_cols,
            distinct=True,
            low=running_min("price"),
            high=running_max("price"),
        )
        .filter(is_anomalous(low, high, threshold))
        .groupBy(WINDOW_KEY)
        .agg(
            F.min(
                struct(*order_cols, low.alias("low_price"), high.alias("high_price"))
            ).alias("trigger")
        )
        .select(*WINDOW_KEY, "trigger.*")
        .withColumnRenamed("received_at", "alerted_at")
    )


def last_trend_job(
    feed: DataFrame,
    sink: Sink,
    checkpoint: str,
    size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
) -> Job:
    """Deduplicate ticks, enrich each with its symbol's trend from the preceding window, and emit them immediately."""
    totals_store = BatchStateStore(
        f"{checkpoint}/recent-windows", schemas.WINDOW_TOTALS
    )
    # Duplicates share an arrival time, so only ticks at a batch's latest timestamp can reappear in a later batch.
    dedup_store = BatchStateStore(
        f"{checkpoint}/last-instant", "tick_id bigint, received_at timestamp"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        seen_ticks = dedup_store.load(spark, before=batch_id)
        ticks = batch_df.distinct().join(seen_ticks, "tick_id", "left_anti")
        ticks = ticks.withColumn("window_end_ms", window_end_ms("received_at", size))
        partial_totals = (
            ticks.groupBy(WINDOW_KEY)
            .agg(*price_total_aggs())
            .unionByName(totals_store.load(spark, before=batch_id))
        )
        totals = partial_totals.groupBy(WINDOW_KEY).agg(*merge_total_aggs())
        with cached(ticks), cached(totals):
            prev_trends = with_trend(totals, threshold).select(
                "symbol",
                (col("window_end_ms") + millis(size)).alias("window_end_ms"),
                col("average_price").alias("previous_average"),
                col("is_volatility_anomaly").alias("previous_anomaly"),
            )
            enriched = lookup_join(ticks, prev_trends, WINDOW_KEY, "left")
            sink(
                enriched.withColumn(
                    "price_ratio", col("price") / col("previous_average")
                ),
                batch_id,
            )
            totals_store.save(_get_latest_windows(totals, 2), batch_id)
        arrivals = batch_df.select(seen_ticks.columns).unionByName(seen_ticks)
        is_latest = col("received_at") == arrivals.select(F.max("received_at")).scalar()
        dedup_store.save(arrivals.filter(is_latest).distinct(), batch_id)

    return Job.into_sink(
        priced(feed).select("tick_id", "symbol", "price", "received_at"),
        process_batch,
        checkpoint,
    )


def _get_latest_windows(windows: DataFrame, count: int) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("window_end_ms"))
    )
    return windows.withColumn("age", recency_rank).filter(col("age") <= count)


class SilenceMonitor:
    """Detects symbols with no ticks for longer than ``max_gap``, storing its output and state under ``base_dir``.

    A row with a null ``resumed_at`` is appended to ``notices`` as soon as the feed's latest arrival time reveals
    a gap. A row with ``resumed_at`` set is appended when the symbol's ticks resume.
    """

    def __init__(self, base_dir: str, max_gap: timedelta = 5 * MINUTE) -> None:
        self.notices = BatchLog(
            f"{base_dir}/notices",
            "symbol string, silent_since timestamp, resumed_at timestamp",
        )
        self._last_heard = BatchStateStore(
            f"{base_dir}/last-heard",
            "symbol string, last_us bigint, is_reported boolean",
        )
        self._checkpoint = f"{base_dir}/checkpoint"
        self._limit = max_gap

    def job(self, feed: DataFrame) -> Job:
        """Build the monitoring job. Any row with a symbol counts as activity, and any row advances the feed's time."""
        return Job.into_sink(
            feed.select("symbol", "received_at"), self._deliver, self._checkpoint
        )

    def silences(self, spark: SparkSession) -> DataFrame:
        """Return one row per detected gap, with its duration. Open gaps are measured up to the latest arrival time."""
        now_us = self._last_heard.load(spark).agg(F.max("last_us")).first()[0]
        gap_end_us = coalesce(unix_micros("resumed_at"), lit(now_us))
        return (
            self.notices.read(spark)
            .groupBy("symbol", "silent_since")
            .agg(F.max("resumed_at").alias("resumed_at"))
            .withColumn("silence_us", gap_end_us - unix_micros("silent_since"))
        )

    def _deliver(self, batch_df: DataFrame, batch_id: int) -> None:
        # A window of length max_gap cannot contain a reportable gap, so only its first and last arrivals matter.
        received_us = unix_micros("received_at")
        active_periods = (
            batch_df.groupBy("symbol", window_end_ms("received_at", self._limit))
            .agg(
                F.min(received_us).alias("first_us"),
                F.max(received_us).alias("last_us"),
            )
            .select("symbol", "first_us", "last_us", lit(False).alias("is_reported"))
            .unionByName(
                self._last_heard.load(batch_df.sparkSession, before=batch_id),
                allowMissingColumns=True,
            )
            .withColumn(
                "next_us",
                lead("first_us").over(Window.partitionBy("symbol").orderBy("first_us")),
            )
        )
        with cached(active_periods):
            now_us = active_periods.agg(F.max("last_us")).first()[0]
            is_open = col("next_us").isNull()
            is_silent = coalesce("next_us", lit(now_us)) - col("last_us") > to_micros(
                self._limit
            )
            is_already_reported = is_open & col("is_reported")
            new_notices = active_periods.filter(
                col("symbol").isNotNull() & is_silent & ~is_already_reported
            ).select(
                "symbol",
                timestamp_micros("last_us").alias("silent_since"),
                timestamp_micros("next_us").alias("resumed_at"),
            )
            self.notices.append(new_notices, batch_id)
            self._last_heard.save(
                active_periods.filter(is_open).withColumn("is_reported", is_silent),
                batch_id,
            )
