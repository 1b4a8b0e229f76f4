"""Main streaming job: aggregates raw JSON ticks into trends and publishes them.

Each message is routed to exactly one output: trends, rejects or late ticks. Spark's windowed aggregation has no side
output for the last two, so each micro-batch is parsed once and then split. The state between batches holds one row
of totals per open window, plus a null-symbol row storing the watermark up to which windows are closed.
"""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, unix_millis, when

from tapewise import schemas
from tapewise.functions.clock import MINUTE, to_interval_string, millis, window_end_ms
from tapewise.functions.json_tokens import decode_utf8
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.operators.parsing import parse_tick_messages
from tapewise.operators.trends import (
    WINDOW_KEY,
    ticks_to_totals,
    merge_total_aggs,
    with_trend,
)
from tapewise.plans.lineage import cached
from tapewise.sources.batch_log import BatchStateStore
from tapewise.streaming.jobs import NO_DELAY, Job, Sink, Stream
from tapewise.streaming.sinks import run_concurrently

WINDOW_CLOSED = "window_closed"
_MIN_WINDOW_END_MS = -(2**63)


def trend_job(
    messages: Stream,
    sinks: Sequence[Sink],
    reject_sink: Sink,
    checkpoint: str,
    size: timedelta = MINUTE,
    threshold: float = ANOMALY_THRESHOLD,
    delay: timedelta = NO_DELAY,
    late: Sink | None = None,
) -> Job:
    """Create a job that computes per-symbol trends over tumbling arrival-time windows, emitting each once on close.

    Args:
        messages: Raw messages, windowed by ``arrived_at``. ``with_processing_time`` sets it to processing time.
        sinks: Sinks that each receive every trend, with the ``schemas.WINDOW_STATS`` schema.
        reject_sink: Receives invalid messages as ``schemas.TIMED_REJECT``, in the batch that read them.
        checkpoint: Directory for source offsets and open-window state.
        size: Window duration.
        threshold: Relative price range above which a trend is flagged as an anomaly.
        delay: Watermark delay: how far ``arrived_at`` may be out of order, for example across topic partitions.
        late: Receives ticks that arrive after their window was emitted, as rejects with the reason
            ``window_closed``. Defaults to ``reject_sink``.
    """
    state_store = _open_window_store(checkpoint)
    is_late = col("reason") == WINDOW_CLOSED
    routes = (
        [(reject_sink, ~is_late), (late, is_late)]
        if late
        else [(reject_sink, col("reason").isNotNull())]
    )

    def update_windows(
        ticks: DataFrame, open_totals: DataFrame, watermark_ms: int, batch_id: int
    ) -> None:
        spark = ticks.sparkSession
        is_closed = col("window_end_ms") <= watermark_ms
        totals = (
            ticks_to_totals(ticks)
            .unionByName(open_totals)
            .groupBy(WINDOW_KEY)
            .agg(*merge_total_aggs())
        )
        # Batch size scales with the core count, and each extra partition would add a small file to every sink.
        totals = totals.coalesce(spark.sparkContext.defaultParallelism)
        watermark_df = spark.range(1, numPartitions=1).select(
            lit(watermark_ms).cast("bigint").alias("window_end_ms")
        )
        with cached(totals):
            trends = with_trend(totals.filter(is_closed), threshold)
            writes = (
                [partial(sink, trends, batch_id) for sink in sinks]
                if trends.count()
                else []
            )
            next_state = totals.filter(~is_closed).unionByName(
                watermark_df, allowMissingColumns=True
            )
            run_concurrently(
                spark, *writes, partial(state_store.save, next_state, batch_id)
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_store.load(batch_df.sparkSession, before=batch_id)
        watermark_rows = prev_state.filter(isnull("symbol")).collect()
        prev_watermark_ms = (
            watermark_rows[0].window_end_ms if watermark_rows else _MIN_WINDOW_END_MS
        )
        with cached(_with_late_reason(batch_df, prev_watermark_ms)) as rows:
            count_aggs = (count_if(condition) for _, condition in routes)
            summary = rows.agg(
                F.max(unix_millis("arrived_at")), F.count("symbol"), *count_aggs
            )
            max_arrival_ms, tick_count, *route_counts = summary.first()
            if max_arrival_ms is None:
                return
            writes = [
                partial(
                    sink,
                    rows.filter(condition).select(schemas.names(schemas.TIMED_REJECT)),
                    batch_id,
                )
                for (sink, condition), count in zip(routes, route_counts, strict=True)
                if count
            ]
            watermark_ms = max(
                prev_watermark_ms,
                (max_arrival_ms - millis(delay)) // millis(size) * millis(size),
            )
            if tick_count or watermark_ms > prev_watermark_ms:
                ticks, open_totals = (
                    df.dropna(subset="symbol")
                    for df in (rows.filter("reason is null"), prev_state)
                )
                writes.append(
                    partial(update_windows, ticks, open_totals, watermark_ms, batch_id)
                )
            if writes:
                run_concurrently(batch_df.sparkSession, *writes)

    parsed = messages.transform(
        parse_tick_messages, "partition_id", "msg_offset", "arrived_at", "msg_value"
    )
    windowed = parsed.with_heartbeats("arrived_at").withColumn(
        "window_end_ms", window_end_ms("arrived_at", size)
    )
    # This Spark watermark drops no rows. It only exposes event-time progress in Spark's progress reports.
    return Job.into_sink(
        windowed.withWatermark("arrived_at", to_interval_string(delay)),
        process_batch,
        checkpoint,
    )


def read_open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Read the partial aggregates of windows that the trend job has not yet emitted."""
    return _open_window_store(checkpoint).load(spark).dropna(subset="symbol")


def _open_window_store(checkpoint: str) -> BatchStateStore:
    return BatchStateStore(f"{checkpoint}/open-windows", schemas.WINDOW_TOTALS)


def _with_late_reason(batch_df: DataFrame, watermark_ms: int) -> DataFrame:
    is_late = col("symbol").isNotNull() & (col("window_end_ms") <= watermark_ms)
    flagged = batch_df.withColumns(
        {
            "reason": when(is_late, WINDOW_CLOSED).otherwise(col("reason")),
            "payload": when(is_late, decode_utf8(col("msg_value"))).otherwise(
                col("payload")
            ),
        }
    )
    return flagged.select(*WINDOW_KEY, "price", *schemas.names(schemas.TIMED_REJECT))
