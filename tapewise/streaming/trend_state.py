"""Jobs that keep per-symbol state across closed windows.

The input is a stream of finalized trends rather than ticks, so a micro-batch has at most one row per symbol and
window, regardless of trading volume. Calling Spark's keyed state API for each symbol would cost far more than
processing those few rows, so state is stored as a table with one row per symbol.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, max_by

from tapewise.functions.clock import MINUTE, millis
from tapewise.plans.groups import Columns, map_groups
from tapewise.plans.lineage import cached
from tapewise.sources.batch_log import BatchStateStore
from tapewise.streaming.jobs import Job, Sink
from tapewise.streaming.sinks import fan_out, filtered_sink

ALERT_DECISION_SCHEMA = "symbol string, window_end_ms bigint, volatility double, is_notified boolean, notified_end_ms bigint"
SMOOTHED_TREND_SCHEMA = "symbol string, window_end_ms bigint, average_price double, previous_average double, smoothed_price double"


def apply_alert_cooldown(
    alerts: DataFrame, last_notified: DataFrame, cooldown: timedelta = 5 * MINUTE
) -> DataFrame:
    """Mark each alert in a micro-batch as notified or suppressed. Suppressed alerts do not extend the cooldown.

    ``last_notified`` holds the ``symbol`` and ``window_end_ms`` of each symbol's latest notification.
    """
    cooldown_ms = millis(cooldown)

    def flag_notifications(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = last_notified_ms = None
        for pdf in chunks:
            notified_ends_ms = []
            for symbol, end_ms in zip(
                pdf["symbol"].tolist(), pdf["window_end_ms"].tolist(), strict=True
            ):
                if (symbol,) != key or end_ms - last_notified_ms >= cooldown_ms:
                    key, last_notified_ms = (symbol,), end_ms
                notified_ends_ms.append(last_notified_ms)
            decisions = pdf.assign(
                is_notified=pdf["window_end_ms"].to_numpy() == notified_ends_ms,
                notified_end_ms=notified_ends_ms,
            )
            yield decisions[pdf["is_new"]].drop(columns="is_new")

    new_alerts = alerts.select(
        "symbol", "window_end_ms", "volatility", lit(True).alias("is_new")
    )
    all_alerts = new_alerts.unionByName(
        last_notified.withColumn("is_new", lit(False)), allowMissingColumns=True
    )
    # Sort each symbol's previous notification before its new alerts so that it initializes the cooldown.
    sorted_alerts = all_alerts.repartition("symbol").sortWithinPartitions(
        "symbol", "is_new", asc_nulls_last("window_end_ms")
    )
    return sorted_alerts.mapInPandas(flag_notifications, ALERT_DECISION_SCHEMA)


def notification_job(
    alerts: DataFrame,
    decision_sink: Sink,
    notification_sink: Sink,
    checkpoint: str,
    cooldown: timedelta = 5 * MINUTE,
) -> Job:
    """Write every alert and its decision to ``decision_sink``, and unsuppressed alerts to ``notification_sink``."""
    state_store = BatchStateStore(
        f"{checkpoint}/last-notified", "symbol string, window_end_ms bigint"
    )

    def save_state(prev_state: DataFrame, decisions: DataFrame, batch_id: int) -> None:
        notified = (
            decisions.where("is_notified")
            .select(prev_state.columns)
            .unionByName(prev_state)
        )
        state_store.save(
            notified.groupBy("symbol").agg(
                F.max("window_end_ms").alias("window_end_ms")
            ),
            batch_id,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_store.load(batch_df.sparkSession, before=batch_id)
        combined_sink = fan_out(
            decision_sink,
            filtered_sink("is_notified", notification_sink),
            partial(save_state, prev_state),
        )
        combined_sink(apply_alert_cooldown(batch_df, prev_state, cooldown), batch_id)

    return Job.into_sink(
        alerts.select("symbol", "window_end_ms", "volatility"),
        process_batch,
        checkpoint,
    )


def smoothing_job(
    trends: DataFrame, sink: Sink, checkpoint: str, weight: float = 0.2
) -> Job:
    """Add the symbol's previous average and an exponential moving average (smoothing factor ``weight``) to each trend."""
    state_store = BatchStateStore(f"{checkpoint}/last-rows", SMOOTHED_TREND_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        prev_state = state_store.load(batch_df.sparkSession, before=batch_id)
        seed_values = prev_state.select(
            "symbol", col("average_price").alias("previous_average"), "smoothed_price"
        )
        smoothed = map_groups(
            batch_df.join(seed_values, "symbol", "left"),
            ["symbol"],
            partial(_smooth, weight),
            SMOOTHED_TREND_SCHEMA,
            ["window_end_ms"],
        )
        with cached(smoothed):
            sink(smoothed, batch_id)
            latest_aggs = (
                max_by(name, "window_end_ms").alias(name)
                for name in smoothed.columns
                if name != "symbol"
            )
            state_store.save(
                smoothed.unionByName(prev_state).groupBy("symbol").agg(*latest_aggs),
                batch_id,
            )

    return Job.into_sink(
        trends.select("symbol", "window_end_ms", "average_price"),
        fan_out(process_batch),
        checkpoint,
    )


def _smooth(weight: float, key: tuple, trends: Columns) -> Iterator[tuple]:
    is_new_symbol = pd.isna(trends["smoothed_price"][0])
    prev_mean, smoothed = (
        (None, None)
        if is_new_symbol
        else (trends["previous_average"][0], trends["smoothed_price"][0])
    )
    for end_ms, mean in zip(
        trends["window_end_ms"].tolist(), trends["average_price"].tolist(), strict=True
    ):
        smoothed = mean if smoothed is None else weight * mean + (1 - weight) * smoothed
        yield *key, end_ms, mean, prev_mean, smoothed
        prev_mean = mean
