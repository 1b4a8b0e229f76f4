"""A streaming, equal-weighted price index for each sector."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
)

from tapewise.functions.clock import MINUTE
from tapewise.functions.prices import is_valid_price
from tapewise.plans.lineage import cached
from tapewise.sources.batch_log import BatchStateStore
from tapewise.streaming.jobs import Job, Sink, Stream
from tapewise.streaming.sinks import fan_out
from tapewise.streaming.windows import closing_prices

INDEX_LEVEL_SCHEMA = "sector_id bigint, window_end_ms bigint, index_level double, member_count bigint, active_count bigint"
_OPENING_LEVEL = 100


def sector_index_job(
    feed: Stream,
    instruments: DataFrame,
    sink: Sink,
    checkpoint: str,
    size: timedelta = MINUTE,
) -> Job:
    """Emit a sector's index level once at the close of each arrival-time window in which a member trades.

    The level is based on the members' mean ratio of last known price to opening price. Ticks are first aggregated
    to closing prices, and each member's latest close is kept as state between batches.
    """
    members = instruments.filter(
        col("sector_id").isNotNull() & is_valid_price(col("opening_price"))
    )
    price_store = BatchStateStore(
        f"{checkpoint}/standing-prices",
        "symbol string, window_end_ms bigint, price double",
    )

    def process_batch(closes: DataFrame, batch_id: int) -> None:
        prev_state = price_store.load(closes.sparkSession, before=batch_id)
        start_prices = prev_state.drop("window_end_ms").join(members, "symbol", "right")
        with cached(closes.join(members, "symbol")) as member_closes:
            sink(
                _compute_index_levels(
                    start_prices.withColumn(
                        "price", coalesce("price", "opening_price")
                    ),
                    member_closes,
                ),
                batch_id,
            )
            latest_aggs = (
                max_by(name, "window_end_ms").alias(name)
                for name in ("window_end_ms", "price")
            )
            price_store.save(
                member_closes.select(prev_state.columns)
                .union(prev_state)
                .groupBy("symbol")
                .agg(*latest_aggs),
                batch_id,
            )

    return Job.into_sink(closing_prices(feed, size), fan_out(process_batch), checkpoint)


def _compute_index_levels(start_prices: DataFrame, closes: DataFrame) -> DataFrame:
    """Compute index levels by forward-filling each member's price across its sector's windows.

    A running sum of price changes would need fewer rows, but the rounding error from one extreme price would
    corrupt all later levels.
    """
    sector_window = Window.partitionBy("sector_id")
    windows = (
        closes.groupBy("sector_id", "window_end_ms")
        .agg(count("*").alias("active_count"))
        .withColumn("step", row_number().over(sector_window.orderBy("window_end_ms")))
        .withColumn("last_step", F.max("step").over(sector_window))
    )
    step_zero = windows.filter(col("step") == 1).select(
        "sector_id", lit(0).alias("step"), "last_step"
    )
    prices = closes.join(windows, ["sector_id", "window_end_ms"]).unionByName(
        start_prices.join(step_zero, "sector_id"), allowMissingColumns=True
    )
    fill_end_step = coalesce(
        lead("step").over(Window.partitionBy("symbol").orderBy("step")) - 1, "last_step"
    )
    index_levels = (
        prices.withColumn("until", fill_end_step)
        .withColumn("step", explode(sequence("step", "until")))
        .groupBy("sector_id", "step")
        .agg(
            (_OPENING_LEVEL * avg(col("price") / col("opening_price"))).alias(
                "index_level"
            ),
            count("*").alias("member_count"),
        )
    )
    return index_levels.join(windows, ["sector_id", "step"])
