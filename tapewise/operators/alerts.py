"""Historical alert analysis: anomaly episodes, rankings, post-alert returns and parameter sweeps.

All operators except ``flag_coercion_alerts`` take tradable ticks and use event time.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    isnan,
    last,
    least,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
    unix_millis,
    when,
    zeroifnull,
)

from tapewise.functions.clock import (
    HOUR,
    MINUTE,
    SECOND,
    enclosing_window_end_ms,
    to_micros,
    millis,
    window_end_ms,
)
from tapewise.functions.columns import make_struct
from tapewise.functions.prices import ANOMALY_THRESHOLD, is_anomalous, volatility
from tapewise.operators.bars import build_flagged_bars
from tapewise.operators.trends import (
    WINDOW_KEY,
    price_total_aggs,
    compute_totals_by_window_size,
    compute_window_stats,
    with_trend,
)
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join
from tapewise.plans.ordered_scan import running_max, running_min, scan_in_order

_BASIS_POINTS_PER_UNIT = 10_000


def find_anomaly_episodes(
    ticks: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return one row per maximal run of consecutive anomalous minutes for each symbol (gaps and islands)."""
    row_number = (
        F.row_number()
        .over(Window.partitionBy("symbol").orderBy("window_end_ms"))
        .cast("bigint")
    )
    return (
        compute_window_stats(ticks, "tick_time", threshold=threshold)
        .filter("is_volatility_anomaly")
        .withColumn("run", col("window_end_ms") - row_number * millis(MINUTE))
        .groupBy("symbol", "run")
        .agg(
            (F.min("window_end_ms") - millis(MINUTE)).alias("start_ms"),
            F.max("window_end_ms").alias("end_ms"),
            count("*").alias("minute_count"),
            F.sum("tick_count").alias("tick_count"),
            F.min("min_price").alias("low_price"),
            F.max("max_price").alias("high_price"),
            F.max("volatility").alias("peak_volatility"),
        )
        .drop("run")
    )


def rank_most_volatile(
    ticks: DataFrame, places: int = 10, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the top ``places`` symbols per hour, ranked by anomalous minutes, then by peak volatility.

    Spark applies the top-N limit per partition before shuffling by hour, so no task sorts all symbols for an hour.
    """
    sort_order = desc("anomalous_minutes"), desc("peak_volatility"), "symbol"
    return (
        compute_window_stats(ticks, "tick_time", threshold=threshold)
        .groupBy(
            enclosing_window_end_ms(col("window_end_ms"), millis(HOUR)).alias(
                "hour_end_ms"
            ),
            "symbol",
        )
        .agg(
            count_if("is_volatility_anomaly").alias("anomalous_minutes"),
            F.max("volatility").alias("peak_volatility"),
        )
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("hour_end_ms").orderBy(*sort_order)),
        )
        .filter(col("place") <= places)
        .select(
            "hour_end_ms", "place", "symbol", "anomalous_minutes", "peak_volatility"
        )
    )


def compute_post_alert_returns(
    ticks: DataFrame,
    horizon_minutes: Sequence[int] = (1, 5, 15),
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """For each alert and horizon, compute the ratio of the last price within the horizon to the alert price."""
    symbol_window = Window.partitionBy("symbol").orderBy("window_end_ms")
    horizons = [
        struct(
            lit(minutes).alias("horizon_minutes"),
            last("close_price")
            .over(symbol_window.rangeBetween(1, millis(minutes * MINUTE)))
            .alias("later_price"),
        )
        for minutes in horizon_minutes
    ]
    return (
        build_flagged_bars(ticks, threshold)
        .withColumn("horizons", array(*horizons))
        .filter("is_volatility_anomaly")
        .select(
            "symbol",
            "window_end_ms",
            col("close_price").alias("alert_price"),
            inline("horizons"),
        )
        .select(
            "symbol", "window_end_ms", "horizon_minutes", "alert_price", "later_price"
        )
        .withColumn("price_ratio", col("later_price") / col("alert_price"))
    )


def detect_volume_spikes(
    ticks: DataFrame,
    multiplier: int = 5,
    lookback: timedelta = 30 * MINUTE,
    min_baseline_minutes: int = 5,
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Return minutes whose volume exceeds ``multiplier`` times the mean over the symbol's recent active minutes."""
    baseline_window = (
        Window.partitionBy("symbol")
        .orderBy("window_end_ms")
        .rangeBetween(-millis(lookback), -1)
    )
    volume, baseline_volume = (
        col(name).cast("decimal(20,0)") for name in ("total_volume", "baseline_volume")
    )
    baseline_minutes = col("baseline_minutes")
    return (
        build_flagged_bars(ticks, threshold)
        .select(
            "symbol",
            "window_end_ms",
            "total_volume",
            count("*").over(baseline_window).alias("baseline_minutes"),
            F.sum("total_volume").over(baseline_window).alias("baseline_volume"),
            "is_volatility_anomaly",
        )
        .filter(
            (baseline_minutes >= min_baseline_minutes)
            & (volume * baseline_minutes > baseline_volume * multiplier)
        )
    )


def sweep_thresholds(
    ticks: DataFrame,
    window_seconds: Sequence[int] = (10, 60, 300),
    thresholds_bp: Sequence[int] = (50, 100, 200, 500),
) -> DataFrame:
    """Count windows, alerts and alerted symbols for each combination of window size and threshold."""
    low, high = col("min_price"), col("max_price")
    symbol_counts = (
        compute_totals_by_window_size(
            ticks, [seconds * SECOND for seconds in window_seconds]
        )
        .groupBy("size_ms", "symbol")
        .agg(
            count("*").alias("windows"),
            *(
                count_if(is_anomalous(low, high, bp / _BASIS_POINTS_PER_UNIT)).alias(
                    f"alerts_{bp}"
                )
                for bp in thresholds_bp
            ),
        )
    )

    def aggregate_setting(seconds: int, bp: int) -> Column:
        matches_size = col("size_ms") == millis(seconds * SECOND)
        alerts = col(f"alerts_{bp}")
        return make_struct(
            window_seconds=lit(seconds),
            threshold_bp=lit(bp),
            window_count=zeroifnull(F.sum(when(matches_size, col("windows")))),
            alert_count=zeroifnull(F.sum(when(matches_size, alerts))),
            alerted_symbols=count_if(matches_size & (alerts > 0)),
        )

    setting_stats = array(
        *(
            aggregate_setting(seconds, bp)
            for seconds in window_seconds
            for bp in thresholds_bp
        )
    )
    return symbol_counts.agg(setting_stats.alias("settings")).select(inline("settings"))


def sweep_allowed_lateness(
    ticks: DataFrame,
    allowed_lateness_seconds: Sequence[int] = (0, 1, 5, 30, 60, 120, 300, 600),
    threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Count the ticks, one-minute windows and alerts lost for each allowed lateness, measured from the window end."""
    lateness_ms = unix_millis("received_at") - window_end_ms("tick_time")

    def aggregate_retained_ticks(seconds: int) -> Column:
        price = when(col("overdue_ms") < millis(seconds * SECOND), col("price"))
        return make_struct(
            ticks=count(price),
            alert=is_anomalous(F.min(price), F.max(price), threshold),
        )

    def aggregate_losses(seconds: int) -> Column:
        retained = col(f"kept_{seconds}")
        return make_struct(
            allowance_seconds=lit(seconds),
            dropped_ticks=zeroifnull(F.sum(col("ticks") - retained["ticks"])),
            affected_windows=count_if(retained["ticks"] < col("ticks")),
            lost_windows=count_if(retained["ticks"] == 0),
            missed_alerts=count_if(col("alert") & ~retained["alert"]),
        )

    return (
        ticks.withColumn("overdue_ms", lateness_ms)
        .groupBy("symbol", window_end_ms("tick_time"))
        .agg(
            count("*").alias("ticks"),
            is_anomalous(F.min("price"), F.max("price"), threshold).alias("alert"),
            *(
                aggregate_retained_ticks(seconds).alias(f"kept_{seconds}")
                for seconds in allowed_lateness_seconds
            ),
        )
        .agg(
            array(*map(aggregate_losses, allowed_lateness_seconds)).alias("allowances")
        )
        .select(inline("allowances"))
    )


def detect_trailing_anomalies(
    ticks: DataFrame, lookback: timedelta = MINUTE, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return the tick times at which a symbol's price range over the trailing ``lookback`` is anomalous.

    A sliding window frame would rescan the whole lookback for every tick. However, a trailing window is a prefix of
    one tumbling window plus a suffix of the previous one, so two running min/max scans cover it in linear time
    (van Herk, 1992). Each price also emits an expiry event at its last valid timestamp, in the next tumbling window.
    The forward scan covers the prices seen so far, and the backward scan covers those that have not yet expired.
    """
    tick_micros = unix_micros("tick_time")
    is_expiry = col("is_expiry")
    price = col("price")
    event_time = timestamp_micros(
        when(is_expiry, tick_micros + to_micros(lookback) - 1).otherwise(tick_micros)
    )
    events = (
        ticks.withColumn("is_expiry", explode(lit([False, True])))
        .filter(~is_expiry | (pmod(tick_micros, lit(to_micros(lookback))) > 0))
        .select(
            "symbol",
            window_end_ms(event_time, lookback).alias("window_end_ms"),
            event_time.alias("moment"),
            is_expiry,
            price,
        )
    )
    running_extrema = scan_in_order(
        materialize(
            lookup_join(
                events, _find_candidate_windows(ticks, lookback, threshold), WINDOW_KEY
            )
        ),
        WINDOW_KEY,
        ["moment", "is_expiry", "price"],
        distinct=True,
        seen_low=running_min(when(~is_expiry, price)),
        seen_high=running_max(when(~is_expiry, price)),
        unexpired_low=running_min(when(is_expiry, price), backward=True),
        unexpired_high=running_max(when(is_expiry, price), backward=True),
    )
    low = least("seen_low", "unexpired_low")
    high = greatest("seen_high", "unexpired_high")
    return (
        running_extrema.filter(~is_expiry & is_anomalous(low, high, threshold))
        .groupBy("symbol", col("moment").alias("tick_time"))
        .agg(
            F.min(low).alias("low_price"),
            F.max(high).alias("high_price"),
            volatility(F.min(low), F.max(high)).alias("volatility"),
            (~bool_or("window_alerts")).alias("missed_by_minute"),
        )
    )


def _find_candidate_windows(
    ticks: DataFrame, window_size: timedelta, threshold: float
) -> DataFrame:
    """Return windows that are anomalous when combined with the previous one. Trailing anomalies end only in these."""
    two_window_frame = (
        Window.partitionBy("symbol")
        .orderBy("window_end_ms")
        .rangeBetween(-millis(window_size), 0)
    )
    is_candidate = is_anomalous(
        F.min("min_price").over(two_window_frame),
        F.max("max_price").over(two_window_frame),
        threshold,
    )
    candidates = (
        compute_window_stats(ticks, "tick_time", window_size, threshold)
        .withColumn("swings", is_candidate)
        .filter("swings")
    )
    return materialize(
        candidates.select(
            "symbol",
            "window_end_ms",
            col("is_volatility_anomaly").alias("window_alerts"),
        )
    )


def flag_coercion_alerts(
    parsed_ticks: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute alerts from parsed ticks by arrival minute, flagging those that would not fire without coerced prices."""
    uncoerced_price = when(~col("is_price_coerced") & ~isnan("price"), col("price"))
    totals = parsed_ticks.groupBy(
        "symbol", window_end_ms("arrived_at").alias("window_end_ms")
    ).agg(
        *price_total_aggs(),
        count_if("is_price_coerced").alias("coerced_count"),
        (
            ~is_anomalous(F.min(uncoerced_price), F.max(uncoerced_price), threshold)
        ).alias("is_false_alert"),
    )
    alerts = with_trend(totals, threshold).filter("is_volatility_anomaly")
    return alerts.select(
        "symbol", "window_end_ms", "tick_count", "coerced_count", "is_false_alert"
    )
