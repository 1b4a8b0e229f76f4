"""Closed-form baseline models. Each is fitted on the minutes before a cutoff and scores the minutes after it."""

from datetime import datetime

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    lead,
    lit,
    log,
    log1p,
    row_number,
    sqrt,
    when,
)

from tapewise.functions.clock import to_epoch_ms
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.models.features import (
    Moments,
    is_singular,
    minute_features,
    minute_series,
    weighted_sum,
)
from tapewise.plans.lineage import materialize


def apply_learned_thresholds(
    ticks: DataFrame,
    cutoff: datetime,
    percentile: int = 95,
    min_minutes: int = 20,
    default_threshold: float = ANOMALY_THRESHOLD,
) -> DataFrame:
    """Flag post-cutoff minutes whose volatility exceeds a percentile of the symbol's non-zero pre-cutoff values.

    Symbols with fewer than ``min_minutes`` such values fall back to ``default_threshold``.
    """
    is_after_cutoff = col("window_end_ms") > to_epoch_ms(cutoff)
    symbol_window = Window.partitionBy("symbol")
    n_training = col("training_minutes")
    is_percentile_row = (n_training >= min_minutes) & (
        col("place") == ceil(n_training * percentile / 100)
    )
    learned_threshold = F.max(when(is_percentile_row, col("example"))).over(
        symbol_window
    )
    return (
        minute_features(ticks)
        .withColumn(
            "example",
            when(~is_after_cutoff & (col("volatility") > 0), col("volatility")),
        )
        .withColumns(
            {
                "training_minutes": count("example").over(symbol_window),
                "place": row_number().over(
                    symbol_window.orderBy(asc_nulls_last("example"))
                ),
            }
        )
        .withColumn("threshold", coalesce(learned_threshold, lit(default_threshold)))
        .filter(is_after_cutoff)
        .select(
            "symbol", "window_end_ms", "volatility", "training_minutes", "threshold"
        )
        .withColumn("is_anomaly", col("volatility") > col("threshold"))
    )


def forecast_volatility(
    ticks: DataFrame, cutoff: datetime, lookbacks: tuple[int, ...] = (1, 5, 20)
) -> DataFrame:
    """Forecast volatility in a symbol's next active minute from its rolling means over ``lookbacks`` active minutes.

    A single least-squares model is pooled across all symbols. The forecast is null if it has no unique solution.
    """
    symbol_window = minute_series()
    samples = materialize(
        minute_features(ticks).select(
            "symbol",
            "window_end_ms",
            "capped_volatility",
            *(
                avg("capped_volatility")
                .over(symbol_window.rowsBetween(1 - span, 0))
                .alias(f"mean_{span}")
                for span in lookbacks
            ),
            lead("capped_volatility").over(symbol_window).alias("target"),
            lead("window_end_ms").over(symbol_window).alias("target_end_ms"),
        )
    )
    features = [col(f"mean_{span}") for span in lookbacks]
    moments = Moments.of(
        samples.filter(col("target_end_ms") <= to_epoch_ms(cutoff)),
        [*features, col("target")],
    )
    forecast = lit(None).cast("double")
    if not is_singular(moments.covariance[:-1, :-1]):
        coefficients = np.linalg.solve(
            moments.covariance[:-1, :-1], moments.covariance[:-1, -1]
        )
        forecast = weighted_sum(coefficients, features) + float(
            moments.means[-1] - coefficients @ moments.means[:-1]
        )
    scoring_df = samples.filter(col("window_end_ms") > to_epoch_ms(cutoff))
    return scoring_df.select(
        "symbol", "window_end_ms", "capped_volatility", forecast.alias("forecast")
    )


def score_outliers(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Score post-cutoff minutes by Mahalanobis distance from pre-cutoff activity, volume and volatility.

    The score is null if the pre-cutoff covariance matrix is singular.
    """
    minutes = materialize(minute_features(ticks).drop("volatility"))
    is_after_cutoff = col("window_end_ms") > to_epoch_ms(cutoff)
    features = [log("tick_count"), log1p("total_volume"), col("capped_volatility")]
    moments = Moments.of(minutes.filter(~is_after_cutoff), features)
    score = lit(None).cast("double")
    if not is_singular(moments.covariance):
        centred = [
            feature - float(mean)
            for feature, mean in zip(features, moments.means, strict=True)
        ]
        whitening_matrix = np.linalg.inv(np.linalg.cholesky(moments.covariance))
        score = sqrt(
            sum(weighted_sum(weights, centred) ** 2 for weights in whitening_matrix)
        )
    return minutes.filter(is_after_cutoff).select(
        "symbol", "window_end_ms", score.alias("outlier_score")
    )
