"""A classifier that predicts, at each minute's close, whether the symbol's next minute will be anomalous."""

from datetime import datetime

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    exp,
    lead,
    lit,
    log,
    log1p,
    sqrt,
    when,
    zeroifnull,
)

from tapewise.functions.clock import MINUTE, to_epoch_ms, millis
from tapewise.functions.prices import ANOMALY_THRESHOLD
from tapewise.models.features import (
    VOLATILITY_CAP,
    minute_features,
    minute_series,
    weighted_sum,
)
from tapewise.plans.lineage import materialize

_LOOKBACK_WINDOWS = (3, 15, 60)
_L2_PENALTY = 1e-3
# Round weights for reproducibility: their least significant digits depend on task completion order.
_WEIGHT_DECIMALS = 4


def predict_anomalies(
    ticks: DataFrame, cutoff: datetime, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Fit a logistic regression on pre-cutoff ticks and return each later minute's predicted probability and label."""
    symbol_window = minute_series()
    window_end = col("window_end_ms")
    next_window_end = window_end + millis(MINUTE)
    label = lead(window_end).over(symbol_window).eqNullSafe(next_window_end) & (
        lead("volatility").over(symbol_window) > threshold
    )
    features = _build_features(threshold)
    samples = materialize(
        minute_features(ticks).select(
            "symbol",
            window_end,
            label.alias("next_is_anomaly"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    probability = _fit_anomaly_probability(
        samples.filter(next_window_end <= to_epoch_ms(cutoff)), list(features)
    )
    scoring_df = samples.filter(window_end > to_epoch_ms(cutoff))
    return scoring_df.select(
        "symbol", window_end, "next_is_anomaly", probability.alias("probability")
    )


def _build_features(threshold: float) -> dict[str, Column]:
    """Build features available at a minute's close. An anomaly needs high volatility and enough ticks to observe it."""
    # Volatility above the cap indicates a bad print, which has no predictive value for the next minute.
    is_bad_print = col("volatility") > VOLATILITY_CAP
    scaled_volatility = when(
        (col("tick_count") > 1) & ~is_bad_print, sqrt(col("volatility") / threshold)
    )
    features = {
        "activity": log("tick_count"),
        "thinness": 1 / col("tick_count"),
        "swing": zeroifnull(scaled_volatility),
        "anomalous": zeroifnull((scaled_volatility > 1).cast("double")),
    }
    for minutes in _LOOKBACK_WINDOWS:
        lookback_window = minute_series().rangeBetween(-millis(minutes * MINUTE), -1)
        features |= {
            f"activity_{minutes}": log1p(
                zeroifnull(F.sum("tick_count").over(lookback_window))
            ),
            f"presence_{minutes}": count("*").over(lookback_window) / minutes,
            f"anomalies_{minutes}": count_if(col("volatility") > threshold).over(
                lookback_window
            )
            / minutes,
            f"swing_{minutes}": zeroifnull(
                avg(scaled_volatility).over(lookback_window)
            ),
        }
    return features


def _fit_anomaly_probability(training_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return its probability column. Use the smoothed base rate if either class is missing."""
    n_samples, n_anomalies = training_df.agg(
        count("*"), count_if("next_is_anomaly")
    ).first()
    if n_anomalies in (0, n_samples):
        return lit((n_anomalies + 1) / (n_samples + 2))
    labelled_df = training_df.withColumn("label", col("next_is_anomaly").cast("double"))
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(labelled_df)
    # With so few features, iteratively reweighted least squares needs far fewer passes than LogisticRegression.
    model = GeneralizedLinearRegression(
        family="binomial", regParam=_L2_PENALTY, tol=1e-3
    ).fit(assembled_df)
    intercept, *weights = np.round(
        [model.intercept, *model.coefficients], _WEIGHT_DECIMALS
    ).tolist()
    return 1 / (
        1
        + exp(-intercept - weighted_sum(weights, [col(name) for name in feature_cols]))
    )
