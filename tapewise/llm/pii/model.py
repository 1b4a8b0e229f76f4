"""Gradient-boosted classifier that separates true PII spans from false-positive candidates."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    exists,
    exp,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    when,
    xxhash64,
)

from tapewise.llm.expressions import add_non_inlined_column, sanitize_text
from tapewise.llm.fitting import BoostedTrees, fit_boosted_trees, fit_logistic, sigmoid
from tapewise.llm.pii.candidates import PII_KINDS, find_candidates, features
from tapewise.llm.sampling import bounded_sample
from tapewise.plans.lineage import materialize

MAX_CANDIDATES = 20_000
# Minimum intersection over union (IoU) with an annotated span for a candidate to be labelled positive.
_MIN_OVERLAP = 0.8
# One of these folds of texts is held out from training and used for calibration.
_CALIBRATION_FOLDS = 4
_THRESHOLDS = np.arange(1, 20) / 20


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees with their Platt scaling parameters and a redaction threshold for each PII kind."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: Mapping[str, float]

    def probability(self, candidate: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        # Passing the trees as a SQL string takes one call to Spark instead of thousands.
        log_odds = call_function(
            "transform", array(features(candidate)), expr(f"f -> {self.trees.sql('f')}")
        )
        return 1 / (1 + exp(-self.intercept - self.slope * log_odds[0]))

    def threshold(self, kind: Column) -> Column:
        """Return the minimum probability at which a candidate of the given kind is redacted."""
        return coalesce(
            *(
                when(kind == name, threshold)
                for name, threshold in self.thresholds.items()
            )
        )


def fit_span_model(
    annotated: DataFrame, miss_cost: float = 2.0, max_candidates: int = MAX_CANDIDATES
) -> SpanModel:
    """Fit a span model on the features of at most ``max_candidates`` candidates from annotated texts.

    The trees are trained on three quarters of the texts. The rest are used to calibrate their log odds with Platt
    scaling and to select the threshold that minimizes the misclassification cost for each kind.

    Args:
        annotated: Rows with a ``text`` and its ground-truth ``spans``, structs of ``kind``, ``start`` and ``end``.
        miss_cost: Cost of a false negative (missed span) relative to a false positive (unnecessary redaction).
    """
    df, text_col = add_non_inlined_column(annotated, sanitize_text("text"))
    candidates = df.withColumn("candidate", explode(find_candidates(col(text_col))))
    is_match = exists("spans", lambda span: _spans_match(span, col("candidate")))
    examples = candidates.select(
        xxhash64(text_col, "candidate").alias("lot"),
        (pmod(xxhash64(text_col), _CALIBRATION_FOLDS) == 0).alias("calibrates"),
        coalesce(is_match, lit(False)).alias("label"),
        col("candidate.kind"),
        features(col("candidate")).alias("features"),
    )
    sample = bounded_sample(materialize(examples), "lot", max_candidates).collect()
    if not sample:
        raise ValueError(
            "the annotated texts hold nothing that looks like personal data"
        )

    _, held_out, labels, kinds, feature_matrix = map(np.array, zip(*sample))
    trees = fit_boosted_trees(
        feature_matrix[~held_out],
        labels[~held_out],
        n_trees=40,
        depth=5,
        rate=0.4,
        min_leaf_rows=3,
    )
    log_odds, labels, kinds = (
        trees.log_odds(feature_matrix[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    intercept, (slope,) = fit_logistic(log_odds[:, None], labels)
    probs = sigmoid(intercept + slope * log_odds)
    thresholds = {
        kind: _select_min_cost_threshold(
            probs[kinds == kind], labels[kinds == kind], miss_cost
        )
        for kind in PII_KINDS
    }
    return SpanModel(trees, intercept, float(slope), thresholds)


def _spans_match(span: Column, candidate: Column) -> Column:
    intersection = least(span["end"], candidate["end"]) - greatest(
        span["start"], candidate["start"]
    )
    union = greatest(span["end"], candidate["end"]) - least(
        span["start"], candidate["start"]
    )
    return (span["kind"] == candidate["kind"]) & (intersection >= _MIN_OVERLAP * union)


def _select_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""

    def cost(threshold: float) -> tuple[float, float]:
        predicted = probs >= threshold
        error_cost = (
            miss_cost * (labels & ~predicted).sum() + (~labels & predicted).sum()
        )
        return error_cost, abs(threshold - 1 / (1 + miss_cost))

    return float(min(_THRESHOLDS, key=cost))
