"""A per-symbol GARCH(1,1) model with variance targeting (Bollerslev, 1986).

With the long-run variance v fixed, the recursion h[t+1] = v(1 - alpha - beta) + alpha r[t]^2 + beta h[t] unrolls
to h[t] = v + alpha s[t], where s[t+1] = beta s[t] + r[t]^2 - v. So s is computed once per beta and reused for
every alpha.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from tapewise.operators.bars import build_price_bars
from tapewise.plans.groups import Columns, map_groups

# Upper bound on alpha + beta.
_MAX_PERSISTENCE = 0.99
# Grid coordinates are in thousandths. The search starts with a step of 0.1, then refines around the best point.
_GRID_SCALE = 1000
_GRID_STEPS = (100, 20, 5)
_OUTPUT_SCHEMA = (
    "symbol string, return_count bigint, long_run_variance double, alpha double, beta double, "
    "log_likelihood double, next_variance double"
)


def fit_conditional_variance(ticks: DataFrame, min_returns: int = 50) -> DataFrame:
    """Fit GARCH(1,1) to each symbol's close-to-close minute log returns and forecast the next return's variance.

    A task holds one value per active minute of a symbol, regardless of the symbol's tick count.
    """

    def fit_symbol(key: tuple, bars: Columns) -> Iterator[tuple]:
        closes = bars["close_price"]
        squared_returns = np.log(closes[1:] / closes[:-1]) ** 2
        if len(squared_returns) >= min_returns and squared_returns.any():
            yield *key, len(squared_returns), squared_returns.mean(), *_grid_search(
                squared_returns
            )

    closes = build_price_bars(ticks).select("symbol", "window_end_ms", "close_price")
    return map_groups(
        closes, ["symbol"], fit_symbol, _OUTPUT_SCHEMA, order=["window_end_ms"]
    )


def _grid_search(squared_returns: np.ndarray) -> tuple[float, float, float, float]:
    """Return the best alpha and beta found, their log-likelihood and the one-step-ahead variance forecast."""
    alpha, beta, radius = 0, 0, _GRID_SCALE
    for step in _GRID_STEPS:
        offsets = np.arange(-radius, radius + 1, step)
        alphas, betas = (
            np.unique((centre + offsets).clip(0, _GRID_SCALE))
            for centre in (alpha, beta)
        )
        alpha, beta, log_likelihood, forecast = max(
            _iter_best_fit_per_beta(squared_returns, alphas, betas),
            key=lambda fit: fit[2],
        )
        radius = step
    return alpha / _GRID_SCALE, beta / _GRID_SCALE, log_likelihood, forecast


def _iter_best_fit_per_beta(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> Iterator[tuple]:
    long_run_variance = squared_returns.mean()
    decay_factors = betas / _GRID_SCALE
    shock_sums = np.zeros((len(squared_returns) + 1, len(betas)))
    for t, shock in enumerate(squared_returns - long_run_variance):
        shock_sums[t + 1] = decay_factors * shock_sums[t] + shock
    for beta, shock_sum in zip(betas, shock_sums.T, strict=True):
        valid_alphas = alphas[
            alphas / _GRID_SCALE + beta / _GRID_SCALE <= _MAX_PERSISTENCE
        ]
        if len(valid_alphas):
            variances = long_run_variance + np.outer(
                valid_alphas / _GRID_SCALE, shock_sum
            )
            log_likelihoods = -0.5 * (
                np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]
            ).sum(axis=1)
            best_index = log_likelihoods.argmax()
            yield valid_alphas[best_index], beta, log_likelihoods[
                best_index
            ], variances[best_index, -1]
