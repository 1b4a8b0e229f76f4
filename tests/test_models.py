"""Validate models using NumPy references, synthetic data with known structure, and out-of-time accuracy."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pytest

from tapewise.models import baselines, clusters, early_warning, factor
from tapewise.operators import correlations
from tapewise.operators.ticks import filter_tradable
from tapewise.queries import market, sql
from tapewise.sources.tables import FEED_TICKS, INSTRUMENTS
from tests.brute_force import group_by, tradable_windows
from tests.helpers import (
    assert_rows,
    at,
    end_ms,
    make_dataframe,
    read_table,
    records,
    run_sql,
    make_tick,
    to_tuples,
)


@pytest.fixture(params=["recorded", "awkward"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_windows_by_symbol(data_dir, minutes=1):
    """Map each symbol to its (window end, ticks) pairs in chronological order."""
    windows = tradable_windows(read_table(data_dir, "feed_ticks"), minutes)
    return {
        symbol: [(key[1], windows[key]) for key in keys]
        for symbol, keys in group_by(windows, lambda key: key[0]).items()
    }


def read_ticks_and_instruments(spark, data_dir):
    return filter_tradable(FEED_TICKS.read(spark, data_dir)), INSTRUMENTS.read(
        spark, data_dir
    )


def area_under_curve(scores, labels):
    scores, labels = np.array(scores), np.array(labels)
    negative_scores = np.sort(scores[~labels])
    concordant_counts = (
        sum(
            negative_scores.searchsorted(scores[labels], side)
            for side in ("left", "right")
        )
        / 2
    )
    return concordant_counts.mean() / len(negative_scores)


@pytest.mark.parametrize("cutoff_minute", [0, 3])
def test_rank_deficient_fits_return_null(spark, cutoff_minute):
    # The history is so short that the 5- and 20-minute means are identical, and the tick count is always two per minute.
    rows = [
        make_tick(f"S{index}", price, 60 * minute)
        for index, minute in product(range(9), range(5))
        for price in (100.0, 100 + (index * minute) % 7)
    ]
    ticks_df = make_dataframe(spark, "feed_ticks", rows)
    cutoff = at(60 * cutoff_minute)
    expected = [(None,)] * 9 * (5 - cutoff_minute)
    assert_rows(
        baselines.forecast_volatility(ticks_df, cutoff).select("forecast"), expected
    )
    assert_rows(
        baselines.score_outliers(ticks_df, cutoff).select("outlier_score"), expected
    )


def test_early_warning_returns_base_rate_without_training_anomalies(spark):
    ticks_df = make_dataframe(
        spark,
        "feed_ticks",
        [make_tick("A", 100.0, 60 * minute) for minute in range(10)],
    )
    assert_rows(
        early_warning.predict_anomalies(ticks_df, at(540)),
        [("A", end_ms(10), False, 0.1)],
    )


def test_clusters_are_independent_of_input_partitioning(spark, recorded):
    ticks_df = filter_tradable(FEED_TICKS.read(spark, recorded))
    assert_rows(
        clusters.cluster_symbols(ticks_df.repartition(5)),
        to_tuples(clusters.cluster_symbols(ticks_df).toArrow()),
    )


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_feature_vectors_get_one_cluster_each(spark, kinds):
    tick_counts = [10] * 30 + list(range(10, 10 + kinds))
    rows = [
        make_tick(f"S{index}", 5.0, 60 * minute)
        for index, tick_count in enumerate(tick_counts)
        for minute in range(tick_count)
    ]
    clustered_rows = records(
        clusters.cluster_symbols(make_dataframe(spark, "feed_ticks", rows))
    )
    assignments = {(row["tick_count"], row["cluster_id"]) for row in clustered_rows}
    assert sorted(cluster_id for _, cluster_id in assignments) == [*range(kinds)]


def compute_garch_likelihood_and_variance(squared_returns, alpha, beta):
    variance = long_run_variance = np.mean(squared_returns)
    log_likelihood = 0.0
    for squared_return in squared_returns:
        log_likelihood -= (math.log(variance) + squared_return / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, variance


def compute_leading_factor(data_dir):
    listed_symbols = {row["symbol"] for row in read_table(data_dir, "instruments")}
    returns = {
        (symbol, end): np.clip(
            ticks[-1]["price"] / prev_ticks[-1]["price"] - 1, -0.05, 0.05
        )
        for symbol, windows in group_windows_by_symbol(data_dir, minutes=5).items()
        for (prev_end, prev_ticks), (end, ticks) in pairwise(windows)
        if symbol in listed_symbols and end - prev_end == 300_000
    }
    symbols, window_ends = (sorted(set(labels)) for labels in zip(*returns))
    left_vectors, singular_values, _ = np.linalg.svd(
        [[returns.get((symbol, end), 0) for end in window_ends] for symbol in symbols]
    )
    loadings = left_vectors[:, 0] * np.sign(left_vectors[:, 0].sum())
    explained_variance_ratio = float(
        singular_values[0] ** 2 / (singular_values**2).sum()
    )
    return [
        (
            symbol,
            sum((symbol, end) in returns for end in window_ends),
            loading,
            explained_variance_ratio,
        )
        for symbol, loading in zip(symbols, loadings.tolist())
    ]


def test_factor_loadings_match_leading_singular_vector(spark, data_dir):
    assert_rows(
        market.market_factor_loadings(spark, data_dir), compute_leading_factor(data_dir)
    )


def test_factor_loadings_with_reduced_basis_match_full_svd(spark, awkward):
    loadings_df = factor.compute_factor_loadings(
        *read_ticks_and_instruments(spark, awkward), basis_size=6
    )
    assert_rows(loadings_df, compute_leading_factor(awkward), tolerance=1e-5)


def test_factor_loadings_are_null_for_constant_prices(spark):
    ticks_df = make_dataframe(
        spark, "feed_ticks", [make_tick("A", 5.0, 300 * window) for window in range(3)]
    )
    assert_rows(
        factor.compute_factor_loadings(
            ticks_df, make_dataframe(spark, "instruments", [("A", 5.0, None)])
        ),
        [("A", 2, None, None)],
    )


@pytest.mark.parametrize(
    ("operator", "query"),
    [
        (correlations.sector_correlations, "sector_pair_correlations"),
        (correlations.comoving_groups, "comoving_symbol_groups"),
    ],
)
def test_tiled_sector_correlations_match_reference_sql(
    spark, data_dir, operator, query
):
    tiled_df = operator(*read_ticks_and_instruments(spark, data_dir), block_symbols=2)
    assert_rows(tiled_df, to_tuples(run_sql(data_dir, sql.load_statement(query))))
