"""Pairwise return correlations within sectors, and groups of strongly correlated symbols.

To avoid a self-join on returns, each sector's symbols are hashed into blocks, and a task correlates one pair of
blocks (a tile) using dense matrices. A typical sector fits in one block; a very large sector is split into many
similarly sized tiles distributed across the cluster.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    sequence,
    size,
    xxhash64,
)

from tapewise.operators.market import MIN_RETURNS, collect_return_series
from tapewise.plans.components import find_connected_components
from tapewise.plans.groups import Columns, GroupFunction, map_groups
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

SYMBOLS_PER_BLOCK = 256
MIN_EDGE_CORRELATION = 0.6


def sector_correlations(
    ticks: DataFrame,
    instruments: DataFrame,
    min_windows: int = MIN_RETURNS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Compute the Pearson correlation of returns for sector peers with at least ``min_windows`` common windows.

    Only the common windows are used. The correlation is null if either symbol's returns are constant over them.
    """

    def correlate_pairs(tile_key: tuple, series: Columns) -> Iterator[tuple]:
        symbols = series["symbol"]
        for row, peers, counts, correlations in _pairwise_correlations(
            series, tile_key, min_windows
        ):
            for peer, count, correlation in zip(
                symbols[peers], counts.tolist(), correlations.tolist()
            ):
                yield symbols[row], peer, tile_key[0], count, correlation

    schema = "symbol_a string, symbol_b string, sector_id bigint, common_windows bigint, correlation double"
    correlations = _map_tiles(
        ticks, instruments, min_windows, block_symbols, correlate_pairs, schema
    )
    return correlations.withColumn("correlation", nanvl("correlation", lit(None)))


def comoving_groups(
    ticks: DataFrame,
    instruments: DataFrame,
    min_correlation: float = MIN_EDGE_CORRELATION,
    min_windows: int = MIN_RETURNS,
    block_symbols: int = SYMBOLS_PER_BLOCK,
) -> DataFrame:
    """Assign each listed symbol to its connected component in the graph of strongly correlated sector peers."""

    def find_spanning_edges(tile_key: tuple, series: Columns) -> Iterator[tuple]:
        # One edge per symbol, to the smallest symbol in its tile-local component, is enough to preserve connectivity.
        symbols = series["symbol"]
        roots = np.arange(len(symbols))
        for row, peers, _, correlations in _pairwise_correlations(
            series, tile_key, min_windows
        ):
            roots_to_merge = roots[
                np.append(peers[correlations >= min_correlation], row)
            ]
            if roots_to_merge.min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return (
            (symbols[row], symbols[root])
            for row, root in enumerate(roots)
            if row != root
        )

    edges = _map_tiles(
        ticks,
        instruments,
        min_windows,
        block_symbols,
        find_spanning_edges,
        "symbol string, peer string",
    )
    components = find_connected_components(edges).toDF("symbol", "group_symbol")
    group_sizes = materialize(
        components.groupBy("group_symbol").agg((F.count("*") + 1).alias("group_size"))
    )
    assignments = instruments.join(components, "symbol", "left")
    assignments = assignments.withColumn(
        "group_symbol", coalesce("group_symbol", "symbol")
    )
    group_size = coalesce("group_size", lit(1)).alias("group_size")
    return lookup_join(assignments, group_sizes, ["group_symbol"], "left").select(
        "symbol", "group_symbol", group_size
    )


def _map_tiles(
    ticks: DataFrame,
    instruments: DataFrame,
    min_windows: int,
    block_symbols: int,
    tile_func: GroupFunction,
    schema: str,
) -> DataFrame:
    sector_symbols = instruments.filter(col("sector_id").isNotNull()).select(
        "symbol", "sector_id"
    )
    block_counts = sector_symbols.groupBy("sector_id").agg(
        ceil(F.count("*") / block_symbols).alias("blocks")
    )
    sector_symbols = sector_symbols.join(
        block_counts.filter("blocks > 1"), "sector_id", "left"
    ).fillna(1, "blocks")
    tiles = (
        collect_return_series(ticks)
        .filter(size("windows") >= min_windows)
        .join(sector_symbols, "symbol")
        .withColumn("block", pmod(xxhash64("symbol"), "blocks"))
        .withColumn("other_block", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {
                "low_block": least("block", "other_block"),
                "high_block": greatest("block", "other_block"),
            }
        )
        .drop("blocks", "other_block")
    )
    return map_groups(
        tiles,
        ["sector_id", "low_block", "high_block"],
        tile_func,
        schema,
        order=["symbol"],
    )


def _pairwise_correlations(
    series: Columns, tile_key: tuple, min_windows: int
) -> Iterator[tuple]:
    """Yield ``(row, peers, common window counts, correlations)``, where peers are later rows with enough overlap."""
    _, low_block, high_block = tile_key
    windows, column_indices = np.unique(
        np.concatenate(series["windows"]), return_inverse=True
    )
    row_indices = np.arange(len(series["symbol"]))
    returns = np.full((len(row_indices), len(windows)), np.nan)
    returns[
        row_indices.repeat([len(window_ends) for window_ends in series["windows"]]),
        column_indices,
    ] = np.concatenate(series["changes"])

    has_return = ~np.isnan(returns)
    common_counts = (has_return.astype(float) @ has_return.T.astype(float)).astype(
        np.int64
    )
    in_tile = (low_block == high_block) | (series["block"][:, None] != series["block"])
    is_pair = np.triu(in_tile & (common_counts >= min_windows), 1)
    for row in np.flatnonzero(is_pair.any(axis=1)):
        peers = np.flatnonzero(is_pair[row])
        common_mask = has_return[peers] & has_return[row]
        centered_row = _mean_center(
            np.broadcast_to(returns[row], common_mask.shape), common_mask
        )
        centered_peers = _mean_center(returns[peers], common_mask)
        with np.errstate(invalid="ignore"):
            correlations = np.vecdot(centered_row, centered_peers) / np.sqrt(
                np.vecdot(centered_row, centered_row)
                * np.vecdot(centered_peers, centered_peers)
            )
        yield row, peers, common_counts[row, peers], correlations.clip(-1, 1)


def _mean_center(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Mean-center the values selected by ``mask`` in each row and set the rest to 0.

    Shifting by the first selected value makes a constant row exactly 0, regardless of rounding error in its mean.
    """
    first_values = np.take_along_axis(
        values, mask.argmax(axis=1, keepdims=True), axis=1
    )
    shifted = np.where(mask, values - first_values, 0.0)
    return shifted - mask * (
        shifted.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    )
