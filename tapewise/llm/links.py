"""Group near duplicates from candidate cells without materializing the full list of pairs.

Near-duplicate operators first collapse exact duplicates into *nodes*. They then assign nodes to *cells*, so that any
two linked nodes share a cell that is the home cell of at least one of them. In any other cell, a node is a *visitor*.
This module compares the nodes within each cell and builds the connected components.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tapewise.plans.components import find_connected_components
from tapewise.plans.groups import Columns, map_groups
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

# Takes a tile's columns and returns a function that maps two arrays of row indices to a boolean matrix of links.
Comparer = Callable[[Columns], Callable[[np.ndarray, np.ndarray], np.ndarray]]

BLOCK_ROWS = 2_048
_ROWS_PER_COMPARISON = 256


def compare_in_cells(
    members: DataFrame,
    cell_keys: Sequence[str],
    comparer: Comparer,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compare each cell's home nodes with each other and with the cell's visitors.

    A cell with more than ``block_rows`` members is hash-partitioned into blocks of about that size. Each pair of blocks
    is a *tile* that can run on any task. A tile emits at most one row per member, however many links it finds.

    Args:
        members: Rows with the non-null ``cell_keys`` columns, ``node``, its number of ``copies``, ``is_home``, and
            any columns the comparer reads. This DataFrame is evaluated more than once.

    Returns:
        One row per linked ``node`` and tile, with the ``linked_copies`` found in that tile and a ``peer`` that
        represents the node's connected component within the tile.
    """

    def compare_tile(_: tuple, tile: Columns) -> Iterable[tuple]:
        are_linked = comparer(tile)
        nodes = tile["node"]
        copies = tile["copies"]
        left_rows = np.flatnonzero(tile["is_left"])
        right_rows = np.flatnonzero(tile["is_right"])
        linked_copies = np.zeros(len(nodes), np.int64)
        roots = np.arange(len(nodes))
        for start in range(0, len(left_rows), _ROWS_PER_COMPARISON):
            left_batch = left_rows[start : start + _ROWS_PER_COMPARISON]
            is_new_pair = ~tile["is_left"][right_rows] | (
                left_batch[:, None] < right_rows
            )
            links = are_linked(left_batch, right_rows) & is_new_pair
            left_mask = links.any(axis=1)
            right_mask = links.any(axis=0)
            left = left_batch[left_mask]
            right = right_rows[right_mask]
            links = links[left_mask][:, right_mask]
            linked_copies[left] += np.einsum("lr,r->l", links, copies[right])
            linked_copies[right] += np.einsum("lr,l->r", links, copies[left])
            roots = _union_components(roots, left, right, links)
        linked_rows = np.flatnonzero(linked_copies)
        return zip(
            nodes[linked_rows].tolist(),
            linked_copies[linked_rows].tolist(),
            nodes[roots[linked_rows]].tolist(),
        )

    tiles = _assign_tiles(members, cell_keys, block_rows)
    schema = "node long, linked_copies long, peer long"
    return map_groups(
        tiles,
        [*cell_keys, "left_block", "right_block"],
        compare_tile,
        schema,
        order=["node"],
    )


def find_duplicate_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that have links or multiple ``copies``, labelled with their connected component.

    ``root`` is the smallest node in the component, and ``component_id`` is the smallest ``first_id``.
    """
    components = find_connected_components(edges.select("node", "peer"))
    roots = components.union(components.select("root", "root").distinct())
    duplicates = nodes.join(roots, "node", "left").filter(
        col("root").isNotNull() | (col("copies") > 1)
    )
    duplicates = materialize(duplicates.withColumn("root", coalesce("root", "node")))
    component_ids = materialize(
        duplicates.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(duplicates, component_ids, ["root"])


def _assign_tiles(
    members: DataFrame, cell_keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Replicate each member to every tile it belongs to. Visitor blocks are numbered after home blocks."""
    is_home, block = col("is_home"), col("block")
    sizes = members.groupBy(*cell_keys).agg(
        count_if(is_home).alias("homes"), count_if(~is_home).alias("visitors")
    )
    oversized_cells = sizes.filter(col("homes") + col("visitors") > block_rows)
    n_home_blocks = greatest(ceil(col("homes") / block_rows), lit(1))
    n_visitor_blocks = coalesce(ceil(col("visitors") / block_rows), lit(0))
    block_id = (
        when(is_home, pmod(xxhash64("node"), n_home_blocks))
        .when(
            n_visitor_blocks > 0,
            n_home_blocks + pmod(xxhash64("node"), n_visitor_blocks),
        )
        .otherwise(0)
    )
    partner_blocks = sequence(
        lit(0), n_home_blocks - 1 + when(is_home, n_visitor_blocks).otherwise(0)
    )
    replicated = lookup_join(
        members, materialize(oversized_cells), cell_keys, "left"
    ).select(
        *members.columns,
        block_id.alias("block"),
        explode(partner_blocks).alias("partner"),
    )
    return replicated.withColumns(
        {
            "left_block": least(block, "partner"),
            "right_block": greatest(block, "partner"),
            "is_left": is_home & (block <= col("partner")),
            "is_right": block >= col("partner"),
        }
    ).drop("is_home", "block", "partner")


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, links: np.ndarray
) -> np.ndarray:
    """Merge a link matrix into the union-find array ``roots`` and return the smallest index in each row's component.

    Each pass processes one link per row, so a fully connected cluster needs only one or two passes.
    """
    while (unmerged := links & (roots[left, None] != roots[right])).any():
        pending_left = np.flatnonzero(unmerged.any(axis=1))
        pending_right = np.flatnonzero(unmerged.any(axis=0))
        left_idx = np.append(pending_left, unmerged.argmax(axis=0)[pending_right])
        right_idx = np.append(unmerged.argmax(axis=1)[pending_left], pending_right)
        endpoint_roots = roots[left[left_idx]], roots[right[right_idx]]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
