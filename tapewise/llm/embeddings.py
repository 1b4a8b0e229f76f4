"""Near-duplicate vector detection using an exact range join in a metric space.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum Euclidean distance, the search radius. Pivots
partition the space into Voronoi cells, and a vector's home cell is that of its nearest pivot. Neighbours in different
cells lie on opposite sides of the hyperplane halfway between the two pivots. By the triangle inequality their distances
to that boundary sum to at most the radius, so one of them is within *half* the radius of it. A vector is therefore
replicated, as a visitor, only to cells whose boundary is that close. If two vectors are replicated to each other's home
cells, their link is counted in the lower-numbered cell. Each cell is then joined independently.

The choice of pivots affects performance, never the result. Pruning works best on clustered vectors. Vectors spread
uniformly over many dimensions are close to many boundaries, so the cost approaches quadratic in the group size, as it
does for every exact method. The work is still split into tiles of bounded size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from tapewise.llm.links import BLOCK_ROWS, compare_in_cells, find_duplicate_groups
from tapewise.llm.sampling import bounded_sample
from tapewise.plans.groups import Columns
from tapewise.plans.lineage import materialize
from tapewise.plans.lookup import lookup_join

MAX_PIVOTS = 1_024
_MIN_PIVOTS = 2
_SAMPLES_PER_PIVOT = 8
_VECTOR_BATCH_SIZE = 1_024
# Widens the search radius by far more than rounding error could shrink it.
_TOLERANCE = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    cell_rows: int = BLOCK_ROWS,
    max_pivots: int = MAX_PIVOTS,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine similarity of at least ``min_cosine`` and group them into connected components.

    Similarity is computed in double precision. Only vectors of the same length are compared and, if ``within`` is set,
    only those with the same value in that column. A vector has no links if it is null, empty or zero, contains a null
    or non-finite value, or has a null in ``within``. Duplicate rows are treated as separate vectors, so they link to
    each other. Null ids are ignored when choosing the component id, which is null only if all of the component's ids
    are null. Other columns are ignored.

    Args:
        cell_rows: Target number of vectors per pivot in a group. Larger cells are split into blocks of about this size.
        max_pivots: Maximum number of pivots. Also bounds the sample they are chosen from, at eight rows per pivot.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (the number of other rows directly linked to it),
        ``component_id`` (the smallest id in its connected component) and ``kept`` (whether that is its own id).
    """
    rows = vectors.select(vec_id, vector, col(within) if within else lit(0)).toDF(
        "vec_id", "vector", "group"
    )
    # Combine two hashes into a 128-bit digest to use as the join key instead of the full vector.
    digest = struct(
        *(
            xxhash64(lit(salt), "group", "vector").alias(salt)
            for salt in ("low", "high")
        )
    )
    rows = rows.withColumn(
        "digest",
        when(col("group").isNotNull() & _is_finite_nonzero(col("vector")), digest),
    )
    nodes = materialize(_assign_nodes_to_cells(rows, min_cosine, cell_rows, max_pivots))

    comparer = partial(_make_cosine_comparer, min_cosine)
    edges = materialize(
        compare_in_cells(
            _explode_cell_members(nodes),
            ["group", "length", "cell"],
            comparer,
            cell_rows,
        )
    )

    link_counts = edges.groupBy("node").agg(
        F.sum("linked_copies").alias("linked_copies")
    )
    groups = find_duplicate_groups(
        nodes.select("node", "digest", "first_id", "copies"), edges
    )
    groups = groups.join(link_counts, "node", "left")
    n_links = col("copies") - 1 + coalesce("linked_copies", lit(0))
    component_lookup = materialize(
        groups.select("digest", "component_id", n_links.alias("n_links"))
    )
    result = lookup_join(
        rows.select("vec_id", "digest"), component_lookup, ["digest"], "left"
    ).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component_id", "vec_id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _is_finite_nonzero(vector: Column) -> Column:
    """Check that a vector is finite and non-zero. Spark sorts NaN above infinity, so one comparison rejects both."""
    return forall(vector, lambda x: F.abs(x) < math.inf) & exists(
        vector, lambda x: x != 0
    )


def _assign_nodes_to_cells(
    rows: DataFrame, min_cosine: float, cell_rows: int, max_pivots: int
) -> DataFrame:
    """Deduplicate vectors into nodes and assign their ``cells``, home cell first.

    Materialize the result to keep the generated node ids stable.
    """
    pivot_count = least(
        greatest(ceil(col("count") / cell_rows), lit(_MIN_PIVOTS)), lit(max_pivots)
    )
    group_sizes = materialize(
        rows.groupBy("group").count().withColumn("n_pivots", pivot_count)
    )
    n_rows, n_pivots = (
        value or 0
        for value in group_sizes.agg(F.sum("count"), F.max("n_pivots")).first()
    )

    valid_rows = rows.filter(col("digest").isNotNull())
    sample = (
        bounded_sample(valid_rows, "vec_id", _SAMPLES_PER_PIVOT * n_pivots, n_rows)
        .select("vector")
        .toArrow()
    )
    pivots = _select_farthest_pivots(
        sample["vector"].to_numpy(zero_copy_only=False), n_pivots
    )

    by_vector = valid_rows.groupBy("group", "digest", "vector")
    nodes = by_vector.agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
    cells = _assign_cells(
        pivots, math.sqrt(max(2 - 2 * min_cosine, 0)), col("vector"), col("n_pivots")
    )
    nodes_with_cells = lookup_join(nodes, group_sizes, ["group"]).withColumn(
        "cells", cells
    )
    return nodes_with_cells.withColumn("node", monotonically_increasing_id())


def _explode_cell_members(nodes: DataFrame) -> DataFrame:
    """Return one row per node and cell. On a node's home row, ``visited`` lists its lower-numbered cells."""
    home = col("cells")[0]
    is_home = col("cell") == col("cells")[0]
    return nodes.withColumn("cell", explode("cells")).select(
        "group",
        size("vector").alias("length"),
        "cell",
        "node",
        "copies",
        "vector",
        home.alias("home"),
        is_home.alias("is_home"),
        F.filter("cells", lambda cell: is_home & (cell < home)).alias("visited"),
    )


def _make_cosine_comparer(
    min_cosine: float, tile: Columns
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Build a comparer that prunes clear non-matches in single precision and checks the rest in double precision."""
    points = _rescale_vectors(np.stack(tile["vector"]))
    sq_norms = np.einsum("ij,ij->i", points, points)
    unit_f32 = (points / np.sqrt(sq_norms[:, None])).astype(np.float32)
    # Allow for twice the maximum rounding error in a dot product of unit vectors.
    prefilter_threshold = min_cosine - (points.shape[1] + 3) * float(
        np.finfo(np.float32).eps
    )

    visited = np.concatenate(tile["visited"])
    has_visited = np.zeros((len(points), tile["home"].max() + 1), bool)
    has_visited[
        np.repeat(np.arange(len(points)), list(map(len, tile["visited"]))), visited
    ] = True

    def are_linked(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        links = unit_f32[left] @ unit_f32[right].T >= prefilter_threshold
        is_candidate = links.any(axis=1)
        left = left[is_candidate]
        cosines = (
            points[left]
            @ points[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
        )
        links[is_candidate] = (cosines >= min_cosine) & ~has_visited[left][
            :, tile["home"][right]
        ]
        return links

    return are_linked


def _select_farthest_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, so that every prefix of them is well spread."""
    points = np.zeros((max(len(sample), 1), max(map(len, sample), default=1)))
    for point, vector in zip(points, sample):
        point[: len(vector)] = _normalize_vectors(vector[None])
    selected = [0]
    max_cosines = np.full(len(points), -np.inf)
    while len(selected) < n_pivots:
        max_cosines = np.maximum(max_cosines, points @ points[selected[-1]])
        if max_cosines.min() > 1 - _TOLERANCE or max_cosines.argmin() in selected:
            break
        selected.append(max_cosines.argmin())
    return points[selected]


def _assign_cells(
    pivots: np.ndarray, radius: float, vector: Column, n_pivots: Column
) -> Column:
    """Return a vector's home cell among the first ``n_pivots`` cells, followed by the cells it is replicated to."""

    @arrow_udf("array<int>")
    def assign_cells_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for vector_batch, pivot_counts in batches:
            vectors = vector_batch.to_numpy(zero_copy_only=False)
            lengths = vector_batch.value_lengths().to_numpy()
            cells = np.empty(len(vectors), object)
            for length in np.unique(lengths):
                voronoi = _VoronoiPartitioner(pivots, length)
                indices = np.flatnonzero(lengths == length)
                for rows in np.array_split(
                    indices, -(-len(indices) // _VECTOR_BATCH_SIZE)
                ):
                    home_cells, visit_masks = voronoi.place(
                        _normalize_vectors(np.stack(vectors[rows])),
                        pivot_counts.to_numpy()[rows],
                        radius,
                    )
                    for row, home_cell, visit_mask in zip(
                        rows, home_cells, visit_masks
                    ):
                        cells[row] = np.append(
                            home_cell, np.flatnonzero(visit_mask)
                        ).astype(np.int32)
            yield pa.array(cells, pa.list_(pa.int32()))

    return assign_cells_udf(vector, n_pivots)


class _VoronoiPartitioner:
    """Assigns vectors of one length to Voronoi cells.

    Any point is a valid pivot, so the pivots are truncated or zero-padded to that length.
    """

    def __init__(self, pivots: np.ndarray, length: int) -> None:
        self._pivots = np.pad(
            pivots[:, :length], ((0, 0), (0, max(length - pivots.shape[1], 0)))
        )
        self._squares = np.einsum("ij,ij->i", self._pivots, self._pivots)
        self._gaps = np.sqrt(
            np.maximum(
                self._squares[:, None]
                + self._squares
                - 2 * self._pivots @ self._pivots.T,
                0,
            )
        )

    def place(
        self, points: np.ndarray, n_pivots: np.ndarray, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's home cell and a mask of other cells whose boundary is within half the radius."""
        cells = np.arange(len(self._pivots))
        sq_dists = np.where(
            cells < n_pivots[:, None],
            1 + self._squares - 2 * points @ self._pivots.T,
            np.inf,
        )
        home_cells = sq_dists.argmin(axis=1)
        # Distance to a boundary = difference of the squared distances / (2 * distance between the pivots).
        is_near = (
            sq_dists - sq_dists.min(axis=1, keepdims=True)
            <= radius * self._gaps[home_cells] + _TOLERANCE
        )
        return home_cells, is_near & (cells != home_cells[:, None])


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and rescale so that squaring neither overflows nor underflows.

    Scaling by a power of two leaves cosine similarities unchanged.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
