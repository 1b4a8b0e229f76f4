import math

import numpy as np
import pytest

from tapewise.llm import queries
from tapewise.llm.embeddings import find_near_duplicate_vectors
from tests.helpers import assert_rows
from tests.llm.corpus import (
    brute_force_components,
    make_dataframe,
    with_conflicting_columns,
    write_corpus,
)

EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0, -0.0],
    [1.0, None, 0.0],
    [1.0, math.nan, 0.0],
    [-math.inf, 1.0, 0.0],
    [1.0, 0.0],
]


def all_pairs_groups(rows, min_cosine):
    adjacency = np.zeros((len(rows), len(rows)), bool)
    blocks = {}
    for i, (_, vector, label) in enumerate(rows):
        if (
            label is not None
            and vector
            and None not in vector
            and any(vector)
            and all(map(math.isfinite, vector))
        ):
            blocks.setdefault((label, len(vector)), []).append(i)
    for indices in blocks.values():
        points = np.array([rows[i][1] for i in indices], np.float32).astype(float)
        norms = np.linalg.norm(points, axis=1)
        adjacency[np.ix_(indices, indices)] = (
            points @ points.T / np.outer(norms, norms) >= min_cosine
        )
    np.fill_diagonal(adjacency, False)
    ids = [row[0] for row in rows]
    assignments = zip(
        ids, adjacency.sum(axis=1).tolist(), brute_force_components(ids, adjacency)
    )
    return [
        (vec_id, n_links, component_id, vec_id == component_id)
        for vec_id, n_links, component_id in assignments
    ]


def generate_embeddings(dimensions, count):
    rng = np.random.default_rng(dimensions)
    cluster = rng.normal(size=dimensions) + 0.05 * rng.normal(
        size=(count // 3, dimensions)
    )
    points = np.vstack([rng.normal(size=(count, dimensions)), cluster]) * rng.uniform(
        0.1, 9, (count + len(cluster), 1)
    )
    vectors = [*points.tolist(), *[points[0].tolist()] * 60, *EDGE_CASE_VECTORS * 4]
    ids = rng.permutation(len(vectors)).tolist()
    rows = [
        (ids[i], vector, [0, 0, 1, None][i % 7 % 4]) for i, vector in enumerate(vectors)
    ]
    return [*rows, rows[1], (None, *rows[2][1:])]


@pytest.mark.usefixtures("large_data_plans")
@pytest.mark.parametrize(
    ("dimensions", "min_cosine", "cell_rows"), [(3, 0.98, 12), (8, 0.8, 40)]
)
def test_link_counts_and_components_match_brute_force(
    spark, dimensions, min_cosine, cell_rows
):
    rows = generate_embeddings(dimensions, 500)
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(make_dataframe(spark, rows, "embeddings")),
        min_cosine,
        "label",
        cell_rows,
    )
    assert_rows(result_df, all_pairs_groups(rows, min_cosine))


def test_threshold_is_inclusive_and_extreme_doubles_do_not_overflow(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [-(2.0**900), 0.0]),
        (4, [-3 * 2.0**-900, -4.001 * 2.0**-900]),
    ]
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), 0.6
    )
    assert_rows(
        result_df, [(1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True), (4, 0, 4, True)]
    )


def test_cross_cell_links_are_counted_once_and_use_double_precision(spark):
    step, count = 2 * math.pi / 240, 240
    circle_rows = [
        (i, [math.cos(i * step), math.sin(i * step)], 0) for i in range(count)
    ]
    max_angle = 10 * step + 1e-9
    below_threshold_rows = [
        (-1, [1.0, 0.0], 1),
        (-2, [math.cos(max_angle + 1e-9), math.sin(max_angle + 1e-9)], 1),
    ]
    vectors_df = spark.createDataFrame(
        circle_rows + below_threshold_rows,
        "vec_id long, embedding array<double>, label int",
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, math.cos(max_angle), "label", cell_rows=15
    )
    assert_rows(
        result_df,
        [
            *((i, 20, 0, i == 0) for i in range(count)),
            (-1, 0, -1, True),
            (-2, 0, -2, True),
        ],
    )


def test_embedding_groups_query_links_only_within_labels(spark, tmp_path):
    rows = generate_embeddings(64, 150)
    assert_rows(
        queries.embedding_groups(spark, write_corpus(tmp_path, embeddings=rows)),
        all_pairs_groups(rows, 0.98),
    )
