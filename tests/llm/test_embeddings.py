"""Tests for the embedding range join, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from eventweir.llm import queries
from eventweir.llm.embeddings import assign_cells, find_near_duplicates
from eventweir.runtime import create_local_dataframe
from tests.llm.corpora import find_reachable_nodes, min_non_null
from tests.rows import assert_rows_equal, run_duckdb_query


def make_vectors_df(spark, rows):
    df = create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label int"
    )
    return df.selectExpr(
        "*", "'extra' AS n_links", "'extra' AS content", "'extra' AS component_id"
    )


def l2_normalize(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def brute_force_dedup(rows):
    ids, matrix, labels = map(np.array, zip(*rows, strict=True))
    adjacency = (
        (l2_normalize(matrix) @ l2_normalize(matrix).T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(rows), dtype=bool)
    )
    component_ids = [
        min_non_null(ids[list(component)])
        for component in find_reachable_nodes(len(rows), np.argwhere(adjacency))
    ]
    return list(
        zip(
            ids, adjacency.sum(axis=1), component_ids, ids == component_ids, strict=True
        )
    )


@pytest.mark.parametrize(("cell_size", "tile_size"), [(8, 4096), (150, 40)])
def test_edges_across_cells_and_tiles_are_counted_once(spark, cell_size, tile_size):
    rng = np.random.default_rng(3)
    scattered = rng.normal(size=(900, 4))
    clustered = 1 + rng.normal(size=(300, 4)) / 10
    matrix = np.vstack(
        [scattered, clustered, scattered[:50], 3 * scattered[:20], np.ones((200, 4))]
    )
    rows = [
        (vec_id, vector, vec_id % 2) for vec_id, vector in enumerate(matrix.tolist())
    ]
    assert_rows_equal(
        find_near_duplicates(make_vectors_df(spark, rows), 0.98, cell_size, tile_size),
        brute_force_dedup(rows),
    )


def test_similar_vectors_are_colocated_in_a_primary_cell_with_low_replication():
    points = l2_normalize(np.random.default_rng(4).normal(size=(3000, 5)))
    cells = assign_cells(points, points[:100], 0.2)
    similar_pairs = np.argwhere(points @ points.T >= 0.98)
    assert all(
        cells[left][0] in cells[right] or cells[right][0] in cells[left]
        for left, right in similar_pairs
    )
    assert any(cells[left][0] != cells[right][0] for left, right in similar_pairs)
    assert np.mean([len(assigned_cells) for assigned_cells in cells]) < 3


def test_handles_invalid_vectors_nulls_and_extreme_magnitudes(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    singletons = [(100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    duplicates = [
        (2, [1.0, 0.0], 1),
        (2, [1.0, 0.0], 1),
        (1, [1e300, 0.0], 1),
        (None, [1e-320, 0.0], 1),
    ]
    expected = [
        (2, 3, 1, False),
        (2, 3, 1, False),
        (1, 3, 1, True),
        (None, 3, 1, False),
        (None, 0, None, False),
    ]
    result_df = find_near_duplicates(
        make_vectors_df(spark, [*singletons, *duplicates, (None, None, None)]),
        cell_size=1,
    )
    assert_rows_equal(
        result_df, expected + [(vec_id, 0, vec_id, True) for vec_id, _, _ in singletons]
    )


def test_handles_empty_input(spark):
    assert_rows_equal(find_near_duplicates(make_vectors_df(spark, [])), [])


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.embedding_duplicates(spark, corpus_dir),
        run_duckdb_query(queries.EMBEDDING_COMPONENTS_SQL, corpus_dir),
    )
