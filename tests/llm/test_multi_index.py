"""Tests for multi-index nearest-neighbour search, compared with brute force."""

import math
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from newsieve.llm import reports
from newsieve.llm.multi_index import MultiIndex, cells_by_distance, nearest_neighbours
from tests.support import assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for query_id in query_ids:
        cosines = (unit_vectors * unit_vectors[ids == query_id]).sum(axis=1)
        nearest = [i for i in np.lexsort((ids, -cosines)) if ids[i] != query_id][:k]
        yield from (
            (query_id, rank, int(ids[i]), float(cosines[i]))
            for rank, i in enumerate(nearest, 1)
        )


def recall(actual, expected):
    true_scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    hits = [row for row in actual if (row.query_id, row.vec_id) in true_scores]
    assert len(actual) == len(true_scores)
    assert all(
        row.score == pytest.approx(true_scores[row.query_id, row.vec_id], abs=1e-12)
        for row in hits
    )
    return len(hits) / len(true_scores)


def test_cells_are_ordered_by_summed_distance():
    first_distances = np.array([3.0, 0.0, 3.0, 1.5])
    second_distances = np.array([2.0, 0.5, 7.0])
    cells = list(cells_by_distance(first_distances, second_distances))
    assert sorted(cells) == list(product(range(4), range(3)))
    assert [first_distances[i] + second_distances[j] for i, j in cells] == sorted(
        np.add.outer(first_distances, second_distances).ravel()
    )


def test_recall_on_sample_embeddings(spark, data_dir):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict()
    vectors = dict(zip(table["vec_id"], table["embedding"]))
    expected = brute_force(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert (
        recall(reports.embedding_neighbours(spark, data_dir).collect(), expected) >= 0.9
    )


def test_skewed_clustered_vectors_need_few_probed_cells(stored, monkeypatch):
    monkeypatch.setattr("newsieve.llm.multi_index._TILE_ROWS", 150)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 16))[rng.integers(40, size=3000)] + 0.3 * rng.normal(
        size=(3000, 16)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    index = MultiIndex.build(
        stored(list(vectors.items()), VECTORS_SCHEMA), sample_size=1000
    )
    num_cells = index.cells_for_recall(index.entries.filter("vec_id % 10 = 1"), 5, 0.97)
    actual = index.search(
        index.entries.filter("vec_id % 10 = 0"), 5, num_cells
    ).collect()
    assert index.cell_sizes.sum() == 3000 and num_cells < index.cell_sizes.size / 10
    assert recall(actual, brute_force(vectors, range(0, 3000, 10), 5)) >= 0.9
    assert [row.vec_id for row in sorted(actual) if row.query_id == 0] == [
        3,
        6,
        9,
        12,
        15,
    ]

    # Querying with all rows creates 20 query strips, but an entry is replicated only to those that probe its centroid.
    for queries_df in (index.entries, index.entries.filter("vec_id = 1")):
        entries_df, probes_df = (
            df.select("first", "query_strip")
            for df in index.tiles(queries_df, 5, num_cells)
        )
        assert (
            entries_df.subtract(probes_df).isEmpty() and entries_df.count() < 6 * 3000
        )


def test_edge_case_vectors(stored):
    valid = {
        0: [1.0, 0.0, 0.0],
        1: [0.0, 1.0, 0.0],
        2: [0.0, 0.0, 1.0],
        3: [1.0, 1.0, 0.0],
    }
    invalid = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 0.0],
        [math.nan, 1.0, 0.0],
        [-math.inf, 1.0, 0.0],
    ]
    lower_dim = {50: [1.0, 0.0], 51: [1.0, 1.0]}
    rows = [
        *valid.items(),
        (1, valid[1]),
        (3, [1e300, 1e300, 0.0]),
        (None, valid[0]),
        *enumerate(invalid, 4),
    ]
    vectors_df = stored(
        [(*row, "theirs") for row in [*rows, *lower_dim.items()]],
        f"{VECTORS_SCHEMA}, score string",
    )
    expected = [*brute_force(valid, [0, 2], 5), *brute_force(lower_dim, [50], 5)]
    assert_rows(nearest_neighbours(vectors_df, col("vec_id") % 2 == 0, 5), expected)


@pytest.mark.parametrize("rows", [[], [(0, [2.0])], [(1, [1.0, 2.0]), (3, [2.0, 1.0])]])
def test_no_queries_or_no_candidates(stored, rows):
    assert (
        nearest_neighbours(
            stored(rows, VECTORS_SCHEMA), col("vec_id") % 2 == 0, 5
        ).collect()
        == []
    )
