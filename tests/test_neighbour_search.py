"""Test nearest-neighbour search with same-group exclusion and radius-based candidate pruning."""

import numpy as np
import pyarrow as pa

from shotspark.operators import neighbours
from tests.comparing import assert_rows


def test_cross_cell_query_returns_only_candidates_within_radius():
    cell = {
        "name": [1, 2, 3, 4, 9],
        "kind": ["a", "b", None, "c", "a"],
        "x": [0.0, 1.0, 2.0, 3.0, -1.0],
        "radius": [-1.0] * 4 + [2.5],
        "cell": [1] * 5,
        "visiting": [False] * 4 + [True],
    }
    result = pa.Table.from_batches(
        neighbours._search_cells(["x"], 3, [pa.record_batch(cell)])
    )
    assert result.to_pylist() == [{"name": 9, "neighbour": 2, "distance": 2.0}]


def test_ties_and_group_exclusion_match_brute_force(spark):
    points = np.random.default_rng(0).integers(0, 9, size=(1_500, 3))
    groups = [f"k{i % 5}" if i % 5 else None for i in range(len(points))]
    rows = [(i, groups[i], *point) for i, point in enumerate(points.tolist())]
    df = spark.createDataFrame(rows, "id bigint, kind string, x int, y int, z int")
    expected = []
    for i, point in enumerate(points):
        order = ((points - point) ** 2).sum(axis=1).argsort(kind="stable").tolist()
        candidates = [
            j for j in order if j != i and (groups[i] is None or groups[j] != groups[i])
        ]
        expected += [(i, rank, j) for rank, j in enumerate(candidates[:5], 1)]
    result = neighbours.nearest_neighbours(
        df, "id", ["x", "y", "z"], "kind", 5, cell_rows=800
    )
    assert_rows(result.drop("distance"), expected)
