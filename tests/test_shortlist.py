"""Test that nearest-neighbour search within a cell is exact without comparing all pairs."""

import numpy as np
import pytest

from shotspark.operators import shortlist
from shotspark.operators.ward import local


def make_clusters(means, sizes):
    return local.Clusters(np.arange(len(means)), sizes, np.zeros(len(means)), means)


@pytest.mark.parametrize("count", [1, 8, 24])
@pytest.mark.parametrize("reach", [np.inf, 9.0])
@pytest.mark.parametrize("layout", ["cloud", "lattice", "far apart"])
def test_search_matches_brute_force(layout, reach, count):
    rng = np.random.default_rng(count)
    rows = np.arange(1_100)
    means = rng.normal(size=(len(rows), 5))
    layouts = {
        "lattice": means.round() / 10,
        "far apart": means + 1e6 * (rows % 2)[:, None],
    }
    cell = make_clusters(layouts.get(layout, means), 3 ** rng.integers(0, 4, len(rows)))
    pairs = (cell.take(indices.ravel()) for indices in np.indices([len(rows)] * 2))
    cost_matrix = local.merge_costs(*pairs).reshape(len(rows), -1) + np.diag(
        [np.inf] * len(rows)
    )
    expected_neighbours = cost_matrix.argsort(axis=1, kind="stable")[:, :count]
    expected_costs = np.take_along_axis(cost_matrix, expected_neighbours, axis=1)

    neighbours, costs = local.find_nearest_clusters(cell, cell, count, reach)
    in_range = expected_costs <= reach
    assert in_range.any() and np.array_equal(costs <= reach, in_range)
    assert np.array_equal(neighbours[in_range], expected_neighbours[in_range])
    assert np.array_equal(costs[in_range], expected_costs[in_range])


def test_search_prunes_most_pairs_in_full_cell(monkeypatch):
    original_visits = shortlist._visits
    pair_counts = []

    def spy_visits(*args):
        for queries, leaf in original_visits(*args):
            pair_counts.append(len(queries) * len(leaf))
            yield queries, leaf

    monkeypatch.setattr(shortlist, "_visits", spy_visits)
    cell = make_clusters(
        np.random.default_rng(0).random((4_096, 7)), np.ones(4_096, int)
    )
    local.find_nearest_clusters(cell, cell, 8)
    assert sum(pair_counts) < 4_096**2 / 2
