"""In-memory Ward agglomeration within one grid cell. Costs are squared Ward distances."""

from typing import NamedTuple

import numpy as np

from shotspark.operators.shortlist import (
    PointSet,
    select_lowest_cost_pairs,
    find_candidate_pairs,
)

# Keeps a merge's height just above its children's despite rounding error, so that sorting by
# height always puts children first.
ROUND_UP_FACTOR = 1 + 2.0**-51


class Clusters(NamedTuple):
    """Parallel arrays, sorted by name. ``height`` is the height of a cluster's latest merge."""

    name: np.ndarray
    size: np.ndarray
    height: np.ndarray
    mean: np.ndarray

    def take(self, indices: np.ndarray) -> "Clusters":
        """Return the clusters at the given row indices."""
        return Clusters(*(values[indices] for values in self))


class Merges(NamedTuple):
    """Each cluster's parent row (its own if not absorbed), and that merge's height and size."""

    left: np.ndarray
    height: np.ndarray
    size: np.ndarray

    def lowest(self, count: int) -> "Merges":
        """Undo all but the ``count`` lowest merges."""
        rows = np.arange(len(self.left))
        absorbed = rows[self.left != rows]
        undone = absorbed[
            np.lexsort((absorbed, self.left[absorbed], self.height[absorbed]))
        ][max(count, 0) :]
        left = self.left.copy()
        left[undone] = undone
        return self._replace(left=left)

    def roots(self) -> np.ndarray:
        """Return the row index of each cluster's root, found by pointer jumping."""
        root = self.left
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        return root


class NeighbourBounds(NamedTuple):
    """Per-cluster nearest neighbours and cost bounds, for a task that holds only some clusters.

    ``partner`` is the row index of the global nearest neighbour, or the cluster's own index if that
    neighbour is outside the task, and ``cost`` is the cost of merging with that neighbour.
    ``unseen`` is a lower bound on the cost of merging with any cluster outside the task.
    """

    partner: np.ndarray
    cost: np.ndarray
    unseen: np.ndarray


def ward_cost_factor(
    size: np.ndarray | int, other_size: np.ndarray | int
) -> np.ndarray:
    """Return the factor that converts a squared centroid distance into a merge cost."""
    return 1 / (0.5 / size + 0.5 / other_size)


def merge_costs(left: Clusters, right: Clusters) -> np.ndarray:
    """Compute row-wise merge costs, with bit-identical results in every task."""
    delta = left.mean - right.mean
    return sum(delta.T * delta.T) * ward_cost_factor(left.size, right.size)


def find_nearest_clusters(
    queries: Clusters,
    candidates: Clusters,
    k: int,
    max_cost: np.ndarray | float = np.inf,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and costs of each query's ``k`` nearest candidates.

    Results have one row per query, sorted by cost and name, and ``k`` is capped at the number of
    candidates. A query never matches itself, and candidates above its ``max_cost`` may be omitted.
    Unfilled slots have infinite cost.
    """
    if not (np.isfinite(queries.mean).all() and np.isfinite(candidates.mean).all()):
        raise ValueError("clusters can only be compared if all values are finite")
    k = min(k, len(candidates.name))
    point_sets = (
        PointSet(side.mean, side.name, 0.5 / side.size)
        for side in (queries, candidates)
    )
    query_idx, candidate_idx = find_candidate_pairs(*point_sets, k, max_cost)
    pair_costs = merge_costs(queries.take(query_idx), candidates.take(candidate_idx))
    best, rank = select_lowest_cost_pairs(query_idx, pair_costs, candidate_idx, k)

    self_idx = np.searchsorted(candidates.name, queries.name).clip(
        max=len(candidates.name) - 1
    )
    indices = np.repeat(self_idx[:, None], k, axis=1)
    costs = np.full((len(self_idx), k), np.inf)
    indices[query_idx[best], rank], costs[query_idx[best], rank] = (
        candidate_idx[best],
        pair_costs[best],
    )
    return indices, costs


def agglomerate(
    clusters: Clusters, max_cost: float = np.inf, outlook: NeighbourBounds | None = None
) -> Merges:
    """Repeatedly merge mutual nearest neighbours, up to ``max_cost``.

    Without ``outlook``, ``clusters`` is treated as the whole dataset. With it, a merge is made only
    if no cluster outside the task could prevent it, so every merge is in the global dendrogram.
    Ward linkage is reducible: merging never brings a cluster closer to a third. A cluster therefore
    needs a new search only when its partner merges, and one that is ineligible stays ineligible.
    """
    active = np.arange(len(clusters.name))
    state = clusters.take(active)
    merges = Merges(active.copy(), state.height.copy(), state.size.copy())
    if outlook is None:
        partner, cost = (
            column[:, 0] for column in find_nearest_clusters(state, state, 1)
        )
        remote_bound = np.full(len(active), np.inf)
    else:
        partner, cost, remote_bound = (values.copy() for values in outlook)
    is_eligible = (partner != active) & (cost <= max_cost)
    searched_all = True
    while len(eligible := active[is_eligible[active]]) > 1:
        a = eligible[
            (partner[partner[eligible]] == eligible)
            & is_eligible[partner[eligible]]
            & (eligible < partner[eligible])
        ]
        if not len(a) and (searched_all or outlook is not None):
            break
        b = partner[a]
        size = state.size[a] + state.size[b]
        height = np.maximum(
            np.sqrt(cost[a]),
            ROUND_UP_FACTOR * np.maximum(state.height[a], state.height[b]),
        )
        # Lance-Williams update for a singleton outside the task, which is the lowest-cost case.
        weighted = (state.size[a] + 1) * remote_bound[a] + (
            state.size[b] + 1
        ) * remote_bound[b]
        remote_bound[a] = (weighted - cost[a]) / (size + 1)
        state.mean[a] += (state.mean[b] - state.mean[a]) * (state.size[b] / size)[
            :, None
        ]
        state.size[a], state.height[a] = size, height
        merges.left[b], merges.height[b], merges.size[b] = a, height, size

        is_eligible[b], active = False, active[merges.left[active] == active]
        # With tied costs, rounding can leave cached partners in a cycle with no mutual pair.
        searched_all = not len(a)
        stale = eligible[
            is_eligible[eligible] & (searched_all | np.isin(partner[eligible], [a, b]))
        ]
        nearest_idx, costs = find_nearest_clusters(
            state.take(stale), state.take(active), 1
        )
        partner[stale], cost[stale] = active[nearest_idx[:, 0]], costs[:, 0]
        is_eligible[stale] = (cost[stale] <= max_cost) & (
            cost[stale] < remote_bound[stale]
        )
    return merges


def apply_merges(clusters: Clusters, merges: Merges) -> Clusters:
    """Apply the merges and return the surviving clusters."""
    root_idx, group = np.unique(merges.roots(), return_inverse=True)
    result = clusters.take(root_idx)
    is_absorbed = merges.left != np.arange(len(group))
    np.add.at(result.size, group[is_absorbed], clusters.size[is_absorbed])
    np.maximum.at(result.height, group[is_absorbed], merges.height[is_absorbed])
    mean_shift = (clusters.mean - result.mean[group]) * (
        clusters.size / result.size[group]
    )[:, None]
    np.add.at(result.mean, group, mean_shift)
    return result
