"""Nearest-neighbour candidate search within a grid cell, pruned to avoid comparing all pairs."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_LEAF_ROWS = 128
_SEEKERS_AT_ONCE = 512
_ROUNDING = 1e-12


class PointSet(NamedTuple):
    """Points stored as parallel arrays, with their coordinates in ``place``.

    The cost of a pair is its squared distance divided by the sum of its ``ease`` values. Points in
    the same ``group`` are never paired.
    """

    place: np.ndarray
    group: np.ndarray
    ease: np.ndarray


def find_candidate_pairs(
    seekers: PointSet,
    hosts: PointSet,
    count: int,
    reach: np.ndarray | float,
    tie_tolerance: float = 0.0,
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, reference) indices covering each query's ``count`` lowest-cost pairs.

    ``seekers`` are the query points, ``hosts`` the reference points and ``reach`` the maximum cost.
    The result may include extra candidates.

    The reference points are split into k-d tree leaves. Each query searches the leaf with the
    smallest lower bound first, and prunes leaves that cannot improve its result. Costs come from a
    matrix product whose rounding error depends on the query, so all near ties are returned and the
    caller must recompute their exact costs. Costs below ``tie_tolerance`` are treated as equal.
    """
    origin = np.median(hosts.place, axis=0)
    queries = seekers.place - origin
    refs = hosts.place - origin
    query_sq_norm = (queries * queries).sum(axis=1)
    ref_sq_norm = (refs * refs).sum(axis=1)
    left = np.column_stack([-2 * queries, query_sq_norm, np.ones(len(queries))])
    right = np.column_stack([refs, np.ones(len(refs)), ref_sq_norm])
    tolerance = _ROUNDING * query_sq_norm / seekers.ease + tie_tolerance
    limit = reach * (1 + _ROUNDING) + tolerance

    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for batch, leaf in _visits(seekers, hosts, limit):
        approx_cost = left[batch] @ right[leaf].T
        approx_cost /= np.add.outer(seekers.ease[batch], hosts.ease[leaf])
        is_candidate = approx_cost <= limit[batch, None]
        is_candidate &= seekers.group[batch, None] != hosts.group[leaf]
        if len(overfull := np.flatnonzero(is_candidate.sum(axis=1) > count)):
            costs = np.where(is_candidate[overfull], approx_cost[overfull], np.inf)
            rows = batch[overfull]
            kth_cost = np.partition(costs, count - 1)[:, count - 1]
            limit[rows] = np.minimum(
                limit[rows], kth_cost + _ROUNDING * np.abs(kth_cost) + tolerance[rows]
            )
            is_candidate[overfull] &= costs <= limit[rows, None]
        query_idx, ref_idx = np.divmod(np.flatnonzero(is_candidate), len(leaf))
        candidates.append(
            (batch[query_idx], leaf[ref_idx], approx_cost[query_idx, ref_idx])
        )

    query_idx, ref_idx, approx_cost = map(np.concatenate, zip(*candidates, strict=True))
    is_candidate = approx_cost <= limit[query_idx]
    return query_idx[is_candidate], ref_idx[is_candidate]


def select_lowest_cost_pairs(
    query_idx: np.ndarray, cost: np.ndarray, tie_break: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and zero-based ranks of each query's ``count`` lowest-cost pairs."""
    order = np.lexsort((tie_break, cost, query_idx))
    rank = np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
    return order[rank < count], rank[rank < count]


def _visits(
    seekers: PointSet, hosts: PointSet, limit: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (query batch, leaf) index arrays where the leaf's lower bound is within ``limit``.

    The caller may lower ``limit`` in place during iteration.
    """
    leaves = _split_into_leaves(hosts.place, np.arange(len(hosts.place)))
    coords = np.ascontiguousarray(seekers.place.T)
    lower_bounds = np.empty((len(leaves), len(limit)))
    for i, leaf in enumerate(leaves):
        leaf_points = hosts.place[leaf]
        diff = coords - coords.clip(
            leaf_points.min(axis=0)[:, None], leaf_points.max(axis=0)[:, None]
        )
        lower_bounds[i] = (diff * diff).sum(axis=0) / (
            seekers.ease + hosts.ease[leaf].max()
        )
    best_leaf = lower_bounds.argmin(axis=0)
    for is_first_pass in (True, False):
        for i, leaf in enumerate(leaves):
            rows = np.flatnonzero(
                ((best_leaf == i) == is_first_pass) & (lower_bounds[i] <= limit)
            )
            for start in range(0, len(rows), _SEEKERS_AT_ONCE):
                yield rows[start : start + _SEEKERS_AT_ONCE], leaf


def _split_into_leaves(points: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Recursively split ``rows`` into leaves at the median of the highest-variance axis."""
    if len(rows) <= _LEAF_ROWS:
        return [rows]
    node_points, mid = points[rows], len(rows) // 2
    rows = rows[np.argpartition(node_points[:, node_points.var(axis=0).argmax()], mid)]
    return _split_into_leaves(points, rows[:mid]) + _split_into_leaves(
        points, rows[mid:]
    )
