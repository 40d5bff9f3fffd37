"""In-memory k-means on group means, weighted by group size."""

import math

import numpy as np


def relative_distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's squared distances to the centres, up to a per-row additive constant.

    The origin is shifted to the centres' coordinate-wise median, so an outlier causes no loss of
    precision.
    """
    origin = np.sort(centres, axis=0)[(len(centres) - 1) // 2]
    shifted = centres - origin
    distances = (values - origin) @ (-2 * shifted.T)
    distances += (shifted * shifted).sum(axis=1)
    return distances


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean norm of each row."""
    return np.einsum("ij,ij->i", vectors, vectors)


def min_squared_distances(values: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each row's squared distance to its nearest centre."""
    return squared_norms(
        values - centres[relative_distances(values, centres).argmin(axis=1)]
    )


def kmeans_plus_plus(
    values: np.ndarray, weights: np.ndarray, max_k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``max_k`` distinct centres by greedy k-means++ (Arthur and Vassilvitskii, 2007).

    The first k centres are a valid initialization for k clusters.
    """
    selected = [rng.choice(len(values), p=weights / weights.sum())]
    costs = weights * squared_norms(values - values[selected[0]])
    while len(selected) < max_k and costs.any():
        candidates = rng.choice(
            len(values), 2 + int(math.log(max_k)), p=costs / costs.sum()
        )
        candidate_costs = [
            np.minimum(costs, weights * squared_norms(values - values[i]))
            for i in candidates
        ]
        best = np.sum(candidate_costs, axis=1).argmin()
        selected, costs = [*selected, candidates[best]], candidate_costs[best]
    return values[selected]


def run_weighted_lloyd(
    values: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run weighted Lloyd's algorithm to convergence and return the final cost and centres.

    Centres of empty clusters are unchanged.
    """
    cost, rows = math.inf, np.arange(len(values))
    while True:
        labels = relative_distances(values, centres).argmin(axis=1)
        offsets = values - centres[labels]
        previous_cost = cost
        if not (cost := weights @ squared_norms(offsets)) < previous_cost:
            return cost, centres
        membership = np.zeros((len(centres), len(values)))
        membership[labels, rows] = weights
        centres = (
            centres
            + membership @ offsets / np.maximum(membership.sum(axis=1), 1)[:, None]
        )
