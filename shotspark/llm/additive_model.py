"""A generalised additive classifier with pairwise interactions (Lou, Caruana et al., 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair.
Cyclic gradient boosting iterates over the tables and adds a shallow tree to each.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

# Added to each leaf's Hessian sum to shrink leaves with few rows towards zero.
_L2_REGULARIZATION = 0.1


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters. A cycle adds one tree per term; ``pairs`` counts the interaction terms."""

    cycles: int = 40
    learning_rate: float = 0.1
    bins: int = 128
    pairs: int = 8
    pair_cycles: int = 20
    pair_bins: int = 24


@dataclass(frozen=True)
class Term:
    """A lookup table with one axis per feature; ``edges`` holds each feature's bin edges."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: Sequence[int], all_edges: Sequence[np.ndarray]) -> "Term":
        """Create a term with a zero-filled table."""
        edges = tuple(all_edges[feature] for feature in features)
        return cls(
            tuple(features),
            edges,
            np.zeros([len(axis_edges) + 1 for axis_edges in edges]),
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        axes = zip(self.features, self.edges, strict=True)
        bins = [np.searchsorted(edges, rows[:, feature]) for feature, edges in axes]
        return np.ravel_multi_index(bins, self.table.shape)

    def sums(self, cells: np.ndarray, grad_hess: np.ndarray) -> np.ndarray:
        """Build histograms of the rows' gradients and Hessians, summed per cell."""
        sums = [np.bincount(cells, weights, self.table.size) for weights in grad_hess]
        return np.reshape(sums, (2, *self.table.shape))


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose log-odds are ``intercept`` plus one table entry per term."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        rows: np.ndarray,
        labels: np.ndarray,
        settings: BoostingSettings = BoostingSettings(),
    ) -> "AdditiveModel":
        """Fit the main effects first, then the feature pairs that best explain the residuals.

        Unless both classes occur, the model has no terms and predicts the smoothed positive rate.
        """
        num_positives = int(labels.sum())
        intercept = float(
            np.log((num_positives + 1) / (len(labels) - num_positives + 1))
        )
        if num_positives in (0, len(labels)):
            return cls(intercept, ())
        features = range(rows.shape[1])
        log_odds = np.full(len(labels), intercept)

        def boost(terms: list[Term], cycles: int) -> None:
            cells_by_term = [term.cells(rows) for term in terms]
            for _ in range(cycles):
                for term, cells in zip(terms, cells_by_term, strict=True):
                    tree = _fit_tree(
                        term.sums(cells, _gradients_and_hessians(log_odds, labels)),
                        depth=2,
                    )
                    term.table[...] += settings.learning_rate * tree
                    log_odds[...] += settings.learning_rate * tree.ravel()[cells]

        main_edges = [_quantile_bin_edges(column, settings.bins) for column in rows.T]
        main_effects = [Term.blank([feature], main_edges) for feature in features]
        boost(main_effects, settings.cycles)

        pair_edges = [
            _quantile_bin_edges(column, settings.pair_bins) for column in rows.T
        ]
        grad_hess = _gradients_and_hessians(log_odds, labels)
        pairs = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
        pairs.sort(
            key=lambda pair: -_quadrant_gains(
                pair.sums(pair.cells(rows), grad_hess)
            ).max()
        )
        boost(pairs[: settings.pairs], settings.pair_cycles)
        return cls(intercept, (*main_effects, *pairs[: settings.pairs]))

    def chances(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(rows)]
        return _sigmoid(log_odds)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _gradients_and_hessians(log_odds: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return each row's negative gradient and Hessian of the log loss."""
    probabilities = _sigmoid(log_odds)
    return np.array([labels - probabilities, probabilities * (1 - probabilities)])


def _quantile_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return roughly equal-frequency bin edges, each midway between adjacent distinct values."""
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower")
    lower_indices = np.unique(np.searchsorted(distinct, quantiles))
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_REGULARIZATION)


def _quadrant_gains(sums: np.ndarray) -> np.ndarray:
    """Return, for each cell of a pair's table, the gain of splitting both axes after that cell."""
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    quadrants = top_left, top - top_left, left - top_left, total - top - left + top_left
    return sum(map(_gain, quadrants))


def _fit_tree(sums: np.ndarray, depth: int) -> np.ndarray:
    """Fit a shallow regression tree over the bins and return each cell's leaf value.

    For a pair, the root splits the first axis and each child splits the second independently.
    """
    if depth == 0:
        return np.full(
            sums.shape[1:], sums[0].sum() / (sums[1].sum() + _L2_REGULARIZATION)
        )
    if sums.ndim == 3:
        children = np.split(
            sums, [_quadrant_gains(sums).max(axis=1).argmax() + 1], axis=1
        )
        subtrees = [
            np.tile(_fit_tree(child.sum(axis=1), depth - 1), (child.shape[1], 1))
            for child in children
        ]
        return np.concatenate(subtrees)
    left_sums = sums.cumsum(axis=1)
    split = (_gain(left_sums) + _gain(left_sums[:, -1:] - left_sums)).argmax() + 1
    return np.concatenate(
        [
            _fit_tree(child, depth - 1)
            for child in np.hsplit(sums, [split])
            if child.size
        ]
    )
