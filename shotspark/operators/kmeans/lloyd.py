"""Distributed Lloyd's algorithm that updates multiple sets of centres in each scan.

Near convergence, centres move slowly for dozens of passes and only rows close to a cluster boundary
are reassigned. With look-ahead, a scan therefore aggregates rows into groups: one for the core of
each cluster, and many thin ones along its boundaries. Whole groups are then reassigned in memory
until convergence. The result is a valid clustering of all rows whose cost is no higher, and the
next scan continues from it with thinner groups. The number of groups depends only on the number of
clusters.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

from shotspark import schemas
from shotspark.operators.kmeans.model import Centres, KMeansFit
from shotspark.operators.kmeans.points import PointBlock, CachedPoints
from shotspark.operators.kmeans.weighted import (
    relative_distances,
    run_weighted_lloyd,
    squared_norms,
)

# Boundary groups are keyed by neighbouring cluster, distance layer and side of each random plane.
_BORDERS, _LAYERS, _PLANES = 6, 10, 4
# Width of the boundary band, as a multiple of the largest centre shift in the last pass. The layer
# thresholds within the band halve every two layers.
_LOOKAHEAD_ITERATIONS = 3
# A centre shift below this fraction of the cluster's radius is treated as rounding error.
_TOLERANCE = 1e-12


def run_lloyd(
    points: CachedPoints,
    initial_centres: Sequence[np.ndarray],
    max_passes: int | None = None,
    look_ahead: bool = False,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm and return one fit per set of initial centres.

    Each pass assigns every row to its nearest centre and moves each centre to the mean of its rows;
    centres of empty clusters are unchanged. Tasks reduce their rows to partial sums, so no input
    rows are shuffled. A fit converges when its centres already equal the cluster means, or when the
    only remaining reassignments are ties, which don't change the cost.
    """
    fits: dict[int, KMeansFit] = {}
    active = {
        i: _Grouping.first(centres.astype(float), look_ahead)
        for i, centres in enumerate(initial_centres)
    }
    for _ in count() if max_passes is None else range(max_passes):
        if not active:
            break
        scan_results = zip(active.items(), _sum_by_group(points, [*active.values()]))
        active = {}
        for (fit_id, grouping), sums in scan_results:
            previous_fit = fits.get(fit_id)
            fit = grouping.fit(sums, points.columns)
            fits[fit_id] = fit
            if _centres_moved(fit) and (
                previous_fit is None or fit.cost < previous_fit.cost
            ):
                active[fit_id] = grouping.following(sums, fit.means.points)
    return [fits[fit_id] for fit_id in range(len(initial_centres))]


def _centres_moved(fit: KMeansFit) -> bool:
    cost_reductions = fit.sizes * squared_norms(fit.means.points - fit.assigning.points)
    return bool((cost_reductions > _TOLERANCE**2 * fit.costs).any())


@dataclass(frozen=True)
class _Grouping:
    """Centres and the width of the boundary ``band`` within which rows are split into groups.

    Without a ``band``, each cluster is a single group. Each group is aggregated to its row count
    and the sums of its rows' squared distances and offsets from their centre.
    """

    centres: np.ndarray
    band: float | None
    number: int = 0

    @classmethod
    def first(cls, centres: np.ndarray, look_ahead: bool) -> "_Grouping":
        """Create the initial grouping, before any centre shift is known."""
        spread = np.sqrt(centres.var(axis=0).sum())
        return cls(centres, spread / 2 if look_ahead and spread else None)

    @property
    def per_cluster(self) -> int:
        """The number of groups in each cluster."""
        num_borders = min(len(self.centres) - 1, _BORDERS)
        return 1 + (num_borders * _LAYERS * 2**_PLANES if self.band else 0)

    def add_up(self, values: np.ndarray) -> list[np.ndarray]:
        """Compute the partial sums per group for a block of rows."""
        distances = relative_distances(values, self.centres)
        labels = distances.argmin(axis=1)
        offsets, group_ids = values - self.centres[labels], labels * self.per_cluster
        if self.band:
            group_ids += self._border_groups(distances, labels, offsets)
        terms = (None, squared_norms(offsets), *offsets.T)
        return [
            np.bincount(group_ids, term, len(self.centres) * self.per_cluster)
            for term in terms
        ]

    def fit(self, sums: np.ndarray, columns: tuple[str, ...]) -> KMeansFit:
        """Build the fit for the current centres from the group sums."""
        totals = sums.reshape(len(self.centres), self.per_cluster, -1).sum(axis=1)
        sizes = totals[:, 0]
        costs = totals[:, 1]
        offsets = totals[:, 2:]
        shift = offsets / np.maximum(sizes, 1)[:, None]
        costs = (costs - (shift * offsets).sum(axis=1)).clip(min=0)
        centres = (
            Centres(columns, points) for points in (self.centres, self.centres + shift)
        )
        return KMeansFit(*centres, sizes, costs)

    def following(self, sums: np.ndarray, means: np.ndarray) -> "_Grouping":
        """Return the grouping for the next scan."""
        if not self.band:
            return _Grouping(means, None)
        non_empty = np.flatnonzero(sums[:, 0])
        sizes = sums[non_empty, 0]
        offsets = sums[non_empty, 2:]
        group_means = (
            self.centres[non_empty // self.per_cluster] + offsets / sizes[:, None]
        )
        _, centres = run_weighted_lloyd(group_means, sizes, means)
        max_shift = np.sqrt(squared_norms(centres - self.centres).max())
        return _Grouping(centres, _LOOKAHEAD_ITERATIONS * max_shift, self.number + 1)

    def _border_groups(
        self, distances: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        rows = np.arange(len(labels))
        centres = self.centres
        min_distances, distances[rows, labels] = distances[rows, labels], np.inf
        second_nearest = distances.argmin(axis=1)
        centre_distances = np.linalg.norm(centres[:, None] - centres, axis=2)
        border = (
            centre_distances.argsort(axis=1).argsort(axis=1)[labels, second_nearest] - 1
        ).clip(0, _BORDERS - 1)

        # The margin is 2 * (distance between the two centres) * (row's distance to the boundary).
        margin = distances[rows, second_nearest] - min_distances
        band_margin = 2 * self.band * centre_distances[labels, second_nearest]
        in_band = margin < band_margin
        relative_margin = np.divide(
            margin, band_margin, out=np.ones(len(rows)), where=in_band
        )
        layer = np.searchsorted(2 ** (np.arange(1 - _LAYERS, 0) / 2), relative_margin)
        planes = np.random.default_rng(self.number).normal(
            size=(centres.shape[1], _PLANES)
        )
        side = (offsets @ planes > 0) @ 2 ** np.arange(_PLANES)
        return np.where(in_band, 1 + (border * _LAYERS + layer) * 2**_PLANES + side, 0)


def _sum_by_group(points: CachedPoints, groupings: list[_Grouping]) -> list[np.ndarray]:
    """Compute a matrix of per-group sums for each grouping in a single scan."""
    end_offsets = np.cumsum(
        [len(grouping.centres) * grouping.per_cluster for grouping in groupings]
    )
    sum_cols = [f"sum{i}" for i in range(2 + len(points.columns))]

    def aggregate_partition(blocks: Iterator[PointBlock]) -> list[np.ndarray]:
        totals = np.zeros((len(sum_cols), end_offsets[-1]))
        for block in blocks:
            for grouping, sums in zip(
                groupings, np.hsplit(totals, end_offsets[:-1]), strict=True
            ):
                sums += grouping.add_up(block.values)
        non_empty = np.flatnonzero(totals[0])
        return [non_empty, *totals[:, non_empty]]

    schema = schemas.struct(
        group=schemas.BIGINT, **schemas.columns_of_type(sum_cols, schemas.DOUBLE)
    )
    partial_sums = points.scan(
        aggregate_partition, schema, lambda df: df.groupBy("group").sum(*sum_cols)
    )
    totals = np.zeros((end_offsets[-1], len(sum_cols)))
    np.add.at(totals, partial_sums[:, 0].astype(int), partial_sums[:, 1:])
    return np.vsplit(totals, end_offsets[:-1])
