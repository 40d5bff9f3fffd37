"""k-means|| initialization (Bahmani et al., 2012), with a scan count independent of k.

Each round samples many candidates at once, weighted by their squared distance to the nearest
existing candidate. A final scan computes the size and mean of each candidate's cluster, and this
small set of weighted means is clustered in memory, with several restarts for each k.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql.functions import desc

from shotspark import schemas
from shotspark.operators.kmeans.lloyd import run_lloyd
from shotspark.operators.kmeans.points import PointBlock, CachedPoints
from shotspark.operators.kmeans.weighted import (
    min_squared_distances,
    run_weighted_lloyd,
    kmeans_plus_plus,
)

SAMPLING_ROUNDS = 3
NUM_STARTS = 10
# Each round samples twice as many candidates as the largest k, and at least this many.
_MIN_SAMPLES_PER_ROUND = 100


def init_centres(
    points: CachedPoints, k_values: Sequence[int], seed: int
) -> list[np.ndarray]:
    """Return the best of ``NUM_STARTS`` initializations per k, or an empty list for empty input."""
    rng = np.random.default_rng(seed)
    sample_size = max(2 * max(k_values), _MIN_SAMPLES_PER_ROUND)
    candidates = np.empty((0, len(points.columns)))
    for salt in rng.integers(2**63, size=SAMPLING_ROUNDS, dtype=np.uint64) * 2 + 1:
        if not len(sampled := _draw(points, candidates, sample_size, salt)):
            break
        candidates = np.unique(np.vstack([candidates, sampled]), axis=0)
    if not len(candidates):
        return []

    (summary,) = run_lloyd(points, [candidates], max_passes=1)
    means, sizes = summary.means.points, summary.sizes
    initial_centres = [
        kmeans_plus_plus(means, sizes, max(k_values), rng) for _ in range(NUM_STARTS)
    ]
    trials = (
        [run_weighted_lloyd(means, sizes, centres[:k]) for centres in initial_centres]
        for k in k_values
    )
    return [min(results, key=lambda result: result[0])[1] for results in trials]


def _draw(
    points: CachedPoints, candidates: np.ndarray, sample_size: int, salt: np.uint64
) -> np.ndarray:
    """Sample up to ``sample_size`` rows that aren't already candidates, in a single scan.

    This is weighted reservoir sampling: each row's priority is its cost divided by an exponential
    variate. Taking the highest priorities samples in proportion to cost without computing the total
    cost, and each task only needs to keep its own top rows.
    """
    column_names = ["speed", *(f"x{i}" for i in range(len(points.columns)))]

    def take_top_priority(rows: np.ndarray) -> np.ndarray:
        rows = rows[np.argsort(-rows[:, 0])[:sample_size]]
        return rows[rows[:, 0] > 0]

    def sample_partition(blocks: Iterator[PointBlock]) -> np.ndarray:
        reservoir = np.empty((0, len(column_names)))
        for random_keys, values in blocks:
            exp_variates = -np.log((((random_keys * salt) >> 12) + 0.5) / 2**52)
            costs = min_squared_distances(values, candidates) if len(candidates) else 1
            reservoir = take_top_priority(
                np.vstack([reservoir, np.column_stack([costs / exp_variates, values])])
            )
        return reservoir.T

    schema = schemas.struct(**schemas.columns_of_type(column_names, schemas.DOUBLE))
    top_rows = points.scan(
        sample_partition,
        schema,
        lambda df: df.orderBy(desc("speed")).limit(sample_size),
    )
    return take_top_priority(top_rows)[:, 1:]
