"""k-means for multiple values of k at once, with seeded or user-supplied initial centres.

MLlib fits one k per run, from a single random initialization that the caller can't supply. A cost
curve over fifteen values of k would take hundreds of scans, and a poor initialization would distort
it. Here the rows are packed and cached once (``points``), all fits are initialized by the same four
scans (``seeding``), and each scan of Lloyd's algorithm is shared by all fits that have not yet
converged (``lloyd``). Between scans, only bounded-size summaries are processed (``weighted``).
"""

from shotspark.operators.kmeans.fitting import (
    cost_curve,
    fit_kmeans,
    refine_centres,
    with_clusters,
)
from shotspark.operators.kmeans.model import Centres, KMeansFit

__all__ = [
    "Centres",
    "KMeansFit",
    "cost_curve",
    "fit_kmeans",
    "refine_centres",
    "with_clusters",
]
