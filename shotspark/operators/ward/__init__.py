"""Distributed Ward clustering (Ward, 1963), since MLlib has no agglomerative clustering.

The distance between clusters of sizes a and b is sqrt(2ab / (a + b)) times the distance between
their centroids. A cluster's ID is its lowest key, and ties are broken by lowest ID.

Reciprocal nearest neighbours can be merged at any time without changing the dendrogram
(Murtagh, 1983), so many merges can run in parallel across tasks. A grid partitions the space into
cells of bounded size, and ``local`` holds the per-cell logic run by each task. ``graph`` implements
the exact merge passes and ``steps`` the approximate ones. Each pass materializes one level (see
``levels``), and ``linkage`` runs passes until the clustering is complete.
"""

from shotspark.operators.ward.linkage import (
    WardMethod,
    cut_tree,
    ward_clusters,
    ward_tree,
)

__all__ = ["WardMethod", "cut_tree", "ward_clusters", "ward_tree"]
