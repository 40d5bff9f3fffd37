"""Cluster centres and k-means fit results."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    get,
    greatest,
    sqrt,
    try_divide,
    zip_with,
)

from shotspark import schemas
from shotspark.functions.values import alias_columns, safe_divide
from shotspark.functions.vectors import double_array, squared_distances
from shotspark.storage import create_small_df, write_table

_MODEL_SCHEMA = schemas.struct(
    cluster=schemas.INT,
    position=schemas.INT,
    feature=schemas.STRING,
    value=schemas.DOUBLE,
)


@dataclass(frozen=True)
class Centres:
    """Cluster centres: one row of ``points`` per cluster, indexed from 0."""

    columns: tuple[str, ...]
    points: np.ndarray

    def nearest(self) -> Column:
        """Return the index of each row's nearest centre, breaking ties by lowest index."""
        distances = squared_distances(self.columns, self.points)
        return (array_position(distances, array_min(distances)) - 1).cast("int")

    def distance_to(self, cluster: Column) -> Column:
        """Return the Euclidean distance from each row to the centre of ``cluster``."""
        return sqrt(get(squared_distances(self.columns, self.points), cluster))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the centres as a Parquet table with one row per cluster and feature."""
        rows = [
            (i, j, self.columns[j], value)
            for (i, j), value in np.ndenumerate(self.points)
        ]
        write_table(create_small_df(spark, rows, _MODEL_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Centres":
        """Load centres written by :meth:`save`."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        columns = tuple(row.feature for row in rows if row.cluster == 0)
        return cls(columns, np.reshape([row.value for row in rows], (-1, len(columns))))


class KMeansFit(NamedTuple):
    """The result of a k-means fit.

    Rows are assigned to the nearest centre in ``assigning``, and ``means`` holds the resulting
    cluster means. For each cluster, ``sizes`` holds the row count and ``costs`` the sum of squared
    distances to the mean.
    """

    assigning: Centres
    means: Centres
    sizes: np.ndarray
    costs: np.ndarray

    @property
    def rows(self) -> int:
        """The total row count across all clusters."""
        return int(self.sizes.sum())

    @property
    def cost(self) -> float:
        """The within-cluster sum of squares (WCSS)."""
        return float(self.costs.sum())

    def silhouettes(self, df: DataFrame) -> DataFrame:
        """Add ``cluster`` and ``silhouette`` columns to the training data, using squared distances.

        A row's mean squared distance to a cluster's rows equals its squared distance to the cluster
        mean plus the cluster's variance, so no pairwise comparisons are needed. The score is 0 for
        singleton clusters, or if there is only one cluster.
        """
        cluster = col("cluster")
        sizes = double_array(self.sizes)
        variances = double_array(self.costs / np.maximum(self.sizes, 1))
        centre_distances = squared_distances(self.means.columns, self.means.points)
        avg_distances = zip_with(
            centre_distances, variances, lambda distance, variance: distance + variance
        )
        assigned_df = df.select(
            "*",
            *alias_columns(cluster=self.assigning.nearest(), _to_rows=avg_distances)
        )

        cluster_size = get(sizes, cluster)
        intra_distance = try_divide(
            get("_to_rows", cluster) * cluster_size, cluster_size - 1
        )
        other_distances = F.filter(
            "_to_rows", lambda _, i: (i != cluster) & (get(sizes, i) > 0)
        )
        inter_distance = array_min(other_distances)
        silhouette = safe_divide(
            inter_distance - intra_distance, greatest(intra_distance, inter_distance)
        )
        return assigned_df.withColumn("silhouette", silhouette).drop("_to_rows")
