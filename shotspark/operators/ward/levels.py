"""Materialized cluster tables passed between the steps of Ward clustering."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import ArrayType, StructType

from shotspark.functions.vectors import as_matrix
from shotspark.operators.ward import local
from shotspark.schemas import BIGINT, DOUBLE, DOUBLES, struct, columns_of_type
from shotspark.storage import materialize_with_metrics

# A cluster's nearest neighbours by ascending cost. Any unlisted cluster costs at least ``reach``.
NEIGHBOURS_SCHEMA = struct(names=ArrayType(BIGINT), costs=DOUBLES, reach=DOUBLE)

_IS_SURVIVOR = "name = into"
_IS_SETTLED = "array_size(neighbours.names) <=> 0"
_IS_UNSETTLED = f"{_IS_SURVIVOR} AND NOT {_IS_SETTLED}"


@dataclass(frozen=True)
class Level:
    """The materialized output of a clustering step, with one row per input cluster.

    ``name`` identifies the input cluster and ``into`` the cluster it now belongs to. If they are
    equal, ``size``, ``height`` and the ``axes`` columns describe a surviving cluster. Otherwise
    ``left``, ``size`` and ``height`` describe the merge that absorbed it.

    A surviving cluster has cached ``neighbours``, or null if they must be computed. It is settled
    if it is known to have no neighbours below the cut height. ``unsettled`` counts the other
    survivors, ``informed`` counts those of them with cached neighbours, and ``smallest`` is the
    minimum size of an unsettled cluster.
    """

    rows: DataFrame
    axes: Sequence[str]
    remaining: int
    merged: int
    unsettled: int
    informed: int
    smallest: int

    @classmethod
    def store(cls, df: DataFrame, axes: Sequence[str]) -> "Level":
        """Materialize ``df`` to truncate its lineage, collecting metrics during the write."""
        if "neighbours" not in df.columns:
            df = df.withColumn("neighbours", lit(None).cast(NEIGHBOURS_SCHEMA))
        metric_exprs = {
            "remaining": f"count_if({_IS_SURVIVOR})",
            "merged": f"count_if(NOT {_IS_SURVIVOR})",
            "unsettled": f"count_if({_IS_UNSETTLED})",
            "informed": "count_if(array_size(neighbours.names) > 0)",
            "smallest": f"coalesce(min(if({_IS_UNSETTLED}, size, NULL)), 1)",
        }
        materialized, metrics = materialize_with_metrics(
            df, **{k: expr(v) for k, v in metric_exprs.items()}
        )
        return cls(
            materialized, list(axes), **{name: metrics[name] for name in metric_exprs}
        )

    def clusters(self) -> DataFrame:
        """Return the surviving clusters."""
        return self.rows.filter(_IS_SURVIVOR).select(
            "name", "size", "height", *self.axes
        )

    def unsettled_clusters(self, *extra_columns: str) -> DataFrame:
        """Return the surviving clusters that may still merge."""
        return self.rows.filter(_IS_UNSETTLED).select(
            "name", "size", "height", *self.axes, *extra_columns
        )

    def merges(self) -> DataFrame:
        """Return the merges performed in this step."""
        absorbed = self.rows.filter(f"NOT {_IS_SURVIVOR}")
        return absorbed.select("left", col("name").alias("right"), "height", "size")

    def followed_by(self, step_output: DataFrame) -> "Level":
        """Materialize the next level from a step's output plus this level's settled clusters."""
        if self.unsettled < self.remaining:
            step_output = step_output.unionByName(
                self.rows.filter(_IS_SETTLED), allowMissingColumns=True
            )
        return Level.store(step_output, self.axes)


def level_schema(axes: Sequence[str]) -> StructType:
    """Return the output schema of :func:`merges_to_batch`."""
    return struct(
        **columns_of_type("name into left size", BIGINT),
        **columns_of_type(["height", *axes], DOUBLE),
    )


def batch_to_clusters(batch: pa.RecordBatch, axes: Sequence[str]) -> local.Clusters:
    """Convert an Arrow batch to cluster arrays, preserving row order."""
    columns = (batch[name].to_numpy() for name in ("name", "size", "height"))
    return local.Clusters(*columns, as_matrix(batch.select(axes).columns))


def merges_to_batch(
    clusters: local.Clusters, merges: local.Merges, axes: Sequence[str]
) -> pa.RecordBatch:
    """Convert one task's clusters and merges to an Arrow batch of :class:`Level` rows."""
    roots = merges.roots()
    survivors = local.apply_merges(clusters, merges)
    is_root = roots == np.arange(len(roots))
    size = merges.size.copy()
    height = merges.height.copy()
    mean = np.zeros_like(clusters.mean)
    size[is_root], height[is_root], mean[is_root] = (
        survivors.size,
        survivors.height,
        survivors.mean,
    )
    id_columns = [clusters.name, clusters.name[roots], clusters.name[merges.left]]
    return pa.record_batch(
        [*id_columns, size, height, *mean.T], level_schema(axes).names
    )
