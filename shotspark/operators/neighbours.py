"""Exact k-nearest-neighbour search, partitioned by a k-d grid to avoid comparing all pairs."""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lit, row_number

from shotspark.functions.values import as_column, alias_columns
from shotspark.functions.vectors import as_matrix
from shotspark.operators.grid import CELL_ROWS, Batches, Grid, iter_cell_groups
from shotspark.operators.shortlist import (
    PointSet,
    select_lowest_cost_pairs,
    find_candidate_pairs,
)
from shotspark.storage import materialize, materialize_with_metrics, scratch_scope

# Distances below this are treated as floating-point error.
_TOLERANCE = 1e-9


def nearest_neighbours(
    df: DataFrame,
    key: str,
    columns: Sequence[str],
    exclude_same: str,
    k: int,
    cell_rows: int = CELL_ROWS,
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours.

    The row itself and rows with the same non-null ``exclude_same`` value are excluded. ``key`` must
    be a unique bigint, and ``columns`` must have no missing values. The result contains ``key``,
    ``rank``, the ``neighbour`` key and the Euclidean ``distance``; ties are broken by lowest key.

    The first pass searches each row's own cell to bound the search radius. The second searches only
    the cells within that radius.
    """
    axes = {f"x{i}": as_column(name).cast("double") for i, name in enumerate(columns)}
    id_cols = alias_columns(
        name=as_column(key), kind=as_column(exclude_same).cast("string")
    )
    with scratch_scope(df.sparkSession) as keep:
        points_df, axes = materialize(
            df.select(*id_cols, *alias_columns(**axes))
        ), list(axes)
        references_df, metrics = materialize_with_metrics(
            _limit_duplicate_points(points_df, axes, k)
        )
        grid = Grid.draw(references_df, axes, metrics["rows"], cell_rows, seed=0)
        index_df = references_df.withColumns(
            {"radius": lit(-1.0), "seeking": lit(False)}
        )

        def search(queries_df: DataFrame) -> DataFrame:
            routed_df = grid.send(
                index_df.unionByName(queries_df.withColumn("seeking", lit(True)))
            )
            partitioned_df = grid.deal(routed_df.withColumn("visiting", col("seeking")))
            matches = "name bigint, neighbour bigint, distance double"
            matches = partitioned_df.mapInArrow(
                partial(_search_cells, axes, k), matches
            )
            window = Window.partitionBy("name").orderBy("distance", "neighbour")
            return matches.withColumn("rank", row_number().over(window)).filter(
                f"rank <= {k}"
            )

        local_kth_df = search(points_df.withColumn("radius", lit(-1.0))).filter(
            col("rank") == k
        )
        radius = coalesce(col("distance") * (1 + _TOLERANCE) + _TOLERANCE, lit(np.inf))
        queries_df = points_df.join(local_kth_df, "name", "left").withColumn(
            "radius", radius
        )
        neighbours_df = search(queries_df.select(*points_df.columns, "radius"))
        return keep(
            neighbours_df.select(
                col("name").alias(key), "rank", "neighbour", "distance"
            )
        )


def _limit_duplicate_points(points_df: DataFrame, axes: list[str], k: int) -> DataFrame:
    """Cap duplicate points, keeping enough that ``k`` remain if any row or ``kind`` is excluded."""
    for partition_cols, max_rows in (([*axes, "kind"], k + 1), (axes, 2 * k + 1)):
        row_num = row_number().over(Window.partitionBy(*partition_cols).orderBy("name"))
        points_df = (
            points_df.withColumn("place", row_num)
            .filter(col("place") <= max_rows)
            .drop("place")
        )
    return points_df


def _search_cells(axes: list[str], k: int, batches: Batches) -> Batches:
    for references, query_batches in iter_cell_groups(batches):
        yield from (
            _find_nearest_candidates(batch, references, axes, k)
            for batch in query_batches
        )


def _find_nearest_candidates(
    queries: pa.RecordBatch, references: pa.RecordBatch, axes: list[str], k: int
) -> pa.RecordBatch:
    """Find each query's ``k`` nearest reference points within its radius (unbounded if < 0)."""
    query_set, ref_set = (
        _to_point_set(batch, references, axes) for batch in (queries, references)
    )
    radius = queries["radius"].to_numpy()
    query_idx, ref_idx = find_candidate_pairs(
        query_set, ref_set, k, np.where(radius < 0, np.inf, radius**2), _TOLERANCE**2
    )
    diff = query_set.place[query_idx] - ref_set.place[ref_idx]
    distance = np.sqrt(sum(diff.T * diff.T))
    distance[distance < _TOLERANCE] = 0
    query_keys = queries["name"].to_numpy()[query_idx]
    ref_keys = references["name"].to_numpy()[ref_idx]
    nearest_idx, _ = select_lowest_cost_pairs(query_idx, distance, ref_keys, k)
    return pa.record_batch(
        {"name": query_keys, "neighbour": ref_keys, "distance": distance}
    ).take(nearest_idx)


def _to_point_set(
    batch: pa.RecordBatch, references: pa.RecordBatch, axes: list[str]
) -> PointSet:
    """Build a point set, grouping rows by the first reference of the same ``kind``, else by key."""
    kind_idx, self_idx = (
        pc.index_in(batch[x], references[x], skip_nulls=True) for x in ("kind", "name")
    )
    group = pc.coalesce(kind_idx, self_idx).fill_null(-1).to_numpy()
    return PointSet(
        as_matrix(batch.select(axes).columns), group, np.full(len(batch), 0.5)
    )
