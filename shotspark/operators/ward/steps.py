"""Partition-local clustering steps, in which each task merges its clusters independently."""

import math

import pyarrow as pa

from shotspark.operators.grid import Batches, Grid, iter_cell_groups
from shotspark.operators.ward import local
from shotspark.operators.ward.levels import (
    Level,
    batch_to_clusters,
    merges_to_batch,
    level_schema,
)

# Maximum number of clusters handled by the final single-partition step.
FINISH_ROWS = 256


def finish(level: Level, max_height: float, clusters: int = 1) -> Level:
    """Merge unsettled clusters in one task, up to ``max_height`` or until ``clusters`` remain."""
    axes = level.axes

    def merge_all(batches: Batches) -> Batches:
        if batches := list(batches):
            cell = batch_to_clusters(pa.concat_batches(batches).sort_by("name"), axes)
            merges = local.agglomerate(cell, max_height**2)
            yield merges_to_batch(cell, merges.lowest(len(cell.name) - clusters), axes)

    single_partition = level.unsettled_clusters().repartition(1)
    return level.followed_by(single_partition.mapInArrow(merge_all, level_schema(axes)))


def merge_approximately(
    level: Level, grid: Grid, max_height: float, keep: float
) -> Level:
    """Reduce each cell to the fraction ``keep`` of its clusters, ignoring all other cells."""
    axes = level.axes

    def reduce_cells(batches: Batches) -> Batches:
        for home_batch, _ in iter_cell_groups(batches):
            cell = batch_to_clusters(home_batch.sort_by("name"), axes)
            merges = local.agglomerate(cell, max_height**2)
            yield merges_to_batch(
                cell, merges.lowest(math.ceil(len(home_batch) * (1 - keep))), axes
            )

    partitioned = grid.deal(grid.send(level.unsettled_clusters()))
    return level.followed_by(partitioned.mapInArrow(reduce_cells, level_schema(axes)))
