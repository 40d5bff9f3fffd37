"""Spatial partitioning into cells with roughly equal point counts, for inputs of any size.

The top level of the grid is a single k-d tree of bounded size, serialized with the tasks. Each
oversized cell is split recursively by its own tree, which a task builds from a sample of that cell.
These subtrees are stored as rows of materialized tables, one table per level, and are co-located
with their points by a shuffle. No process holds more than one tree, and every cell is an
axis-aligned box.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from shotspark.functions.values import seeded_hash
from shotspark.functions.vectors import as_matrix
from shotspark.operators.joins import lookup_join
from shotspark.operators.kd_tree import KdTree, required_depth
from shotspark.schemas import BIGINT, BINARY, BOOLEAN, DOUBLE, struct
from shotspark.storage import materialize_with_metrics, create_small_df

# Target number of points per cell, which a single task compares pairwise.
CELL_ROWS = 4_096
# These limit the size of each tree and of the sample it is built from.
MAX_DEPTH = 14
_SAMPLES_PER_CELL = 64
# A cell is split if its estimated row count exceeds the target by this factor.
_OVERSIZED_CELL_FACTOR = 3
# A cell ID has one digit per level in this radix: the node ID within that level's tree.
_CELL_ID_RADIX = 2**15 + 1
_TASKS_PER_CORE = 4

CELL_ASSIGNMENT_SCHEMA = struct(cell=BIGINT, visiting=BOOLEAN)
_OVERSIZED_CELL_SCHEMA = struct(cell=BIGINT, sampled_share=DOUBLE)
_SPLIT_CELL_SCHEMA = struct(
    cell=BIGINT, tree=BINARY, full_cells=ArrayType(_OVERSIZED_CELL_SCHEMA)
)

Batches = Iterator[pa.RecordBatch]
# Maps a batch, row indices and top-level node IDs to a radius scale factor per (row, node) pair.
ShrinkRadiusFn = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], np.ndarray]


class _GridLevel(NamedTuple):
    trees: DataFrame
    split_cells: int


@dataclass(frozen=True)
class Grid:
    """A spatial grid over points with a unique ``name`` and the coordinate columns ``axes``.

    Cells are distributed across ``tasks`` partitions.
    """

    axes: Sequence[str]
    top: KdTree
    tasks: int
    tiers: tuple[_GridLevel, ...] = ()

    @classmethod
    def draw(
        cls,
        points: DataFrame,
        axes: Sequence[str],
        num_rows: int,
        cell_rows: int,
        seed: int,
    ) -> "Grid":
        """Build a grid over ``num_rows`` points with about ``cell_rows`` points per cell.

        Sampling only affects the cell boundaries. Identical points cannot be separated, so any
        number of them may share a cell.
        """
        spark = points.sparkSession
        depth = required_depth(num_rows, cell_rows)
        points = points.select("name", *axes)
        builder = _KdTreeBuilder(list(axes), cell_rows, MAX_DEPTH, seed)
        fraction = builder.sampled_share(num_rows)
        sample = as_matrix(
            points.where(_sampling_key(seed) < fraction).drop("name").toArrow().columns
        )
        top_tree, oversized = builder.split(0, sample, num_rows)

        num_tasks = min(
            2**depth, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        )
        grid = cls(list(axes), top_tree, num_tasks)
        num_oversized = len(oversized)
        oversized_df = (
            create_small_df(spark, oversized, _OVERSIZED_CELL_SCHEMA)
            if oversized
            else None
        )
        while num_oversized:
            to_split = lookup_join(
                grid.send(points),
                oversized_df,
                ["cell"],
                "inner",
                at_most=num_oversized,
            )
            samples = to_split.where(
                _sampling_key(seed) < col("sampled_share")
            ).groupBy("cell")
            trees = samples.applyInArrow(
                lambda table: builder.split_sampled(table), _SPLIT_CELL_SCHEMA
            )
            trees, metrics = materialize_with_metrics(
                trees, full=F.sum(size("full_cells"))
            )
            grid = replace(
                grid,
                tiers=(
                    *grid.tiers,
                    _GridLevel(trees.select("cell", "tree"), num_oversized),
                ),
            )
            oversized_df = trees.select(inline("full_cells"))
            num_oversized = metrics["full"]
        return grid

    def least_per_box(self, df: DataFrame, column: str) -> np.ndarray:
        """Return the minimum of ``column`` for each node of the bounded-size top-level tree."""
        assigned_df = replace(self, tiers=()).send(df.select(column, *self.axes))
        cell_minima = assigned_df.groupBy("cell").agg(F.min(column)).toArrow()
        return self.top.least_per_box(
            *(values.to_numpy() for values in cell_minima.columns)
        )

    def send(
        self,
        df: DataFrame,
        preprocess: Callable[[Batches], Batches] = iter,
        shrink: ShrinkRadiusFn | None = None,
    ) -> DataFrame:
        """Assign each row to its ``cell`` and replicate it to other cells within its ``radius``.

        Replicas are flagged as ``visiting``. A row is not replicated if the ``radius`` column is
        missing or its value is negative. ``preprocess`` can transform the values in each partition
        first, which avoids a second round trip to Python.
        """
        top_tree, axes = self.top, self.axes
        schema = struct(
            **{
                field.name: field.dataType
                for field in [*df.schema, *CELL_ASSIGNMENT_SCHEMA]
            }
        )

        def assign_top_level_cells(batches: Batches) -> Batches:
            for batch in preprocess(batches):
                defaults = {
                    "cell": np.zeros(len(batch), int),
                    "visiting": np.zeros(len(batch), bool),
                }
                yield _assign_child_cells(
                    with_arrays(batch, **defaults), top_tree, axes, shrink
                )

        df = df.mapInArrow(assign_top_level_cells, schema)
        for trees, num_split_cells in self.tiers:
            # With fewer split cells than tasks, salt each cell and replicate its tree per bucket.
            num_buckets = math.ceil(self.tasks / num_split_cells)
            salted_trees = trees.withColumn(
                "share", explode(sequence(lit(0), lit(num_buckets - 1)))
            )
            df = (
                df.withColumn("share", pmod(F.hash("name"), lit(num_buckets)))
                .unionByName(salted_trees, allowMissingColumns=True)
                .repartition(self.tasks, "cell", "share")
                .sortWithinPartitions("cell", col("tree").isNull())
                .drop("share")
                .mapInArrow(partial(_route_through_level, axes), schema)
            )
        return df

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition and sort by cell, with replicas last, for :func:`iter_cell_groups`.

        Cells are small but expensive to process, so the partition count must not depend on their
        size in bytes.
        """
        partition_id = pmod("cell", lit(self.tasks)).cast("int")
        return df.repartitionById(self.tasks, partition_id).sortWithinPartitions(
            "cell", "visiting"
        )


def iter_cell_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Batches]]:
    """Yield each cell's own rows as one batch, with a lazy iterator over its replica rows.

    Cells that contain only replicas are skipped.
    """
    for _, chunks in groupby(
        _split_batches_by_key(batches, "cell", "visiting"),
        lambda chunk: chunk["cell"][0],
    ):
        local_batches, replica_batches = [], iter(())
        for chunk in chunks:
            if chunk["visiting"][0].as_py():
                replica_batches = chain([chunk], chunks)
                break
            local_batches.append(chunk)
        if local_batches:
            yield pa.concat_batches(local_batches), replica_batches


def with_arrays(
    batch: pa.RecordBatch, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Return the batch with the given columns replaced or appended."""
    return pa.record_batch(
        dict(zip(batch.schema.names, batch.columns, strict=True)) | columns
    )


@dataclass(frozen=True)
class _KdTreeBuilder:
    """Builds the top-level k-d tree or the subtree of an oversized cell."""

    axes: list[str]
    cell_rows: int
    max_depth: int
    seed: int

    def sampled_share(self, num_rows: float) -> float:
        """Return the sampling fraction needed to split ``num_rows`` points."""
        return min(
            _SAMPLES_PER_CELL * 2 ** self._depth(num_rows) / max(num_rows, 1), 1.0
        )

    def split(
        self, cell_id: int, sample: np.ndarray, num_rows: float
    ) -> tuple[KdTree, list[tuple]]:
        """Fit a tree and return it with its oversized cells that can be split further."""
        tree = KdTree.fit(sample, self._depth(num_rows), self.seed)
        leaf_ids, sample_counts = np.unique(tree.locate(sample), return_counts=True)
        estimated_sizes = num_rows * (sample_counts / max(len(sample), 1))
        is_oversized = (estimated_sizes > _OVERSIZED_CELL_FACTOR * self.cell_rows) & (
            len(leaf_ids) > 1
        )
        child_ids = np.array([cell_id]) * _CELL_ID_RADIX + leaf_ids[is_oversized]
        fractions = map(self.sampled_share, estimated_sizes[is_oversized].tolist())
        return tree, list(zip(child_ids.tolist(), fractions, strict=True))

    def split_sampled(self, sample: pa.Table) -> pa.Table:
        """Run :meth:`split` on an oversized cell's sample and return a row of its level's table."""
        cell_id, fraction = (
            sample[name][0].as_py() for name in _OVERSIZED_CELL_SCHEMA.names
        )
        points = as_matrix(sample.select(self.axes).columns)
        tree, oversized = self.split(cell_id, points, len(points) / fraction)
        row = {"cell": cell_id, "tree": tree.to_bytes(), "full_cells": oversized}
        return pa.Table.from_pylist([row], to_arrow_schema(_SPLIT_CELL_SCHEMA))

    def _depth(self, num_rows: float) -> int:
        return min(required_depth(num_rows, self.cell_rows), self.max_depth)


def _sampling_key(seed: int) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) for each point."""
    return shiftrightunsigned(seeded_hash(["name"], seed), 11) / 2**53


def _split_batches_by_key(batches: Iterable[pa.RecordBatch], *keys: str) -> Batches:
    """Split the batches wherever the value of a key column changes."""
    for batch in filter(len, batches):
        columns = (batch[key].to_numpy(zero_copy_only=False) for key in keys)
        changes = np.flatnonzero(
            np.any([values[1:] != values[:-1] for values in columns], axis=0)
        )
        yield from (
            batch[start:end] for start, end in pairwise([0, *(changes + 1), len(batch)])
        )


def _assign_child_cells(
    batch: pa.RecordBatch,
    tree: KdTree,
    axes: Sequence[str],
    shrink: ShrinkRadiusFn | None = None,
) -> pa.RecordBatch:
    """Assign the rows of one cell to the child cells defined by its tree."""
    has_radius = "radius" in batch.schema.names
    radius = batch["radius"].to_numpy() if has_radius else np.full(len(batch), -1.0)
    points = as_matrix(batch.select(axes).columns)
    row_indices, leaf_ids = tree.cells_within(
        points, radius, shrink and partial(shrink, batch)
    )
    routed = batch.take(row_indices)
    is_replica = np.arange(len(row_indices)) >= len(batch)
    visiting = routed["visiting"].to_numpy(zero_copy_only=False) | is_replica
    return with_arrays(
        routed,
        cell=routed["cell"].to_numpy() * _CELL_ID_RADIX + leaf_ids,
        visiting=visiting,
    )


def _route_through_level(axes: Sequence[str], batches: Batches) -> Batches:
    """Assign the rows of split cells to child cells and pass other rows through.

    The input must be sorted by cell, with each split cell's tree preceding its rows.
    """
    for _, chunks in groupby(
        _split_batches_by_key(batches, "cell"), lambda chunk: chunk["cell"][0]
    ):
        tree = None
        for chunk in chunks:
            if chunk["tree"][0].is_valid:
                tree = KdTree.from_bytes(chunk["tree"][0].as_py())
            rows = chunk.filter(chunk["tree"].is_null()).drop_columns(["tree"])
            yield rows if tree is None else _assign_child_cells(rows, tree, axes)
