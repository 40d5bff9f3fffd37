"""Points cached for repeated scans, as packed matrices that NumPy can read without conversion."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from shotspark.functions.values import quoted
from shotspark.functions.vectors import as_matrix
from shotspark.schemas import BINARY, struct

# Results from up to this many tasks are collected without merging, which saves a stage per scan.
UNMERGED_TASKS = 8

_BLOCK_SCHEMA = struct(draws=BINARY, values=BINARY)


class PointBlock(NamedTuple):
    """A block of points: a random 64-bit integer per row, and a rows-by-columns feature matrix."""

    draws: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class CachedPoints:
    """A table's feature ``columns``, cached as ``blocks`` across ``tasks`` partitions."""

    columns: tuple[str, ...]
    blocks: DataFrame
    tasks: int

    def scan(
        self,
        reduce_fn: Callable[[Iterator[PointBlock]], Sequence[np.ndarray]],
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> np.ndarray:
        """Reduce each partition to a few rows and collect them as a matrix.

        ``reduce_fn`` returns its rows as one array per column. If there are many partitions,
        ``merge_fn`` combines these rows before collection to keep the result size bounded.
        """
        num_features = len(self.columns)

        def reduce_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (
                PointBlock(
                    np.frombuffer(random_keys.as_buffer(), np.uint64),
                    np.frombuffer(values.as_buffer()).reshape(-1, num_features),
                )
                for batch in batches
                for random_keys, values in zip(*batch.columns, strict=True)
            )
            yield pa.record_batch(list(reduce_fn(blocks)), schema.names)

        results = self.blocks.mapInArrow(reduce_partition, schema)
        if self.tasks > UNMERGED_TASKS:
            results = merge_fn(results)
        return as_matrix(results.toArrow().columns)


@contextmanager
def cached_points(
    df: DataFrame, columns: Sequence[str], draw: Column | None = None
) -> Iterator[CachedPoints]:
    """Cache the columns until the context exits. Partitions on a lost executor are recomputed."""
    features = (
        expr(f"double({quoted(name)}) AS x{i}") for i, name in enumerate(columns)
    )
    random_key = lit(0 if draw is None else draw).cast("bigint").alias("draw")
    blocks = df.select(random_key, *features).mapInArrow(_pack_blocks, _BLOCK_SCHEMA)
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield CachedPoints(tuple(columns), blocks, blocks.rdd.getNumPartitions())
    finally:
        blocks.unpersist()


def _pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        arrays = batch[0].to_numpy(), as_matrix(batch.columns[1:])
        yield pa.record_batch(
            [[array.tobytes()] for array in arrays], _BLOCK_SCHEMA.names
        )
