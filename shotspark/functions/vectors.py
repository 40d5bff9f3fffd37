"""Arithmetic between a row's numeric columns and constant vectors.

Expanding a whole matrix into expressions generates a method too large for the JVM to compile, so
distances use higher-order array functions and products run on Arrow batches. Both sum column by
column instead of using BLAS, whose rounding can depend on a row's position in its batch: identical
rows must produce identical results.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    expr,
    lit,
    transform,
    zip_with,
)

from shotspark.functions.values import double_literal, quoted
from shotspark.schemas import DOUBLES


def as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    """Convert numeric Arrow columns to a rows-by-columns matrix of doubles, with NaN for null."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    ).T


def double_array(values: Sequence[float]) -> Column:
    """Build an array literal of doubles."""
    return expr(
        f"CAST(array({', '.join(map(double_literal, values))}) AS array<double>)"
    )


def squared_distances(columns: Sequence[str], points: np.ndarray) -> Column:
    """Return an array of squared Euclidean distances from the row to each of the ``points``."""
    row = expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")

    def squared_distance_to(point: Column) -> Column:
        diffs = zip_with(row, point, lambda x, y: x - y)
        return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)

    return transform(array(*map(double_array, points)), squared_distance_to)


def linear_map(
    columns: Sequence[str], origin: np.ndarray, weights: np.ndarray
) -> Column:
    """Compute ``weights @ (row - origin)`` as an array column."""
    if not columns:
        return double_array([0.0] * len(weights))

    def project_batch(*values: pa.Array) -> pa.Array:
        sums = sum(map(np.outer, weights.T, (as_matrix(values) - origin).T))
        return pa.ListArray.from_arrays(
            np.arange(0, sums.size + 1, len(sums)), sums.T.ravel()
        )

    return arrow_udf(project_batch, DOUBLES)(*map(quoted, columns))
