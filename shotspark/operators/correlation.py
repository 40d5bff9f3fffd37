"""Pearson correlations across many columns, using pairwise-complete observations.

MLlib doesn't support pairwise deletion of missing values, and one SQL aggregate per pair is far too
wide for code generation. Instead, each task uses matrix products to reduce its partition to one set
of centred sums per pair, and Spark merges those partial aggregates. This takes a single scan and
shuffles no input rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, get, signum, sqrt, try_divide, when

from shotspark import schemas
from shotspark.functions.values import is_true, quoted, string_array
from shotspark.functions.vectors import as_matrix
from shotspark.operators.ordering import top_k_by_score
from shotspark.storage import create_small_df


class _Sums(NamedTuple):
    """Partial aggregates. Entry [a, b] describes column a over rows where a and b are finite."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def empty(cls, num_columns: int) -> "_Sums":
        initial_values = (0.0, 0.0, 0.0, 0.0, np.inf, -np.inf)
        return cls(
            *(np.full((num_columns, num_columns), value) for value in initial_values)
        )

    def merge(self, other: "_Sums") -> "_Sums":
        """Merge two partial aggregates (Chan, Golub and LeVeque, 1979)."""
        n = self.n + other.n
        delta = other.mean - self.mean
        weight = other.n / np.maximum(n, 1)
        return _Sums(
            n,
            self.mean + delta * weight,
            self.squares + other.squares + delta * delta * self.n * weight,
            self.products + other.products + delta * delta.T * self.n * weight,
            np.minimum(self.low, other.low),
            np.maximum(self.high, other.high),
        )

    def to_batch(self) -> pa.RecordBatch:
        """Convert to a record batch with one row per column pair a <= b."""
        a, b = np.triu_indices(len(self.n))
        columns = {"a": a, "b": b, "n": self.n[a, b], "products": self.products[a, b]}
        for name in ("mean", "squares", "low", "high"):
            matrix = getattr(self, name)
            columns |= {f"{name}_a": matrix[a, b], f"{name}_b": matrix[b, a]}
        return pa.record_batch(columns)


def _complete_row_sums(rows: np.ndarray) -> _Sums:
    mean = rows.mean(axis=0)
    centred = rows - mean
    products = centred.T @ centred
    mean, squares, low, high = (
        np.broadcast_to(values[:, None], products.shape)
        for values in (mean, products.diagonal(), rows.min(axis=0), rows.max(axis=0))
    )
    return _Sums(
        np.full(products.shape, float(len(rows))), mean, squares, products, low, high
    )


def _incomplete_row_sums(rows: np.ndarray) -> _Sums:
    sums = _Sums.empty(rows.shape[1])
    for b in range(rows.shape[1]):
        values = rows[np.isfinite(rows[:, b])]
        is_valid = np.isfinite(values)
        n = is_valid.sum(axis=0)
        x = np.where(is_valid, values, 0)
        y = np.where(is_valid, values[:, [b]], 0)
        mean = x.sum(axis=0) / np.maximum(n, 1)
        x = (x - mean) * is_valid
        y = y - y.sum(axis=0) / np.maximum(n, 1)
        sums.n[:, b], sums.mean[:, b] = n, mean
        sums.squares[:, b], sums.products[:, b] = (x * x).sum(axis=0), (x * y).sum(
            axis=0
        )
        sums.low[:, b] = values.min(axis=0, where=is_valid, initial=np.inf)
        sums.high[:, b] = values.max(axis=0, where=is_valid, initial=-np.inf)
    return sums


def _iter_batch_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[_Sums]:
    for batch in batches:
        rows = as_matrix(batch.columns)
        is_complete = np.isfinite(rows).all(axis=1)
        if is_complete.any():
            yield _complete_row_sums(rows[is_complete])
        if not is_complete.all():
            yield _incomplete_row_sums(rows[~is_complete])


def pairwise_statistics(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute statistics per column index pair ``a`` <= ``b``, over rows that have both values.

    The result includes ``pair_rows``, the correlation ``r``, and column a's ``mean`` and population
    standard ``deviation``. ``r`` is null if either column is constant over those rows.
    """
    empty_sums = _Sums.empty(len(columns))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduce(_Sums.merge, _iter_batch_sums(batches), empty_sums).to_batch()

    # Zero-count rows don't affect the totals, but ensure every pair appears even for empty input.
    all_pairs = df.sparkSession.createDataFrame(
        pa.Table.from_batches([empty_sums.to_batch()])
    )
    values = df.selectExpr(
        *(f"double({quoted(name)}) AS _{i}" for i, name in enumerate(columns))
    )
    partials = values.mapInArrow(sum_partition, all_pairs.schema).union(
        all_pairs.coalesce(1)
    )

    pair_window = Window.partitionBy("a", "b")
    n = F.col("n")
    for side in "ab":
        mean = F.col(f"mean_{side}")
        global_mean = try_divide(
            F.sum(n * mean).over(pair_window), F.sum(n).over(pair_window)
        )
        partials = partials.withColumn(f"gap_{side}", mean - global_mean)
    totals = partials.groupBy("a", "b").agg(
        expr("bigint(sum(n)) AS pair_rows"),
        expr("try_divide(sum(n * mean_a), sum(n)) AS mean"),
        expr(
            "if(min(low_a) < max(high_a), sum(squares_a + n * gap_a * gap_a), 0) AS squares_a"
        ),
        expr(
            "if(min(low_b) < max(high_b), sum(squares_b + n * gap_b * gap_b), 0) AS squares_b"
        ),
        expr("sum(products + n * gap_a * gap_b) AS products"),
    )
    r = try_divide("products", sqrt("squares_a") * sqrt("squares_b"))
    return totals.select(
        "a",
        "b",
        "pair_rows",
        when((F.col("a") == F.col("b")) | (F.abs(r) > 1), signum(r))
        .otherwise(r)
        .alias("r"),
        "mean",
        sqrt(try_divide("squares_a", "pair_rows")).alias("deviation"),
    )


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return ``pair_rows``, ``r`` and ``is_high`` (r > threshold) for every ordered column pair."""
    names = string_array(columns)
    mirror_expr = (
        "inline(array_distinct(array(struct(a AS i, b AS j), struct(b AS i, a AS j))))"
    )
    pairs = pairwise_statistics(df, columns).selectExpr(mirror_expr, "pair_rows", "r")
    return pairs.select(
        get(names, F.col("i")).alias("feature_a"),
        get(names, F.col("j")).alias("feature_b"),
        "pair_rows",
        "r",
        is_true(F.col("r") > threshold).alias("is_high"),
    )


def count_high_correlations(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Rank columns by ``partners``, their number of correlations above the threshold.

    The count includes each column's correlation with itself.
    """
    counts = (
        correlation_matrix(df, columns, threshold)
        .groupBy(F.col("feature_a").alias("feature"))
        .agg(count_if("is_high").cast("int").alias("partners"))
    )
    return top_k_by_score(counts, "partners", "feature", len(columns))


def prune_correlated(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Greedily select columns so that no two selected columns correlate above the threshold.

    Columns with the most high correlations are considered first, since they can replace the most
    columns. Every dropped column correlates above the threshold with a selected one, and
    ``replaced_by`` names the selected column it correlates with most.
    """
    neighbors: dict[str, dict[str, float]] = {name: {} for name in columns}
    pairs = pairwise_statistics(df, columns).filter(
        (F.col("r") > threshold) & (F.col("a") != F.col("b"))
    )
    for a, b, r in pairs.select("a", "b", "r").collect():
        neighbors[columns[a]][columns[b]] = neighbors[columns[b]][columns[a]] = r

    selected: set[str] = set()
    for name in sorted(columns, key=lambda name: (-len(neighbors[name]), name)):
        if selected.isdisjoint(neighbors[name]):
            selected.add(name)

    rows = []
    for name in columns:
        # Treat correlations that differ only by rounding error as ties, and break ties by name.
        candidates = [
            (-round(r, 12), col)
            for col, r in neighbors[name].items()
            if col in selected
        ]
        replacement = min(candidates)[1] if candidates else None
        rows.append(
            (name, name in selected, replacement, neighbors[name].get(replacement))
        )
    schema = schemas.struct(
        feature=schemas.STRING,
        kept=schemas.BOOLEAN,
        replaced_by=schemas.STRING,
        r=schemas.DOUBLE,
    )
    return create_small_df(df.sparkSession, rows, schema)
