"""Explode aggregated event counts into one row per event."""

from collections.abc import Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from shotspark.functions.values import any_of, as_column, quoted
from shotspark.operators.columns import exclude_where
from shotspark.operators.partitions import repartition_by_key

# Rows with a count above this are split into slices and exploded across many tasks.
ROWS_PER_SLICE = 1_000


class CountPair(NamedTuple):
    """The names of the success and attempt count columns for one category."""

    category: Any
    successes: str
    attempts: str


def get_outcome_counts(
    successes: Column | str, attempts: Column | str
) -> tuple[Column, Column]:
    """Return the success and failure counts, which are never null or negative.

    Both are zero if ``attempts`` is null or not positive, or if ``successes`` is null. Successes
    are not capped at the number of attempts.
    """
    successes = as_column(successes)
    attempts = as_column(attempts)
    is_valid = (attempts > 0) & successes.isNotNull()
    zero = lit(0).cast("bigint")
    return (
        when(is_valid, greatest(successes, zero)).otherwise(zero),
        when(is_valid, greatest(attempts - successes, zero)).otherwise(zero),
    )


def repeat_rows(
    df: DataFrame, count_col: str, ordinal_col: str, slice_rows: int = ROWS_PER_SLICE
) -> DataFrame:
    """Repeat each row ``count_col`` times, replacing that column with a 1-based ``ordinal_col``."""
    count = as_column(count_col)
    small_df = _explode_directly(df.filter(count <= slice_rows), count_col, ordinal_col)
    large_df = _explode_in_slices(
        df.filter(count > slice_rows), count_col, ordinal_col, slice_rows
    )
    return small_df.unionByName(large_df)


def expand_outcomes(
    df: DataFrame,
    pairs: Sequence[CountPair],
    output_cols: tuple[str, str, str],
    labels: tuple[Any, Any],
    slice_rows: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Explode the count pairs into one row per success and one per failure.

    ``output_cols`` names the three new columns: the category, the outcome and the event's ordinal
    within that category and outcome. ``labels`` gives the outcome values for success and failure.

    Rows with small counts are exploded without a shuffle. Rows with large counts are read by a
    second scan, where predicate pushdown skips the Parquet row groups that contain none.
    """
    category, outcome, ordinal = output_cols
    outcome_structs = [
        struct(
            lit(pair.category).alias(category), lit(label).alias(outcome), n.alias("_n")
        )
        for pair in pairs
        for label, n in zip(
            labels, get_outcome_counts(pair.successes, pair.attempts), strict=True
        )
    ]
    count_cols = [name for pair in pairs for name in (pair.successes, pair.attempts)]
    is_large = any_of(
        ~as_column(name).between(-slice_rows, slice_rows) for name in count_cols
    )

    def unpivot(wide_df: DataFrame) -> DataFrame:
        return wide_df.select("*", inline(array(*outcome_structs))).drop(*count_cols)

    small_df = _explode_directly(unpivot(exclude_where(df, is_large)), "_n", ordinal)
    large_df = _explode_in_slices(
        unpivot(df.filter(is_large)), "_n", ordinal, slice_rows
    )
    return small_df.unionByName(large_df)


def _explode_directly(df: DataFrame, count_col: str, ordinal_col: str) -> DataFrame:
    count = as_column(count_col).cast("bigint")
    ordinals = sequence(lit(1).cast("bigint"), count)
    return (
        df.filter(count > 0).withColumn(ordinal_col, explode(ordinals)).drop(count_col)
    )


def _explode_in_slices(
    df: DataFrame, count_col: str, ordinal_col: str, slice_rows: int
) -> DataFrame:
    count = as_column(count_col).cast("bigint")
    start = col("_start")
    starts = sequence(lit(1).cast("bigint"), count, lit(slice_rows).cast("bigint"))
    slices_df = df.filter(count > 0).withColumn("_start", explode(starts))
    ordinals = sequence(start, least(start + (slice_rows - 1), count))
    return (
        repartition_by_key(slices_df, *map(quoted, slices_df.columns))
        .withColumn(ordinal_col, explode(ordinals))
        .drop(count_col, "_start")
    )
