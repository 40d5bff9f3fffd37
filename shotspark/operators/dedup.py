"""Deduplication by key, with an explicit ordering to choose which row to keep.

These use aggregations rather than window functions: each task partially aggregates its rows before
the shuffle, so skewed keys are not a problem.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from shotspark.functions.values import quoted


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the lowest ``order_by`` per key, plus ``aggregates`` over its group.

    Null keys are grouped like any other value.
    """
    return _deduplicate_by_key(F.min, df, key, order_by, aggregates)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Like :func:`first_per_key`, but keep the row with the highest ``order_by``."""
    return _deduplicate_by_key(F.max, df, key, order_by, aggregates)


def _deduplicate_by_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    aggregates: dict[str, Column],
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in {*key, *order_by}]
    deduplicated_df = df.groupBy(*map(quoted, key)).agg(
        agg_func(struct(*map(quoted, [*order_by, *value_columns]))).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    columns = [
        quoted(name) if name in key else f"_row.{quoted(name)}" for name in df.columns
    ]
    return deduplicated_df.select(*columns, *aggregates)
