"""Row numbering, ranking and sampling without shuffling a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shotspark.functions.values import as_column, alias_columns, quoted, seeded_hash
from shotspark.operators.columns import reorder_columns
from shotspark.operators.joins import lookup_join
from shotspark.storage import materialize

SINGLE_BLOCK_ROWS = 100_000


def _ascending(names: Sequence[str]) -> list[Column]:
    return [as_column(name).asc_nulls_last() for name in names]


def _number_single_partition(
    df: DataFrame, order: list[Column], output_col: str
) -> DataFrame:
    sorted_df = df.sortWithinPartitions(*order)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def _take_first_numbered(
    df: DataFrame, order: list[Column], k: int, output_col: str
) -> DataFrame:
    """Return the first ``k`` rows in a single partition, numbered from 0."""
    return _number_single_partition(
        df.orderBy(*order).limit(k).coalesce(1), order, output_col
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
    weight: str | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Add ``output_col`` with the count, or cumulative ``weight``, of the preceding rows.

    Rows are sorted ascending with nulls last, and the sort key should be unique. Numbering starts
    at 0 in each ``within`` group.

    Rows are range-partitioned, numbered within each partition, then shifted by the partition's
    offset. Range boundaries are resampled on every evaluation, so the partitions are materialized
    in between. If the row count hint ``at_most`` does not exceed ``SINGLE_BLOCK_ROWS``, rows are
    numbered in one step. An underestimate hurts performance but does not drop rows.
    """
    order = _ascending([*within, *order_by])
    row_weight = lit(1) if weight is None else as_column(weight)

    def sum_preceding(*partition_cols: str) -> Column:
        window = Window.partitionBy(*map(quoted, partition_cols)).orderBy(*order)
        return (
            F.sum(row_weight).over(window.rowsBetween(Window.unboundedPreceding, 0))
            - row_weight
        )

    if at_most is not None and at_most <= SINGLE_BLOCK_ROWS:
        if within or weight:
            return df.withColumn(output_col, sum_preceding(*within))
        return _number_single_partition(df.repartition(1), order, output_col)

    blocks_df = df.repartitionByRange(*order)
    if weight is None:
        blocks_df = blocks_df.sortWithinPartitions(*order)
        position = monotonically_increasing_id()
    else:
        position = sum_preceding("_block")
    blocks_df = blocks_df.withColumn("_block", spark_partition_id()).withColumn(
        "_position", position
    )

    blocks_df = materialize(blocks_df)
    block_keys = [*within, "_block"]
    sizes_df = blocks_df.groupBy(*block_keys).agg(
        *alias_columns(_size=F.sum(row_weight), _first=F.min("_position"))
    )
    block_start = F.sum("_size").over(
        Window.partitionBy(*within).orderBy("_block")
    ) - col("_size")
    offsets_df = sizes_df.select(
        *block_keys, (block_start - col("_first")).alias("_shift")
    )
    return lookup_join(
        blocks_df, offsets_df, block_keys, "inner", null_safe=True
    ).select(
        *map(quoted, df.columns), (col("_position") + col("_shift")).alias(output_col)
    )


def top_k_by_score(df: DataFrame, score: str, tie_break: str, k: int) -> DataFrame:
    """Return the ``k`` highest-scoring rows with a one-based ``rank``."""
    order = [as_column(score).desc_nulls_last(), as_column(tie_break).asc()]
    return _take_first_numbered(df, order, k, "rank").withColumn(
        "rank", col("rank").cast("int") + 1
    )


def preview(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first and last ``n`` rows, without overlap, with a zero-based ``row_index``."""
    descending = [as_column(name).desc_nulls_first() for name in order_by]
    index = col("row_index")
    head_df = _take_first_numbered(df, _ascending(order_by), n, "row_index")
    tail_df = _take_first_numbered(df, descending, n, "row_index")
    tail_df = tail_df.withColumn("row_index", df.count() - 1 - index).filter(index >= n)
    return reorder_columns(head_df.unionByName(tail_df), first=["row_index"])


def sample_per_group(
    df: DataFrame, group: Sequence[str], key: Sequence[str], n: int, seed: int
) -> DataFrame:
    """Randomly sample ``n`` rows per group, keeping smaller groups whole. ``key`` must be unique.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    window = Window.partitionBy(*group).orderBy(seeded_hash(key, seed), *key)
    ranked_df = df.withColumn("_place", row_number().over(window))
    return ranked_df.filter(col("_place") <= n).drop("_place")
