"""Column profiling statistics, each computed in a single pass over the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    var_pop,
    when,
)

from shotspark import schemas
from shotspark.functions.values import finite_sql, is_true, quoted, string_array
from shotspark.operators.columns import melt
from shotspark.storage import create_small_df


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's index, name, data type and count of non-missing values.

    NaN and infinite doubles count as missing.
    """
    count_exprs = ", ".join(
        (
            f"count_if({finite_sql(name)})"
            if data_type == "double"
            else f"count({quoted(name)})"
        )
        for name, data_type in df.dtypes
    )
    names, types = (string_array(values) for values in zip(*df.dtypes, strict=True))
    counts_df = df.selectExpr(
        f"array({count_exprs}) AS present", "count(*) AS total_rows"
    )
    return counts_df.select(posexplode("present"), "total_rows").select(
        col("pos").alias("column_index"),
        get(names, col("pos")).alias("column_name"),
        get(types, col("pos")).alias("data_type"),
        col("col").alias("present"),
        "total_rows",
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count, mean, population variance, min and max of each non-empty column.

    Missing values are skipped per column. ``df`` may be a streaming DataFrame.
    """
    min_value = F.min("value")
    max_value = F.max("value")
    return (
        melt(df, columns)
        .groupBy("feature")
        .agg(
            count("*").alias("n"),
            avg("value").alias("mean"),
            # Floating-point error can give a constant column a tiny nonzero variance.
            when(min_value == max_value, 0.0)
            .otherwise(var_pop("value"))
            .alias("variance"),
            min_value.alias("min_value"),
            max_value.alias("max_value"),
        )
    )


def check_variance_threshold(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> DataFrame:
    """Return each column's ``n``, ``variance`` and a ``kept`` flag (variance > ``threshold``)."""
    features_df = create_small_df(
        df.sparkSession, zip(columns), schemas.struct(feature=schemas.STRING)
    )
    return features_df.join(column_moments(df, columns), "feature", "left").select(
        "feature",
        coalesce("n", lit(0)).alias("n"),
        "variance",
        is_true(col("variance") > threshold).alias("kept"),
    )


def select_by_variance(
    df: DataFrame, columns: Sequence[str], threshold: float
) -> list[str]:
    """Return the columns that pass :func:`check_variance_threshold`, in input order."""
    selected_df = column_moments(df, columns).filter(col("variance") > threshold)
    selected_features = {row.feature for row in selected_df.select("feature").collect()}
    return [name for name in columns if name in selected_features]


def find_negative_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the columns containing negative values, with their negative row count and minimum."""
    return (
        melt(df, columns)
        .filter("value < 0")
        .groupBy("feature")
        .agg(count("*").alias("negative_rows"), F.min("value").alias("min_value"))
    )
