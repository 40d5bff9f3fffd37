"""Column selection, schema validation and reshaping. Nothing here triggers a Spark job."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, posexplode
from pyspark.sql.types import DataType, DoubleType, StructType

from shotspark.functions.values import finite_sql, is_true, quoted, string_array

# Maps each declared type to the stored types that are read as that type without loss.
_COMPATIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"tinyint", "smallint", "bigint"},
    "double": {"tinyint", "smallint", "int", "bigint", "float"},
    "timestamp": {"timestamp_ntz"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "input"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``, or raise :class:`SchemaError`."""
    actual_types = dict(df.dtypes)
    errors, columns = [], []
    for field in schema:
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name)
        name = quoted(field.name)
        if actual == expected:
            columns.append(name)
        elif actual == "void" or actual in _COMPATIBLE_TYPES.get(expected, ()):
            columns.append(f"CAST({name} AS {expected}) AS {name}")
        else:
            errors.append(
                f"{field.name} should be {expected} but is {actual or 'absent'}"
            )
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
    return df.selectExpr(*columns)


def _require_columns(df: DataFrame, names: Iterable[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"no such columns: {', '.join(missing)}")


def select_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in order. Names are treated literally, including dots."""
    _require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def drop_by_name(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Drop the named columns. Unlike ``DataFrame.drop``, raise an error if one is missing."""
    _require_columns(df, names)
    return select_by_name(df, [name for name in df.columns if name not in names])


def column_names_at(df: DataFrame, positions: Sequence[int]) -> list[str]:
    """Return the column names at the given zero-based positions."""
    return [df.columns[position] for position in positions]


def column_names_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns of a type or base type, such as ``NumericType``."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def reorder_columns(
    df: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()
) -> DataFrame:
    """Move ``first`` to the front and ``last`` to the end; other columns keep their order."""
    pinned = {*first, *last}
    return select_by_name(
        df, [*first, *(name for name in df.columns if name not in pinned), *last]
    )


def non_finite_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite doubles with null so that filters and aggregates skip them."""
    double_columns = column_names_of_type(df, DoubleType)
    return df.selectExpr(
        *(
            (
                f"CASE WHEN {finite_sql(name)} THEN {quoted(name)} END AS {quoted(name)}"
                if name in double_columns
                else quoted(name)
            )
            for name in df.columns
        )
    )


def exclude_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows where the condition is true, keeping those where it is false or null."""
    return df.filter(~is_true(condition))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot numeric columns into (``feature``, ``value``) rows, dropping missing values.

    A single generator keeps the generated code small regardless of the number of columns.
    """
    values = expr(f"CAST(array({', '.join(map(quoted, columns))}) AS array<double>)")
    names = string_array(columns)
    return (
        df.select(*keep, posexplode(values).alias("_position", "value"))
        .filter(finite_sql("value"))
        .select(*keep, get(names, col("_position")).alias("feature"), "value")
    )
