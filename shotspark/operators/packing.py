"""Reduce shuffle size by dictionary-encoding common column values into a single bigint."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    expr,
    get,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from shotspark.functions.values import as_column

CommonValues = Mapping[str, Sequence[str | int]]


def pack_columns(df: DataFrame, common_values: CommonValues) -> DataFrame:
    """Encode each column's common values as a mixed-radix digit of ``_packed``; keep the rest."""
    packed = lit(0).cast("bigint")
    residual_cols = {}
    for name, weight in _radix_weights(common_values).items():
        digit = array_position(
            _common_values_array(df, name, common_values), as_column(name)
        )
        packed += zeroifnull(digit) * weight
        residual_cols[name] = when(digit == 0, as_column(name))
    return df.withColumns({**residual_cols, "_packed": packed})


def unpack_columns(df: DataFrame, common_values: CommonValues) -> DataFrame:
    """Decode the columns encoded by :func:`pack_columns`, preserving the current row order."""
    columns = {}
    for name, weight in _radix_weights(common_values).items():
        digit = expr(f"int(_packed DIV {weight} % {len(common_values[name]) + 1})")
        columns[name] = coalesce(
            as_column(name),
            get(_common_values_array(df, name, common_values), digit - 1),
        )
    return df.withColumns(columns).drop("_packed")


def _radix_weights(common_values: CommonValues) -> dict[str, int]:
    weights, weight = {}, 1
    for name, values in common_values.items():
        weights[name], weight = weight, weight * (len(values) + 1)
    if weight > 2**63:
        raise ValueError("too many usual values to fit into a bigint")
    return weights


def _common_values_array(
    df: DataFrame, name: str, common_values: CommonValues
) -> Column:
    return lit(list(common_values[name])).cast(ArrayType(df.schema[name].dataType))
