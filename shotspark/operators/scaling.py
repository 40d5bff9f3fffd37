"""Standard and min-max scaling of named columns.

MLlib's scalers work on vectors, use the sample standard deviation and map a constant column to 0.5.
These use the population standard deviation, map a constant column to 0 and propagate missing values
as null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_position, expr, get

from shotspark import schemas
from shotspark.functions.values import (
    double_literal,
    finite_sql,
    quoted,
    safe_divide,
    string_array,
)
from shotspark.functions.vectors import double_array
from shotspark.operators.profile import column_moments
from shotspark.storage import create_small_df, write_table

_SCALER_SCHEMA = schemas.struct(
    feature=schemas.STRING, origin=schemas.DOUBLE, unit=schemas.DOUBLE
)


@dataclass(frozen=True)
class Scaler:
    """Scales each column as (x - offset) / scale, given ``{column: (offset, scale)}``."""

    scales: Mapping[str, tuple[float, float]]

    @classmethod
    def fit_standard(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that standardizes ``df`` to mean 0 and population variance 1."""
        return cls._fit(df, columns, "mean", "sqrt(variance)")

    @classmethod
    def fit_min_max(cls, df: DataFrame, columns: Sequence[str]) -> "Scaler":
        """Fit a scaler that maps ``df`` to [0, 1]. Unseen data may fall outside that range."""
        return cls._fit(df, columns, "min_value", "max_value - min_value")

    @classmethod
    def _fit(
        cls, df: DataFrame, columns: Sequence[str], offset_expr: str, scale_expr: str
    ) -> "Scaler":
        rows = (
            column_moments(df, columns)
            .selectExpr("feature", offset_expr, scale_expr)
            .collect()
        )
        fitted_params = {name: (offset, scale) for name, offset, scale in rows}
        return cls({name: fitted_params.get(name, (0.0, 0.0)) for name in columns})

    def apply(self, df: DataFrame, suffix: str = "") -> DataFrame:
        """Replace the columns with scaled values, or add new columns if ``suffix`` is given."""
        scaled_cols = {}
        for name, (offset, scale) in self.scales.items():
            scaled_sql = (
                f"({quoted(name)} - {double_literal(offset)}) / {double_literal(scale)}"
            )
            scaled_cols[name + suffix] = expr(
                f"CASE WHEN {finite_sql(name)} THEN {scaled_sql if scale else '0D'} END"
            )
        return df.withColumns(scaled_cols)

    def scale(self, feature: Column, value: Column) -> Column:
        """Scale ``value`` in a long-format table, where ``feature`` holds the column name."""
        names = string_array(self.scales)
        feature_idx = array_position(names, feature).cast("int") - 1
        offset, scale = (
            get(
                double_array([params[i] for params in self.scales.values()]),
                feature_idx,
            )
            for i in (0, 1)
        )
        return safe_divide(value - offset, scale)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters as a small Parquet table."""
        rows = [(name, *params) for name, params in self.scales.items()]
        write_table(create_small_df(spark, rows, _SCALER_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by :meth:`save`."""
        rows = spark.read.schema(_SCALER_SCHEMA).parquet(path).collect()
        return cls({name: (offset, scale) for name, offset, scale in rows})
