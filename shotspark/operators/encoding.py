"""One-hot encoding of string categories as named boolean indicators.

The output is in long format, with indicators as rows, so there is no limit on cardinality.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, explode, lit, pmod, sequence

from shotspark.functions.values import as_column, alias_columns
from shotspark.operators.joins import lookup_join
from shotspark.storage import materialize, materialize_with_metrics

_INDICATORS_PER_BLOCK = 1_000


def get_indicator_categories(df: DataFrame) -> DataFrame:
    """Return the distinct (``input``, ``category``) pairs that need an indicator.

    Each input's first category in code point order is dropped as the reference level, since the
    other indicators imply it.
    """
    categories = materialize(df.select("input", "category").dropna().distinct())
    reference_levels = categories.groupBy("input").agg(
        F.min("category").alias("category")
    )
    return categories.join(reference_levels, ["input", "category"], "left_anti")


def one_hot_encode(df: DataFrame, column: str, prefix: str | None = None) -> DataFrame:
    """Emit each row once per ``indicator``, named ``<prefix>_<category>``, with ``is_set``."""
    values = df.select(
        *alias_columns(input=prefix or column, category=as_column(column))
    )
    categories, metrics = materialize_with_metrics(get_indicator_categories(values))
    n_blocks = metrics["rows"] // _INDICATORS_PER_BLOCK + 1
    indicators = categories.select(
        *alias_columns(
            _block=pmod(F.hash("category"), lit(n_blocks)), _category=col("category")
        ),
        concat_ws("_", "input", "category").alias("indicator"),
    )
    replicated = df.withColumn("_block", explode(sequence(lit(0), lit(n_blocks - 1))))
    is_set = as_column(column).eqNullSafe(col("_category"))
    encoded = lookup_join(replicated, indicators, ["_block"], "inner").withColumn(
        "is_set", is_set
    )
    return encoded.drop("_block", "_category")
