"""Summary statistics for histograms and box plots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    least,
    lit,
    percentile_approx,
    when,
)

from shotspark.functions.values import finite_or_null, sum_where
from shotspark.operators.joins import lookup_join
from shotspark.operators.ordering import number_rows
from shotspark.storage import create_small_df

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A value is an outlier only if it lies beyond a Tukey fence by more than this tolerance.
_FENCE_TOLERANCE = 1e-9


def histogram(df: DataFrame, column: str, num_bins: int) -> DataFrame:
    """Count values in equal-width bins from the minimum to the maximum, including empty bins.

    The last bin includes its upper edge, and the range of a constant column is widened by 0.5 on
    each side. The result is empty if the column has no finite values.
    """
    values = df.select(finite_or_null(column).alias("value")).filter(
        "value IS NOT NULL"
    )
    low, high = values.agg(F.min("value"), F.max("value")).first()
    all_bins = df.sparkSession.range(0, 0 if low is None else num_bins, numPartitions=1)
    if low == high:
        low = (low or 0.0) - 0.5
        high = (high or 0.0) + 0.5
    bin_id = least(
        floor(num_bins * (col("value") - low) / (high - low)), lit(num_bins - 1)
    )
    counts = (
        values.select(bin_id.alias("bin"), lit(1).alias("hit"))
        .unionByName(all_bins.select(col("id").alias("bin"), lit(0).alias("hit")))
        .groupBy("bin")
        .agg(F.sum("hit").alias("row_count"))
    )
    return counts.select(
        col("bin").cast("int").alias("bin"),
        (low + col("bin") * (high - low) / num_bins).alias("lower_edge"),
        (low + (col("bin") + 1) * (high - low) / num_bins).alias("upper_edge"),
        "row_count",
    )


def exact_box_stats(df: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts per feature of (``feature``, ``value``) rows.

    Quantile p is linearly interpolated at position p(n - 1). Spark's ``percentile`` would collect
    all of a feature's values in one task, so this counts each distinct value and ranks the distinct
    values across tasks instead.
    """
    counts = df.groupBy("feature", "value").agg(count("*").alias("rows"))
    ranked = number_rows(counts, ["value"], "before", within=["feature"], weight="rows")
    totals = _materialize_feature_summary(
        ranked.groupBy("feature").agg(F.sum("rows").alias("n"))
    )

    def value_at(position: Column) -> Column:
        return F.max(when(col("before") <= position, col("value")))

    def quantile(p: float) -> Column:
        position = p * (col("n") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (position - floor(position)) * (upper - lower)

    quartiles = (
        lookup_join(ranked, totals, ["feature"], "inner")
        .groupBy("feature", "n")
        .agg(*(quantile(p).alias(name) for name, p in QUARTILES.items()))
    )
    return _with_whiskers(ranked, quartiles, iqr_multiplier)


def approximate_box_stats(
    df: DataFrame, iqr_multiplier: float = 1.5, relative_error: float = 1e-4
) -> DataFrame:
    """Approximate :func:`exact_box_stats` with a quantile sketch: two scans and no large shuffle.

    Each quartile's rank error is at most ``relative_error`` times n. Whiskers and outlier counts
    are exact for the returned quartiles.
    """
    estimates = percentile_approx(
        "value", list(QUARTILES.values()), int(1 / relative_error)
    )
    quartiles = df.groupBy("feature").agg(
        count("*").alias("n"),
        *(estimates[i].alias(name) for i, name in enumerate(QUARTILES))
    )
    return _with_whiskers(df.withColumn("rows", lit(1)), quartiles, iqr_multiplier)


def _materialize_feature_summary(summary: DataFrame) -> DataFrame:
    """Materialize a one-row-per-feature summary so it is computed once and known to be small."""
    return create_small_df(summary.sparkSession, summary.collect(), summary.schema)


def _with_whiskers(
    df: DataFrame, quartiles: DataFrame, iqr_multiplier: float
) -> DataFrame:
    value = col("value")
    q1 = col("q1")
    q3 = col("q3")
    margin = iqr_multiplier * (q3 - q1)
    is_inlier = value.between(
        q1 - margin - _FENCE_TOLERANCE, q3 + margin + _FENCE_TOLERANCE
    )
    return (
        lookup_join(df, _materialize_feature_summary(quartiles), ["feature"], "inner")
        .groupBy("feature", "n", *QUARTILES)
        .agg(
            F.min(when(is_inlier, value)).alias("whisker_low"),
            F.max(when(is_inlier, value)).alias("whisker_high"),
            sum_where("rows", ~is_inlier).alias("outliers"),
        )
    )
