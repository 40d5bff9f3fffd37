"""Attribute the model's predicted make probability to each shot factor using Shapley values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, lit

from shotspark import league
from shotspark.functions.values import alias_columns, recode
from shotspark.operators.boosting import BoostingSettings
from shotspark.operators.scaling import Scaler
from shotspark.operators.shapley import shapley_effects
from shotspark.plans.model.evaluation import SETTINGS, train_classifier
from shotspark.plans.model.matrix import (
    NUMERIC_FEATURES,
    POSITION_FLAGS,
    SCALED_SUFFIX,
    unpivot_by_result,
    join_counts_to_positions,
)
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import read_buckets
from shotspark.plans.shots.positions import count_season_positions
from shotspark.storage import materialize

# Only the first factor, period, can have high cardinality.
FACTORS = (*NUMERIC_FEATURES, "pos")


def explain_shot_chances(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Decompose each factor combination's make probability into a base value and factor effects.

    The model is trained on all complete regular-season shots. The output covers the Cartesian
    product of their factor values, including combinations with no shots. The effects are exact
    Shapley values with those shots as the background data, and sum with ``base_chance`` to
    ``p_make``.
    """
    observed_df = materialize(_aggregate_observed_combinations(spark, input_dir))
    scaler = Scaler.fit_min_max(observed_df, NUMERIC_FEATURES)
    position_flags = {flag: col("pos") == pos for pos, flag in POSITION_FLAGS.items()}

    def with_features(df: DataFrame) -> DataFrame:
        return scaler.apply(df, SCALED_SUFFIX).withColumns(position_flags)

    classifier = train_classifier(
        unpivot_by_result(with_features(observed_df)), settings
    )
    scored_df = classifier.with_probability(
        with_features(_fill_missing_combinations(observed_df)), "p_make"
    )
    scored_df = materialize(scored_df.select(*FACTORS, "shots", "makes", "p_make"))
    label_columns = {
        name: recode(
            name, {float(number): label for label, number in label_values.items()}
        )
        for name, label_values in league.LABEL_VALUES.items()
    }
    effects_df = shapley_effects(scored_df, FACTORS, "p_make", "shots")
    return effects_df.withColumns(label_columns).withColumnRenamed(
        "base", "base_chance"
    )


def _aggregate_observed_combinations(spark: SparkSession, input_dir: str) -> DataFrame:
    positions = count_season_positions(read_seasons(spark, input_dir).eligible)
    buckets = read_buckets(spark, input_dir, league.REGULAR_SEASON)
    totals = {
        name: F.sum(col(name) * col("season_rows")) for name in ("shots", "makes")
    }
    return (
        join_counts_to_positions(buckets, input_dir, positions)
        .groupBy(*FACTORS)
        .agg(*alias_columns(**totals))
    )


def _fill_missing_combinations(observed_df: DataFrame) -> DataFrame:
    period, *other_factors = FACTORS
    combinations = observed_df.select(period).distinct()
    distinct_values = observed_df.agg(*map(collect_set, other_factors)).first()
    for name, values in zip(other_factors, distinct_values, strict=True):
        values_array = lit(values).cast(f"array<{dict(observed_df.dtypes)[name]}>")
        combinations = combinations.withColumn(name, explode(values_array))
    return combinations.join(observed_df, list(FACTORS), "left").fillna(
        0, ["shots", "makes"]
    )


JOBS = (explain_shot_chances,)
