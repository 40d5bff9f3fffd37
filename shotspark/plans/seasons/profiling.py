"""Data profiling and exploratory analysis of the statistics tables before clustering."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif
from pyspark.sql.types import StringType

from shotspark import league
from shotspark.functions.values import alias_columns, none_of
from shotspark.operators.columns import (
    drop_by_name,
    melt,
    non_finite_to_null,
    column_names_at,
    column_names_of_type,
    union_by_name,
)
from shotspark.operators.correlation import (
    correlation_matrix,
    count_high_correlations,
    prune_correlated,
)
from shotspark.operators.distribution import (
    approximate_box_stats,
    exact_box_stats,
    histogram,
)
from shotspark.operators.encoding import one_hot_encode
from shotspark.operators.profile import find_negative_columns, profile_columns
from shotspark.plans.seasons.eligibility import read_seasons, eligibility_conditions
from shotspark.plans.seasons.segments import filter_recent_averages
from shotspark.sources.csv_table import CsvTable
from shotspark.sources.tables import read_table
from shotspark.storage import join_path, resolve_output_folder

# Two features are considered redundant if their signed (not absolute) correlation exceeds this.
HIGH_CORRELATION_THRESHOLD = 0.9
RATING_BINS = 82


def column_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the index, data type and non-missing count of each column in both statistics tables."""
    tables = {
        "player_seasons": read_table(spark, input_dir, "player_seasons"),
        "season_averages": filter_recent_averages(
            read_table(spark, input_dir, "season_averages")
        ),
    }
    return union_by_name(
        profile_columns(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )


def feature_correlations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the correlation of every ordered pair of features, flagging high correlations."""
    seasons_df = read_table(spark, input_dir, "player_seasons")
    return correlation_matrix(seasons_df, league.FEATURES, HIGH_CORRELATION_THRESHOLD)


def high_correlation_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank features by their number of high correlations, including self-correlation."""
    seasons_df = read_table(spark, input_dir, "player_seasons")
    return count_high_correlations(
        seasons_df, league.FEATURES, HIGH_CORRELATION_THRESHOLD
    )


def prune_correlated_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which features to drop so no highly correlated pair remains, and their replacements."""
    seasons_df = read_table(spark, input_dir, "player_seasons")
    return prune_correlated(seasons_df, league.FEATURES, HIGH_CORRELATION_THRESHOLD)


def negative_feature_columns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find selected features with negative values among complete seasons with enough games."""
    seasons = read_seasons(spark, input_dir)
    conditions = eligibility_conditions(seasons.features)
    filtered_df = seasons.rows.filter(conditions["complete"] & conditions["games"])
    return find_negative_columns(filtered_df, seasons.features)


def per_rating_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return an equal-width histogram of player efficiency rating for the eligible seasons."""
    return histogram(read_seasons(spark, input_dir).eligible, "per_rating", RATING_BINS)


def scaled_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact box-plot statistics per selected feature, standardized over eligible seasons."""
    seasons = read_seasons(spark, input_dir)
    scaled_df = seasons.fit_scaler().apply(seasons.eligible)
    return exact_box_stats(melt(scaled_df, seasons.features)).drop("n")


def approx_box_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return box-plot statistics for all features over all rows, using approximate quartiles."""
    seasons_df = read_table(spark, input_dir, "player_seasons")
    return approximate_box_stats(melt(seasons_df, league.FEATURES))


def position_one_hot(spark: SparkSession, input_dir: str) -> DataFrame:
    """One-hot encode the listed position in long format, with one row per season and indicator.

    The first category is dropped. ``Pos_C`` is true when no guard or forward indicator is set.
    """
    positions_df = read_table(spark, input_dir, "player_seasons").filter(
        "pos IS NOT NULL"
    )
    centre_indicator = f"Pos_{league.CENTRE}"
    pos = col("pos")
    encoded_df = one_hot_encode(positions_df, "pos", prefix="Pos").filter(
        col("indicator") != centre_indicator
    )
    first_category = positions_df.agg(F.min(pos)).first()[0]
    is_centre = none_of(
        pos == category
        for category in league.GUARDS_AND_FORWARDS
        if category != first_category
    )
    centre_df = positions_df.select(
        "row_id", *alias_columns(indicator=centre_indicator, is_set=is_centre)
    )
    return encoded_df.select(*centre_df.columns).union(centre_df)


def export_player_seasons_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the player seasons to CSV with display headers, excluding filler columns.

    Missing values and empty strings are written as empty fields. Returns the export as read back.
    """
    df = read_table(spark, input_dir, "player_seasons")
    df = non_finite_to_null(
        drop_by_name(df, column_names_at(df, league.FILLER_COLUMN_INDICES))
    )
    string_columns = column_names_of_type(df, StringType)
    df = df.withColumns({name: nullif(name, lit("")) for name in string_columns})
    path = join_path(resolve_output_folder(spark, output_dir), "player_seasons_csv")
    return CsvTable(path, df.schema, league.STAT_HEADERS).write(df)


JOBS = (
    column_profile,
    feature_correlations,
    high_correlation_counts,
    prune_correlated_features,
    negative_feature_columns,
    per_rating_histogram,
    scaled_box_stats,
    approx_box_stats,
    position_one_hot,
    export_player_seasons_csv,
)
