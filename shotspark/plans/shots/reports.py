"""Shooting reports. Counts are aggregated before names are joined, to keep the joins small."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
)

from shotspark import league
from shotspark.functions.values import alias_columns, sum_where
from shotspark.operators.columns import reorder_columns
from shotspark.plans.shots.counts import (
    unpivot_by_shot_type,
    aggregate_make_rates,
    makes_and_shots,
    read_buckets,
    with_label_values,
    filter_buckets_with_shots,
)
from shotspark.plans.shots.lookups import with_names

# A shot is open if the nearest defender is at least this many feet away.
OPEN_SHOT_DISTANCE = 5
# A theta sketch retains 2 ** 14 hashes. It is exact up to that cardinality, and within about 1%
# above it.
_SKETCH_BITS = 14


def _shot_weighted_mean(value: Column) -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by shots, ignoring nulls."""
    return try_divide(
        F.sum(value * col("shots")), sum_where("shots", value.isNotNull())
    )


def make_rate_by_context(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the make rate by season type, shot type and the four context values."""
    buckets_df = read_buckets(spark, input_dir, league.REGULAR_SEASON, league.PLAYOFFS)
    counts_df = unpivot_by_shot_type(with_label_values(buckets_df))
    return aggregate_make_rates(
        counts_df, "season_type", "attempt_type", *league.LABEL_COLUMNS
    )


def player_shot_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute volume, shot mix, points per shot and mean context per player and regular season."""
    buckets_df = filter_buckets_with_shots(
        with_label_values(read_buckets(spark, input_dir, league.REGULAR_SEASON))
    )
    group_cols = ["year", "player_id"]
    total_shots = F.sum("shots")
    agg_exprs = alias_columns(
        shots=total_shots,
        near_share=F.sum(makes_and_shots(league.SHORT_TWO)[1]) / total_shots,
        three_share=F.sum(makes_and_shots(league.THREE)[1]) / total_shots,
        points_per_shot=F.sum("points") / total_shots,
        **{
            f"avg_{name}": _shot_weighted_mean(col(name))
            for name in league.LABEL_COLUMNS
        },
    )
    profiles_df = (
        buckets_df.dropna(subset=group_cols).groupBy(*group_cols).agg(*agg_exprs)
    )
    return reorder_columns(
        with_names(profiles_df, input_dir, "player"), first=[*group_cols, "player"]
    )


def opponent_shots_allowed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank defences within each regular season by points allowed per shot, ascending."""
    buckets_df = filter_buckets_with_shots(
        with_label_values(read_buckets(spark, input_dir, league.REGULAR_SEASON))
    )
    group_cols = ["year", "opponent_team_id"]
    agg_exprs = alias_columns(
        shots=F.sum("shots"),
        points=F.sum("points"),
        points_per_shot=F.sum("points") / F.sum("shots"),
        open_share=_shot_weighted_mean(
            (col("close_def_dist") >= OPEN_SHOT_DISTANCE).cast("int")
        ),
    )
    defences_df = (
        buckets_df.dropna(subset=group_cols).groupBy(*group_cols).agg(*agg_exprs)
    )
    # Window partitions stay small, with one row per team.
    rank = F.rank().over(Window.partitionBy("year").orderBy("points_per_shot"))
    ranked_df = with_names(defences_df, input_dir, "opponent").withColumn("rank", rank)
    return reorder_columns(ranked_df, first=[*group_cols, "opponent"])


def playoff_shooting_change(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each player's playoff and regular-season make rates, by year and shot type."""
    counts_df = unpivot_by_shot_type(
        read_buckets(spark, input_dir, league.REGULAR_SEASON, league.PLAYOFFS)
    )
    group_cols = ["year", "player_id", "attempt_type"]
    is_regular = col("season_type") != league.PLAYOFFS
    regular_shots = sum_where("shots", is_regular)
    playoff_shots = sum_where("shots", ~is_regular)
    agg_exprs = alias_columns(
        regular_shots=regular_shots,
        playoff_shots=playoff_shots,
        regular_rate=try_divide(sum_where("makes", is_regular), regular_shots),
        playoff_rate=try_divide(sum_where("makes", ~is_regular), playoff_shots),
    )
    comparison_df = (
        counts_df.dropna(subset=group_cols)
        .groupBy(*group_cols)
        .agg(*agg_exprs)
        .filter("playoff_shots > 0")
        .withColumn("rate_change", col("playoff_rate") - col("regular_rate"))
    )
    return reorder_columns(
        with_names(comparison_df, input_dir, "player"), first=[*group_cols, "player"]
    )


def approx_season_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count shots and estimate distinct games, shooters and unnamed shooters per season.

    Only sketches are shuffled. Theta sketches are insensitive to row order and duplicates.
    """

    def estimate_distinct_count(id_col: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(id_col, _SKETCH_BITS))

    grouped_by_player = filter_buckets_with_shots(
        read_buckets(spark, input_dir)
    ).groupBy(*league.SEASON, "player_id")
    games_sketch = theta_sketch_agg("game_id", _SKETCH_BITS)
    player_totals_df = with_names(
        grouped_by_player.agg(*alias_columns(shots=F.sum("shots"), games=games_sketch)),
        input_dir,
        "player",
    )
    agg_exprs = alias_columns(
        shots=F.sum("shots"),
        games=theta_sketch_estimate(theta_union_agg("games", _SKETCH_BITS)),
        shooters=estimate_distinct_count(col("player_id")),
        unnamed_shooters=estimate_distinct_count(
            when(col("player").isNull(), col("player_id"))
        ),
    )
    return player_totals_df.groupBy(*league.SEASON).agg(*agg_exprs)


JOBS = (
    make_rate_by_context,
    player_shot_profiles,
    opponent_shots_allowed,
    playoff_shooting_change,
    approx_season_coverage,
)
