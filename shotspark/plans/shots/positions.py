"""Join regular-season shots to player seasons.

The season statistics have no player id, so the join key is the year and exact name. Traded players
and players who share a name have multiple season rows, so the join fans out and counts a shot once
per matching row.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from shotspark import league
from shotspark.functions.text import normalize_name
from shotspark.functions.values import alias_columns
from shotspark.operators.joins import lookup_join
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import (
    unpivot_by_shot_type,
    expand_shots,
    aggregate_make_rates,
    read_buckets,
)
from shotspark.plans.shots.lookups import with_names
from shotspark.sources.tables import read_table

POSITION_JOIN_KEY = ("year", "player")


def position_group(pos: Column) -> Column:
    """Keep guard and forward positions unchanged, and map all other values to centre."""
    return when(pos.isin(*league.GUARDS_AND_FORWARDS), pos).otherwise(league.CENTRE)


def select_season_positions(eligible_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``year``, ``player``, ``season_row_id``, ``pos`` and ``extra_cols`` for the join."""
    return eligible_df.select(
        *POSITION_JOIN_KEY, col("row_id").alias("season_row_id"), "pos", *extra_cols
    )


def count_season_positions(eligible_df: DataFrame) -> DataFrame:
    """Count ``season_rows`` per year, player name and position group (returned as ``pos``).

    Multiplying totals by this count avoids a fan-out join to every season row.
    """
    positions_df = eligible_df.filter("pos IS NOT NULL").withColumn(
        "pos", position_group(col("pos"))
    )
    return positions_df.groupBy(*POSITION_JOIN_KEY, "pos").agg(
        count("*").alias("season_rows")
    )


def aggregate_shooter_totals(
    spark: SparkSession, input_dir: str, *group_cols: str
) -> DataFrame:
    """Total regular-season ``shots`` and ``makes``, and count ``player_ids``, per year and name."""
    agg_exprs = alias_columns(shots=F.sum("shots"), makes=F.sum("makes"))
    counts_df = unpivot_by_shot_type(
        read_buckets(spark, input_dir, league.REGULAR_SEASON)
    )
    id_totals_df = counts_df.groupBy("year", "player_id", *group_cols).agg(*agg_exprs)
    return (
        with_names(id_totals_df, input_dir, "player")
        .dropna(subset=POSITION_JOIN_KEY)
        .groupBy(*POSITION_JOIN_KEY, *group_cols)
        .agg(*agg_exprs, count("*").alias("player_ids"))
    )


def join_buckets_to_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Left join regular-season shot buckets to eligible season rows."""
    buckets_df = with_names(
        read_buckets(spark, input_dir, league.REGULAR_SEASON), input_dir, "player"
    )
    positions_df = select_season_positions(read_seasons(spark, input_dir).eligible)
    return lookup_join(buckets_df, positions_df, POSITION_JOIN_KEY, prune=True)


def shots_with_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return individual regular-season shots, left joined to eligible season rows."""
    position_cols = [*POSITION_JOIN_KEY, "season_row_id", "pos"]
    buckets_df = join_buckets_to_positions(spark, input_dir).select(
        "row_id", *league.COUNT_COLUMNS, *position_cols
    )
    return expand_shots(buckets_df).select(*league.SHOT_KEY, *position_cols)


def position_match_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether the join matches, misses or duplicates the shots of each year and name."""
    seasons = read_seasons(spark, input_dir)
    season_counts_df = seasons.rows.groupBy(*POSITION_JOIN_KEY).agg(
        *alias_columns(
            season_rows=count("*"), eligible_rows=count_if(seasons.is_eligible)
        )
    )
    match_status = (
        when(col("season_rows") == 0, "no_season_row")
        .when(col("eligible_rows") == 0, "not_eligible")
        .when(col("eligible_rows") == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        aggregate_shooter_totals(spark, input_dir)
        .drop("makes")
        .join(season_counts_df, list(POSITION_JOIN_KEY), "left")
        .fillna(0, ["season_rows", "eligible_rows"])
        .withColumn("verdict", match_status)
    )


def respelled_season_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find shooters who are unmatched only because the statistics spell their name differently.

    For each year and ``player`` with no exact match, ``spellings`` counts the variants that differ
    only in case, accents, whitespace or an asterisk, and ``listed_as`` is the first in sort order.
    """
    normalized_name = normalize_name("player").alias("loose")
    season_names_df = (
        read_table(spark, input_dir, "player_seasons")
        .select(*POSITION_JOIN_KEY)
        .distinct()
    )
    spellings_df = season_names_df.groupBy("year", normalized_name).agg(
        *alias_columns(listed_as=F.min("player"), spellings=count("*"))
    )
    unmatched_df = aggregate_shooter_totals(spark, input_dir).join(
        season_names_df, list(POSITION_JOIN_KEY), "left_anti"
    )
    variant_matches_df = lookup_join(
        unmatched_df.select("*", normalized_name),
        spellings_df,
        ["year", "loose"],
        "inner",
    )
    return variant_matches_df.select(
        *POSITION_JOIN_KEY, "shots", "listed_as", "spellings"
    )


def position_shot_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each shot type's share of shots and make rate, per year and position group."""
    positions_df = count_season_positions(read_seasons(spark, input_dir).eligible)
    matched_df = (
        aggregate_shooter_totals(spark, input_dir, "attempt_type")
        .join(
            positions_df.withColumnRenamed("pos", "pos_group"), list(POSITION_JOIN_KEY)
        )
        .withColumns(
            {name: col(name) * col("season_rows") for name in ("shots", "makes")}
        )
    )
    shot_mix_df = aggregate_make_rates(matched_df, "year", "pos_group", "attempt_type")
    position_window = Window.partitionBy("year", "pos_group")
    return shot_mix_df.withColumn(
        "shot_share", col("shots") / F.sum("shots").over(position_window)
    )


JOBS = (
    shots_with_positions,
    position_match_audit,
    respelled_season_names,
    position_shot_mix,
)
