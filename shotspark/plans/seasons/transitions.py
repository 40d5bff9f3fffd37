"""Year-over-year player transitions between archetypes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_subtract

from shotspark.functions.values import alias_columns
from shotspark.operators.dedup import first_per_key
from shotspark.operators.joins import lookup_join
from shotspark.operators.ward import WardMethod
from shotspark.plans.seasons.archetypes import (
    APPROXIMATE_WARD,
    CUT_HEIGHT,
    with_archetypes,
)
from shotspark.plans.seasons.components import SCORE_COLUMNS, with_pca_scores
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.storage import join_path, materialize, resolve_output_folder, write_table

# Team code of the row that holds a traded player's season totals.
ALL_TEAMS = "TOT"
_SEASON_KEY = ["player", "year"]
_TRANSITION_KEY = ["cluster", "next_cluster"]


def deduplicate_player_seasons(labelled_df: DataFrame) -> DataFrame:
    """Keep one row per player and year, preferring season totals, then most games, then lowest id."""
    sort_cols = alias_columns(
        is_part=~col("team").eqNullSafe(ALL_TEAMS), fewer_games=-col("g")
    )
    candidates_df = labelled_df.dropna(subset=_SEASON_KEY).select(
        *_SEASON_KEY, "row_id", "cluster", *sort_cols
    )
    deduped_df = first_per_key(
        candidates_df, _SEASON_KEY, ["is_part", "fewer_games", "row_id"]
    )
    return deduped_df.select(*_SEASON_KEY, "row_id", "cluster")


def transition_probabilities(transitions_df: DataFrame) -> DataFrame:
    """Count ``moves`` per (``cluster``, ``next_cluster``) and their share of the source cluster's total."""
    counts_df = (
        transitions_df.dropna(subset=_TRANSITION_KEY)
        .groupBy(*_TRANSITION_KEY)
        .agg(count("*").alias("moves"))
    )
    totals_df = counts_df.groupBy("cluster").agg(F.sum("moves").alias("all_moves"))
    move_share = (col("moves") / col("all_moves")).alias("move_share")
    return lookup_join(counts_df, totals_df, ["cluster"], "inner").select(
        *_TRANSITION_KEY, "moves", move_share
    )


def archetype_transitions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Return each eligible season's archetype, next year's archetype and the transition probability.

    Players are matched by exact name. Only one row per player and year is flagged ``is_main``, so
    a traded player counts once. Only consecutive years form a transition. The transition
    probabilities are written to ``archetype_moves``.
    """
    scored_df = with_pca_scores(read_seasons(spark, input_dir))
    scored_df = scored_df.select("row_id", *_SEASON_KEY, "team", "g", *SCORE_COLUMNS)
    labelled_df = materialize(with_archetypes(scored_df, height, method))

    deduped_df = deduplicate_player_seasons(labelled_df)
    previous_year = try_subtract("year", lit(1))
    next_season_cols = alias_columns(
        year=previous_year, next_row_id=col("row_id"), next_cluster=col("cluster")
    )
    transitions_df = materialize(
        deduped_df.join(
            deduped_df.select("player", *next_season_cols), _SEASON_KEY, "left"
        )
    )
    path = join_path(resolve_output_folder(spark, output_dir), "archetype_moves")
    transitions_df = lookup_join(
        transitions_df,
        write_table(transition_probabilities(transitions_df), path),
        _TRANSITION_KEY,
    )

    transition_cols = ["next_row_id", "next_cluster", "moves", "move_share"]
    joined_df = labelled_df.join(
        transitions_df.select("row_id", *alias_columns(is_main=True), *transition_cols),
        "row_id",
        "left",
    )
    return joined_df.select(
        "row_id", *_SEASON_KEY, "cluster", "is_main", *transition_cols
    ).fillna(False, "is_main")


JOBS = (archetype_transitions,)
