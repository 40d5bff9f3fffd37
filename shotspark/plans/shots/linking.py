"""Link season statistics to player ids and measure the errors from joining shots on name alone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, try_add, when

from shotspark import league
from shotspark.functions.text import normalize_name
from shotspark.functions.values import alias_columns
from shotspark.operators.columns import exclude_where
from shotspark.operators.joins import lookup_join
from shotspark.plans.shots.counts import read_buckets, filter_buckets_with_shots
from shotspark.plans.shots.lookups import with_names
from shotspark.sources.tables import read_table
from shotspark.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_table,
)

# Comparing normalized names is slow. Spark resolves most sort comparisons using a prefix of the
# first sort key, computed once per row, so the name comes first in the join key.
_NAME_JOIN_KEY = ("name", "year")
_NAME_GAMES_JOIN_KEY = (*_NAME_JOIN_KEY, "g")


def link_season_player_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each season row to a player id, and count the shots a name join misattributes or misses.

    ``candidates`` counts the ids with the same normalized name in that season's averages. If there
    are several, the row is linked only when exactly one has the same number of games played.

    Among the year's regular-season shots, ``name_shots`` counts exact name matches, ``wrong_shots``
    counts the matches that belong to another id, and ``missed_shots`` counts the linked id's shots
    that do not match the name. The result is written to ``season_player_ids``.
    """
    path = join_path(resolve_output_folder(spark, output_dir), "season_player_ids")
    buckets_df = filter_buckets_with_shots(
        read_buckets(spark, input_dir, league.REGULAR_SEASON)
    )
    id_totals_df = buckets_df.groupBy("year", "player_id").agg(
        F.sum("shots").alias("id_shots")
    )
    with scratch_scope(spark):
        id_totals_df = materialize(with_names(id_totals_df, input_dir, "player"))
        name_totals_df = id_totals_df.groupBy("year", "player").agg(
            F.sum("id_shots").alias("name_shots")
        )
        id_totals_df = id_totals_df.withColumnRenamed("player", "id_name")
        linked_df = lookup_join(
            _match_seasons_to_player_ids(spark, input_dir),
            name_totals_df,
            ["year", "player"],
            peer=True,
        )
        linked_df = lookup_join(
            linked_df, id_totals_df, ["year", "player_id"], peer=True
        )
        linked_df = linked_df.fillna(0, ["candidates", "name_shots", "id_shots"])

        correct_shots = when(
            col("id_name") == col("player"), col("id_shots")
        ).otherwise(0)
        is_linked = col("player_id").isNotNull()
        error_cols = alias_columns(
            wrong_shots=when(is_linked, col("name_shots") - correct_shots),
            missed_shots=when(is_linked, col("id_shots") - correct_shots),
        )
        output_cols = (
            "row_id",
            "player",
            "year",
            "candidates",
            "player_id",
            "name_shots",
        )
        return write_table(linked_df.select(*output_cols, *error_cols), path)


def _match_seasons_to_player_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    normalized_name = normalize_name("player_name")
    averages_df = read_table(spark, input_dir, "season_averages").filter(
        normalized_name != ""
    )
    averages_df = averages_df.filter("player_id IS NOT NULL").select(
        "player_id",
        *alias_columns(
            year=try_add("season", lit(1)), name=normalized_name, g=col("games_played")
        )
    )
    unique_id = when(F.min("player_id") == F.max("player_id"), F.min("player_id"))
    candidate_count = count_distinct("player_id")
    ids_by_name_df = averages_df.groupBy(*_NAME_JOIN_KEY).agg(
        *alias_columns(candidates=candidate_count, player_id=unique_id)
    )

    seasons_df = read_table(spark, input_dir, "player_seasons")
    df = seasons_df.select(
        "row_id", "player", "year", "g", normalize_name("player").alias("name")
    )
    # Materialize the input: a shuffle lookup join scans the fact side twice, first to count keys.
    df = materialize(
        lookup_join(materialize(df), ids_by_name_df, _NAME_JOIN_KEY, peer=True)
    )

    # Only names that match multiple ids need to be disambiguated by games played.
    is_ambiguous = col("candidates") > 1
    ambiguous_df = df.filter(is_ambiguous).drop("player_id")
    ambiguous_keys_df = ambiguous_df.select(*_NAME_GAMES_JOIN_KEY).distinct()
    candidates_df = lookup_join(
        averages_df, ambiguous_keys_df, _NAME_GAMES_JOIN_KEY, "left_semi", peer=True
    )
    ids_by_games_df = candidates_df.groupBy(*_NAME_GAMES_JOIN_KEY).agg(
        unique_id.alias("player_id")
    )
    # Materialize so that downstream join tasks don't also hold this lookup in memory.
    disambiguated_df = materialize(
        lookup_join(ambiguous_df, ids_by_games_df, _NAME_GAMES_JOIN_KEY, peer=True)
    )
    return (
        exclude_where(df, is_ambiguous).unionByName(disambiguated_df).drop("name", "g")
    )


JOBS = (link_season_player_ids,)
