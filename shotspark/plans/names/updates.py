"""Upsert recovered names into stored tables.

Both updates only fill in missing names and write only the changed rows, so they are cheap,
idempotent and atomic. A table initialized by an earlier run is reused.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shotspark import league
from shotspark.operators.joins import lookup_join
from shotspark.plans.names.recovery import recover_names_from_log
from shotspark.plans.shots.counts import expand_shots, read_buckets
from shotspark.plans.shots.lookups import read_names, with_names
from shotspark.plans.stages import run_concurrently
from shotspark.sources.keyed_table import KeyedTable
from shotspark.storage import join_path, materialize, resolve_output_folder

SOURCE_LOOKUP = "lookup"
SOURCE_RECOVERED = "recovered"
SOURCE_NONE = "none"


def upsert_recovered_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the lookup in ``player_names``, fill null names, insert new ids and return the table."""
    lookup_names = read_names(spark, input_dir, "players").select(
        "player_id", "player_name", lit(SOURCE_LOOKUP).alias("origin")
    )
    path = join_path(resolve_output_folder(spark, output_dir), "player_names")
    table = KeyedTable(spark, path, lookup_names.schema, ["player_id"])
    _, recovered_names = run_concurrently(
        spark,
        lambda: table.initialize(lookup_names),
        lambda: recover_names_from_log(spark, input_dir),
    )

    new_names = recovered_names.join(
        table.read().filter("player_name IS NOT NULL"), "player_id", "left_anti"
    )
    table.upsert(new_names.withColumn("origin", lit(SOURCE_RECOVERED)))
    return table.read()


def backfill_shot_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store shots in ``named_shots`` partitioned by season, backfill names and return the table."""
    columns = [*league.SHOT_KEY, *league.SEASON, "player_id"]
    shots = expand_shots(
        with_names(read_buckets(spark, input_dir), input_dir, "player")
    )
    name_source = (
        when(col("player").isNull(), SOURCE_NONE)
        .otherwise(SOURCE_LOOKUP)
        .alias("name_source")
    )
    shots = shots.select(*columns, "player", name_source)
    path = join_path(resolve_output_folder(spark, output_dir), "named_shots")
    table = KeyedTable(spark, path, shots.schema, ["player_id"], league.SEASON)
    _, recovered_names = run_concurrently(
        spark,
        lambda: table.initialize(shots),
        lambda: materialize(recover_names_from_log(spark, input_dir)),
    )

    # The name depends only on player_id, so this selects every shot of the affected players.
    unnamed_shots = table.read().filter("player IS NULL")
    backfilled = lookup_join(
        unnamed_shots, recovered_names, ["player_id"], "inner"
    ).withColumns({"player": col("player_name"), "name_source": lit(SOURCE_RECOVERED)})
    table.upsert(backfilled)
    return table.read()


JOBS = (upsert_recovered_names, backfill_shot_names)
