"""Find shooters with no name in the lookup table. An empty string counts as a name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from shotspark import league
from shotspark.functions.values import alias_columns, sum_where
from shotspark.plans.shots.counts import read_buckets, filter_buckets_with_shots
from shotspark.plans.shots.lookups import read_names, missing_name_reason, with_names
from shotspark.sources.pages import profile_url


def _filter_identified_shooters(buckets: DataFrame) -> DataFrame:
    return filter_buckets_with_shots(buckets).filter("player_id IS NOT NULL")


def unnamed_shooters(buckets: DataFrame, input_dir: str) -> DataFrame:
    """Return each ``player_id`` that has a shot in ``buckets`` but no name, with the ``reason``."""
    shooters = _filter_identified_shooters(buckets).select("player_id").distinct()
    return (
        shooters.join(
            read_names(buckets.sparkSession, input_dir, "players"), "player_id", "left"
        )
        .filter("player_name IS NULL")
        .select("player_id", missing_name_reason("player_id").alias("reason"))
    )


def missing_name_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the unnamed shooters for name recovery, with profile URL, shot count and file count."""
    shooters = (
        _filter_identified_shooters(read_buckets(spark, input_dir))
        .groupBy("player_id")
        .agg(*alias_columns(shots=F.sum("shots"), files=count_distinct("source_file")))
    )
    return (
        with_names(shooters, input_dir, "player")
        .filter("player IS NULL")
        .select("player_id", profile_url("player_id").alias("url"), "shots", "files")
    )


def missing_name_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return exact counts of shooters, unnamed shooters and unnamed shots, per season and overall."""
    total_shots = F.sum("shots").alias("shots")
    is_unnamed = col("unnamed")
    by_player_season = _filter_identified_shooters(
        read_buckets(spark, input_dir)
    ).groupBy(*league.SEASON, "player_id")
    shooters = with_names(by_player_season.agg(total_shots), input_dir, "player")
    shooters = shooters.withColumn("unnamed", col("player").isNull())
    count_aggs = alias_columns(
        shooters=count("*"),
        unnamed_shooters=count_if(is_unnamed),
        unnamed_shots=sum_where("shots", is_unnamed),
    )
    season_counts = shooters.groupBy(*league.SEASON).agg(*count_aggs)
    overall_counts = (
        shooters.groupBy("player_id", "unnamed").agg(total_shots).agg(*count_aggs)
    )
    return season_counts.select(lit("season").alias("scope"), "*").unionByName(
        overall_counts.withColumn("scope", lit("all")), allowMissingColumns=True
    )


JOBS = (missing_name_ids, missing_name_counts)
