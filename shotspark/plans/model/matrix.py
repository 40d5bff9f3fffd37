"""The shot model's feature matrix: complete shots with scaled context, position and a label.

Shots from the same count row and shot type have identical features, so they are kept aggregated for
as long as possible.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from shotspark import league
from shotspark.functions.values import none_of
from shotspark.operators.expand import CountPair, expand_outcomes
from shotspark.operators.joins import lookup_join
from shotspark.operators.scaling import Scaler
from shotspark.operators.split import split_holdout
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import (
    unpivot_by_shot_type,
    expand_shots,
    labels_known,
    filter_season_types,
    read_buckets,
    with_label_values,
)
from shotspark.plans.shots.lookups import read_names
from shotspark.plans.shots.positions import POSITION_JOIN_KEY, select_season_positions
from shotspark.storage import materialize, materialize_with_metrics

TEST_FRACTION = 0.2
SEED = 42

NUMERIC_FEATURES = ("period", *league.LABEL_COLUMNS, "attempt_type")
SCALED_SUFFIX = "_scaled"
POSITION_FLAGS = {pos: f"pos_{pos.lower()}" for pos in league.POSITIONS}
FEATURES = (
    *(name + SCALED_SUFFIX for name in NUMERIC_FEATURES),
    *POSITION_FLAGS.values(),
)

MATRIX_KEY = (*league.SHOT_KEY, "season_row_id")


def _with_position_flags(
    df: DataFrame, positions: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join to the non-null positions and one-hot encode them, returning one row per match."""
    joined = lookup_join(df, positions.filter("pos IS NOT NULL"), join_keys, "inner")
    flags = {
        POSITION_FLAGS[pos]: col("pos") == pos for pos in league.GUARDS_AND_FORWARDS
    }
    return joined.withColumns(
        {**flags, POSITION_FLAGS[league.CENTRE]: none_of(flags.values())}
    )


def join_counts_to_positions(
    buckets: DataFrame, input_dir: str, positions: DataFrame
) -> DataFrame:
    """Return ``makes`` and ``shots`` per complete count row, shot type and matching position row.

    The :data:`NUMERIC_FEATURES` are left unscaled. ``buckets`` may be a streaming DataFrame. Player
    ids are joined to ``positions`` first, so the counts, by far the largest table, are joined once.
    """
    names = read_names(buckets.sparkSession, input_dir, "players")
    player_ids = names.select("player_id", col("player_name").alias("player"))
    positions_with_ids = materialize(
        lookup_join(positions, player_ids, ["player"], "inner")
    )

    complete_buckets = buckets.filter(labels_known() & col("period").isNotNull())
    counts = unpivot_by_shot_type(with_label_values(complete_buckets))
    counts = counts.select(
        "row_id", "game_id", "year", "player_id", *NUMERIC_FEATURES, "makes", "shots"
    )
    return _with_position_flags(counts, positions_with_ids, ["year", "player_id"]).drop(
        "player_id"
    )


def unpivot_by_result(counts: DataFrame) -> DataFrame:
    """Unpivot ``makes`` and ``shots`` into one row per ``result`` with a positive ``shots`` count."""
    stack_expr = f"stack(2, '{league.MAKE}', makes, '{league.MISS}', shots - makes) AS (result, times)"
    unpivoted = (
        counts.selectExpr("*", stack_expr).filter("times > 0").drop("makes", "shots")
    )
    return unpivoted.withColumnRenamed("times", "shots")


def expand_counts(counts: DataFrame) -> DataFrame:
    """Explode :func:`join_counts_to_positions` to one row per shot, with ``result`` and ``shot_no``."""
    pair = CountPair(None, "makes", "shots")
    output_cols = ("_pair", "result", "shot_no")
    return expand_outcomes(
        counts, [pair], output_cols, (league.MAKE, league.MISS)
    ).drop("_pair")


def _materialize_and_scale(df: DataFrame) -> DataFrame:
    """Min-max scale using bounds observed during the write. Task retries can't change the bounds."""
    min_aggs = {f"low_{name}": F.min(name).cast("double") for name in NUMERIC_FEATURES}
    max_aggs = {f"high_{name}": F.max(name).cast("double") for name in NUMERIC_FEATURES}
    materialized, metrics = materialize_with_metrics(df, **min_aggs, **max_aggs)
    bounds = {
        name: (metrics[f"low_{name}"] or 0.0, metrics[f"high_{name}"] or 0.0)
        for name in NUMERIC_FEATURES
    }
    scaler = Scaler({name: (low, high - low) for name, (low, high) in bounds.items()})
    return scaler.apply(materialized, SCALED_SUFFIX)


def build_training_matrix(
    spark: SparkSession, input_dir: str, positions: DataFrame
) -> DataFrame:
    """Build the feature matrix from raw counts, materializing the joins for repeated scans."""
    buckets = read_buckets(spark, input_dir, league.REGULAR_SEASON)
    counts = join_counts_to_positions(buckets, input_dir, positions).drop(
        *POSITION_JOIN_KEY, "pos", "game_id"
    )
    return expand_counts(_materialize_and_scale(counts))


def build_matrix_from_merged_shots(
    merged: DataFrame, positions: DataFrame
) -> DataFrame:
    """Build the feature matrix from a stored merged shot table, whose labels are numeric strings."""
    shots = filter_season_types(merged, league.REGULAR_SEASON).withColumnRenamed(
        "quarter", "period"
    )
    numeric_shots = shots.filter("labels_known AND period IS NOT NULL").select(
        *("row_id", "result", "shot_no", "period", *POSITION_JOIN_KEY),
        col("attempt_type").cast("int"),
        *(col(name).try_cast("double") for name in league.LABEL_COLUMNS),
    )
    joined = _with_position_flags(numeric_shots, positions, POSITION_JOIN_KEY)
    return _materialize_and_scale(joined.drop(*POSITION_JOIN_KEY, "pos"))


def shot_model_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the features and label per complete regular-season shot and matching season row."""
    positions = select_season_positions(read_seasons(spark, input_dir).eligible)
    shots = build_training_matrix(spark, input_dir, positions)
    return shots.select(
        *MATRIX_KEY, *FEATURES, (col("result") == league.MAKE).alias("made")
    )


def shot_train_test_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign exactly 20% of the regular-season shots to ``test`` with a seeded random split."""
    shots = expand_shots(read_buckets(spark, input_dir, league.REGULAR_SEASON))
    shots = shots.select(*league.SHOT_KEY)
    holdout = split_holdout(shots, league.SHOT_KEY, TEST_FRACTION, SEED)
    return shots.withColumn("split", when(holdout.is_test, "test").otherwise("train"))


JOBS = (shot_model_matrix, shot_train_test_split)
