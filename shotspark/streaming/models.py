"""Streaming jobs that compute feature statistics or apply fitted models.

Each model is fitted on the first run and saved next to the stream's checkpoint. Later runs reload
it, so identical rows get identical predictions regardless of when they arrive.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shotspark import league
from shotspark.operators.kmeans import Centres, fit_kmeans
from shotspark.operators.profile import column_moments
from shotspark.plans.model.matrix import join_counts_to_positions
from shotspark.plans.model.scoring import ShotModel, regular_season_counts
from shotspark.plans.seasons.eligibility import MIN_VARIANCE, read_seasons
from shotspark.plans.seasons.segments import (
    SEED,
    SEGMENT_FEATURES,
    NUM_SEGMENTS,
    filter_usable_averages,
)
from shotspark.plans.shots.counts import filter_season_types, with_season
from shotspark.plans.shots.positions import select_season_positions
from shotspark.plans.stages import is_stage_complete, run_stage
from shotspark.schemas import BIGINT, DOUBLE, INT, struct, columns_of_type
from shotspark.sources.tables import read_table, read_table_stream
from shotspark.storage import join_path, resolve_output_folder, create_small_df
from shotspark.streaming.sinks import (
    append_rows,
    create_low_cardinality_session,
    upsert_rows,
)

_ASSIGNMENTS_SCHEMA = struct(row_id=BIGINT, season=BIGINT, cluster=INT, distance=DOUBLE)
_SCORES_SCHEMA = struct(
    row_id=BIGINT,
    attempt_type=INT,
    **columns_of_type("season_row_id shots makes", BIGINT),
    **columns_of_type("p_make expected_makes", DOUBLE),
)


def stream_feature_moments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each candidate feature's scaling statistics and variance check."""
    seasons_df = read_table_stream(
        create_low_cardinality_session(spark), input_dir, "player_seasons"
    )
    moments_df = column_moments(seasons_df, league.CANDIDATE_FEATURES)
    moments_df = moments_df.withColumn("kept", col("variance") > MIN_VARIANCE)
    folder = join_path(resolve_output_folder(spark, output_dir), "feature_moments")
    return upsert_rows(spark, moments_df, folder, ["feature"])


def stream_assign_segments(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign incoming seasons to k-means segments fitted on all but the latest season.

    Incoming rows remain unprocessed until training data is available.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "assigned_segments")
    centres_path = join_path(folder, "centres")
    if not is_stage_complete(spark, centres_path):
        usable_df = filter_usable_averages(
            read_table(spark, input_dir, "season_averages")
        )
        training_df = usable_df.filter(
            col("season") < lit(usable_df.agg(F.max("season")).first()[0])
        )
        model = fit_kmeans(
            training_df, "row_id", SEGMENT_FEATURES, [NUM_SEGMENTS], SEED
        ).get(NUM_SEGMENTS)
        if model is None:
            return create_small_df(spark, [], _ASSIGNMENTS_SCHEMA)
        run_stage(spark, centres_path, lambda: model.means.save(spark, centres_path))

    centres = Centres.load(spark, centres_path)
    assignments_df = (
        filter_usable_averages(read_table_stream(spark, input_dir, "season_averages"))
        .withColumn("cluster", centres.nearest())
        .withColumn("distance", centres.distance_to(col("cluster")))
    )
    return append_rows(assignments_df.select(*_ASSIGNMENTS_SCHEMA.names), folder)


def stream_score_shots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict expected makes for incoming playoff shot counts using the regular-season model.

    Incoming rows remain unprocessed until training data is available.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "scored_shots")
    model_path = join_path(folder, "model")
    eligible_df = read_seasons(spark, input_dir).eligible
    if is_stage_complete(spark, model_path):
        model = ShotModel.load(spark, model_path)
    else:
        model = ShotModel.fit(regular_season_counts(spark, input_dir, eligible_df))
        if not model.classifier.is_trained:
            return create_small_df(spark, [], _SCORES_SCHEMA)
        run_stage(spark, model_path, lambda: model.save(spark, model_path))

    buckets_df = with_season(read_table_stream(spark, input_dir, "shot_buckets"))
    playoffs_df = filter_season_types(buckets_df, league.PLAYOFFS)
    scored_df = model.score(
        join_counts_to_positions(
            playoffs_df, input_dir, select_season_positions(eligible_df)
        )
    )
    scored_df = scored_df.withColumn("expected_makes", col("shots") * col("p_make"))
    return append_rows(scored_df.select(*_SCORES_SCHEMA.names), folder)


JOBS = (stream_feature_moments, stream_assign_segments, stream_score_shots)
