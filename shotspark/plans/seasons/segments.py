"""k-means segmentation of recent seasons by their per-game averages."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit

from shotspark import league, schemas
from shotspark.functions.values import all_finite, alias_columns, recode
from shotspark.operators.columns import union_by_name
from shotspark.operators.joins import lookup_join
from shotspark.operators.kmeans import cost_curve, fit_kmeans, with_clusters
from shotspark.operators.ordering import sample_per_group
from shotspark.operators.profile import profile_columns
from shotspark.operators.scaling import Scaler
from shotspark.plans.stages import run_concurrently
from shotspark.sources.tables import read_table
from shotspark.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    create_small_df,
    write_table,
)

FIRST_RECENT_SEASON = 2013
NUM_SEGMENTS = 8
MAX_SEGMENT_K = 10
SEED = 1123
SAMPLES_PER_SEGMENT = 100

SEGMENT_FEATURES = tuple(
    schemas.TABLES["season_averages"].names[index]
    for index in league.SEGMENT_FEATURE_INDICES
)
_PLOT_FEATURES = ("pts", "ast", "oreb", "dreb")
_SILHOUETTE_SCHEMA = schemas.struct(
    k=schemas.INT,
    row_id=schemas.BIGINT,
    cluster=schemas.INT,
    **schemas.columns_of_type("silhouette mean_silhouette", schemas.DOUBLE),
    is_best=schemas.BOOLEAN,
)


def filter_recent_averages(averages_df: DataFrame) -> DataFrame:
    """Filter to the seasons covered by shot tracking."""
    return averages_df.filter(col("season") >= FIRST_RECENT_SEASON)


def filter_usable_averages(averages_df: DataFrame) -> DataFrame:
    """Filter to recent rows with a finite value for every segment feature."""
    return filter_recent_averages(averages_df).filter(all_finite(SEGMENT_FEATURES))


@dataclass(frozen=True)
class SegmentationConfig:
    """Settings for the k-means segmentation of seasons.

    Unless ``standardized`` is set, games and minutes dominate the other features, so the segments
    reflect tiers of playing time.
    """

    segments: int = NUM_SEGMENTS
    standardized: bool = False
    seed: int = SEED

    def apply(self, averages_df: DataFrame) -> DataFrame:
        """Return the recent, complete rows with a zero-based ``cluster`` column added."""
        df, features = filter_usable_averages(averages_df), SEGMENT_FEATURES
        if self.standardized:
            df = Scaler.fit_standard(df, features).apply(df, suffix="_z")
            features = [f"{name}_z" for name in features]
        clustered_df = with_clusters(df, "row_id", features, self.segments, self.seed)
        return clustered_df.select(*averages_df.columns, "cluster")


DEFAULT_SEGMENTATION = SegmentationConfig()


def standardized_season_averages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Standardize each segment feature over the recent rows, returning null for missing values."""
    recent_df = filter_recent_averages(read_table(spark, input_dir, "season_averages"))
    scaled_df = Scaler.fit_standard(recent_df, SEGMENT_FEATURES).apply(recent_df)
    return scaled_df.select("row_id", *SEGMENT_FEATURES)


def _load_standardized_points(spark: SparkSession, input_dir: str) -> DataFrame:
    usable_df = filter_usable_averages(read_table(spark, input_dir, "season_averages"))
    scaled_df = Scaler.fit_standard(usable_df, SEGMENT_FEATURES).apply(usable_df)
    return scaled_df.select("row_id", *SEGMENT_FEATURES)


def season_elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the k-means cost per k on standardized features, to help choose the segment count."""
    points_df = _load_standardized_points(spark, input_dir)
    return cost_curve(points_df, "row_id", SEGMENT_FEATURES, MAX_SEGMENT_K, SEED)


def season_silhouette_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each season's silhouette score for each k, flagging the k with the highest mean."""
    points_df = materialize(_load_standardized_points(spark, input_dir))
    k_values = range(2, MAX_SEGMENT_K + 1)
    if not (
        models := fit_kmeans(points_df, "row_id", SEGMENT_FEATURES, k_values, SEED)
    ):
        return create_small_df(spark, [], _SILHOUETTE_SCHEMA)
    per_k_dfs = (
        model.silhouettes(points_df).withColumn("k", lit(k))
        for k, model in models.items()
    )
    scores_df = materialize(
        union_by_name(per_k_dfs).select(*_SILHOUETTE_SCHEMA.names[:4])
    )
    mean_by_k = dict(scores_df.groupBy("k").avg("silhouette").collect())
    best_k = max(k_values, key=lambda k: round(mean_by_k[k], 12))
    return scores_df.withColumns(
        {"mean_silhouette": recode("k", mean_by_k), "is_best": col("k") == best_k}
    )


def season_segments(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    segmentation: SegmentationConfig = DEFAULT_SEGMENTATION,
) -> DataFrame:
    """Assign each recent, complete season to a k-means segment (eight segments by default).

    Writes the full ``rows`` with their cluster, the column ``profile`` of the recent rows and the
    ``cost_curve`` under ``segments``.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "segments")
    recent_df = filter_recent_averages(read_table(spark, input_dir, "season_averages"))
    segmented_df, *_ = run_concurrently(
        spark,
        lambda: write_table(segmentation.apply(recent_df), join_path(folder, "rows")),
        lambda: write_table(profile_columns(recent_df), join_path(folder, "profile")),
        lambda: write_table(
            season_elbow_curve(spark, input_dir), join_path(folder, "cost_curve")
        ),
    )
    return segmented_df.select(
        "row_id", "player_id", "season", *_PLOT_FEATURES, "cluster"
    )


def segment_profiles(
    spark: SparkSession,
    input_dir: str,
    segmentation: SegmentationConfig = DEFAULT_SEGMENTATION,
) -> DataFrame:
    """Return each segment's size and feature means, to help interpret the segments."""
    agg_exprs = alias_columns(
        members=count("*"), **{name: avg(name) for name in SEGMENT_FEATURES}
    )
    segmented_df = segmentation.apply(read_table(spark, input_dir, "season_averages"))
    return segmented_df.groupBy("cluster").agg(*agg_exprs)


def segment_scatter_sample(
    spark: SparkSession,
    input_dir: str,
    segmentation: SegmentationConfig = DEFAULT_SEGMENTATION,
) -> DataFrame:
    """Return a random sample of each segment for plotting, with the segment's total row count."""
    segmented_df = segmentation.apply(read_table(spark, input_dir, "season_averages"))
    segmented_df = materialize(
        segmented_df.select("row_id", "cluster", *_PLOT_FEATURES)
    )
    sizes_df = segmented_df.groupBy("cluster").agg(count("*").alias("cluster_rows"))
    sample_df = sample_per_group(
        segmented_df, ["cluster"], ["row_id"], SAMPLES_PER_SEGMENT, SEED
    )
    joined_df = lookup_join(
        sample_df, sizes_df, ["cluster"], at_most=segmentation.segments
    )
    return joined_df.select("row_id", "cluster", "cluster_rows", *_PLOT_FEATURES)


JOBS = (
    standardized_season_averages,
    season_elbow_curve,
    season_silhouette_scores,
    season_segments,
    segment_profiles,
    segment_scatter_sample,
)
