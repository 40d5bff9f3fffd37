"""k-means clustering on the PCA scores, as a cross-check of the Ward archetypes."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from shotspark import league
from shotspark.functions.values import string_array
from shotspark.operators.kmeans import (
    Centres,
    cost_curve,
    refine_centres,
    with_clusters,
)
from shotspark.plans.seasons.archetypes import NUM_ARCHETYPES
from shotspark.plans.seasons.components import SCORE_COLUMNS, with_pca_scores
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.schemas import BIGINT, BOOLEAN, DOUBLE, STRING, struct
from shotspark.storage import materialize, create_small_df

MAX_ARCHETYPE_K = 15
SEED = 42
DRIFT_MAX_PASSES = 20

_DRIFT_SCHEMA = struct(
    row_id=BIGINT, pos=STRING, cluster=STRING, distance=DOUBLE, drifted=BOOLEAN
)


def _materialize_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Materialize the PCA scores so each k-means pass reads seven columns, not the wide table."""
    return materialize(
        with_pca_scores(read_seasons(spark, input_dir)).select(
            "row_id", "pos", *SCORE_COLUMNS
        )
    )


def archetype_elbow_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the k-means cost for each k, to help choose the number of archetypes."""
    return cost_curve(
        _materialize_scores(spark, input_dir),
        "row_id",
        SCORE_COLUMNS,
        MAX_ARCHETYPE_K,
        SEED,
    )


def archetype_kmeans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign seasons to five k-means clusters, keeping the first two PCA scores for plotting."""
    clustered_df = with_clusters(
        _materialize_scores(spark, input_dir),
        "row_id",
        SCORE_COLUMNS,
        NUM_ARCHETYPES,
        SEED,
    )
    return clustered_df.select("row_id", *SCORE_COLUMNS[:2], "cluster")


def position_started_kmeans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Initialize k-means from position means and flag seasons that ``drifted`` to another position."""
    points_df = _materialize_scores(spark, input_dir)
    known_position_df = points_df.filter(col("pos").isin(*league.POSITIONS))
    position_means = {
        pos: mean
        for pos, *mean in known_position_df.groupBy("pos").avg(*SCORE_COLUMNS).collect()
    }
    positions = [pos for pos in league.POSITIONS if pos in position_means]
    if not positions:
        return create_small_df(spark, [], _DRIFT_SCHEMA)

    initial_centres = Centres(
        SCORE_COLUMNS, np.array([position_means[pos] for pos in positions])
    )
    (model,) = refine_centres(points_df, [initial_centres], max_passes=DRIFT_MAX_PASSES)
    assigned_df = points_df.withColumn("number", model.assigning.nearest())
    cluster = get(string_array(positions), col("number"))
    return assigned_df.select(
        "row_id",
        "pos",
        cluster,
        model.means.distance_to(col("number")),
        cluster != col("pos"),
    ).toDF(*_DRIFT_SCHEMA.names)


JOBS = (archetype_elbow_curve, archetype_kmeans, position_started_kmeans)
