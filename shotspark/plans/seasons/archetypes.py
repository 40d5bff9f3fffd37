"""Player archetypes: Ward clustering of eligible player seasons on their PCA scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, try_divide, when

from shotspark import league, schemas
from shotspark.functions.values import alias_columns
from shotspark.operators.columns import (
    drop_by_name,
    melt,
    column_names_at,
    reorder_columns,
)
from shotspark.operators.grid import CELL_ROWS
from shotspark.operators.joins import lookup_join
from shotspark.operators.ward import WardMethod, cut_tree, ward_clusters, ward_tree
from shotspark.plans.seasons.components import (
    SCORE_COLUMNS,
    fit_components,
    with_pca_scores,
)
from shotspark.plans.seasons.eligibility import (
    IDENTITY_COLUMNS,
    PlayerSeasons,
    read_seasons,
)
from shotspark.plans.seasons.profiling import prune_correlated_features
from shotspark.plans.shots.positions import (
    POSITION_JOIN_KEY,
    position_group,
    aggregate_shooter_totals,
)
from shotspark.plans.stages import run_concurrently
from shotspark.sources.csv_table import CsvTable
from shotspark.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    read_parquet_table,
    create_small_df,
    write_table,
)

# Ward distance at which the dendrogram is cut. Distances grow with the square root of cluster
# size, so a larger table yields more archetypes.
CUT_HEIGHT = 50
# Number of archetypes when cutting by cluster count instead of height.
NUM_ARCHETYPES = 5
APPROXIMATE_WARD = WardMethod(exact=False)

_SELECTED_FEATURES_SCHEMA = schemas.struct(position=schemas.INT, feature=schemas.STRING)


def with_archetypes(
    scored_df: DataFrame,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Add the archetype label as ``cluster`` and drop the PCA score columns."""
    return ward_clusters(
        scored_df, "row_id", SCORE_COLUMNS, height=height, method=method
    ).drop(*SCORE_COLUMNS)


def _labelled_table(folder: str, seasons: PlayerSeasons) -> CsvTable:
    """Define the output CSV table: selected features, other non-filler columns, then ``cluster``."""
    df = drop_by_name(
        seasons.rows, column_names_at(seasons.rows, league.FILLER_COLUMN_INDICES)
    )
    template_df = reorder_columns(df, first=seasons.features).withColumn(
        "cluster", lit(0)
    )
    return CsvTable(join_path(folder, "rows"), template_df.schema, league.STAT_HEADERS)


def read_archetypes(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the labelled table that :func:`player_archetypes` wrote under ``output_dir``."""
    folder = join_path(output_dir, "archetypes")
    feature_rows = sorted(
        read_parquet_table(
            spark, join_path(folder, "features"), _SELECTED_FEATURES_SCHEMA
        ).collect()
    )
    empty_df = create_small_df(spark, [], schemas.TABLES["player_seasons"])
    seasons = PlayerSeasons(empty_df, [name for _, name in feature_rows])
    return _labelled_table(folder, seasons).read_checked(spark)


def player_archetypes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
    drop: Sequence[str] = league.REDUNDANT_FEATURES,
) -> DataFrame:
    """Assign an archetype to each eligible season using Ward linkage cut at a fixed height.

    Features in ``drop`` are excluded. Writes the labelled ``rows`` (as CSV), the selected
    ``features`` and the row count ``funnel`` under ``archetypes``.
    """
    seasons = read_seasons(spark, input_dir, drop)
    _, written_df = _cluster_and_write(
        seasons, resolve_output_folder(spark, output_dir), height, method
    )
    return written_df.select(*IDENTITY_COLUMNS, "cluster")


def auto_pruned_archetypes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Assign archetypes after pruning correlated features, and return them with the PCA scores.

    Writes the same outputs as :func:`player_archetypes`. Each returned row lists the dropped and
    kept features.
    """
    pruning_rows = prune_correlated_features(spark, input_dir).collect()
    dropped_features = [row.feature for row in pruning_rows if not row.kept]
    seasons = read_seasons(spark, input_dir, dropped_features)
    labelled_df, _ = _cluster_and_write(
        seasons, resolve_output_folder(spark, output_dir), height, method
    )
    feature_lists = {
        "dropped_features": dropped_features,
        "kept_features": seasons.features,
    }
    feature_list_cols = alias_columns(
        **{name: ",".join(sorted(features)) for name, features in feature_lists.items()}
    )
    return labelled_df.select(
        "row_id", "player", "year", *SCORE_COLUMNS, *feature_list_cols, "cluster"
    )


def _cluster_and_write(
    seasons: PlayerSeasons, output_dir: str, height: float, method: WardMethod
) -> tuple[DataFrame, DataFrame]:
    """Write the outputs and return the scored, clustered rows and the labelled table as written."""
    spark = seasons.rows.sparkSession
    folder = join_path(output_dir, "archetypes")
    features_df = create_small_df(
        spark, enumerate(seasons.features), _SELECTED_FEATURES_SCHEMA
    ).coalesce(1)

    def write_clusters() -> tuple[DataFrame, DataFrame]:
        labelled_df = ward_clusters(
            with_pca_scores(seasons),
            "row_id",
            SCORE_COLUMNS,
            height=height,
            method=method,
        )
        return labelled_df, _labelled_table(folder, seasons).write(labelled_df)

    return run_concurrently(
        spark,
        write_clusters,
        lambda: write_table(features_df, join_path(folder, "features")),
        lambda: write_table(seasons.funnel(), join_path(folder, "funnel")),
    )[0]


def archetypes_by_count(
    spark: SparkSession,
    input_dir: str,
    count: int = NUM_ARCHETYPES,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Assign ``count`` Ward archetypes regardless of table size, numbered by descending size."""
    scored_df = with_pca_scores(read_seasons(spark, input_dir)).select(
        "row_id", "player", "year", *SCORE_COLUMNS
    )
    return ward_clusters(
        scored_df, "row_id", SCORE_COLUMNS, clusters=count, method=method
    ).drop(*SCORE_COLUMNS)


def archetype_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Return each archetype's size and its raw and standardized mean for each selected feature.

    The underlying cluster labels and feature values are written to ``archetype_labels``.
    """
    seasons = read_seasons(spark, input_dir)
    pca = fit_components(seasons)
    features_df = seasons.eligible.select("row_id", *seasons.features)
    labelled_df = write_table(
        with_archetypes(pca.project(features_df, SCORE_COLUMNS), height, method),
        join_path(resolve_output_folder(spark, output_dir), "archetype_labels"),
    )
    return (
        melt(labelled_df, seasons.features, keep=["cluster"])
        .groupBy("cluster", "feature")
        .agg(*alias_columns(members=F.count("*"), mean_value=avg("value")))
        .withColumn("mean_z", pca.scaler.scale(col("feature"), col("mean_value")))
    )


def archetype_position_mix(
    spark: SparkSession,
    input_dir: str,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Count each archetype's members by position group to show how well the two groupings agree."""
    scored_df = with_pca_scores(read_seasons(spark, input_dir)).select(
        "row_id", "pos", *SCORE_COLUMNS
    )
    pos_group = when(col("pos").isNotNull(), position_group(col("pos"))).alias(
        "pos_group"
    )
    labelled_df = with_archetypes(scored_df, height, method)
    counts_df = labelled_df.groupBy("cluster", pos_group).agg(
        F.count("*").alias("members")
    )
    cluster_window = Window.partitionBy("cluster")
    return counts_df.withColumn(
        "share", col("members") / F.sum("members").over(cluster_window)
    )


def shooting_against_archetype(
    spark: SparkSession,
    input_dir: str,
    height: float = CUT_HEIGHT,
    method: WardMethod = APPROXIMATE_WARD,
) -> DataFrame:
    """Compare each eligible season's make rate with the overall make rate of its archetype."""

    def assign_archetypes() -> DataFrame:
        scored_df = with_pca_scores(read_seasons(spark, input_dir))
        return with_archetypes(
            scored_df.select("row_id", *POSITION_JOIN_KEY, *SCORE_COLUMNS),
            height,
            method,
        )

    labelled_df, totals_df = run_concurrently(
        spark,
        assign_archetypes,
        lambda: materialize(aggregate_shooter_totals(spark, input_dir)),
    )
    shooting_df = materialize(
        lookup_join(labelled_df, totals_df, POSITION_JOIN_KEY).fillna(
            0, ["shots", "makes"]
        )
    )
    cluster_rates_df = shooting_df.groupBy("cluster").agg(
        try_divide(F.sum("makes"), F.sum("shots")).alias("cluster_make_rate")
    )
    season_rate = try_divide("makes", "shots")
    cluster_rate = col("cluster_make_rate")
    return lookup_join(shooting_df, cluster_rates_df, ["cluster"]).select(
        *("row_id", "player", "year", "cluster", "shots", "makes"),
        *alias_columns(
            make_rate=season_rate,
            cluster_make_rate=cluster_rate,
            rate_gap=season_rate - cluster_rate,
        ),
    )


def ward_merge_tree(
    spark: SparkSession, input_dir: str, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return the exact Ward linkage tree of the eligible seasons, for plotting a dendrogram."""
    points_df = with_pca_scores(read_seasons(spark, input_dir)).select(
        "row_id", *SCORE_COLUMNS
    )
    tree_df = ward_tree(points_df, "row_id", SCORE_COLUMNS, cell_rows)
    return tree_df.withColumnsRenamed({"left": "left_row_id", "right": "right_row_id"})


def ward_exact_cut(
    spark: SparkSession, input_dir: str, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Label each eligible season by cutting the exact Ward tree by height and into five clusters."""
    points_df = with_pca_scores(read_seasons(spark, input_dir)).select(
        "row_id", *SCORE_COLUMNS
    )
    cut_conditions = {
        "cluster_at_50": col("height") <= CUT_HEIGHT,
        "cluster_of_5": col("step") <= points_df.count() - NUM_ARCHETYPES,
    }
    tree_df = ward_tree(points_df, "row_id", SCORE_COLUMNS, cell_rows)
    return cut_tree(points_df.select("row_id"), "row_id", tree_df, cut_conditions)


JOBS = (
    player_archetypes,
    auto_pruned_archetypes,
    archetypes_by_count,
    archetype_profiles,
    archetype_position_mix,
    shooting_against_archetype,
    ward_merge_tree,
    ward_exact_cut,
)
