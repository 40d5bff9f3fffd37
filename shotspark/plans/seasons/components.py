"""Principal component analysis (PCA) of the eligible player seasons."""

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shotspark.operators.grid import CELL_ROWS
from shotspark.operators.joins import lookup_join
from shotspark.operators.neighbours import nearest_neighbours
from shotspark.operators.pca import PrincipalComponents
from shotspark.plans.seasons.eligibility import PlayerSeasons, read_seasons
from shotspark.schemas import BOOLEAN, DOUBLE, INT, STRING, struct
from shotspark.sources.tables import read_table
from shotspark.storage import join_path, resolve_output_folder, create_small_df

# Player seasons are clustered on their first seven principal components.
SCORE_COLUMNS = tuple(f"pc{component_number}" for component_number in range(1, 8))


def fit_components(seasons: PlayerSeasons) -> PrincipalComponents:
    """Fit PCA on the selected features, standardized over the eligible rows."""
    return PrincipalComponents.fit(seasons.eligible, seasons.features)


def with_pca_scores(seasons: PlayerSeasons) -> DataFrame:
    """Return the eligible rows with :data:`SCORE_COLUMNS` added to their existing columns."""
    return fit_components(seasons).project(seasons.eligible, SCORE_COLUMNS)


def pca_spectrum(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each component's explained variance ratio, with flags for 90% and 95% cumulative."""
    ratios = fit_components(read_seasons(spark, input_dir)).variance_ratios()
    rows = [
        (
            component_number,
            ratio,
            min(cumulative, 1.0),
            cumulative >= 0.9,
            cumulative >= 0.95,
        )
        for component_number, (ratio, cumulative) in enumerate(
            zip(ratios, accumulate(ratios), strict=True), 1
        )
    ]
    schema = struct(
        component=INT,
        variance_ratio=DOUBLE,
        cumulative_ratio=DOUBLE,
        reaches_90=BOOLEAN,
        reaches_95=BOOLEAN,
    )
    return create_small_df(spark, rows, schema)


def pca_loadings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the loading of each selected feature on the components used for clustering."""
    model = fit_components(read_seasons(spark, input_dir))
    top_components = model.components[: len(SCORE_COLUMNS)] if model.fitted_rows else []
    rows = [
        (component_number, feature, loading)
        for component_number, component in enumerate(top_components, start=1)
        for feature, loading in zip(model.features, component, strict=True)
    ]
    return create_small_df(
        spark, rows, struct(component=INT, feature=STRING, loading=DOUBLE)
    )


def pca_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the PCA scores of each eligible season."""
    return with_pca_scores(read_seasons(spark, input_dir)).select(
        "row_id", *SCORE_COLUMNS
    )


def project_latest_season(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Project the latest year's seasons onto components fitted on earlier years, without refitting.

    The model (features, scaler and components) is saved to ``components``, then reloaded and applied.
    """
    seasons_df = read_table(spark, input_dir, "player_seasons")
    latest_year = lit(seasons_df.agg(F.max("year")).first()[0])
    model_path = join_path(resolve_output_folder(spark, output_dir), "components")
    training_seasons = PlayerSeasons.select_features(
        seasons_df.filter(col("year") < latest_year)
    )
    fit_components(training_seasons).save(spark, model_path)

    model = PrincipalComponents.load(spark, model_path)
    latest_df = PlayerSeasons(
        seasons_df.filter(col("year") == latest_year), model.features
    ).eligible
    scored_df = model.project(
        latest_df.filter(lit(model.fitted_rows > 0)), SCORE_COLUMNS
    )
    return scored_df.select("row_id", "player", "year", *SCORE_COLUMNS)


def similar_player_seasons(
    spark: SparkSession, input_dir: str, count: int = 5, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Find each eligible season's nearest neighbours in PCA space, excluding the same player."""
    seasons = read_seasons(spark, input_dir)
    pairs_df = nearest_neighbours(
        with_pca_scores(seasons), "row_id", SCORE_COLUMNS, "player", count, cell_rows
    )
    query_df = seasons.eligible.select("row_id", "player", "year")
    neighbour_df = query_df.toDF("similar_row_id", "similar_player", "similar_year")
    pairs_df = query_df.join(
        pairs_df.withColumnRenamed("neighbour", "similar_row_id"), "row_id"
    )
    pairs_df = lookup_join(pairs_df, neighbour_df, ["similar_row_id"], "inner")
    return pairs_df.select(*query_df.columns, "rank", *neighbour_df.columns, "distance")


JOBS = (
    pca_spectrum,
    pca_loadings,
    pca_scores,
    project_latest_season,
    similar_player_seasons,
)
