"""Entry points for fitting k-means to a DataFrame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shotspark import schemas
from shotspark.functions.values import seeded_hash
from shotspark.operators.kmeans.lloyd import run_lloyd
from shotspark.operators.kmeans.model import Centres, KMeansFit
from shotspark.operators.kmeans.points import cached_points
from shotspark.operators.kmeans.seeding import init_centres
from shotspark.storage import create_small_df


def fit_kmeans(
    df: DataFrame,
    key_col: str,
    feature_cols: Sequence[str],
    k_values: Sequence[int],
    seed: int,
) -> dict[int, KMeansFit]:
    """Fit k-means to convergence for each k. Return an empty dict if ``df`` has no rows.

    ``key_col`` must be unique and no values may be missing. ``df`` is evaluated once. If there are
    fewer than k distinct points, each becomes its own cluster.
    """
    with cached_points(df, feature_cols, seeded_hash([key_col], seed)) as points:
        initial_centres = init_centres(points, k_values, seed)
        return dict(
            zip(
                k_values,
                run_lloyd(points, initial_centres, look_ahead=True),
                strict=bool(initial_centres),
            )
        )


def refine_centres(
    df: DataFrame,
    initial_centres: Sequence[Centres],
    max_passes: int | None = None,
    look_ahead: bool = False,
) -> list[KMeansFit]:
    """Call ``run_lloyd`` on the sets of initial centres, which must all use the same columns."""
    with cached_points(df, initial_centres[0].columns) as points:
        return run_lloyd(
            points,
            [centres.points for centres in initial_centres],
            max_passes,
            look_ahead,
        )


def with_clusters(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], k: int, seed: int
) -> DataFrame:
    """Fit k clusters and add a zero-based ``cluster`` column."""
    fit = fit_kmeans(df, key_col, feature_cols, [k], seed).get(k)
    return df.withColumn("cluster", fit.means.nearest() if fit else lit(0))


def cost_curve(
    df: DataFrame, key_col: str, feature_cols: Sequence[str], max_k: int, seed: int
) -> DataFrame:
    """Return the ``point_count`` and cost (``wcss``) for each ``k`` from 1 to ``max_k``."""
    fits = fit_kmeans(df, key_col, feature_cols, range(1, max_k + 1), seed)
    rows = [(k, fit.rows, fit.cost) for k, fit in fits.items()]
    schema = schemas.struct(
        k=schemas.INT, point_count=schemas.BIGINT, wcss=schemas.DOUBLE
    )
    return create_small_df(df.sparkSession, rows, schema)
