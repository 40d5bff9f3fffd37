"""Principal component analysis (PCA) of standardized columns."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from shotspark import schemas
from shotspark.functions.vectors import linear_map
from shotspark.operators.correlation import pairwise_statistics
from shotspark.operators.scaling import Scaler
from shotspark.storage import create_small_df, write_table

# Variance ratios and differences between loadings below this are treated as floating-point error.
_TOLERANCE = 1e-12

_MODEL_SCHEMA = schemas.struct(
    position=schemas.INT,
    feature=schemas.STRING,
    mean=schemas.DOUBLE,
    deviation=schemas.DOUBLE,
    loadings=schemas.DOUBLES,
    component_variance=schemas.DOUBLE,
    fitted_rows=schemas.BIGINT,
)


@dataclass(frozen=True)
class PrincipalComponents:
    """PCA model: a standard scaler and the unit eigenvectors of the scaled columns' covariance.

    ``components`` has one row per component, in descending order of ``variances``, and one column
    per feature.
    """

    features: tuple[str, ...]
    scaler: Scaler
    components: np.ndarray
    variances: np.ndarray
    fitted_rows: int

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "PrincipalComponents":
        """Fit the model on rows without missing values.

        The covariance of standardized columns is their correlation, so one scan yields both the
        scaling parameters and the matrix. Only that small matrix is decomposed on the driver.
        """
        num_features = len(features)
        corr_matrix = np.zeros((num_features, num_features))
        scales = {}
        fitted_rows = 0
        for pair in pairwise_statistics(df, features).collect() if features else []:
            corr_matrix[pair.a, pair.b] = corr_matrix[pair.b, pair.a] = pair.r or 0.0
            if pair.a == pair.b:
                scales[features[pair.a]] = (pair.mean or 0.0, pair.deviation or 0.0)
                fitted_rows = pair.pair_rows
        variances, eigenvectors = np.linalg.eigh(corr_matrix)
        components = [
            _normalize_sign(vector, features) for vector in eigenvectors.T[::-1]
        ]
        return cls(
            tuple(features),
            Scaler(scales),
            np.reshape(components, (num_features, num_features)),
            np.maximum(variances[::-1], 0.0),
            fitted_rows,
        )

    def variance_ratios(self) -> list[float]:
        """Return each component's explained variance ratio, or ``[]`` if total variance is 0."""
        total = self.variances.sum()
        ratios = self.variances / total if total else []
        return [float(ratio) if ratio >= _TOLERANCE else 0.0 for ratio in ratios]

    def project(self, df: DataFrame, output_cols: Sequence[str]) -> DataFrame:
        """Project rows onto the leading components and add the scores as ``output_cols``.

        Output columns beyond the number of features are set to 0.
        """
        means, stddevs = np.reshape(
            [self.scaler.scales[x] for x in self.features], (-1, 2)
        ).T
        top_components = self.components[: len(output_cols)]
        weights = np.zeros((len(output_cols), len(self.features)))
        np.divide(
            top_components,
            stddevs,
            out=weights[: len(top_components)],
            where=stddevs > 0,
        )
        projected = linear_map(self.features, means, weights)
        return df.withColumns(
            {name: projected[i] for i, name in enumerate(output_cols)}
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table with one row per feature."""
        rows = [
            (
                i,
                name,
                *self.scaler.scales[name],
                self.components[:, i].tolist(),
                self.variances[i],
                self.fitted_rows,
            )
            for i, name in enumerate(self.features)
        ]
        write_table(create_small_df(spark, rows, _MODEL_SCHEMA).coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PrincipalComponents":
        """Load a model written by :meth:`save`."""
        rows = sorted(spark.read.schema(_MODEL_SCHEMA).parquet(path).collect())
        return cls(
            tuple(row.feature for row in rows),
            Scaler({row.feature: (row.mean, row.deviation) for row in rows}),
            np.reshape([row.loadings for row in rows], (len(rows), len(rows))).T,
            np.array([row.component_variance for row in rows]),
            rows[0].fitted_rows if rows else 0,
        )


def _normalize_sign(vector: np.ndarray, features: Sequence[str]) -> np.ndarray:
    """Make the largest-magnitude entry positive, breaking ties by feature name.

    An eigenvector's sign is arbitrary, so this keeps the result deterministic.
    """
    magnitude = np.abs(vector)
    max_idx = min(
        np.flatnonzero(magnitude >= magnitude.max() - _TOLERANCE),
        key=lambda i: features[i],
    )
    return vector if vector[max_idx] > 0 else -vector
