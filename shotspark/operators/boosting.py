"""A binary gradient-boosted tree classifier over named feature columns, built on MLlib."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shotspark import schemas
from shotspark.storage import (
    join_path,
    read_text_file,
    create_small_df,
    write_text_file,
)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for gradient boosting.

    Each tree level costs a Spark job, so the defaults use few trees and a high learning rate.
    ``min_leaf_share`` is the minimum fraction of the total sample weight in a leaf.
    """

    trees: int = 12
    depth: int = 3
    step: float = 0.4
    min_leaf_share: float = 0.005
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted classifier. If the training set was empty, it has no ``model`` and predicts 0.5."""

    features: tuple[str, ...]
    model: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label_col: str,
        weight_col: str,
        settings: BoostingSettings,
        cardinalities: Mapping[str, int] | None = None,
    ) -> "BoostedTrees":
        """Fit the boolean ``label_col`` on rows that each represent ``weight_col`` equal examples.

        Trees depend on the training data only through weighted sums, so pre-aggregating identical
        examples gives the same model from far fewer rows. ``cardinalities`` maps each categorical
        feature, encoded as unordered zero-based indices, to its number of categories.
        """
        if df.isEmpty():
            return cls(tuple(features), None)
        cardinalities = {
            name: max(size, 2) for name, size in (cardinalities or {}).items()
        }
        if cardinalities:
            # MLlib requires at least as many rows as categories. Zero-weight rows have no effect.
            padding_df = df.sparkSession.range(
                0, max(cardinalities.values()), numPartitions=1
            )
            df = df.select(*features, label_col, weight_col)
            df = df.union(
                padding_df.select(*(lit(0).cast(f.dataType) for f in df.schema))
            )
        for name, size in cardinalities.items():
            metadata = {"ml_attr": {"type": "nominal", "num_vals": size}}
            df = df.withColumn(name, col(name).cast("double")).withMetadata(
                name, metadata
            )
        train_df = _assemble_features(df, features).select(
            "_vector",
            col(label_col).cast("double").alias("_label"),
            col(weight_col).cast("double").alias("_weight"),
        )
        classifier = GBTClassifier(
            featuresCol="_vector",
            labelCol="_label",
            weightCol="_weight",
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.step,
            minWeightFractionPerNode=settings.min_leaf_share,
            maxBins=max([32, *cardinalities.values()]),
            seed=settings.seed,
            checkpointInterval=50,
        )
        return cls(tuple(features), classifier.fit(train_df))

    @property
    def is_trained(self) -> bool:
        """Whether a model was fitted, which requires a non-empty training set."""
        return self.model is not None

    def with_probability(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the predicted probability of the positive class. Supports streaming DataFrames."""
        if not self.is_trained:
            return df.withColumn(output_col, lit(0.5))
        output_params = {
            self.model.probabilityCol: "_chances",
            self.model.rawPredictionCol: "",
            self.model.predictionCol: "",
        }
        scored_df = self.model.transform(
            _assemble_features(df, self.features), output_params
        )
        probability = vector_to_array(col("_chances"))[1]
        return scored_df.withColumn(output_col, probability).drop("_vector", "_chances")

    def importances(
        self, spark: SparkSession, names: Sequence[str] | None = None
    ) -> DataFrame:
        """Return each ``feature`` and its ``importance`` in percent, using ``names`` if given."""
        scores = (
            self.model.featureImportances.toArray()
            if self.model
            else [0] * len(self.features)
        )
        percentages = [100.0 * score for score in scores]
        rows = zip(names or self.features, percentages, strict=True)
        schema = schemas.struct(feature=schemas.STRING, importance=schemas.DOUBLE)
        return create_small_df(spark, rows, schema)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model. The metadata file listing the features is written last."""
        if self.is_trained:
            self.model.write().session(spark).overwrite().save(join_path(path, "trees"))
        metadata = {"features": self.features, "trained": self.is_trained}
        write_text_file(spark, join_path(path, "classifier.json"), json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BoostedTrees":
        """Load a classifier written by :meth:`save`."""
        metadata = json.loads(read_text_file(spark, join_path(path, "classifier.json")))
        reader = GBTClassificationModel.read().session(spark)
        model = reader.load(join_path(path, "trees")) if metadata["trained"] else None
        return cls(tuple(metadata["features"]), model)


def _assemble_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="_vector").transform(df)
