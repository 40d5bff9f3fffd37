"""Train and evaluate the shot model on an 80/20 train/test split of the regular-season shots."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, when

from shotspark import league
from shotspark.operators.boosting import BoostedTrees, BoostingSettings
from shotspark.operators.joins import lookup_join
from shotspark.operators.metrics import (
    accuracy,
    classification_report,
    confusion_matrix,
)
from shotspark.operators.ordering import number_rows, top_k_by_score
from shotspark.operators.split import Holdout, split_holdout
from shotspark.plans.model.matrix import (
    FEATURES,
    MATRIX_KEY,
    SEED,
    TEST_FRACTION,
    shot_model_matrix,
    build_training_matrix,
)
from shotspark.plans.seasons.archetypes import with_archetypes
from shotspark.plans.seasons.components import with_pca_scores
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import aggregate_make_rates
from shotspark.plans.shots.positions import select_season_positions
from shotspark.plans.stages import run_concurrently
from shotspark.schemas import BIGINT, DOUBLE, STRING, struct, columns_of_type
from shotspark.storage import (
    join_path,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
    create_small_df,
    write_table,
)

log = logging.getLogger(__name__)

SETTINGS = BoostingSettings(seed=SEED)
CHANCE_BANDS = 20

_SUMMARY = struct(
    **columns_of_type("input_rows input_columns train_rows test_rows", BIGINT),
    accuracy=DOUBLE,
)
_COMPARISON = struct(
    feature_set=STRING,
    **columns_of_type("train_rows test_rows", BIGINT),
    accuracy=DOUBLE,
)


def train_classifier(
    examples: DataFrame,
    settings: BoostingSettings = SETTINGS,
    categories: Mapping[str, int] | None = None,
) -> BoostedTrees:
    """Fit a ``result`` classifier on the features and any ``categories``, weighted by ``shots``."""
    labelled_df = examples.withColumn("made", col("result") == league.MAKE)
    features = [*FEATURES, *(categories or ())]
    return BoostedTrees.fit(
        labelled_df, features, "made", "shots", settings, categories
    )


def with_predictions(rows: DataFrame, classifier: BoostedTrees) -> DataFrame:
    """Add the make probability, ``p_make``, and the more likely result as ``prediction``."""
    scored_df = classifier.with_probability(rows, "p_make")
    prediction = when(col("p_make") > 0.5, league.MAKE).otherwise(league.MISS)
    return scored_df.withColumn("prediction", prediction)


def shot_confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix from (``result``, ``prediction``, ``shots``) rows."""
    confusion_df = confusion_matrix(
        predictions, "result", "prediction", league.RESULTS, "shots"
    )
    return confusion_df.withColumnRenamed("rows", "shots")


def shot_classification_report(predictions: DataFrame) -> DataFrame:
    """Compute the classification report from (``result``, ``prediction``, ``shots``) rows."""
    return classification_report(
        predictions, "result", "prediction", league.RESULTS, "shots"
    )


@dataclass(frozen=True)
class Experiment:
    """A feature matrix with a fixed train/test split.

    ``examples`` holds the ``shots`` count per split, result and feature combination. The features
    have low cardinality, so it stays small regardless of the number of shots, and it is the only
    input that training and testing read.
    """

    holdout: Holdout
    examples: DataFrame

    @classmethod
    def split(cls, matrix: DataFrame) -> "Experiment":
        """Hold out a random 20% of the rows as the test set."""
        return cls.count(matrix, split_holdout(matrix, MATRIX_KEY, TEST_FRACTION, SEED))

    @classmethod
    def count(
        cls, matrix: DataFrame, holdout: Holdout, *extra_features: str
    ) -> "Experiment":
        """Aggregate the rows into weighted train and test examples for a given split."""
        is_test = holdout.is_test.alias("is_test")
        grouped = matrix.groupBy(is_test, "result", *FEATURES, *extra_features)
        return cls(holdout, materialize(grouped.agg(F.count("*").alias("shots"))))

    def train(
        self,
        settings: BoostingSettings = SETTINGS,
        categories: Mapping[str, int] | None = None,
    ) -> BoostedTrees:
        """Fit a classifier on the training set."""
        return train_classifier(
            self.examples.filter("NOT is_test"), settings, categories
        )

    def test(self, classifier: BoostedTrees) -> DataFrame:
        """Return the test examples with their predictions."""
        return with_predictions(self.examples.filter("is_test"), classifier)

    def accuracy(self, classifier: BoostedTrees) -> float | None:
        """Return the fraction of test rows that are predicted correctly."""
        return (
            self.test(classifier)
            .agg(accuracy("result", "prediction", "shots"))
            .first()[0]
        )


def _rank_feature_importances(
    spark: SparkSession, classifier: BoostedTrees
) -> DataFrame:
    return top_k_by_score(
        classifier.importances(spark), "importance", "feature", len(FEATURES)
    )


def write_evaluation(
    matrix: DataFrame, folder: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Split, train and evaluate; write the results under ``folder`` and return ``predictions``.

    The other output tables are ``summary``, ``confusion``, ``report`` and ``importances``.
    """
    spark = matrix.sparkSession
    experiment = Experiment.split(matrix)
    classifier = experiment.train(settings)
    is_test, train_rows, test_rows = experiment.holdout
    test_accuracy = experiment.accuracy(classifier)
    log.info(
        "trained on %d rows; accuracy on %d held-out rows: %s",
        train_rows,
        test_rows,
        test_accuracy,
    )

    summary = (
        train_rows + test_rows,
        len(FEATURES) + 1,
        train_rows,
        test_rows,
        test_accuracy,
    )
    predictions = with_predictions(matrix.filter(is_test), classifier)
    scored_examples = experiment.test(classifier)
    tables = {
        "predictions": predictions.select(*MATRIX_KEY, "p_make", "prediction"),
        "summary": create_small_df(spark, [summary], _SUMMARY),
        "confusion": shot_confusion_matrix(scored_examples),
        "report": shot_classification_report(scored_examples),
        "importances": _rank_feature_importances(spark, classifier),
    }
    writes = [
        partial(write_table, df, join_path(folder, name)) for name, df in tables.items()
    ]
    return run_concurrently(spark, *writes)[0]


def shot_outcome_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = SETTINGS,
) -> DataFrame:
    """Train the shot model, write its evaluation under ``model`` and return test predictions."""
    folder = join_path(resolve_output_folder(spark, output_dir), "model")
    return write_evaluation(shot_model_matrix(spark, input_dir), folder, settings)


def shot_model_confusion(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Return the test set confusion matrix, as counts and normalized by true result."""
    experiment = Experiment.split(shot_model_matrix(spark, input_dir))
    return shot_confusion_matrix(experiment.test(experiment.train(settings)))


def shot_model_report(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Return test accuracy, and precision, recall and F1 for misses and makes."""
    experiment = Experiment.split(shot_model_matrix(spark, input_dir))
    return shot_classification_report(experiment.test(experiment.train(settings)))


def shot_model_calibration(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Compare predicted and observed make rates on the test set to check probability calibration.

    Shots are binned by predicted probability, and ``p_from`` is the lower edge of each bin.
    """
    experiment = Experiment.split(shot_model_matrix(spark, input_dir))
    probability = col("p_make")
    bin_index = least(floor(probability * CHANCE_BANDS), lit(CHANCE_BANDS - 1))
    binned_df = experiment.test(experiment.train(settings)).withColumn(
        "p_from", bin_index / CHANCE_BANDS
    )
    predicted_rate = F.sum(probability * col("shots")) / F.sum("shots")
    makes = when(col("result") == league.MAKE, col("shots")).otherwise(0)
    return aggregate_make_rates(
        binned_df.withColumn("makes", makes), "p_from", predicted_rate=predicted_rate
    )


def shot_feature_importance(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Rank the model's features by their percentage of the total gain."""
    experiment = Experiment.split(shot_model_matrix(spark, input_dir))
    return _rank_feature_importances(spark, experiment.train(settings))


def _group_archetypes_by_make_rate(train_df: DataFrame, groups: int) -> DataFrame:
    """Assign each archetype a ``category``, grouping archetypes with similar make rates."""
    smoothed_rate = (count_if(col("result") == league.MAKE) + 1) / (F.count("*") + 2)
    rates = materialize(train_df.groupBy("cluster").agg(smoothed_rate.alias("rate")))
    num_clusters = rates.count()
    ranked_df = number_rows(rates, ["rate", "cluster"], "place", at_most=num_clusters)
    return ranked_df.selectExpr(
        "cluster", f"place * {groups} DIV {num_clusters or 1} AS category"
    )


def shot_model_with_archetypes(
    spark: SparkSession,
    input_dir: str,
    settings: BoostingSettings = SETTINGS,
    groups: int = 0,
) -> DataFrame:
    """Compare test accuracy without and with the shooter's archetype, on the same split.

    By default each archetype is its own category. If there are too many to learn individually, set
    ``groups`` to bin them into that many categories by their training set make rate.
    """
    archetypes = with_archetypes(with_pca_scores(read_seasons(spark, input_dir)))
    positions = select_season_positions(archetypes, "cluster")
    positions, metrics = materialize_with_metrics(positions, clusters=F.max("cluster"))
    matrix = build_training_matrix(spark, input_dir, positions)
    holdout = split_holdout(matrix, MATRIX_KEY, TEST_FRACTION, SEED)
    if groups:
        categories = _group_archetypes_by_make_rate(
            matrix.filter(~holdout.is_test), groups
        )
        matrix = lookup_join(matrix, categories, ["cluster"]).fillna(
            groups // 2, "category"
        )
    else:
        matrix = matrix.withColumn("category", col("cluster") - 1)
    experiment = Experiment.count(matrix, holdout, "category")

    def evaluate_feature_set(name: str, categories: Mapping[str, int]) -> tuple:
        test_accuracy = experiment.accuracy(experiment.train(settings, categories))
        return (
            name,
            experiment.holdout.train_rows,
            experiment.holdout.test_rows,
            test_accuracy,
        )

    rows = run_concurrently(
        spark,
        partial(evaluate_feature_set, "positions", {}),
        partial(
            evaluate_feature_set,
            "positions_and_archetypes",
            {"category": groups or metrics["clusters"] or 0},
        ),
    )
    return create_small_df(spark, rows, _COMPARISON)


JOBS = (
    shot_outcome_model,
    shot_model_confusion,
    shot_model_report,
    shot_model_calibration,
    shot_feature_importance,
    shot_model_with_archetypes,
)
