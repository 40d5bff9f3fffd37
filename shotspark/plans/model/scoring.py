"""Train the shot model on the full regular season and score shots with it."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shotspark import league
from shotspark.functions.values import alias_columns
from shotspark.operators.boosting import BoostedTrees, BoostingSettings
from shotspark.operators.joins import lookup_join
from shotspark.operators.scaling import Scaler
from shotspark.plans.model.evaluation import (
    SETTINGS,
    train_classifier,
    with_predictions,
)
from shotspark.plans.model.matrix import (
    MATRIX_KEY,
    NUMERIC_FEATURES,
    POSITION_FLAGS,
    SCALED_SUFFIX,
    expand_counts,
    join_counts_to_positions,
)
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import read_buckets
from shotspark.plans.shots.positions import (
    POSITION_JOIN_KEY,
    count_season_positions,
    position_group,
    select_season_positions,
)
from shotspark.storage import join_path, materialize, resolve_output_folder


def build_weighted_examples(counts: DataFrame, *extra_cols: str) -> DataFrame:
    """Aggregate :func:`regular_season_counts` into ``shots`` per feature combination and ``result``."""
    outcomes = {league.MAKE: col("makes"), league.MISS: col("shots") - col("makes")}
    totals = [
        F.sum(n * col("season_rows")).alias(result) for result, n in outcomes.items()
    ]
    group_cols = [*NUMERIC_FEATURES, *POSITION_FLAGS.values(), *extra_cols]
    examples = counts.groupBy(*group_cols).agg(*totals)
    examples = examples.unpivot(group_cols, list(outcomes), "result", "shots")
    return materialize(examples.filter("shots > 0"))


@dataclass(frozen=True)
class ShotModel:
    """A classifier and the scaler fitted to its training data."""

    scaler: Scaler
    classifier: BoostedTrees

    @classmethod
    def fit(
        cls, counts: DataFrame, settings: BoostingSettings = SETTINGS
    ) -> "ShotModel":
        """Train on :func:`regular_season_counts` in a single scan, without exploding the counts."""
        examples = build_weighted_examples(counts)
        scaler = Scaler.fit_min_max(examples, NUMERIC_FEATURES)
        return cls(
            scaler, train_classifier(scaler.apply(examples, SCALED_SUFFIX), settings)
        )

    def score(self, counts: DataFrame) -> DataFrame:
        """Add ``p_make`` and ``prediction`` to joined counts. An untrained model returns no rows."""
        counts = counts.filter(lit(self.classifier.is_trained))
        return with_predictions(
            self.scaler.apply(counts, SCALED_SUFFIX), self.classifier
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scaler and the classifier under ``path``."""
        self.scaler.save(spark, join_path(path, "scaling"))
        self.classifier.save(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ShotModel":
        """Load a model written by :meth:`save`."""
        return cls(
            Scaler.load(spark, join_path(path, "scaling")),
            BoostedTrees.load(spark, path),
        )


def regular_season_counts(
    spark: SparkSession, input_dir: str, eligible: DataFrame
) -> DataFrame:
    """Return regular-season counts joined to positions, with ``season_rows`` as the row weight."""
    buckets = read_buckets(spark, input_dir, league.REGULAR_SEASON)
    return join_counts_to_positions(
        buckets, input_dir, count_season_positions(eligible)
    )


def score_playoff_shots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = SETTINGS,
) -> DataFrame:
    """Save the regular-season model to ``shot_model``, then reload it and score the playoff shots."""
    eligible = read_seasons(spark, input_dir).eligible
    path = join_path(resolve_output_folder(spark, output_dir), "shot_model")
    ShotModel.fit(regular_season_counts(spark, input_dir, eligible), settings).save(
        spark, path
    )

    playoffs = read_buckets(spark, input_dir, league.PLAYOFFS)
    counts = join_counts_to_positions(
        playoffs, input_dir, select_season_positions(eligible)
    )
    shots = expand_counts(ShotModel.load(spark, path).score(counts))
    return shots.select(*MATRIX_KEY, "p_make", "prediction")


def makes_over_expected(
    spark: SparkSession, input_dir: str, settings: BoostingSettings = SETTINGS
) -> DataFrame:
    """Compare actual makes with the model's expected makes for each player season."""
    eligible = read_seasons(spark, input_dir).eligible
    counts = regular_season_counts(spark, input_dir, eligible)
    expected = F.sum(col("shots") * col("p_make"))
    totals = (
        ShotModel.fit(counts, settings)
        .score(counts)
        .groupBy(*POSITION_JOIN_KEY, "pos")
        .agg(
            *alias_columns(
                shots=F.sum("shots"), makes=F.sum("makes"), expected_makes=expected
            )
        )
    )
    seasons = select_season_positions(eligible).filter("pos IS NOT NULL")
    seasons = seasons.withColumn("pos", position_group(col("pos")))
    return lookup_join(
        seasons, materialize(totals), [*POSITION_JOIN_KEY, "pos"], "inner"
    ).select(
        *("season_row_id", "player", "year", "shots", "makes", "expected_makes"),
        (col("makes") - col("expected_makes")).alias("makes_over_expected"),
    )


JOBS = (score_playoff_shots, makes_over_expected)
