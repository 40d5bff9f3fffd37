"""A majority-vote baseline that any shot model should match, evaluated on the playoffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shotspark import league
from shotspark.functions.values import sum_where
from shotspark.plans.model.evaluation import (
    shot_confusion_matrix,
    shot_classification_report,
)
from shotspark.plans.shots.counts import unpivot_by_shot_type, read_buckets


def _predict_playoff_shots(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return playoff ``shots`` counts by ``result`` and ``prediction``.

    A shot is predicted as a make if most regular-season shots with the same type and defender
    distance were made. Both season types are summed in one aggregation, so there is a single scan
    and no join.
    """
    is_regular_season = col("season_type") == league.REGULAR_SEASON
    is_majority_made = 2 * sum_where("makes", is_regular_season) > sum_where(
        "shots", is_regular_season
    )
    group_counts = (
        unpivot_by_shot_type(
            read_buckets(spark, input_dir, league.REGULAR_SEASON, league.PLAYOFFS)
        )
        .groupBy("attempt_type", "close_def_dist")
        .agg(
            when(is_majority_made, league.MAKE)
            .otherwise(league.MISS)
            .alias("prediction"),
            sum_where("makes", ~is_regular_season).alias(league.MAKE),
            sum_where(col("shots") - col("makes"), ~is_regular_season).alias(
                league.MISS
            ),
        )
    )
    return group_counts.unpivot("prediction", list(league.RESULTS), "result", "shots")


def baseline_confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the baseline's confusion matrix, as counts and normalized by true result."""
    return shot_confusion_matrix(_predict_playoff_shots(spark, input_dir))


def baseline_classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the baseline's accuracy, and its precision, recall and F1 for misses and makes."""
    return shot_classification_report(_predict_playoff_shots(spark, input_dir))


JOBS = (baseline_confusion_matrix, baseline_classification_report)
