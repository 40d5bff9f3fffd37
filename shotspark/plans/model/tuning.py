"""Hyperparameter tuning for the shot model, using cross-validation grouped by game."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, log, pmod, when

from shotspark import league
from shotspark.functions.values import sum_where
from shotspark.operators.boosting import BoostedTrees, BoostingSettings
from shotspark.operators.metrics import accuracy
from shotspark.operators.scaling import Scaler
from shotspark.plans.model.evaluation import (
    SETTINGS,
    train_classifier,
    with_predictions,
)
from shotspark.plans.model.matrix import NUMERIC_FEATURES, SCALED_SUFFIX
from shotspark.plans.model.scoring import (
    ShotModel,
    regular_season_counts,
    build_weighted_examples,
)
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.stages import run_concurrently
from shotspark.schemas import BIGINT, DOUBLE, INT, STRING, struct, columns_of_type
from shotspark.storage import join_path, resolve_output_folder, create_small_df

CANDIDATE_SETTINGS = {
    f"depth_{depth}": replace(SETTINGS, depth=depth) for depth in (2, 4, 6)
}
# Earlier folds are used for model selection; this one is held out for the final evaluation.
FINAL_FOLD = 4

_RESULT_SCHEMA = struct(
    candidate=STRING,
    **columns_of_type("fold max_depth", INT),
    **columns_of_type("train_rows test_rows", BIGINT),
    **columns_of_type("log_loss accuracy baseline_log_loss", DOUBLE),
)


class _FoldMetrics(NamedTuple):
    train_rows: int
    test_rows: int
    log_loss: float | None = None
    accuracy: float | None = None
    baseline_log_loss: float | None = None


def tune_shot_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    candidates: Mapping[str, BoostingSettings] = CANDIDATE_SETTINGS,
) -> DataFrame:
    """Cross-validate candidate settings on four folds of games, and evaluate the best on a fifth.

    A shot's fold is its game id modulo 5, so no game is split between train and test. The candidate
    with the lowest log loss is saved to ``tuned_model``, with ties broken by lowest depth. The
    baseline is the smoothed make rate of training shots with the same type and defender distance.
    """
    counts = regular_season_counts(
        spark, input_dir, read_seasons(spark, input_dir).eligible
    )
    fold_col = coalesce(pmod("game_id", lit(FINAL_FOLD + 1)), lit(0))
    examples = build_weighted_examples(counts.withColumn("fold", fold_col), "fold")
    scaler = Scaler.fit_min_max(examples, NUMERIC_FEATURES)
    examples = scaler.apply(examples, SCALED_SUFFIX)
    sizes = dict(examples.groupBy("fold").sum("shots").collect())

    trial_keys = [(name, fold) for name in candidates for fold in range(FINAL_FOLD)]
    trials = [
        partial(_train_and_evaluate, examples, sizes, candidates[name], fold)
        for name, fold in trial_keys
    ]
    rows, losses = [], dict.fromkeys(candidates, 0.0)
    for (name, fold), (_, metrics) in zip(
        trial_keys, run_concurrently(spark, *trials), strict=True
    ):
        rows.append((name, fold, candidates[name].depth, *metrics))
        losses[name] += metrics.test_rows * (metrics.log_loss or 0)

    best = candidates[
        min(candidates, key=lambda name: (losses[name], candidates[name].depth))
    ]
    classifier, metrics = _train_and_evaluate(examples, sizes, best, FINAL_FOLD)
    path = join_path(resolve_output_folder(spark, output_dir), "tuned_model")
    ShotModel(scaler, classifier).save(spark, path)
    return create_small_df(
        spark, [*rows, ("chosen", FINAL_FOLD, best.depth, *metrics)], _RESULT_SCHEMA
    )


def _train_and_evaluate(
    examples: DataFrame, sizes: Mapping[int, int], settings: BoostingSettings, fold: int
) -> tuple[BoostedTrees, _FoldMetrics]:
    training_folds = [other for other in range(FINAL_FOLD) if other != fold]
    is_train = col("fold").isin(training_folds)
    classifier = train_classifier(examples.filter(is_train), settings)
    row_counts = sum(sizes.get(other, 0) for other in training_folds), sizes.get(
        fold, 0
    )
    if not all(row_counts):
        return classifier, _FoldMetrics(*row_counts)

    is_make = col("result") == league.MAKE
    baseline_window = Window.partitionBy("attempt_type", "close_def_dist")
    makes, shots = (
        F.sum(when(condition, col("shots")).otherwise(0)).over(baseline_window)
        for condition in (is_train & is_make, is_train)
    )

    def log_loss(p_make: Column) -> Column:
        likelihood = when(is_make, p_make).otherwise(1 - p_make)
        return -F.sum(log(likelihood) * col("shots")) / sum_where("shots")

    test_df = examples.withColumn("baseline", (makes + 1) / (shots + 2)).filter(
        col("fold") == fold
    )
    metrics_df = with_predictions(test_df, classifier).agg(
        log_loss(col("p_make")),
        accuracy("result", "prediction", "shots"),
        log_loss(col("baseline")),
    )
    return classifier, _FoldMetrics(*row_counts, *metrics_df.first())


JOBS = (tune_shot_model,)
