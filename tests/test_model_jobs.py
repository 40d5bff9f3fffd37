"""Tests for the shot model, comparing held-out accuracy with a majority-class baseline."""

import math
from itertools import permutations, product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from shotspark import schemas
from shotspark.operators.boosting import BoostedTrees, BoostingSettings
from shotspark.operators.shapley import shapley_effects
from shotspark.plans.model import (
    delivered,
    evaluation,
    explaining,
    scoring,
    sql,
    tuning,
)
from shotspark.plans.model.features import INPUT_COLUMNS
from shotspark.plans.model.matrix import FEATURES, MATRIX_KEY, shot_train_test_split
from shotspark.plans.shots.sql import SHOT_SEQUENCE_NUMBERS
from shotspark.streaming.models import stream_score_shots
from tests.comparing import assert_rows, run_sql
from tests.leagues import (
    HEADER,
    bucket,
    make_csv_line,
    make_planted_signal_tables,
    make_shot_file,
    write_league,
)

KEY_COLUMNS = list(MATRIX_KEY)
GROUP = ["attempt_type", "close_def_dist_scaled"]


@pytest.fixture(scope="module")
def planted_league(tmp_path_factory):
    return write_league(
        tmp_path_factory.mktemp("planted"), **make_planted_signal_tables()
    )


@pytest.fixture(scope="module")
def matrix(planted_league):
    return run_sql(sql.SHOT_MODEL_MATRIX, planted_league).to_pandas()


@pytest.fixture(scope="module")
def playoffs(planted_league):
    query = sql.SHOT_MODEL_MATRIX.replace("= 'Reg Season'", "= 'Playoffs'")
    return run_sql(query, planted_league).to_pandas()


@pytest.fixture(scope="module")
def evaluated(spark, planted_league, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("evaluated")
    evaluation.shot_outcome_model(spark, planted_league, str(output_dir))
    return lambda name: spark.read.parquet(str(output_dir / "model" / name))


def assert_valid_predictions(predictions, train):
    majority_class = (
        (train.groupby(GROUP).made.mean() > 0.5).rename("vote").reset_index()
    )
    baseline = predictions.merge(majority_class)
    is_correct = predictions.prediction == predictions.result
    assert is_correct.mean() >= (baseline.vote == baseline.made).mean() - 0.015
    assert predictions.p_make.between(0, 1).all()
    assert ((predictions.p_make > 0.5) == (predictions.prediction == "Make")).all()
    assert (predictions.groupby(list(FEATURES)).p_make.nunique() == 1).all()


def test_model_meets_baseline_on_20_percent_holdout(evaluated, matrix):
    predictions = matrix.merge(
        evaluated("predictions").toPandas(), "left", KEY_COLUMNS, validate="1:1"
    )
    held_out = predictions.dropna()
    assert (
        len(held_out) == evaluated("predictions").count() == math.ceil(len(matrix) / 5)
    )
    assert_valid_predictions(held_out, matrix[predictions.p_make.isna()])

    accuracy = pytest.approx((held_out.result == held_out.prediction).mean())
    sizes = (len(matrix), 12, len(matrix) - len(held_out), len(held_out))
    assert evaluated("summary").first() == (*sizes, accuracy)
    confusion = held_out.groupby(["result", "prediction"]).size()
    assert_rows(
        evaluated("confusion").drop("share"),
        [(*cell, n) for cell, n in confusion.items()],
    )


def test_model_meets_baseline_on_sample_league(spark, medium_league):
    shots = run_sql(sql.SHOT_MODEL_MATRIX, medium_league).to_pandas()
    predictions = shots.merge(
        evaluation.shot_outcome_model(spark, medium_league).toPandas(), "left"
    )
    assert_valid_predictions(predictions.dropna(), shots[predictions.p_make.isna()])


def test_standalone_reports_match_full_evaluation(spark, planted_league, evaluated):
    confusion_df = evaluation.shot_model_confusion(spark, planted_league)
    assert_rows(confusion_df, evaluated("confusion").collect())
    assert_rows(
        evaluation.shot_model_report(spark, planted_league),
        evaluated("report").collect(),
    )


def test_calibration_bins_held_out_predictions(spark, planted_league, evaluated):
    held_out = evaluated("predictions").toPandas().eval("made = result == 'Make'")
    bins = held_out.groupby((held_out.p_make * 20 // 1 / 20).rename("p_from"))
    expected = bins.agg(
        {"made": ["size", "sum", "mean"], "p_make": "mean"}
    ).reset_index()
    calibration = evaluation.shot_model_calibration(spark, planted_league).toPandas()
    assert_allclose(calibration.sort_values("p_from"), expected)


def test_feature_importances_are_ranked_percentages(spark, planted_league):
    ranked = evaluation.shot_feature_importance(spark, planted_league).toPandas()
    ranked = ranked.sort_values("rank")
    assert sorted(ranked.feature) == sorted(FEATURES) and list(ranked["rank"]) == [
        *range(1, 12)
    ]
    assert ranked.importance.is_monotonic_decreasing and ranked.importance.min() >= 0
    assert ranked.importance.sum() == pytest.approx(100)
    assert ranked.feature.iloc[0] == "attempt_type_scaled"


def test_both_feature_sets_use_same_train_test_split(spark, planted_league, evaluated):
    summary = evaluated("summary").first()
    baseline, enriched = sorted(
        evaluation.shot_model_with_archetypes(spark, planted_league).collect()
    )
    assert (baseline.feature_set, enriched.feature_set) == (
        "positions",
        "positions_and_archetypes",
    )
    for trial in (baseline, enriched):
        assert (trial.train_rows, trial.test_rows) == (
            summary.train_rows,
            summary.test_rows,
        )
        assert trial.accuracy == pytest.approx(summary.accuracy, abs=0.015)


def test_batch_and_streaming_playoff_scores_match(
    spark, planted_league, matrix, playoffs
):
    scored = scoring.score_playoff_shots(spark, planted_league).toPandas()
    predictions = playoffs.merge(scored, on=KEY_COLUMNS, validate="1:1")
    assert len(predictions) == len(scored) == len(playoffs)
    assert_valid_predictions(predictions, matrix)

    keys = ["row_id", "attempt_type", "season_row_id"]
    expected = predictions.groupby(keys).agg(
        {"made": ["size", "sum"], "p_make": ["first", "sum"]}
    )
    streamed = (
        stream_score_shots(spark, planted_league)
        .toPandas()
        .set_index(keys)
        .sort_index()
    )
    assert list(streamed.index) == list(expected.index)
    assert_allclose(streamed, expected)


def test_expected_makes_sum_to_actual_makes(spark, planted_league, matrix):
    ratings = scoring.makes_over_expected(spark, planted_league).toPandas()
    ratings = ratings.sort_values("season_row_id")
    totals = matrix.groupby("season_row_id").made.agg(["size", "sum"]).reset_index()
    assert_allclose(ratings[["season_row_id", "shots", "makes"]], totals)
    assert_allclose(ratings.makes_over_expected, ratings.makes - ratings.expected_makes)
    assert ratings.expected_makes.between(0, ratings.shots).all()
    assert ratings.expected_makes.sum() == pytest.approx(ratings.makes.sum(), rel=0.01)

    shots_df = spark.createDataFrame(matrix.assign(shots=1)).coalesce(1)
    scored = evaluation.with_predictions(
        shots_df, evaluation.train_classifier(shots_df)
    ).toPandas()
    assert_allclose(
        ratings.expected_makes, scored.groupby("season_row_id").p_make.sum(), rtol=1e-3
    )


def test_model_learns_archetype_only_signal(spark, tmp_path):
    # Two synthetic guard archetypes take identical shots, with make rates of 90% and 10%.
    base_season = {"pos": "PG", "g": 50, "year": 2024}
    stat_cols = ("age", "gs", "ast", "orb", "drb", "stl", "blk", "tov", "pf", "ows")
    tables = {
        "players": [
            {"line_no": n, "player_id": n, "player_name": f"P{n}"} for n in range(400)
        ],
        "player_seasons": [
            base_season
            | dict.fromkeys(stat_cols, n % 2)
            | {"row_id": n, "player": f"P{n}"}
            for n in range(400)
        ],
        "shot_buckets": [
            bucket(n, player_id=n, u10_ft_fg2a=10, u10_ft_fg2m=1 + 8 * (n % 2))
            for n in range(400)
        ],
    }
    trials_df = evaluation.shot_model_with_archetypes(
        spark, write_league(tmp_path, **tables)
    )
    baseline, enriched = sorted(trials_df.collect())
    assert baseline.accuracy < 0.56 and enriched.accuracy > 0.85


@pytest.mark.parametrize(("groups", "categories"), [(0, 40), (8, 8)])
def test_forty_archetypes_are_encoded_as_categories(
    spark, tmp_path, monkeypatch, groups, categories
):
    def cluster_by_row_id(scores_df):
        return scores_df.withColumn("cluster", (scores_df.row_id + 1).cast("int"))

    def spy_train_classifier(train_df, settings, category_counts):
        for name, count in category_counts.items():
            cardinalities.append((count, train_df.select(name).distinct().count()))
        return original_train(train_df, settings, category_counts)

    original_train = evaluation.train_classifier
    cardinalities = []
    monkeypatch.setattr(evaluation, "with_archetypes", cluster_by_row_id)
    monkeypatch.setattr(evaluation, "train_classifier", spy_train_classifier)
    base_season = {"pos": "PG", "g": 50, "year": 2024}
    tables = {
        "players": [
            {"line_no": n, "player_id": n, "player_name": f"P{n}"} for n in range(40)
        ],
        "player_seasons": [
            base_season | {"row_id": n, "player": f"P{n}"} for n in range(40)
        ],
        "shot_buckets": [
            bucket(n, player_id=n, u10_ft_fg2a=30, u10_ft_fg2m=30 * (n % 2))
            for n in range(40)
        ],
    }
    league_dir = write_league(tmp_path, **tables)
    settings = BoostingSettings(trees=2)
    trials_df = evaluation.shot_model_with_archetypes(
        spark, league_dir, settings, groups
    )
    baseline, enriched = sorted(trials_df.collect())
    assert (
        cardinalities == [(categories, categories)]
        and baseline.accuracy < 0.6
        and enriched.accuracy == 1
    )


def test_explanations_cover_every_factor_combination(spark, planted_league, matrix):
    grid = explaining.explain_shot_chances(spark, planted_league).toPandas()
    factors = list(explaining.FACTORS)
    assert len(grid) == grid[factors].nunique().prod() == len(grid.groupby(factors))
    assert (grid.shots.sum(), grid.makes.sum()) == (len(matrix), matrix.made.sum())
    effects = grid[[f"{name}_effect" for name in factors]]
    assert_allclose(grid.base_chance + effects.sum(axis=1), grid.p_make)
    assert_allclose(grid.base_chance, np.average(grid.p_make, weights=grid.shots))
    assert effects.abs().mean().idxmax() == "attempt_type_effect"

    squared_errors = (
        grid.makes * (1 - grid.p_make) ** 2 + (grid.shots - grid.makes) * grid.p_make**2
    )
    baseline_squared_errors = (
        matrix.made - matrix.groupby(GROUP).made.transform("mean")
    ) ** 2
    assert squared_errors.sum() / len(matrix) <= baseline_squared_errors.mean() + 0.005


def test_shapley_values_equal_mean_marginal_contributions(spark):
    rng = np.random.default_rng(0)
    factors = ["a", "b", "c", "d"]
    grid = pd.DataFrame(product(range(3), "xy", [0.5], "éZa"), columns=factors)
    grid = grid.assign(
        value=rng.random(len(grid)), weight=rng.integers(3, size=len(grid))
    )
    model = grid.set_index(factors).value

    def coalition_value(row, coalition):
        lookup_keys = (
            grid.assign(**{name: row[name] for name in coalition})
            .set_index(factors)
            .index
        )
        return np.average(model[lookup_keys], weights=grid.weight)

    explanations = shapley_effects(
        spark.createDataFrame(grid), factors, "value", "weight"
    ).collect()
    assert len(explanations) == len(grid)
    for row in explanations[::4]:
        for name in factors:
            coalitions = [order[: order.index(name)] for order in permutations(factors)]
            contributions = [
                coalition_value(row, [*c, name]) - coalition_value(row, c)
                for c in coalitions
            ]
            assert row[f"{name}_effect"] == pytest.approx(np.mean(contributions))


def test_columns_outside_schema_are_used_as_features(spark, tmp_path):
    # Synthetic input files in which only the extra column "wind" predicts the shot outcome.
    columns = [*schemas.SHOT_COUNTS.names, "wind", "note", "unused"]
    lines = [
        make_csv_line(columns[:-3], player_id=n % 2, u10_ft_fg2m=int(n % 10 < 4))
        + f",{n % 10},n{n},NA"
        for n in range(600)
    ]
    seasons = [
        {"row_id": n, "player": f"P{n}", "pos": pos, "g": 50, "year": 2024}
        for n, pos in enumerate(["C", "PG"])
    ]
    league_dir = write_league(
        tmp_path / "in",
        shot_files=[
            make_shot_file("2023-24_reg_a.csv", ",".join(columns), *lines),
            make_shot_file("2023-24_reg_b.csv", HEADER, make_csv_line(), "cut"),
            make_shot_file(
                "2023-24_po_a.csv", f"{HEADER},series", f"{make_csv_line()},7"
            ),
        ],
        players=[
            {"line_no": n, "player_id": n, "player_name": f"P{n}"} for n in (0, 1)
        ],
        player_seasons=seasons,
    )
    settings = BoostingSettings(trees=2)
    result = delivered.raw_folder_shot_model(
        spark, league_dir, str(tmp_path), settings
    ).toPandas()
    result = result.sort_values("rank").set_index("feature")
    means = {name: 0 for name in INPUT_COLUMNS[1:]} | {
        f"note_n{n}": 1 / 600 for n in range(1, 600)
    }
    means |= dict.fromkeys(["wind", "pos_C", "pos_PG"], 0.5)
    assert result.mean_value.to_dict() == pytest.approx(means)
    assert list(result.index) == ["wind", *sorted(result.index[1:])]
    assert (
        list(result["rank"]) == list(range(1, 609))
        and result.input_column["note_n7"] == "note"
    )
    assert result.importance.sum() == result.importance["wind"] == pytest.approx(100)
    assert set(zip(result.train_rows, result.test_rows, result.accuracy)) == {
        (480, 120, 1)
    }

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "typed_model" / name))

    assert_rows(read_output("summary"), [(601, 600, 480, 120, 1.0)])
    assert (
        read_output("predictions")
        .where("prediction = result AND size(features) > 0")
        .count()
        == 120
    )
    assert (
        dict(read_output("feature_inputs").select("input", "type").collect())["wind"]
        == "numeric"
    )


def test_tuning_groups_folds_by_game_and_holds_out_last_fold(spark, tmp_path):
    tables = make_planted_signal_tables()
    game_ids = {row["row_id"]: row["row_id"] % 23 - 9 for row in tables["shot_buckets"]}
    for row in tables["shot_buckets"]:
        row["game_id"] = game_ids[row["row_id"]]
    league_dir = write_league(tmp_path / "in", **tables)
    candidates = {"stump": BoostingSettings(1, 1), "deeper": BoostingSettings(6, 2)}
    result = tuning.tune_shot_model(
        spark, league_dir, str(tmp_path), candidates
    ).toPandas()

    shots = run_sql(sql.SHOT_MODEL_MATRIX, league_dir).to_pandas()
    folds = shots.row_id.map(game_ids) % 5
    for row in result.itertuples():
        train = shots[(folds != row.fold) & (folds < 4)]
        test = shots[folds == row.fold]
        smoothed_rates = train.groupby(GROUP).made.agg(
            lambda made: (made.sum() + 1) / (len(made) + 2)
        )
        baseline_probs = test.join(smoothed_rates.rename("rate"), GROUP).rate.fillna(
            0.5
        )
        assert (row.train_rows, row.test_rows) == (len(train), len(test))
        assert row.baseline_log_loss == pytest.approx(
            log_loss(test.made, baseline_probs)
        )

    best = result.set_index("candidate").loc["chosen"]
    classifier = scoring.ShotModel.load(spark, str(tmp_path / "tuned_model")).classifier
    scored = evaluation.with_predictions(
        spark.createDataFrame(shots[folds == 4]), classifier
    ).toPandas()
    assert (len(result), best.fold, best.max_depth, classifier.model.getMaxDepth()) == (
        9,
        4,
        2,
        2,
    )
    assert best.log_loss == pytest.approx(log_loss(scored.made, scored.p_make))
    assert best.accuracy == pytest.approx((scored.result == scored.prediction).mean())
    assert best.log_loss < best.baseline_log_loss + 0.015


def log_loss(labels, probabilities):
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def test_train_test_split_has_exact_size_and_is_balanced(spark, planted_league):
    shots = run_sql(SHOT_SEQUENCE_NUMBERS, planted_league).to_pandas()
    shots = shots[shots.season_type == "Reg Season"]
    split = shot_train_test_split(spark, planted_league).toPandas()
    assert len(shots.merge(split, validate="1:1")) == len(shots) == len(split)
    is_test = split.split == "test"
    assert is_test.sum() == math.ceil(len(split) / 5)
    for column in ("attempt_type", "result", "shot_no"):
        for _, group in is_test.groupby(split[column]):
            assert abs(group.sum() - 0.2 * len(group)) <= 2 * math.sqrt(len(group))


def test_boosted_trees_support_sample_weights_and_categorical_features(spark, tmp_path):
    rows = [
        (code, 1.0, label, 90 if label == (code % 2 == 0) else 10)
        for code in range(40)
        for label in (True, False)
    ]
    train_df = spark.createDataFrame(
        rows, "code int, flat double, label boolean, n int"
    ).coalesce(1)
    settings = BoostingSettings(trees=2, depth=1)
    model = BoostedTrees.fit(
        train_df, ["code", "flat"], "label", "n", settings, {"code": 40}
    )
    model.save(spark, str(tmp_path))
    loaded_model = BoostedTrees.load(spark, str(tmp_path))
    for row in loaded_model.with_probability(train_df, "p").collect():
        assert row.p == pytest.approx(0.1 if row.code % 2 else 0.9, abs=0.07)
    assert_rows(loaded_model.importances(spark), [("code", 100.0), ("flat", 0.0)])
