"""Train a shot model directly from delivered files, including any undeclared columns."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    get,
    lit,
    try_divide,
    zeroifnull,
)

from shotspark import league
from shotspark.functions.values import alias_columns
from shotspark.operators.boosting import BoostedTrees, BoostingSettings
from shotspark.operators.joins import lookup_join
from shotspark.operators.metrics import accuracy
from shotspark.operators.ordering import number_rows
from shotspark.operators.split import split_holdout
from shotspark.plans.deliveries.loading import clean_with_extras
from shotspark.plans.model.evaluation import (
    SETTINGS,
    shot_confusion_matrix,
    shot_classification_report,
    with_predictions,
)
from shotspark.plans.model.features import INPUT_COLUMNS, TypedFeatures
from shotspark.plans.model.matrix import MATRIX_KEY, SEED, TEST_FRACTION
from shotspark.plans.seasons.eligibility import read_seasons
from shotspark.plans.shots.counts import filter_season_types
from shotspark.plans.shots.positions import POSITION_JOIN_KEY, select_season_positions
from shotspark.plans.stages import run_concurrently
from shotspark.schemas import BIGINT, DOUBLE, struct, columns_of_type
from shotspark.storage import (
    join_path,
    materialize,
    resolve_output_folder,
    create_small_df,
    write_table,
)

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = struct(
    **columns_of_type("all_rows complete_rows train_rows test_rows", BIGINT),
    accuracy=DOUBLE,
)


def raw_folder_shot_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    settings: BoostingSettings = SETTINGS,
) -> DataFrame:
    """Clean the delivered files, train on features encoded by type, and rank them by importance.

    Every undeclared column with a non-null value among the regular-season shots is also an input,
    and shots with a null input are dropped. In addition to the cleaned tables, this writes to
    ``typed_model`` the ``feature_inputs``, a ``summary`` of row counts, the test set
    ``predictions`` with their features, and their ``confusion`` and ``report``. The result is empty
    if there are fewer than two shots.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    model_dir = join_path(output_dir, "typed_model")
    shots, inputs = _join_shots_to_positions(spark, input_dir, output_dir)
    features = TypedFeatures.fit(shots, inputs, lit(1))
    features.write_report(join_path(model_dir, "feature_inputs"))
    complete_df = shots.filter(features.is_complete)
    feature_totals = materialize(features.totals())
    is_test, train_rows, test_rows = split_holdout(
        complete_df, MATRIX_KEY, TEST_FRACTION, SEED
    )

    # No tree can split on a feature with fewer nonzero rows than the minimum leaf size. Dropping
    # those gives the same model and bounds the column count, even for high-cardinality strings.
    usable_features = feature_totals.filter(
        col("nonzero_rows") >= settings.min_leaf_share * train_rows
    )
    slots = {
        f"x{i}": name
        for i, (name,) in enumerate(sorted(usable_features.select("feature").collect()))
    }
    encoded_df = complete_df.select(*MATRIX_KEY, features.encoded().alias("features"))
    matrix = encoded_df.withColumns({"is_test": is_test, **_feature_slot_values(slots)})
    grouped = matrix.groupBy("is_test", "result", *slots)
    examples = materialize(grouped.agg(count("*").alias("shots")))
    train_df = examples.filter("NOT is_test").withColumn(
        "made", col("result") == league.MAKE
    )
    classifier = BoostedTrees.fit(train_df, list(slots), "made", "shots", settings)

    scored_examples = with_predictions(examples.filter("is_test"), classifier)
    test_accuracy = scored_examples.agg(
        accuracy("result", "prediction", "shots")
    ).first()[0]
    summary = (
        shots.count(),
        train_rows + test_rows,
        train_rows,
        test_rows,
        test_accuracy,
    )
    log.info("%s", dict(zip(_SUMMARY_SCHEMA.names, summary, strict=True)))
    test_df = matrix.filter("is_test").drop("is_test")
    tables = {
        "predictions": with_predictions(test_df, classifier).drop(*slots),
        "summary": create_small_df(spark, [summary], _SUMMARY_SCHEMA),
        "confusion": shot_confusion_matrix(scored_examples),
        "report": shot_classification_report(scored_examples),
    }
    run_concurrently(
        spark,
        *(
            partial(write_table, df, join_path(model_dir, name))
            for name, df in tables.items()
        ),
    )

    ranked_df = _with_importance_rank(
        feature_totals.filter(lit(train_rows > 0)), classifier, slots
    )
    mean = try_divide("total", lit(train_rows + test_rows))
    summary_fields = zip(summary, _SUMMARY_SCHEMA, strict=True)
    summary_columns = [
        lit(value).cast(field.dataType).alias(field.name)
        for value, field in summary_fields
    ]
    detail_columns = alias_columns(input_column=col("input"), mean_value=mean)
    return ranked_df.select(
        "feature", *detail_columns, "importance", "rank", *summary_columns[2:]
    )


def _join_shots_to_positions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, dict[str, Column]]:
    """Return regular-season shots joined to each matching season row, and the inputs by name."""
    merged, extras = clean_with_extras(spark, input_dir, output_dir)
    positions = select_season_positions(read_seasons(spark, input_dir).eligible)
    regular_season_shots = filter_season_types(merged, league.REGULAR_SEASON)
    shots = lookup_join(regular_season_shots, positions, POSITION_JOIN_KEY, prune=True)
    shots = materialize(
        shots.select(*dict.fromkeys([*MATRIX_KEY, *INPUT_COLUMNS, *extras]))
    )

    columns = {name: name for name in INPUT_COLUMNS}
    _, *non_null_counts = shots.agg(count("*"), *map(count, extras)).first()
    for (column, header), non_null_count in zip(
        extras.items(), non_null_counts, strict=True
    ):
        if non_null_count:
            columns[f"{header}#{column}" if header in INPUT_COLUMNS else header] = (
                column
            )
    return shots, {name: col(column).cast("string") for name, column in columns.items()}


def _feature_slot_values(slots: Mapping[str, str]) -> dict[str, Column]:
    indices = {
        slot: array_position("features.feature", name) for slot, name in slots.items()
    }
    values = {
        slot: get("features.value", index.cast("int") - 1)
        for slot, index in indices.items()
    }
    return {slot: zeroifnull(value) for slot, value in values.items()}


def _with_importance_rank(
    feature_totals: DataFrame, classifier: BoostedTrees, slots: Mapping[str, str]
) -> DataFrame:
    """Add each feature's ``importance`` and 1-based ``rank``, breaking ties by name."""
    importances = classifier.importances(
        feature_totals.sparkSession, list(slots.values())
    )
    df = lookup_join(feature_totals, importances, ["feature"]).fillna(0.0, "importance")
    df = df.withColumn("place", -col("importance"))
    ranked_df = number_rows(
        df, ["place", "feature"], "rank", at_most=feature_totals.count()
    )
    return ranked_df.withColumn("rank", (col("rank") + 1).cast("int"))


JOBS = (raw_folder_shot_model,)
