"""Feature selection and eligibility filters for clustering player seasons.

Order matters: features are selected first, on all rows and before scaling. Rows are then checked
for missing values in the selected features only.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, inline, lit, struct

from shotspark import league
from shotspark.functions.values import (
    all_finite,
    all_of,
    finite_or_null,
    is_true,
    alias_columns,
)
from shotspark.operators.columns import SchemaError, melt
from shotspark.operators.ordering import preview
from shotspark.operators.profile import check_variance_threshold, select_by_variance
from shotspark.operators.scaling import Scaler
from shotspark.sources.tables import read_table

# A feature is selected if its population variance exceeds this threshold.
MIN_VARIANCE = 0.1
# A season is eligible only if games played exceeds this threshold.
MIN_GAMES = 40

IDENTITY_COLUMNS = ("row_id", "player", "year", "team", "pos")


def eligibility_conditions(features: Sequence[str]) -> dict[str, Column]:
    """Return the eligibility filter conditions by name, in the order they are applied."""
    return {
        "complete": all_finite(features),
        "games": col("g") > MIN_GAMES,
        "dws": ~is_true(finite_or_null("dws") < 0),
    }


@dataclass(frozen=True)
class PlayerSeasons:
    """Rows of ``player_seasons`` together with the features selected for clustering."""

    rows: DataFrame
    features: Sequence[str]
    candidates: Sequence[str] = league.CANDIDATE_FEATURES

    @classmethod
    def select_features(
        cls, df: DataFrame, drop: Sequence[str] = league.REDUNDANT_FEATURES
    ) -> "PlayerSeasons":
        """Select the features not in ``drop`` whose variance in ``df`` exceeds the threshold."""
        if unknown := sorted(set(drop) - set(league.FEATURES)):
            raise SchemaError(f"no such features to drop: {', '.join(unknown)}")
        candidates = [name for name in league.FEATURES if name not in drop]
        selected_features = (
            select_by_variance(df, candidates, MIN_VARIANCE) if candidates else []
        )
        return cls(df, selected_features, candidates)

    @property
    def is_eligible(self) -> Column:
        """Whether a row is complete, has enough games and has no negative defensive win shares."""
        return all_of(eligibility_conditions(self.features).values())

    @property
    def eligible(self) -> DataFrame:
        """The eligible rows, with all their columns."""
        return self.rows.filter(self.is_eligible)

    def fit_scaler(self) -> Scaler:
        """Fit a standard scaler on the selected features of the eligible rows."""
        return Scaler.fit_standard(self.eligible, self.features)

    def funnel(self) -> DataFrame:
        """Count the rows and features remaining after each preprocessing step in a single scan."""
        conditions = {
            "candidates": lit(True),
            "variance": lit(True),
            **eligibility_conditions(self.features),
        }
        row_counts = map(count_if, accumulate(conditions.values(), operator.and_))
        steps = []
        for step, (stage, row_count) in enumerate(
            zip(conditions, row_counts, strict=True), start=1
        ):
            features = self.candidates if stage == "candidates" else self.features
            fields = alias_columns(
                step=step, stage=stage, row_count=row_count, feature_count=len(features)
            )
            steps.append(struct(*fields))
        return self.rows.agg(array(*steps).alias("steps")).select(inline("steps"))


def read_seasons(
    spark: SparkSession, input_dir: str, drop: Sequence[str] = league.REDUNDANT_FEATURES
) -> PlayerSeasons:
    """Read all player seasons and run feature selection."""
    return PlayerSeasons.select_features(
        read_table(spark, input_dir, "player_seasons"), drop
    )


def variance_selection(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each candidate feature's variance and whether it exceeds the threshold."""
    seasons_df = read_table(spark, input_dir, "player_seasons")
    return check_variance_threshold(seasons_df, league.CANDIDATE_FEATURES, MIN_VARIANCE)


def eligible_player_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the seasons eligible for clustering. Duplicate rows are evaluated independently."""
    return read_seasons(spark, input_dir).eligible.select(*IDENTITY_COLUMNS, "g", "dws")


def eligibility_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows and features remaining after each preprocessing step."""
    return read_seasons(spark, input_dir).funnel()


def preview_eligible_seasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first and last five eligible seasons in file order."""
    return preview(
        read_seasons(spark, input_dir).eligible.select(*IDENTITY_COLUMNS, "g"),
        ["row_id"],
    )


def standardized_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ``raw_value`` and ``z`` score for each eligible season and selected feature."""
    seasons = read_seasons(spark, input_dir)
    long_df = melt(seasons.eligible, seasons.features, keep=["row_id"])
    z_score = seasons.fit_scaler().scale(col("feature"), col("value"))
    return long_df.select(
        "row_id", "feature", *alias_columns(raw_value=col("value"), z=z_score)
    )


JOBS = (
    variance_selection,
    eligible_player_seasons,
    eligibility_funnel,
    preview_eligible_seasons,
    standardized_features,
)
