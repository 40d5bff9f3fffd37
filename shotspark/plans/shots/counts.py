"""Transformations on shot buckets (raw rows of shot counts), for both batch and streaming data.

Reports aggregate the counts directly; only jobs that return individual shots explode them.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, struct

from shotspark import league
from shotspark.functions.filenames import season_type, parse_season_year
from shotspark.functions.values import all_of, is_true, alias_columns, recode
from shotspark.operators.expand import CountPair, expand_outcomes, get_outcome_counts
from shotspark.sources.tables import read_table


def with_season(df: DataFrame, file_column: str = "source_file") -> DataFrame:
    """Add ``year`` and ``season_type`` columns parsed from the file name."""
    return df.withColumns(
        {
            "year": parse_season_year(file_column),
            "season_type": season_type(file_column),
        }
    )


def filter_season_types(df: DataFrame, *season_types: str) -> DataFrame:
    """Filter to rows with one of the given season types."""
    return df.filter(col("season_type").isin(*season_types))


def read_buckets(spark: SparkSession, input_dir: str, *season_types: str) -> DataFrame:
    """Read the shot buckets with season columns, filtered to ``season_types`` if any are given."""
    buckets_df = with_season(read_table(spark, input_dir, "shot_buckets"))
    return (
        filter_season_types(buckets_df, *season_types) if season_types else buckets_df
    )


def makes_and_shots(shot_type: league.ShotType) -> tuple[Column, Column]:
    """Return expressions for a bucket's makes and total shots of the given type."""
    makes, misses = get_outcome_counts(shot_type.makes, shot_type.attempts)
    return makes, makes + misses


def with_totals(buckets_df: DataFrame) -> DataFrame:
    """Add each bucket's ``shots``, ``makes`` and ``points``, summed across all shot types."""
    counts_by_type = {
        shot_type: makes_and_shots(shot_type) for shot_type in league.SHOT_TYPES
    }
    return buckets_df.withColumns(
        {
            "shots": sum(shots for _, shots in counts_by_type.values()),
            "makes": sum(makes for makes, _ in counts_by_type.values()),
            "points": sum(
                makes * shot_type.points
                for shot_type, (makes, _) in counts_by_type.items()
            ),
        }
    )


def filter_buckets_with_shots(buckets_df: DataFrame) -> DataFrame:
    """Add totals and filter to buckets with at least one shot."""
    return with_totals(buckets_df).filter("shots > 0")


def unpivot_by_shot_type(buckets_df: DataFrame) -> DataFrame:
    """Unpivot to one row of ``makes`` and ``shots`` per bucket and ``attempt_type`` (1 to 3).

    Rows with no shots are dropped.
    """
    type_structs = []
    for shot_type in league.SHOT_TYPES:
        makes, shots = makes_and_shots(shot_type)
        type_structs.append(
            struct(
                *alias_columns(attempt_type=shot_type.code, makes=makes, shots=shots)
            )
        )
    unpivoted_df = buckets_df.select("*", inline(array(*type_structs)))
    return unpivoted_df.filter("shots > 0").drop(*league.COUNT_COLUMNS)


def expand_shots(buckets_df: DataFrame, labelled: bool = False) -> DataFrame:
    """Explode buckets into one row per shot.

    The count columns are replaced by ``attempt_type``, ``result`` and ``shot_no``. ``attempt_type``
    holds the shot type's label if ``labelled`` is true, and its code otherwise.
    """
    count_pairs = [
        CountPair(
            shot_type.label if labelled else shot_type.code,
            shot_type.makes,
            shot_type.attempts,
        )
        for shot_type in league.SHOT_TYPES
    ]
    output_cols = ("attempt_type", "result", "shot_no")
    return expand_outcomes(
        buckets_df, count_pairs, output_cols, (league.MAKE, league.MISS)
    )


def with_label_values(df: DataFrame) -> DataFrame:
    """Recode the four context labels to numeric values; unknown labels become null."""
    recoded_cols = {
        name: recode(name, mapping) for name, mapping in league.LABEL_VALUES.items()
    }
    return df.withColumns(recoded_cols)


def labels_known() -> Column:
    """Return a non-null boolean column that is true when all four context labels are known."""
    return is_true(
        all_of(
            col(name).isin(*mapping) for name, mapping in league.LABEL_VALUES.items()
        )
    )


def aggregate_make_rates(
    counts_df: DataFrame, *group_cols: str, **extra_aggs: Column
) -> DataFrame:
    """Compute ``shots``, ``makes``, ``make_rate`` and any ``extra_aggs`` for each group."""
    shots, makes = F.sum("shots"), F.sum("makes")
    agg_exprs = alias_columns(
        shots=shots, makes=makes, make_rate=makes / shots, **extra_aggs
    )
    return counts_df.groupBy(*group_cols).agg(*agg_exprs)
