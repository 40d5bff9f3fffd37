"""Cleaning pipeline that builds quarter tables, shot logs and two merged tables from raw counts.

Each step writes CSV with a header under the output directory, overwriting any previous output:

``quarters/year=.../season_type=...``
    shot buckets enriched with team, opponent and player names
``shots/year=.../season_type=...``
    one row per shot
``merged/season_type=...``
    shots from all years for one season type, with context labels recoded to numeric values

Large tables are gzip-compressed; see :class:`CsvTable`.
"""

from collections.abc import Mapping
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession

from shotspark import league
from shotspark.functions.values import recode
from shotspark.operators.columns import reorder_columns
from shotspark.operators.ordering import number_rows
from shotspark.plans.shots.counts import (
    expand_shots,
    labels_known,
    filter_season_types,
    read_buckets,
)
from shotspark.plans.shots.lookups import with_names
from shotspark.schemas import BIGINT, BOOLEAN, STRING, struct, columns_of_type
from shotspark.sources.csv_table import CsvTable
from shotspark.storage import join_path, resolve_output_folder

MERGED_SEASON_TYPES = (league.REGULAR_SEASON, league.PLAYOFFS)
NO_EXTRAS = MappingProxyType({})
# Per column, maps each known label to its numeric code, formatted as a string.
LABEL_CODES = {
    column: {label: f"{value:g}" for label, value in mapping.items()}
    for column, mapping in league.LABEL_VALUES.items()
}

_LEADING_FIELDS = {
    "year": BIGINT,
    **columns_of_type("season_type team opponent player", STRING),
    **columns_of_type("player_id game_id quarter", BIGINT),
}
_COUNT_FIELDS = columns_of_type(league.COUNT_COLUMNS, BIGINT)
_LABEL_FIELDS = columns_of_type(league.LABEL_COLUMNS, STRING)
_SHOT_FIELDS = {
    **columns_of_type("row_id shot_no", BIGINT),
    **columns_of_type("attempt_type result", STRING),
}

# Besides breaking ties, these let the range partitioner split a skewed game or bucket.
_TIE_BREAK_COLUMNS = ("attempt_type", "result", "row_id", "shot_no")
_COMMON_COUNT_VALUES = dict.fromkeys(league.COUNT_COLUMNS, range(15))


def stored_quarters(output_dir: str, extras: Mapping[str, str] = NO_EXTRAS) -> CsvTable:
    """Return the quarter table definition; ``extras`` maps additional columns to CSV headers."""
    return CsvTable(
        join_path(output_dir, "quarters"),
        struct(
            **_LEADING_FIELDS,
            **_COUNT_FIELDS,
            **_LABEL_FIELDS,
            **columns_of_type(extras, STRING),
            row_id=BIGINT,
        ),
        {**league.SHOT_HEADERS, **extras},
        partition_by=league.SEASON,
        order_by=("game_id", "quarter", "row_id"),
        bulky=True,
        usual=_COMMON_COUNT_VALUES
        | {name: list(mapping) for name, mapping in LABEL_CODES.items()},
    )


def stored_shots(output_dir: str, extras: Mapping[str, str] = NO_EXTRAS) -> CsvTable:
    """Return the definition of the shot log table under ``output_dir``."""
    return CsvTable(
        join_path(output_dir, "shots"),
        struct(
            **_LEADING_FIELDS,
            **_LABEL_FIELDS,
            **columns_of_type(extras, STRING),
            **_SHOT_FIELDS,
        ),
        {**league.SHOT_HEADERS, **extras},
        partition_by=league.SEASON,
        bulky=True,
    )


def stored_merged(output_dir: str, extras: Mapping[str, str] = NO_EXTRAS) -> CsvTable:
    """Return the definition of the merged shot table under ``output_dir``.

    ``labels_known`` distinguishes recoded labels from unknown labels that happen to look numeric.
    """
    return CsvTable(
        join_path(output_dir, "merged"),
        struct(
            **_LEADING_FIELDS,
            **_LABEL_FIELDS,
            **columns_of_type(extras, STRING),
            labels_known=BOOLEAN,
            **_SHOT_FIELDS,
        ),
        {**league.SHOT_HEADERS, **extras},
        partition_by=("season_type",),
        order_by=("game_id", "quarter", "player_id", *_TIE_BREAK_COLUMNS),
        bulky=True,
        usual={name: list(mapping.values()) for name, mapping in LABEL_CODES.items()},
    )


def build_quarter_rows(buckets_df: DataFrame, input_dir: str) -> DataFrame:
    """Add ``team``, ``opponent`` and ``player`` names, and rename ``period`` to ``quarter``."""
    enriched_df = with_names(buckets_df, input_dir, "team", "opponent", "player")
    return enriched_df.withColumnRenamed("period", "quarter")


def recode_shots(shots_df: DataFrame) -> DataFrame:
    """Filter to regular-season and playoff shots, and recode known labels to numeric codes.

    The columns remain strings so that unknown labels pass through unchanged.
    """
    shot_type_codes = {
        shot_type.label: str(shot_type.code) for shot_type in league.SHOT_TYPES
    }
    mappings = {**LABEL_CODES, "attempt_type": shot_type_codes}
    recoded_cols = {
        column: recode(column, mapping, keep_unmapped=True)
        for column, mapping in mappings.items()
    }
    filtered_df = filter_season_types(shots_df, *MERGED_SEASON_TYPES)
    return filtered_df.withColumns({"labels_known": labels_known(), **recoded_cols})


def quarter_table(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add season and names to each bucket, and write them partitioned by season in game order."""
    quarters_df = build_quarter_rows(read_buckets(spark, input_dir), input_dir)
    written_df = stored_quarters(resolve_output_folder(spark, output_dir)).write(
        quarters_df
    )
    return reorder_columns(written_df, first=["row_id"])


def shot_log(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode buckets into one row per shot, with names, and write them partitioned by season."""
    shots_df = expand_shots(
        build_quarter_rows(read_buckets(spark, input_dir), input_dir), labelled=True
    )
    written_df = stored_shots(resolve_output_folder(spark, output_dir)).write(shots_df)
    return reorder_columns(written_df, first=["row_id"], last=["shot_no"])


def merged_shots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the shot logs, then merge all years into one recoded table per season type."""
    output_dir = resolve_output_folder(spark, output_dir)
    written_df = stored_merged(output_dir).write(
        recode_shots(shot_log(spark, input_dir, output_dir))
    )
    return reorder_columns(
        written_df.drop("labels_known"), first=["row_id"], last=["shot_no"]
    )


def shot_sequence_numbers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign zero-based sequence numbers to shots per season type, in merged table sort order."""
    sort_cols = ["game_id", "period", "player_id"]
    shots_df = expand_shots(read_buckets(spark, input_dir, *MERGED_SEASON_TYPES))
    shots_df = shots_df.select(*league.SHOT_KEY, "season_type", *sort_cols)
    return number_rows(
        shots_df, [*sort_cols, *_TIE_BREAK_COLUMNS], "seq", within=["season_type"]
    )


JOBS = (quarter_table, shot_log, merged_shots, shot_sequence_numbers)
