"""Load the two season statistics tables from the raw exports in the ``stat_files`` delivery.

Each job writes its table under the name that the clustering jobs read, so its output folder can be
their input folder. ``row_id`` numbers the loaded lines from 0, ordered by file path and then line.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, get, lit, size, substr, transform, when

from shotspark import league, schemas
from shotspark.functions.filenames import is_top_level_csv
from shotspark.functions.text import parse_decimal
from shotspark.functions.values import all_of, recode, string_array
from shotspark.operators.ordering import number_rows
from shotspark.plans.deliveries.files import resolve_delivery_folder
from shotspark.plans.stages import run_concurrently
from shotspark.sources.csv_lines import CsvFiles
from shotspark.sources.csv_records import parse_records, rejected
from shotspark.sources.tables import table_path
from shotspark.storage import (
    materialize,
    resolve_output_folder,
    scratch_scope,
    write_table,
)

_SEASON_COLUMNS = {
    **{header: name for name, header in league.STAT_HEADERS.items()},
    "Tm": "team",
}
# An averages file passes validation only if these columns are at their positions in the schema.
_SIGNATURE_COLUMNS = ("season", "oreb", "dreb", "ast", "pts")


def import_player_seasons_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``player_seasons`` from the exports in ``seasons/``, mapping columns by display header.

    Missing columns are null, unknown columns are ignored and the leftmost of any duplicates is
    used. Blank headers map to the spacer columns, in order. Invalid lines are written to
    ``player_seasons_rejected``.
    """

    def is_blank(header: Column) -> Column:
        return header.rlike(r"\A[ \xA0]*\z")

    def normalize_headers(headers: Column) -> Column:
        def to_column_name(header: Column, position: Column) -> Column:
            spacer_number = size(F.filter(F.slice(headers, 1, position + 1), is_blank))
            mapped_name = recode(header, _SEASON_COLUMNS)
            return when(
                is_blank(header), concat(lit("blank_"), spacer_number)
            ).otherwise(mapped_name)

        return transform(headers, to_column_name)

    output_dir = resolve_output_folder(spark, output_dir)
    with scratch_scope(spark):
        files = replace(
            _list_export_files(spark, input_dir, "seasons/"), rename=normalize_headers
        )
        return _load_table(files, "player_seasons", output_dir)


def import_season_averages_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ``season_averages`` from the exports in ``averages/``, mapping columns by position.

    A file with the wrong column count or a misplaced signature column would corrupt the segment
    features, so it is skipped and listed in ``season_averages_refused``. Invalid lines in the
    remaining files are written to ``season_averages_rejected``.
    """
    table = "season_averages"
    output_dir = resolve_output_folder(spark, output_dir)
    column_names = schemas.TABLES[table].names
    signature_matches = all_of(
        get("header", column_names.index(name)) == name for name in _SIGNATURE_COLUMNS
    )
    reason = (
        when(col("header").isNull(), "no_header")
        .when(size("header") != len(column_names), "column_count")
        .when(~signature_matches, "column_order")
    )
    with scratch_scope(spark):
        files = _list_export_files(spark, input_dir, "averages/")
        checked_files = files.files.join(
            files.headers(), "file_path", "left"
        ).withColumn("reason", reason)
        checked_files = materialize(checked_files.drop("header"))
        invalid_files = checked_files.filter("reason IS NOT NULL").select(
            "file_path", "reason"
        )
        write_table(invalid_files, table_path(output_dir, f"{table}_refused"))
        valid_files = checked_files.filter("reason IS NULL")
        positional_files = replace(
            files, files=valid_files, rename=lambda _: string_array(column_names)
        )
        return _load_table(positional_files, table, output_dir)


def _list_export_files(spark: SparkSession, input_dir: str, subfolder: str) -> CsvFiles:
    def is_export(path: Column) -> Column:
        relative_path = substr(path, lit(len(subfolder) + 1))
        return path.startswith(subfolder) & is_top_level_csv(relative_path)

    return CsvFiles.in_folder(
        spark, resolve_delivery_folder(spark, input_dir, "stat_files"), is_export
    )


def _load_table(files: CsvFiles, table: str, output_dir: str) -> DataFrame:
    schema = schemas.TABLES[table]
    records = materialize(parse_records(files, schema[1:], double_parser=parse_decimal))
    valid_df = records.filter("reason IS NULL").drop("reason", "raw_line")
    valid_df = number_rows(valid_df, ["file_path", "line_key"], "row_id").select(
        *schema.names
    )
    return run_concurrently(
        records.sparkSession,
        lambda: write_table(valid_df, table_path(output_dir, table)),
        lambda: write_table(
            rejected(records), table_path(output_dir, f"{table}_rejected")
        ),
    )[0]


JOBS = (import_player_seasons_csv, import_season_averages_csv)
