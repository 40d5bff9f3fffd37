"""Import CSV exports into the Parquet tables that the jobs read."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shotspark import league, schemas
from shotspark.functions.filenames import is_top_level_csv
from shotspark.operators.columns import select_by_name
from shotspark.operators.joins import lookup_join
from shotspark.operators.ordering import number_rows
from shotspark.sources.csv_lines import UTF_8, CsvFiles
from shotspark.sources.csv_records import (
    count_header_columns,
    infer_schema,
    parse_records,
    rejected,
)
from shotspark.sources.tables import table_path
from shotspark.storage import materialize, write_table

log = logging.getLogger(__name__)

# Per-table CSV headers that differ from the table's column names.
_DEFAULT_HEADERS = {"player_seasons": league.STAT_HEADERS}
# Columns derived from line position and file metadata rather than parsed from the line.
_LINE_NUMBER_COLUMNS = ("row_id", "line_no")
_FILE_METADATA_COLUMNS = {"source_file": "file_path", "received_at": "modified_at"}


def import_csv(
    spark: SparkSession,
    source: str,
    input_dir: str,
    table: str,
    headers: Mapping[str, str] | None = None,
    encoding: str = UTF_8,
    multiline: bool = False,
) -> DataFrame:
    """Overwrite ``table`` in ``input_dir`` with the rows of a CSV file or a folder of CSV files.

    Rows are numbered from 1 in file order, which the lookups rely on. ``headers`` maps column names
    to CSV headers. The schema is inferred if the table has no declared one. Invalid lines are
    written to ``<table>_rejected``. With ``multiline``, quoted fields may contain line breaks.
    """
    files = CsvFiles.in_folder(
        spark, source, is_top_level_csv, encoding, multiline=multiline
    )
    schema = schemas.TABLES.get(table) or infer_schema(files)
    derived_columns = (
        {*_LINE_NUMBER_COLUMNS, *_FILE_METADATA_COLUMNS}
        if table in schemas.TABLES
        else set()
    )
    csv_schema = StructType(
        [field for field in schema if field.name not in derived_columns]
    )
    headers = {**_DEFAULT_HEADERS.get(table, {}), **(headers or {})}
    _warn_missing_columns(files, [headers.get(name, name) for name in csv_schema.names])

    records = materialize(parse_records(files, csv_schema, headers))
    rejected_df = write_table(
        rejected(records), table_path(input_dir, f"{table}_rejected")
    )
    log.info("%d lines of %s were rejected", rejected_df.count(), source)

    valid_df = records.filter("reason IS NULL").drop("reason", "raw_line")
    if derived_columns:
        valid_df = number_rows(valid_df, ["file_path", "line_key"], "before")
        valid_df = lookup_join(valid_df, files.listing(), ["file_path"])
        valid_df = valid_df.withColumns(
            dict.fromkeys(_LINE_NUMBER_COLUMNS, col("before") + 1)
        )
        valid_df = valid_df.withColumns(
            {
                name: col(source_col)
                for name, source_col in _FILE_METADATA_COLUMNS.items()
            }
        )
    return write_table(
        select_by_name(valid_df, schema.names), table_path(input_dir, table)
    )


def _warn_missing_columns(files: CsvFiles, expected_headers: list[str]) -> None:
    header_counts = (
        count_header_columns(files)
        .filter(col("column_name").isin(expected_headers))
        .collect()
    )
    if missing := sorted(set(expected_headers) - {name for name, _ in header_counts}):
        log.warning(
            "no file has these columns, so they are null: %s", ", ".join(missing)
        )
