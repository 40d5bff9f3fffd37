"""Load delivered rows, either through the cleaning pipeline or by merging into stored tables."""

from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrays_zip, col, inline_outer, lit

from shotspark import league, schemas
from shotspark.functions.values import string_array
from shotspark.operators.dedup import last_per_key
from shotspark.operators.joins import lookup_join
from shotspark.plans.deliveries.files import (
    parse_and_materialize,
    list_shot_files_in_place,
    list_shot_files,
)
from shotspark.plans.shots.cleaning import (
    NO_EXTRAS,
    build_quarter_rows,
    recode_shots,
    stored_merged,
    stored_quarters,
    stored_shots,
)
from shotspark.plans.shots.counts import expand_shots, read_buckets, with_season
from shotspark.plans.stages import run_stage, run_concurrently
from shotspark.sources.csv_lines import CsvFiles
from shotspark.sources.csv_records import (
    accepted,
    count_header_columns,
    parse_records,
    rejected,
)
from shotspark.sources.keyed_table import KeyedTable
from shotspark.sources.tables import read_table
from shotspark.storage import (
    join_path,
    resolve_output_folder,
    overwrite_partitions,
    read_parquet_table,
    scratch_scope,
    write_table,
)

_STORED_COLUMNS = ("source_file", *schemas.SHOT_COUNTS.names)
_BOOKKEEPING = ("labels_known", "row_id", "shot_no")


def clean_raw_folder(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full cleaning pipeline on the folder of shot files and return the merged shots.

    Writes the ``rejected`` lines and the ``quarters``, ``shots`` and ``merged`` tables. The files
    are parsed once, and every output is fully overwritten, so a rerun never duplicates rows.
    """
    return clean_files(
        list_shot_files(spark, input_dir),
        input_dir,
        resolve_output_folder(spark, output_dir),
    )


def carry_extra_columns(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the files, keeping undeclared columns; return one row per merged shot and extra value.

    Extra columns remain strings and are written to all three outputs. A shot with no extra values
    is returned once, with a null ``column_name`` and ``extra_value``.
    """
    merged, extras = clean_with_extras(
        spark, input_dir, resolve_output_folder(spark, output_dir)
    )
    extra_entries = arrays_zip(
        string_array(extras.values()).alias("column_name"),
        array(*extras).cast("array<string>").alias("extra_value"),
    )
    non_null_entries = F.filter(
        extra_entries, lambda entry: entry["extra_value"].isNotNull()
    )
    return merged.select("*", inline_outer(non_null_entries)).drop(
        *extras, *_BOOKKEEPING
    )


def clean_with_extras(
    spark: SparkSession, input_dir: str, output_dir: str
) -> tuple[DataFrame, dict[str, str]]:
    """Return the merged shots with all stored columns, and the headers of undeclared columns."""
    files = list_shot_files(spark, input_dir)
    undeclared = count_header_columns(files).filter(
        ~col("column_name").isin(schemas.SHOT_COUNTS.names)
    )
    extras = {
        f"extra_{i}": name for i, (name, _) in enumerate(sorted(undeclared.collect()))
    }
    return _write_cleaned(files, input_dir, output_dir, extras), extras


def clean_files(files: CsvFiles, input_dir: str, output_dir: str) -> DataFrame:
    """Write the cleaning pipeline's tables and return the merged shots."""
    return _write_cleaned(files, input_dir, output_dir, NO_EXTRAS).drop(*_BOOKKEEPING)


def _write_cleaned(
    files: CsvFiles, input_dir: str, output_dir: str, extras: Mapping[str, str]
) -> DataFrame:
    spark = files.files.sparkSession
    headers = _disambiguate_headers(extras)
    with scratch_scope(spark):
        records = parse_and_materialize(files, numbered=True, extras=extras)
        quarters = build_quarter_rows(
            with_season(accepted(records), "file_path"), input_dir
        )
        shots = expand_shots(quarters, labelled=True)
        *_, merged = run_concurrently(
            spark,
            lambda: write_table(rejected(records), join_path(output_dir, "rejected")),
            lambda: stored_quarters(output_dir, headers).write(quarters),
            lambda: stored_shots(output_dir, headers).write(shots),
            lambda: stored_merged(output_dir, headers).write(recode_shots(shots)),
        )
    return merged


def _disambiguate_headers(extras: Mapping[str, str]) -> dict[str, str]:
    """Suffix colliding headers with their column name, as Spark names are case-insensitive."""
    headers = ["", "season_type", *league.SHOT_HEADERS.values(), *extras.values()]
    header_counts = Counter(header.lower() for header in headers)
    return {
        name: h if header_counts[h.lower()] == 1 else f"{h}#{name}"
        for name, h in extras.items()
    }


def overwrite_seasons(files: CsvFiles, table_dir: str) -> None:
    """Overwrite each season partition in ``table_dir`` for which ``files`` have a valid row."""
    valid_df = accepted(parse_records(files, schemas.SHOT_COUNTS))
    valid_df = with_season(valid_df.withColumnRenamed("file_path", "source_file"))
    overwrite_partitions(
        valid_df.select(*league.SEASON, *_STORED_COLUMNS), table_dir, league.SEASON
    )


def overwrite_delivered_seasons(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store raw counts by season in ``seasons``, overwrite delivered seasons and return the table.

    A table initialized by an earlier run is reused, so only the delivered partitions are rewritten.
    """
    table_dir = join_path(resolve_output_folder(spark, output_dir), "seasons")
    buckets = read_buckets(spark, input_dir).select(*league.SEASON, *_STORED_COLUMNS)
    run_stage(spark, table_dir, lambda: write_table(buckets, table_dir, league.SEASON))
    overwrite_seasons(list_shot_files_in_place(spark, input_dir), table_dir)
    return read_parquet_table(spark, table_dir, buckets.schema)


def get_latest_game_rows(files: CsvFiles) -> DataFrame:
    """Return each game's rows from its most recently modified file; ties go to the last path."""
    valid_df = accepted(parse_and_materialize(files)).filter("game_id IS NOT NULL")
    game_files = valid_df.select("game_id", "file_path").distinct()
    game_files = lookup_join(game_files, files.listing(), ["file_path"], "inner")
    latest_files = last_per_key(
        game_files, ["game_id"], ["modified_at", "file_path"]
    ).drop("modified_at")
    latest_df = lookup_join(
        valid_df, latest_files, ["game_id", "file_path"], "left_semi"
    )
    return latest_df.withColumnRenamed("file_path", "source_file")


def upsert_delivered_games(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw counts in ``games``, upsert the delivered games and return the table.

    A table initialized by an earlier run is reused. The upsert is atomic and writes only the
    delivered games.
    """

    def with_origin(df: DataFrame, origin: str) -> DataFrame:
        return df.select(lit(origin).alias("origin"), *_STORED_COLUMNS)

    stored = with_origin(read_table(spark, input_dir, "shot_buckets"), "stored")
    path = join_path(resolve_output_folder(spark, output_dir), "games")
    table = KeyedTable(spark, path, stored.schema, ["game_id"])
    _, delivered = run_concurrently(
        spark,
        lambda: table.initialize(stored),
        lambda: get_latest_game_rows(list_shot_files_in_place(spark, input_dir)),
    )
    table.upsert(with_origin(delivered, "delivered"))
    return table.read()


JOBS = (
    clean_raw_folder,
    carry_extra_columns,
    overwrite_delivered_seasons,
    upsert_delivered_games,
)
