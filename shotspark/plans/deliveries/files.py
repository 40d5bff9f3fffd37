"""Read and profile delivered files.

A delivery (``shot_files``, ``player_files`` or ``stat_files``) is either a folder of that name in
the input folder, or a packed Parquet table of that name with one file per row.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import StructType

from shotspark import league, schemas
from shotspark.functions.filenames import (
    is_top_level_csv,
    season_type,
    parse_season_year,
)
from shotspark.functions.values import recode
from shotspark.operators.columns import union_by_name
from shotspark.operators.dedup import first_per_key
from shotspark.plans.stages import run_concurrently
from shotspark.sources.csv_lines import LATIN_1, SPLIT_BYTES, UTF_8, CsvFiles
from shotspark.sources.csv_records import (
    accepted,
    profile_columns,
    count_header_columns,
    parse_records,
    rejected,
    stack_by_name,
)
from shotspark.sources.raw_files import LISTING_SCHEMA, unpack_files
from shotspark.sources.tables import read_table, create_stream_reader, read_table_stream
from shotspark.storage import (
    is_folder,
    join_path,
    make_folder,
    materialize,
    resolve_output_folder,
    read_parquet_table,
    create_scratch_folder,
    scratch_scope,
    write_table,
)

# Output file names for the published merged tables, by season type.
_MERGED_FILE_NAMES = {
    league.REGULAR_SEASON: "Merged_Reg_Season.csv",
    league.PLAYOFFS: "Merged_Playoffs.csv",
}
_PLAYER_LOOKUP_SCHEMA = schemas.struct(
    player_id=schemas.BIGINT, player_name=schemas.STRING
)


def resolve_delivery_folder(spark: SparkSession, input_dir: str, name: str) -> str:
    """Return the folder with a delivery's files, unpacking a packed delivery to scratch space."""
    folder = join_path(input_dir, name)
    if not is_folder(spark, folder):
        packed = read_table(spark, input_dir, name)
        folder = create_scratch_folder(spark, name)
        unpack_files(packed, packed.columns[-1], folder)
    return folder


def list_shot_files(spark: SparkSession, input_dir: str) -> CsvFiles:
    """List the top-level ``.csv`` files in the shot folder."""
    folder = resolve_delivery_folder(spark, input_dir, "shot_files")
    return CsvFiles.in_folder(spark, folder, is_top_level_csv)


def list_shot_files_in_place(
    spark: SparkSession,
    input_dir: str,
    wanted: Callable[[Column], Column] = is_top_level_csv,
) -> CsvFiles:
    """List the shot files whose paths match ``wanted``, without unpacking a packed delivery."""
    if is_folder(spark, join_path(input_dir, "shot_files")):
        return CsvFiles.in_folder(spark, join_path(input_dir, "shot_files"), wanted)
    return CsvFiles(
        read_table(spark, input_dir, "shot_files").filter(wanted(col("file_path")))
    )


def arriving_shot_files(
    spark: SparkSession, input_dir: str, manifest_path: str
) -> tuple[DataFrame, Callable[[DataFrame], CsvFiles]]:
    """Return a stream with one row per shot file, and a function to read a micro-batch's files.

    For a folder delivery, Spark's file source would miss some files and read the rest whole. New
    files are therefore appended to the table at ``manifest_path``, which is streamed instead.
    """
    if not is_folder(spark, join_path(input_dir, "shot_files")):
        packed = read_table_stream(spark, input_dir, "shot_files")
        return packed.filter(is_top_level_csv("file_path")), CsvFiles
    make_folder(spark, manifest_path)
    current = list_shot_files(spark, input_dir)
    manifest = read_parquet_table(spark, manifest_path, LISTING_SCHEMA)
    current.files.join(manifest, "file_path", "left_anti").write.mode("append").parquet(
        manifest_path
    )
    return create_stream_reader(spark, LISTING_SCHEMA).parquet(manifest_path), partial(
        CsvFiles, folder=current.folder
    )


def parse_and_materialize(
    files: CsvFiles, numbered: bool = False, extras: Mapping[str, str] | None = None
) -> DataFrame:
    """Parse shot files and materialize the records, for jobs that read them more than once.

    If ``numbered``, each record gets a unique ``row_id``. ``extras`` maps additional string columns
    to their CSV headers.
    """
    extra_fields = schemas.struct(
        **schemas.columns_of_type(extras or (), schemas.STRING)
    )
    schema = StructType([*schemas.SHOT_COUNTS, *extra_fields])
    records = parse_records(files, schema, extras).drop("line_key")
    if numbered:
        records = records.withColumn("row_id", monotonically_increasing_id())
    rejected_raw_line = when(col("reason").isNotNull(), col("raw_line"))
    return materialize(records.withColumn("raw_line", rejected_raw_line))


def scan_shot_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the shot files into one typed table, resolving columns from each file's header."""
    return accepted(
        parse_records(list_shot_files(spark, input_dir), schemas.SHOT_COUNTS)
    )


def rejected_shot_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split a delivery into ``accepted`` rows and ``rejected`` lines, and return the latter.

    Malformed lines are rejected with reason ``field_count`` or ``bad_integer`` and never fail the
    load.
    """
    return _write_accepted_and_rejected(
        list_shot_files_in_place(spark, input_dir),
        resolve_output_folder(spark, output_dir),
    )[1]


def load_multiline_folder(
    spark: SparkSession,
    folder: str,
    output_dir: str | None = None,
    split_bytes: int = SPLIT_BYTES,
) -> DataFrame:
    """Load a folder of shot files with line breaks in quoted fields, and return every record.

    Each record has ``first_line``, ``last_line``, and either its values or a rejection ``reason``.
    Valid records are written to ``accepted``, and invalid ones are written in full to ``rejected``.
    """
    files = CsvFiles.in_folder(
        spark, folder, is_top_level_csv, UTF_8, split_bytes, multiline=True
    )
    records = union_by_name(
        _write_accepted_and_rejected(files, resolve_output_folder(spark, output_dir))
    )
    return records.select(
        "file_path", *files.line_numbers, "reason", *schemas.SHOT_COUNTS.names
    )


def load_multiline_delivery(
    packed: DataFrame, output_dir: str | None = None
) -> DataFrame:
    """Run :func:`load_multiline_folder` on files packed as (``file_path``, ``csv_text``) rows."""
    spark = packed.sparkSession
    output_dir = resolve_output_folder(packed.sparkSession, output_dir)
    with scratch_scope(spark):
        unpack_files(
            packed, "csv_text", folder := create_scratch_folder(spark, "shot_files")
        )
        return load_multiline_folder(spark, folder, output_dir)


def _write_accepted_and_rejected(files: CsvFiles, output_dir: str) -> list[DataFrame]:
    records = parse_and_materialize(files)
    return run_concurrently(
        records.sparkSession,
        lambda: write_table(accepted(records), join_path(output_dir, "accepted")),
        lambda: write_table(rejected(records), join_path(output_dir, "rejected")),
    )


def infer_file_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each file's columns and types, to detect schema drift before loading."""
    return profile_columns(list_shot_files_in_place(spark, input_dir))


def union_files_by_name(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union all files into ``stacked``, including unknown columns, and report column coverage."""
    files = list_shot_files_in_place(spark, input_dir)
    path = join_path(resolve_output_folder(spark, output_dir), "stacked")
    stacked = write_table(stack_by_name(files), path)
    cells = stacked.select(explode("cells").alias("column_name", "cell"))
    non_null_counts = cells.groupBy("column_name").agg(count("cell").alias("non_null"))
    coverage = (
        count_header_columns(files)
        .join(non_null_counts, "column_name", "left")
        .fillna(0, "non_null")
    )
    return coverage.withColumn("null_rows", stacked.count() - col("non_null"))


def route_source_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive from each file's name whether it is read, its season, and its target outputs."""
    return route_listed_files(
        list_shot_files_in_place(spark, input_dir, wanted=isnotnull).listing()
    )


def route_listed_files(listing: DataFrame) -> DataFrame:
    """Apply the routing of :func:`route_source_files` to a file listing."""
    year = parse_season_year("file_path")
    season_type_col = season_type("file_path")
    routes = {
        "year": year,
        "season_type": season_type_col,
        "quarter_output": concat(
            year, lit(" Quarter by Quarter "), season_type_col, lit(".csv")
        ),
        "shot_output": concat(
            year, lit(" Play by Play "), season_type_col, lit(".csv")
        ),
        "merged_output": recode(season_type_col, _MERGED_FILE_NAMES),
    }
    is_read = is_top_level_csv("file_path")
    return listing.select(
        "file_path",
        is_read.alias("is_read"),
        *(when(is_read, route).alias(name) for name, route in routes.items()),
    )


def load_player_lookup_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ISO-8859-1 player files and deduplicate by ``player_id``.

    The first record for each player, ordered by file path and line, is kept.
    """
    folder = resolve_delivery_folder(spark, input_dir, "player_files")
    records = parse_records(
        CsvFiles.in_folder(spark, folder, encoding=LATIN_1), _PLAYER_LOOKUP_SCHEMA
    )
    valid_records = records.filter("reason IS NULL AND player_id IS NOT NULL")
    deduplicated = first_per_key(
        valid_records.select("player_id", "player_name", "file_path", "line_key"),
        ["player_id"],
        ["file_path", "line_key"],
        line_count=count("*"),
    )
    return deduplicated.drop("line_key")


JOBS = (
    scan_shot_files,
    rejected_shot_lines,
    infer_file_schemas,
    union_files_by_name,
    route_source_files,
    load_player_lookup_files,
)
