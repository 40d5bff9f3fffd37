"""Publish the cleaned tables under the output names that downstream consumers expect.

Each name refers to a folder of CSV files with headers, so no output has to be written by a single
task. The ``manifest`` table maps each name to its folder.
"""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from shotspark.functions.values import alias_columns
from shotspark.operators.columns import union_by_name
from shotspark.plans.deliveries.files import route_listed_files, list_shot_files
from shotspark.plans.deliveries.loading import clean_files
from shotspark.plans.shots.cleaning import stored_merged, stored_quarters, stored_shots
from shotspark.schemas import BIGINT, STRING, struct, columns_of_type
from shotspark.sources.csv_table import CsvTable
from shotspark.storage import (
    join_path,
    resolve_output_folder,
    read_parquet_table,
    create_small_df,
    write_table,
)

_TABLES_BY_KIND = {
    "quarter": stored_quarters,
    "shot": stored_shots,
    "merged": stored_merged,
}
_MANIFEST_SCHEMA = struct(
    **columns_of_type("output_name kind", STRING),
    year=BIGINT,
    season_type=STRING,
    **columns_of_type("source_files row_count games unnamed_rows", BIGINT),
    location=STRING,
)


def publish_cleaned_outputs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the shot files and return the manifest that maps each output name to its location.

    The manifest is truncated before any output is modified and populated once all have been read
    back, so it never lists a partially written output. An empty output gets a header-only file.
    """
    output_dir, files = resolve_output_folder(spark, output_dir), list_shot_files(
        spark, input_dir
    )
    manifest_path = join_path(output_dir, "manifest")
    write_table(create_small_df(spark, [], _MANIFEST_SCHEMA), manifest_path)
    clean_files(files, input_dir, output_dir)

    # Safe to collect: years have two digits, so there are only a few hundred possible names.
    stack_args = ", ".join(f"{kind}_output, '{kind}'" for kind in _TABLES_BY_KIND)
    routes = route_listed_files(files.listing()).selectExpr(
        f"stack(3, {stack_args}) AS (output_name, kind)", "*"
    )
    routes = routes.filter("output_name IS NOT NULL")
    year = when(col("kind") != "merged", col("year")).alias("year")
    entries = (
        routes.groupBy("output_name", "kind", year, "season_type").count().collect()
    )
    outputs = {
        entry.output_name: _get_output_table(output_dir, entry) for entry in entries
    }
    counts = _count_rows(spark, outputs) if outputs else {}
    manifest_rows = [
        (*entry, *counts.get(entry[0], (0, 0, 0)), outputs[entry[0]].path)
        for entry in entries
    ]
    return write_table(
        create_small_df(spark, manifest_rows, _MANIFEST_SCHEMA), manifest_path
    )


def read_published(spark: SparkSession, output_dir: str, name: str) -> DataFrame:
    """Read a published output by name, such as ``Merged_Playoffs.csv``."""
    manifest = read_parquet_table(
        spark, join_path(output_dir, "manifest"), _MANIFEST_SCHEMA
    )
    if (entry := manifest.filter(col("output_name") == name).first()) is None:
        raise KeyError(f"nothing is published as {name}")
    return _get_output_table(output_dir, entry).read(spark)


def _get_output_table(output_dir: str, entry: Row) -> CsvTable:
    return _TABLES_BY_KIND[entry.kind](output_dir).partition(entry.asDict())


def _count_rows(
    spark: SparkSession, outputs: dict[str, CsvTable]
) -> dict[str, list[int]]:
    for output in outputs.values():
        output.create_if_absent(spark)
    combined_df = union_by_name(
        output.read(spark).select(lit(name).alias("name"), "game_id", "player")
        for name, output in outputs.items()
    )
    game_counts = combined_df.groupBy("name", "game_id").agg(
        *alias_columns(rows=count("*"), unnamed=count_if(col("player").isNull()))
    )
    totals = game_counts.groupBy("name").agg(
        F.sum("rows"), count("game_id"), F.sum("unnamed")
    )
    return {name: counts for name, *counts in totals.collect()}


JOBS = (publish_cleaned_outputs,)
