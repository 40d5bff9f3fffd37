"""Tests for the file ingestion jobs, using the standard library's CSV reader as a reference."""

import csv
import math
import re
from collections import Counter
from contextlib import suppress

import pytest

from shotspark import league, schemas
from shotspark.functions.text import NULL_TOKENS
from shotspark.plans.deliveries import files, publishing, sql, statistics
from shotspark.sources.tables import read_table
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.leagues import read_rows, make_shot_file, write_league


def parse_valid_lines(text, integer_columns):
    """Yield each valid CSV line as a dictionary, omitting null values."""
    lines = csv.reader(
        line for line in re.split(r"\r?\n", text.removeprefix("\ufeff")) if line
    )
    header = next(lines, [])
    for fields in (fields for fields in lines if len(fields) == len(header)):
        row = {
            name: x
            for name, x in zip(header, fields, strict=True)
            if x not in NULL_TOKENS
        }
        numbers = {
            name: row[name].removesuffix(".0")
            for name in integer_columns
            if name in row
        }
        if all(re.fullmatch("-?[0-9]+", number) for number in numbers.values()):
            yield row | {name: int(number) for name, number in numbers.items()}


def test_shot_files_are_parsed_with_per_file_headers(spark, medium_league):
    expected = [
        (file["file_path"], *map(row.get, schemas.SHOT_COUNTS.names))
        for file in read_rows(medium_league, "shot_files")
        if re.fullmatch(r"[^/]*\.csv", file["file_path"])
        for row in parse_valid_lines(
            file["csv_text"], league.ID_COLUMNS + league.COUNT_COLUMNS
        )
    ]
    assert_rows(files.scan_shot_files(spark, medium_league), expected)


@pytest.mark.parametrize("league_dir", ["medium", "awkward"], indirect=True)
def test_player_lookup_deduplicates_by_id_keeping_first_row(spark, league_dir):
    rows = [
        (row["player_id"], row.get("player_name"), file["file_path"])
        for file in sorted(
            read_rows(league_dir, "player_files"), key=lambda f: f["file_path"]
        )
        for row in parse_valid_lines(file["csv_bytes"].decode("latin-1"), ["player_id"])
        if "player_id" in row
    ]
    first_by_id = {row[0]: row for row in reversed(rows)}
    counts = Counter(row[0] for row in rows)
    expected = [(*first_by_id[player_id], count) for player_id, count in counts.items()]
    assert_rows(files.load_player_lookup_files(spark, league_dir), expected)


def test_union_by_name_preserves_unknown_columns(spark, awkward_league, tmp_path):
    files.union_files_by_name(spark, awkward_league, str(tmp_path))
    union_df = spark.read.parquet(str(tmp_path / "stacked"))
    (cells,) = union_df.filter("file_path = '2024-25_po_c.csv'").select("cells").first()
    assert sorted(cells.keys() - set(schemas.SHOT_COUNTS.names)) == [
        "Note",
        "a.b",
        "note",
    ]
    assert (cells["a.b"], cells["game_id"], cells.get("team_id")) == ("x", "7", None)


def test_union_by_name_handles_many_distinct_columns(spark, tmp_path):
    headers = [",".join(f"c{n}_{i}" for i in range(73)) for n in range(137)]
    shot_files = [
        make_shot_file(f"{n}.csv", header, header) for n, header in enumerate(headers)
    ]
    coverage_df = files.union_files_by_name(
        spark, write_league(tmp_path, shot_files=shot_files)
    )
    assert_rows(
        coverage_df.groupBy("files", "non_null", "null_rows").count(),
        [(1, 1, 136, 10_001)],
    )


def read_exports(folder, subfolder):
    """Yield the header and data rows of each CSV export in the subfolder, ordered by path."""
    for file in sorted(
        read_rows(folder, "stat_files"), key=lambda file: file["file_path"]
    ):
        lines = filter(
            None, re.split(r"\r?\n", file["csv_text"].removeprefix("\ufeff"))
        )
        if re.fullmatch(rf"{subfolder}/[^/]*\.csv", file["file_path"]):
            header, *lines = list(csv.reader(lines)) or [[]]
            yield header, lines


def parse_field(text, data_type):
    """Parse a CSV field as the given data type, raising ValueError if it is invalid."""
    if text is None or text in NULL_TOKENS:
        return None
    if data_type == schemas.BIGINT and re.fullmatch(r"-?[0-9]+(\.0)?", text):
        return int(text.removesuffix(".0"))
    is_decimal = re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
    if data_type == schemas.DOUBLE and is_decimal and math.isfinite(float(text)):
        return float(text)
    if data_type != schemas.STRING:
        raise ValueError(text)
    return text


def numbered_rows(table, parsed_files):
    rows = []
    for columns, lines in parsed_files:
        for fields in (fields for fields in lines if len(fields) == len(columns)):
            row = dict(reversed(list(zip(columns, fields, strict=True))))
            with suppress(ValueError):
                values = [
                    parse_field(row.get(f.name), f.dataType)
                    for f in schemas.TABLES[table][1:]
                ]
                rows.append((len(rows), *values))
    assert len(rows) > 100
    return rows


def test_player_seasons_import_maps_display_headers_to_columns(
    spark, medium_league, tmp_path
):
    header_map = {header: name for name, header in league.STAT_HEADERS.items()} | {
        "Tm": "team"
    }

    def map_header(header):
        blank_names = (f"blank_{number}" for number in range(1, len(header) + 1))
        return [
            header_map.get(text) if text.strip(" \xa0") else next(blank_names)
            for text in header
        ]

    parsed_files = [
        (map_header(header), lines)
        for header, lines in read_exports(medium_league, "seasons")
    ]
    statistics.import_player_seasons_csv(spark, medium_league, str(tmp_path))
    imported_df = read_table(spark, str(tmp_path), "player_seasons")
    assert_rows(imported_df, numbered_rows("player_seasons", parsed_files))
    rejected_df = spark.read.parquet(str(tmp_path / "player_seasons_rejected.parquet"))
    assert imported_df.count() + rejected_df.count() == sum(
        len(lines) for _, lines in parsed_files
    )


def test_averages_are_imported_by_position_from_valid_files(
    spark, medium_league, tmp_path
):
    required_headers = {2: "season", 11: "oreb", 12: "dreb", 14: "ast", 19: "pts"}
    exports = list(read_exports(medium_league, "averages"))
    valid_files = [
        (schemas.TABLES["season_averages"].names, lines)
        for header, lines in exports
        if len(header) == 24
        and all(header[i] == name for i, name in required_headers.items())
    ]
    imported_df = statistics.import_season_averages_csv(
        spark, medium_league, str(tmp_path)
    )
    assert_rows(imported_df, numbered_rows("season_averages", valid_files))
    rejected_files_df = spark.read.parquet(
        str(tmp_path / "season_averages_refused.parquet")
    )
    assert rejected_files_df.count() == len(exports) - len(valid_files) > 0


def test_manifest_maps_output_names_to_published_data(spark, awkward_league, tmp_path):
    manifest_df = publishing.publish_cleaned_outputs(
        spark, awkward_league, str(tmp_path)
    )
    assert_same_table(
        manifest_df.drop("location"), run_sql(sql.PUBLISHED_COUNTS, awkward_league)
    )
    entries = sorted(manifest_df.collect(), key=lambda entry: entry.row_count)
    assert (
        len({entry.location for entry in entries}) == len(entries)
        and not entries[0].row_count
    )
    for entry in (entries[0], entries[-1]):
        published_df = publishing.read_published(
            spark, str(tmp_path), entry.output_name
        )
        assert published_df.count() == entry.row_count
        assert "Game ID" in spark.read.csv(entry.location, header=True).columns
