"""Tests for multiline CSV records and for remote file systems accessible only through Spark."""

import csv
import io
import random
import shutil
from pathlib import Path

import pytest

from shotspark.plans.deliveries import files as deliveries
from shotspark.plans.deliveries.importing import import_csv
from shotspark.schemas import BIGINT, STRING, struct
from shotspark.sources.csv_lines import CsvFiles
from shotspark.sources.csv_records import parse_records
from shotspark.sources.raw_files import list_files, unpack_files
from shotspark.sources.tables import read_table
from tests.comparing import assert_rows
from tests.leagues import HEADER, make_csv_line

SCHEMA = struct(id=BIGINT, note=STRING)
FIELD_FRAGMENTS = ['""', ",", "\n", "\n", "\r\n", "é", "a"]
REJECTED_RECORD = ("field_count", None, None)


def generate_csv_text(seed):
    """Generate random CSV text with a two-line header, multiline records and blank lines."""
    rng = random.Random(seed)
    lines = ["", 'id,"two\nlines",note']
    for record_id in range(25):
        note = "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([1, 5, 60])))
        variants = [f'{record_id},x,"{note}"', f"{record_id},x,y", f'"{note}"', ""]
        lines += rng.choices(variants, [5, 1, 1, 1])
    terminated_lines = "".join(line + rng.choice(["\n", "\r\n"]) for line in lines)
    return "\ufeff" * (seed % 2) + terminated_lines + "9,x,z"


def parse_with_csv_module(path, text):
    reader = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline="\n"))
    records, last_line = [], 0
    for fields in reader:
        first_line, last_line = last_line + 1, reader.line_num
        records += [(first_line, last_line, fields)] * bool(fields)
    return [
        (
            path,
            first_line,
            last_line,
            *(
                (None, int(fields[0]), fields[2])
                if len(fields) == 3
                else REJECTED_RECORD
            ),
        )
        for first_line, last_line, fields in records[1:]
    ]


@pytest.mark.parametrize(
    ("split_bytes", "place"),
    [(1, "local"), (37, "local"), (37, "remote"), (10**9, "local"), (10**9, "packed")],
)
def test_multiline_parsing_is_independent_of_split_size(
    spark, tmp_path, remote_folder, split_bytes, place
):
    text_by_path = {f"{seed}.csv": generate_csv_text(seed) for seed in range(4)}
    text_by_path |= {"empty.csv": "", "header.csv": 'id,"two\nlines",note'}
    for path, text in text_by_path.items():
        (tmp_path / path).write_bytes(text.encode())
    if place == "packed":
        packed_df = spark.createDataFrame(
            text_by_path.items(), "file_path string, csv_text string"
        )
        files = CsvFiles(packed_df, multiline=True)
    else:
        folder = remote_folder if place == "remote" else str(tmp_path)
        files = CsvFiles.in_folder(
            spark, folder, split_bytes=split_bytes, multiline=True
        )

    expected = [
        record
        for file in text_by_path.items()
        for record in parse_with_csv_module(*file)
    ]
    assert_rows(parse_records(files, SCHEMA).drop("line_key", "raw_line"), expected)
    assert_rows(files.headers().select("header"), [(["id", "two\nlines", "note"],)] * 5)


def test_accepted_and_rejected_multiline_records_are_written_separately(
    spark, tmp_path
):
    valid = make_csv_line(shot_clock='"4-0,\r\n\nLate"')
    invalid = make_csv_line(period='"1\n"')
    packed_files = [
        ("a.csv", f"{HEADER}\n{valid}\n{invalid}\r\n{make_csv_line()}"),
        ("a.txt", "x\n1"),
    ]
    packed_files = spark.createDataFrame(
        packed_files, "file_path string, csv_text string"
    )
    records_df = deliveries.load_multiline_delivery(packed_files, str(tmp_path))
    assert_rows(
        records_df.select("first_line", "last_line", "reason", "team_id", "shot_clock"),
        [
            (2, 4, None, 1, "4-0,\r\n\nLate"),
            (5, 6, "bad_integer", None, None),
            (7, 7, None, 1, "4-0 Very Late"),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "rejected"))
    assert_rows(rejected_df, [("a.csv", 5, 6, invalid, "bad_integer")])
    assert spark.read.parquet(str(tmp_path / "accepted")).count() == 2


def test_import_csv_parses_quoted_line_breaks_in_multiline_mode(spark, tmp_path):
    (tmp_path / "teams.csv").write_text('team_id,team_name\n1,"Night\nOwls"\n2,Bats\n')
    teams_df = import_csv(
        spark, str(tmp_path / "teams.csv"), str(tmp_path), "teams", multiline=True
    )
    assert_rows(teams_df, [(1, 1, "Night\nOwls"), (2, 2, "Bats")])


def test_remote_listing_and_splitting_match_local(spark, tmp_path, remote_folder):
    for path in ("_a.csv", ".b", "c +%20é.csv", "deep/er/[d]*.csv"):
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        lines = "".join(f"{record_id},x\n" for record_id in range(20))
        (tmp_path / path).write_text(f"\ufeff\r\n\nid,note\n{lines}7")
    (tmp_path / "empty").touch()

    def list_and_parse(folder):
        listing_df = list_files(spark, folder).selectExpr(
            "file_path", "bytes", "bigint(modified_at)"
        )
        return listing_df, parse_records(
            CsvFiles.in_folder(spark, folder, split_bytes=7), SCHEMA
        )

    for remote_df, local_df in zip(
        list_and_parse(remote_folder), list_and_parse(str(tmp_path)), strict=True
    ):
        assert_rows(remote_df, local_df.collect())
    assert_rows(
        list_files(spark, f"{remote_folder}/_a.csv").select("file_path"), [("_a.csv",)]
    )


def test_ingestion_jobs_run_on_remote_storage(
    spark, awkward_league, tmp_path, remote_folder
):
    for name in ("teams", "players"):
        shutil.copy(Path(awkward_league) / f"{name}.parquet", tmp_path)
    for name, content_col in {
        "shot_files": "csv_text",
        "player_files": "csv_bytes",
    }.items():
        unpack_files(
            read_table(spark, awkward_league, name),
            content_col,
            f"{remote_folder}/{name}",
        )
    for job in (
        deliveries.scan_shot_files,
        deliveries.route_source_files,
        deliveries.load_player_lookup_files,
    ):
        assert_rows(job(spark, remote_folder), job(spark, awkward_league).collect())
