"""Test job output files, idempotent reruns and recovery after a restart."""

import csv
import os
import random
import shutil

import pyarrow.parquet as pq
import pytest

from shotspark.catalog import discover_jobs
from shotspark.plans import study
from shotspark.plans.deliveries import files, loading
from shotspark.plans.deliveries import sql as deliveries_sql
from shotspark.plans.model.sql import SHOT_MODEL_MATRIX
from shotspark.plans.names.recovery import recover_player_names
from shotspark.plans.seasons.sql import ELIGIBLE_PLAYER_SEASONS
from shotspark.plans.shots import quality
from shotspark.plans.shots import sql as shots_sql
from shotspark.plans.stages import input_fingerprint, run_stage
from shotspark.sources.keyed_table import KeyedTable
from shotspark.streaming.shots import stream_corrected_game_totals, stream_shot_files
from tests import brute_force
from tests.comparing import assert_rows, assert_same_table, run_sql
from tests.leagues import (
    HEADER,
    to_arrow_table,
    make_edge_case_tables,
    bucket,
    make_csv_line,
    write_league,
)

COLUMN_NAMES = ["Team", "Opponent", "Player", "Player ID", "Game ID", "Quarter"]


def read_csv_rows(folder):
    rows = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows.extend(csv.DictReader(csv_file))
    return rows


def assert_sorted(rows, *columns):
    keys = [
        [int(row[name]) if row[name] else float("inf") for name in columns]
        for row in rows
    ]
    assert len(keys) > 1 and keys == sorted(keys)


def list_data_files(folder):
    return set(folder.rglob("part-*"))


def test_cleaning_writes_sorted_tables_and_is_idempotent(
    spark, awkward_league, tmp_path
):
    loading.clean_raw_folder(spark, awkward_league, str(tmp_path))
    season = "year=2024/season_type=Reg Season"
    quarters, shots = (
        read_csv_rows(tmp_path / table / season) for table in ("quarters", "shots")
    )
    merged = read_csv_rows(tmp_path / "merged" / "season_type=Reg Season")
    assert list(quarters[0])[:7] == [*COLUMN_NAMES, "Under 10 ft 2 Pt Makes"]
    assert (
        list(shots[0])[-2:] == ["Attempt Type", "Result"]
        and "3 Pt Makes" not in shots[0]
    )
    assert list(merged[0])[:7] == ["Year", *COLUMN_NAMES]
    assert_sorted(quarters, "Game ID", "Quarter")
    assert_sorted(merged, "Game ID", "Quarter", "Player ID")
    assert list((tmp_path / "shots").glob("*/season_type=Unknown"))
    assert not (tmp_path / "merged" / "season_type=Unknown").exists()

    rerun = loading.clean_raw_folder(spark, awkward_league, str(tmp_path))
    assert_same_table(rerun, run_sql(deliveries_sql.CLEAN_RAW_FOLDER, awkward_league))
    rejected = spark.read.parquet(str(tmp_path / "rejected"))
    assert_same_table(
        rejected, run_sql(deliveries_sql.REJECTED_SHOT_LINES, awkward_league)
    )


def test_ingests_raw_files_from_plain_directory(spark, tmp_path):
    (tmp_path / "shot_files").mkdir()
    (tmp_path / "shot_files" / "a_po_.csv").write_text(
        f"{HEADER}\n{make_csv_line()}\ncut\n"
    )
    write_league(tmp_path)
    assert_rows(
        files.rejected_shot_lines(spark, tmp_path),
        [("a_po_.csv", "cut", "field_count")],
    )
    games = loading.upsert_delivered_games(spark, tmp_path)
    assert_rows(games.select("origin", "source_file"), [("delivered", "a_po_.csv")])

    stream_shot_files(spark, tmp_path, tmp_path / "out")
    new_files = {
        "b c.csv": HEADER,
        "_x.csv": f"{HEADER}\ncut",
        ".empty.csv": "",
        "notes.txt": HEADER,
    }
    for name, content in new_files.items():
        (tmp_path / "shot_files" / name).write_text(content)
    expected = [
        ("a_po_.csv", None, "Playoffs", 1, 1, 1),
        ("b c.csv", None, "Unknown", 0, 0, 0),
    ]
    expected += [
        ("_x.csv", None, "Unknown", 0, 1, 0),
        (".empty.csv", None, "Unknown", 0, 0, 0),
    ]
    assert_rows(stream_shot_files(spark, tmp_path, tmp_path / "out"), expected)
    routes = files.route_source_files(spark, tmp_path).select("file_path", "is_read")
    assert_rows(
        routes, [(name, name != "notes.txt") for name in ("a_po_.csv", *new_files)]
    )


def test_player_files_are_read_regardless_of_file_name(spark, awkward_league):
    expected = [
        (1, "José\x85", "B.txt", 2),
        (2, "René, Jr.", "b.csv", 2),
        (3, None, "B.txt", 3),
        (6, None, "_old/.c", 1),
    ]
    assert_rows(files.load_player_lookup_files(spark, awkward_league), expected)


def test_validation_labels_every_row_valid_or_invalid(spark, awkward_league, tmp_path):
    violations = quality.validate_shot_buckets(spark, awkward_league, str(tmp_path))
    invalid_ids = {row.row_id for row in violations.collect()}
    ids = [row["row_id"] for row in make_edge_case_tables()["shot_buckets"]]
    stored = spark.read.parquet(str(tmp_path / "validated")).select("row_id", "quality")
    assert_rows(
        stored, [(key, "flawed" if key in invalid_ids else "sound") for key in ids]
    )


@pytest.mark.parametrize(
    ("name", "untouched"),
    [
        ("overwrite_delivered_seasons", "seasons/year=2023"),
        ("upsert_delivered_games", "games/0000000001-since-1"),
    ],
)
def test_load_is_idempotent(spark, awkward_league, tmp_path, name, untouched):
    job = getattr(loading, name)
    job(spark, awkward_league, str(tmp_path))
    files_before = list_data_files(tmp_path / untouched)
    expected = run_sql(getattr(deliveries_sql, name.upper()), awkward_league)
    assert_same_table(job(spark, awkward_league, str(tmp_path)), expected)
    assert files_before and list_data_files(tmp_path / untouched) == files_before


def test_stage_reruns_only_if_incomplete_or_upstream_changed(spark, tmp_path):
    calls = []

    def run(upstream_runs, action=lambda: calls.append(1)):
        return run_stage(spark, str(tmp_path), action, upstream_runs)

    first_run = run(["a"])
    assert (run(["a"]), len(calls)) == (first_run, 1)
    with pytest.raises(ZeroDivisionError):
        run(["b"], lambda: 1 / 0)
    assert run(["a"]) != first_run and len(calls) == 2


def test_input_fingerprint_changes_only_when_files_change(spark, tmp_path):
    def get_fingerprint():
        return input_fingerprint(spark.read.parquet(f"{tmp_path}/teams.parquet"))

    write_league(tmp_path, teams=[{"line_no": 1}])
    first = get_fingerprint()
    second = get_fingerprint()
    write_league(tmp_path, teams=[{"line_no": 2}])
    assert first == second != get_fingerprint()


def test_interrupted_study_resumes_from_failed_stage(
    spark, awkward_league, tmp_path, monkeypatch
):
    def fail_after_partial_write(matrix, folder):
        matrix.limit(1).write.parquet(f"{folder}/predictions")
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(study, "write_evaluation", fail_after_partial_write)
        study.full_study_run(spark, awkward_league, str(tmp_path))
    completed_files = list_data_files(tmp_path) - list_data_files(tmp_path / "model")

    def count_rows(query):
        return run_sql(query, awkward_league).num_rows

    expected = {
        "quarter_table": count_rows(shots_sql.QUARTER_TABLE),
        "shot_log": count_rows(shots_sql.SHOT_LOG),
        "merged_shots": count_rows(shots_sql.MERGED_SHOTS),
        "recover_player_names": recover_player_names(spark, awkward_league).count(),
        "season_segments": len(brute_force.read_valid_averages(awkward_league)),
        "player_archetypes": count_rows(ELIGIBLE_PLAYER_SEASONS),
        "shot_outcome_model": -(-count_rows(SHOT_MODEL_MATRIX) // 5),
    }
    assert_rows(
        study.full_study_run(spark, awkward_league, str(tmp_path)), expected.items()
    )
    assert list_data_files(tmp_path) > completed_files


STREAM_INPUT_TABLES = {
    "stream_assign_segments": "season_averages",
    "stream_corrected_game_totals": "shot_buckets",
    "stream_feature_moments": "player_seasons",
    "stream_latest_page_names": "player_pages",
    "stream_merged_shots": "shot_buckets",
    "stream_missing_name_ids": "shot_buckets",
    "stream_score_shots": "shot_buckets",
    "stream_shot_files": "shot_files",
    "stream_weekly_make_rates": "shot_buckets",
}


@pytest.mark.parametrize(("name", "table"), STREAM_INPUT_TABLES.items())
def test_stream_output_is_unaffected_by_arrival_order_and_replays(
    spark, tmp_path, name, table
):
    job = discover_jobs()[name]
    tables = make_edge_case_tables()
    input_dir = write_league(tmp_path / "in", **tables)
    output_dir = tmp_path / "out"
    source_dir = tmp_path / "in" / f"{table}.parquet"
    source_dir.unlink()
    source_dir.mkdir()
    rows = random.Random(1).sample(tables[table], len(tables[table]))
    for batch_id in range(2):
        pq.write_table(
            to_arrow_table(table, rows[batch_id::2]), source_dir / f"{batch_id}.parquet"
        )
        # Backdate the second file so that its modification time is years before the first's.
        os.utime(source_dir / f"{batch_id}.parquet", (0, 10**9 // (1 + batch_id)))
        job(spark, input_dir, str(output_dir))

    # Simulate a crash after the last micro-batch wrote its outputs but before it was committed.
    (commits_dir,) = output_dir.glob("*/checkpoint/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()
    resumed = job(spark, input_dir, str(output_dir))

    # Compare with one uninterrupted run over all rows, reusing the saved model if there is one.
    for marker in output_dir.glob("*/*/_RUN"):
        shutil.copytree(
            marker.parent, tmp_path / "whole" / marker.parent.relative_to(output_dir)
        )
    expected = job(spark, input_dir, str(tmp_path / "whole")).toArrow()
    assert expected.num_rows
    assert_same_table(resumed, expected)
    if name == "stream_shot_files":
        accepted = spark.read.parquet(str(output_dir / "loaded_files" / "accepted"))
        assert accepted.count() == sum(expected["accepted_rows"].to_pylist())


def test_corrections_prune_partitions_and_leave_no_temp_files(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "shot_buckets.parquet"
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    source_dir.mkdir()

    def ingest(*rows):
        pq.write_table(
            to_arrow_table("shot_buckets", rows),
            source_dir / f"{rows[0]['row_id']}.parquet",
        )
        return stream_corrected_game_totals(spark, str(tmp_path), str(tmp_path / "out"))

    ingest(bucket(1, game_id=5), bucket(2, game_id=50_000))
    # Corrupt the other game's partition so that any attempt to read it fails.
    (other_game_file,) = (tmp_path / "out").glob(
        "game_totals/buckets/*/game_range=48/part-*"
    )
    other_game_file.write_bytes(b"not Parquet")
    files_before = set(os.listdir(checkpoint_dir))
    original_read = KeyedTable.read
    with monkeypatch.context() as patch:
        patch.setattr(
            KeyedTable,
            "read",
            lambda table, *keys: original_read(table, *keys) if keys else None,
        )
        ingest(bucket(3, game_id=5, u10_ft_fg2a=2))
    assert set(os.listdir(checkpoint_dir)) == files_before
    totals = ingest(bucket(4, game_id=5, u10_ft_fg2a=7))
    assert_rows(
        totals.select("game_id", "buckets", "shots"), [(5, 1, 7), (50_000, 1, 1)]
    )
