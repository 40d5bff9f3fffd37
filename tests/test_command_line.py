"""Test CSV import and job execution from the command line, using synthetic input files."""

import re
from pathlib import Path

import pytest

from shotspark.catalog import discover_jobs, build_job_kwargs, get_job_options
from shotspark.cli import main
from shotspark.plans.deliveries.importing import import_csv
from tests.comparing import assert_rows
from tests.leagues import HEADER, make_csv_line


def test_lists_all_jobs_with_full_sentence_descriptions(capsys):
    main(["list"])
    lines = [
        line
        for line in capsys.readouterr().out.splitlines()
        if not line.startswith(" ")
    ]
    assert [line.split()[0] for line in lines] == list(discover_jobs())
    assert all(line.endswith(".") for line in lines)


def test_all_jobs_are_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(re.findall(r"\[`(\w+)`\]", guide)) == set(discover_jobs())


@pytest.mark.parametrize(
    "mistake", ["--save=csv", "--set=typo=1", "--set=standardized=no"]
)
def test_rejects_invalid_arguments_before_spark_starts(mistake):
    with pytest.raises(SystemExit):
        main(["run", "season_segments", "--input", "anywhere", mistake])


@pytest.mark.parametrize(("text", "names"), [("g,pts", ("g", "pts")), ("", ())])
def test_parses_comma_separated_list_option(text, names):
    job = discover_jobs()["player_archetypes"]
    assert get_job_options(job)["drop"].startswith("mp,fg,")
    assert build_job_kwargs(job, {"drop": text})["drop"] == names


def test_passes_options_to_job(spark, awkward_league, tmp_path):
    io_args = ["--input", awkward_league, "--output", str(tmp_path), "--save", "csv"]
    main(
        [
            "run",
            "segment_profiles",
            *io_args,
            "--set=segments=3",
            "--set=standardized=True",
        ]
    )
    saved_df = spark.read.csv(
        str(tmp_path / "results" / "segment_profiles"), header=True
    )
    assert_rows(saved_df.select("cluster"), ["0", "1", "2"])


def test_csv_import_to_shot_log_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "2023-24_po_x.csv").write_text(
        f"{HEADER}\n{make_csv_line(fg3m=1, fg3a=1)}\n"
    )
    (tmp_path / "teams.csv").write_text("team_id,team_name\n1,Owls\n1,Former Owls\n")
    (tmp_path / "players.csv").write_bytes(b"Name,player_id\nJos\xe9,1.0\nJose,1\n")
    input_args = ["--input", str(tmp_path / "tables")]
    main(["import", "shot_buckets", str(tmp_path / "raw"), *input_args])
    main(["import", "teams", str(tmp_path / "teams.csv"), *input_args])
    csv_args = ["--encoding", "ISO-8859-1", "--header", "player_name", "Name"]
    main(["import", "players", str(tmp_path / "players.csv"), *input_args, *csv_args])

    main(
        [
            "run",
            "shot_log",
            *input_args,
            "--output",
            str(tmp_path / "out"),
            "--save",
            "parquet",
        ]
    )
    assert "José" in capsys.readouterr().out
    assert (tmp_path / "out" / "shots" / "year=2024" / "season_type=Playoffs").is_dir()
    saved_df = spark.read.parquet(str(tmp_path / "out" / "results" / "shot_log"))
    expected = [(1, "Owls", "José", "Make"), (1, "Owls", "José", "Miss")]
    assert_rows(saved_df.select("row_id", "team", "player", "result"), expected)


def test_import_maps_display_headers_to_stat_columns(spark, tmp_path, caplog):
    source = tmp_path / "stats.csv"
    source.write_text(
        "Player,Age, ,FG%, ,WS/48\nAnn,25.0,,.5,,NA\nBo,30,,high,,1\nCy,,,,,-1e-1\n"
    )
    imported_df = import_csv(spark, str(source), str(tmp_path), "player_seasons")
    expected = [(1, "Ann", 25, 0.5, None), (2, "Cy", None, None, -0.1)]
    assert_rows(
        imported_df.select("row_id", "player", "age", "fg_pct", "ws_per_48"), expected
    )
    rejected_df = spark.read.parquet(str(tmp_path / "player_seasons_rejected.parquet"))
    assert_rows(rejected_df, [("stats.csv", "Bo,30,,high,,1", "bad_number")])
    assert "VORP" in caplog.text


def test_import_infers_schema_for_undeclared_table(spark, tmp_path):
    (tmp_path / "a.csv").write_text("n,x.y,blank\n1,2,\n")
    (tmp_path / "b.csv").write_text("n,x.y,blank,word\nNA,2.5,,7a\n")
    imported_df = import_csv(spark, str(tmp_path), str(tmp_path / "tables"), "other")
    expected_dtypes = [
        ("n", "bigint"),
        ("x.y", "double"),
        ("blank", "string"),
        ("word", "string"),
    ]
    assert imported_df.dtypes == expected_dtypes
    assert_rows(imported_df, [(1, 2.0, None, None), (None, 2.5, None, "7a")])
