"""Test that partitioned table writes do not buffer a task's rows in memory."""

from shotspark.catalog import discover_jobs
from shotspark.storage import write_table
from tests.comparing import assert_rows
from tests.leagues import SOURCE_FILES, bucket, write_league
from tests.task_metrics import recorded_tasks


def test_writing_season_partitions_does_not_sort(spark, tmp_path):
    rows = [bucket(i, source_file=name) for i, name in enumerate(SOURCE_FILES * 3)]
    input_dir = write_league(tmp_path / "league", shot_buckets=rows)
    with recorded_tasks(spark, tmp_path) as tasks:
        stored = discover_jobs()["overwrite_delivered_seasons"](spark, input_dir)
    assert max(task.memory for task in tasks if task.rows_written) == 0
    assert_rows(stored.select("source_file"), [(row["source_file"],) for row in rows])


def test_writes_all_rows_when_partitions_exceed_open_file_limit(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr("shotspark.settings.OPEN_FILES", 2)
    df = spark.range(0, 50, 1, 1).selectExpr("id", "id % 5 AS part")
    assert_rows(
        write_table(df, str(tmp_path), ["part"]), [(i, i % 5) for i in range(50)]
    )


def test_quarantining_invalid_rows_does_not_sort(spark, tmp_path):
    rows = [bucket(i, period=i % 2 or None) for i in range(20)]
    input_dir = write_league(tmp_path / "league", shot_buckets=rows)
    with recorded_tasks(spark, tmp_path) as tasks:
        violations = discover_jobs()["validate_shot_buckets"](spark, input_dir)
    assert sum(task.rows_written for task in tasks) == len(rows)
    assert max(task.memory for task in tasks) == 0
    assert_rows(violations, [(i, "period", "missing", None) for i in range(0, 20, 2)])
