"""Tests that a large shot log is exploded and written in the same tasks, without a shuffle."""

from shotspark.plans.shots import cleaning, sql
from shotspark.sources.csv_table import MAX_UNCOMPRESSED_BYTES_KEY
from tests.comparing import assert_same_table, run_sql
from tests.leagues import SOURCE_FILES, bucket, write_league
from tests.task_metrics import recorded_tasks


def test_large_shot_log_is_written_without_shuffle(spark, configured, tmp_path):
    rows = [
        bucket(i, source_file=name, fg3a=20) for i, name in enumerate(SOURCE_FILES * 5)
    ]
    league_dir = write_league(tmp_path / "league", shot_buckets=rows)
    with configured({MAX_UNCOMPRESSED_BYTES_KEY: "0"}), recorded_tasks(
        spark, tmp_path
    ) as tasks:
        shots_df = cleaning.shot_log(spark, league_dir, str(tmp_path / "out"))
    assert sum(task.rows_written for task in tasks) == 21 * len(rows)
    assert sum(task.rows_shuffled for task in tasks) == 0
    assert_same_table(shots_df, run_sql(sql.SHOT_LOG, league_dir))
