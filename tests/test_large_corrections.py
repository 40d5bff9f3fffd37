"""Tests that selecting the latest row per bucket scales with more tasks rather than larger ones."""

import pyarrow.parquet as pq
import pytest

from shotspark.catalog import discover_jobs
from tests.comparing import assert_same_table, run_sql, get_reference_sql
from tests.leagues import to_arrow_table, bucket, write_league
from tests.task_metrics import recorded_tasks

FEW_TASKS_CONF = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.mark.parametrize("name", ["stream_corrected_game_totals", "latest_bucket_rows"])
def test_backlog_deduplication_is_spread_across_tasks(
    spark, configured, monkeypatch, tmp_path, name
):
    rows = [bucket(i, game_id=i // 2 * 16, player_id=i % 7 // 6) for i in range(4_000)]
    league_dir = write_league(tmp_path / "league")
    path = tmp_path / "league" / "shot_buckets.parquet"
    pq.write_table(to_arrow_table("shot_buckets", rows), path, row_group_size=250)
    monkeypatch.setattr("shotspark.settings.SPLIT_BYTES", path.stat().st_size // 12)
    with configured(FEW_TASKS_CONF), recorded_tasks(spark, tmp_path) as tasks:
        result_df = discover_jobs()[name](spark, league_dir)
    assert max(task.rows_read for task in tasks) < len(rows) / 3
    assert_same_table(result_df, run_sql(get_reference_sql(name), league_dir))
