"""Test that job results are independent of the Spark session configuration."""

import pytest

from shotspark.catalog import discover_jobs
from tests.comparing import assert_same_table, run_sql, get_reference_sql


def assert_matches_reference_sql(spark, job_name, folder):
    assert_same_table(
        discover_jobs()[job_name](spark, folder),
        run_sql(get_reference_sql(job_name), folder),
    )


@pytest.mark.parametrize(
    "name",
    [
        "clean_raw_folder",
        "lookup_name_conflicts",
        "respelled_season_names",
        "scaled_box_stats",
        "shot_model_matrix",
        "shot_sequence_numbers",
        "shots_with_positions",
        "stream_merged_shots",
        "upsert_delivered_games",
    ],
)
def test_matches_reference_without_broadcast_joins(
    spark, name, awkward_league, without_broadcasts
):
    assert_matches_reference_sql(spark, name, awkward_league)


def test_matches_reference_in_another_time_zone(spark, awkward_league, configured):
    with configured({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert_matches_reference_sql(spark, "stream_weekly_make_rates", awkward_league)


def test_matches_reference_without_ansi_mode(spark, awkward_league, configured):
    with configured({"spark.sql.ansi.enabled": "false"}):
        assert_matches_reference_sql(spark, "rejected_shot_lines", awkward_league)


def test_small_aggregation_limits_state_store_partitions(
    spark, awkward_league, configured, tmp_path
):
    with configured({"spark.sql.shuffle.partitions": "5000"}):
        discover_jobs()["stream_feature_moments"](spark, awkward_league, str(tmp_path))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
    assert len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))) == 4
