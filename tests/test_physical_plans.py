"""Test physical plan properties that matter at scale but do not show in results on small data."""

import re

import pytest

from shotspark.catalog import discover_jobs
from shotspark.operators.expand import ROWS_PER_SLICE
from shotspark.plans.shots.counts import expand_shots, read_buckets
from shotspark.sources.csv_table import CsvTable
from tests.comparing import get_physical_plan

COUNT_REPORTS = [
    "approx_season_coverage",
    "baseline_confusion_matrix",
    "label_recode_census",
    "make_rate_by_context",
    "missing_name_ids",
    "opponent_shots_allowed",
    "player_shot_profiles",
    "playoff_shooting_change",
    "position_shot_mix",
    "reconcile_shot_counts",
    "unmatched_lookup_ids",
]


@pytest.fixture(autouse=True)
def whole_plans(configured):
    conf_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    with configured(dict.fromkeys(conf_keys, "5000")):
        yield


@pytest.mark.parametrize("name", COUNT_REPORTS)
def test_reports_scan_counts_once_without_exploding(spark, small_league, name):
    plan = get_physical_plan(discover_jobs()[name](spark, small_league))
    assert plan.count("shot_buckets.parquet") == 1
    assert not re.search(r"sequence\(|Python|Cartesian|NestedLoop|received_at", plan)


def test_expansion_shuffles_only_large_counts(spark, small_league):
    plan = get_physical_plan(expand_shots(read_buckets(spark, small_league)))
    _, below_exchange = plan.split("Exchange")
    assert f"GreaterThan(fg3a,{ROWS_PER_SLICE})" in below_exchange


@pytest.mark.parametrize("name", ["extract_page_names", "fetch_retry_outcomes"])
def test_pages_are_scanned_once(spark, small_league, name):
    assert (
        get_physical_plan(discover_jobs()[name](spark, small_league)).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_attempts_are_limited_before_shuffle(spark, small_league):
    plan = get_physical_plan(
        discover_jobs()["fetch_retry_outcomes"](spark, small_league)
    )
    assert re.search(r"WindowGroupLimit .* 3, Partial", plan)


def test_files_are_parsed_without_shuffle_after_read(spark, small_league):
    plan = get_physical_plan(discover_jobs()["scan_shot_files"](spark, small_league))
    above_read, _ = plan.split("MapInArrow")
    assert "Exchange" not in above_read


def test_shot_log_joins_names_before_exploding_and_is_parsed_once(
    spark, small_league, monkeypatch
):
    plans, original_save = [], CsvTable._save
    monkeypatch.setattr(
        CsvTable,
        "_save",
        lambda *a: plans.append(get_physical_plan(a[1])) or original_save(*a),
    )
    discover_jobs()["merged_shots"](spark, small_league)
    log_plan, merged_plan = plans
    assert (
        "Join" in log_plan
        and "Join" not in log_plan.partition("sequence(")[0]
        and "REBALANCE" in log_plan
    )
    # A global sort evaluates its child plan twice, so that plan must not parse the CSV shot log.
    assert "rangepartitioning" in merged_plan and "FileScan csv" not in merged_plan
