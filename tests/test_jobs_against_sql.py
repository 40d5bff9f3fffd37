"""Tests that jobs match their reference SQL, where available, and that all handle empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shotspark.catalog import discover_jobs
from tests.comparing import assert_same_table, run_sql, get_reference_sql

JOBS = discover_jobs()
JOBS_WITH_REFERENCE_SQL = [name for name in JOBS if get_reference_sql(name)]

# Expected row counts on empty input for jobs without reference SQL. Unlisted jobs return no rows.
FIXED_ROW_COUNTS = {
    "full_study_run": 7,
    "prune_correlated_features": 41,
    "shot_feature_importance": 11,
    "shot_model_confusion": 4,
    "shot_model_report": 5,
    "shot_model_with_archetypes": 2,
    "tune_shot_model": 13,
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Submit the jobs for this module's selected tests to a thread pool and yield a result getter."""

    def run_job(name, folder):
        return JOBS[name](spark, folder).toArrow()

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            name, league = (item.callspec.params[key] for key in ("name", "league_dir"))
            folder = request.getfixturevalue(f"{league}_league")
            futures[name, folder] = pool.submit(run_job, name, folder)
    yield lambda name, folder: futures.pop((name, folder)).result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "league_dir", ["medium", "awkward", "lone", "empty"], indirect=True
)
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_sql(results, name, league_dir):
    assert_same_table(
        results(name, league_dir), run_sql(get_reference_sql(name), league_dir)
    )


@pytest.mark.parametrize("league_dir", ["empty"], indirect=True)
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITH_REFERENCE_SQL]
)
def test_job_without_reference_sql_handles_empty_tables(results, name, league_dir):
    assert results(name, league_dir).num_rows == FIXED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("league_dir", ["lone"], indirect=True)
@pytest.mark.parametrize(
    ("name", "column", "values"),
    [
        ("archetype_elbow_curve", "wcss", {0}),
        ("pca_scores", "pc7", {0}),
        ("pca_spectrum", "component", set()),
        ("player_archetypes", "cluster", {1}),
        ("season_segments", "cluster", {0}),
        ("season_silhouette_scores", "silhouette", {0}),
        ("shot_feature_importance", "importance", {0}),
        ("shot_model_with_archetypes", "accuracy", {1}),
        ("ward_exact_cut", "cluster_of_5", {1, 2}),
    ],
)
def test_fit_handles_zero_variance_data(results, name, column, values, league_dir):
    assert set(results(name, league_dir)[column].to_pylist()) == values
