"""Test name recovery against a plain Python reference implementation. All pages are synthetic."""

import os
import signal
import subprocess
import sys
import time
from pathlib import Path

import pytest
import requests
from py4j.protocol import Py4JJavaError

from shotspark.operators.retries import RetryPolicy
from shotspark.plans.names import crawling, recovery, sql, updates
from shotspark.plans.shots.sql import FIRST_PLAYER_ROWS, SHOT_CTES
from shotspark.sources.journal import Journal, open_journal
from shotspark.sources.ledger import CrawlStopped
from shotspark.sources.pages import LivePages, http_get, open_page_ledger
from shotspark.streaming.names import stream_latest_page_names
from tests import brute_force, crawler
from tests.comparing import assert_rows, run_sql
from tests.leagues import bucket, make_profile_page, read_rows, write_league

parametrize_leagues = pytest.mark.parametrize(
    "league_dir", ["medium", "awkward"], indirect=True
)


def get_missing_name_ids(folder):
    return run_sql(sql.MISSING_NAME_IDS, folder)["player_id"].to_pylist()


def expected_lookups(folder, **policy):
    return brute_force.replay_lookups(read_rows(folder, "player_pages"), **policy)


def recovered(folder):
    missing_ids = get_missing_name_ids(folder)
    names = {key: outcome["name"] for key, outcome in expected_lookups(folder).items()}
    return {
        key: name
        for key, name in names.items()
        if key in missing_ids and name is not None
    }


@parametrize_leagues
def test_extracted_names_match_html_parser(spark, league_dir):
    expected = {
        (
            page["fetch_id"],
            page["player_id"],
            *brute_force.parse_player_name(page["html"]),
        )
        for page in read_rows(league_dir, "player_pages")
        if page["status"] == 200
    }
    assert_rows(recovery.extract_page_names(spark, league_dir), expected)


@parametrize_leagues
@pytest.mark.parametrize(("attempts", "wait"), [(3, 2), (4, 5)])
def test_retry_outcomes(spark, league_dir, attempts, wait):
    expected = [
        (
            key,
            last["attempts"],
            last["fetch_id"],
            last["name"] is not None,
            last["waited"],
        )
        for key, last in expected_lookups(
            league_dir, attempts=attempts, first_wait=wait
        ).items()
    ]
    outcomes = recovery.fetch_retry_outcomes(
        spark, league_dir, RetryPolicy(attempts, wait)
    )
    assert_rows(outcomes, expected)


@parametrize_leagues
def test_every_missing_name_is_recovered_or_reported(spark, league_dir, tmp_path):
    names = recovered(league_dir)
    outcomes = expected_lookups(league_dir)
    result = recovery.recover_player_names(spark, league_dir, str(tmp_path))
    assert_rows(result, [(name, key) for key, name in names.items()])

    reasons = {None: "request_failed", 200: "no_name"}
    failed = [
        (
            (
                key,
                outcomes[key]["attempts"],
                reasons.get(outcomes[key]["status"], "bad_status"),
            )
            if key in outcomes
            else (key, 0, "no_response")
        )
        for key in get_missing_name_ids(league_dir)
        if key not in names
    ]
    assert names and failed
    assert_rows(recovery.unresolved_player_ids(spark, league_dir), failed)
    assert_rows(spark.read.parquet(str(tmp_path / "names" / "failed")), failed)
    summary = spark.read.parquet(str(tmp_path / "names" / "summary"))
    assert_rows(summary, [(len(names) + len(failed), len(failed))])


def test_empty_lookup_preserves_schema(spark, empty_league, tmp_path):
    recovery.recover_player_names(spark, empty_league, str(tmp_path))
    stored = spark.read.parquet(str(tmp_path / "names" / "recovered"))
    assert stored.dtypes == [("player_name", "string"), ("player_id", "bigint")]


@parametrize_leagues
def test_lookup_upsert_is_idempotent(spark, league_dir, tmp_path):
    lookup_rows = run_sql(FIRST_PLAYER_ROWS, league_dir).to_pylist()
    rows = {row["player_id"]: (row["player_name"], "lookup") for row in lookup_rows}
    rows |= {key: (name, "recovered") for key, name in recovered(league_dir).items()}
    expected = [(key, *row) for key, row in rows.items() if key is not None]
    for _ in range(2):
        assert_rows(
            updates.upsert_recovered_names(spark, league_dir, str(tmp_path)), expected
        )


def test_shot_log_backfill_is_idempotent(spark, awkward_league, tmp_path):
    columns = (
        "row_id, attempt_type, result, shot_no, year, season_type, player_id, player"
    )
    shots = run_sql(
        f"WITH {SHOT_CTES} SELECT {columns} FROM shots", awkward_league
    ).to_pylist()
    names = recovered(awkward_league)
    for shot in shots:
        shot["source"] = "none" if shot["player"] is None else "lookup"
        if shot["player_id"] in names:
            shot.update(player=names[shot["player_id"]], source="recovered")
    for _ in range(2):
        backfilled = updates.backfill_shot_names(spark, awkward_league, str(tmp_path))
        assert_rows(backfilled, [shot.values() for shot in shots])


@parametrize_leagues
def test_stream_keeps_latest_usable_page_per_player(spark, league_dir):
    pages = brute_force.deduplicate_and_sort_responses(
        read_rows(league_dir, "player_pages")
    )
    latest_pages = {
        page["player_id"]: page for page in pages if page["name"] is not None
    }
    expected = [
        (key, page["name"], page["fetch_id"], page["fetched_at"].timestamp())
        for key, page in latest_pages.items()
    ]
    names = stream_latest_page_names(spark, league_dir)
    assert_rows(
        names.withColumn("fetched_at", names.fetched_at.cast("double")), expected
    )


def test_live_fetch_retries_with_backoff(spark, tmp_path):
    page = (200, None, make_profile_page("Jo", "Ode"))
    timeout = (None, "read_timeout", None)
    responses = {
        "1": [page],
        "2": [timeout, (None, "connection_error", None), page],
        "3": [(404, None, page[2])] * 3,
        "4": [(200, None, make_profile_page("Jo")), timeout, timeout],
    }
    call_log = tmp_path / "calls"
    wait_log = tmp_path / "waits"

    def fake_get(url, timeout_seconds):
        with open(call_log, "a") as log:
            log.write(f"{url}\n")
        assert timeout_seconds == 15
        return responses[url[-1]][Path(call_log).read_text().count(url) - 1]

    def fake_sleep(seconds):
        with open(wait_log, "a") as log:
            log.write(f"{round(seconds, -3):.0f}\n")

    buckets = [bucket(row_id, player_id=row_id // 2) for row_id in range(2, 10)]
    input_dir = write_league(tmp_path / "in", shot_buckets=buckets)
    source = LivePages("test:", get=fake_get, sleep=fake_sleep)
    policy = RetryPolicy(first_wait_seconds=2_000)
    outcomes = recovery.live_page_fetch(
        spark, input_dir, str(tmp_path / "out"), policy, source
    )
    expected = [
        (1, "test:1", 1, 200, None, "Jo Ode"),
        (2, "test:2", 3, 200, None, "Jo Ode"),
        (3, "test:3", 3, 404, None, None),
        (4, "test:4", 3, None, "read_timeout", None),
    ]
    for _ in range(2):
        assert_rows(outcomes, expected)
    assert len(call_log.read_text().split()) == 10
    assert sorted(wait_log.read_text().split()) == ["2000", "2000", "4000"]


@parametrize_leagues
def test_resumed_crawl_has_one_entry_per_request(spark, league_dir, tmp_path):
    pages = brute_force.deduplicate_and_sort_responses(
        read_rows(league_dir, "player_pages")
    )
    expected = []
    no_response = {
        "fetch_id": None,
        "status": None,
        "failure": "connection_error",
        "name": None,
    }
    for key in get_missing_name_ids(league_dir):
        responses = [page for page in pages if page["player_id"] == key] + [
            no_response
        ] * 3
        for attempt, page in enumerate(responses[:3], 1):
            expected.append(
                (key, attempt, min(attempt, 2), *(page[name] for name in no_response))
            )
            if page["name"] is not None:
                break
    assert_rows(crawling.resume_name_crawl(spark, league_dir, str(tmp_path)), expected)

    names = recovered(league_dir)
    stored = {
        n: spark.read.parquet(f"{tmp_path}/name_crawl/{n}")
        for n in ("recovered", "failed")
    }
    assert_rows(stored["recovered"], [(name, key) for key, name in names.items()])
    assert stored["failed"].count() == len(get_missing_name_ids(league_dir)) - len(
        names
    )


def test_aborted_crawl_resumes_without_repeating_completed_requests(spark, tmp_path):
    call_log = tmp_path / "calls"
    outage_flag = tmp_path / "outage"
    page = make_profile_page("Jo", "Ode")

    def fake_get(url, timeout_seconds):
        fetched_urls = call_log.read_text().split()
        if outage_flag.exists() and len(fetched_urls) >= 27:
            raise OSError("the line is down")
        with open(call_log, "a") as log:
            log.write(f"{url}\n")
        return (200, None, page) if url in fetched_urls else (503, None, "busy")

    call_log.touch()
    outage_flag.touch()
    buckets = [bucket(key, player_id=key) for key in range(20)]
    input_dir = write_league(tmp_path / "in", shot_buckets=buckets)
    source = LivePages("test:", tasks=2, connections=1, get=fake_get, batch_requests=10)
    with pytest.raises(CrawlStopped, match="the line is down"):
        recovery.live_page_fetch(spark, input_dir, str(tmp_path), site=source)
    ledger = open_page_ledger(spark, str(tmp_path / "request_ledger"))
    assert 27 <= ledger.entries().count() == len(call_log.read_text().split()) < 40

    outage_flag.unlink()
    (tmp_path / "request_ledger" / "batch-cut").mkdir()
    (tmp_path / "request_ledger" / "batch-cut" / "part-0.parquet").write_bytes(b"PAR1")
    outcomes = recovery.live_page_fetch(spark, input_dir, str(tmp_path), site=source)
    assert_rows(outcomes.select("attempts", "player_name"), [(2, "Jo Ode")] * 20)
    assert sorted(call_log.read_text().split()) == sorted(
        [f"test:{key}" for key in range(20)] * 2
    )
    runs = ledger.entries().select("attempt", "run_no", "html").distinct()
    assert_rows(runs, [(1, 1, "busy"), (2, 1, page), (2, 2, page)])


def test_worker_crash_preserves_uncommitted_batch_responses(spark, tmp_path):
    call_log = tmp_path / "calls"
    limit_file = tmp_path / "deadline"
    page = make_profile_page("Jo", "Ode")

    def fake_get(url, timeout_seconds):
        fetched_urls = call_log.read_text().split()
        if len(fetched_urls) >= int(limit_file.read_text()):
            os._exit(1)
        call_log.write_text("\n".join([*fetched_urls, url]))
        return (200, None, page) if url in fetched_urls else (503, None, "busy")

    call_log.touch()
    buckets = [bucket(key, player_id=key) for key in range(20)]
    input_dir = write_league(tmp_path / "in", shot_buckets=buckets)
    output_dir = tmp_path / "out put"
    source = LivePages("test:", tasks=1, connections=1, get=fake_get)
    for request_limit in (0, 7, 31):
        limit_file.write_text(str(request_limit))
        with pytest.raises(Py4JJavaError, match="crashed"):
            recovery.live_page_fetch(spark, input_dir, str(output_dir), site=source)
    journals = sorted(output_dir.glob("request_ledger/journal-*"))
    for journal in journals:
        (journal / ".half-written").write_bytes(b"PAR1")

    limit_file.write_text("99")
    outcomes = recovery.live_page_fetch(spark, input_dir, str(output_dir), site=source)
    assert_rows(outcomes.select("attempts", "player_name"), [(2, "Jo Ode")] * 20)
    assert sorted(call_log.read_text().split()) == sorted(
        [f"test:{key}" for key in range(20)] * 2
    )
    entries = open_page_ledger(spark, str(output_dir / "request_ledger")).entries()
    runs = entries.groupBy("run_no", "attempt", "usable").count()
    assert_rows(
        runs, [(1, 1, False, 7), (2, 1, False, 13), (2, 2, True, 11), (3, 2, True, 9)]
    )
    assert (
        sorted(output_dir.glob("request_ledger/journal-*")) == journals
        and len(journals) == 3
    )


def test_another_application_resumes_crawl_after_driver_is_killed(spark, tmp_path):
    write_league(
        tmp_path / "in", shot_buckets=[bucket(key, player_id=key) for key in range(20)]
    )
    command = [sys.executable, "-m", crawler.__name__, str(tmp_path), "27"]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1], start_new_session=True
    ) as proc:
        hang_marker = tmp_path / "hanging"
        deadline = time.monotonic() + 180
        while (
            not hang_marker.exists()
            and proc.poll() is None
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        os.killpg(proc.pid, signal.SIGKILL)
    ledger = open_page_ledger(spark, str(tmp_path / "out" / "request_ledger"))
    assert hang_marker.exists() and ledger.entries().count() == 20

    outcomes = crawler.crawl(spark, tmp_path)
    assert_rows(outcomes.select("attempts", "player_name"), [(2, "Jo Ode")] * 20)
    calls = (tmp_path / "calls").read_text().split()
    assert sorted(calls) == sorted([f"test:{key}" for key in range(20)] * 2)
    runs = ledger.entries().groupBy("run_no", "attempt").count()
    assert_rows(runs, [(1, 1, 20), (1, 2, 7), (2, 2, 13)])


@pytest.mark.parametrize(("has_journal", "sent"), [(True, 150), (False, 300)])
def test_rerun_task_replays_responses_from_journal(spark, tmp_path, has_journal, sent):
    call_log = tmp_path / "calls"

    def fake_get(url, timeout_seconds):
        with open(call_log, "a") as log:
            log.write(f"{url}\n")
        return 200, None, url

    journal = open_journal(spark, str(tmp_path)) if has_journal else Journal()
    source = LivePages("test:", tasks=1, get=fake_get)
    pending = spark.range(150).toDF("player_id")
    first, second = (
        source.answer(
            pending.selectExpr("*", "0D AS due"), 1, RetryPolicy(), journal
        ).collect()
        for _ in range(2)
    )
    assert sorted(row.html for row in second) == sorted(
        f"test:{key}" for key in range(150)
    )
    assert len(call_log.read_text().split()) == sent
    assert (set(first) == set(second)) == has_journal


@pytest.mark.parametrize(
    ("error", "failure"),
    [
        (requests.ConnectTimeout, "connection_error"),
        (requests.ReadTimeout, "read_timeout"),
        (requests.TooManyRedirects, "request_error"),
    ],
)
def test_http_get_returns_failure_instead_of_raising(monkeypatch, error, failure):
    def failing_get(url, timeout):
        raise error

    monkeypatch.setattr(requests, "get", failing_get)
    assert http_get("test:1", 15) == (None, failure, None)
