"""Recover missing player names from profile pages."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, get, lit, size, when, zeroifnull

from shotspark import league
from shotspark.functions.markup import extract_element_text, extract_paragraphs_by_class
from shotspark.functions.values import pushdown_barrier, alias_columns
from shotspark.operators.retries import RetryPolicy, get_lookup_outcomes
from shotspark.plans.names.missing import unnamed_shooters
from shotspark.plans.stages import run_concurrently
from shotspark.sources.pages import (
    REQUEST_ORDER,
    LivePages,
    ReplayPageSource,
    PageSource,
    profile_url,
)
from shotspark.sources.tables import read_table
from shotspark.storage import join_path, materialize, resolve_output_folder, write_table

log = logging.getLogger(__name__)

HTTP_OK = 200
DEFAULT_RETRY_POLICY = RetryPolicy()
DEFAULT_PAGE_SOURCE = LivePages()


def _extract_name_paragraphs() -> Column:
    """Extract a response's name paragraphs, ignoring the HTML of non-200 responses."""
    html = when(col("status") == HTTP_OK, col("html"))
    return extract_paragraphs_by_class(html, league.NAME_PARAGRAPH_CLASS)


def has_player_name() -> Column:
    """Return whether a response contains both a given and a family name."""
    return size(_extract_name_paragraphs()) >= 2


def with_page_names(responses: DataFrame) -> DataFrame:
    """Replace ``html`` with a ``name_tags`` count and the ``player_name`` from the first two tags.

    Call this before grouping responses to avoid shuffling the full HTML.
    """
    parsed = responses.withColumn(
        "tags", pushdown_barrier(_extract_name_paragraphs())
    ).drop("html")
    given_name, family_name = (
        extract_element_text(get("tags", index)) for index in (0, 1)
    )
    name_cols = {
        "name_tags": size("tags"),
        "player_name": concat(given_name, lit(" "), family_name),
    }
    return parsed.withColumns(name_cols).drop("tags")


def _get_player_lookup_outcomes(responses: DataFrame, policy: RetryPolicy) -> DataFrame:
    deduplicated = with_page_names(responses).distinct()
    return get_lookup_outcomes(
        deduplicated, "player_id", REQUEST_ORDER, "player_name", policy
    )


def look_up_names(
    player_ids: DataFrame, source: PageSource, policy: RetryPolicy
) -> DataFrame:
    """Return the lookup outcome for each distinct ``player_id`` that has at least one response."""
    return _get_player_lookup_outcomes(
        source.responses(player_ids, has_player_name(), policy), policy
    )


def resolve_names(
    player_ids: DataFrame, source: PageSource, policy: RetryPolicy
) -> DataFrame:
    """Return each ``player_id`` with its ``attempts`` and a ``player_name`` or failure ``reason``."""
    player_ids = materialize(player_ids.select("player_id"))
    return with_failure_reasons(
        player_ids.join(look_up_names(player_ids, source, policy), "player_id", "left")
    )


def with_failure_reasons(outcomes: DataFrame) -> DataFrame:
    """Derive the :func:`resolve_names` columns from each id's last response and ``attempts``."""
    reason = (
        when(col("attempts").isNull(), "no_response")
        .when(col("status").isNull(), "request_failed")
        .when(col("status") != HTTP_OK, "bad_status")
        .when(col("player_name").isNull(), "no_name")
    )
    outcome_cols = alias_columns(attempts=zeroifnull("attempts"), reason=reason)
    return outcomes.select("player_id", "player_name", *outcome_cols)


def load_logged_pages(spark: SparkSession, input_dir: str) -> ReplayPageSource:
    """Return a page source that replays the responses logged in ``player_pages``."""
    return ReplayPageSource(read_table(spark, input_dir, "player_pages"))


def recover_names_from_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return ``player_name`` and ``player_id`` for unnamed shooters resolved from logged pages."""
    unnamed_ids = materialize(get_unnamed_player_ids(spark, input_dir))
    return _select_recovered(
        look_up_names(
            unnamed_ids, load_logged_pages(spark, input_dir), DEFAULT_RETRY_POLICY
        )
    )


def write_recovered_names(
    player_ids: DataFrame, source: PageSource, policy: RetryPolicy, folder: str
) -> DataFrame:
    """Resolve names for ``player_ids`` and write the results with :func:`write_resolved`."""
    return write_resolved(resolve_names(player_ids, source, policy), folder)


def write_resolved(resolved: DataFrame, folder: str) -> DataFrame:
    """Write and return the ``recovered`` names.

    Also writes the ``failed`` ids and a ``summary`` with the counts of requested and failed ids.
    """
    resolved = materialize(resolved)
    summary = resolved.agg(
        *alias_columns(wanted_ids=count("*"), failed_ids=count("reason"))
    )
    recovered, _, (id_count, failure_count) = run_concurrently(
        resolved.sparkSession,
        lambda: write_table(
            _select_recovered(resolved), join_path(folder, "recovered")
        ),
        lambda: write_table(_select_failed(resolved), join_path(folder, "failed")),
        lambda: write_table(summary, join_path(folder, "summary")).first(),
    )
    log.info(
        "%d shooters had no name; the lookup failed for %d of them",
        id_count,
        failure_count,
    )
    return recovered


def extract_page_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the name from each successful response; null if it has under two name paragraphs."""
    pages = read_table(spark, input_dir, "player_pages").filter(
        col("status") == HTTP_OK
    )
    names = with_page_names(pages).select(
        "fetch_id", "player_id", "name_tags", "player_name"
    )
    return names.distinct()


def fetch_retry_outcomes(
    spark: SparkSession,
    input_dir: str,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    source: PageSource | None = None,
) -> DataFrame:
    """Return the lookup outcome for each logged id. A replay reports wait times without sleeping."""
    responses = read_table(spark, input_dir, "player_pages")
    if source is not None:
        player_ids = responses.select("player_id").distinct()
        responses = source.responses(player_ids, has_player_name(), policy)
    return _get_player_lookup_outcomes(responses, policy).select(
        "player_id",
        "attempts",
        col("fetch_id").alias("last_fetch_id"),
        col("player_name").isNotNull().alias("resolved"),
        "wait_seconds",
    )


def recover_player_names(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    source: PageSource | None = None,
) -> DataFrame:
    """Find the unnamed shooters, recover their names from profile pages and save a lookup table."""
    return write_recovered_names(
        get_unnamed_player_ids(spark, input_dir),
        source or load_logged_pages(spark, input_dir),
        policy,
        join_path(resolve_output_folder(spark, output_dir), "names"),
    )


def unresolved_player_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the unnamed shooters whose lookup failed, with the last attempt's failure reason."""
    source = load_logged_pages(spark, input_dir)
    return _select_failed(
        resolve_names(
            get_unnamed_player_ids(spark, input_dir), source, DEFAULT_RETRY_POLICY
        )
    )


def live_page_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    site: LivePages = DEFAULT_PAGE_SOURCE,
) -> DataFrame:
    """Fetch each unnamed shooter's page from the live site and return the lookup outcomes.

    All responses are written to ``fetched_pages``, ready to append to ``player_pages``. They are
    also recorded in ``request_ledger``, so a rerun with the same ``output_dir`` resends no requests.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    site = replace(site, ledger=site.ledger or join_path(output_dir, "request_ledger"))
    responses = site.responses(
        get_unnamed_player_ids(spark, input_dir), has_player_name(), policy
    )
    responses = write_table(responses, join_path(output_dir, "fetched_pages"))
    url = profile_url("player_id", site.base_url).alias("url")
    outcomes = _get_player_lookup_outcomes(responses, policy)
    return outcomes.select(
        "player_id", url, "attempts", "status", "failure", "player_name"
    )


def get_unnamed_player_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shooters whose names need to be recovered."""
    return unnamed_shooters(read_table(spark, input_dir, "shot_buckets"), input_dir)


def _select_recovered(resolved: DataFrame) -> DataFrame:
    return resolved.filter("player_name IS NOT NULL").select("player_name", "player_id")


def _select_failed(resolved: DataFrame) -> DataFrame:
    return resolved.filter("reason IS NOT NULL").select(
        "player_id", "attempts", "reason"
    )


JOBS = (
    extract_page_names,
    fetch_retry_outcomes,
    recover_player_names,
    unresolved_player_ids,
    live_page_fetch,
)
