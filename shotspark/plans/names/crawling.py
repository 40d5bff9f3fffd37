"""Name recovery as a resumable crawl."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shotspark.operators.dedup import last_per_key
from shotspark.operators.retries import RetryPolicy
from shotspark.plans.names.recovery import (
    DEFAULT_RETRY_POLICY,
    load_logged_pages,
    get_unnamed_player_ids,
    with_page_names,
    with_failure_reasons,
    write_resolved,
    has_player_name,
)
from shotspark.sources.pages import PageSource, open_page_ledger
from shotspark.storage import join_path, materialize, resolve_output_folder


def resume_name_crawl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    source: PageSource | None = None,
    first_run_attempts: int = 1,
) -> DataFrame:
    """Crawl the unnamed shooters' pages using a persistent ledger, and return one row per request.

    The first run makes up to ``first_run_attempts`` attempts per id. Later runs resume from the
    ledger alone until no requests are pending. The job can also be interrupted at any time:
    rerunning it with the same ``output_dir`` does not resend recorded requests.

    Writes the ``ledger`` (including the pages), the ``recovered`` names, the ``failed`` ids and a
    ``summary`` under ``name_crawl``. Pages come from ``player_pages`` unless ``source`` is given.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "name_crawl")
    ledger = open_page_ledger(spark, join_path(folder, "ledger"))
    unnamed_ids = materialize(
        get_unnamed_player_ids(spark, input_dir).select("player_id")
    )
    source = source or load_logged_pages(spark, input_dir)
    ledger.crawl(
        unnamed_ids, source, has_player_name(), policy, stop_after=first_run_attempts
    )
    while ledger.crawl(unnamed_ids, source, has_player_name(), policy):
        pass

    columns = (
        "player_id",
        "attempt",
        "run_no",
        "fetch_id",
        "status",
        "failure",
        "player_name",
    )
    requests = materialize(with_page_names(ledger.entries()).select(*columns))
    outcomes = last_per_key(
        requests, ["player_id"], ["attempt"], attempts=F.max("attempt")
    )
    write_resolved(
        with_failure_reasons(unnamed_ids.join(outcomes, "player_id", "left")), folder
    )
    return requests


JOBS = (resume_name_crawl,)
