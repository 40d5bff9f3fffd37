"""Resumable lookups with retries, backed by a persistent ledger of responses.

Pending requests are derived entirely from the ledger. Requests are sent in batches, and each batch
appends a folder to the ledger, which is committed only once Spark writes its ``_SUCCESS`` marker.

Until the batch commits, tasks write each response to a journal as soon as it arrives, so a retried
task can reuse its earlier responses. If the whole job is killed, the next run commits the orphaned
journal as a batch before computing the pending requests.
"""

import logging
import math
import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    max_by,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shotspark.functions.values import is_true, alias_columns
from shotspark.operators.columns import conform_to_schema
from shotspark.operators.retries import TRANSIENT_FAILURES, RetryPolicy
from shotspark.schemas import BOOLEAN, INT, STRING, struct
from shotspark.sources.journal import Journal, open_journal
from shotspark.storage import (
    exists,
    folder_until_done,
    join_path,
    list_names,
    materialize_with_metrics,
    read_parquet_table,
    create_scratch_folder,
    scratch_scope,
    create_small_df,
    write_table,
)

log = logging.getLogger(__name__)

_METADATA_SCHEMA = struct(attempt=INT, run_no=INT, usable=BOOLEAN, error=STRING)
_JOURNAL_NAME_PATTERN = re.compile(
    r"journal-(?P<run_no>\d+)-(?P<attempt>\d+)-(?P<batch>[0-9a-f]+)\Z"
)


class CrawlStopped(RuntimeError):
    """Raised when a source fails. Responses received before the failure are in the ledger."""


class ResponseSource(Protocol):
    """A source that handles roughly ``batch_requests`` requests per Spark job."""

    batch_requests: float

    def answer(
        self,
        requests_df: DataFrame,
        attempt: int,
        policy: RetryPolicy,
        journal: Journal,
    ) -> DataFrame:
        """Return one response per key, requested no earlier than ``due`` (epoch seconds).

        Sources whose requests must not be repeated send them through ``journal``. On a fatal error,
        a source omits the remaining responses and returns a row with ``error`` set.
        """


@dataclass(frozen=True)
class ResponseLedger:
    """An append-only log under ``path`` with one response per ``key`` and attempt.

    ``schema`` is the response schema, which must include the key, ``fetched_at`` and ``failure``.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    key: str
    schema: StructType

    def entries(self) -> DataFrame:
        """Return the committed responses with their ``attempt``, ``run_no`` and ``usable`` flag."""
        if batch_paths := [
            join_path(self.path, name) for name in self._finished_batches()
        ]:
            df = self.spark.read.schema(self._stored_schema).parquet(*batch_paths)
        else:
            df = create_small_df(self.spark, [], self._stored_schema)
        return df.filter("error IS NULL").drop("error")

    def crawl(
        self,
        keys_df: DataFrame,
        source: ResponseSource,
        is_usable: Column,
        policy: RetryPolicy,
        stop_after: int | None = None,
    ) -> int:
        """Request each distinct key until ``is_usable`` holds; return the number of requests sent.

        Attempt counts and backoff carry over between runs. This run goes no further than attempt
        ``stop_after``, and is assigned the next ``run_no`` if it sends any requests.
        """
        self._record_left_journals(is_usable)
        run_no = (self.entries().agg(F.max("run_no")).first()[0] or 0) + 1
        sent_count = 0
        max_attempts = (
            policy.attempts if stop_after is None else min(stop_after, policy.attempts)
        )
        for attempt in range(1, max_attempts + 1):
            with scratch_scope(self.spark):
                requests_df, metrics = materialize_with_metrics(
                    self._due(keys_df, attempt, policy)
                )
                for batch_df in _split_into_batches(
                    requests_df, self.key, metrics["rows"], source.batch_requests
                ):
                    fetch_batch = partial(source.answer, batch_df, attempt, policy)
                    sent_count += self._send(
                        fetch_batch, f"journal-{run_no}-{attempt}", is_usable
                    )
        log.info(
            "run %d of the crawl in %s sent %d requests", run_no, self.path, sent_count
        )
        return sent_count

    @property
    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, *_METADATA_SCHEMA])

    def _due(self, keys_df: DataFrame, attempt: int, policy: RetryPolicy) -> DataFrame:
        """Return the keys pending for this attempt and the time each key's backoff expires."""
        is_transient_failure = is_true(col("failure").isin(*TRANSIENT_FAILURES))
        failure_count = count_if(is_transient_failure)
        prior_failure_count = failure_count - max_by(
            is_transient_failure, "attempt"
        ).cast("int")
        backoff = policy.total_wait(failure_count) - policy.total_wait(
            prior_failure_count
        )
        due_at = F.max("fetched_at").cast("double") + backoff
        aggregates = alias_columns(
            made=F.max("attempt"), done=bool_or("usable"), due=due_at
        )
        progress_df = self.entries().groupBy(self.key).agg(*aggregates)
        status_df = (
            keys_df.select(self.key)
            .dropna()
            .distinct()
            .join(progress_df, self.key, "left")
        )
        is_pending = (zeroifnull("made") == attempt - 1) & ~is_true(col("done"))
        return status_df.filter(is_pending).select(
            self.key, zeroifnull("due").alias("due")
        )

    def _finished_batches(self) -> list[str]:
        names = (
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("batch-")
        )
        return [
            n for n in names if exists(self.spark, join_path(self.path, n, "_SUCCESS"))
        ]

    def _record_left_journals(self, is_usable: Column) -> None:
        committed_ids = {name.split("-")[1] for name in self._finished_batches()}
        for name in list_names(self.spark, self.path):
            if (match := _JOURNAL_NAME_PATTERN.match(name)) and match[
                "batch"
            ] not in committed_ids:
                journal_path = join_path(self.path, name)
                self._record(
                    read_parquet_table(self.spark, journal_path, self._stored_schema),
                    journal_path,
                    is_usable,
                )

    def _record(
        self, responses_df: DataFrame, journal_path: str, is_usable: Column
    ) -> DataFrame:
        """Commit a batch under its journal's ID, leaving any earlier partial write in place."""
        run_no, attempt, batch_id = _JOURNAL_NAME_PATTERN.search(journal_path).groups()
        metadata_columns = alias_columns(
            attempt=int(attempt), run_no=int(run_no), usable=is_true(is_usable)
        )
        entries_df = responses_df.drop("attempt", "run_no", "usable").select(
            "*", *metadata_columns
        )
        folder = join_path(self.path, f"batch-{batch_id}-{uuid.uuid4().hex}")
        writer = conform_to_schema(entries_df, self._stored_schema, "responses").write
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        return read_parquet_table(self.spark, folder, self._stored_schema)

    def _send(
        self,
        fetch_batch: Callable[[Journal], DataFrame],
        journal_prefix: str,
        is_usable: Column,
    ) -> int:
        with folder_until_done(self.spark, self.path, journal_prefix) as journal_path:
            committed_df = self._record(
                fetch_batch(open_journal(self.spark, journal_path)),
                journal_path,
                is_usable,
            )
        count, error = committed_df.agg(F.count("*"), F.min("error")).first()
        if error is not None:
            raise CrawlStopped(
                f"{error}; run the crawl again to go on from {self.path}"
            )
        return count


def _split_into_batches(
    requests_df: DataFrame, key: str, row_count: int, batch_size: float
) -> Iterator[DataFrame]:
    """Hash-partition requests into independently readable batches of about ``batch_size`` rows."""
    if row_count > batch_size:
        spark = requests_df.sparkSession
        folder = create_scratch_folder(requests_df.sparkSession, "batches")
        batched_df = requests_df.withColumn(
            "batch", pmod(xxhash64(key), math.ceil(row_count / batch_size))
        )
        write_table(
            batched_df.repartition("batch"),
            folder := join_path(folder, "rows"),
            ["batch"],
        )
        for name in list_names(spark, folder):
            if name.startswith("batch="):
                yield read_parquet_table(
                    spark, join_path(folder, name), requests_df.schema
                )
    elif row_count:
        yield requests_df
