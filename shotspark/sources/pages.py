"""Profile page sources: replay from a stored request log, or fetch from a live site.

Both sources return rows in the ``player_pages`` schema, so downstream jobs work with either, and
the results of a live run can be appended to the log.
"""

import math
import secrets
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from threading import Event
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, concat, lit, row_number, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shotspark import league, schemas
from shotspark.operators.joins import lookup_join
from shotspark.operators.retries import CONNECTION_ERROR, READ_TIMEOUT, RetryPolicy
from shotspark.sources.journal import Journal
from shotspark.sources.ledger import ResponseLedger, ResponseSource
from shotspark.storage import materialize, create_scratch_folder

REQUEST_ORDER = ("fetched_at", "fetch_id")
REQUEST_ERROR = "request_error"

# (HTTP status, failure type if there is no status, response body)
Response = tuple[int | None, str | None, str | None]

_FETCH_RESULT_SCHEMA = StructType(
    [*schemas.TABLES["player_pages"], *schemas.struct(error=schemas.STRING)]
)
_PAGES_PER_BATCH = 100


def profile_url(player_id: Column | str, base_url: str = league.PROFILE_URL) -> Column:
    """Build the URL of a player's profile page."""
    return concat(lit(base_url), player_id)


def open_page_ledger(spark: SparkSession, path: str) -> ResponseLedger:
    """Open the profile request ledger at ``path``, which does not have to exist yet."""
    return ResponseLedger(spark, path, "player_id", schemas.TABLES["player_pages"])


class PageSource(ResponseSource, Protocol):
    """Interface for sources of profile page responses."""

    def responses(
        self, ids_df: DataFrame, is_usable: Column, policy: RetryPolicy
    ) -> DataFrame:
        """Return responses for each distinct ``player_id``; ``is_usable`` ones need no retry."""


@dataclass(frozen=True)
class ReplayPageSource:
    """Replays a stored request log. Replays are cheap to repeat, so no batching is needed."""

    log: DataFrame
    batch_requests: float = math.inf

    def responses(
        self, ids_df: DataFrame, is_usable: Column, policy: RetryPolicy
    ) -> DataFrame:
        """Return all logged responses for the given player IDs."""
        return lookup_join(
            self.log, ids_df.select("player_id"), ["player_id"], "left_semi"
        )

    def answer(
        self,
        requests_df: DataFrame,
        attempt: int,
        policy: RetryPolicy,
        journal: Journal,
    ) -> DataFrame:
        """Return each player's logged response for ``attempt``, or a connection error if absent."""
        logged_df = self.responses(requests_df, lit(False), policy).dropDuplicates(
            ["fetch_id"]
        )
        attempt_number = row_number().over(
            Window.partitionBy("player_id").orderBy(*REQUEST_ORDER)
        )
        attempt_df = logged_df.withColumn("number", attempt_number).where(
            col("number") == attempt
        )
        failure = when(col("number").isNull(), CONNECTION_ERROR).otherwise(
            col("failure")
        )
        responses_df = requests_df.join(attempt_df, "player_id", "left")
        return responses_df.withColumns({"failure": failure, "error": lit(None)})


def http_get(url: str, timeout_seconds: float) -> Response:
    """Send a GET request. Failures are returned, not raised, so other lookups can continue."""
    import requests

    try:
        response = requests.get(url, timeout=timeout_seconds)
    except requests.ConnectionError:
        return None, CONNECTION_ERROR, None
    except requests.ReadTimeout:
        return None, READ_TIMEOUT, None
    except requests.RequestException:
        return None, REQUEST_ERROR, None
    return response.status_code, None, response.text


@dataclass(frozen=True)
class LivePages:
    """Fetches pages over HTTP with at most ``tasks * connections`` concurrent requests.

    Responses are committed to a ledger in batches before they are read. Set ``ledger`` to a folder
    to make the crawl resumable across runs. If ``get`` raises, its task stops sending requests, and
    all responses received so far are committed before the crawl aborts. If a task or job is killed,
    only in-flight requests are repeated; on storage that PyArrow cannot access, the whole batch is
    repeated.
    """

    base_url: str = league.PROFILE_URL
    tasks: int = 4
    connections: int = 4
    get: Callable[[str, float], Response] = http_get
    sleep: Callable[[float], None] = time.sleep
    batch_requests: float = 2_000
    ledger: str | None = None

    def responses(
        self, ids_df: DataFrame, is_usable: Column, policy: RetryPolicy
    ) -> DataFrame:
        """Request each player's page until it is usable or retries are exhausted."""
        spark = ids_df.sparkSession
        ids_df = materialize(ids_df.select("player_id"))
        ledger = open_page_ledger(
            spark, self.ledger or create_scratch_folder(spark, "ledger")
        )
        ledger.crawl(ids_df, self, is_usable, policy)
        replay_source = ReplayPageSource(ledger.entries().select(ledger.schema.names))
        return replay_source.responses(ids_df, is_usable, policy)

    def answer(
        self,
        requests_df: DataFrame,
        attempt: int,
        policy: RetryPolicy,
        journal: Journal,
    ) -> DataFrame:
        """Fetch each player's page once it is due, reusing any response already in the journal."""
        send = partial(_send, self.get, self.sleep, policy.timeout_seconds)
        return (
            requests_df.withColumn("url", profile_url("player_id", self.base_url))
            .repartition(self.tasks, "player_id")
            .sortWithinPartitions("due")
            .mapInArrow(
                partial(_fetch_partition, send, self.connections, journal),
                _FETCH_RESULT_SCHEMA,
            )
        )


def _fetch_partition(
    send: Callable[[dict], pa.Table],
    connections: int,
    journal: Journal,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    abort_event = Event()

    def fetch(request: dict) -> pa.Table | None:
        if abort_event.is_set():
            return None
        try:
            return journal.once(request["player_id"], partial(send, request))
        except Exception as error:
            # Return an error row: failing the task would make Spark retry the failed source.
            abort_event.set()
            return _build_response_table(
                request["player_id"], error=f"{request['url']}: {error!r}"
            )

    with ThreadPoolExecutor(connections) as pool:
        for batch in batches:
            responses = filter(None, pool.map(fetch, batch.to_pylist()))
            for response_batch in batched(responses, _PAGES_PER_BATCH):
                yield from pa.concat_tables(
                    response_batch
                ).combine_chunks().to_batches()


def _send(
    get: Callable[[str, float], Response],
    sleep: Callable[[float], None],
    timeout_seconds: float,
    request: dict,
) -> pa.Table:
    if (wait_seconds := request["due"] - time.time()) > 0:
        sleep(wait_seconds)
    status, failure, html = get(request["url"], timeout_seconds)
    return _build_response_table(
        request["player_id"], status=status, failure=failure, html=html
    )


def _build_response_table(player_id: int, **fields: int | str | None) -> pa.Table:
    row = {"fetch_id": secrets.randbits(63), "fetched_at": datetime.now(UTC), **fields}
    return pa.Table.from_pylist(
        [{"player_id": player_id, **row}], to_arrow_schema(_FETCH_RESULT_SCHEMA)
    )
