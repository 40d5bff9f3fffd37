"""Derive the outcomes of retried lookups from a response log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number

from shotspark.operators.dedup import last_per_key

CONNECTION_ERROR = "connection_error"
READ_TIMEOUT = "read_timeout"
# Only these failures trigger a backoff. Any other failure is retried immediately.
TRANSIENT_FAILURES = (CONNECTION_ERROR, READ_TIMEOUT)


@dataclass(frozen=True)
class RetryPolicy:
    """Allow up to ``attempts`` tries per key, with exponential backoff on transient failures."""

    attempts: int = 3
    first_wait_seconds: int = 2
    timeout_seconds: float = 15

    def total_wait(self, num_failures: Column) -> Column:
        """Return the total backoff in seconds after ``num_failures`` transient failures."""
        return self.first_wait_seconds * (F.pow(2, num_failures) - 1)


def get_lookup_outcomes(
    responses_df: DataFrame,
    key: str,
    order_by: Sequence[str],
    result_col: str,
    policy: RetryPolicy,
) -> DataFrame:
    """Return the final attempt's response per key, with total ``attempts`` and ``wait_seconds``.

    A key's responses, sorted by ``order_by``, correspond to its successive attempts. A lookup stops
    at the first non-null ``result_col``, or when attempts or responses are exhausted.
    ``responses_df`` must be deduplicated and have a ``failure`` column.

    Spark also applies the attempt limit before the shuffle, so a hot key contributes only a few
    rows per task.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    attempts_df = (
        responses_df.withColumn("attempts", row_number().over(window))
        .filter(col("attempts") <= policy.attempts)
        .withColumn("_earlier_answers", count(result_col).over(preceding_window))
        .filter("_earlier_answers = 0")
        .drop("_earlier_answers")
    )
    num_failures = count_if(
        col(result_col).isNull() & col("failure").isin(*TRANSIENT_FAILURES)
    )
    wait_seconds = policy.total_wait(num_failures).cast("int")
    return last_per_key(attempts_df, [key], ["attempts"], wait_seconds=wait_seconds)
