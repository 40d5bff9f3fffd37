"""Run job stages concurrently and skip completed stages on restart."""

import logging
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from shotspark.storage import join_path, read_text_file, write_text_file

log = logging.getLogger(__name__)

# Empty or absent while a stage runs; on completion it holds the run ID and its dependencies.
RUN_MARKER = "_RUN"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small ones don't leave the cluster idle."""
    with_session_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, with_session_context(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def input_fingerprint(df: DataFrame) -> str:
    """Return a fingerprint for ``after`` that changes when any source file of ``df`` changes."""
    file_metadata = df.select(
        *(f"_metadata.file_{x}" for x in ("name", "size", "modification_time"))
    )
    return f"files{file_metadata.distinct().agg(bit_xor(xxhash64('*'))).first()[0]}"


def _format_dependencies(after: Sequence[str]) -> str:
    return f" after [{' '.join(after)}]"


def is_stage_complete(
    spark: SparkSession, folder: str, after: Sequence[str] = ()
) -> bool:
    """Return whether :func:`run_stage` completed ``folder`` with the dependencies in ``after``."""
    marker_text = read_text_file(spark, join_path(folder, RUN_MARKER)) or ""
    return marker_text.endswith(_format_dependencies(after))


def run_stage(
    spark: SparkSession,
    folder: str,
    write_output: Callable[[], Any],
    after: Sequence[str] = (),
) -> str:
    """Call ``write_output`` to populate ``folder`` unless already complete; return the run ID.

    The stage is marked complete only after the write finishes, so partial output is always rebuilt.
    So is output whose upstream runs, input versions or settings differ from those in ``after``.
    """
    marker_path = join_path(folder, RUN_MARKER)
    if is_stage_complete(spark, folder, after):
        log.info("%s is already finished", folder)
    else:
        write_text_file(spark, marker_path, "")
        write_output()
        write_text_file(
            spark, marker_path, uuid.uuid4().hex + _format_dependencies(after)
        )
    return read_text_file(spark, marker_path).split()[0]
