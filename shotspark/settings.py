"""Context managers that temporarily override session settings to limit task memory usage."""

import threading
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Shot count rows are over 20x larger in memory than in Parquet.
SPLIT_BYTES = 16 * 2**20
# A task that writes more partitions than this falls back to sorting its remaining rows.
OPEN_FILES = 100


@contextmanager
def setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a setting and restore it when the last context using it, in any thread, exits."""
    # Maps each setting name to its reference count and original value. Stored on the session
    # because module globals may be serialized with tasks, and a lock can't be pickled.
    lock, overrides = vars(spark).setdefault("_held_settings", (threading.Lock(), {}))
    with lock:
        ref_count, original_value = overrides.get(name, (0, spark.conf.get(name, None)))
        spark.conf.set(name, value)
        overrides[name] = ref_count + 1, original_value
    try:
        yield
    finally:
        with lock:
            ref_count, original_value = overrides.pop(name)
            if ref_count > 1:
                overrides[name] = ref_count - 1, original_value
            elif original_value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, original_value)


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit each scan task to about :data:`SPLIT_BYTES`, or one row group."""
    current_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return setting(
        spark, "spark.sql.files.maxPartitionBytes", min(current_max_bytes, SPLIT_BYTES)
    )


@contextmanager
def file_per_folder(spark: SparkSession) -> Iterator[None]:
    """Use concurrent output writers, one per partition directory, for partitioned writes.

    Otherwise each task first sorts its rows by partition. Planned writes are disabled because a
    write in another thread could be planned without its sort, then run after this context exits.
    """
    with (
        use_small_splits(spark),
        setting(spark, "spark.sql.optimizer.plannedWrite.enabled", "false"),
        setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES),
    ):
        yield
