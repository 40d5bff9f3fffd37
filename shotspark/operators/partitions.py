"""Partitioning helpers for stages that are more expensive than their input size suggests."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame

from shotspark.settings import setting


def repartition_by_key(
    df: DataFrame, *key: str, like: DataFrame | None = None
) -> DataFrame:
    """Hash-partition by ``key`` into one partition per core, or as many as ``like`` has if more.

    The partition count is explicit because adaptive query execution sizes partitions by bytes, and
    would coalesce small ones that are about to expand.
    """
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    if like is not None:
        num_partitions = max(num_partitions, like.rdd.getNumPartitions())
    return df.repartition(num_partitions, *key)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def scale_shuffle_partitions(*scans: DataFrame) -> AbstractContextManager[None]:
    """Temporarily raise shuffle partitions to at least the total partition count of ``scans``.

    This keeps shuffle tasks no larger than scan tasks when a shuffle barely reduces the row count.
    """
    num_splits = sum(scan.rdd.getNumPartitions() for scan in scans)
    num_partitions = max(num_splits, get_shuffle_partitions(scans[0]))
    return setting(
        scans[0].sparkSession, "spark.sql.shuffle.partitions", num_partitions
    )
