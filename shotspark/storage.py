"""Storage utilities for the cluster's shared file system, scratch space and in-memory tables."""

import gc
import logging
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shotspark.functions.values import quoted
from shotspark.settings import file_per_folder

log = logging.getLogger(__name__)

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Cleanup only deletes folders created by this module. These registries track the scratch folders.
_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def join_path(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a folder and its subfolders."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    return file_system.getContentSummary(hadoop_path).getLength()


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total input size of ``df`` from plan statistics, without running a job."""
    leaf_nodes = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        leaf_nodes.apply(i).computeStats().sizeInBytes()
        for i in range(leaf_nodes.size())
    )
    return sum(int(str(size)) for size in sizes)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the URI of an existing file or folder as it appears in Spark's file metadata."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getPath().toUri().toString()


def write_text_file(spark: SparkSession, path: str, text: str | bytes) -> None:
    """Write a small file, such as a marker, overwriting any existing file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode() if isinstance(text, str) else text))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a file written by :func:`write_text_file`, or return None if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset and get a temporary folder.
    """
    spark_context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(-cluster)?(\[.*\])?", spark_context.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="shotspark-")
    _delete_at_exit(spark, temp_dir)
    spark_context.setCheckpointDir(temp_dir)
    return spark_context.getCheckpointDir()


def _delete_at_exit(spark: SparkSession, managed_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, managed_folder)
    file_system.deleteOnExit(hadoop_path)


def _delete_now(spark: SparkSession, managed_folder: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, managed_folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


def create_scratch_folder(
    spark: SparkSession, purpose: str, lasting: bool = False
) -> str:
    """Create a unique, empty folder under :func:`get_shared_root`.

    The folder is deleted when the enclosing :func:`scratch_scope` exits. If ``lasting`` is set or
    there is no enclosing scope, it is deleted when the application exits.
    """
    folder = join_path(get_shared_root(spark), f"{purpose}-{uuid.uuid4().hex}")
    make_folder(spark, folder)
    _delete_at_exit(spark, folder)
    if not lasting and (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the scratch folders and tables created inside the block when it exits.

    Yields a variant of :func:`materialize` for results that must outlive the block.
    """
    outer_context = copy_context()
    tracked_folders = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield partial(outer_context.run, materialize)
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            _delete_now(spark, folder)


@contextmanager
def folder_until_done(spark: SparkSession, parent: str, purpose: str) -> Iterator[str]:
    """Create a temporary folder in ``parent`` that is deleted on success and kept on failure."""
    folder = join_path(parent, f"{purpose}-{uuid.uuid4().hex}")
    make_folder(spark, folder)
    yield folder
    _delete_now(spark, folder)


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing :func:`materialize` results. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _table_folders.pop(df, None):
            _delete_now(df.sparkSession, folder)


def free_shuffle_files(spark: SparkSession) -> None:
    """Trigger garbage collection so Spark can clean up shuffle files of unreferenced plans.

    Spark only detects these after a GC, which it requests every 30 minutes. In the meantime,
    shuffle files from completed steps accumulate on executor disks.
    """
    gc.collect()
    spark._jvm.System.gc()


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch folder if it is None."""
    folder = (
        create_scratch_folder(spark, "output")
        if output_dir is None
        else str(output_dir)
    )
    log.info("writing to %s", folder)
    return folder


def read_parquet_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path`` with all columns, including partitions, in schema order."""
    df = spark.read.schema(schema).parquet(path)
    return df if df.columns == schema.names else df.select(*map(quoted, schema.names))


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with file_per_folder(df.sparkSession) if partition_by else nullcontext():
        writer.partitionBy(*partition_by).parquet(path)
    return read_parquet_table(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``, using dynamic partition overwrite.

    Rows are rebalanced, so small partitions are written as one file and large ones as several.
    """
    writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return the result with its lineage truncated.

    The result is stored as Parquet in the shared folder, so it survives executor loss and supports
    column pruning.
    """
    folder = create_scratch_folder(df.sparkSession, "table")
    materialized_df = write_table(df, join_path(folder, "rows"))
    _table_folders[materialized_df] = folder
    return materialized_df


def is_materialized(df: DataFrame) -> bool:
    """Return whether this exact DataFrame instance was returned by :func:`materialize`."""
    return df in _table_folders


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, Mapping[str, Any]]:
    """Materialize ``df``, also returning the ``rows`` count and ``metrics`` observed on write.

    Stage retries can double-count rows, so use the metrics to size later work, not as results.
    """
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    materialized_df = materialize(
        df.observe(observation, count(lit(1)).alias("rows"), *aggregates)
    )
    return materialized_df, observation.get


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, such as fitted parameters."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
