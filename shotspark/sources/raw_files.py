"""Distributed listing, reading and writing of raw files, regardless of name, size or file system.

Spark's file sources skip empty files and names that start with ``_`` or ``.``, and cannot read a
specific byte range. A delivery may contain arbitrary file names, so its files are read directly.
"""

from typing import Protocol
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    explode,
    least,
    lit,
    sequence,
    substr,
    try_url_decode,
    url_encode,
    when,
)

from shotspark.functions.values import alias_columns
from shotspark.operators.columns import union_by_name
from shotspark.schemas import BIGINT, STRING, TIMESTAMP, struct
from shotspark.sources.hadoop_files import HadoopFiles
from shotspark.sources.mounted_files import MountedFiles
from shotspark.storage import (
    resolve_uri,
    is_folder,
    join_path,
    make_folder,
    materialize_with_metrics,
)

LISTING_SCHEMA = struct(
    file_path=STRING, modified_at=TIMESTAMP, location=STRING, bytes=BIGINT
)

# Paths that are not plain file names are URL-encoded and given this prefix when unpacked. Listing
# restores the original path.
_ESCAPE_PREFIX = "%%"
_NEEDS_ESCAPE_PATTERN = r"\A(?:[.%]|\z)|[/:]|[^ -~]"
# Estimated cost of opening a file, expressed as the equivalent number of bytes read.
_OPEN_COST_BYTES = 2**16
_BYTES_PER_TASK = 2**27
_FOLDERS_PER_TASK = 1_000


class FileStore(Protocol):
    """Interface for executor-side access to the file or folder tree at ``root``."""

    root: str

    def entries(self, folders: DataFrame) -> DataFrame:
        """List each folder's children: ``location``, ``modified_at``, ``bytes``, ``is_folder``."""

    def with_content(self, splits_df: DataFrame) -> DataFrame:
        """Read each split into a ``content`` column; see :func:`read_splits`."""

    def write(self, contents_df: DataFrame) -> DataFrame:
        """Lazily write each row's ``content`` to its ``location``, returning one row per file."""


def get_file_store(spark: SparkSession, path: str) -> FileStore:
    """Return the :class:`FileStore` implementation for an existing file or folder."""
    location = unquote(resolve_uri(spark, path))
    if location.startswith("file:"):
        return MountedFiles("/" + location.removeprefix("file:").lstrip("/"))
    return HadoopFiles(location.replace(":///", ":/", 1))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in a folder, or a single file, as ``LISTING_SCHEMA`` rows.

    Listing is eager and breadth-first, with each level's folders distributed across tasks.
    """
    store = get_file_store(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    base_dir = store.root if is_folder(spark, folder) else store.root.rpartition("/")[0]
    relative_path = substr("location", lit(len(join_path(base_dir, "")) + 1))
    unescaped_path = try_url_decode(substr(relative_path, lit(len(_ESCAPE_PREFIX) + 1)))
    relative_path = coalesce(
        when(relative_path.startswith(_ESCAPE_PREFIX), unescaped_path), relative_path
    )

    folders_df = spark.range(1, numPartitions=1).select(
        *alias_columns(location=store.root)
    )
    level_dfs = []
    while True:
        entries_df = store.entries(folders_df)
        entries_df, metrics = materialize_with_metrics(
            entries_df, folders=count_if("is_folder")
        )
        level_dfs.append(
            entries_df.filter("NOT is_folder").withColumn("file_path", relative_path)
        )
        if not metrics["folders"]:
            return union_by_name(level_dfs).select(*LISTING_SCHEMA.names)
        num_partitions = max(
            min(parallelism, metrics["folders"]),
            metrics["folders"] // _FOLDERS_PER_TASK,
        )
        folders_df = (
            entries_df.filter("is_folder")
            .select("location")
            .repartition(num_partitions)
        )


def plan_byte_splits(
    listing_df: DataFrame, split_bytes: int, header_bytes: int | None = None
) -> DataFrame:
    """Split each non-empty file into byte ranges ``[offset, end)``, one row per split."""
    size, offset = col("bytes"), col("offset")
    offsets = explode(sequence(lit(0), size - 1, lit(split_bytes)))
    split_columns = {
        "end": least(offset + split_bytes, size),
        "header_bytes": lit(header_bytes),
    }
    splits_df = listing_df.filter(size > 0).withColumn("offset", offsets)
    return splits_df.withColumns(
        {name: value.cast("bigint") for name, value in split_columns.items()}
    )


def read_splits(splits_df: DataFrame, folder: str) -> DataFrame:
    """Read each split of the folder's files into a ``content`` column, prefixed with the header.

    The content is the file's first ``header_bytes`` bytes, followed by the data lines that start
    within the split. If ``header_bytes`` is null, the header runs through the first non-empty line.
    """
    spark = splits_df.sparkSession
    cost_bytes = (
        splits_df.agg(F.sum(col("end") - col("offset") + _OPEN_COST_BYTES)).first()[0]
        or 0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK
    )
    return get_file_store(spark, folder).with_content(
        splits_df.repartition(num_partitions, "location", "offset")
    )


def unpack_files(files_df: DataFrame, content_column: str, folder: str) -> None:
    """Write each row of ``files_df`` to ``folder`` as a file named after its ``file_path``.

    Files are written on the executors, and task retries are idempotent. Names are escaped to
    prevent path traversal.
    """
    make_folder(files_df.sparkSession, folder)
    store = get_file_store(files_df.sparkSession, folder)
    path = col("file_path")
    escaped_path = concat(lit(_ESCAPE_PREFIX), url_encode(path))
    file_name = when(path.rlike(_NEEDS_ESCAPE_PATTERN), escaped_path).otherwise(path)
    location = concat(lit(join_path(store.root, "")), file_name)
    contents_df = files_df.select(
        *alias_columns(location=location, content=col(content_column).cast("binary"))
    )
    store.write(contents_df).write.format("noop").mode("append").save()
