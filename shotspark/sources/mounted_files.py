"""Raw file access on a file system that is mounted on every node.

Tasks use Python file I/O because Hadoop's local file system fails on names containing a colon.
"""

import os
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, chain
from stat import S_ISDIR, S_ISREG
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shotspark.schemas import BIGINT, BINARY, BOOLEAN, STRING, TIMESTAMP, struct

ENTRIES_PER_BATCH = 10_000
_ENTRY = struct(location=STRING, modified_at=TIMESTAMP, bytes=BIGINT, is_folder=BOOLEAN)


@dataclass(frozen=True)
class MountedFiles:
    """A file store for the mounted path ``root``. Locations are absolute paths."""

    root: str

    def entries(self, folders: DataFrame) -> DataFrame:
        """List the direct children of each ``location``."""
        return folders.mapInArrow(_list_partition, _ENTRY)

    def with_content(self, splits_df: DataFrame) -> DataFrame:
        """Read each split into a ``content`` column."""
        return splits_df.mapInArrow(
            _read_partition, StructType([*splits_df.schema, *struct(content=BINARY)])
        )

    def write(self, contents_df: DataFrame) -> DataFrame:
        """Lazily write each row's ``content`` to its ``location``, returning one row per file."""
        return contents_df.mapInArrow(_write, struct(location=STRING))


def iter_entry_batches(location: str) -> Iterator[pa.RecordBatch]:
    """Yield a folder's direct children, or a single file's entry, in batches to bound memory."""
    paths = (
        [location]
        if os.path.isfile(location)
        else (e.path for e in os.scandir(location))
    )
    for path_batch in batched(filter(os.path.exists, paths), ENTRIES_PER_BATCH):
        rows = [
            (path, status.st_mtime_ns // 1_000, status.st_size, S_ISDIR(status.st_mode))
            for path, status in zip(path_batch, map(os.stat, path_batch), strict=True)
            if S_ISDIR(status.st_mode) or S_ISREG(status.st_mode)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(rows, pa.struct(to_arrow_schema(_ENTRY)))
        )


def _list_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for location in chain.from_iterable(
        batch["location"].to_pylist() for batch in batches
    ):
        yield from iter_entry_batches(location)


def _read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        splits = batch.select(["location", "header_bytes", "offset", "end"]).to_pylist()
        for row_index, split in enumerate(splits):
            with open(split.pop("location"), "rb") as file:
                content = _read_split_with_header(file, **split)
            yield batch.slice(row_index, 1).append_column(
                "content", pa.array([content])
            )


def _read_split_with_header(
    file: BinaryIO, header_bytes: int | None, offset: int, end: int
) -> bytes:
    header = _read_header(file) if header_bytes is None else file.read(header_bytes)
    if offset > len(header):
        file.seek(offset - 1)
        file.readline()
    lines = file.read(max(end - file.tell(), 0))
    return header + lines + (b"" if lines[-1:] in b"\n" else file.readline())


def _read_header(file: BinaryIO) -> bytes:
    header = file.readline()
    line = header.removeprefix(BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        header += (line := file.readline())
    return header


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for location, content in zip(batch["location"], batch["content"], strict=True):
            with open(location.as_py(), "wb") as file:
                file.write(content.as_buffer())
        yield batch.select(["location"])
