"""Persist responses individually from tasks so they survive a killed task or job.

Spark commits a job's output only when the whole job succeeds. A journal is a separate folder with
one small Parquet file per key. Each file is written under a hidden temporary name and then renamed,
so writes are atomic and Spark can read the folder as a table at any time.
"""

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import SparkSession

from shotspark.storage import resolve_uri, join_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Journal:
    """A response journal in ``folder`` on the file system ``files``; disabled if that is None."""

    files: FileSystem | None = None
    folder: str = ""

    def once(self, key: object, request: Callable[[], pa.Table]) -> pa.Table:
        """Return the stored response for ``key``, or call ``request`` and persist its result first."""
        if self.files is None:
            return request()
        path = join_path(
            self.folder, f"{sha256(str(key).encode()).hexdigest()}.parquet"
        )
        if self.files.get_file_info(path).is_file:
            with pq.ParquetFile(path, filesystem=self.files) as parquet_file:
                return parquet_file.read()
        response = request()
        temp_path = join_path(self.folder, f".{uuid.uuid4().hex}")
        pq.write_table(response, temp_path, filesystem=self.files)
        self.files.move(temp_path, path)
        return response


def open_journal(spark: SparkSession, folder: str) -> Journal:
    """Open the journal in an existing folder, or return a disabled one if PyArrow can't access it."""
    try:
        filesystem, path = FileSystem.from_uri(
            quote(resolve_uri(spark, folder), safe=punctuation)
        )
        if filesystem.get_file_info(path).type != FileType.Directory:
            raise FileNotFoundError(path)
    except (pa.ArrowException, OSError) as error:
        log.warning(
            "no journal in %s, so a killed batch will be sent again: %s", folder, error
        )
        return Journal()
    return Journal(filesystem, path)
