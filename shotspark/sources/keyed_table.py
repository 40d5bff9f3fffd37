"""A versioned Parquet table that supports atomic upserts by key."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from shotspark.operators.columns import conform_to_schema, union_by_name
from shotspark.operators.joins import lookup_join
from shotspark.storage import (
    exists,
    join_path,
    list_names,
    read_parquet_table,
    create_small_df,
    get_folder_size,
)


class _TableVersion(NamedTuple):
    """A version folder, which supersedes all earlier versions numbered ``since`` or higher."""

    number: int
    since: int
    folder: str


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table of Parquet versions under ``path``; the latest version wins per key.

    Each upsert appends a version folder, so its cost scales with the update, not the table. A key
    may have many rows; rows with a null key are never replaced. A version is committed only once
    Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged, and
    upserts are idempotent. The latest versions are compacted when there are more than
    ``max_folders``. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: Sequence[str]
    partition_by: Sequence[str] = ()
    max_folders: int = 16

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(self._current())

    def read(self, key_filter: Column | None = None) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes.

        ``key_filter`` is a predicate on the key columns, applied before the versions are joined.
        """
        return self._newest_rows(self._current(), key_filter)

    def initialize(self, df: DataFrame) -> None:
        """Create the table from ``df`` if it does not already exist."""
        if not self.exists():
            self._write(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Replace the stored rows for every key in ``df`` and return the rows written."""
        version_folder = self._write(df)
        if len(versions := self._current()) > self.max_folders:
            self._merge_newest(versions)
        return read_parquet_table(self.spark, version_folder, self.schema)

    def obsolete_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete between writes."""
        active_versions = self._current()
        return [
            version.folder
            for version in self._versions()
            if version not in active_versions
        ]

    def _versions(self) -> list[_TableVersion]:
        return [
            _TableVersion(int(match[1]), int(match[2]), join_path(self.path, name))
            for name in list_names(self.spark, self.path)
            if (match := re.fullmatch("([0-9]{10})-since-([0-9]+)", name))
        ]

    def _current(self) -> list[_TableVersion]:
        """Return the committed versions that have not been superseded, oldest first."""
        active_versions: list[_TableVersion] = []
        for version in reversed(self._versions()):
            is_superseded = (
                active_versions and version.number >= active_versions[0].since
            )
            if not is_superseded and exists(
                self.spark, join_path(version.folder, "_SUCCESS")
            ):
                active_versions.insert(0, version)
        return active_versions

    def _newest_rows(
        self, versions: list[_TableVersion], key_filter: Column | None = None
    ) -> DataFrame:
        if not versions:
            return create_small_df(self.spark, [], self.schema)
        version_dfs = [
            read_parquet_table(self.spark, version.folder, self.schema)
            for version in versions
        ]
        base_df, *delta_dfs = (
            version_dfs
            if key_filter is None
            else [df.filter(key_filter) for df in version_dfs]
        )
        if not delta_dfs:
            return base_df
        changes_df = union_by_name(
            delta_df.withColumn("_version", lit(index))
            for index, delta_df in enumerate(delta_dfs)
        )
        latest_versions_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        unchanged_df = lookup_join(
            base_df, latest_versions_df.select(*self.key), self.key, "left_anti"
        )
        if len(delta_dfs) > 1:
            changes_df = lookup_join(changes_df, latest_versions_df, self.key)
            changes_df = changes_df.filter("_newest IS NULL OR _version = _newest")
        return unchanged_df.select(self.schema.names).unionByName(
            changes_df.select(self.schema.names)
        )

    def _merge_newest(self, versions: list[_TableVersion]) -> None:
        """Compact the latest versions into one.

        To limit write amplification, an older version is included only once the newer versions
        together are at least as large.
        """
        sizes = [get_folder_size(self.spark, version.folder) for version in versions]
        start_indices = (
            i for i, size in enumerate(sizes[:-1]) if size <= sum(sizes[i + 1 :])
        )
        versions_to_compact = versions[next(start_indices, -2) :]
        self._write(
            self._newest_rows(versions_to_compact), since=versions_to_compact[0].since
        )

    def _write(self, df: DataFrame, since: int | None = None) -> str:
        next_version = 1 + max(
            (version.number for version in self._versions()), default=0
        )
        folder = join_path(
            self.path, f"{next_version:010d}-since-{since or next_version}"
        )
        df = conform_to_schema(df, self.schema, self.path)
        (
            (df.hint("rebalance", *self.partition_by) if self.partition_by else df)
            .write.partitionBy(*self.partition_by)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .parquet(folder)
        )
        return folder
