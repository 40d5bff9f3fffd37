"""CSV output tables with headers that round-trip losslessly."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shotspark.functions.values import as_column, quoted
from shotspark.operators.columns import conform_to_schema
from shotspark.operators.packing import CommonValues, pack_columns, unpack_columns
from shotspark.operators.partitions import get_shuffle_partitions
from shotspark.settings import file_per_folder
from shotspark.storage import (
    exists,
    estimate_input_bytes,
    join_path,
    materialize_with_metrics,
    scratch_scope,
    write_text_file,
)

# Values may contain line breaks, so files aren't splittable. This limit keeps each file small.
ROWS_PER_FILE = 1_000_000
# Target row count per sort task, small enough to avoid spilling.
ROWS_PER_SORT = 800_000
# Config key for the largest input size, in stored bytes, at which bulky tables stay uncompressed.
MAX_UNCOMPRESSED_BYTES_KEY = "spark.shotspark.plainCsvBytes"
DEFAULT_MAX_UNCOMPRESSED_BYTES = 4 * 2**20

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}
# Null is written as an empty field and an empty string as "". The reader only distinguishes them
# if nullValue is set to a different token, one that never appears in the data.
_NULL_SENTINEL = "\uffff\x1fnull\x1f\uffff"
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "THREE"}


@dataclass(frozen=True)
class CsvTable:
    """A folder of CSV files with headers and a declared schema.

    ``headers`` maps column names to the display names used in the files. Each combination of
    ``partition_by`` values gets its own directory. With ``order_by``, each partition's rows are
    sorted by those columns, nulls last, across its files in name order. ``usual`` lists common
    values of other columns, which are packed into a single number during the sort.

    A ``bulky`` table is many times larger as text than its input. Unless the input is small, its
    files are gzipped, and unsorted rows are written without a shuffle on the partition columns.
    """

    path: str
    schema: StructType
    headers: Mapping[str, str] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    order_by: Sequence[str] = ()
    bulky: bool = False
    usual: CommonValues = field(default_factory=dict)

    def write(self, df: DataFrame) -> DataFrame:
        """Overwrite the table and return its contents as read back from storage."""
        output_df = conform_to_schema(df, self.schema, self.path)
        partition_columns = list(map(quoted, self.partition_by))
        is_large = self.bulky and estimate_input_bytes(
            df
        ) > _get_max_uncompressed_bytes(df.sparkSession)
        with scratch_scope(df.sparkSession), file_per_folder(df.sparkSession):
            if self.order_by:
                output_df = unpack_columns(
                    self._sorted(pack_columns(output_df, self.usual)), self.usual
                )
            elif partition_columns and not is_large:
                output_df = output_df.hint("rebalance", *partition_columns)
            self._save(output_df, _GZIP_OPTIONS if is_large else {})
        return self.read(df.sparkSession)

    def partition(self, values: Mapping[str, object]) -> "CsvTable":
        """Return one partition as its own table. Values must be non-null and need no escaping."""
        path = join_path(
            self.path, *(f"{name}={values[name]}" for name in self.partition_by)
        )
        data_schema = StructType(
            [f for f in self.schema if f.name not in self.partition_by]
        )
        return replace(self, path=path, schema=data_schema, partition_by=())

    def create_if_absent(self, spark: SparkSession) -> None:
        """Write a header-only file if the table does not exist yet."""
        if not exists(spark, self.path):
            quoted_names = (
                '"' + name.replace('"', '""') + '"'
                for name in self._stored_schema().names
            )
            write_text_file(
                spark,
                join_path(self.path, "part-empty.csv"),
                ",".join(quoted_names) + "\n",
            )

    def _sorted(self, df: DataFrame) -> DataFrame:
        sort_keys = [as_column(name).asc_nulls_last() for name in self.order_by]
        sort_keys = [*map(quoted, self.partition_by), *sort_keys]
        # A global sort reads its input twice, first to sample range boundaries. Materializing
        # a columnar copy avoids recomputing the upstream parsing and joins.
        df, metrics = materialize_with_metrics(df)
        num_partitions = math.ceil(metrics["rows"] / ROWS_PER_SORT)
        if num_partitions <= get_shuffle_partitions(df):
            return df.orderBy(*sort_keys)
        return df.repartitionByRange(num_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        )

    def _save(self, df: DataFrame, compression_options: Mapping[str, str]) -> None:
        (
            df.toDF(*self._stored_schema().names)
            .write.mode("overwrite")
            .partitionBy(*self.partition_by)
            .options(
                **_CSV_OPTIONS,
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
            .options(
                maxRecordsPerFile=ROWS_PER_FILE,
                partitionOverwriteMode="static",
                **compression_options,
            )
            .csv(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table with its schema's column names. A mismatched header is an error."""
        stored_schema = self._stored_schema()
        return (
            spark.read.schema(stored_schema)
            .options(**_CSV_OPTIONS, multiLine=True, nullValue=_NULL_SENTINEL)
            .options(mode="FAILFAST", enforceSchema=False)
            .csv(self.path)
            .selectExpr(*map(quoted, stored_schema.names))
            .toDF(*self.schema.names)
        )

    def read_checked(self, spark: SparkSession) -> DataFrame:
        """Like :meth:`read`, but eagerly fetch one row to fail fast before any downstream work."""
        df = self.read(spark)
        df.first()
        return df

    def _stored_schema(self) -> StructType:
        headers = {**self.headers, **{name: name for name in self.partition_by}}
        return StructType(
            [StructField(headers.get(f.name, f.name), f.dataType) for f in self.schema]
        )


def _get_max_uncompressed_bytes(spark: SparkSession) -> int:
    return int(
        spark.conf.get(MAX_UNCOMPRESSED_BYTES_KEY, str(DEFAULT_MAX_UNCOMPRESSED_BYTES))
    )
