"""Readers for the input tables at ``<input_dir>/<name>.parquet``, each a file or a folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from shotspark import schemas
from shotspark.operators.columns import conform_to_schema
from shotspark.storage import is_folder, join_path

# Backlogs are processed in independently committed micro-batches of about this size per core.
BATCH_BYTES_PER_CORE = 2**30


def table_path(input_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return join_path(input_dir, f"{name}.parquet")


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table, validating it against its declared schema and reordering to match."""
    return conform_to_schema(
        spark.read.parquet(table_path(input_dir, name)), schemas.TABLES[name], name
    )


def create_stream_reader(spark: SparkSession, schema: StructType) -> DataStreamReader:
    """Create a file stream reader that processes every new file regardless of its age."""
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    # By default, Spark ignores new files more than a week older than the latest file it has seen.
    options = {"maxFileAge": "36500d", "maxBytesPerTrigger": batch_bytes}
    return spark.readStream.schema(schema).options(**options)


def read_table_stream(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing and newly added files."""
    reader = create_stream_reader(spark, schemas.TABLES[name])
    path = table_path(input_dir, name)
    # The file stream source requires a folder or a glob, so a single file is passed as a glob.
    return reader.parquet(
        path if is_folder(spark, path) else f"{path[:-1]}[{path[-1]}]"
    )
