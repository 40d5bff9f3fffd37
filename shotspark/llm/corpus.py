"""Shared helpers for reading and normalising the corpus tables."""

from string import punctuation
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, max_by, struct

from shotspark.functions.values import alias_columns
from shotspark.operators.joins import lookup_join
from shotspark.sources.tables import table_path

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MiB, unless the session already sets a size.

    Each task holds several copies of a batch outside the JVM heap, which is costly at Spark's
    default of 64 MiB.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def read_corpus_table(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``conversations`` table."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(table_path(input_dir, name))


def null_to_empty(column: str) -> Column:
    """Cast the column to string and replace nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and a non-null ``text``, dropping other columns to avoid name collisions."""
    configure_arrow_batch_size(docs.sparkSession)
    return docs.select(
        *alias_columns(doc_id=col("doc_id").cast("bigint"), text=null_to_empty("text"))
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, keeping the row whose text sorts last.

    Rows with a null id are all kept. Only rows with duplicate ids are shuffled.
    """
    keyed_df = docs.select(
        "doc_id", *alias_columns(text=null_to_empty("text"), row=struct("*"))
    )
    duplicate_ids = (
        keyed_df.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    if duplicate_ids.isEmpty():
        return docs
    keyed_df = lookup_join(keyed_df, duplicate_ids, ["doc_id"])
    deduplicated_df = (
        keyed_df.filter("count > 1")
        .groupBy("doc_id")
        .agg(max_by("row", "text").alias("row"))
    )
    return (
        keyed_df.filter("count IS NULL")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def select_unique_texts(docs: DataFrame) -> DataFrame:
    """Like :func:`select_document_texts`, but with a unique, non-null ``doc_id`` to use as a key."""
    return deduplicate_by_id(select_document_texts(docs).filter("doc_id IS NOT NULL"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document is in ``fold``, based only on a hash of ``doc_id``. Never null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(
        uri if uri.startswith("/") else quote(uri, safe=punctuation)
    )
