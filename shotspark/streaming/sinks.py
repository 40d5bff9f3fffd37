"""Idempotent streaming sinks that are safe under micro-batch replay."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shotspark.operators.joins import BROADCAST_BYTES_CONF_KEY
from shotspark.settings import file_per_folder
from shotspark.sources.keyed_table import KeyedTable
from shotspark.storage import join_path, read_parquet_table, scratch_scope

_LOW_CARDINALITY_PARTITIONS = 4


def create_low_cardinality_session(spark: SparkSession) -> SparkSession:
    """Clone the session for a streaming aggregation with low, bounded key cardinality.

    A streaming query opens one state store per shuffle partition, so the clone uses few partitions.
    """
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if session.conf.isModifiable(name) or name == BROADCAST_BYTES_CONF_KEY:
            session.conf.set(name, value)
    session.conf.set("spark.sql.shuffle.partitions", _LOW_CARDINALITY_PARTITIONS)
    return session


def _start(writer: DataStreamWriter, folder: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", join_path(folder, "checkpoint"))
    return writer.trigger(availableNow=True).start()


def _await_and_stop(query: StreamingQuery) -> None:
    try:
        query.awaitTermination()
    finally:
        query.stop()


def append_rows(
    stream_df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append the stream exactly once to the ``rows`` table in ``folder`` and return the table."""
    path = join_path(folder, "rows")
    writer = stream_df.writeStream.format("parquet").option("path", path)
    with file_per_folder(stream_df.sparkSession) if partition_by else nullcontext():
        _await_and_stop(
            _start(
                writer.partitionBy(*partition_by) if partition_by else writer, folder
            )
        )
    return read_parquet_table(stream_df.sparkSession, path, stream_df.schema)


def upsert_rows(
    spark: SparkSession,
    aggregate_df: DataFrame,
    folder: str,
    key_columns: Sequence[str],
) -> DataFrame:
    """Upsert a streaming aggregate into the ``rows`` table in ``folder`` and return the table."""
    table = KeyedTable(
        spark, join_path(folder, "rows"), aggregate_df.schema, key_columns
    )
    for_each_batch(
        aggregate_df, folder, lambda updates_df, _: table.upsert(updates_df), "update"
    )
    return table.read()


def for_each_batch(
    stream_df: DataFrame,
    folder: str,
    batch_fn: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Call ``batch_fn`` with each micro-batch and its ID. A batch may be replayed after a restart.

    Scratch tables created by ``batch_fn`` are scoped to that call.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            batch_fn(batch_df, batch_id)

    _await_and_stop(
        _start(
            stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch),
            folder,
        )
    )
