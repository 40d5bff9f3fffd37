"""Streaming jobs that maintain the name recovery queue and the player name lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shotspark import league
from shotspark.operators.dedup import last_per_key
from shotspark.plans.names.missing import unnamed_shooters
from shotspark.plans.names.recovery import REQUEST_ORDER, with_page_names
from shotspark.schemas import BIGINT, STRING, struct
from shotspark.sources.tables import read_table_stream
from shotspark.storage import (
    join_path,
    make_folder,
    resolve_output_folder,
    overwrite_partitions,
    read_parquet_table,
)
from shotspark.streaming.sinks import for_each_batch, upsert_rows

_QUEUE_SCHEMA = struct(player_id=BIGINT, reason=STRING, batch=BIGINT)


def stream_missing_name_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add each shooter with a missing name to ``name_queue`` once, when their first shot arrives.

    Players are deduplicated with an anti join against the queue. A streaming ``dropDuplicates``
    would also work, but causes skew by sending all rows for a high-volume shooter to one task.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "name_queue")
    queue_path = join_path(folder, "rows")
    make_folder(spark, queue_path)

    def enqueue(batch_df: DataFrame, batch_id: int) -> None:
        queued_df = read_parquet_table(spark, queue_path, _QUEUE_SCHEMA).filter(
            col("batch") < batch_id
        )
        new_players_df = unnamed_shooters(batch_df, input_dir).join(
            queued_df, "player_id", "left_anti"
        )
        overwrite_partitions(
            new_players_df.withColumn("batch", lit(batch_id)), queue_path, ["batch"]
        )

    buckets_df = read_table_stream(spark, input_dir, "shot_buckets")
    for_each_batch(
        buckets_df.select("player_id", *league.COUNT_COLUMNS), folder, enqueue
    )
    return read_parquet_table(spark, queue_path, _QUEUE_SCHEMA).drop("batch")


def stream_latest_page_names(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each player's latest usable page into ``page_names``, regardless of arrival order."""
    pages_df = with_page_names(
        read_table_stream(spark, input_dir, "player_pages")
    ).filter("name_tags >= 2")
    pages_df = pages_df.select("player_id", "player_name", "fetch_id", "fetched_at")
    folder = join_path(resolve_output_folder(spark, output_dir), "page_names")
    latest_df = last_per_key(pages_df, ["player_id"], REQUEST_ORDER)
    return upsert_rows(spark, latest_df, folder, ["player_id"])


JOBS = (stream_missing_name_ids, stream_latest_page_names)
