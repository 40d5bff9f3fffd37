"""Structured Streaming jobs over delivered shot files and raw shot count rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    unix_seconds,
)

from shotspark import league
from shotspark.functions.values import alias_columns, sum_where
from shotspark.operators.dedup import last_per_key
from shotspark.operators.joins import lookup_join
from shotspark.operators.partitions import scale_shuffle_partitions
from shotspark.plans.deliveries.files import arriving_shot_files, parse_and_materialize
from shotspark.plans.shots.cleaning import MERGED_SEASON_TYPES, build_quarter_rows
from shotspark.plans.shots.counts import (
    unpivot_by_shot_type,
    expand_shots,
    labels_known,
    aggregate_make_rates,
    filter_season_types,
    with_label_values,
    with_season,
    with_totals,
)
from shotspark.plans.shots.quality import ARRIVAL_ORDER, BUCKET_ID_COLUMNS, BUCKET_KEY
from shotspark.plans.stages import run_concurrently
from shotspark.schemas import BIGINT, STRING, struct, columns_of_type
from shotspark.settings import use_small_splits
from shotspark.sources.csv_records import accepted, rejected
from shotspark.sources.keyed_table import KeyedTable
from shotspark.sources.tables import read_table_stream
from shotspark.storage import (
    join_path,
    resolve_output_folder,
    overwrite_partitions,
    scratch_scope,
)
from shotspark.streaming.sinks import (
    append_rows,
    for_each_batch,
    create_low_cardinality_session,
    upsert_rows,
)

_FILE_SUMMARY_SCHEMA = struct(
    file_path=STRING,
    year=BIGINT,
    season_type=STRING,
    **columns_of_type("accepted_rows rejected_lines shots", BIGINT),
)
_PLAYER_GAME_KEY = ("game_id", "player_id")
# Game IDs are assigned chronologically, so a micro-batch spans only a few ID ranges. The ranges
# are mapped round-robin onto a fixed number of partitions.
_GAMES_PER_RANGE = 1_024
_GAME_PARTITIONS = 4_096
_TOTAL_COLUMNS = ("shots", "makes", "points")
_GAME_TOTALS_SCHEMA = struct(
    **columns_of_type([*_PLAYER_GAME_KEY, "buckets", *_TOTAL_COLUMNS], BIGINT)
)


def stream_shot_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each new shot file once and return per-file counts of rows, rejected lines and shots.

    Under ``loaded_files``, valid rows are written to ``accepted``, partitioned by season, and
    malformed lines to ``rejected``. Both tables are also partitioned by batch ID, so a replayed
    micro-batch overwrites its own output.
    """
    folder = join_path(resolve_output_folder(spark, output_dir), "loaded_files")
    accepted_path = join_path(folder, "accepted")
    rejected_path = join_path(folder, "rejected")
    summary_table = KeyedTable(
        spark, join_path(folder, "files"), _FILE_SUMMARY_SCHEMA, ["file_path"]
    )
    with scratch_scope(spark):
        file_stream, read_files = arriving_shot_files(
            spark, input_dir, join_path(folder, "arrivals")
        )

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        records_df = parse_and_materialize(read_files(files_df))
        accepted_df = with_season(accepted(records_df), "file_path").withColumn(
            "batch", lit(batch_id)
        )
        rejected_df = rejected(records_df).withColumn("batch", lit(batch_id))
        run_concurrently(
            spark,
            lambda: overwrite_partitions(
                accepted_df, accepted_path, [*league.SEASON, "batch"]
            ),
            lambda: overwrite_partitions(rejected_df, rejected_path, ["batch"]),
            lambda: summary_table.upsert(_summarize_files(files_df, records_df)),
        )

    for_each_batch(file_stream, folder, load_batch)
    return summary_table.read()


def _summarize_files(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    aggregations = {
        "accepted_rows": count_if(is_accepted),
        "rejected_lines": count("reason"),
        "shots": sum_where("shots", is_accepted),
    }
    counts_df = (
        with_totals(records_df).groupBy("file_path").agg(*alias_columns(**aggregations))
    )
    file_seasons_df = with_season(files_df.select("file_path"), "file_path")
    return file_seasons_df.join(counts_df, "file_path", "left").fillna(
        0, list(aggregations)
    )


def stream_merged_shots(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode count rows into shots with names and encoded labels, appended to ``coded_shots``."""
    buckets_df = with_season(read_table_stream(spark, input_dir, "shot_buckets"))
    encoded_df = with_label_values(
        filter_season_types(buckets_df, *MERGED_SEASON_TYPES)
    )
    shots_df = expand_shots(build_quarter_rows(encoded_df, input_dir)).select(
        *league.SHOT_KEY,
        *league.SEASON,
        *("team", "opponent", "player", "player_id", "game_id", "quarter"),
        *league.LABEL_COLUMNS,
    )
    folder = join_path(resolve_output_folder(spark, output_dir), "coded_shots")
    return append_rows(shots_df, folder, league.SEASON)


def _utc_week_start(timestamp_col: str) -> Column:
    """Return the Monday on or before the timestamp, in UTC regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp_col) / 86_400).cast("int")
    # Epoch day 0 (1970-01-01) was a Thursday, three days after a Monday.
    return date_from_unix_date(epoch_day - pmod(epoch_day + 3, lit(7)))


def stream_weekly_make_rates(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate shots, make rate and unknown labels by ingestion week to monitor feed quality."""
    counts_df = unpivot_by_shot_type(
        read_table_stream(
            create_low_cardinality_session(spark), input_dir, "shot_buckets"
        )
    )
    counts_df = counts_df.withColumn("week_start", _utc_week_start("received_at"))
    key_columns = ("week_start", "attempt_type")
    weekly_df = aggregate_make_rates(
        counts_df, *key_columns, uncoded_shots=sum_where("shots", ~labels_known())
    )
    folder = join_path(resolve_output_folder(spark, output_dir), "weekly_rates")
    return upsert_rows(spark, weekly_df, folder, key_columns)


def stream_corrected_game_totals(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally maintain per-player game totals as count rows are redelivered or corrected.

    Corrections can arrive arbitrarily late, so the latest row per bucket is stored in a table
    rather than in the state store. Each micro-batch reads only the partitions containing its games
    and recomputes only the affected games and players. Deduplication requires a sort, so shuffle
    partitions scale with the batch size to keep task size bounded.
    """
    stream_df = with_totals(
        read_table_stream(spark, input_dir, "shot_buckets").dropna(
            subset=BUCKET_ID_COLUMNS
        )
    )
    game_range = expr(
        f"pmod(game_id DIV {_GAMES_PER_RANGE}, {_GAME_PARTITIONS}) AS game_range"
    )
    stream_df = stream_df.select(
        *BUCKET_KEY, *ARRIVAL_ORDER, *_TOTAL_COLUMNS, game_range
    )
    folder = join_path(resolve_output_folder(spark, output_dir), "game_totals")
    buckets_path = join_path(folder, "buckets")
    buckets_table = KeyedTable(
        spark,
        buckets_path,
        stream_df.schema,
        _PLAYER_GAME_KEY,
        partition_by=["game_range"],
    )
    totals_table = KeyedTable(
        spark, join_path(folder, "rows"), _GAME_TOTALS_SCHEMA, _PLAYER_GAME_KEY
    )

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        input_dfs = [batch_df]
        if buckets_table.exists():
            range_ids = [
                range_id
                for (range_id,) in batch_df.select("game_range").distinct().collect()
            ]
            existing_df = buckets_table.read(col("game_range").isin(range_ids))
            affected_keys_df = batch_df.select(*_PLAYER_GAME_KEY).distinct()
            batch_df = batch_df.unionByName(
                lookup_join(
                    existing_df, affected_keys_df, _PLAYER_GAME_KEY, "left_semi"
                )
            )
            input_dfs.append(existing_df)
        with scale_shuffle_partitions(*input_dfs):
            latest_df = buckets_table.upsert(
                last_per_key(batch_df, BUCKET_KEY, ARRIVAL_ORDER)
            )
        aggregations = alias_columns(
            buckets=count("*"), **{name: F.sum(name) for name in _TOTAL_COLUMNS}
        )
        with scale_shuffle_partitions(latest_df):
            totals_table.upsert(latest_df.groupBy(*_PLAYER_GAME_KEY).agg(*aggregations))

    with use_small_splits(spark):
        for_each_batch(stream_df, folder, merge_batch)
    return totals_table.read()


JOBS = (
    stream_shot_files,
    stream_merged_shots,
    stream_weekly_make_rates,
    stream_corrected_game_totals,
)
