"""Data quality checks on shot buckets: validation, label coverage, reconciliation, duplicates."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    struct,
    when,
    zeroifnull,
)

from shotspark import league, schemas
from shotspark.functions.values import any_of, alias_columns, recode, sum_where
from shotspark.operators.dedup import last_per_key
from shotspark.operators.partitions import scale_shuffle_partitions
from shotspark.plans.shots.counts import makes_and_shots, read_buckets, with_totals
from shotspark.settings import use_small_splits
from shotspark.sources.tables import read_table
from shotspark.storage import join_path, materialize, resolve_output_folder, write_table

# BUCKET_KEY is a bucket's natural key. Its latest version is the last row by ARRIVAL_ORDER.
BUCKET_ID_COLUMNS = ("game_id", "player_id", "period")
BUCKET_KEY = (*BUCKET_ID_COLUMNS, *league.LABEL_COLUMNS)
ARRIVAL_ORDER = ("received_at", "row_id")


def _validation_rules() -> Iterator[tuple[str, str, Column]]:
    """Yield each validation rule as (column name, problem, failure condition)."""
    for name in schemas.SHOT_COUNTS.names:
        yield name, "missing", col(name).isNull()
    for name in league.COUNT_COLUMNS:
        yield name, "negative", col(name) < 0
    for shot_type in league.SHOT_TYPES:
        yield shot_type.makes, "makes_exceed_attempts", col(shot_type.makes) > col(
            shot_type.attempts
        )
    for name, mapping in league.LABEL_VALUES.items():
        yield name, "unknown_label", ~col(name).isin(*mapping)


def validate_shot_buckets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the shot buckets, quarantine invalid rows and return one row per rule violation.

    Valid rows are written to ``validated/quality=sound``, and invalid rows to
    ``validated/quality=flawed``.
    """
    rules = list(_validation_rules())
    quality = when(any_of(failed for _, _, failed in rules), "flawed").otherwise(
        "sound"
    )
    written_df = write_table(
        read_table(spark, input_dir, "shot_buckets").withColumn("quality", quality),
        join_path(resolve_output_folder(spark, output_dir), "validated"),
        partition_by=["quality"],
    )
    string_cols = {name: col(name).cast("string") for name in schemas.SHOT_COUNTS.names}
    rule_results = [
        struct(
            *alias_columns(
                failed=failed,
                column_name=name,
                problem=problem,
                bad_value=string_cols[name],
            )
        )
        for name, problem, failed in rules
    ]
    invalid_df = written_df.filter("quality = 'flawed'")
    return (
        invalid_df.select("row_id", inline(array(*rule_results)))
        .filter("failed")
        .drop("failed")
    )


def label_recode_census(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows and shots per context label. Unmapped labels have a null ``label_value``."""
    combinations_df = (
        with_totals(read_table(spark, input_dir, "shot_buckets"))
        .groupBy(*league.LABEL_COLUMNS)
        .agg(*alias_columns(bucket_rows=count("*"), shots=F.sum("shots")))
    )
    label_structs = [
        struct(
            *alias_columns(
                column_name=name, label=col(name), label_value=recode(name, mapping)
            )
        )
        for name, mapping in league.LABEL_VALUES.items()
    ]
    return (
        combinations_df.select(inline(array(*label_structs)), "bucket_rows", "shots")
        .groupBy("column_name", "label", "label_value")
        .agg(*alias_columns(bucket_rows=F.sum("bucket_rows"), shots=F.sum("shots")))
    )


def reconcile_shot_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile declared counts against the shots derived from them, by season and shot type."""

    def build_totals_struct(shot_type: league.ShotType) -> Column:
        makes, shots = makes_and_shots(shot_type)
        is_mismatched = (shots != zeroifnull(shot_type.attempts)) | (
            makes != zeroifnull(shot_type.makes)
        )
        fields = alias_columns(
            attempt_type=shot_type.code,
            declared_attempts=sum_where(shot_type.attempts),
            declared_makes=sum_where(shot_type.makes),
            shots=F.sum(shots),
            makes=F.sum(makes),
            mismatched_rows=count_if(is_mismatched),
        )
        return struct(*fields)

    return (
        read_buckets(spark, input_dir)
        .groupBy(*league.SEASON)
        .agg(array(*map(build_totals_struct, league.SHOT_TYPES)).alias("types"))
        .select(*league.SEASON, inline("types"))
    )


def latest_bucket_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate the shot buckets, keeping the latest row for each key.

    ``versions`` is the number of rows with that key, and ``corrected`` is true if their counts
    differ. Rows with a null game, player or period are never treated as duplicates.
    """
    has_null_key = any_of(col(name).isNull() for name in BUCKET_ID_COLUMNS)
    buckets_df = read_table(spark, input_dir, "shot_buckets")
    counts_struct = struct(*league.COUNT_COLUMNS)
    latest_df = last_per_key(
        buckets_df.withColumn("alone", when(has_null_key, col("row_id"))),
        [*BUCKET_KEY, "alone"],
        ARRIVAL_ORDER,
        versions=count("*"),
        corrected=F.min(counts_struct) != F.max(counts_struct),
    )
    with use_small_splits(spark), scale_shuffle_partitions(buckets_df):
        return materialize(latest_df.drop("received_at", "alone"))


JOBS = (
    validate_shot_buckets,
    label_recode_census,
    reconcile_shot_counts,
    latest_bucket_rows,
)
