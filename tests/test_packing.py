"""Test that common values are packed into one integer for a shuffle and others are preserved."""

import random

from shotspark import league
from shotspark.operators.packing import pack_columns, unpack_columns
from shotspark.plans.shots.cleaning import stored_quarters
from tests.comparing import assert_rows
from tests.leagues import to_arrow_table, bucket
from tests.task_metrics import recorded_tasks


def test_round_trip_preserves_out_of_domain_values_and_nulls(spark):
    rows = [
        (text, n)
        for text in ("a", "A", "b", "b ", "", None)
        for n in (0, 2, 3, -1, None)
    ]
    df = spark.createDataFrame(rows, "s string, n bigint")
    domains = {"s": ["a", "b"], "n": range(3)}
    unpacked = unpack_columns(pack_columns(df, domains).repartition(2), domains)
    assert unpacked.dtypes == df.dtypes
    assert_rows(unpacked, rows)


def test_packing_reduces_shuffle_bytes(spark, tmp_path):
    rng = random.Random(0)
    domains = dict.fromkeys(league.COUNT_COLUMNS, range(3)) | league.LABEL_VALUES
    rows = [
        bucket(i, **{k: rng.choice([*v]) for k, v in domains.items()})
        for i in range(2_000)
    ]
    counts = spark.createDataFrame(to_arrow_table("shot_buckets", rows))
    shuffle_bytes = []
    for df in (counts, pack_columns(counts, stored_quarters(str(tmp_path)).usual)):
        with recorded_tasks(spark, tmp_path) as tasks:
            df.repartition(2, "row_id").collect()
        shuffle_bytes.append(sum(task.bytes_shuffled for task in tasks))
    assert shuffle_bytes[1] < 0.75 * shuffle_bytes[0]
