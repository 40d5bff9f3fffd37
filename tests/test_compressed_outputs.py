"""Tests that large cleaning outputs are written as gzipped CSV with no data loss between stages."""

import gzip

from shotspark.plans.shots import cleaning, sql
from shotspark.sources.csv_table import MAX_UNCOMPRESSED_BYTES_KEY
from tests.comparing import assert_same_table, run_sql


def test_large_outputs_are_gzipped_without_data_loss(
    spark, configured, awkward_league, tmp_path
):
    with configured({MAX_UNCOMPRESSED_BYTES_KEY: "0"}):
        quarters_df = cleaning.quarter_table(spark, awkward_league, str(tmp_path))
        merged_df = cleaning.merged_shots(spark, awkward_league, str(tmp_path))
    assert_same_table(quarters_df, run_sql(sql.QUARTER_TABLE, awkward_league))
    assert_same_table(merged_df, run_sql(sql.MERGED_SHOTS, awkward_league))
    for table in ("quarters", "shots", "merged"):
        part_files = list((tmp_path / table).rglob("part-*"))
        assert part_files and all(file.name.endswith(".csv.gz") for file in part_files)
        headers = {
            gzip.decompress(file.read_bytes()).partition(b"\n")[0]
            for file in part_files
        }
        assert len(headers) == 1 and b"Team,Opponent,Player,Player ID" in headers.pop()
