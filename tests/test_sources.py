import csv
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, isnotnull, spark_partition_id

from shotspark.functions.filenames import is_top_level_csv
from shotspark.operators.columns import SchemaError
from shotspark.schemas import BIGINT, DOUBLE, SHOT_COUNTS, STRING, struct
from shotspark.sources import mounted_files
from shotspark.sources.csv_lines import LATIN_1, CsvFiles
from shotspark.sources.csv_records import parse_records
from shotspark.sources.csv_table import CsvTable
from shotspark.sources.keyed_table import KeyedTable
from shotspark.sources.raw_files import list_files, unpack_files
from shotspark.sources.tables import read_table
from shotspark.storage import (
    materialize,
    drop_materialized,
    scratch_scope,
    get_shared_root,
    create_small_df,
)
from tests.comparing import assert_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)


def test_cleanup_deletes_only_scratch_tables(spark, tmp_path):
    def exists_on_disk(files):
        return Path(files[0].removeprefix("file:")).exists()

    with scratch_scope(spark) as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert not exists_on_disk(temp_df.inputFiles()) and retained_df.count() == 3

    retained_df.write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    drop_materialized(retained_df, external_df)
    assert not exists_on_disk(retained_df.inputFiles()) and exists_on_disk(
        external_df.inputFiles()
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_read_table_validates_schema(spark, tmp_path):
    invalid_df = spark.createDataFrame([(1, "1")], "line_no int, team_id string")
    invalid_df.write.parquet(str(tmp_path / "teams.parquet"))
    with pytest.raises(
        SchemaError, match="team_id should be bigint.*team_name .* absent"
    ):
        read_table(spark, str(tmp_path), "teams")


def test_csv_table_round_trip_is_lossless(spark, tmp_path):
    test_chars = ['"', "\\", ",", "\r", "\n", " ", "\x00", "#", "\ufeff", "a"]
    texts = [
        None,
        "NA",
        *("".join(chars) for n in range(5) for chars in product(test_chars, repeat=n)),
    ]
    rows = [(text, i, 0.1 * i, text) for i, text in enumerate(texts)]
    schema = struct(first=STRING, number=BIGINT, share=DOUBLE, last=STRING)
    table = CsvTable(str(tmp_path), schema, {"share": "WS/48 in %."})
    assert_rows(table.write(create_small_df(spark, rows, schema)), rows)


def test_csv_table_write_overwrites_and_sorts_across_files(spark, tmp_path, configured):
    schema = struct(part=BIGINT, x=BIGINT, id=BIGINT)
    table = CsvTable(str(tmp_path), schema, partition_by=["part"], order_by=["x"])
    table.write(create_small_df(spark, [(7, 7, 7)], schema))
    df = spark.range(300).selectExpr(
        "id % 2 AS part", "nullif(id * 37 % 101, 5) AS x", "id"
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert table.write(df).count() == 300

    files = sorted((tmp_path / "part=0").glob("*.csv"))
    values = [
        row["x"]
        for path in files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(files) > 1 and values[-1] == ""
    assert values == sorted(values, key=lambda text: int(text or 999))


def test_csv_table_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        CsvTable(str(tmp_path), struct(a=BIGINT, b=BIGINT)).read_checked(spark)


@pytest.mark.parametrize("split_bytes", [397, 10**9])
def test_unpacked_files_match_packed_files(
    spark, awkward_league, tmp_path, split_bytes
):
    files_df = read_table(spark, awkward_league, "shot_files")
    folder = tmp_path / "new é+%"
    unpack_files(files_df, "csv_text", str(folder))
    assert list(tmp_path.iterdir()) == [folder]
    (folder / "year=2020").mkdir()
    (folder / "year=2020" / "nested.csv").write_text("team_id\n1\n")

    packed = CsvFiles(files_df.filter(is_top_level_csv("file_path")))
    unpacked = CsvFiles.in_folder(
        spark, str(folder), is_top_level_csv, split_bytes=split_bytes
    )
    assert_rows(
        unpacked.listing().select("file_path"),
        packed.listing().select("file_path").collect(),
    )
    assert_rows(unpacked.headers(), packed.headers().collect())
    records = [
        parse_records(files, SHOT_COUNTS).drop("line_key")
        for files in (unpacked, packed)
    ]
    assert_rows(records[0], records[1].collect())


@pytest.mark.parametrize("split_bytes", [1, 7, 10**9])
def test_every_data_line_is_accepted_or_rejected_in_file_order(
    spark, tmp_path, split_bytes
):
    # Synthetic Latin-1 file with a byte-order mark, whose last line ends in a bare CR.
    lines = [*(f"José,{number}" for number in range(30)), "cut", "last,3\r"]
    content = "\r\n".join(["", "name,id", *lines[:9], "", *lines[9:]])
    (tmp_path / "_names").write_bytes(b"\xef\xbb\xbf" + content.encode("latin-1"))
    (tmp_path / ".marked").write_bytes(b"\xef\xbb\xbfid\n77")
    files = CsvFiles.in_folder(spark, str(tmp_path), isnotnull, LATIN_1, split_bytes)
    records = parse_records(files, struct(id=BIGINT)).collect()
    records.sort(key=lambda record: (record.file_path, record.line_key))
    assert [record.raw_line for record in records] == ["77", *lines]
    outcomes = [record.reason or record.id for record in records]
    assert outcomes == [77, *range(30), "field_count", "bad_integer"]


def test_subfolders_are_listed_in_parallel(spark, tmp_path):
    paths = [
        "top",
        *(f"_{n}/{name}" for n in range(24) for name in ("a:b", ".deep/er/c")),
    ]
    for path in paths:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(path)
    (tmp_path / "empty").mkdir()

    listing = list_files(spark, str(tmp_path))
    assert_rows(
        listing.select("file_path", "bytes"), [(path, len(path)) for path in paths]
    )
    partition_ids = [pid for (pid,) in listing.select(spark_partition_id()).collect()]
    assert max(map(partition_ids.count, partition_ids)) < 24
    assert_rows(
        list_files(spark, str(tmp_path / "top")).select("file_path"), [("top",)]
    )
    assert_rows(list_files(spark, str(tmp_path / "empty")), [])


def test_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(mounted_files, "ENTRIES_PER_BATCH", 2)
    for name in "abcde":
        (tmp_path / name).touch()
    batches = [
        batch["location"].to_pylist()
        for batch in mounted_files.iter_entry_batches(str(tmp_path))
    ]
    assert [len(batch) for batch in batches] == [2, 2, 1]
    assert {Path(location).name for batch in batches for location in batch} == set(
        "abcde"
    )


class TestKeyedTable:
    SCHEMA = struct(key=BIGINT, value=STRING)

    @pytest.fixture
    def table(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path / "table"), self.SCHEMA, ["key"], max_folders=3
        )

    @pytest.fixture
    def rows(self, spark):
        return lambda *values: create_small_df(spark, values, self.SCHEMA)

    def test_upsert_replaces_all_rows_with_matching_keys(self, table, rows):
        assert_rows(table.read(), [])
        table.initialize(rows((1, "a"), (1, "b"), (2, "c"), (None, "d")))
        table.initialize(rows((9, "ignored")))
        table.upsert(rows((1, "e"), (3, "f"), (None, "g")))
        table.upsert(rows((3, "h"), (3, "h")))
        expected = [(1, "e"), (2, "c"), (3, "h"), (3, "h"), (None, "d"), (None, "g")]
        assert_rows(table.read(), expected)

    def test_uncommitted_upsert_is_ignored(self, table, rows):
        table.initialize(rows((1, "old")))
        table.upsert(rows((1, "half"), (2, "half")))
        upsert_dir = max(Path(table.path).iterdir())
        (upsert_dir / "_SUCCESS").unlink()
        assert_rows(table.read(), [(1, "old")])

        table.upsert(rows((1, "new")))
        assert_rows(table.read(), [(1, "new")])
        assert table.obsolete_folders() == [str(upsert_dir)]

    def test_repeated_upserts_trigger_compaction(self, table, rows):
        for i in range(5):
            table.upsert(rows((i % 3, str(i))))
        assert_rows(table.read(), [(0, "3"), (1, "4"), (2, "2")])
        assert len(table.obsolete_folders()) == 4

    def test_small_upserts_do_not_rewrite_large_table(self, spark, table, rows):
        table.initialize(spark.range(50_000).selectExpr("id AS key", "'old' AS value"))
        for i in range(7):
            table.upsert(rows((i % 2, str(i)), (None, "extra")))
        assert min(Path(table.path).iterdir()) not in map(
            Path, table.obsolete_folders()
        )
        assert_rows(table.read(col("key") < 3), [(0, "6"), (1, "5"), (2, "old")])
        assert table.read().count() == 50_007

    def test_uncommitted_compaction_is_ignored(self, table, rows):
        for i in range(4):
            table.upsert(rows((i, "x")))
        compacted_dir = max(Path(table.path).iterdir())
        (compacted_dir / "_SUCCESS").unlink()
        assert (
            table.obsolete_folders() == [str(compacted_dir)]
            and table.read().count() == 4
        )
