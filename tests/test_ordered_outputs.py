"""Test that ordered outputs are sorted in tasks of bounded size."""

import pytest

from shotspark.settings import setting
from shotspark.sources.csv_table import CsvTable
from tests.task_metrics import recorded_tasks


def test_sort_task_count_scales_with_row_count(
    spark, configured, monkeypatch, tmp_path
):
    monkeypatch.setattr("shotspark.sources.csv_table.ROWS_PER_SORT", 500)
    df = spark.range(6_000).selectExpr("string(id % 2) AS part", "id * 7 % 6000 AS x")
    table = CsvTable(
        str(tmp_path / "out"), df.schema, partition_by=["part"], order_by=["x"]
    )
    with configured({"spark.sql.shuffle.partitions": "2"}):
        original_conf = spark.conf.getAll
        with recorded_tasks(spark, tmp_path) as tasks:
            table.write(df)
        assert spark.conf.getAll == original_conf
    assert max(task.rows_written for task in tasks if task.memory) <= 1_000
    for part in (0, 1):
        files = sorted((tmp_path / "out" / f"part={part}").glob("*.csv"))
        stored = [int(x) for file in files for x in file.read_text().split()[1:]]
        assert stored == list(range(part, 6_000, 2))


def test_setting_is_restored_after_last_context_exits_even_on_error(spark):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    first_context = setting(spark, conf_key, 7)
    first_context.__enter__()
    with pytest.raises(KeyError), setting(spark, conf_key, 7):
        first_context.__exit__(None, None, None)
        assert spark.conf.get(conf_key) == "7"
        raise KeyError
    assert spark.conf.get(conf_key, None) is None
