"""Test that partitioned streaming appends do not buffer a task's rows in memory."""

from shotspark.streaming.sinks import append_rows
from tests.comparing import assert_rows
from tests.task_metrics import recorded_tasks


def test_partitioned_append_does_not_sort(spark, tmp_path):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 0) AS part")
    df.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(df.schema).parquet(str(tmp_path / "in"))
    with recorded_tasks(spark, tmp_path) as tasks:
        stored = append_rows(stream, str(tmp_path / "out"), ["part"])
    assert max(task.memory for task in tasks) == 0
    assert_rows(stored, [(i, i % 3 or None) for i in range(300)])
