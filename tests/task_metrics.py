"""Collect Spark task metrics for a block of code using a dedicated event log."""

import json
import tempfile
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple


class Task(NamedTuple):
    memory: int
    rows_read: int
    rows_written: int
    rows_shuffled: int
    bytes_shuffled: int


def _parse_task_metrics(metrics):
    shuffle_write = metrics["Shuffle Write Metrics"]
    shuffle_read = metrics["Shuffle Read Metrics"]
    return Task(
        metrics["Peak Execution Memory"],
        metrics["Input Metrics"]["Records Read"] + shuffle_read["Total Records Read"],
        metrics["Output Metrics"]["Records Written"],
        shuffle_write["Shuffle Records Written"],
        shuffle_write["Shuffle Bytes Written"],
    )


@contextmanager
def recorded_tasks(spark, folder):
    """Yield a list that is populated with per-task metrics when the `with` block exits."""
    sc, jvm, tasks = spark._jsc.sc(), spark._jvm, []
    log_dir = Path(tempfile.mkdtemp(prefix="events-", dir=folder))
    conf = sc.getConf()
    conf.set("spark.eventLog.compress", "false").set(
        "spark.eventLog.rolling.enabled", "false"
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "tasks").read_bytes().splitlines())
    tasks.extend(
        _parse_task_metrics(event["Task Metrics"])
        for event in events
        if "Task Metrics" in event
    )
