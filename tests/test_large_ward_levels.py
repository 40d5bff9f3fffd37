"""Tests that the exact Ward path for large levels shuffles fewer bytes and builds the same tree."""

import numpy as np
import pandas as pd

from shotspark.operators.ward import graph, ward_tree
from tests import brute_force
from tests.task_metrics import recorded_tasks


def test_short_neighbor_lists_reduce_shuffle_and_keep_tree_exact(
    spark, monkeypatch, tmp_path
):
    values = np.random.default_rng(0).normal(size=(420, 7))
    feature_cols = list("abcdefg")
    points_df = spark.createDataFrame(
        pd.DataFrame(values, columns=feature_cols).assign(id=range(420))
    )
    expected = {
        (a, b, size) for a, b, _, size in brute_force.ward_merges(range(420), values)
    }
    shuffle_bytes = []
    for cluster_threshold in (len(values), 0):
        monkeypatch.setattr(graph, "MANY_CLUSTERS", cluster_threshold)
        with recorded_tasks(spark, tmp_path) as tasks:
            tree_df = ward_tree(points_df, "id", feature_cols)
        assert (
            set(map(tuple, tree_df.select("left", "right", "size").collect()))
            == expected
        )
        shuffle_bytes.append(sum(task.bytes_shuffled for task in tasks))
    assert shuffle_bytes[1] < 0.9 * shuffle_bytes[0]
