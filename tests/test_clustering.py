"""Test the clustering operators against brute force, using small cells to force many partitions."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, xxhash64

from shotspark.operators.grid import Grid
from shotspark.operators.kd_tree import KdTree
from shotspark.operators.kmeans import (
    Centres,
    fit_kmeans,
    refine_centres,
    with_clusters,
)
from shotspark.operators.kmeans.points import CachedPoints, cached_points
from shotspark.operators.kmeans.seeding import init_centres
from shotspark.operators.ward import (
    WardMethod,
    cut_tree,
    graph,
    local,
    steps,
    ward_clusters,
    ward_tree,
)
from shotspark.operators.ward.levels import Level
from tests import brute_force


def to_points_df(spark, values):
    """Return a DataFrame of points, its keys and its feature column names.

    Keys are shuffled, include negative values and are large enough to lose precision as doubles.
    """
    values = np.asarray(values, dtype=float).reshape(len(values), -1)
    keys = (np.random.default_rng(0).permutation(len(values)) - 3) * (2**50 + 1)
    feature_cols = [f"c{i}" for i in range(values.shape[1])]
    df = spark.createDataFrame(
        pd.DataFrame(values, columns=feature_cols).assign(id=keys)
    )
    return df, keys, feature_cols


def collect_labels(df, keys, label_col="cluster"):
    return df.toPandas().set_index("id").loc[keys, label_col].to_numpy()


def make_blobs(n_rows, width=3, seed=0):
    rng = np.random.default_rng(seed)
    return (
        rng.normal(size=(n_rows, width))
        + 3 * rng.normal(size=(6, width))[np.arange(n_rows) % 6]
    )


def assert_same_merges(actual, expected):
    def sort_by_right(merges):
        return sorted(
            (right, left, size, height) for left, right, height, size in merges
        )

    actual, expected = sort_by_right(actual), sort_by_right(expected)
    assert [merge[:3] for merge in actual] == [merge[:3] for merge in expected]
    assert [merge[3] for merge in actual] == pytest.approx(
        [merge[3] for merge in expected]
    )


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function and returns a live list of its call arguments."""

    def spy(target, name):
        original, calls = getattr(target, name), []
        monkeypatch.setattr(
            target, name, lambda *args: calls.append(args) or original(*args)
        )
        return calls

    return spy


class TestWardTree:
    def test_four_collinear_points(self, spark):
        df = spark.createDataFrame(
            [(1, 0), (2, 1), (3, 10), (4, 12)], "id bigint, x bigint"
        )
        merges = sorted(ward_tree(df, "id", ["x"]).collect())
        assert merges == [
            (1, 1, 2, 1, 2),
            (2, 3, 4, 2, 2),
            (3, 1, 3, pytest.approx(14.849242), 4),
        ]

    def test_partitioned_tree_matches_sequential_ward(self, spark):
        values = make_blobs(600)
        values[:200], values[200:203], values[-2:] = (
            values[0],
            values[200],
            [[1e4] * 3, [-90] * 3],
        )
        df, keys, feature_cols = to_points_df(spark, values)
        tree = ward_tree(df, "id", feature_cols, 48)
        expected = brute_force.ward_merges(keys, values)
        merges = sorted(tree.collect())
        assert_same_merges([merge[1:] for merge in merges], expected)
        assert [merge[:3] for merge in merges] == [
            (i, *m[:2]) for i, m in enumerate(expected, 1)
        ]

        cuts = {"low": col("height") <= 6, "four": col("step") <= 596}
        labels_df = cut_tree(df.select("id"), "id", tree, cuts)
        low_merges = [merge for merge in expected if merge[2] <= 6]
        for label_col, cut_merges in {
            "low": low_merges,
            "four": expected[:596],
        }.items():
            assert list(collect_labels(labels_df, keys, label_col)) == list(
                brute_force.labels_from_merges(keys, cut_merges)
            )

    def test_distributes_most_merges_across_tasks_in_few_sweeps(self, spark, calls_of):
        sweep_calls = calls_of(graph, "sweep")
        finish_calls = calls_of(steps, "finish")
        values = make_blobs(1_500)
        df, keys, feature_cols = to_points_df(spark, values)
        merges = ward_tree(df, "id", feature_cols).drop("step").collect()
        assert_same_merges(merges, brute_force.ward_merges(keys, values))
        assert np.bincount(sweep_calls[0][1].top.locate(values)).max() < len(values) / 2
        assert finish_calls[0][0].remaining <= steps.FINISH_ROWS
        # Merging only mutual nearest neighbours after each search would take at least seven sweeps.
        assert len(sweep_calls) <= 3

    def test_reuses_neighbour_lists_when_neighbours_are_unchanged(
        self, spark, calls_of
    ):
        # Gaps increase along the line, so merges must proceed from one end to the other.
        sweep_calls = calls_of(graph, "sweep")
        values = np.cumsum(1 + np.arange(160) / 100)
        df, keys, feature_cols = to_points_df(spark, values)
        merges = ward_tree(df, "id", feature_cols, 40).drop("step").collect()
        assert_same_merges(merges, brute_force.ward_merges(keys, values[:, None]))
        assert sweep_calls[1][0].informed > sweep_calls[1][0].unsettled / 2

    def test_lattice_with_tied_distances_produces_complete_tree(self, spark):
        values = np.indices([3] * 5).reshape(5, -1).T * 0.1
        df, keys, feature_cols = to_points_df(spark, values)
        tree = ward_tree(df, "id", feature_cols, 48).toPandas()
        assert sorted(tree.right) == sorted(keys)[1:] and tree["size"].max() == len(
            keys
        )
        assert (tree.height**2).sum() == pytest.approx(
            2 * len(keys) * values.var(axis=0).sum()
        )

    def test_breaks_ties_by_lowest_cluster_id(self, spark):
        squares = [
            (100 * 3**i + x, y) for i in range(6) for x in (0, 1) for y in (0, 1)
        ]
        df, keys, feature_cols = to_points_df(spark, squares)
        merges = ward_tree(df, "id", feature_cols, cell_rows=6).drop("step").collect()
        assert_same_merges(merges, brute_force.ward_merges(keys, squares))

    def test_single_point_has_no_merges(self, spark):
        df, keys, feature_cols = to_points_df(spark, [1])
        tree = ward_tree(df, "id", feature_cols)
        assert tree.isEmpty()
        assert collect_labels(
            cut_tree(df, "id", tree, {"cluster": lit(True)}), keys
        ) == [1]


class TestInsideATask:
    @settings(max_examples=200, deadline=None, database=None)
    @given(st.integers(0, 10**6), st.integers(1, 40), st.sampled_from([1e-6, 1, 1e6]))
    def test_mutual_nearest_neighbour_merges_match_brute_force(self, seed, n_rows, gap):
        values = make_blobs(n_rows, seed=seed) + gap * (np.arange(n_rows) % 2)[:, None]
        ids = np.arange(n_rows)
        cell = local.Clusters(ids, np.ones(n_rows, dtype=int), np.zeros(n_rows), values)
        result = local.agglomerate(cell)
        merges = list(zip(result.left, ids, result.height, result.size, strict=True))[
            1:
        ]
        assert_same_merges(merges, brute_force.ward_merges(ids, values))

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.integers(0, 10**6), st.integers(2, 58))
    def test_local_merges_are_subset_of_global_merges(self, seed, n_local):
        values = make_blobs(60, seed=seed)
        values = values[values[:, 0].argsort()]
        ids = np.arange(n_local)
        costs = (
            brute_force.squared_distances(values, values) + np.diag([np.inf] * 60)
        )[:n_local]
        nearest = np.where(costs.argmin(axis=1) < n_local, costs.argmin(axis=1), ids)
        bounds = local.NeighbourBounds(
            nearest, costs.min(axis=1), costs[:, n_local:].min(axis=1)
        )
        cell = local.Clusters(
            ids, np.ones(n_local, dtype=int), np.zeros(n_local), values[:n_local]
        )
        result = local.agglomerate(cell, outlook=bounds)
        local_merges = {
            merge
            for merge in zip(result.left, ids, result.size)
            if merge[0] != merge[1]
        }
        global_merges = brute_force.ward_merges(range(60), values)
        assert local_merges <= {
            (left, right, size) for left, right, _, size in global_merges
        }

    @settings(max_examples=50, deadline=None, database=None)
    @given(st.integers(0, 10**6), st.integers(1, 60), st.integers(0, 5))
    def test_radius_search_finds_all_cells_with_points_in_range(
        self, seed, sample_size, depth
    ):
        values = make_blobs(60, seed=seed).round()
        tree = KdTree.fit(values[:sample_size], depth, seed)
        radius = np.random.default_rng(seed).uniform(0, 5, 60)
        candidates = set(zip(*tree.cells_within(values, radius), strict=True))
        in_range = (
            np.sqrt(brute_force.squared_distances(values, values)) <= radius[:, None]
        )
        query_idx, neighbour_idx = np.nonzero(in_range)
        assert candidates >= set(
            zip(query_idx, tree.locate(values)[neighbour_idx], strict=True)
        )


class TestLightClusters:
    @pytest.mark.parametrize(("outliers", "visits_each"), [(1, 2), (100, 4)])
    def test_outliers_do_not_replicate_large_clusters_to_every_cell(
        self, spark, monkeypatch, outliers, visits_each
    ):
        def count_replicas(grid, rows_df):
            if "radius" in rows_df.columns:
                replica_counts.append(rows_df.where("visiting").count())
            return original_deal(grid, rows_df)

        original_deal = Grid.deal
        replica_counts = []
        merges = []
        monkeypatch.setattr(Grid, "deal", count_replicas)
        outlier_points = np.tile(90 + np.arange(outliers) ** 1.5, (2, 1)).T
        values = np.vstack(
            [np.random.default_rng(0).random((2_000, 2)), outlier_points]
        )
        df, _, feature_cols = to_points_df(spark, values)
        cluster_exprs = (
            "id AS name",
            "id AS into",
            "if(c0 > 1, 1L, 1000L) AS size",
            "0D AS height",
        )
        level = Level.store(df.selectExpr(*cluster_exprs, *feature_cols), feature_cols)
        grid = Grid.draw(
            level.clusters(), feature_cols, len(values), cell_rows=32, seed=1
        )
        for max_light_clusters in (0, 32):
            next_level = graph.sweep(level, grid, np.inf, 4, max_light_clusters)
            merges.append(sorted(next_level.merges().collect()))
        _, unpruned_count, _, pruned_count = replica_counts
        assert merges[0] == merges[1] and len(merges[0]) > 500
        assert (
            pruned_count < visits_each * len(values)
            and 20 * len(values) < unpruned_count
        )

    @settings(max_examples=100, deadline=None, database=None)
    @given(st.integers(0, 10**6), st.integers(0, 6))
    def test_pruned_search_finds_all_clusters_within_cost_bound(self, seed, depth):
        values = make_blobs(80, seed=seed)
        rng = np.random.default_rng(seed)
        sizes = 4 ** rng.integers(0, 6, 80)
        max_cost = 10 ** rng.uniform(0, 4, 80)
        tree = KdTree.fit(values, depth, seed)
        home_cells = tree.locate(values)
        shrink_radius_fn = graph._make_shrink_radius_fn(
            tree.least_per_box(home_cells, sizes), 1
        )
        shrink = partial(shrink_radius_fn, pa.record_batch({"size": sizes}))
        candidates = tree.cells_within(
            values, graph._search_radius(max_cost, sizes, 1), shrink
        )
        factors = 2 / np.add.outer(1 / sizes, 1 / sizes)
        costs = brute_force.squared_distances(values, values) * factors
        query_idx, neighbour_idx = np.nonzero(costs <= max_cost[:, None])
        assert set(zip(*candidates, strict=True)) >= set(
            zip(query_idx, home_cells[neighbour_idx], strict=True)
        )

    def test_tree_is_exact_when_singletons_persist_across_sweeps(self, spark):
        values = np.random.default_rng(1).standard_t(1.5, size=(400, 2))
        df, keys, feature_cols = to_points_df(spark, values)
        tree = ward_tree(df, "id", feature_cols, cell_rows=24).orderBy("step").collect()
        expected = brute_force.ward_merges(keys, values)
        assert {(m.left, m.right, m["size"]) for m in tree} == {
            (a, b, n) for a, b, _, n in expected
        }
        np.testing.assert_allclose(
            [m.height for m in tree], sorted(m[2] for m in expected)
        )


class TestRecursiveGrid:
    @pytest.fixture(autouse=True)
    def shallow_trees(self, monkeypatch):
        monkeypatch.setattr("shotspark.operators.grid.MAX_DEPTH", 3)

    def sent(self, spark, values, radius):
        df, _, feature_cols = to_points_df(spark, values)
        points_df = df.withColumnRenamed("id", "name").withColumn("radius", lit(radius))
        grid = Grid.draw(points_df, feature_cols, len(values), cell_rows=16, seed=1)
        assert grid.tiers
        return grid.send(points_df).toPandas()

    def test_comparison_count_scales_near_linearly(self, spark):
        comparisons_per_point = []
        for n_rows in (1_024, 8_192):
            assignments = self.sent(
                spark, np.random.default_rng(0).random((n_rows, 2)), n_rows**-0.5
            )
            cell_sizes = assignments[~assignments.visiting].cell.value_counts()
            assert cell_sizes.sum() == n_rows and cell_sizes.max() <= 4 * 16
            comparisons_per_point.append(
                (cell_sizes * assignments.cell.value_counts()).sum() / n_rows
            )
        assert comparisons_per_point[1] < 1.4 * comparisons_per_point[0]

    def test_assigns_point_once_to_each_cell_with_neighbours_in_range(self, spark):
        assignments = self.sent(
            spark, np.vstack([make_blobs(900), np.zeros((100, 3))]), 0.7
        )
        home_rows = assignments[~assignments.visiting]
        values = home_rows[["c0", "c1", "c2"]]
        query_idx, neighbour_idx = np.nonzero(
            brute_force.squared_distances(values, values) <= 0.7**2
        )
        point_cell_pairs = set(zip(assignments.name, assignments.cell, strict=True))
        assert len(home_rows) == 1_000 and len(point_cell_pairs) == len(assignments)
        assert point_cell_pairs >= set(
            zip(
                home_rows.name.iloc[query_idx],
                home_rows.cell.iloc[neighbour_idx],
                strict=True,
            )
        )


class TestWardClusters:
    VALUES = np.vstack([make_blobs(1_500, width=4)] + [make_blobs(1, width=4)] * 20)

    @pytest.mark.parametrize(("height", "cell_rows"), [(15, 128), (5, 64)])
    def test_cut_by_height_approximates_exact_ward(self, spark, height, cell_rows):
        df, keys, feature_cols = to_points_df(spark, self.VALUES)
        method = WardMethod(cell_rows=cell_rows)
        labels = collect_labels(
            ward_clusters(df, "id", feature_cols, height=height, method=method), keys
        )
        brute_force.assert_close_to_ward(keys, self.VALUES, labels, height)
        assert len(set(labels[-20:])) == 1

    def test_cut_by_cluster_count_approximates_exact_ward_on_coarsest_grid(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr("shotspark.operators.grid.MAX_DEPTH", 1)
        df, keys, feature_cols = to_points_df(spark, self.VALUES)
        method = WardMethod(cell_rows=64)
        labels = collect_labels(
            ward_clusters(df, "id", feature_cols, clusters=5, method=method), keys
        )
        sizes = list(np.bincount(labels)[1:])
        assert len(sizes) == 5 and sizes == sorted(sizes, reverse=True)
        brute_force.assert_close_to_ward(keys, self.VALUES, labels)
        assert len(set(labels[-20:])) == 1

    def test_exact_method_matches_brute_force_when_oversized_cells_are_split(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr("shotspark.operators.grid.MAX_DEPTH", 1)
        values = make_blobs(300)
        df, keys, feature_cols = to_points_df(spark, values)
        points_df = df.withColumnRenamed("id", "name")
        cells = (
            Grid.draw(points_df, feature_cols, 300, cell_rows=20, seed=1)
            .send(points_df)
            .toPandas()
            .cell
        )
        assert cells.value_counts().max() <= 60

        method = WardMethod(exact=True, cell_rows=20)
        labels = collect_labels(
            ward_clusters(df, "id", feature_cols, height=0.8, method=method), keys
        )
        merges = [
            merge for merge in brute_force.ward_merges(keys, values) if merge[2] <= 0.8
        ]
        expected = brute_force.labels_from_merges(keys, merges)
        assert (
            len(set(zip(labels, expected, strict=True)))
            == labels.max()
            == expected.max()
            < 250
        )

    @pytest.mark.parametrize(("clusters", "sizes"), [(1, [302]), (3, [300, 1, 1])])
    def test_cut_by_cluster_count_excludes_highest_merges(self, spark, clusters, sizes):
        df, keys, feature_cols = to_points_df(
            spark, np.vstack([make_blobs(300), [[1e4] * 3, [1.1e4] * 3]])
        )
        method = WardMethod(exact=True, cell_rows=200)
        labels = collect_labels(
            ward_clusters(df, "id", feature_cols, clusters=clusters, method=method),
            keys,
        )
        assert list(np.bincount(labels)[1:]) == sizes


class TestKMeans:
    @pytest.mark.parametrize("tasks", [0, 64])
    def test_iterations_match_lloyd_and_keep_empty_cluster_centres(
        self, spark, monkeypatch, tasks
    ):
        monkeypatch.setattr("shotspark.operators.kmeans.points.UNMERGED_TASKS", tasks)
        values = make_blobs(300)
        df, keys, feature_cols = to_points_df(spark, values)
        initial_centres = Centres(
            tuple(feature_cols), np.vstack([values[:3], values[:1], [[99, 99, 99]]])
        )
        (fit,) = refine_centres(df, [initial_centres], max_passes=3)
        labels, centres = brute_force.run_lloyd_kmeans(
            values, initial_centres.points, 3
        )
        assigned_df = df.withColumn("cluster", fit.assigning.nearest())
        assert list(collect_labels(assigned_df, keys)) == list(labels)
        np.testing.assert_allclose(fit.means.points, centres)
        assert fit.cost == pytest.approx(
            brute_force.within_cluster_sum_of_squares(values, labels)
        )

    def test_converges_on_all_rows_and_finds_small_outlier_cluster(self, spark):
        values = np.vstack([make_blobs(4_000), make_blobs(3) + 500])
        df, _, feature_cols = to_points_df(spark, values)
        for k, fit in fit_kmeans(df, "id", feature_cols, [1, 2, 7, 12], seed=1).items():
            assert fit.rows == len(values)
            labels = brute_force.squared_distances(values, fit.means.points).argmin(
                axis=1
            )
            np.testing.assert_allclose(
                fit.means.points, brute_force.cluster_means(values, labels)
            )
            assert fit.cost <= 1.05 * brute_force.best_kmeans_cost(values, k)

    def test_look_ahead_accelerates_slow_convergence(self, spark):
        values = np.random.default_rng(0).uniform(size=(500, 1))
        df, _, feature_cols = to_points_df(spark, values)
        initial_centres = Centres(tuple(feature_cols), np.sort(values, axis=0)[:6])
        (fit,) = refine_centres(
            df.coalesce(1), [initial_centres], max_passes=12, look_ahead=True
        )

        def has_converged(centres):
            return np.allclose(
                brute_force.run_lloyd_kmeans(values, centres.copy(), 1)[1], centres
            )

        assert has_converged(fit.means.points)
        assert not has_converged(
            brute_force.run_lloyd_kmeans(values, initial_centres.points, 20)[1]
        )

    @pytest.mark.parametrize(("k", "tasks"), [(2, 64), (150, 0)])
    def test_initialization_takes_four_scans_for_any_k(
        self, spark, monkeypatch, calls_of, k, tasks
    ):
        monkeypatch.setattr("shotspark.operators.kmeans.points.UNMERGED_TASKS", tasks)
        scan_calls, (df, _, feature_cols) = calls_of(
            CachedPoints, "scan"
        ), to_points_df(spark, make_blobs(2_000))
        with cached_points(df, feature_cols, xxhash64("id")) as points:
            (centres,) = init_centres(points, [k], seed=1)
        assert len(np.unique(centres, axis=0)) == k and len(scan_calls) == 4

    def test_input_is_computed_once_and_unpersisted(self, spark):
        rows_computed, (df, _, feature_cols) = spark.sparkContext.accumulator(
            0
        ), to_points_df(spark, make_blobs(500))

        def count_rows(batches):
            for batch in batches:
                rows_computed.add(len(batch))
                yield batch

        n_cached_before = spark._jsc.getPersistentRDDs().size()
        fit_kmeans(
            df.mapInArrow(count_rows, df.schema), "id", feature_cols, [3, 4], seed=1
        )
        assert (
            rows_computed.value == 500
            and spark._jsc.getPersistentRDDs().size() <= n_cached_before
        )

    def test_fewer_distinct_points_than_clusters(self, spark):
        df, keys, feature_cols = to_points_df(spark, [1, 1, 1, 5])
        labels = collect_labels(with_clusters(df, "id", feature_cols, 3, seed=1), keys)
        assert labels[0] == labels[1] == labels[2] != labels[3]

    def test_centres_save_and_load_round_trip(self, spark, tmp_path):
        Centres(("b", "a"), np.array([[1.0, 2.0], [3.0, 0.1]])).save(
            spark, str(tmp_path)
        )
        loaded = Centres.load(spark, str(tmp_path))
        assert (loaded.columns, loaded.points.tolist()) == (
            ("b", "a"),
            [[1, 2], [3, 0.1]],
        )
