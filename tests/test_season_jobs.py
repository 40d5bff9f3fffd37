"""Test the PCA, segmentation and archetype jobs against NumPy reference implementations."""

import csv
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from shotspark import league
from shotspark.operators.columns import SchemaError
from shotspark.operators.kmeans import Centres
from shotspark.operators.ward import WardMethod
from shotspark.plans.seasons import (
    archetypes,
    centroids,
    components,
    profiling,
    segments,
    transitions,
)
from shotspark.plans.shots.sql import SHOTS_WITH_POSITIONS
from shotspark.streaming.models import stream_assign_segments
from tests import brute_force
from tests.comparing import assert_rows, run_sql
from tests.leagues import write_league

parametrize_leagues = pytest.mark.parametrize(
    "league_dir", ["medium", "awkward"], indirect=True
)
FEATURES = list(segments.SEGMENT_FEATURES)
EXACT_WARD = WardMethod(exact=True)


def index_by_row_id(df, reference):
    """Convert ``df`` to pandas, index it by ``row_id`` and assert the IDs match ``reference``."""
    pdf = df.toPandas().set_index("row_id").sort_index()
    assert list(pdf.index) == list(reference.index)
    return pdf


def assert_near_optimal_kmeans(points, labels, k, slack):
    assert set(labels) == set(range(k))
    assert brute_force.nearest_centroid_agreement(points, labels) >= 0.95
    cost = brute_force.within_cluster_sum_of_squares(points, labels)
    assert cost <= slack * brute_force.best_kmeans_cost(points, k)


def assert_near_optimal_elbow_curve(curve, points, max_k):
    curve = curve.toPandas().sort_values("k")
    assert list(curve.k) == list(range(1, max_k + 1)) and set(curve.point_count) == {
        len(points)
    }
    best_costs = [brute_force.best_kmeans_cost(points, k) for k in curve.k]
    assert curve.wcss.max() == curve.wcss.iloc[0] == pytest.approx(best_costs[0])
    assert_allclose(curve.wcss, best_costs, rtol=0.05)


@parametrize_leagues
def test_pca_matches_reference(spark, league_dir):
    seasons = brute_force.read_frame(league_dir, "player_seasons")
    expected = brute_force.Components(seasons)

    spectrum = (
        components.pca_spectrum(spark, league_dir).toPandas().sort_values("component")
    )
    cumsum = expected.ratios.cumsum()
    columns = [
        np.arange(len(cumsum)) + 1,
        expected.ratios,
        cumsum,
        cumsum >= 0.9,
        cumsum >= 0.95,
    ]
    assert_allclose(spectrum.astype(float), np.column_stack(columns), atol=1e-10)

    loadings = components.pca_loadings(spark, league_dir).toPandas()
    loadings = loadings.pivot(index="component", columns="feature", values="loading")
    assert_allclose(loadings[expected.kept], expected.vectors[:7], atol=1e-9)

    scores = expected.scores(seasons)
    assert_allclose(
        index_by_row_id(components.pca_scores(spark, league_dir), scores),
        scores,
        atol=1e-8,
    )


@parametrize_leagues
def test_latest_season_is_projected_without_refitting(spark, league_dir):
    seasons = brute_force.read_frame(league_dir, "player_seasons")
    model = brute_force.Components(seasons[seasons.year < seasons.year.max()])
    scores = model.scores(seasons[seasons.year == seasons.year.max()])
    projected = index_by_row_id(
        components.project_latest_season(spark, league_dir), scores
    )
    assert_allclose(projected[list(components.SCORE_COLUMNS)], scores, atol=1e-8)


@parametrize_leagues
def test_pruning_removes_all_correlated_pairs_and_only_redundant_features(
    spark, league_dir
):
    corr = brute_force.read_frame(league_dir, "player_seasons")[
        list(league.FEATURES)
    ].corr()
    result = profiling.prune_correlated_features(spark, league_dir).toPandas()
    selected = result.feature[result.kept]
    dropped = result[~result.kept]
    assert (
        len(result) == 41 and not np.triu(corr.loc[selected, selected] > 0.9, 1).any()
    )
    assert list(corr.loc[dropped.feature, selected].idxmax(axis=1)) == list(
        dropped.replaced_by
    )
    assert_allclose(corr.loc[dropped.feature, selected].max(axis=1), dropped.r)
    assert (dropped.r > 0.9).all()


@parametrize_leagues
def test_approx_box_stats(spark, league_dir):
    seasons = brute_force.read_frame(league_dir, "player_seasons")[
        list(league.FEATURES)
    ]
    box_stats = profiling.approx_box_stats(spark, league_dir).collect()
    assert {box.feature for box in box_stats} == set(seasons.dropna(axis=1, how="all"))
    for box in box_stats:
        values = seasons[box.feature].dropna()
        for estimate, p in zip(
            (box.q1, box.median, box.q3), (0.25, 0.5, 0.75), strict=True
        ):
            assert (values < estimate).sum() <= (p + 0.001) * box.n + 1
            assert (values <= estimate).sum() >= (p - 0.001) * box.n - 1
        fence_offset = 1.5 * (box.q3 - box.q1) + 1e-9
        inliers = values[values.between(box.q1 - fence_offset, box.q3 + fence_offset)]
        assert box.n == len(values) == len(inliers) + box.outliers
        assert (box.whisker_low, box.whisker_high) == (inliers.min(), inliers.max())


@parametrize_leagues
def test_segments_and_reports(spark, league_dir, tmp_path):
    rows = brute_force.read_valid_averages(league_dir)
    result = index_by_row_id(
        segments.season_segments(spark, league_dir, str(tmp_path)), rows
    )
    assert_near_optimal_kmeans(rows[FEATURES], result.cluster, 8, slack=1.1)
    assert_allclose(result.drop(columns="cluster"), rows[result.columns[:-1]])

    by_cluster = rows[FEATURES].groupby(result.cluster)
    profiles = (
        segments.segment_profiles(spark, league_dir).toPandas().set_index("cluster")
    )
    assert_allclose(
        profiles.sort_index(), np.column_stack([by_cluster.size(), by_cluster.mean()])
    )

    def read_output(name):
        return spark.read.parquet(str(tmp_path / "segments" / name))

    non_constant = rows[FEATURES].loc[:, rows[FEATURES].nunique() > 1]
    assert_near_optimal_elbow_curve(
        read_output("cost_curve"),
        (non_constant - non_constant.mean()) / non_constant.std(ddof=0),
        10,
    )
    assert read_output("rows").columns == ["row_id", *rows.columns, "cluster"]
    assert read_output("profile").count() == 1 + len(rows.columns)


@parametrize_leagues
def test_scatter_sample_covers_every_segment(spark, league_dir):
    rows = brute_force.read_valid_averages(league_dir)
    sample = segments.segment_scatter_sample(spark, league_dir).toPandas()
    sizes = sample.groupby("cluster").cluster_rows.agg(["size", "first"])
    assert sample.row_id.is_unique and sizes["first"].sum() == len(rows)
    assert list(sizes["size"]) == list(sizes["first"].clip(upper=100))
    assert list(sample.pts) == list(rows.pts[sample.row_id])


@parametrize_leagues
def test_stream_assigns_segments_fitted_on_earlier_seasons(spark, league_dir, tmp_path):
    rows = brute_force.read_valid_averages(league_dir)
    result = index_by_row_id(
        stream_assign_segments(spark, league_dir, str(tmp_path)), rows
    )
    saved_centres = Centres.load(spark, str(tmp_path / "assigned_segments" / "centres"))
    distances = np.sqrt(
        brute_force.squared_distances(rows[FEATURES], saved_centres.points)
    )
    assert list(result.cluster) == list(distances.argmin(axis=1))
    assert_allclose(result.distance, distances.min(axis=1))
    is_training = rows.season < rows.season.max()
    best_cost = brute_force.best_kmeans_cost(rows[is_training][FEATURES], 8)
    assert (result.distance[is_training] ** 2).sum() == pytest.approx(
        best_cost, rel=0.05
    )


@parametrize_leagues
def test_kmeans_on_pca_scores(spark, league_dir):
    scores = brute_force.compute_season_scores(league_dir)
    result = index_by_row_id(centroids.archetype_kmeans(spark, league_dir), scores)
    assert_allclose(result[["pc1", "pc2"]], scores[[0, 1]], atol=1e-8)
    assert_near_optimal_kmeans(scores, result.cluster, 5, slack=1.05)
    assert_near_optimal_elbow_curve(
        centroids.archetype_elbow_curve(spark, league_dir), scores, 15
    )


@parametrize_leagues
def test_kmeans_initialized_from_position_means(spark, league_dir):
    scores = brute_force.compute_season_scores(league_dir)
    result = index_by_row_id(
        centroids.position_started_kmeans(spark, league_dir), scores
    )
    initial_centres = (
        scores.groupby(result.pos).mean().reindex(league.POSITIONS).dropna()
    )
    labels, centres = brute_force.run_lloyd_kmeans(scores, initial_centres, 20)
    assert list(result.cluster) == list(initial_centres.index[labels])
    assert_allclose(
        result.distance, np.linalg.norm(scores - centres[labels], axis=1), atol=1e-8
    )
    drifted = [
        pos and pos != name
        for pos, name in zip(result.pos, result.cluster, strict=True)
    ]
    assert list(result.drifted) == drifted


@parametrize_leagues
def test_exact_ward_dendrogram_and_cuts(spark, league_dir):
    scores = brute_force.compute_season_scores(league_dir)
    cell_rows = len(scores) * 3 // 4
    merges = brute_force.ward_merges(scores.index, scores.round(12))
    tree = archetypes.ward_merge_tree(spark, league_dir, cell_rows).toPandas()
    tree = tree.set_index("step").sort_index()
    assert list(tree.index) == list(range(1, len(scores)))
    assert_allclose(tree, merges, atol=1e-7)

    cut = index_by_row_id(
        archetypes.ward_exact_cut(spark, league_dir, cell_rows), scores
    )
    cut_merges = {
        "cluster_at_50": [m for m in merges if m[2] <= 50],
        "cluster_of_5": merges[:-4],
    }
    for name in cut_merges:
        assert list(cut[name]) == list(
            brute_force.labels_from_merges(scores.index, cut_merges[name])
        )

    count_labels = index_by_row_id(
        archetypes.archetypes_by_count(spark, league_dir, method=EXACT_WARD), scores
    ).cluster
    assert len(set(zip(count_labels, cut.cluster_of_5, strict=True))) == 5
    assert count_labels.value_counts().sort_index().is_monotonic_decreasing
    height_labels = index_by_row_id(
        archetypes.player_archetypes(spark, league_dir, method=EXACT_WARD), scores
    ).cluster
    assert (
        len(set(zip(height_labels, cut.cluster_at_50, strict=True)))
        == height_labels.max()
    )
    assert height_labels.max() == cut.cluster_at_50.max()


@pytest.mark.parametrize(
    ("league_dir", "height"), [("medium", 50), ("awkward", 8)], indirect=["league_dir"]
)
def test_archetypes_and_reports(spark, league_dir, height, tmp_path):
    seasons = brute_force.read_frame(league_dir, "player_seasons")
    model = brute_force.Components(seasons)
    scores = model.scores(seasons)
    labelled_df = archetypes.player_archetypes(spark, league_dir, str(tmp_path), height)
    labels = index_by_row_id(labelled_df, scores).cluster
    brute_force.assert_close_to_ward(scores.index, scores, labels, height)
    assert labels.max() > 1

    with next((tmp_path / "archetypes" / "rows").glob("*.csv")).open() as csv_file:
        header = next(csv.reader(csv_file))
    assert header[: len(model.kept)] == [
        league.STAT_HEADERS[name] for name in model.kept
    ]
    assert (len(header), header[-1]) == (52, "cluster")

    profiles = archetypes.archetype_profiles(
        spark, league_dir, height=height
    ).toPandas()
    profiles = profiles.pivot(index="cluster", columns="feature")
    means = seasons[model.kept].groupby(labels).mean()
    assert_allclose(profiles.mean_value[model.kept], means)
    assert_allclose(profiles.mean_z[model.kept], model.standardize(means), atol=1e-9)
    assert profiles.members.eq(labels.value_counts(), axis=0).all(axis=None)

    pos = seasons.pos.where(
        seasons.pos.isin([*league.GUARDS_AND_FORWARDS, None]), "C"
    ).fillna("")
    mix = (
        archetypes.archetype_position_mix(spark, league_dir, height=height)
        .toPandas()
        .fillna("")
    )
    shares = pos.groupby(labels).value_counts(normalize=True).to_dict()
    assert mix.set_index(["cluster", "pos_group"]).share.to_dict() == pytest.approx(
        shares
    )

    shots = run_sql(SHOTS_WITH_POSITIONS, league_dir).to_pandas()
    makes = (shots.result == "Make").groupby(shots.season_row_id)
    totals = (
        pd.DataFrame({"shots": makes.size(), "makes": makes.sum()})
        .reindex(scores.index)
        .fillna(0)
    )
    cluster_totals = totals.groupby(labels).transform("sum")
    rate = totals.makes / totals.shots
    cluster_rate = cluster_totals.makes / cluster_totals.shots
    result = index_by_row_id(
        archetypes.shooting_against_archetype(spark, league_dir, height=height), scores
    )
    expected = np.column_stack(
        [labels, totals, rate, cluster_rate, rate - cluster_rate]
    )
    assert_allclose(result.loc[:, "cluster":], expected, atol=1e-12)


def test_archetypes_from_many_cells_approximate_exact_ward(spark, medium_league):
    scores = brute_force.compute_season_scores(medium_league)
    labelled_df = archetypes.player_archetypes(
        spark, medium_league, method=WardMethod(cell_rows=200)
    )
    brute_force.assert_close_to_ward(
        scores.index, scores, index_by_row_id(labelled_df, scores).cluster, 50
    )


def test_archetypes_by_count_approximate_exact_ward(spark, medium_league):
    scores = brute_force.compute_season_scores(medium_league)
    labels = index_by_row_id(
        archetypes.archetypes_by_count(spark, medium_league), scores
    ).cluster
    brute_force.assert_close_to_ward(scores.index, scores, labels)
    assert (
        labels.max() == 5 and labels.value_counts().sort_index().is_monotonic_decreasing
    )


def test_archetypes_exclude_pruned_features(spark, medium_league, tmp_path):
    pruning = profiling.prune_correlated_features(spark, medium_league).toPandas()
    seasons = brute_force.read_frame(medium_league, "player_seasons")
    model = brute_force.Components(seasons, pruning.feature[pruning.kept])
    scores = model.scores(seasons)
    result = index_by_row_id(
        archetypes.auto_pruned_archetypes(spark, medium_league, str(tmp_path)), scores
    )
    assert_allclose(result[list(components.SCORE_COLUMNS)], scores, atol=1e-8)
    assert set(result.dropped_features) == {
        ",".join(sorted(pruning.feature[~pruning.kept]))
    }
    assert set(result.kept_features) == {",".join(sorted(model.kept))}
    brute_force.assert_close_to_ward(scores.index, scores, result.cluster, 50)

    saved_df = archetypes.read_archetypes(spark, str(tmp_path))
    assert saved_df.columns[: len(model.kept)] == model.kept
    assert list(index_by_row_id(saved_df, scores).cluster) == list(result.cluster)


def test_drop_list_accepts_all_features_and_rejects_other_columns(
    spark, awkward_league
):
    with pytest.raises(SchemaError, match="awards, height"):
        archetypes.player_archetypes(
            spark, awkward_league, drop=["g", "height", "awards"]
        )
    eligible_rows = brute_force.eligible(
        brute_force.read_frame(awkward_league, "player_seasons"), []
    )
    labelled_df = archetypes.player_archetypes(
        spark, awkward_league, drop=league.FEATURES
    )
    assert set(index_by_row_id(labelled_df, eligible_rows).cluster) == {1}


@pytest.mark.parametrize(
    ("league_dir", "height"), [("medium", 50), ("awkward", 8)], indirect=["league_dir"]
)
def test_year_over_year_archetype_transitions(spark, league_dir, height, tmp_path):
    scores = brute_force.compute_season_scores(league_dir)
    rows = brute_force.read_frame(league_dir, "player_seasons").loc[scores.index]
    result = transitions.archetype_transitions(spark, league_dir, str(tmp_path), height)
    labels = index_by_row_id(result, scores).cluster
    brute_force.assert_close_to_ward(scores.index, scores, labels, height)

    valid_rows = rows.dropna(subset=["player", "year"]).itertuples()
    by_priority_asc = sorted(
        valid_rows, key=lambda row: (row.team == "TOT", row.g, -row.Index)
    )
    primary_ids = {(row.player, row.year): row.Index for row in by_priority_asc}
    cluster_by_id = labels.to_dict()
    next_ids = {
        row_id: primary_ids[name, y + 1]
        for (name, y), row_id in primary_ids.items()
        if (name, y + 1) in primary_ids
    }
    transition_counts = Counter(
        (cluster_by_id[a], cluster_by_id[b]) for a, b in next_ids.items()
    )
    source_counts = Counter(cluster_by_id[row_id] for row_id in next_ids)
    matrix = {
        (a, b): (b, count, count / source_counts[a])
        for (a, b), count in transition_counts.items()
    }
    transition_by_id = {
        row_id: (next_id, *matrix[cluster_by_id[row_id], cluster_by_id[next_id]])
        for row_id, next_id in next_ids.items()
    }
    expected = [
        (
            row_id,
            row_id in primary_ids.values(),
            *transition_by_id.get(row_id, [None] * 4),
        )
        for row_id in cluster_by_id
    ]
    assert_rows(result.drop("player", "year", "cluster"), expected)
    saved_df = spark.read.parquet(str(tmp_path / "archetype_moves"))
    assert_rows(saved_df, [(a, *rest) for (a, _), rest in matrix.items()])


def test_one_hot_encoding_handles_high_cardinality_positions(spark, tmp_path):
    seasons = [{"row_id": i, "pos": f"P{i:05d}"} for i in range(10_001)]
    encoded_df = profiling.position_one_hot(
        spark, write_league(tmp_path, player_seasons=seasons)
    )
    last_season = encoded_df.where("row_id = 10000").toPandas()
    assert last_season.indicator.nunique() == len(last_season) == 10_001
    assert sorted(last_season.indicator[last_season.is_set]) == ["Pos_C", "Pos_P10000"]


def test_silhouette_scores_match_brute_force(spark, awkward_league):
    rows = brute_force.read_valid_averages(awkward_league)[FEATURES]
    non_constant = rows.loc[:, rows.nunique() > 1]
    points = (non_constant - non_constant.mean()) / non_constant.std(ddof=0)
    distances = pd.DataFrame(
        brute_force.squared_distances(points, points), index=points.index
    )
    result = segments.season_silhouette_scores(spark, awkward_league).toPandas()
    for k, scored in result.set_index("row_id").sort_index().groupby("k"):
        assert_near_optimal_kmeans(points, scored.cluster, k, slack=1.1)
        sums = distances.groupby(scored.cluster).sum().T.to_numpy()
        sizes = np.bincount(scored.cluster)
        is_member = np.equal.outer(scored.cluster.to_numpy(), np.arange(k))
        peer_counts = sizes[scored.cluster] - 1
        a = sums[is_member] / peer_counts.clip(1)
        b = np.where(is_member, np.inf, sums / sizes).min(axis=1)
        expected = np.where(peer_counts > 0, (b - a) / np.maximum(a, b), 0)
        assert_allclose(scored.silhouette, expected, atol=1e-9)
        assert_allclose(scored.mean_silhouette, expected.mean())
    assert set(result.k) == set(range(2, 11))
    assert set(result.k[result.is_best]) == {result.k[result.mean_silhouette.idxmax()]}


@parametrize_leagues
def test_similar_seasons_are_exact_nearest_neighbours(spark, league_dir):
    scores = brute_force.compute_season_scores(league_dir).round(12)
    players = brute_force.read_frame(league_dir, "player_seasons").player.to_dict()
    expected = []
    for row_id, sq_distances in zip(
        scores.index, brute_force.squared_distances(scores, scores), strict=True
    ):
        candidates = [
            (sq_distance**0.5, other_id)
            for other_id, sq_distance in zip(scores.index, sq_distances, strict=True)
            if other_id != row_id
            and (players[row_id] is None or players[other_id] != players[row_id])
        ]
        expected += [
            (row_id, rank, *pair) for rank, pair in enumerate(sorted(candidates)[:5], 1)
        ]
    result = components.similar_player_seasons(
        spark, league_dir, cell_rows=12
    ).toPandas()
    result = result.sort_values(["row_id", "rank"])
    assert_allclose(
        result[["row_id", "rank", "distance", "similar_row_id"]], expected, atol=1e-7
    )
    assert list(result.similar_player) == [
        players[row_id] for row_id in result.similar_row_id
    ]
