"""Slow, plain versions of what the jobs compute."""

from html.parser import HTMLParser
from pathlib import Path

import numpy as np
import pandas as pd

from shotspark import league
from shotspark.plans.seasons.segments import SEGMENT_FEATURES


def read_frame(folder, name):
    frame = pd.read_parquet(Path(folder) / f"{name}.parquet")
    return frame.replace([np.inf, -np.inf], np.nan).set_index("row_id").sort_index()


def kept_features(seasons, candidates=league.CANDIDATE_FEATURES):
    variance = seasons[list(candidates)].var(ddof=0)
    return list(variance.index[variance > 0.1])


def eligible(seasons, kept):
    return seasons[
        seasons[kept].notna().all(axis=1) & (seasons.g > 40) & ~(seasons.dws < 0)
    ]


class Components:
    """Principal components by singular value decomposition."""

    def __init__(self, seasons, candidates=league.CANDIDATE_FEATURES):
        self.kept = kept_features(seasons, candidates)
        values = eligible(seasons, self.kept)[self.kept]
        self.mean = values.mean()
        self.deviation = values.std(ddof=0)
        _, singular, vectors = np.linalg.svd(
            self.standardize(values), full_matrices=False
        )
        largest = vectors[np.arange(len(vectors)), np.abs(vectors).argmax(axis=1)]
        self.vectors = vectors * np.sign(largest)[:, None]
        self.ratios = singular**2 / (singular**2).sum()

    def standardize(self, rows):
        return (rows[self.kept] - self.mean) / self.deviation

    def scores(self, seasons):
        return self.standardize(eligible(seasons, self.kept)) @ self.vectors[:7].T


def compute_season_scores(folder):
    seasons = read_frame(folder, "player_seasons")
    return Components(seasons).scores(seasons)


def read_valid_averages(folder):
    averages = read_frame(folder, "season_averages")
    return averages[averages.season >= 2013].dropna(subset=list(SEGMENT_FEATURES))


def squared_distances(points, centres):
    return ((np.asarray(points)[:, None] - np.asarray(centres)[None]) ** 2).sum(axis=2)


def cluster_means(points, labels):
    return pd.DataFrame(np.asarray(points)).groupby(np.asarray(labels)).mean()


def within_cluster_sum_of_squares(points, labels):
    means = cluster_means(points, labels).loc[np.asarray(labels)]
    return float(((np.asarray(points) - means.to_numpy()) ** 2).sum())


def nearest_centroid_agreement(points, labels):
    means = cluster_means(points, labels)
    return (
        means.index[squared_distances(points, means).argmin(axis=1)] == labels
    ).mean()


def run_lloyd_kmeans(points, centres, passes):
    """The last assignment and the final centres."""
    points = np.asarray(points)
    centres = np.array(centres)
    labels = None
    for _ in range(passes):
        before = labels
        labels = squared_distances(points, centres).argmin(axis=1)
        if np.array_equal(before, labels):
            break
        for cluster in set(labels):
            centres[cluster] = points[labels == cluster].mean(axis=0)
    return labels, centres


def best_kmeans_cost(points, k):
    """The best of many converged runs from k-means++ starts: ten, or more on few points."""
    points = np.asarray(points, dtype=float)
    draw = np.random.default_rng(0)
    costs = []
    for _ in range(max(10, 15_000 // len(points))):
        centres = [points[draw.integers(len(points))]]
        while len(centres) < k:
            gaps = squared_distances(points, centres).min(axis=1)
            centres.append(points[draw.choice(len(points), p=gaps / gaps.sum())])
        costs.append(
            within_cluster_sum_of_squares(
                points, run_lloyd_kmeans(points, centres, 300)[0]
            )
        )
    return min(costs)


def ward_merges(keys, points):
    """(left, right, height, size) of every merge, one closest pair at a time."""
    order = np.argsort(keys)
    names = np.asarray(keys)[order]
    means = np.array(points, dtype=float)[order]
    sizes = np.ones(len(names))
    alive = np.ones(len(names), dtype=bool)
    costs = squared_distances(means, means)
    np.fill_diagonal(costs, np.inf)
    merges = []
    for _ in range(len(names) - 1):
        a, b = divmod(costs.argmin(), len(names))
        merges.append((names[a], names[b], np.sqrt(costs[a, b]), sizes[a] + sizes[b]))
        means[a] += (means[b] - means[a]) * sizes[b] / (sizes[a] + sizes[b])
        sizes[a], alive[b] = sizes[a] + sizes[b], False
        row = (
            2
            * sizes[a]
            * sizes
            / (sizes[a] + sizes)
            * ((means - means[a]) ** 2).sum(axis=1)
        )
        costs[a] = costs[:, a] = np.where(alive, row, np.inf)
        costs[b] = costs[:, b] = costs[a, a] = np.inf
    return merges


def labels_from_merges(keys, merges):
    """Each key's cluster after the merges, numbered from 1 by lowest key."""
    root = dict(zip(keys, keys, strict=True))
    for left, right, *_ in reversed(merges):
        root[right] = root[left]
    return np.unique([root[key] for key in keys], return_inverse=True)[1] + 1


def min_ward_distance(points, labels):
    means = cluster_means(points, labels)
    sizes = np.unique(labels, return_counts=True)[1]
    costs = squared_distances(means, means) * 2 / np.add.outer(1 / sizes, 1 / sizes)
    np.fill_diagonal(costs, np.inf)
    return np.sqrt(costs.min())


def assert_close_to_ward(keys, points, labels, height=None):
    """About as many clusters as the exact tree has at the height, and nearly as tight ones."""
    merges = ward_merges(keys, points)
    found = max(labels)
    assert set(labels) == set(range(1, found + 1))
    exact = labels_from_merges(keys, merges[: len(keys) - found])
    assert within_cluster_sum_of_squares(
        points, labels
    ) <= 1.15 * within_cluster_sum_of_squares(points, exact)
    if height is not None:
        fewest, most = (
            1 + sum(m[2] > height * factor for m in merges) for factor in (1.3, 0.7)
        )
        assert fewest <= found <= most and min_ward_distance(points, labels) > height


class _NameParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.texts, self.inside = [], False

    def handle_starttag(self, tag, attrs):
        if (
            tag == "p"
            and league.NAME_PARAGRAPH_CLASS in (dict(attrs).get("class") or "").split()
        ):
            self.texts.append("")
            self.inside = True

    def handle_endtag(self, tag):
        self.inside &= tag != "p"

    def handle_data(self, data):
        if self.inside:
            self.texts[-1] += data


def parse_player_name(html):
    """The number of name paragraphs and the name, by the standard library's HTML parser."""
    parser = _NameParser()
    parser.feed(html or "")
    texts = [text.strip() for text in parser.texts]
    return len(texts), " ".join(texts[:2]) if len(texts) > 1 else None


def deduplicate_and_sort_responses(pages):
    """The distinct responses, oldest first, each with the ``name`` that it yields."""
    distinct = {page["fetch_id"]: page for page in pages}.values()
    return [
        page
        | {
            "name": (
                parse_player_name(page["html"])[1] if page["status"] == 200 else None
            )
        }
        for page in sorted(
            distinct, key=lambda page: (page["fetched_at"], page["fetch_id"])
        )
    ]


def replay_lookups(pages, attempts=3, first_wait=2):
    """Each player's last used response, with its ``attempts`` and the seconds ``waited``."""
    lookups = {}
    for page in deduplicate_and_sort_responses(pages):
        state = lookups.get(
            page["player_id"], {"attempts": 0, "waited": 0, "name": None}
        )
        if state["attempts"] < attempts and state["name"] is None:
            failed = page["name"] is None and page["failure"] is not None
            waited = 2 * state["waited"] + first_wait if failed else state["waited"]
            progress = {"attempts": state["attempts"] + 1, "waited": waited}
            lookups[page["player_id"]] = page | progress
    return lookups
