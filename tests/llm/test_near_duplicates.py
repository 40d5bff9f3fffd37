import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shotspark.llm import near_duplicates as operator
from shotspark.llm.components import connected_components
from shotspark.llm.near_duplicates import near_duplicates
from shotspark.llm.sketches import Similarity
from tests.comparing import assert_rows
from tests.llm.corpora import HASH_COLLISION_PAIR, random_text, table, replace_words


def shingle_set(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    } - {()}


def brute_force_components(texts, width, threshold):
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if shingles[a] and len(shingles[a] & shingles[b]) >= threshold * len(
            shingles[a] | shingles[b]
        ):
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        (doc_id, len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    ]


def make_corpus():
    """Build near-threshold clusters, transitive chains, a shared passage, short texts and edge cases."""
    rng = random.Random(1)
    base = random_text("base", 150)
    passage = random_text("passage", 60)
    texts = [base] * 60
    for number in range(90):
        variant = replace_words(
            base, rng.sample(range(150), 1 + number % 9), f"v{number}_"
        )
        texts += [
            variant,
            replace_words(variant, rng.sample(range(150), 3), f"u{number}_"),
        ]
    chain = random_text("chain", 200)
    texts += [replace_words(chain, range(2, 2 + 12 * step, 4)) for step in range(16)]
    texts += [f"{random_text(number, number % 25)} {passage}" for number in range(75)]
    texts += [random_text(number, 1 + number % 7, vocabulary=2) for number in range(60)]
    boundary_words = random_text("edge", 22).split()
    long_text = random_text("long", 30_000)
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:19]),
        " ".join(boundary_words[4:]),
    ]
    texts += [long_text, long_text.upper() + " more", long_text[: len(long_text) // 2]]
    texts += [None, None, "", " \t", "One\ttwo", "one two\n", "É", "é"]
    texts += [*HASH_COLLISION_PAIR, " a b ".join(["x", *HASH_COLLISION_PAIR, "y"])]
    rng.shuffle(texts)
    return dict(enumerate(texts, -5))


def test_components_match_brute_force_with_small_tiles(spark):
    texts = make_corpus()
    rows = [*texts.items(), (0, texts[0]), (1, None), (None, "no id here at all")]
    result_df = near_duplicates(table(spark, rows), Similarity(3, 0.85), tile_side=40)
    expected = brute_force_components(texts, 3, Fraction(85, 100))
    assert_rows(result_df, [*expected, (None, 3, None, True)])
    assert 100 < sum(row[-1] for row in expected) < len(texts) - 150


@pytest.fixture
def tile_rows(monkeypatch):
    """Record the tile row count of each comparison pass: the hub pass, then the pairwise pass."""

    def compare_spy(tiles, *args):
        row_counts.append(tiles.count())
        return original_compare(tiles, *args)

    original_compare = operator._compare
    row_counts = []
    monkeypatch.setattr(operator, "_compare", compare_spy)
    return row_counts


def test_templated_pages_avoid_all_pairs_comparison(spark, tile_rows):
    template = random_text("template", 130)
    texts = {n: f"{template} {random_text(n, 20)}" for n in range(600)}
    texts |= {600 + n: replace_words(texts[n], [149]) for n in range(10)}
    result_df = near_duplicates(table(spark, texts.items()), tile_side=20)
    assert_rows(result_df, brute_force_components(texts, 5, Fraction(4, 5)))
    assert tile_rows[1] < len(texts)


def test_prunes_templated_pages_even_when_all_passages_repeat(
    spark, tile_rows, monkeypatch
):
    rng = random.Random(3)
    template = random_text("template", 130)
    teaser_seeds = (rng.sample(range(100), 3) for _ in range(300))
    texts = {
        n: " ".join([template, *(random_text(seed, 9) for seed in seeds)])
        for n, seeds in enumerate(teaser_seeds)
    }
    texts |= {300 + n: replace_words(texts[n], [156]) for n in range(300)}
    expected = brute_force_components(texts, 5, Fraction(4, 5))
    for max_doc_frequency in (64, 0):
        monkeypatch.setattr(operator, "_RARE_HOLDERS", max_doc_frequency)
        assert_rows(
            near_duplicates(table(spark, texts.items()), tile_side=20), expected
        )
    _, count_with_pruning, _, count_without_pruning = tile_rows
    assert 100 < sum(row[-1] for row in expected) < 300
    assert count_with_pruning < count_without_pruning / 4


def test_lower_miss_chance_lowers_candidate_threshold():
    thresholds = [
        Similarity(miss_chance=probability).min_common
        for probability in (1e-12, 1e-6, 1e-2)
    ]
    assert thresholds[0] < thresholds[1] < thresholds[2] < 0.8 * 64


def test_connected_components_handles_long_chains_and_large_stars(spark):
    shuffled_nodes = random.Random(2).sample(range(100, 130), 30)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        (7, 7),
        (300, 300),
    ]
    edges += [(999, leaf) for leaf in range(500, 900)]
    expected = [(node, 0) for node in range(1, 41)] + [
        (node, 100) for node in range(101, 130)
    ]
    expected += [(node, 500) for node in (*range(501, 900), 999)]
    edges = spark.createDataFrame(edges, "a bigint, b bigint")
    assert_rows(connected_components(edges, links_per_task=100), expected)
