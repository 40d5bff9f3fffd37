import numpy as np
import pyarrow as pa

from shotspark.llm.additive_model import AdditiveModel, BoostingSettings
from shotspark.llm.quality import QualityClassifier
from shotspark.llm.ragged import Ragged
from shotspark.llm.text_features import FEATURES, extract_text_features
from tests.llm.corpora import random_text, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(0).normal(size=(6_000, 4))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def held_out_accuracy(model):
        return np.mean((model.chances(features[4_000:]) > 0.5) == labels[4_000:])

    main_effects_model, pairwise_model = (
        AdditiveModel.fit(
            features[:4_000], labels[:4_000], BoostingSettings(pairs=pairs)
        )
        for pairs in (0, 1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert (
        held_out_accuracy(main_effects_model) < 0.6
        and held_out_accuracy(pairwise_model) > 0.95
    )


def test_single_term_learns_non_monotonic_shape_function():
    features = np.linspace(-3, 3, 2_000)[:, None]
    model = AdditiveModel.fit(features, (np.abs(features[:, 0]) < 1).astype(int))
    assert model.chances(np.array([[-9.0], [-1.2], [0.0], [1.2]])).round().tolist() == [
        0,
        0,
        1,
        0,
    ]


def test_probabilities_match_row_by_row_table_lookup():
    features = np.random.default_rng(1).normal(size=(300, 3)).round(1)
    model = AdditiveModel.fit(
        features, (features[:, 0] * features[:, 1] > features[:, 2]).astype(int)
    )

    def lookup_term_score(term, row):
        axes = zip(term.features, term.edges, strict=True)
        return term.table[
            tuple(sum(edge < row[f] for edge in edges) for f, edges in axes)
        ]

    log_odds = [
        model.intercept + sum(lookup_term_score(term, row) for term in model.terms)
        for row in features
    ]
    np.testing.assert_allclose(
        model.chances(features), 1 / (1 + np.exp(-np.array(log_odds)))
    )


def test_features_are_computed_independently_per_text():
    texts = pa.array(["Go go go.\nGo go go.\n#1", "#1", None, ""])
    first, second, *empty = extract_text_features(Ragged.of_texts(texts))
    actual = dict(zip(FEATURES, first, strict=True))
    expected = {
        "words": 7,
        "top_word_share": 4 / 7,
        "stutter_share": 2 / 7,
        "symbol_share": 1 / 22,
    }
    expected |= {"distinct_line_share": 2 / 3, "distinct_trigram_share": 4 / 5}
    assert {name: actual[name] for name in expected} == expected
    assert second[FEATURES.index("stutter_share")] == 0 and not np.any(empty)


def test_unseen_spam_scores_low_even_after_clean_prefix(spark):
    rows = [
        (n, random_text(n, 20 + n) if n % 3 else random_text(n, 20 + n, 2))
        for n in range(300)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(300)]
    labels += [(1, 1), (2, None), (4, 7), (None, 0), (999, 0)]
    docs_df = table(spark, [*rows, rows[1], (None, "no id")])
    classifier = QualityClassifier.fit(
        docs_df, table(spark, labels, LABELS_SCHEMA), training_rows=200
    )

    unseen_texts = [
        random_text("new", 90),
        random_text("new", 90) + " " + random_text("spam", 50_000, 2),
        None,
        "",
    ]
    scores = table(spark, enumerate(unseen_texts)).select(classifier.score()).collect()
    clean_score, spam_score, null_score, empty_score = (score for (score,) in scores)
    assert (
        clean_score > 0.9 and spam_score < 0.1 and 0 <= null_score == empty_score <= 1
    )


def test_accepts_all_rows_without_labels(spark):
    docs_df = table(spark, [(1, "text"), (1, "text"), (None, None)])
    classifier = QualityClassifier.fit(docs_df, table(spark, [], LABELS_SCHEMA))
    assert {score for (score,) in docs_df.select(classifier.score()).collect()} == {0.5}
    assert classifier.accepted(docs_df).collect() == docs_df.collect()
