from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shotspark.llm.domains import DomainClassifier
from shotspark.llm.mixing import MixSettings, Mixture, _DescentPath
from tests.llm.corpora import random_text, table

SCHEMA = "doc_id bigint, source string, text string"


def random_source_text(source, seed, num_words):
    return random_text(seed, num_words, vocabulary=30).replace("w", source)


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["web"] * 7 + ["code"] * 2 + ["book"]
    rows = [
        (n, sources[n % 10], random_source_text(sources[n % 10], n, 5 + n % 41))
        for n in range(1_500)
    ]
    mixed_texts = [
        f"{random_source_text('web', n, 6)} {random_source_text('book', n, 6)}"
        for n in range(200)
    ]
    rows += [(2_000 + n, None, text) for n, text in enumerate(mixed_texts)]
    rows += [
        (-1, "web", None),
        (-2, "web", ""),
        (None, "code", random_source_text("code", 0, 9)),
        rows[0],
    ]
    return table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def classifier(docs):
    return DomainClassifier.fit(docs, "source")


def count_domain_tokens(rows, weight_col):
    return sum(
        np.array(row.posteriors) * row.n_tokens * row[weight_col] for row in rows
    )


def test_expected_tokens_meet_targets_and_sample_follows_rates(docs, classifier):
    settings = MixSettings(weights={"web": 4, "code": 3, "book": 3}, size=0.8)
    mixture = Mixture.fit(docs, classifier, settings)
    rows = mixture.rates().collect()
    targets = 0.8 * sum(row.n_tokens for row in rows) * np.array([0.3, 0.3, 0.4])

    assert len(rows) == docs.count() and all(0 <= row.rate <= 4 for row in rows)
    assert sum(max(row.posteriors) < 0.99 for row in rows) > 50
    assert {row.domain for row in rows if row.doc_id in (9, 19, 29)} == {"book"}
    np.testing.assert_allclose(count_domain_tokens(rows, "rate"), targets, rtol=1e-3)
    np.testing.assert_allclose(count_domain_tokens(rows, "copies"), targets, rtol=0.1)

    sample_df = mixture.sample(docs)
    expected_counts = Counter(row.doc_id for row in rows for _ in range(row.copies))
    assert sample_df.columns == docs.columns
    assert Counter(row.doc_id for row in sample_df.collect()) == expected_counts


def test_rates_are_clipped_when_target_is_infeasible(docs, classifier):
    settings = MixSettings(weights={"book": 1}, max_rate=2, tolerance=1e-3)
    rates = dict(
        Mixture.fit(docs, classifier, settings)
        .rates()
        .select("doc_id", "rate")
        .collect()
    )
    assert (rates[39], rates[38], rates[30]) == pytest.approx((2, 0, 0), abs=1e-3)


def test_upsamples_rare_domain_to_meet_target(spark, caplog):
    rows = [(n, "web", random_source_text("web", n, 200)) for n in range(400)]
    rows += [(n, "book", random_source_text("book", n, 20)) for n in range(400, 420)]
    docs = table(spark, rows, SCHEMA)
    mixture = Mixture.fit(docs, DomainClassifier.fit(docs, "source"))
    rows = mixture.rates().collect()
    np.testing.assert_allclose(
        count_domain_tokens(rows, "rate"), mixture.targets, rtol=1e-3
    )
    assert min(row.copies for row in rows if row.doc_id >= 400) > 10
    assert mixture.sample(docs).count() == sum(row.copies for row in rows)
    assert "misses its targets" not in caplog.text


def test_logs_warning_for_missed_target(docs, classifier, caplog):
    Mixture.fit(
        docs, classifier, MixSettings(weights={"book": 1}, max_rate=2, tolerance=1e-3)
    )
    assert "misses its targets: book gets" in caplog.text


def test_rates_match_constrained_least_squares_solution(docs, classifier):
    mixture = Mixture.fit(docs, classifier, MixSettings(tolerance=1e-9))
    rates_pdf = mixture.rates().toPandas()
    posteriors = np.stack(rates_pdf.posteriors)
    domain_tokens = posteriors * rates_pdf.n_tokens.to_numpy()[:, None]
    multipliers = np.linalg.solve(
        domain_tokens.T @ posteriors, mixture.targets - domain_tokens.sum(axis=0)
    )
    np.testing.assert_allclose(rates_pdf.rate, 1 + posteriors @ multipliers, atol=1e-6)


def test_slow_fit_converges_or_raises_at_max_steps(docs, classifier, monkeypatch):
    # Nearly indistinguishable domains take hundreds of steps to converge, so compute totals in memory.
    posteriors = 0.33 + 0.01 * np.eye(3)
    monkeypatch.setattr(
        _DescentPath,
        "totals",
        lambda path, *_: 1e6 * path.rates(posteriors) @ posteriors,
    )
    settings = MixSettings({"web": 1.01, "code": 1, "book": 0.99})
    mixture = Mixture.fit(docs, classifier, settings)
    assert len(mixture.descent.steps) > 200
    np.testing.assert_allclose(mixture.expected, mixture.targets, rtol=1e-4)
    with pytest.raises(RuntimeError, match="still moving after 200 steps"):
        Mixture.fit(docs, classifier, replace(settings, max_steps=200))


def test_tied_posteriors_resolve_to_first_domain(spark):
    docs = table(spark, [(1, "web", "the same"), (2, "book", "the same")], SCHEMA)
    rates_df = Mixture.fit(docs, DomainClassifier.fit(docs, "source")).rates()
    assert [(row.domain, row.rate) for row in rates_df.collect()] == [("book", 1)] * 2


def test_rejects_weights_for_unknown_domains():
    with pytest.raises(ValueError, match="news"):
        MixSettings(weights={"news": 1}).targets(("web",), np.array([5.0]))


def test_unlabeled_corpus_is_unchanged(spark):
    docs = table(spark, [(1, None, random_text(1, 60_000)), (2, None, None)], SCHEMA)
    mixture = Mixture.fit(docs, DomainClassifier.fit(docs, "source"))
    rates = sorted(mixture.rates().collect())
    assert rates == [(1, 60_000, [], None, 1, 1), (2, 0, [], None, 1, 1)]
    assert mixture.sample(docs).collect() == docs.collect()
