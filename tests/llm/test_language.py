import re
from collections import Counter

import pytest

from shotspark.llm.language import LanguageProfiles
from tests.llm.corpora import table

SCHEMA = "lang string, text string"
TRAINING = [
    (
        "en",
        "The quick brown fox jumps over the lazy dog, and then the dog chases the fox.",
    ),
    (
        "de",
        "Der schnelle braune Fuchs springt über den faulen Hund, und der Hund jagt den Fuchs.",
    ),
    ("de", "Der Hund schläft."),
    ("de", "Der Hund schläft."),
    ("el", "Η γρήγορη καφέ αλεπού πηδά πάνω από τον τεμπέλη σκύλο."),
    *[("en", None), (None, "zzz zzz zzz"), ("xx", "123 !!!"), ("en", "")],
]
TEXTS = [
    "the dog",
    "DER FUCHS!",
    "σκύλο",
    "a",
    "犬",
    "the " * 50 + "über den Hund " * 30_000,
]


def profile(text, size):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngram_counts = Counter(
        w[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) - n + 1)
    )
    del ngram_counts[" "]
    return sorted(
        ngram_counts, key=lambda ngram: (-ngram_counts[ngram], len(ngram), ngram)
    )[:size]


def classify_by_rank_distance(text, size, document_size):
    distances = {}
    for lang in ("de", "el", "en"):
        lang_profile = profile(
            " ".join(text or "" for label, text in TRAINING if label == lang), size
        )
        ranked_ngrams = list(enumerate(profile(text, document_size)))
        total = sum(
            abs(lang_profile.index(ngram) - rank) if ngram in lang_profile else size
            for rank, ngram in ranked_ngrams
        )
        distances[lang] = total / len(ranked_ngrams)
    best_lang = min(distances, key=distances.get)
    return best_lang, pytest.approx(1 - distances[best_lang] / size)


def predict_languages(spark, profiles, texts, **options):
    docs_df = table(spark, enumerate(texts))
    return [
        tuple(prediction)
        for (prediction,) in docs_df.select(profiles.identify(**options)).collect()
    ]


def test_predicts_language_with_min_out_of_place_distance(spark):
    profiles = LanguageProfiles.fit(table(spark, TRAINING, SCHEMA), size=80)
    assert profiles.languages == ("de", "el", "en")
    predictions = predict_languages(
        spark, profiles, [*TEXTS, None, "", "12 + 3", "\u0301"], document_size=30
    )
    assert predictions == [
        *(classify_by_rank_distance(text, 80, 30) for text in TEXTS),
        *[("und", 0.0)] * 4,
    ]
    assert [lang for lang, _ in predictions[:3]] == ["en", "de", "el"]


def test_language_is_undetermined_without_training_data(spark):
    profiles = LanguageProfiles.fit(table(spark, [], SCHEMA))
    assert predict_languages(spark, profiles, ["the dog"]) == [("und", 0.0)]
    assert predict_languages(spark, profiles, []) == []
