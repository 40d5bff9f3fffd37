"""Language-agnostic document features that distinguish prose from lists, spam and repetition."""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

from shotspark.llm.ragged import Ragged
from shotspark.llm.words import WHITE_SPACE, Words, hash_shingles

# Bytes not listed here are classified as symbols.
_BYTE_CLASSES = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digit": digits.encode(),
    "white_space": WHITE_SPACE,
    "punctuation": b".,;:'\"-()",
    "exclamation": b"!?",
    "non_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_LOOKUP = np.full(256, len(_BYTE_CLASSES))
for _kind, _members in enumerate(_BYTE_CLASSES.values()):
    _BYTE_CLASS_LOOKUP[list(_members)] = _kind

FEATURES = (
    *(f"{byte_class}_share" for byte_class in (*_BYTE_CLASSES, "symbol")),
    "words",
    "bytes_per_word",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    "words_per_line",
    "distinct_line_share",
    "full_stop_line_share",
)
_SHORT_WORD_BYTES = 3


def extract_text_features(texts: Ragged) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for an empty text."""

    def sum_per_text(text_indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_indices, values, len(texts))

    def ratio(totals: np.ndarray, items: Ragged) -> np.ndarray:
        return totals / np.maximum(items.lengths, 1)

    num_classes = len(_BYTE_CLASSES) + 1
    bins = texts.owners * num_classes + _BYTE_CLASS_LOOKUP[texts.values]
    class_counts = np.bincount(bins, minlength=len(texts) * num_classes).reshape(
        -1, num_classes
    )

    word_spans = Words.split(texts)
    line_spans = Words.split(texts, b"\n\r")
    words = word_spans.hashes()
    lines = line_spans.hashes()
    text_indices = words.owners
    word_lengths = word_spans.ends - word_spans.starts
    vocabulary, word_counts = words.counted()
    max_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_counts, vocabulary.owners, word_counts)
    is_repeat = (words.values[1:] == words.values[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    trigrams = hash_shingles(words, 3)
    ends_with_period = line_spans.data[line_spans.ends - 1] == ord(".")
    return np.column_stack(
        [
            *(ratio(count, texts) for count in class_counts.T),
            words.lengths,
            ratio(sum_per_text(text_indices, word_lengths), words),
            ratio(sum_per_text(text_indices, word_lengths <= _SHORT_WORD_BYTES), words),
            ratio(vocabulary.lengths, words),
            ratio(max_word_counts, words),
            ratio(sum_per_text(text_indices[1:], is_repeat), words),
            ratio(trigrams.counted()[0].lengths, trigrams),
            ratio(words.lengths, lines),
            ratio(lines.counted()[0].lengths, lines),
            ratio(sum_per_text(lines.owners, ends_with_period), lines),
        ]
    )
