"""Test the per-shard kernels against pure Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shotspark.llm.induced_sorting import induced_suffix_array
from shotspark.llm.passages import split_into_passages
from shotspark.llm.ragged import Ragged, merge_spans
from shotspark.llm.suffix_arrays import SuffixArray, permuted_lcp
from shotspark.llm.words import NOT_ALPHANUMERIC, Words, hash_shingles

examples = settings(max_examples=150, deadline=None, database=None)
symbols = st.lists(st.integers(1, 3), max_size=40)
repetitive_sequences = st.builds(
    lambda a, b, n: a + b * n + a, symbols, symbols, st.integers(0, 30)
)
texts = st.lists(st.none() | st.text("aB é\n,", max_size=40), max_size=6)


def to_ragged(column):
    return Ragged.of_texts(pa.array(column, pa.string()))


def common_prefix_length(first, second):
    return next(i for i, (a, b) in enumerate(zip(first, second)) if a != b)


@examples
@given(repetitive_sequences)
def test_suffix_array_and_lcp_match_naive_sort(text):
    text = [*text, 0]
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    order = induced_suffix_array(np.array(text, np.uint16))
    assert order.tolist() == expected
    lcp = [
        common_prefix_length(text[a:], text[b:]) for a, b in zip(expected, expected[1:])
    ]
    assert permuted_lcp(np.array(text), order)[order].tolist() == [0, *lcp]


@examples
@given(
    st.lists(repetitive_sequences, min_size=1, max_size=3),
    st.lists(st.integers(1, 4), min_size=1),
)
def test_binary_search_finds_all_occurrences_within_streams(streams, query):
    index = SuffixArray.of_streams(
        Ragged.of_lists(pa.array(streams, pa.list_(pa.int64())))
    )
    text = index.streams.values.tolist()
    order = index.order.tolist()
    assert order == sorted(range(len(text)), key=lambda start: text[start:])
    lcp = [common_prefix_length(text[a:], text[b:]) for a, b in zip(order, order[1:])]
    assert permuted_lcp(index.streams.values, index.order)[order].tolist() == [0, *lcp]
    (low,), (high,) = index.search(
        np.array(query), np.array([0]), np.array([len(query)])
    )
    expected = [
        offset + start
        for offset, stream in zip(index.streams.offsets, streams)
        for start in range(len(stream))
        if stream[start : start + len(query)] == query
    ]
    assert sorted(order[low:high]) == expected


@examples
@given(texts)
def test_word_splitting_respects_document_boundaries(column):
    word_ids, vocabulary = Words.split(to_ragged(column), NOT_ALPHANUMERIC).numbered()
    actual = [
        [vocabulary[i].as_py().decode() for i in row]
        for row in word_ids.to_lists().tolist()
    ]
    assert actual == [re.findall("[abé]+", (text or "").lower()) for text in column]


@examples
@given(
    st.lists(st.lists(st.sampled_from(["a", "b", "a" * 8, "a" * 9, "a" * 30 + "b"])))
)
def test_shingle_hashes_are_equal_iff_shingles_are_equal(documents):
    hashes = hash_shingles(
        Words.split(to_ragged([" ".join(words) for words in documents])).hashes(), 3
    )
    shingles = [
        tuple(w[i : i + 3]) for w in documents if w for i in range(max(len(w) - 2, 1))
    ]
    pairs = set(zip(shingles, hashes.values.tolist(), strict=True))
    assert len(pairs) == len(set(shingles)) == len(set(hashes.values.tolist()))


@examples
@given(st.lists(st.text("ab", min_size=7, max_size=60), min_size=1), st.integers(1, 7))
def test_passages_partition_windows_and_equal_windows_share_anchor(
    column, anchor_bytes
):
    anchors = {}
    covered = []
    passages = split_into_passages(to_ragged(column), 7, anchor_bytes)
    for doc_idx, start, count, anchor, _, periodic in zip(*passages):
        windows = [
            column[doc_idx][pos : pos + 7] for pos in range(start, start + count)
        ]
        covered += [(doc_idx, pos) for pos in range(start, start + count)]
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert periodic or len(set(windows)) == len(windows)
    assert covered == [
        (i, pos) for i, text in enumerate(column) for pos in range(len(text) - 6)
    ]


@examples
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 20), st.integers(1, 6))))
def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spans):
    doc_indices, starts, lengths = np.array(spans, np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_indices, starts, starts + lengths)))
    positions = {
        (doc_idx, start + offset)
        for doc_idx, start, length in spans
        for offset in range(length)
    }
    assert [
        (doc_idx, pos) for doc_idx, start, end in merged for pos in range(start, end)
    ] == sorted(positions)
    assert not any((doc_idx, end) in positions for doc_idx, _, end in merged)
