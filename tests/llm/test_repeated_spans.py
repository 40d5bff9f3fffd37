import random
import re
from hashlib import sha256

import numpy as np
import pytest

from shotspark.llm import passages
from shotspark.llm.corpus import read_corpus_table
from shotspark.llm.queries import removed_repeats
from shotspark.llm.repeated_spans import remove_repeated_spans
from tests.llm.corpora import HASH_COLLISION_PAIR, random_text, table, replace_words


def brute_force_repeated_spans(texts, window):
    seen, expected = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans = [(run.start(), len(run[0])) for run in re.finditer(b"x+", mask)]
        expected[doc_id] = (
            len(data),
            spans,
            bytes(b for b, is_repeat in zip(data, mask) if not is_repeat),
        )
    return expected


def outcome(result_df):
    rows = result_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {
        row.doc_id: (row.n_bytes, list(map(tuple, row.spans)), row.kept) for row in rows
    }


def make_corpus():
    rng = random.Random(3)
    line = random_text("a", 14)
    passage = random_text("b", 60)
    long_text = random_text("c", 40_000)
    texts = [
        f"{random_text(n, 20, 3)} {line} {random_text(-n, 20, 3)}" for n in range(150)
    ]
    texts += [
        f"{random_text(n, n % 30)} {passage} {random_text(-n, n % 7)}"
        for n in range(200, 300)
    ]
    texts += [replace_words(passage, [n], "é") for n in range(60)] + [passage] * 50
    texts += [
        long_text,
        long_text[100_000:] + long_text[:500],
        "a" * 5_000,
        "a" * 100,
        "ab" * 51,
        "né " * 400,
    ]
    source = random_text("d", 80)
    texts += [
        source[:100],
        source[:100],
        source[150:249],
        source[150:249],
        source[300:350],
        source[350:],
    ]
    texts += [source[300:410], None, "", "\0" * 101]
    texts += [word + random_text("f", 30)[:84] for word in HASH_COLLISION_PAIR]
    rng.shuffle(texts)
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(100, 2**18), (100, 1_500), (9, 2**18)]
)
def test_removes_only_repeated_windows_at_any_shard_size(spark, window, shard_bytes):
    texts = make_corpus()
    result_df = remove_repeated_spans(table(spark, texts.items()), window, shard_bytes)
    assert outcome(result_df) == brute_force_repeated_spans(texts, window)


def test_hash_collisions_do_not_remove_unique_spans(spark, monkeypatch):
    monkeypatch.setattr(
        passages, "span_hashes", lambda data, starts, _: np.zeros_like(starts)
    )
    result_df = remove_repeated_spans(table(spark, make_corpus().items()))
    assert outcome(result_df) == brute_force_repeated_spans(make_corpus(), 100)


def test_query_digests_match_brute_force(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.001")
    texts = dict(
        read_corpus_table(spark, corpus_dir).select("doc_id", "text").collect()
    )
    assert sorted(removed_repeats(spark, corpus_dir).collect()) == [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for doc_id, (size, spans, deduplicated) in brute_force_repeated_spans(
            texts, 100
        ).items()
    ]


def test_deduplicates_doc_ids_and_leaves_null_id_rows_unchanged(spark):
    text = random_text("e", 40)
    result_df = remove_repeated_spans(
        table(spark, [(1, text), (1, text), (1, None), (None, text)])
    )
    assert outcome(result_df) == dict.fromkeys(
        [1, None], (len(text), [], text.encode())
    )


def test_empty_input_returns_no_rows(spark):
    assert outcome(remove_repeated_spans(table(spark, []))) == {}
