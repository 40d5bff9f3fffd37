import re
from difflib import SequenceMatcher

import pytest

from shotspark.llm.contamination import (
    ContaminationRule,
    decontaminate,
    find_contamination,
    find_longest_matches,
)
from tests.comparing import assert_rows
from tests.llm.corpora import random_text, table

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 40)
ITEMS = [
    *[
        (10, QUESTION),
        (9, QUESTION[30:]),
        (2, "Short, item!"),
        (3, "so " * 30),
        (4, "Été"),
    ],
    *[
        (5, None),
        (6, "?!"),
        (None, random_text("nameless", 15)),
        *[(2, "another text")] * 2,
    ],
    *((100 + number, random_text(number, 14, vocabulary=2)) for number in range(30)),
]
DOCS = [
    *[
        (1, QUESTION.upper().replace(" ", ", ")),
        (2, f"{random_text(2, 30_000)} {QUESTION}"),
        (3, None),
    ],
    *[
        (4, ""),
        (5, " ".join(QUESTION.split()[:12])),
        (6, " ".join(QUESTION.split()[12:24])),
    ],
    *[
        (7, f"{random_text(7, 38)} short_item"),
        (8, f"{random_text(8, 39)} short item"),
        (9, "so " * 500),
    ],
    *[
        (10, "été"),
        (11, "Été"),
        (11, "Été"),
        (None, random_text("nameless", 15)),
        (12, "another text"),
    ],
    *(
        (100 + number, random_text(-number, 400, vocabulary=2))
        for number in range(1, 40)
    ),
]


def tokenize(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def brute_force_contamination(text):
    words = tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (id_, tokenize(text)) for id_, text in ITEMS if tokenize(text)
    ):
        size = min(len(item_words), 13)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words)):
            if words[start : start + size] in ngrams:
                matched_positions.update(range(start, start + size))
                item_ids.add("" if item_id is None else str(item_id))
    return (
        len(words),
        len(matched_positions),
        sorted(item_ids),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2_000, "block_bytes": 1_000}])
def test_contamination_matches_brute_force_at_any_block_size(spark, sizes):
    rule = ContaminationRule(**sizes)
    result_df = find_contamination(
        table(spark, DOCS), table(spark, ITEMS, ITEM_SCHEMA), rule
    )
    expected = [
        (doc_id, *brute_force_contamination(text)) for doc_id, text in set(DOCS)
    ]
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated"),
        expected,
    )


def test_match_reports_position_of_longest_exact_overlap(spark):
    words = QUESTION.split()
    text = " ".join(["one", "two", *words[:14], *words[20:39], "three"])
    result = find_contamination(
        table(spark, [(1, text)]), table(spark, ITEMS[:1], ITEM_SCHEMA)
    ).first()
    assert [match.asDict() for match in result.matches] == [
        dict(start=2, end=35, item_id="10", longest=19, longest_start=16, item_start=20)
    ]


def brute_force_longest_match(item_id):
    """Return the item's longest match over all documents as (n_words, doc_id, start, item_start)."""
    candidates = [(0, None, None, None)]
    for item_words in (tokenize(text) for id_, text in ITEMS if id_ == item_id):
        for doc_id, text in DOCS:
            match = SequenceMatcher(
                None, tokenize(text), item_words, autojunk=False
            ).find_longest_match()
            candidates += [(match.size, doc_id, match.a, match.b)] if match.size else []
    return min(candidates, key=lambda row: (-row[0], row[1] is None, row[1:]))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 2_000, "block_bytes": 1_000}])
def test_finds_longest_match_per_item_across_shards(spark, sizes):
    docs_df = table(spark, DOCS[::-1])
    items_df = table(spark, ITEMS, ITEM_SCHEMA)
    result_df = find_longest_matches(
        docs_df, items_df, ContaminationRule(**sizes)
    ).drop("text_key")
    item_ids = {item_id for item_id, _ in ITEMS}
    expected = [
        ("" if id_ is None else str(id_), *brute_force_longest_match(id_))
        for id_ in item_ids
    ]
    assert_rows(result_df, expected)
    assert {0, 2, 40} <= {row[1] for row in expected}


def test_longest_matches_handles_short_matches_and_empty_inputs(spark):
    docs_df = table(spark, DOCS[2:6])
    question_df = table(spark, ITEMS[:1], ITEM_SCHEMA)
    assert_rows(
        find_longest_matches(docs_df, question_df).drop("text_key"),
        [("10", 12, 5, 0, 0)],
    )
    assert_rows(
        find_longest_matches(table(spark, []), question_df),
        [("10", 0, None, None, None, None)],
    )
    assert_rows(find_longest_matches(docs_df, table(spark, [], ITEM_SCHEMA)), [])


def test_decontaminate_keeps_clean_rows_unchanged(spark):
    docs_df = table(spark, DOCS)
    clean_rows = [
        row for row in docs_df.collect() if not brute_force_contamination(row.text)[-1]
    ]
    assert_rows(decontaminate(docs_df, table(spark, ITEMS, ITEM_SCHEMA)), clean_rows)
    assert decontaminate(docs_df, table(spark, [], ITEM_SCHEMA)).count() == len(DOCS)
    assert_rows(
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)), []
    )
