from hashlib import sha256

import pytest
from pyspark.sql.functions import left, lit, md5

from shotspark.llm import exact_duplicates as module
from shotspark.llm.exact_duplicates import find_exact_duplicates
from tests.comparing import assert_rows
from tests.llm.corpora import random_text, table

LONG_TEXT = random_text(0, 100_000)
ROWS = [
    *(
        (doc_id, "The Hot One" if doc_id % 2 else "the hot one")
        for doc_id in range(100, 400)
    ),
    *((doc_id, random_text(doc_id % 50, 5)) for doc_id in range(400, 520)),
    *[(1, None), (2, ""), (3, " "), (4, "É"), (5, "é"), (6, "Éa"), (7, "ÉA")],
    *[
        (8, LONG_TEXT),
        (9, LONG_TEXT.upper()),
        (10, LONG_TEXT + "."),
        (11, "twice"),
        (11, "twice"),
    ],
    *[(None, "twice"), (None, "nameless"), (-(2**63), "edge"), (2**63 - 1, "EDGE")],
]


def expected_groups(select_id):
    def normalize(text):
        return (text or "").encode().lower()

    groups = {}
    for doc_id, text in ROWS:
        groups.setdefault(normalize(text), []).append(doc_id)
    for doc_id, text in ROWS:
        group = groups[normalize(text)]
        keep_id = select_id((id_ for id_ in group if id_ is not None), default=None)
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            normalize(text)
        ).hexdigest()


def test_tree_merge_propagates_min_id_through_every_level(spark, monkeypatch):
    run_counts, merge_level = [], module._merge_level
    monkeypatch.setattr(
        module,
        "_merge_level",
        lambda *args: run_counts.append(args[2]) or merge_level(*args),
    )
    docs_df = table(spark, ROWS).repartition(7)
    assert_rows(find_exact_duplicates(docs_df, fan_in=2), expected_groups(min))
    assert run_counts == [4, 2, 1]


def test_digest_collision_does_not_merge_distinct_texts(spark):
    weak_digest_df = find_exact_duplicates(
        table(spark, ROWS), True, digest=lambda t: left(md5(t), lit(1))
    )
    assert_rows(
        weak_digest_df.drop("digest"), [row[:-1] for row in expected_groups(max)]
    )


def test_raises_when_all_checksums_collide(spark, monkeypatch):
    monkeypatch.setattr(module, "_IDENTITY", ("digest", "length"))
    with pytest.raises(RuntimeError, match="different texts"):
        find_exact_duplicates(
            table(spark, [(1, "ab"), (2, "cd")]), digest=lambda _: lit("00")
        )


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_exact_duplicates(table(spark, [])), [])
