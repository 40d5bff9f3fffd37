import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shotspark.llm.byte_marks import ByteMaskIndex, as_uint64_words, line_ends
from shotspark.llm.fill_in_middle import (
    InfillSettings,
    Sentinels,
    fill_in_middle,
    find_split_points,
    restore_text,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import random_text, table

UNIT_PATTERNS = {
    "line": r"[^\n]*\n|[^\n]+",
    "word": r"(?a)\S*\s+|\S+",
    "character": r"(?s).",
}
# Includes characters whose UTF-8 encoding contains a line feed or space byte with the high bit set.
CHARACTERS = "\n\n\r\t\x0b\x08\x0e\0 a<P>Ċà\u2028😀"


def build_expected_example(doc_id, text, config):
    digest = sha256(
        f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    units = re.findall(UNIT_PATTERNS[config.unit], text or "")
    sentinels = config.sentinels
    if (
        not text
        or any(s in text for s in vars(sentinels).values())
        or draws[2] % 100 >= config.percent
    ):
        return doc_id, len(units), "plain", None, None, text or ""
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    fim_format = "psm"
    parts = [sentinels.prefix + prefix, sentinels.suffix + suffix]
    if draws[3] % 100 < config.suffix_first_percent:
        fim_format, parts = "spm", parts[::-1]
    output = "".join([*parts, sentinels.middle, middle])
    return doc_id, len(units), fim_format, len(prefix), len(middle), output


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([10, 10, 11, 138]) | st.integers(0, 255), max_size=40))
def test_mask_index_counts_and_locates_newlines_in_every_byte_lane(values):
    data = np.array(values, np.uint8)
    index = ByteMaskIndex(line_ends(as_uint64_words(data)))
    positions = np.flatnonzero(data == 10)
    assert list(index.count_before(np.arange(len(data) + 1))) == [
        0,
        *np.cumsum(data == 10),
    ]
    assert list(index.position_of(np.arange(len(positions)))) == list(positions)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.text(CHARACTERS), max_size=5),
    st.sampled_from(list(UNIT_PATTERNS)),
    st.integers(0, 999),
)
def test_split_points_match_regex_unit_boundaries(texts, unit, seed):
    draws = np.random.default_rng(seed).integers(2**32, size=(2, len(texts)))
    actual = find_split_points(pa.array(texts, pa.string()), draws, unit).to_pylist()
    for text, draw_pair, split_points in zip(texts, draws.T, actual, strict=True):
        units = re.findall(UNIT_PATTERNS[unit], text)
        start, end = sorted(draw_pair % (len(units) + 1))
        parts = "".join(units[:start]), "".join(units[start:end])
        byte_lengths = [len(part.encode()) for part in parts]
        assert list(split_points.values()) == [
            len(units),
            *byte_lengths,
            *map(len, parts),
        ]


@pytest.mark.parametrize(
    "chosen",
    [
        InfillSettings(),
        InfillSettings(seed=1, unit="word", percent=60, suffix_first_percent=10),
        InfillSettings(
            unit="character", sentinels=Sentinels("«pre»", "«suf»", "«mid»")
        ),
    ],
)
def test_examples_match_python_reference_and_round_trip(spark, chosen):
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices(CHARACTERS, k=n % 50))) for n in range(-20, 400)]
    rows += [(None, "no\nid"), (500, None), (501, "a<M>b\nc"), *[(502, "a\nb\nc")] * 2]
    rows += [(503, random_text(1, 300_000).replace("7 ", "é\n")), (504, "\n" * 300_000)]
    examples_df = fill_in_middle(
        table(spark, rows).withColumnRenamed("run", "form"), chosen
    )
    assert_rows(examples_df, [build_expected_example(*row, chosen) for row in rows])
    restored_df = examples_df.select("doc_id", restore_text(marks=chosen.sentinels))
    assert_rows(restored_df, [(doc_id, text or "") for doc_id, text in rows])
    assert "Exchange" not in get_physical_plan(restored_df)
    assert get_physical_plan(restored_df).count("cut(") == 1


def test_empty_input_returns_no_examples(spark):
    assert fill_in_middle(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "marks", [("<a>", "<a>", "<b>"), ("", "a", "b"), ("##", "<a>", "<b>")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)
