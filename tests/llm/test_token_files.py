from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shotspark.llm.ragged import Ragged
from shotspark.llm.token_files import (
    SequenceFile,
    TokenLayout,
    read_token_files,
    tokenizer_path,
    write_token_files,
)
from shotspark.llm.tokenizing import Encoder
from tests.comparing import assert_rows
from tests.llm.corpora import random_text, table

FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0\u2003\u3000",
    *"as'1!é…à😀",
    "'ll",
    "<|endoftext|>",
    "word",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_matches_full_text_tokenization(name):
    tokenizer_json = Path(tokenizer_path(name)).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(max_examples=400, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=5
        )
    )
    def check_matches_reference(texts):
        ids = (
            encoder.encode(Ragged.of_texts(pa.array(texts, pa.string())))
            .to_lists()
            .tolist()
        )
        assert ids == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]

    check_matches_reference()


def test_token_files_store_ids_in_order_and_support_zero_copy_reads(spark, tmp_path):
    rows = [
        (-3, "Id 0 is also a token!"),
        (0, None),
        (1, ""),
        (2, random_text(2, 30_000)),
    ]
    rows += [
        *[(3, "twice")] * 2,
        *((n, random_text(n, n % 30)) for n in range(4, 90)),
        (None, "é"),
    ]
    tokenizer = Tokenizer.from_file(tokenizer_path())
    ids = [[*tokenizer.encode(text or "").ids, 0] for _, text in rows]
    starts = accumulate(map(len, ids), initial=0)

    output_dir = tmp_path / "a b%"
    layout = TokenLayout(sequence_length=16, sequences_per_batch=5)
    write_token_files(table(spark, rows[:5]), str(output_dir), tokenizer_path(), layout)
    manifest_df = write_token_files(
        table(spark, rows[::-1]), str(output_dir), tokenizer_path(), layout
    )
    expected = zip(
        (row[0] for row in rows), starts, (np.array(i, "<u4").tobytes() for i in ids)
    )
    assert_rows(read_token_files(spark, str(output_dir)), expected)

    stored_ids = []
    entries = manifest_df.orderBy("start").collect()
    for entry in entries:
        sequences = SequenceFile(str(output_dir / entry.file))
        assert (len(stored_ids), len(sequences)) == (entry.start, entry.n_sequences)
        for sequence, mask in sequences:
            assert len(sequence) == len(mask) == 16 and not sequence.flags.owndata
            stored_ids += sequence[mask.tolist()].tolist()
    assert len(entries) > 1 and stored_ids == sum(ids, [])


def test_empty_input_writes_no_token_files(spark, tmp_path):
    assert write_token_files(
        table(spark, []), str(tmp_path), tokenizer_path()
    ).isEmpty()
    assert_rows(read_token_files(spark, str(tmp_path)), [])
