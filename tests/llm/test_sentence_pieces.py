import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from shotspark.llm.corpus import read_corpus_table
from shotspark.llm.fill_in_middle import fill_in_middle
from shotspark.llm.piece_model import PieceModel
from shotspark.llm.queries import sentence_piece_digests
from shotspark.llm.sentence_pieces import (
    SentencePieces,
    decode_documents,
    encode_documents,
)
from shotspark.llm.token_files import tokenizer_path
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpora import random_text, table

FRAGMENTS = [
    *"   aab-=.1\n\t\0▁é\u0301ж梦😀🧿�",
    "the",
    "ing",
    "tion",
    "<s>",
    "<0x41>",
    " " * 15,
]
# Protobuf fragments that each override one setting when appended to a serialized model.
NO_DUMMY_PREFIX_PROTO = b"\x1a\x02\x18\x00"
REMOVE_EXTRA_WHITESPACE_PROTO = b"\x1a\x02\x20\x01"
UNIGRAM_MODEL_PROTO = b"\x12\x02\x18\x01"
SYMBOLS = ["<P>", "<S>", "<M>", "<P>a", "a<P", "▁<é>", "bthe", "🧿"]
# Characters that normalization composes, decomposes, replaces or removes.
NORMALIZATION_CHARS = [
    *"AEeß¨ﬁｶﾞ㍿ﷺ＜Ｐ＞\x01\u200b\u3000\u0302\u0323\u0338\u1100\u1161\u11a8"
]


def added_piece(text, kind=4):
    """Return protobuf bytes that add a piece (user-defined by default) when appended to a model."""
    piece = bytes([0x0A, len(text.encode()), *text.encode(), 0x18, kind])
    return bytes([0x0A, len(piece), *piece])


def make_normalizer_proto(rule_name, remove_extra_whitespaces):
    """Return protobuf bytes that enable a built-in normalization rule when appended to a model."""
    whitespace_options = {
        "add_dummy_prefix": True,
        "remove_extra_whitespaces": remove_extra_whitespaces,
    }
    normalizer = SentencePieceNormalizer(
        rule_name=rule_name, escape_whitespaces=True, **whitespace_options
    )
    return normalizer.serialized_model_proto()


@pytest.fixture(scope="module")
def model_bytes():
    return Path(tokenizer_path("piece_bpe_32k.model")).read_bytes()


@pytest.fixture(scope="module")
def library(model_bytes):
    return SentencePieceProcessor(model_proto=model_bytes)


@pytest.fixture(scope="module")
def pieces(model_bytes):
    return SentencePieces(PieceModel.parse(model_bytes))


@pytest.mark.parametrize(
    ("window", "change"), [(128, b""), (3, b""), (7, NO_DUMMY_PREFIX_PROTO)]
)
def test_encoding_matches_sentencepiece_and_round_trips(model_bytes, window, change):
    library = SentencePieceProcessor(model_proto=model_bytes + change)
    pieces = SentencePieces(PieceModel.parse(model_bytes + change), window)
    text_strategy = st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(text_strategy | st.text(), max_size=6))
    def check_matches_reference(texts):
        ids = pieces.encode_batch(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert pieces.decode_batch(ids).to_pylist() == [
            text.replace("▁", " ") for text in texts
        ]

    check_matches_reference()


@pytest.mark.parametrize(
    "change",
    [
        b"",
        REMOVE_EXTRA_WHITESPACE_PROTO,
        REMOVE_EXTRA_WHITESPACE_PROTO + NO_DUMMY_PREFIX_PROTO,
    ],
)
def test_symbols_and_whitespace_match_sentencepiece_across_chunk_boundaries(
    model_bytes, change
):
    model_proto = model_bytes + change + b"".join(map(added_piece, SYMBOLS))
    library = SentencePieceProcessor(model_proto=model_proto)
    from_file = SentencePieces(PieceModel.parse(model_proto))
    extended = SentencePieces(
        PieceModel.parse(model_bytes + change).with_symbols(SYMBOLS), 5, 4
    )
    fragments = FRAGMENTS + SYMBOLS + ["<", "P>", "<é>"]
    text_strategy = st.lists(st.sampled_from(fragments), max_size=20).map("".join)
    id_strategy = st.sampled_from(
        [0, 1, 35, 259, 261, 28705, 3 + 0xC3, 3 + 0xA9, 32_000, 32_005]
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(text_strategy, max_size=4),
        st.lists(st.lists(id_strategy, max_size=6), max_size=4),
    )
    def check_matches_reference(texts, id_lists):
        for pieces in (from_file, extended):
            ids = pieces.encode_batch(pa.array(texts, pa.string())).to_pylist()
            assert ids == [library.encode(text) for text in texts]
            decoded = pieces.decode_batch(
                pa.array(ids + id_lists, pa.list_(pa.int32()))
            )
            assert decoded.to_pylist() == [
                library.decode(token_ids) for token_ids in ids + id_lists
            ]

    check_matches_reference()


@pytest.mark.parametrize("squeezes_spaces", [False, True])
@pytest.mark.parametrize(("rules", "symbols"), [("nmt_nfkc", []), ("nfkc_cf", SYMBOLS)])
def test_normalization_matches_sentencepiece(
    model_bytes, rules, symbols, squeezes_spaces
):
    model_proto = (
        model_bytes
        + make_normalizer_proto(rules, squeezes_spaces)
        + b"".join(map(added_piece, symbols))
    )
    library = SentencePieceProcessor(model_proto=model_proto)
    pieces = SentencePieces(PieceModel.parse(model_proto))
    text_strategy = st.lists(
        st.sampled_from(FRAGMENTS + SYMBOLS + NORMALIZATION_CHARS), max_size=20
    ).map("".join)

    @settings(max_examples=200, deadline=None, database=None)
    @given(st.lists(text_strategy | st.text(), max_size=5))
    def check_matches_reference(texts):
        ids = pieces.encode_batch(pa.array(texts, pa.string()))
        assert ids.to_pylist() == [library.encode(text) for text in texts]
        assert pieces.decode_batch(ids).to_pylist() == list(
            map(library.decode, ids.to_pylist())
        )

    check_matches_reference()


def test_encode_documents_normalizes_edge_case_and_long_texts(spark, model_bytes):
    symbols = added_piece("<P>") + added_piece("▁<É>")
    model_proto = model_bytes + make_normalizer_proto("nmt_nfkc_cf", True) + symbols
    library = SentencePieceProcessor(model_proto=model_proto)
    texts = [
        None,
        "",
        "\x01",
        "e",
        "\u0301",
        "A<P>\u0338 <É>▁<É>",
        "E\u0323\u0302ｶﾞ " * 60_000,
    ]
    pieces = SentencePieces(PieceModel.parse(model_proto))
    encoded_df = encode_documents(table(spark, enumerate(texts)).coalesce(1), pieces)
    assert_rows(
        encoded_df, [(n, library.encode(text or "")) for n, text in enumerate(texts)]
    )


def test_fill_in_middle_sentinels_encode_as_single_tokens(spark):
    pieces = SentencePieces.load(
        tokenizer_path("piece_bpe_32k.model"), ["<P>", "<S>", "<M>"]
    )
    examples_df = fill_in_middle(
        table(spark, [(n, "one <\ntwo >\nthree") for n in range(8)])
    )
    sentinel_order = {"psm": [32_000, 32_001, 32_002], "spm": [32_001, 32_000, 32_002]}
    for row in examples_df.withColumn("coded", pieces.round_trip("output")).collect():
        assert [id_ for id_ in row.coded.ids if id_ >= 32_000] == sentinel_order[
            row.form
        ]
        assert row.coded.text == row.output


@pytest.mark.parametrize("symbols", [[""], ["the"], ["<P>", "<P>"]])
def test_rejects_empty_or_duplicate_symbols(model_bytes, symbols):
    with pytest.raises(ValueError, match="must be new"):
        PieceModel.parse(model_bytes).with_symbols(symbols)


def test_bpe_merges_match_sentencepiece_for_long_words(pieces, library):
    rng = random.Random(0)
    texts = [
        unit * (100_000 // len(unit)) for unit in (" ", "a", "ab", "-", "the", "=-")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=30_000))
        for alphabet in ("acgt", ["in", "ter", "es", "t"])
    ]
    texts += [" ".join(library.id_to_piece(list(range(library.vocab_size()))))]
    assert pieces.encode_batch(pa.array(texts)).to_pylist() == library.encode(texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(pieces, library):
    # Control tokens, whitespace, and byte tokens that may or may not form valid UTF-8.
    edge_case_ids = [
        0,
        1,
        2,
        259,
        261,
        28705,
        *(3 + byte for byte in " \n▁😀".encode()),
        258,
    ]
    id_strategy = st.sampled_from(edge_case_ids) | st.integers(0, 31_999)

    @settings(max_examples=500, deadline=None, database=None)
    @given(st.lists(st.lists(id_strategy, max_size=8), max_size=4))
    def check_matches_reference(id_lists):
        texts = pieces.decode_batch(pa.array(id_lists, pa.list_(pa.int32())))
        assert texts.to_pylist() == [library.decode(ids) for ids in id_lists]

    check_matches_reference()


def test_edge_case_rows_round_trip_without_shuffle(spark, pieces, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, random_text(4, 800_000)),
    ]
    docs_df = table(spark, rows).withColumnRenamed("run", "ids")
    decoded_df = decode_documents(encode_documents(docs_df, pieces), pieces)
    assert_rows(
        decoded_df,
        [(id_, library.encode(text or ""), text or "") for id_, text in rows],
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    assert get_physical_plan(decoded_df).count("encode(") == 1
    assert decode_documents(
        encode_documents(table(spark, []), pieces), pieces
    ).isEmpty()


def test_decodes_null_and_out_of_range_ids(spark, pieces):
    ids_df = spark.createDataFrame(
        [(None,), ([],), ([None, -1, 2**40],)], "ids array<bigint>"
    )
    assert_rows(
        decode_documents(ids_df, pieces).select("text"), [("",), ("",), (" ⁇ " * 3,)]
    )


@pytest.mark.parametrize(
    ("change", "reason"),
    [
        (added_piece("<u>", 5), "unused"),
        (UNIGRAM_MODEL_PROTO, "BPE kind"),
        (b"\x80", "cut short"),
    ],
)
def test_rejects_unsupported_or_truncated_models(model_bytes, change, reason):
    with pytest.raises(ValueError, match=reason):
        PieceModel.parse(model_bytes + change)


def test_query_digests_match_sentencepiece(spark, data_dir, library):
    corpus_dir = str(data_dir / "sf0.01")
    expected = []
    for doc in read_corpus_table(spark, corpus_dir).collect():
        ids = library.encode(doc.text or "")
        texts = ",".join(map(str, ids)), library.decode(ids)
        expected.append(
            (doc.doc_id, len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    digests_df = sentence_piece_digests(spark, corpus_dir)
    assert_rows(digests_df, expected)
    assert get_physical_plan(digests_df).count("there_and_back(") == 1
