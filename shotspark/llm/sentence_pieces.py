"""SentencePiece BPE encoding and decoding (Kudo and Richardson, 2018) as Spark columns.

Results match the ``sentencepiece`` library without depending on it. Each task splits its texts into
words, runs BPE merges on the distinct words in bulk (see ``piece_merging``) and gathers their ids.
There is no shuffle, and only the model's lookup tables are sent to the executors.
"""

import re
from collections.abc import Iterable
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from shotspark.functions.values import as_column, pushdown_barrier
from shotspark.llm.character_map import CharacterMap
from shotspark.llm.corpus import select_document_texts
from shotspark.llm.piece_merging import WINDOW_SYMBOLS, PieceMerger
from shotspark.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from shotspark.llm.ragged import Ragged, concat_ranges, run_starts

# Words are deduplicated per text slice, and the distinct words are merged one word slice at a time.
_TEXT_SLICE_BYTES = 2**22
_WORD_SLICE_BYTES = 2**16
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class SentencePieces:
    """Encoder and decoder for one SentencePiece model, without BOS/EOS ids or subword sampling.

    Decoding restores the original text, except that U+2581 becomes a space and the model's
    whitespace collapsing and character normalization are not reversed.
    """

    def __init__(
        self,
        model: PieceModel,
        window: int = WINDOW_SYMBOLS,
        text_bytes: int = _TEXT_SLICE_BYTES,
    ) -> None:
        self._encoder = _Encoder(model, window, text_bytes)
        self._decoder = _Decoder(model)

    @classmethod
    def load(cls, model_file: str, symbols: Iterable[str] = ()) -> "SentencePieces":
        """Load a model file, which only needs to exist on the driver.

        ``symbols``, such as infilling sentinels, are appended to the vocabulary with one id each.
        """
        return cls(
            PieceModel.parse(Path(model_file).read_bytes()).with_symbols(symbols)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text has no ids; invalid UTF-8 becomes U+FFFD.

        Runs in linear time on any text. Very long texts are split at word boundaries and processed
        4 MiB at a time, so memory use beyond the text and its ids is no more than for one batch.
        """
        encode_udf = arrow_udf(self._encoder.encode, "array<int>")
        return encode_udf(make_valid_utf8(as_column(text)))

    def decode(self, ids: Column | str) -> Column:
        """Decode an array of token ids to text. A null array gives an empty string.

        Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown piece,
        and each invalid UTF-8 byte becomes U+FFFD.
        """
        return arrow_udf(self._decoder.decode, "string")(as_column(ids))

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of encoded ``ids`` and decoded ``text``, using a single Python worker."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_batch(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_batch(ids)], ["ids", "text"]
            )

        round_trip_udf = arrow_udf(encode_and_decode, "ids array<int>, text string")
        return round_trip_udf(make_valid_utf8(as_column(text)))

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Encode an in-memory array of texts; see :meth:`encode`."""
        return self._encoder.encode(texts)

    def decode_batch(self, ids: pa.Array) -> pa.Array:
        """Decode an in-memory array of id lists; see :meth:`decode`."""
        return self._decoder.decode(ids)


def encode_documents(docs: DataFrame, tokenizer: SentencePieces) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full ``text`` for each row, even duplicates.

    Null ``doc_id`` values are preserved, other columns are dropped, and empty input gives an empty
    result.
    """
    return select_document_texts(docs).select(
        "doc_id", pushdown_barrier(tokenizer.encode("text")).alias("ids")
    )


def decode_documents(encoded: DataFrame, tokenizer: SentencePieces) -> DataFrame:
    """Add or replace the ``text`` column by decoding ``ids``, keeping all rows and columns."""
    return encoded.withColumn("text", tokenizer.decode("ids"))


class _Encoder:
    def __init__(self, model: PieceModel, window: int, text_bytes: int) -> None:
        self._merger = PieceMerger(model, window)
        self._text_bytes = text_bytes
        self._lead = " " if model.adds_space else ""
        self._squeezes_spaces = model.squeezes_spaces
        symbols = model.ids_of(PieceType.USER_DEFINED)
        # Normalization runs before spaces are escaped, so only a symbol's literal form is exempt.
        exempt_symbols = [
            symbol.replace(b" ", SPACE_MARK.encode()) for symbol in symbols
        ]
        self._rules = (
            CharacterMap(model.character_map, exempt_symbols)
            if model.character_map
            else None
        )
        self._symbols = pa.array(list(symbols), pa.binary())
        self._symbol_ids = pa.array(
            [[id_] for id_ in symbols.values()], pa.list_(pa.int32())
        )
        self._any_symbol = re.compile(
            b"|".join(map(re.escape, sorted(symbols, reverse=True)))
        )
        # A word boundary lies between two characters whose adjacent byte pair occurs in no piece.
        pieces = Ragged.of_texts(
            pa.array([*model.ids_of(PieceType.NORMAL), *symbols], pa.binary())
        )
        interior = np.flatnonzero(~run_starts(pieces.owners))
        self._parts = np.ones((256, 256), bool)
        self._parts[pieces.values[interior - 1], pieces.values[interior]] = False
        self._parts[:, 0x80:0xC0] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return a list of token ids for each text."""
        texts = Ragged.of_texts(self._normalized(texts.cast(pa.string())))
        passages = self._passages(texts)
        slices = passages.slices(self._text_bytes)
        return _regroup_ids(
            [self._encode_slice(chunk) for _, chunk in slices], passages, texts
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        prefixes = pc.if_else(pc.equal(texts, ""), "", self._lead)
        if self._rules:
            texts = self._rules.apply(texts)
        if self._squeezes_spaces:
            texts = pc.replace_substring_regex(pc.ascii_ltrim(texts, " "), "  +", " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.ascii_rtrim(texts, " ") if self._squeezes_spaces else texts

    def _passages(self, texts: Ragged) -> Ragged:
        """Split the texts further at the first word boundary, if any, shortly after each slice."""
        split_points = [texts.offsets]
        for start in range(self._text_bytes, len(texts.values), self._text_bytes):
            lookahead = texts.values[start - 1 : start + _WORD_SLICE_BYTES]
            split_points.append(
                start + np.flatnonzero(self._parts[lookahead[:-1], lookahead[1:]])[:1]
            )
        return Ragged(texts.values, np.sort(np.concatenate(split_points)))

    def _words(self, texts: Ragged) -> Ragged:
        """Split texts into spans that no piece crosses. Each user-defined symbol is one span."""
        is_boundary = np.ones(len(texts.values) + 1, bool)
        is_boundary[1:-1] = self._parts[texts.values[:-1], texts.values[1:]]
        is_boundary[texts.offsets] = True
        if len(self._symbols):
            data = texts.values.tobytes()
            spans = pairwise(texts.offsets.tolist())
            matches = (
                match
                for span in spans
                for match in self._any_symbol.finditer(data, *span)
            )
            is_boundary[[offset for match in matches for offset in match.span()]] = True
        return Ragged(texts.values, np.flatnonzero(is_boundary))

    def _encode_slice(self, texts: Ragged) -> pa.Array:
        words = self._words(texts)
        dict_encoded = words.to_binary().dictionary_encode()
        word_slices = Ragged.of_texts(dict_encoded.dictionary).slices(_WORD_SLICE_BYTES)
        id_lists = _concat_id_lists(
            [self._merger.encode(chunk) for _, chunk in word_slices]
        )
        if len(self._symbols):
            symbol_indices = pc.index_in(dict_encoded.dictionary, self._symbols)
            id_lists = pc.coalesce(self._symbol_ids.take(symbol_indices), id_lists)
        return _regroup_ids([id_lists.take(dict_encoded.indices)], words, texts)


def _regroup_ids(id_lists: list[pa.Array], segments: Ragged, texts: Ragged) -> pa.Array:
    """Combine per-segment token ids into one list per original text."""
    ids = Ragged.of_lists(_concat_id_lists(id_lists))
    first_segments = np.searchsorted(segments.offsets, texts.offsets)
    return Ragged(ids.values, ids.offsets[first_segments]).to_lists()


def _concat_id_lists(id_lists: list[pa.Array]) -> pa.Array:
    return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *id_lists])


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._kinds = model.kinds
        self._unknown = int(np.argmax(model.kinds == PieceType.UNKNOWN))
        # The second half of the lookup table holds text-initial pieces, minus their leading space.
        prefix = b" " if model.adds_space or model.squeezes_spaces else b""
        initial_surfaces = [
            (
                surface.removeprefix(prefix)
                if kind in (PieceType.NORMAL, PieceType.USER_DEFINED)
                else surface
            )
            for surface, kind in zip(model.surfaces, model.kinds.tolist(), strict=True)
        ]
        self._surfaces = pa.array(model.surfaces + initial_surfaces, pa.large_binary())
        visible_surfaces = initial_surfaces if model.squeezes_spaces else model.surfaces
        self._starts_text = np.array([bool(surface) for surface in visible_surfaces])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Return the decoded text for each list of token ids."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._kinds)), ids, self._unknown
        ).astype(np.int32)
        offsets = np.append(
            0, np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        )
        kinds = self._kinds[ids]
        visible = np.flatnonzero(np.append(self._starts_text[ids], True))
        prefix_ends = np.minimum(
            visible[np.searchsorted(visible, offsets[:-1])] + 1, offsets[1:]
        )
        ids[concat_ranges(offsets[:-1], prefix_ends - offsets[:-1])] += len(self._kinds)

        surfaces = Ragged.of_texts(self._surfaces.take(ids))
        texts = Ragged(surfaces.values, surfaces.offsets[offsets]).to_binary()
        after_control = np.append(surfaces.values, 0)[
            surfaces.offsets[:-1][kinds == PieceType.CONTROL]
        ]
        if not ((after_control & 0xC0) == 0x80).any() and _is_utf8(texts):
            return texts.view(pa.string())
        spans = zip(offsets[:-1], offsets[1:], strict=True)
        return pa.array(
            [_decode_invalid_utf8(surfaces.rows(a, b), kinds[a:b]) for a, b in spans],
            pa.string(),
        )


def _is_utf8(texts: pa.Array) -> bool:
    try:
        texts.cast(pa.string())
    except pa.ArrowInvalid:
        return False
    return True


def _decode_invalid_utf8(surfaces: Ragged, kinds: np.ndarray) -> str:
    """Decode pieces, replacing each invalid UTF-8 byte (which a model may emit) with U+FFFD."""
    runs = groupby(
        zip(kinds, surfaces.to_binary().to_pylist(), strict=True), lambda pair: pair[0]
    )
    texts = (
        b"".join(s for _, s in run).decode(errors="surrogateescape") for _, run in runs
    )
    return _INVALID_BYTE_PATTERN.sub("�", "".join(texts))
