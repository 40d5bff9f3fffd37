"""Batch text encoding with the ``tokenizers`` library, tokenizing each distinct word once."""

import json
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shotspark.llm.ragged import Ragged, lengths_to_offsets

_MAX_CACHE_BYTES = 2**25
_BYTES_PER_BATCH = 2**14


class Encoder:
    """Caching encoder whose output matches tokenizing each full text without special tokens.

    A byte-level tokenizer never merges a word with the whitespace or period that follows it, so
    texts can be split into pieces at those boundaries and each piece's token ids cached. Other
    tokenizer types fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Imported lazily: this optional dependency is only needed for token files.
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            # This cache outlives its tokenizer, so a reused worker would leak one per task.
            resize_cache(0)
        self.id_type = (
            np.uint16 if self._tokenizer.get_vocab_size() <= 2**16 else np.uint32
        )
        self._token_bytes = _byte_level_token_lengths(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text. Texts must be valid UTF-8."""
        if self._token_bytes is None:
            return self._tokenize(texts)
        is_start = _safe_split_mask(texts.values)
        is_start[texts.offsets] = True
        piece_offsets = np.flatnonzero(is_start)
        pieces = Ragged(texts.values, piece_offsets).to_binary().dictionary_encode()
        ids = Ragged.of_lists(self._ids_of(pieces.dictionary).take(pieces.indices))
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(piece_offsets, texts.offsets)]
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _ids_of(self, pieces: pa.Array) -> pa.Array:
        if self._pieces.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        cache_indices = np.full(len(pieces) + 1, -1)
        hits = pc.index_in(self._pieces, pieces).fill_null(len(pieces)).to_numpy()
        cache_indices[hits] = np.arange(len(self._pieces))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = pieces.take(misses)
        batches = Ragged.of_texts(new_pieces).slices(_BYTES_PER_BATCH)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._new_ids(batch) for _, batch in batches)]
        )
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        return self._ids.take(cache_indices[:-1])

    def _new_ids(self, pieces: Ragged) -> pa.Array:
        """Concatenate pieces where safe, tokenize them, and split the ids by token byte length."""
        chunk_offsets = pieces.offsets[~_safe_split_mask(pieces.values)[pieces.offsets]]
        ids = self._tokenize(Ragged(pieces.values, chunk_offsets)).values
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), pieces.offsets
        )
        return Ragged(ids, id_offsets).to_lists()

    def _tokenize(self, texts: Ragged) -> Ragged:
        strings = texts.to_binary().cast(pa.string()).to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return Ragged.of_lists(
            pa.array([encoding.ids for encoding in encodings], self._ids.type)
        )


def _byte_level_token_lengths(config: dict) -> np.ndarray | None:
    """Return the byte length per token id, or None if :func:`_safe_split_mask` doesn't apply."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = {token["id"]: token for token in config.get("added_tokens", ())}
    contents = {id_: token["content"].encode() for id_, token in added_tokens.items()}
    unsupported_conditions = [
        pre_tokenizer.get("type") != "ByteLevel" or model.get("type") != "BPE",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        config.get("normalizer"),
        *map(model.get, ["dropout", "continuing_subword_prefix", "end_of_word_suffix"]),
        *(
            tok["lstrip"] or tok["rstrip"] or tok["single_word"]
            for tok in added_tokens.values()
        ),
        *(set(content) & set(b" \n.,") for content in contents.values()),
    ]
    if any(unsupported_conditions):
        return None
    lengths = {id_: len(token) for token, id_ in model["vocab"].items()}
    lengths |= {id_: len(content) for id_, content in contents.items()}
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _build_white_space_suffix_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    # The ideographic space is the highest whitespace code point in Unicode.
    for character in filter(str.isspace, map(chr, range(ord("\u3000") + 1))):
        *leading_bytes, last_byte = character.encode()
        is_suffix[leading_bytes[-1] if leading_bytes else slice(None), last_byte] = True
    return is_suffix


_IS_WHITE_SPACE_SUFFIX = _build_white_space_suffix_table()
_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking positions directly after a word."""
    mask = np.zeros(len(data) + 1, bool)
    spaces = 2 + np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n")))
    mask[spaces] = ~_IS_WHITE_SPACE_SUFFIX[data[spaces - 2], data[spaces - 1]]
    punctuation = 1 + np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    mask[punctuation] = _IS_LETTER[data[punctuation - 1]]
    return mask
