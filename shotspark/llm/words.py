"""Vectorized word splitting, shingling and 64-bit hashing over batches of texts."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

from shotspark.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# Bytes that separate words.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def equal_spans(
    data: np.ndarray, starts: np.ndarray, other_starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each pair of equal-length spans contains the same bytes."""
    blocks = _sliding_uint64(data)
    is_equal = np.ones(len(starts), bool)
    for offset in range(0, lengths.max(initial=0), 8):
        rows = np.flatnonzero(lengths > offset)
        diff_bits = blocks[starts[rows] + offset] ^ blocks[other_starts[rows] + offset]
        is_equal[rows] &= (
            diff_bits & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - offset, 8)] == 0
        )
    return is_equal


def span_hashes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each span of ``data``. Collisions are easy to craft, so matches are only candidates."""
    blocks = _sliding_uint64(data)
    hashes = mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, tail_counts)
    offset = 8 * concat_ranges(1, tail_counts)
    tail = (
        blocks[starts[spans] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[spans] - offset, 8)]
    )
    tail = mix64(tail + offset.view(np.uint64) * GOLDEN_RATIO_64)
    hashes[long_spans] += np.add.reduceat(tail, lengths_to_offsets(tail_counts)[:-1])
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_RATIO_64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` begins with word ``offsets[t]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: Ragged, separators: bytes = WHITE_SPACE) -> "Words":
        """Split texts into words on the separator bytes, lowercasing ASCII letters."""
        table = bytes.maketrans(
            ascii_uppercase.encode() + separators,
            ascii_lowercase.encode() + separators[:1] * len(separators),
        )
        data = np.frombuffer(texts.values.tobytes().translate(table), np.uint8)
        in_word = data != separators[0]
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashes(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(
            span_hashes(self.data, self.starts, self.ends - self.starts), self.offsets
        )

    def numbered(self) -> tuple[Ragged, pa.Array]:
        """Dictionary-encode the words, returning each text's word ids and the vocabulary."""
        bounds = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        words_and_gaps = Ragged(self.data, bounds).to_binary()
        encoded = words_and_gaps.take(
            2 * np.arange(len(self.starts))
        ).dictionary_encode()
        return Ragged(encoded.indices.to_numpy(), self.offsets), encoded.dictionary


def hash_shingles(word_hashes: Ragged, width: int) -> Ragged:
    """Hash every shingle of ``width`` consecutive words.

    A text with fewer words yields one shingle, and an empty text yields none.
    """
    padded, starts = _pad_for_shingles(word_hashes, width)
    shingles = padded
    for offset in range(1, width):
        shingles = shingles[:-1] * GOLDEN_RATIO_64 + padded[offset:]
    return Ragged(mix64(shingles[starts.values]).view(np.int64), starts.offsets)


def factorize_shingles(words: Words, width: int) -> Ragged:
    """Like :func:`hash_shingles`, but return collision-free ids valid only within this batch."""
    ids, vocabulary = words.numbered()
    padded, starts = _pad_for_shingles(
        Ragged(ids.values + np.int64(1), ids.offsets), width
    )
    shingles, base = padded, len(vocabulary) + 1
    for offset in range(1, width):
        if (int(shingles.max(initial=0)) + 1) * base >= 2**63:
            shingles = np.unique(shingles, return_inverse=True)[1]
        shingles = shingles[:-1] * base + padded[offset:]
    return Ragged(shingles[starts.values], starts.offsets)


def _pad_for_shingles(words: Ragged, width: int) -> tuple[np.ndarray, Ragged]:
    """Zero-pad each text, returning the padded array and each text's shingle start indices."""
    lengths = words.lengths
    shingle_counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    starts = words.offsets[:-1] + np.arange(len(words)) * (width - 1)
    return padded, Ragged(
        concat_ranges(starts, shingle_counts), lengths_to_offsets(shingle_counts)
    )
