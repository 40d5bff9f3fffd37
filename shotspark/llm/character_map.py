"""Character normalization, such as NFKC or case folding, as specified by a SentencePiece model.

The model file stores the rules as a double-array trie (Aoe, 1989), followed by their replacements.
Trie traversal is vectorized over all characters in a block of text, advancing one byte per step.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shotspark.llm.ragged import SLICE_BYTES, Ragged, lengths_to_offsets

# Bit fields of a 32-bit trie unit. A leaf has its top bit set, so its label never matches a byte.
_LABEL = 0x800000FF
_VALUE = 0x7FFFFFFF
_HAS_LEAF = 0x100
_IS_FAR = 0x200
_OFFSET_SHIFT = 10


class CharacterMap:
    """Normalizes text left to right using the longest matching rule. ``symbols`` are preserved.

    Matches are stored in a 3-by-N array, one (start, end, replacement index) column per match.
    """

    def __init__(self, charsmap: bytes, symbols: Iterable[bytes] = ()) -> None:
        trie_size = int.from_bytes(charsmap[:4], "little")
        self._units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4)
        replacements = charsmap[4 + trie_size :].split(b"\0")
        self._places = lengths_to_offsets(
            np.array([len(entry) + 1 for entry in replacements])
        )
        self._symbols = {
            symbol: i for i, symbol in enumerate(symbols, len(replacements))
        }
        self._replacements = pa.array([*replacements, *self._symbols], pa.binary())
        longest_first = map(re.escape, sorted(self._symbols, reverse=True))
        self._before_symbol = re.compile(b"(?=(%b))" % b"|".join(longest_first))

    def apply(self, texts: pa.Array) -> pa.Array:
        """Return the normalized texts, treating null as an empty string."""
        normalized = [
            self._rewritten(batch) for _, batch in Ragged.of_texts(texts).slices()
        ]
        return pa.concat_arrays([pa.array([], pa.binary()), *normalized]).cast(
            pa.string()
        )

    def _rewritten(self, texts: Ragged) -> pa.Array:
        rule_matches = (
            self._rule_matches(texts, pos)
            for pos in range(0, len(texts.values), SLICE_BYTES)
        )
        matches = np.hstack([self._symbol_matches(texts), *rule_matches])
        matches = matches[:, np.unique(matches[0], return_index=True)[1]]
        starts, ends, replacement_ids = matches[
            :, _select_non_overlapping(matches[0], matches[1])
        ]

        segments = Ragged(
            texts.values, np.unique(np.concatenate([texts.offsets, starts, ends]))
        )
        take_indices = np.arange(len(segments))
        take_indices[np.searchsorted(segments.offsets, starts)] = (
            len(segments) + replacement_ids
        )
        segment_pool = pa.concat_arrays([segments.to_binary(), self._replacements])
        normalized = Ragged.of_texts(segment_pool.take(take_indices))
        first_segment_indices = np.searchsorted(segments.offsets, texts.offsets)
        return Ragged(
            normalized.values, normalized.offsets[first_segment_indices]
        ).to_binary()

    def _symbol_matches(self, texts: Ragged) -> np.ndarray:
        spans = pairwise(texts.offsets.tolist()) if self._symbols else ()
        regex_matches = (
            m
            for span in spans
            for m in self._before_symbol.finditer(texts.values, *span)
        )
        matches = [(*m.span(1), self._symbols[m[1]]) for m in regex_matches]
        return np.array(matches, np.int64).reshape(-1, 3).T

    def _rule_matches(self, texts: Ragged, offset: int) -> np.ndarray:
        """Find the longest rule match at each character in the block starting at ``offset``."""
        starts = offset + np.flatnonzero(
            (texts.values[offset : offset + SLICE_BYTES] & 0xC0) != 0x80
        )
        text_ends = texts.offsets[texts.owner_at(starts) + 1]
        ends = starts.copy()
        leaves = np.zeros(len(starts), np.uint32)
        active, pos = np.arange(len(starts)), starts
        nodes = np.repeat(_child_offset(self._units[:1]), len(starts))
        while len(active):
            nodes ^= texts.values[pos]
            units = self._units[nodes]
            label_matches = (units & _LABEL) == texts.values[pos]
            nodes, pos = nodes ^ _child_offset(units), pos + 1
            is_terminal = label_matches & ((units & _HAS_LEAF) > 0)
            ends[active[is_terminal]], leaves[active[is_terminal]] = (
                pos[is_terminal],
                nodes[is_terminal],
            )
            still_active = label_matches & (pos < text_ends[active])
            active = active[still_active]
            nodes = nodes[still_active]
            pos = pos[still_active]
        matched = ends > starts
        replacement_ids = np.searchsorted(
            self._places, self._units[leaves[matched]] & _VALUE
        )
        return np.stack([starts[matched], ends[matched], replacement_ids])


def _child_offset(units: np.ndarray) -> np.ndarray:
    """Return the XOR offset from each trie unit to its children."""
    offsets = units >> _OFFSET_SHIFT
    return np.where(units & _IS_FAR, offsets << 8, offsets)


def _select_non_overlapping(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask that greedily selects non-overlapping matches, which must be sorted by start."""
    selected = starts >= np.append(0, np.maximum.accumulate(ends))[:-1]
    last_end = 0
    for overlap_idx in np.flatnonzero(~selected).tolist():
        if selected[overlap_idx - 1]:
            last_end = ends[overlap_idx - 1]
        selected[overlap_idx] = starts[overlap_idx] >= last_end
    return selected
