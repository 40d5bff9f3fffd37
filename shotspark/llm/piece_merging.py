"""Vectorized byte-pair encoding (BPE) of a batch of words stored in one flat symbol array.

Each iteration uses a segmented minimum to find the best-ranked adjacent pair in every word, with
ties going to the leftmost pair. All selected pairs are merged at once, and the array is compacted
by dropping consumed symbols and words with no mergeable pair. Only pairs adjacent to a merge are
looked up again.

A word can need one iteration per symbol, so long words are merged in windows and then re-merged at
the window boundaries. This is exact, because a sequence of pieces is a valid BPE result if and only
if every adjacent pair in it is the BPE result of that pair's own symbols.
"""

from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa

from shotspark.llm.piece_model import PieceType, PieceModel
from shotspark.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

WINDOW_SYMBOLS = 128
_BOUNDARY_CACHE_SIZE = 2**12
_NO_PIECE = -1
# Pack a pair's rank and position into one integer so that a single minimum finds both.
_POSITION_BITS = 32


class PieceMerger:
    """Encodes words as piece ids by applying BPE merges."""

    def __init__(self, model: PieceModel, window: int = WINDOW_SYMBOLS) -> None:
        self._size = len(model.surfaces)
        self._window = window
        vocab = {
            surface.decode(): id_
            for surface, id_ in model.ids_of(PieceType.NORMAL).items()
        }
        self._characters = _PieceLookupTable(
            {ord(text): i for text, i in vocab.items() if len(text) == 1}
        )
        self._pairs = _PieceLookupTable(
            {
                vocab[text[:split]] * self._size + vocab[text[split:]]: id_
                for text, id_ in vocab.items()
                for split in range(1, len(text))
                if text[:split] in vocab and text[split:] in vocab
            }
        )
        self._byte_ids = np.array(
            [i for _, i in sorted(model.ids_of(PieceType.BYTE).items())], np.int32
        )
        self._spellings = {
            i: [vocab[char] for char in text] for text, i in vocab.items()
        }
        ranks = np.unique(-model.scores, return_inverse=True)[1]
        self._ranks = np.append(ranks, len(ranks)).astype(np.int64) << _POSITION_BITS

    def encode(self, words: Ragged) -> pa.Array:
        """Return a list of piece ids for each word. Words must be non-empty, valid UTF-8."""
        symbols = self._symbols(words)
        window_counts = -(-symbols.lengths // self._window)
        starts = np.repeat(
            symbols.offsets[:-1], window_counts
        ) + self._window * concat_ranges(0, window_counts)
        windows = self._merge(
            Ragged(symbols.values, np.append(starts, len(symbols.values)))
        )

        word_rows = lengths_to_offsets(window_counts)
        long_words = np.flatnonzero(window_counts > 1)
        remerge = lru_cache(_BOUNDARY_CACHE_SIZE)(self._merge_again)
        stitched = [
            _stitch_windows(windows.rows(word_rows[i], word_rows[i + 1]), remerge)
            for i in long_words
        ]
        word_rows[long_words] = len(windows) + np.arange(len(long_words))
        id_lists = windows.to_lists()
        return pa.concat_arrays([id_lists, pa.array(stitched, id_lists.type)]).take(
            word_rows[:-1]
        )

    def _symbols(self, words: Ragged) -> Ragged:
        """Return one symbol per character, or one per byte for out-of-vocabulary characters."""
        is_lead_byte = (words.values & 0xC0) != 0x80
        code_points = np.frombuffer(
            words.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self._characters.get(code_points)[np.cumsum(is_lead_byte) - 1]
        is_oov = char_ids == _NO_PIECE
        symbols = np.where(is_oov, self._byte_ids[words.values], char_ids)
        return _filter_ragged(is_lead_byte | is_oov, symbols, words.offsets)

    def _joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._pairs.get(left.astype(np.int64) * self._size + right)

    def _merge(self, words: Ragged) -> Ragged:
        """Run the merge loop. ``pair_ids`` holds the piece each symbol would form with the next."""
        symbols = words.values.copy()
        lengths = words.lengths
        positions = np.arange(len(symbols))
        result = np.full_like(symbols, _NO_PIECE)
        pair_ids = self._joined(symbols, np.roll(symbols, -1))
        pair_ids[words.offsets[1:] - 1] = _NO_PIECE
        while len(lengths):
            starts = np.cumsum(lengths) - lengths
            rank_keys = self._ranks[pair_ids] | np.arange(len(symbols))
            best = np.minimum.reduceat(rank_keys, starts) & (2**_POSITION_BITS - 1)
            has_pair = pair_ids[best] != _NO_PIECE
            is_active = np.repeat(has_pair, lengths)
            result[positions[~is_active]] = symbols[~is_active]

            best = best[has_pair]
            starts = starts[has_pair]
            lengths = lengths[has_pair] - 1
            symbols[best], pair_ids[best], is_active[best + 1] = (
                pair_ids[best],
                _NO_PIECE,
                False,
            )
            with_prev = best[best > starts]
            with_next = best[best + 1 < starts + lengths]
            pair_ids[with_prev - 1] = self._joined(
                symbols[with_prev - 1], symbols[with_prev]
            )
            pair_ids[with_next] = self._joined(
                symbols[with_next], symbols[with_next + 2]
            )
            symbols = symbols[is_active]
            pair_ids = pair_ids[is_active]
            positions = positions[is_active]
        return _filter_ragged(result != _NO_PIECE, result, words.offsets)

    def _merge_again(self, ids: tuple[int, ...]) -> list[int]:
        symbols = np.array(
            [s for id_ in ids for s in self._spellings.get(id_, [id_])], np.int32
        )
        return self._merge(Ragged(symbols, np.array([0, len(symbols)]))).values.tolist()


class _PieceLookupTable:
    """Vectorized lookup table from integer keys to piece ids."""

    def __init__(self, ids: dict[int, int]) -> None:
        entries = sorted({**ids, np.iinfo(np.int64).max: _NO_PIECE}.items())
        self._keys = np.array([key for key, _ in entries], np.int64)
        self._ids = np.array([id_ for _, id_ in entries], np.int32)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the piece id for each key, or ``_NO_PIECE`` if the key is missing."""
        indices = np.searchsorted(self._keys, keys)
        return np.where(self._keys[indices] == keys, self._ids[indices], _NO_PIECE)


def _filter_ragged(mask: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> Ragged:
    return Ragged(values[mask], lengths_to_offsets(mask)[offsets])


def _stitch_windows(
    windows: Ragged, remerge: Callable[[tuple[int, ...]], list[int]]
) -> list[int]:
    """Concatenate a word's windows, re-merging a growing boundary until its ends are stable."""
    ids = windows.rows(0, 1).values.tolist()
    for window in range(1, len(windows)):
        next_ids = windows.rows(window, window + 1).values.tolist()
        radius = 2
        while True:
            boundary = (*ids[-radius:], *next_ids[:radius])
            remerged = remerge(boundary)
            is_left_stable = radius >= len(ids) or remerged[0] == boundary[0]
            if is_left_stable and (
                radius >= len(next_ids) or remerged[-1] == boundary[-1]
            ):
                break
            radius *= 2
        ids[-radius:] = remerged + next_ids[radius:]
    return ids
