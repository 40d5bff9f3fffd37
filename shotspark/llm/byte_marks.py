"""Find line, word and character boundaries in UTF-8 text, eight bytes at a time (SWAR).

Text is viewed as little-endian 64-bit words, and a mask marks a byte by setting the high bit of its
lane. Integer arithmetic computes all lanes at once with no carries between them (Warren, Hacker's
Delight), and broadword rank and select count and locate the marked bytes (Vigna, 2008).
"""

from collections.abc import Callable

import numpy as np

_LOW_BIT_MASK = np.uint64(0x0101010101010101)
_LOW_BITS = _LOW_BIT_MASK * np.uint64(0x7F)
_HIGH_BITS = _LOW_BIT_MASK * np.uint64(0x80)


def as_uint64_words(data: np.ndarray) -> np.ndarray:
    """Pack the bytes into 64-bit words, padded with at least one zero byte."""
    words = np.zeros(len(data) // 8 + 1, "<u8")
    words.view(np.uint8)[: len(data)] = data
    return words


def _mask_less_than(words: np.ndarray, limit: int) -> np.ndarray:
    """Return a mask of the bytes less than ``limit``, which must be between 1 and 128."""
    return (
        ~(((words & _LOW_BITS) + _LOW_BIT_MASK * np.uint64(0x80 - limit)) | words)
        & _HIGH_BITS
    )


def _mask_equal_to(words: np.ndarray, character: str) -> np.ndarray:
    return _mask_less_than(words ^ _LOW_BIT_MASK * np.uint64(ord(character)), 1)


def _mask_followed_by(marks: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes whose next byte is marked."""
    shifted = marks >> 8
    shifted[:-1] |= marks[1:] << 56
    return shifted


def line_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the line feed bytes."""
    return _mask_equal_to(words, "\n")


def word_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the last byte in each run of ASCII whitespace."""
    whitespace = _mask_equal_to(words, " ") | (
        _mask_less_than(words, ord("\r") + 1) & ~_mask_less_than(words, ord("\t"))
    )
    return whitespace & ~_mask_followed_by(whitespace)


def character_ends(words: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes not followed by a UTF-8 continuation byte (10xxxxxx)."""
    return ~_mask_followed_by(words & ~(words << 1)) & _HIGH_BITS


UNIT_BOUNDARY_FINDERS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "line": line_ends,
    "word": word_ends,
    "character": character_ends,
}


class ByteMaskIndex:
    """A rank/select index over a byte mask, storing the cumulative count before each word."""

    def __init__(self, marks: np.ndarray, also: np.ndarray | None = None) -> None:
        """Index ``marks``, additionally marking the byte positions in ``also``."""
        if also is not None:
            marks = marks.astype("<u8")
            marks.view(np.uint8)[also] = 0x80
        self._marks = marks
        self._before = np.append(0, np.cumsum(np.bitwise_count(marks), dtype=np.int64))

    def count_before(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of marked bytes before each position (rank)."""
        word_idx = positions >> 3
        lane = (positions & 7).astype(np.uint64)
        prefix_mask = (np.uint64(1) << 8 * lane) - np.uint64(1)
        return self._before[word_idx] + np.bitwise_count(
            self._marks[word_idx] & prefix_mask
        )

    def position_of(self, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the marked bytes with the given zero-based ranks (select)."""
        word_idx = np.searchsorted(self._before, ranks, "right") - 1
        rank_in_word = (ranks - self._before[word_idx]).astype(np.uint64)
        # The multiplication puts an inclusive prefix count of marks in each lane. A lane's high bit
        # stays set after the subtraction only if that count is at most rank_in_word.
        prefix_counts = (self._marks[word_idx] >> 7) * _LOW_BIT_MASK
        return 8 * word_idx + np.bitwise_count(
            ((rank_in_word * _LOW_BIT_MASK | _HIGH_BITS) - prefix_counts) & _HIGH_BITS
        )
