"""Suffix arrays over one shard of token streams: construction, LCP arrays and binary search."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shotspark.llm.ragged import Ragged, run_starts

_MAX_COMPARISON_WIDTH = 256


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array: ``order`` holds the positions in ``streams.values``, sorted by suffix."""

    streams: Ragged
    order: np.ndarray

    @classmethod
    def of_streams(cls, streams: Ragged) -> "SuffixArray":
        """Build the array, ending each stream with a unique sentinel so no match spans streams."""
        sentinels = streams.values.max(initial=0) + 1 + np.arange(len(streams))
        symbols = np.insert(
            streams.values.astype(np.int64), streams.offsets[1:], sentinels
        )
        terminated = Ragged(symbols, streams.offsets + np.arange(len(streams) + 1))
        return cls(terminated, _sort_by_doubling(symbols))

    def search(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each span of ``queries``, find the ``order`` range of suffixes starting with it."""
        match_lengths, low, high = self.longest_prefixes(queries, starts, lengths)
        return low, np.where(match_lengths == lengths, high, low)

    def longest_prefixes(
        self, queries: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and ``order`` range of each query span's longest matching prefix.

        The search is vectorized over all spans, narrowing each range one symbol at a time.
        """
        match_lengths, low, high = (
            np.full_like(starts, value) for value in (0, 0, len(self.order))
        )
        min_sentinel = self.streams.values[self.streams.offsets[1] - 1]
        queries = np.where(queries < min_sentinel, queries, -1)
        active = np.arange(len(starts))
        depth = 0
        while len(active := active[lengths[active] > depth]):
            targets = queries[starts[active] + depth]
            lower = self._first_at_least(targets, depth, low[active], high[active])
            upper = self._first_at_least(targets + 1, depth, lower.copy(), high[active])
            found, depth = lower < upper, depth + 1
            active = active[found]
            match_lengths[active], low[active], high[active] = (
                depth,
                lower[found],
                upper[found],
            )
        return match_lengths, low, high

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum position in each range of ``order``. Ranges must be non-empty."""
        bounds, inverse = np.unique(
            np.column_stack([low, high]), axis=0, return_inverse=True
        )
        return np.minimum.reduceat(np.append(self.order, 0), bounds.ravel())[
            2 * inverse.ravel()
        ]

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        active = np.arange(len(targets))
        while len(active := active[low[active] < high[active]]):
            mid = (low[active] + high[active]) // 2
            is_less = self.streams.values[self.order[mid] + depth] < targets[active]
            low[active[is_less]], high[active[~is_less]] = (
                mid[is_less] + 1,
                mid[~is_less],
            )
        return low


def _sort_by_doubling(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those that are still tied."""
    size = len(symbols)
    bits = max(int(symbols.max()).bit_length(), 1)
    depth = 63 // bits
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys = keys << bits | padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        key_order = np.argsort(keys)
        order[slots] = suffixes = suffixes[key_order]
        is_run_start = run_starts(keys[key_order])
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        slots = slots[is_tied]
        suffixes = suffixes[is_tied]
        keys = ranks[suffixes] * size + ranks[suffixes + depth]
        depth = 2 * depth
    return order


def permuted_lcp(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor in ``order`` (PLCP).

    The result is indexed by position, and the last symbol must be unique. Most values are one less
    than the value at the previous position; only the remaining, irreducible ones are computed by
    direct comparison (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    predecessor = np.empty_like(order)
    predecessor[order] = np.roll(order, 1)
    irreducible = np.roll(symbols, 1) != symbols[predecessor - 1]
    irreducible[order[0]] = False
    positions = np.arange(len(symbols))
    match_ends = positions.copy()
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))

    active = np.flatnonzero(irreducible)
    match_length = 0
    width = 4
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[active + match_length]
            != windows[predecessor[active] + match_length]
        )
        match_ends[active] = active + match_length + mismatches.argmax(axis=1)
        active = active[~mismatches.any(axis=1)]
        match_length = match_length + width
        width = min(2 * width, _MAX_COMPARISON_WIDTH)
    return np.maximum.accumulate(match_ends) - positions
