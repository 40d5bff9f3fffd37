"""Split texts into passages so that identical windows fall in passages with the same anchor.

A window is a fixed-length byte string. Its anchor is its minimizer: the shorter substring with the
lowest hash, as in winnowing (Schleimer, Wilkerson and Aiken, 2003), so it depends only on the
window's bytes. A passage is a run of consecutive windows with the same anchor.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from shotspark.llm.ragged import Ragged, concat_ranges, run_starts
from shotspark.llm.words import GOLDEN_RATIO_64, span_hashes

_POSITION_BITS = np.uint64(2**32 - 1)
_SLICE_BYTES = 2**15


class Passages(NamedTuple):
    """Parallel arrays of each passage's text index, byte offset, window count and hashes.

    Only a ``periodic`` passage, in which the anchor repeats, can contain the same window twice.
    """

    owner: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    fingerprint: np.ndarray
    periodic: np.ndarray

    def take(self, indexer: np.ndarray) -> "Passages":
        """Select passages by a boolean mask or an array of indices."""
        return Passages(*(column[indexer] for column in self))


def split_into_passages(texts: Ragged, window: int, anchor_bytes: int) -> Passages:
    """Assign every window to exactly one passage of at most ``window`` windows.

    Every text must be at least one window long.
    """
    slices = texts.slices(_SLICE_BYTES)
    parts = [
        _split_slice(batch, first_index, window, anchor_bytes)
        for first_index, batch in slices
    ]
    return Passages(*map(np.concatenate, zip(*parts, strict=True)))


def _sliding_reduce(
    values: np.ndarray, width: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return (first ^ (first >> 29)) * GOLDEN_RATIO_64 + second


def _split_slice(
    texts: Ragged, first_text_index: int, window: int, anchor_bytes: int
) -> Passages:
    hashes = _sliding_reduce(
        (texts.values + np.uint64(1)) * GOLDEN_RATIO_64, anchor_bytes, _combine_hashes
    )
    hashes_with_positions = hashes & ~_POSITION_BITS | np.arange(
        len(hashes), dtype=np.uint64
    )
    minimizers = _sliding_reduce(
        hashes_with_positions, window - anchor_bytes + 1, np.minimum
    )

    # A segment starts where the anchor moves, where a text starts, and after a text's last window.
    window_start_limits = texts.offsets[1:] - window + 1
    is_boundary = np.append(run_starts(minimizers), True)
    is_boundary[texts.offsets[:-1]] = is_boundary[window_start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    text_indices = texts.owner_at(bounds[:-1])
    in_text = bounds[:-1] < window_start_limits[text_indices]
    text_indices = text_indices[in_text]
    starts = bounds[:-1][in_text]
    window_counts = np.diff(bounds)[in_text]
    anchors = hashes[minimizers[starts] & _POSITION_BITS]

    run_offsets = np.flatnonzero(run_starts(text_indices, anchors))
    periodic = np.diff(run_offsets, append=len(starts)) > 1
    window_counts = np.add.reduceat(window_counts, run_offsets)
    passages_per_run = -(-window_counts // window)
    run_ids = np.repeat(np.arange(len(run_offsets)), passages_per_run)
    offsets_in_run = window * concat_ranges(0, passages_per_run)
    text_indices = text_indices[run_offsets][run_ids]
    starts = starts[run_offsets][run_ids] + offsets_in_run
    window_counts = np.minimum(window_counts[run_ids] - offsets_in_run, window)
    return Passages(
        owner=text_indices + first_text_index,
        start=starts - texts.offsets[text_indices],
        windows=window_counts,
        anchor=anchors[run_offsets][run_ids].view(np.int64),
        fingerprint=span_hashes(texts.values, starts, window_counts + window - 1).view(
            np.int64
        ),
        periodic=periodic[run_ids],
    )
