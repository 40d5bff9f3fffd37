"""Suffix array construction for one shard by induced sorting, SA-IS (Nong, Zhang and Chan, 2009)."""

import numpy as np

from shotspark.llm.ragged import lengths_to_offsets, concat_ranges, run_starts

_EMPTY_SLOT = -1
_MIN_BLOCK_SIZE = 256


def induced_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of ``symbols``, which must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int64)
    is_s_type = _classify_suffixes(symbols)
    is_lms = is_s_type & ~np.roll(is_s_type, 1)
    lms_positions = np.flatnonzero(is_lms)

    # Inducing from the leftmost S-type (LMS) suffixes in any order sorts the LMS substrings.
    order = _induced_sort(
        symbols,
        is_s_type,
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")],
    )
    substring_order = (np.cumsum(is_lms) - 1)[order[is_lms[order]]]
    ranks = _rank_lms_substrings(symbols, lms_positions, substring_order)
    all_unique = ranks.max() == len(ranks) - 1
    suffix_order = substring_order if all_unique else induced_suffix_array(ranks)
    return _induced_sort(symbols, is_s_type, lms_positions[suffix_order])


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Flag S-type suffixes (smaller than the next suffix). A run of equal symbols shares one type."""
    run_offsets = np.flatnonzero(run_starts(symbols))
    run_values = symbols[run_offsets]
    return np.repeat(
        np.append(run_values[:-1] < run_values[1:], True),
        np.diff(run_offsets, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, given their sort order."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new_rank = run_starts(lengths)
    same_length = np.flatnonzero(~is_new_rank)
    positions = concat_ranges(starts[same_length], lengths[same_length])
    prev_positions = positions + np.repeat(
        starts[same_length - 1] - starts[same_length], lengths[same_length]
    )
    mismatches = symbols[positions] != symbols[prev_positions]
    is_new_rank[same_length] = np.logical_or.reduceat(
        mismatches, lengths_to_offsets(lengths[same_length])[:-1]
    )
    ranks = np.empty(len(order), np.min_scalar_type(np.count_nonzero(is_new_rank)))
    ranks[order] = np.cumsum(is_new_rank) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Place the LMS suffixes at their bucket tails, then induce the L-type and S-type suffixes."""
    size = len(symbols)
    bucket_offsets = lengths_to_offsets(np.bincount(symbols))
    heads = bucket_offsets[:-1]
    tails = bucket_offsets[1:]
    l_type_counts = np.bincount(symbols[~is_s_type], minlength=len(heads))
    lms_counts = np.bincount(symbols[lms_suffixes], minlength=len(heads))

    # Suffix 0 has no predecessor to induce, so it doubles as a placeholder for slots a scan skips.
    order = np.zeros(size, np.int64)
    order[concat_ranges(heads, l_type_counts)] = _EMPTY_SLOT
    is_s_slot = order != _EMPTY_SLOT
    order[concat_ranges(tails - lms_counts, lms_counts)] = lms_suffixes
    _induction_pass(order, symbols, ~is_s_type, heads.copy())

    order[1:][is_s_slot[1:]] = _EMPTY_SLOT
    reversed_order = order[::-1].copy()
    _induction_pass(
        reversed_order, symbols, np.append(is_s_type[:-1], False), size - tails
    )
    return reversed_order[::-1]


def _induction_pass(
    order: np.ndarray, symbols: np.ndarray, type_mask: np.ndarray, next_free: np.ndarray
) -> None:
    """Scan ``order`` once, adding each suffix's predecessor to its bucket if it is in ``type_mask``.

    Slots before the next empty slot are final, so a long enough range of them is processed as one
    vectorized block.
    """
    offset, block_size = 0, _MIN_BLOCK_SIZE
    while offset < len(order):
        lookahead = order[offset : offset + 2 * block_size]
        block_size = (
            min_index
            if lookahead[min_index := lookahead.argmin()] == _EMPTY_SLOT
            else len(lookahead)
        )
        place_block = (
            _place_vectorized if block_size >= _MIN_BLOCK_SIZE else _place_sequential
        )
        block_size = max(block_size, _MIN_BLOCK_SIZE)
        place_block(
            order[offset : offset + block_size], order, symbols, type_mask, next_free
        )
        offset += block_size


def _place_sequential(*arrays: np.ndarray) -> None:
    block, order, symbols, type_mask, next_free = map(memoryview, arrays)
    for suffix in block:
        if type_mask[suffix - 1]:
            bucket = symbols[suffix - 1]
            order[next_free[bucket]] = suffix - 1
            next_free[bucket] += 1


def _place_vectorized(*arrays: np.ndarray) -> None:
    block, order, symbols, type_mask, next_free = arrays
    suffixes = block[type_mask[block - 1]] - 1
    suffixes = suffixes[symbols[suffixes].argsort(kind="stable")]
    buckets = symbols[suffixes]
    group_starts = np.flatnonzero(run_starts(buckets))
    buckets = buckets[group_starts]
    counts = np.append(group_starts[1:], len(suffixes)) - group_starts
    order[
        np.repeat(next_free[buckets] - group_starts, counts) + np.arange(len(suffixes))
    ] = suffixes
    next_free[buckets] += counts
