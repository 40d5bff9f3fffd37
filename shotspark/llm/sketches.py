"""Bottom-k sketches of shingle sets, and pairwise document comparison within a tile.

A tile is a size-bounded group of documents, each flagged as ``left``, ``right`` or both. Documents
on the left side are compared with those on the right.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shotspark.llm.components import local_connected_components
from shotspark.llm.ragged import Ragged, concat_ranges
from shotspark.llm.words import Words, factorize_shingles, hash_shingles

_PADDING = np.iinfo(np.int64).max
_VALUES_PER_BATCH = 2**11
_PAIRS_PER_BATCH = 2**12


@dataclass(frozen=True)
class Similarity:
    """Matches documents whose word shingle sets have Jaccard similarity of at least ``threshold``.

    A sketch holds the ``sketch_size`` smallest hashes of a set. Sketches prune a pair only if their
    estimate is so low that the false negative rate at the threshold is at most ``miss_chance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.sketch_size < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError(
                "sizes must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, to avoid rounding errors in comparisons."""
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def min_common(self) -> int:
        """The minimum number of shared values in a full union sketch for a candidate pair."""
        k, p = self.sketch_size, self.threshold
        pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return max(1, sum(cdf <= self.miss_chance for cdf in accumulate(pmf)))

    def reached(self, numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        """Return whether ``numerator / denominator`` is at least the threshold."""
        return (
            numerator * self.fraction.denominator
            >= denominator * self.fraction.numerator
        )

    def hashed_sets(self, words: Words) -> Ragged:
        """Return each text's distinct shingle hashes in ascending order."""
        return hash_shingles(words.hashes(), self.shingle_words).counted()[0]

    def exact_sets(self, words: Words) -> Ragged:
        """Return each text's distinct shingles, compared by their words rather than by hash."""
        return factorize_shingles(words, self.shingle_words).counted()[0]

    def summary(self, text_col: str) -> Column:
        """Return a struct of the text's exact ``n_shingles`` and its ``sketch``."""

        def bottom_k_sketch(words: Words) -> pa.Array:
            sketches = self.hashed_sets(words).heads(self.sketch_size).to_lists()
            fields = [self.exact_sets(words).lengths, sketches]
            return pa.StructArray.from_arrays(fields, ["n_shingles", "sketch"])

        return _apply_shingle_udf(
            bottom_k_sketch, "n_shingles bigint, sketch array<bigint>", text_col
        )

    def all_hashes(self, text_col: str) -> Column:
        """Return an array of the text's distinct shingle hashes."""
        return _apply_shingle_udf(
            lambda words: self.hashed_sets(words).to_lists(), "array<bigint>", text_col
        )

    def plausible_members(self, tile: pa.Table) -> pa.Table:
        """Return the tile's documents that are in a candidate pair after sketch-based pruning."""
        left, right, is_candidate = _find_unconnected_pairs(tile)
        sizes = tile["n_shingles"].to_numpy()
        sketches = Ragged.of_lists(tile["sketch"])
        max_sizes = np.maximum.outer(sizes[left], sizes[right])
        is_candidate &= self.reached(
            np.minimum.outer(sizes[left], sizes[right]), max_sizes
        )
        k, min_common = self.sketch_size, self.min_common
        is_candidate &= _intersection_sizes(
            sketches, left, right
        ) * k >= min_common * np.minimum(max_sizes, k)

        padded = np.full((len(sketches), k), _PADDING)
        padded[sketches.owners, concat_ranges(0, sketches.lengths)] = sketches.values
        rows, columns = np.nonzero(is_candidate)
        keep_mask = np.zeros(len(sketches), bool)
        for start in range(0, len(rows), _PAIRS_PER_BATCH):
            batch = slice(start, start + _PAIRS_PER_BATCH)
            pairs = np.column_stack([left[rows[batch]], right[columns[batch]]])
            pairs = pairs[~keep_mask[pairs].all(axis=1)]
            common, union = _union_sketch_counts(padded[pairs].reshape(-1, 2 * k), k)
            keep_mask[pairs[common * k >= min_common * union]] = True
        return tile.drop_columns(["n_shingles", "sketch"]).filter(keep_mask)

    def verified_links(self, tile: pa.Table) -> pa.Table:
        """Verify pairs by exact Jaccard similarity and return one edge per merged component."""
        left, right, is_candidate = _find_unconnected_pairs(tile)
        sets = self.exact_sets(Words.split(Ragged.of_texts(tile["text"])))
        sizes = sets.lengths
        common = _intersection_sizes(sets, left, right)
        is_match = is_candidate & self.reached(
            common, np.add.outer(sizes[left], sizes[right]) - common
        )

        ids, nodes = np.unique(tile["component_id"].to_numpy(), return_inverse=True)
        rows, columns = np.nonzero(is_match)
        min_ids = ids[
            local_connected_components(
                len(ids), nodes[left[rows]], nodes[right[columns]]
            )
        ]
        return pa.table({"doc_id": ids, "component_id": min_ids}).filter(ids != min_ids)


def _apply_shingle_udf(
    func: Callable[[Words], pa.Array], return_type: str, text_col: str
) -> Column:
    def from_shingles(texts: pa.Array) -> pa.Array:
        slices = Ragged.of_texts(texts).slices()
        return pa.concat_arrays(func(Words.split(chunk)) for _, chunk in slices)

    return arrow_udf(from_shingles, return_type)(text_col)


def _find_unconnected_pairs(
    tile: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left and right row indices and a mask of the pairs in different components."""
    left, right = (np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right"))
    components = tile["component_id"].to_numpy()
    return left, right, np.not_equal.outer(components[left], components[right])


def _intersection_sizes(
    sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each left set with each right set.

    Only values present in at least two sets contribute. They form the columns of a binary incidence
    matrix, which is multiplied by its transpose one block of columns at a time.
    """
    sort_order = np.argsort(sets.values)
    is_duplicate = np.diff(sets.values[sort_order]) == 0
    equals_prev = np.append(False, is_duplicate)
    equals_next = np.append(is_duplicate, False)
    shared = np.flatnonzero(equals_prev | equals_next)
    rows = sets.owner_at(sort_order[shared])
    columns = np.cumsum(~equals_prev[shared]) - 1

    counts = np.zeros((len(left), len(right)), np.int64)
    for first_col in range(0, columns.max(initial=-1) + 1, _VALUES_PER_BATCH):
        start, end = np.searchsorted(
            columns, [first_col, first_col + _VALUES_PER_BATCH]
        )
        block = np.zeros((len(sets), columns[end - 1] - first_col + 1), np.float32)
        block[rows[start:end], columns[start:end] - first_col] = 1
        counts += (block[left] @ block[right].T).astype(np.int64)
    return counts


def _union_sketch_counts(
    sketch_pairs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the shared and total values in the bottom-``k`` sketch of each pair's union."""
    merged = np.sort(sketch_pairs, axis=1)
    is_valid = merged != _PADDING
    is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], [(0, 0), (1, 0)]) & is_valid
    ranks = np.cumsum(is_valid & ~is_duplicate, axis=1)
    return (is_duplicate & (ranks <= k)).sum(axis=1), np.minimum(ranks[:, -1], k)
