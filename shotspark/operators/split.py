"""Reproducible random train/test split with an exact test set size."""

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct

from shotspark.functions.values import quoted, seeded_hash

_BITS_PER_PASS = 12
# The cutoff search narrows until at most this many rows remain to be sorted.
MAX_SORT_ROWS = 100_000


class Holdout(NamedTuple):
    """A predicate that selects the test rows, and the train and test row counts."""

    is_test: Column
    train_rows: int
    test_rows: int


def split_holdout(
    df: DataFrame,
    key: Sequence[str],
    share: float,
    seed: int,
    sorted_rows: int = MAX_SORT_ROWS,
) -> Holdout:
    """Randomly hold out ``share`` of the rows, rounded up. ``key`` must be unique and non-null.

    The rows with the lowest key hashes form the test set. The cutoff is found from histograms of
    the hashes' leading bits, which avoids sorting or shuffling the full table. Two scans suffice
    for 400 million rows, and three for a trillion.
    """
    key_hash = seeded_hash(key, seed)
    shift = 64 - _BITS_PER_PASS
    histogram = _hash_histogram(df, key_hash, shift)
    total_rows = sum(bin_size for _, bin_size in histogram)
    test_rows = cutoff_rank = math.ceil(Fraction(str(share)) * total_rows)
    if not cutoff_rank:
        return Holdout(lit(False), total_rows, 0)

    while True:
        prefix, bin_size, cutoff_rank = _find_bin_for_rank(histogram, cutoff_rank)
        cutoff_bin_df = df.filter(shiftright(key_hash, shift) == prefix)
        if bin_size <= sorted_rows or shift == 0:
            break
        shift = max(shift - _BITS_PER_PASS, 0)
        histogram = _hash_histogram(cutoff_bin_df, key_hash, shift)

    # Include the key to break ties in the rare case of a hash collision.
    sort_key = struct(key_hash.alias("_draw"), *map(quoted, key))
    sort_keys_df = cutoff_bin_df.select(sort_key.alias("place"))
    cutoff_row = (
        sort_keys_df.orderBy("place").limit(cutoff_rank).agg(F.max("place")).first()[0]
    )
    key_schema = sort_keys_df.schema["place"].dataType
    cutoff = struct(
        *(lit(cutoff_row[f.name]).cast(f.dataType).alias(f.name) for f in key_schema)
    )
    return Holdout(sort_key <= cutoff, total_rows - test_rows, test_rows)


def _hash_histogram(
    df: DataFrame, key_hash: Column, shift: int
) -> list[tuple[int, int]]:
    return sorted(map(tuple, df.groupBy(shiftright(key_hash, shift)).count().collect()))


def _find_bin_for_rank(
    histogram: list[tuple[int, int]], rank: int
) -> tuple[int, int, int]:
    """Return the hash prefix and size of the bin containing ``rank``, and the rank within it."""
    for prefix, bin_size in histogram:
        if rank <= bin_size:
            return prefix, bin_size, rank
        rank -= bin_size
    raise ValueError("the share is above 1, or the rows changed between two scans")
