"""A Bloom filter on one table's join keys, used to drop rows of another table that can't match.

This is a blocked Bloom filter (Putze, Sanders and Singler, 2007): each key sets a few bits of a
single 64-bit word. Building it is therefore a regular aggregation, with partial aggregation before
the shuffle. The result has one row per non-empty word and is probed with a join. Everything runs in
the JVM.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegralType, StringType

from shotspark.functions.values import as_column

# Caps the broadcast size at 32 MiB. The false positive rate is about 1% at 12 million keys. With
# many more keys the filter is less selective, but it never produces false negatives.
FILTER_WORDS = 2**21
_BITS_PER_KEY = 5
_BIT_INDEX_WIDTH = 6


def bloom_prefilter(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str], num_words: int = FILTER_WORDS
) -> DataFrame:
    """Return the rows of ``df`` that match ``keys_df`` on ``on``, plus a few false positives.

    Matching is null-safe. Only integer and plain string columns are used, because values of other
    types can compare equal in a join but hash differently.
    """
    hash_types = {name: _hash_input_type(df.schema[name].dataType) for name in on}
    key_columns = [
        as_column(name).cast(hash_type)
        for name, hash_type in hash_types.items()
        if hash_type and hash_type == _hash_input_type(keys_df.schema[name].dataType)
    ]
    if not key_columns:
        return df
    word, mask = _word_and_mask(xxhash64(*key_columns), num_words)
    bloom_df = keys_df.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
    might_contain = (word == bloom_df["_word"]) & (
        mask.bitwiseAND(bloom_df["_bits"]) == mask
    )
    return df.join(broadcast(bloom_df), might_contain, "left_semi")


def _hash_input_type(data_type: DataType) -> str | None:
    if isinstance(data_type, IntegralType):
        return "bigint"
    return "string" if data_type == StringType() else None


def _word_and_mask(digest: Column, num_words: int) -> tuple[Column, Column]:
    """Derive the word index from the high bits of the hash and the bit mask from the low bits."""
    width = _BITS_PER_KEY * _BIT_INDEX_WIDTH
    indices = (
        shiftright(digest, i).bitwiseAND(63) for i in range(0, width, _BIT_INDEX_WIDTH)
    )
    one = lit(1).cast("bigint")
    bits = (call_function("shiftleft", one, index.cast("int")) for index in indices)
    return shiftrightunsigned(digest, width) % num_words, reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )
