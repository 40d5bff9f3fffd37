"""Joins between a large, possibly skewed fact table and a lookup table of any size."""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StructField,
    TimestampType,
)

from shotspark.functions.values import all_of, as_column, quoted
from shotspark.operators.bloom import bloom_prefilter
from shotspark.operators.partitions import get_shuffle_partitions
from shotspark.storage import (
    estimate_input_bytes,
    is_materialized,
    materialize_with_metrics,
    drop_materialized,
)

# Session config key for the maximum measured size, in bytes, of a broadcast lookup.
BROADCAST_BYTES_CONF_KEY = "spark.shotspark.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 128 * 2**20

# A stream's hot keys aren't known in advance, so every key is salted into this many buckets.
_STREAM_SALT_BUCKETS = 16
# Approximate ratio of in-memory size to on-disk size.
_COMPRESSION_RATIO = 4
# Fraction of the broadcast threshold that applies to a lookup with as many rows as the fact table.
_COMPARABLE_SIZE_RATIO = 1 / 16

_materialized_bytes: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    at_most: int | None = None,
    null_safe: bool = False,
    prune: bool = False,
    peer: bool = False,
) -> DataFrame:
    """Equi-join ``facts`` to ``lookup``, tolerating heavily skewed join keys in ``facts``.

    The lookup is materialized once and its size is measured. A small lookup is broadcast, which
    avoids shuffling ``facts``. A larger one is joined with :func:`salted_join`.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Null keys never match unless
    ``null_safe`` is set, in which case they match each other. ``at_most`` is an optional upper
    bound on the lookup's row count, which may avoid the need to measure it.

    Set ``prune`` if the lookup may contain many keys that are absent from ``facts``. If it appears
    too large to broadcast, it is then prefiltered with a Bloom filter of the fact keys before it
    is materialized.

    Set ``peer`` if the lookup has about as many rows as ``facts``. Every task would hold the whole
    lookup just to avoid a shuffle of no greater size, so a much lower broadcast threshold applies.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type: {how}")
    lookup, size_bytes = _materialize_and_estimate_size(
        _prune_lookup(lookup, facts, on) if prune else lookup, at_most
    )
    if peer:
        size_bytes = int(size_bytes / _COMPARABLE_SIZE_RATIO)
    if not null_safe:
        return _join_by_size(facts, lookup, size_bytes, list(on), how)
    # Struct equality treats null fields as equal, which makes the join null-safe.
    join_key = struct(*map(quoted, on))
    facts = facts.withColumn("_key", join_key)
    lookup = lookup.withColumn("_key", join_key).drop(*on)
    return _join_by_size(facts, lookup, size_bytes, ["_key"], how).drop("_key")


def join_lookup_by_role(
    facts: DataFrame,
    lookup: DataFrame,
    key_col: str,
    value_col: str,
    roles: Mapping[str, str],
) -> DataFrame:
    """Left-join ``value_col`` once per role. ``roles`` maps each ID column to its output column.

    The lookup is materialized once, pruned as in :func:`lookup_join` to the IDs used by any role.
    """
    ids = facts.select(explode(array(*map(quoted, roles))).alias(key_col))
    lookup, size_bytes = _materialize_and_estimate_size(
        _prune_lookup(lookup, ids, [key_col])
    )
    for id_col, output_col in roles.items():
        renamed = lookup.select(
            as_column(key_col).alias(id_col), as_column(value_col).alias(output_col)
        )
        facts = _join_by_size(facts, renamed, size_bytes, [id_col], "left")
    return facts


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_rows: str | None = None,
) -> DataFrame:
    """Run a shuffle equi-join, salting hot keys to spread their rows across tasks.

    The rows of ``facts`` are first counted per key, unless ``key_rows`` names a column of
    ``lookup`` that already holds these counts.
    """
    if facts.isStreaming:
        facts, lookup = (
            df.withColumn("_shares", lit(_STREAM_SALT_BUCKETS))
            for df in (facts, lookup)
        )
    elif (hot_keys := _find_hot_keys(facts, lookup, on, key_rows)) is None:
        return facts.join(lookup, list(on), how)
    else:
        facts, lookup = (
            _with_salt_bucket_counts(df, hot_keys, on) for df in (facts, lookup)
        )
    salted_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), col("_shares") - 1))
    )
    return (
        _add_salt(facts)
        .join(salted_lookup.drop("_shares"), [*on, "_salt"], how)
        .drop("_salt")
    )


def _add_salt(facts: DataFrame) -> DataFrame:
    """Replace the bucket count ``_shares`` with a ``_salt`` in the range [0, ``_shares``).

    Duplicate rows can only be distinguished by position. A retried task may receive its rows in a
    different order, which would drop some rows and duplicate others. To keep the salt
    deterministic, hot-key rows are first sorted by content, so only identical rows can swap
    positions. A stream can't be sorted, so its duplicate rows get the same salt.
    """
    is_hot = col("_shares") > 1
    hashable_cols = [
        (
            as_column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else as_column(name)
        )
        for name, dtype in facts.dtypes
    ]
    df = facts.withColumn("_draw", when(is_hot, xxhash64(*hashable_cols)))
    row_hash = col("_draw")
    if not facts.isStreaming:
        df = df.sortWithinPartitions(row_hash, when(is_hot, struct(*hashable_cols)))
        row_hash = xxhash64(row_hash, monotonically_increasing_id())
    salt = coalesce(pmod(row_hash, "_shares"), lit(0)).cast("int")
    return df.withColumn("_salt", salt).drop("_draw", "_shares")


def _get_broadcast_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_CONF_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def _prune_lookup(lookup: DataFrame, facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Prefilter the lookup with a Bloom filter of the fact keys, unless ``facts`` is a stream.

    Building the filter scans the fact keys, so it is skipped if the lookup's input files are small.
    """
    if facts.isStreaming or _COMPRESSION_RATIO * estimate_input_bytes(
        lookup
    ) <= _get_broadcast_threshold(lookup):
        return lookup
    return bloom_prefilter(lookup, facts, on)


def _join_by_size(
    facts: DataFrame, lookup: DataFrame, size_bytes: int, on: list[str], how: str
) -> DataFrame:
    if size_bytes <= _get_broadcast_threshold(facts):
        return facts.join(broadcast(lookup), on, how)
    return salted_join(facts, lookup, on, how)


def _materialize_and_estimate_size(
    lookup: DataFrame, max_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return the lookup, materialized if it had to be computed, and its estimated in-memory bytes."""

    def variable_width(field: StructField) -> Column:
        text = as_column(field.name).cast("string")
        return coalesce(octet_length(text), lit(0)).cast("bigint")

    fixed_types = (NumericType, BooleanType, TimestampType, DateType)
    variable_widths = [
        variable_width(f)
        for f in lookup.schema
        if not isinstance(f.dataType, fixed_types)
    ]
    fixed_width = 8 + 8 * len(lookup.columns)
    if max_rows is not None and not variable_widths:
        return lookup, max_rows * fixed_width
    size_expr = F.sum(sum(variable_widths, lit(fixed_width)))
    if not is_materialized(lookup):
        lookup, metrics = materialize_with_metrics(lookup, size=size_expr)
        _materialized_bytes[lookup] = metrics["size"] or 0
    elif lookup not in _materialized_bytes:
        _materialized_bytes[lookup] = lookup.agg(size_expr).first()[0] or 0
    return lookup, _materialized_bytes[lookup]


def _find_hot_keys(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], key_rows: str | None
) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts, or None if there are none.

    A key is hot if it would fill more than half a shuffle partition, and gets one bucket per half
    partition. There are therefore always fewer than two hot keys per partition.
    """
    aggregates = {"total": F.sum("_rows"), "most": F.max("_rows")}
    if key_rows is None:
        counts = facts.groupBy(*map(quoted, on)).agg(count("*").alias("_rows"))
        counts, metrics = materialize_with_metrics(counts, **aggregates)
        total_rows = metrics["total"]
        max_key_rows = metrics["most"]
    else:
        counts = lookup.withColumn("_rows", as_column(key_rows))
        total_rows, max_key_rows = counts.agg(*aggregates.values()).first()
    half_partition = max((total_rows or 0) / (2 * get_shuffle_partitions(facts)), 1)
    if (max_key_rows or 0) <= half_partition:
        drop_materialized(counts)
        return None
    num_buckets = ceil(col("_rows") / half_partition).cast("int")
    keys = [
        as_column(name).alias(f"_hot_{position}") for position, name in enumerate(on)
    ]
    return counts.filter(col("_rows") > half_partition).select(
        *keys, num_buckets.alias("_shares")
    )


def _with_salt_bucket_counts(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    join_condition = all_of(
        as_column(name).eqNullSafe(col(f"_hot_{i}")) for i, name in enumerate(on)
    )
    return df.join(broadcast(hot_keys), join_condition, "left").select(
        *map(quoted, df.columns), coalesce("_shares", lit(1)).alias("_shares")
    )
