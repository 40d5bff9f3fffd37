"""Exact deduplication using a tree merge of sorted digest runs. Runs entirely in the JVM.

Each input partition starts as one run of (digest, id) entries. At each level of a binomial tree,
``fan_in`` adjacent runs are merged into the first of them, keeping only the smallest id among equal
entries. A merge therefore sees a text at most ``fan_in`` times, however many duplicates the corpus
contains. Runs are partitioned by digest range, so the last level has as many tasks as the first.
"""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    conv,
    count,
    floor,
    length,
    lit,
    lower,
    octet_length,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from shotspark.functions.values import pushdown_barrier, alias_columns
from shotspark.llm.corpus import select_document_texts
from shotspark.operators.joins import lookup_join, salted_join
from shotspark.operators.partitions import get_shuffle_partitions
from shotspark.storage import materialize, materialize_with_metrics, scratch_scope

TextFunction = Callable[[Column], Column]

# To guard against digest collisions, the length and a second, independent hash must also match.
_IDENTITY = ("digest", "length", "witness")
_RANGES_PER_PARTITION = 8


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    # Fast path: for pure ASCII text, lower() gives the same result much faster than translate().
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the text's bytes as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame,
    keep_largest: bool = False,
    normalise: TextFunction = lower_ascii,
    digest: TextFunction = sha256,
    fan_in: int = 8,
) -> DataFrame:
    """Group documents whose normalised texts are identical.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's smallest id, or its largest
    with ``keep_largest``), ``group_size``, ``kept`` and the hex ``digest`` of the normalised text.
    As a final check, the texts in each group are compared byte for byte; a mismatch fails the job.

    Null texts are treated as empty, and long texts are hashed in full. Duplicate rows each count
    towards the group size, and are kept or dropped together. A null id is kept only if its group
    has no non-null id. Other columns are ignored, and empty input produces an empty result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    # Bitwise NOT reverses the sort order of ids, and applying it again restores the original id.
    to_sort_key = bitwise_not if keep_largest else col

    def add_fingerprints(texts: DataFrame) -> DataFrame:
        text = col("text")
        return texts.select(
            "doc_id", pushdown_barrier(normalise(text)).alias("text")
        ).withColumns(
            {
                "digest": digest(text),
                "length": octet_length(text),
                "witness": xxhash64(text),
            }
        )

    texts = select_document_texts(docs)
    with scratch_scope(docs.sparkSession) as materialize_output:
        entries = (
            add_fingerprints(texts).drop("text").withColumn("run", spark_partition_id())
        )
        entries, metrics = materialize_with_metrics(entries, last_run=F.max("run"))
        merged = entries.groupBy("run", *_IDENTITY).agg(
            *alias_columns(smallest=F.min(to_sort_key("doc_id")), group_size=count("*"))
        )
        last_run = metrics["last_run"] or 0
        while True:
            last_run //= fan_in
            merged = _merge_level(merged, fan_in, last_run + 1)
            if last_run == 0:
                break

        duplicate_groups = materialize(merged.filter("group_size > 1").drop("run"))
        joined_df = salted_join(
            entries, duplicate_groups, _IDENTITY, "left", key_rows="group_size"
        )
        keep_id = coalesce(to_sort_key("smallest"), "doc_id")
        dedup_columns = alias_columns(
            keep_id=keep_id,
            group_size=coalesce("group_size", lit(1)),
            kept=keep_id.eqNullSafe(col("doc_id")),
        )
        result = materialize_output(
            joined_df.select("doc_id", *dedup_columns, "digest")
        )
        duplicate_ids = result.filter("group_size > 1").select("doc_id")
        _check_hash_collisions(
            add_fingerprints(
                lookup_join(
                    texts, duplicate_ids, ["doc_id"], "left_semi", null_safe=True
                )
            )
        )
    return result


def _merge_level(entries: DataFrame, fan_in: int, runs: int) -> DataFrame:
    """Merge each group of ``fan_in`` runs into one, producing ``runs`` output runs."""
    num_ranges = max(1, _RANGES_PER_PARTITION * get_shuffle_partitions(entries) // runs)
    digest_fraction = conv(rpad("digest", 8, "0"), 16, 10).cast("bigint") / 2**32
    bucketed_df = entries.withColumns(
        {
            "run": floor(col("run") / fan_in),
            "digest_range": floor(digest_fraction * num_ranges),
        }
    )
    merge_keys = ["run", "digest_range", *_IDENTITY]
    merged = bucketed_df.repartition("run", "digest_range").sortWithinPartitions(
        *merge_keys, "smallest"
    )
    rank_window = Window.partitionBy(*merge_keys).orderBy("smallest")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_columns = alias_columns(
        smallest=F.min("smallest").over(group_window),
        group_size=F.sum("group_size").over(group_window),
        place=row_number().over(rank_window),
    )
    return (
        merged.select("run", *_IDENTITY, *window_columns)
        .filter("place = 1")
        .drop("place")
    )


def _check_hash_collisions(texts: DataFrame) -> None:
    groups = texts.groupBy(*_IDENTITY).agg(
        (F.min("text") != F.max("text")).alias("differ")
    )
    if collision := groups.filter("differ").first():
        raise RuntimeError(
            f"different texts share the digest {collision.digest} and its witnesses"
        )
