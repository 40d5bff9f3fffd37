"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A suffix array only finds repeats within its own shard, so the data is partitioned by content: texts
are split into :mod:`~shotspark.llm.passages`, and passages with the same anchor share a shard.

A non-periodic passage with a unique anchor can't contain a repeat, so its text is never shuffled.
As in prefix-free parsing (Boucher et al., 2019), only distinct passages are suffix-sorted: a
passage that is byte-identical to an earlier one, either map-side or within its shard, is marked as
repeated in full. Hashes only determine which passages are compared. If a skewed anchor has too many
passages for one shard, they are split again with longer anchors, up to the full window length, so
no repeat is missed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    inline,
    length,
    lit,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from shotspark.functions.values import alias_columns
from shotspark.llm.corpus import select_document_texts, select_unique_texts
from shotspark.llm.induced_sorting import induced_suffix_array
from shotspark.llm.passages import Passages, split_into_passages
from shotspark.llm.ragged import (
    Ragged,
    merge_spans,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    build_struct_lists,
)
from shotspark.llm.suffix_arrays import permuted_lcp
from shotspark.llm.words import equal_spans
from shotspark.operators.columns import union_by_name
from shotspark.operators.joins import lookup_join
from shotspark.storage import (
    free_shuffle_files,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

WINDOW_BYTES = 100
SHARD_BYTES = 2**18

# Anchor length as a fraction of the window, for each successive splitting pass.
_ANCHOR_SHARES = (0.32, 0.64, 0.88, 1.0)
# Bytes of text per chunk for map-side deduplication of passages, before the shuffle.
_COMBINED_BYTES = 2**23
# A passage's map-side role: the only one with its anchor, the first or a subsequent one of several
# distinct passages with that anchor, or a duplicate of an earlier passage.
_ALONE, _FIRST, _FURTHER, _COPY = range(4)

_PASSAGE_SCHEMA = """doc_id bigint, origin bigint, start bigint, windows bigint,
    anchor bigint, role tinyint"""
_REPEATS_SCHEMA = "doc_id bigint, start bigint, windows bigint"
_RESULT_SCHEMA = """doc_id bigint, n_bytes bigint,
    spans array<struct<start: bigint, length: bigint>>, kept binary"""


def remove_repeated_spans(
    docs: DataFrame, window: int = WINDOW_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Occurrences may overlap, but never cross documents. Returns one row per document: ``doc_id``,
    ``n_bytes`` of the original UTF-8 text, the maximal removed ``spans`` and the ``kept`` bytes. A
    span boundary may split a multi-byte character. ``shard_bytes`` controls memory use per task and
    doesn't affect the result.

    Null text is treated as empty. Rows with the same id are deduplicated, keeping the greatest
    text. Rows with a null id can't be ordered, so they are returned intact and cause no removals.
    Other columns are ignored, and empty input gives an empty result. For a very long text, a task
    needs about fifty times the text's size in memory.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    spark = docs.sparkSession
    data = col("text").cast("binary").alias("data")
    texts = select_unique_texts(docs).select("doc_id", data)
    with scratch_scope(spark) as retain:
        repeats = _find_repeated_windows(texts, window, shard_bytes).groupBy("doc_id")
        repeats = retain(
            repeats.agg(collect_list(struct("start", "windows")).alias("repeats"))
        )
    free_shuffle_files(spark)
    null_id_docs = (
        select_document_texts(docs).filter("doc_id IS NULL").select("doc_id", data)
    )
    docs_with_repeats = union_by_name(
        [texts.join(repeats, "doc_id", "left"), null_id_docs]
    )
    return docs_with_repeats.mapInArrow(partial(_remove_spans, window), _RESULT_SCHEMA)


def _find_repeated_windows(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return runs of repeated windows, each as a ``start`` offset and a ``windows`` count."""
    segments = texts.filter(length("data") >= window).withColumn(
        "origin", lit(0).cast("bigint")
    )
    duplicates, shards = [], []
    for anchor_bytes in sorted(
        {max(1, int(fraction * window)) for fraction in _ANCHOR_SHARES}
    ):
        candidates = materialize(
            _find_candidate_passages(segments, window, anchor_bytes)
        )
        free_shuffle_files(texts.sparkSession)
        duplicates.append(
            candidates.filter("is_copy").select("doc_id", "start", "windows")
        )
        passages = materialize(
            _attach_passage_bytes(candidates.filter("NOT is_copy"), segments, window)
        )

        anchor_sizes = passages.groupBy("anchor").agg(
            F.sum(length("data")).alias("crowd")
        )
        skewed_anchors, metrics = materialize_with_metrics(
            anchor_sizes.filter(col("crowd") > shard_bytes)
        )
        if not metrics["rows"] or anchor_bytes == window:
            shards.append(passages)
            break
        passages = lookup_join(
            passages, skewed_anchors, ["anchor"], at_most=metrics["rows"]
        )
        shards.append(passages.filter("crowd IS NULL").drop("crowd"))
        segments = passages.filter("crowd IS NOT NULL").drop("anchor", "crowd")

    by_anchor = (
        union_by_name(shards).repartition("anchor").sortWithinPartitions("anchor")
    )
    shard_repeats = by_anchor.mapInArrow(
        partial(_search_shards, window, shard_bytes), _REPEATS_SCHEMA
    )
    return union_by_name([shard_repeats, *duplicates])


def _find_candidate_passages(
    segments: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return passages that are map-side duplicates or may share a window with another passage."""
    passages = segments.mapInArrow(
        partial(_describe_passages, window, anchor_bytes), _PASSAGE_SCHEMA
    )
    # Each task emits one representative passage per anchor. The rest are already known to be
    # candidates, so salt them to avoid a hot key for common strings.
    role = col("role")
    salt = when(role.isin(_FURTHER, _COPY), xxhash64("doc_id", "start")).otherwise(0)
    has_shared_anchor = count("*").over(Window.partitionBy("anchor", salt)) > 1
    flags = alias_columns(
        is_copy=role == _COPY, is_shared=has_shared_anchor | (role != _ALONE)
    )
    flagged = passages.select("doc_id", "origin", "start", "windows", "anchor", *flags)
    return flagged.filter("is_copy OR is_shared").drop("is_shared")


def _describe_passages(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row, texts in Ragged.of_texts(batch["data"]).slices(_COMBINED_BYTES):
            doc_ids, origins = (
                batch[name].to_numpy()[start_row:] for name in ("doc_id", "origin")
            )
            passages = split_into_passages(texts, window, anchor_bytes)
            for group, roles in _deduplicate_passages(passages, texts, doc_ids, window):
                origin = origins[group.owner]
                location_columns = [
                    doc_ids[group.owner],
                    origin,
                    origin + group.start,
                    group.windows,
                ]
                columns = [*location_columns, group.anchor, roles.astype(np.int8)]
                yield pa.record_batch(columns, names=_PASSAGE_SCHEMA.split()[::2])


def _deduplicate_passages(
    passages: Passages, texts: Ragged, doc_ids: np.ndarray, window: int
) -> Iterator[tuple[Passages, np.ndarray]]:
    """Yield the distinct passages, then the duplicates merged where adjacent, with their roles."""
    passages = passages.take(
        np.lexsort(
            [
                passages.start,
                doc_ids[passages.owner],
                passages.fingerprint,
                passages.anchor,
            ]
        )
    )
    is_new = run_starts(passages.anchor, passages.fingerprint, passages.windows)
    hash_matches = np.flatnonzero(~is_new)
    offsets = texts.offsets[passages.owner] + passages.start
    lengths = passages.windows[hash_matches] + window - 1
    is_new[hash_matches] = ~equal_spans(
        texts.values, offsets[hash_matches], offsets[hash_matches - 1], lengths
    )
    distinct = passages.take(is_new)
    duplicates = passages.take(~is_new)
    is_first = run_starts(distinct.anchor)
    is_singleton = is_first & np.roll(is_first, -1) & ~distinct.periodic
    yield distinct, np.select([is_singleton, is_first], [_ALONE, _FIRST], _FURTHER)

    row_ids, starts, ends = merge_spans(
        duplicates.owner, duplicates.start, duplicates.start + duplicates.windows
    )
    zeros = np.zeros_like(starts)
    yield Passages(row_ids, starts, ends - starts, zeros, zeros, zeros), zeros + _COPY


def _attach_passage_bytes(
    candidates: DataFrame, segments: DataFrame, window: int
) -> DataFrame:
    """Extract each candidate passage's bytes as a new segment, along with its ``anchor``."""
    candidates_by_segment = candidates.groupBy("doc_id", "origin").agg(
        collect_list(struct("anchor", "start", "windows")).alias("wanted")
    )
    passages = transform(
        "wanted",
        lambda passage: struct(
            *alias_columns(anchor=passage.anchor, origin=passage.start),
            substring(
                "data",
                (passage.start - col("origin") + 1).cast("int"),
                (passage.windows + window - 1).cast("int"),
            ).alias("data"),
        ),
    )
    return segments.join(candidates_by_segment, ["doc_id", "origin"]).select(
        "doc_id", inline(passages)
    )


def _search_shards(
    window: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group anchor-sorted passages into shards without splitting an anchor, and search each."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        starts = np.flatnonzero(run_starts(rows["anchor"].to_numpy()))
        starts = starts[
            run_starts(Ragged.of_texts(rows["data"]).offsets[starts] // shard_bytes)
        ]
        for start, end in zip(starts, starts[1:]):
            yield from _search_shard(rows[start:end], window)
        pending = [rows[starts[-1] :]]
    for rows in pending:
        yield from _search_shard(rows, window)


def _search_shard(shard: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that also occur earlier in the shard."""
    shard = shard.sort_by([("doc_id", "ascending"), ("origin", "ascending")])
    is_new = run_starts(
        np.maximum.accumulate(shard["data"].dictionary_encode().indices.to_numpy())
    )
    duplicates = shard.filter(~is_new)
    window_counts = Ragged.of_texts(duplicates["data"]).lengths - window + 1
    yield pa.record_batch(
        [duplicates["doc_id"], duplicates["origin"], window_counts],
        _REPEATS_SCHEMA.split()[::2],
    )

    distinct = shard.filter(is_new)
    _, anchor_indices, counts = np.unique(
        distinct["anchor"], return_inverse=True, return_counts=True
    )
    may_repeat = counts[anchor_indices] > 1
    singletons = distinct["data"].filter(~may_repeat).to_pylist()
    may_repeat[~may_repeat] = [
        _may_have_internal_repeat(passage, window) for passage in singletons
    ]
    if may_repeat.any():
        yield _search_distinct_passages(distinct.filter(may_repeat), window)


def _may_have_internal_repeat(passage: bytes, window: int) -> bool:
    """Check whether the substring common to all windows occurs twice, as any repeat requires."""
    overlap = passage[len(passage) - window : window]
    return passage.find(overlap) != passage.rfind(overlap)


def _search_distinct_passages(shard: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Find runs of repeated windows with a suffix array over distinct passages in corpus order."""
    passages = Ragged.of_texts(shard["data"])
    # Symbol 1 terminates a passage, and symbol 0 terminates the shard.
    symbols = np.insert(passages.values + np.uint16(2), passages.offsets[1:], 1)
    symbols[-1] = 0
    terminated = Ragged(symbols, passages.offsets + np.arange(len(passages) + 1))
    suffix_array = induced_suffix_array(symbols)
    group_ids = np.cumsum(permuted_lcp(symbols, suffix_array)[suffix_array] < window)

    is_window = np.zeros(len(symbols), bool)
    is_window[concat_ranges(terminated.offsets[:-1], passages.lengths - window + 1)] = (
        True
    )
    has_full_window = is_window[suffix_array]
    earliest = np.minimum.reduceat(
        suffix_array[has_full_window],
        np.flatnonzero(run_starts(group_ids[has_full_window])),
    )
    is_window[earliest] = False

    starts, ends = np.flatnonzero(np.diff(is_window, prepend=False)).reshape(-1, 2).T
    row_ids = terminated.owner_at(starts)
    doc_offsets = (
        shard["origin"].to_numpy()[row_ids] + starts - terminated.offsets[row_ids]
    )
    doc_ids = shard["doc_id"].take(row_ids)
    return pa.record_batch(
        {"doc_id": doc_ids, "start": doc_offsets, "windows": ends - starts}
    )


def _remove_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start_row, texts in Ragged.of_texts(batch["data"]).slices(_COMBINED_BYTES):
            rows = batch.slice(start_row, len(texts))
            repeats = rows["repeats"]
            starts, window_counts = (
                field.to_numpy() for field in repeats.flatten().flatten()
            )
            row_ids = np.repeat(
                np.arange(len(rows)), repeats.value_lengths().fill_null(0)
            )
            row_ids, starts, ends = merge_spans(
                row_ids, starts, starts + window_counts + window - 1
            )

            boundaries = (
                np.column_stack([starts, ends]) + texts.offsets[row_ids, None]
            ).ravel()
            run_lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
            keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
            removed_counts = np.bincount(row_ids, ends - starts, len(rows)).astype(
                np.int64
            )
            deduplicated = Ragged(
                texts.values[keep_mask],
                lengths_to_offsets(texts.lengths - removed_counts),
            )
            spans = build_struct_lists(
                len(rows), row_ids, start=starts, length=ends - starts
            )
            columns = [rows["doc_id"], texts.lengths, spans, deduplicated.to_binary()]
            yield pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
