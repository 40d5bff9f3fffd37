"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task builds a word-level suffix array of its documents, one shard at a time, and looks up every
suffix of every benchmark item by binary search. Words are compared as bytes, never as hashes. The
corpus is read and indexed once, without a shuffle; the benchmark is streamed against each suffix
array in blocks of bounded size.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from shotspark.functions.values import alias_columns
from shotspark.llm.corpus import select_document_texts, locate, null_to_empty
from shotspark.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    build_struct_lists,
)
from shotspark.llm.suffix_arrays import SuffixArray
from shotspark.llm.words import NOT_ALPHANUMERIC, Words
from shotspark.operators.dedup import first_per_key
from shotspark.operators.joins import lookup_join
from shotspark.storage import materialize

# Estimated size of a row, excluding its text, when sizing shards and blocks.
_ROW_OVERHEAD_BYTES = 16
_ITEMS_PER_READ = 256
_MATCHES_SCHEMA = """doc_id bigint, text_key bigint, n_words bigint, matches array<struct<
    start: bigint, end: bigint, item_id: string,
    longest: bigint, longest_start: bigint, item_start: bigint>>"""
_LONGEST_MATCH_SCHEMA = """item_id string, longest bigint, doc_id bigint, text_key bigint, start bigint,
    item_start bigint"""


@dataclass(frozen=True)
class ContaminationRule:
    """Flag a document if at least ``1 / one_in`` of its words, and at least one word, are matched.

    A word is matched if it lies within an occurrence of ``window`` consecutive words of a benchmark
    item, or of the entire item if that is shorter. ``shard_bytes`` and ``block_bytes`` bound task
    memory and do not affect the result.
    """

    window: int = 13
    one_in: int = 20
    shard_bytes: int = 2**22
    block_bytes: int = 2**22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Search each document's full text for the items in ``benchmark`` (``item_id`` and ``text``).

    Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
    Returns one row per document: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``n_hit``, the sorted ``item_ids`` as strings, ``contaminated`` and ``matches``. A match is a
    span of words, from ``start`` up to ``end``, covered by one item. It includes the length of its
    ``longest`` verbatim run and that run's offsets in the document and in the item; a window that
    is repeated within an item is reported at its first occurrence there.

    A null text has no words. Rows with the same id and text count as one document, with null ids
    compared as equal. Items that share an id count as one, and a null item id becomes the empty
    string. Other columns are ignored. An empty benchmark matches nothing, and an empty corpus
    produces no rows.
    """
    if rule.window < 1:
        raise ValueError("window must be at least 1")
    matches_df = _search_corpus(
        docs, benchmark, rule, _search_documents, _MATCHES_SCHEMA
    )
    matches_df = matches_df.groupBy("doc_id", "text_key", "n_words")
    matches_df = matches_df.agg(
        sort_array(flatten(collect_set("matches"))).alias("matches")
    )
    item_ids = sort_array(array_distinct("matches.item_id"))
    matches_df = matches_df.withColumns(
        {"n_hit": _count_covered_words("matches"), "item_ids": item_ids}
    )
    hit_count = col("n_hit")
    return matches_df.withColumn(
        "contaminated", (hit_count > 0) & (rule.one_in * hit_count >= col("n_words"))
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    join_keys = ["doc_id", "text_key"]
    contaminated_df = (
        find_contamination(docs, benchmark, rule)
        .filter("contaminated")
        .select(*join_keys)
    )
    doc_id = col("doc_id").cast("bigint")
    text_key = xxhash64(null_to_empty("text"))
    keyed_df = docs.select(
        *alias_columns(row=struct("*"), doc_id=doc_id, text_key=text_key)
    )
    return lookup_join(
        keyed_df, contaminated_df, join_keys, "left_anti", null_safe=True
    ).select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Find each item's longest verbatim match in the corpus, even if shorter than a window.

    Use this to measure benchmark leakage, before or after decontamination. Returns one row per
    ``item_id``: the ``longest`` match length in words, the document's ``doc_id`` and ``text_key``,
    and the word offset of the match in the document (``start``) and in the item (``item_start``).
    Ties are broken by those four columns in ascending order, with null ids last. An item with no
    matching words, as with an empty corpus, has length 0 and a null location.

    Tokenization, nulls, duplicate rows and other columns are handled as in
    :func:`find_contamination`. Every suffix of an item is compared to the end of its match, so a
    match of n words takes O(n^2) steps.
    """
    candidates = _search_corpus(
        docs, benchmark, replace(rule, window=1), _search_items, _LONGEST_MATCH_SCHEMA
    )
    sort_columns = {"shorter": -col("longest"), "unnamed": col("doc_id").isNull()}
    order_by = [*sort_columns, "doc_id", "text_key", "start", "item_start"]
    best_matches = first_per_key(
        candidates.withColumns(sort_columns), ["item_id"], order_by
    ).drop(*sort_columns)
    items = benchmark.select(null_to_empty("item_id").alias("item_id")).distinct()
    return items.join(best_matches, "item_id", "left").fillna(0, "longest")


def _search_corpus(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule,
    search_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to every corpus shard and benchmark block, in one pass over the corpus."""
    iter_blocks = _distribute_benchmark(benchmark, rule.block_bytes)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_block = tests = None
        for rows in _iter_shards(batches, rule.shard_bytes):
            rows = rows.sort_by([("doc_id", "ascending"), ("text_key", "ascending")])
            words = Words.split(Ragged.of_texts(rows["text"]), NOT_ALPHANUMERIC)
            words, vocabulary = words.numbered()
            shard = _Shard(
                rows.drop_columns(["text"]), SuffixArray.of_streams(words), vocabulary
            )
            for block in iter_blocks():
                if block is not cached_block:
                    cached_block = block
                    tests = _TestSuffixes.of_block(block, rule.window)
                yield search_fn(shard, tests)

    texts = select_document_texts(docs).withColumn("text_key", xxhash64("text"))
    return texts.mapInArrow(search_partition, schema)


def _iter_shards(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into shards of about ``target_bytes`` of ``text``, whatever the input batch size."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for offset, texts in Ragged.of_texts(batch["text"]).slices(
            max(target_bytes // 8, 1)
        ):
            buffer.append(batch.slice(offset, len(texts)))
            if (
                buffered_bytes := buffered_bytes
                + len(texts.values)
                + _ROW_OVERHEAD_BYTES * len(texts)
            ) >= target_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _distribute_benchmark(
    benchmark: DataFrame, block_bytes: int
) -> Callable[[], Iterable[pa.Table]]:
    """Return a function that tasks call to iterate over the benchmark in one or more blocks.

    A benchmark that fits in one block is broadcast. A larger one is materialized to the shared
    directory, which must be accessible to PyArrow, and no process holds more than a block of it.
    """
    items = benchmark.select(
        *alias_columns(item_id=null_to_empty("item_id"), text=null_to_empty("text"))
    ).distinct()
    row_bytes = (
        octet_length("item_id")
        + octet_length("text").cast("bigint")
        + _ROW_OVERHEAD_BYTES
    )
    if (items.agg(F.sum(row_bytes)).first()[0] or 0) <= block_bytes:
        broadcast_block = benchmark.sparkSession.sparkContext.broadcast(items.toArrow())
        return lambda: [broadcast_block.value]
    files = materialize(items).inputFiles()
    return lambda: (
        pa.table(block)
        for block in _iter_shards(_read_parquet_batches(files), block_bytes)
    )


def _read_parquet_batches(files: list[str]) -> Iterator[pa.RecordBatch]:
    for file_system, path in map(locate, files):
        with pq.ParquetFile(path, filesystem=file_system, buffer_size=2**20) as file:
            yield from file.iter_batches(_ITEMS_PER_READ, use_threads=False)


def _count_covered_words(sorted_matches: str) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        max_end = greatest(acc.reach, match.end)
        new_words = max_end - greatest(acc.reach, match.start)
        return struct(*alias_columns(words=acc.words + new_words, reach=max_end))

    initial_value = expr("named_struct('words', 0L, 'reach', 0L)")
    return aggregate(sorted_matches, initial_value, merge_interval).words


class _Shard(NamedTuple):
    """A corpus shard: its ``doc_id`` and ``text_key`` columns, suffix array and vocabulary."""

    rows: pa.RecordBatch
    index: SuffixArray
    vocabulary: pa.Array


@dataclass(frozen=True)
class _TestSuffixes:
    """The suffixes in a benchmark block that start a window, with item, offset and window length."""

    item_ids: pa.Array
    words: Ragged
    vocabulary: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_block(cls, block: pa.Table, window: int) -> "_TestSuffixes":
        words, vocabulary = Words.split(
            Ragged.of_texts(block["text"]), NOT_ALPHANUMERIC
        ).numbered()
        lengths = np.minimum(words.lengths, window)
        counts = np.where(lengths > 0, words.lengths - lengths + 1, 0)
        items = np.repeat(np.arange(len(words)), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        item_ids = block["item_id"].combine_chunks()
        return cls(item_ids, words, vocabulary, items, starts, lengths[items])

    def spelled_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode the items' words as ids in a shard's vocabulary, with -1 for unknown words."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self.words.values]
        )

    def longest(
        self, index: SuffixArray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return (suffix, length, position) for each item's earliest longest match, if any."""
        suffix_lengths = self.words.offsets[self.items + 1] - self.starts
        match_lengths, low, high = index.longest_prefixes(
            self.spelled_in(vocabulary), self.starts, suffix_lengths
        )
        max_lengths = np.ones(len(self.words), np.int64)
        np.maximum.at(max_lengths, self.items, match_lengths)
        candidates = np.flatnonzero(match_lengths == max_lengths[self.items])
        positions = index.earliest(low[candidates], high[candidates])
        earliest = np.lexsort([positions, self.items[candidates]])[
            run_starts(self.items[candidates])
        ]
        return (
            candidates[earliest],
            match_lengths[candidates[earliest]],
            positions[earliest],
        )

    def occurrences(
        self, index: SuffixArray, vocabulary: pa.Array
    ) -> tuple[np.ndarray, ...]:
        """Return (suffix, position) for every window occurrence, sorted by item and position."""
        word_ids = self.spelled_in(vocabulary)
        unknown_cumsum = lengths_to_offsets(word_ids < 0)
        has_unknown = (
            unknown_cumsum[self.starts] < unknown_cumsum[self.starts + self.lengths]
        )
        candidates = np.flatnonzero(~has_unknown)
        low, high = index.search(
            word_ids, self.starts[candidates], self.lengths[candidates]
        )
        matched = np.flatnonzero(low < high)
        window_keys = self.items[candidates[matched]] * len(index.order) + low[matched]
        matched = matched[np.unique(window_keys, return_index=True)[1]]
        counts = (high - low)[matched]
        suffixes = np.repeat(candidates[matched], counts)
        positions = index.order[concat_ranges(low[matched], counts)]
        order = np.lexsort([positions, self.items[suffixes]])
        return suffixes[order], positions[order]


def _search_documents(shard: _Shard, tests: _TestSuffixes) -> pa.RecordBatch:
    rows = shard.rows.append_column(
        "n_words", pa.array(shard.index.streams.lengths - 1)
    )
    return rows.append_column(
        "matches", _find_document_matches(tests, shard.index, shard.vocabulary)
    )


def _search_items(shard: _Shard, tests: _TestSuffixes) -> pa.RecordBatch:
    suffixes, match_lengths, positions = tests.longest(shard.index, shard.vocabulary)
    items = tests.items[suffixes]
    doc_indices = shard.index.streams.owner_at(positions)
    return pa.record_batch(
        {
            "item_id": tests.item_ids.take(items),
            "longest": match_lengths,
            "doc_id": shard.rows["doc_id"].take(doc_indices),
            "text_key": shard.rows["text_key"].take(doc_indices),
            "start": positions - shard.index.streams.offsets[doc_indices],
            "item_start": tests.starts[suffixes] - tests.words.offsets[items],
        }
    )


def _find_document_matches(
    tests: _TestSuffixes, index: SuffixArray, vocabulary: pa.Array
) -> pa.Array:
    """Return the list of matches for each document."""
    suffixes, positions = tests.occurrences(index, vocabulary)
    items = tests.items[suffixes]
    ends = positions + tests.lengths[suffixes]
    is_match_start = run_starts(items) | (positions > np.roll(ends, 1))
    # Windows that are consecutive in both the document and the item form one verbatim run.
    is_run_start = is_match_start | run_starts(positions - tests.starts[suffixes])
    runs = np.flatnonzero(is_run_start)
    run_match_ids = np.cumsum(is_match_start)[is_run_start]
    run_lengths = ends[np.roll(is_run_start, -1)] - positions[runs]
    longest_runs = np.lexsort([-run_lengths, run_match_ids])[run_starts(run_match_ids)]

    doc_indices = index.streams.owner_at(positions[is_match_start])
    doc_offsets = index.streams.offsets[doc_indices]
    longest_run_starts = runs[longest_runs]
    fields = {
        "start": positions[is_match_start] - doc_offsets,
        "end": ends[np.roll(is_match_start, -1)] - doc_offsets,
        "item_id": tests.item_ids.take(items[longest_run_starts]),
        "longest": run_lengths[longest_runs],
        "longest_start": positions[longest_run_starts] - doc_offsets,
        "item_start": tests.starts[suffixes[longest_run_starts]]
        - tests.words.offsets[items[longest_run_starts]],
    }
    order = np.argsort(doc_indices, kind="stable")
    sorted_fields = {name: field.take(order) for name, field in fields.items()}
    return build_struct_lists(len(index.streams), doc_indices[order], **sorted_fields)
