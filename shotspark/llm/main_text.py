"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Each page is serialized to a token stream: per block, one token for its position in the markup and
one per word. A suffix array is built over the host's concatenated streams. Adjacent suffixes with a
long common prefix start with the same shingle (a fixed-length token sequence), which gives the
distinct pages containing it. Blocks covered by shared shingles are boilerplate; unique text is kept.

Large hosts are split into shards, each with its own suffix array. To detect a shingle on just two
pages of a host of any size, the shards first exchange per-shingle page counts. Candidates are found
by a short fingerprint, which allows only false positives, and then verified by a 64-bit hash.

Repetition alone can't distinguish an article from its reader comments or a duplicated article from
a template, and a host may have only one page. Markup signals are also used; see ``_filter_blocks``.
"""

import zlib
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract,
    xxhash64,
)

from shotspark.functions.values import alias_columns
from shotspark.llm.corpus import null_to_empty
from shotspark.llm.html_blocks import (
    ARTICLE,
    FRAME,
    LOOSE,
    PLAIN,
    TITLE,
    Block,
    extract_blocks_batch,
)
from shotspark.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_starts
from shotspark.llm.suffix_arrays import SuffixArray, permuted_lcp
from shotspark.llm.words import Words, hash_shingles
from shotspark.operators.joins import lookup_join

_HOST = r"\A\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)"
# Schema for a shard's per-shingle page counts in one bucket; see ``_packed`` for the encoding.
_RUN_COUNTS = "host string, shard bigint, bucket bigint, counts binary"
# Fingerprint width within a bucket. Fewer bits only produce more candidates to verify.
_FINGERPRINT_BITS = 23
# The count exchange is all-to-all, so hosts that would exceed _MANY_SHARDS get larger shards
# instead, up to _SHARD_GROWTH times the target size.
_MANY_SHARDS, _SHARD_GROWTH = 64, 6
# Content score multiplier, applied once if the markup declares the text to be content and once if
# its location has a top-level heading.
_MARKUP_WEIGHT = 3

# A block and the number of pages it appears on.
_CountedBlock = tuple[Block, int]


@dataclass(frozen=True)
class TemplateRule:
    """Boilerplate settings. A shingle of ``run_tokens`` is repeated if 2+ of a host's pages have it.

    Text within the page body is removed only if it appears on at least ``template_share`` of the
    host's pages with the same layout. Even then, prose in an ``article`` element is kept unless
    ``article_notices`` is set, since two articles may legitimately share a paragraph.
    ``shard_bytes`` is the target HTML size per shard; it affects task memory but not the result.
    """

    run_tokens: int = 5
    template_share: float = 0.75
    article_notices: bool = False
    shard_bytes: int = 2**20


def extract_main_text(
    pages_df: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` extracted from each row's full ``html``.

    ``text`` is the retained blocks in page order, separated by blank lines, or empty if none remain.
    ``n_shared`` counts the page's blocks, retained or not, covered by shingles from other pages.

    Null HTML is treated as empty, and malformed markup is parsed on a best-effort basis. Pages whose
    URL is null or has no host are classified by markup alone. Every input row, including duplicates,
    produces one output row. Other columns are ignored, and empty input gives an empty result.
    """

    @arrow_udf("binary")
    def to_token_stream(html: pa.Array) -> pa.Array:
        texts = (value.as_py().decode(errors="replace") for value in html)
        return pa.array(
            [_serialize_blocks(page, rule) for page in extract_blocks_batch(texts)],
            pa.binary(),
        )

    host = lower(regexp_extract(null_to_empty("url"), _HOST, 1))
    pages_df = pages_df.select(
        "page_id",
        "url",
        *alias_columns(host=host, html=null_to_empty("html").cast("binary")),
    )
    base_shard_count = F.sum(F.length("html") + 1) / rule.shard_bytes
    shards = ceil(
        greatest(
            least(base_shard_count, lit(_MANY_SHARDS)), base_shard_count / _SHARD_GROWTH
        )
    )
    hosts_df = pages_df.groupBy("host").agg(shards.alias("shards"))
    shard = pmod(xxhash64("page_id", "url", "html"), "shards")
    streams_df = lookup_join(pages_df, hosts_df, ["host"], "inner")
    streams_df = streams_df.withColumns(
        {"shard": shard, "stream": to_token_stream("html")}
    ).drop("html")
    # All three passes reuse this shuffle, so each page is parsed and shuffled only once.
    shards = streams_df.groupBy("host", "shard")

    fingerprints_df = shards.applyInArrow(
        lambda rows: _list_fingerprints(rows, rule), _RUN_COUNTS
    )
    counts_df = shards.cogroup(_cross_shard_counts(fingerprints_df)).applyInArrow(
        lambda rows, candidates: _count_candidate_pages(rows, candidates, rule),
        _RUN_COUNTS,
    )
    output_schema = pages_df.select(
        "page_id", "url", *alias_columns(text="", n_shared=0)
    ).schema.toNullable()
    cogrouped = shards.cogroup(_cross_shard_counts(counts_df))
    return cogrouped.applyInArrow(
        lambda rows, remote_counts: _strip_boilerplate(rows, remote_counts, rule),
        output_schema,
    )


def count_pages_per_token(
    words: Words, width: int, remote_counts: Sequence = ((), ())
) -> np.ndarray:
    """For each token in a shard, return the highest page count among the shingles that cover it.

    ``remote_counts`` holds the hashes of shingles also found in other shards, and their page counts
    in those shards.
    """
    suffix_array = SuffixArray.of_streams(words.numbered()[0])
    order = suffix_array.order
    page_ids = suffix_array.streams.owners
    shingle_ids = (
        np.cumsum(permuted_lcp(suffix_array.streams.values, order)[order] < width) - 1
    )
    page_counts = np.empty(len(order), np.int64)
    page_counts[order] = _count_distinct_pages(
        shingle_ids, page_ids[order], shingle_ids[-1] + 1
    )[shingle_ids]
    page_counts = np.delete(page_counts, suffix_array.streams.offsets[1:] - 1)

    if len(remote_counts[0]):
        hashes, _, starts = _shingle_occurrences(words, width)
        match_indices = (
            pc.index_in(hashes, pa.array(remote_counts[0])).fill_null(-1).to_numpy()
        )
        page_counts[starts[match_indices >= 0]] += remote_counts[1][
            match_indices[match_indices >= 0]
        ]
    max_counts = page_counts.copy()
    for offset in range(1, width):
        max_counts[offset:] = np.maximum(max_counts[offset:], page_counts[:-offset])
    return max_counts


def _cross_shard_counts(counts: DataFrame) -> GroupedData:
    """For each shard, return its shingles that occur in other shards, with their page counts there."""
    totals_df = counts.groupBy("host", "bucket").applyInArrow(
        _sum_bucket_counts, _RUN_COUNTS
    )
    return totals_df.groupBy("host", "shard")


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    keys, page_counts = zip(
        *map(_unpack_counts, bucket["counts"].to_pylist()), strict=True
    )
    _, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    local_counts = np.concatenate(page_counts)
    remote_counts = (
        np.bincount(key_indices, local_counts).astype(np.int64)[key_indices]
        - local_counts
    )
    remote_counts = np.split(
        remote_counts,
        lengths_to_offsets([len(shard_keys) for shard_keys in keys])[1:-1],
    )
    counts = [
        _packed(shard_keys[n > 0], n[n > 0])
        for shard_keys, n in zip(keys, remote_counts, strict=True)
    ]
    return bucket.drop_columns("counts").append_column(
        "counts", pa.array(counts, pa.binary())
    )


def _packed(keys: np.ndarray, page_counts: np.ndarray) -> bytes:
    """Serialize sorted keys and their counts, using delta encoding and byte planes to compress well."""
    values = np.column_stack([np.diff(keys, prepend=0), page_counts]).astype("<i8")
    compressor = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return compressor.compress(values.view(np.uint8).T.tobytes()) + compressor.flush()


def _unpack_counts(counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    byte_planes = np.frombuffer(zlib.decompress(counts), np.uint8).reshape(16, -1)
    deltas, page_counts = np.frombuffer(byte_planes.T.tobytes(), "<i8").reshape(-1, 2).T
    return np.cumsum(deltas), page_counts


def _counts_to_buckets(
    rows: pa.Table, hashes: np.ndarray, page_counts: np.ndarray
) -> pa.Table:
    """Partition a shard's counts into one row per bucket.

    A host has as many buckets as shards, which keeps buckets as small as shards.
    """
    host, shard, num_shards = (
        rows[name][0].as_py() for name in ("host", "shard", "shards")
    )
    keys, buckets = np.divmod(hashes, num_shards)
    order = np.lexsort((keys, buckets))
    partitions = np.split(order, np.flatnonzero(run_starts(buckets[order])))[1:]
    counts = {
        int(buckets[indices[0]]): _packed(keys[indices], page_counts[indices])
        for indices in partitions
    }
    return pa.Table.from_pylist(
        [
            {"host": host, "shard": shard, "bucket": bucket, "counts": counts[bucket]}
            for bucket in counts
        ]
    )


def _counts_from_buckets(
    rows: pa.Table, totals: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a shard's aggregated bucket rows into shingle hashes and page counts."""
    num_shards = rows["shards"][0].as_py()
    parts = [np.empty((2, 0), np.int64)]
    for bucket_row in totals.to_pylist():
        keys, page_counts = _unpack_counts(bucket_row["counts"])
        parts.append(np.stack([keys * num_shards + bucket_row["bucket"], page_counts]))
    return tuple(np.hstack(parts))


def _serialize_blocks(blocks: Sequence[Block], rule: TemplateRule) -> bytes:
    """Serialize blocks, prepending a layout signature shingle so pages per layout are counted too."""
    layout_slots = {
        b.slot
        for b in blocks
        if b.place == FRAME or (b.place, b.kind) == (LOOSE, PLAIN)
    }
    layout_block = Block(
        FRAME, PLAIN, 0, " ".join([f"{sum(layout_slots):x}"] * rule.run_tokens)
    )
    lines = (f"{b.place}{b.kind}{b.slot:x} {b.text}" for b in (layout_block, *blocks))
    return zlib.compress("\n".join(lines).encode())


def _serialize_pages(rows: pa.Table) -> pa.Array:
    streams = [zlib.decompress(stream) for stream in rows["stream"].to_pylist()]
    return pa.array(streams, pa.large_string())


def _deserialize_blocks(stream: str) -> list[Block]:
    lines = (line.split(" ", 1) for line in stream.split("\n") if line)
    return [
        Block(int(header[0]), int(header[1]), int(header[2:], 16), text)
        for header, text in lines
    ]


def _compute_fingerprints(rows: pa.Table, hashes: np.ndarray) -> np.ndarray:
    return hashes % (rows["shards"][0].as_py() << _FINGERPRINT_BITS)


def _list_fingerprints(rows: pa.Table, rule: TemplateRule) -> pa.Table:
    """Return the shard's distinct shingle fingerprints, partitioned by bucket."""
    if not rows["host"][0].as_py():
        return pa.table({})
    hashes, _, _ = _shingle_occurrences(
        Words.split(Ragged.of_texts(_serialize_pages(rows))), rule.run_tokens
    )
    fingerprints = np.sort(_compute_fingerprints(rows, hashes))
    fingerprints = fingerprints[run_starts(fingerprints)]
    return _counts_to_buckets(rows, fingerprints, np.ones_like(fingerprints))


def _count_distinct_pages(
    shingle_ids: np.ndarray, page_ids: np.ndarray, num_shingles: int
) -> np.ndarray:
    pairs = np.sort(page_ids * num_shingles + shingle_ids)
    return np.bincount(
        pairs[run_starts(pairs)] % max(num_shingles, 1), minlength=num_shingles
    )


def _shingle_occurrences(words: Words, width: int) -> tuple[np.ndarray, ...]:
    """Return (hash, page index, start token) arrays for every occurrence of a full-width shingle."""
    shingles = hash_shingles(words.hashes(), width)
    page_ids = shingles.owners
    starts = concat_ranges(words.offsets[:-1], shingles.lengths)
    is_full_width = starts + width <= words.offsets[page_ids + 1]
    return (
        shingles.values[is_full_width],
        page_ids[is_full_width],
        starts[is_full_width],
    )


def _count_candidate_pages(
    rows: pa.Table, candidates: pa.Table, rule: TemplateRule
) -> pa.Table:
    """Count this shard's pages for each shingle whose fingerprint also occurs in another shard."""
    hashes, page_ids, _ = _shingle_occurrences(
        Words.split(Ragged.of_texts(_serialize_pages(rows))), rule.run_tokens
    )
    shared_fingerprints = pa.array(_counts_from_buckets(rows, candidates)[0])
    is_candidate = pc.is_in(
        _compute_fingerprints(rows, hashes), shared_fingerprints
    ).to_numpy(zero_copy_only=False)
    hashes, shingle_ids = np.unique(hashes[is_candidate], return_inverse=True)
    return _counts_to_buckets(
        rows,
        hashes,
        _count_distinct_pages(shingle_ids, page_ids[is_candidate], len(hashes)),
    )


def _strip_boilerplate(
    rows: pa.Table, remote_counts: pa.Table, rule: TemplateRule
) -> pa.Table:
    streams = _serialize_pages(rows)
    words = Words.split(Ragged.of_texts(streams))
    token_page_counts = np.ones(len(words.starts), np.int64)
    if rows["host"][0].as_py():
        token_page_counts = count_pages_per_token(
            words, rule.run_tokens, _counts_from_buckets(rows, remote_counts)
        )

    # A block's page count is the 20th percentile of its tokens' page counts.
    pages = [_deserialize_blocks(stream) for stream in streams.to_pylist()]
    block_sizes = np.array(
        [block.text.count(" ") + 2 for page in pages for block in page], np.int64
    )
    sort_offsets = np.repeat(np.arange(len(block_sizes)), block_sizes) * (
        token_page_counts.max() + 1
    )
    sorted_counts = np.sort(token_page_counts + sort_offsets) - sort_offsets
    block_page_counts = iter(
        sorted_counts[np.cumsum(block_sizes) - block_sizes + block_sizes // 5].tolist()
    )

    texts, shared_counts = [], []
    for blocks in pages:
        (_, layout_page_count), *page = zip(blocks, block_page_counts)
        texts.append(
            "\n\n".join(b.text for b in _filter_blocks(page, layout_page_count, rule))
        )
        shared_counts.append(sum(page_count > 1 for _, page_count in page))
    result = rows.select(["page_id", "url"]).append_column(
        "text", pa.array(texts, pa.string())
    )
    return result.append_column("n_shared", pa.array(shared_counts, pa.int32()))


def _filter_blocks(
    page: list[_CountedBlock], layout_page_count: int, rule: TemplateRule
) -> list[Block]:
    """Return a page's non-boilerplate blocks, given (block, page count) pairs.

    Repeated blocks are treated as boilerplate. The page body is the slot with the most text after
    dividing each block's length by its page count; the first slot wins ties. Prose that appears on
    no more pages than the body is kept, which preserves duplicated articles. Articles also quote
    each other, so text within one is removed only if it is a minority of the article and appears
    on most pages with this layout.
    """
    if not (page := _select_content_blocks(page)):
        return []
    weighted_lengths = Counter()
    total_lengths = Counter()
    for block, page_count in page:
        weighted_lengths[block.slot] += len(block.text) / page_count
        total_lengths[block.slot] += len(block.text)
    body_slot = max(weighted_lengths, key=weighted_lengths.get)
    body_page_count = round(total_lengths[body_slot] / weighted_lengths[body_slot])
    template_threshold = max(
        2 * body_page_count, rule.template_share * layout_page_count
    )

    def is_article_text(block: Block) -> bool:
        return block.place == ARTICLE and (
            block.kind != PLAIN or block.slot == body_slot
        )

    body_stats = [
        (len(b.text), page_count)
        for b, page_count in page
        if b.slot == body_slot or is_article_text(b)
    ]
    is_mostly_content = (
        sum(
            length * (1 if count < template_threshold else -1)
            for length, count in body_stats
        )
        > 0
    )

    def is_boilerplate(block: Block, page_count: int) -> bool:
        if is_article_text(block):
            return (
                rule.article_notices
                and is_mostly_content
                and page_count >= template_threshold
            )
        if block.slot == body_slot:
            return is_mostly_content and page_count >= template_threshold
        return page_count > (
            1 if block.kind == PLAIN and block.place != ARTICLE else body_page_count
        )

    return [
        block for block, page_count in page if not is_boilerplate(block, page_count)
    ]


def _select_content_blocks(page: list[_CountedBlock]) -> list[_CountedBlock]:
    """Return the blocks in the non-``FRAME`` location with the highest weighted text length.

    A more specific location (``ARTICLE`` over ``MAIN`` over ``LOOSE``) wins ties. It is also kept
    alongside the best location if it has over half as much weighted text, which excludes teasers.
    """
    weighted_lengths = Counter()
    title_locations = {block.place for block, _ in page if block.kind == TITLE}
    for block, page_count in page:
        # Cap the penalty for articles, since a widely duplicated article is still the main content.
        capped_count = min(page_count, 2) if block.place == ARTICLE else page_count
        weighted_lengths[block.place] += len(block.text) / capped_count
    del weighted_lengths[FRAME]

    def score_location(loc: int) -> tuple[float, int]:
        return (
            weighted_lengths[loc]
            * _MARKUP_WEIGHT ** ((loc > LOOSE) + (loc in title_locations)),
            loc,
        )

    best = max(weighted_lengths, key=score_location, default=ARTICLE)
    locations = {
        loc
        for loc in weighted_lengths
        if loc >= best and 2 * weighted_lengths[loc] > weighted_lengths[best]
    }
    return [
        (block, page_count) for block, page_count in page if block.place in locations
    ]
