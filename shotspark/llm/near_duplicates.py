"""Near-duplicate detection using bottom-k MinHash sketches from a single hash function.

1. Sketch every document. Among exact duplicates (same SHA-256), only the lowest id is processed.
2. Build an inverted index on the sketch values, with prefix filtering. Two sketches that overlap
   enough must share one of their rarest values, so a document is indexed only under those, and
   corpus-wide boilerplate does not create a long posting list.
3. Compare the members of each posting list with its most typical document, the hub. This resolves
   a near-duplicate cluster of any size with one comparison per member.
4. If a hub's members still span several components, compare those outside the largest one (the
   ``strays``) with all the others, so no edge that would change a component is missed. If there
   are many, as with pages that share a template, first prune those with too many unique shingles,
   and then those that share too few rare shingles with any single other component.

Comparisons run in bounded tiles, and pairs are never materialized as rows. The union-sketch
estimate selects the documents whose texts are fetched, and the exact Jaccard similarity of their
word shingle sets determines the edges.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from shotspark.functions.values import is_true, alias_columns
from shotspark.llm.components import connected_components
from shotspark.llm.corpus import (
    select_document_texts,
    select_unique_texts,
    deduplicate_by_id,
)
from shotspark.llm.sketches import Similarity
from shotspark.operators.joins import lookup_join, salted_join
from shotspark.storage import (
    free_shuffle_files,
    materialize,
    materialize_with_metrics,
    scratch_scope,
)

TILE_SIDE = 256
# Long documents take more room in a tile: this many shingles count as one extra document.
_SHINGLES_PER_PLACE = 4_000
# Up to this many blocks outside a hub's largest component are cheaper to compare than to prune.
# The first limit is for pruning by unique shingles, the second by rare ones, which shuffles more.
_FEW_BLOCKS, _SOME_BLOCKS = 2, 8
# A shingle is rare if at most this many components contain it. Others are assumed shared by all.
_RARE_HOLDERS = 64

_TILE = ("hub", "tile_row", "tile_column")


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity(), tile_side: int = TILE_SIDE
) -> DataFrame:
    """Cluster documents into the connected components of the near-duplicate graph.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in its
    component) and ``kept`` (whether it has that id). Texts are split on ASCII whitespace, with A to
    Z lowercased; a text shorter than a shingle is one shingle. Each tile compares about
    ``tile_side`` documents with as many others, and the tile size does not affect the result.

    Texts are compared in full. A null text or one without words has no shingles and no edges. Rows
    that share an id count as one document, with the greatest of their texts. A row with a null id
    has no edges and is kept. Other columns are ignored, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    summary = similarity.summary("text").alias("summary")
    with scratch_scope(spark) as materialize_result:
        texts = select_unique_texts(docs)
        sketches = texts.select(
            "doc_id", unhex(sha2("text", 256)).alias("digest"), summary
        )
        sketches = materialize(sketches.select("doc_id", "digest", "summary.*"))
        duplicates = materialize(_find_identical_texts(sketches))
        deduplicated = lookup_join(
            sketches, duplicates.select("doc_id"), ["doc_id"], "left_anti"
        )
        blocking_keys = materialize(_select_blocking_keys(deduplicated, similarity))
        free_shuffle_files(spark)

        candidates = lookup_join(
            texts, blocking_keys.select("doc_id"), ["doc_id"], "left_semi"
        )
        candidates = candidates.withColumn("sketch", summary["sketch"]).join(
            blocking_keys, "doc_id"
        )
        labels = _cluster_candidates(materialize(candidates), similarity, tile_side)

        original_labels = labels.withColumnRenamed("doc_id", "original")
        duplicates = salted_join(duplicates, original_labels, ["original"], "left")
        duplicates = duplicates.selectExpr(
            "doc_id", "coalesce(component_id, original) AS component_id"
        )
        result = sketches.select("doc_id", "n_shingles").join(
            labels.union(duplicates), "doc_id", "left"
        )
        result = materialize_result(
            result.withColumn("component_id", coalesce("component_id", "doc_id"))
        )
    null_id_docs = select_document_texts(docs).filter("doc_id IS NULL")
    result = result.union(
        null_id_docs.select("doc_id", summary["n_shingles"], "doc_id")
    )
    return result.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return one row per document that :func:`near_duplicates` keeps, with all its columns."""
    duplicate_ids = (
        near_duplicates(docs, similarity).filter("NOT kept").select("doc_id")
    )
    rows = deduplicate_by_id(docs).select(
        col("doc_id").cast("bigint"), struct("*").alias("row")
    )
    return lookup_join(rows, duplicate_ids, ["doc_id"], "left_anti").select("row.*")


def _find_identical_texts(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``doc_id`` to its ``original``, the lowest id with that text."""
    digests = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    groups = digests.groupBy("digest").agg(
        *alias_columns(original=F.min("doc_id"), size=count("*"))
    )
    members = salted_join(
        digests, materialize(groups.filter("size > 1")), ["digest"], key_rows="size"
    )
    return members.filter("doc_id != original").select("doc_id", "original")


def _select_blocking_keys(sketches: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the documents that may have a near duplicate, with their blocking keys as ``values``.

    The ``typical`` score is higher the more frequent a document's sketch values are.
    """
    postings = sketches.select("doc_id", "n_shingles", explode("sketch").alias("value"))
    value_counts = materialize(postings.groupBy("value").count().filter("count > 1"))
    shared = salted_join(postings, value_counts, ["value"], key_rows="count")
    shared = shared.groupBy("doc_id", "n_shingles").agg(
        sort_array(collect_list(struct("count", "value")))["value"].alias("values"),
        F.sum(floor(log2("count") * 16)).alias("typical"),
    )
    # A small set and any set similar to it fit entirely in their sketches, so the estimate is exact.
    k = similarity.sketch_size
    size = col("n_shingles")
    threshold = similarity.fraction
    min_overlap = when(
        size <= int(threshold * k), size * threshold.numerator / threshold.denominator
    )
    min_overlap = ceil(
        min_overlap.otherwise(least(size, lit(k)) * similarity.min_common / k)
    )
    slack = (F.size("values") - min_overlap).cast("int")
    return shared.filter(slack >= 0).withColumn(
        "values", F.slice("values", 1, slack + 1)
    )


def _cluster_candidates(
    candidates: DataFrame, similarity: Similarity, tile_side: int
) -> DataFrame:
    """Return each candidate's ``component_id``, omitting those where it equals the ``doc_id``."""
    weight = (1 + floor(col("n_shingles") / _SHINGLES_PER_PLACE)).alias("places")
    postings = candidates.select(
        "doc_id", "typical", weight, explode("values").alias("value")
    )
    hub = F.min(struct(-col("typical"), "doc_id"))["doc_id"]
    hubs = (
        postings.groupBy("value")
        .agg(*alias_columns(hub=hub, size=count("*")))
        .filter("size > 1")
    )
    hub_pairs = salted_join(postings, materialize(hubs), ["value"], key_rows="size")
    # Similar documents share most of their posting lists, but those lists have the same few hubs.
    hub_pairs = materialize(
        hub_pairs.filter("doc_id != hub").select("hub", "doc_id", "places").distinct()
    )
    labels = connected_components(
        _compare(_build_hub_tiles(hub_pairs, tile_side), candidates, similarity)
    )

    members = hub_pairs.join(labels, "doc_id", "left")
    members = materialize(
        members.withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    hub_stats, metrics = materialize_with_metrics(
        _summarize_hubs(members, tile_side), strays=F.max("strays")
    )
    for blocks, count_unshared in (
        (_FEW_BLOCKS, _count_unique_shingles),
        (_SOME_BLOCKS, _count_unmatched_rare_shingles),
    ):
        if (metrics["strays"] or 0) > blocks:
            large_hubs = hub_stats.filter(col("strays") > blocks).select("hub")
            members = materialize(
                _prune_by_overlap_bound(
                    members, large_hubs, candidates, similarity, count_unshared
                )
            )
            hub_stats, metrics = materialize_with_metrics(
                _summarize_hubs(members, tile_side), strays=F.max("strays")
            )
    edges = _compare(
        _build_cross_component_tiles(members, hub_stats), candidates, similarity
    )
    return connected_components(labels.union(edges))


def _prune_by_overlap_bound(
    members: DataFrame,
    large_hubs: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    count_unshared: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Drop the members of ``large_hubs`` that cannot connect two components within their hub.

    Sets of a and b shingles reach the threshold t only if they share t / (1 + t) * (a + b).
    ``count_unshared`` returns ``own``, a lower bound on how many of a member's shingles any match
    lacks. This determines which members could be the smaller side of an edge, and then which could
    match the smallest of those. A hash collision only makes a shingle appear shared, so it never
    causes over-pruning.
    """
    hub_members = lookup_join(members.drop("places"), large_hubs, ["hub"], "left_semi")
    texts = lookup_join(
        candidates, hub_members.drop("hub").distinct(), ["doc_id"], "inner"
    )
    value = explode(similarity.all_hashes("text")).alias("value")
    unshared_counts = count_unshared(texts.select("doc_id", "component_id", value))
    sizes = (
        texts.select("doc_id", "n_shingles")
        .join(unshared_counts, "doc_id", "left")
        .fillna(0, "own")
    )
    hub_members = materialize(hub_members.select("hub", "doc_id").join(sizes, "doc_id"))

    size = col("n_shingles")
    threshold = similarity.fraction

    def can_meet_threshold(other_size: Column) -> Column:
        scaled_overlap = (size - col("own")) * (
            threshold.numerator + threshold.denominator
        )
        return is_true(scaled_overlap >= threshold.numerator * (size + other_size))

    min_sizes = (
        hub_members.filter(can_meet_threshold(size))
        .groupBy("hub")
        .agg(F.min(size).alias("smallest"))
    )
    prunable = lookup_join(hub_members, min_sizes, ["hub"]).filter(
        ~can_meet_threshold(col("smallest"))
    )
    return members.join(prunable, ["hub", "doc_id"], "left_anti")


def _count_unique_shingles(values: DataFrame) -> DataFrame:
    """Count each document's shingles that appear in no other document."""
    id_ranges = values.groupBy("value").agg(
        *alias_columns(doc_id=F.min("doc_id"), last=F.max("doc_id"))
    )
    return (
        id_ranges.filter("doc_id = last").groupBy("doc_id").agg(count("*").alias("own"))
    )


def _count_unmatched_rare_shingles(values: DataFrame) -> DataFrame:
    """Count each document's rare shingles that are missing from the closest other component.

    Spark applies the rank limit before the shuffle, which bounds the cost of common shingles. The
    shingles of one passage occur in the same components, so they are counted together before the
    component list is exploded.
    """
    values = materialize(values)
    value_window = Window.partitionBy("value").orderBy("component_id")
    postings = values.select("value", "component_id").distinct()
    postings = postings.withColumn("rank", row_number().over(value_window))
    postings = postings.filter(col("rank") <= _RARE_HOLDERS + 1).groupBy("value")
    posting_lists = postings.agg(
        sort_array(collect_list("component_id")).alias("holders")
    )
    rare_shingles = materialize(
        posting_lists.filter(F.size("holders") <= _RARE_HOLDERS)
    )

    passages = salted_join(values, rare_shingles, ["value"]).groupBy(
        "doc_id", "component_id", "holders"
    )
    overlaps = passages.count().withColumn("holder", explode("holders"))
    overlaps = overlaps.groupBy("doc_id", "component_id", "holder").agg(
        F.sum("count").alias("shared")
    )
    max_other_overlap = F.max(when(col("holder") != col("component_id"), col("shared")))
    return overlaps.groupBy("doc_id").agg(
        (F.max("shared") - zeroifnull(max_other_overlap)).alias("own")
    )


def _block(blocks: Column) -> Column:
    return pmod(xxhash64("doc_id"), blocks)


def _build_hub_tiles(hub_pairs: DataFrame, tile_side: int) -> DataFrame:
    """Build tiles with a hub on the left and one block of its members on the right."""
    size_aggs = alias_columns(blocks=ceil(F.sum("places") / tile_side), size=count("*"))
    hub_sizes = materialize(hub_pairs.groupBy("hub").agg(*size_aggs))
    member_rows = salted_join(hub_pairs, hub_sizes, ["hub"], key_rows="size")
    member_rows = member_rows.select(
        "hub", _block(col("blocks")).alias("tile_column"), "doc_id"
    )
    hub_rows = hub_sizes.selectExpr(
        "hub", "explode(sequence(0, blocks - 1))", "hub AS doc_id"
    )
    return member_rows.union(hub_rows).selectExpr(
        *("hub", "0L AS tile_row", "tile_column", "doc_id", "doc_id AS component_id"),
        *("doc_id = hub AS left", "doc_id != hub AS right"),
    )


def _summarize_hubs(members: DataFrame, tile_side: int) -> DataFrame:
    """Return the largest (``main``) component and block counts of each multi-component hub."""
    component_sizes = members.groupBy("hub", "component_id").agg(
        F.sum("places").alias("places")
    )
    largest = F.max(struct("places", "component_id"))
    hub_stats = component_sizes.groupBy("hub").agg(
        *alias_columns(main=largest["component_id"], size=F.sum("places")),
        ceil((F.sum("places") - largest["places"]) / tile_side).alias("strays"),
        ceil(largest["places"] / tile_side).alias("settled"),
    )
    return hub_stats.filter("strays > 0")


def _build_cross_component_tiles(members: DataFrame, hub_stats: DataFrame) -> DataFrame:
    """Build tiles that cover every pair of a hub's members that are in different components.

    Members outside the ``main`` component fill the first ``strays`` blocks, and those inside it
    fill the rest. Each of those first blocks forms a tile with itself and with every later block.
    """
    non_main_blocks = col("strays")
    main_blocks = col("settled")
    in_main = col("component_id") == col("main")
    block = when(in_main, non_main_blocks + _block(main_blocks)).otherwise(
        _block(non_main_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(in_main, non_main_blocks).otherwise(non_main_blocks + main_blocks) - 1,
    )
    with_blocks = salted_join(members, hub_stats, ["hub"], key_rows="size").withColumn(
        "block", block
    )
    return with_blocks.withColumn("partner", explode(paired_blocks)).selectExpr(
        "hub",
        *(
            "least(block, partner) AS tile_row",
            "greatest(block, partner) AS tile_column",
        ),
        *(
            "doc_id",
            "component_id",
            "block <= partner AS left",
            "block >= partner AS right",
        ),
    )


def _compare(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Filter each tile by sketch similarity, then return the edges verified on the full texts."""
    with_sketches = tiles.join(
        candidates.select("doc_id", "n_shingles", "sketch"), "doc_id"
    )
    prefiltered = with_sketches.groupBy(*_TILE).applyInArrow(
        lambda tile: similarity.plausible_members(tile), tiles.schema.toNullable()
    )
    with_texts = prefiltered.join(candidates.select("doc_id", "text"), "doc_id")
    return with_texts.groupBy(*_TILE).applyInArrow(
        lambda tile: similarity.verified_links(tile),
        "doc_id bigint, component_id bigint",
    )
