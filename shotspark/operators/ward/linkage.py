"""Ward linkage: the exact dendrogram, flat cuts of it, and a cheaper approximate clustering."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit, when

from shotspark.functions.values import as_column, quoted
from shotspark.operators.columns import union_by_name
from shotspark.operators.grid import CELL_ROWS, Grid
from shotspark.operators.joins import lookup_join
from shotspark.operators.ordering import number_rows
from shotspark.operators.ward import graph, steps
from shotspark.operators.ward.levels import Level
from shotspark.storage import (
    materialize,
    materialize_with_metrics,
    drop_materialized,
    scratch_scope,
)

# Minimum fraction of clusters kept by an approximate step, to limit error at cell boundaries.
_KEEP_FRACTION_PER_STEP = 1 / 8
# Minimum number of cells per step, even if all clusters would fit into one.
_MIN_CELLS = 4
_POINTER_JUMPS_PER_PASS = 2
# Heights below this are rounding noise.
_HEIGHT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class WardMethod:
    """How :func:`ward_clusters` handles boundaries between cells of about ``cell_rows`` clusters.

    ``exact`` clustering searches across cell boundaries and matches the exact dendrogram for any
    partitioning. Approximate clustering performs each cell's lowest merges independently, whatever
    the table size. That shrinks the table eightfold per shuffle, whereas an exact sweep needs six
    shuffles to halve it.
    """

    exact: bool = False
    cell_rows: int = CELL_ROWS


def ward_tree(
    points: DataFrame, key: str, columns: Sequence[str], cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return the exact dendrogram as (``step``, ``left``, ``right``, ``height``, ``size``) rows.

    Steps are numbered by ascending height, and a merged cluster keeps the ID in ``left``. ``key``
    must be a unique bigint, and no values may be missing.
    """
    with scratch_scope(points.sparkSession) as retain:
        return retain(_build_dendrogram(points, key, columns, cell_rows))


def _build_dendrogram(
    points: DataFrame, key: str, columns: Sequence[str], cell_rows: int
) -> DataFrame:
    levels = [_build_initial_level(points, key, columns)]
    _add_exact_levels(levels, math.inf, cell_rows)

    duplicates = _with_representative_key(points, key, columns, levels[0]).select(
        col("_name").alias("left"),
        as_column(key).alias("right"),
        lit(0.0).alias("height"),
    )
    duplicates, metrics = materialize_with_metrics(
        duplicates.filter("`left` != `right`")
    )
    duplicates = number_rows(
        duplicates, ["right"], "size", within=["left"], at_most=metrics["rows"]
    )
    merges = union_by_name(
        [
            duplicates.withColumn("size", col("size") + 2),
            *(level.merges() for level in levels[1:]),
        ]
    )
    numbered = number_rows(merges, ["height", "left", "right"], "step")
    return numbered.select(
        (col("step") + 1).alias("step"),
        "left",
        "right",
        when(col("height") >= _HEIGHT_TOLERANCE, col("height"))
        .otherwise(0.0)
        .alias("height"),
        "size",
    )


def cut_tree(
    points: DataFrame, key: str, tree: DataFrame, cuts: Mapping[str, Column]
) -> DataFrame:
    """Add one cluster label column per cut, numbered from 1 by each cluster's minimum key.

    A cut is a predicate on ``height`` or ``step`` that selects the merges to apply. Each point's
    root is found by pointer jumping, with every pass tripling the path length covered.
    """
    links = union_by_name(
        tree.filter(predicate).select(
            lit(cut_index).alias("cut"), "right", col("left").alias("root")
        )
        for cut_index, predicate in enumerate(cuts.values())
    )
    links, changed = materialize(links), True
    while changed:
        next_hops = links.select(
            "cut", col("right").alias("root"), col("root").alias("next")
        )
        with scratch_scope(points.sparkSession) as retain:
            previous_links, next_hops = links, materialize(next_hops)
            for _ in range(_POINTER_JUMPS_PER_PASS):
                links = lookup_join(links.drop("next"), next_hops, ["cut", "root"])
                links = links.withColumn("root", coalesce("next", "root"))
            links = retain(links)
        drop_materialized(previous_links)
        changed = not links.filter("next IS NOT NULL").isEmpty()

    labelled = points
    for cut_index, name in enumerate(cuts):
        roots = links.filter(col("cut") == cut_index).select(
            col("right").alias(key), "root"
        )
        labelled = lookup_join(labelled, roots.withColumnRenamed("root", name), [key])
        labelled = labelled.withColumn(name, coalesce(name, as_column(key)))
    count_exprs = {name: count_if(col(name) == as_column(key)) for name in cuts}
    labelled, cluster_counts = materialize_with_metrics(labelled, **count_exprs)
    for name in cuts:
        roots = labelled.filter(col(name) == as_column(key)).select(name)
        numbered_roots = number_rows(
            roots, [name], "_number", at_most=cluster_counts[name]
        )
        labelled = lookup_join(labelled, numbered_roots, [name], "inner")
        labelled = labelled.withColumn(name, (col("_number") + 1).cast("int")).drop(
            "_number"
        )
    return labelled.select(*map(quoted, points.columns), *cuts)


def ward_clusters(
    points: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    height: float | None = None,
    clusters: int | None = None,
    method: WardMethod = WardMethod(),
) -> DataFrame:
    """Add a ``cluster`` label, cutting either at ``height`` or at a number of ``clusters``.

    Labels are numbered from 1 by descending cluster size. The final merges are exact with either
    method, so any two clusters are more than ``height`` apart. Labels are joined back on the
    points' coordinates, which must therefore be deterministic across evaluations.
    """
    if (height is None) == (clusters is None):
        raise ValueError("give either a height or a number of clusters")
    if clusters is not None and clusters < 1:
        raise ValueError("there must be at least one cluster")
    max_height = math.inf if height is None else height
    cell_rows = method.cell_rows

    with scratch_scope(points.sparkSession) as retain:
        levels = [_build_initial_level(points, key, columns)]
        if not method.exact:
            target_count = max(
                _final_step_row_limit(cell_rows),
                math.ceil((clusters or 0) / _KEEP_FRACTION_PER_STEP),
            )
            _add_approximate_levels(levels, max_height, target_count, cell_rows)
        if clusters is None:
            _add_exact_levels(levels, max_height, cell_rows)
        else:
            levels.append(_cut_to_cluster_count(levels[-1], clusters, cell_rows))
        labels = retain(_propagate_cluster_labels(levels))
    with_axes = points.withColumns(_axis_columns(columns))
    initial_level = levels[0]
    labelled = lookup_join(
        with_axes, labels, initial_level.axes, at_most=initial_level.remaining
    )
    return labelled.select(*map(quoted, points.columns), "cluster")


def _propagate_cluster_labels(levels: list[Level]) -> DataFrame:
    """Propagate ``cluster`` labels from the final level back to each distinct point."""
    final_level = levels[-1]
    by_size = final_level.clusters().select("name", (-col("size")).alias("place"))
    labels = number_rows(
        by_size, ["place", "name"], "cluster", at_most=final_level.remaining
    ).select(
        col("name").alias("_name"), (col("cluster") + 1).cast("int").alias("cluster")
    )
    for level in reversed(levels[1:]):
        members = level.rows.select("name", col("into").alias("_name"))
        labels = lookup_join(
            members, labels, ["_name"], "inner", at_most=level.remaining
        )
        labels = labels.select(col("name").alias("_name"), "cluster")
    initial_level = levels[0]
    distinct_points = initial_level.rows.select(
        col("name").alias("_name"), *initial_level.axes
    )
    return lookup_join(
        distinct_points, labels, ["_name"], "inner", at_most=initial_level.remaining
    ).drop("_name")


def _final_step_row_limit(cell_rows: int) -> int:
    return min(steps.FINISH_ROWS, cell_rows)


def _build_next_grid(levels: list[Level], cell_rows: int) -> Grid:
    level = levels[-1]
    rows_per_cell = min(cell_rows, math.ceil(level.unsettled / _MIN_CELLS))
    return Grid.draw(
        level.unsettled_clusters(),
        level.axes,
        level.unsettled,
        rows_per_cell,
        len(levels),
    )


def _add_approximate_levels(
    levels: list[Level], max_height: float, target_count: int, cell_rows: int
) -> None:
    """Append approximate levels until ``target_count`` clusters remain or a step merges too few."""
    while (level := levels[-1]).remaining > target_count:
        keep_fraction = max(_KEEP_FRACTION_PER_STEP, target_count / level.remaining)
        levels.append(
            steps.merge_approximately(
                level, _build_next_grid(levels, cell_rows), max_height, keep_fraction
            )
        )
        if levels[-1].merged < (1 - keep_fraction) * level.remaining / 2:
            return


def _add_exact_levels(levels: list[Level], max_height: float, cell_rows: int) -> None:
    """Append exact levels until no merges remain up to ``max_height``."""
    while (level := levels[-1]).unsettled > _final_step_row_limit(cell_rows):
        is_large = level.unsettled > graph.MANY_CLUSTERS
        max_list_length = graph.SHORT_LIST_LENGTH if is_large else graph.LIST_LENGTH
        # Lists that are long relative to the cell size would replicate clusters to too many cells.
        list_length = min(max_list_length, math.ceil(cell_rows / 2))
        # Checking the small clusters costs each query one extra cell, so skip it with few cells.
        max_small_clusters = (
            cell_rows if level.unsettled > _MIN_CELLS * cell_rows else 0
        )
        grid = _build_next_grid(levels, cell_rows)
        levels.append(
            graph.sweep(level, grid, max_height, list_length, max_small_clusters)
        )
        is_stalled = levels[-1].unsettled and not level.merged + levels[-1].merged
        if is_stalled or (
            math.isinf(max_height) and levels[-1].unsettled < levels[-1].remaining
        ):
            raise ValueError("no two clusters can be merged; are all values finite?")
    levels.append(steps.finish(level, max_height))


def _cut_to_cluster_count(level: Level, clusters: int, cell_rows: int) -> Level:
    """Cut the exact dendrogram above ``level`` into ``clusters`` clusters, with IDs and sizes.

    Steps don't merge in height order: two outliers may merge in the first step. The full dendrogram
    is therefore built first, and its highest merges are then undone.
    """
    if level.remaining <= _final_step_row_limit(cell_rows):
        return steps.finish(level, math.inf, clusters)
    levels = [level]
    _add_exact_levels(levels, math.inf, cell_rows)
    merges = union_by_name(exact_level.merges() for exact_level in levels[1:])
    highest_merges = merges.orderBy("height", "left", "right", ascending=False).limit(
        clusters - 1
    )
    applied_merges = lookup_join(
        merges, highest_merges.select("right"), ["right"], "left_anti", at_most=clusters
    )
    members = cut_tree(
        level.clusters().drop(*level.axes), "name", applied_merges, {"part": lit(True)}
    )
    final_clusters = members.groupBy("part").agg(
        F.min("name").alias("into"), F.sum("size").alias("size")
    )
    assignments = lookup_join(
        members.drop("size"), final_clusters, ["part"], "inner", at_most=clusters
    )
    return Level.store(assignments, axes=[])


def _axis_columns(columns: Sequence[str]) -> dict[str, Column]:
    return {f"_x{i}": expr(f"double({quoted(name)})") for i, name in enumerate(columns)}


def _build_initial_level(points: DataFrame, key: str, columns: Sequence[str]) -> Level:
    """Build the first level, collapsing each group of duplicate points into one cluster."""
    axes = _axis_columns(columns)
    distinct_points = (
        points.withColumns(axes)
        .groupBy(*axes)
        .agg(F.min(as_column(key)).alias("name"), count("*").alias("size"))
        .withColumns({"into": col("name"), "height": lit(0.0)})
    )
    return Level.store(distinct_points, list(axes))


def _with_representative_key(
    points: DataFrame, key: str, columns: Sequence[str], initial_level: Level
) -> DataFrame:
    """Add ``_name``, the minimum key among points with identical coordinates."""
    duplicates = (
        initial_level.clusters()
        .filter("size > 1")
        .select(*initial_level.axes, col("name").alias("_name"))
    )
    joined = lookup_join(
        points.withColumns(_axis_columns(columns)), duplicates, initial_level.axes
    )
    return joined.withColumn("_name", coalesce("_name", as_column(key))).drop(
        *initial_level.axes
    )
