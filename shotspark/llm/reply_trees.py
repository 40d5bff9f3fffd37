"""Select the best root-to-leaf paths in reply trees using pointer-doubling self-joins.

A tree of depth d takes about log2(d) joins, none of which includes message text. For small trees,
each path accumulates its message ids. For trees of arbitrary size, it tracks only its length and
score so that row size stays constant, and only the selected paths are expanded afterwards.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    coalesce,
    col,
    collect_set,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from shotspark.functions.values import finite_or_null, alias_columns
from shotspark.operators.columns import union_by_name
from shotspark.operators.dedup import first_per_key
from shotspark.operators.joins import salted_join
from shotspark.storage import materialize, materialize_with_metrics, scratch_scope

MESSAGE_KEY = ("tree_id", "message_id")
LINK_FIELDS = ("parent_id", "score")

_HAS_ANCESTOR = "ancestor IS NOT NULL"
# Each self-join doubles the query plan, so small-tree paths are checkpointed at this interval.
_JOINS_PER_CHECKPOINT = 3


def select_best_paths(
    messages: DataFrame, branches: int = 1, small_trees: bool = False
) -> DataFrame:
    """Return the messages on each tree's top ``branches`` paths, ranked by mean ``score``.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``. Rows are deduplicated
    on the first two columns, keeping the first when ordered by the other two. The result has
    ``tree_id``, ``branch`` (1-based), ``path_score``, ``position`` (0 at the root) and
    ``message_id``. Ties are broken by the lower leaf id, and a missing score is treated as 0. A
    message whose parent isn't in its tree is a root. Messages in or below a cycle are excluded.

    Set ``small_trees`` if each tree's ids are known to fit comfortably in one row. This gives the
    same result with about half the shuffles.
    """
    edges = messages.select(*MESSAGE_KEY, *LINK_FIELDS)
    path_cols = ("node.tree_id", "branch", "path_score")
    is_selected = col("branch") <= branches
    if small_trees:
        leaves = _collect_path_ids(
            _init_ancestor_pointers(edges.repartition("tree_id")), is_selected
        )
        return leaves.select(
            *path_cols, posexplode("ids").alias("position", "message_id")
        )
    with scratch_scope(messages.sparkSession) as keep:
        levels = _build_doubling_levels(_init_ancestor_pointers(edges))
        parents = levels[0].selectExpr("ancestor AS node").distinct()
        leaves = (
            levels[-1].filter(f"NOT {_HAS_ANCESTOR}").join(parents, "node", "left_anti")
        )
        paths = _expand_ancestors(
            materialize(_rank_leaves(leaves).filter(is_selected)), levels
        )
        return keep(paths.select(*path_cols, "position", "node.message_id"))


def _init_ancestor_pointers(edges: DataFrame) -> DataFrame:
    """Return one row per message with ``node``, ``ancestor`` (parent) and ``total`` (score)."""
    # Struct keys compare field by field and are null-safe, so a null tree id joins like any other.
    node, parent = (
        struct(col("tree_id"), col(name).alias("message_id"))
        for name in ("message_id", "parent_id")
    )
    ancestor = when(col("parent_id").isNotNull(), parent)
    total = coalesce(finite_or_null("score"), lit(0.0))
    pointer_cols = alias_columns(node=node, ancestor=ancestor, total=total)
    return first_per_key(edges, MESSAGE_KEY, LINK_FIELDS).select("*", *pointer_cols)


def _rank_leaves(leaves: DataFrame) -> DataFrame:
    leaves = leaves.withColumn("path_score", col("total") / col("depth"))
    # Spark also applies the rank limit before the shuffle, so this scales to any number of leaves.
    window = Window.partitionBy("node.tree_id").orderBy(
        desc("path_score"), "node.message_id"
    )
    return leaves.withColumn("branch", row_number().over(window))


def _collect_path_ids(pointers: DataFrame, is_selected: Column) -> DataFrame:
    """Return the selected leaves with the message ``ids`` on their paths.

    A tree is finished once the jump distance reaches its size.
    """
    tree_window = Window.partitionBy("tree_id")

    def tree_contains(id_col: str, value_col: str) -> Column:
        return array_contains(collect_set(id_col).over(tree_window), col(value_col))

    ancestor = when(tree_contains("message_id", "parent_id"), col("ancestor"))
    paths = pointers.select(
        *("node", "total", *alias_columns(ancestor=ancestor, ids=array("message_id"))),
        *alias_columns(
            is_leaf=~tree_contains("parent_id", "message_id"),
            size=F.count("*").over(tree_window),
        ),
    )
    finished_dfs = []
    for num_joins in count(1):
        paths = _double_paths(paths)
        is_active = col("size") > 2**num_joins
        if num_joins % _JOINS_PER_CHECKPOINT == 0:
            pruned = paths.filter(is_active | expr(f"is_leaf AND NOT {_HAS_ANCESTOR}"))
            pruned = _rank_leaves(pruned.withColumn("depth", size("ids"))).filter(
                is_active | is_selected
            )
            checkpoint, metrics = materialize_with_metrics(
                pruned, unfinished=bool_or(is_active)
            )
            finished_dfs.append(checkpoint.filter(~is_active))
            if not metrics["unfinished"]:
                return union_by_name(finished_dfs)
            paths = checkpoint.filter(is_active)


def _double_paths(paths: DataFrame) -> DataFrame:
    # Join finished paths to themselves, since a null join key would send them all to one task.
    descendants = paths.withColumn("meets", coalesce("ancestor", "node"))
    ancestors = paths.select("node", "ancestor", "total", "ids")
    ancestors = ancestors.toDF("meets", "further", "total_above", "ids_above")
    return descendants.join(ancestors, "meets", "left").selectExpr(
        *(
            "node",
            "is_leaf",
            "size",
            f"if({_HAS_ANCESTOR}, total + total_above, total) AS total",
        ),
        *(
            f"if({_HAS_ANCESTOR}, concat(ids_above, ids), ids) AS ids",
            "further AS ancestor",
        ),
    )


def _build_doubling_levels(pointers: DataFrame) -> list[DataFrame]:
    """Build the binary lifting tables, where level n holds each message's 2**n-th ``ancestor``.

    ``ancestor`` is null past the root. ``depth`` and ``total`` are the count and score sum of the
    messages below that ancestor, down to the node. The last level contains every complete path.
    """
    any_unfinished = bool_or(expr(_HAS_ANCESTOR))
    pointers = pointers.selectExpr("node", "ancestor", "1L AS depth", "total")
    level, metrics = materialize_with_metrics(pointers, unfinished=any_unfinished)
    levels = [level]
    while metrics["unfinished"] and metrics.get("advanced", True):
        ancestors = level.toDF("ancestor", "further", "depth_above", "total_above")
        joined = salted_join(
            level.filter(_HAS_ANCESTOR), ancestors, ["ancestor"], "left"
        ).selectExpr(
            *(
                "node",
                "further AS ancestor",
                "depth + coalesce(depth_above, 0) AS depth",
            ),
            *(
                "total + coalesce(total_above, 0) AS total",
                "further IS NULL AS arrived",
            ),
        )
        rows = joined.unionByName(
            level.filter(f"NOT {_HAS_ANCESTOR}"), allowMissingColumns=True
        )
        # Every join completes a path while acyclic ones remain, so no progress means only cycles.
        rows, metrics = materialize_with_metrics(
            rows, unfinished=any_unfinished, advanced=F.max("arrived")
        )
        levels.append(level := rows.drop("arrived"))
    return levels


def _expand_ancestors(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """Return the leaves and all their ancestors.

    Each leaf is added at the level with the longest jump that fits its path.
    """
    leaves = leaves.selectExpr("branch", "path_score", "node", "depth - 1 AS position")
    paths = leaves.limit(0)
    for level_index, level in reversed(list(enumerate(levels[:-1]))):
        jump = 2**level_index
        new_leaves = leaves.filter(col("position").between(jump, 2 * jump - 1))
        pointers = level.filter(_HAS_ANCESTOR).select("node", "ancestor")
        joined = paths.unionByName(new_leaves).join(pointers, "node", "left")
        stack_expr = f"stack(2, node, position, ancestor, position - {jump}L) AS (node, position)"
        paths = joined.selectExpr("branch", "path_score", stack_expr).filter(
            "position >= 0"
        )
    return paths.unionByName(leaves.filter("position = 0"))
