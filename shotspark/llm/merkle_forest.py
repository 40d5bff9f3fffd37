"""Merkle trees that store only every n-th level.

A node is the hex SHA-256 of its concatenated children, and levels are added until a single root is
left. The stored nodes are grouped into aligned subtrees, each rooted at one node of the next stored
level. A subtree fits in one row, where its intermediate levels are recomputed on demand and then
discarded. No task therefore needs to hold more than one subtree of a tree at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    floor,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shotspark.functions.values import as_column, alias_columns
from shotspark.operators.joins import lookup_join, salted_join
from shotspark.storage import join_path, materialize, write_table

# One step per level, from the leaf up, holding the concatenated left and right sibling hashes.
PROOF_TYPE = "array<struct<left: string, right: string>>"
_SUBTREE_KEY = ["tree", "subtree"]
_MAX_SUBTREE_NODES = 2**16


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``fanout`` children per node, with one in every ``stride`` levels stored.

    The last node of a level may have fewer children. The stride does not affect any digest. A
    larger one uses less storage but needs more hashing per proof.
    """

    fanout: int = 16
    stride: int = 2

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.stride < 1 or self.span > _MAX_SUBTREE_NODES:
            raise ValueError(
                f"a subtree must have from 2 to {_MAX_SUBTREE_NODES} stored nodes"
            )

    @property
    def span(self) -> int:
        """The number of stored nodes in a full subtree."""
        return self.fanout**self.stride


@dataclass(frozen=True)
class Forest:
    """The stored ``levels`` of many trees, as rows of ``tree``, 0-based ``position`` and ``node``.

    A shorter tree repeats its root in the higher levels, so the last level holds all the roots.
    """

    levels: Sequence[DataFrame]
    shape: TreeShape

    @classmethod
    def write(cls, leaves: DataFrame, folder: str, shape: TreeShape) -> "Forest":
        """Write the leaves, including any extra columns, and the stored levels above them."""
        levels = [write_table(leaves, _level_path(folder, 0, shape))]
        max_position = levels[0].agg(F.max("position")).first()[0]
        while max_position:
            root_columns = alias_columns(
                position=col("subtree"), node=_layer_column(shape.stride)[0]
            )
            nodes = _build_subtrees(levels[-1], shape).select("tree", *root_columns)
            levels.append(write_table(nodes, _level_path(folder, len(levels), shape)))
            max_position //= shape.span
        return cls(levels, shape)

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, num_levels: int, shape: TreeShape
    ) -> "Forest":
        """Load a forest with ``num_levels`` stored levels, as written by :meth:`write`."""
        paths = (
            _level_path(folder, level_index, shape) for level_index in range(num_levels)
        )
        return cls([spark.read.parquet(path) for path in paths], shape)

    @property
    def leaves(self) -> DataFrame:
        """The lowest level."""
        return self.levels[0]

    @property
    def roots(self) -> DataFrame:
        """Each ``tree`` with its root as ``node``."""
        return self.levels[-1].select("tree", "node")

    def around(self, targets: DataFrame) -> "Forest":
        """Prune to the subtrees on the path from each target ``tree`` and ``position`` to its root.

        The pruned forest gives the target leaves the same proofs as the full forest.
        """
        levels = []
        subtree = expr(f"position DIV {self.shape.span}")
        for level in self.levels:
            subtree_keys = materialize(
                targets.select("tree", subtree.alias("subtree")).distinct()
            )
            pruned = lookup_join(
                level.withColumn("subtree", subtree),
                subtree_keys,
                _SUBTREE_KEY,
                "left_semi",
            )
            levels.append(materialize(pruned.select(level.columns)))
            targets = subtree_keys.withColumnRenamed("subtree", "position")
        return Forest(levels, self.shape)

    def with_proofs(
        self, targets: DataFrame, root_proofs: DataFrame | None = None
    ) -> DataFrame:
        """Add the ``proof`` of the leaf at each row's ``tree`` and ``position``, or null if none.

        ``root_proofs`` has one row per ``tree``, with a ``proof`` that continues from its root and
        any other columns to add. Proofs are built top-down and shuffled once per subtree, so the
        per-leaf proofs, by far the largest data here, are never shuffled.
        """
        shape, position = self.shape, col("position")
        if root_proofs is None:
            root_proofs = self.roots.select(
                "tree", array().cast(PROOF_TYPE).alias("proof")
            )
        added_columns = [name for name in root_proofs.columns if name != "tree"]
        extended_proof = concat(
            _build_proof_steps(position % shape.span, shape), "proof"
        )

        def join_subtrees(paths: DataFrame, level: DataFrame) -> DataFrame:
            # Force sort-merge joins: Spark underestimates these rows' size and could broadcast them.
            paths = paths.withColumnRenamed("position", "subtree").hint("merge")
            return _build_subtrees(level, shape).join(paths, _SUBTREE_KEY).hint("merge")

        paths = root_proofs.withColumn("position", lit(0).cast("bigint"))
        for level in reversed(self.levels[1:-1]):
            start = col("subtree") * shape.span
            positions = explode(sequence(start, start + size(_layer_column(0)) - 1))
            nodes = join_subtrees(paths, level).withColumn("position", positions)
            paths = nodes.withColumn("proof", extended_proof).select(
                "tree", "position", *added_columns
            )
        keyed_targets = targets.withColumn(
            "subtree", expr(f"position DIV {shape.span}")
        )
        joined = salted_join(
            keyed_targets, join_subtrees(paths, self.leaves), _SUBTREE_KEY, "left"
        )
        return joined.withColumn("proof", extended_proof).select(
            *targets.columns, *added_columns
        )


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the Merkle root from a leaf and its inclusion proof."""
    return aggregate(
        as_column(proof),
        as_column(leaf),
        lambda node, step: sha2(concat(step["left"], node, step["right"]), 256),
    )


def flatten_proof(proof: Column | str) -> Column:
    """Concatenate all sibling hashes of a proof, level by level and from left to right."""
    siblings = transform(
        as_column(proof), lambda step: concat(step["left"], step["right"])
    )
    return array_join(siblings, "")


def _level_path(folder: str, level_index: int, shape: TreeShape) -> str:
    return join_path(folder, f"level-{level_index * shape.stride}")


def _layer_column(height: int) -> Column:
    return col(f"layer_{height}")


def _is_root(layer: Column) -> Column:
    """Check for a single node in subtree 0: the root, as only a full subtree has a successor."""
    return (col("subtree") == 0) & (size(layer) == 1)


def _build_subtrees(level: DataFrame, shape: TreeShape) -> DataFrame:
    """Return one row per subtree, with its stored nodes as layer 0 and the layers computed above."""
    sorted_nodes = sort_array(collect_list(struct("position", "node")))["node"]
    subtree = expr(f"position DIV {shape.span} AS subtree")
    subtrees = level.groupBy("tree", subtree).agg(sorted_nodes.alias("layer_0"))
    for height in range(shape.stride):
        subtrees = subtrees.withColumn(
            f"layer_{height + 1}",
            _hash_parent_layer(_layer_column(height), shape.fanout),
        )
    return subtrees


def _hash_parent_layer(layer: Column, fanout: int) -> Column:
    starts = sequence(lit(1), size(layer), lit(fanout))
    hashes = transform(
        starts, lambda start: sha2(_concat_nodes(layer, start, lit(fanout)), 256)
    )
    return when(_is_root(layer), layer).otherwise(hashes)


def _concat_nodes(layer: Column, start: Column, length: Column) -> Column:
    return concat_ws("", F.slice(layer, start, length))


def _build_proof_steps(index: Column, shape: TreeShape) -> Column:
    """Build the proof steps from the stored node at ``index`` in a subtree to the subtree's root."""
    steps = []
    for height in range(shape.stride):
        layer = _layer_column(height)
        node_index = floor(index / shape.fanout**height).cast("int")
        num_left = node_index % shape.fanout
        left = _concat_nodes(layer, node_index - num_left + 1, num_left)
        right = _concat_nodes(layer, node_index + 2, shape.fanout - 1 - num_left)
        step = array(struct(*alias_columns(left=left, right=right)))
        steps.append(when(_is_root(layer), array()).otherwise(step))
    return concat(*steps)
