"""An array-backed k-d tree, small enough to serialize with a task or store in a row."""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_NODE_DTYPE = np.dtype([("axis", "<i4"), ("cut", "<f8")])


@dataclass(frozen=True)
class KdTree:
    """A k-d tree in binary heap layout, whose root, node 1, covers the entire space.

    Node i is split along one axis into nodes 2i (below the split value) and 2i + 1. The leaves are
    the cells, and all have the same depth.
    """

    nodes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, seed: int) -> "KdTree":
        """Build a tree by splitting each node near the median of its highest-variance axis.

        The seed jitters the splits, so that neighbours separated by one tree can share a cell in
        another.
        """
        rng = np.random.default_rng(seed)
        nodes = np.zeros(2**depth, _NODE_DTYPE)
        points_by_node = {1: sample}
        for node in range(1, 2**depth):
            points = points_by_node.pop(node)
            axis = 0
            split_value = np.inf
            if len(points):
                axis = (points - points[0]).var(axis=0).argmax()
                split_value = _find_split_value(
                    points[:, axis], rng.uniform(0.42, 0.58)
                )
            nodes[node], is_left = (axis, split_value), points[:, axis] < split_value
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                points[is_left],
                points[~is_left],
            )
        return cls(nodes)

    @classmethod
    def from_bytes(cls, data: bytes) -> "KdTree":
        """Deserialize a tree produced by :meth:`to_bytes`."""
        return cls(np.frombuffer(data, _NODE_DTYPE))

    def to_bytes(self) -> bytes:
        """Serialize the tree for storage in a binary column."""
        return self.nodes.tobytes()

    @property
    def depth(self) -> int:
        """The number of splits from the root to a leaf."""
        return len(self.nodes).bit_length() - 1

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each point."""
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        for _ in range(self.depth):
            node = 2 * node + (
                points[rows, self.nodes["axis"][node]] >= self.nodes["cut"][node]
            )
        return node

    def least_per_box(self, cell_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return the minimum cell value in each node's subtree, or infinity if it has no values."""
        minima = np.full(2 * len(self.nodes), np.inf)
        for levels_up in range(self.depth + 1):
            np.minimum.at(minima, cell_ids >> levels_up, values)
        return minima

    def cells_within(
        self,
        points: np.ndarray,
        radius: np.ndarray,
        shrink: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and IDs of the cells within each point's radius.

        The cells containing the points come first, followed by all other cells in range.
        ``shrink`` maps row indices and node IDs to a radius scale factor for each pair.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), np.int64)
        offsets = np.zeros_like(points)
        for _ in range(self.depth):
            axis = self.nodes["axis"][node]
            split_value = self.nodes["cut"][node]
            split_offset = points[rows, axis] - split_value
            far_offsets = offsets.copy()
            far_offsets[np.arange(len(rows)), axis] = split_offset
            near_child = 2 * node + (split_offset >= 0)
            search_radius = radius[rows] * (
                shrink(rows, near_child ^ 1) if shrink else 1
            )
            crosses = (
                np.linalg.norm(far_offsets, axis=1) <= search_radius
            ) & np.isfinite(split_value)
            rows = np.append(rows, rows[crosses])
            node = np.append(near_child, near_child[crosses] ^ 1)
            offsets = np.vstack([offsets, far_offsets[crosses]])
        return rows, node


def required_depth(num_rows: float, cell_rows: int) -> int:
    """Return the tree depth needed to split ``num_rows`` into cells of at most ``cell_rows``."""
    return math.ceil(math.log2(max(num_rows / cell_rows, 1)))


def _find_split_value(values: np.ndarray, quantile: float) -> float:
    """Return a split near ``quantile``, with at least one value below it unless all are equal."""
    above_min = values[values > values.min()]
    return max(np.quantile(values, quantile), above_min.min(initial=values.max()))
