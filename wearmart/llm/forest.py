"""Reduce the edges found in each task to a spanning forest before the shuffle."""

import numpy as np
import pyarrow as pa

EDGE_SCHEMA = "node long, other long"


class UnionFind:
    """Disjoint sets over an array of 64-bit node IDs, addressed by index.

    Each set is rooted at its lowest-index node. Pass the nodes sorted so that a retried task emits
    the same edges: mixing edges from two different forests may not preserve connectivity.
    """

    def __init__(self, nodes: np.ndarray) -> None:
        self._nodes = nodes
        self._parent = np.arange(len(nodes))

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of node indices."""
        while len(left):
            left = self._roots(left)
            right = self._roots(right)
            roots_differ = left != right
            left = left[roots_differ]
            right = right[roots_differ]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def links(self) -> pa.RecordBatch:
        """Return the spanning forest as one edge from each non-root node to its root."""
        indices = np.arange(len(self._nodes))
        roots = self._roots(indices)
        is_non_root = roots != indices
        return pa.record_batch(
            {"node": self._nodes[is_non_root], "other": self._nodes[roots[is_non_root]]}
        )

    def _roots(self, indices: np.ndarray) -> np.ndarray:
        parent = self._parent
        ancestors = parent[indices]
        while (parent[ancestors] != ancestors).any():
            parent[ancestors] = parent[parent[ancestors]]
            ancestors = parent[ancestors]
        return ancestors
