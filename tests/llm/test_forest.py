"""Tests for the union-find spanning forest built from a task's edges."""

import numpy as np

from tests.llm.support import brute_force_components
from wearmart.llm.forest import UnionFind


def test_union_find_is_independent_of_edge_order():
    rng = np.random.default_rng(0)
    pairs = rng.integers(200, size=(150, 2))
    edges = set(map(frozenset, pairs.tolist()))
    expected_roots = brute_force_components(
        range(200), lambda a, b: frozenset((a, b)) in edges
    )
    for _ in range(3):
        forest = UnionFind(np.arange(200))
        for batch in np.array_split(rng.permutation(pairs), 4):
            forest.unite(*batch.T)
        roots = {edge["node"]: edge["other"] for edge in forest.links().to_pylist()}
        assert roots == {
            node: root for node, root in expected_roots.items() if node != root
        }
