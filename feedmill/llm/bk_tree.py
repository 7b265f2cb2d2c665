"""BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973), stored as arrays that fit in a table row.

A tree is a list of distinct fingerprints, root first, plus the parent index of each node. Each edge is labeled
with the Hamming distance between parent and child, and no two children of a node share a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from feedmill.llm.arrays import get_parent_indices, ranges

BITS = 64


def build_parent_indices(fingerprints: list[int]) -> list[int]:
    """Insert unsigned fingerprints in order and return each node's parent index. The root is its own parent."""
    children: dict[tuple[int, int], int] = {}
    parents = [0] * len(fingerprints)
    for node, fingerprint in enumerate(fingerprints[1:], 1):
        current = 0
        while current != node:
            parents[node] = current
            current = children.setdefault(
                (current, (fingerprint ^ fingerprints[current]).bit_count()), node
            )
    return parents


class BKForest:
    """A collection of BK-trees with vectorized search. Tree t holds the nodes ``offsets[t]:offsets[t + 1]``."""

    def __init__(
        self, fingerprints: np.ndarray, parents: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.fingerprints = fingerprints
        self.roots = offsets[:-1]
        parents = parents + self.roots[get_parent_indices(offsets)]
        edge_keys = parents * (BITS + 1) + np.bitwise_count(
            fingerprints ^ fingerprints[parents]
        )
        self.children = np.argsort(edge_keys)
        self.edges = edge_keys[self.children]

    def search(
        self, queries: np.ndarray, tree_indices: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree breadth-first, yielding ``(queries, matches)`` within ``radius`` for each level.

        Exact matches are excluded. By the triangle inequality, a query at distance d from a node can have matches
        only in the subtrees with edge labels from ``d - radius`` to ``d + radius``.
        """
        nodes = self.roots[tree_indices]
        while len(nodes):
            distances = np.bitwise_count(queries ^ self.fingerprints[nodes]).astype(
                np.int64
            )
            is_match = (distances > 0) & (distances <= radius)
            yield queries[is_match], self.fingerprints[nodes[is_match]]

            starts = np.searchsorted(
                self.edges, nodes * (BITS + 1) + np.maximum(distances - radius, 1)
            )
            stops = np.searchsorted(
                self.edges,
                nodes * (BITS + 1) + np.minimum(distances + radius, BITS),
                "right",
            )
            queries = np.repeat(queries, stops - starts)
            nodes = self.children[ranges(starts, stops - starts)]
