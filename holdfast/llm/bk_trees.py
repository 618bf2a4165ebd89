"""Burkhard-Keller trees (BK-trees) over 64-bit fingerprints, stored as a forest in flat arrays.

A node's children are keyed by their Hamming distance to it, and all nodes in a child's subtree share that distance.
By the triangle inequality, a query at distance d from a node only needs to follow edges d - radius to d + radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from holdfast.llm.batches import slice_by_size, lengths_to_offsets, concat_ranges

# A node's edges are stored as a bitmask of distances 1 to 64. Entry d masks all distances up to and including d.
_EDGE_MASKS_BY_DISTANCE = np.array(
    [(1 << distance) - 1 for distance in range(65)], np.uint64
)
_MAX_PENDING_VISITS = 1 << 20


def _hamming(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int16)


def build_trees(
    fingerprints: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build one tree per contiguous group of distinct fingerprints, rooted at the group's first fingerprint.

    Returns each node's parent index, relative to its tree, and its distance to that parent (0 for a root).
    """
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    distances = np.zeros(len(roots), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(roots)))
    while pending.size:
        distances[pending] = _hamming(
            fingerprints[pending], fingerprints[parents[pending]]
        )
        _, first, edge = np.unique(
            parents[pending] * 65 + distances[pending],
            return_index=True,
            return_inverse=True,
        )
        edge_children = pending[first][edge]
        has_collision = edge_children != pending
        pending = pending[has_collision]
        parents[pending] = edge_children[has_collision]
    return (parents - roots).astype(np.int32), distances


class BKForest:
    """A searchable index over the trees returned by `build_trees`."""

    def __init__(
        self,
        fingerprints: np.ndarray,
        parents: np.ndarray,
        distances: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._fingerprints = fingerprints
        self._sizes = sizes
        self._roots = lengths_to_offsets(sizes)[:-1]
        children = np.flatnonzero(distances)
        parent_indices = (parents + np.repeat(self._roots, sizes))[children]
        self._children = children[np.lexsort((distances[children], parent_indices))]
        self._first_child = lengths_to_offsets(
            np.bincount(parent_indices, minlength=len(fingerprints))
        )
        self._edges = np.zeros(len(fingerprints), np.uint64)
        np.bitwise_or.at(
            self._edges,
            parent_indices,
            np.uint64(1) << (distances[children] - 1).astype(np.uint64),
        )

    def search(
        self, queries: np.ndarray, trees: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Search each query's tree, yielding the query and node indices of matches within `radius` at each level."""
        for batch in slice_by_size(self._sizes[trees], _MAX_PENDING_VISITS):
            query_idx = np.arange(batch.start, batch.stop)
            node_idx = self._roots[trees[batch]]
            while query_idx.size:
                distance = _hamming(queries[query_idx], self._fingerprints[node_idx])
                is_match = distance <= radius
                yield query_idx[is_match], node_idx[is_match]
                non_leaf = np.flatnonzero(self._edges[node_idx])
                query_idx = query_idx[non_leaf]
                node_idx = node_idx[non_leaf]
                distance = distance[non_leaf]
                starts = self._children_beyond(node_idx, distance - radius - 1)
                counts = self._children_beyond(node_idx, distance + radius) - starts
                query_idx = np.repeat(query_idx, counts)
                node_idx = self._children[concat_ranges(starts, counts)]

    def _children_beyond(self, nodes: np.ndarray, distances: np.ndarray) -> np.ndarray:
        """Return the offset of each node's first child whose edge distance exceeds the given distance."""
        return self._first_child[nodes] + np.bitwise_count(
            self._edges[nodes] & _EDGE_MASKS_BY_DISTANCE[distances.clip(0, 64)]
        )
