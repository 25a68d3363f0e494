"""A hierarchical k-means tree, fitted on a bounded sample, with best-bin-first search.

See Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data" (2014).
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np

_ITERATIONS, _MAX_DEPTH = 10, 16


@dataclass
class KMeansTree:
    """A leaf, or an internal node that partitions vectors by their nearest centroid in ``centres``.

    Leaves are numbered depth first, so leaves with nearby ids tend to be close in vector space.
    """

    leaves: range
    centres: np.ndarray | None = None
    children: list[KMeansTree] = field(default_factory=list)

    @classmethod
    def fit(
        cls, sample: np.ndarray, branching: int, leaf_size: float, seed: int
    ) -> KMeansTree:
        """Recursively cluster a sample into leaves of at most ``leaf_size`` distinct vectors."""
        rng = np.random.default_rng(seed)

        def build_subtree(
            vectors: np.ndarray, first_leaf: int, depth: int
        ) -> KMeansTree:
            if len(vectors) <= leaf_size or depth == _MAX_DEPTH:
                return cls(range(first_leaf, first_leaf + 1))
            n_clusters = min(branching, int(np.ceil(len(vectors) / leaf_size)))
            centroids = _fit_centroids(
                vectors, rng.choice(vectors, n_clusters, replace=False)
            )
            labels = nearest_centroids(vectors, centroids)
            children = []
            next_leaf = first_leaf
            for label in range(len(centroids)):
                children.append(
                    build_subtree(vectors[labels == label], next_leaf, depth + 1)
                )
                next_leaf = children[-1].leaves.stop
            return cls(range(first_leaf, next_leaf), centroids, children)

        return build_subtree(np.unique(sample, axis=0), 0, 0)

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's leaf id, following the nearest centroid at every level."""
        leaf_ids = np.full(len(vectors), self.leaves.start, np.int32)
        if self.children:
            labels = nearest_centroids(vectors, self.centres)
            for label in np.unique(labels):
                leaf_ids[labels == label] = self.children[label].assign(
                    vectors[labels == label]
                )
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order.

        Each descent follows the nearest centroids and pushes the unexplored branches onto a
        priority queue. The next descent starts from the queued branch with the nearest centroid.
        """
        queue = [(0.0, 0, self)]
        while queue:
            *_, node = heapq.heappop(queue)
            while node.children:
                distances = np.square(node.centres - query).sum(axis=1).tolist()
                first_leaves = (child.leaves.start for child in node.children)
                (*_, node), *unexplored = sorted(
                    zip(distances, first_leaves, node.children)
                )
                for branch in unexplored:
                    heapq.heappush(queue, branch)
            yield node.leaves.start


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (np.square(centroids).sum(axis=1) - 2 * vectors @ centroids.T).argmin(axis=1)


def _fit_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    for _ in range(_ITERATIONS):
        labels = nearest_centroids(vectors, centroids)
        centroids = np.array(
            [vectors[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
    return centroids
