"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, VISAPP 2009)."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np

_ITERATIONS = 12


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances, one row per point. The matrix product is fast but imprecise at large norms."""
    return (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * (points @ others.T)
    )


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with root node 0, where nearby node ids belong to the same branch. Leaves have no children."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> "KMeansTree":
        """Split nodes with k-means until each leaf has at most ``leaf_size`` points or only identical points."""
        rng = np.random.default_rng(0)
        centres = [sample.mean(axis=0)]
        children = [range(0)]
        stack = [(0, sample)]
        while stack:
            node, points = stack.pop()
            clusters = _k_means(
                points, min(branching, math.ceil(len(points) / leaf_size)), rng
            )
            if len(clusters) > 1:
                children[node] = range(len(centres), len(centres) + len(clusters))
                centres += [cluster.mean(axis=0) for cluster in clusters]
                children += [range(0)] * len(clusters)
                stack += zip(children[node], clusters)
        return cls(np.stack(centres), children)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Assign each point to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(points), np.int32)
        stack = [(0, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            if children := self.children[node]:
                nearest = squared_distances(
                    points[rows], self.centres[children.start : children.stop]
                ).argmin(axis=1)
                stack += [
                    (children[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
            else:
                leaves[rows] = node
        return leaves

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, always expanding the queued node with the nearest centre."""
        heap = [(0.0, 0)]
        while heap:
            _, node = heappop(heap)
            if children := self.children[node]:
                distances = np.square(
                    self.centres[children.start : children.stop] - query
                ).sum(axis=1)
                for entry in zip(distances.tolist(), children):
                    heappush(heap, entry)
            else:
                yield node


def _k_means(
    points: np.ndarray, max_clusters: int, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return up to ``max_clusters`` non-empty clusters, using Lloyd's algorithm with k-means++ initialisation."""
    centres = [points[rng.integers(len(points))]]
    distances = np.square(points - centres[0]).sum(axis=1)
    while len(centres) < max_clusters and 0 < distances.sum() < np.inf:
        centres.append(points[rng.choice(len(points), p=distances / distances.sum())])
        distances = np.minimum(distances, np.square(points - centres[-1]).sum(axis=1))
    clusters = [points]
    for _ in range(_ITERATIONS if len(centres) > 1 else 0):
        nearest = squared_distances(points, np.stack(centres)).argmin(axis=1)
        clusters = [points[nearest == cluster_id] for cluster_id in np.unique(nearest)]
        centres = [cluster.mean(axis=0) for cluster in clusters]
    return clusters
