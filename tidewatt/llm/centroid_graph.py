"""Balanced clustering of a sample and graph-based approximate nearest-centroid search."""

from dataclasses import dataclass

import numpy as np

from tidewatt.llm.arrays import rank_in_run, run_bounds
from tidewatt.llm.vectors import chord_distance, normalize_rows

# Caps the size of the visited table, which limits the number of query vectors per batch.
_MAX_VISITED_CELLS = 200_000
_PAIRS_PER_BATCH = 4096


def fit_balanced_centroids(
    points: np.ndarray, num_clusters: int, num_iterations: int = 6
) -> np.ndarray:
    """Return the normalised centroids of ``num_clusters`` equal-sized clusters of unit vectors.

    Uses bisecting k-means, splitting where the cluster sizes balance rather than at the midpoint.
    """
    if num_clusters == 1:
        return normalize_rows(points.mean(axis=0, keepdims=True))
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = points[np.argmin(points @ points[0])] - points[0]
    for _ in range(num_iterations):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    halves = (left, num_clusters // 2), (right, num_clusters - num_clusters // 2)
    return np.concatenate(
        [fit_balanced_centroids(*half, num_iterations) for half in halves]
    )


@dataclass(frozen=True)
class CentroidGraph:
    """Graph linking each centroid to its nearest neighbours and to those at index offsets 1, 2, 4, ...

    The power-of-two skip edges keep the graph connected and provide long-range links for the search.
    """

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        num_centroids, degree = len(centroids), min(degree, len(centroids) - 1)
        blocks = np.array_split(centroids, num_centroids // 256 + 1)
        knn_edges = [
            np.argpartition(-block @ centroids.T, degree, axis=1)[
                :, : degree + 1
            ].copy()
            for block in blocks
        ]
        skip_edges = (
            np.arange(num_centroids)[:, None]
            + 2 ** np.arange(num_centroids.bit_length())
        ) % num_centroids
        return cls(centroids, np.hstack([np.concatenate(knn_edges), skip_edges]))

    def search(
        self, points: np.ndarray, beam: int, max_distance_ratio: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, centroid indices and distances, sorted by point and then distance.

        For each point, the beam search keeps the ``beam`` nearest centroids found, plus any found
        within ``max_distance_ratio`` times the smallest distance. It expands those candidates until
        no new ones are found.
        """
        batch_size = max(1, _MAX_VISITED_CELLS // len(self.centroids))
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(points), batch_size):
            point_idx, centroid_idx, distances = self._search_block(
                points[start : start + batch_size], beam, max_distance_ratio
            )
            results.append((start + point_idx, centroid_idx, distances))
        return tuple(np.concatenate(column) for column in zip(*results))

    def _search_block(self, points: np.ndarray, beam: int, max_distance_ratio: float):
        num_centroids = len(self.centroids)
        visited = np.full(len(points) * num_centroids, -1)
        entry_nodes = np.arange(0, num_centroids, max(1, num_centroids // beam))
        frontier = (
            np.arange(len(points))[:, None] * num_centroids + entry_nodes
        ).ravel()
        visited[frontier] = 0
        pairs = np.empty(0, np.int64)
        distances = np.empty(0)
        while len(frontier):
            num_expanded = len(pairs)
            pairs = np.concatenate([pairs, frontier])
            distances = np.concatenate(
                [
                    distances,
                    self._distances(points, *np.divmod(frontier, num_centroids)),
                ]
            )
            order = np.lexsort((distances, pairs // num_centroids))
            point_idx = pairs[order] // num_centroids
            min_distances = np.maximum(
                distances[order[run_bounds(point_idx)[:-1]]], 1e-12
            )
            order = order[
                (rank_in_run(point_idx) < beam)
                | (distances[order] <= max_distance_ratio * min_distances[point_idx])
            ]
            point_idx, centroid_idx = np.divmod(
                pairs[order[order >= num_expanded]], num_centroids
            )
            pairs, distances = pairs[order], distances[order]
            frontier = (
                point_idx[:, None] * num_centroids + self.edges[centroid_idx]
            ).ravel()
            frontier = frontier[visited[frontier] < 0]
            # Deduplicate pairs reached by multiple edges: keep the one whose index ends up in visited.
            visited[frontier] = np.arange(len(frontier))
            frontier = frontier[visited[frontier] == np.arange(len(frontier))]
        return *np.divmod(pairs, num_centroids), distances

    def _distances(
        self, points: np.ndarray, point_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        batches = (
            slice(start, start + _PAIRS_PER_BATCH)
            for start in range(0, len(point_idx), _PAIRS_PER_BATCH)
        )
        cosines = [
            np.einsum(
                "ij,ij->i",
                points[point_idx[batch]],
                self.centroids[centroid_idx[batch]],
            )
            for batch in batches
        ]
        return chord_distance(np.concatenate(cosines))
