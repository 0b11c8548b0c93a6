"""In-memory components of the vector index: balanced centroids and a graph for nearest-centroid search.

All vectors are L2-normalised. Distances are squared Euclidean, which equals ``2 - 2 * cosine``.
"""

import math
from dataclasses import dataclass

import numpy as np

from roadledger.llm.arrays import positions_in_runs, run_start_mask

_SPLIT_STEPS = 8
_NUM_NEAR_NEIGHBOURS = 24
_ROWS_PER_BATCH = 256
_PAIRS_PER_BATCH = 1 << 13
# Differences between float32 distances below this threshold are rounding noise.
_MIN_DISTANCE = 1e-6

# Parallel arrays of point indices, centroid ids and distances, sorted by point and then by distance.
_SearchResult = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Compute the centroids of ``k`` equal-sized clusters using balanced bisecting k-means."""
    if k == 1:
        centroid = points.sum(axis=0, keepdims=True)
        return centroid / np.linalg.norm(centroid) if centroid.any() else points[:1]
    split_index = len(points) * (k // 2) // k
    direction = points[0] - points[np.argmin(points @ points[0])]
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(points @ direction, kind="stable")
        left = points[order[:split_index]]
        right = points[order[split_index:]]
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.concatenate(
        [
            fit_balanced_centroids(left, k // 2),
            fit_balanced_centroids(right, k - k // 2),
        ]
    )


@dataclass(frozen=True)
class CentroidGraph:
    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build a nearest-neighbour graph, adding skip links at index offsets 1, 2, 4, ... to keep it connected."""
        n_centroids = len(centroids)
        degree = min(_NUM_NEAR_NEIGHBOURS, len(centroids))
        batches = (
            centroids[start : start + _ROWS_PER_BATCH]
            for start in range(0, n_centroids, _ROWS_PER_BATCH)
        )
        knn_links = [
            np.argpartition(-batch @ centroids.T, degree - 1, axis=1)[:, :degree].copy()
            for batch in batches
        ]
        skip_links = (
            np.arange(n_centroids)[:, None] + 2 ** np.arange(n_centroids.bit_length())
        ) % n_centroids
        return cls(
            centroids,
            np.hstack([np.concatenate(knn_links), skip_links]).astype(np.int32),
        )

    def search(
        self, points: np.ndarray, beam: int, ratio: float = 1.0, anchor_rank: int = 1
    ) -> _SearchResult:
        """Find the approximate nearest centroids for each point.

        Return the ``beam`` nearest found, plus any within ``ratio`` times the distance of the ``anchor_rank``-th.
        """
        results = []
        for start in range(0, len(points), _ROWS_PER_BATCH):
            batch = points[start : start + _ROWS_PER_BATCH].astype(np.float32)
            rows, nodes, distances = self._walk(
                batch, beam, ratio, min(anchor_rank, beam, len(self.centroids))
            )
            results.append((rows + start, nodes, distances))
        return tuple(map(np.concatenate, zip(*results)))

    def assign(
        self, points: np.ndarray, beam: int, replicas: int, ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign each point to its nearest centroid, and points near a boundary to up to ``replicas`` in total.

        Additional centroids must be within ``ratio`` times the minimum distance. A candidate is pruned if it is closer
        to an already selected centroid than to the point, since a query would probe both together.
        """
        rows, nodes, distances = self.search(points, beam)
        beam_width = min(beam, len(self.centroids))
        in_beam = positions_in_runs(rows) < beam_width
        nodes = nodes[in_beam].reshape(-1, beam_width)
        distances = distances[in_beam].reshape(-1, beam_width)
        candidates = self.centroids[nodes]
        is_redundant = (
            2 - 2 * candidates @ candidates.transpose(0, 2, 1) < distances[:, :, None]
        )
        selected = np.zeros_like(nodes, bool)
        for rank in range(beam_width):
            is_eligible = (distances[:, rank] <= ratio * distances[:, 0]) & (
                selected.sum(axis=1) < replicas
            )
            selected[:, rank] = is_eligible & ~(is_redundant[:, rank] & selected).any(
                axis=1
            )
        return np.nonzero(selected)[0], nodes[selected]

    def _walk(
        self, points: np.ndarray, beam: int, ratio: float, anchor_rank: int
    ) -> _SearchResult:
        """Run a vectorised beam search for all points, expanding neighbours until no new candidate is selected."""
        n_centroids = len(self.centroids)
        entry_nodes = np.unique(
            np.linspace(0, n_centroids - 1, max(math.isqrt(n_centroids), beam))
            .round()
            .astype(np.int64)
        )
        frontier = (np.arange(len(points))[:, None] * n_centroids + entry_nodes).ravel()
        visited = np.zeros(len(points) * n_centroids, bool)
        selected, distances = frontier[:0], np.empty(0)
        while len(frontier):
            visited[frontier] = True
            candidates = np.concatenate([selected, frontier])
            distances = np.concatenate([distances, self._distances(points, frontier)])
            # Distances are at most 4, so this composite key sorts by point and then by distance.
            order = np.argsort(8.0 * (candidates // n_centroids) + distances)
            ranks = positions_in_runs(candidates[order] // n_centroids)
            max_distances = (
                ratio
                * distances[order[np.arange(len(order)) - ranks + anchor_rank - 1]]
            )
            order = order[(ranks < beam) | (distances[order] <= max_distances)]
            rows, nodes = np.divmod(
                candidates[order[order >= len(selected)]], n_centroids
            )
            selected = candidates[order]
            distances = distances[order]
            frontier = (rows[:, None] * n_centroids + self.links[nodes]).ravel()
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[run_start_mask(frontier)]
        return *np.divmod(selected, n_centroids), distances

    def _distances(self, points: np.ndarray, pair_ids: np.ndarray) -> np.ndarray:
        batches = np.array_split(pair_ids, len(pair_ids) // _PAIRS_PER_BATCH + 1)
        pairs = (np.divmod(batch, len(self.centroids)) for batch in batches)
        cosines = np.concatenate(
            [
                np.einsum("ij,ij->i", points[rows], self.centroids[nodes])
                for rows, nodes in pairs
            ]
        )
        return np.maximum(2 - 2 * cosines, _MIN_DISTANCE)
