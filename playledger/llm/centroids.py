"""The in-memory part of the vector index: balanced centroids and a nearest-neighbor graph."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from playledger.llm.words import RaggedArray, sizes_to_offsets

_SPLIT_ITERATIONS = 8
_GRAPH_NEIGHBORS = 12
_ENTRY_POINTS = 8
# Centroids are colocated if their squared distance is at most this fraction of the squared
# point-to-centroid distance.
_COLOCATION_TOLERANCE = 0.05
_MAX_MATRIX_CELLS = 2_000_000


def fit_balanced_centroids(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Return the centroids of ``n_clusters`` equal-sized clusters.

    Uses bisecting k-means, splitting at a quantile to keep the clusters balanced. Sibling clusters
    are adjacent in the result.
    """
    if n_clusters == 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (n_clusters // 2) // n_clusters
    direction = points[-1] - points[0]
    for _ in range(_SPLIT_ITERATIONS):
        order = np.argsort(points @ direction, kind="stable")
        low = points[order[:split_index]]
        high = points[order[split_index:]]
        direction = high.mean(axis=0) - low.mean(axis=0)
    halves = fit_balanced_centroids(low, n_clusters // 2), fit_balanced_centroids(
        high, n_clusters - n_clusters // 2
    )
    return np.concatenate(halves)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centroids**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def iter_row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Yield row slices that limit the size of each chunk of a matrix with ``n_columns`` columns."""
    chunk_size = max(1, _MAX_MATRIX_CELLS // max(n_columns, 1))
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position in its group. ``group_ids`` must be sorted."""
    return np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)


def _paired_squared_distances(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Return row-wise squared distances between ``left[left_indices]`` and ``right[right_indices]``."""
    distances = np.empty(len(left_indices), left.dtype)
    for chunk in iter_row_chunks(len(left_indices), 16 * left.shape[1]):
        diffs = left[left_indices[chunk]] - right[right_indices[chunk]]
        distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
    return distances


class CentroidGraph:
    """An undirected k-nearest-neighbor graph over centroids.

    Each centroid is also linked to the next one, which guarantees that the graph is connected.
    """

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        n_centroids = len(centroids)
        degree = min(_GRAPH_NEIGHBORS + 1, n_centroids)
        neighbors = [
            squared_distances(centroids[chunk], centroids).argpartition(degree - 1)[
                :, :degree
            ]
            for chunk in iter_row_chunks(n_centroids, n_centroids)
        ]
        src = np.arange(n_centroids)[:, None]
        dst = np.hstack([np.concatenate(neighbors), np.roll(src, -1)])
        src, dst = np.divmod(
            np.union1d(src * n_centroids + dst, dst * n_centroids + src), n_centroids
        )
        self._links = RaggedArray(dst, sizes_to_offsets(np.bincount(src)))
        self._entries = np.unique(
            np.linspace(0, n_centroids - 1, _ENTRY_POINTS).astype(int)
        )

    def _walk(
        self, points: np.ndarray, beam: int, ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Run a beam search and return each candidate's point row, centroid and squared distance.

        A point's candidates are its ``beam`` nearest visited centroids, plus any within ``ratio``
        times the smallest squared distance. Each iteration expands the candidates of all points.
        """
        n_centroids = len(self.centroids)
        visited = np.zeros(len(points) * n_centroids, bool)
        beam_distances = np.full((len(points), beam), np.inf, points.dtype)
        frontier = (
            np.arange(len(points))[:, None] * n_centroids + self._entries
        ).ravel()
        candidates = []
        while len(frontier):
            visited[frontier] = True
            rows, nodes = np.divmod(frontier, n_centroids)
            distances = _paired_squared_distances(points, rows, self.centroids, nodes)
            positions = rank_within_groups(rows)
            new_distances = np.full(
                (len(points), positions.max() + 1), np.inf, points.dtype
            )
            new_distances[rows, positions] = distances
            beam_distances = np.sort(
                np.hstack([beam_distances, new_distances]), axis=1
            )[:, :beam]
            cutoffs = np.maximum(beam_distances[:, -1], ratio * beam_distances[:, 0])
            in_range = distances <= cutoffs[rows]
            candidates.append((rows[in_range], nodes[in_range], distances[in_range]))
            neighbors = self._links.take(nodes[in_range])
            frontier = (
                np.repeat(rows[in_range] * n_centroids, neighbors.sizes)
                + neighbors.values
            )
            frontier = np.sort(frontier[~visited[frontier]])
            frontier = frontier[np.diff(frontier, prepend=-1) > 0]
        rows, nodes, distances = map(np.concatenate, zip(*candidates))
        in_range = distances <= cutoffs[rows]
        return rows[in_range], nodes[in_range], distances[in_range]

    def search(
        self, points: np.ndarray, ratio: float, at_least: int, beam: int
    ) -> RaggedArray:
        """Return each point's approximate nearest centroids, nearest first.

        Includes the ``at_least`` nearest, plus any whose squared distance is within ``ratio`` times
        that of the nearest centroid.
        """
        centroid_ids, sizes = [], []
        for chunk in iter_row_chunks(len(points), len(self.centroids)):
            rows, nodes, distances = self._walk(
                points[chunk], max(beam, at_least), ratio
            )
            order = np.lexsort((nodes, distances, rows))
            rows = rows[order]
            nodes = nodes[order]
            distances = distances[order]
            ranks = rank_within_groups(rows)
            min_distances = distances[np.arange(len(rows)) - ranks]
            selected = (ranks < at_least) | (distances <= ratio * min_distances)
            centroid_ids.append(nodes[selected])
            sizes.append(np.bincount(rows[selected]))
        return RaggedArray(
            np.concatenate(centroid_ids), sizes_to_offsets(np.concatenate(sizes))
        )

    def assign(
        self, points: np.ndarray, ratio: float, max_replicas: int
    ) -> RaggedArray:
        """Assign each point to its nearest posting list, replicating boundary points to others.

        A list is skipped if its centroid is colocated with that of a nearer list, since a query
        that probes either one probes both.
        """
        candidates = self.search(points, ratio, at_least=1, beam=2 * max_replicas)
        candidates = candidates.where(
            rank_within_groups(candidates.rows) < max_replicas
        )
        point_distances = _paired_squared_distances(
            points, candidates.rows, self.centroids, candidates.values
        )
        ranks = rank_within_groups(candidates.rows)
        is_distinct = np.ones(len(point_distances), bool)
        for lag in range(1, max_replicas):
            indices = np.flatnonzero(ranks >= lag)
            pair_args = (
                self.centroids,
                candidates.values[indices],
                self.centroids,
                candidates.values[indices - lag],
            )
            is_distinct[indices] &= (
                _paired_squared_distances(*pair_args)
                > _COLOCATION_TOLERANCE * point_distances[indices]
            )
        return candidates.where(is_distinct)

    def border_ratio(
        self, points: np.ndarray, max_replicas: int, extra_replicas: float
    ) -> float:
        """Return the distance ratio that gives an average of ``extra_replicas`` per point."""
        ratios = []
        for chunk in iter_row_chunks(len(points), len(self.centroids)):
            distances = np.sort(squared_distances(points[chunk], self.centroids))[
                :, :max_replicas
            ]
            ratios.append(
                (distances[:, 1:] / np.maximum(distances[:, :1], 1e-12)).ravel()
            )
        smallest_ratios = np.sort(np.concatenate(ratios))[
            : round(extra_replicas * len(points))
        ]
        return float(smallest_ratios.max(initial=1))
