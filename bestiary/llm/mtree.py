"""An M-tree (Ciaccia, Patella and Zezula, 1997) for maximum inner product search over one shard of integer vectors.

The inner product is not a metric, so each vector is augmented with one coordinate that raises its norm to
the maximum norm, and queries are augmented with 0. This reduces the problem to nearest neighbour search.
Pruning bounds are floats with a small tolerance; scores are exact integers.
"""

from collections import deque
from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np

_RELATIVE_TOLERANCE = 1e-6
_NO_SCORE = np.iinfo(np.int64).min + 1
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class Page:
    """An M-tree node. `targets` holds vector ids in a leaf and child page numbers in an internal node.

    For each entry, `lifts` holds the augmented coordinate, `radii` the covering radius of its subtree, and
    `parent_distances` the distance to this page's routing vector.
    """

    is_leaf: bool
    targets: np.ndarray
    vectors: np.ndarray
    lifts: np.ndarray
    radii: np.ndarray
    parent_distances: np.ndarray


def build(ids: np.ndarray, vectors: np.ndarray, capacity: int) -> list[Page]:
    """Bulk-load a tree top-down with at most `capacity` entries per page and return its pages, root first."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    pages = []
    queue = deque([(np.arange(len(ids)), None)])
    while queue:
        rows, routing_row = queue.popleft()
        is_leaf = len(rows) <= capacity
        if is_leaf:
            entries, targets, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            fan_out = min(ceil(2 * len(rows) / capacity), capacity)
            clusters = [
                rows[members] for members in _cluster_points(points[rows], fan_out)
            ]
            entries = np.array(
                [cluster[_nearest_to_centroid(points[cluster])] for cluster in clusters]
            )
            radii = np.array(
                [
                    _distances(points[cluster], points[entry]).max()
                    for cluster, entry in zip(clusters, entries)
                ]
            )
            targets = len(pages) + len(queue) + 1 + np.arange(len(clusters))
            queue.extend(zip(clusters, entries))
        parent_distances = (
            np.zeros(len(entries))
            if routing_row is None
            else _distances(points[entries], points[routing_row])
        )
        pages.append(
            Page(
                is_leaf,
                targets,
                vectors[entries],
                points[entries, -1],
                radii,
                parent_distances,
            )
        )
    return pages


class BestFirstSearch:
    """Best-first search of one tree for a batch of queries, excluding vectors that have the query's own id.

    Each query has its own priority queue of pages, ordered by their distance lower bound. Queries pop their
    best pages in lockstep, doubling the number each round, so queries that visit the same page share one
    matrix multiplication. `computed` counts the inner products evaluated.
    """

    def __init__(
        self, pages: Sequence[Page], query_ids: np.ndarray, queries: np.ndarray, k: int
    ):
        self.pages = pages
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.computed = 0
        self._floats = queries.astype(float)
        max_squared_norm = (
            np.square(pages[0].vectors[0], dtype=float).sum() + pages[0].lifts[0] ** 2
        )
        self._squares = np.square(self._floats).sum(axis=1) + max_squared_norm
        self._scores = np.full((len(queries), k), _NO_SCORE)
        self._ids = np.full((len(queries), k), _NO_ID)
        self._queued = np.full((len(queries), len(pages)), np.inf)
        self._queued[:, 0] = 0
        self._router_distances = np.zeros_like(self._queued)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query ids, vector ids, scores) for each query's top `k` results, breaking ties by smaller id."""
        pages_per_round = 1
        while True:
            search_radii = self._distances(np.s_[:], self._scores[:, -1:].astype(float))
            search_radii += _RELATIVE_TOLERANCE * np.sqrt(self._squares)[:, None]
            search_radii[self._scores[:, -1] == _NO_SCORE] = np.inf
            self._queued[self._queued > search_radii] = np.inf
            best_pages = np.argpartition(self._queued, pages_per_round - 1, axis=1)[
                :, :pages_per_round
            ]
            to_visit = np.zeros(self._queued.shape, bool)
            np.put_along_axis(to_visit, best_pages, True, axis=1)
            to_visit &= np.isfinite(self._queued)
            if not to_visit.any():
                rows, ranks = np.nonzero(self._scores != _NO_SCORE)
                return (
                    self.query_ids[rows],
                    self._ids[rows, ranks],
                    self._scores[rows, ranks],
                )
            self._queued[to_visit] = np.inf
            for page_no in np.flatnonzero(to_visit.any(axis=0)):
                self._open(page_no, np.flatnonzero(to_visit[:, page_no]), search_radii)
            pages_per_round = min(2 * pages_per_round, len(self.pages))

    def _open(self, page_no: int, rows: np.ndarray, search_radii: np.ndarray) -> None:
        page = self.pages[page_no]
        # Prune entries using stored distances and the triangle inequality before computing any inner products.
        lower_bounds = np.abs(
            self._router_distances[rows, page_no, None] - page.parent_distances
        )
        is_candidate = lower_bounds <= search_radii[rows] + page.radii
        rows = rows[is_candidate.any(axis=1)]
        entries = np.flatnonzero(is_candidate.any(axis=0))
        self.computed += len(rows) * len(entries)
        vectors = page.vectors[entries]
        targets = page.targets[entries]
        products = self._floats[rows] @ vectors.T.astype(float)
        if page.is_leaf:
            is_self_match = self.query_ids[rows, None] == targets
            products[is_self_match] = 0
            self._offer(
                rows, targets, self._exact(products, rows, vectors), ~is_self_match
            )
        else:
            distances = self._distances(rows, products)
            self._router_distances[rows[:, None], targets] = distances
            self._queued[rows[:, None], targets] = distances - page.radii[entries]

    def _exact(
        self, products: np.ndarray, rows: np.ndarray, vectors: np.ndarray
    ) -> np.ndarray:
        if self._squares[rows].max(initial=0) < 2**53:
            return products.astype(np.int64)
        if np.abs(products).max(initial=0) >= 2**63:
            raise OverflowError(
                "An inner product doesn't fit in 64 bits; quantize with a smaller scale."
            )
        return self.queries[rows] @ vectors.T

    def _offer(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        worst_score = self._scores[rows, -1:]
        worst_id = self._ids[rows, -1:]
        is_better = (scores > worst_score) | (
            (scores == worst_score) & (ids < worst_id)
        )
        row_indices, entries = np.nonzero(is_better & is_eligible)
        updated_rows, counts = np.unique(rows[row_indices], return_counts=True)
        query_rows = np.concatenate(
            [np.repeat(updated_rows, self.k), rows[row_indices]]
        )
        all_scores = np.concatenate(
            [self._scores[updated_rows].ravel(), scores[row_indices, entries]]
        )
        all_ids = np.concatenate([self._ids[updated_rows].ravel(), ids[entries]])
        group_starts = np.cumsum(counts + self.k) - counts - self.k
        top_indices = np.lexsort((all_ids, -all_scores, query_rows))[
            group_starts[:, None] + np.arange(self.k)
        ]
        self._scores[updated_rows], self._ids[updated_rows] = (
            all_scores[top_indices],
            all_ids[top_indices],
        )

    def _distances(self, rows: np.ndarray | slice, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[rows, None] - 2 * products, 0))


def _distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - origin, axis=1)


def _nearest_to_centroid(points: np.ndarray) -> int:
    return _distances(points, points.mean(axis=0)).argmin()


def _cluster_points(points: np.ndarray, max_clusters: int) -> list[np.ndarray]:
    """Return each cluster's row indices after a few k-means iterations. Split evenly if only one cluster results."""
    centroids = points[np.linspace(0, len(points) - 1, max_clusters).astype(int)]
    for _ in range(3):
        labels = (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        clusters = [np.flatnonzero(labels == label) for label in np.unique(labels)]
        centroids = np.array([points[cluster].mean(axis=0) for cluster in clusters])
    return clusters if len(clusters) > 1 else np.array_split(clusters[0], max_clusters)
