"""A ball tree over one shard of integer vectors, for exact inner-product search (Ram and Gray, 2012)."""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 128

# Sentinel score and id for unfilled result slots.
NO_SCORE = np.iinfo(np.int64).min + 1
NO_ID = np.iinfo(np.int64).max

# Relative padding added to the upper bounds, far larger than any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9
_EXACT_FLOAT_LIMIT = 2**52
_CLUSTERING_STEPS = 6
# Each child gets at least this fraction of its parent's points, which bounds the tree depth.
_MIN_CHILD_FRACTION = 0.02


@dataclass(frozen=True)
class BallTree:
    """Points in tree order and their bounding balls, with the root as node 0.

    A point's inner product with a query is at most that of its ball's centre, plus the ball's
    radius times the query's norm.

    Attributes:
        spans: The index range of each node's points.
        children: The index of each node's left child, or 0 for a leaf. The right child is at the next index.
    """

    ids: np.ndarray
    points: np.ndarray
    spans: list[slice]
    children: list[int]
    centres: np.ndarray
    radii: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> BallTree:
        """Build the tree by repeatedly splitting the points into two clusters."""
        order = np.argsort(ids, kind="stable")
        spans = [slice(0, len(ids))]
        children, centres, radii = [], [], []
        for span in spans:
            node_points = points[order[span]].astype(float)
            centres.append(node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - centres[-1], axis=1)
            radii.append(
                distances.max()
                + _ROUNDING_TOLERANCE * (distances.max() + np.linalg.norm(centres[-1]))
            )
            children.append(len(spans) if len(node_points) > LEAF_SIZE else 0)
            if children[-1]:
                right_mask = _split_two_means(
                    node_points, node_points[distances.argmax()]
                )
                order[span] = order[span][np.argsort(right_mask, kind="stable")]
                middle = span.stop - np.count_nonzero(right_mask)
                spans += [slice(span.start, middle), slice(middle, span.stop)]
        return cls(
            ids[order],
            points[order],
            spans,
            children,
            np.array(centres),
            np.array(radii),
        )

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` ids and scores, excluding its own id and scores below its minimum.

        All queries share one best-first traversal. The node whose upper bound most exceeds a query's
        current k-th score is visited next, and only by the queries whose results it could still improve.
        """
        ids = np.full((len(queries), k), NO_ID)
        scores = np.full((len(queries), k), NO_SCORE)
        min_scores, float_queries = min_scores.copy(), queries.astype(float)
        norms = np.linalg.norm(float_queries, axis=1)
        float_is_exact = (
            norms.max() * (np.linalg.norm(self.centres[0]) + self.radii[0])
            < _EXACT_FLOAT_LIMIT
        )
        exact_queries = float_queries if float_is_exact else queries

        def make_heap_entry(node: int, active: np.ndarray) -> tuple:
            bounds = (
                float_queries[active] @ self.centres[node]
                + norms[active] * self.radii[node]
            )
            return (
                -(bounds - np.maximum(min_scores[active], 0)).max(),
                node,
                active,
                bounds,
            )

        heap = [make_heap_entry(0, np.arange(len(queries)))]
        while heap:
            _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= min_scores[active]]
            if not len(active):
                continue
            if child := self.children[node]:
                heapq.heappush(heap, make_heap_entry(child, active))
                heapq.heappush(heap, make_heap_entry(child + 1, active))
                continue
            leaf = self.spans[node]
            leaf_scores = (exact_queries[active] @ self.points[leaf].T).astype(np.int64)
            is_candidate = (leaf_scores >= min_scores[active, None]) & (
                query_ids[active, None] != self.ids[leaf]
            )
            has_candidate = is_candidate.any(axis=1)
            active, leaf_scores, is_candidate = (
                active[has_candidate],
                leaf_scores[has_candidate],
                is_candidate[has_candidate],
            )
            all_ids = np.hstack(
                [ids[active], np.where(is_candidate, self.ids[leaf], NO_ID)]
            )
            all_scores = np.hstack(
                [scores[active], np.where(is_candidate, leaf_scores, NO_SCORE)]
            )
            best = np.lexsort((all_ids, -all_scores))[:, :k]
            ids[active], scores[active] = np.take_along_axis(
                all_ids, best, 1
            ), np.take_along_axis(all_scores, best, 1)
            min_scores[active] = np.maximum(min_scores[active], scores[active, -1])
        return ids, scores


def _split_two_means(points: np.ndarray, outlier: np.ndarray) -> np.ndarray:
    """Return the right child's mask, using 2-means seeded with two distant points. Falls back to an even split."""
    right_mask = np.arange(len(points)) >= len(points) // 2
    centroids = outlier, points[np.linalg.norm(points - outlier, axis=1).argmax()]
    for _ in range(_CLUSTERING_STEPS):
        nearer_right = (points - (centroids[0] + centroids[1]) / 2) @ (
            centroids[1] - centroids[0]
        ) > 0
        if not _MIN_CHILD_FRACTION < nearer_right.mean() < 1 - _MIN_CHILD_FRACTION:
            break
        right_mask = nearer_right
        centroids = (
            points[~nearer_right].mean(axis=0),
            points[nearer_right].mean(axis=0),
        )
    return right_mask
