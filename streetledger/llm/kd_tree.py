"""Per-shard KD-tree for maximum inner product search over integer vectors."""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min + 1
LEAF_ROWS = 256

# Doubles represent integers below this limit exactly, and multiply much faster than int64.
_MAX_EXACT_DOUBLE_INT = 2.0**53

# Pad upper bounds by this fraction of the maximum possible score to allow for rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Node:
    """A tree node with its row indices, their tight bounding box and maximum squared norm."""

    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray
    square: float
    children: tuple["_Node", ...]

    def bounds(self, queries: np.ndarray, sq_norms: np.ndarray) -> np.ndarray:
        """Return each query's score upper bound: the tighter of the corner and distance bounds."""
        corner_bound = np.maximum(queries * self.low, queries * self.high).sum(axis=1)
        deltas = queries - np.clip(queries, self.low, self.high)
        max_score = (sq_norms + self.square) / 2
        return (
            np.minimum(corner_bound, max_score - _squared_norms(deltas) / 2)
            + _TOLERANCE * max_score
        )


class KDTree:
    """A KD-tree split at the median of the widest dimension, with up to `leaf_rows` per leaf."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS
    ):
        self._ids = ids
        self._points = vectors.astype(np.float64)
        self._leaf_rows = leaf_rows
        self._root = self._build(np.arange(len(ids)))
        self.scored_pairs = 0

    def search(
        self, ids: np.ndarray, vectors: np.ndarray, k: int, min_scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the scores and ids of each query's top `k` rows that meet its minimum score.

        Results are sorted by descending score, then ascending id. They exclude the query's own id
        and are padded with NO_SCORE. All queries share one best-first traversal. A query prunes
        nodes whose upper bound is below its minimum score, which rises to its k-th best so far.
        """
        queries = vectors.astype(np.float64)
        min_scores = min_scores.copy()
        sq_norms = _squared_norms(queries)
        top_scores = np.full((len(ids), k), NO_SCORE)
        top_ids = np.zeros((len(ids), k), np.int64)
        frontier, tiebreaker = [], count()

        def push_node(node: _Node, query_idx: np.ndarray) -> None:
            bounds = node.bounds(queries[query_idx], sq_norms[query_idx])
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, query_idx, bounds)
            )

        push_node(self._root, np.arange(len(ids)))
        while frontier:
            *_, node, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[bounds >= min_scores[query_idx]]
            if not len(query_idx):
                continue
            for child in node.children:
                push_node(child, query_idx)
            if not node.children:
                scores = self._scores(node, queries[query_idx])
                row_ids = self._ids[node.rows]
                scores[
                    (scores < min_scores[query_idx, None])
                    | (row_ids == ids[query_idx, None])
                ] = NO_SCORE
                has_candidates = (scores > NO_SCORE).any(axis=1)
                query_idx = query_idx[has_candidates]
                scores = np.hstack([top_scores[query_idx], scores[has_candidates]])
                row_ids = np.hstack(
                    [top_ids[query_idx], np.tile(row_ids, (len(query_idx), 1))]
                )
                top_k = np.lexsort((row_ids, -scores))[:, :k]
                top_scores[query_idx] = np.take_along_axis(scores, top_k, 1)
                top_ids[query_idx] = np.take_along_axis(row_ids, top_k, 1)
                min_scores[query_idx] = np.maximum(
                    min_scores[query_idx], top_scores[query_idx, -1]
                )
        return top_scores, top_ids

    def _build(self, rows: np.ndarray) -> _Node:
        points = self._points[rows]
        low, high = points.min(axis=0), points.max(axis=0)
        children = ()
        if len(rows) > self._leaf_rows:
            middle = len(rows) // 2
            order = np.argpartition(points[:, np.argmax(high - low)], middle)
            children = (
                self._build(rows[order[:middle]]),
                self._build(rows[order[middle:]]),
            )
        return _Node(rows, low, high, _squared_norms(points).max(), children)

    def _scores(self, leaf: _Node, queries: np.ndarray) -> np.ndarray:
        points = self._points[leaf.rows]
        self.scored_pairs += len(queries) * len(points)
        if _squared_norms(queries).max() + leaf.square < _MAX_EXACT_DOUBLE_INT:
            return (queries @ points.T).astype(np.int64)
        return queries.astype(np.int64) @ points.astype(np.int64).T


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
