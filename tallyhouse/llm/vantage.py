"""A vantage-point tree for batched nearest-neighbour search by cosine similarity.

Follows Yianilos, "Data Structures and Algorithms for Nearest Neighbor Search in General Metric Spaces" (SODA 1993).
The metric is the Euclidean distance between unit vectors, which decreases as cosine similarity increases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Floating-point error bounds for a cosine computed by matrix product, and for a distance derived from it.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-5
# Number of vector components gathered per batch for exact scoring.
_COMPONENTS_PER_BATCH = 2**20
_SENTINEL_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class VantageTree:
    """Vectors and their ids, stored in arrays as an implicit balanced tree.

    A subtree is a contiguous range of rows, and is a leaf if it has at most ``leaf_size`` rows. Otherwise its first
    row is the vantage point, followed by the near child and then the far child, each with half of the remaining rows.
    The vantage point's row in ``shells`` holds its minimum and maximum distance to the vectors in each child.
    """

    ids: np.ndarray
    vectors: np.ndarray
    shells: np.ndarray
    leaf_size: int

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> VantageTree:
        """Build a tree from finite, non-zero vectors. Each child's farthest row becomes its vantage point."""
        units = _ScaledVectors(vectors).units
        order = np.argsort(ids, kind="stable")
        shells = np.zeros((len(ids), 2, 2))
        stack = [slice(0, len(ids))]
        while stack:
            node = stack.pop()
            if _is_leaf(node, leaf_size):
                continue
            rows = order[node]
            distances = _cosine_to_distance(units[rows[1:]] @ units[rows[0]])
            nearest_first = np.argsort(distances, kind="stable")
            rows[1:], distances = rows[1:][nearest_first], distances[nearest_first]
            for side, child in enumerate(_split_subtree(node)):
                shells[node.start, side] = distances[
                    [child.start - node.start - 1, child.stop - node.start - 2]
                ]
                order[child] = order[child][::-1]
                stack.append(child)
        return cls(ids[order], vectors[order], shells, leaf_size)

    def search(
        self, ids: np.ndarray, queries: np.ndarray, count: int, relaxation: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, neighbour id and cosine similarity for each query's ``count`` nearest neighbours.

        Vectors with the query's own id are excluded. By the triangle inequality, the distance from a query to a child's
        shell is a lower bound on its distance to any vector in that child. The child is pruned if this bound times
        ``relaxation`` exceeds the distance to the worst neighbour found so far.
        """
        state = _SearchState(self, ids, queries, count, relaxation)
        for step in (state.seed, state.visit):
            step(slice(0, len(self.ids)), np.arange(len(ids)))
        query_idx, rank = np.nonzero(np.isfinite(state.scores))
        return query_idx, state.ids[query_idx, rank], state.scores[query_idx, rank]


class _ScaledVectors:
    """Double-precision vectors, each scaled by a power of two, which is exact and keeps squared values in range."""

    def __init__(self, vectors: np.ndarray) -> None:
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.values = np.ldexp(vectors.astype(np.float64), -exponents)
        self.norms = np.sqrt((self.values * self.values).sum(axis=1))
        self.units = self.values / self.norms[:, None]


class _SearchState:
    """The running top-k ``ids`` and ``scores`` for a batch of queries, in descending score order."""

    def __init__(
        self,
        tree: VantageTree,
        ids: np.ndarray,
        queries: np.ndarray,
        count: int,
        relaxation: float,
    ) -> None:
        self._tree = tree
        self._own_ids = ids
        self._relaxation = relaxation
        self._stored = _ScaledVectors(tree.vectors)
        self._queries = _ScaledVectors(queries)
        self.ids = np.full((len(ids), count), _SENTINEL_ID)
        self.scores = np.full((len(ids), count), -np.inf)
        self._first_leaf = np.full(len(ids), -1)

    def seed(self, node: slice, query_idx: np.ndarray) -> None:
        """Seed each query's results from its nearest leaf, so that pruning starts with a tight bound."""
        if _is_leaf(node, self._tree.leaf_size):
            self._first_leaf[query_idx] = node.start
            self._offer(query_idx, node)
            return
        nearest_side = self._bounds(node, query_idx).argmin(axis=1)
        for side in np.unique(nearest_side):
            self.seed(_split_subtree(node)[side], query_idx[nearest_side == side])

    def visit(self, node: slice, query_idx: np.ndarray) -> None:
        """Search the rest of a subtree for a batch of queries, starting with the child that is nearer overall."""
        if _is_leaf(node, self._tree.leaf_size):
            self._offer(query_idx[self._first_leaf[query_idx] != node.start], node)
            return
        self._offer(query_idx, slice(node.start, node.start + 1))
        bounds = self._bounds(node, query_idx)
        for side in np.argsort(bounds.sum(axis=0), kind="stable"):
            active = query_idx[
                bounds[:, side] * self._relaxation
                <= _cosine_to_distance(self.scores[query_idx, -1])
            ]
            if len(active):
                self.visit(_split_subtree(node)[side], active)

    def _bounds(self, node: slice, query_idx: np.ndarray) -> np.ndarray:
        """Return a lower bound on the distance from each query to the vectors in each child of ``node``."""
        distances = _cosine_to_distance(
            self._queries.units[query_idx] @ self._stored.units[node.start]
        )[:, None]
        inner, outer = self._tree.shells[node.start].T
        return np.maximum(inner - distances, distances - outer) - _DISTANCE_TOLERANCE

    def _offer(self, query_idx: np.ndarray, rows: slice) -> None:
        """Compute exact scores for the rows that could improve a query's results, and update its top k."""
        cosines = self._queries.units[query_idx] @ self._stored.units[rows].T
        count = self.ids.shape[1]
        threshold = self.scores[query_idx, -1]
        if cosines.shape[1] > count and np.isinf(threshold).any():
            # Keep one extra candidate, since a query may match itself.
            threshold = np.maximum(
                threshold, np.partition(cosines, -count - 1, axis=1)[:, -count - 1]
            )
        query, row = np.nonzero(cosines >= threshold[:, None] - _COSINE_TOLERANCE)
        query, row = query_idx[query], row + rows.start
        is_not_self = self._own_ids[query] != self._tree.ids[row]
        query, row = query[is_not_self], row[is_not_self]
        if not len(query):
            return
        affected = np.unique(query)
        scores = np.concatenate(
            (self.scores[affected].ravel(), self._cosines(query, row))
        )
        ids = np.concatenate((self.ids[affected].ravel(), self._tree.ids[row]))
        query = np.concatenate((np.repeat(affected, count), query))
        order = np.lexsort((ids, -scores, query))
        top_k = order[
            np.searchsorted(query[order], affected)[:, None] + np.arange(count)
        ]
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]

    def _cosines(self, query: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Compute the cosine of each pair. Unlike with a matrix product, equal vectors tie regardless of position."""
        step = max(1, _COMPONENTS_PER_BATCH // self._stored.values.shape[1])
        spans = (slice(start, start + step) for start in range(0, len(query), step))
        products = [
            (self._queries.values[query[span]] * self._stored.values[row[span]]).sum(
                axis=1
            )
            for span in spans
        ]
        return np.concatenate(products) / (
            self._queries.norms[query] * self._stored.norms[row]
        )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _is_leaf(node: slice, leaf_size: int) -> bool:
    return node.stop - node.start <= max(leaf_size, 2)


def _split_subtree(node: slice) -> tuple[slice, slice]:
    middle = (node.start + 1 + node.stop) // 2
    return slice(node.start + 1, middle), slice(middle, node.stop)
