"""A balanced kd-tree and a nearest-neighbour search that visits leaves in order of distance."""

import math
from typing import NamedTuple

import numpy as np

from tallyport.llm.arrays import segment_positions

NO_NEIGHBOUR = np.iinfo(np.int64).max

# Allowed rounding error of a matrix product, relative to the product of the vector norms.
_ROUNDING_TOLERANCE = 1e-12


class KdTree(NamedTuple):
    """Split axes and values of the internal nodes, in heap order, and the leaf bounding boxes."""

    axes: np.ndarray
    splits: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that contains each point."""
        node = np.zeros(len(points), np.intp)
        for _ in range(len(self.axes).bit_length()):
            is_right = (
                points[np.arange(len(points)), self.axes[node]] > self.splits[node]
            )
            node = 2 * node + 1 + is_right
        return node - len(self.axes)

    def squared_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        total = np.zeros((len(points), len(self.lows)))
        for values, lows, highs in zip(points.T[:, :, None], self.lows.T, self.highs.T):
            total += (values - values.clip(lows, highs)) ** 2
        return total


def build_kd_tree(points: np.ndarray, min_leaves: float) -> KdTree:
    """Build a tree with at least ``min_leaves`` leaves by median splits on the max-variance axis."""
    unbounded = np.full(points.shape[1], np.inf)
    level = [(points, -unbounded, unbounded)]
    axes = []
    splits = []
    while len(level) < min_leaves:
        parents, level = level, []
        for node_points, low, high in parents:
            axis = node_points.var(axis=0).argmax() if len(node_points) else 0
            split = (
                np.median(node_points[:, axis])
                if len(node_points)
                else np.clip(0, low[0], high[0])
            )
            axis_mask = np.arange(len(low)) == axis
            is_right = node_points[:, axis] > split
            level.append(
                (node_points[~is_right], low, np.where(axis_mask, split, high))
            )
            level.append((node_points[is_right], np.where(axis_mask, split, low), high))
            axes.append(axis)
            splits.append(split)
    _, lows, highs = zip(*level)
    return KdTree(
        np.array(axes, np.intp), np.array(splits), np.array(lows), np.array(highs)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom ``dof`` must be even."""
    low, high = 0.0, 100.0 + 10 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        tail = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail < probability else (low, 2 * half_mid)
        )
    return high


class RandomProjection(NamedTuple):
    """A projection onto Gaussian ``directions`` of vectors mapped to a sphere of given ``radius``.

    On the sphere, a larger inner product means a smaller distance. The squared distance between two
    projections is their true squared distance times a chi-square variable, which exceeds
    ``quantile`` with low probability.
    """

    directions: np.ndarray
    radius: float
    quantile: float

    def of_candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Project candidates after adding a padding dimension that puts them on the sphere."""
        scaled = vectors / self.radius
        padding = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return np.column_stack([scaled, padding]) @ self.directions

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        """Project queries after normalising them, which does not affect the ranking."""
        return (
            vectors
            / np.linalg.norm(vectors, axis=1, keepdims=True)
            @ self.directions[:-1]
        )

    def reach(self, norms: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which reaching ``scores`` is unlikely."""
        return self.quantile * (2 - 2 * scores / (norms * self.radius) + 1e-6)


class TopKSearch:
    """Tracks the top ``k`` candidates for a block of queries, each with its own minimum score."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._ids = ids
        self._vectors = vectors
        self._norms = np.linalg.norm(vectors, axis=1)
        self.scores = np.repeat(min_scores[:, None], k, axis=1)
        self.neighbours = np.full(self.scores.shape, NO_NEIGHBOUR)
        self.verified = 0

    def run(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        space: RandomProjection,
        leaf_size: int,
    ) -> None:
        """Index the candidates, then verify each query's projected neighbours leaf by leaf.

        A query stops as soon as its next leaf fails the chi-square test against its k-th score.
        Each step visits three times as many leaves as all previous steps combined, so that queries
        can be batched.
        """
        points = space.of_candidates(vectors)
        query_points = space.of_queries(self._vectors)
        tree = build_kd_tree(points, len(points) / leaf_size)
        leaf_ids = tree.leaf_of(points)
        distances = tree.squared_distances(query_points)
        steps = np.ceil(np.log2(distances.argsort(axis=1).argsort(axis=1) + 1) / 2)
        indices_by_leaf = {
            leaf: np.flatnonzero(leaf_ids == leaf) for leaf in np.unique(leaf_ids)
        }

        for step in range(int(steps.max()) + 1):
            for leaf, indices in indices_by_leaf.items():
                bounds = space.reach(self._norms, self.scores[:, -1])
                query_rows = np.flatnonzero(
                    (steps[:, leaf] == step) & (distances[:, leaf] <= bounds)
                )
                if not len(query_rows):
                    continue
                in_range = (
                    _squared_distances(query_points[query_rows], points[indices])
                    <= bounds[query_rows, None]
                )
                self._verify(query_rows, ids[indices], vectors[indices], in_range)

    def _verify(
        self,
        rows: np.ndarray,
        ids: np.ndarray,
        vectors: np.ndarray,
        in_range: np.ndarray,
    ) -> None:
        """Score the ``in_range`` candidates and update the top k of the queries in ``rows``."""
        k = self.scores.shape[1]
        in_range &= self._ids[rows, None] != ids
        self.verified += int(in_range.sum())
        approx_scores = np.where(in_range, self._vectors[rows] @ vectors.T, -np.inf)
        cutoffs = np.partition(
            np.hstack([self.scores[rows], approx_scores]), -k, axis=1
        )[:, -k]
        cutoffs -= (
            _ROUNDING_TOLERANCE
            * np.linalg.norm(vectors, axis=1).max()
            * self._norms[rows]
        )
        query_idx, candidate_idx = np.nonzero(
            in_range & (approx_scores >= cutoffs[:, None])
        )

        # Sum in a fixed order so that equal vectors get equal scores and ties break consistently.
        exact_scores = np.zeros(len(query_idx))
        for query_values, candidate_values in zip(self._vectors[rows].T, vectors.T):
            exact_scores += query_values[query_idx] * candidate_values[candidate_idx]

        updated, num_added = np.unique(query_idx, return_counts=True)
        merged_query_idx = np.concatenate([np.repeat(updated, k), query_idx])
        scores = np.concatenate([self.scores[rows[updated]].ravel(), exact_scores])
        neighbours = np.concatenate(
            [self.neighbours[rows[updated]].ravel(), ids[candidate_idx]]
        )
        top_k = np.lexsort((neighbours, -scores, merged_query_idx))[
            segment_positions(num_added + k) < k
        ].reshape(-1, k)
        self.scores[rows[updated]], self.neighbours[rows[updated]] = (
            scores[top_k],
            neighbours[top_k],
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        np.add.outer((left**2).sum(axis=1), (right**2).sum(axis=1)) - 2 * left @ right.T
    )
