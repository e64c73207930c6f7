"""Task-local part of the epsilon grid order join, operating on one or two blocks."""

import math

import numpy as np

from appmarts.llm.clusters import UnionFind

LEAF_VECTORS = 512


def epsilon(threshold: float) -> float:
    """Convert a cosine similarity to a distance between unit vectors, plus a rounding margin."""
    return math.sqrt(2 - 2 * threshold) + 1e-6


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row by a power of two so squaring cannot overflow."""
    vectors = vectors.astype(np.float64)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


class IntervalJoin:
    """Similarity join between intervals of vectors sorted in grid order.

    ``positions`` holds the unit vectors' coordinates on orthonormal axes, and ``copies`` the number
    of input rows each vector represents. Links are accumulated in ``n_links`` and ``forest``.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        positions: np.ndarray,
        copies: np.ndarray,
        threshold: float,
    ):
        self.vectors = rescale_vectors(vectors)
        self.positions = positions
        self.copies = copies
        self.threshold = threshold
        self.norms = np.linalg.norm(self.vectors, axis=1)
        self.units = (self.vectors / self.norms[:, None]).astype(np.float32)
        self.n_links = np.zeros(len(vectors), np.int64)
        self.forest = UnionFind(len(vectors))
        self.n_compared = 0
        self._boxes: dict[range, tuple[np.ndarray, np.ndarray]] = {}

    def join(self, a: range, b: range) -> None:
        """Link similar vectors across two intervals, which must be equal or disjoint."""
        (a_low, a_high), (b_low, b_high) = self._box(a), self._box(b)
        gaps = np.maximum(np.maximum(a_low - b_high, b_low - a_high), 0)
        if gaps @ gaps > epsilon(self.threshold) ** 2:
            return
        if len(a) < len(b):
            a, b = b, a
        left, right = a[: len(a) // 2], a[len(a) // 2 :]
        if len(a) <= LEAF_VECTORS:
            self._compare(a, b)
        elif a == b:
            for pair in ((left, left), (left, right), (right, right)):
                self.join(*pair)
        else:
            self.join(left, b)
            self.join(right, b)

    def _box(self, interval: range) -> tuple[np.ndarray, np.ndarray]:
        if interval not in self._boxes:
            positions = self.positions[interval.start : interval.stop]
            self._boxes[interval] = positions.min(axis=0), positions.max(axis=0)
        return self._boxes[interval]

    def _compare(self, a: range, b: range) -> None:
        """Prefilter pairs in float32 with a worst-case error margin, then verify in float64."""
        self.n_compared += len(a) * len(b)
        margin = (self.units.shape[1] + 4) * float(np.finfo(np.float32).eps)
        approx_similarity = (
            self.units[a.start : a.stop] @ self.units[b.start : b.stop].T
        )
        is_candidate = approx_similarity >= self.threshold - margin
        if a == b:
            is_candidate = np.triu(is_candidate, 1)
        if not is_candidate.any():
            return
        left = a.start + np.flatnonzero(is_candidate.any(1))
        right = b.start + np.flatnonzero(is_candidate.any(0))
        dot_products = self.vectors[left] @ self.vectors[right].T
        is_linked = (
            dot_products / np.outer(self.norms[left], self.norms[right])
            >= self.threshold
        )
        if a == b:
            is_linked &= left[:, None] < right
        self.n_links[left] += is_linked @ self.copies[right]
        self.n_links[right] += self.copies[left] @ is_linked
        i, j = np.nonzero(is_linked)
        self.forest.link(left[i], right[j])
