"""Score candidates against many anchors, pruning with bounds propagated down a spanning tree of the anchors.

By Cauchy-Schwarz, a candidate's scores at a child anchor and its parent differ by at most the edge
length times the candidate's norm. A candidate is rescored only if the resulting interval overlaps
one of the child's score ranges. Otherwise the widened interval is propagated to the next level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

LOWEST, HIGHEST = -(2**63), 2**63 - 1
MAX_ANCHORS_PER_TREE = 512

# Edge lengths are padded by this fraction of their anchors' norms, far above any rounding error in a bound.
_ROUNDING_TOLERANCE = 1e-9


class TopKCandidates:
    """Tracks the top `size` candidates with scores in [`low`, `high`], breaking ties by smallest id."""

    __slots__ = ("high", "ids", "low", "scores", "size")

    def __init__(self, size: int, low: int = LOWEST, high: int = HIGHEST) -> None:
        self.size, self.low, self.high = size, low, high
        self.ids = self.scores = np.empty(0, np.int64)

    def overlaps(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        """Return a mask of the intervals that overlap the score range, treating scores as clamped to int64."""
        return ((upper >= self.low) | (self.low == LOWEST)) & (
            (lower <= self.high) | (self.high == HIGHEST)
        )

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add scored candidates. Once the list is full, its lowest score becomes the range's lower bound."""
        in_range = (scores >= self.low) & (scores <= self.high)
        ids = np.concatenate([self.ids, ids[in_range]])
        scores = np.concatenate([self.scores, scores[in_range]])
        if len(ids) >= self.size:
            self.low = int(np.partition(scores, -self.size)[-self.size])
            ids = ids[scores >= self.low]
            scores = scores[scores >= self.low]
        top_indices = np.lexsort((ids, ~scores))[: self.size]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


class AnchorTree:
    """Minimum spanning tree of integer vectors, built with Prim's algorithm and rooted at the first vector."""

    def __init__(self, anchors: np.ndarray) -> None:
        points = anchors.astype(float)
        self.anchors = anchors
        self.norms = np.linalg.norm(points, axis=1)
        sq_dists = self.norms[:, None] ** 2 + self.norms**2 - 2 * points @ points.T
        self.parents = np.zeros(len(points), int)
        min_sq_dists = np.full(len(points), np.inf)
        node = 0
        self._children = [[] for _ in points]
        for _ in range(len(points) - 1):
            sq_dists[:, node] = min_sq_dists[node] = np.inf
            self.parents[sq_dists[node] < min_sq_dists] = node
            min_sq_dists = np.minimum(min_sq_dists, sq_dists[node])
            node = int(min_sq_dists.argmin())
            self._children[self.parents[node]].append(node)
        self.edges = np.linalg.norm(points - points[self.parents], axis=1)

    def search(
        self,
        candidates: np.ndarray,
        ids: np.ndarray,
        top_k_lists: Sequence[list[TopKCandidates]],
        masks: np.ndarray,
    ) -> int:
        """Update each anchor's `top_k_lists` with the candidates and return the number of scores computed.

        `masks[anchor]` marks the candidates that are eligible for that anchor's lists.
        """
        norms = np.linalg.norm(candidates.astype(float), axis=1)
        # Use the fastest dtype that represents every partial sum as an exact integer.
        max_magnitude = 2 * max(norms.max(), 1) * max(self.norms.max(), 1)
        dtype = (
            np.float32
            if max_magnitude < 2**24
            else np.float64 if max_magnitude < 2**53 else object
        )
        anchors = self.anchors.astype(dtype)
        candidates = candidates.astype(dtype)

        intervals = {}
        pending_children = Counter(self.parents[1:].tolist())
        num_scored = 0
        for anchor in self._depth_first():
            eligible = masks[anchor]
            parent = self.parents[anchor]
            if anchor:
                margin = (
                    self.edges[anchor]
                    + _ROUNDING_TOLERANCE * (self.norms[anchor] + self.norms[parent])
                ) * norms
                lower, upper = (
                    intervals[parent][0] - margin,
                    intervals[parent][1] + margin,
                )
                overlapping = np.any(
                    [top_k.overlaps(lower, upper) for top_k in top_k_lists[anchor]],
                    axis=0,
                )
                indices = np.flatnonzero(eligible & overlapping)
                pending_children[parent] -= 1
                if not pending_children[parent]:
                    del intervals[parent]
            else:
                (lower, upper), indices = np.empty((2, len(ids))), np.arange(len(ids))
            lower[indices] = upper[indices] = scores = (
                candidates.take(indices, axis=0) @ anchors[anchor]
            )
            if pending_children[anchor]:
                intervals[anchor] = lower, upper
            num_scored += len(indices)
            scores = (
                scores.clip(LOWEST, HIGHEST) if dtype is object else scores
            ).astype(np.int64)
            ids_and_scores = ids[indices][eligible[indices]], scores[eligible[indices]]
            for top_k in top_k_lists[anchor]:
                top_k.offer(*ids_and_scores)
        return num_scored

    def _depth_first(self) -> Iterator[int]:
        """Yield anchors in depth-first preorder, which keeps few intervals in memory at a time."""
        stack = [0]
        while stack:
            yield (anchor := stack.pop())
            stack += self._children[anchor]
