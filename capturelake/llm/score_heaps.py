"""Vectorized top-k heaps, each of which keeps the best candidates within its own score range."""

import numpy as np

from capturelake.llm.batches import run_bounds, segment_positions


class ScoreHeaps:
    """One heap of capacity ``size`` per score range from ``min_scores`` to ``max_scores``, both inclusive.

    Higher scores rank first, and ties go to the lower candidate index. A heap's contents depend only on the entries
    offered to it, so heaps over different candidates can be merged by keeping their top entries.
    """

    def __init__(self, min_scores: np.ndarray, max_scores: np.ndarray, size: int):
        self._floors = min_scores.astype(np.int64)
        self._highs = max_scores
        self._scores = np.zeros((len(min_scores), size), np.int64)
        self._candidates = np.full((len(min_scores), size), -1)

    def offer(
        self, scores: np.ndarray, is_allowed: np.ndarray, first_candidate: int
    ) -> None:
        """Update each heap from its row of a score tile. Tiles must arrive in ascending candidate order.

        A full heap then only accepts scores strictly above its lowest, which prunes most entries of later tiles.
        """
        heaps, columns = np.nonzero(
            (scores >= self._floors[:, None])
            & (scores <= self._highs[:, None])
            & is_allowed
        )
        if len(heaps):
            self._merge(heaps, scores[heaps, columns], columns + first_candidate)

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the heap index, score and candidate index of every stored entry."""
        is_occupied = self._candidates >= 0
        return (
            np.nonzero(is_occupied)[0],
            self._scores[is_occupied],
            self._candidates[is_occupied],
        )

    def _merge(self, *new_entries: np.ndarray) -> None:
        heaps, scores, candidates = map(
            np.concatenate, zip(self.entries(), new_entries)
        )
        # No tie-breaker is needed: the sort is stable, and tied candidates in a heap are already in ascending order.
        order = np.lexsort([~scores, heaps])
        ranks = segment_positions(np.diff(run_bounds(heaps[order])))
        order, ranks = (
            values[ranks < self._scores.shape[1]] for values in (order, ranks)
        )
        self._scores[heaps[order], ranks], self._candidates[heaps[order], ranks] = (
            scores[order],
            candidates[order],
        )
        is_full = self._candidates[:, -1] >= 0
        self._floors[is_full] = self._scores[is_full, -1] + 1
