"""Top-k retrieval over posting lists, combining term-at-a-time and document-at-a-time traversal.

Short lists are cheap to score in full, but each would add another cursor to advance. They are
summed into accumulators, which then act as a single list with its own upper bound. That list and
the long lists are traversed with MaxScore, which skips documents that cannot reach the current
score threshold (Turtle and Flood, 1995; Fontoura et al., 2011).
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Sequence
from itertools import accumulate
from math import inf
from typing import NamedTuple

import numpy as np


class Postings(NamedTuple):
    """Posting list of ascending document ordinals (``places``), each scoring ``weight`` * impact."""

    places: np.ndarray
    impacts: np.ndarray
    highest: int
    weight: int = 1

    @property
    def bound(self) -> int:
        """Upper bound on this list's contribution to any score."""
        return self.weight * self.highest


class PostingsCursor:
    """Posting list cursor. ``place`` is the current document ordinal, or infinity if exhausted."""

    def __init__(self, postings: Postings) -> None:
        self._places = memoryview(postings.places)
        self._impacts = memoryview(postings.impacts)
        self._weight, self._at = postings.weight, 0
        self.place = self._places[0]

    def take(self, ordinal: int) -> int:
        """Advance past a document and return this list's contribution to its score."""
        offset = bisect_left(self._places, ordinal, self._at)
        contribution = 0
        if offset < len(self._places) and self._places[offset] == ordinal:
            offset, contribution = offset + 1, self._weight * self._impacts[offset]
        self._at, self.place = offset, (
            self._places[offset] if offset < len(self._places) else inf
        )
        return contribution


class TopKCollector:
    """Collects one query's top ``k`` documents across the segments searched so far."""

    def __init__(self, k: int) -> None:
        self.k, self.visited = k, 0
        # Score threshold: documents that score below it cannot enter the top k.
        self._bar = 1
        self._heap: list[tuple[int, int]] = []

    def best(self) -> list[tuple[int, int]]:
        """Return the top ``(doc_id, score)`` pairs in descending score order."""
        return [
            (-negated_id, score)
            for score, negated_id in sorted(self._heap, reverse=True)
        ]

    def search(
        self,
        posting_lists: Sequence[Postings],
        doc_ids: Sequence[int],
        max_short_length: float,
    ) -> None:
        """Search a segment, first merging the lists with at most ``max_short_length`` documents."""
        long_lists = [
            postings
            for postings in posting_lists
            if len(postings.places) > max_short_length
        ]
        if short_lists := [
            postings
            for postings in posting_lists
            if len(postings.places) <= max_short_length
        ]:
            remaining_bound = sum(postings.bound for postings in long_lists)
            long_lists += self._accumulated(short_lists, len(doc_ids), remaining_bound)
        self._walk(sorted(long_lists, key=lambda postings: postings.bound), doc_ids)

    def _accumulated(
        self, posting_lists: Sequence[Postings], size: int, remaining_bound: int
    ) -> list[Postings]:
        """Merge the lists, pruning documents below the threshold even with ``remaining_bound`` added."""
        scores = np.zeros(size, np.int64)
        for postings in posting_lists:
            scores[postings.places] += postings.weight * postings.impacts
        if size >= self.k:
            # Scores can only increase, so the k-th highest partial score is a safe threshold.
            self._bar = max(self._bar, int(np.partition(scores, -self.k)[-self.k]))
        ordinals = np.flatnonzero(scores >= max(self._bar - remaining_bound, 1))
        return (
            [Postings(ordinals, scores[ordinals], int(scores.max()))]
            if len(ordinals)
            else []
        )

    def _walk(self, posting_lists: Sequence[Postings], doc_ids: Sequence[int]) -> None:
        """Run MaxScore, drawing candidates only from the essential lists.

        Non-essential lists are those whose combined upper bound is below the threshold.
        """
        cursors = [PostingsCursor(postings) for postings in posting_lists]
        cumulative_bounds = [*accumulate(postings.bound for postings in posting_lists)]
        while essential := cursors[
            (n_nonessential := bisect_left(cumulative_bounds, self._bar)) :
        ]:
            ordinal = min([cursor.place for cursor in essential])
            if ordinal == inf:
                return
            self.visited += 1
            score = sum(
                [
                    cursor.take(ordinal)
                    for cursor in essential
                    if cursor.place == ordinal
                ]
            )
            while (
                n_nonessential
                and score + cumulative_bounds[n_nonessential - 1] >= self._bar
            ):
                n_nonessential -= 1
                score += cursors[n_nonessential].take(ordinal)
            if score >= self._bar:
                self._admit(doc_ids[ordinal], score)

    def _admit(self, doc_id: int, score: int) -> None:
        push = heapq.heappush if len(self._heap) < self.k else heapq.heappushpop
        push(self._heap, (score, -doc_id))
        if len(self._heap) == self.k:
            self._bar = max(self._bar, self._heap[0][0])
