"""Wu-Manber multi-pattern search over words rather than characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from liftledger.llm.arrays import run_start_mask
from liftledger.llm.words import WordBatch, ngram_hashes

# Number of words scanned by each cursor. All cursors advance together in one vectorised step.
_LANE_WORDS = 128


class WindowSearch:
    """Searches texts for every word window of the given items. Shorter items are matched whole."""

    def __init__(self, items: WordBatch, window: int) -> None:
        self.items = items
        hashes = items.hashes()
        self.tables = []
        for width in np.unique(np.minimum(items.counts, window)).tolist():
            if width:
                item_idx, starts = items.windows(width)
                mask = np.minimum(items.counts[item_idx], window) == width
                self.tables.append(
                    ShiftTable(hashes, item_idx[mask], starts[mask], width)
                )

    def occurrences(
        self, texts: WordBatch
    ) -> Iterator[tuple[int, int, int, list[int]]]:
        """Yield (text index, word offset in the text, width, item indices) for every match.

        Item indices are included only for the first match found for each text and window.
        """
        hashes = texts.hashes()
        for table in self.tables:
            candidates = table.stops(hashes)
            candidate_texts = texts.text_of(candidates)
            low, high = table.test_strings(hashes, candidates)
            within_text = candidates + table.width <= texts.bounds[candidate_texts + 1]
            reported = set()
            for i in np.flatnonzero(within_text & (low < high)):
                text_idx = int(candidate_texts[i])
                ngram = texts.run(candidates[i], table.width)
                for window in range(low[i], high[i]):
                    if ngram == self.items.run(table.firsts[window], table.width):
                        start = int(candidates[i] - texts.bounds[text_idx])
                        items = (
                            []
                            if (text_idx, window) in reported
                            else table.items_of(window)
                        )
                        reported.add((text_idx, window))
                        yield text_idx, start, table.width, items


class ShiftTable:
    """The Wu-Manber shift table and suffix buckets for windows of ``width`` words.

    Windows are deduplicated, and each is stored with the list of items that contain it.
    """

    def __init__(
        self, hashes: np.ndarray, item_idx: np.ndarray, starts: np.ndarray, width: int
    ):
        self.width = width
        self.block = min(3, (width + 2) // 3)
        self.slot_bits = min(max(16, (len(starts) * width).bit_length() + 2), 25)
        window_hashes = ngram_hashes(hashes, starts, width)
        postings = np.lexsort([item_idx, window_hashes])
        postings = postings[run_start_mask(window_hashes[postings], item_idx[postings])]
        posting_starts = np.flatnonzero(run_start_mask(window_hashes[postings]))
        self.owners = item_idx[postings].astype(np.int32)
        starts = starts[postings[posting_starts]]

        # A block's shift is its minimum distance to the end of any window that contains it.
        max_offset = width - self.block
        self.shifts = np.full(
            1 << self.slot_bits, max_offset + 1, np.min_scalar_type(max_offset + 1)
        )
        for offset in range(max_offset + 1):
            self.shifts[self._slots(hashes, starts + offset)] = max_offset - offset

        buckets = self._buckets(hashes, starts)
        order = np.argsort(buckets)
        self.buckets = buckets[order]
        self.firsts = starts[order].astype(np.int32)
        posting_ends = np.append(posting_starts[1:], len(postings))
        self.lists = np.column_stack([posting_starts, posting_ends])[order].astype(
            np.int32
        )

    def items_of(self, window: int) -> list[int]:
        """Return the indices of the items that contain a window."""
        return self.owners[slice(*self.lists[window])].tolist()

    def stops(self, hashes: np.ndarray) -> np.ndarray:
        """Return the candidate match positions (zero shift) in a sequence of word hashes."""
        n_positions = max(len(hashes) - self.width + 1, 0)
        cursors = np.arange(0, n_positions, _LANE_WORDS)
        limits = np.minimum(cursors + _LANE_WORDS, n_positions)
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(hashes, cursors + self.width - self.block)]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            cursors, limits = cursors[cursors < limits], limits[cursors < limits]
        return np.concatenate(candidates)

    def test_strings(
        self, hashes: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of windows that match each candidate's suffix bucket and prefix hash."""
        buckets = self._buckets(hashes, candidates)
        return self.buckets.searchsorted(buckets), self.buckets.searchsorted(
            buckets, "right"
        )

    def _slots(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return ngram_hashes(hashes, starts, self.block) >> (64 - self.slot_bits)

    def _buckets(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        prefix_width = self.width - self.block
        suffix_hash = self._slots(hashes, starts + prefix_width) << (
            64 - self.slot_bits
        )
        return (
            suffix_hash | ngram_hashes(hashes, starts, prefix_width) >> self.slot_bits
        )
