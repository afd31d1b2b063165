"""Shingle sets, 16-bit MinHash signatures and multi-index hash keys."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa

from liftledger.llm.arrays import mix64, odd_multipliers, run_start_mask
from liftledger.llm.words import SPLIT_ON_SPACE_LOWER, WordBatch, ngram_hashes


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion based on the Jaccard similarity of word shingle sets."""

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes. A short text is one shingle."""
        words = WordBatch.of(texts, SPLIT_ON_SPACE_LOWER)
        hashes = words.hashes()
        row_indices, starts = words.windows(self.shingle_words)
        shingles = ngram_hashes(hashes, starts, self.shingle_words)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1)).tolist()
        shingle_sets = []
        for row, n_words in enumerate(words.counts.tolist()):
            if 0 < n_words < self.shingle_words:
                shingle_sets.append(
                    ngram_hashes(hashes, words.bounds[row : row + 1], n_words)
                )
            else:
                row_shingles = np.sort(shingles[offsets[row] : offsets[row + 1]])
                shingle_sets.append(row_shingles[run_start_mask(row_shingles)])
        return shingle_sets

    def holds(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the Jaccard similarity of two non-empty sets meets the threshold."""
        intersection = int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )
        union = len(left) + len(right) - intersection
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing of signatures with ``chunks`` chunks of ``width`` symbols each.

    By the pigeonhole principle, signatures that differ in at most ``radius`` symbols have a chunk
    with at most ``errors`` mismatches. One key is generated for every way to mask that many symbols
    of a chunk, so such signatures always share a key.
    """

    chunks: int = 40
    width: int = 5
    errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.width

    @property
    def radius(self) -> int:
        return self.chunks * (self.errors + 1) - 1

    @property
    def keys_per_signature(self) -> int:
        return self.chunks * math.comb(self.width, self.errors)

    def miss_rate(self, jaccard: float) -> float:
        """Return the probability that sets with this similarity have signatures outside the radius."""
        return sum(
            math.comb(self.symbols, n_equal)
            * jaccard**n_equal
            * (1 - jaccard) ** (self.symbols - n_equal)
            for n_equal in range(self.symbols - self.radius)
        )

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of 16-bit MinHash symbols per set. Empty sets get all zeros."""
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        shingles = np.concatenate(shingle_sets).astype(np.uint32)
        min_hashes = np.zeros((len(shingle_sets), self.symbols), np.uint32)
        min_hashes[sizes > 0] = np.column_stack(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in odd_multipliers(self.symbols).astype(np.uint32)
            ]
        )
        return (min_hashes ^ min_hashes >> 16).astype(np.uint16)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute a row of 64-bit keys per signature, one per chunk and choice of masked symbols."""
        weighted = signatures.astype(np.uint64) * odd_multipliers(self.symbols)
        weighted = weighted.reshape(-1, self.chunks, self.width)
        chunk_sums = weighted.sum(axis=2)
        masks = combinations(range(self.width), self.errors)
        keys = np.hstack(
            [chunk_sums - weighted[:, :, list(masked)].sum(axis=2) for masked in masks]
        )
        return mix64(keys + mix64(odd_multipliers(self.keys_per_signature)))

    def within_radius(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check row-wise whether two arrays of signatures are within the Hamming radius."""
        return np.count_nonzero(left != right, axis=1) <= self.radius
