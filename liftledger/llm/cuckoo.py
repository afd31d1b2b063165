"""A cuckoo filter that stores 64-bit hashes as two-byte fingerprints and supports deletion."""

from __future__ import annotations

import random

import numpy as np

from liftledger.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_KICKS = 500


class CuckooFilter:
    """Approximate set with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, table: bytes) -> None:
        self.buckets = (
            np.frombuffer(table, np.uint16).reshape(-1, _SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def of(cls, hashes: np.ndarray) -> CuckooFilter:
        """Build a filter containing ``hashes``, with spare capacity."""
        n_buckets = 1 << (len(hashes) // 3).bit_length()
        while not (
            cuckoo_filter := cls(bytes(2 * _SLOTS_PER_BUCKET * n_buckets))
        ).insert(hashes):
            n_buckets *= 2
        return cuckoo_filter

    def to_bytes(self) -> bytes:
        return self.buckets.tobytes()

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the hashes that may be in the filter."""
        fingerprints, primary = self._locate(hashes)
        slots = np.hstack(
            [self.buckets[primary], self.buckets[self._other(primary, fingerprints)]]
        )
        return (slots == fingerprints[:, None]).any(axis=1)

    def insert(self, hashes: np.ndarray) -> bool:
        """Insert hashes. Return False if the filter overflowed and must be rebuilt."""
        fingerprints, buckets = self._locate(hashes)
        rng = random.Random(0)
        for attempt in range(_MAX_KICKS):
            for slot in range(_SLOTS_PER_BUCKET):
                free = np.flatnonzero(self.buckets[buckets, slot] == 0)
                placed = free[np.unique(buckets[free], return_index=True)[1]]
                self.buckets[buckets[placed], slot] = fingerprints[placed]
                fingerprints = np.delete(fingerprints, placed)
                buckets = np.delete(buckets, placed)
            if not len(fingerprints):
                return True
            if attempt:
                # Both candidate buckets are full: evict an existing fingerprint and reinsert it.
                full, idx = np.unique(buckets, return_index=True)
                slot = rng.randrange(_SLOTS_PER_BUCKET)
                fingerprints[idx], self.buckets[full, slot] = (
                    self.buckets[full, slot],
                    fingerprints[idx],
                )
            buckets = self._other(buckets, fingerprints)
        return False

    def delete(self, hashes: np.ndarray) -> None:
        """Delete hashes. Deleting one that was never inserted may remove another's fingerprint."""
        fingerprints, primary = self._locate(hashes)
        for fp, *candidates in zip(
            fingerprints, primary, self._other(primary, fingerprints)
        ):
            bucket, slot = np.argwhere(self.buckets[candidates] == fp)[0]
            self.buckets[candidates[bucket], slot] = 0

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mixed = mix64(hashes)
        return ((mixed >> 32) % 0xFFFF + 1).astype(np.uint16), mixed & len(
            self.buckets
        ) - 1

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ (mix64(fingerprints) & len(self.buckets) - 1)
