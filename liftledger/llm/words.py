"""Batch tokenisation of texts into words, and hashing of words and n-grams."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from liftledger.llm.arrays import expand_ranges, mix64, odd_multipliers

# Texts are processed in blocks of about this size, so that their arrays fit in the CPU cache.
BLOCK_BYTES = 1 << 20


def _make_translation_table(separators: bytes, lower: bool) -> bytes:
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if lower else table


# Translation tables that map separators to spaces. They split on ASCII whitespace, without or with
# lower-casing A-Z, or on every non-alphanumeric ASCII character.
SPLIT_ON_SPACE = _make_translation_table(string.whitespace.encode(), lower=False)
SPLIT_ON_SPACE_LOWER = _make_translation_table(string.whitespace.encode(), lower=True)
SPLIT_ON_PUNCTUATION_LOWER = _make_translation_table(
    bytes(code for code in range(128) if not chr(code).isalnum()), lower=True
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordBatch:
    """Tokenised texts with batch-wide word indices. Text ``i`` starts at word ``bounds[i]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    text_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBatch:
        """Split strings into words. Nulls are treated as empty strings."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The padding lets eight bytes be read from anywhere in the last word.
        data = b" ".join([b"", *encoded, b" " * 8]).translate(translation_table)
        in_word = np.frombuffer(data, np.uint8) != ord(" ")
        edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts = edges[::2].copy()
        ends = edges[1::2].copy()
        text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded)])
        return cls(
            data, starts, ends, np.searchsorted(starts, text_starts), text_starts
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_idx: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each given word."""
        return np.searchsorted(self.bounds, word_idx, "right") - 1

    def run(self, start: int, count: int) -> list[bytes]:
        """Return the bytes of ``count`` consecutive words from word index ``start``."""
        return self.data[self.starts[start] : self.ends[start + count - 1]].split()

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of each ``width``-word window in a text."""
        return expand_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def prefixes(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and their ``size``-byte prefixes, packed as integers.

        Shorter words are skipped. ``size`` can be at most 8.
        """
        word_idx = np.flatnonzero(self.ends - self.starts >= size)
        return word_idx, self._read(self.starts[word_idx], size)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each whole word."""
        lengths = self.ends - self.starts
        salt = mix64(np.array([seed]))
        hashes = mix64(self._read(self.starts, lengths) ^ salt)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunks = (lengths[long_words] - 1) // 8
        word_idx, chunk_idx = expand_ranges(1, extra_chunks)
        offsets = self.starts[long_words][word_idx] + 8 * chunk_idx
        chunks = self._read(offsets, self.ends[long_words][word_idx] - offsets) ^ mix64(
            chunk_idx.astype(np.uint64) + salt
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks), np.cumsum(extra_chunks) - extra_chunks
        )
        return mix64(hashes + lengths.astype(np.uint64))

    def _read(self, offsets: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[offsets] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]


def ngram_hashes(hashes: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """Combine word hashes into a 64-bit hash of the ``width``-word n-gram at each of ``starts``."""
    sums = np.zeros(len(starts), np.uint64)
    for offset, multiplier in enumerate(odd_multipliers(width)):
        sums += hashes[offset:].take(starts) * multiplier
    return mix64(sums)
