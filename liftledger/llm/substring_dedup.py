"""Deduplication of long substrings within and across documents.

Each text is split into blocks of half a window, so the first occurrence of any window contains a
full block. These blocks are indexed as anchors and probed with the block-sized n-gram at every
word position.

Each hit is extended in both directions to the windows that contain it. Joining hits to all matching
anchors would be quadratic for common phrases, so the windows are grouped by fingerprint and matched
only to the earliest occurrence. Consecutive windows with consecutive source positions are merged
into one maximal repeat.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    lit,
    octet_length,
)

from liftledger.llm.arrays import (
    blocks,
    expand_ranges,
    group_into_lists,
    merge_spans,
    run_start_mask,
    slice_by_bytes,
)
from liftledger.llm.frames import keyed_texts, text, with_lookup
from liftledger.llm.occurrences import OccurrenceChunk, SharedHashSearch
from liftledger.llm.words import BLOCK_BYTES, SPLIT_ON_SPACE, WordBatch, ngram_hashes
from liftledger.scaling import written_copy

# Bytes of text combined into one chunk before its hashes are shuffled.
CHUNK_BYTES = 6 << 20
# A low estimate, used only to size the shards of the anchor index.
_BYTES_PER_WORD = 5

_HITS = "row binary, hits array<struct<start: long, end: long>>"
_REPEATS = "array<struct<start: long, end: long, source_id: long, source_start: long>>"


def dedup_substrings(docs_df: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalisation, using fingerprints of
    over 96 bits. Occurrences are ordered by ``doc_id``, then start position, and are matched
    against the original input. Adds ``n_words``, ``n_removed``, ``kept_text`` (the deduplicated
    text) and ``repeats``: the maximal repeats as word positions, end exclusive, each with the
    location of its first occurrence.

    Null text has no words and stays null. Rows with a null ID are left unchanged and are never used
    as a source. Sequences with the same ID and start position are not duplicates of each other.
    A task holds each text in memory in full, however long, along with one hash per word.
    """
    if window < 2:
        raise ValueError("a window needs at least two words")
    texts_df = keyed_texts(docs_df)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_search = SharedHashSearch(
        scan=partial(_probe_chunks, window=window),
        rank={"rolling": "u1"},
        wanted=lambda firsts: firsts["rolling"] == 0,
        report=partial(_hit_windows, window=window),
        schema=_HITS,
    )
    hits_df = anchor_search.run(texts_df.drop("doc_id"), total_bytes // _BYTES_PER_WORD)
    hits_df = written_copy(hits_df.dropDuplicates(["row"]))

    n_windows = aggregate(
        "hits", lit(0).cast("long"), lambda acc, hit: acc + hit.end - hit.start
    )
    window_search = SharedHashSearch(
        scan=partial(_fingerprint_hit_windows, window=window),
        check="u8",
        rank={"doc_id": "i8", "start": "u4"},
        report=partial(_maximal_repeats, window=window),
        schema=f"row binary, repeats {_REPEATS}",
    )
    repeats_df = window_search.run(
        texts_df.join(hits_df, "row"), hits_df.agg(F.sum(n_windows)).first()[0] or 0
    )
    repeats_df = written_copy(repeats_df.dropDuplicates(["row"]))

    dedup_udf = arrow_udf(
        _remove_repeats,
        f"n_words long, n_removed long, kept_text string, repeats {_REPEATS}",
    )
    empty_repeats = array().cast(_REPEATS)
    return with_lookup(
        docs_df,
        repeats_df,
        lambda match: dedup_udf(text(), coalesce(match.repeats, empty_repeats)),
    )


def _block_words(window: int) -> int:
    return (window + 1) // 2


def _probe_chunks(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[OccurrenceChunk]:
    """Hash the block-sized n-gram at each position. Non-``rolling`` n-grams are also anchors."""
    block_size = _block_words(window)
    for batch in blocks(batches, "text", CHUNK_BYTES):
        words = WordBatch.of(batch["text"], SPLIT_ON_SPACE)
        probe_counts = np.where(words.counts < window, 0, words.counts - block_size + 1)
        row_indices, starts = expand_ranges(0, probe_counts)
        positions = words.bounds[row_indices] + starts
        fields = {
            "place": positions.astype(np.uint32),
            "rolling": starts % block_size > 0,
        }
        metadata = batch["row"].to_pylist(), words.bounds
        yield OccurrenceChunk(
            ngram_hashes(words.hashes(), positions, block_size), fields, metadata
        )


def _hit_windows(
    notes: tuple, places: np.ndarray, _: np.ndarray, window: int
) -> pa.Table:
    """Return, per text, the start ranges of windows that contain a matched probe or anchor."""
    row_keys, bounds = notes
    row_indices = np.searchsorted(bounds, places, "right") - 1
    starts, ends = merge_spans(
        np.maximum(places - (window - _block_words(window)), bounds[row_indices]),
        np.minimum(places, bounds[row_indices + 1] - window) + 1,
    )
    row_indices = np.searchsorted(bounds, starts, "right") - 1
    row_indices, hits = group_into_lists(
        row_indices, start=starts - bounds[row_indices], end=ends - bounds[row_indices]
    )
    return pa.table(
        {"row": pa.array(row_keys, pa.binary()).take(row_indices), "hits": hits}
    )


def _fingerprint_hit_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[OccurrenceChunk]:
    """Compute the fingerprint of each window that contains a hit."""
    for batch in blocks(batches, "text", CHUNK_BYTES):
        words = WordBatch.of(batch["text"], SPLIT_ON_SPACE)
        row_indices, starts, ends = _flatten_spans(batch["hits"])
        hit_indices, starts = expand_ranges(starts, ends - starts)
        doc_ids = batch["doc_id"].to_numpy()
        positions = words.bounds[row_indices[hit_indices]] + starts
        check_hashes = ngram_hashes(words.hashes(seed=1), positions, window)
        fields = {
            "place": positions,
            "check": check_hashes,
            "doc_id": doc_ids[row_indices[hit_indices]],
            "start": starts,
        }
        metadata = batch["row"].to_pylist(), words.bounds, doc_ids
        yield OccurrenceChunk(
            ngram_hashes(words.hashes(), positions, window), fields, metadata
        )


def _maximal_repeats(
    notes: tuple, places: np.ndarray, firsts: np.ndarray, window: int
) -> pa.Table:
    """Merge consecutive duplicate windows whose source positions are also consecutive."""
    row_keys, bounds, doc_ids = notes
    row_indices = np.searchsorted(bounds, places, "right") - 1
    starts = places - bounds[row_indices]
    is_duplicate = (firsts["doc_id"] != doc_ids[row_indices]) | (
        firsts["start"] != starts
    )
    row_indices = row_indices[is_duplicate]
    starts = starts[is_duplicate]
    firsts = firsts[is_duplicate]
    ordinals = np.arange(len(starts))
    is_run_start = run_start_mask(
        row_indices, starts - ordinals, firsts["doc_id"], firsts["start"] - ordinals
    )
    row_indices, repeats = group_into_lists(
        row_indices[is_run_start],
        start=starts[is_run_start],
        end=starts[np.roll(is_run_start, -1)] + window,
        source_id=firsts["doc_id"][is_run_start],
        source_start=firsts["start"][is_run_start].astype(np.int64),
    )
    return pa.table(
        {"row": pa.array(row_keys, pa.binary()).take(row_indices), "repeats": repeats}
    )


def _remove_repeats(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Remove each repeated span and its trailing whitespace from the text."""
    n_words, n_removed = np.zeros((2, len(texts)), np.int64)
    output_chunks = [texts[:0]]
    for row_slice in slice_by_bytes(texts, BLOCK_BYTES):
        words = WordBatch.of(texts[row_slice], SPLIT_ON_SPACE)
        n_words[row_slice] = words.counts
        encoded_texts = texts[row_slice].cast(pa.binary()).to_pylist()
        row_indices, starts, ends = _flatten_spans(repeats[row_slice])
        for row in np.unique(row_indices):
            span_slice = slice(*np.searchsorted(row_indices, [row, row + 1]))
            merged_starts, merged_ends = merge_spans(
                starts[span_slice], ends[span_slice]
            )
            n_removed[row_slice.start + row] = (merged_ends - merged_starts).sum()
            offsets = words.starts[words.bounds[row] : words.bounds[row + 1]]
            offsets = np.append(
                offsets - words.text_starts[row], len(encoded_texts[row])
            )
            retained_spans = zip(
                [0, *offsets[merged_ends]], [*offsets[merged_starts], None]
            )
            encoded_texts[row] = b"".join(
                encoded_texts[row][start:end] for start, end in retained_spans
            )
        output_chunks.append(pa.array(encoded_texts, pa.binary()).cast(texts.type))
    return pa.StructArray.from_arrays(
        [n_words, n_removed, pa.concat_arrays(output_chunks), repeats],
        ["n_words", "n_removed", "kept_text", "repeats"],
    )


def _flatten_spans(
    span_lists: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten per-row span lists into arrays of row indices, starts and ends."""
    row_indices = np.repeat(
        np.arange(len(span_lists)), span_lists.value_lengths().to_numpy()
    )
    spans = span_lists.flatten()
    return row_indices, spans.field("start").to_numpy(), spans.field("end").to_numpy()
