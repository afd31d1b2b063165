"""Detect evaluation benchmark passages that have leaked into training documents."""

from __future__ import annotations

import math
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from liftledger.llm.arrays import merge_spans, slice_by_bytes
from liftledger.llm.frames import share, text, with_struct_fields
from liftledger.llm.words import BLOCK_BYTES, SPLIT_ON_PUNCTUATION_LOWER, WordBatch
from liftledger.llm.wu_manber import WindowSearch
from liftledger.scaling import broadcast_if_small, salted_join, union_all, written_copy

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, hit_spans {_SPANS_TYPE}, item_ids array<string>"
)
_ACCUMULATED_FIELDS = ("hit_spans", "item_ids")


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, shard_bytes: int = 8 << 20
) -> DataFrame:
    """Flag document words covered by an n-gram of ``window`` words from any benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An item
    (``item_id``, ``text``) shorter than ``window`` is matched as a single n-gram. Adds ``n_words``,
    ``n_hit``, ``hit_spans`` (word positions, end exclusive), ``item_ids`` (as sorted strings) and
    ``contaminated``.

    Null or empty text has no words, in both inputs. Item IDs are deduplicated, and a null ID is
    reported as the empty string. ``doc_id`` is not read.

    Each text is held in memory in full and takes time linear in its length. The benchmark is split
    into shards of about ``shard_bytes``, whose search tables are broadcast one at a time. Each
    additional shard requires another scan of the documents, from which only the hits are stored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    no_hits = array().cast(_SPANS_TYPE), array().cast("array<string>")
    shards = _shards(benchmark, shard_bytes)
    shard_hits = []
    search = _make_search_udf(docs, next(shards), window)
    for items in shards:
        results = docs.select(_text_digest(), search(text(), *no_hits).alias("found"))
        shard_hits.append(
            written_copy(results.filter("found.n_hit > 0").dropDuplicates(["digest"]))
        )
        search = _make_search_udf(docs, items, window)
    if shard_hits:
        hits_col = f"_{uuid.uuid4().hex}"
        prev_hits = (
            coalesce(col(hits_col)[f], empty)
            for f, empty in zip(_ACCUMULATED_FIELDS, no_hits)
        )
        docs = with_struct_fields(
            _with_previous_hits(docs, shard_hits, hits_col), search(text(), *prev_hits)
        ).drop(hits_col)
    else:
        docs = with_struct_fields(docs, search(text(), *no_hits))
    return docs.withColumn("contaminated", col("n_hit") > 0)


def _text_digest() -> Column:
    return sha2(text(), 256).alias("digest")


def _with_previous_hits(
    docs: DataFrame, shard_hits: list[DataFrame], hits_col: str
) -> DataFrame:
    """Add a struct column named ``hits_col`` with each text's hits from previous shards."""
    aggs = (
        flatten(collect_list(f"found.{field}")).alias(field)
        for field in _ACCUMULATED_FIELDS
    )
    hits = union_all(shard_hits).groupBy("digest").agg(struct(*aggs).alias(hits_col))
    rows = docs.select(struct("*").alias("given"), _text_digest())
    return salted_join(rows, broadcast_if_small(hits), ["digest"], "left").select(
        "given.*", hits_col
    )


def _shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[pa.Table]:
    """Split distinct items into one or more shards of at most ``shard_bytes`` plus one item."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")).alias("item_id"),
        coalesce(text(), lit("")).alias("text"),
    ).distinct()
    size = octet_length("item_id") + octet_length("text")
    n_shards = 1
    while True:
        shard = pmod(xxhash64("item_id", "text"), lit(n_shards))
        loads = items.groupBy(shard).agg((F.sum(size) - F.max(size)).alias("load"))
        max_load = loads.agg(F.max("load")).first()[0] or 0
        if max_load <= shard_bytes:
            return (
                items.filter(shard == shard_id).toArrow()
                for shard_id in range(n_shards)
            )
        n_shards = math.ceil(n_shards * max_load / shard_bytes)


def _make_search_udf(
    docs: DataFrame, items: pa.Table, window: int
) -> Callable[..., Column]:
    """Build a UDF that searches for ``items`` and merges the hits with those of previous shards."""
    search = WindowSearch(
        WordBatch.of(items["text"], SPLIT_ON_PUNCTUATION_LOWER), window
    )
    broadcast = share(docs.sparkSession, (search, items["item_id"].to_pylist()))

    @arrow_udf(_FINDINGS_SCHEMA)
    def find_items(
        texts: pa.Array, prev_spans: pa.Array, prev_ids: pa.Array
    ) -> pa.Array:
        search, item_ids = broadcast.value
        n_words = np.zeros(len(texts), np.int64)
        new_spans = defaultdict(set)
        new_ids = defaultdict(set)
        for block in slice_by_bytes(texts, BLOCK_BYTES):
            words = WordBatch.of(texts[block], SPLIT_ON_PUNCTUATION_LOWER)
            n_words[block] = words.counts
            for row, start, width, item_indices in search.occurrences(words):
                new_spans[block.start + row].add((start, start + width))
                new_ids[block.start + row].update(item_ids[idx] for idx in item_indices)

        spans = prev_spans.to_pylist()
        ids = prev_ids.to_pylist()
        for row in new_spans.keys() | {
            row for row, existing in enumerate(spans) if existing
        }:
            hits = new_spans[row].union(
                (span["start"], span["end"]) for span in spans[row]
            )
            merged = zip(*merge_spans(*np.array(sorted(hits)).T))
            spans[row] = [{"start": start, "end": end} for start, end in merged]
            ids[row] = sorted(new_ids[row].union(ids[row]))
        n_hit = pa.array(
            [sum(span["end"] - span["start"] for span in row) for row in spans]
        )
        return pa.StructArray.from_arrays(
            [
                n_words,
                n_hit,
                pa.array(spans, prev_spans.type),
                pa.array(ids, prev_ids.type),
            ],
            ["n_words", "n_hit", "hit_spans", "item_ids"],
        )

    return find_items
