"""Exact BM25 search over a corpus for a batch of queries.

The index is a table of posting lists, partitioned by document into segments of bounded size. It is
therefore built without a shuffle, and very frequent terms cause no skew. A search joins the query
terms to the index and shuffles only the matching lists. Each task traverses its segments with
``list_traversal``, carrying each query's top-k score threshold from one segment to the next.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    nvl2,
    pmod,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zip_with,
)

from liftledger.llm.arrays import blocks, run_start_mask
from liftledger.llm.frames import doc_id, text
from liftledger.llm.list_traversal import Postings, TopKCollector
from liftledger.llm.words import SPLIT_ON_PUNCTUATION_LOWER, WordBatch
from liftledger.scaling import broadcast_if_small, salted_join, written_copy

# Target sizes: bytes of text per segment, and distinct (query, term) pairs per query block.
SEGMENT_BYTES = 12 << 20
QUERY_BLOCK_TERMS = 250_000
# A posting list is short if it contains at most this fraction of its segment's documents.
SHORT_SHARE = 0.2

# Sentinel term for a segment's directory row, which stores ``doc_ids`` and, in ``counts``, lengths.
_DIRECTORY = ""
_POSTINGS = (
    "segment long, term string, n_docs long, places array<int>, counts array<int>,"
    " doc_ids array<long>"
)
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Bm25:
    """Fixed-point BM25 scoring, so that scores and ties do not depend on summation order."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return a term's inverse document frequency, in thousandths."""
        return floor(1000 * ln((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norms(self, lengths: Iterable[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return each document's length normalisation factor, where 100 is average length."""
        scaled_lengths = [
            self.b_percent * length * n_docs // n_terms for length in lengths
        ]
        return np.array(scaled_lengths, np.int64) + (100 - self.b_percent)

    def impacts(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        counts = counts.astype(np.int64)
        return 1_000_000_000 * counts // (1000 * counts + self.k1_tenths * norms)


@dataclass(frozen=True)
class LexicalIndex:
    """An inverted index. Its ``postings`` are a plain table, which can be saved and read back."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame) -> LexicalIndex:
        """Build an index from ``doc_id`` and the full ``text``; other columns are not read.

        Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
        Rows with a null id or no terms (e.g. null or empty text) are skipped. Rows with duplicate
        ids count as separate documents. A very long text gets its own segment and is held in
        memory in full.
        """
        rows = docs.select(doc_id().alias("doc_id"), text().alias("text")).dropna()
        return cls(
            written_copy(
                rows.mapInArrow(partial(_build_postings, size=SEGMENT_BYTES), _POSTINGS)
            )
        )

    def new_segments(self, docs: DataFrame) -> DataFrame:
        """Build postings to append to this index, with segment ids after the existing ones."""
        (offset,) = self.postings.agg(coalesce(F.max("segment") + 1, lit(0))).first()
        return self.build(docs).postings.withColumn("segment", col("segment") + offset)

    def with_documents(self, docs: DataFrame) -> LexicalIndex:
        """Return a new index with ``docs`` added. Rankings match those of a full rebuild."""
        return LexicalIndex(self.postings.unionByName(self.new_segments(docs)))

    def without_documents(self, docs: DataFrame) -> LexicalIndex:
        """Return a new index with the given ``doc_id`` values deleted, as if never indexed.

        No text is needed, and only segments containing these documents change. Null, duplicate and
        unknown ids are harmless. To replace documents, call ``with_documents`` afterwards.
        """
        is_directory = col("term") == _DIRECTORY
        indexed_docs = self.postings.filter(is_directory).select(
            "segment", posexplode("doc_ids").alias("place", "doc_id")
        )
        deletes = docs.select(
            doc_id().alias("doc_id"), lit(False).alias("stays")
        ).distinct()
        masks = (
            salted_join(indexed_docs, deletes, ["doc_id"], "left")
            .fillna(True, "stays")
            .groupBy("segment")
            .agg(
                sort_array(collect_list(struct("place", "stays")))["stays"].alias(
                    "stays"
                )
            )
            .filter(array_contains("stays", False))
        )
        keep_mask = col("stays")
        ordinals = col("places")
        # A deleted document keeps its ordinal in the directory, with its length set to zero.
        lengths = zip_with(
            "counts", keep_mask, lambda length, keep: length * keep.cast("int")
        )
        counts = F.filter("counts", lambda _, i: keep_mask[ordinals[i]])
        postings = self.postings.join(broadcast_if_small(masks), "segment", "left")
        for name, updated in (
            ("counts", when(is_directory, lengths).otherwise(counts)),
            ("places", F.filter(ordinals, lambda ordinal: keep_mask[ordinal])),
            ("n_docs", F.size(array_remove("counts", 0))),
        ):
            postings = postings.withColumn(name, nvl2(keep_mask, updated, col(name)))
        return LexicalIndex(postings.filter(col("n_docs") > 0).drop("stays"))

    def search(
        self, queries: DataFrame, k: int = 20, scoring: Bm25 = Bm25()
    ) -> DataFrame:
        """Return each query's top ``k`` documents with a positive score; the smaller id wins ties.

        Reads ``item_id`` and ``text``; every occurrence of a query term counts. The result has
        ``item_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Distinct texts with the same id,
        including null, are merged into one query. Queries with no terms or no matches return no
        rows, as does searching an empty index.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        directories = self.postings.filter(col("term") == _DIRECTORY)
        length = expr("aggregate(counts, 0L, (total, count) -> total + count)")
        n_docs, n_terms = (
            n or 0 for n in directories.agg(F.sum("n_docs"), F.sum(length)).first()
        )

        items = written_copy(_assign_query_ids(queries))
        query_terms = written_copy(_queries_by_term(items))
        term_filter = broadcast_if_small(query_terms.select("term"), stored=True)
        weights = (
            self.postings.join(term_filter, "term", "left_semi")
            .groupBy("term")
            .agg(scoring.weight(F.sum("n_docs"), n_docs).alias("weight"))
            .filter((col("weight") > 0) | (col("term") == _DIRECTORY))
        )
        matched = self.postings.join(
            broadcast_if_small(query_terms.join(weights, "term")), "term"
        )
        tiles = matched.repartition("block", "segment").sortWithinPartitions(
            "block", "segment"
        )
        searcher = _Searcher(k, scoring, n_docs, n_terms, SHORT_SHARE)
        hits = tiles.drop("term").mapInArrow(
            searcher.run, "query long, doc_id long, score long"
        )

        window = Window.partitionBy("query").orderBy(desc("score"), "doc_id")
        ranked = hits.withColumn("rank", row_number().over(window)).filter(
            col("rank") <= k
        )
        return ranked.join(items, "query").select("item_id", "rank", "doc_id", "score")


def _assign_query_ids(queries: DataFrame) -> DataFrame:
    lower = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    terms = flatten(collect_list(regexp_extract_all(lower, lit(_TERM), 0)))
    texts = queries.select("item_id", text().alias("text")).distinct()
    items = (
        texts.groupBy("item_id")
        .agg(terms.alias("terms"))
        .sortWithinPartitions("item_id")
    )
    return items.withColumn("query", monotonically_increasing_id())


def _queries_by_term(items: DataFrame) -> DataFrame:
    """Collect the query ids (``queries``) and term frequencies (``times``) per block and term."""
    n_terms = items.agg(F.sum(F.size(array_distinct("terms")))).first()[0] or 1
    block = pmod(xxhash64("query"), lit(math.ceil(n_terms / QUERY_BLOCK_TERMS)))
    term = explode(array_append("terms", _DIRECTORY))
    occurrences = items.select(block.alias("block"), term.alias("term"), "query")
    term_counts = occurrences.groupBy("block", "term", "query").agg(
        count("*").alias("times")
    )
    query_counts = collect_list(
        when(col("term") != _DIRECTORY, struct("query", "times"))
    )
    return term_counts.groupBy("block", "term").agg(
        query_counts["query"].alias("queries"), query_counts["times"].alias("times")
    )


def _build_postings(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Yield a directory row and one posting list per term for each segment."""
    segments = enumerate(
        blocks(batches, "text", size), TaskContext.get().partitionId() << 32
    )
    for segment, batch in segments:
        lengths, terms = _dictionary_encode_terms(batch["text"])
        if not len(terms):
            continue
        ordinals = np.repeat(np.arange(len(batch)), lengths)
        term_doc_keys = np.sort(
            terms.indices.to_numpy().astype(np.int64) << 32 | ordinals
        )
        starts = np.flatnonzero(run_start_mask(term_doc_keys))
        offsets = np.append(
            np.flatnonzero(run_start_mask(term_doc_keys[starts] >> 32)), len(starts)
        )
        counts = np.diff(starts, append=len(term_doc_keys))
        posting_lists = pa.record_batch(
            {
                "segment": np.full(len(terms.dictionary), segment),
                "term": terms.dictionary,
                "n_docs": np.diff(offsets),
                "places": pa.ListArray.from_arrays(
                    offsets, term_doc_keys[starts].astype(np.int32)
                ),
                "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
                "doc_ids": pa.nulls(len(terms.dictionary), pa.list_(pa.int64())),
            }
        )
        directory = {
            "segment": segment,
            "term": _DIRECTORY,
            "n_docs": np.count_nonzero(lengths),
            "counts": lengths,
            "doc_ids": batch["doc_id"].to_numpy(),
        }
        yield pa.RecordBatch.from_pylist([directory], posting_lists.schema)
        yield posting_lists


def _dictionary_encode_terms(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each text's term count and a dictionary-encoded array of all terms in order."""
    words = WordBatch.of(texts, SPLIT_ON_PUNCTUATION_LOWER)
    offsets = np.append(0, np.cumsum(words.ends - words.starts)).astype(np.int32)
    term_buffer = pa.py_buffer(words.data.replace(b" ", b""))
    terms = pa.StringArray.from_buffers(
        len(words.starts), pa.py_buffer(offsets), term_buffer
    )
    return words.counts, terms.dictionary_encode()


@dataclass(frozen=True)
class _Searcher:
    k: int
    scoring: Bm25
    n_docs: int
    n_terms: int
    short_share: float

    def run(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each query's top-k documents across the segments in one partition."""
        for _, tiles in groupby(
            _iter_tiles(batches), lambda tile: tile["block"][0].as_py()
        ):
            collectors = defaultdict(partial(TopKCollector, self.k))
            for tile in tiles:
                doc_ids, postings_by_query = self._lists_by_query(tile)
                for query, postings in postings_by_query.items():
                    collectors[query].search(
                        postings, doc_ids, self.short_share * len(doc_ids)
                    )
            hits = [
                (query, *hit)
                for query, top_k in collectors.items()
                for hit in top_k.best()
            ]
            columns = np.array(hits, np.int64).reshape(-1, 3).T
            yield pa.record_batch([*columns], ["query", "doc_id", "score"])

    def _lists_by_query(
        self, tile: pa.Table
    ) -> tuple[list[int], dict[int, list[Postings]]]:
        (directory,) = tile.filter(tile["doc_ids"].is_valid()).to_pylist()
        terms = tile.filter(tile["doc_ids"].is_null())
        ordinals, counts = (
            terms[name].combine_chunks().flatten().to_numpy()
            for name in ("places", "counts")
        )
        norms = self.scoring.norms(directory["counts"], self.n_docs, self.n_terms)
        impacts = self.scoring.impacts(counts, norms[ordinals])
        offsets = np.append(0, np.cumsum(terms["n_docs"].to_numpy()))
        max_impacts = np.maximum.reduceat(impacts, offsets[:-1]).tolist()

        postings_by_query = defaultdict(list)
        term_queries = zip(
            *(terms[name].to_pylist() for name in ("weight", "queries", "times"))
        )
        for span, max_impact, (weight, queries, freqs) in zip(
            map(slice, offsets, offsets[1:]), max_impacts, term_queries
        ):
            entries = ordinals[span], impacts[span]
            for query, freq in zip(queries, freqs):
                postings_by_query[query].append(
                    Postings(*entries, max_impact, weight * freq)
                )
        return directory["doc_ids"], postings_by_query


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted rows into tiles: one table per (query block, segment) pair."""

    def iter_slices() -> Iterator[tuple[tuple[int, int], pa.RecordBatch]]:
        for batch in batches:
            block = batch["block"].to_numpy()
            segment = batch["segment"].to_numpy()
            offsets = [
                *np.flatnonzero(run_start_mask(block, segment)).tolist(),
                len(batch),
            ]
            for start, end in zip(offsets, offsets[1:]):
                yield (block[start], segment[start]), batch[start:end]

    for _, tile_slices in groupby(iter_slices(), lambda keyed_slice: keyed_slice[0]):
        yield pa.Table.from_batches([batch for _, batch in tile_slices])
