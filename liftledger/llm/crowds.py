"""Prune oversized LSH buckets caused by shared boilerplate, without losing any matches.

Pages from the same site can share most of their shingles without being near-duplicates. They
collide in many buckets, where they would be compared pairwise. However, a shingle that occurs in no
other component of the bucket can only increase the size of the union. If two documents have ``p``
and ``q`` such *private* shingles, and one of them has only ``s`` other shingles, their Jaccard
similarity is at most ``s / (s + p + q)``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, struct, when, xxhash64

from liftledger.llm.arrays import blocks, run_start_mask
from liftledger.llm.minhash import Similarity
from liftledger.llm.occurrences import OccurrenceChunk, SharedHashSearch
from liftledger.scaling import broadcast_if_small, written_copy

# Buckets with more non-host members than this are pruned. Affects performance only.
CROWD = 32
# Bytes of text to combine into one chunk before shuffling its shingles.
CHUNK_BYTES = 4 << 20
_BYTES_PER_SHINGLE = 5


def prune_large_buckets(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of oversized buckets that cannot match any other component.

    ``members`` has ``group``, ``doc_id``, ``component``, the component's ``size`` and a ``host``
    flag.
    """
    members = written_copy(members)
    non_host_counts = members.filter("NOT host").groupBy("group").count()
    large_buckets = written_copy(
        non_host_counts.filter(col("count") > CROWD).select("group")
    )
    if large_buckets.isEmpty():
        return members
    flags = broadcast_if_small(
        large_buckets.withColumn("crowded", lit(True)), stored=True
    )
    flagged = members.join(flags, "group", "left")
    docs = flagged.groupBy("doc_id", "component", "size").agg(
        F.max("crowded").alias("crowded")
    )
    docs = docs.filter("crowded").join(texts.select("doc_id", "text"), "doc_id")

    bounds = written_copy(
        flagged.join(_shingle_bounds(docs, similarity), "doc_id", "left")
    )
    min_private = (
        bounds.filter("crowded").groupBy("group").agg(F.min("private").alias("least"))
    )
    numer, denom = similarity.threshold.as_integer_ratio()
    can_match = (
        f"least IS NULL OR shared * {denom} >= (shared + private + least) * {numer}"
    )
    return bounds.join(broadcast_if_small(min_private), "group", "left").filter(
        can_match
    )


def _shingle_bounds(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Bound each document's shingle counts: ``shared`` from above and ``private`` from below.

    Documents in a small component are partitioned together, and only the union of their shingles
    is shuffled. If a component is split anyway, this only overestimates its shared shingles.
    """
    docs = written_copy(docs)
    est_shingles = (
        docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_SHINGLE
    partition_key = when(col("size") <= CROWD, col("component")).otherwise(
        col("doc_id")
    )
    sort_key = struct("component", "doc_id", xxhash64("text"))
    search = SharedHashSearch(
        scan=partial(_shingle_union_chunks, similarity=similarity),
        rank={},
        report=_count_shared_shingles,
        schema="doc_id long, shared long, private long",
    )
    counts = search.run(
        docs.repartition(partition_key).withColumn("row", sort_key), est_shingles
    )
    loosest_bounds = F.max("shared").alias("shared"), F.min("private").alias("private")
    return counts.groupBy("doc_id").agg(*loosest_bounds)


def _shingle_union_chunks(
    batches: Iterable[pa.RecordBatch], similarity: Similarity
) -> Iterator[OccurrenceChunk]:
    for batch in blocks(batches, "text", CHUNK_BYTES):
        sets, is_start = similarity.sets(batch["text"]), run_start_mask(
            batch["component"].to_numpy()
        )
        offsets = [*np.flatnonzero(is_start), len(sets)]
        unions = [
            np.unique(np.concatenate(sets[start:end]))
            for start, end in pairwise(offsets)
        ]
        union_ends = np.cumsum([*map(len, unions)])
        sizes = np.array([*map(len, sets)])
        notes = batch["doc_id"].to_numpy(), sizes, np.cumsum(is_start) - 1, union_ends
        yield OccurrenceChunk(
            np.concatenate(unions), {"place": np.arange(union_ends[-1])}, notes
        )


def _count_shared_shingles(notes: tuple, places: np.ndarray, _: np.ndarray) -> pa.Table:
    doc_ids, sizes, union_indices, union_ends = notes
    union_counts = np.bincount(
        union_ends.searchsorted(places, "right"), minlength=len(union_ends)
    )
    shared = np.minimum(sizes, union_counts[union_indices])
    return pa.table({"doc_id": doc_ids, "shared": shared, "private": sizes - shared})
