"""Near-duplicate clustering using a multi-index Hamming join of MinHash signatures.

1. Documents with identical shingle sets are deduplicated.
2. Signatures that share a multi-index key form a bucket, with the smallest id as its leader.
3. Each document is compared with the leaders it shares the most keys with. This connects nearly
   all of any near-duplicate cluster, at a cost linear in the cluster size.
4. Large buckets are pruned of members with too many unique shingles to match any other member.
5. The remainder is searched exhaustively. Bucket members from different components whose signatures
   are within the radius form neighbourhoods, within which the full shingle sets are compared.

Every pair within the Hamming radius is therefore verified, rejected or already connected.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from liftledger.llm.arrays import blocks, group_into_lists, binary_to_matrix
from liftledger.llm.components import connected_components
from liftledger.llm.crowds import prune_large_buckets
from liftledger.llm.frames import doc_id, keyed_texts, row_key, text, with_lookup
from liftledger.llm.minhash import MultiIndex, Similarity
from liftledger.llm.occurrences import OccurrenceChunk, SharedHashSearch
from liftledger.llm.tiles import spanning_links
from liftledger.llm.words import BLOCK_BYTES
from liftledger.scaling import salted_join, union_all, written_copy

# Bytes of signatures to batch together before their keys are shuffled.
CHUNK_BYTES = 2 << 20
# Maximum leaders tried in step 3, and the minimum fraction of a document's keys each must share.
# Both affect performance only.
_LEADERS_TRIED, _LEADER_SHARE = 3, 0.04
# Maximum false negative rate allowed for an index, for pairs exactly at the threshold.
_MAX_MISS_RATE = 1e-3

_SKETCHES = "row binary, doc_id long, n_shingles long, digest binary, signature binary"
_BUCKETS = "row binary, doc_id long, buckets array<struct<leader: long, key: long>>, likely array<long>"


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    index: MultiIndex = MultiIndex(),
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity >= ``threshold``.

    Words are split on ASCII whitespace, with A-Z lowercased; a text shorter than a shingle is one
    shingle. Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected
    component) and ``kept`` (whether that is the document's own id). Every edge is verified against
    the full sets. The default ``index`` misses two in a million pairs at exactly 0.75.

    Text that is null or has no words never matches. Neither does a row with a null id, which is
    kept and has a null component. Rows that share an id share a component. Each text and its
    shingle hashes are held in task memory in full, however long the text is.
    """
    if index.miss_rate(threshold) > _MAX_MISS_RATE:
        raise ValueError(
            f"{index} would miss pairs at {threshold}; allow more errors per chunk"
        )
    similarity = Similarity(shingle_words, Fraction(str(threshold)))
    rows = docs.select(
        row_key().alias("row"), doc_id().alias("doc_id"), text().alias("text")
    )
    compute_sketches = partial(_compute_signatures, similarity=similarity, index=index)
    sketches = written_copy(rows.mapInArrow(compute_sketches, _SKETCHES))

    eligible = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    representative = F.min(struct("doc_id", "row", "signature")).alias("first")
    distinct = written_copy(
        eligible.groupBy("digest").agg(representative).select("digest", "first.*")
    )
    exact_edges = salted_join(
        eligible.select("digest", col("doc_id").alias("a")),
        distinct.select("digest", col("doc_id").alias("b")),
        ["digest"],
        "inner",
    )
    near_edges = _find_near_duplicate_edges(
        distinct.drop("digest"), keyed_texts(docs), similarity, index
    )
    components = connected_components(
        union_all([exact_edges.drop("digest"), near_edges])
    )

    lookup = sketches.select("row", "doc_id", "n_shingles").distinct()
    rows_with_id = lookup.filter("doc_id IS NOT NULL")
    lookup = union_all(
        [
            rows_with_id.join(components.toDF("doc_id", "component"), "doc_id", "left"),
            lookup.filter("doc_id IS NULL"),
        ]
    )
    return with_lookup(docs, lookup.drop("doc_id"), _dedup_result)


def _dedup_result(found: Column) -> Column:
    component = coalesce(found.component, doc_id())
    return struct(
        found.n_shingles.alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(doc_id()).alias("kept"),
    )


def _find_near_duplicate_edges(
    signatures: DataFrame, texts: DataFrame, similarity: Similarity, index: MultiIndex
) -> DataFrame:
    """Return edges connecting all near-duplicates among documents with distinct shingle sets."""
    key_search = SharedHashSearch(
        scan=partial(_index_keys, index=index),
        check="u2",
        rank={"doc_id": "i8"},
        report=partial(_buckets, index=index),
        schema=_BUCKETS,
    )
    n_keys = signatures.count() * index.keys_per_signature
    doc_buckets = written_copy(key_search.run(signatures, n_keys))
    payloads = written_copy(
        signatures.join(doc_buckets, "row", "left_semi")
        .join(texts.drop("doc_id"), "row")
        .dropDuplicates(["row"])
        .drop("row")
    )

    leader_components = connected_components(
        _find_leader_edges(doc_buckets, payloads, similarity, index)
    )
    sized_components = _with_component_sizes(leader_components)
    members = _with_components(
        doc_buckets.select("doc_id", "buckets"), sized_components
    )
    members = members.withColumn("group", explode("buckets")).drop("buckets")
    members = _with_largest_component(
        written_copy(members.withColumn("group", xxhash64("group")))
    )
    groups = _regroup_unresolved_buckets(
        prune_large_buckets(members, payloads, similarity)
    )
    candidate_edges = spanning_links(
        groups.withColumn("node", col("doc_id")), payloads, index
    )

    neighbours = connected_components(candidate_edges).toDF("doc_id", "group")
    neighbours = _with_largest_component(
        written_copy(_with_components(neighbours, sized_components))
    )
    neighbours = written_copy(neighbours.withColumn("node", col("component")))
    return leader_components.toDF("a", "b").union(
        spanning_links(neighbours, payloads, index, similarity)
    )


def _find_leader_edges(
    doc_buckets: DataFrame,
    payloads: DataFrame,
    similarity: Similarity,
    index: MultiIndex,
) -> DataFrame:
    pairs = doc_buckets.select("doc_id", explode("likely").alias("leader"))
    leaders = payloads.select(
        col("doc_id").alias("leader"),
        col("signature").alias("leader_signature"),
        col("text").alias("leader_text"),
    )
    candidates = salted_join(pairs, leaders, ["leader"], "inner").join(
        payloads, "doc_id"
    )
    return candidates.mapInArrow(
        partial(_verify_candidate_pairs, similarity=similarity, index=index),
        "a long, b long",
    )


def _with_component_sizes(components: DataFrame) -> DataFrame:
    """Return each linked document's ``component``, with its document count as ``size``."""
    sizes = components.groupBy("component").agg(count("*").alias("size"))
    sized_components = salted_join(components, sizes, ["component"], "inner")
    return written_copy(sized_components.withColumnRenamed("node", "doc_id"))


def _with_components(members: DataFrame, sized_components: DataFrame) -> DataFrame:
    singleton_defaults = {
        "component": coalesce("component", "doc_id"),
        "size": coalesce("size", lit(1)),
    }
    return members.join(sized_components, "doc_id", "left").withColumns(
        singleton_defaults
    )


def _with_largest_component(members: DataFrame) -> DataFrame:
    """Keep groups that span multiple components, flagging members of the largest as ``host``."""
    # The hash-based fraction breaks ties between components consistently across groups.
    size_with_tiebreak = col("size") + pmod(xxhash64("component"), lit(1 << 20)) / (
        1 << 20
    )
    largest_components = (
        members.groupBy("group")
        .agg(
            max_by("component", size_with_tiebreak).alias("host_component"),
            (F.min("component") < F.max("component")).alias("mixed"),
        )
        .filter("mixed")
        .drop("mixed")
    )
    joined = salted_join(members, written_copy(largest_components), ["group"], "inner")
    return joined.withColumn("host", col("component") == col("host_component"))


def _regroup_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Regroup buckets that span multiple components without losing any candidate pair.

    One component can be the largest (``host``) in hundreds of buckets. These are merged into a
    single group with all their members. Each bucket's non-host members also stay in their original
    group, so they are still compared with each other.
    """
    merged_group = struct(xxhash64("host_component").alias("group"), "host")
    original_group = struct("group", "host")
    assignments = when(col("host"), array(merged_group)).otherwise(
        array(merged_group, original_group)
    )
    regrouped = members.select("doc_id", "component", inline(assignments))
    return written_copy(regrouped.distinct())


def _compute_signatures(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches, "text", BLOCK_BYTES):
        shingle_sets = similarity.sets(batch["text"])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    hashlib.sha256(shingles).digest()[:16] for shingles in shingle_sets
                ],
                "signature": [
                    signature.tobytes() for signature in index.signatures(shingle_sets)
                ],
            }
        )


def _index_keys(
    batches: Iterable[pa.RecordBatch], index: MultiIndex
) -> Iterator[OccurrenceChunk]:
    for batch in blocks(batches, "signature", CHUNK_BYTES):
        keys = index.keys(binary_to_matrix(batch["signature"], np.uint16)).ravel()
        doc_ids = batch["doc_id"].to_numpy()
        fields = {
            "place": np.arange(len(keys)),
            "check": keys >> 32,
            "doc_id": np.repeat(doc_ids, index.keys_per_signature),
        }
        yield OccurrenceChunk(keys, fields, (batch["row"].to_pylist(), doc_ids))


def _buckets(
    notes: tuple, places: np.ndarray, firsts: np.ndarray, index: MultiIndex
) -> pa.Table:
    """Return each document's shared buckets and the leaders it is likely a near-duplicate of."""
    row_keys, doc_ids = notes
    row_indices, key_indices = np.divmod(places, index.keys_per_signature)
    leaders = np.ascontiguousarray(firsts["doc_id"])
    matched_rows, buckets = group_into_lists(
        row_indices, leader=leaders, key=key_indices
    )
    offsets = buckets.offsets.to_pylist()
    min_shared_keys = _LEADER_SHARE * index.keys_per_signature
    candidate_leaders = []
    for current_id, start, end in zip(
        doc_ids[matched_rows].tolist(), offsets, offsets[1:]
    ):
        leader_counts = Counter(leaders[start:end].tolist())
        del leader_counts[current_id]
        candidate_leaders.append(
            [
                leader
                for leader, n in leader_counts.most_common(_LEADERS_TRIED)
                if n >= min_shared_keys
            ]
        )
    return pa.table(
        {
            "row": pa.array(row_keys, pa.binary()).take(matched_rows),
            "doc_id": doc_ids[matched_rows],
            "buckets": buckets,
            "likely": pa.array(candidate_leaders, pa.list_(pa.int64())),
        }
    )


def _verify_candidate_pairs(
    batches: Iterable[pa.RecordBatch], similarity: Similarity, index: MultiIndex
) -> Iterator[pa.RecordBatch]:
    """Keep the (document, leader) pairs within the Hamming radius that meet the Jaccard threshold."""
    for batch in blocks(batches, "text", BLOCK_BYTES):
        signatures = (
            binary_to_matrix(batch[name], np.uint16)
            for name in ("signature", "leader_signature")
        )
        candidates = batch.filter(index.within_radius(*signatures))
        shingle_sets = similarity.sets(candidates["text"]), similarity.sets(
            candidates["leader_text"]
        )
        verified = candidates.filter(
            pa.array(map(similarity.holds, *shingle_sets), pa.bool_())
        )
        yield pa.record_batch({"a": verified["doc_id"], "b": verified["leader"]})
