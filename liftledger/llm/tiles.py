"""Tiled pairwise comparison within groups of any size, without materialising all pairs.

A group too large for one task is split into blocks, and each task compares a pair of blocks (a
*tile*). It returns a spanning forest of its matches, so output is linear in the number of members.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from liftledger.llm.arrays import (
    blocks,
    expand_ranges,
    binary_to_matrix,
    run_start_mask,
    slice_by_weight,
)
from liftledger.llm.minhash import MultiIndex, Similarity
from liftledger.scaling import broadcast_if_small

# Approximate limits per block: bytes of signatures and texts, or members, whichever is hit first.
TILE_BYTES, TILE_MEMBERS = 1 << 20, 256
# Number of signature pairs compared per batch.
_PAIRS = 8192

_TILE = ("group", "low", "high")


def spanning_links(
    members: DataFrame,
    payloads: DataFrame,
    index: MultiIndex,
    similarity: Similarity | None = None,
) -> DataFrame:
    """Return edges (``a``, ``b``) that connect the nodes of all matching members in each group.

    ``members`` has ``group``, ``doc_id``, ``node`` (the ID used in edges), ``component`` (the
    current connected component) and ``host`` (whether that is the group's host component). Members
    of different components match if their signatures are within the index radius and, when
    ``similarity`` is given, their texts meet its threshold. ``payloads`` holds the signatures and
    texts, keyed by ``doc_id``.

    Host members are already connected and need no comparison with each other, so the cost of a
    large host component depends on the number of non-host members (``guests``).
    """
    row_bytes = octet_length("signature")
    if similarity:
        row_bytes += octet_length("text")
    else:
        payloads = payloads.drop("text")
    row_bytes = greatest(row_bytes, lit(TILE_BYTES // TILE_MEMBERS))

    def count_blocks(is_host: bool):
        return ceil(F.sum(when(col("host") == is_host, col("weight"))) / TILE_BYTES)

    large_groups_df = (
        members.join(payloads.select("doc_id", row_bytes.alias("weight")), "doc_id")
        .groupBy("group")
        .agg(
            count_blocks(is_host=False).alias("guests"),
            count_blocks(is_host=True).alias("hosts"),
        )
        .fillna(0)
        .filter("guests > 1 OR hosts > 1")
    )
    # Non-host blocks are numbered first and pair with every block; host blocks pair only with them.
    doc_hash = xxhash64("doc_id")
    block_id = (
        when(col("guests").isNull(), 0)
        .when(col("host"), col("guests") + pmod(doc_hash, "hosts"))
        .otherwise(pmod(doc_hash, "guests"))
    )
    n_paired_blocks = col("guests") + when(col("host"), 0).otherwise(col("hosts"))
    tiles_df = (
        members.join(payloads, "doc_id")
        .join(broadcast_if_small(large_groups_df), "group", "left")
        .withColumn("block", block_id)
        .withColumn(
            "partner", explode(sequence(lit(0), greatest(n_paired_blocks - 1, lit(0))))
        )
        .select(
            "group",
            least("block", "partner").alias("low"),
            greatest("block", "partner").alias("high"),
            expr("host OR block > partner AS passive"),
            "node",
            "component",
            *payloads.drop("doc_id").columns,
        )
    )
    sorted_df = tiles_df.repartition(*_TILE).sortWithinPartitions(*_TILE, "passive")
    find_edges = partial(_find_tile_edges, index=index, similarity=similarity)
    return sorted_df.mapInArrow(find_edges, "a long, b long")


def _find_tile_edges(
    batches: Iterable[pa.RecordBatch], index: MultiIndex, similarity: Similarity | None
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_tile(
        blocks(batches, "text" if similarity else "signature", TILE_BYTES)
    ):
        signatures = binary_to_matrix(rows["signature"], np.uint16)
        components = rows["component"].to_numpy()
        sets = similarity.sets(rows["text"]) if similarity else None
        nodes, row_to_node = np.unique(rows["node"].to_numpy(), return_inverse=True)
        tree_ids, edges = np.arange(len(nodes)), []
        for left, right in _candidate_pairs(rows):
            is_disconnected = (
                tree_ids[row_to_node[left]] != tree_ids[row_to_node[right]]
            )
            is_disconnected &= components[left] != components[right]
            left = left[is_disconnected]
            right = right[is_disconnected]
            in_radius = index.within_radius(signatures[left], signatures[right])
            for left_row, right_row in zip(
                left[in_radius].tolist(), right[in_radius].tolist()
            ):
                a = row_to_node[left_row]
                b = row_to_node[right_row]
                if tree_ids[a] != tree_ids[b] and (
                    not sets or similarity.holds(sets[left_row], sets[right_row])
                ):
                    tree_ids[tree_ids == tree_ids[b]] = tree_ids[a]
                    edges.append((a, b))
        if edges:
            yield pa.record_batch(dict(zip("ab", nodes[np.array(edges).T])))


def _tile_starts(rows: pa.Table) -> np.ndarray:
    return np.flatnonzero(run_start_mask(*(rows[name].to_numpy() for name in _TILE)))


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Realign sorted batches to tile boundaries so that no tile is split."""
    buffered = []
    for batch in batches:
        rows = pa.Table.from_batches([*buffered, batch])
        last_tile_start = int(_tile_starts(rows)[-1])
        buffered = rows[last_tile_start:].to_batches()
        if last_tile_start:
            yield rows[:last_tile_start]
    if buffered:
        yield pa.Table.from_batches(buffered)


def _candidate_pairs(rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each active row with its tile's passive rows, or all later rows in a single-block tile."""
    tile_starts = _tile_starts(rows)
    tile_sizes = np.diff(tile_starts, append=len(rows))
    is_active = ~rows["passive"].to_numpy()
    first_passive = np.repeat(
        tile_starts + np.add.reduceat(is_active, tile_starts, dtype=np.int64),
        tile_sizes,
    )
    is_single_block = rows["low"].to_numpy() == rows["high"].to_numpy()
    right_starts = np.where(is_single_block, np.arange(len(rows)) + 1, first_passive)
    pair_counts = (
        np.repeat(tile_starts + tile_sizes, tile_sizes) - right_starts
    ) * is_active
    for row_slice in slice_by_weight(pair_counts, _PAIRS):
        left, right = expand_ranges(right_starts[row_slice], pair_counts[row_slice])
        yield left + row_slice.start, right
