"""Blocked Bloom filters stored as DataFrames, built by one aggregation and probed by one join.

A key hashes to one block of eight 64-bit words and sets one bit in each (Putze, Sanders and
Singler, 2007). Only non-empty blocks are stored as rows, so a filter is small for few keys and
bounded by its block count for many, and keys need not be counted up front. Filters with the same
block count can be merged with a bitwise OR.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, lit, pmod, xxhash64

from liftledger.scaling import estimate_size_bytes, fits_broadcast

WORDS = [f"word{number}" for number in range(8)]
FILTER = {"block": "int", **dict.fromkeys(WORDS, "bigint")}
# The false positive rate is about 1 in 1,000 at this load, and 1 in 30 at twice the load.
KEYS_PER_BLOCK = 32
# Block count for a broadcast runtime filter: at most 16 MB, sized for about ten million keys.
RUNTIME_BLOCKS = 200_000
# Below this input size, shuffling the rows is faster than building a filter.
WORTH_FILTERING_BYTES = 8 * 1024 * 1024
_BLOCK_BYTES = 80


def block_merge_aggregates() -> list[Column]:
    """Return the bitwise OR aggregates that merge the rows of one block."""
    return [bit_or(word).alias(word) for word in WORDS]


def build_bloom_filter(
    rows: DataFrame, key: Sequence[str], num_blocks: int, by: Sequence[str] = ()
) -> DataFrame:
    """Build a Bloom filter on the ``key`` columns, or one filter per ``by`` group."""
    bit_masks = [
        expr(_bit_mask_sql(number)).alias(word) for number, word in enumerate(WORDS)
    ]
    block_masks = _with_bloom_hashes(rows, key, num_blocks).select(
        *by, "block", *bit_masks
    )
    return block_masks.groupBy(*by, "block").agg(*block_merge_aggregates())


def probe_bloom_filters(
    rows: DataFrame,
    filters: DataFrame,
    key: Sequence[str],
    num_blocks: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each row once per filter that may contain its key, with that filter's other columns."""
    all_bits_set = " AND ".join(
        f"({word} & {_bit_mask_sql(number)}) != 0" for number, word in enumerate(WORDS)
    )
    candidates = _with_bloom_hashes(rows, key, num_blocks).join(filters, [*by, "block"])
    return candidates.filter(all_bits_set).drop("_bits", *FILTER)


def bloom_semi_join(
    rows: DataFrame, build_side: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Semi-join ``rows`` to ``build_side`` without shuffling ``rows``; may keep false positives.

    Matching is null-safe, and the join key must have the same types on both sides. All rows are
    returned if the filter is saturated or the input is too small to be worth filtering.
    """
    if estimate_size_bytes(rows) < WORTH_FILTERING_BYTES:
        return rows
    bloom_filter = build_bloom_filter(build_side, key, RUNTIME_BLOCKS)
    if fits_broadcast(RUNTIME_BLOCKS, RUNTIME_BLOCKS * _BLOCK_BYTES):
        bloom_filter = broadcast(bloom_filter)
    return probe_bloom_filters(rows, bloom_filter, key, RUNTIME_BLOCKS)


def _with_bloom_hashes(
    rows: DataFrame, key: Sequence[str], num_blocks: int
) -> DataFrame:
    key_hash = xxhash64(*key)
    block_index = pmod(key_hash, lit(num_blocks)).cast("int")
    return rows.withColumns({"block": block_index, "_bits": xxhash64(key_hash)})


def _bit_mask_sql(number: int) -> str:
    return f"shiftleft(1L, int(shiftright(_bits, {6 * number}) & 63))"
