"""Deduplicate purchases across batches by tracking those a job has already counted.

Each merge appends its new purchases as one immutable partition. A fixed-size Bloom filter per day
identifies nearly all new purchases without reading those partitions. For possible duplicates, it
gives the range of merges that could contain the original, and only those partitions are read.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftledger.columns import DAY
from liftledger.functions.dates import on_days
from liftledger.operators import bloom
from liftledger.operators.revenue import PURCHASE_DEDUP_KEYS
from liftledger.scaling import distinct_values, join_null_safe
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.partitions import read_partitions, write_snapshot
from liftledger.sources.schemas import PURCHASES

# The filter uses two bytes per expected purchase. Exceeding the estimate is slower but still exact.
PURCHASES_PER_DAY = 2_000_000

_BLOOM_FILTER_SCHEMA = {
    DAY: "date",
    **bloom.FILTER,
    "first_merge": "int",
    "last_merge": "int",
}


class SeenPurchases:
    """Purchase deduplication state, with Bloom ``filters`` sized for ``per_day`` purchases."""

    def __init__(self, store: MergeStore, per_day: int = PURCHASES_PER_DAY) -> None:
        self._store = store
        self._path = f"{store.path}/seen"
        self._blocks = math.ceil(per_day / bloom.KEYS_PER_BLOCK)
        merge_fn = make_merge_fn(
            [DAY, "block"], [*bloom.block_merge_aggregates(), *_merge_range_aggs()]
        )
        self.filters = MergeTable(
            store, f"seen_filters_{self._blocks}", _BLOOM_FILTER_SCHEMA, merge_fn, DAY
        )
        if store.merges() and not store.has_table(self.filters):
            raise ValueError(
                f"{store.path} was sized for another number of purchases per day"
            )

    def admit(self, purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Store the purchases that did not appear in an earlier batch.

        ``purchases`` must be distinct and cheap to read. Returns the new purchases and their rows
        for ``filters``. The purchases count as seen only once those rows are merged; otherwise the
        next batch overwrites them.
        """
        spark = self._store.spark
        merge_id = self._store.merges() + 1
        new_df = self._unseen(purchases) if self.filters.batches() else purchases
        write_snapshot(new_df, f"{self._path}/merge={merge_id}", "parquet", order=[DAY])
        new_df = read_partitions(
            spark, self._path, dict(new_df.dtypes), [f"merge={merge_id}"]
        )
        range_cols = dict.fromkeys(["first_merge", "last_merge"], lit(merge_id))
        return new_df, bloom.build_bloom_filter(
            new_df, PURCHASE_DEDUP_KEYS, self._blocks, [DAY]
        ).withColumns(range_cols)

    def _unseen(self, purchases: DataFrame) -> DataFrame:
        filters = self.filters.partials(distinct_values(purchases, DAY))
        candidates = bloom.probe_bloom_filters(
            purchases, filters, PURCHASE_DEDUP_KEYS, self._blocks, [DAY]
        )
        if not (
            merge_ranges := candidates.groupBy(DAY).agg(*_merge_range_aggs()).collect()
        ):
            return purchases
        partitions = {
            f"merge={n}"
            for _, first, last in merge_ranges
            for n in range(first, last + 1)
        }
        stored = read_partitions(self._store.spark, self._path, PURCHASES, partitions)
        same_day_df = stored.filter(on_days(DAY, [day for day, _, _ in merge_ranges]))
        seen_df = bloom.bloom_semi_join(same_day_df, purchases, PURCHASE_DEDUP_KEYS)
        return join_null_safe(purchases, seen_df, PURCHASE_DEDUP_KEYS, "left_anti")


def _merge_range_aggs() -> list[Column]:
    return [
        F.min("first_merge").alias("first_merge"),
        F.max("last_merge").alias("last_merge"),
    ]
