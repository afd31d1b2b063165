"""Incrementally maintained table of each user's lifetime revenue and maximum progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from liftledger.columns import DAY, RECEIVED_AT, USER
from liftledger.functions.dates import utc_month
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.revenue import dedup_purchases, max_progress
from liftledger.scaling import checkpoint, distinct_values, union_all
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.seen_purchases import PURCHASES_PER_DAY, SeenPurchases

USER_TOTALS_SCHEMA = {
    USER: "string",
    "first_date": "date",
    "last_date": "date",
    "purchases": "bigint",
    "total_ad_revenue": "double",
    "total_iap_revenue": "double",
    "max_world": "bigint",
    "max_level": "bigint",
}


def _lifetime_aggregates() -> list[Column]:
    sum_cols = ("purchases", "total_ad_revenue", "total_iap_revenue")
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        *[sum_or_zero(name).alias(name) for name in sum_cols],
        *[max_progress()[name].alias(name) for name in ("max_world", "max_level")],
    ]


class UserTotals:
    """Per-user totals, with the state needed to deduplicate purchases across batches.

    Each batch appends one row per user in that batch, regardless of the table size.
    """

    def __init__(
        self, spark: SparkSession, root: str, purchases_per_day: int = PURCHASES_PER_DAY
    ) -> None:
        self.store = MergeStore(spark, f"{root}/user_totals")
        merge_fn = make_merge_fn([USER], _lifetime_aggregates())
        self.table = MergeTable(self.store, "users", USER_TOTALS_SCHEMA, merge_fn)
        self._seen = SeenPurchases(self.store, purchases_per_day)

    def merge(
        self, batch_id: int, ad_events: DataFrame, currency_events: DataFrame
    ) -> None:
        """Merge a batch of new events. Batch IDs must increase; replaying a batch is a no-op."""
        if self.store.has_merged(batch_id):
            return
        date_exprs = f"{DAY} AS first_date", f"{DAY} AS last_date"
        ad_revenue = ad_events.filter(all_not_null(USER, DAY)).selectExpr(
            USER,
            *date_exprs,
            "ad_revenue AS total_ad_revenue",
            "max_world",
            "max_level",
        )
        purchases = dedup_purchases(currency_events.filter(all_not_null(USER))).drop(
            "copies"
        )
        new_purchases, filters = self._seen.admit(checkpoint(purchases))
        iap_revenue = new_purchases.selectExpr(
            USER, *date_exprs, "1L AS purchases", "price_usd AS total_iap_revenue"
        )
        changes = self.table.fold(union_all([ad_revenue, iap_revenue]))
        self.store.merge(batch_id, {self.table: changes, self._seen.filters: filters})

    def catch_up(self, ad_events: DataFrame, currency_events: DataFrame) -> None:
        """Merge unprocessed events from the two full event tables, one batch per UTC arrival month.

        The batch ID is the batch's latest arrival timestamp in microseconds. It serves as a
        high-water mark, so processing can resume from the table's own state, even mid-month.
        """
        arrivals = ad_events.select(RECEIVED_AT).union(
            currency_events.select(RECEIVED_AT)
        )
        by_month = arrivals.filter(self._unmerged()).groupBy(utc_month(RECEIVED_AT))
        last_arrivals = by_month.agg(unix_micros(F.max(RECEIVED_AT)).alias("batch"))
        for batch_id in distinct_values(last_arrivals, "batch"):
            in_batch = self._unmerged() & (
                col(RECEIVED_AT) <= timestamp_micros(lit(batch_id))
            )
            self.merge(
                batch_id, ad_events.filter(in_batch), currency_events.filter(in_batch)
            )

    def _unmerged(self) -> Column:
        last_batch_id = self.store.last_batch()
        return (
            lit(True)
            if last_batch_id is None
            else col(RECEIVED_AT) > timestamp_micros(lit(last_batch_id))
        )
