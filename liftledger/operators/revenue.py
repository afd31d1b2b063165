"""Aggregate ad and currency events into revenue per user and day.

All downstream joins on user ID start from these rollups. They aggregate before shuffling to limit
skew: even a placeholder ID with a third of all events is reduced to one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    struct,
)

from liftledger.columns import DAY, EVENT_NAME, USER
from liftledger.functions.dates import MICROS_PER_SECOND, time_bucket
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.ordering import with_row_number
from liftledger.scaling import aggregate_by_user_day, union_all

IMPRESSION_EVENT = "ad_impression"
# Priced events that match on all of these columns are duplicates of one purchase.
PURCHASE_DEDUP_KEYS = [DAY, USER, "product_id", "minute_bucket", "price_usd"]
DEDUP_BUCKET_SECONDS = 60
# Round spend before ranking so floating-point summation order cannot break a tie.
RANKING_DECIMALS = 6


def max_progress() -> Column:
    """Aggregate to the highest (world, level) pair; level numbers restart in each world."""
    return F.max(struct("max_world", "max_level"))


def ad_merge_aggregates() -> list[Column]:
    """Return the expressions that merge partial ad event aggregates for a user and day."""
    return [
        *[F.sum(name).alias(name) for name in ("revenue_sum", "ad_impression_count")],
        *[
            F.max(name).alias(name)
            for name in ("max_time_in_game", "max_session_number")
        ],
        *[max_progress()[name].alias(name) for name in ("max_world", "max_level")],
    ]


def daily_ad_revenue(ad_events: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Aggregate revenue, impressions and progress per day and user; null users form one group.

    Revenue is summed regardless of event name. Events are first hash-aggregated per world, so the
    sort needed for the highest (world, level) pair processes few rows. ``extra`` aggregates, such
    as a maximum aliased to its input column, are applied in both stages.
    """
    per_world = (
        ad_events.filter(all_not_null(DAY))
        .groupBy(USER, DAY, "max_world")
        .agg(
            F.sum("ad_revenue").alias("revenue_sum"),
            count_if(col(EVENT_NAME) == IMPRESSION_EVENT).alias("ad_impression_count"),
            F.max("time_in_game").alias("max_time_in_game"),
            F.max("session_number").alias("max_session_number"),
            F.max("max_level").alias("max_level"),
            *extra,
        )
    )
    return aggregate_by_user_day(per_world, [*ad_merge_aggregates(), *extra])


def filter_priced_events(
    currency_events: DataFrame, bucket_seconds: int = DEDUP_BUCKET_SECONDS
) -> DataFrame:
    """Keep events with a date and USD price (gifts and refunds too) and add ``minute_bucket``."""
    priced_events = currency_events.filter(all_not_null(DAY, "price_usd"))
    return priced_events.withColumn(
        "minute_bucket", time_bucket("event_timestamp", bucket_seconds)
    )


def dedup_purchases(
    currency_events: DataFrame, bucket_seconds: int = DEDUP_BUCKET_SECONDS
) -> DataFrame:
    """Deduplicate purchases per time bucket (a clock minute by default) and count ``copies``."""
    priced_events = filter_priced_events(currency_events, bucket_seconds)
    return priced_events.groupBy(*PURCHASE_DEDUP_KEYS).agg(count("*").alias("copies"))


def daily_iap_revenue(currency_events: DataFrame) -> DataFrame:
    """Sum deduplicated in-app purchase revenue per day and user."""
    purchases = dedup_purchases(currency_events)
    return purchases.groupBy(DAY, USER).agg(
        F.sum("price_usd").alias("total_usd_revenue")
    )


def daily_revenue(daily_ad: DataFrame, daily_iap: DataFrame) -> DataFrame:
    """Return ``ad_revenue`` and ``iap_revenue`` for each user and day present in either input."""
    amounts = union_all(
        [
            daily_ad.select(USER, DAY, "revenue_sum"),
            daily_iap.select(USER, DAY, "total_usd_revenue"),
        ]
    )
    return amounts.groupBy(USER, DAY).agg(
        sum_or_zero("revenue_sum").alias("ad_revenue"),
        sum_or_zero("total_usd_revenue").alias("iap_revenue"),
    )


def event_amounts(
    ad_events: DataFrame, currency_events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ad events and purchases with amount columns renamed to match the daily tables.

    They can replace those tables wherever the caller already sums amounts per user and day, which
    avoids the rollup shuffles.
    """
    return (
        ad_events.filter(all_not_null(DAY)).withColumnRenamed(
            "ad_revenue", "revenue_sum"
        ),
        dedup_purchases(currency_events).withColumnRenamed(
            "price_usd", "total_usd_revenue"
        ),
    )


def rank_spenders(daily_iap: DataFrame) -> DataFrame:
    """Add a ``position`` that ranks each day's buyers by descending spend, then by user ID."""
    rounded_spend = F.round("total_usd_revenue", RANKING_DECIMALS)
    order = [desc("total_usd_revenue"), USER]
    return with_row_number(
        daily_iap.withColumn("total_usd_revenue", rounded_spend), [DAY], order
    )


def duplicate_purchase_impact(currency_events: DataFrame) -> DataFrame:
    """Report the effect of deduplication and the likely duplicates it misses, per day and product.

    ``boundary_repeats`` counts purchases logged less than a minute after an identical one, but in
    the next minute bucket. To detect them, each event is also copied into the next bucket, which
    avoids a window over all purchases of a high-volume user.
    """
    exploded_events = filter_priced_events(currency_events).select(
        "*", explode(array(lit(0), lit(1))).alias("_ahead")
    )
    purchases = (
        exploded_events.withColumn("minute_bucket", expr("minute_bucket + _ahead"))
        .groupBy(*PURCHASE_DEDUP_KEYS)
        .agg(
            expr("count_if(_ahead = 0) AS copies"),
            expr("min(event_timestamp) FILTER (WHERE _ahead = 0) AS first_logged"),
            expr("max(event_timestamp) FILTER (WHERE _ahead = 1) AS previous_logged"),
        )
        .filter("copies > 0")
    )
    is_boundary_repeat = (
        expr("first_logged - previous_logged")
        < DEDUP_BUCKET_SECONDS * MICROS_PER_SECOND
    )
    return purchases.groupBy(DAY, "product_id").agg(
        F.sum("copies").alias("logged_rows"),
        expr("sum(copies * price_usd) AS logged_revenue"),
        count("*").alias("purchases"),
        F.sum("price_usd").alias("revenue"),
        count_if(is_boundary_repeat).alias("boundary_repeats"),
    )
