"""Post-install metrics: retention, lifetime value, payer conversion, ad engagement and progression."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lit,
    max_by,
    trunc,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    AGE_DAY,
    DAY,
    EXPERIMENT,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.distributions import normal_two_sided
from liftledger.functions.scalars import sum_or_zero
from liftledger.operators.arms import with_baseline
from liftledger.operators.cohorts import join_member_days, with_member_totals
from liftledger.operators.metrics import select_metric
from liftledger.operators.ordering import with_running_total, so_far
from liftledger.operators.revenue import dedup_purchases, max_progress
from liftledger.scaling import broadcast_if_small, checkpoint, union_all

DAYS_PER_WEEK = 7


def days_observed(as_of_date: date) -> Column:
    """Return a member's age in days on ``as_of_date``, the latest date with data."""
    return datediff(lit(as_of_date), ACQUISITION_DATE)


def filter_mature_members(members: DataFrame, as_of_date: date, days: int) -> DataFrame:
    """Keep members whose first ``days`` days have all been observed."""
    return members.filter(days_observed(as_of_date) >= days - 1)


def fixed_horizon_revenue(
    members: DataFrame, revenue: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Return analysis rows whose ``value`` is each member's revenue in their first ``days`` days."""
    return select_metric(
        with_member_totals(members.withColumn("last_day", lit(days - 1)), revenue)
    )


def _aggregate_by_age(members: DataFrame, daily_activity: DataFrame) -> DataFrame:
    """Aggregate members, active members and ARPU per variant and age, through ``last_day``."""
    eligible_counts = (
        members.groupBy(*VARIANT_KEYS, "last_day")
        .agg(count("*").alias("members"))
        .selectExpr(
            *VARIANT_KEYS, "members", f"explode(sequence(0, last_day)) AS {AGE_DAY}"
        )
    )
    member_days = join_member_days(members, daily_activity).select(
        *VARIANT_KEYS, AGE_DAY, "active", "amount"
    )
    return (
        union_all([eligible_counts, member_days])
        .groupBy(*VARIANT_KEYS, AGE_DAY)
        .agg(
            F.sum("members").alias("members"),
            count_if("active").alias("active_members"),
            (sum_or_zero("amount") / F.sum("members")).alias("day_arpu"),
        )
        .withColumn(
            "cumulative_arpu", F.sum("day_arpu").over(so_far(VARIANT_KEYS, AGE_DAY))
        )
    )


def _revenue_as_activity(revenue: DataFrame) -> DataFrame:
    return revenue.selectExpr(
        USER, DAY, "false AS active", "ad_revenue + iap_revenue AS amount"
    )


def arpu_by_age_day(
    members: DataFrame, user_events: DataFrame, revenue: DataFrame, as_of_date: date
) -> DataFrame:
    """Compute each variant's retention and LTV curves over the members who have reached each age."""
    active_days = (
        user_events.select(USER, DAY).distinct().withColumn("active", lit(True))
    )
    observed_members = members.withColumn("last_day", days_observed(as_of_date)).filter(
        "last_day >= 0"
    )
    return _aggregate_by_age(
        observed_members, union_all([active_days, _revenue_as_activity(revenue)])
    )


def arpu_curve_forecast(
    members: DataFrame,
    revenue: DataFrame,
    as_of_date: date,
    last_day: int = 13,
    target_day: int = 90,
) -> DataFrame:
    """Forecast each variant's cumulative ARPU at ``target_day``.

    Fits cumulative ARPU = intercept + slope * ln(1 + age) through ``last_day`` and extrapolates.
    """
    mature_members = filter_mature_members(
        members, as_of_date, last_day + 1
    ).withColumn("last_day", lit(last_day))
    y, x = "cumulative_arpu", f"log1p({AGE_DAY})"
    fits = (
        _aggregate_by_age(mature_members, _revenue_as_activity(revenue))
        .groupBy(*VARIANT_KEYS)
        .agg(
            F.max("members").alias("members"),
            max_by(y, AGE_DAY).alias(f"arpu_d{last_day}"),
            expr(f"regr_intercept({y}, {x}) AS intercept"),
            expr(f"if(min({y}) = max({y}), 0, regr_slope({y}, {x})) AS slope"),
        )
    )
    forecast = col("intercept") + col("slope") * math.log1p(target_day)
    return fits.withColumn(f"forecast_d{target_day}", forecast)


def payer_conversion(members: DataFrame, currency_events: DataFrame) -> DataFrame:
    """Compute each variant's payer conversion rate and mean days to first purchase.

    ``p_value`` comes from a pooled two-proportion z-test against the baseline.
    """
    purchase_days = currency_events.filter("price_usd > 0").select(USER, DAY).distinct()
    variant_stats = (
        join_member_days(members, purchase_days, "left")
        .groupBy(*MEMBER_KEYS)
        .agg(F.min(AGE_DAY).alias("days_to_pay"))
        .groupBy(*VARIANT_KEYS)
        .agg(
            expr("struct(count(*) AS members, count(days_to_pay) AS payers) AS own"),
            avg("days_to_pay").alias("mean_days_to_pay"),
        )
    )
    pooled_rate = "((own.payers + baseline.payers) / (own.members + baseline.members))"
    std_error = f"sqrt({pooled_rate} * (1 - {pooled_rate}) * (1 / own.members + 1 / baseline.members))"
    z_score = f"try_divide(own.payers / own.members - baseline.payers / baseline.members, {std_error})"
    return with_baseline(variant_stats, "own").select(
        *VARIANT_KEYS,
        "own.*",
        expr("own.payers / own.members AS conversion"),
        "mean_days_to_pay",
        normal_two_sided(expr(z_score)).alias("p_value"),
    )


def ad_engagement_by_arm(members: DataFrame, daily_ad: DataFrame) -> DataFrame:
    """Compute each variant's ad revenue, viewers, impressions and revenue per thousand (eCPM)."""
    member_stats = (
        join_member_days(members, daily_ad, "left")
        .groupBy(*MEMBER_KEYS)
        .agg(
            expr("count_if(ad_impression_count > 0) AS viewer_days"),
            F.sum("ad_impression_count").alias("impressions"),
            F.sum("revenue_sum").alias("ad_revenue"),
        )
    )
    variant_stats = member_stats.groupBy(*VARIANT_KEYS).agg(
        count("*").alias("members"),
        expr("count_if(viewer_days > 0) AS viewers"),
        *[
            sum_or_zero(name).alias(name)
            for name in ("viewer_days", "impressions", "ad_revenue")
        ],
    )
    return variant_stats.withColumn(
        "ecpm", expr("try_divide(1000 * ad_revenue, impressions)")
    )


def progress_funnel_by_arm(members: DataFrame, daily_ad: DataFrame) -> DataFrame:
    """Count members who stopped at and who reached each world and level, per variant."""
    progress_cols = ["max_world", "max_level"]
    drop_offs = (
        join_member_days(members, daily_ad, "left")
        .groupBy(*MEMBER_KEYS)
        .agg(max_progress().alias("furthest"))
        .select(*VARIANT_KEYS, "furthest.*")
        .groupBy(*VARIANT_KEYS, *progress_cols)
        .agg(count("*").alias("stopped_here"))
    )
    funnel = with_running_total(
        drop_offs, VARIANT_KEYS, [desc(name) for name in progress_cols], "stopped_here"
    )
    return funnel.selectExpr(
        *drop_offs.columns, "running AS reached", "running / overall AS reached_share"
    )


def campaign_revenue(
    acquisitions: DataFrame, revenue: DataFrame, days: int = DAYS_PER_WEEK
) -> DataFrame:
    """Aggregate revenue from users' first ``days`` days by campaign and install week (Monday start)."""
    user_revenue = fixed_horizon_revenue(
        acquisitions.select(USER, ACQUISITION_DATE, "name"), revenue, days
    )
    return user_revenue.groupBy(
        "name", trunc(ACQUISITION_DATE, "week").alias("week_start")
    ).agg(
        count("*").alias("acquisitions"),
        F.sum("total_ad_revenue").alias("ad_revenue"),
        F.sum("total_iap_revenue").alias("iap_revenue"),
        avg("total_revenue").alias("arpu"),
    )


def product_revenue_by_arm(members: DataFrame, currency_events: DataFrame) -> DataFrame:
    """Compute IAP revenue per member by variant and product, and its difference from the baseline.

    Every variant has a row for each product purchased in its experiment, so cannibalization shows
    as a negative difference on the affected products. ``buyers`` counts members who paid over 0.
    """
    spend_aggs = F.sum("revenue").alias("revenue"), F.max("paid").alias("paid")
    purchases = dedup_purchases(currency_events).selectExpr(
        USER, DAY, "product_id", "price_usd AS revenue", "price_usd > 0 AS paid"
    )
    member_days = join_member_days(
        members, purchases.groupBy(USER, DAY, "product_id").agg(*spend_aggs)
    )
    sales = checkpoint(
        member_days.groupBy(*MEMBER_KEYS, "product_id")
        .agg(*spend_aggs)
        .groupBy(*VARIANT_KEYS, "product_id")
        .agg(count_if("paid").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    variant_sizes = broadcast_if_small(
        members.groupBy(*VARIANT_KEYS).agg(count("*").alias("members"))
    )
    variant_products = (
        sales.select(EXPERIMENT, "product_id")
        .distinct()
        .join(variant_sizes, EXPERIMENT)
    )
    product_stats = (
        union_all([variant_products, sales])
        .groupBy(*VARIANT_KEYS, "product_id")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("members", "buyers", "revenue")
            ]
        )
        .withColumn("arpu", col("revenue") / col("members"))
    )
    arpu_difference = F.round(col("arpu") - coalesce("baseline", "arpu"), 9)
    comparison = with_baseline(product_stats, "arpu", ["product_id"])
    return comparison.withColumn("arpu_difference", arpu_difference).drop("baseline")
