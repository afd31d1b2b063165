"""Attribution of daily revenue to cohort members.

The attribution window runs from the acquisition date through ``last_day`` days later. Members and
revenue both have at most one row per user and day, so the date range bounds join fan-out per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    expr,
    map_from_entries,
    struct,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    AGE_DAY,
    ARM,
    COHORT_KEYS,
    DAY,
    EXPERIMENT,
    MEMBER_KEYS,
    REVENUE_DATASETS,
    REVENUE_TOTAL_COLS,
    USER,
)
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.scaling import broadcast_if_small, repeat_rows, union_all


def with_cohort_horizon(members: DataFrame, srm: DataFrame) -> DataFrame:
    """Return members of the experiments in ``srm``, with ``last_day`` as their age at ``last_seen``."""
    end_dates = broadcast_if_small(srm.select(EXPERIMENT, "last_seen"))
    return (
        members.join(end_dates, EXPERIMENT)
        .select(
            *members.columns, datediff("last_seen", ACQUISITION_DATE).alias("last_day")
        )
        .filter("last_day >= 0")
    )


def member_revenue(revenue: DataFrame, members: DataFrame) -> DataFrame:
    """Filter daily revenue to users in at least one cohort, regardless of date."""
    return revenue.join(members.select(USER), USER, "left_semi")


def join_member_days(
    members: DataFrame, daily: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join members to their daily rows since acquisition, and add ``age_day``.

    The ``first_day`` and ``last_day`` columns of ``members``, if present, bound the age.
    """
    age = datediff(DAY, ACQUISITION_DATE)
    join_condition = col(USER) == col("_daily_user")
    join_condition &= age >= (col("first_day") if "first_day" in members.columns else 0)
    if "last_day" in members.columns:
        join_condition &= age <= col("last_day")
    joined = members.join(
        daily.withColumnRenamed(USER, "_daily_user"), join_condition, how
    )
    return joined.drop("_daily_user").withColumn(AGE_DAY, age)


def cohort_revenue_ledger(members: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return one row per member and ``age_day`` on which the user has a revenue row."""
    member_days = join_member_days(members, revenue)
    return member_days.select(
        *COHORT_KEYS, USER, AGE_DAY, ARM, "ad_revenue", "iap_revenue"
    )


def _revenue_total_columns() -> list[Column]:
    ad = sum_or_zero("ad_revenue")
    iap = sum_or_zero("iap_revenue")
    return [
        total.alias(name)
        for total, name in zip([ad, iap, ad + iap], REVENUE_TOTAL_COLS)
    ]


def with_member_totals(members: DataFrame, revenue: DataFrame) -> DataFrame:
    """Add each member's ad, IAP and total revenue, defaulting to 0."""
    return (
        join_member_days(members, revenue, "left")
        .groupBy(*members.columns)
        .agg(*_revenue_total_columns())
    )


def count_member_duplicates(members: DataFrame) -> DataFrame:
    """Return distinct members with a ``copies`` count, since imports may contain duplicates."""
    return members.groupBy(*members.columns).agg(count("*").alias("copies"))


def update_cohort_totals(members: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add new ledger rows to the totals from ``count_member_duplicates``, then restore duplicates."""
    previous_totals = members.withColumnsRenamed(
        {"total_ad_revenue": "ad_revenue", "total_iap_revenue": "iap_revenue"}
    )
    combined = union_all(
        [previous_totals, ledger.select(*MEMBER_KEYS, "ad_revenue", "iap_revenue")]
    )
    passthrough_cols = [F.max(name).alias(name) for name in ("last_day", "copies")]
    return repeat_rows(
        combined.groupBy(*MEMBER_KEYS).agg(
            *passthrough_cols, *_revenue_total_columns()
        ),
        "copies",
    )


def with_member_histories(members: DataFrame, revenue: DataFrame) -> DataFrame:
    """Add revenue totals and ``earning_days``, a map from ``age_day`` to ad and IAP revenue."""
    map_entry = when(
        all_not_null(AGE_DAY), struct(AGE_DAY, struct("ad_revenue", "iap_revenue"))
    )
    return (
        join_member_days(members, revenue, "left")
        .groupBy(*members.columns)
        .agg(
            map_from_entries(collect_list(map_entry)).alias("earning_days"),
            *_revenue_total_columns(),
        )
    )


def cohort_revenue_wide(histories: DataFrame) -> DataFrame:
    """Expand ``with_member_histories`` output into daily ad and IAP arrays through ``last_day``."""
    array_exprs = [
        f"transform(sequence(0, last_day), age -> coalesce(earning_days[age].{source}_revenue, 0))"
        f" AS {source}_by_age"
        for source in REVENUE_DATASETS
    ]
    return histories.selectExpr(
        *MEMBER_KEYS, "last_day", *array_exprs, *REVENUE_TOTAL_COLS
    )


def revenue_reconciliation(
    members: DataFrame, srm: DataFrame, revenue: DataFrame
) -> DataFrame:
    """Break down daily revenue by whether it is attributed to zero, one or multiple cohorts."""
    end_dates = broadcast_if_small(srm.select(EXPERIMENT, "last_seen"))
    attribution_periods = members.join(end_dates, EXPERIMENT, "left").select(
        USER, ACQUISITION_DATE, "last_seen"
    )
    attribution_counts = (
        revenue.join(attribution_periods, USER, "left")
        .groupBy(*revenue.columns)
        .agg(
            count(ACQUISITION_DATE).alias("memberships"),
            expr(f"count_if({DAY} BETWEEN {ACQUISITION_DATE} AND last_seen) AS spans"),
        )
    )
    category_sql = f"""CASE WHEN {USER} IS NULL THEN 'no_user'
                        WHEN memberships = 0 THEN 'not_member'
                        WHEN spans = 0 THEN 'uncovered'
                        WHEN spans = 1 THEN 'once'
                        ELSE 'repeated' END"""
    return attribution_counts.groupBy(DAY, expr(category_sql).alias("category")).agg(
        count("*").alias("user_days"),
        F.sum("ad_revenue").alias("ad_revenue"),
        F.sum("iap_revenue").alias("iap_revenue"),
    )
