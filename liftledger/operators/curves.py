"""Cumulative users and revenue across an experiment's cohorts.

Curves are ordered by enrollment date: all of a cohort's revenue, including revenue earned later,
is attributed to that date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, dense_rank, try_divide

from liftledger.columns import (
    ACQUISITION_DATE,
    EXPERIMENT,
    COHORT_INDEX,
    USER,
    VALUE,
    VARIANT_KEYS,
)
from liftledger.functions.dates import day_label
from liftledger.operators.ordering import so_far
from liftledger.operators.winsor import winsorize


def cohort_index(cohort_stats: DataFrame) -> DataFrame:
    """Number each experiment's acquisition dates from 0. Expects only a few rows per cohort."""
    date_window = Window.partitionBy(EXPERIMENT).orderBy(ACQUISITION_DATE)
    return cohort_stats.withColumn(COHORT_INDEX, dense_rank().over(date_window) - 1)


def cohort_day_totals(df: DataFrame, unique_members: bool = False) -> DataFrame:
    """Aggregate distinct ``new_users`` and their ``revenue_sum`` per variant and cohort.

    Set ``unique_members`` if there is one row per member, to avoid shuffling all users for a
    distinct count.
    """
    user_count = count(USER) if unique_members else count_distinct(USER)
    return df.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).agg(
        user_count.alias("new_users"), F.sum(VALUE).alias("revenue_sum")
    )


def with_cumulative_totals(daily_totals: DataFrame) -> DataFrame:
    """Add each variant's ``cumulative_users``, ``cumulative_revenue`` and ``cumulative_arpu``."""
    cumulative_window = so_far(VARIANT_KEYS, ACQUISITION_DATE)
    return daily_totals.withColumns(
        {
            "cumulative_users": F.sum("new_users").over(cumulative_window),
            "cumulative_revenue": F.sum("revenue_sum").over(cumulative_window),
        }
    ).withColumn(
        "cumulative_arpu", try_divide("cumulative_revenue", "cumulative_users")
    )


def cumulative_curve(
    df: DataFrame, winsor_pct: float = 0, unique_members: bool = False
) -> DataFrame:
    """Return one labelled curve point per variant and cohort in which the variant has users.

    ``label`` is the first cohort's date plus the cohort index, so it differs from the actual
    acquisition date after a gap.
    """
    daily_totals = cohort_day_totals(winsorize(df, winsor_pct), unique_members)
    first_cohort = F.min(ACQUISITION_DATE).over(
        Window.partitionBy(EXPERIMENT).orderBy(ACQUISITION_DATE)
    )
    points = cohort_index(daily_totals).select(
        *VARIANT_KEYS,
        COHORT_INDEX,
        ACQUISITION_DATE,
        day_label(first_cohort, COHORT_INDEX).alias("label"),
        "new_users",
        "revenue_sum",
    )
    return with_cumulative_totals(points)
