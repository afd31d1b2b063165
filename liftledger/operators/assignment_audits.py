"""Audits of variant assignment, used to diagnose missing and misassigned cohort members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    struct,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    DAY,
    EXPERIMENT,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.dates import Day
from liftledger.functions.scalars import all_not_null
from liftledger.operators.acquisitions import installs_among, new_user_events, user_days
from liftledger.operators.ordering import with_row_number


def assignment_audit(
    user_events: DataFrame, start: Day, end: Day | None = None
) -> DataFrame:
    """Count install events by experiment, variant and campaign; nulls form their own group."""
    installs = new_user_events(user_events, start, end)
    return installs.groupBy(*VARIANT_KEYS, "name").agg(count("*").alias("event_count"))


def order_assignment_audit(audit: DataFrame) -> DataFrame:
    """Add a ``position`` row number to the audit, with unassigned rows first."""
    return with_row_number(audit, [], [*VARIANT_KEYS, "name"])


def conflicting_assignments(user_events: DataFrame) -> DataFrame:
    """Find members with multiple install-day assignments, or none that matches the recorded one.

    The recorded experiment and variant are independent maxima, so that pair appears in the events
    only if it is also the day's maximum non-null pair.
    """
    assignment = when(all_not_null(*VARIANT_KEYS), struct(*VARIANT_KEYS))
    extra_aggs = [
        count_distinct(*VARIANT_KEYS).alias("pairs_seen"),
        F.max(assignment).alias("_highest"),
    ]
    members = installs_among(user_days(user_events, extra=extra_aggs)).filter(
        all_not_null(*VARIANT_KEYS)
    )
    return (
        members.withColumn(
            "pair_occurred", col("_highest").eqNullSafe(struct(*VARIANT_KEYS))
        )
        .filter("pairs_seen > 1 OR NOT pair_occurred")
        .drop("_highest")
    )


def repeat_enrollments(members: DataFrame) -> DataFrame:
    """Count transitions between a user's consecutive enrollments, by source and target variant.

    A user enrolls at most once a day, so each window partition is bounded by the number of days.
    """
    user_window = Window.partitionBy(USER).orderBy(ACQUISITION_DATE)
    transitions = members.select(
        USER,
        lag(EXPERIMENT).over(user_window).alias("from_experiment"),
        lag(ARM).over(user_window).alias("from_group"),
        col(EXPERIMENT).alias("to_experiment"),
        col(ARM).alias("to_group"),
        datediff(ACQUISITION_DATE, lag(ACQUISITION_DATE).over(user_window)).alias(
            "gap_days"
        ),
    ).filter(all_not_null("gap_days"))
    return transitions.groupBy(
        "from_experiment", "from_group", "to_experiment", "to_group"
    ).agg(
        count("*").alias("moves"),
        count_distinct(USER).alias("users"),
        avg("gap_days").alias("mean_gap_days"),
    )


def unassigned_by_campaign(user_events: DataFrame) -> DataFrame:
    """Count each campaign's unassigned acquisitions and how many are assigned on a later day."""
    daily = user_days(
        user_events, ["name"], [bool_or(all_not_null(*VARIANT_KEYS)).alias("assigned")]
    )
    last_assigned = F.max(when(col("assigned"), col(DAY))).over(
        Window.partitionBy(USER)
    )
    acquisitions = installs_among(
        daily.filter("installed OR assigned").withColumn("last_assigned", last_assigned)
    )
    is_unassigned = ~all_not_null(*VARIANT_KEYS)
    return acquisitions.groupBy("name").agg(
        count("*").alias("acquisitions"),
        count_if(is_unassigned).alias("unassigned"),
        (count_if(is_unassigned) / count("*")).alias("unassigned_share"),
        count_if(is_unassigned & (col("last_assigned") > col(ACQUISITION_DATE))).alias(
            "assigned_later"
        ),
    )
