"""Derive acquisitions (user, install date and experiment assignment) from user events.

The install event is often logged before the device receives its assignment, so an acquisition uses
the maximum experiment and the maximum arm across the user's events on that day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    DAY,
    EVENT_NAME,
    EXPERIMENT,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.dates import Day, in_range
from liftledger.functions.scalars import all_not_null
from liftledger.operators.bloom import bloom_semi_join
from liftledger.scaling import aggregate_by_user_day, salted_join

INSTALL_EVENT = "new_user"
# Attribution and device columns; ``name`` is the campaign name.
ATTRIBUTES = (
    "name",
    "medium",
    "country",
    "mobile_model_name",
    "operating_system_version",
)
ORIGIN = ("name", "medium", "country")


def is_install() -> Column:
    """Return a predicate that matches install events."""
    return col(EVENT_NAME) == INSTALL_EVENT


def affects_assignment() -> Column:
    """Return a predicate for events that can create an acquisition or change its assignment."""
    return is_install() | isnotnull(EXPERIMENT) | isnotnull(ARM)


def acquisition_aggregates(attributes: Sequence[str] = ()) -> list[Column]:
    """Return the aggregates per user and day. Attributes use ``min`` for deterministic results."""
    return [
        bool_or(is_install()).alias("installed"),
        F.max(EXPERIMENT).alias(EXPERIMENT),
        F.max(ARM).alias(ARM),
        *[F.min(attribute).alias(attribute) for attribute in attributes],
    ]


def user_days(
    user_events: DataFrame, attributes: Sequence[str] = (), extra: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate events to one row per user and day; ``installed`` flags the acquisitions."""
    valid_events = user_events.filter(all_not_null(DAY, USER))
    return aggregate_by_user_day(
        valid_events, [*acquisition_aggregates(attributes), *extra]
    )


def installs_among(days: DataFrame) -> DataFrame:
    """Filter the output of ``user_days`` to acquisitions."""
    return (
        days.filter("installed")
        .drop("installed")
        .withColumnRenamed(DAY, ACQUISITION_DATE)
    )


def daily_acquisitions(
    user_events: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Return one row per user and install date, with the assignment and the given attributes.

    Most events come from users who installed on another day. A Bloom filter on the install keys
    drops those during the scan, so that sort and shuffle costs scale with the number of installs.
    """
    relevant_events = (
        user_events if attributes else user_events.filter(affects_assignment())
    )
    installs = user_events.filter(is_install() & all_not_null(DAY, USER))
    return installs_among(
        user_days(bloom_semi_join(relevant_events, installs, [DAY, USER]), attributes)
    )


def cohort_members(
    acquisitions: DataFrame, attributes: Sequence[str] = ()
) -> DataFrame:
    """Return the acquisitions that have both an experiment and an arm."""
    return acquisitions.filter(all_not_null(*VARIANT_KEYS)).select(
        *MEMBER_KEYS, *attributes
    )


def experiment_members(
    acquisitions: DataFrame, experiment: int | None = None
) -> DataFrame:
    """Return the distinct users and arms of one or all experiments, preserving null arms."""
    condition = (
        all_not_null(EXPERIMENT)
        if experiment is None
        else col(EXPERIMENT) == experiment
    )
    return acquisitions.filter(condition).select(EXPERIMENT, USER, ARM).distinct()


def new_user_events(
    user_events: DataFrame, start: Day, end: Day | None = None
) -> DataFrame:
    """Return the raw install events in a date range, including duplicates and unassigned ones."""
    installs = user_events.filter(in_range(DAY, start, end) & is_install())
    return installs.select(USER, *VARIANT_KEYS, *ORIGIN)


def acquisition_day_events(user_events: DataFrame) -> DataFrame:
    """Return all events that users logged on their install dates."""
    events = user_events.filter(all_not_null(DAY, USER)).select(
        DAY, USER, EVENT_NAME, *VARIANT_KEYS, *ORIGIN
    )
    install_days = events.filter(is_install()).select(DAY, USER).distinct()
    return salted_join(events, install_days, [DAY, USER], "left_semi")
