"""Date argument parsing, and date expressions that do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    month,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

Day = date | str

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000


def parse_day(value: Day) -> date:
    """Parse a ``YYYY-MM-DD`` string into a date. Dates are returned unchanged."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    try:
        return datetime.strptime(value, "%Y-%m-%d").date()
    except (TypeError, ValueError):
        raise ValueError(f"not a YYYY-MM-DD date: {value!r}") from None


def day_bounds(start: Day, end: Day | None = None) -> tuple[date, date]:
    """Validate and return a job's start and end dates. ``end`` defaults to ``start``."""
    start_date = parse_day(start)
    end_date = start_date if end is None else parse_day(end)
    if end_date < start_date:
        raise ValueError(
            f"the end date {end_date} is before the start date {start_date}"
        )
    return start_date, end_date


def date_range(start: Day, end: Day | None = None) -> list[date]:
    """Return every date from ``start`` to ``end``, inclusive."""
    start_date, end_date = day_bounds(start, end)
    return [
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def in_range(column: str, start: Day, end: Day | None = None) -> Column:
    """Build an inclusive date range predicate. ``end`` defaults to ``start``."""
    start_date, end_date = day_bounds(start, end)
    return expr(f"{column} >= DATE'{start_date}' AND {column} <= DATE'{end_date}'")


def on_days(column: str, days: Iterable[date]) -> Column:
    """Match the given dates, merging consecutive ones into ranges to prune files and partitions."""
    ranges = []
    for _, run in groupby(
        enumerate(sorted(set(days))), lambda item: item[1].toordinal() - item[0]
    ):
        run_days = [day for _, day in run]
        ranges.append(
            f"({column} >= DATE'{run_days[0]}' AND {column} <= DATE'{run_days[-1]}')"
        )
    return expr(" OR ".join(ranges) or "false")


def utc_midnight(day: Column | str) -> Column:
    """Convert a date to its timestamp at midnight UTC."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_month(timestamp: Column | str) -> Column:
    """Return a timestamp's UTC year and month as an integer, such as 202503."""
    day = date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
    return year(day) * 100 + month(day)


def time_bucket(micros: str, seconds: int = 60) -> Column:
    """Return the tumbling window index for epoch microseconds, using exact integer arithmetic."""
    if seconds <= 0:
        raise ValueError(f"a time bucket needs a positive length, not {seconds}")
    width = seconds * MICROS_PER_SECOND
    return expr(f"{micros} div {width} - if({micros} % {width} < 0, 1, 0)")


def day_label(start: Column | str, index: Column | str, short: bool = False) -> Column:
    """An axis label for day ``index`` after ``start``: ``D3 – 2025-01-26`` or ``D3 – Jan 26``."""
    day = date_format(date_add(start, index), "MMM dd" if short else "yyyy-MM-dd")
    return format_string("D%d – %s", index, day)
