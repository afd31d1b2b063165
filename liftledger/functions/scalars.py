"""Column expression helpers for numbers, flags and comma-separated lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    expr,
    lit,
    log,
    regexp_extract,
    split,
    transform,
    trim,
    try_divide,
    when,
)

# Probabilities within this margin of 0 or 1 lack the precision for a meaningful logit.
LOGIT_MARGIN = 1e-9
# Every positive double is greater than 2 ** -LOWEST_EXPONENT.
LOWEST_EXPONENT = 1075


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null amounts with 0."""
    return coalesce(amount, lit(0))


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(amount))


def clip(value: Column, lower: Column, upper: Column) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def logit(probability: Column) -> Column:
    """Return the log odds of a probability, or null if it is within ``LOGIT_MARGIN`` of 0 or 1."""
    in_bounds = (probability > LOGIT_MARGIN) & (probability < 1 - LOGIT_MARGIN)
    return when(in_bounds, log(probability / (1 - probability)))


def percent_lift(mean: Column, baseline_mean: Column) -> Column:
    """Return the percentage lift over the baseline mean, or null if the baseline is 0."""
    return 100 * (try_divide(mean, baseline_mean) - 1)


def log_bucket(value: str, buckets_per_doubling: int) -> Column:
    """Map a value to a non-decreasing bucket index, with equal bucket widths on a log scale.

    Zero has its own bucket. Doubles span about 2,100 powers of two, so the bucket count is bounded
    regardless of the data.
    """
    magnitude = f"floor((ln(abs({value})) / ln(2) + {LOWEST_EXPONENT}) * {buckets_per_doubling})"
    return expr(f"if({value} = 0, 0, if({value} < 0, -1, 1) * {magnitude})")


def log_bucket_start(bucket: str, buckets_per_doubling: int) -> Column:
    """Return the boundary of a ``log_bucket`` that is closest to zero."""
    return expr(
        f"signum({bucket}) * pow(2, abs({bucket}) / {buckets_per_doubling} - {LOWEST_EXPONENT})"
    )


def threshold_flag(condition: Column, true_label: str, false_label: str) -> Column:
    """Map a boolean condition to one of two labels, preserving nulls."""
    return when(condition, true_label).when(~condition, false_label)


def normalize_id(text: Column | str) -> Column:
    """Parse an integer id such as ``45`` or ``45.0``. Return null for any other format."""
    return regexp_extract(text, r"\A(-?\d+)(?:\.0)?\z", 1).try_cast("bigint")


def join_list(values: Column | str) -> Column:
    """Format an array as a comma-separated string, such as ``9234, 9427``."""
    column = col(values) if isinstance(values, str) else values
    return array_join(column.cast("array<string>"), ", ")


def split_list(text: Column | str) -> Column:
    """Parse a string such as ``0.0, 1.0`` or ``9234,9427`` into an array of integers."""
    return transform(split(text, ","), lambda item: normalize_id(trim(item)))
