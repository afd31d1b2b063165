"""Revenue distribution statistics for box plots and histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    first,
    floor,
    least,
    lit,
    try_divide,
)

from liftledger.columns import ARM, EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.operators.metrics import filter_value_range
from liftledger.operators.quantiles import QUARTILES, exact_quantiles
from liftledger.scaling import broadcast_if_small, join_null_safe

# Whiskers extend at most this many interquartile ranges beyond the box.
WHISKER_IQR_MULTIPLIER = 1.5
MIN_BINS, DEFAULT_BINS, MAX_BINS = 5, 100, 5000


def validate_bins(bins: int) -> int:
    """Return ``bins``, raising ``ValueError`` unless it is an integer in the allowed range."""
    if not isinstance(bins, int) or not MIN_BINS <= bins <= MAX_BINS:
        raise ValueError(
            f"bins must be a whole number from {MIN_BINS} to {MAX_BINS}, not {bins!r}"
        )
    return bins


def box_points(
    rows: DataFrame,
    lo: float = 0.0,
    hi: float | None = None,
    log_scale: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Filter to values in ``[lo, hi]`` and add each arm's quartiles and an ``is_outlier`` flag."""
    group_keys = [*VARIANT_KEYS, *by]
    filtered = filter_value_range(rows, lo, hi, log_scale)
    quartiles = broadcast_if_small(exact_quantiles(filtered, group_keys, QUARTILES))
    iqr_margin = f"{WHISKER_IQR_MULTIPLIER}D * (q3 - q1)"
    is_outlier = expr(f"{VALUE} NOT BETWEEN q1 - {iqr_margin} AND q3 + {iqr_margin}")
    return join_null_safe(filtered, quartiles, group_keys).withColumn(
        "is_outlier", is_outlier
    )


def box_stats(
    rows: DataFrame,
    lo: float = 0.0,
    hi: float | None = None,
    log_scale: bool = False,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each arm's quartiles, whiskers and outlier count for values in ``[lo, hi]``."""
    return (
        box_points(rows, lo, hi, log_scale, by)
        .groupBy(*VARIANT_KEYS, *by)
        .agg(
            count("*").alias("n"),
            F.min(VALUE).alias("min_value"),
            *[first(name).alias(name) for name in QUARTILES],
            F.max(VALUE).alias("max_value"),
            expr(f"min({VALUE}) FILTER (WHERE NOT is_outlier) AS lower_whisker"),
            expr(f"max({VALUE}) FILTER (WHERE NOT is_outlier) AS upper_whisker"),
            expr("count_if(is_outlier) AS outliers"),
        )
    )


def revenue_histogram(
    rows: DataFrame,
    bins: int = DEFAULT_BINS,
    lo: float = 0.0,
    hi: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count rows per arm and non-empty bin.

    An experiment's arms share equal-width bins from ``lo`` to ``hi``. If ``hi`` is omitted, the
    bins end at the experiment's maximum value, which is included in the last bin.
    """
    validate_bins(bins)
    group_keys = [EXPERIMENT, *by]
    filtered = filter_value_range(rows, lo, hi)
    if hi is None:
        upper_bounds = filtered.groupBy(*group_keys).agg(F.max(VALUE).alias("_top"))
        filtered = join_null_safe(
            filtered, broadcast_if_small(upper_bounds), group_keys
        )
    else:
        filtered = filtered.withColumn("_top", lit(float(hi)))
    value_range = col("_top") - lo
    bin_index = coalesce(
        floor(try_divide(bins * (col(VALUE) - lo), value_range)), lit(0)
    )
    bin_counts = (
        filtered.withColumn("bin", least(bin_index + 1, lit(bins)).cast("int"))
        .groupBy(*group_keys, ARM, "bin", "_top")
        .agg(count("*").alias("n"))
    )
    return bin_counts.select(
        *group_keys,
        ARM,
        "bin",
        (lo + (col("bin") - 1) * value_range / bins).alias("bin_start"),
        (lo + col("bin") * value_range / bins).alias("bin_end"),
        "n",
    )
