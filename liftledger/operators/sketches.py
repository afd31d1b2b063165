"""Single-pass approximations from mergeable sketches, for when exact results are too expensive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    unix_date,
    xxhash64,
)

from liftledger.columns import DAY, EXPERIMENT, USER, VALUE, VARIANT_KEYS
from liftledger.functions.scalars import clip, all_not_null
from liftledger.operators.arms import with_baseline_lift
from liftledger.operators.winsor import tail_fractions
from liftledger.scaling import broadcast_if_small

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
HLL_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def approx_active_users(user_events: DataFrame) -> DataFrame:
    """Estimate daily, rolling 7-day and cumulative distinct users for each arm.

    Each event is attributed to the arm recorded on it. Merging the daily sketches deduplicates
    users across days.
    """
    sketches = (
        user_events.filter(all_not_null(DAY, USER, *VARIANT_KEYS)).groupBy(
            *VARIANT_KEYS, DAY
        )
        # Hash first so that an empty id is counted; the sketch ignores empty strings.
        .agg(hll_sketch_agg(xxhash64(USER), HLL_BITS).alias("sketch"))
    )
    day_window = Window.partitionBy(*VARIANT_KEYS).orderBy(unix_date(DAY))

    def estimate_users_since(offset: int) -> Column:
        return hll_sketch_estimate(
            hll_union_agg("sketch").over(day_window.rangeBetween(offset, 0))
        )

    return sketches.select(
        *VARIANT_KEYS,
        DAY,
        hll_sketch_estimate("sketch").alias("day_users"),
        estimate_users_since(-6).alias("week_users"),
        estimate_users_since(Window.unboundedPreceding).alias("cumulative_users"),
    )


def approx_variant_quantiles(
    rows: DataFrame, percentiles: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return each arm's exact row count and an ``estimate`` of each percentile of ``value``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = rows.groupBy(*VARIANT_KEYS, *by).agg(
        count("*").alias("n"),
        percentile_approx(VALUE, fractions, PERCENTILE_ACCURACY).alias("estimate"),
    )
    pairs = inline(arrays_zip(lit(list(percentiles)).alias("percent"), "estimate"))
    exploded = estimates.select(*VARIANT_KEYS, *by, "n", pairs)
    return exploded.select(*VARIANT_KEYS, *by, "percent", "n", "estimate")


def approx_winsorized_arpu(rows: DataFrame, winsor_pct: float = 1) -> DataFrame:
    """Compute ARPU and lift after winsorizing at each experiment's approximate quantiles."""
    fractions = [
        float(fraction) for fraction in tail_fractions(winsor_pct, winsor_pct).values()
    ]
    bounds = (
        rows.groupBy(EXPERIMENT)
        .agg(percentile_approx(VALUE, fractions, PERCENTILE_ACCURACY).alias("bounds"))
        .selectExpr(EXPERIMENT, "bounds[0] AS lower_bound", "bounds[1] AS upper_bound")
    )
    clipped = clip(col(VALUE), col("lower_bound"), col("upper_bound"))
    arms = (
        rows.join(broadcast_if_small(bounds), EXPERIMENT)
        .groupBy(*VARIANT_KEYS)
        .agg(
            count("*").alias("n"),
            first("lower_bound").alias("lower_bound"),
            first("upper_bound").alias("upper_bound"),
            avg(clipped).alias("arpu"),
        )
    )
    return with_baseline_lift(arms)
