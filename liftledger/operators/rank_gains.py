"""Per-cohort increments for the cumulative Mann-Whitney U test.

U is a sum over (baseline row, variant row) pairs, and each pair is attributed to the later of its
two cohorts. The tie correction term accumulates the same way. The time series is therefore a
running sum of increments, and adding a cohort leaves earlier increments unchanged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_from_unix_date,
    lag,
    unix_date,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    EXPERIMENT,
    COHORT_INDEX,
    VALUE,
    VARIANT_KEYS,
)
from liftledger.functions.scalars import coalesce_zero, all_not_null
from liftledger.operators.arms import (
    pair_with_baseline,
    fill_missing_arm_days,
    with_baseline,
)
from liftledger.operators.curves import cohort_index
from liftledger.operators.expanding import (
    LOOK_KEYS,
    expanding_rank_sums,
    expanding_samples,
)
from liftledger.operators.ordering import so_far
from liftledger.operators.rank_test import with_rank_p_values
from liftledger.scaling import checkpoint, union_all
from liftledger.tasks import rank_probes

GAINS = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    ACQUISITION_DATE: "date",
    "u": "double",
    "ties": "double",
}
# Maximum number of distinct values from new cohorts to broadcast, at 32 bytes each.
PROBE_VALUES = 1_000_000


def compute_rank_increments(rows: DataFrame) -> DataFrame:
    """Compute the U and tie term increments of all cohorts with a single sort of all values."""
    samples = expanding_samples(rows)
    cohort_window = Window.partitionBy(*VARIANT_KEYS).orderBy(COHORT_INDEX)
    increments = [
        (coalesce_zero(name) - coalesce_zero(lag(name).over(cohort_window))).alias(name)
        for name in ("u", "ties")
    ]
    rank_sums = expanding_rank_sums(samples, winsor_pct=0).join(
        samples.looks, LOOK_KEYS
    )
    return rank_sums.select(
        *VARIANT_KEYS, date_from_unix_date("day").alias(ACQUISITION_DATE), *increments
    )


def compute_new_rank_increments(
    rows: DataFrame, is_new: Column, arms: DataFrame
) -> DataFrame:
    """Compute increments for only the latest few cohorts, selected by ``is_new``.

    Their values are broadcast, so earlier rows are scanned but neither shuffled nor sorted. Falls
    back to a full sort if there are too many values to broadcast.
    """
    paired = pair_with_baseline(rows, arms).withColumn(
        "day", unix_date(ACQUISITION_DATE)
    )
    sample_cols = [*VARIANT_KEYS, "day", "in_baseline", VALUE]
    value_counts = checkpoint(paired.filter(is_new).groupBy(*sample_cols).count())
    if value_counts.count() > PROBE_VALUES:
        return compute_rank_increments(rows).filter(is_new)

    broadcast_samples = rows.sparkSession.sparkContext.broadcast(
        rank_probes.build_sorted_samples(value_counts.toArrow())
    )
    output_schema = f"{EXPERIMENT} long, {ARM} long, day long, u double"
    u_increments = paired.select(*sample_cols).mapInArrow(
        partial(rank_probes.u_gains, broadcast_samples), output_schema
    )
    tie_increments = (
        paired.join(
            broadcast(value_counts.select(*VARIANT_KEYS, VALUE)),
            [*VARIANT_KEYS, VALUE],
            "left_semi",
        )
        .groupBy(*VARIANT_KEYS, VALUE, when(is_new, col("day")).alias("day"))
        .agg(count("*").cast("double").alias("more"))
        .withColumn(
            "had",
            F.sum("more").over(so_far([*VARIANT_KEYS, VALUE], "day")) - col("more"),
        )
        .filter(all_not_null("day"))
        .selectExpr(
            *VARIANT_KEYS,
            "day",
            "more * (3 * had * (had + more) + more * more - 1) AS ties",
        )
    )
    acquisition_date = date_from_unix_date(col("day").cast("int")).alias(
        ACQUISITION_DATE
    )
    sum_exprs = [coalesce_zero(F.sum(name)).alias(name) for name in ("u", "ties")]
    return (
        union_all([u_increments, tie_increments])
        .groupBy(*VARIANT_KEYS, acquisition_date)
        .agg(*sum_exprs)
    )


def mann_whitney_from_increments(
    cohort_sizes: DataFrame, increments: DataFrame
) -> DataFrame:
    """Compute ``mann_whitney_over_time`` from each arm's cohort sizes ``n`` and rank increments."""
    cumulative_window = so_far(VARIANT_KEYS, COHORT_INDEX)
    cohort_grid = cohort_index(
        fill_missing_arm_days(cohort_sizes, ACQUISITION_DATE, "n")
    ).join(increments, [*VARIANT_KEYS, ACQUISITION_DATE], "left")
    running_totals = [
        coalesce_zero(F.sum(name).over(cumulative_window)).alias(name)
        for name in ("n", "u", "ties")
    ]
    cumulative_stats = with_baseline(
        cohort_grid.select(*LOOK_KEYS, *running_totals), "n", [COHORT_INDEX]
    ).filter(all_not_null("baseline"))
    stat_exprs = (
        "baseline n_baseline",
        "n n_variant",
        "if(baseline > 0 AND n > 0, u, NULL) u",
        "ties",
    )
    return with_rank_p_values(cumulative_stats.selectExpr(*LOOK_KEYS, *stat_exprs))
