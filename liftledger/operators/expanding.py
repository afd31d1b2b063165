"""Quantiles, winsorized moments and rank sums over an expanding window of cohorts.

Ranks and clipping bounds change at every look (interim analysis), so a naive implementation
duplicates each row for every later look. Instead, each comparison is aggregated to daily counts per
distinct value, sorted once and split into slices of bounded size. Each task scans its slice across
all looks and emits one partial result per look. These are then merged across slices.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    EXPERIMENT,
    COHORT_INDEX,
    VALUE,
    VARIANT_KEYS,
)
from liftledger.operators.arms import pair_with_baseline, fill_missing_arm_days
from liftledger.operators.curves import cohort_index
from liftledger.operators.moments import SAMPLE, SUMMARY_TYPE, merge_moments_by_side
from liftledger.operators.ordering import SLICE, so_far, sort_into_slices
from liftledger.operators.quantiles import quantile_position_sql
from liftledger.operators.winsor import tail_fractions
from liftledger.scaling import checkpoint
from liftledger.tasks import slice_scans

# Identifies a look: one arm compared with the baseline, using the cohorts up to a given index.
LOOK_KEYS = [*VARIANT_KEYS, COHORT_INDEX]
BOUND_COLUMNS = ["lower_bound", "upper_bound"]
RANK_COMPONENT_COLUMNS = [
    "low_a",
    "low_b",
    "inner_a",
    "inner_b",
    "high_a",
    "high_b",
    "inner_u",
    "inner_ties",
]


@dataclass(frozen=True)
class ExpandingSamples:
    """Scan inputs: all ``looks``, the sliced ``values``, and the slice ``sizes`` at each look."""

    looks: DataFrame
    values: DataFrame
    sizes: DataFrame

    def scan(
        self, requests: DataFrame, measure_fn: slice_scans.MeasureFn, result_ddl: str
    ) -> DataFrame:
        """Run ``measure_fn`` per requested slice and day, appending the ``result_ddl`` columns."""
        fields = [
            *requests.schema.toNullable().fields,
            *StructType.fromDDL(result_ddl).fields,
        ]
        schema = StructType(fields)
        # Requests share lineage with the values; re-alias columns to avoid an ambiguous self-join.
        values, requests = (
            df.selectExpr(*[f"{name} AS {name}" for name in df.columns])
            for df in (self.values, requests)
        )
        cogrouped = values.groupBy(*VARIANT_KEYS, SLICE).cogroup(
            requests.groupBy(*VARIANT_KEYS, SLICE)
        )
        return cogrouped.applyInArrow(
            slice_scans.make_cogroup_scan(measure_fn, to_arrow_schema(schema)), schema
        )


def expanding_samples(df: DataFrame) -> ExpandingSamples:
    """Prepare the samples for comparing each variant with the baseline at every cohort index."""
    daily_counts = checkpoint(df.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).count())
    is_variant = col(ARM) > F.min(ARM).over(Window.partitionBy(EXPERIMENT))
    looks = (
        cohort_index(fill_missing_arm_days(daily_counts, ACQUISITION_DATE, "count"))
        .withColumn("_compared", is_variant)
        .where("_compared")
        .select(*LOOK_KEYS, unix_date(ACQUISITION_DATE).alias("day"))
    )
    value_counts = (
        pair_with_baseline(df, daily_counts)
        .groupBy(*VARIANT_KEYS, VALUE, unix_date(ACQUISITION_DATE).alias("arrival_day"))
        .agg(expr("count_if(in_baseline) AS a"), expr("count_if(NOT in_baseline) AS b"))
    )
    # Assign all rows for a value to its first slice. Sorting has already made them adjacent.
    first_slice = F.min(SLICE).over(Window.partitionBy(*VARIANT_KEYS, VALUE))
    sliced = sort_into_slices(value_counts, [*VARIANT_KEYS, VALUE]).withColumn(
        SLICE, first_slice
    )
    values = checkpoint(sliced.drop("_row"))
    sizes = (
        values.groupBy(*VARIANT_KEYS, SLICE, "arrival_day")
        .agg(expr("sum(a + b) AS arrived"))
        .join(looks, VARIANT_KEYS)
        .where("arrival_day <= day")
        .groupBy(*LOOK_KEYS, "day", SLICE)
        .agg(F.sum("arrived").alias("size"))
    )
    return ExpandingSamples(looks, values, checkpoint(sizes))


def winsorize_expanding_pairs(
    samples: ExpandingSamples, winsor_pct: float
) -> DataFrame:
    """Compute each look's clipping bounds as exact quantiles of both arms' pooled raw values."""
    slice_offsets = samples.sizes.withColumns(
        {
            "before": F.sum("size").over(so_far(LOOK_KEYS, SLICE)) - col("size"),
            "total": F.sum("size").over(Window.partitionBy(*LOOK_KEYS)),
        }
    )
    tails = tail_fractions(winsor_pct, winsor_pct)
    positions = {
        bound: quantile_position_sql(fraction, "total")
        for bound, fraction in tails.items()
    }
    adjacent_ranks = [
        f"('{bound}' AS bound, double({position} % 1) AS weight, bigint({round_fn}({position})) - before AS rank)"
        for bound, position in positions.items()
        for round_fn in ("floor", "ceil")
    ]
    requests = slice_offsets.selectExpr(
        *LOOK_KEYS, "day", SLICE, "size", f"inline(array({', '.join(adjacent_ranks)}))"
    ).where("rank >= 0 AND rank < size")
    order_stats = samples.scan(requests, slice_scans.value_at_rank, "value double")

    def interpolate_sql(bound: str) -> str:
        bound_filter = f"FILTER (WHERE bound = '{bound}')"
        return f"min(value) {bound_filter} + (max(value) {bound_filter} - min(value) {bound_filter}) * max(weight) {bound_filter}"

    return order_stats.groupBy(*LOOK_KEYS).agg(
        *[expr(interpolate_sql(bound)).alias(bound) for bound in BOUND_COLUMNS]
    )


def _with_clipping_bounds(samples: ExpandingSamples, winsor_pct: float) -> DataFrame:
    if winsor_pct:
        return samples.sizes.join(
            winsorize_expanding_pairs(samples, winsor_pct), LOOK_KEYS
        )
    return samples.sizes.selectExpr(
        "*", "double('-inf') lower_bound", "double('inf') upper_bound"
    )


def expanding_moments(samples: ExpandingSamples, winsor_pct: float) -> DataFrame:
    """Return the clipping bounds and winsorized ``baseline`` and ``sample`` moments per look."""
    partials = samples.scan(
        _with_clipping_bounds(samples, winsor_pct),
        slice_scans.clipped_moments,
        f"baseline {SUMMARY_TYPE}, {SAMPLE} {SUMMARY_TYPE}",
    )
    stacked = partials.selectExpr(
        *LOOK_KEYS,
        *BOUND_COLUMNS,
        f"stack(2, true, baseline, false, {SAMPLE}) AS (in_baseline, {SAMPLE})",
    )
    return samples.looks.drop("day").join(
        merge_moments_by_side(stacked, [*LOOK_KEYS, *BOUND_COLUMNS]), LOOK_KEYS, "left"
    )


def expanding_rank_sums(samples: ExpandingSamples, winsor_pct: float) -> DataFrame:
    """Compute ``n_baseline``, ``n_variant``, the Mann-Whitney ``u`` and ``ties`` for each look.

    ``u`` is null if either sample is empty. Values clipped to the same bound form a single tie
    group, even across slices.
    """
    partials = samples.scan(
        _with_clipping_bounds(samples, winsor_pct),
        slice_scans.clipped_rank_sums,
        ", ".join(f"{name} double" for name in RANK_COMPONENT_COLUMNS),
    )
    preceding_variant_count = F.sum("inner_b").over(so_far(LOOK_KEYS, SLICE)) - col(
        "inner_b"
    )
    sums = (
        partials.withColumn(
            "inner_u", col("inner_u") + col("inner_a") * preceding_variant_count
        )
        .groupBy(*LOOK_KEYS)
        .agg(*[F.sum(name).alias(name) for name in RANK_COMPONENT_COLUMNS])
    )
    totals = samples.looks.join(sums, LOOK_KEYS, "left").selectExpr(
        *LOOK_KEYS,
        "bigint(coalesce(low_a + inner_a + high_a, 0)) AS n_baseline",
        "bigint(coalesce(low_b + inner_b + high_b, 0)) AS n_variant",
        "(low_a / 2 + inner_a) * low_b + inner_u + high_a * (low_b + inner_b + high_b / 2) AS u",
        """inner_ties + pow(low_a + low_b, 3) - (low_a + low_b)
                      + pow(high_a + high_b, 3) - (high_a + high_b) AS ties""",
    )
    return totals.withColumn("u", expr("if(n_baseline > 0 AND n_variant > 0, u, NULL)"))
