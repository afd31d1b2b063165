"""Identify each experiment's baseline variant and pair the other variants with it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    expr,
    first,
    isnull,
    when,
)

from liftledger.columns import ARM, EXPERIMENT, VARIANT_KEYS
from liftledger.functions.scalars import percent_lift
from liftledger.scaling import broadcast_if_small

BASELINE = "baseline_group"
# Significance level: a p-value below this is significant.
ALPHA = 0.05


def get_baseline_variant(df: DataFrame) -> DataFrame:
    """Return each experiment's baseline: the lowest-numbered variant present, not necessarily 0."""
    return df.groupBy(EXPERIMENT).agg(F.min(ARM).alias(BASELINE))


def with_baseline(
    variants: DataFrame, column: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the baseline's ``column`` as ``baseline``, given one row per variant; null for the baseline."""
    variant_window = Window.partitionBy(EXPERIMENT, *group_cols).orderBy(ARM)
    preceding_window = variant_window.rowsBetween(Window.unboundedPreceding, -1)
    return variants.withColumn("baseline", first(column).over(preceding_window))


def with_baseline_lift(summary: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``lift_pct``, the ``arpu`` lift over the baseline, given one row per variant."""
    lift = percent_lift(col("arpu"), col("baseline"))
    return (
        with_baseline(summary, "arpu", group_cols)
        .withColumn("lift_pct", when(isnull("baseline"), 0.0).otherwise(lift))
        .drop("baseline")
    )


def pair_with_baseline(df: DataFrame, variants: DataFrame | None = None) -> DataFrame:
    """Assign rows to the pairwise comparisons between each treatment variant and the baseline.

    In the result, ``experiment_group`` is the treatment variant and ``in_baseline`` flags baseline
    rows, which are replicated for each comparison. Pass ``variants`` to avoid an extra scan.
    """
    distinct_variants = (
        (df if variants is None else variants).select(*VARIANT_KEYS).distinct()
    )
    variant_sets = distinct_variants.groupBy(EXPERIMENT).agg(
        F.min(ARM).alias(BASELINE), collect_set(ARM).alias("_arms")
    )
    comparisons = variant_sets.selectExpr(
        EXPERIMENT, BASELINE, f"explode(array_remove(_arms, {BASELINE})) AS _compared"
    ).withColumn(ARM, explode(array(BASELINE, "_compared")))
    return (
        df.join(broadcast_if_small(comparisons), VARIANT_KEYS)
        .withColumns({"in_baseline": col(ARM) == col(BASELINE), ARM: col("_compared")})
        .drop("_compared")
    )


def fill_missing_arm_days(
    variant_days: DataFrame, day_col: str, value_col: str
) -> DataFrame:
    """Give each variant a row for every day on which any variant of its experiment has one.

    ``variant_days`` has one row per variant and day; ``value_col`` is null in the added rows.
    """
    all_variants = collect_set(ARM).over(Window.partitionBy(EXPERIMENT))
    return (
        variant_days.withColumn("_arms", all_variants)
        .withColumnRenamed(ARM, "_owner")
        .withColumn(ARM, explode("_arms"))
        .groupBy(*VARIANT_KEYS, day_col)
        .agg(expr(f"first({value_col}) FILTER (WHERE _owner = {ARM})").alias(value_col))
    )
