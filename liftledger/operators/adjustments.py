"""Comparisons that adjust for covariate imbalance between arms.

Both methods need only the counts and sums per (arm, category) cell, so user rows are aggregated
once and the fitting runs on the cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, collect_list, count, explode, expr, struct

from liftledger.columns import ARM, EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.operators import ordering
from liftledger.scaling import (
    broadcast_if_small,
    checkpoint,
    join_null_safe,
    written_copy,
)
from liftledger.tasks.arm_effects import solve_effects

RAKING_PASSES = 20
EFFECT_DECIMALS = 9


def _cells(df: DataFrame, categories: Sequence[str]) -> DataFrame:
    aggregates = count("*").alias("members"), avg(VALUE).alias("mean")
    return checkpoint(df.groupBy(*VARIANT_KEYS, *categories).agg(*aggregates))


def rebalanced_arpu(
    df: DataFrame,
    dimensions: Sequence[str] = ("country", "medium"),
    passes: int = RAKING_PASSES,
) -> DataFrame:
    """Return each arm's ARPU, both unweighted and raked to the experiment's marginal totals.

    Each pass rescales the weights to match each dimension in turn (Deming and Stephan, 1940).
    """
    cells = _cells(df, dimensions)
    fits_in_partition = (
        cells.groupBy(*VARIANT_KEYS)
        .count()
        .where(f"count > {ordering.SLICE_ROWS}")
        .isEmpty()
    )
    weighted = cells.withColumn("weight", col("members").cast("double"))
    for dimension in dimensions:
        margin_keys = [EXPERIMENT, dimension]
        targets = cells.groupBy(*margin_keys).agg(
            F.sum("members").alias(f"target_{dimension}")
        )
        weighted = join_null_safe(weighted, targets, margin_keys)
    rake = _rake_within_arms if fits_in_partition else _rake_by_joins
    return (
        rake(weighted, list(dimensions) * passes)
        .groupBy(*VARIANT_KEYS)
        .agg(
            F.sum("members").alias("members"),
            expr("sum(members * mean) / sum(members) AS arpu"),
            expr("sum(weight * mean) / sum(weight) AS weighted_arpu"),
        )
    )


def _rake_within_arms(cells: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Rake with window functions, repartitioning by arm once to avoid further shuffles."""
    cells = cells.repartition(*VARIANT_KEYS)
    for dimension in steps:
        margin = f"sum(weight) OVER (PARTITION BY {EXPERIMENT}, {ARM}, {dimension})"
        cells = cells.withColumn(
            "weight", expr(f"weight * target_{dimension} / {margin}")
        )
    return cells


def _rake_by_joins(cells: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Rake arms with too many cells for one task. Each step refits one dimension's factors."""
    cells, factors = checkpoint(cells), {}

    def apply_factors() -> DataFrame:
        df = cells
        for dimension, factor in factors.items():
            df = join_null_safe(df, factor, [*VARIANT_KEYS, dimension])
            df = df.withColumn("weight", expr("weight * factor")).drop("factor")
        return df

    for dimension in steps:
        factors.pop(dimension, None)
        factor_expr = expr(f"first(target_{dimension}) / sum(weight) AS factor")
        refitted = written_copy(
            apply_factors().groupBy(*VARIANT_KEYS, dimension).agg(factor_expr)
        )
        factors[dimension] = broadcast_if_small(refitted, stored=True)
    return apply_factors()


def covariate_adjusted_effect(df: DataFrame, stratum: str = "country") -> DataFrame:
    """Estimate each arm's ``effect`` from the least-squares fit of value = stratum term + arm term.

    Eliminating the stratum terms leaves one equation per arm, whose coefficients are sums over the
    strata. The effect is relative to the baseline arm, and null if no shared strata link the two.
    """
    cells = _cells(df, [stratum])
    stratum_window = Window.partitionBy(EXPERIMENT, stratum)
    arm_pairs = (
        cells.withColumns(
            {
                "_size": F.sum("members").over(stratum_window),
                "_arms": collect_list(struct(ARM, "members", "mean")).over(
                    stratum_window
                ),
            }
        )
        .withColumn("other", explode("_arms"))
        .withColumn("weight", expr("members / _size * other.members"))
        .groupBy(*VARIANT_KEYS, col(f"other.{ARM}").alias("other_group"))
        .agg(
            F.sum("weight").alias("weight"),
            expr("sum(weight * (mean - other.mean)) AS gap"),
        )
    )
    effects = arm_pairs.groupBy(EXPERIMENT).applyInPandas(
        solve_effects, f"{EXPERIMENT} bigint, {ARM} bigint, effect double"
    )
    arm_sizes = cells.groupBy(*VARIANT_KEYS).agg(F.sum("members").alias("members"))
    return arm_sizes.join(effects, VARIANT_KEYS).withColumn(
        "effect", F.round("effect", EFFECT_DECIMALS)
    )
