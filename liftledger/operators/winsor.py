"""Winsorization: clip ``value`` to quantiles so that a few high spenders cannot dominate a test."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, first, inline, lit, struct

from liftledger.columns import ARM, EXPERIMENT, VALUE
from liftledger.functions.scalars import clip, all_not_null
from liftledger.operators.quantiles import (
    exact_quantiles,
    interpolate,
    order_statistics,
)
from liftledger.scaling import broadcast_if_small, join_null_safe


def tail_fractions(lower_pct: float, upper_pct: float) -> dict[str, Decimal]:
    """Convert lower and upper tail percentages to quantile fractions."""
    lower = Decimal(str(lower_pct)) / 100
    upper = 1 - Decimal(str(upper_pct)) / 100
    if not 0 <= lower <= upper <= 1:
        raise ValueError(
            f"cannot clip {lower_pct} percent below and {upper_pct} percent above"
        )
    return {"lower_bound": lower, "upper_bound": upper}


def winsorize(
    rows: DataFrame,
    lower_pct: float,
    upper_pct: float | None = None,
    by: Sequence[str] = (EXPERIMENT,),
) -> DataFrame:
    """Winsorize ``value`` within each group, by default per experiment and symmetrically."""
    upper_pct = lower_pct if upper_pct is None else upper_pct
    if lower_pct == upper_pct == 0:
        return rows
    bounds = exact_quantiles(rows, by, tail_fractions(lower_pct, upper_pct))
    return (
        join_null_safe(rows, broadcast_if_small(bounds), by, "left")
        .withColumn(VALUE, clip(col(VALUE), col("lower_bound"), col("upper_bound")))
        .drop("lower_bound", "upper_bound")
    )


def winsorize_per_variant(
    rows: DataFrame,
    winsor_pcts: Sequence[float],
    by: Sequence[str] = (),
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Winsorize per experiment into ``pooled_value``, then again per arm into ``arm_value``.

    Each row is repeated for every percentage in ``winsor_pcts``, identified by ``winsor_pct``. One
    order-statistics computation yields the bounds for all percentages and both steps, as well as
    any named ``quantiles`` of each arm's ``pooled_value``.
    """
    pool_keys, quantiles = [EXPERIMENT, *by], quantiles or {}
    bound_fractions = {
        f"{bound}_{index}": fraction
        for index, winsor_pct in enumerate(winsor_pcts)
        for bound, fraction in tail_fractions(winsor_pct, winsor_pct).items()
    }
    statistics = order_statistics(
        rows, [*pool_keys, ARM], {**bound_fractions, **quantiles}, pool=ARM
    )
    bound_structs = [
        struct(
            lit(winsor_pct).alias("winsor_pct"),
            col(f"lower_bound_{index}").alias("_low"),
            col(f"upper_bound_{index}").alias("_high"),
        )
        for index, winsor_pct in enumerate(winsor_pcts)
    ]
    # The pooled group has a null arm, which sorts first.
    pool_window = Window.partitionBy(*pool_keys, "winsor_pct").orderBy(ARM)
    pooled_bounds = col("_pooled_low"), col("_pooled_high")
    bounds = (
        statistics.select(*pool_keys, ARM, *quantiles, inline(array(*bound_structs)))
        .withColumn("_pooled_low", first(interpolate("_low")).over(pool_window))
        .withColumn("_pooled_high", first(interpolate("_high")).over(pool_window))
        .withColumns(
            {
                name: interpolate(name, pooled_bounds)
                for name in ("_low", "_high", *quantiles)
            }
        )
        .filter(all_not_null(ARM))
    )
    return (
        rows.join(broadcast_if_small(bounds), [*pool_keys, ARM])
        .withColumn("pooled_value", clip(col(VALUE), *pooled_bounds))
        .withColumn("arm_value", clip(col("pooled_value"), col("_low"), col("_high")))
        .select(*rows.columns, "winsor_pct", "pooled_value", "arm_value", *quantiles)
    )
