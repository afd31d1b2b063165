"""Multiple-comparison correction and power analysis for experiment results."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    sqrt,
    try_divide,
    when,
)

from liftledger.columns import EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.functions.scalars import all_not_null
from liftledger.operators.arms import ALPHA, with_baseline
from liftledger.operators.moments import SAMPLE, aggregate_moments, variance


def holm_correction(test_results: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Adjust each arm's ``p_value`` for multiple comparisons within its experiment (Holm, 1979).

    With four arms against one baseline, unadjusted p-values give a false positive rate well above
    ``alpha``. The adjustment controls the experiment's family-wise error rate at ``alpha``.
    """
    experiment_window = Window.partitionBy(EXPERIMENT)
    multiplier = count("p_value").over(experiment_window.orderBy(desc("p_value")))
    adjusted_p = least(
        F.max("_scaled").over(experiment_window.orderBy("p_value")), lit(1.0)
    )
    return (
        test_results.withColumn("_scaled", col("p_value") * multiplier)
        .withColumn("adjusted_p_value", when(all_not_null("p_value"), adjusted_p))
        .withColumn(
            "significant", coalesce(col("adjusted_p_value") < alpha, lit(False))
        )
        .drop("_scaled")
    )


def minimum_detectable_lift(
    rows: DataFrame, target_pct: float = 10, alpha: float = ALPHA, power: float = 0.8
) -> DataFrame:
    """Compute the minimum detectable lift of each non-baseline arm at the given ``power``.

    ``members_needed`` is the sample size per arm required to detect a lift of ``target_pct``. Both
    use the normal approximation, and are null if both variances are 0 or the baseline mean is 0.
    """
    z = NormalDist().inv_cdf(1 - alpha / 2) + NormalDist().inv_cdf(power)
    arms = rows.groupBy(*VARIANT_KEYS).agg(aggregate_moments(VALUE).alias(SAMPLE))
    n_a = col("baseline.n")
    n_b = col(f"{SAMPLE}.n")
    var_a = variance("baseline")
    var_b = variance(SAMPLE)
    lift_scale = when(
        var_a + var_b > 0, try_divide(lit(100 * z), F.abs("baseline.mean"))
    )
    return (
        with_baseline(arms, SAMPLE)
        .filter(all_not_null("baseline"))
        .select(
            *VARIANT_KEYS,
            n_a.alias("n_baseline"),
            n_b.alias("n_variant"),
            (lift_scale * sqrt(var_a / n_a + var_b / n_b)).alias("detectable_lift_pct"),
            ceil((var_a + var_b) * (lift_scale / target_pct) ** 2).alias(
                "members_needed"
            ),
        )
    )
