"""Welch's t-test, and the probability that an arm's mean exceeds the baseline's."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    isnotnull,
    lit,
    regexp_replace,
    rpad,
)

from liftledger.columns import ARM, EXPERIMENT, USER, VALUE, VARIANT_KEYS
from liftledger.functions.distributions import normal_cdf, t_two_sided
from liftledger.operators.arms import (
    ALPHA,
    BASELINE,
    get_baseline_variant,
    with_baseline,
)
from liftledger.operators.moments import (
    SAMPLE,
    merge_moments_by_side,
    aggregate_moments,
    variance,
)
from liftledger.scaling import broadcast_if_small

# Number of hex digits in a user id. Each digit position defines one A/A split.
ID_DIGITS = 32
BLOCK_DIGITS = 8


def compare_means(pairs: DataFrame) -> DataFrame:
    """Add ``t``, ``df``, ``p_value`` and ``prob_beats_baseline`` to pairs of sample moments.

    The moments are in ``baseline`` and ``sample``; t has the sign of baseline minus sample. The
    probability uses the normal approximation and no prior. All four columns are null if either
    sample is missing or has fewer than two rows, or if both have zero variance.
    """
    with_variances = pairs.withColumns(
        {
            "_va": variance("baseline") / col("baseline.n"),
            "_vb": variance(SAMPLE) / col(f"{SAMPLE}.n"),
        }
    )
    statistics = with_variances.selectExpr(
        *pairs.columns,
        f"try_divide(baseline.mean - {SAMPLE}.mean, sqrt(_va + _vb)) AS t",
        f"""if(_va + _vb > 0,
               1 / (pow(_va / (_va + _vb), 2) / (baseline.n - 1)
                    + pow(_vb / (_va + _vb), 2) / ({SAMPLE}.n - 1)),
               NULL) AS df""",
    )
    return statistics.withColumns(
        {
            "p_value": t_two_sided(col("t"), col("df")),
            "prob_beats_baseline": normal_cdf(-col("t")),
        }
    )


def compare_arms(arms: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Test each arm against the baseline, given one row of ``sample`` moments per arm."""
    return compare_means(with_baseline(arms, SAMPLE, by))


def welch_test(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``compare_means`` on ``value`` for each non-baseline arm against the baseline."""
    arms = rows.groupBy(EXPERIMENT, *by, ARM).agg(
        aggregate_moments(VALUE).alias(SAMPLE)
    )
    return compare_arms(arms, by).filter(isnotnull("baseline")).drop(SAMPLE, "baseline")


def aa_split_tests(rows: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Run A/A tests on each baseline arm, with one split per digit position of the user id.

    Users with 0 to 7 at that position form one group and all others form the second. Both had the
    same treatment, so the false positive rate should be about ``alpha``. A much higher rate means
    that the test does not suit this revenue distribution.

    Rows are pre-aggregated by a bitmask of group assignments for each block of digits, and each
    split merges those moments. A row is therefore processed once per block, not once per split.
    """
    baselines = get_baseline_variant(rows).withColumnRenamed(BASELINE, ARM)
    digits = regexp_replace(rpad(USER, ID_DIGITS, "f"), "[^0-9a-f]", "f")
    # The high bit of a hex digit is set when the digit is above 7.
    block = f"bigint(conv(substr(_digits, _skipped + 1, {BLOCK_DIGITS}), 16, 10))"
    high_bits = f"{block} & {int('8' * BLOCK_DIGITS, 16)}"
    pattern_moments = (
        rows.join(broadcast_if_small(baselines), VARIANT_KEYS)
        .withColumn("_digits", digits)
        .withColumn("_skipped", explode(lit(list(range(0, ID_DIGITS, BLOCK_DIGITS)))))
        .groupBy(EXPERIMENT, "_skipped", expr(high_bits).alias("_pattern"))
        .agg(aggregate_moments(VALUE).alias(SAMPLE))
    )
    partial_moments = pattern_moments.selectExpr(
        "*", f"explode(sequence(1, {BLOCK_DIGITS})) AS _at"
    ).selectExpr(
        EXPERIMENT,
        "_skipped + _at AS split_number",
        f"bit_get(_pattern, 4 * ({BLOCK_DIGITS} - _at) + 3) = 0 AS in_baseline",
        SAMPLE,
    )
    pairs = merge_moments_by_side(partial_moments, [EXPERIMENT, "split_number"])
    return compare_means(pairs).selectExpr(
        EXPERIMENT,
        "split_number",
        "coalesce(baseline.n, 0) AS n_a",
        f"coalesce({SAMPLE}.n, 0) AS n_b",
        "p_value",
        f"coalesce(p_value < {alpha}, false) AS false_alarm",
    )
