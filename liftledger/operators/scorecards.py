"""Scorecards: one row per arm with revenue, lift and a significance test against the baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, first, stddev_samp, when

from liftledger.columns import ARM, EXPERIMENT, VALUE, VARIANT_KEYS
from liftledger.functions.display import BASELINE_LIFT, format_value
from liftledger.operators.arms import BASELINE, with_baseline_lift, get_baseline_variant
from liftledger.operators.enrollment import variant_counts
from liftledger.operators.metrics import (
    METRICS,
    positive_only,
    select_metric,
    select_metrics,
    explode_by_conditions,
)
from liftledger.operators.moments import SAMPLE, aggregate_moments
from liftledger.operators.quantiles import QUARTILES, exact_quantiles
from liftledger.operators.rank_test import mann_whitney_test
from liftledger.operators.welch import compare_arms, compare_means
from liftledger.operators.winsor import winsorize_per_variant
from liftledger.scaling import checkpoint, join_null_safe

TESTS = ("welch", "mann_whitney")


def validate_test(test: str) -> str:
    """Return the test name, raising ``ValueError`` if it is not supported."""
    if test not in TESTS:
        raise ValueError(f"test must be one of {TESTS}, not {test!r}")
    return test


def variant_summary(
    rows: DataFrame, metric: str = "total", extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute members, distinct users, revenue, and the mean and stddev of ``value`` per arm.

    The selected metric's revenue is summed from ``value``, so it reflects any winsorization.
    """
    amount_exprs = {**METRICS, metric: VALUE}
    arm_stats = rows.groupBy(*VARIANT_KEYS).agg(
        count("*").alias("members"),
        *[
            expr(f"sum({amount}) AS {name}_revenue")
            for name, amount in amount_exprs.items()
        ],
        avg(VALUE).alias("arpu"),
        stddev_samp(VALUE).alias("std_dev"),
        *extra_aggs,
    )
    return _with_user_counts(arm_stats, rows).select(
        *VARIANT_KEYS, "users", *arm_stats.drop(*VARIANT_KEYS).columns
    )


def _with_user_counts(arm_stats: DataFrame, rows: DataFrame) -> DataFrame:
    """Join distinct user counts, computed separately so their shuffle carries only IDs."""
    return arm_stats.join(variant_counts(rows), VARIANT_KEYS, "left")


def variant_quartiles(rows: DataFrame) -> DataFrame:
    """Compute the exact ``q1``, ``median`` and ``q3`` of ``value`` for each arm."""
    return exact_quantiles(rows, VARIANT_KEYS, QUARTILES)


def scorecard(
    totals: DataFrame,
    metric: str = "total",
    test: str = "welch",
    winsor_pct: float = 0,
    positive: bool = False,
    quartiles: bool = True,
) -> DataFrame:
    """Summarize each arm and test it against the baseline.

    ``positive`` keeps only positive values and applies first, so it can change the baseline arm.
    With ``winsor_pct``, the summary uses values winsorized per experiment, and the tests use those
    values winsorized again per arm. Disabling ``quartiles`` saves two scans.
    """
    validate_test(test)
    rows = select_metric(totals, metric)
    if positive:
        rows = positive_only(rows)
    quantile_fractions = QUARTILES if quartiles else {}
    extra_aggs = [aggregate_moments("arm_value").alias(SAMPLE)]
    if winsor_pct:
        winsorized = winsorize_per_variant(
            rows, [winsor_pct], quantiles=quantile_fractions
        )
        rows = winsorized.withColumn(VALUE, col("pooled_value"))
        extra_aggs += [first(name).alias(name) for name in quantile_fractions]
    else:
        rows = rows.withColumn("arm_value", col(VALUE))

    summary = variant_summary(rows, metric, extra_aggs)
    if quartiles and not winsor_pct:
        summary = summary.join(variant_quartiles(rows), VARIANT_KEYS)
    scorecard_df = compare_arms(with_baseline_lift(summary)).drop(
        SAMPLE, "baseline", "t", "df"
    )
    if test == "welch":
        return scorecard_df
    test_results = mann_whitney_test(rows.withColumn(VALUE, col("arm_value")))
    return (
        scorecard_df.drop("p_value")
        .join(test_results, VARIANT_KEYS, "left")
        .select(*scorecard_df.columns)
    )


def format_scorecard(scorecard_df: DataFrame) -> DataFrame:
    """Format scorecard values as display strings."""
    is_baseline = col(ARM) == F.min(ARM).over(Window.partitionBy(EXPERIMENT))
    lift = when(is_baseline, BASELINE_LIFT).otherwise(
        format_value(col("lift_pct"), "lift")
    )

    def format_columns(kind: str, *names: str) -> list[Column]:
        return [format_value(col(name), kind).alias(name) for name in names]

    return scorecard_df.select(
        *VARIANT_KEYS,
        *format_columns("sum", "total_revenue", "ad_revenue", "iap_revenue"),
        *format_columns("amount", "arpu", "std_dev"),
        lift.alias("lift"),
        *format_columns("p_value", "p_value"),
        *format_columns("probability", "prob_beats_baseline"),
    )


def scorecard_option_grid(
    totals: DataFrame, winsor_pcts: Sequence[float] = (0, 1, 2, 3)
) -> DataFrame:
    """Compute ARPU, lift and Welch p-values per metric, filter and winsorization, sharing scans."""
    sample_keys = ["metric", "positive_only"]
    option_keys = ["metric", "positive_only", "winsor_pct"]
    rows = explode_by_conditions(
        select_metrics(totals), "positive_only", {False: "true", True: "value > 0"}
    )
    arm_stats = (
        winsorize_per_variant(rows, winsor_pcts, sample_keys)
        .groupBy(EXPERIMENT, *option_keys, ARM)
        .agg(
            count("*").alias("n"),
            avg("pooled_value").alias("arpu"),
            aggregate_moments("arm_value").alias(SAMPLE),
        )
    )
    test_results = compare_arms(with_baseline_lift(arm_stats, option_keys), option_keys)
    return test_results.select(
        EXPERIMENT, *option_keys, ARM, "n", "arpu", "lift_pct", "p_value"
    )


def revenue_summary(
    totals: DataFrame, metrics: Sequence[str] = ("total", "ad")
) -> DataFrame:
    """Compute revenue, ARPU and lift per metric and arm, for cohorts enriched with revenue data."""
    enriched = totals.filter("last_day >= 0")
    arm_stats = (
        select_metrics(enriched, metrics)
        .groupBy(EXPERIMENT, "metric", ARM)
        .agg(
            F.sum(VALUE).alias("revenue"),
            avg(VALUE).alias("arpu"),
            stddev_samp(VALUE).alias("std_dev"),
        )
    )
    return _with_user_counts(
        with_baseline_lift(arm_stats, ["metric"]), enriched
    ).select(
        EXPERIMENT, "metric", ARM, "users", "revenue", "arpu", "std_dev", "lift_pct"
    )


def segment_scorecard(rows: DataFrame, segment_col: str) -> DataFrame:
    """Compute ARPU and Welch p-values against the experiment's baseline within each segment."""
    segment_stats = checkpoint(
        rows.groupBy(EXPERIMENT, segment_col, ARM).agg(
            aggregate_moments(VALUE).alias(SAMPLE)
        )
    )
    renamed = segment_stats.withColumnsRenamed({ARM: BASELINE, SAMPLE: "baseline"})
    baseline_stats = renamed.join(
        get_baseline_variant(segment_stats), [EXPERIMENT, BASELINE]
    )
    test_results = compare_means(
        join_null_safe(segment_stats, baseline_stats, [EXPERIMENT, segment_col], "left")
    )
    return test_results.selectExpr(
        EXPERIMENT,
        segment_col,
        ARM,
        f"{SAMPLE}.n AS members",
        f"{SAMPLE}.mean AS arpu",
        f"if({ARM} = {BASELINE}, NULL, p_value) AS p_value",
    )
