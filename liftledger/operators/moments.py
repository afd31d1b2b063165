"""Mergeable summary statistics for means, standard deviations and Welch's t-test.

A summary is a struct of the row count ``n``, the ``mean``, the sum of squared deviations ``m2``,
the minimum ``low`` and the maximum ``high``. Summaries merge as in Chan, Golub and LeVeque (1983).
The minimum and maximum identify a constant sample exactly; ``m2`` cannot, due to rounding errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, sqrt

SAMPLE = "sample"
SUMMARY_TYPE = "struct<n: bigint, mean: double, m2: double, low: double, high: double>"


def aggregate_moments(value_expr: str) -> Column:
    """Aggregate the non-null values of a SQL expression into a summary."""
    return expr(f"""named_struct(
            'n', count({value_expr}), 'mean', avg({value_expr}), 'm2', var_pop({value_expr}) * count({value_expr}),
            'low', min({value_expr}), 'high', max({value_expr}))""")


def variance(summary_col: str) -> Column:
    """Return a summary's sample variance: null for fewer than two rows, exactly 0 if constant."""
    return expr(f"""CASE WHEN {summary_col}.n < 2 THEN NULL
                 WHEN {summary_col}.low = {summary_col}.high THEN 0D
                 ELSE {summary_col}.m2 / ({summary_col}.n - 1) END""")


def sample_stddev(summary_col: str) -> Column:
    """Return the sample standard deviation of a summary."""
    return sqrt(variance(summary_col))


def _center_means(summaries: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Add each summary's offset from the group's first mean, for a numerically stable merge."""
    window_sql = (
        f"PARTITION BY {', '.join(by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING"
    )
    return summaries.selectExpr(
        "*", f"{SAMPLE}.mean - first({SAMPLE}.mean, true) OVER ({window_sql}) AS _gap"
    )


def _merged_moments_expr(over: str = "") -> Column:
    n = f"{SAMPLE}.n"
    mean = f"{SAMPLE}.mean"
    m2 = f"{SAMPLE}.m2"
    sum_squares = f"sum({m2} + {n} * _gap * _gap) {over}"
    return expr(f"""named_struct(
            'n', coalesce(sum({n}) {over}, 0),
            'mean', try_divide(sum({n} * {mean}) {over}, sum({n}) {over}),
            'm2', abs({sum_squares} - try_divide(pow(sum({n} * _gap) {over}, 2), sum({n}) {over})),
            'low', min({SAMPLE}.low) {over},
            'high', max({SAMPLE}.high) {over})""")


def merge_moments(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the ``sample`` summaries of each group into one."""
    return (
        _center_means(summaries, by, f"{SAMPLE}.n DESC")
        .groupBy(*by)
        .agg(_merged_moments_expr().alias(SAMPLE))
    )


def merge_moments_by_side(summaries: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge each group's ``in_baseline`` summaries into ``baseline``, the rest into ``sample``."""
    side_summaries = merge_moments(summaries.repartition(*by), [*by, "in_baseline"])
    return side_summaries.groupBy(*by).agg(
        expr(f"first({SAMPLE}) FILTER (WHERE in_baseline) AS baseline"),
        expr(f"first({SAMPLE}) FILTER (WHERE NOT in_baseline) AS {SAMPLE}"),
    )


def running_moments(summaries: DataFrame, by: Sequence[str], order: str) -> DataFrame:
    """Replace each row's ``sample`` with its group's cumulative summary through that row."""
    over = (
        f"OVER (PARTITION BY {', '.join(by)} ORDER BY {order} ROWS UNBOUNDED PRECEDING)"
    )
    return (
        _center_means(summaries, by, order)
        .withColumn(SAMPLE, _merged_moments_expr(over))
        .drop("_gap")
    )
