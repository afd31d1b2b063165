"""Convert member totals to analysis rows with the selected revenue metric in ``value``.

Every row is one observation, so a user who is in two cohorts counts twice in means and tests.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, isnotnull, lit, when

from liftledger.columns import VALUE

METRICS = {
    "total": "total_ad_revenue + total_iap_revenue",
    "ad": "total_ad_revenue",
    "iap": "total_iap_revenue",
}
# Lower bound for a log-scale axis when the requested bound is not positive.
LOG_AXIS_FLOOR = 0.01


def validate_metric(metric: str) -> str:
    """Return the metric name, or raise ``ValueError`` if it is not supported."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {tuple(METRICS)}, not {metric!r}")
    return metric


def _fill_null_revenue(totals: DataFrame) -> DataFrame:
    return totals.fillna(0.0, ["total_ad_revenue", "total_iap_revenue"])


def select_metric(totals: DataFrame, metric: str = "total") -> DataFrame:
    """Fill null revenue with 0 and add the selected metric as ``value``."""
    return _fill_null_revenue(totals).withColumn(
        VALUE, expr(METRICS[validate_metric(metric)])
    )


def select_metrics(
    totals: DataFrame, metrics: Sequence[str] = tuple(METRICS)
) -> DataFrame:
    """Unpivot the selected metrics into ``metric`` and ``value`` columns in a single scan."""
    stack_args = ", ".join(
        f"'{validate_metric(metric)}', {METRICS[metric]}" for metric in metrics
    )
    unpivot_sql = f"stack({len(metrics)}, {stack_args}) AS (metric, {VALUE})"
    return _fill_null_revenue(totals).selectExpr("*", unpivot_sql)


def positive_only(df: DataFrame) -> DataFrame:
    """Keep rows with a positive ``value``."""
    return df.filter(col(VALUE) > 0)


def filter_value_range(
    df: DataFrame,
    lower: float = 0.0,
    upper: float | None = None,
    log_scale: bool = False,
) -> DataFrame:
    """Keep rows whose ``value`` is in the chart axis range ``lower`` to ``upper``, inclusive."""
    if log_scale and lower <= 0:
        lower = LOG_AXIS_FLOOR
    return df.filter(
        col(VALUE) >= lower if upper is None else col(VALUE).between(lower, upper)
    )


def explode_by_conditions(
    df: DataFrame, label_col: str, conditions: Mapping[object, str]
) -> DataFrame:
    """Emit one row per matching SQL condition in a single scan, with its key in ``label_col``."""
    labels = [
        when(expr(condition), lit(label)) for label, condition in conditions.items()
    ]
    return df.withColumn(label_col, explode(array(*labels))).filter(
        isnotnull(label_col)
    )
