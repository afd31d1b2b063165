"""Enrollment checks: sample ratio mismatch (SRM) and effective enrollment windows.

Arms are expected to be equally sized unless a planned split says otherwise. A statistically
significant deviation indicates broken assignment, which invalidates comparisons between arms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    sort_array,
    struct,
    try_divide,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    COHORT_KEYS,
    EXPERIMENT,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.distributions import chi2_sf
from liftledger.functions.scalars import all_not_null, threshold_flag
from liftledger.operators.arms import ALPHA, fill_missing_arm_days
from liftledger.operators.ordering import so_far
from liftledger.operators.quantiles import quantile_position_sql
from liftledger.scaling import broadcast_if_small

SRM_METHODS = ("goodness_of_fit", "contingency")
# Enrollment effectively ends at this quantile of the acquisition dates. Users who enroll more
# than MAX_DELAY_DAYS after that are flagged as delayed.
END_QUANTILE = 0.99
MAX_DELAY_DAYS = 5
REPORTED_P_DECIMALS = 5
SEGMENT_DIMENSIONS = ("medium", "country", "operating_system_version")


def variant_counts(acquisitions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct ``users`` per experiment and arm."""
    assigned = acquisitions.filter(all_not_null(*VARIANT_KEYS))
    return assigned.groupBy(*VARIANT_KEYS, *by).agg(count_distinct(USER).alias("users"))


def srm_test(
    counts: DataFrame,
    by: Sequence[str] = (),
    alpha: float = ALPHA,
    method: str = "goodness_of_fit",
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Run Pearson's chi-square test of arm sizes against an equal split.

    The p-value is null for a single arm. An optional ``arms`` column gives the expected number of
    arms; missing arms count as empty. The ``contingency`` method treats the sizes as a one-row
    contingency table, whose p-value is always 1, and exists to reproduce legacy reports.
    ``extra`` lists additional aggregations over ``counts``.
    """
    if method not in SRM_METHODS:
        raise ValueError(f"method must be one of {SRM_METHODS}, not {method!r}")
    sizes = counts.groupBy(EXPERIMENT, *by).agg(
        (F.max("arms") if "arms" in counts.columns else count("*")).alias("arms"),
        F.sum("users").alias("users"),
        expr("sum(cast(users AS decimal(15, 0)) * users) AS _squares"),
        *extra,
    )
    # Sum of (observed - expected)^2 / expected, using exact integer arithmetic for the numerator.
    statistic = (
        "double(int(arms) * _squares - cast(users AS decimal(15, 0)) * users) / users"
    )
    return (
        sizes.withColumn(
            "chi_square", expr(statistic if method == "goodness_of_fit" else "0D")
        )
        .withColumn("p_value", chi2_sf(col("chi_square"), col("arms") - 1))
        .withColumn("srm_flag", threshold_flag(col("p_value") < alpha, "FAIL", "OK"))
        .drop("_squares")
    )


def srm_planned_split(
    counts: DataFrame, splits: DataFrame, alpha: float = ALPHA
) -> DataFrame:
    """Run Pearson's test of arm sizes against the planned split, returning one row per arm.

    ``share`` is a relative weight, and an arm is planned only if its share is positive. If no share
    is positive, an equal split across the arms with users is assumed. A planned arm may be empty,
    but any user in an unplanned arm fails the check.
    """
    experiment_window = Window.partitionBy(EXPERIMENT)

    def experiment_sum(column: Column | str) -> Column:
        return F.sum(column).over(experiment_window)

    users = col("users")
    expected = col("expected_users")
    is_planned = col("_weight") > 0
    num_arms = experiment_sum(is_planned.cast("int"))
    chi_square_term = when(is_planned, try_divide((users - expected) ** 2, expected))
    has_srm = bool_or(~is_planned).over(experiment_window) | (col("p_value") < alpha)
    return (
        counts.join(splits.filter("share > 0"), VARIANT_KEYS, "full")
        .fillna(0, ["users", "share"])
        .withColumn(
            "_weight", when(experiment_sum("share") > 0, col("share")).otherwise(1.0)
        )
        .withColumn("_members", experiment_sum(users))
        .filter("_members > 0")
        .withColumn("planned_share", col("_weight") / experiment_sum("_weight"))
        .withColumn(
            "expected_users",
            col("planned_share") * experiment_sum(when(is_planned, users)),
        )
        .withColumn("chi_square", when(num_arms >= 2, experiment_sum(chi_square_term)))
        .withColumn("_arms", num_arms)
        .withColumn("p_value", chi2_sf(col("chi_square"), col("_arms") - 1))
        .withColumn("srm_flag", when(has_srm, "FAIL").otherwise("OK"))
        .drop("share", "_weight", "_members", "_arms")
    )


def enrollment_window(
    acquisitions: DataFrame,
    quantile: float = END_QUANTILE,
    max_delay: int = MAX_DELAY_DAYS,
) -> DataFrame:
    """Return each experiment's first and last acquisition dates and its effective end date.

    ``delay_days`` is the gap between the effective end and the last acquisition. Acquisitions
    without an arm are included. The quantile is computed from daily counts.
    """
    daily_counts = (
        acquisitions.filter(all_not_null(EXPERIMENT)).groupBy(*COHORT_KEYS).count()
    )
    cumulative_counts = daily_counts.withColumns(
        {
            "_through": F.sum("count").over(so_far([EXPERIMENT], ACQUISITION_DATE)),
            "_total": F.sum("count").over(Window.partitionBy(EXPERIMENT)),
        }
    ).withColumn("_at", expr(quantile_position_sql(quantile, "_total")))
    dates = cumulative_counts.groupBy(EXPERIMENT, "_at").agg(
        F.min(ACQUISITION_DATE).alias("first_seen"),
        F.max(ACQUISITION_DATE).alias("last_seen"),
        expr(f"min({ACQUISITION_DATE}) FILTER (WHERE _through > floor(_at)) AS _below"),
        expr(f"min({ACQUISITION_DATE}) FILTER (WHERE _through > ceil(_at)) AS _above"),
    )
    effective_end = expr(
        "date_add(_below, int(floor(datediff(_above, _below) * (_at % 1))))"
    )
    delay = datediff("last_seen", effective_end)
    return dates.select(
        EXPERIMENT,
        "first_seen",
        effective_end.alias("p99_seen"),
        "last_seen",
        threshold_flag(delay > max_delay, "YES", "NO").alias("delayed_users_found"),
        delay.alias("delay_days"),
    )


def srm_report(acquisitions: DataFrame, method: str = "goodness_of_fit") -> DataFrame:
    """Return arm sizes, SRM results and enrollment dates for experiments with at least two arms."""
    sorted_arms = sort_array(collect_list(struct(ARM, "users"))).alias("_arms")
    test_results = srm_test(
        variant_counts(acquisitions), method=method, extra=[sorted_arms]
    )
    summary = test_results.filter("arms >= 2").select(
        EXPERIMENT,
        col(f"_arms.{ARM}").alias("groups"),
        col("_arms.users").alias("counts"),
        F.round("p_value", REPORTED_P_DECIMALS).alias("p_value"),
        "srm_flag",
    )
    return summary.join(enrollment_window(acquisitions), EXPERIMENT)


def experiment_end_dates(acquisitions: DataFrame) -> DataFrame:
    """Compute only ``last_seen`` from ``srm_report``, which is all revenue attribution needs."""
    return (
        acquisitions.filter(all_not_null(EXPERIMENT))
        .groupBy(EXPERIMENT)
        .agg(
            F.max(ACQUISITION_DATE).alias("last_seen"),
            (F.min(ARM) < F.max(ARM)).alias("_compared"),
        )
        .filter("_compared")
        .drop("_compared")
    )


def delayed_enrollments(
    acquisitions: DataFrame, max_delay: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Return acquisitions more than ``max_delay`` days after their experiment's effective end."""
    end_dates = enrollment_window(acquisitions).select(EXPERIMENT, "p99_seen")
    return (
        acquisitions.join(broadcast_if_small(end_dates), EXPERIMENT)
        .select(
            *MEMBER_KEYS,
            "p99_seen",
            datediff(ACQUISITION_DATE, "p99_seen").alias("delay_days"),
        )
        .filter(col("delay_days") > max_delay)
    )


def srm_over_time(members: DataFrame) -> DataFrame:
    """Run the SRM test on cumulative user counts at each cohort date.

    Users are counted on their first day in an arm, so running sums can replace distinct counts.
    """
    first_day = F.min(ACQUISITION_DATE).over(Window.partitionBy(*VARIANT_KEYS, USER))
    daily_new_users = (
        members.withColumn("_is_new", col(ACQUISITION_DATE) == first_day)
        .groupBy(*VARIANT_KEYS, ACQUISITION_DATE)
        .agg(count_if("_is_new").alias("users"))
    )
    dense_counts = fill_missing_arm_days(
        daily_new_users, ACQUISITION_DATE, "users"
    ).fillna({"users": 0})
    counts = dense_counts.withColumn(
        "users", F.sum("users").over(so_far(VARIANT_KEYS, ACQUISITION_DATE))
    )
    return srm_test(counts, [ACQUISITION_DATE]).filter("arms >= 2").drop("arms")


def srm_by_segment(
    members: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Run the SRM test for each value of each dimension, treating null as its own segment."""
    segment_keys = ["dimension", "segment"]
    arm_counts = (
        members.groupBy(EXPERIMENT)
        .agg(count_distinct(ARM).alias("arms"))
        .filter("arms >= 2")
    )
    counts = variant_counts(
        members.unpivot([*VARIANT_KEYS, USER], list(dimensions), *segment_keys),
        segment_keys,
    )
    return srm_test(
        counts.join(broadcast_if_small(arm_counts), EXPERIMENT), segment_keys
    ).drop("arms")
