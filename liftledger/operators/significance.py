"""Significance tests of each arm against the baseline over time.

A look is an interim analysis of all cohorts up to a cohort index. Each non-baseline arm has a row
for every look of its experiment, with null results while either sample is too small. The
fixed-horizon tests do not account for repeated looks: ``significance_crossings`` shows the effect
of this peeking, and ``sequential_test`` corrects for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    expr,
    lead,
    lit,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    DAY,
    EXPERIMENT,
    COHORT_INDEX,
    MEMBER_KEYS,
    USER,
    VALUE,
    VARIANT_KEYS,
)
from liftledger.functions.scalars import logit, all_not_null
from liftledger.operators.arms import ALPHA, fill_missing_arm_days, with_baseline
from liftledger.operators.cohorts import with_cohort_horizon, join_member_days
from liftledger.operators.curves import cohort_index
from liftledger.operators.expanding import (
    BOUND_COLUMNS,
    LOOK_KEYS,
    expanding_moments,
    expanding_rank_sums,
    expanding_samples,
)
from liftledger.operators.moments import (
    SAMPLE,
    merge_moments,
    aggregate_moments,
    running_moments,
)
from liftledger.operators.ordering import so_far
from liftledger.operators.rank_test import with_rank_p_values
from liftledger.operators.welch import compare_arms, compare_means
from liftledger.scaling import union_all

# Above this probability of beating the baseline, an arm counts as likely better.
LIKELY_BETTER_THRESHOLD = 0.95


def welch_over_time(rows: DataFrame, winsor_pct: float = 0) -> DataFrame:
    """Run Welch's t-test at every look, winsorizing each separately if ``winsor_pct`` is set."""
    if winsor_pct:
        pairs = expanding_moments(expanding_samples(rows), winsor_pct)
    else:
        cohort_moments = rows.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).agg(
            aggregate_moments(VALUE).alias(SAMPLE)
        )
        cumulative = running_moments(
            cohort_index(
                fill_missing_arm_days(cohort_moments, ACQUISITION_DATE, SAMPLE)
            ),
            VARIANT_KEYS,
            COHORT_INDEX,
        )
        pairs = with_baseline(cumulative, SAMPLE, [COHORT_INDEX]).filter(
            all_not_null("baseline")
        )
    return compare_means(pairs).selectExpr(
        *LOOK_KEYS,
        *(BOUND_COLUMNS if winsor_pct else []),
        "coalesce(baseline.n, 0) AS n_baseline",
        f"coalesce({SAMPLE}.n, 0) AS n_variant",
        "t",
        "df",
        "p_value",
        "prob_beats_baseline",
    )


def arms_over_time(rows: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each arm's cumulative size, ARPU and Welch p-value per cohort, even empty cohorts."""
    cohort_moments = rows.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).agg(
        aggregate_moments(VALUE).alias(SAMPLE)
    )
    grid = cohort_index(
        fill_missing_arm_days(
            union_all([cohort_moments, cohorts]), ACQUISITION_DATE, SAMPLE
        )
    )
    return compare_arms(
        running_moments(grid, VARIANT_KEYS, COHORT_INDEX), [COHORT_INDEX]
    ).selectExpr(
        *LOOK_KEYS, f"{SAMPLE}.n AS members", f"{SAMPLE}.mean AS arpu", "p_value"
    )


def mann_whitney_over_time(rows: DataFrame, winsor_pct: float = 0) -> DataFrame:
    """Run the Mann-Whitney U test, ranking and optionally winsorizing each look separately."""
    return with_rank_p_values(expanding_rank_sums(expanding_samples(rows), winsor_pct))


def prob_beats_baseline_over_time(looks: DataFrame) -> DataFrame:
    """Select ``prob_beats_baseline`` and its logit from the output of ``welch_over_time``."""
    probability = col("prob_beats_baseline")
    return looks.select(*LOOK_KEYS, probability, logit(probability).alias("logit"))


def significance_crossings(looks: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Report when each arm first became significant and whether it stayed significant.

    ``looks`` is the output of ``welch_over_time``.
    """
    is_significant = coalesce(col("p_value") < alpha, lit(False))
    stays_significant = bool_and(is_significant).over(
        so_far(VARIANT_KEYS, desc(COHORT_INDEX))
    )

    def first_index(condition: Column) -> Column:
        return F.min(when(condition, col(COHORT_INDEX)))

    return (
        looks.withColumn("_lasting", stays_significant)
        .groupBy(*VARIANT_KEYS)
        .agg(
            count("p_value").alias("looks"),
            count_if(is_significant).alias("significant_looks"),
            first_index(is_significant).alias("first_significant"),
            first_index(col("_lasting")).alias("significant_since"),
            first_index(col("prob_beats_baseline") > LIKELY_BETTER_THRESHOLD).alias(
                "first_likely_better"
            ),
        )
    )


def sequential_test(looks: DataFrame, effect_size: float = 0.1) -> DataFrame:
    """Compute an always-valid ``sequential_p_value`` from the output of ``welch_over_time``.

    Uses the mixture sequential probability ratio test (mSPRT) for unknown variance (Lindon, Ham,
    Tingley and Bojinov, 2022), so the result can be checked after every cohort. The degrees of
    freedom bound the likelihood ratio, so a very large t from a few tied rows carries little
    weight. The test is most sensitive to effects of about ``effect_size`` standard deviations.
    """
    information = (
        f"{effect_size**2}D * n_baseline * n_variant / (n_baseline + n_variant)"
    )
    log_kernel_ratio = "log1p(t * t / df) - log1p(t * t / df / (1 + _information))"
    lr_statistic = f"(df + 1) * ({log_kernel_ratio}) - log1p(_information)"
    running_max = F.max(expr(lr_statistic)).over(so_far(VARIANT_KEYS, COHORT_INDEX))
    return (
        looks.withColumn("_information", when(all_not_null("t"), expr(information)))
        .withColumn("_p", exp(running_max / -2))
        .selectExpr(*LOOK_KEYS, "p_value", "if(_p > 1, 1, _p) AS sequential_p_value")
    )


def scorecard_as_known_daily(members: DataFrame, revenue: DataFrame) -> DataFrame:
    """Compute point-in-time ARPU and Welch p-values for each day of enrollment.

    Each day uses only the revenue earned by then. A member's running total is constant between
    revenue days, so moments are aggregated per validity interval and only those aggregates are
    exploded into daily rows.
    """
    start_keys = [*VARIANT_KEYS, "since"]
    interval_moments = (
        _running_total_intervals(members, revenue)
        .groupBy(*start_keys, "until")
        .agg(aggregate_moments(VALUE).alias(SAMPLE))
    )
    cumulative = running_moments(interval_moments, start_keys, "until DESC")
    previous_end = lead("until").over(
        Window.partitionBy(*start_keys).orderBy(desc("until"))
    )
    daily_moments = cumulative.withColumn(
        "_from", coalesce(previous_end, "since")
    ).select(
        *VARIANT_KEYS, expr("explode(sequence(_from, until - 1)) AS as_of_date"), SAMPLE
    )
    arms = fill_missing_arm_days(
        merge_moments(daily_moments, [*VARIANT_KEYS, "as_of_date"]),
        "as_of_date",
        SAMPLE,
    )
    return compare_arms(arms, ["as_of_date"]).selectExpr(
        *VARIANT_KEYS,
        "as_of_date",
        f"coalesce({SAMPLE}.n, 0) AS members",
        f"{SAMPLE}.mean AS arpu",
        "p_value",
    )


def _running_total_intervals(members: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return each member's running revenue totals with validity intervals ``[since, until)``."""
    last_cohorts = members.groupBy(EXPERIMENT).agg(
        F.max(ACQUISITION_DATE).alias("last_seen")
    )
    members_with_horizon = with_cohort_horizon(members, last_cohorts)
    enrollments = members_with_horizon.selectExpr(
        *MEMBER_KEYS, "last_day", f"{ACQUISITION_DATE} AS since"
    )
    member_revenue = join_member_days(members_with_horizon, revenue).selectExpr(
        *MEMBER_KEYS,
        "last_day",
        f"{DAY} AS since",
        "ad_revenue + iap_revenue AS earned",
    )
    member_window = Window.partitionBy(USER, ACQUISITION_DATE).orderBy(
        "since", "earned"
    )
    day_after_end = expr(f"date_add({ACQUISITION_DATE}, last_day + 1)")
    return (
        union_all([enrollments, member_revenue])
        .select(
            *VARIANT_KEYS,
            "since",
            coalesce(lead("since").over(member_window), day_after_end).alias("until"),
            coalesce(F.sum("earned").over(member_window), lit(0.0)).alias(VALUE),
        )
        .filter("since < until")
    )
