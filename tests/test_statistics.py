"""Test statistical operators against worked examples and brute-force results."""

from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by

from liftledger.operators import profiles, significance
from liftledger.operators.metrics import select_metric
from liftledger.operators.rank_test import mann_whitney_test
from liftledger.operators.scorecards import format_scorecard, scorecard
from liftledger.operators.verdicts import holm_correction
from liftledger.operators.welch import welch_test
from liftledger.operators.winsor import winsorize, winsorize_per_variant
from liftledger.sources.tables import local_frame
from liftledger.tasks.exact_rank import exact_rank_p
from tests.builders import make_cohort_report, report_row, table
from tests.comparing import assert_rows_equal

EXAMPLE_ARM_REVENUES = {0: [0, 0, 1, 2, 7], 1: [0, 2, 3, 5, 20]}


@pytest.fixture
def rows_of(spark):
    return lambda values: select_metric(make_cohort_report(spark, values))


def test_welch_worked_example(rows_of):
    (result,) = welch_test(rows_of(EXAMPLE_ARM_REVENUES)).collect()
    assert result[2:] == pytest.approx(
        (-1.046848, 5.0363, 0.342788, 0.852415), rel=1e-5
    )


def test_mann_whitney_worked_examples(rows_of):
    def run_mann_whitney(values, **options):
        result_df = mann_whitney_test(rows_of(values), **options)
        return tuple(result_df.select("u", "method", "p_value").first())

    non_overlapping = {0: [1, 2, 3], 1: [4, 5, 6]}
    assert run_mann_whitney(EXAMPLE_ARM_REVENUES) == (
        7.5,
        "normal",
        pytest.approx(0.339783, rel=1e-5),
    )
    assert run_mann_whitney(non_overlapping) == (0, "exact", pytest.approx(0.1))
    assert run_mann_whitney(non_overlapping, method="normal") == (
        0,
        "normal",
        pytest.approx(0.0808556, rel=1e-5),
    )
    assert run_mann_whitney({0: [2, 2], 1: [2, 2, 2]}) == (3, "normal", 1)


def exact_p_values(spark, cases):
    df = local_frame(spark, cases, {"u": "double", "a": "bigint", "b": "bigint"})
    return df.withColumn("p", exact_rank_p(col("u"), col("a"), col("b")))


def test_exact_rank_p_matches_brute_force_enumeration(spark):
    expected = []
    for a, b in [(1, 1), (1, 9), (2, 40), (3, 25), (14, 4), (5, 12), (8, 8)]:
        u_counts = Counter(
            sum(ranks) - comb(a, 2) for ranks in combinations(range(a + b), a)
        )
        for u in u_counts:
            tail_count = sum(
                count
                for other_u, count in u_counts.items()
                if other_u <= min(u, a * b - u)
            )
            expected.append((float(u), a, b, min(1, 2 * tail_count / u_counts.total())))
    assert_rows_equal(exact_p_values(spark, [case[:3] for case in expected]), expected)


def test_exact_rank_p_handles_a_billion_rows_in_one_arm(spark):
    """For large n, U / n approximates a sum of eight uniform variables, so P(U / n < 1) is about 1 / 8!."""
    result = exact_p_values(spark, [(1e9, 8, 10**9)]).first()
    assert result.p == pytest.approx(2 / 40_320, rel=1e-6)


def test_winsorize_per_variant_clips_pooled_values_then_each_arm(rows_of):
    winsorized_df = winsorize_per_variant(rows_of(EXAMPLE_ARM_REVENUES), [10])
    agg_exprs = [F.max("pooled_value"), F.min("arm_value"), F.max("arm_value")]
    actual_df = winsorized_df.groupBy("experiment_group").agg(*agg_exprs)
    assert_rows_equal(actual_df, [(0, 7.0, 0.0, 5.0), (1, 8.3, 0.8, 6.98)])


def test_winsorize_one_tail(rows_of):
    metric_df = rows_of({0: range(1, 12)})
    assert_rows_equal(
        winsorize(metric_df, 0, 20).agg(F.min("value"), F.max("value")), [(1.0, 9.0)]
    )
    with pytest.raises(ValueError):
        winsorize(metric_df, 60)


def test_positive_revenue_filter_can_change_the_baseline(spark):
    scorecard_df = scorecard(
        make_cohort_report(spark, {0: [0, 0], 1: [1, 3, 0], 2: [3]}), positive=True
    )
    assert_rows_equal(
        format_scorecard(scorecard_df).drop(
            "experiment_number", "ad_revenue", "iap_revenue"
        ),
        [
            (1, "$4.00", "$2.00", "$1.41", "0.00%", "—", "—"),
            (2, "$3.00", "$3.00", "—", "+50.00%", "—", "—"),
        ],
    )


def test_running_variances_are_numerically_stable_with_a_large_offset(spark):
    noise = np.random.default_rng(0).normal(size=(2, 4, 30))

    def get_degrees_of_freedom(offset):
        rows = [
            report_row(arm, f"u{arm}{index}", offset + value, on=cohort + 1)
            for (arm, cohort, index), value in np.ndenumerate(noise)
        ]
        interim_df = significance.welch_over_time(
            select_metric(table(spark, "report_rows", rows))
        )
        return [row.df for row in sorted(interim_df.collect())]

    assert get_degrees_of_freedom(1e8) == pytest.approx(
        get_degrees_of_freedom(0), rel=1e-6
    )


def test_final_cumulative_p_value_matches_full_sample_test(spark, awkward_dir):
    metric_df = select_metric(spark.read.parquet(f"{awkward_dir}/report_rows.parquet"))
    arm_keys = ["experiment_number", "experiment_group"]
    for cumulative_test, full_sample_test in [
        (significance.welch_over_time, welch_test),
        (significance.mann_whitney_over_time, mann_whitney_test),
    ]:
        final_df = (
            cumulative_test(metric_df)
            .groupBy(*arm_keys)
            .agg(max_by("p_value", "cohort_index"))
        )
        assert_rows_equal(
            final_df, full_sample_test(metric_df).select(*arm_keys, "p_value")
        )


def test_only_sequential_test_controls_false_positives_under_daily_peeking(spark):
    no_effect_df = spark.range(0, 400 * 30 * 80, numPartitions=4).selectExpr(
        "id % 400 AS experiment_number",
        "id div 400 % 2 AS experiment_group",
        "date_from_unix_date(int(id div 800 % 30)) AS acquisition_date",
        "randn(1) AS value",
    )
    interim_df = significance.sequential_test(
        significance.welch_over_time(no_effect_df)
    )
    min_p_df = interim_df.groupBy("experiment_number").min(
        "p_value", "sequential_p_value"
    )
    unadjusted_rate, sequential_rate = (
        np.array(min_p_df.collect())[:, 1:] < 0.05
    ).mean(axis=0)
    assert unadjusted_rate > 0.2 and 0 < sequential_rate <= 0.05


def test_sequential_test_controls_false_positives_and_retains_power_on_small_tied_cohorts(
    spark,
):
    def get_rejection_rate(value_expr):
        users_df = spark.range(0, 300 * 100 * 4, numPartitions=4).selectExpr(
            "id % 300 AS experiment_number",
            "id div 300 % 2 AS experiment_group",
            "date_from_unix_date(int(id div 600 % 100)) AS acquisition_date",
        )
        interim_df = significance.welch_over_time(
            users_df.withColumn("value", expr(value_expr))
        )
        significant_df = significance.sequential_test(interim_df).filter(
            "sequential_p_value < 0.05"
        )
        return significant_df.select("experiment_number").distinct().count() / 300

    assert get_rejection_rate("if(rand(1) < 0.5, 4.99, 0) + rand(2) / 100") <= 0.05
    assert get_rejection_rate("if(rand(3) < 0.1, 4.99D, 0)") <= 0.05
    assert (
        get_rejection_rate("if(rand(4) < 0.3 + 0.3 * experiment_group, 4.99D, 0)") > 0.9
    )


def test_large_t_statistic_from_two_rows_per_arm_is_not_sequentially_significant(
    rows_of,
):
    interim_df = significance.welch_over_time(rows_of({0: [0, 0], 1: [0.99, 1.0]}))
    result = significance.sequential_test(interim_df).first()
    assert result.p_value < 0.01 and result.sequential_p_value > 0.99


def test_holm_worked_example(spark):
    rows = [(1, 0.01), (1, 0.04), (1, 0.03), (1, None), (2, 0.04)]
    df = local_frame(spark, rows, {"experiment_number": "bigint", "p_value": "double"})
    adjusted = [(0.03, True), (0.06, False), (0.06, False), (None, False), (0.04, True)]
    assert_rows_equal(
        holm_correction(df), [row + result for row, result in zip(rows, adjusted)]
    )


def test_histogram_bins_and_axis_limits(rows_of):
    def get_bins(values, **axis_limits):
        histogram_df = profiles.revenue_histogram(
            rows_of({0: values}), 5, **axis_limits
        )
        return histogram_df.select("bin", "bin_start", "bin_end", "n")

    assert_rows_equal(
        get_bins([-1, 0, 1, 2, 10]),
        [(1, 0.0, 2.0, 2), (2, 2.0, 4.0, 1), (5, 8.0, 10.0, 1)],
    )
    assert_rows_equal(
        get_bins([0, 1, 6, 10], lo=1, hi=6), [(1, 1.0, 2.0, 1), (5, 5.0, 6.0, 1)]
    )
    assert_rows_equal(get_bins([0, 0]), [(1, 0.0, 0.0, 2)])


def test_log_scale_box_plot_excludes_zeros(rows_of):
    stats_df = profiles.box_stats(
        rows_of({0: [0, 0, 1, 2, 3, 4, 50, 900]}), hi=100, log_scale=True
    )
    assert_rows_equal(stats_df, [(1, 0, 5, 1.0, 2.0, 3.0, 4.0, 50.0, 1.0, 4.0, 1)])


def test_box_points_flags_outliers_beyond_tukey_fences(rows_of):
    points_df = profiles.box_points(
        rows_of({0: [-1, 1, 2, 3, 4, 7], 1: [0, 0, 0, 0, 0.5], 2: [9]})
    )
    assert points_df.count() == 11
    assert_rows_equal(
        points_df.filter("is_outlier").select("experiment_group", "value"), [(1, 0.5)]
    )
