"""Tests for daily rollup and enrollment rules, using cases small enough to verify by hand."""

from liftledger.operators import enrollment, revenue
from liftledger.operators.acquisitions import cohort_members, daily_acquisitions
from liftledger.operators.coverage import cohort_status
from liftledger.sources.schemas import COVERAGE, MEMBERS
from liftledger.sources.tables import local_frame
from tests.builders import ad, day, install, utc_timestamp, purchase, table, visit
from tests.comparing import assert_rows_equal


def test_acquisition_uses_max_experiment_and_arm_on_install_day(spark):
    events = [
        *[install(1, "same day"), visit(1, "same day", 40, 1)],
        *[install(1, "next day"), visit(2, "next day", 40, 1)],
        *[install(1, "mixed", 40, 1), visit(1, "mixed", 41, 0)],
        *[install(1, "twice", 40, 0), install(3, "twice", 40, 0)],
        *[install(1, None, 40, 0), install(None, "undated", 40, 0)],
        visit(1, "near miss", 40, 0, "New_User"),
    ]
    acquisitions = daily_acquisitions(table(spark, "user_events", events))
    assert acquisitions.count() == 5
    assert_rows_equal(
        cohort_members(acquisitions),
        [
            (40, day(1), "same day", 1),
            (41, day(1), "mixed", 1),
            (40, day(1), "twice", 0),
            (40, day(3), "twice", 0),
        ],
    )
    assert_rows_equal(
        enrollment.variant_counts(acquisitions), [(40, 0, 1), (40, 1, 1), (41, 1, 1)]
    )


def test_ad_revenue_sums_all_event_types_and_keeps_world_and_level_paired(spark):
    events = [
        ad(1, "u", 0.25, max_world=1, max_level=9),
        ad(1, "u", 0.5, "ad_reward", max_world=2),
        ad(1, "u", None, "ad_click", max_world=2, max_level=1),
        ad(1, "u", None, "ad_click", max_level=99),
        ad(1, None),
    ]
    assert_rows_equal(
        revenue.daily_ad_revenue(table(spark, "ad_events", events)),
        [
            (day(1), "u", 0.75, 1, None, None, 2, 1),
            (day(1), None, None, 1, None, None, None, None),
        ],
    )


def test_deduplicates_purchases_only_within_same_clock_minute(spark):
    raw_purchases = [
        ("a", 10, 1.99),
        ("a", 59, 1.99),
        ("a", 61, 1.99),
        ("b", 10, 1.99),
        ("a", 20, 4.99),
    ]
    rows = [
        purchase(1, "u", price, product, second)
        for product, second, price in raw_purchases
    ]
    events = table(spark, "currency_events", [*rows, purchase(1, "u", None, "a", 30)])
    assert_rows_equal(revenue.daily_iap_revenue(events), [(day(1), "u", 10.96)])
    assert_rows_equal(
        revenue.duplicate_purchase_impact(events),
        [(day(1), "a", 4, 10.96, 3, 8.97, 1), (day(1), "b", 1, 1.99, 1, 1.99, 0)],
    )


def test_detects_sample_ratio_mismatch(spark):
    arm_sizes = {
        1: [600, 400],
        2: [50, 50, 50],
        3: [7],
        4: [40_000_100_000, 39_999_900_000],
    }
    rows = [
        (experiment, arm, n)
        for experiment, counts in arm_sizes.items()
        for arm, n in enumerate(counts)
    ]
    schema = dict.fromkeys(["experiment_number", "experiment_group", "users"], "bigint")
    counts = local_frame(spark, rows, schema)
    assert_rows_equal(
        enrollment.srm_test(counts).drop("arms", "users"),
        [
            (1, 40.0, 2.5396285895e-10, "FAIL"),
            (2, 0.0, 1.0, "OK"),
            (3, 0.0, None, None),
            (4, 0.5, 0.4795001222, "OK"),
        ],
    )
    contingency_df = enrollment.srm_test(
        counts.filter("experiment_number = 1"), method="contingency"
    )
    assert_rows_equal(contingency_df.select("p_value", "srm_flag"), [(1.0, "OK")])


def test_p99_enrollment_date_is_interpolated_and_floored(spark):
    enrollment_days = {1: [1, 11], 2: [1] * 199 + [6], 3: [1] * 199 + [7], 4: [1, 101]}
    rows = [
        (experiment, day(n), "u", None)
        for experiment, days in enrollment_days.items()
        for n in days
    ]
    assert_rows_equal(
        enrollment.enrollment_window(local_frame(spark, rows, MEMBERS)),
        [
            (1, day(1), day(10), day(11), "NO", 1),
            (2, day(1), day(1), day(6), "NO", 5),
            (3, day(1), day(1), day(7), "YES", 6),
            (4, day(1), day(100), day(101), "NO", 1),
        ],
    )


def test_cohort_coverage_ends_before_first_day_missing_from_either_source(spark):
    loaded_days = {"ad": [1, 2, 3, 4, 5], "iap": [1, 2, 4, 5]}
    coverage_rows = [
        (source, day(n), utc_timestamp(day(n)))
        for source, days in loaded_days.items()
        for n in days
    ]
    cohorts = [(1, day(1)), (1, day(3)), (1, day(4)), (1, day(8)), (2, day(1))]
    status = cohort_status(
        local_frame(
            spark, cohorts, {"experiment_number": "bigint", "acquisition_date": "date"}
        ),
        local_frame(
            spark, [(1, day(5))], {"experiment_number": "bigint", "last_seen": "date"}
        ),
        local_frame(spark, coverage_rows, COVERAGE),
    )
    assert_rows_equal(
        status.select("acquisition_date", "status", "last_day", "blocking_date"),
        [
            (day(1), "waiting", 1, day(3)),
            (day(3), "waiting", -1, day(3)),
            (day(4), "complete", 1, None),
            (day(8), "after_end", -1, None),
            (day(1), "no_srm_row", -1, None),
        ],
    )
