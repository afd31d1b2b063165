"""Test reports on small synthetic datasets against hand-calculated results."""

import math

import numpy as np
import pytest

from liftledger.queries import (
    behaviour,
    cohorts,
    csv_files,
    enrollment,
    scorecards,
    series,
)
from tests.awkward_tables import HEADERS, MEMBER_HEADER
from tests.builders import ad, day, install, purchase, report_row, visit, write_rows
from tests.comparing import assert_rows_equal


def write_tables(path, **tables):
    for name, rows in tables.items():
        write_rows(path / f"{name}.parquet", name, rows)
    return str(path)


@pytest.fixture(scope="module")
def game(tmp_path_factory):
    """Write sample game data with users a and b in arm 0, and c, d and e in arm 1. Enrollment ends on day 2."""
    members = [(1, "a", 0, "X"), (1, "b", 0, "Y"), (1, "c", 1, "X"), (2, "d", 1, "X")]
    members.append((2, "e", 1, "Y"))
    installs = [
        install(day_number, user, 1, arm, country=country)
        for day_number, user, arm, country in members
    ]
    ads = [
        ad(1, "a", 1.0),
        ad(1, "b", 1.0),
        ad(2, "d", 2.0),
        ad(1, "z", 8.0),
        ad(1, None, 16.0),
    ]
    planned_splits = [
        (1, 0, 10.0),
        (1, 1, 30.0),
        (1, 2, 10.0),
        (1, 3, 0.0),
        (2, 0, 1.0),
    ]
    columns = "experiment_number", "experiment_group", "share"
    return write_tables(
        tmp_path_factory.mktemp("game"),
        user_events=[*installs, visit(15, "a")],
        ad_events=ads,
        currency_events=[purchase(2, "c", 4.0), purchase(3, "a", 2.0)],
        planned_splits=[dict(zip(columns, row)) for row in planned_splits],
    )


def chi_square(statistic):
    """Return the chi-square statistic, its p-value for one degree of freedom and an "OK" status."""
    return statistic, math.erfc(math.sqrt(statistic / 2)), "OK"


def test_scorecard_as_known_daily(spark, game):
    # Day 2 compares {1, 1} with {4, 2, 0}: t^2 is 3/4, with two degrees of freedom.
    assert_rows_equal(
        behaviour.scorecard_as_known_daily(spark, game),
        [
            (1, 0, day(1), 2, 1.0, None),
            (1, 0, day(2), 2, 1.0, None),
            (1, 1, day(1), 1, 0.0, None),
            (1, 1, day(2), 3, 2.0, 1 - math.sqrt(3 / 11)),
        ],
    )


def test_rebalanced_arpu(spark, game):
    # Both arms are reweighted to three members from country X and two from country Y.
    expected = [
        (1, 0, 2, 2.0, (3 * 3 + 2 * 1) / 5),
        (1, 1, 3, 2.0, (1.5 * 4 + 1.5 * 2) / 5),
    ]
    assert_rows_equal(behaviour.rebalanced_arpu(spark, game), expected)


def test_arpu_by_age_day(spark, game):
    assert_rows_equal(
        behaviour.arpu_by_age_day(spark, game).filter("age_day IN (0, 2, 14, 15)"),
        [
            (1, 0, 0, 2, 2, 1.0, 1.0),
            (1, 0, 2, 2, 0, 1.0, 2.0),
            (1, 0, 14, 2, 1, 0.0, 2.0),
            (1, 1, 0, 3, 3, 2 / 3, 2 / 3),
            (1, 1, 2, 3, 0, 0.0, 2.0),
            (1, 1, 14, 1, 0, 0.0, 2.0),
        ],
    )


def test_arpu_curve_forecast(spark, game):
    def forecast(curve):
        slope, intercept = np.polyfit(np.log1p(np.arange(14)), curve, 1)
        return 2.0, intercept, slope, intercept + slope * math.log(91)

    expected = [
        (1, 0, 2, *forecast([1, 1] + [2] * 12)),
        (1, 1, 3, *forecast([2 / 3] + [2] * 13)),
    ]
    assert_rows_equal(behaviour.arpu_curve_forecast(spark, game), expected)


def test_payer_conversion(spark, game):
    # The conversion rates differ by 1/6, with a pooled variance of 0.4 * 0.6 * (1/2 + 1/3).
    p_value = math.erfc(1 / 6 / math.sqrt(2 * 0.2))
    expected = [(1, 0, 2, 1, 0.5, 2.0, None), (1, 1, 3, 1, 1 / 3, 1.0, p_value)]
    assert_rows_equal(behaviour.payer_conversion(spark, game), expected)


def test_srm_over_time(spark, game):
    expected = [(1, day(1), 3, *chi_square(1 / 3)), (1, day(2), 5, *chi_square(1 / 5))]
    assert_rows_equal(enrollment.srm_over_time(spark, game), expected)


def test_srm_by_segment(spark, game):
    assert_rows_equal(
        enrollment.srm_by_segment(spark, game),
        [
            (1, "country", "X", 3, *chi_square(1 / 3)),
            (1, "country", "Y", 2, *chi_square(0.0)),
            (1, "medium", None, 5, *chi_square(1 / 5)),
            (1, "operating_system_version", None, 5, *chi_square(1 / 5)),
        ],
    )


def test_srm_planned_split(spark, game):
    # Five users are allocated 2:3:0 against a planned split of 1:3:1.
    arms = [(1, 0, 2, 0.2, 1.0), (1, 1, 3, 0.6, 3.0), (1, 2, 0, 0.2, 1.0)]
    expected = [(*arm, 2.0, math.exp(-1), "OK") for arm in arms]
    assert_rows_equal(enrollment.srm_planned_split(spark, game), expected)


def test_revenue_reconciliation(spark, game):
    assert_rows_equal(
        cohorts.revenue_reconciliation(spark, game),
        [
            (day(1), "once", 2, 2.0, 0.0),
            (day(1), "not_member", 1, 8.0, 0.0),
            (day(1), "no_user", 1, 16.0, 0.0),
            (day(2), "once", 2, 2.0, 4.0),
            (day(3), "uncovered", 1, 0.0, 2.0),
        ],
    )


def test_aa_split_tests(spark, tmp_path):
    # The first user ID digit splits {0, 2} from {10, 12}: t^2 is 50, with two degrees of freedom.
    revenue_by_user = {"0a": 0.0, "7a": 2.0, "8a": 10.0, "fa": 12.0}
    data_dir = write_tables(
        tmp_path, report_rows=[report_row(0, *row) for row in revenue_by_user.items()]
    )
    degenerate_splits = [(1, split, 0, 4, None, False) for split in range(2, 33)]
    expected = [(1, 1, 2, 2, 1 - math.sqrt(50 / 52), True), *degenerate_splits]
    assert_rows_equal(scorecards.aa_split_tests(spark, data_dir), expected)


def test_significance_crossings(spark, tmp_path):
    # Against a constant baseline, the successive p-values are 0.058, 0.003 and 0.59.
    rows = [report_row(0, user, 0.0) for user in "ab"]
    values = [(1, 10.0), (1, 12.0), (2, 11.0), (3, -100.0)]
    rows += [
        report_row(1, str(value), value, on=day_number) for day_number, value in values
    ]
    crossings_df = series.significance_crossings(
        spark, write_tables(tmp_path, report_rows=rows)
    )
    assert_rows_equal(crossings_df, [(1, 1, 3, 1, 1, None, 0)])


def test_detectable_lift(spark, tmp_path):
    # The variances are 2 and 8, the baseline mean is 2, and z is 1.95996 + 0.84162.
    values = [(0, 1.0), (0, 3.0), (1, 2.0), (1, 6.0)]
    rows = [report_row(arm, str(value), value) for arm, value in values]
    lifts_df = scorecards.detectable_lift(
        spark, write_tables(tmp_path, report_rows=rows)
    )
    assert_rows_equal(lifts_df, [(1, 1, 2, 2, 50 * 2.8015852181 * math.sqrt(5), 1963)])


def test_report_cells_check(spark, tmp_path):
    headers_by_path = {
        "ad/2024-01-01.csv": HEADERS["ad"],
        "reports/7/2024-01-01_D1.csv": f"{MEMBER_HEADER},AdRev_D0,IAPRev_D0,AdRev_D1,IAPRev_D1",
    }
    lines = [
        (0, "ann,0.5,,,,,"),
        (0, "ann,0.25,,,,,"),
        (1, "ann,7,0,0.5,9,9,9"),
        (1, "bo,7,0,,,,"),
    ]
    data_dir = write_tables(
        tmp_path,
        csv_files=[
            {"file_id": file_id, "path": path, "header": header}
            for file_id, (path, header) in enumerate(headers_by_path.items())
        ],
        csv_lines=[
            {"line_id": line_id, "file_id": file_id, "line": line}
            for line_id, (file_id, line) in enumerate(lines)
        ],
    )
    expected = [(2, "reports/7/2024-01-01_D1.csv", 0, day(1), "ad", 0.5, 0.75)]
    assert_rows_equal(csv_files.report_cells_check(spark, data_dir), expected)
