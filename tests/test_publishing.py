"""Tests for published outputs: revenue exports, wide reports and dashboard panels."""

from pathlib import Path

import pytest

from liftledger.operators.revenue import daily_revenue, event_amounts
from liftledger.plans.dashboard import (
    DashboardOptions,
    publish_dashboard,
    summarize_revenue,
)
from liftledger.plans.exports import publish_revenue_export, publish_wide_reports
from liftledger.queries import cohorts_sql, scorecards, scorecards_sql
from liftledger.queries.inputs import Inputs
from liftledger.sources.schemas import MEMBERS, SchemaError
from liftledger.sources.tables import local_frame
from tests.builders import ad, make_cohort_report, day, event_tables, purchase
from tests.comparing import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.fixture
def amounts(spark):
    ads = [
        ad(1, "ann", 0.5),
        ad(2, None, 9.0),
        ad(3, "stranger", 1.0),
        ad(4, "ann", 0.25),
    ]
    events = event_tables(spark, ads=ads, purchases=[purchase(3, "ann", 2.0)])
    return event_amounts(events["ad"], events["iap"])


def csv_lines(directory: Path) -> list[str]:
    (part_file,) = directory.glob("*.csv")
    header, *lines = part_file.read_text().splitlines()
    return [header, *sorted(lines)]


def test_export_has_column_per_day_with_data_and_is_overwritten_on_rerun(
    spark, amounts, tmp_path
):
    rows = [(1, day(4), "ann", None), (1, day(4), "bob", 1), (2, day(5), "ann", 0)]
    acquisitions = local_frame(spark, rows, MEMBERS)
    publish_revenue_export(acquisitions, *amounts, str(tmp_path), day(9))
    export_dir = tmp_path / "experiment_number=1" / "run_date=2024-01-09"
    assert csv_lines(export_dir) == [
        "user_pseudo_id,experiment_group,ad_revenue_D0,ad_revenue_D1,ad_revenue_D2,"
        "total_ad_revenue,iap_revenue_D0,total_iap_revenue,total_revenue",
        "ann,,0.5,0.0,0.25,0.75,2.0,2.0,2.75",
        "bob,1,0.0,0.0,0.0,0.0,0.0,0.0,0.0",
    ]
    publish_revenue_export(
        acquisitions.dropna(), *amounts, str(tmp_path), day(9), experiment=1
    )
    assert len(csv_lines(export_dir)) == 2
    assert len(csv_lines(tmp_path / "experiment_number=2" / "run_date=2024-01-09")) == 2
    other_acquisitions = acquisitions.filter("experiment_number = 2")
    publish_revenue_export(other_acquisitions, *amounts, str(tmp_path), day(9))
    assert len(csv_lines(export_dir)) == 1


def test_wide_reports_leave_cells_empty_after_last_day(spark, amounts, tmp_path):
    rows = [(1, day(3), "ann", 0, 1), (1, day(4), "bob", 1, 0)]
    members = local_frame(spark, rows, {**MEMBERS, "last_day": "int"})
    publish_wide_reports(members, daily_revenue(*amounts), str(tmp_path))
    assert csv_lines(
        tmp_path / "experiment_number=1" / "acquisition_date=2024-01-03"
    ) == [
        "user_pseudo_id,experiment_group,AdRev_D0,IAPRev_D0,AdRev_D1,IAPRev_D1,"
        "total_ad_revenue,total_iap_revenue,total_revenue",
        "ann,0,0.0,2.0,0.25,0.0,0.25,2.0,2.25",
    ]
    later_cohort_lines = csv_lines(
        tmp_path / "experiment_number=1" / "acquisition_date=2024-01-04"
    )
    assert later_cohort_lines[1:] == ["bob,1,0.0,0.0,,,0.0,0.0,0.0"]


@pytest.mark.parametrize(
    "option",
    [
        {"metric": "profit"},
        {"test": "anova"},
        {"positive": "yes"},
        {"winsor_pct": 3.05},
        {"winsor_pct": -1},
        {"bins": 4},
        {"lo": 2, "hi": 1},
    ],
)
def test_rejects_invalid_dashboard_options(option):
    with pytest.raises(ValueError):
        DashboardOptions(**option)


def test_rejects_reports_missing_required_columns(spark, tmp_path):
    with pytest.raises(SchemaError, match="experiment_group is missing"):
        publish_dashboard(
            make_cohort_report(spark, {0: [1]}).drop("experiment_group"), str(tmp_path)
        )


def test_publishing_with_new_options_overwrites_dashboard(spark, awkward_dir, tmp_path):
    totals = Inputs(spark, awkward_dir)["report_rows"]
    previous_report = make_cohort_report(spark, {0: [1]})
    publish_dashboard(
        previous_report,
        str(tmp_path),
        cohorts=previous_report.select(previous_report.columns[:2]),
    )
    options = DashboardOptions(
        "iap", "mann_whitney", positive=True, winsor_pct=1, bins=5
    )
    panels = publish_dashboard(totals, str(tmp_path), options)
    assert {directory.name for directory in tmp_path.iterdir()} == {*panels, "progress"}
    assert spark.read.parquet(f"{tmp_path}/progress").isEmpty()
    metric_columns = ["users", "iap_revenue", "arpu", "median", "lift_pct", "p_value"]
    scorecard = panels["scorecard"].select(
        "experiment_number", "experiment_group", *metric_columns
    )
    assert_matches_sql(scorecard, scorecards_sql.SCORECARD_PAYERS, awkward_dir)

    def sum_column(panel, column):
        return panels[panel].groupBy().sum(column).first()[0]

    payer_count = totals.filter("total_iap_revenue > 0").count()
    assert sum_column("histogram", "n") == sum_column("box", "n") == payer_count
    assert sum_column("curve", "new_users") == totals.count()
    assert "u" in panels["p_value"].columns


def test_end_to_end_dashboard_matches_sql_on_refreshed_totals(spark, awkward_dir):
    with connect_duckdb(awkward_dir) as connection:
        connection.sql(cohorts_sql.REFRESH_ALL_TABLES).to_view(
            "report_rows", replace=True
        )
        expected = connection.sql(scorecards_sql.EXPERIMENT_DASHBOARD).fetchall()
    dashboard = scorecards.events_to_dashboard(spark, awkward_dir)
    assert_rows_equal(dashboard.drop("title"), expected)
    assert {row.title for row in dashboard.collect()} == {"Same", "Unknown title"}


def test_summary_logs_skipped_cohorts(spark, awkward_dir, caplog):
    caplog.set_level("INFO", "liftledger")
    summarize_revenue(Inputs(spark, awkward_dir)["report_rows"])
    assert "Summarizing 12 cohorts" in caplog.text
    assert "Skipping 1 cohorts without revenue: 1/2024-01-12" in caplog.text
