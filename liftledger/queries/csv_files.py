"""Validate and import the CSV folder, and refresh its cohort reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import (
    ACQUISITIONS,
    AD,
    ARM,
    DATASETS,
    EXPERIMENT,
    IAP,
    COHORT_INDEX,
    USER,
)
from liftledger.operators import catalog, file_checks, file_tables
from liftledger.operators.scorecards import scorecard
from liftledger.plans import csv_jobs, report_jobs
from liftledger.plans.dashboard import DashboardOptions
from liftledger.queries.inputs import EMPTY_DATE_RANGE, Inputs
from liftledger.scaling import union_all
from liftledger.session import new_run_folder
from liftledger.sources.csv_folder import filter_valid_lines
from liftledger.sources.csv_layout import DAILY_FIELDS, REPORTS
from liftledger.sources.srm_csv import read_srm_report, format_srm_report


def file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each file with its parsed path metadata, validation status and valid line count."""
    return file_checks.file_inventory(Inputs(spark, data_dir).csv_folder())


def import_acquisition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily acquisition files as one typed table."""
    inputs = Inputs(spark, data_dir)
    return csv_jobs.import_daily(inputs.csv_folder(), inputs.new_store(), ACQUISITIONS)


def import_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the daily ad and IAP files as one table, distinguishing empty and missing days."""
    folder = Inputs(spark, data_dir).csv_folder()
    return csv_jobs.import_revenue(folder, new_run_folder(spark, "import"))


def import_report_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import wide cohort reports with any number of day columns as one long-format ledger."""
    folder = Inputs(spark, data_dir).csv_folder()
    return csv_jobs.import_report_ledger(folder, new_run_folder(spark, "import"))


def union_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all cohort reports by column name to build the dashboard input."""
    folder = Inputs(spark, data_dir).csv_folder()
    folder.warn_of_skipped(REPORTS)
    return file_tables.union_reports(folder)


def report_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return report lines whose totals do not match the sum of their daily values."""
    return file_checks.report_totals_check(Inputs(spark, data_dir).csv_folder())


def report_cells_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily report values that do not match the daily revenue files."""
    return file_checks.report_cells_check(Inputs(spark, data_dir).csv_folder())


def report_members_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and classify membership mismatches between cohort reports and acquisition files."""
    return file_checks.report_members_check(Inputs(spark, data_dir).csv_folder())


def scorecard_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main scorecard from the cohort report files without importing them."""
    return scorecard(
        csv_jobs.read_current_totals(Inputs(spark, data_dir).csv_folder())
    ).drop("members")


def dashboard_from_files(
    spark: SparkSession, data_dir: str, options: DashboardOptions | None = None
) -> DataFrame:
    """Publish the folder's dashboard and return per-arm progress with the experiment overview."""
    inputs = Inputs(spark, data_dir)
    run_dir = new_run_folder(spark, "dashboard")
    folder = inputs.csv_folder()
    titles = inputs["experiment_titles"]
    csv_jobs.srm_report_from_files(folder, f"{run_dir}/{csv_jobs.SRM_REPORT}")
    srm = read_srm_report(spark, f"{run_dir}/{csv_jobs.SRM_REPORT}")
    panels = csv_jobs.dashboard_from_files(
        folder, f"{run_dir}/panels", options, srm, titles
    )
    overview = panels["overview"]
    progress = catalog.with_titles(panels["progress"], titles)
    joined = progress.join(overview.drop("title"), EXPERIMENT, "left")
    return joined.select(
        *overview.columns, ARM, COHORT_INDEX, "members", "arpu", "p_value"
    )


def export_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each experiment's users with their revenue per day, from the daily files."""
    folder = Inputs(spark, data_dir).csv_folder()
    return csv_jobs.export_from_files(
        folder, new_run_folder(spark, "exports"), date.today()
    )


def srm_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sample ratio mismatch (SRM) report from the readable acquisition files."""
    folder = Inputs(spark, data_dir).csv_folder()
    return format_srm_report(
        csv_jobs.srm_report_from_files(folder, new_run_folder(spark, "srm-report"))
    )


def generate_missing_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a report file for every cohort that has none yet."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.csv_folder()
    target = inputs.new_directory()
    days = folder.usable_days(ACQUISITIONS) or EMPTY_DATE_RANGE
    return report_jobs.generate_missing_reports(
        folder, target, min(days), max(days)
    ).lines


def update_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each report from the daily revenue files, resuming after the day in its filename."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.csv_folder()
    target = inputs.new_directory()
    return report_jobs.update_reports(folder, target, date.min, date.max).lines


def repair_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the reports' daily values from the daily files and update their totals."""
    inputs = Inputs(spark, data_dir)
    return report_jobs.repair_reports(inputs.csv_folder(), inputs.new_directory()).lines


def reconcile_report_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add, reassign and drop members to match the acquisition files; return all report lines."""
    inputs = Inputs(spark, data_dir)
    folder = report_jobs.reconcile_members(
        inputs.csv_folder(), inputs.new_directory()
    ).folder
    sum_exprs = [
        f"{file_tables.cell_sum_sql('days', dataset)} AS {dataset}_cells"
        for dataset in (AD, IAP)
    ]
    lines = filter_valid_lines(folder.report_lines()).fillna(0.0, "total_revenue")
    return lines.selectExpr("path", USER, ARM, *sum_exprs, "total_revenue")


def refresh_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full daily refresh on the CSV folder and return the resulting report lines."""
    inputs = Inputs(spark, data_dir)
    folder = inputs.csv_folder(short_experiments=False)
    days = [
        file.file_date for file in folder.listing if file.file_date
    ] or EMPTY_DATE_RANGE
    folder = report_jobs.refresh_folder(
        folder, inputs.new_directory(), min(days), max(days)
    )
    return file_tables.union_reports(folder).drop(COHORT_INDEX, "total_revenue")


def write_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily files for all events to an empty folder and read back the valid lines."""
    inputs = Inputs(spark, data_dir)
    target = inputs.new_directory()
    csv_jobs.write_daily_files(inputs.events(), target, *inputs.days())
    folder = target.read()
    return union_all(
        filter_valid_lines(folder.daily_lines(dataset)).select(
            "path", *DAILY_FIELDS[dataset]
        )
        for dataset in DATASETS
    )
