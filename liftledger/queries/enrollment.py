"""Experiment enrollment queries: installs, assignments and sample ratio mismatch (SRM) checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftledger.functions.dates import Day
from liftledger.operators import acquisitions, assignment_audits, catalog, enrollment
from liftledger.plans.cohort_jobs import publish_srm_report
from liftledger.queries.inputs import Inputs
from liftledger.scaling import checkpoint
from liftledger.sources.srm_csv import format_srm_report

# Default enrollment date range for new_user_listing and assignment_audit.
AUDIT_START = "2025-03-31"
AUDIT_END = "2025-06-22"


def new_user_listing(
    spark: SparkSession, data_dir: str, start: Day = AUDIT_START, end: Day = AUDIT_END
) -> DataFrame:
    """Return install events in a date range, with their assignment and campaign."""
    return acquisitions.new_user_events(
        Inputs(spark, data_dir)["user_events"], start, end
    )


def assignment_audit(
    spark: SparkSession, data_dir: str, start: Day = AUDIT_START, end: Day = AUDIT_END
) -> DataFrame:
    """Count installs in a date range by experiment, arm and campaign to trace unassigned users."""
    audit = assignment_audits.assignment_audit(
        Inputs(spark, data_dir)["user_events"], start, end
    )
    return assignment_audits.order_assignment_audit(audit)


def acquisition_day_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's install-day events to trace the source of an assignment."""
    return acquisitions.acquisition_day_events(Inputs(spark, data_dir)["user_events"])


def conflicting_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose install-day events have multiple assignments or lack the recorded one."""
    return assignment_audits.conflicting_assignments(
        Inputs(spark, data_dir)["user_events"]
    )


def repeat_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize user transitions between arms and experiments caused by reinstalls."""
    return assignment_audits.repeat_enrollments(Inputs(spark, data_dir).members())


def unassigned_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unassigned and late-assigned new users per campaign."""
    return assignment_audits.unassigned_by_campaign(
        Inputs(spark, data_dir)["user_events"]
    )


def delayed_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users who enrolled well after the experiment's 99th-percentile enrollment date."""
    return enrollment.delayed_enrollments(Inputs(spark, data_dir).enrolled)


def srm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each experiment's arm sizes, SRM test result and enrollment dates."""
    inputs = Inputs(spark, data_dir)
    return format_srm_report(
        publish_srm_report(inputs.enrolled, inputs.new_store().srm_path)
    )


def experiment_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the SRM report and return each experiment's title, dates, and user and arm counts."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    publish_srm_report(inputs.enrolled, store.srm_path)
    return catalog.experiment_overview(store.srm_report(), inputs["experiment_titles"])


def srm_planned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test arm sizes against the planned split, including empty and unplanned arms."""
    inputs = Inputs(spark, data_dir)
    counts = enrollment.variant_counts(inputs.acquisitions())
    return enrollment.srm_planned_split(counts, inputs["planned_splits"])


def srm_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a cumulative SRM test after each cohort to show when arm sizes began to diverge."""
    return enrollment.srm_over_time(Inputs(spark, data_dir).members())


def srm_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SRM test per medium, country and operating system to locate a mismatch."""
    members = Inputs(spark, data_dir).members(enrollment.SEGMENT_DIMENSIONS)
    return enrollment.srm_by_segment(checkpoint(members))
