"""Queries that run each streaming job until all available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import (
    ACQUISITION_DATE,
    MEMBER_KEYS,
    REVENUE_TOTAL_COLS,
    USER,
    VARIANT_KEYS,
)
from liftledger.operators.acquisitions import ORIGIN, cohort_members
from liftledger.operators.file_tables import union_reports
from liftledger.plans.refresh import refresh_cohorts
from liftledger.queries.inputs import Inputs
from liftledger.session import new_run_folder
from liftledger.sources.csv_disk import read_cohort_reports
from liftledger.sources.csv_folder import CsvFolder
from liftledger.streaming import cohorts, daily, revenue_files, scorecard
from liftledger.streaming.folder import feed_folder


def stream_daily_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily acquisitions from a stream, accepting events up to three days late."""
    events = Inputs(spark, data_dir).stream("user_events")
    job = daily.stream_daily_acquisitions(events, new_run_folder(spark, "stream"))
    return job.final_result().select(ACQUISITION_DATE, USER, *VARIANT_KEYS, *ORIGIN)


def stream_daily_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ad revenue from a stream, accepting events up to three days late."""
    events = Inputs(spark, data_dir).stream("ad_events")
    return daily.stream_daily_ad_revenue(
        events, new_run_folder(spark, "stream")
    ).final_result()


def stream_daily_iap_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily IAP revenue from a stream, deduplicating purchases across micro-batches."""
    events = Inputs(spark, data_dir).stream("currency_events")
    return daily.stream_daily_iap_revenue(
        events, new_run_folder(spark, "stream")
    ).final_result()


def stream_day_zero_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute install-day revenue per paying user from the install and purchase streams."""
    inputs = Inputs(spark, data_dir)
    streams = inputs.stream("user_events"), inputs.stream("currency_events")
    return daily.stream_day_zero_revenue(
        *streams, new_run_folder(spark, "stream")
    ).final_result()


def refresh_from_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load finalized days from the three event streams into a store and refresh cohort totals."""
    inputs = Inputs(spark, data_dir)
    store, (start_date, _) = inputs.new_store(), inputs.days()
    for job in daily.feed_store(store, inputs.event_streams(), start_date).values():
        job.query.awaitTermination()
    refresh_cohorts(store)
    return store.cohorts.read()


def stream_report_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write finalized days from the three event streams to CSV and return the report rows."""
    inputs = Inputs(spark, data_dir)
    directory, (start_date, _) = inputs.new_directory(), inputs.days()
    feed_folder(directory, inputs.event_streams(), start_date)
    return union_reports(read_cohort_reports(directory)).select(
        *MEMBER_KEYS, "last_day", *REVENUE_TOTAL_COLS
    )


def stream_srm_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track arm sizes and sample ratio mismatch (SRM) status from a stream of user events."""
    events = Inputs(spark, data_dir).stream("user_events")
    return cohorts.stream_srm_monitor(events, new_run_folder(spark, "stream")).result()


def stream_planned_split_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track arm sizes against each experiment's planned split from a stream of user events."""
    inputs = Inputs(spark, data_dir)
    run_dir = new_run_folder(spark, "stream")
    events = inputs.stream("user_events")
    splits = inputs["planned_splits"]
    return cohorts.stream_planned_split_monitor(events, splits, run_dir).result()


def stream_member_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative ad revenue per member by joining the ad stream to the stored cohorts."""
    inputs = Inputs(spark, data_dir)
    events = inputs.stream("ad_events")
    members = cohort_members(inputs.enrolled)
    return cohorts.stream_member_revenue(
        events, members, new_run_folder(spark, "stream")
    ).result()


def stream_cohort_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute cohort members and their totals from all three event streams."""
    streams = Inputs(spark, data_dir).event_streams()
    return cohorts.stream_cohort_totals(
        streams, new_run_folder(spark, "stream")
    ).result()


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute ARPU, lift and Welch's t-test from a stream of report rows."""
    totals = Inputs(spark, data_dir).stream("report_rows")
    return scorecard.stream_scorecard(totals, new_run_folder(spark, "stream")).result()


def stream_revenue_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals per revenue file from a stream of CSV lines."""
    inputs = Inputs(spark, data_dir)
    folder = CsvFolder.of(inputs["csv_files"], inputs.stream("csv_lines"))
    return revenue_files.stream_revenue_files(
        folder, new_run_folder(spark, "stream")
    ).result()
