"""Cohort revenue queries: the refresh pipeline, its stages, and downstream ledgers and exports."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from liftledger.columns import (
    ACQUISITIONS,
    COHORT_KEYS,
    RECEIVED_AT,
    REVENUE_DATASETS,
    USER,
)
from liftledger.functions.dates import Day, parse_day, utc_midnight
from liftledger.operators import cohorts, coverage
from liftledger.operators.acquisitions import cohort_members
from liftledger.operators.enrollment import experiment_end_dates
from liftledger.operators.revenue import event_amounts
from liftledger.plans import cohort_jobs, daily_loads, exports, refresh
from liftledger.queries.inputs import Inputs
from liftledger.scaling import checkpoint
from liftledger.session import new_run_folder, run_concurrently
from liftledger.sources.partitions import store_and_read

# Default resume date for ``extend_ledger``.
RESUME_DAY = "2025-05-12"


def refresh_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every stored table from raw events, and return the cohort members with their totals."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    refresh.refresh_tables(store, inputs.events(), *inputs.days())
    return store.cohorts.read()


def refresh_bucketed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all tables bucketed by user, then run a daily refresh without shuffling members."""
    inputs = Inputs(spark, data_dir)
    store, (start_date, end_date) = (
        inputs.new_store(spark.sparkContext.defaultParallelism),
        inputs.days(),
    )
    refresh.refresh_tables(
        store, inputs.events(), start_date, max(start_date, end_date - timedelta(1))
    )
    refresh.refresh_tables(store, inputs.events(), end_date)
    return store.cohorts.read()


def refresh_as_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly refreshes without reloading any day, and return the member totals."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    refresh.replay_refreshes(store, inputs.events(), inputs["loaded_days"])
    return store.cohorts.read().drop("total_revenue")


def rebuild_cohorts_after_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late-arriving events and return member totals alongside their previous revenue."""
    inputs = Inputs(spark, data_dir)
    join_keys = [*COHORT_KEYS, USER]
    store = inputs.new_store()
    refresh.refresh_as_recorded(store, inputs.events(), inputs["loaded_days"])
    previous_totals = store.cohorts.read().selectExpr(
        *join_keys, "total_revenue AS previous_revenue"
    )
    previous_totals = checkpoint(previous_totals)
    refresh.backfill_late_events(store, inputs.events())
    return (
        store.cohorts.read()
        .drop("total_revenue")
        .join(previous_totals, join_keys, "left")
    )


def generate_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one cohort per experiment and install date. Runs twice; the second run is a no-op."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    date_bounds = inputs.days(ACQUISITIONS)
    daily_loads.load_daily(store, ACQUISITIONS, inputs["user_events"], *date_bounds)
    for _ in range(2):
        cohort_jobs.generate_cohorts(store, *date_bounds)
    return cohort_members(store.cohorts.read())


def enrich_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cohort with revenue up to the first gap in the loaded days."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    date_bounds = inputs.days(ACQUISITIONS)
    events = inputs.events()
    loaded_days = inputs["loaded_days"]

    def load_recorded_days(dataset: str) -> None:
        load_times = daily_loads.get_load_times(loaded_days, dataset)
        daily_loads.load_days(store, dataset, events[dataset], load_times)

    refresh.refresh_enrollment(store, events[ACQUISITIONS], *date_bounds)
    run_concurrently(spark, load_recorded_days, REVENUE_DATASETS)
    cohort_jobs.generate_cohorts(store, *date_bounds)
    cohort_jobs.enrich_cohorts(store, *date_bounds)
    return store.cohorts.read()


def extend_ledger(
    spark: SparkSession, data_dir: str, resume_day: Day = RESUME_DAY
) -> DataFrame:
    """Build the ledger through the day before ``resume_day``, then extend it in a second run."""
    inputs = Inputs(spark, data_dir)
    resume_date = parse_day(resume_day)
    store, (start_date, end_date) = inputs.new_store(), inputs.days(ACQUISITIONS)
    refresh.refresh_enrollment(store, inputs["user_events"], start_date, end_date)
    cohort_jobs.generate_cohorts(store, start_date, end_date)
    runs = [
        (
            min(end_date, resume_date - timedelta(1)),
            col(RECEIVED_AT) < utc_midnight(lit(resume_date)),
        ),
        (end_date, lit(True)),
    ]
    for run_number, (run_end_date, arrival_filter) in enumerate(runs, start=1):
        if run_end_date < start_date:
            continue
        events = {
            dataset: table.filter(arrival_filter)
            for dataset, table in inputs.events().items()
        }
        refresh.load_revenue(store, events, start_date, run_end_date)
        cohort_jobs.enrich_cohorts(store, start_date, end_date, run_number)
    return store.cohorts.read_ledger()


def cohort_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each cohort's revenue coverage and the missing date that blocks further enrichment."""
    inputs = Inputs(spark, data_dir)
    cohort_sizes = (
        cohort_members(inputs.enrolled)
        .groupBy(*COHORT_KEYS)
        .agg(count("*").alias("members"))
    )
    status = coverage.cohort_status(
        cohort_sizes, experiment_end_dates(inputs.enrolled), inputs["loaded_days"]
    )
    return status.select(
        *COHORT_KEYS, "members", "status", "max_days", "last_day", "blocking_date"
    )


def member_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for users who belong to at least one cohort."""
    inputs = Inputs(spark, data_dir)
    return cohorts.member_revenue(inputs.revenue(), inputs.members())


def cohort_revenue_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each member's revenue by days since acquisition."""
    inputs = Inputs(spark, data_dir)
    ledger = cohorts.cohort_revenue_ledger(inputs.earning_members(), inputs.revenue())
    return store_and_read(ledger, new_run_folder(spark, "ledger"), COHORT_KEYS)


def cohort_revenue_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide cohort reports, with ad and IAP revenue for each day since acquisition."""
    inputs = Inputs(spark, data_dir)
    path = new_run_folder(spark, "wide-reports")
    return exports.publish_wide_reports(
        inputs.earning_members(), inputs.revenue(), path
    )


def export_experiment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each experiment's users with their revenue per calendar day."""
    inputs = Inputs(spark, data_dir)
    ad_amounts, iap_amounts = event_amounts(
        inputs["ad_events"], inputs["currency_events"]
    )
    path = new_run_folder(spark, "exports")
    return exports.publish_revenue_export(
        inputs.acquisitions(), ad_amounts, iap_amounts, path, date.today()
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down daily revenue by whether it is attributed to zero, one or multiple cohorts."""
    inputs = Inputs(spark, data_dir)
    members = cohort_members(inputs.enrolled)
    end_dates = experiment_end_dates(inputs.enrolled)
    return cohorts.revenue_reconciliation(members, end_dates, inputs.revenue())
