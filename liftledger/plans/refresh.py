"""Daily refresh pipeline, from raw events to cohorts enriched with revenue.

Stages run in order and the first failure aborts the run. Each stage records its progress, so a
rerun completes the refresh without duplicating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from liftledger.columns import ACQUISITIONS, DATASETS, REVENUE_DATASETS
from liftledger.functions.dates import Day, day_bounds, utc_month
from liftledger.operators.coverage import Events
from liftledger.plans.cohort_jobs import (
    publish_srm_report,
    repair_cohorts,
    update_cohorts,
)
from liftledger.plans.daily_loads import load_as_recorded, load_daily, reload_late_days
from liftledger.scaling import distinct_values
from liftledger.session import run_concurrently
from liftledger.sources.store import Store


def refresh_enrollment(
    store: Store, user_events: DataFrame, start: Day, end: Day | None
) -> None:
    """Load acquisitions and rebuild the sample ratio mismatch (SRM) report from all stored days."""
    load_daily(store, ACQUISITIONS, user_events, start, end)
    publish_srm_report(store.daily[ACQUISITIONS].read(), store.srm_path)


def load_revenue(store: Store, events: Events, start: Day, end: Day | None) -> None:
    """Load the missing days of ad and IAP revenue."""

    def load_dataset(dataset: str) -> None:
        load_daily(store, dataset, events[dataset], start, end)

    run_concurrently(store.spark, load_dataset, REVENUE_DATASETS)


def refresh_tables(
    store: Store,
    events: Events,
    start: Day,
    end: Day | None = None,
    history_start: Day | None = None,
) -> None:
    """Refresh all stored tables for the dates from ``start`` through ``end``.

    Acquisitions are loaded from ``history_start`` (default: ``start``) because the SRM report needs
    an experiment's full enrollment history. Older cohorts are also extended with the new days, and
    are repaired if any of their source days were reloaded.
    """
    start_date, end_date = day_bounds(start, end)
    history_start_date, _ = day_bounds(history_start or start_date, start_date)
    refresh_enrollment(store, events[ACQUISITIONS], history_start_date, end_date)
    load_revenue(store, events, start_date, end_date)
    repair_cohorts(store)
    update_cohorts(store, start_date, end_date)


def refresh_cohorts(store: Store) -> None:
    """Refresh the SRM report and all cohorts from the currently loaded days."""
    publish_srm_report(store.daily[ACQUISITIONS].read(), store.srm_path)
    repair_cohorts(store)
    if days := store.daily[ACQUISITIONS].loaded_days():
        update_cohorts(store, min(days), max(days))


def backfill_late_events(store: Store, events: Events) -> None:
    """Reload days with late-arriving events and repair the affected cohorts."""

    def reload_dataset(dataset: str) -> None:
        reload_late_days(store, dataset, events[dataset])

    run_concurrently(store.spark, reload_dataset, events)
    repair_cohorts(store)


def refresh_as_recorded(store: Store, events: Events, coverage: DataFrame) -> None:
    """Run one refresh, loading each new day in ``coverage`` as of its recorded load time."""

    def load_dataset(dataset: str) -> None:
        load_as_recorded(store, dataset, events[dataset], coverage)

    run_concurrently(store.spark, load_dataset, DATASETS)
    refresh_cohorts(store)


def replay_refreshes(store: Store, events: Events, coverage: DataFrame) -> None:
    """Rebuild a store by replaying its load history, one refresh per UTC month of ``loaded_at``."""
    load_month = utc_month("loaded_at")
    for cutoff_month in distinct_values(coverage, load_month):
        refresh_as_recorded(store, events, coverage.filter(load_month <= cutoff_month))
