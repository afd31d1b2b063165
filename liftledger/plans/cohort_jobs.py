"""Jobs that publish the sample ratio mismatch (SRM) report and create, enrich or repair cohorts."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Row

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    COHORT_KEYS,
    EXPERIMENT,
    IAP,
)
from liftledger.functions.dates import Day, date_range, day_bounds, on_days, parse_day
from liftledger.operators.acquisitions import cohort_members
from liftledger.operators.cohorts import (
    cohort_revenue_ledger,
    update_cohort_totals,
    count_member_duplicates,
)
from liftledger.operators.coverage import compute_cohort_coverage
from liftledger.operators.enrollment import srm_report
from liftledger.operators.revenue import daily_revenue
from liftledger.scaling import checkpoint, union_all
from liftledger.sources.srm_csv import write_srm_report
from liftledger.sources.store import CohortState, RepairPlan, Store
from liftledger.sources.tables import local_frame

log = logging.getLogger(__name__)

_RESUME_SCHEMA = {
    EXPERIMENT: "bigint",
    ACQUISITION_DATE: "date",
    "slot": "int",
    "first_day": "int",
}
_SPAN_SCHEMA = {**_RESUME_SCHEMA, "last_day": "int", "max_days": "int"}


def publish_srm_report(
    acquisitions: DataFrame, path: str, method: str = "goodness_of_fit"
) -> DataFrame:
    """Overwrite the stored SRM report, warn about delayed users, and return the report."""
    report = checkpoint(srm_report(acquisitions, method))
    write_srm_report(report, path)
    delayed = report.filter("delayed_users_found = 'YES'").select(
        EXPERIMENT, "delay_days"
    )
    for experiment, delay_days in sorted(delayed.collect()):
        log.warning(
            "Experiment %d got users up to %d days after it had ended",
            experiment,
            delay_days,
        )
    return report


def generate_cohorts(
    store: Store, start: Day, end: Day | None = None
) -> list[CohortState]:
    """Create the missing cohorts in a date range and return their states."""
    new_states = _find_new_cohorts(store, start, end)
    if new_states:
        store.cohorts.add(
            _members(store, [state.acquired for state in new_states]), new_states
        )
    log.info("Created %d cohorts", len(new_states))
    return new_states


def enrich_cohorts(
    store: Store, start: Day, end: Day | None = None, run_number: int | None = None
) -> list[CohortState]:
    """Incrementally add revenue to the cohorts acquired in a date range and return those updated.

    Each cohort resumes after its stored last day. Only new days are read, and only cohorts with new
    days are written. New ledger rows are tagged with ``run_number``, by default the next one.
    """
    start_date, end_date = day_bounds(start, end)
    selected_states = [
        state
        for state in store.cohorts.states()
        if start_date <= state.acquired <= end_date
    ]
    incremental_spans = [
        span
        for span in _get_pending_spans(store, selected_states)
        if span.last_day >= span.first_day
    ]
    if incremental_spans:
        _add_revenue(store, incremental_spans, [], run_number)
    log.info("Added revenue to %d cohorts", len(incremental_spans))
    return [_span_to_cohort_state(span) for span in incremental_spans]


def update_cohorts(store: Store, start: Day, end: Day | None = None) -> None:
    """Create missing cohorts in a date range and add revenue to all cohorts, writing each once."""
    new_states = _find_new_cohorts(store, start, end)
    new_keys = {state.cohort for state in new_states}
    incremental_spans, initial_spans = [], []
    for span in _get_pending_spans(store, [*store.cohorts.states(), *new_states]):
        if _span_to_cohort_state(span).cohort in new_keys:
            initial_spans.append(span)
        elif span.last_day >= span.first_day:
            incremental_spans.append(span)
    if incremental_spans or initial_spans:
        _add_revenue(store, incremental_spans, initial_spans)
    log.info(
        "Created %d cohorts and added revenue to %d others",
        len(initial_spans),
        len(incremental_spans),
    )


def repair_cohorts(store: Store) -> list[tuple[int, date]]:
    """Rebuild the cohorts invalidated by reloaded days and return their keys.

    A cohort is stale if its acquisitions were reloaded, if revenue was reloaded for a day that it
    covers, or if its experiment's end date changed. The daily tables track revision numbers and the
    cohorts record the revisions already applied, so a repair is neither missed nor repeated.
    """
    revisions = {dataset: table.revisions() for dataset, table in store.daily.items()}
    applied_revisions = store.cohorts.revisions()
    reloaded = {
        dataset: {
            parse_day(day)
            for day, _ in day_revisions.items()
            - applied_revisions.get(dataset, {}).items()
        }
        for dataset, day_revisions in revisions.items()
    }
    if not any(reloaded.values()):
        return []
    if any(table.interrupted_days() for table in store.daily.values()):
        log.warning(
            "Cohorts are not repaired until the reload that was stopped has been finished"
        )
        return []
    publish_srm_report(store.daily[ACQUISITIONS].read(), store.srm_path)

    stored_states = {state.cohort: state for state in store.cohorts.states()}
    reloaded_keys = {
        cohort for cohort in stored_states if cohort[1] in reloaded[ACQUISITIONS]
    }
    current_keys = (set(stored_states) - reloaded_keys) | _collect_cohort_keys(
        _members(store, reloaded[ACQUISITIONS])
    )
    reset_states = [
        stored_states.get(cohort, CohortState(*cohort))._replace(last_day=-1)
        for cohort in current_keys
    ]

    def is_stale(state: CohortState) -> bool:
        day_offsets = [
            (day - state.acquired).days for day in reloaded[AD] | reloaded[IAP]
        ]
        changed = (
            state.cohort in reloaded_keys or stored_states.get(state.cohort) != state
        )
        return changed or any(0 <= offset <= state.last_day for offset in day_offsets)

    stale_spans = [
        span
        for span in _get_pending_spans(store, reset_states)
        if is_stale(_span_to_cohort_state(span))
    ]
    invalidated_keys = reloaded_keys | {
        _span_to_cohort_state(span).cohort for span in stale_spans
    }
    _add_revenue(store, [], stale_spans, repair=RepairPlan(invalidated_keys, revisions))
    log.info("Repaired %d cohorts", len(invalidated_keys))
    return sorted(invalidated_keys)


def _members(store: Store, days: Iterable[date]) -> DataFrame:
    days = set(days)
    start_date = min(days, default=date.max)
    end_date = max(days, default=date.min)
    acquisitions = store.daily[ACQUISITIONS].read(start_date, end_date)
    return cohort_members(acquisitions.filter(on_days(ACQUISITION_DATE, days)))


def _collect_cohort_keys(members: DataFrame) -> set[tuple[int, date]]:
    return {
        tuple(cohort) for cohort in members.select(*COHORT_KEYS).distinct().collect()
    }


def _find_new_cohorts(store: Store, start: Day, end: Day | None) -> list[CohortState]:
    days = date_range(start, end)
    missing_days = sorted(set(days) - set(store.daily[ACQUISITIONS].loaded_days()))
    if len(missing_days) == len(days):
        raise FileNotFoundError(
            f"no acquisitions are loaded from {days[0]} through {days[-1]}"
        )
    if missing_days:
        log.warning(
            "Acquisitions are not loaded for %s", ", ".join(map(str, missing_days))
        )
    existing_keys = {state.cohort for state in store.cohorts.states()}
    new_keys = _collect_cohort_keys(_members(store, days)) - existing_keys
    return [CohortState(*cohort) for cohort in sorted(new_keys)]


def _get_pending_spans(store: Store, cohorts: Sequence[CohortState]) -> list[Row]:
    """Return each cohort's next unprocessed day (``first_day``) and last available ``last_day``."""
    resume_points = [
        (*state.cohort, state.slot, state.last_day + 1) for state in cohorts
    ]
    resume_df = local_frame(store.spark, resume_points, _RESUME_SCHEMA)
    spans = (
        compute_cohort_coverage(resume_df, store.srm_report(), store.coverage())
        .select(*_SPAN_SCHEMA)
        .collect()
    )
    for experiment in sorted(
        {span[EXPERIMENT] for span in spans if span.max_days is None}
    ):
        log.warning(
            "Experiment %d has no sample-ratio row, so it gets no revenue", experiment
        )
    return spans


def _span_to_cohort_state(span: Row) -> CohortState:
    return CohortState(
        span[EXPERIMENT], span[ACQUISITION_DATE], span.last_day, span.slot
    )


def _add_revenue(
    store: Store,
    incremental_spans: Sequence[Row],
    initial_spans: Sequence[Row],
    run_number: int | None = None,
    repair: RepairPlan | None = None,
) -> None:
    """Write one run: ``incremental_spans`` add to stored totals, ``initial_spans`` start at 0."""
    spans = [*incremental_spans, *initial_spans]
    start_date = min(
        (span[ACQUISITION_DATE] + timedelta(span.first_day) for span in spans),
        default=date.max,
    )
    end_date = max(
        (span[ACQUISITION_DATE] + timedelta(span.last_day) for span in spans),
        default=date.min,
    )
    revenue = daily_revenue(
        *[store.daily[name].read(start_date, end_date) for name in (AD, IAP)]
    )

    def join_spans(members: DataFrame, selected_spans: Sequence[Row]) -> DataFrame:
        return members.join(
            local_frame(store.spark, selected_spans, _SPAN_SCHEMA, broadcast=True),
            COHORT_KEYS,
        )

    stored_members = store.cohorts.read(
        map(_span_to_cohort_state, incremental_spans)
    ).drop("last_day")
    new_members = _members(store, [span[ACQUISITION_DATE] for span in initial_spans])
    members = union_all(
        [
            join_spans(stored_members, incremental_spans),
            join_spans(new_members, initial_spans),
        ]
    )
    # Bucketed tables can be re-read and joined without a shuffle; a checkpoint would need one.
    members = (
        count_member_duplicates(members)
        if store.buckets
        else checkpoint(count_member_duplicates(members))
    )
    ledger = cohort_revenue_ledger(members, revenue)

    def compute_totals(stored_ledger: DataFrame) -> DataFrame:
        return update_cohort_totals(members, ledger if store.buckets else stored_ledger)

    store.cohorts.extend(
        ledger, compute_totals, [*map(_span_to_cohort_state, spans)], run_number, repair
    )
