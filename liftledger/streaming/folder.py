"""Incremental export of event streams to a CSV folder.

Open days stay in the streams' own tables, under the folder's ``_notes`` directory. A day is written
as a daily file once it has closed, so reports never include an incomplete day. If a backlog later
delivers on-time events for it, the file is revised and report members and cells are updated.

A commit log tracks which files the streams own and which batch each was exported from. Files are
logged before they are written, so a run can be interrupted at any point and resumed by the next.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from liftledger.columns import ACQUISITIONS, REVENUE_DATASETS
from liftledger.functions.dates import Day, date_range, on_days, parse_day
from liftledger.operators.coverage import Events
from liftledger.plans.csv_jobs import daily_path, write_days
from liftledger.plans.report_jobs import (
    reconcile_members,
    refresh_folder,
    repair_reports,
)
from liftledger.sources.csv_disk import KINDS, CsvDirectory, below
from liftledger.sources.csv_layout import REPORTS
from liftledger.sources.files import CommitLog
from liftledger.streaming.daily import (
    DAILY_STREAMS,
    LATENESS_DAYS,
    last_closed_day,
    latest_arrival,
)
from liftledger.streaming.jobs import StreamJob

STREAMS = "_notes/streams"
# The version of a day without events. Other days use the ID of the last batch that wrote to them.
_EMPTY = -1


def feed_folder(
    target: CsvDirectory, events: Events, start: Day, lateness_days: int = LATENESS_DAYS
) -> list[str]:
    """Ingest the available events and export the closed days from ``start`` onward.

    Also updates the sample-ratio report and the cohort reports from ``start`` onward. Returns the
    paths of the daily files written; if there are none, no CSV file is opened either.

    Daily files from other sources are left untouched. When an acquisition file is revised, members
    of that day's cohort reports are added, moved or removed to match it.
    """
    root = f"{target.root}/{STREAMS}"
    start_day = parse_day(start)
    jobs = {
        dataset: DAILY_STREAMS[dataset](
            events[dataset], f"{root}/{dataset}", lateness_days
        )
        for dataset in events
    }
    try:
        for job in jobs.values():
            job.query.awaitTermination()
    finally:
        for job in jobs.values():
            job.query.stop()
    exporter = _FolderExporter(
        target, CommitLog(target.spark, f"{root}/_files"), start_day
    )
    written_paths = exporter.write_closed_days(jobs, lateness_days)
    exporter.update_reports()
    return written_paths


class _FolderExporter:
    """Exports the streams' tables to the folder and records its progress in a commit log.

    The state (``note``) holds each dataset's last ``closed`` day, the versions (``editions``) of
    stream-owned files (null while being written), the days whose report ``members`` need
    reconciling, and whether a report ``repair`` or ``refresh`` is pending.
    """

    def __init__(
        self, target: CsvDirectory, commit_log: CommitLog, start: date
    ) -> None:
        self.target = target
        self.journal = commit_log
        self.start = start
        defaults = {
            "closed": {},
            "editions": {},
            "members": [],
            "repair": False,
            "refresh": False,
        }
        self.note = defaults | commit_log.read()

    def write_closed_days(
        self, jobs: Mapping[str, StreamJob], lateness_days: int
    ) -> list[str]:
        """Write the closed days that have no file, and revise stream-owned files that are stale."""
        existing_paths = self.target.paths()
        owned_versions = self.note["editions"]
        pending_days, new_versions = {}, {}
        for dataset, job in jobs.items():
            days = self._closed_days(dataset, job, lateness_days)
            job.table.settle(days)
            batches_by_day = job.table.batches()
            for day in days:
                path = daily_path(dataset, day)
                version = max(batches_by_day.get(day, [_EMPTY]))
                if (
                    path not in existing_paths
                    or owned_versions.get(path, version) != version
                ):
                    pending_days.setdefault(dataset, []).append(day)
                    new_versions[path] = version
        if not pending_days:
            return []

        def get_revised_days(dataset: str) -> list[str]:
            return [
                str(day)
                for day in pending_days.get(dataset, [])
                if daily_path(dataset, day) in owned_versions
            ]

        self._record(
            editions=owned_versions | dict.fromkeys(new_versions),
            members=sorted({*self.note["members"], *get_revised_days(ACQUISITIONS)}),
            repair=self.note["repair"] or any(map(get_revised_days, REVENUE_DATASETS)),
            refresh=True,
        )
        daily_dfs = {
            dataset: jobs[dataset].read(days) for dataset, days in pending_days.items()
        }
        written_paths = write_days(daily_dfs, pending_days, self.target, revise=True)
        self._record(editions=owned_versions | new_versions)
        return written_paths

    def update_reports(self) -> None:
        """Repair, create and extend reports as required by the files written so far."""
        target = self.target
        if days := [*map(date.fromisoformat, self.note["members"])]:
            file_filter = on_days("file_date", days) | below(*REVENUE_DATASETS)
            reconcile_members(target.read(file_filter), target)
            self._record(members=[])
        if self.note["repair"]:
            repair_reports(target.read(below(*REVENUE_DATASETS, REPORTS)), target)
            self._record(repair=False)
        if self.note["refresh"] and self.start <= (
            closed_through := self._last_closed(ACQUISITIONS)
        ):
            refresh_folder(
                target.read(below(*KINDS)), target, self.start, closed_through
            )
            self._record(refresh=False)

    def _closed_days(
        self, dataset: str, job: StreamJob, lateness_days: int
    ) -> list[date]:
        """Advance the dataset's last closed day and return the closed days from ``start`` onward.

        Only arrivals for open days can close another day, so closed days are not read.
        """
        closed_through = self._last_closed(dataset)
        open_days = [day for day in job.table.batches() if day > closed_through]
        if now := latest_arrival(job.table.partials(open_days)):
            closed_through = max(closed_through, last_closed_day(now, lateness_days))
            self._record(closed=self.note["closed"] | {dataset: str(closed_through)})
        return (
            date_range(self.start, closed_through)
            if self.start <= closed_through
            else []
        )

    def _last_closed(self, dataset: str) -> date:
        return date.fromisoformat(self.note["closed"].get(dataset, str(date.min)))

    def _record(self, **changes: object) -> None:
        if (new_state := self.note | changes) != self.note:
            self.journal.commit(new_state)
            self.note = new_state
