"""Tables maintained by the daily refresh, stored under one root directory.

    daily/<dataset>/<date>          daily rollup; final once committed
    srm_report                      sample ratio mismatch (SRM) report, as CSV
    cohorts/<slot>/<cohort>         members with their revenue totals
    ledger/<run>/<experiment>       revenue per member and day since acquisition

Only lists of days and cohorts reach the driver; rows stay on the executors. A store supports only
one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date, datetime
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftledger.columns import ACQUISITION_DATE, COHORT_KEYS, DATASETS, EXPERIMENT
from liftledger.functions.dates import on_days
from liftledger.scaling import checkpoint, distinct_values
from liftledger.sources import schemas
from liftledger.sources.buckets import BucketedFiles, read_bucket_count
from liftledger.sources.files import CommitLog, list_child_names, exists
from liftledger.sources.partitions import read_partitions, write_partitions
from liftledger.sources.schemas import Schema
from liftledger.sources.srm_csv import read_srm_report
from liftledger.sources.tables import local_frame


class DayStatus(StrEnum):
    """Load status of a daily partition. ``EMPTIED`` means a reload removed all of its rows."""

    LOADED = "loaded"
    REPLACING = "replacing"
    EMPTIED = "emptied"


class DailyTable:
    """A date-partitioned table with a commit log of loaded days, including empty ones.

    With ``buckets``, each partition is bucketed and sorted by user, and ``order`` is ignored.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        fmt: str = "parquet",
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.fmt = fmt
        self.day_column = next(iter(schema))
        self._journal = CommitLog(spark, f"{path}/_loaded")
        self._bucketed = buckets and BucketedFiles(
            spark, path, schema, [self.day_column], buckets
        )

    def loaded_days(self) -> dict[date, datetime]:
        """Return the load timestamp of each loaded day."""
        return self._days(DayStatus.LOADED, DayStatus.EMPTIED)

    def interrupted_days(self) -> dict[date, datetime]:
        """Return days whose overwrite was interrupted. They count as missing until reloaded."""
        return self._days(DayStatus.REPLACING)

    def revisions(self) -> dict[str, int]:
        """Map each reloaded day's ISO date to a revision number that increases on every reload."""
        entries = self._journal.read().items()
        return {day: revision[0] for day, (_, _, *revision) in entries if revision}

    def record(
        self, load_times: Mapping[date, datetime], status: DayStatus = DayStatus.LOADED
    ) -> None:
        """Commit the status of the given days. Only ``LOADED`` makes their rows visible."""
        if load_times:
            entries = self._journal.read()
            revisions = self.revisions()
            for day, loaded_at in load_times.items():
                revision = (
                    [revisions.get(str(day), 0) + 1] if str(day) in entries else []
                )
                entries[str(day)] = [status, loaded_at.isoformat(), *revision]
            self._journal.commit(entries)

    def write(
        self,
        df: DataFrame,
        load_times: Mapping[date, datetime],
        order: Sequence[Column] = (),
    ) -> None:
        """Overwrite the partitions for the given days and record them in the commit log."""
        df = df.filter(on_days(self.day_column, load_times)).select(*self.schema)
        emptied = replaced = self._with_folder(load_times)
        if replaced:
            df = checkpoint(df)
            emptied = replaced - set(distinct_values(df, self.day_column))
            self.record({day: load_times[day] for day in replaced}, DayStatus.REPLACING)
        if self._bucketed:
            self._bucketed.write(df)
        else:
            write_partitions(
                df, self.path, [self.day_column], order=order, fmt=self.fmt
            )
        self.record({day: load_times[day] for day in emptied}, DayStatus.EMPTIED)
        self.record(
            {
                day: loaded_at
                for day, loaded_at in load_times.items()
                if day not in emptied
            }
        )

    def read(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Read the loaded days from ``start`` to ``end``, inclusive."""
        days = self._with_folder(
            d for d in self._days(DayStatus.LOADED) if start <= d <= end
        )
        partitions = [f"{self.day_column}={day}" for day in sorted(days)]
        if self._bucketed:
            return self._bucketed.read(partitions)
        return read_partitions(self.spark, self.path, self.schema, partitions, self.fmt)

    def _days(self, *statuses: DayStatus) -> dict[date, datetime]:
        return {
            date.fromisoformat(day): datetime.fromisoformat(loaded_at)
            for day, (status, loaded_at, *_) in self._journal.read().items()
            if status in statuses
        }

    def _with_folder(self, days: Iterable[date]) -> set[date]:
        partitions = set(list_child_names(self.spark, self.path))
        return {day for day in days if f"{self.day_column}={day}" in partitions}


class CohortState(NamedTuple):
    """A stored cohort's last processed revenue day and which of its two slots is active."""

    experiment: int
    acquired: date
    last_day: int = -1
    slot: int = 0

    @property
    def cohort(self) -> tuple[int, date]:
        """The cohort key: experiment ID and acquisition date."""
        return self.experiment, self.acquired


class RepairPlan(NamedTuple):
    """The cohorts whose stored rows a run invalidates, and the source revisions it applies."""

    voided: Collection[tuple[int, date]]
    revisions: dict[str, dict[str, int]]


class CohortTable:
    """Cohort members with their revenue totals, and the ledger those totals are derived from.

    Each cohort alternates between two slots. New totals are written to the inactive slot and become
    visible only when the commit log points to it, so an interrupted write loses no data. Each run
    appends its own ledger partition, which is also visible only once the run is committed. When a
    cohort is rebuilt, the commit log invalidates its rows in all earlier runs.
    """

    LEDGER = {**schemas.LEDGER, "run_number": "int"}
    _STATE = {
        EXPERIMENT: "bigint",
        ACQUISITION_DATE: "date",
        "last_day": "int",
        "slot": "int",
    }
    _REBUILT = {EXPERIMENT: "bigint", ACQUISITION_DATE: "date", "first_run": "int"}
    _FOLDERS = ["slot", *COHORT_KEYS]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ledger_path: str,
        buckets: int | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.ledger_path = ledger_path
        self._journal = CommitLog(spark, f"{path}/_progress")
        schema = {**schemas.COHORTS, "slot": "int"}
        self._bucketed = buckets and BucketedFiles(
            spark, path, schema, self._FOLDERS, buckets
        )

    def states(self) -> list[CohortState]:
        """Return the state of every stored cohort."""
        return [
            CohortState(experiment, date.fromisoformat(acquired), last_day, slot)
            for experiment, acquired, last_day, slot in self._journal.read().get(
                "cohorts", []
            )
        ]

    def runs(self) -> list[int]:
        """Return the committed ledger run numbers in ascending order."""
        return self._journal.read().get("runs", [])

    def revisions(self) -> dict[str, dict[str, int]]:
        """Return each daily table's ``revisions`` as of the last cohort repair."""
        return self._journal.read().get("revisions", {})

    def read(self, cohorts: Iterable[CohortState] | None = None) -> DataFrame:
        """Read the members and totals of the given cohorts, or of all cohorts by default."""
        partitions = [
            f"slot={state.slot}/{EXPERIMENT}={state.experiment}/{ACQUISITION_DATE}={state.acquired}"
            for state in (self.states() if cohorts is None else cohorts)
        ]
        if self._bucketed:
            return self._bucketed.read(partitions).drop("slot")
        return read_partitions(self.spark, self.path, schemas.COHORTS, partitions)

    def read_ledger(self) -> DataFrame:
        """Read revenue per distinct member and day since acquisition, with its ``run_number``."""
        partitions = [f"run_number={run}" for run in self.runs()]
        ledger = read_partitions(self.spark, self.ledger_path, self.LEDGER, partitions)
        if rebuilt := [(*cohort, run) for cohort, run in self._rebuilt().items()]:
            first_runs = local_frame(self.spark, rebuilt, self._REBUILT, broadcast=True)
            ledger = ledger.join(first_runs, COHORT_KEYS, "left")
            ledger = ledger.filter("first_run IS NULL OR run_number >= first_run")
        return ledger.select(*self.LEDGER)

    def add(self, members: DataFrame, cohorts: Sequence[CohortState]) -> None:
        """Write the members of the given new cohorts with revenue totals initialized to zero."""
        zero_totals = {
            name: lit(0.0) for name in schemas.COHORTS if name.startswith("total_")
        }
        self._write_totals(members.withColumns(zero_totals), cohorts)
        self._record([*self.states(), *cohorts])

    def extend(
        self,
        ledger: DataFrame,
        compute_totals: Callable[[DataFrame], DataFrame],
        cohorts: Sequence[CohortState],
        run_number: int | None = None,
        repair: RepairPlan | None = None,
    ) -> None:
        """Append a run's ledger rows and use them to update the given cohorts' totals."""
        runs = self.runs()
        next_run = max(runs, default=0) + 1
        run = next_run if run_number is None else run_number
        if run < next_run:
            raise ValueError(f"the run number must be at least {next_run}, not {run}")
        run_path = f"{self.ledger_path}/run_number={run}"
        write_partitions(ledger, run_path, [EXPERIMENT], whole=True)
        new_states = [state._replace(slot=1 - state.slot) for state in cohorts]
        self._write_totals(
            compute_totals(read_partitions(self.spark, run_path, schemas.LEDGER)),
            new_states,
        )

        invalidated, revisions = repair or RepairPlan((), self.revisions())
        rebuilt = self._rebuilt() | dict.fromkeys(invalidated, run)
        self._record(
            [
                *(state for state in self.states() if state.cohort not in invalidated),
                *new_states,
            ],
            runs=[*runs, run],
            rebuilt=[
                (experiment, str(day), first_run)
                for (experiment, day), first_run in rebuilt.items()
            ],
            revisions=revisions,
        )

    def compact_ledger(self) -> list[str]:
        """Compact the ledger into one new run without invalidated rows; return obsolete paths."""
        runs = self.runs()
        if len(runs) < 2:
            return []
        ledger = self.read_ledger().drop("run_number")
        run = runs[-1] + 1
        write_partitions(
            ledger, f"{self.ledger_path}/run_number={run}", [EXPERIMENT], whole=True
        )
        self._record(self.states(), runs=[run], rebuilt=[])
        return [f"{self.ledger_path}/run_number={old_run}" for old_run in runs]

    def _rebuilt(self) -> dict[tuple[int, date], int]:
        entries = self._journal.read().get("rebuilt", [])
        return {
            (experiment, date.fromisoformat(day)): run
            for experiment, day, run in entries
        }

    def _write_totals(self, totals: DataFrame, cohorts: Sequence[CohortState]) -> None:
        states_df = local_frame(self.spark, cohorts, self._STATE, broadcast=True)
        df = (
            totals.drop("last_day")
            .join(states_df, COHORT_KEYS)
            .select(*schemas.COHORTS, "slot")
        )
        if self._bucketed:
            self._bucketed.write(df)
        else:
            write_partitions(df, self.path, self._FOLDERS)

    def _record(self, states: Sequence[CohortState], **metadata) -> None:
        latest_states = sorted({state.cohort: state for state in states}.values())
        cohorts = [
            state._replace(acquired=str(state.acquired)) for state in latest_states
        ]
        self._journal.commit(self._journal.read() | metadata | {"cohorts": cohorts})


class Store:
    """All tables under one root directory. Daily tables are written in the format ``fmt``.

    ``buckets`` enables bucketing by user for a new store and cannot be changed later. Bucketing
    avoids a shuffle in the daily join of members and revenue, at the cost of one file per bucket
    for each day and cohort.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        buckets: int | None = None,
    ) -> None:
        self.spark, self.root = spark, root
        self.buckets = buckets = self._settled_buckets(buckets, fmt)
        self.daily = {
            name: DailyTable(
                spark, f"{root}/daily/{name}", schemas.DAILY_SCHEMAS[name], fmt, buckets
            )
            for name in DATASETS
        }
        self.cohorts = CohortTable(spark, f"{root}/cohorts", f"{root}/ledger", buckets)
        self.srm_path = f"{root}/srm_report"

    def coverage(self) -> DataFrame:
        """Return the loaded days of all daily tables."""
        load_records = [
            (dataset, day, loaded_at)
            for dataset, table in self.daily.items()
            for day, loaded_at in table.loaded_days().items()
        ]
        return local_frame(self.spark, load_records, schemas.COVERAGE)

    def srm_report(self) -> DataFrame:
        """Read the stored SRM report."""
        return read_srm_report(self.spark, self.srm_path)

    def _settled_buckets(self, requested: int | None, fmt: str) -> int | None:
        paths = [f"{self.root}/daily/{name}" for name in DATASETS]
        existing = next(
            filter(None, (read_bucket_count(self.spark, path) for path in paths)), None
        )
        if requested is None or requested == existing:
            return existing
        if requested < 1 or fmt != "parquet":
            raise ValueError("buckets must be at least 1, and need the Parquet format")
        if existing or any(exists(self.spark, f"{path}/_loaded") for path in paths):
            raise ValueError(
                f"the store at {self.root} has {existing or 'no'} buckets, not {requested}"
            )
        return requested
