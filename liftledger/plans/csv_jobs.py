"""Jobs that populate a CSV folder from events, import it, and publish results from it."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, lit, regexp_replace, struct

from liftledger.columns import (
    ACQUISITIONS,
    AD,
    COHORT_KEYS,
    DAY,
    IAP,
    MEMBER_KEYS,
    REVENUE_DATASETS,
    USER,
)
from liftledger.functions.csv_fields import join_fields
from liftledger.functions.dates import Day, date_range, day_bounds, on_days
from liftledger.operators.coverage import Events
from liftledger.operators.file_tables import (
    read_acquisitions,
    aggregate_file_revenue,
    report_ledger,
    read_report_totals,
)
from liftledger.plans.cohort_jobs import publish_srm_report
from liftledger.plans.daily_loads import ROLLUPS
from liftledger.plans.dashboard import DashboardOptions, publish_dashboard
from liftledger.plans.exports import publish_revenue_export
from liftledger.scaling import checkpoint, union_all
from liftledger.sources.csv_disk import CsvDirectory
from liftledger.sources.csv_folder import CsvFolder, bad, filter_valid_lines
from liftledger.sources.csv_layout import DAILY_FIELDS, REPORTS
from liftledger.sources.partitions import store_and_read, write_snapshot
from liftledger.sources.schemas import COVERAGE
from liftledger.sources.store import Store
from liftledger.sources.tables import local_frame

log = logging.getLogger(__name__)

# File name of a folder's sample ratio mismatch (SRM) report.
SRM_REPORT = "srm_report.csv"


def _quarantine_bad_lines(lines: DataFrame, root: str, dataset: str) -> DataFrame:
    """Parse once, write invalid lines to ``bad_lines/<dataset>``, and return the valid lines."""
    lines = checkpoint(lines)
    write_snapshot(bad(lines), f"{root}/bad_lines/{dataset}", "parquet")
    return filter_valid_lines(lines)


def write_daily_files(
    events: Events,
    target: CsvDirectory,
    start: Day,
    end: Day | None = None,
    history_start: Day | None = None,
) -> list[str]:
    """Write the missing daily files in a date range and return their paths.

    Acquisitions are written from ``history_start``, which defaults to ``start``. Days without rows
    produce header-only files, and IAP files are sorted by revenue descending. Multiline fields are
    not allowed, so line breaks in values are replaced with spaces.
    """
    start_date, end_date = day_bounds(start, end)
    history_start_date, _ = day_bounds(history_start or start_date, start_date)
    existing_paths, missing_days = target.paths(), {}
    for dataset in events:
        days = date_range(
            history_start_date if dataset == ACQUISITIONS else start_date, end_date
        )
        missing_days[dataset] = [
            day for day in days if daily_path(dataset, day) not in existing_paths
        ]
    tables = {
        name: ROLLUPS[name](events[name].filter(on_days(DAY, missing_days[name])))
        for name in events
    }
    return write_days(tables, missing_days, target)


def daily_path(dataset: str, day: date) -> str:
    """Return the logical path of a dataset's file for the given day."""
    return f"{dataset}/{day}.csv"


def write_days(
    tables: Mapping[str, DataFrame],
    days: Mapping[str, Sequence[date]],
    target: CsvDirectory,
    revise: bool = False,
) -> list[str]:
    """Write one file for each of a dataset's ``days`` from its daily rows, and return the paths.

    An existing file is an error unless ``revise`` is set, in which case a revision supersedes it.
    """
    headers, line_dfs = [], []
    for dataset, rows in tables.items():
        header = ",".join(DAILY_FIELDS[dataset])
        headers += [(daily_path(dataset, day), header) for day in days[dataset]]
        fields = array(*[col(name).cast("string") for name in DAILY_FIELDS[dataset]])
        sort_key = -col("total_usd_revenue") if dataset == IAP else lit(0.0)
        line_dfs.append(
            rows.select(
                concat(lit(f"{dataset}/"), rows.columns[0], lit(".csv")).alias(
                    "file_id"
                ),
                struct(sort_key.alias("rank"), USER).alias("line_id"),
                regexp_replace(join_fields(fields), r"[\r\n]", " ").alias("line"),
            )
        )
    lines = checkpoint(union_all(line_dfs))
    files = local_frame(
        target.spark, headers, {"file_id": "string", "header": "string"}
    )
    files = files.join(lines.groupBy("file_id").count(), "file_id", "left").fillna(0)
    if revise:
        current_files = target.listing().selectExpr(
            "path AS file_id", "location AS replaces"
        )
        files = files.join(current_files, "file_id", "left")
    paths = sorted(target.write(files.withColumn("path", col("file_id")), lines))
    log.info("Wrote %d daily files", len(paths))
    return paths


def read_current_totals(folder: CsvFolder) -> DataFrame:
    """Read member totals from the folder's reports, logging a warning for each unusable file."""
    folder.warn_of_skipped(REPORTS)
    return read_report_totals(folder)


def import_daily(folder: CsvFolder, store: Store, dataset: str) -> DataFrame:
    """Import a dataset's files into the store's daily table and return their valid lines."""
    folder.require_usable(dataset)
    lines = _quarantine_bad_lines(folder.daily_lines(dataset), store.root, dataset)
    table = store.daily[dataset]
    table.write(lines, dict.fromkeys(folder.usable_days(dataset), datetime.now(UTC)))
    return lines.select("line_id", *table.schema)


def import_revenue(folder: CsvFolder, root: str) -> DataFrame:
    """Import ad and IAP files into one table keyed by user and day, and record the loaded days."""
    folder.warn_of_skipped(*REVENUE_DATASETS)
    ad, iap = (
        _quarantine_bad_lines(folder.daily_lines(name), root, name)
        for name in (AD, IAP)
    )
    days = {name: folder.usable_days(name) for name in REVENUE_DATASETS}
    revenue = store_and_read(
        aggregate_file_revenue(ad, iap, days[AD], days[IAP]), f"{root}/revenue", [DAY]
    )
    now = datetime.now(UTC)
    coverage_rows = [(name, day, now) for name in days for day in sorted(days[name])]
    write_snapshot(
        local_frame(folder.spark, coverage_rows, COVERAGE),
        f"{root}/loaded_days",
        "parquet",
    )
    return revenue


def import_report_ledger(folder: CsvFolder, root: str) -> DataFrame:
    """Import the wide-format cohort reports as one long-format ledger and return it."""
    folder.warn_of_skipped(REPORTS)
    reports = _quarantine_bad_lines(folder.report_lines().drop("fields"), root, REPORTS)
    return store_and_read(report_ledger(reports), f"{root}/report_ledger", COHORT_KEYS)


def srm_report_from_files(folder: CsvFolder, path: str) -> DataFrame:
    """Publish the SRM report from the folder's acquisitions."""
    folder.require_usable(ACQUISITIONS)
    return publish_srm_report(
        checkpoint(read_acquisitions(folder).select(*MEMBER_KEYS)), path
    )


def dashboard_from_files(
    folder: CsvFolder,
    path: str,
    options: DashboardOptions | None = None,
    srm: DataFrame | None = None,
    titles: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Publish the dashboard from the folder's reports. An empty report still counts as a cohort."""
    cohorts = folder.usable_reports().select(*COHORT_KEYS)
    return publish_dashboard(
        read_current_totals(folder), path, options, srm, titles, cohorts
    )


def export_from_files(
    folder: CsvFolder,
    path: str,
    run_date: Day,
    experiment: int | None = None,
    plain_files: bool = False,
) -> DataFrame:
    """Publish the per-user revenue export from the folder's daily files."""
    folder.require_usable(ACQUISITIONS)
    folder.warn_of_skipped(*REVENUE_DATASETS)
    daily_tables = (
        read_acquisitions(folder),
        filter_valid_lines(folder.daily_lines(AD)),
        filter_valid_lines(folder.daily_lines(IAP)),
    )
    return publish_revenue_export(
        *daily_tables, path, run_date, experiment, plain_files
    )
