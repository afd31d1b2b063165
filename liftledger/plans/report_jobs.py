"""Jobs that create, extend and repair the cohort reports in a CSV folder.

Each job reads a ``folder`` and writes to a ``target``, usually the same location. A report is only
replaced by its own newer version, and only once that version is fully written. Jobs are therefore
idempotent and safe to interrupt and rerun.
"""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count_if,
    expr,
    lit,
    xxhash64,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    EXPERIMENT,
    MEMBER_KEYS,
    REVENUE_DATASETS,
)
from liftledger.functions.csv_fields import join_fields
from liftledger.functions.dates import Day, date_range, day_bounds, in_range
from liftledger.operators import file_members, file_repairs
from liftledger.operators.coverage import Events
from liftledger.operators.file_updates import (
    extend_report_lines,
    missing_report_lines,
    plan_report_extensions,
)
from liftledger.plans.csv_jobs import (
    SRM_REPORT,
    srm_report_from_files,
    write_daily_files,
)
from liftledger.scaling import broadcast_if_small, checkpoint, distinct_values
from liftledger.sources.csv_disk import KINDS, CsvDirectory, below
from liftledger.sources.csv_folder import CsvFolder, bad, filter_valid_lines
from liftledger.sources.csv_layout import REPORTS
from liftledger.sources.partitions import read_partitions, write_snapshot
from liftledger.sources.tables import local_frame

log = logging.getLogger(__name__)

# For downstream tools: the manifest of current reports, and the quarantined malformed lines.
CURRENT_REPORTS = "_notes/current_reports"
BAD_LINES = "_notes/bad_lines"

_FILE_COLUMNS = ["file_id", "path", "header", "count", "replaces"]
_LINE_COLUMNS = ["file_id", "line_id", "line"]


class FolderChange(NamedTuple):
    """A job's result: the computed ``lines`` and the updated ``folder``."""

    lines: DataFrame
    folder: CsvFolder


class _PendingReports(NamedTuple):
    """Reports that have yet to be written."""

    files: DataFrame
    lines: DataFrame


def refresh_from_events(
    events: Events,
    target: CsvDirectory,
    start: Day,
    end: Day | None = None,
    history_start: Day | None = None,
) -> CsvFolder:
    """Run the full daily job: write missing daily files from events, then call ``refresh_folder``."""
    write_daily_files(events, target, start, end, history_start)
    return refresh_folder(target.read(below(*KINDS)), target, start, end)


def refresh_folder(
    folder: CsvFolder, target: CsvDirectory, start: Day, end: Day | None = None
) -> CsvFolder:
    """Run the SRM check, create and extend the reports in a date range, and return the folder.

    Each new cohort is written only once, with its revenue. The first failing stage aborts the run.
    """
    day_bounds(start, end)
    srm_report_from_files(folder, f"{target.root}/{SRM_REPORT}")
    new_reports = _build_missing_reports(folder, target, start, end)
    updated_folder = folder.with_files(
        new_reports.files.withColumnRenamed("replaces", "location"), new_reports.lines
    )
    extended = _build_extended_reports(updated_folder, start, end)
    extended_ids = broadcast_if_small(extended.files.select("file_id"), stored=True)
    files, lines = (
        new_df.join(extended_ids, "file_id", "left_anti")
        .select(columns)
        .union(extended_df.select(columns))
        for new_df, extended_df, columns in zip(
            new_reports, extended, (_FILE_COLUMNS, _LINE_COLUMNS)
        )
    )
    _append_bad_lines(folder, target)
    return _publish(_PendingReports(files, lines), folder, target)


def generate_missing_reports(
    folder: CsvFolder, target: CsvDirectory, start: Day, end: Day | None = None
) -> FolderChange:
    """Write the missing cohort reports in the date range, without revenue."""
    new_reports = _build_missing_reports(folder, target, start, end)
    return FolderChange(
        new_reports.lines.drop("file_id", "line"), _publish(new_reports, folder, target)
    )


def update_reports(
    folder: CsvFolder, target: CsvDirectory, start: Day, end: Day | None = None
) -> FolderChange:
    """Add new days to the cohort reports in the date range, writing each under its new file name."""
    extended = _build_extended_reports(folder, start, end)
    _append_bad_lines(folder, target)
    return FolderChange(
        extended.lines.drop("file_id", "line"), _publish(extended, folder, target)
    )


def repair_reports(folder: CsvFolder, target: CsvDirectory) -> FolderChange:
    """Correct daily values that differ from their daily file and recompute the affected totals.

    Days without a usable file are left unchanged and logged as a warning. Returns the lines of all
    reports, including unchanged ones.
    """
    folder.warn_of_skipped(REPORTS)
    reports = checkpoint(file_repairs.report_columns(folder))
    unverifiable = file_repairs.find_unverifiable_days(reports)
    if days := distinct_values(unverifiable, concat_ws("/", "dataset", "day")):
        log.warning(
            "Cells stay unchecked, for want of a usable file, on %s", ", ".join(days)
        )

    lines = checkpoint(file_repairs.recompute_report_lines(folder, reports))
    agg_exprs = F.count("*").alias("count"), expr("max(changed_cells) > 0 AS stale")
    stale_reports = reports.join(
        lines.groupBy("file_id").agg(*agg_exprs).filter("stale"), "file_id"
    )
    repaired = _PendingReports(
        checkpoint(stale_reports.withColumnRenamed("location", "replaces")), lines
    )
    _append_bad_lines(folder, target)
    final_lines = file_repairs.finalize_report_lines(lines, repaired.files)
    return FolderChange(final_lines, _publish(repaired, folder, target))


def reconcile_members(folder: CsvFolder, target: CsvDirectory) -> FolderChange:
    """Reconcile reports so each member's row count matches the day's acquisition file.

    Members are added with their revenue, moved to another arm, or dropped. Only reports with added
    or removed lines are rewritten, keeping their name and header; a report may end up empty. Cohorts
    without a usable acquisition file are left unchanged. Returns the new lines.
    """
    folder.warn_of_skipped(ACQUISITIONS, REPORTS)
    verifiable = file_members.filter_verifiable_cohorts(folder)
    reports = checkpoint(file_repairs.report_columns(folder, add_totals=False))
    stored_lines = checkpoint(
        filter_valid_lines(verifiable.report_lines()).select(
            *MEMBER_KEYS, "file_id", "line_id", "fields"
        )
    )
    changes = checkpoint(file_members.diff_members(verifiable, stored_lines))
    old_lines = checkpoint(file_members.flag_outdated_lines(stored_lines, changes))
    new_lines = checkpoint(file_members.rebuild_member_lines(folder, reports, changes))

    lines = old_lines.selectExpr(
        *_LINE_COLUMNS, "NOT outdated AS stays", "outdated AS changed"
    ).unionByName(
        new_lines.selectExpr(*_LINE_COLUMNS, "true AS stays", "true AS changed")
    )
    agg_exprs = count_if("stays").alias("count"), bool_or("changed").alias("stale")
    stale_reports = reports.join(
        lines.groupBy("file_id").agg(*agg_exprs).filter("stale"), "file_id"
    )
    files = checkpoint(stale_reports.withColumnRenamed("location", "replaces"))
    _append_bad_lines(verifiable, target)
    return FolderChange(
        new_lines,
        _publish(_PendingReports(files, lines.filter("stays")), folder, target),
    )


def copy_current_reports(folder: CsvFolder, target: CsvDirectory) -> list[str]:
    """Copy the current reports to an empty folder, for tools that read every file in a directory.

    Returns the output locations. Bad lines and unusable files are excluded.
    """
    if target.paths():
        raise FileExistsError(f"{target.root} is not empty")
    lines = checkpoint(
        filter_valid_lines(folder.checked_lines(REPORTS)).select(_LINE_COLUMNS)
    )
    reports = folder.usable_reports().join(
        lines.groupBy("file_id").count(), "file_id", "left"
    )
    metadata_cols = {
        "header": join_fields(col("columns")),
        "replaces": lit(None).cast("string"),
    }
    files = reports.fillna(0, "count").withColumns(metadata_cols).select(_FILE_COLUMNS)
    return sorted(target.write(files, lines).values())


def _build_missing_reports(
    folder: CsvFolder, target: CsvDirectory, start: Day, end: Day | None
) -> _PendingReports:
    days = date_range(start, end)
    folder.warn_of_skipped(ACQUISITIONS)
    missing_days = sorted(set(days) - folder.usable_days(ACQUISITIONS))
    if len(missing_days) == len(days):
        raise FileNotFoundError(
            f"there is no usable acquisition file from {days[0]} to {days[-1]}"
        )
    if missing_days:
        log.warning(
            "There is no usable acquisition file for %s",
            ", ".join(map(str, missing_days)),
        )

    filtered_folder = folder.only(in_range("file_date", start, end))
    target_paths = local_frame(folder.spark, zip(target.paths()), {"path": "string"})
    existing_paths = folder.files.select("path").union(target_paths)
    members = missing_report_lines(
        filter_valid_lines(filtered_folder.daily_lines(ACQUISITIONS)), existing_paths
    )
    columns = members.drop("line_id", "report_path").columns
    csv_line = join_fields(array(*[col(name).cast("string") for name in columns]))
    lines = checkpoint(members).withColumns(
        {"file_id": xxhash64("report_path"), "line": csv_line}
    )
    files = lines.groupBy("file_id", col("report_path").alias("path")).count()
    metadata_cols = {
        "header": lit(",".join(columns)),
        "replaces": lit(None).cast("string"),
    }
    return _PendingReports(checkpoint(files.withColumns(metadata_cols)), lines)


def _build_extended_reports(
    folder: CsvFolder, start: Day, end: Day | None
) -> _PendingReports:
    day_bounds(start, end)
    folder.warn_of_skipped(REPORTS, *REVENUE_DATASETS)
    plan = checkpoint(plan_report_extensions(folder, start, end))
    lines = checkpoint(extend_report_lines(folder, plan))
    plan_with_counts = checkpoint(
        plan.join(lines.groupBy("file_id").count(), "file_id", "left")
    )
    for path in distinct_values(plan_with_counts.filter("count IS NULL"), "path"):
        log.warning("Skipping %s: no rows", path)
    renamed = plan_with_counts.drop("path").withColumnsRenamed(
        {"new_path": "path", "location": "replaces"}
    )
    return _PendingReports(renamed.filter("count > 0"), lines)


def _publish(
    pending: _PendingReports, folder: CsvFolder, target: CsvDirectory
) -> CsvFolder:
    """Write the pending reports and return the folder with their previous versions replaced."""
    locations = target.write(pending.files.select(_FILE_COLUMNS), pending.lines)
    log.info("Wrote %d reports", len(locations))
    schema = {"file_id": "bigint", "location": "string"}
    locations_df = local_frame(folder.spark, locations.items(), schema, broadcast=True)
    lines = pending.lines.join(locations_df, "file_id", "left_semi")
    _update_report_manifest(target)
    return folder.with_files(
        checkpoint(pending.files.join(locations_df, "file_id")), lines
    )


def _update_report_manifest(target: CsvDirectory) -> None:
    """Overwrite the report manifest if it is out of date."""
    path = f"{target.root}/{CURRENT_REPORTS}"
    files = target.listing().filter(col("dataset") == REPORTS)
    reports = files.selectExpr(
        EXPERIMENT, f"file_date AS {ACQUISITION_DATE}", "last_day", "name AS path"
    )
    manifest = read_partitions(target.spark, path, dict(reports.dtypes), fmt="csv")
    if distinct_values(reports, "path") != distinct_values(manifest, "path"):
        write_snapshot(reports, path)


def _append_bad_lines(folder: CsvFolder, target: CsvDirectory) -> None:
    """Append bad lines from files not yet recorded, preserving those from replaced reports."""
    bad_lines = bad(folder.checked_lines())
    path = f"{target.root}/{BAD_LINES}"
    recorded_paths = (
        read_partitions(folder.spark, path, dict(bad_lines.dtypes))
        .select("path")
        .distinct()
    )
    new_bad_lines = checkpoint(
        bad_lines.join(broadcast_if_small(recorded_paths), "path", "left_anti")
    )
    if count := new_bad_lines.count():
        new_bad_lines.hint("rebalance").write.parquet(path, mode="append")
        log.warning("Set %d bad lines aside in %s", count, path)
