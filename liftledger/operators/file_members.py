"""Reconcile cohort report members with acquisition files that have been replaced.

Late-arriving events add installs to a day and can move a user to another arm or experiment. Only
cohorts with both a usable report and a usable acquisition file are reconciled. Lines are aggregated
per member before joining to avoid skew from users who appear on many lines.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from liftledger.columns import (
    ACQUISITIONS,
    ARM,
    COHORT_KEYS,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.csv_fields import join_fields
from liftledger.functions.dates import on_days
from liftledger.functions.scalars import all_not_null
from liftledger.operators.file_repairs import recompute_report_lines
from liftledger.scaling import broadcast_if_small, repeat_rows, salted_join, union_all
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines

_LINE_COLUMNS = ["file_id", "line_id", "line"]


def filter_verifiable_cohorts(folder: CsvFolder) -> CsvFolder:
    """Filter the folder to files whose date has a usable acquisition file."""
    return folder.only(on_days("file_date", folder.usable_days(ACQUISITIONS)))


def diff_members(folder: CsvFolder, report_lines: DataFrame) -> DataFrame:
    """Return members whose line counts differ between ``report_lines`` and the acquisition files.

    ``copies`` is the expected line count, and ``file_id`` and ``line_id`` give the target location.
    ``fields`` comes from the member's first line. A member with no line reuses the user's first
    line in another arm and is flagged as ``moved``. If there is no such line, ``fields`` is null
    and the target is the cohort's report that covers the most days.
    """
    longest_report_id = F.max(struct("last_day", "path", "file_id"))["file_id"]
    default_reports = (
        folder.usable_reports()
        .groupBy(*COHORT_KEYS)
        .agg(longest_report_id.alias("home"))
    )
    acquisitions = filter_valid_lines(folder.daily_lines(ACQUISITIONS)).filter(
        all_not_null(*VARIANT_KEYS)
    )
    sources = [
        acquisitions.select(*MEMBER_KEYS, col("line_id").alias("acquired")),
        report_lines.select(
            *MEMBER_KEYS, struct("line_id", "file_id", "fields").alias("stored")
        ),
    ]
    counts = (
        union_all(sources)
        .join(broadcast_if_small(default_reports), COHORT_KEYS)
        .groupBy(*MEMBER_KEYS, "home")
        .agg(
            count("acquired").alias("copies"),
            count("stored").alias("listed"),
            F.min("acquired").alias("acquired"),
            F.min("stored").alias("own"),
        )
    )
    first_user_line = when(
        all_not_null(USER), F.min("own").over(Window.partitionBy(*COHORT_KEYS, USER))
    )
    return (
        counts.withColumn("model", coalesce("own", first_user_line))
        .filter("copies != listed")
        .selectExpr(
            *MEMBER_KEYS,
            "copies",
            "coalesce(model.file_id, home) AS file_id",
            "coalesce(own.line_id, acquired) AS line_id",
            "model.fields",
            "own IS NULL AND model IS NOT NULL AS moved",
        )
    )


def flag_outdated_lines(report_lines: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each report line's text, flagged as ``outdated`` if its member is in ``changes``."""
    # A struct join key makes the comparison null-safe for a missing user or arm.
    member_key = struct(*MEMBER_KEYS).alias("member")
    lines = report_lines.select(
        "file_id", "line_id", array_join("fields", ",").alias("line"), member_key
    )
    changed_members = changes.select(member_key, lit(True).alias("outdated"))
    flagged = salted_join(lines, changed_members, ["member"], "left")
    return flagged.fillna(False, "outdated").select(*_LINE_COLUMNS, "outdated")


def rebuild_member_lines(
    folder: CsvFolder, reports: DataFrame, changes: DataFrame
) -> DataFrame:
    """Build new lines for the changed members, using each file's ``report_columns`` layout.

    Reused lines keep every field except the arm. New lines get their cells and totals from the
    daily files; text columns and cells for days without a usable file are left empty.
    """

    def update_arm_field(field: Column, slot: Column) -> Column:
        is_new_arm = col("moved") & (slot["name"] == ARM)
        return when(is_new_arm, col(ARM).cast("string")).otherwise(field)

    def initialize_field(slot: Column) -> Column:
        field = when(slot.checked, "0.0")
        for name in (USER, *VARIANT_KEYS):
            field = field.when(slot["name"] == name, col(name).cast("string"))
        return field

    layouts = broadcast_if_small(reports.select("file_id", "slots"), stored=True)
    upserts = changes.filter("copies > 0").join(layouts, "file_id")
    updates = upserts.filter("fields IS NOT NULL")
    inserts = upserts.filter("fields IS NULL")
    lines = updates.withColumn(
        "line", array_join(zip_with("fields", "slots", update_arm_field), ",")
    )
    lines = lines.select(*_LINE_COLUMNS, "copies")
    if not inserts.isEmpty():
        placeholders = inserts.withColumn(
            "line", join_fields(transform("slots", initialize_field))
        ).select(_LINE_COLUMNS)
        populated = recompute_report_lines(
            replace(folder, lines=placeholders), reports, folder
        ).select(_LINE_COLUMNS)
        lines = lines.unionByName(
            populated.join(inserts.select("line_id", "copies"), "line_id")
        )
    return repeat_rows(lines, "copies")
