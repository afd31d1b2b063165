"""Reconcile the daily cells of cohort reports with daily files that have been replaced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_join,
    array_position,
    array_union,
    coalesce,
    col,
    date_add,
    expr,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    AD,
    ARM,
    IAP,
    REVENUE_DATASETS,
    REVENUE_TOTAL_COLS,
    USER,
)
from liftledger.functions.csv_fields import join_fields, cast_field
from liftledger.functions.scalars import coalesce_zero
from liftledger.operators.file_checks import TOLERANCE
from liftledger.operators.file_tables import with_revenue_history
from liftledger.scaling import broadcast_if_small
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines
from liftledger.sources.csv_layout import AD_CELL, cell_age


def report_columns(folder: CsvFolder, add_totals: bool = True) -> DataFrame:
    """Return each usable report's post-repair ``header`` and column metadata (``slots``).

    Each slot holds a column ``name``. For daily cells up to the last day in the report's filename,
    it also holds the ``dataset``, the ``day``, and whether that day has a usable file (``checked``).
    """

    def has_usable_file(dataset: str, day: Column) -> Column:
        date_literals = ", ".join(
            f"DATE'{usable_day}'" for usable_day in folder.usable_days(dataset)
        )
        return array_contains(expr(f"array({date_literals})").cast("array<date>"), day)

    def describe_column(name: Column) -> Column:
        day = date_add(ACQUISITION_DATE, cell_age(name))
        is_ad = name.startswith(AD_CELL)
        dataset = when(
            cell_age(name) <= col("last_day"), when(is_ad, AD).otherwise(IAP)
        )
        is_verifiable = when(is_ad, has_usable_file(AD, day)).otherwise(
            has_usable_file(IAP, day)
        )
        return struct(
            name.alias("name"),
            dataset.alias("dataset"),
            day.alias("day"),
            (dataset.isNotNull() & is_verifiable).alias("checked"),
        )

    column_names = (
        array_union("columns", lit(REVENUE_TOTAL_COLS))
        if add_totals
        else col("columns")
    )
    return folder.usable_reports().select(
        "file_id",
        "path",
        "location",
        join_fields(column_names).alias("header"),
        transform(column_names, describe_column).alias("slots"),
    )


def find_unverifiable_days(reports: DataFrame) -> DataFrame:
    """Return each ``dataset`` and ``day`` from ``report_columns`` with cells but no usable file."""
    cells = reports.select(inline("slots")).filter(
        "dataset IS NOT NULL AND NOT checked"
    )
    return cells.select("dataset", "day").distinct()


def recompute_report_lines(
    folder: CsvFolder, reports: DataFrame, revenue_folder: CsvFolder | None = None
) -> DataFrame:
    """Recompute valid report lines from the daily files in ``revenue_folder`` (default ``folder``).

    Each row has a ``changed_cells`` count, the final ``ad_cells`` and ``iap_cells`` ordered by day,
    the stored totals, the recomputed ``new_totals``, and the new CSV text as ``line``. Unchanged
    fields keep their original formatting.
    """

    def reconcile_cell(field: Column, slot: Column) -> Column:
        amounts = col("history")[slot.day]
        stored_amount = coalesce_zero(cast_field(field, "double"))
        daily_amount = when(slot.dataset == AD, amounts.ad_revenue).otherwise(
            amounts.iap_revenue
        )
        is_changed = slot.checked & (
            F.abs(stored_amount - coalesce_zero(daily_amount)) > TOLERANCE
        )
        return struct(
            slot.day.alias("day"),
            when(is_changed, coalesce_zero(daily_amount))
            .otherwise(stored_amount)
            .alias("amount"),
            is_changed.alias("changed"),
            slot.dataset.alias("dataset"),
            slot["name"].alias("name"),
            field.alias("field"),
        )

    def get_daily_amounts(dataset: str) -> Column:
        return sort_array(F.filter("cells", lambda cell: cell.dataset == dataset))[
            "amount"
        ]

    def format_cell(cell: Column) -> Column:
        total = get(
            "new_totals",
            array_position(lit(REVENUE_TOTAL_COLS), cell["name"]).cast("int") - 1,
        )
        new_value = when(cell.changed, cell.amount).otherwise(total)
        return coalesce(new_value.cast("string"), cell.field)

    ad_total, iap_total = (
        aggregate(f"{name}_cells", lit(0.0), lambda acc, x: acc + x)
        for name in (AD, IAP)
    )
    id_cols = ["line_id", "file_id", "path", USER, ARM]
    stored_lines = filter_valid_lines(folder.report_lines()).select(
        *id_cols, *REVENUE_TOTAL_COLS, "fields"
    )
    return (
        with_revenue_history(stored_lines, revenue_folder or folder)
        .join(
            broadcast_if_small(reports.select("file_id", "slots"), stored=True),
            "file_id",
        )
        .withColumn("cells", zip_with("fields", "slots", reconcile_cell))
        .withColumns(
            {f"{name}_cells": get_daily_amounts(name) for name in REVENUE_DATASETS}
        )
        .withColumn("new_totals", array(ad_total, iap_total, ad_total + iap_total))
        .select(
            *id_cols,
            size(F.filter("cells", lambda cell: cell.changed)).alias("changed_cells"),
            "ad_cells",
            "iap_cells",
            *REVENUE_TOTAL_COLS,
            "new_totals",
            array_join(transform("cells", format_cell), ",").alias("line"),
        )
    )


def finalize_report_lines(lines: DataFrame, repaired_files: DataFrame) -> DataFrame:
    """Apply the totals from ``recompute_report_lines`` to repaired files; others keep theirs."""
    repair_flags = broadcast_if_small(
        repaired_files.selectExpr("file_id", "true AS repaired"), stored=True
    )
    totals = [
        expr(f"if(repaired, new_totals[{i}], {name})")
        for i, name in enumerate(REVENUE_TOTAL_COLS)
    ]
    updated = lines.join(repair_flags, "file_id", "left").withColumns(
        dict(zip(REVENUE_TOTAL_COLS, totals))
    )
    return updated.fillna(0.0, REVENUE_TOTAL_COLS).drop(
        "file_id", "repaired", "new_totals", "line"
    )
