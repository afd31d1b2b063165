"""Convert the contents of a CSV folder to the schemas that the other operators expect."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_list, expr, map_from_entries, struct, when

from liftledger.columns import (
    ACQUISITIONS,
    AD,
    AGE_DAY,
    ARM,
    COHORT_KEYS,
    DAY,
    IAP,
    COHORT_INDEX,
    MEMBER_KEYS,
    REVENUE_TOTAL_COLS,
    USER,
)
from liftledger.functions.dates import on_days
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.curves import cohort_index
from liftledger.operators.revenue import daily_revenue
from liftledger.scaling import broadcast_if_small, checkpoint, salted_join, union_all
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines


def read_acquisitions(folder: CsvFolder) -> DataFrame:
    """Return the valid acquisition lines with a non-null user."""
    return filter_valid_lines(folder.daily_lines(ACQUISITIONS)).filter(
        all_not_null(USER)
    )


def aggregate_file_revenue(
    ad_lines: DataFrame,
    iap_lines: DataFrame,
    ad_days: Collection[date],
    iap_days: Collection[date],
) -> DataFrame:
    """Sum ad and IAP lines by day and user. A source's sums are null if it has no usable file that day."""

    def sum_if_available(column: str, days: Collection[date]) -> Column:
        return when(on_days(DAY, days), sum_or_zero(column))

    return (
        union_all([ad_lines, iap_lines])
        .filter(all_not_null(USER))
        .groupBy(DAY, USER)
        .agg(
            sum_if_available("revenue_sum", ad_days).alias("ad_revenue"),
            sum_if_available("ad_impression_count", ad_days).alias("ad_impressions"),
            sum_if_available("total_usd_revenue", iap_days).alias("iap_revenue"),
        )
    )


def with_revenue_history(lines: DataFrame, folder: CsvFolder) -> DataFrame:
    """Add ``history``, a map from date to the user's ad and IAP revenue in the daily files.

    A user can appear on any number of lines, so the join is salted to mitigate skew.
    """
    revenue = daily_revenue(
        filter_valid_lines(folder.daily_lines(AD)),
        filter_valid_lines(folder.daily_lines(IAP)),
    )
    daily_entries = collect_list(struct(DAY, struct("ad_revenue", "iap_revenue")))
    histories = revenue.groupBy(USER).agg(
        map_from_entries(daily_entries).alias("history")
    )
    return salted_join(checkpoint(lines), histories, [USER], "left")


def cell_sum_sql(cells: str, dataset: str) -> str:
    """Build a SQL expression that sums one dataset's revenue over an array of daily cells."""
    return f"aggregate({cells}, 0D, (total, cell) -> total + cell.{dataset}_revenue)"


def report_ledger(report_lines: DataFrame) -> DataFrame:
    """Explode valid report lines to long format: one row per line and age day with nonzero revenue."""
    nonzero_days = "filter(days, cell -> cell.ad_revenue != 0 OR cell.iap_revenue != 0)"
    cells = report_lines.selectExpr("line_id", *MEMBER_KEYS, f"inline({nonzero_days})")
    return cells.select("line_id", AGE_DAY, *MEMBER_KEYS, "ad_revenue", "iap_revenue")


def union_reports(folder: CsvFolder) -> DataFrame:
    """Return the valid lines of all reports as member totals, treating missing totals as zero."""
    cohort_indexes = cohort_index(folder.usable_reports()).select(
        "file_id", COHORT_INDEX
    )
    return (
        filter_valid_lines(folder.report_lines())
        .join(broadcast_if_small(cohort_indexes), "file_id")
        .fillna(0.0, REVENUE_TOTAL_COLS)
        .withColumn("total_revenue", expr("total_ad_revenue + total_iap_revenue"))
        .select(
            "line_id",
            *COHORT_KEYS,
            COHORT_INDEX,
            USER,
            ARM,
            "last_day",
            *REVENUE_TOTAL_COLS,
        )
    )


def read_report_totals(folder: CsvFolder) -> DataFrame:
    """Return report lines with a non-null arm, checkpointed so scorecards do not reparse them."""
    return checkpoint(
        union_reports(folder).filter(all_not_null(ARM)).drop("line_id", COHORT_INDEX)
    )
