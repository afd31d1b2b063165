"""Data quality checks for a CSV folder: file and line validation, and report reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    inline,
    isnull,
    lit,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    AGE_DAY,
    COHORT_KEYS,
    DAY,
    EXPERIMENT,
    IAP,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.dates import on_days
from liftledger.functions.scalars import all_not_null
from liftledger.operators.file_tables import cell_sum_sql, with_revenue_history
from liftledger.scaling import broadcast_if_small, union_all
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines

# Absolute tolerance for comparing amounts.
TOLERANCE = 1e-6


def file_inventory(folder: CsvFolder) -> DataFrame:
    """List each file with its filename metadata, ``status``, and total and valid line counts."""
    counts = (
        folder.checked_lines()
        .groupBy("file_id")
        .agg(
            count("*").alias("line_count"),
            count_if(isnull("reason")).alias("good_lines"),
        )
    )
    metadata_cols = ["file_id", "path", "dataset", "file_date", EXPERIMENT, "last_day"]
    return folder.files.join(counts, "file_id", "left").selectExpr(
        *metadata_cols,
        "coalesce(problem, if(line_count IS NULL, 'no_rows', 'ok')) AS status",
        "coalesce(line_count, 0) AS line_count",
        "coalesce(good_lines, 0) AS good_lines",
    )


def report_totals_check(folder: CsvFolder) -> DataFrame:
    """Return stored report totals that do not match the sum of the line's daily cells."""
    with_sums = filter_valid_lines(folder.report_lines()).selectExpr(
        "*",
        f"{cell_sum_sql('days', AD)} AS ad_cells",
        f"{cell_sum_sql('days', IAP)} AS iap_cells",
    )
    unpivot_sql = """stack(3, 'total_ad_revenue', total_ad_revenue, ad_cells,
                         'total_iap_revenue', total_iap_revenue, iap_cells,
                         'total_revenue', total_revenue, ad_cells + iap_cells)
                AS (total_name, stored_value, expected_value)"""
    return (
        with_sums.selectExpr("line_id", "path", unpivot_sql)
        .filter(f"abs(stored_value - expected_value) > {TOLERANCE}")
        .select("line_id", "total_name", "path", "stored_value", "expected_value")
    )


def report_cells_check(folder: CsvFolder) -> DataFrame:
    """Return daily report cells that do not match the usable daily file for their date.

    Extending a report does not recompute existing cells, so correcting a daily file can leave
    them stale.
    """
    lines = filter_valid_lines(folder.report_lines()).select(
        "line_id", "path", ACQUISITION_DATE, USER, "days"
    )
    cells = (
        with_revenue_history(lines, folder)
        .select("*", inline("days"))
        .withColumn(DAY, date_add(ACQUISITION_DATE, AGE_DAY))
    )
    unpivot_sql = f"""stack(2, '{AD}', ad_revenue, coalesce(history[{DAY}].ad_revenue, 0),
                          '{IAP}', iap_revenue, coalesce(history[{DAY}].iap_revenue, 0))
                 AS (dataset, stored_value, daily_value)"""
    has_ad_file, has_iap_file = (
        on_days(DAY, folder.usable_days(name)) for name in (AD, IAP)
    )
    return (
        cells.selectExpr("line_id", "path", AGE_DAY, DAY, unpivot_sql)
        .filter(when(col("dataset") == AD, has_ad_file).otherwise(has_iap_file))
        .filter(f"abs(stored_value - daily_value) > {TOLERANCE}")
    )


def report_members_check(folder: CsvFolder) -> DataFrame:
    """Return members whose line counts differ between the acquisition files and the reports.

    ``finding`` is the first matching reason: ``no_report`` for the cohort, ``no_acquisition_file``
    for the date, ``other_arm`` if the source lacking the member has the user in a different arm,
    and otherwise ``missing`` or ``surplus`` if the report has too few or too many lines.
    """
    acquisitions = filter_valid_lines(folder.daily_lines(ACQUISITIONS)).filter(
        all_not_null(*VARIANT_KEYS)
    )
    sources = {
        "acquired_lines": acquisitions,
        "reported_lines": filter_valid_lines(folder.report_lines()),
    }
    counts = (
        union_all(
            lines.select(*MEMBER_KEYS, lit(1).alias(source))
            for source, lines in sources.items()
        )
        .groupBy(*MEMBER_KEYS)
        .agg(*[count(source).alias(source) for source in sources])
    )

    def is_only_in_other_arm(source: str) -> Column:
        return (col(source) == 0) & (
            F.sum(source).over(Window.partitionBy(*COHORT_KEYS, USER)) > 0
        )

    in_other_arm = is_only_in_other_arm("acquired_lines") | is_only_in_other_arm(
        "reported_lines"
    )
    finding = (
        when(isnull("has_report"), "no_report")
        .when(
            ~on_days(ACQUISITION_DATE, folder.usable_days(ACQUISITIONS)),
            "no_acquisition_file",
        )
        .when(all_not_null(USER) & in_other_arm, "other_arm")
        .when(col("reported_lines") < col("acquired_lines"), "missing")
        .otherwise("surplus")
    )
    reported_cohorts = (
        folder.usable_reports()
        .selectExpr(*COHORT_KEYS, "true AS has_report")
        .distinct()
    )
    return (
        counts.join(broadcast_if_small(reported_cohorts), COHORT_KEYS, "left")
        .select(*MEMBER_KEYS, *sources, finding.alias("finding"))
        .filter("acquired_lines != reported_lines")
    )
