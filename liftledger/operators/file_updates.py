"""Compute incremental updates to a CSV folder's cohort reports. ``plans.csv_jobs`` writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    regexp_extract,
    sequence,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    AD,
    ARM,
    COHORT_KEYS,
    IAP,
    REVENUE_TOTAL_COLS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.csv_fields import join_fields
from liftledger.functions.dates import Day, in_range
from liftledger.functions.scalars import all_not_null
from liftledger.operators.coverage import compute_cohort_coverage
from liftledger.operators.enrollment import experiment_end_dates
from liftledger.operators.file_tables import (
    cell_sum_sql,
    read_acquisitions,
    with_revenue_history,
)
from liftledger.scaling import broadcast_if_small
from liftledger.sources.csv_folder import CsvFolder, filter_valid_lines
from liftledger.sources.csv_layout import AD_CELL, IAP_CELL, REPORTS


def missing_report_lines(acquisitions: DataFrame, paths: DataFrame) -> DataFrame:
    """Return assigned acquisition lines whose cohort has no report, with their ``report_path``.

    Any CSV file among ``paths`` whose name starts with the cohort's date counts as its report.
    """
    stem = regexp_extract("path", rf"(?s)\A({REPORTS}/[^/]*/.{{10}}).*\.csv\z", 1)
    existing_paths = paths.select(concat(stem, lit(".csv")).alias("report_path"))
    report_path = concat(concat_ws("/", lit(REPORTS), *COHORT_KEYS), lit(".csv"))
    return (
        acquisitions.filter(all_not_null(*VARIANT_KEYS))
        .withColumn("report_path", report_path)
        .join(
            broadcast_if_small(existing_paths, stored=True), "report_path", "left_anti"
        )
        .select("line_id", "report_path", USER, *VARIANT_KEYS)
    )


def plan_report_extensions(
    folder: CsvFolder, start: Day, end: Day | None = None
) -> DataFrame:
    """Return one row per report in the cohort date range that can be extended with new days.

    Each row has the ``new_path``, the ``new_ages`` to add, the new ``header``, and the indexes of
    the existing columns to retain (``kept``). New daily cells follow those, and totals come last.
    """
    reports = folder.usable_reports().filter(in_range(ACQUISITION_DATE, start, end))
    file_cols = ["file_id", "path", "location"]
    candidates = reports.selectExpr(
        *file_cols, "columns", *COHORT_KEYS, "last_day + 1 AS first_day"
    )
    end_dates = experiment_end_dates(read_acquisitions(folder))
    extendable = compute_cohort_coverage(
        candidates, end_dates, folder.coverage()
    ).filter("last_day >= first_day")

    new_cols_sql = (
        f"transform(new_ages, age -> array('{AD_CELL}' || age, '{IAP_CELL}' || age))"
    )
    appended_cols = concat(flatten(expr(new_cols_sql)), lit(REVENUE_TOTAL_COLS))
    return (
        extendable.withColumn("new_ages", sequence("first_day", "last_day"))
        .withColumn("kept", array_except("columns", appended_cols))
        .withColumn("header", join_fields(concat("kept", appended_cols)))
        .selectExpr(
            *file_cols,
            f"""concat(substring_index(path, '/', 2), '/', {ACQUISITION_DATE}, '_D', last_day, '.csv')
                AS new_path""",
            "new_ages",
            "header",
            "transform(kept, name -> array_position(columns, name) - 1) AS kept",
        )
    )


def extend_report_lines(folder: CsvFolder, extensions: DataFrame) -> DataFrame:
    """Append the planned days to report lines, returning new totals and the CSV text as ``line``."""
    plans = broadcast_if_small(
        extensions.drop("path", "location", "header"), stored=True
    )
    id_cols = ["line_id", "new_path", USER, ARM]
    stored_lines = (
        filter_valid_lines(folder.report_lines())
        .join(plans, "file_id")
        .withColumn(
            "kept_text", array_join(expr("transform(kept, at -> fields[at])"), ",")
        )
        .selectExpr(
            *id_cols,
            "file_id",
            ACQUISITION_DATE,
            "new_ages",
            "kept_text",
            f"{cell_sum_sql('days', AD)} AS stored_ad",
            f"{cell_sum_sql('days', IAP)} AS stored_iap",
            # A header may have days past the filename's last day. Add their values to the new cells.
            "filter(days, cell -> cell.age_day >= new_ages[0]) AS ahead",
        )
    )
    new_revenue_sql = f"""transform(new_ages, age -> named_struct(
        'age', age,
        'ad_revenue', coalesce(history[date_add({ACQUISITION_DATE}, age)].ad_revenue, 0),
        'iap_revenue', coalesce(history[date_add({ACQUISITION_DATE}, age)].iap_revenue, 0)))"""
    overlap_sql = "filter(ahead, old -> old.age_day = new.age)"
    new_cells_sql = f"""flatten(transform(added, new -> array(
        new.ad_revenue + {cell_sum_sql(overlap_sql, AD)}, new.iap_revenue + {cell_sum_sql(overlap_sql, IAP)})))
    """
    amounts = concat(expr(new_cells_sql), array(*REVENUE_TOTAL_COLS)).cast(
        "array<string>"
    )
    return (
        with_revenue_history(stored_lines, folder)
        .withColumn("added", expr(new_revenue_sql))
        .withColumn(
            "total_ad_revenue", expr(f"stored_ad + {cell_sum_sql('added', AD)}")
        )
        .withColumn(
            "total_iap_revenue", expr(f"stored_iap + {cell_sum_sql('added', IAP)}")
        )
        .withColumn("total_revenue", expr("total_ad_revenue + total_iap_revenue"))
        .select(
            *id_cols,
            *REVENUE_TOTAL_COLS,
            "file_id",
            concat_ws(",", "kept_text", amounts).alias("line"),
        )
    )
