"""Parse and validate the file paths and headers in a CSV folder.

    acquisitions/DATE.csv    ad/DATE.csv    iap/DATE.csv
    reports/EXP/DATE.csv        a cohort without revenue
    reports/EXP/DATE_DN.csv     a cohort with its revenue for days 0 to N

A path is *valid* if it matches one of these patterns. A file is *usable* if its header is also
valid: a daily file must have exactly its table's columns minus the date, and a report must include
the user and arm columns and have no duplicate column names.

EXP is any 64-bit integer. For folders written by tools that only support experiment IDs of one to
nine digits, set ``short_experiments`` to apply that rule instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    regexp_extract,
    struct,
    substring_index,
    transform,
    when,
    year,
)

from liftledger.columns import (
    ARM,
    DATASETS,
    EXPERIMENT,
    REVENUE_TOTAL_COLS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.csv_fields import line_pattern, split_fields, unquote
from liftledger.sources.schemas import DAILY_SCHEMAS

REPORTS = "reports"
# A report's daily revenue columns are named with these prefixes followed by the cohort age in days.
AD_CELL, IAP_CELL = "AdRev_D", "IAPRev_D"
# The columns and types of each daily file.
DAILY_FIELDS = {
    dataset: dict(list(schema.items())[1:]) for dataset, schema in DAILY_SCHEMAS.items()
}

_DATE = r"\d{4}-\d{2}-\d{2}"
_DAILY_PATH = rf"(?:{'|'.join(DATASETS)})/{_DATE}"
_REPORT_PATH = rf"{REPORTS}/(-?\d+)/{_DATE}(?:_D(\d{{1,9}}))?"
_PATH = rf"\A(?:{_DAILY_PATH}|{_REPORT_PATH})\.csv\z"
_DAY_CELL = rf"\A(?:{AD_CELL}|{IAP_CELL})(0|[1-9]\d{{0,8}})\z"


def parse_report_path(
    path_col: str, short_experiments: bool = False
) -> dict[str, Column]:
    """Extract a path's dataset and date, plus a report's experiment and last day; null if invalid."""
    file_date = regexp_extract(path_col, _DATE, 0).try_cast("date")
    experiment_str = regexp_extract(path_col, _PATH, 1)
    experiment = experiment_str.try_cast("bigint")
    is_valid_id = (
        experiment_str.rlike(r"\A\d{1,9}\z")
        if short_experiments
        else experiment.isNotNull()
    )
    matches_layout = col(path_col).rlike(_PATH) & (year(file_date) >= 1)
    is_report = matches_layout & is_valid_id
    is_valid_path = matches_layout & (is_valid_id | (experiment_str == ""))
    last_day = coalesce(regexp_extract(path_col, _PATH, 2).try_cast("int"), lit(-1))
    return {
        "dataset": when(is_valid_path, substring_index(path_col, "/", 1)),
        "file_date": when(is_valid_path, file_date),
        EXPERIMENT: when(is_report, experiment),
        "last_day": when(is_report, last_day),
    }


def _select_by_dataset(daily_values: dict[str, Column], report_value: Column) -> Column:
    case_expr = when(col("dataset") == REPORTS, report_value)
    for dataset, value in daily_values.items():
        case_expr = case_expr.when(col("dataset") == dataset, value)
    return case_expr


def _report_column_type(name: Column) -> Column:
    is_amount = name.isin(REVENUE_TOTAL_COLS) | name.rlike(_DAY_CELL)
    return (
        when(name.isin(VARIANT_KEYS), "bigint")
        .when(is_amount, "double")
        .otherwise("string")
    )


def describe_files(files: DataFrame, short_experiments: bool = False) -> DataFrame:
    """Add the ``parse_report_path`` columns and metadata parsed from each file's ``header``.

    ``columns`` holds the column names, and ``pattern`` is a regex that validates a line's field
    types. ``problem`` is null for a usable file, else ``misnamed``, ``empty`` or ``bad_header``.
    """
    columns = col("columns")
    has_keys = array_contains(columns, USER) & array_contains(columns, ARM)
    is_valid_header = _select_by_dataset(
        {
            dataset: columns == lit(list(fields))
            for dataset, fields in DAILY_FIELDS.items()
        },
        has_keys & (columns == array_distinct(columns)),
    )
    column_types = _select_by_dataset(
        {
            dataset: lit(list(fields.values()))
            for dataset, fields in DAILY_FIELDS.items()
        },
        transform(columns, _report_column_type),
    )
    problem = (
        when(isnull("dataset"), "misnamed")
        .when(isnull("header"), "empty")
        .when(is_valid_header, None)
        .otherwise("bad_header")
    )
    column_names = transform(split_fields(col("header")), unquote)
    return (
        files.withColumns(
            {**parse_report_path("path", short_experiments), "columns": column_names}
        )
        .withColumns({"pattern": line_pattern(column_types), "problem": problem})
        .drop("header")
    )


def field_position(name: Column | str) -> Column:
    """Return the zero-based position of a column in the file's header, or -1 if it is missing."""
    return array_position("columns", name).cast("int") - 1


def cell_age(name: Column) -> Column:
    """Extract the cohort age in days from a daily revenue column name; null for other columns."""
    return regexp_extract(name, _DAY_CELL, 1).try_cast("int")


def day_cell_positions() -> Column:
    """Return the ``ad`` and ``iap`` column positions for each ``age`` in a report's header."""
    ages = transform("columns", cell_age)
    return transform(
        array_distinct(array_compact(ages)),
        lambda age: struct(
            age.alias("age"),
            field_position(concat(lit(AD_CELL), age)).alias("ad"),
            field_position(concat(lit(IAP_CELL), age)).alias("iap"),
        ),
    )
