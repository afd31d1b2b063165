"""Parse and strictly validate the lines of a CSV folder, resolving fields by column name.

A line is *valid* if its file is usable (see ``csv_layout``), it is correctly quoted, its field
count matches the header, and its numeric fields parse. All other lines are *invalid*.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    DATASETS,
    DAY,
    EXPERIMENT,
    REVENUE_TOTAL_COLS,
    USER,
)
from liftledger.functions.csv_fields import (
    matches_field_types,
    split_fields,
    cast_field,
)
from liftledger.scaling import broadcast_if_small, checkpoint
from liftledger.sources.csv_layout import (
    DAILY_FIELDS,
    REPORTS,
    day_cell_positions,
    describe_files,
    field_position,
)
from liftledger.sources.schemas import DAILY_SCHEMAS

log = logging.getLogger(__name__)

_VALIDATION_COLUMNS = ["path", "reason", "bad_line"]


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return lines.filter("reason IS NULL").drop("reason", "bad_line")


def bad(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their raw text, file path and failure reason."""
    return lines.filter("reason IS NOT NULL").select("line_id", *_VALIDATION_COLUMNS)


@dataclass(frozen=True)
class CsvFolder:
    """A folder's file metadata (``files``) and data lines without headers (``lines``)."""

    files: DataFrame
    lines: DataFrame
    short_experiments: bool = False

    @classmethod
    def of(
        cls, files: DataFrame, lines: DataFrame, short_experiments: bool = False
    ) -> CsvFolder:
        """Build a folder from DataFrames of (file_id, path, header) and (line_id, file_id, line).

        If ``files`` has no ``location`` column, it defaults to ``path``.
        """
        if "location" not in files.columns:
            files = files.withColumn("location", col("path"))
        return cls(
            checkpoint(describe_files(files, short_experiments)),
            lines,
            short_experiments,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession used to read the folder."""
        return self.files.sparkSession

    @cached_property
    def listing(self) -> list[Row]:
        """The path, dataset, date and problem of every file, sorted by path."""
        files = self.files.select("path", "dataset", "file_date", "problem").collect()
        return sorted(files, key=lambda file: file.path)

    def only(self, condition: Column | str) -> CsvFolder:
        """Return a copy filtered to the files that match ``condition``."""
        return replace(self, files=self.files.filter(condition))

    def with_files(self, files: DataFrame, lines: DataFrame) -> CsvFolder:
        """Return a copy with files and lines upserted by file_id. ``files`` needs a ``location``."""
        file_ids = broadcast_if_small(files.select("file_id"), stored=True)
        new_files = files.select("file_id", "path", "header", "location")
        new_metadata = describe_files(new_files, self.short_experiments)
        unchanged_files = self.files.join(file_ids, "file_id", "left_anti")
        unchanged_lines = self.lines.join(file_ids, "file_id", "left_anti")
        return replace(
            self,
            files=checkpoint(unchanged_files.unionByName(new_metadata)),
            lines=unchanged_lines.unionByName(lines.select(*self.lines.columns)),
        )

    def coverage(self) -> DataFrame:
        """Return the dataset and date of each daily file with a valid path, usable or not."""
        daily_files = self.files.filter(col("dataset").isin(*DATASETS))
        return daily_files.selectExpr("dataset", f"file_date AS {DAY}")

    def usable_days(self, dataset: str) -> set[date]:
        """Return the dates for which a dataset has a usable file, including header-only files."""
        return {
            f.file_date for f in self.listing if f.dataset == dataset and not f.problem
        }

    def usable_reports(self) -> DataFrame:
        """Return the usable cohort report files with their ``acquisition_date``."""
        reports = self.files.filter((col("dataset") == REPORTS) & isnull("problem"))
        return reports.withColumnRenamed("file_date", ACQUISITION_DATE)

    def warn_of_skipped(self, *datasets: str) -> None:
        """Log a warning for each unusable file in the given datasets' folders."""
        for file in self.listing:
            if file.problem and file.path.partition("/")[0] in datasets:
                log.warning(
                    "Skipping %s: %s", file.path, file.problem.replace("_", " ")
                )

    def require_usable(self, dataset: str) -> None:
        """Warn about a dataset's unusable files, and raise if it has no usable ones."""
        self.warn_of_skipped(dataset)
        if not self.usable_days(dataset):
            raise FileNotFoundError(f"there is no usable file under {dataset}/")

    def checked_lines(self, dataset: str | None = None) -> DataFrame:
        """Validate all lines, or those in one dataset's folder, adding file metadata and ``fields``.

        Invalid lines have a non-null ``reason`` and keep their raw text in ``bad_line``.
        """
        files = self.files.filter(
            col("path").startswith(f"{dataset}/" if dataset else "")
        )
        reason = (
            when(isnotnull("problem"), concat(lit("file_"), "problem"))
            .when(isnull("fields"), "quoting")
            .when(size("fields") != size("columns"), "field_count")
            .when(~matches_field_types(col("line"), col("pattern")), "number")
        )
        # explode(array(...)) stops the optimizer from inlining these expressions at every later use.
        return (
            self.lines.join(broadcast_if_small(files, stored=True), "file_id")
            .withColumn("fields", explode(array(split_fields(col("line")))))
            .withColumn("reason", explode(array(reason)))
            .withColumn("bad_line", expr("if(reason IS NULL, NULL, line)"))
        )

    def daily_lines(self, dataset: str) -> DataFrame:
        """Return a daily dataset's lines cast to its table schema, with validation columns."""
        typed_cols = [
            cast_field(get("fields", position), data_type).alias(name)
            for position, (name, data_type) in enumerate(DAILY_FIELDS[dataset].items())
        ]
        date_col = col("file_date").alias(next(iter(DAILY_SCHEMAS[dataset])))
        return self.checked_lines(dataset).select(
            "line_id", date_col, *typed_cols, *_VALIDATION_COLUMNS
        )

    def report_lines(self) -> DataFrame:
        """Parse and validate cohort report lines, resolving fields by column name.

        ``days`` lists (age_day, ad_revenue, iap_revenue) for each day in the header. Empty amounts
        default to 0, and a total is null only if its column is missing from the header.
        """
        positions = {
            f"{name}_at": field_position(name)
            for name in (USER, ARM, *REVENUE_TOTAL_COLS)
        }
        files = self.files.withColumns({**positions, "days_at": day_cell_positions()})

        def parse_amount(position: Column) -> Column:
            return coalesce(cast_field(get("fields", position), "double"), lit(0.0))

        def parse_daily_revenue(day_positions: Column) -> Column:
            return struct(
                day_positions["age"].alias("age_day"),
                parse_amount(day_positions["ad"]).alias("ad_revenue"),
                parse_amount(day_positions["iap"]).alias("iap_revenue"),
            )

        def parse_total(name: str) -> Column:
            position = col(f"{name}_at")
            return when(position >= 0, parse_amount(position)).alias(name)

        lines = replace(self, files=files).checked_lines(REPORTS)
        return lines.select(
            "line_id",
            "file_id",
            EXPERIMENT,
            col("file_date").alias(ACQUISITION_DATE),
            cast_field(get("fields", f"{USER}_at"), "string").alias(USER),
            cast_field(get("fields", f"{ARM}_at"), "bigint").alias(ARM),
            "last_day",
            transform("days_at", parse_daily_revenue).alias("days"),
            *map(parse_total, REVENUE_TOTAL_COLS),
            "fields",
            *_VALIDATION_COLUMNS,
        )
