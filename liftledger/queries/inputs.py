"""Input tables for a data directory, and derived DataFrames shared across reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import ACQUISITIONS, DATASETS, EXPERIMENT
from liftledger.functions.scalars import all_not_null
from liftledger.operators.acquisitions import cohort_members, daily_acquisitions
from liftledger.operators.cohorts import with_cohort_horizon
from liftledger.operators.coverage import get_event_date_range
from liftledger.operators.enrollment import experiment_end_dates
from liftledger.operators.metrics import select_metric
from liftledger.operators.revenue import daily_revenue, event_amounts
from liftledger.scaling import checkpoint
from liftledger.session import new_run_folder
from liftledger.sources.csv_disk import CsvDirectory
from liftledger.sources.csv_folder import CsvFolder
from liftledger.sources.schemas import EVENT_TABLES
from liftledger.sources.store import Store
from liftledger.sources.tables import read_table, stream_table

# Sentinel date range for tables with no dated events.
EMPTY_DATE_RANGE = (date(1970, 1, 1), date(1970, 1, 1))


class Inputs:
    """Lazy reader for the tables at ``<data_dir>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.data_dir = spark, data_dir
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, table_name: str) -> DataFrame:
        if table_name not in self._tables:
            self._tables[table_name] = read_table(
                self.spark, f"{self.data_dir}/{table_name}.parquet", table_name
            )
        return self._tables[table_name]

    def stream(self, table_name: str) -> DataFrame:
        """Read a table as a streaming DataFrame."""
        return stream_table(
            self.spark, f"{self.data_dir}/{table_name}.parquet", table_name
        )

    def events(self, *datasets: str) -> dict[str, DataFrame]:
        """Return the source event table for each given daily dataset (all datasets by default)."""
        return {
            dataset: self[EVENT_TABLES[dataset]] for dataset in datasets or DATASETS
        }

    def event_streams(self) -> dict[str, DataFrame]:
        """Return the event tables as streaming DataFrames, keyed by daily dataset."""
        return {
            dataset: self.stream(table_name)
            for dataset, table_name in EVENT_TABLES.items()
        }

    def days(self, *datasets: str) -> tuple[date, date]:
        """Return the first and last event dates across the datasets, or ``EMPTY_DATE_RANGE``."""
        return get_event_date_range(self.events(*datasets).values()) or EMPTY_DATE_RANGE

    def latest_day(self) -> date:
        """Return the latest user event date."""
        return self.days(ACQUISITIONS)[1]

    def acquisitions(self, attributes: Sequence[str] = ()) -> DataFrame:
        """Return all acquisitions with the given attributes."""
        return daily_acquisitions(self["user_events"], attributes)

    @cached_property
    def enrolled(self) -> DataFrame:
        """Acquisitions assigned to an experiment, checkpointed for reports that reuse them."""
        return checkpoint(self.acquisitions().filter(all_not_null(EXPERIMENT)))

    def members(self, attributes: Sequence[str] = ()) -> DataFrame:
        """Return all cohort members with the given attributes."""
        return cohort_members(self.acquisitions(attributes), attributes)

    def earning_members(self) -> DataFrame:
        """Return members of experiments with at least two arms, with their revenue cutoff ``last_day``."""
        return with_cohort_horizon(
            cohort_members(self.enrolled), experiment_end_dates(self.enrolled)
        )

    def revenue(self) -> DataFrame:
        """Return ad and IAP revenue per user and day."""
        return daily_revenue(*event_amounts(self["ad_events"], self["currency_events"]))

    def rows(self, metric: str = "total") -> DataFrame:
        """Return the stored report rows with the selected metric in the ``value`` column."""
        return select_metric(self["report_rows"], metric)

    def csv_folder(self, short_experiments: bool = True) -> CsvFolder:
        """Build a ``CsvFolder`` from the ``csv_files`` and ``csv_lines`` tables."""
        return CsvFolder.of(self["csv_files"], self["csv_lines"], short_experiments)

    def new_directory(self) -> CsvDirectory:
        """Create an empty CSV directory under the shared folder."""
        return CsvDirectory(self.spark, new_run_folder(self.spark, "csv"))

    def new_store(self, buckets: int | None = None) -> Store:
        """Create an empty store under the shared folder."""
        return Store(self.spark, new_run_folder(self.spark, "store"), buckets=buckets)
