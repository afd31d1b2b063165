"""Test data builders and file helpers. All ids, names and amounts in the tests are synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import UTC, date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from liftledger.sources.files import CommitLog
from liftledger.sources.schemas import EVENT_TABLES, INPUT_SCHEMAS
from liftledger.sources.tables import local_frame

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def day(number: int) -> date:
    """Return the date for a day number, where day 1 is 2024-01-01."""
    return date(2024, 1, 1) + timedelta(number - 1)


def utc_timestamp(on: date, hours: float = 12) -> datetime:
    return datetime.combine(on, time(), UTC) + timedelta(hours=hours)


def _event(number: int | None, user: str | None, **columns) -> dict:
    dates = {
        "event_date": number and day(number),
        "received_at": utc_timestamp(day(number or 1)),
    }
    return {**dates, "user_pseudo_id": user, **columns}


def visit(
    number, user, experiment=None, arm=None, event="session_start", **columns
) -> dict:
    assignment = {"experiment_number": experiment, "experiment_group": arm}
    return _event(number, user, new_event_name=event, **assignment, **columns)


def install(number, user, experiment=None, arm=None, **columns) -> dict:
    return visit(number, user, experiment, arm, "new_user", **columns)


def ad(number, user, revenue=None, event="ad_impression", **columns) -> dict:
    return _event(number, user, new_event_name=event, ad_revenue=revenue, **columns)


def purchase(number, user, price, product="gems", second=0, **columns) -> dict:
    micros = None if second is None else second * 1_000_000
    details = {"product_id": product, "event_timestamp": micros, "price_usd": price}
    return _event(number, user, **details, **columns)


def report_row(
    arm, user, ad_revenue, iap_revenue=0.0, *, experiment=1, on=1, last_day=0
) -> dict:
    values = [experiment, day(on), user, arm, last_day, ad_revenue, iap_revenue]
    return dict(zip(INPUT_SCHEMAS["report_rows"], values))


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame with the named input schema, filling missing columns with null."""
    schema = INPUT_SCHEMAS[name]
    return local_frame(
        spark, [[row.get(column) for column in schema] for row in rows], schema
    )


def event_tables(
    spark: SparkSession, users=(), ads=(), purchases=()
) -> dict[str, DataFrame]:
    pairs = zip(EVENT_TABLES.items(), (users, ads, purchases))
    return {dataset: table(spark, name, rows) for (dataset, name), rows in pairs}


def make_cohort_report(
    spark: SparkSession, revenues_by_arm: Mapping[int, Iterable[float]]
) -> DataFrame:
    """Build the report rows for one cohort from each arm's ad revenues."""
    rows = [
        report_row(arm, f"u{arm}-{index}", float(revenue))
        for arm, revenues in revenues_by_arm.items()
        for index, revenue in enumerate(revenues)
    ]
    return table(spark, "report_rows", rows)


def write_rows(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows of an input table as one Parquet file."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in INPUT_SCHEMAS[name].items()}
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def snapshot_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each file under a directory to its mtime, for checking that a job modified nothing."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def bytes_written(directory: Path | str, since: dict[Path, int]) -> int:
    """Return the total size of Parquet files added or modified since a ``snapshot_mtimes`` call."""
    written = snapshot_mtimes(directory).items() - since.items()
    return sum(path.stat().st_size for path, _ in written if path.suffix == ".parquet")


@contextmanager
def unreadable(paths: Iterable[Path]):
    """Temporarily corrupt files so that any job that reads one fails."""
    originals = {path: path.read_bytes() for path in paths}
    assert originals
    for path in originals:
        path.write_bytes(b"spoilt")
    yield
    for path, content in originals.items():
        path.write_bytes(content)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at_commit(journal_path_part: str, recorded: bool = False):
    """Simulate a crash once rows are written: before the commit, or after it if ``recorded``."""
    original_commit = CommitLog.commit

    def commit_or_stop(commit_log: CommitLog, content: dict) -> None:
        if recorded or journal_path_part not in commit_log.folder:
            original_commit(commit_log, content)
        if journal_path_part in commit_log.folder:
            raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CommitLog, "commit", commit_or_stop)
        yield
