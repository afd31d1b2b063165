"""Order-insensitive row comparisons with floating-point tolerance."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from liftledger.sources.schemas import INPUT_SCHEMAS

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "DOUBLE[]": "array<double>"}


def _is_close(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-10)
    return left == right


def _sort_rows(rows: list[tuple], approx_indices: set[int]) -> list[tuple]:
    def sort_key(row: tuple):
        exact = [repr(value) for i, value in enumerate(row) if i not in approx_indices]
        return exact, [
            round(row[i] or 0, 6)
            for i in approx_indices
            if not isinstance(row[i], list)
        ]

    return sorted(rows, key=sort_key)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that both inputs contain the same rows, ignoring order."""
    actual_rows, expected_rows = (
        [
            tuple(row)
            for row in (rows.collect() if isinstance(rows, DataFrame) else rows)
        ]
        for rows in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {actual_rows[:10]}"
    approx_indices = {
        i
        for row in actual_rows + expected_rows
        for i, value in enumerate(row)
        if isinstance(value, float | list)
    }
    for left, right in zip(
        _sort_rows(actual_rows, approx_indices),
        _sort_rows(expected_rows, approx_indices),
    ):
        assert _is_close(left, right), f"{left} differs from the expected {right}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for table in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, dtypes))
        assert_rows_equal(df, result.fetchall())
