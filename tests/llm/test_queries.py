"""Test the corpus reports against independent reference SQL on the sample tables."""

import duckdb
import pytest

from liftledger.llm import queries, queries_sql
from tests.comparing import SPARK_TYPES, assert_rows_equal


@pytest.mark.parametrize(
    "report, sql",
    [
        pytest.param(getattr(queries, name.lower()), sql, id=name.lower())
        for name, sql in vars(queries_sql).items()
        if name[0].isupper()
    ],
)
def test_report_matches_reference_sql(spark, sample_dir, report, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").to_view(table)
        expected = connection.sql(sql)
        result = report(spark, sample_dir)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result.dtypes == list(zip(expected.columns, expected_types))
        assert_rows_equal(result, expected.fetchall())
