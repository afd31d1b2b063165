"""Tests for data source readers and writers."""

import pytest
from pyspark.sql.functions import col, lit

from liftledger.operators.catalog import experiment_overview
from liftledger.session import session_setting
from liftledger.sources.partitions import CSV_OPTIONS, write_partitions, write_snapshot
from liftledger.sources.schemas import SchemaError
from liftledger.sources.srm_csv import read_srm_report, write_srm_report
from liftledger.sources.tables import read_events, read_table
from tests.builders import day, install, table
from tests.comparing import assert_rows_equal


@pytest.fixture
def events(spark):
    return table(
        spark, "user_events", [install(n, "u", 1, 0, name=' a,"b" ') for n in (1, 2, 3)]
    )


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_reads_events_by_date_in_each_format(spark, events, tmp_path, fmt):
    path = str(tmp_path / "events")
    events.write.partitionBy("event_date").save(path, fmt, **CSV_OPTIONS)
    actual = read_events(spark, path, "acquisitions", day(2), fmt=fmt)
    assert_rows_equal(actual, events.filter(col("event_date") == day(2)))


def test_reads_events_from_catalog(spark, events):
    events.createOrReplaceTempView("logged")
    assert (
        read_events(spark, "logged", "acquisitions", day(2), day(9), "table").count()
        == 2
    )


def test_rejects_source_with_schema_mismatch(spark, events, tmp_path):
    path = str(tmp_path / "events")
    events.drop("country").withColumn("experiment_group", lit("0")).write.parquet(path)
    with pytest.raises(
        SchemaError, match="experiment_group is string.*country is missing"
    ):
        read_table(spark, path, "user_events")


def test_splits_large_partition_into_multiple_files(spark, tmp_path):
    df = spark.range(0, 40_000, numPartitions=8).selectExpr(
        "id", "int(id < 10) AS part"
    )
    with session_setting(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "40k"
    ):
        write_partitions(df, str(tmp_path), ["part"])
    assert len(list(tmp_path.glob("part=0/*.parquet"))) > 2
    assert len(list(tmp_path.glob("part=1/*.parquet"))) == 1


def test_snapshot_does_not_overwrite_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_snapshot(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_casts_external_srm_report_to_schema(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "experiment_number,groups,counts,SRM_flag,first_seen,p99_seen\n"
        '7.0,"0.0, 1.0","90, 110",OK,2024-01-01,2024-01-19\n'
    )
    report = read_srm_report(spark, f"{tmp_path}/old.csv")
    assert_rows_equal(
        report, [(7, [0, 1], [90, 110], None, "OK", day(1), day(19), None, None, None)]
    )
    assert_rows_equal(
        experiment_overview(report), [(7, "Unknown title", day(1), day(19), 19, 200, 2)]
    )
    write_srm_report(report, f"{tmp_path}/new")
    assert_rows_equal(read_srm_report(spark, f"{tmp_path}/new"), report)


def test_rejects_missing_or_incomplete_srm_report(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_srm_report(spark, f"{tmp_path}/report.csv")
    (tmp_path / "report.csv").write_text("experiment_number,first_seen\n7,2024-01-01\n")
    with pytest.raises(SchemaError, match="p99_seen, counts"):
        read_srm_report(spark, f"{tmp_path}/report.csv")
