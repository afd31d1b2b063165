"""Read and write the sample ratio mismatch (SRM) report as CSV for users and downstream stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from liftledger.columns import EXPERIMENT
from liftledger.functions.scalars import join_list, normalize_id, split_list
from liftledger.sources.files import (
    list_data_files,
    exists,
    publish_result,
    staging_folder,
)
from liftledger.sources.partitions import CSV_OPTIONS, write_snapshot
from liftledger.sources.schemas import SRM_REPORT, SchemaError

REQUIRED_COLUMNS = (EXPERIMENT, "first_seen", "p99_seen", "counts")
LIST_COLUMNS = ("groups", "counts")


def format_srm_report(report: DataFrame) -> DataFrame:
    """Select the columns in their published order and format arrays as comma-separated strings."""
    return report.select(*SRM_REPORT).withColumns(
        {name: join_list(name) for name in LIST_COLUMNS}
    )


def write_srm_report(report: DataFrame, path: str) -> None:
    """Overwrite the stored report, writing a single file if ``path`` ends in ``.csv``."""
    if not path.endswith(".csv"):
        write_snapshot(format_srm_report(report), path)
        return
    spark = report.sparkSession
    output_df = format_srm_report(report).repartition(1)
    with staging_folder(spark, path.rpartition("/")[0] or ".") as staging:
        output_df.sortWithinPartitions(EXPERIMENT).write.csv(
            f"{staging}/report", **CSV_OPTIONS
        )
        (part_file,) = list_data_files(spark, f"{staging}/report")
        publish_result(
            spark, f"{staging}/report/{part_file}", path, ",".join(SRM_REPORT)
        )


def read_srm_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report and cast it to the report schema.

    IDs may be formatted like ``7.0``. Missing optional columns are filled with nulls.
    """
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no sample-ratio report at {path}")
    raw_df = spark.read.csv(path, **CSV_OPTIONS)
    csv_cols = {name.lower(): name for name in raw_df.columns}
    if missing := [name for name in REQUIRED_COLUMNS if name not in csv_cols]:
        raise SchemaError(
            f"the sample-ratio report at {path} lacks {', '.join(missing)}"
        )

    def parse_column(name: str) -> Column:
        if name not in csv_cols:
            return lit(None)
        if name in LIST_COLUMNS:
            return split_list(csv_cols[name])
        return (
            normalize_id(csv_cols[name])
            if "int" in SRM_REPORT[name]
            else col(csv_cols[name])
        )

    return raw_df.select(
        *[
            parse_column(name).cast(dtype).alias(name)
            for name, dtype in SRM_REPORT.items()
        ]
    )
