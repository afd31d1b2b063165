"""Read input tables and build small DataFrames from job metadata."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftledger.columns import DAY
from liftledger.functions.dates import Day, in_range
from liftledger.scaling import fits_broadcast
from liftledger.session import session_setting
from liftledger.sources.files import is_file
from liftledger.sources.schemas import (
    EVENT_TABLES,
    INPUT_SCHEMAS,
    Schema,
    enforce_schema,
    to_ddl,
)

# Approximate micro-batch size per cluster core when a stream is processing a backlog.
BATCH_BYTES_PER_CORE = 512 * 1024 * 1024


def read_table(
    spark: SparkSession, source: str, table: str, fmt: str = "parquet"
) -> DataFrame:
    """Read an input table and validate it against its declared schema.

    ``source`` is a path in the format ``fmt``, or a catalog table name when ``fmt="table"``.
    Text formats are untyped, so they are parsed with the declared schema and fail on malformed rows.
    """
    schema = INPUT_SCHEMAS[table]
    if fmt == "table":
        df = spark.read.table(source)
    elif fmt in ("csv", "json"):
        strict_options = {
            "header": True,
            "enforceSchema": False,
            "escape": '"',
            "mode": "FAILFAST",
        }
        df = spark.read.load(
            source, format=fmt, schema=to_ddl(schema), **strict_options
        )
    else:
        # Timestamps are UTC instants, whether or not the Parquet writer marked them as such.
        with session_setting(
            spark, "spark.sql.parquet.inferTimestampNTZ.enabled", "false"
        ):
            df = spark.read.load(source, format=fmt)
    return enforce_schema(df, schema, f"{table} at {source}")


def read_events(
    spark: SparkSession,
    source: str,
    dataset: str,
    start: Day,
    end: Day | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a daily dataset's source events from ``start`` through ``end`` (default: ``start``)."""
    return read_table(spark, source, EVENT_TABLES[dataset], fmt).where(
        in_range(DAY, start, end)
    )


def stream_table(
    spark: SparkSession, source: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream from a single Parquet file or from a directory, optionally partitioned by day."""
    reader = spark.readStream.schema(to_ddl(INPUT_SCHEMAS[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES_PER_CORE * cores)
    if is_file(spark, source):
        # Spark only streams directories and globs, so wrap the filename in braces to form a glob.
        directory, separator, filename = source.rpartition("/")
        source = f"{directory}{separator}{{{filename}}}"
    return reader.parquet(source).select(*INPUT_SCHEMAS[table])


def local_frame(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: Schema,
    broadcast: bool = False,
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a list of days.

    ``broadcast`` adds a broadcast hint if the data is small enough. Converting through Arrow avoids
    running a Python job each time the DataFrame is used.
    """
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    df = spark.createDataFrame(arrow_table, spark_schema)
    if broadcast and fits_broadcast(len(arrow_table), arrow_table.nbytes):
        return df.hint("broadcast")
    return df
