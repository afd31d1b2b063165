"""Read and write tables partitioned into ``column=value`` directories."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession

from liftledger.session import session_setting
from liftledger.sources.files import list_child_names, exists, listing_settings
from liftledger.sources.schemas import Schema, to_ddl
from liftledger.sources.tables import local_frame

# Standard CSV: include a header, escape quotes by doubling them, and preserve whitespace.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# File open overhead dominates for small files, so even a small write should use all cores.
_PARALLEL_WRITE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b"
# Rows that are widened after the shuffle need smaller shuffle partitions.
_WIDE_WRITE_CONF = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m"


def _format_options(fmt: str) -> dict:
    return CSV_OPTIONS if fmt == "csv" else {}


def _check_replaceable(
    spark: SparkSession, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Raise if the path contains unrelated files, so a mistyped path cannot overwrite them."""
    prefixes = ("_", ".", f"{partition_cols[0]}=" if partition_cols else "part-")
    if unexpected := [
        name for name in list_child_names(spark, path) if not name.startswith(prefixes)
    ]:
        raise FileExistsError(
            f"{path} is not a table to replace: it holds {unexpected[0]}"
        )


def write_partitions(
    df: DataFrame,
    path: str,
    partition_cols: Sequence[str],
    *,
    whole: bool = False,
    order: Sequence[Column | str] = (),
    layout: Callable[[DataFrame], DataFrame] | None = None,
    fmt: str = "parquet",
) -> None:
    """Overwrite the partitions present in ``df``, or the entire table if ``whole`` is set.

    Each partition is written by one task unless it is large enough to be split. ``order`` sorts
    rows within and across a partition's files. ``layout`` transforms each row after the shuffle,
    which is useful when the output is much wider than the input.
    """
    if whole:
        _check_replaceable(df.sparkSession, path, partition_cols)
    shuffled = (
        df.orderBy(*partition_cols, *order)
        if order
        else df.hint("rebalance", *partition_cols)
    )
    writer = (
        layout(shuffled.sortWithinPartitions(*partition_cols)) if layout else shuffled
    ).write.partitionBy(*partition_cols)
    mode = "static" if whole else "dynamic"
    with (
        session_setting(df.sparkSession, *_PARALLEL_WRITE_CONF),
        (
            session_setting(df.sparkSession, *_WIDE_WRITE_CONF)
            if layout
            else nullcontext()
        ),
    ):
        writer.save(
            path, fmt, "overwrite", partitionOverwriteMode=mode, **_format_options(fmt)
        )


def write_snapshot(
    df: DataFrame, path: str, fmt: str = "csv", order: Sequence[str] = ()
) -> None:
    """Overwrite an entire result table, optionally sorting each file by ``order``."""
    _check_replaceable(df.sparkSession, path)
    rebalanced = df.hint("rebalance")
    output_df = rebalanced.sortWithinPartitions(*order) if order else rebalanced
    output_df.write.save(path, fmt, "overwrite", **_format_options(fmt))


def read_partitions(
    spark: SparkSession,
    path: str,
    schema: Schema,
    partitions: Iterable[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read a table or only the given partitions. The result is empty if nothing was written."""
    if partitions is None:
        paths = [path] if exists(spark, path) else []
    else:
        paths = [f"{path}/{partition}" for partition in partitions]
    if not paths:
        return local_frame(spark, [], schema)
    with listing_settings(spark):
        df = spark.read.load(
            paths, fmt, to_ddl(schema), basePath=path, **_format_options(fmt)
        )
    return df.select(*schema)


def store_and_read(
    df: DataFrame, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """Overwrite a table and read it back from storage."""
    write_partitions(df, path, partition_cols, whole=True)
    return read_partitions(df.sparkSession, path, dict(df.dtypes))
