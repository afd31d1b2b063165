"""Streaming ingestion of daily revenue files, with control totals per day."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit

from liftledger.columns import AD, DAY, IAP, REVENUE_DATASETS, USER
from liftledger.functions.scalars import sum_or_zero
from liftledger.operators.coverage import DATASET_DAY, union_datasets
from liftledger.scaling import checkpoint, union_all
from liftledger.sources.csv_folder import CsvFolder, bad, filter_valid_lines
from liftledger.sources.files import exists
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.partitions import (
    read_partitions,
    write_partitions,
    write_snapshot,
)
from liftledger.sources.schemas import DAILY_SCHEMAS
from liftledger.streaming.jobs import StreamJob, start_stream

FILE_KEY_SCHEMA = {"dataset": "string", DAY: "date"}
VALID_LINES_SCHEMA = {
    **FILE_KEY_SCHEMA,
    "line_id": "bigint",
    **DAILY_SCHEMAS[AD],
    **DAILY_SCHEMAS[IAP],
    "batch": "bigint",
}
CONTROL_TOTALS_SCHEMA = {
    "good_lines": "bigint",
    "bad_lines": "bigint",
    "users": "bigint",
    "revenue": "double",
}


def stream_revenue_files(
    folder: CsvFolder, root: str, every: str | None = None
) -> StreamJob:
    """Ingest the lines of a folder's ad and IAP files, maintaining control totals per valid file.

    Valid lines go to ``lines``, partitioned by day, and invalid ones to ``bad_lines``. Each batch
    writes its own partitions, which a replay overwrites.
    """
    spark, lines_path = folder.spark, f"{root}/lines"
    store = MergeStore(spark, f"{root}/control_totals")
    merge_fn = make_merge_fn(
        DATASET_DAY, [sum_or_zero(name).alias(name) for name in CONTROL_TOTALS_SCHEMA]
    )
    totals = MergeTable(
        store, "files", {**FILE_KEY_SCHEMA, **CONTROL_TOTALS_SCHEMA}, merge_fn
    )
    valid_files = folder.only(
        isnull("problem") & col("dataset").isin(*REVENUE_DATASETS)
    ).coverage()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.has_merged(batch_id):
            return
        batch_folder = replace(folder, lines=batch_df)
        parsed_lines = checkpoint(
            union_datasets({name: batch_folder.daily_lines(name) for name in (AD, IAP)})
        )
        valid_lines = (
            filter_valid_lines(parsed_lines)
            .withColumn("batch", lit(batch_id))
            .select(*VALID_LINES_SCHEMA)
        )
        previous_lines = _read_stored_lines(valid_lines, lines_path).filter(
            col("batch") < batch_id
        )
        write_partitions(valid_lines, lines_path, [*DATASET_DAY, "batch"])
        write_snapshot(
            bad(parsed_lines), f"{root}/bad_lines/batch={batch_id}", "parquet"
        )
        store.merge(
            batch_id,
            {totals: merge_fn(_compute_batch_deltas(parsed_lines, previous_lines))},
        )

    def read_control_totals() -> DataFrame:
        return valid_files.join(totals.read(), DATASET_DAY, "left").fillna(0)

    return StreamJob(
        start_stream(folder.lines, process_batch, root, every),
        read_control_totals,
        totals,
    )


def _read_stored_lines(lines: DataFrame, path: str) -> DataFrame:
    """Read the stored lines for the source files of ``lines``, listing only their partitions."""
    spark = lines.sparkSession
    file_keys = lines.select(*DATASET_DAY).distinct().collect()
    partitions = [f"dataset={dataset}/{DAY}={day}" for dataset, day in file_keys]
    existing = [
        partition for partition in partitions if exists(spark, f"{path}/{partition}")
    ]
    return read_partitions(spark, path, VALID_LINES_SCHEMA, existing)


def _compute_batch_deltas(
    parsed_lines: DataFrame, previous_lines: DataFrame
) -> DataFrame:
    """Compute a batch's increments to the control totals, counting each user once per file."""
    join_keys = [*DATASET_DAY, USER]
    users = (
        filter_valid_lines(parsed_lines)
        .filter(isnotnull(USER))
        .select(*join_keys)
        .distinct()
    )
    new_users = users.join(
        previous_lines.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    line_deltas = parsed_lines.filter(isnotnull(DAY)).selectExpr(
        *DATASET_DAY,
        "bigint(reason IS NULL) AS good_lines",
        "bigint(reason IS NOT NULL) AS bad_lines",
        "if(reason IS NULL, coalesce(revenue_sum, total_usd_revenue), NULL) AS revenue",
    )
    return union_all([line_deltas, new_users.selectExpr(*DATASET_DAY, "1L AS users")])
