"""Wide CSV exports with one column per day, for spreadsheets and other tools."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftledger.columns import ARM, COHORT_KEYS, EXPERIMENT, REVENUE_TOTAL_COLS, USER
from liftledger.functions.dates import Day, parse_day
from liftledger.operators.cohorts import cohort_revenue_wide, with_member_histories
from liftledger.operators.export import (
    build_calendars,
    calendar_revenue_pivot,
    daily_amounts,
    experiment_revenue_export,
)
from liftledger.scaling import checkpoint, distinct_values
from liftledger.sources.csv_layout import AD_CELL, IAP_CELL
from liftledger.sources.files import (
    list_child_names,
    list_data_files,
    exists,
    publish_result,
    staging_folder,
)
from liftledger.sources.partitions import CSV_OPTIONS, write_partitions, write_snapshot


def publish_revenue_export(
    acquisitions: DataFrame,
    daily_ad: DataFrame,
    daily_iap: DataFrame,
    path: str,
    run_date: Day,
    experiment: int | None = None,
    plain_files: bool = False,
) -> DataFrame:
    """Export each user's revenue per calendar day as CSV, partitioned by experiment and run date.

    Rerunning a date overwrites its export, leaving only a header if the experiment no longer has
    users. With ``plain_files``, each non-empty export is instead written by one task to a single
    file such as ``experiment_7_2025-06-01.csv``. Returns the rows with daily revenue as arrays.
    """
    spark = acquisitions.sparkSession
    day = parse_day(run_date)
    amounts = checkpoint(daily_amounts(daily_ad, daily_iap))
    calendars = build_calendars(amounts)
    export = checkpoint(experiment_revenue_export(acquisitions, amounts, experiment))
    revenue_exprs = []
    for name, days in calendars.items():
        revenue_exprs += [
            f"{name}_by_day[{day}] AS {name}_revenue_D{day}" for day in range(len(days))
        ]
        revenue_exprs.append(f"total_{name}_revenue")

    def to_wide_layout(df: DataFrame) -> DataFrame:
        pivoted = calendar_revenue_pivot(df, calendars)
        return pivoted.selectExpr(
            EXPERIMENT, "run_date", USER, ARM, *revenue_exprs, "total_revenue"
        )

    dated_export = export.withColumn("run_date", lit(day))
    if plain_files:
        _write_single_file_exports(dated_export, to_wide_layout, path, day)
        return calendar_revenue_pivot(export, calendars)
    partitions = (
        list_child_names(spark, path)
        if experiment is None
        else [f"{EXPERIMENT}={experiment}"]
    )
    if existing := {
        name for name in partitions if exists(spark, f"{path}/{name}/run_date={day}")
    }:
        header = to_wide_layout(dated_export.limit(0)).drop(EXPERIMENT, "run_date")
        for name in existing - {
            f"{EXPERIMENT}={n}" for n in distinct_values(export, EXPERIMENT)
        }:
            write_snapshot(header, f"{path}/{name}/run_date={day}")
    write_partitions(
        dated_export, path, [EXPERIMENT, "run_date"], layout=to_wide_layout, fmt="csv"
    )
    return calendar_revenue_pivot(export, calendars)


def _write_single_file_exports(
    export: DataFrame,
    layout: Callable[[DataFrame], DataFrame],
    path: str,
    run_date: date,
) -> None:
    spark = export.sparkSession
    wide_df = layout(
        export.repartition(EXPERIMENT).sortWithinPartitions(EXPERIMENT, USER, ARM)
    )
    with staging_folder(spark, path) as staging:
        wide_df.drop("run_date").write.partitionBy(EXPERIMENT).csv(
            f"{staging}/rows", **CSV_OPTIONS
        )
        for part_file in list_data_files(spark, f"{staging}/rows"):
            experiment = part_file.partition("/")[0].removeprefix(f"{EXPERIMENT}=")
            output_path = f"{path}/experiment_{experiment}_{run_date}.csv"
            publish_result(
                spark, f"{staging}/rows/{part_file}", output_path, f"{USER},{ARM},"
            )


def publish_wide_reports(
    members: DataFrame, revenue: DataFrame, path: str
) -> DataFrame:
    """Write each member's revenue by days since acquisition as CSV, partitioned by cohort.

    All files have the same header. Values after a cohort's last day are empty, which is distinct
    from 0. Returns the rows with daily revenue as arrays.
    """
    histories = checkpoint(with_member_histories(members, revenue))
    max_age = histories.agg(F.max("last_day")).first()[0] or 0
    revenue_exprs = [
        f"get({array_col}, {age}) AS {prefix}{age}"
        for age in range(max_age + 1)
        for array_col, prefix in (("ad_by_age", AD_CELL), ("iap_by_age", IAP_CELL))
    ]

    def to_wide_layout(df: DataFrame) -> DataFrame:
        return cohort_revenue_wide(df).selectExpr(
            *COHORT_KEYS, USER, ARM, *revenue_exprs, *REVENUE_TOTAL_COLS
        )

    write_partitions(histories, path, COHORT_KEYS, layout=to_wide_layout, fmt="csv")
    return cohort_revenue_wide(histories)
