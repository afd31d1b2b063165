"""Load coverage: loaded and pending days, late-arriving events and cohort completeness.

A date-partitioned table cannot distinguish an empty day from one that was never loaded, so
``coverage`` records each loaded ``(dataset, event_date)`` with its ``loaded_at`` timestamp.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    size,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    DAY,
    EVENT_NAME,
    EXPERIMENT,
    IAP,
    RECEIVED_AT,
    REVENUE_DATASETS,
    USER,
)
from liftledger.functions.dates import Day, day_bounds, in_range
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.acquisitions import INSTALL_EVENT, is_install
from liftledger.operators.revenue import (
    IMPRESSION_EVENT,
    PURCHASE_DEDUP_KEYS,
    filter_priced_events,
)
from liftledger.scaling import broadcast_if_small, shard_hot_keys, union_all

# Source event tables, keyed by the name of the dataset loaded from them.
Events = Mapping[str, DataFrame]

DATASET_DAY = ["dataset", DAY]
KEY_EVENTS = {
    ACQUISITIONS: f"{EVENT_NAME} = '{INSTALL_EVENT}'",
    AD: f"{EVENT_NAME} = '{IMPRESSION_EVENT}'",
    IAP: "price_usd IS NOT NULL",
}


def get_event_date_range(tables: Iterable[DataFrame]) -> tuple[date, date] | None:
    """Return the min and max event date across the tables, or None if no event has a date."""
    event_dates = union_all(table.select(DAY) for table in tables)
    min_date, max_date = event_dates.agg(F.min(DAY), F.max(DAY)).first()
    return None if min_date is None else (min_date, max_date)


def union_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the DataFrames, tagging each with its key in a ``dataset`` column."""
    tagged_dfs = [
        df.select(lit(name).alias("dataset"), "*") for name, df in datasets.items()
    ]
    return union_all(tagged_dfs)


def build_date_spine(
    spark: SparkSession, datasets: Iterable[str], start: Day, end: Day | None
) -> DataFrame:
    """Return one row per dataset and date in the range."""
    start_date, end_date = day_bounds(start, end)
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        explode(lit(list(datasets))).alias("dataset"),
        date_add(lit(start_date), col("id").cast("int")).alias(DAY),
    )


def daily_volumes(events: Events, start: Day, end: Day | None = None) -> DataFrame:
    """Count events, users, key events and exact duplicates per dataset and day; 0 on empty days."""
    tables = {
        dataset: table.filter(in_range(DAY, start, end)).drop(RECEIVED_AT)
        for dataset, table in events.items()
    }
    flagged = union_datasets(
        {name: _flag_events(tables[name], KEY_EVENTS[name]) for name in tables}
    )
    date_spine = build_date_spine(flagged.sparkSession, events, start, end)
    # A sharded user-day has a first event in each shard, so only those users need a distinct count.
    unsharded_users = count(when(col("is_first") & isnull("_shard"), col(USER)))
    sharded_users = count_distinct(when(all_not_null("_shard"), col(USER)))
    return (
        union_all([flagged, date_spine])
        .groupBy(*DATASET_DAY)
        .agg(
            count("is_event").alias("event_count"),
            (unsharded_users + sharded_users).alias("users"),
            count_if(col("is_event") & isnull(USER)).alias("no_user_events"),
            count_if("is_key").alias("key_events"),
            count_if("is_repeat").alias("repeated_events"),
        )
    )


def _flag_events(events: DataFrame, key_event_sql: str) -> DataFrame:
    """Flag key events, exact duplicates, and the first event per user, day and shard.

    Duplicates share a user and day, so one shuffle is enough to count both users and duplicates.
    """
    user_day_window = Window.partitionBy(USER, DAY, "_shard").orderBy(
        *events.drop(USER, DAY).columns
    )
    row_number = F.row_number().over(user_day_window)
    rank = F.rank().over(user_day_window)
    return shard_hot_keys(events, [USER, DAY]).select(
        DAY,
        USER,
        "_shard",
        lit(True).alias("is_event"),
        expr(key_event_sql).alias("is_key"),
        (row_number == 1).alias("is_first"),
        (row_number > rank).alias("is_repeat"),
    )


def find_pending_days(
    coverage: DataFrame, datasets: Iterable[str], start: Day, end: Day | None = None
) -> DataFrame:
    """Return the days in the range not yet loaded; ``is_gap`` is true if a later day is loaded."""
    date_spine = build_date_spine(coverage.sparkSession, datasets, start, end)
    latest_loaded = coverage.groupBy("dataset").agg(F.max(DAY).alias("_latest"))
    return (
        date_spine.join(coverage, DATASET_DAY, "left_anti")
        .join(latest_loaded, "dataset", "left")
        .selectExpr(*DATASET_DAY, f"coalesce({DAY} < _latest, false) AS is_gap")
    )


def waiting_events(pending_days: DataFrame, events: Events) -> DataFrame:
    """Add the number of events waiting to be loaded for each pending day."""
    event_counts = union_datasets(
        {name: table.groupBy(DAY).count() for name, table in events.items()}
    )
    return pending_days.join(event_counts, DATASET_DAY, "left").selectExpr(
        *DATASET_DAY, "coalesce(count, 0) AS waiting_events", "is_gap"
    )


def with_load_time(events: DataFrame, coverage: DataFrame, dataset: str) -> DataFrame:
    """Filter events to the dataset's loaded days and add each day's ``loaded_at`` timestamp."""
    load_times = coverage.filter(col("dataset") == dataset).select(DAY, "loaded_at")
    return events.join(broadcast_if_small(load_times, stored=True), DAY)


def late_event_loss(events: Events, coverage: DataFrame) -> DataFrame:
    """Summarize installs, ad events and purchases first received after the load, per loaded day."""
    first_arrival = F.min(RECEIVED_AT).alias(RECEIVED_AT)
    installs = events[ACQUISITIONS].filter(is_install() & all_not_null(USER))
    purchases = (
        filter_priced_events(events[IAP])
        .groupBy(*PURCHASE_DEDUP_KEYS)
        .agg(first_arrival)
    )
    arrivals = union_datasets(
        {
            ACQUISITIONS: installs.groupBy(DAY, USER).agg(first_arrival).drop(USER),
            AD: events[AD].selectExpr(DAY, RECEIVED_AT, "ad_revenue AS amount"),
            IAP: purchases.selectExpr(DAY, RECEIVED_AT, "price_usd AS amount"),
        }
    )
    load_times = coverage.filter(col("dataset").isin(*events))
    arrivals_with_load_time = arrivals.join(
        broadcast_if_small(load_times, stored=True), DATASET_DAY
    )
    is_late = col(RECEIVED_AT) > col("loaded_at")
    return (
        union_all([arrivals_with_load_time, load_times])
        .groupBy(*DATASET_DAY)
        .agg(
            count(RECEIVED_AT).alias("units"),
            count_if(is_late).alias("late_units"),
            sum_or_zero(when(is_late, col("amount"))).alias("late_revenue"),
        )
    )


def compute_cohort_coverage(
    cohorts: DataFrame, srm: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Compute the day through which each cohort's revenue is loaded, given one row per cohort.

    Days are offsets from acquisition. Coverage starts at ``first_day`` (0 if the column is absent)
    and runs to ``max_days``, the experiment's last acquisition, unless ad or IAP revenue is missing
    on an earlier ``blocking_date``. ``last_day`` is the last covered day, or less than
    ``first_day`` if no day is covered.
    """
    if "first_day" not in cohorts.columns:
        cohorts = cohorts.withColumn("first_day", lit(0))
    ready_days = (
        coverage.filter(col("dataset").isin(*REVENUE_DATASETS))
        .groupBy(DAY)
        .agg((size(collect_set("dataset")) == len(REVENUE_DATASETS)).alias("_ready"))
    )
    required_days = (
        cohorts.join(srm.select(EXPERIMENT, "last_seen"), EXPERIMENT, "left")
        .withColumn("max_days", datediff("last_seen", ACQUISITION_DATE))
        .withColumn(
            "_age",
            expr(
                "explode_outer(if(first_day <= max_days, sequence(first_day, max_days), NULL))"
            ),
        )
        .withColumn(DAY, date_add(ACQUISITION_DATE, "_age"))
    )
    last_day_sql = f"""coalesce(
        datediff(blocking_date, {ACQUISITION_DATE}) - 1, greatest(max_days, first_day - 1))"""
    return (
        required_days.join(ready_days, DAY, "left")
        .groupBy(*cohorts.columns, "max_days")
        .agg(expr(f"min({DAY}) FILTER (WHERE _ready IS NOT TRUE) AS blocking_date"))
        .withColumn("last_day", expr(last_day_sql))
    )


def cohort_status(cohorts: DataFrame, srm: DataFrame, coverage: DataFrame) -> DataFrame:
    """Extend ``compute_cohort_coverage`` with a ``status``: complete, or why the cohort is blocked."""
    status_sql = """CASE WHEN max_days IS NULL THEN 'no_srm_row'
                     WHEN max_days < 0 THEN 'after_end'
                     WHEN blocking_date IS NOT NULL THEN 'waiting'
                     ELSE 'complete' END"""
    return compute_cohort_coverage(cohorts, srm, coverage).withColumn(
        "status", expr(status_sql)
    )
