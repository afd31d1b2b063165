"""Daily table loads and load completeness checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftledger.columns import (
    ACQUISITIONS,
    AD,
    DATASETS,
    DAY,
    IAP,
    RECEIVED_AT,
    REVENUE_DATASETS,
    USER,
)
from liftledger.operators import coverage
from liftledger.plans import daily_loads
from liftledger.plans.refresh import load_revenue
from liftledger.plans.user_totals import UserTotals
from liftledger.queries.inputs import EMPTY_DATE_RANGE, Inputs
from liftledger.scaling import checkpoint, join_null_safe
from liftledger.session import new_run_folder


def _load_all_days(inputs: Inputs, dataset: str) -> DataFrame:
    store = inputs.new_store()
    daily_loads.load_daily(
        store, dataset, inputs.events(dataset)[dataset], *inputs.days(dataset)
    )
    return store.daily[dataset].read()


def load_daily_acquisitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each day's new users with their experiment assignment and attributes."""
    return _load_all_days(Inputs(spark, data_dir), ACQUISITIONS)


def load_daily_ad_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ad revenue, impressions and game progress per user and day."""
    return _load_all_days(Inputs(spark, data_dir), AD)


def load_daily_iap_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load IAP revenue per user and day from deduplicated purchases."""
    return _load_all_days(Inputs(spark, data_dir), IAP)


def scan_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily event volumes per source to detect missing, partial or duplicate deliveries."""
    inputs = Inputs(spark, data_dir)
    date_range = inputs.days()
    return coverage.daily_volumes(inputs.events(), *date_range).filter(
        lit(date_range is not EMPTY_DATE_RANGE)
    )


def pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days not yet loaded for each dataset, with their pending event counts."""
    inputs = Inputs(spark, data_dir)
    date_range = inputs.days()
    pending = coverage.find_pending_days(inputs["loaded_days"], DATASETS, *date_range)
    return coverage.waiting_events(pending, inputs.events()).filter(
        lit(date_range is not EMPTY_DATE_RANGE)
    )


def load_pending_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing revenue days, running twice to exercise idempotency, and return the new rows."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    date_range = inputs.days(*REVENUE_DATASETS)
    for dataset in REVENUE_DATASETS:
        store.daily[dataset].record(
            daily_loads.get_load_times(inputs["loaded_days"], dataset)
        )
    for _ in range(2):
        load_revenue(store, inputs.events(*REVENUE_DATASETS), *date_range)
    revenue_exprs = {
        AD: "coalesce(revenue_sum, 0) AS revenue",
        IAP: "total_usd_revenue AS revenue",
    }
    return coverage.union_datasets(
        {
            name: store.daily[name].read().selectExpr(DAY, USER, revenue_exprs[name])
            for name in revenue_exprs
        }
    )


def reload_late_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload days with late-arriving ad events and compare each row with its previous version."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    events = inputs["ad_events"]
    load_log = inputs["loaded_days"]
    daily_loads.load_as_recorded(store, AD, events, load_log)
    table = store.daily[AD]
    snapshot = checkpoint(
        table.read().selectExpr(DAY, USER, "struct(revenue_sum) AS earlier")
    )
    daily_loads.reload_late_days(store, AD, events)

    late_events = coverage.with_load_time(events, load_log, AD).filter(
        f"{RECEIVED_AT} > loaded_at"
    )
    late_keys = late_events.selectExpr(DAY, USER, "true AS was_late").distinct()
    comparison = join_null_safe(table.read(), snapshot, [DAY, USER], "left")
    return join_null_safe(comparison, late_keys, [DAY, USER], "left").selectExpr(
        DAY,
        USER,
        "revenue_sum",
        "ad_impression_count",
        "earlier.revenue_sum AS previous_revenue_sum",
        "if(earlier IS NULL, 'inserted', if(was_late, 'updated', 'same')) AS change",
    )


def late_event_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the late-arriving records and revenue missed by each daily load."""
    inputs = Inputs(spark, data_dir)
    return coverage.late_event_loss(inputs.events(), inputs["loaded_days"])


def upsert_user_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each user's lifetime revenue and maximum game progress in monthly batches."""
    inputs = Inputs(spark, data_dir)
    totals = UserTotals(spark, new_run_folder(spark, "user-totals"))
    totals.catch_up(inputs["ad_events"], inputs["currency_events"])
    return totals.table.read()
