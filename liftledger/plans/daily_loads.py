"""Jobs that load events into the three daily tables.

All requested days of a dataset are loaded in one Spark job. A loaded day is immutable unless it is
explicitly reloaded, so reruns are idempotent and a restart loads only the missing days.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, unix_micros

from liftledger.columns import ACQUISITIONS, AD, DAY, IAP, RECEIVED_AT, USER
from liftledger.functions.dates import Day, date_range, on_days
from liftledger.operators.acquisitions import daily_acquisitions
from liftledger.operators.revenue import daily_ad_revenue, daily_iap_revenue
from liftledger.sources.store import Store
from liftledger.sources.tables import local_frame

log = logging.getLogger(__name__)

ROLLUPS = {
    ACQUISITIONS: daily_acquisitions,
    AD: daily_ad_revenue,
    IAP: daily_iap_revenue,
}


def get_load_times(coverage: DataFrame, dataset: str) -> dict[date, datetime]:
    """Return the load timestamp for each day of a dataset."""
    epoch = datetime.fromtimestamp(0, UTC)
    dataset_coverage = coverage.filter(col("dataset") == dataset)
    rows = dataset_coverage.select(DAY, unix_micros("loaded_at")).collect()
    return {day: epoch + timedelta(microseconds=micros) for day, micros in rows}


def load_days(
    store: Store, dataset: str, events: DataFrame, load_times: Mapping[date, datetime]
) -> list[date]:
    """Load exactly the days in ``load_times``, record their timestamps, and return the days."""
    if load_times:
        rows = ROLLUPS[dataset](events.filter(on_days(DAY, load_times)))
        sort_order = [desc("total_usd_revenue"), asc(USER)] if dataset == IAP else []
        store.daily[dataset].write(rows, load_times, sort_order)
    log.info("Loaded %d days of %s", len(load_times), dataset)
    return sorted(load_times)


def load_daily(
    store: Store,
    dataset: str,
    events: DataFrame,
    start: Day,
    end: Day | None = None,
    overwrite: bool = False,
) -> list[date]:
    """Load and return the missing days in a date range, or all of them if ``overwrite`` is set."""
    days = date_range(start, end)
    now = datetime.now(UTC)
    loaded_days = {} if overwrite else store.daily[dataset].loaded_days()
    return load_days(
        store, dataset, events, {day: now for day in days if day not in loaded_days}
    )


def load_as_recorded(
    store: Store, dataset: str, events: DataFrame, coverage: DataFrame
) -> list[date]:
    """Load each missing day listed in ``coverage``, using events received by its ``loaded_at``."""
    loaded_days = store.daily[dataset].loaded_days()
    load_times = {
        day: loaded_at
        for day, loaded_at in get_load_times(coverage, dataset).items()
        if day not in loaded_days
    }
    schema = {DAY: "date", "loaded_at": "timestamp"}
    with_load_time = events.join(
        local_frame(store.spark, load_times.items(), schema, broadcast=True), DAY
    )
    return load_days(
        store, dataset, with_load_time.filter(f"{RECEIVED_AT} <= loaded_at"), load_times
    )


def reload_late_days(store: Store, dataset: str, events: DataFrame) -> list[date]:
    """Reload the days that have late-arriving events and return those days.

    Each day's load timestamp advances to its latest event, so the same events do not trigger
    another reload.
    """
    late_days = (
        events.groupBy(DAY)
        .agg(F.max(RECEIVED_AT).alias("last_event"))
        .join(store.coverage(), DAY)
        .filter("last_event > loaded_at")
        .selectExpr("dataset", DAY, "last_event AS loaded_at")
    )
    load_times = store.daily[dataset].interrupted_days() | get_load_times(
        late_days, dataset
    )
    return load_days(store, dataset, events, load_times)
