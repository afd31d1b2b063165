"""Daily aggregate tables built from event streams.

A day closes ``lateness_days`` after it ends, and events that arrive later are dropped. Lateness is
based on each row's own arrival time, so results depend neither on micro-batch boundaries nor on
file order. A watermark would drop on-time rows whenever a backlog is read out of order.

Executors hold no state. Each micro-batch appends partial aggregates to the days it has events for,
without reading their existing rows. When a day closes, it is compacted once to one row per user. It
is compacted again only if a backlog later delivers on-time rows for it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, unix_seconds

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    DAY,
    IAP,
    RECEIVED_AT,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.dates import Day, date_range, parse_day, utc_midnight
from liftledger.functions.scalars import all_not_null
from liftledger.operators.acquisitions import (
    ATTRIBUTES,
    installs_among,
    is_install,
    user_days,
)
from liftledger.operators.coverage import Events
from liftledger.operators.revenue import (
    PURCHASE_DEDUP_KEYS,
    daily_ad_revenue,
    ad_merge_aggregates,
    filter_priced_events,
)
from liftledger.scaling import checkpoint, union_all
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.schemas import DAILY_SCHEMAS, USER_DAY, Schema
from liftledger.sources.seen_purchases import PURCHASES_PER_DAY, SeenPurchases
from liftledger.sources.store import DailyTable, Store
from liftledger.streaming.jobs import StreamJob, start_stream

LATENESS_DAYS = 3
DAILY_SPEND_SCHEMA = {**USER_DAY, "purchases": "bigint", "total_usd_revenue": "double"}
DAY_ZERO_SCHEMA = {
    **USER_DAY,
    "installs": "bigint",
    "purchases": "bigint",
    "iap_revenue": "double",
}

# Maps a micro-batch of events to the rows to merge into each table.
RollupFn = Callable[[DataFrame], Mapping[MergeTable, DataFrame]]


@dataclass(frozen=True)
class DailySink:
    """A store's daily ``table`` that receives each day from ``start`` onward as it closes."""

    table: DailyTable
    start: date

    def due(self, closed_through: date, changed_days: Sequence[date]) -> list[date]:
        """Return closed days not yet loaded (including empty ones) and loaded days that changed."""
        closed_days = (
            date_range(self.start, closed_through)
            if self.start <= closed_through
            else []
        )
        loaded_days = {day for day in self.table.loaded_days() if day >= self.start}
        return sorted(
            (set(closed_days) - loaded_days) | loaded_days.intersection(changed_days)
        )


def stream_daily_acquisitions(
    user_events: DataFrame,
    root: str,
    lateness_days: int = LATENESS_DAYS,
    every: str | None = None,
    handover: DailySink | None = None,
) -> StreamJob:
    """Start a stream that incrementally updates the daily acquisitions table.

    An assignment may arrive before its install, so the table also stores user-days for which
    ``installed`` is not set.
    """
    schema = {**DAILY_SCHEMAS[ACQUISITIONS], "installed": "boolean"}
    aggs = [
        *[F.max(name).alias(name) for name in ("installed", *VARIANT_KEYS)],
        *[F.min(name).alias(name) for name in ATTRIBUTES],
    ]
    table = _create_daily_table(user_events, f"{root}/{ACQUISITIONS}", schema, aggs)

    def roll_up(events: DataFrame) -> dict[MergeTable, DataFrame]:
        user_days_df = user_days(events, ATTRIBUTES, [_last_arrival_agg()])
        return {table: user_days_df.withColumnRenamed(DAY, ACQUISITION_DATE)}

    state = _DailyState(table, installs_among, lateness_days, handover)
    return state.stream(user_events, roll_up, root, every)


def stream_daily_ad_revenue(
    ad_events: DataFrame,
    root: str,
    lateness_days: int = LATENESS_DAYS,
    every: str | None = None,
    handover: DailySink | None = None,
) -> StreamJob:
    """Start a stream that incrementally updates the daily ad revenue table."""
    table = _create_daily_table(
        ad_events, f"{root}/{AD}", DAILY_SCHEMAS[AD], ad_merge_aggregates()
    )

    def roll_up(events: DataFrame) -> dict[MergeTable, DataFrame]:
        return {table: daily_ad_revenue(events, [_last_arrival_agg()])}

    state = _DailyState(table, lambda df: df, lateness_days, handover)
    return state.stream(ad_events, roll_up, root, every)


def stream_daily_iap_revenue(
    currency_events: DataFrame,
    root: str,
    lateness_days: int = LATENESS_DAYS,
    every: str | None = None,
    handover: DailySink | None = None,
    purchases_per_day: int = PURCHASES_PER_DAY,
) -> StreamJob:
    """Start a stream that deduplicates purchases and totals count and spend per user and day."""
    table = _create_daily_table(
        currency_events,
        f"{root}/{IAP}",
        DAILY_SPEND_SCHEMA,
        _sum_aggs(DAILY_SPEND_SCHEMA),
    )
    seen = SeenPurchases(table.store, purchases_per_day)

    def roll_up(events: DataFrame) -> dict[MergeTable, DataFrame]:
        new_purchases, filters = seen.admit(
            checkpoint(events.groupBy(*PURCHASE_DEDUP_KEYS).agg(_last_arrival_agg()))
        )
        increments = new_purchases.selectExpr(
            "*", "1L AS purchases", "price_usd AS total_usd_revenue"
        )
        return {table: table.fold(increments), seen.filters: filters}

    state = _DailyState(table, lambda df: df, lateness_days, handover)
    return state.stream(filter_priced_events(currency_events), roll_up, root, every)


def stream_day_zero_revenue(
    user_events: DataFrame,
    currency_events: DataFrame,
    root: str,
    lateness_days: int = LATENESS_DAYS,
    every: str | None = None,
    purchases_per_day: int = PURCHASES_PER_DAY,
) -> StreamJob:
    """Match installs with purchases by user and day, regardless of arrival order.

    The two streams are unioned and aggregated to one row per user and day. A stream-stream join
    would instead hold all purchases of a high-volume user in one task.
    """
    table = _create_daily_table(
        user_events, f"{root}/day_zero", DAY_ZERO_SCHEMA, _sum_aggs(DAY_ZERO_SCHEMA)
    )
    seen = SeenPurchases(table.store, purchases_per_day)

    def roll_up(events: DataFrame) -> dict[MergeTable, DataFrame]:
        deduplicated = checkpoint(
            events.groupBy(*PURCHASE_DEDUP_KEYS).agg(_last_arrival_agg())
        )
        new_purchases, filters = seen.admit(
            deduplicated.filter(all_not_null("price_usd"))
        )
        increments = [
            deduplicated.filter("price_usd IS NULL").selectExpr("*", "1L AS installs"),
            new_purchases.selectExpr(
                "*", "1L AS purchases", "price_usd AS iap_revenue"
            ),
        ]
        return {table: table.fold(union_all(increments)), seen.filters: filters}

    def select_paying_installs(df: DataFrame) -> DataFrame:
        matched = df.filter("installs > 0 AND purchases > 0")
        return matched.drop("installs").withColumnRenamed(DAY, ACQUISITION_DATE)

    installs = user_events.filter(is_install()).select(DAY, USER, RECEIVED_AT)
    all_events = union_all([installs, filter_priced_events(currency_events)]).filter(
        all_not_null(USER)
    )
    return _DailyState(table, select_paying_installs, lateness_days).stream(
        all_events, roll_up, root, every
    )


# The stream function for each daily table. Each job's ``read`` also accepts a list of days.
DAILY_STREAMS = {
    ACQUISITIONS: stream_daily_acquisitions,
    AD: stream_daily_ad_revenue,
    IAP: stream_daily_iap_revenue,
}


def latest_arrival(df: DataFrame) -> datetime | None:
    """Return the latest arrival time in rows of a stream's table, or None if there are no rows."""
    seconds = df.agg(unix_seconds(F.max(RECEIVED_AT))).first()[0]
    return None if seconds is None else datetime.fromtimestamp(seconds, UTC)


def last_closed_day(now: datetime, lateness_days: int) -> date:
    """Return the latest day whose allowed lateness has expired as of ``now``."""
    return now.date() - timedelta(lateness_days + 1)


def feed_store(
    store: Store,
    events: Events,
    start: Day,
    lateness_days: int = LATENESS_DAYS,
    every: str | None = None,
) -> dict[str, StreamJob]:
    """Load a store's daily tables from streams instead of batch loads, from ``start`` onward.

    A day is loaded when it closes, so cohorts never include an incomplete day. Each job's
    ``read`` returns the open days as well.
    """

    def start_job(dataset: str) -> StreamJob:
        sink = DailySink(store.daily[dataset], parse_day(start))
        root = f"{store.root}/streams/{dataset}"
        return DAILY_STREAMS[dataset](events[dataset], root, lateness_days, every, sink)

    return {dataset: start_job(dataset) for dataset in events}


@dataclass(frozen=True)
class _DailyState:
    """A table of partial aggregates by day, with the transform (``shown``) applied on read."""

    table: MergeTable
    shown: Callable[[DataFrame], DataFrame]
    lateness_days: int
    handover: DailySink | None = None

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        return self.shown(self.table.read(days).drop(RECEIVED_AT))

    def stream(
        self, events: DataFrame, roll_up: RollupFn, root: str, every: str | None
    ) -> StreamJob:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table.store.has_merged(batch_id):
                self.table.store.merge(batch_id, roll_up(batch_df))
            self._close_days(batch_id)

        is_on_time = col(RECEIVED_AT) < utc_midnight(
            date_add(DAY, self.lateness_days + 1)
        )
        query = start_stream(events.filter(is_on_time), process_batch, root, every)
        return StreamJob(query, self.read, self.table)

    def _close_days(self, batch_id: int) -> None:
        """Compact the days closed as of the batch's latest arrival and write them to any sink."""
        batches_by_day = self.table.batches()
        changed_days = [
            day for day, batch_ids in batches_by_day.items() if batch_id in batch_ids
        ]
        uncompacted_days = [
            day for day, batch_ids in batches_by_day.items() if len(batch_ids) > 1
        ]
        if not changed_days or not (uncompacted_days or self.handover):
            return
        now = latest_arrival(self.table.written_by(batch_id))
        closed_through = last_closed_day(now, self.lateness_days)
        self.table.settle(day for day in uncompacted_days if day <= closed_through)
        if self.handover and (days := self.handover.due(closed_through, changed_days)):
            self.handover.table.write(self.read(days), dict.fromkeys(days, now))


def _last_arrival_agg() -> Column:
    return F.max(RECEIVED_AT).alias(RECEIVED_AT)


def _sum_aggs(schema: Schema) -> list[Column]:
    return [F.sum(name).alias(name) for name in schema if name not in USER_DAY]


def _create_daily_table(
    events: DataFrame, path: str, schema: Schema, aggs: Sequence[Column]
) -> MergeTable:
    """Create a table keyed by its first column and the user, tracking each row's latest arrival."""
    day_col = next(iter(schema))
    store = MergeStore(events.sparkSession, path)
    merge_fn = make_merge_fn([USER, day_col], [*aggs, _last_arrival_agg()])
    return MergeTable(
        store, "days", {**schema, RECEIVED_AT: "timestamp"}, merge_fn, day_col
    )
