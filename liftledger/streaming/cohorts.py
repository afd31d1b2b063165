"""Compute arm sizes and member revenue from event streams without dropping late data.

There is no watermark, so state is unbounded. It is stored in tables rather than executor memory,
and each micro-batch appends only its changes. A Bloom filter prunes stored rows to the batch's users
at scan time, which avoids shuffling the full state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    datediff,
    expr,
    greatest,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from liftledger.columns import (
    ACQUISITION_DATE,
    ACQUISITIONS,
    AD,
    AGE_DAY,
    ARM,
    COHORT_KEYS,
    DAY,
    EXPERIMENT,
    IAP,
    MEMBER_KEYS,
    USER,
    VARIANT_KEYS,
)
from liftledger.functions.dates import date_range, on_days
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.acquisitions import (
    affects_assignment,
    installs_among,
    is_install,
)
from liftledger.operators.bloom import bloom_semi_join
from liftledger.operators.cohorts import with_cohort_horizon, join_member_days
from liftledger.operators.coverage import Events
from liftledger.operators.enrollment import (
    experiment_end_dates,
    srm_planned_split,
    srm_test,
)
from liftledger.operators.revenue import (
    PURCHASE_DEDUP_KEYS,
    daily_ad_revenue,
    filter_priced_events,
)
from liftledger.scaling import checkpoint, distinct_values, union_all, written_copy
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.schemas import MEMBERS, REPORT_ROWS, USER_DAY
from liftledger.sources.seen_purchases import PURCHASES_PER_DAY, SeenPurchases
from liftledger.sources.tables import local_frame
from liftledger.streaming.jobs import StreamJob, start_stream

ASSIGNMENT = {"installed": "boolean", EXPERIMENT: "bigint", ARM: "bigint"}
ARM_SIZES = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    "users": "bigint",
    "p_value": "double",
    "srm_flag": "string",
}
MEMBER_ADS = {
    **MEMBERS,
    "total_ad_revenue": "double",
    "impressions": "bigint",
    "last_age_day": "int",
}
ARM_USERS = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    USER: "string",
    "acquisitions": "bigint",
}
ENROLLMENT = {
    EXPERIMENT: "bigint",
    ARM: "bigint",
    ACQUISITION_DATE: "date",
    "acquisitions": "bigint",
}
FACTS = {**USER_DAY, **ASSIGNMENT, "ad_revenue": "double", "iap_revenue": "double"}
# A member's rows are summed per ``since`` batch ID, and only the latest sum is used. This allows
# totals to be reset without the floating-point error that subtraction would leave.
MEMBER_TOTALS = {
    **MEMBERS,
    "since": "bigint",
    "departed": "boolean",
    "total_ad_revenue": "double",
    "total_iap_revenue": "double",
}

_AMOUNTS = ("ad_revenue", "iap_revenue")
_SPANS = {
    EXPERIMENT: "bigint",
    **dict.fromkeys(["first_seen", "old_end", "new_end", "first_joined"], "date"),
}


def stream_srm_monitor(
    user_events: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain distinct user counts per arm and sample ratio mismatch (SRM) results per experiment.

    A late event can reassign an acquisition to another arm. The user is removed from the old arm
    only when they have no acquisitions left in it.
    """
    store = MergeStore(user_events.sparkSession, f"{root}/arm_sizes")
    merge_fn = make_merge_fn([DAY, USER], _assignment_aggs())
    user_days = MergeTable(
        store, "user_days", {**USER_DAY, **ASSIGNMENT}, merge_fn, DAY
    )
    arm_users = MergeTable(store, "arm_users", ARM_USERS, _sum_signed_counts)
    arm_sizes = MergeTable(store, "verdicts", ARM_SIZES)

    def apply_batch(batch_df: DataFrame, batch: int) -> None:
        if store.has_merged(batch):
            return
        updates = checkpoint(merge_fn(batch_df))
        assigned = _acquisition_moves(user_days, updates).filter(all_not_null(ARM))
        deltas = checkpoint(_sum_signed_counts(assigned.select(*ARM_USERS)))
        stored = bloom_semi_join(arm_users.partials(), deltas, [USER])
        size_deltas = (
            union_all([stored.withColumn("before", col("acquisitions")), deltas])
            .groupBy(*VARIANT_KEYS, USER)
            .agg(
                expr(
                    "int(sum(acquisitions) > 0) - int(sum(nvl(before, 0)) > 0) AS users"
                )
            )
        )
        entries = union_all(
            [arm_sizes.read().select(*VARIANT_KEYS, "users"), size_deltas.drop(USER)]
        )
        counts = checkpoint(_sum_signed_counts(entries, "users"))
        srm_results = counts.join(srm_test(counts).drop("users"), EXPERIMENT)
        store.merge(
            batch, {user_days: updates, arm_users: deltas}, {arm_sizes: srm_results}
        )

    query = start_stream(
        _select_assignment_events(user_events), apply_batch, root, every
    )
    return StreamJob(query, arm_sizes.read, arm_sizes)


def stream_planned_split_monitor(
    user_events: DataFrame, splits: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Run ``stream_srm_monitor``, testing against each experiment's planned ``splits``.

    The splits are applied at read time, so correcting them does not require replaying events.
    """
    monitor = stream_srm_monitor(user_events, root, every)

    def read_srm_results() -> DataFrame:
        return srm_planned_split(monitor.read().select(*VARIANT_KEYS, "users"), splits)

    return StreamJob(monitor.query, read_srm_results, monitor.table)


def stream_member_revenue(
    ad_events: DataFrame, members: DataFrame, root: str, every: str | None = None
) -> StreamJob:
    """Maintain running ad revenue for a snapshot of cohort ``members`` taken at stream start."""
    store = MergeStore(ad_events.sparkSession, f"{root}/member_revenue")
    aggregates = [
        sum_or_zero("total_ad_revenue").alias("total_ad_revenue"),
        F.sum("impressions").alias("impressions"),
        F.max("last_age_day").alias("last_age_day"),
    ]
    table = MergeTable(
        store, "members", MEMBER_ADS, make_merge_fn(MEMBER_KEYS, aggregates)
    )
    member_snapshot = written_copy(members.select(*MEMBER_KEYS))

    def apply_batch(batch_df: DataFrame, batch: int) -> None:
        if store.has_merged(batch):
            return
        daily_df = daily_ad_revenue(batch_df).select(
            DAY, USER, "revenue_sum", "ad_impression_count"
        )
        daily_df = checkpoint(daily_df)
        revenue = join_member_days(
            bloom_semi_join(member_snapshot, daily_df, [USER]), daily_df
        ).selectExpr(
            *MEMBER_KEYS,
            "revenue_sum AS total_ad_revenue",
            "ad_impression_count AS impressions",
            f"{AGE_DAY} AS last_age_day",
        )
        store.merge(batch, {table: table.fold(revenue)})

    return StreamJob(
        start_stream(ad_events, apply_batch, root, every), table.read, table
    )


def stream_cohort_totals(
    events: Events,
    root: str,
    every: str | None = None,
    purchases_per_day: int = PURCHASES_PER_DAY,
) -> StreamJob:
    """Maintain cohort membership and revenue totals from all three event streams.

    User activity is partitioned by day. History is reread only to backfill new members or, when an
    experiment's end date advances, to add the newly covered days. A member's ``last_day`` is
    derived from the end date at read time, so advancing it does not rewrite existing rows.
    """
    store = MergeStore(events[ACQUISITIONS].sparkSession, f"{root}/cohort_totals")
    ad_sum, iap_sum = (F.sum(name).alias(name) for name in _AMOUNTS)
    merge_fn = make_merge_fn([DAY, USER], [*_assignment_aggs(), ad_sum, iap_sum])
    facts = MergeTable(store, "user_days", FACTS, merge_fn, DAY)
    enrollment = MergeTable(store, "enrollment", ENROLLMENT)
    totals = MergeTable(store, "members", MEMBER_TOTALS, _latest_totals)
    seen = SeenPurchases(store, purchases_per_day)

    def apply_batch(batch_df: DataFrame, batch: int) -> None:
        if store.has_merged(batch):
            return
        aggregated = checkpoint(
            batch_df.groupBy(*PURCHASE_DEDUP_KEYS).agg(*_assignment_aggs(), ad_sum)
        )
        purchases, filters = seen.admit(
            aggregated.filter(all_not_null("price_usd")).select(*PURCHASE_DEDUP_KEYS)
        )
        daily_iap = purchases.groupBy(DAY, USER).agg(
            F.sum("price_usd").alias("iap_revenue")
        )
        # Facts are only read as partial aggregates, so daily IAP revenue can stay in separate rows.
        updates = union_all(
            [aggregated.filter("price_usd IS NULL"), checkpoint(daily_iap)]
        ).select(*FACTS)
        deltas = checkpoint(_acquisition_moves(facts, updates))
        counts = enrollment.read()
        changes = _member_changes(
            totals,
            facts,
            updates,
            deltas,
            _collect_enrollment_windows(counts, deltas),
            batch,
        )
        store.merge(
            batch,
            {facts: updates, totals: changes, seen.filters: filters},
            {
                enrollment: _sum_signed_counts(
                    counts.unionByName(deltas.select(*ENROLLMENT))
                )
            },
        )

    def read_member_totals() -> DataFrame:
        members = totals.read().filter("NOT departed")
        return with_cohort_horizon(
            members, experiment_end_dates(enrollment.read())
        ).select(*REPORT_ROWS)

    all_events = union_all(
        [
            _select_assignment_events(events[ACQUISITIONS]),
            events[AD].select(DAY, USER, "ad_revenue").filter("ad_revenue != 0"),
            filter_priced_events(events[IAP]).select(*PURCHASE_DEDUP_KEYS),
        ]
    )
    query = start_stream(
        all_events.filter(all_not_null(DAY, USER)), apply_batch, root, every
    )
    return StreamJob(query, read_member_totals, totals)


def _select_assignment_events(user_events: DataFrame) -> DataFrame:
    assignment_events = user_events.filter(
        all_not_null(DAY, USER) & affects_assignment()
    )
    return assignment_events.select(
        DAY, USER, is_install().alias("installed"), *VARIANT_KEYS
    )


def _assignment_aggs() -> list[Column]:
    return [F.max(name).alias(name) for name in ASSIGNMENT]


def _sum_signed_counts(entries: DataFrame, count: str = "acquisitions") -> DataFrame:
    """Sum signed counts grouped by all other columns, dropping groups that net to zero."""
    sums = entries.groupBy(*entries.drop(count).columns).agg(F.sum(count).alias(count))
    return sums.filter(col(count) != 0)


def _acquisition_moves(days: MergeTable, news: DataFrame) -> DataFrame:
    """Compute ``acquisitions`` deltas: -1 for each retracted assignment and +1 for each new one.

    ``news`` holds the batch's updates, with at most one assignment per user and day. For days with
    no stored data, those rows are already complete and need no shuffle.
    """
    columns = [DAY, USER, *ASSIGNMENT]
    news = news.select(columns).filter(
        " OR ".join(f"{name} IS NOT NULL" for name in ASSIGNMENT)
    )
    stored_days = days.batches().keys()
    late_days = sorted(stored_days & distinct_values(news, DAY)) if stored_days else []
    one = lit(1).cast("bigint")
    deltas = news.filter(~on_days(DAY, late_days)).withColumn("acquisitions", one)
    if late_days:
        late_df = news.filter(on_days(DAY, late_days))
        stored = bloom_semi_join(
            days.partials(late_days).select(columns), late_df, [DAY, USER]
        )
        stored_aggs = [
            expr(f"max({name}) FILTER (WHERE stored) AS {name}") for name in ASSIGNMENT
        ]
        changed = (
            union_all([stored.withColumn("stored", lit(True)), late_df])
            .groupBy(DAY, USER)
            .agg(
                struct(stored_aggs).alias("was"),
                struct(_assignment_aggs()).alias("now"),
            )
            .filter(col("was") != col("now"))
        )
        delta_pair = array(
            col("was").withField("acquisitions", -one),
            col("now").withField("acquisitions", one),
        )
        deltas = deltas.unionByName(changed.select(DAY, USER, inline(delta_pair)))
    return installs_among(deltas).filter(all_not_null(EXPERIMENT))


def _latest_totals(rows: DataFrame) -> DataFrame:
    total_cols = [f"total_{name}" for name in _AMOUNTS]
    sums = (
        rows.repartition(USER)
        .groupBy(*MEMBER_KEYS, "since")
        .agg(
            F.max("departed").alias("departed"),
            *[sum_or_zero(n).alias(n) for n in total_cols],
        )
    )
    latest_aggs = [
        max_by(name, "since").alias(name) for name in ("departed", *total_cols)
    ]
    return sums.groupBy(*MEMBER_KEYS).agg(F.max("since").alias("since"), *latest_aggs)


def _collect_enrollment_windows(enrollment: DataFrame, moves: DataFrame) -> list[Row]:
    """Collect each experiment's enrollment window.

    Each row holds the start date, the end dates before and after applying the deltas in ``moves``,
    and the earliest acquisition date among new members.
    """
    entries = [
        enrollment.withColumn("stored", lit(True)),
        moves.withColumn("joined", all_not_null(ARM) & (col("acquisitions") > 0)),
    ]
    daily_enrollment = (
        union_all(entries)
        .groupBy(*COHORT_KEYS)
        .agg(
            *map(
                expr,
                ["max(stored) stored", "max(joined) joined", "sum(acquisitions) size"],
            )
        )
    )
    windows = daily_enrollment.groupBy(EXPERIMENT).agg(
        expr(f"min({ACQUISITION_DATE}) AS first_seen"),
        expr(f"max({ACQUISITION_DATE}) FILTER (WHERE stored) AS old_end"),
        expr(f"max({ACQUISITION_DATE}) FILTER (WHERE size > 0) AS new_end"),
        expr(f"min({ACQUISITION_DATE}) FILTER (WHERE joined) AS first_joined"),
    )
    return windows.filter(all_not_null("new_end")).collect()


def _days_to_recount(spans: Sequence[Row]) -> tuple[set[date], set[date]]:
    """Return the days to reprocess for changed end dates, and those needed only for new members."""
    reprocess_days, backfill_days = set(), set()
    for _, first_seen, old_end, new_end, first_joined in spans:
        if old_end and old_end < new_end:
            reprocess_days.update(date_range(old_end + timedelta(1), new_end))
        elif old_end and old_end > new_end:
            reprocess_days.update(date_range(first_seen, old_end))
        if first_joined:
            backfill_days.update(date_range(first_joined, new_end))
    return reprocess_days, backfill_days - reprocess_days


def _member_changes(
    totals: MergeTable,
    facts: MergeTable,
    news: DataFrame,
    moves: DataFrame,
    spans: Sequence[Row],
    batch: int,
) -> DataFrame:
    """Compute a batch's changes to ``totals``: added members, removed members and revenue deltas.

    If an experiment's end date moves earlier, affected members' totals are recomputed from scratch.
    """

    def select_revenue(days: DataFrame, is_new: bool = False) -> DataFrame:
        nonzero_df = days.select(DAY, USER, *_AMOUNTS).filter(
            "ad_revenue != 0 OR iap_revenue != 0"
        )
        return nonzero_df.withColumn("fresh", lit(is_new))

    batch_id = lit(batch).cast("bigint")
    membership_changes = moves.filter(all_not_null(ARM)).select(
        *MEMBER_KEYS, batch_id.alias("since"), expr("acquisitions < 0 AS departed")
    )
    new_members = membership_changes.filter("NOT departed")
    reprocess_days, backfill_days = _days_to_recount(spans)
    revenue = select_revenue(news, is_new=True).unionByName(
        select_revenue(facts.partials(reprocess_days))
    )
    history = bloom_semi_join(
        select_revenue(facts.partials(backfill_days)), new_members, [USER]
    )
    stored = totals.fold(bloom_semi_join(totals.partials(), revenue, [USER])).filter(
        "NOT departed"
    )
    windows = local_frame(totals.store.spark, spans, _SPANS, broadcast=True)
    # An experiment with no members left has no end date, but its removals must still be recorded.
    members = (
        stored.select(membership_changes.columns)
        .union(membership_changes)
        .join(windows, EXPERIMENT, "left")
        .withColumn(
            "last_day", datediff(greatest("old_end", "new_end"), ACQUISITION_DATE)
        )
    )

    is_shortened = expr("new_end < old_end")
    affects_totals = expr(f"fresh OR {DAY} > least(old_end, new_end)") | (
        col("since") == batch_id
    )
    is_included = expr(f"{DAY} <= new_end") & (affects_totals | is_shortened)
    is_removed = F.max("departed")

    def sum_revenue(name: str) -> Column:
        total = sum_or_zero(when(is_included, col(name)))
        return when(is_removed, 0.0).otherwise(total).alias(f"total_{name}")

    # The left join keeps membership changes without revenue, so its shuffle by user is the only one.
    return (
        join_member_days(members, revenue.unionByName(history), "left")
        .groupBy(*MEMBER_KEYS)
        .agg(
            F.max(when(is_shortened, batch_id).otherwise(col("since"))).alias("since"),
            is_removed.alias("departed"),
            bool_or(affects_totals).alias("changed"),
            *map(sum_revenue, _AMOUNTS),
        )
        .filter("changed")
        .drop("changed")
    )
