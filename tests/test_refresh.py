"""Tests for store refresh jobs: incremental writes, idempotency and failure recovery."""

from pathlib import Path

import pandas as pd
import pytest

from liftledger.plans.cohort_jobs import (
    enrich_cohorts,
    generate_cohorts,
    repair_cohorts,
)
from liftledger.plans.daily_loads import load_daily, load_days, reload_late_days
from liftledger.plans.refresh import load_revenue, refresh_enrollment, refresh_tables
from liftledger.plans.user_totals import UserTotals
from liftledger.session import session_setting
from liftledger.sources.store import CohortTable, Store
from tests.builders import (
    Stopped,
    ad,
    day,
    event_tables,
    snapshot_mtimes,
    install,
    utc_timestamp,
    purchase,
    stopping_at_commit,
    table,
    visit,
)
from tests.comparing import assert_rows_equal

EXPECTED_TOTALS = [
    (1, day(1), "ann", 0, 4, 9.0, 0.0, 9.0),
    (1, day(1), "bob", 1, 4, 0.0, 5.0, 5.0),
    (1, day(2), "ann", 1, 3, 8.0, 0.0, 8.0),
    (2, day(2), "cy", 0, -1, 0.0, 0.0, 0.0),
]
LEDGER = [
    (1, day(1), "ann", 0, 0, 1.0, 0.0),
    (1, day(1), "ann", 3, 0, 8.0, 0.0),
    (1, day(2), "ann", 2, 1, 8.0, 0.0),
    (1, day(1), "bob", 2, 1, 0.0, 5.0),
]


@pytest.fixture(params=[None, 3], ids=["plain", "bucketed"])
def store(spark, tmp_path, request):
    return Store(spark, str(tmp_path / "the store"), buckets=request.param)


@pytest.fixture
def events(spark):
    """Experiment 1 ends on day 5 with a user who has no arm; experiment 2 has a single arm."""
    members = [
        install(1, "ann", 1, 0),
        install(1, "bob", 1, 1),
        install(2, "ann", 1, 1),
    ]
    return event_tables(
        spark,
        [*members, install(2, "cy", 2, 0), install(5, "dee", 1)],
        [ad(1, "ann", 1.0), ad(4, "ann", 8.0), ad(6, "ann", 64.0), ad(2, "cy", 2.0)],
        [purchase(3, "bob", 5.0), purchase(3, "bob", 5.0, second=20)],
    )


def test_load_records_empty_days_and_rerun_is_noop(store, events):
    assert load_daily(store, "ad", events["ad"], day(2), day(4)) == [
        day(2),
        day(3),
        day(4),
    ]
    mtimes = snapshot_mtimes(store.root)
    assert load_daily(store, "ad", events["ad"], day(3)) == []
    assert snapshot_mtimes(store.root) == mtimes
    assert load_daily(store, "ad", events["ad"], day(1), day(5)) == [day(1), day(5)]
    assert mtimes.items() <= snapshot_mtimes(store.root).items()
    assert_rows_equal(
        store.daily["ad"].read(day(2)).select("revenue_sum"), [(2.0,), (8.0,)]
    )


def test_overwrite_clears_partition_with_no_source_rows(store, events):
    load_daily(store, "ad", events["ad"], day(1), day(2))
    corrected = events["ad"].where("user_pseudo_id != 'cy'")
    load_daily(store, "ad", corrected, day(1), day(2), overwrite=True)
    assert_rows_equal(
        store.daily["ad"].read().select("event_date", "revenue_sum"), [(day(1), 1.0)]
    )
    assert sorted(store.daily["ad"].loaded_days()) == [day(1), day(2)]


def test_daily_partition_is_sorted_by_spend_descending(spark, tmp_path):
    rows = [purchase(1 + n % 2, f"u{n}", float(n * 37 % 101)) for n in range(100)]
    store = Store(spark, str(tmp_path), fmt="csv")
    load_daily(store, "iap", table(spark, "currency_events", rows), day(1), day(2))
    part_files = sorted(
        Path(store.daily["iap"].path).glob(f"event_date={day(1)}/*.csv")
    )
    spend = pd.concat(map(pd.read_csv, part_files)).total_usd_revenue
    assert len(spend) == 50 and spend.is_monotonic_decreasing
    assert store.daily["iap"].read().count() == 100


def test_reloads_only_days_with_late_events_and_is_idempotent(spark, store):
    on_time_events = [ad(1, "ann", 1.0), ad(2, "ann", 2.0)]
    late_events = [
        ad(day_number, "ann", 4.0, received_at=utc_timestamp(day(9)))
        for day_number in (2, 3)
    ]
    load_times = {day(1): utc_timestamp(day(2)), day(2): utc_timestamp(day(3))}
    load_days(store, "ad", table(spark, "ad_events", on_time_events), load_times)
    all_events = table(spark, "ad_events", on_time_events + late_events)
    with pytest.raises(Stopped), stopping_at_commit("daily/ad", recorded=True):
        reload_late_days(store, "ad", all_events)
    assert list(store.daily["ad"].loaded_days()) == [day(1)]
    assert reload_late_days(store, "ad", all_events) == [day(2)]
    assert reload_late_days(store, "ad", all_events) == []
    assert_rows_equal(store.daily["ad"].read().select("revenue_sum"), [(1.0,), (6.0,)])


def test_rejects_invalid_dates_before_writing(store, events):
    for dates in [("2024-13-01",), (day(2), day(1)), (day(2), day(3), day(4))]:
        with pytest.raises(ValueError):
            refresh_tables(store, events, *dates)
    with pytest.raises(FileNotFoundError):
        generate_cohorts(store, day(1), day(5))
    assert not Path(store.root).exists()


def test_refresh_recovers_from_failure_at_each_stage(spark, store, events, caplog):
    def fail_refresh_at(stage):
        with pytest.raises(Stopped), stopping_at_commit(stage):
            reopened_store = Store(spark, store.root, buckets=store.buckets)
            refresh_tables(reopened_store, events, day(1), day(6))

    fail_refresh_at("daily/acquisitions")
    assert (
        store.daily["acquisitions"].read().isEmpty()
        and not Path(store.srm_path).exists()
    )
    fail_refresh_at("daily/iap")
    assert store.daily["iap"].read().isEmpty() and not store.cohorts.states()
    fail_refresh_at("cohorts/_progress")
    assert store.cohorts.read().isEmpty()
    generate_cohorts(store, day(1), day(6))
    fail_refresh_at("cohorts/_progress")
    assert_rows_equal(
        store.cohorts.read(), [(*row[:4], -1, 0.0, 0.0, 0.0) for row in EXPECTED_TOTALS]
    )
    assert store.cohorts.read_ledger().isEmpty()

    refresh_tables(store, events, day(1), day(6))
    assert_rows_equal(store.cohorts.read(), EXPECTED_TOTALS)
    assert_rows_equal(store.cohorts.read_ledger().drop("run_number"), LEDGER)
    assert "Experiment 2 has no sample-ratio row" in caplog.text


def test_late_enrollment_extends_existing_cohorts_incrementally(store, events):
    refresh_tables(store, events, day(1), day(3))
    assert sorted(state.last_day for state in store.cohorts.states()) == [-1, 0, 1]
    initial_mtimes = snapshot_mtimes(store.cohorts.ledger_path)
    refresh_tables(store, events, day(4), day(6), history_start=day(1))
    assert initial_mtimes.items() <= snapshot_mtimes(store.cohorts.ledger_path).items()
    assert_rows_equal(store.cohorts.read(), EXPECTED_TOTALS)
    assert_rows_equal(
        store.cohorts.read_ledger(), [(*row, 2 if row[3] else 1) for row in LEDGER]
    )

    final_mtimes = snapshot_mtimes(store.root)
    assert (
        generate_cohorts(store, day(1), day(6))
        == enrich_cohorts(store, day(1), day(6))
        == []
    )
    assert snapshot_mtimes(store.root) == final_mtimes


def test_missing_day_blocks_cohorts_until_loaded(store, events):
    refresh_enrollment(store, events["acquisitions"], day(1), day(5))
    load_revenue(store, events, day(1), day(2))
    load_revenue(store, events, day(4), day(5))
    load_daily(store, "ad", events["ad"], day(3))
    generate_cohorts(store, day(1), day(5))
    assert [state.last_day for state in enrich_cohorts(store, day(1))] == [1]
    load_daily(store, "iap", events["iap"], day(3))
    enrich_cohorts(store, day(1), day(5))
    assert_rows_equal(store.cohorts.read(), EXPECTED_TOTALS)


def test_repair_rewrites_only_affected_partitions_even_after_failure(
    spark, store, events
):
    refresh_tables(store, events, day(1), day(6))
    initial_mtimes = snapshot_mtimes(store.cohorts.path)
    corrected = table(spark, "ad_events", [ad(1, "ann", 10.0)])
    load_daily(store, "ad", corrected, day(1), overwrite=True)
    with pytest.raises(Stopped), stopping_at_commit("cohorts/_progress"):
        repair_cohorts(store)
    assert_rows_equal(store.cohorts.read(), EXPECTED_TOTALS)

    assert repair_cohorts(Store(spark, store.root)) == [(1, day(1))]
    assert_rows_equal(
        store.cohorts.read(),
        [(1, day(1), "ann", 0, 4, 18.0, 0.0, 18.0), *EXPECTED_TOTALS[1:]],
    )
    expected_ledger = [(1, day(1), "ann", 0, 0, 10.0, 0.0), *LEDGER[1:]]
    assert_rows_equal(store.cohorts.read_ledger().drop("run_number"), expected_ledger)
    written_paths = {
        path
        for path, _ in snapshot_mtimes(store.cohorts.path).items()
        - initial_mtimes.items()
    }
    assert {path.parent.name for path in written_paths} == {
        "_progress",
        f"acquisition_date={day(1)}",
    }

    final_mtimes = snapshot_mtimes(store.root)
    assert repair_cohorts(store) == [] and snapshot_mtimes(store.root) == final_mtimes


def test_reloaded_acquisitions_remove_add_and_shorten_cohorts(
    spark, store, events, tmp_path
):
    refresh_tables(store, events, day(1), day(6))
    reassignments = table(
        spark, "user_events", [visit(2, "ann", 2), visit(5, "dee", 3, 0)]
    )
    updated_events = {
        **events,
        "acquisitions": events["acquisitions"].union(reassignments),
    }
    load_daily(
        store,
        "acquisitions",
        updated_events["acquisitions"],
        day(2),
        day(5),
        overwrite=True,
    )
    fresh_store = Store(spark, str(tmp_path / "afresh"))
    for target in (store, fresh_store):
        refresh_tables(target, updated_events, day(1), day(6))
    assert_rows_equal(store.cohorts.read(), fresh_store.cohorts.read())
    assert_rows_equal(
        *(
            target.cohorts.read_ledger().drop("run_number")
            for target in (store, fresh_store)
        )
    )
    assert [state[:3] for state in store.cohorts.states()] == [
        (1, day(1), 0),
        (2, day(2), 0),
        (3, day(5), -1),
    ]


def test_delayed_enrollment_logs_warning(spark, store, caplog):
    users = [install(1, f"u{n}", 3, n % 2) for n in range(199)] + [
        install(8, "late", 3, 1)
    ]
    refresh_enrollment(store, table(spark, "user_events", users), day(1), day(8))
    assert "Experiment 3 got users up to 7 days after" in caplog.text
    (part_file,) = Path(store.srm_path).glob("*.csv")
    assert part_file.read_text().splitlines()[1] == (
        '3,"0, 1","100, 100",1.0,OK,2024-01-01,2024-01-01,2024-01-08,YES,7'
    )


def test_ledger_compaction_preserves_rows_and_allows_further_refreshes(store, events):
    refresh_enrollment(store, events["acquisitions"], day(1), day(5))
    for end_day in (2, 3):
        refresh_tables(store, events, day(1), day(end_day))
    load_daily(store, "ad", events["ad"], day(1), overwrite=True)
    repair_cohorts(store)
    assert (
        len(store.cohorts.compact_ledger()) == 3
        and store.cohorts.compact_ledger() == []
    )
    refresh_tables(store, events, day(4), day(6))
    assert_rows_equal(store.cohorts.read_ledger().drop("run_number"), LEDGER)
    assert_rows_equal(store.cohorts.read(), EXPECTED_TOTALS)


def test_bucketed_store_daily_join_avoids_shuffle(spark, events, tmp_path, monkeypatch):
    plans, original_extend = [], CohortTable.extend

    def spy_extend(cohorts, ledger, compute_totals, *args):
        for df in (ledger, compute_totals(ledger.limit(0))):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_extend(cohorts, ledger, compute_totals, *args)

    refresh_tables(Store(spark, str(tmp_path), buckets=4), events, day(1))
    for catalog_table in spark.catalog.listTables(pattern="liftledger_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    monkeypatch.setattr(CohortTable, "extend", spy_extend)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        refresh_tables(
            reopened_store := Store(spark, str(tmp_path)), events, day(2), day(6)
        )
    assert_rows_equal(reopened_store.cohorts.read(), EXPECTED_TOTALS)
    assert len(plans) == 2
    for plan in plans:
        assert "SortMergeJoin" in plan and "Exchange hashpartitioning" not in plan, plan
    with pytest.raises(ValueError, match="has 4 buckets"):
        Store(spark, str(tmp_path), buckets=8)


def test_user_totals_deduplicate_purchases_across_batches_and_retries(spark, tmp_path):
    totals = UserTotals(spark, str(tmp_path))

    def merge_batch(batch_id, ads, purchases):
        events = event_tables(spark, ads=ads, purchases=purchases)
        totals.merge(batch_id, events["ad"], events["iap"])

    merge_batch(
        1, [ad(2, "ann", 1.0, max_world=2, max_level=1)], [purchase(2, "ann", 5.0)]
    )
    ads = [ad(1, "ann", 2.0, max_world=1, max_level=9)]
    purchases = [purchase(2, "ann", 5.0, second=9), purchase(3, "bob", 7.0)]
    with pytest.raises(Stopped), stopping_at_commit("user_totals/_batches"):
        merge_batch(2, ads, purchases)
    assert_rows_equal(totals.table.read(), [("ann", day(2), day(2), 1, 1.0, 5.0, 2, 1)])
    for _ in range(2):
        merge_batch(2, ads, purchases)
    assert_rows_equal(
        totals.table.read(),
        [
            ("ann", day(1), day(2), 1, 3.0, 5.0, 2, 1),
            ("bob", day(3), day(3), 1, 0.0, 7.0, None, None),
        ],
    )


def test_user_totals_catch_up_from_mid_month(spark, tmp_path):
    ads = [ad(day_number, "ann", float(day_number)) for day_number in (1, 2, 40)]
    for received_count in (1, 3, 3):
        events = event_tables(spark, ads=ads[:received_count])
        totals = UserTotals(spark, str(tmp_path))
        totals.catch_up(events["ad"], events["iap"])
    assert_rows_equal(
        totals.table.read().select("last_date", "total_ad_revenue"), [(day(40), 43.0)]
    )
