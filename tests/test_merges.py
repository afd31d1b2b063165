"""Tests that incremental merges apply each batch exactly once, at a cost bounded by batch size."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error

from liftledger.operators import bloom
from liftledger.plans.user_totals import UserTotals
from liftledger.sources.merge_table import MergeStore, MergeTable, make_merge_fn
from liftledger.sources.schemas import EVENT_TABLES, INPUT_SCHEMAS, PURCHASES
from liftledger.sources.seen_purchases import SeenPurchases
from liftledger.sources.tables import local_frame, read_table, stream_table
from liftledger.streaming import cohorts, daily
from tests.builders import (
    ARROW_TYPES,
    Stopped,
    ad,
    bytes_written,
    day,
    snapshot_mtimes,
    install,
    purchase,
    stopping_at_commit,
    unreadable,
)
from tests.comparing import assert_rows_equal

COUNTS_SCHEMA = {"day": "date", "key": "string", "n": "bigint"}


def open_counts_table(spark, path, partition_by=None, name="counts"):
    merge_fn = make_merge_fn(["day", "key"], [F.sum("n").alias("n")])
    return MergeTable(
        MergeStore(spark, str(path)), name, COUNTS_SCHEMA, merge_fn, partition_by
    )


def add(table, batch_id, rows):
    table.store.merge(
        batch_id, {table: local_frame(table.store.spark, rows, COUNTS_SCHEMA)}
    )


@pytest.mark.parametrize("split_by", ["day", None])
def test_batch_is_merged_exactly_once_despite_crashes_and_replays(
    spark, tmp_path, split_by
):
    first = [(day(1), "a", 1), (day(2), None, 1)]
    second = [(day(2), None, 5), (day(3), "a", 7)]
    counts = open_counts_table(spark, tmp_path, split_by)
    add(counts, 0, first)
    with pytest.raises(Stopped), stopping_at_commit("_batches"):
        add(open_counts_table(spark, tmp_path, split_by), 1, second)
    assert_rows_equal(counts.read(), first)
    for batch_id, rows in ((1, second), (1, second), (0, second), (2, [])):
        add(open_counts_table(spark, tmp_path, split_by), batch_id, rows)
    assert_rows_equal(
        counts.read(), [(day(1), "a", 1), (day(2), None, 6), (day(3), "a", 7)]
    )
    assert len(counts.store.superseded()) == 1


def test_batch_commit_is_atomic_across_tables(spark, tmp_path):
    counts = open_counts_table(spark, tmp_path)
    latest = MergeTable(counts.store, "latest", COUNTS_SCHEMA)
    batch_df = local_frame(spark, [(day(1), "a", 1)], COUNTS_SCHEMA)
    for batch_id in (0, 1):
        counts.store.merge(batch_id, {counts: batch_df}, {latest: batch_df})
    with pytest.raises(Exception, match="made-up fault"):
        failing_df = batch_df.withColumn(
            "n", raise_error("made-up fault").cast("bigint")
        )
        counts.store.merge(2, {counts: batch_df}, {latest: failing_df})
    assert_rows_equal(counts.read(), [(day(1), "a", 2)])
    assert_rows_equal(latest.read(), [(day(1), "a", 1)])


def test_compaction_merges_and_deletes_small_parts_but_skips_large_part(
    spark, tmp_path
):
    add(
        open_counts_table(spark, tmp_path),
        0,
        [(day(1), str(n), 1) for n in range(20_000)],
    )
    add(open_counts_table(spark, tmp_path), 1, [(day(1), "0", 1)])
    prior_run_mtimes = snapshot_mtimes(tmp_path)
    counts = open_counts_table(spark, tmp_path)
    for batch_id in range(2, 20):
        snapshot = counts.read().filter("key = '0'")
        add(counts, batch_id, [(day(1), "0", 1)])
        assert snapshot.first().n == batch_id
        assert len(counts.store.parts(counts)[""]) <= 5
    assert len(list(tmp_path.glob("counts/*"))) <= 9
    assert prior_run_mtimes.items() <= snapshot_mtimes(tmp_path).items()
    assert any("part=1_" in folder for folder in counts.store.superseded())
    assert_rows_equal(
        counts.read().selectExpr("count(*)", "sum(n)"), [(20_000, 20_019)]
    )


@pytest.mark.usefixtures("always_filtering")
@pytest.mark.parametrize(("keys", "most_let_through"), [(3200, 0.003), (200_000, 1)])
def test_bloom_filter_keeps_all_keys_with_bounded_false_positives(
    spark, monkeypatch, keys, most_let_through
):
    monkeypatch.setattr(bloom, "RUNTIME_BLOCKS", 100)
    df = spark.range(300_000).selectExpr("id", "nullif(string(id), '7') AS name")
    assert bloom.build_bloom_filter(df, ["name"], 100).count() == 100
    matched_df = bloom.bloom_semi_join(df, df.filter(col("id") < keys), ["name"])
    assert (
        matched_df.columns == df.columns
        and matched_df.filter(col("id") < keys).count() == keys
    )
    assert matched_df.count() - keys <= most_let_through * (300_000 - keys)


def run_dedup_batch(spark, path, batch_id, rows, per_day=1000):
    """Deduplicate one batch after a simulated job restart and return the new purchases."""
    store = MergeStore(spark, str(path))
    seen = SeenPurchases(store, per_day)
    new_purchases, filters = seen.admit(local_frame(spark, rows, PURCHASES))
    store.merge(batch_id, {seen.filters: filters})
    return new_purchases


@pytest.mark.parametrize("per_day", [1000, 1], ids=["roomy filter", "overfull filter"])
def test_deduplicates_purchases_across_batches_without_rewriting_files(
    spark, tmp_path, per_day
):
    edge_cases = [(day(2), None, None, None, 0.0), (day(2), "", None, None, 0.0)]
    purchases = edge_cases + [
        (day(1 + n % 2), f"u{n}", "gems", n, 0.99) for n in range(1198)
    ]
    for batch_id in range(5):
        mtimes_before = snapshot_mtimes(tmp_path / "seen")
        seen = purchases[: 240 * batch_id]
        new = purchases[240 * batch_id : 240 * (batch_id + 1)]
        assert_rows_equal(
            run_dedup_batch(spark, tmp_path, batch_id, new + seen[::50], per_day), new
        )
        assert mtimes_before.items() < snapshot_mtimes(tmp_path / "seen").items()
    with pytest.raises(ValueError, match="sized for another"):
        run_dedup_batch(spark, tmp_path, 5, [], per_day=5000)


def test_purchases_from_aborted_batch_are_not_marked_as_seen(spark, tmp_path):
    purchases = [(day(1), f"u{n}", "gems", n, 0.99) for n in range(600)]
    run_dedup_batch(spark, tmp_path, 0, purchases[2:], per_day=1)
    with pytest.raises(Stopped), stopping_at_commit("_batches"):
        run_dedup_batch(spark, tmp_path, 1, purchases[:1], per_day=1)
    run_dedup_batch(spark, tmp_path, 2, purchases[1:], per_day=1)
    assert_rows_equal(
        run_dedup_batch(spark, tmp_path, 3, purchases, per_day=1), purchases[:1]
    )


def test_bloom_filter_avoids_reading_stored_purchases(spark, tmp_path):
    purchases = [(day(1), f"u{n}", "gems", n, 0.99) for n in range(12)]
    run_dedup_batch(spark, tmp_path, 0, purchases[:4], per_day=10**6)
    with unreadable(tmp_path.glob("seen/**/*.parquet")):
        assert_rows_equal(
            run_dedup_batch(spark, tmp_path, 1, purchases[4:8], per_day=10**6),
            purchases[4:8],
        )
        assert_rows_equal(
            run_dedup_batch(spark, tmp_path, 2, purchases[6:], per_day=10**6),
            purchases[8:],
        )


def deliver(folder: Path, name: str, users: np.ndarray, hours: int) -> None:
    """Write one install, ad and purchase event per user to Parquet, all on the same day."""
    templates = (
        install(1, "", 1),
        ad(1, "", 0.5),
        purchase(1, "", 0.99, second=hours * 3600),
    )
    for table, template in zip(EVENT_TABLES.values(), templates):
        template["received_at"] += timedelta(hours=hours)
        columns = {
            column: pa.repeat(
                pa.scalar(template.get(column), ARROW_TYPES[data_type]), len(users)
            )
            for column, data_type in INPUT_SCHEMAS[table].items()
        }
        columns["user_pseudo_id"] = pa.array(users).cast("string")
        if "experiment_group" in columns:
            columns["experiment_group"] = pa.array(users % 2 + hours)
        (folder / table).mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(columns), folder / table / f"{name}.parquet")


def merge_user_totals(spark, folder, name):
    tables = [
        read_table(spark, f"{folder}/{t}/{name}.parquet", t)
        for t in EVENT_TABLES.values()
    ]
    UserTotals(spark, f"{folder}/job").catch_up(*tables[1:])


def make_stream_runner(start_stream):
    def run(spark, folder, _):
        events = {
            name: stream_table(spark, f"{folder}/{t}", t)
            for name, t in EVENT_TABLES.items()
        }
        installs = spark.read.parquet(f"{folder}/user_events/all.parquet")
        members = installs.withColumnRenamed("event_date", "acquisition_date")
        start_stream(events, members, f"{folder}/job").query.awaitTermination()

    return run


JOBS = {
    "acquisitions": make_stream_runner(
        lambda e, _, path: daily.stream_daily_acquisitions(e["acquisitions"], path)
    ),
    "ad": make_stream_runner(
        lambda e, _, path: daily.stream_daily_ad_revenue(e["ad"], path)
    ),
    "iap": make_stream_runner(
        lambda e, _, path: daily.stream_daily_iap_revenue(e["iap"], path)
    ),
    "day_zero": make_stream_runner(
        lambda e, _, path: daily.stream_day_zero_revenue(
            e["acquisitions"], e["iap"], path
        )
    ),
    "arm_sizes": make_stream_runner(
        lambda e, _, path: cohorts.stream_srm_monitor(e["acquisitions"], path)
    ),
    "member_revenue": make_stream_runner(
        lambda e, members, path: cohorts.stream_member_revenue(e["ad"], members, path)
    ),
    "cohort_totals": make_stream_runner(
        lambda e, _, path: cohorts.stream_cohort_totals(e, path)
    ),
    "user_totals": merge_user_totals,
}


def measure_batch_write_bytes(spark, folder: Path, job: str, users: int) -> int:
    """Return the bytes written when merging 1,000 random users into a table of size ``users``."""
    deliver(folder, "all", np.arange(users), hours=0)
    JOBS[job](spark, folder, "all")
    mtimes_before = snapshot_mtimes(folder / "job")
    deliver(
        folder,
        "some",
        np.random.default_rng(0).choice(users, 1000, replace=False),
        hours=1,
    )
    JOBS[job](spark, folder, "some")
    return bytes_written(folder / "job", mtimes_before)


@pytest.mark.parametrize("job", JOBS)
def test_bytes_written_per_batch_do_not_scale_with_table_size(spark, tmp_path, job):
    small, large = (
        measure_batch_write_bytes(spark, tmp_path / str(n), job, n)
        for n in (10_000, 100_000)
    )
    assert 0 < large < 1.3 * small
