"""Streams that are cut into batches, stopped and restarted give the result of all their rows."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from liftledger.queries import streams, streams_sql
from liftledger.queries.inputs import Inputs
from liftledger.session import session_setting
from liftledger.sources.csv_folder import CsvFolder
from liftledger.sources.schemas import EVENT_TABLES
from liftledger.sources.tables import stream_table
from liftledger.streaming import cohorts, daily, revenue_files, scorecard
from tests.awkward_tables import make_edge_case_tables
from tests.builders import (
    ad,
    day,
    install,
    utc_timestamp,
    purchase,
    stopping_at_commit,
    unreadable,
    visit,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_rows_equal

NUM_BATCHES = 3


class StreamingSource:
    """Folders into which a test delivers rows, one file per table and delivery."""

    def __init__(self, spark, folder, data_dir):
        self.spark = spark
        self.folder = folder
        self.delivered = 0
        self.root = str(folder / "job")
        self.fixed = Inputs(spark, data_dir)

    def deliver(self, **tables):
        self.delivered += 1
        for name, rows in tables.items():
            hidden = self.folder / name / "_arriving.parquet"
            write_rows(hidden, name, rows)
            hidden.rename(hidden.with_stem(str(self.delivered)))

    def __getitem__(self, name):
        return stream_table(self.spark, str(self.folder / name), name)


@pytest.fixture
def feed(spark, tmp_path, awkward_dir):
    with session_setting(spark, "spark.sql.shuffle.partitions", "3"):
        yield StreamingSource(spark, tmp_path, awkward_dir)


def get_event_streams(feed):
    return {dataset: feed[name] for dataset, name in EVENT_TABLES.items()}


# Per result table: how its stream starts, and the SQL for its final rows.
STREAM_CASES = {
    "acquisitions": (
        lambda feed: daily.stream_daily_acquisitions(feed["user_events"], feed.root),
        streams_sql.STREAM_DAILY_ACQUISITIONS,
    ),
    "ad": (
        lambda feed: daily.stream_daily_ad_revenue(feed["ad_events"], feed.root),
        streams_sql.STREAM_DAILY_AD_REVENUE,
    ),
    "iap": (
        lambda feed: daily.stream_daily_iap_revenue(feed["currency_events"], feed.root),
        streams_sql.STREAM_DAILY_IAP_REVENUE,
    ),
    "day_zero": (
        lambda feed: daily.stream_day_zero_revenue(
            feed["user_events"], feed["currency_events"], feed.root
        ),
        streams_sql.STREAM_DAY_ZERO_REVENUE,
    ),
    "arm_sizes": (
        lambda feed: cohorts.stream_srm_monitor(feed["user_events"], feed.root),
        streams_sql.STREAM_SRM_MONITOR,
    ),
    "member_revenue": (
        lambda feed: cohorts.stream_member_revenue(
            feed["ad_events"], feed.fixed.members(), feed.root
        ),
        streams_sql.STREAM_MEMBER_REVENUE,
    ),
    "cohort_totals": (
        lambda feed: cohorts.stream_cohort_totals(get_event_streams(feed), feed.root),
        streams_sql.STREAM_COHORT_TOTALS,
    ),
    "scorecard": (
        lambda feed: scorecard.stream_scorecard(feed["report_rows"], feed.root),
        streams_sql.STREAM_SCORECARD,
    ),
    "control_totals": (
        lambda feed: revenue_files.stream_revenue_files(
            CsvFolder.of(feed.fixed["csv_files"], feed["csv_lines"]), feed.root
        ),
        streams_sql.STREAM_REVENUE_FILES,
    ),
}


def get_batch_rows(name: str, rows: list[dict], number: int) -> list[dict]:
    """Events come in order of arrival; the rows of other tables in any order."""
    if name in EVENT_TABLES.values():
        return rows[
            len(rows) * number // NUM_BATCHES : len(rows) * (number + 1) // NUM_BATCHES
        ]
    return rows[number::NUM_BATCHES]


@pytest.mark.usefixtures("always_filtering")
@pytest.mark.parametrize("result_table", STREAM_CASES)
def test_batches_stops_and_restarts_do_not_change_the_result(
    feed, awkward_dir, result_table
):
    start, sql = STREAM_CASES[result_table]
    tables = make_edge_case_tables()
    for number in range(NUM_BATCHES):
        feed.deliver(
            **{
                name: get_batch_rows(name, rows, number)
                for name, rows in tables.items()
            }
        )
        if number == 1:
            with stopping_at_commit(f"/{result_table}/_batches"):
                with pytest.raises(StreamingQueryException, match="Stopped"):
                    start(feed).result()
        else:
            result = start(feed).result()
    shown = result.drop("mobile_model_name", "operating_system_version")
    assert_matches_sql(shown, sql, awkward_dir)


def test_a_plan_given_after_a_stop_applies_to_all_earlier_users(feed, awkward_dir):
    def monitor(splits):
        return cohorts.stream_planned_split_monitor(
            feed["user_events"], splits, feed.root
        ).result()

    events = make_edge_case_tables()["user_events"]
    splits = feed.fixed["planned_splits"]
    feed.deliver(user_events=events[::2])
    with stopping_at_commit("/arm_sizes/_batches", recorded=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            monitor(splits.limit(0))
    feed.deliver(user_events=events[1::2])
    assert_matches_sql(
        monitor(splits), streams_sql.STREAM_PLANNED_SPLIT_MONITOR, awkward_dir
    )


@pytest.mark.parametrize("result_table", ["iap", "arm_sizes"])
def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    feed, awkward_dir, result_table
):
    start, sql = STREAM_CASES[result_table]
    tables = make_edge_case_tables()
    feed.deliver(**{name: rows[:400] for name, rows in tables.items()})
    with stopping_at_commit(f"/{result_table}/_batches", recorded=True):
        with pytest.raises(StreamingQueryException, match="Stopped"):
            start(feed).result()
    feed.deliver(**{name: rows[400:] for name, rows in tables.items()})
    assert_matches_sql(start(feed).result(), sql, awkward_dir)


@pytest.fixture(scope="module")
def split_by_day(tmp_path_factory, awkward_dir):
    folder = tmp_path_factory.mktemp("split")
    for name in EVENT_TABLES.values():
        events = pq.read_table(f"{awkward_dir}/{name}.parquet")
        pq.write_to_dataset(
            events, folder / f"{name}.parquet", partition_cols=["event_date"]
        )
    return str(folder)


@pytest.mark.parametrize(
    "name",
    [
        "stream_daily_acquisitions",
        "stream_daily_ad_revenue",
        "stream_daily_iap_revenue",
        "stream_day_zero_revenue",
        "stream_srm_monitor",
        "stream_member_revenue",
        "stream_cohort_totals",
    ],
)
def test_event_tables_may_be_split_by_day(spark, split_by_day, awkward_dir, name):
    result = getattr(streams, name)(spark, split_by_day)
    assert_matches_sql(result, getattr(streams_sql, name.upper()), awkward_dir)


def test_a_backlog_out_of_order_loses_no_timely_row_and_leaves_no_state(feed):
    closing = utc_timestamp(day(5), 0)
    just_in_time = ad(1, "ann", 8.0, received_at=closing - timedelta(microseconds=1))
    feed.deliver(
        ad_events=[
            ad(40, "ann", 32.0),
            ad(300, "ann", 2.0, received_at=utc_timestamp(day(1))),
        ]
    )
    feed.deliver(
        ad_events=[ad(20, "ann", 4.0), ad(1, "ann", 16.0, received_at=closing)]
    )
    feed.deliver(ad_events=[just_in_time])
    feed.deliver(ad_events=[ad(1, "ann", 1.0)])
    events = stream_table(
        feed.spark, f"{feed.folder}/ad_events", "ad_events", files_per_batch=1
    )
    job = daily.stream_daily_ad_revenue(events, feed.root)
    expected = [(day(1), 9.0), (day(20), 4.0), (day(40), 32.0), (day(300), 2.0)]
    assert_rows_equal(job.result().select("event_date", "revenue_sum"), expected)
    assert [batch.stateOperators for batch in job.query.recentProgress] == [[]] * 4


def read_stored_user_ids(job, number):
    """The user of each row in the live files of a day, as any Parquet reader finds them."""
    names = job.table.store.parts(job.table)[str(day(number))]
    folders = [f"{job.table.path}/{name}/event_date={day(number)}" for name in names]
    return sorted(
        u.as_py() for folder in folders for u in pq.read_table(folder)["user_pseudo_id"]
    )


def test_a_day_is_appended_to_while_it_is_open_and_folded_when_it_closes(feed):
    def run(*events):
        feed.deliver(ad_events=list(events))
        job = daily.stream_daily_ad_revenue(feed["ad_events"], feed.root)
        job.query.awaitTermination()
        return job

    run(ad(1, "ann", 1.0), ad(1, "bob", 1.0), ad(2, "ann", 1.0))
    with unreadable(feed.folder.glob("job/ad/days/**/*.parquet")):
        job = run(ad(1, "ann", 2.0), ad(2, "ann", 2.0), ad(4, "cy", 1.0))
    assert read_stored_user_ids(job, 1) == ["ann", "ann", "bob"]
    job = run(ad(5, "cy", 1.0))
    assert read_stored_user_ids(job, 1) == ["ann", "bob"] and read_stored_user_ids(
        job, 2
    ) == ["ann", "ann"]
    ann = job.final_result().filter("user_pseudo_id = 'ann'").select("revenue_sum")
    assert_rows_equal(ann, [(3.0,), (3.0,)])
    assert read_stored_user_ids(job, 2) == ["ann"]
    assert "Exchange" not in ann._jdf.queryExecution().executedPlan().toString()


def test_a_store_gets_each_day_when_it_closes_also_after_a_stop_or_a_backlog(
    feed, store
):
    def run(*events):
        feed.deliver(ad_events=list(events))
        daily.feed_store(store, {"ad": feed["ad_events"]}, day(2))[
            "ad"
        ].query.awaitTermination()
        return store.daily["ad"].read().select("event_date", "revenue_sum")

    assert run(ad(1, "ann", 9.0), ad(2, "ann", 1.0), ad(5, "ann", 1.0)).isEmpty()
    with stopping_at_commit("_loaded"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run(ad(2, "ann", 2.0), ad(7, "ann", 1.0))
    assert_rows_equal(run(), [(day(2), 3.0)])
    assert sorted(store.daily["ad"].loaded_days()) == [day(2), day(3)]
    assert_rows_equal(run(ad(3, "ann", 4.0)), [(day(2), 3.0), (day(3), 4.0)])
    assert str(day(3)) in store.daily["ad"].revisions()


def test_a_moving_end_reads_only_the_days_that_it_newly_covers(feed):
    def run(*user_events, ads=()):
        feed.deliver(
            user_events=list(user_events), ad_events=list(ads), currency_events=[]
        )
        return cohorts.stream_cohort_totals(get_event_streams(feed), feed.root).result()

    ads = [ad(number, "ann", 0.1 * number) for number in range(1, 6)]
    run(install(1, "ann", 1, 0), install(2, "bob", 1, 1), ads=ads)
    with unreadable(
        feed.folder.glob("job/*/user_days/*/event_date=2024-01-0[125]/*.parquet")
    ):
        ann = run(install(4, "cy", 1, 1)).filter("experiment_group = 0")
    assert_rows_equal(ann, [(1, day(1), "ann", 0, 3, 1.0, 0.0)])


def test_an_end_that_moves_back_leaves_no_rounding_residue(feed):
    def run(*user_events, ads=()):
        feed.deliver(
            user_events=list(user_events), ad_events=list(ads), currency_events=[]
        )
        totals = cohorts.stream_cohort_totals(
            get_event_streams(feed), feed.root
        ).result()
        return totals.filter("experiment_group = 0").first().total_ad_revenue

    members = install(1, "ann", 1, 0), install(1, "bob", 1, 1), install(3, "cy", 1, 1)
    run(*members, ads=[ad(2, "ann", 0.1), ad(3, "ann", 0.2)])
    assert run(visit(3, "cy", 2), ads=[ad(3, "ann", 0.7)]) == 0
    assert run(install(2, "dee", 1, 1)) == 0.1


@pytest.mark.usefixtures("always_filtering")
def test_late_assignments_move_members_and_experiment_ends(feed):
    def run(*user_events, ads=()):
        feed.deliver(
            user_events=list(user_events), ad_events=list(ads), currency_events=[]
        )
        return cohorts.stream_cohort_totals(get_event_streams(feed), feed.root).result()

    members = [install(1, "ann", 1, 0), install(1, "bob", 1, 1), install(3, "cy", 1, 1)]
    ann = run(*members, ads=[ad(1, "ann", 1.0), ad(3, "ann", 2.0)]).filter(
        "experiment_group = 0"
    )
    assert_rows_equal(ann, [(1, day(1), "ann", 0, 2, 3.0, 0.0)])
    shortened = [(1, day(1), "ann", 0, 0, 1.0, 0.0), (1, day(1), "bob", 1, 0, 0.0, 0.0)]
    assert_rows_equal(run(visit(3, "cy", 2)), shortened)
    assert run(visit(1, "ann", arm=1)).isEmpty()


def test_new_days_are_not_shuffled_again_for_moves_or_totals(feed, monkeypatch):
    shuffles = {}

    def counted(step):
        def run(*arguments):
            rows = step(*arguments)
            plan = rows._jdf.queryExecution().executedPlan().toString()
            shuffles[step.__name__] = plan.count("Exchange hashpartitioning")
            return rows

        return run

    for step in (cohorts._acquisition_moves, cohorts._member_changes):
        monkeypatch.setattr(cohorts, step.__name__, counted(step))
    feed.deliver(
        user_events=[install(1, "ann", 1, 0)], ad_events=[], currency_events=[]
    )
    with session_setting(feed.spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        cohorts.stream_cohort_totals(
            get_event_streams(feed), feed.root
        ).query.awaitTermination()
    assert shuffles == {"_acquisition_moves": 0, "_member_changes": 2}


def test_totals_survive_nulls_copies_and_an_experiment_that_everyone_leaves(feed):
    def run(*user_events):
        feed.deliver(
            user_events=list(user_events) * 2,
            ad_events=[ad(1, "ann", 1.0), ad(1, "bob", None), ad(1, None, 8.0)] * 2,
            currency_events=[purchase(1, "ann", 3.0), purchase(1, None, 8.0)] * 2,
        )
        return cohorts.stream_cohort_totals(get_event_streams(feed), feed.root).result()

    first = run(
        install(1, "ann", 1, 0), install(1, "bob", 1, 1), install(1, None, 1, 1)
    )
    assert_rows_equal(
        first, [(1, day(1), "ann", 0, 0, 2.0, 3.0), (1, day(1), "bob", 1, 0, 0.0, 0.0)]
    )
    moved = [
        (2, day(1), "ann", 0, 1, 4.0, 3.0),
        (2, day(1), "bob", 1, 1, 0.0, 0.0),
        (2, day(2), "cy", 1, 0, 0.0, 0.0),
    ]
    assert_rows_equal(
        run(visit(1, "ann", 2), visit(1, "bob", 2), install(2, "cy", 2, 1)), moved
    )


def test_a_stream_with_an_interval_keeps_taking_in_files(feed):
    feed.deliver(currency_events=[purchase(1, "ann", 2.0)])
    job = daily.stream_daily_iap_revenue(
        feed["currency_events"], feed.root, every="1 second"
    )
    try:
        job.query.processAllAvailable()
        feed.deliver(currency_events=[purchase(1, "ann", 2.0), purchase(1, "ann", 3.0)])
        job.query.processAllAvailable()
        assert job.query.isActive
        assert_rows_equal(job.read(), [(day(1), "ann", 2, 5.0)])
    finally:
        job.query.stop()
