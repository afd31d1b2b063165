"""Test streaming writes to a CSV directory. All IDs and amounts are synthetic."""

from pathlib import Path

import pytest

from liftledger.columns import VARIANT_KEYS
from liftledger.operators.file_tables import union_reports
from liftledger.session import session_setting
from liftledger.sources.csv_disk import (
    CsvDirectory,
    read_cohort_reports,
    read_daily_csv,
)
from liftledger.streaming import folder
from liftledger.streaming.folder import feed_folder
from tests.builders import (
    Stopped,
    ad,
    day,
    install,
    purchase,
    stopping_at_commit,
    visit,
)
from tests.comparing import assert_rows_equal
from tests.test_streaming import StreamingSource, get_event_streams


@pytest.fixture
def feed(spark, tmp_path):
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield StreamingSource(spark, tmp_path, str(tmp_path))


@pytest.fixture
def target(spark, feed):
    return CsvDirectory(spark, feed.root, {"Ads": "ad"}, plain_files=True)


def feed_ads(feed, target, *events):
    feed.deliver(ad_events=list(events))
    return feed_folder(target, {"ad": feed["ad_events"]}, day(1))


def ad_days(target):
    return read_daily_csv(target, "ad", day(1), day(9)).select(
        "event_date", "revenue_sum"
    )


def stop(*_):
    raise Stopped


def test_writes_closed_days_without_overwriting_external_files(feed, target):
    external_file = Path(target.root, "Ads", f"{day(2)}.csv")
    external_file.parent.mkdir(parents=True)
    external_file.write_text("not ours\n")

    assert (
        feed_ads(feed, target, ad(1, "ann", 1.0), ad(2, "ann", 2.0), ad(4, "ann", 4.0))
        == []
    )
    written_paths = feed_ads(feed, target, ad(1, "ann", 0.5), ad(7, "ann", 7.0))
    assert written_paths == [f"ad/{day(1)}.csv", f"ad/{day(3)}.csv"]
    assert feed_ads(feed, target, ad(2, "ann", 9.0), ad(6, "ann", 6.0)) == []
    assert external_file.read_text() == "not ours\n"
    assert len(external_file.with_stem(str(day(3))).read_text().splitlines()) == 1
    assert_rows_equal(
        read_daily_csv(target, "ad", day(1)).select("revenue_sum"), [(1.5,)]
    )


@pytest.mark.parametrize("journal", ["streams/_files", "_notes/changes"])
def test_interrupted_revision_creates_no_duplicates_and_completes_on_restart(
    feed, target, journal
):
    feed_ads(feed, target, ad(1, "ann", 1.0), ad(5, "ann", 5.0))
    with stopping_at_commit(journal, recorded=True), pytest.raises(Stopped):
        feed_ads(feed, target, ad(1, "ann", 2.0))
    assert_rows_equal(ad_days(target), [(day(1), 1.0)])
    assert feed_ads(feed, target) == [f"ad/{day(1)}.csv"]
    assert_rows_equal(ad_days(target), [(day(1), 3.0)])
    assert target.superseded() == [f"Ads/{day(1)}.csv"]


def test_revenue_backlog_updates_reports_after_restart(feed, target, monkeypatch):
    def refresh_reports():
        feed_folder(target, get_event_streams(feed), day(1))
        reports_df = union_reports(read_cohort_reports(target))
        return reports_df.select(
            "user_pseudo_id", "last_day", "total_ad_revenue", "total_iap_revenue"
        )

    feed.deliver(
        user_events=[install(1, "ann", 7, 0), install(2, "bob", 7, 1), visit(6, "ann")],
        ad_events=[ad(1, "ann", 1.0), ad(6, "ann", 6.0)],
        currency_events=[purchase(2, "bob", 2.0), purchase(6, "bob", 6.0)],
    )
    assert_rows_equal(refresh_reports(), [("ann", 1, 1.0, 0.0), ("bob", 0, 0.0, 2.0)])

    feed.deliver(
        ad_events=[ad(2, "ann", 0.5)], currency_events=[purchase(2, "bob", 2.0)]
    )
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folder, "repair_reports", stop)
        refresh_reports()
    assert_rows_equal(refresh_reports(), [("ann", 1, 1.5, 0.0), ("bob", 0, 0.0, 2.0)])

    monkeypatch.setattr(CsvDirectory, "read", stop)
    assert feed_folder(target, get_event_streams(feed), day(1)) == []


def test_install_backlog_updates_membership_after_restart(feed, target, monkeypatch):
    def refresh_reports():
        feed_folder(target, get_event_streams(feed), day(1))
        reports_df = union_reports(read_cohort_reports(target))
        return reports_df.select("user_pseudo_id", *VARIANT_KEYS, "total_ad_revenue")

    feed.deliver(
        user_events=[install(1, "ann", 7, 0), install(1, "bob", 7, 1), visit(6, "ann")],
        ad_events=[
            ad(1, "ann", 1.0),
            ad(1, "bob", 2.0),
            ad(1, "cy", 4.0),
            ad(6, "ann", 6.0),
        ],
        currency_events=[purchase(6, "bob", 6.0)],
    )
    assert_rows_equal(refresh_reports(), [("ann", 7, 0, 1.0), ("bob", 7, 1, 2.0)])

    updated_members = [
        ("ann", 7, 1, 1.0),
        ("bob", 8, 1, 2.0),
        ("cy", 7, 0, 4.0),
        ("di", 8, 0, 0.0),
    ]
    feed.deliver(user_events=[install(1, *member) for *member, _ in updated_members])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(folder, "reconcile_members", stop)
        refresh_reports()
    assert_rows_equal(refresh_reports(), updated_members)
