"""Tests for reconciling reports with a replaced acquisition file. IDs and amounts are synthetic."""

import pytest

from liftledger import cli
from liftledger.operators.file_checks import report_members_check
from liftledger.operators.file_tables import union_reports
from liftledger.plans.report_jobs import reconcile_members
from liftledger.session import session_setting
from liftledger.sources.csv_disk import REVISIONS, CsvDirectory
from tests.awkward_tables import HEADERS, MEMBER_HEADER, write_csv_folder
from tests.builders import Stopped, day, stopping_at_commit

HEADER = (
    "experiment_group,user_pseudo_id,note,IAPRev_D0,AdRev_D0,IAPRev_D1,total_revenue"
)
LONG = f"reports/7/{day(1)}_D1.csv"
SHORT = f"reports/7/{day(1)}.csv"
EMPTIED = f"reports/8/{day(1)}.csv"
UNJUDGED = f"reports/7/{day(2)}.csv"
ASSIGNMENT_LINES = [
    "stays,7,0",
    "moves,7,1",
    "twice,7,0",
    "short,7,1",
    '"new, late",7,1',
    ",7,0",
    "none,,",
]
FILES = {
    f"acquisitions/{day(1)}.csv": [
        HEADERS["acquisitions"],
        *[f"{member},,,,," for member in [*ASSIGNMENT_LINES, *["hot,7,0"] * 12]],
    ],
    f"iap/{day(1)}.csv": [HEADERS["iap"], '"new, late",1.5', "stays,9"],
    f"iap/{day(2)}.csv": [HEADERS["iap"], '"new, late",2'],
    f"iap/{day(3)}.csv": [HEADERS["iap"], '"new, late",4'],
    LONG: [
        HEADER,
        "0.0,stays,a,1e0,,0,1",
        '0,moves,"b, c",2,0.5,0,2.5',
        "0,twice,first,0,0,0,0",
        "0,twice,second,0,0,0,0",
        "1,gone,d,0,0,0,0",
        *["0,hot,,0,0,0,0"] * 30,
    ],
    SHORT: [MEMBER_HEADER, "short,7,1"],
    EMPTIED: [MEMBER_HEADER, '"new, late",8,0'],
    UNJUDGED: [MEMBER_HEADER, "unknown,7,0"],
}
RECONCILED_LINES = [
    "0.0,stays,a,1e0,,0,1",
    '1,moves,"b, c",2,0.5,0,2.5',
    "0,twice,first,0,0,0,0",
    '1,"new, late",,1.5,,2.0,3.5',
    "0,,,0.0,,0.0,0.0",
    *["0,hot,,0,0,0,0"] * 12,
]


@pytest.fixture
def directory(spark, tmp_path):
    write_csv_folder(tmp_path, FILES)
    with session_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield CsvDirectory(spark, str(tmp_path), plain_files=True)


def assert_reconciled(directory, root):
    assert directory.superseded() == [LONG, EMPTIED]
    header, *lines = (root / REVISIONS / "1" / LONG).read_text().splitlines()
    assert (header, sorted(lines)) == (HEADER, sorted(RECONCILED_LINES))
    assert (root / REVISIONS / "1" / EMPTIED).read_text().splitlines() == [
        MEMBER_HEADER
    ]


def test_reconcile_inserts_updates_and_deletes_only_changed_members(
    directory, tmp_path, as_if_huge
):
    reconcile_members(directory.read(), directory)
    assert_reconciled(directory, tmp_path)
    findings = report_members_check(directory.read()).select(
        "user_pseudo_id", "finding"
    )
    assert findings.collect() == [("unknown", "no_acquisition_file")]


def test_reconcile_keeps_old_reports_on_failure_and_is_idempotent(directory, tmp_path):
    with stopping_at_commit("_notes/changes", recorded=True), pytest.raises(Stopped):
        reconcile_members(directory.read(), directory)
    assert union_reports(directory.read()).count() == 38
    reconcile_members(directory.read(), directory)
    assert reconcile_members(directory.read(), directory).lines.isEmpty()
    assert_reconciled(directory, tmp_path)


def test_cli_reads_revenue_beyond_requested_date_range(
    spark, directory, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(["csv-members", "--folder", directory.root, str(day(1)), "--plain-files"])
    assert_reconciled(directory, tmp_path)
