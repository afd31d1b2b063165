"""Tests for jobs that read and write CSV folders on disk."""

import csv

import pytest

from liftledger.operators.file_checks import (
    file_inventory,
    report_cells_check,
    report_totals_check,
)
from liftledger.operators.file_tables import union_reports
from liftledger.plans import csv_jobs, report_jobs
from liftledger.queries import csv_files
from liftledger.session import session_setting
from liftledger.sources import csv_disk
from liftledger.sources.csv_disk import CsvDirectory, read_daily_csv
from liftledger.sources.csv_folder import filter_valid_lines
from liftledger.sources.schemas import SchemaError
from tests.awkward_tables import HEADERS, MEMBER_HEADER, TOTALS_HEADER, write_csv_folder
from tests.builders import (
    Stopped,
    ad,
    day,
    event_tables,
    snapshot_mtimes,
    install,
    purchase,
    stopping_at_commit,
)
from tests.comparing import assert_rows_equal

# Three days of enrollments across two arms, with one user spending 1, 2 and 4 dollars.
THREE_DAY_FILES = {
    f"{dataset}/{day(number)}.csv": [HEADERS[dataset], *lines]
    for number in (1, 2, 3)
    for dataset, lines in (
        ("acquisitions", [f"new{number},7,{number % 2},,,,,"]),
        ("ad", []),
        ("iap", [f"ann,{2 ** (number - 1)}"]),
    )
}
CELLS_HEADER = f"{MEMBER_HEADER},AdRev_D0,IAPRev_D0"


@pytest.fixture
def root(tmp_path):
    write_csv_folder(tmp_path / "csv files")
    return tmp_path / "csv files"


@pytest.fixture
def directory(spark, root):
    return CsvDirectory(spark, str(root), plain_files=True)


@pytest.fixture
def folder(directory):
    return directory.read


def make_csv_directory(spark, root, files, **options):
    write_csv_folder(root, files)
    return CsvDirectory(spark, str(root), **options)


def read_spend_by_line(directory):
    return union_reports(directory.read()).select(
        "user_pseudo_id", "last_day", "total_iap_revenue"
    )


def test_disk_inventory_matches_table_inventory(spark, folder, awkward_dir):
    expected = csv_files.file_inventory(spark, awkward_dir)
    assert_rows_equal(
        file_inventory(folder()).drop("file_id"), expected.drop("file_id")
    )


def test_file_split_across_partitions_drops_only_header(spark, tmp_path):
    (tmp_path / "Spend").mkdir()
    lines = [HEADERS["iap"], *[f"u{n},{n}" for n in range(500)]]
    (tmp_path / "Spend" / "2024-01-01.csv").write_bytes("\r\n".join(lines).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "700"):
        folder = CsvDirectory(spark, str(tmp_path), {"Spend": "iap"}).read()
    rows = filter_valid_lines(folder.daily_lines("iap")).select(
        "user_pseudo_id", "total_usd_revenue"
    )
    assert_rows_equal(rows, [(f"u{n}", float(n)) for n in range(500)])


def test_daily_reader_rejects_or_skips_invalid_headers(directory):
    def read(*days, **options):
        return read_daily_csv(directory, "acquisitions", *days, **options)

    with pytest.raises(SchemaError, match="2024-01-03"):
        read(day(2), day(4))
    with pytest.raises(FileNotFoundError):
        read(day(4))
    rows = read(day(2), day(4), skip_bad=True).select(
        "acquisition_date", "user_pseudo_id"
    )
    assert_rows_equal(rows, [(day(2), 'i,"da'), (day(2), "ann")])


def test_import_warns_on_invalid_files_and_quarantines_bad_lines(
    spark, folder, store, caplog
):
    csv_jobs.import_daily(folder(), store, "acquisitions")
    assert "acquisitions/2024-01-03.csv: bad header" in caplog.text
    assert "acquisitions/2024-02-30.csv: misnamed" in caplog.text
    assert sorted(store.daily["acquisitions"].loaded_days()) == [day(1), day(2), day(5)]
    assert store.daily["acquisitions"].read().count() == 11
    reasons = (
        spark.read.parquet(f"{store.root}/bad_lines/acquisitions")
        .groupBy("reason")
        .count()
    )
    file_reasons = {"file_bad_header": 1, "file_misnamed": 1}
    assert dict(reasons.collect()) == {
        "number": 4,
        "quoting": 2,
        "field_count": 3,
        **file_reasons,
    }


def test_header_only_file_counts_as_loaded_but_empty_file_does_not(
    spark, folder, tmp_path
):
    csv_jobs.import_revenue(folder(), f"{tmp_path}/out")
    days = spark.read.parquet(f"{tmp_path}/out/loaded_days").filter("dataset = 'iap'")
    assert_rows_equal(days.select("event_date"), [(day(1),), (day(2),)])


def test_generate_creates_only_missing_reports_and_is_idempotent(
    root, directory, folder, caplog
):
    def generate():
        return report_jobs.generate_missing_reports(
            folder(), directory, day(2), day(5)
        ).lines

    mtimes_before = snapshot_mtimes(root)
    assert generate().count() == 3
    assert "no usable acquisition file for 2024-01-03, 2024-01-04" in caplog.text
    report = (root / "reports/7/2024-01-02.csv").read_text()
    assert report == f'{MEMBER_HEADER}\n"i,""da",7,0\nann,7,1\n'
    mtimes_after = snapshot_mtimes(root)
    assert mtimes_before.items() <= mtimes_after.items()
    assert generate().isEmpty()
    assert snapshot_mtimes(root) == mtimes_after
    with pytest.raises(FileNotFoundError):
        report_jobs.generate_missing_reports(folder(), directory, day(3), day(4))


def test_daily_writes_use_same_layout_at_any_size_and_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_disk, "LINES_PER_PART", 10)
    purchases = [purchase(1, f"u{n}", n * 37 % 101 / 7) for n in range(35)]
    campaign = install(1, "ann", 7, 0, name='a "big",\nsale')
    events = event_tables(spark, [campaign], [ad(1, None, 3.1e-05)], purchases)
    directory = CsvDirectory(spark, str(tmp_path))
    assert len(csv_jobs.write_daily_files(events, directory, day(1), day(2))) == 6

    def read_parts(path):
        return [
            part.read_text().splitlines()
            for part in sorted(tmp_path.glob(f"{path}/part-*"))
        ]

    assert read_parts("iap/2024-01-02.csv") == [[HEADERS["iap"]]]
    assert read_parts("acquisitions/2024-01-01.csv")[0][1:] == [
        'ann,7,0,"a ""big"", sale",,,,'
    ]
    iap_parts = read_parts("iap/2024-01-01.csv")
    assert [part[0] for part in iap_parts] == [HEADERS["iap"]] * 4
    amounts = [float(line.split(",")[1]) for part in iap_parts for line in part[1:]]
    assert amounts == sorted((row["price_usd"] for row in purchases), reverse=True)
    assert spark.read.csv(f"{tmp_path}/iap/2024-01-01.csv", header=True).count() == 35
    assert read_daily_csv(directory, "ad", day(1)).first().revenue_sum == 3.1e-05

    mtimes = snapshot_mtimes(tmp_path)
    assert csv_jobs.write_daily_files(events, directory, day(1), day(2)) == []
    assert snapshot_mtimes(tmp_path) == mtimes


def test_extended_report_preserves_cells_and_supersedes_original(
    spark, root, directory, folder, caplog
):
    member_count = csv_jobs.read_current_totals(folder()).count()
    report_jobs.update_reports(folder(), directory, day(1))
    new_columns = "AdRev_D1,IAPRev_D1,AdRev_D2,IAPRev_D2"
    assert (root / "reports/7/2024-01-01_D2.csv").read_text().splitlines()[:3] == [
        f"{MEMBER_HEADER},note,IAPRev_D0,AdRev_D0,{new_columns},{TOTALS_HEADER}",
        'ann,7.0,0.0,"a, b",0,0.500031,0.0,4.99,0.0,0.0,0.500031,4.99,5.490031',
        "bob,7.0,1.0,,,,0.0,-1.99,0.25,0.0,0.25,-1.99,-1.74",
    ]
    assert csv_jobs.read_current_totals(folder()).count() == member_count
    assert directory.superseded() == ["reports/7/2024-01-01_D0.csv"]
    manifest = spark.read.csv(f"{root}/{report_jobs.CURRENT_REPORTS}", header=True)
    manifest = manifest.filter("acquisition_date = '2024-01-01'").select("path")
    assert_rows_equal(manifest, [("reports/7/2024-01-01_D2.csv",)])
    quarantined = spark.read.parquet(f"{root}/{report_jobs.BAD_LINES}")
    quarantined = quarantined.filter("path = 'reports/7/2024-01-01_D0.csv'").select(
        "reason"
    )
    assert_rows_equal(quarantined, [("number",)] * 2)
    assert "bad lines aside" in caplog.text


def test_crash_between_report_publishes_loses_no_data(
    root, directory, folder, monkeypatch, caplog
):
    def publish_one_then_crash(*args):
        monkeypatch.undo()
        csv_disk.publish(*args)
        raise Stopped

    def update():
        return report_jobs.update_reports(folder(), directory, day(0), day(9)).lines

    line_count = union_reports(folder()).count()
    monkeypatch.setattr(csv_disk, "publish", publish_one_then_crash)
    with pytest.raises(Stopped):
        update()
    assert "reports/7/2024-01-03.csv: no rows" in caplog.text
    assert union_reports(folder()).count() == line_count

    assert_rows_equal(
        update().select("new_path").distinct(), [("reports/7/2024-01-01_D2.csv",)]
    )
    assert report_totals_check(folder()).isEmpty()
    mtimes = snapshot_mtimes(root)
    assert update().isEmpty() and snapshot_mtimes(root) == mtimes


def test_skips_existing_day_under_alias_and_rejects_duplicate_files(spark, tmp_path):
    existing = {"Purchases/2024-01-01.csv": [HEADERS["iap"], "ann,36.76"]}
    aliased_dir = make_csv_directory(
        spark, tmp_path, existing, folders={"Purchases": "iap"}
    )
    events = event_tables(
        spark, purchases=[purchase(number, "ann", 1.0) for number in (1, 2)]
    )
    assert "iap/2024-01-01.csv" not in csv_jobs.write_daily_files(
        events, aliased_dir, day(1)
    )

    reopened_dir = CsvDirectory(spark, str(tmp_path))
    assert len(csv_jobs.write_daily_files(events, reopened_dir, day(1), day(2))) == 3
    assert (tmp_path / "Purchases/2024-01-02.csv").exists() and not (
        tmp_path / "iap"
    ).exists()
    spend = read_daily_csv(reopened_dir, "iap", day(1), day(2))
    assert_rows_equal(spend, [(day(1), "ann", 36.76), (day(2), "ann", 1.0)])

    write_csv_folder(tmp_path, {"iap/2024-01-01.csv": [HEADERS["iap"]]})
    for job in (
        reopened_dir.read,
        lambda: csv_jobs.write_daily_files(events, reopened_dir, day(3)),
    ):
        with pytest.raises(FileExistsError, match="two files for iap/2024-01-01.csv"):
            job()


@pytest.mark.parametrize(
    "folders",
    [{"A": "ad", "B": "ad"}, {"ad": "iap"}, {"A": "ads"}, {"../A": "ad"}, {"_A": "ad"}],
)
def test_rejects_conflicting_or_invalid_subfolder_aliases(spark, tmp_path, folders):
    with pytest.raises(ValueError):
        CsvDirectory(spark, str(tmp_path), folders)


def test_independent_cohort_reports_are_preserved_on_name_collision(spark, tmp_path):
    reports = {
        "reports/7/2024-01-01.csv": [MEMBER_HEADER, "ann,7,0"],
        "reports/7/2024-01-01_D0.csv": [f"{CELLS_HEADER},note", "bob,7,1,0,8,kept"],
        "reports/7/2024-01-01_D2.csv": [
            f"{MEMBER_HEADER},total_iap_revenue",
            "cy,7,1,16",
        ],
    }
    directory = make_csv_directory(spark, tmp_path, THREE_DAY_FILES | reports)
    initial_rows = [("ann", -1, 0.0), ("bob", 0, 0.0), ("cy", 2, 16.0)]
    with stopping_at_commit("_notes/changes", recorded=True), pytest.raises(Stopped):
        report_jobs.update_reports(directory.read(), directory, day(1))
    assert_rows_equal(read_spend_by_line(directory), initial_rows)

    report_jobs.update_reports(directory.read(), directory, day(1))
    assert_rows_equal(
        read_spend_by_line(directory),
        [("ann", 2, 7.0), ("bob", 2, 8.0), ("cy", 2, 16.0)],
    )
    assert directory.superseded() == list(reports)[:2]


def test_repair_applies_replaced_daily_file_and_survives_crashes_and_updates(
    spark, tmp_path, caplog
):
    name = "reports/7/2024-01-01_D0.csv"
    files = THREE_DAY_FILES | {
        name: [f"note,{CELLS_HEADER}", '"a, b",ann,7.0,0,5e-1,9', ",bob,7,1,,"]
    }
    directory = make_csv_directory(
        spark, tmp_path, files | {"ad/2024-01-01.csv": []}, plain_files=True
    )
    with stopping_at_commit("_notes/changes", recorded=True), pytest.raises(Stopped):
        report_jobs.repair_reports(directory.read(), directory)
    assert report_cells_check(directory.read()).count() == 1

    report_jobs.repair_reports(directory.read(), directory)
    assert "usable file, on ad/2024-01-01" in caplog.text
    revision = tmp_path / csv_disk.REVISIONS / "1" / name
    assert revision.read_text().splitlines() == [
        f"note,{CELLS_HEADER},{TOTALS_HEADER}",
        '"a, b",ann,7.0,0,5e-1,1.0,0.5,1.0,1.5',
        ",bob,7,1,,,0.0,0.0,0.0",
    ]
    mtimes = snapshot_mtimes(tmp_path)
    report_jobs.repair_reports(directory.read(), directory)
    assert snapshot_mtimes(tmp_path) == mtimes

    report_jobs.update_reports(directory.read(), directory, day(1))
    # A retention job may delete superseded reports in any order.
    revision.unlink()
    assert_rows_equal(read_spend_by_line(directory), [("ann", 2, 7.0), ("bob", 2, 0.0)])


def test_daily_refresh_from_events_updates_aliased_folder(spark, tmp_path):
    existing = {"Spend/2024-01-02.csv": [HEADERS["iap"], "ann,8"]}
    aliases = {"Spend": "iap", "Cohorts": "reports"}
    directory = make_csv_directory(
        spark, tmp_path / "csv", existing, folders=aliases, plain_files=True
    )
    installs = [
        install(1, "old", -7, 1),
        install(2, "ann", -7, 0),
        install(3, "bob", -7, 1),
    ]
    events = event_tables(
        spark, installs, purchases=[purchase(n, "ann", 1.0) for n in (2, 3)]
    )

    def read_arm_sizes():
        with (tmp_path / "csv" / csv_jobs.SRM_REPORT).open() as report:
            return [row["counts"] for row in csv.DictReader(report)]

    def list_reports(folder):
        return sorted(
            path.name for path in (tmp_path / folder).glob("Cohorts/-7/[0-9]*")
        )

    report_jobs.refresh_from_events(events, directory, day(2), history_start=day(1))
    assert read_arm_sizes() == ["1, 1"] and list_reports("csv") == ["2024-01-02_D0.csv"]
    assert {path.split("/")[0] for path in directory.paths() if "01-01" in path} == {
        "acquisitions"
    }
    report_jobs.refresh_from_events(events, directory, day(2), day(3))
    assert read_arm_sizes() == ["1, 2"]
    mtimes = snapshot_mtimes(tmp_path)
    report_jobs.refresh_from_events(events, directory, day(2), day(3))
    assert snapshot_mtimes(tmp_path) == mtimes

    copy = CsvDirectory(spark, str(tmp_path / "copy"), aliases)
    report_jobs.copy_current_reports(directory.read(), copy)
    assert list_reports("copy") == ["2024-01-02_D1.csv", "2024-01-03_D0.csv"]
    assert_rows_equal(read_spend_by_line(copy), [("ann", 1, 9.0), ("bob", 0, 0.0)])


def test_refresh_does_not_overwrite_unrelated_file_at_srm_report_path(root, directory):
    (root / csv_jobs.SRM_REPORT).write_text("keep me")
    with pytest.raises(FileExistsError):
        report_jobs.refresh_folder(directory.read(), directory, day(1))
    assert (
        root / csv_jobs.SRM_REPORT
    ).read_text() == "keep me" and not directory.superseded()


def test_jvm_call_count_does_not_grow_with_file_count(spark, tmp_path, monkeypatch):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    send = client.send_command

    def count_and_send(command, *args, **kwargs):
        # Ignore object-release commands, which depend on Python garbage collection timing.
        call_counts[-1] += not command.startswith("m\n")
        return send(command, *args, **kwargs)

    for index, file_count in enumerate((2, 2, 400)):
        files = {
            f"iap/{day(n)}.csv/part-0.csv": [HEADERS["iap"], "ann,1"]
            for n in range(file_count)
        }
        directory = make_csv_directory(spark, tmp_path / str(index), files)
        call_counts.append(0)
        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", count_and_send)
            assert directory.read().lines.count() == file_count
    assert 0 < call_counts[2] <= call_counts[1]
