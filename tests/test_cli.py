"""End-to-end tests for the CLI."""

import pytest

from liftledger import cli
from liftledger.plans import csv_jobs
from liftledger.queries import cohorts_sql, streams_sql
from liftledger.sources.csv_disk import CsvDirectory, read_cohort_reports
from liftledger.sources.store import Store
from tests.awkward_tables import DAYS, HEADERS, write_csv_folder
from tests.comparing import assert_matches_sql, assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*arguments):
        cli.main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_command


def test_pipeline_from_events_to_dashboard_and_export(
    run, store, awkward_dir, tmp_path
):
    store_args = "--store", store.root
    run("load", "--data", awkward_dir, *store_args, "ad", DAYS[0])
    run("refresh", "--data", awkward_dir, *store_args, DAYS[0], DAYS[-1])
    run("reload-late", "--data", awkward_dir, *store_args, "iap")
    assert not run("compact", *store_args).strip()
    assert_matches_sql(
        store.cohorts.read(), cohorts_sql.REFRESH_ALL_TABLES, awkward_dir
    )
    members = store.cohorts.read().filter("experiment_number = 10")
    arms = members.select("experiment_group").distinct()
    assert (
        run("summary", *store_args, "--experiment", 10).count("|total ") == arms.count()
    )
    options = "--metric", "ad", "--winsor-pct", 0.05, "--titles", awkward_dir
    assert "0.00%" in run(
        "dashboard", *store_args, "--out", tmp_path / "panels", *options
    )
    assert (tmp_path / "panels" / "overview").is_dir()
    run(
        "export",
        *store_args,
        "--out",
        tmp_path / "out",
        "--experiment",
        9,
        "--run-date",
        "2025-06-01",
    )
    assert list(tmp_path.glob("out/experiment_number=9/run_date=2025-06-01/*.csv"))


def test_stream_populates_store_for_rank_tests_and_exports(
    run, spark, awkward_dir, tmp_path
):
    store_args = "--store", tmp_path / "store"
    run("stream", "--data", awkward_dir, *store_args, DAYS[0], "--buckets", 2)
    totals = Store(spark, str(tmp_path / "store")).cohorts.read()
    assert_matches_sql(totals, streams_sql.REFRESH_FROM_STREAMS, awkward_dir)
    assert "normal" in run(
        "rank-history", *store_args, "--out", tmp_path / "ranks", "--metric", "ad"
    )
    run(
        "export",
        *store_args,
        "--out",
        tmp_path / "out",
        "--run-date",
        "2025-06-01",
        "--plain-files",
    )
    header, *users = (
        (tmp_path / "out/experiment_9_2025-06-01.csv").read_text().splitlines()
    )
    assert (
        header.startswith("user_pseudo_id,experiment_group,ad_revenue_D0,")
        and len(users) > 20
    )


def test_csv_folder_can_be_refreshed_in_place_or_imported_into_store(
    run, store, tmp_path
):
    write_csv_folder(tmp_path / "csv")
    (tmp_path / "csv/iap").rename(tmp_path / "csv/Spend")
    folder_args = "--folder", tmp_path / "csv", "--alias", "Spend", "iap"
    store_args = "--store", store.root
    run("csv-refresh", *folder_args, "2024-01-02", "--plain-files")
    assert (tmp_path / "csv/reports/7/2024-01-02_D1.csv").is_file()
    run("csv-repair", "--folder", tmp_path / "csv")
    assert run("csv-replaced", *folder_args).split() == ["reports/7/2024-01-01_D0.csv"]
    run(
        "csv-copy",
        *folder_args,
        "--experiment",
        8,
        "--out",
        tmp_path / "copy",
        "--plain-files",
    )
    assert [path.name for path in tmp_path.glob("copy/reports/*/[0-9]*")] == [
        "2024-01-02.csv"
    ]
    run("summary", *folder_args, "--experiment", 7, "--save", tmp_path / "summary")
    run("dashboard", *folder_args, "--out", tmp_path / "panels")
    for output_dir in ("summary", "panels/overview"):
        assert (
            store.spark.read.parquet(str(tmp_path / output_dir))
            .first()
            .experiment_number
            == 7
        )
    run("export", *folder_args, "--out", tmp_path / "out", "--experiment", 8)
    assert [path.name for path in tmp_path.glob("out/exp*")] == ["experiment_number=8"]

    run("csv-import", *folder_args, *store_args)
    assert "0, 1" in run("srm", *store_args)
    run("generate", *store_args, "2024-01-02")
    run("enrich", *store_args, "2024-01-02")
    totals = store.cohorts.read().select("user_pseudo_id", "total_revenue")
    assert dict(totals.collect()) == {'i,"da': 2.0, "ann": 4.99}


def test_csv_run_reuses_saved_subfolder_aliases(run, awkward_dir, tmp_path):
    path_args = "--data", awkward_dir, "--folder", tmp_path
    run("csv-load", *path_args, "--alias", "Spend", "iap", DAYS[0])
    run("csv-run", *path_args, DAYS[0], DAYS[1])
    assert (
        len(list(tmp_path.glob("Spend/*.csv"))) == 2 and not (tmp_path / "iap").exists()
    )
    assert (tmp_path / f"reports/9/{DAYS[0]}_D1.csv").is_dir()


def test_duplicate_members_are_preserved_in_store_and_csv_folder(
    spark, run, store, tmp_path
):
    lines = {
        "acquisitions": [
            "ann,7,0,,,,,",
            "ann,7,0,,,,,",
            "bob,7,1,,,,,",
            ",7,1,,,,,",
            ",7,1,,,,,",
        ],
        "ad": [",9,1,,,,"],
        "iap": ["ann,5"],
    }
    for dataset, body in lines.items():
        (tmp_path / "csv" / dataset).mkdir(parents=True)
        text = "\n".join([HEADERS[dataset], *body])
        (tmp_path / "csv" / dataset / "2024-01-01.csv").write_text(text)
    folder_args = ("--folder", tmp_path / "csv")
    store_args = ("--store", store.root)
    run("csv-import", *folder_args, *store_args)
    run("srm", *store_args)
    run("generate", *store_args, "2024-01-01")
    run("enrich", *store_args, "2024-01-01")
    run("csv-refresh", *folder_args, "2024-01-01")

    expected = [("ann", 5.0), ("ann", 5.0), ("bob", 0.0), (None, 0.0), (None, 0.0)]
    reports = read_cohort_reports(CsvDirectory(spark, str(tmp_path / "csv")))
    for totals in (store.cohorts.read(), csv_jobs.read_current_totals(reports)):
        assert_rows_equal(totals.select("user_pseudo_id", "total_revenue"), expected)


def test_report_runs_by_name(run, awkward_dir):
    assert "Unknown title" in run(
        "report", "--data", awkward_dir, "scorecards.list_experiments"
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["generate", "2024-02-30"], "invalid"),
        (["generate", "2024-01-02", "2024-01-01"], "before the start"),
        (["generate", "2024-01-02"], "no acquisitions are loaded"),
        (["dashboard", "--out", "unused", "--winsor-pct", "9"], "winsor_pct"),
    ],
)
def test_errors_exit_nonzero_with_message(run, store, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        run(*arguments, "--store", store.root)
    assert exc_info.value.code and message in capsys.readouterr().err
