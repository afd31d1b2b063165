"""Command-line interface. Run ``python -m liftledger <command> --help`` for each job's usage."""

from __future__ import annotations

import argparse
import importlib
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from liftledger.columns import (
    ACQUISITIONS,
    AD,
    ARM,
    DATASETS,
    EXPERIMENT,
    IAP,
    COHORT_INDEX,
    VARIANT_KEYS,
)
from liftledger.functions.dates import day_bounds, in_range, parse_day
from liftledger.operators.metrics import METRICS, select_metric
from liftledger.operators.scorecards import TESTS, format_scorecard
from liftledger.plans import cohort_jobs, csv_jobs, daily_loads, report_jobs
from liftledger.plans.dashboard import (
    DashboardOptions,
    publish_dashboard,
    summarize_revenue,
)
from liftledger.plans.exports import publish_revenue_export
from liftledger.plans.rank_history import RankHistory
from liftledger.plans.refresh import (
    backfill_late_events,
    refresh_cohorts,
    refresh_tables,
)
from liftledger.queries.inputs import Inputs
from liftledger.scaling import releasing_steps
from liftledger.session import build_session
from liftledger.sources.csv_disk import KINDS, CsvDirectory, below, read_cohort_reports
from liftledger.sources.csv_folder import CsvFolder
from liftledger.sources.csv_layout import REPORTS
from liftledger.sources.files import exists
from liftledger.sources.srm_csv import read_srm_report, format_srm_report
from liftledger.sources.store import Store
from liftledger.streaming.daily import LATENESS_DAYS, feed_store
from liftledger.streaming.folder import feed_folder

Options = argparse.Namespace
# Maximum number of rows to print. Results with only a few rows per arm are printed in full.
SHOWN_ROWS = 200


def _show_all_rows(per_arm_df: DataFrame) -> None:
    per_arm_df.show(per_arm_df.count(), truncate=False)


def _open_csv_directory(spark: SparkSession, options: Options) -> CsvDirectory:
    return CsvDirectory(spark, options.folder, dict(options.alias), options.plain_files)


def _read_reports(spark: SparkSession, options: Options) -> CsvFolder:
    return read_cohort_reports(_open_csv_directory(spark, options), options.experiment)


def _load_member_totals(spark: SparkSession, options: Options) -> DataFrame:
    """Load member totals from a store or a CSV folder, optionally filtered to one experiment."""
    if options.store:
        cohorts = Store(spark, options.store).cohorts
        selected = [
            c for c in cohorts.states() if options.experiment in (None, c.experiment)
        ]
        return cohorts.read(selected)
    return csv_jobs.read_current_totals(_read_reports(spark, options))


def _open_or_create_store(spark: SparkSession, options: Options) -> Store:
    return Store(spark, options.store, buckets=options.buckets)


def refresh(spark: SparkSession, options: Options) -> None:
    """Run every stage, from raw events to cohorts with revenue."""
    store = _open_or_create_store(spark, options)
    events = Inputs(spark, options.data).events()
    refresh_tables(store, events, options.start, options.end, options.history_start)


def stream(spark: SparkSession, options: Options) -> None:
    """Ingest new event files, load finalized days, and update cohorts."""
    store = _open_or_create_store(spark, options)
    events = Inputs(spark, options.data).event_streams()
    for job in feed_store(store, events, options.start, options.lateness_days).values():
        job.query.awaitTermination()
    refresh_cohorts(store)


def load(spark: SparkSession, options: Options) -> None:
    """Load the missing days of one daily table. Overwriting days also repairs the cohorts."""
    store = Store(spark, options.store)
    dataset = options.dataset
    events = Inputs(spark, options.data).events(dataset)[dataset]
    daily_loads.load_daily(
        store, dataset, events, options.start, options.end, options.overwrite
    )
    cohort_jobs.repair_cohorts(store)


def reload_late(spark: SparkSession, options: Options) -> None:
    """Reload the days with late-arriving events, and repair the cohorts."""
    events = Inputs(spark, options.data).events(*options.datasets)
    backfill_late_events(Store(spark, options.store), events)


def srm(spark: SparkSession, options: Options) -> None:
    """Rebuild and print the sample ratio mismatch (SRM) report."""
    store = Store(spark, options.store)
    srm_df = cohort_jobs.publish_srm_report(
        store.daily[ACQUISITIONS].read(), store.srm_path
    )
    _show_all_rows(format_srm_report(srm_df).orderBy(EXPERIMENT))


def generate(spark: SparkSession, options: Options) -> None:
    """Create the cohorts for a date range."""
    cohort_jobs.generate_cohorts(
        Store(spark, options.store), options.start, options.end
    )


def enrich(spark: SparkSession, options: Options) -> None:
    """Add revenue to the cohorts acquired in a date range."""
    cohort_jobs.enrich_cohorts(Store(spark, options.store), options.start, options.end)


def summary(spark: SparkSession, options: Options) -> None:
    """Print or save total and ad revenue per arm, with the lift over the baseline."""
    summary_df = summarize_revenue(_load_member_totals(spark, options)).orderBy(
        EXPERIMENT, desc("metric"), ARM
    )
    if options.save:
        summary_df.write.parquet(options.save)
    else:
        _show_all_rows(summary_df)


def dashboard(spark: SparkSession, options: Options) -> None:
    """Write the dashboard tables and print the scorecard."""
    option_values = {
        field.name: getattr(options, field.name) for field in fields(DashboardOptions)
    }
    settings = DashboardOptions(**option_values)
    titles_df = (
        Inputs(spark, options.titles)["experiment_titles"] if options.titles else None
    )
    csv_path = f"{options.folder}/{csv_jobs.SRM_REPORT}"
    srm_path = options.srm or (
        Store(spark, options.store).srm_path if options.store else csv_path
    )
    srm_df = (
        read_srm_report(spark, srm_path)
        if options.srm or exists(spark, srm_path)
        else None
    )
    publish_args = options.out, settings, srm_df, titles_df
    if options.store:
        panels = publish_dashboard(_load_member_totals(spark, options), *publish_args)
    else:
        panels = csv_jobs.dashboard_from_files(
            _read_reports(spark, options), *publish_args
        )
    _show_all_rows(format_scorecard(panels["scorecard"]).orderBy(*VARIANT_KEYS))


def rank_history(spark: SparkSession, options: Options) -> None:
    """Add new cohorts to the stored rank test history, and print it."""
    history = RankHistory(spark, options.out)
    history.update(select_metric(_load_member_totals(spark, options), options.metric))
    _show_all_rows(history.read().orderBy(*VARIANT_KEYS, COHORT_INDEX))


def export(spark: SparkSession, options: Options) -> None:
    """Export each experiment's users with their revenue per calendar day."""
    args = options.out, options.run_date, options.experiment, options.plain_files
    if options.store:
        daily = Store(spark, options.store).daily
        publish_revenue_export(
            *[daily[name].read() for name in (ACQUISITIONS, AD, IAP)], *args
        )
    else:
        csv_jobs.export_from_files(
            _open_csv_directory(spark, options).read(below(*DATASETS)), *args
        )


def compact(spark: SparkSession, options: Options) -> None:
    """Compact a store's ledger runs, and print the obsolete folders."""
    print(*Store(spark, options.store).cohorts.compact_ledger(), sep="\n")


def csv_run(spark: SparkSession, options: Options) -> None:
    """Run every stage from raw events into a CSV folder: daily files, SRM and cohort reports."""
    events = Inputs(spark, options.data).events()
    directory = _open_csv_directory(spark, options)
    date_args = options.start, options.end, options.history_start
    report_jobs.refresh_from_events(events, directory, *date_args)


def csv_stream(spark: SparkSession, options: Options) -> None:
    """Ingest new event files, write finalized days, and update reports."""
    events = Inputs(spark, options.data).event_streams()
    feed_folder(
        _open_csv_directory(spark, options),
        events,
        options.start,
        options.lateness_days,
    )


def csv_load(spark: SparkSession, options: Options) -> None:
    """Write the missing daily files of a CSV folder from raw events."""
    events = Inputs(spark, options.data).events()
    date_args = (options.start, options.end)
    csv_jobs.write_daily_files(
        events, _open_csv_directory(spark, options), *date_args, options.history_start
    )


def csv_refresh(spark: SparkSession, options: Options) -> None:
    """Refresh a CSV folder's SRM report and cohort reports in place."""
    directory = _open_csv_directory(spark, options)
    report_jobs.refresh_folder(
        directory.read(below(*KINDS)), directory, options.start, options.end
    )


def csv_repair(spark: SparkSession, options: Options) -> None:
    """Recompute daily revenue in a CSV folder's reports after daily files have been replaced."""
    directory = _open_csv_directory(spark, options)
    report_jobs.repair_reports(directory.read(below(AD, IAP, REPORTS)), directory)


def csv_members(spark: SparkSession, options: Options) -> None:
    """Reconcile report members for a date range after acquisition files have been replaced."""
    directory = _open_csv_directory(spark, options)
    file_filter = in_range("file_date", options.start, options.end) | below(AD, IAP)
    report_jobs.reconcile_members(directory.read(file_filter), directory)


def csv_copy(spark: SparkSession, options: Options) -> None:
    """Copy a CSV folder's reports into an empty folder, skipping superseded ones."""
    source = _open_csv_directory(spark, options)
    aliases = {name: kind for kind, name in source.layout.subfolders.items()}
    target = CsvDirectory(spark, options.out, aliases, options.plain_files)
    report_jobs.copy_current_reports(
        read_cohort_reports(source, options.experiment), target
    )


def csv_replaced(spark: SparkSession, options: Options) -> None:
    """List the superseded reports in a CSV folder."""
    print(*_open_csv_directory(spark, options).superseded(), sep="\n")


def csv_import(spark: SparkSession, options: Options) -> None:
    """Import a CSV folder's daily files into a store."""
    folder = _open_csv_directory(spark, options).read(below(*DATASETS))
    for dataset in DATASETS:
        csv_jobs.import_daily(folder, Store(spark, options.store), dataset)


def report(spark: SparkSession, options: Options) -> None:
    """Run a predefined report, and print its first rows or save the full result."""
    report_df = options.name(spark, options.data)
    if options.save:
        report_df.write.parquet(options.save)
    else:
        report_df.show(SHOWN_ROWS, truncate=False)


def _find_report(name: str) -> Callable[[SparkSession, str], DataFrame]:
    module, _, function = name.partition(".")
    try:
        return getattr(
            importlib.import_module(f"liftledger.queries.{module}"), function
        )
    except (ModuleNotFoundError, AttributeError):
        raise argparse.ArgumentTypeError(f"there is no report {name!r}") from None


# Argument definitions shared across commands.
ARGUMENTS = {
    "--data": {"required": True, "help": "folder of input tables"},
    "--store": {"required": True, "help": "root of the stored tables"},
    "--folder": {"required": True, "help": "root of a CSV folder"},
    "--alias": {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "KIND"),
        "help": "the CSV folder's subfolder NAME holds acquisitions, ad, iap or reports",
    },
    "--out": {"required": True, "help": "folder for the results"},
    "--save": {"help": "new folder for the result, which is otherwise printed"},
    "name": {"type": _find_report, "help": "such as scorecards.scorecard_welch"},
    "dataset": {"choices": DATASETS},
    "datasets": {"choices": DATASETS, "nargs": "+"},
    "--srm": {
        "help": "the sample-ratio report; by default that of the store or folder"
    },
    "--plain-files": {
        "action": "store_true",
        "help": "write each CSV whole, not as parts",
    },
    "start": {"type": parse_day, "help": "first day, as YYYY-MM-DD"},
    "end": {"type": parse_day, "nargs": "?", "help": "last day; by default the first"},
    "--history-start": {"type": parse_day, "help": "first day of acquisitions"},
    "--buckets": {
        "type": int,
        "help": "split a new store into so many buckets of users",
    },
    "--lateness-days": {
        "type": int,
        "default": LATENESS_DAYS,
        "help": "until a day closes",
    },
    "--overwrite": {"action": "store_true", "help": "load finished days again"},
    "--run-date": {
        "type": parse_day,
        "default": date.today(),
        "help": "by default today",
    },
    "--experiment": {"type": int, "help": "only this experiment"},
    "--titles": {"help": "folder that holds experiment_titles.parquet"},
    "--metric": {"choices": METRICS},
    "--test": {"choices": TESTS},
    "--positive": {
        "action": "store_true",
        "help": "keep only users who earned something",
    },
    "--winsor-pct": {"type": float, "help": "percent to clip at each end, 0 to 3"},
    "--lo": {"type": float, "help": "lowest value in the box plot and histogram"},
    "--hi": {"type": float, "help": "highest value in the box plot and histogram"},
    "--log-scale": {"action": "store_true", "help": "box plot for a logarithmic axis"},
    "--bins": {"type": int, "help": "number of histogram bins"},
}
DEFAULTS = {
    "end": None,
    "experiment": None,
    "plain_files": False,
    **vars(DashboardOptions()),
}
# Arguments per command. "|" marks a mutually exclusive group, of which exactly one is required.
COMMANDS = {
    refresh: "--data --store start end --history-start --buckets",
    stream: "--data --store start --lateness-days --buckets",
    load: "--data --store dataset start end --overwrite",
    reload_late: "--data --store datasets",
    srm: "--store",
    generate: "--store start end",
    enrich: "--store start end",
    compact: "--store",
    summary: "--store|--folder --alias --experiment --save",
    dashboard: "--store|--folder --alias --experiment --out --titles --srm"
    " --metric --test --positive --winsor-pct --lo --hi --log-scale --bins",
    rank_history: "--store|--folder --alias --out --metric",
    export: "--store|--folder --alias --experiment --out --run-date --plain-files",
    csv_run: "--data --folder --alias start end --history-start --plain-files",
    csv_stream: "--data --folder --alias start --lateness-days --plain-files",
    csv_load: "--data --folder --alias start end --history-start --plain-files",
    csv_refresh: "--folder --alias start end --plain-files",
    csv_repair: "--folder --alias --plain-files",
    csv_members: "--folder --alias start end --plain-files",
    csv_copy: "--folder --alias --experiment --out --plain-files",
    csv_replaced: "--folder --alias",
    csv_import: "--folder --alias --store",
    report: "--data name --save",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subparser per command."""
    parser = argparse.ArgumentParser(
        "liftledger", description="Revenue analytics for A/B tests."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, arg_spec in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flags in (argument.split("|") for argument in arg_spec.split()):
            if len(flags) == 1:
                subparser.add_argument(flags[0], **ARGUMENTS[flags[0]])
                continue
            exclusive_group = subparser.add_mutually_exclusive_group(required=True)
            for flag in flags:
                exclusive_group.add_argument(flag, help=ARGUMENTS[flag]["help"])
        subparser.set_defaults(run=handler, **DEFAULTS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested command. Exit with an error message on invalid arguments or input."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("liftledger").setLevel(logging.INFO)
    try:
        if "start" in options:
            day_bounds(options.start, options.end)
        with releasing_steps():
            options.run(build_session(), options)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
