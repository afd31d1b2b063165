"""Jobs that build and publish the dashboard tables for all experiments at once."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from liftledger.columns import COHORT_KEYS, EXPERIMENT, COHORT_INDEX, VARIANT_KEYS
from liftledger.operators.catalog import experiment_overview
from liftledger.operators.curves import cumulative_curve
from liftledger.operators.metrics import validate_metric, positive_only, select_metric
from liftledger.operators.profiles import (
    DEFAULT_BINS,
    box_stats,
    validate_bins,
    revenue_histogram,
)
from liftledger.operators.scorecards import validate_test, revenue_summary, scorecard
from liftledger.operators.significance import (
    arms_over_time,
    mann_whitney_over_time,
    prob_beats_baseline_over_time,
    welch_over_time,
)
from liftledger.operators.winsor import winsorize
from liftledger.scaling import checkpoint, distinct_values, union_all
from liftledger.session import run_concurrently
from liftledger.sources.files import exists
from liftledger.sources.partitions import read_partitions, write_snapshot
from liftledger.sources.schemas import REPORT_ROWS, Schema, enforce_schema

log = logging.getLogger(__name__)

MAX_WINSOR_PCT = 3
_OPTIONAL_PANELS = {"overview", "progress"}


@dataclass(frozen=True)
class DashboardOptions:
    """Metric, test and chart settings for the dashboard.

    ``positive`` filters the scorecard, box plot and histogram to members with positive revenue; the
    time series are unaffected. ``lo``, ``hi``, ``log_scale`` and ``bins`` configure the value axis
    of the box plot and histogram.
    """

    metric: str = "total"
    test: str = "welch"
    positive: bool = False
    winsor_pct: float = 0
    lo: float = 0.0
    hi: float | None = None
    log_scale: bool = False
    bins: int = DEFAULT_BINS

    def __post_init__(self) -> None:
        validate_metric(self.metric)
        validate_test(self.test)
        validate_bins(self.bins)
        if not isinstance(self.positive, bool):
            raise ValueError(f"positive must be True or False, not {self.positive!r}")
        is_number = isinstance(self.winsor_pct, int | float)
        if not (is_number and 0 <= self.winsor_pct <= MAX_WINSOR_PCT):
            raise ValueError(
                f"winsor_pct must be 0 to {MAX_WINSOR_PCT}, not {self.winsor_pct!r}"
            )
        if self.hi is not None and self.hi < self.lo:
            raise ValueError(f"the value axis cannot run from {self.lo} to {self.hi}")


def _panel_builders(
    totals: DataFrame, options: DashboardOptions
) -> dict[str, Callable[[], DataFrame]]:
    metric = options.metric
    test = options.test
    winsor_pct = options.winsor_pct
    rows = select_metric(totals, metric)
    chart_rows = winsorize(
        positive_only(rows) if options.positive else rows, winsor_pct
    )
    looks = checkpoint(welch_over_time(rows, winsor_pct))
    return {
        "scorecard": lambda: scorecard(
            totals, metric, test, winsor_pct, options.positive
        ),
        "box": lambda: box_stats(chart_rows, options.lo, options.hi, options.log_scale),
        "histogram": lambda: revenue_histogram(
            chart_rows, options.bins, options.lo, options.hi
        ),
        "curve": lambda: cumulative_curve(rows, winsor_pct),
        "p_value": lambda: (
            looks if test == "welch" else mann_whitney_over_time(rows, winsor_pct)
        ),
        "probability": lambda: prob_beats_baseline_over_time(looks),
    }


def publish_dashboard(
    totals: DataFrame,
    root: str,
    options: DashboardOptions | None = None,
    srm: DataFrame | None = None,
    titles: DataFrame | None = None,
    cohorts: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the panel tables from member totals, overwrite them under ``root``, and return them.

    Passing the ``srm`` report adds an ``overview`` panel, and passing all ``cohorts`` adds a
    per-arm ``progress`` panel. If either is omitted, any existing table for its panel is truncated.
    """
    spark = totals.sparkSession
    options = options or DashboardOptions()
    totals = enforce_schema(totals, REPORT_ROWS, "the cohort reports")
    builders = _panel_builders(totals, options)
    if srm is not None:
        builders["overview"] = lambda: experiment_overview(srm, titles)
        missing_from_srm = set(distinct_values(totals, EXPERIMENT)) - set(
            distinct_values(srm, EXPERIMENT)
        )
        for experiment in sorted(missing_from_srm):
            log.warning(
                "Experiment %d has no sample-ratio row, so it has no overview",
                experiment,
            )
    if cohorts is not None:
        rows = select_metric(totals, options.metric)
        builders["progress"] = lambda: arms_over_time(rows, cohorts)
    for name in _OPTIONAL_PANELS - set(builders):
        if exists(spark, f"{root}/{name}"):
            write_snapshot(
                totals.select(EXPERIMENT).limit(0), f"{root}/{name}", "parquet"
            )

    def publish_panel(name: str) -> Schema:
        panel = builders[name]()
        write_snapshot(panel, f"{root}/{name}", "parquet")
        return dict(panel.dtypes)

    schemas = run_concurrently(spark, publish_panel, builders)
    return {
        name: read_partitions(spark, f"{root}/{name}", schemas[name])
        for name in builders
    }


def panel_headline_metrics(panels: dict[str, DataFrame]) -> DataFrame:
    """Union the main panels' headline metrics into a long table of ``figure`` by ``position``."""
    metrics = {
        "arpu": panels["scorecard"].selectExpr(*VARIANT_KEYS, "0", "arpu"),
        "box": panels["box"].selectExpr(
            *VARIANT_KEYS, "stack(3, 1, q1, 2, median, 3, q3)"
        ),
        "histogram": panels["histogram"].selectExpr(*VARIANT_KEYS, "bin", "double(n)"),
        "curve": panels["curve"].select(
            *VARIANT_KEYS, COHORT_INDEX, "cumulative_revenue"
        ),
        "p_value": panels["p_value"].select(*VARIANT_KEYS, COHORT_INDEX, "p_value"),
    }
    return union_all(
        df.toDF(*VARIANT_KEYS, "position", "figure").select(
            *VARIANT_KEYS, lit(name).alias("panel"), "position", "figure"
        )
        for name, df in metrics.items()
    )


def summarize_revenue(totals: DataFrame) -> DataFrame:
    """Return ``revenue_summary``, logging how many cohorts are included and which are skipped."""
    cohorts = totals.groupBy(*COHORT_KEYS).agg(F.max("last_day")).collect()
    skipped = [
        f"{experiment}/{day}"
        for experiment, day, last_day in sorted(cohorts)
        if last_day < 0
    ]
    log.info("Summarizing %d cohorts", len(cohorts) - len(skipped))
    if skipped:
        log.warning(
            "Skipping %d cohorts without revenue: %s", len(skipped), ", ".join(skipped)
        )
    return revenue_summary(totals)
