"""Arm comparisons built from stored reports: scorecards, distribution charts and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from liftledger.columns import (
    ACQUISITION_DATE,
    ARM,
    COHORT_KEYS,
    EXPERIMENT,
    MEMBER_KEYS,
    USER,
    VALUE,
    VARIANT_KEYS,
)
from liftledger.operators import catalog, profiles, scorecards, verdicts, welch
from liftledger.operators.metrics import (
    LOG_AXIS_FLOOR,
    positive_only,
    explode_by_conditions,
)
from liftledger.operators.rank_test import mann_whitney_test
from liftledger.operators.winsor import winsorize, winsorize_per_variant
from liftledger.plans import dashboard
from liftledger.plans.dashboard import DashboardOptions
from liftledger.plans.refresh import refresh_tables
from liftledger.queries.inputs import Inputs
from liftledger.scaling import checkpoint, union_all
from liftledger.session import new_run_folder

_AXIS_FILTERS = {"linear": "true", "log": f"{VALUE} >= {LOG_AXIS_FLOOR}"}


def scorecard_welch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main scorecard: revenue, ARPU, quartiles, lift and Welch's t-test per arm."""
    return scorecards.scorecard(Inputs(spark, data_dir)["report_rows"]).drop("members")


def scorecard_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each arm with the baseline using the Mann-Whitney U test, which is robust to outliers."""
    return mann_whitney_test(Inputs(spark, data_dir).rows()).drop("method")


def scorecard_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard with revenue winsorized at the 1st and 99th percentiles."""
    totals = Inputs(spark, data_dir)["report_rows"]
    return scorecards.scorecard(totals, winsor_pct=1, quartiles=False).drop(
        "members", "users"
    )


def scorecard_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard for paying users, using winsorized IAP revenue and the Mann-Whitney U test."""
    totals = Inputs(spark, data_dir)["report_rows"]
    scorecard = scorecards.scorecard(
        totals, "iap", "mann_whitney", winsor_pct=1, positive=True
    )
    return scorecard.select(
        *VARIANT_KEYS, "users", "iap_revenue", "arpu", "median", "lift_pct", "p_value"
    )


def scorecard_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scorecard with values formatted for display."""
    scorecard = scorecards.scorecard(
        Inputs(spark, data_dir)["report_rows"], quartiles=False
    )
    return scorecards.format_scorecard(scorecard)


def scorecard_option_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scorecard for 24 option combinations as a sensitivity analysis."""
    return scorecards.scorecard_option_grid(Inputs(spark, data_dir)["report_rows"])


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and ad revenue per arm, with lift, for cohorts whose revenue is available."""
    return dashboard.summarize_revenue(Inputs(spark, data_dir)["report_rows"])


def list_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the experiments that have stored reports, with their cohort status."""
    inputs = Inputs(spark, data_dir)
    return catalog.list_experiments(inputs["report_rows"], inputs["experiment_titles"])


def winsorize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every report row with revenue winsorized per experiment, then per arm."""
    winsorized = winsorize_per_variant(Inputs(spark, data_dir).rows(), [1])
    return winsorized.select(*MEMBER_KEYS, VALUE, "pooled_value", "arm_value")


def cohort_rank_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test per cohort on users with positive revenue (exact for small samples)."""
    results = mann_whitney_test(
        positive_only(Inputs(spark, data_dir).rows()), [ACQUISITION_DATE]
    )
    return results.select(
        *COHORT_KEYS, ARM, "n_baseline", "n_variant", "u", "method", "p_value"
    )


def aa_split_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 32 A/A tests on each baseline to count false positives from Welch's t-test."""
    return welch.aa_split_tests(Inputs(spark, data_dir).rows())


def corrected_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the Holm correction to Welch p-values for multiple comparisons against one baseline."""
    p_values = welch.welch_test(Inputs(spark, data_dir).rows()).select(
        *VARIANT_KEYS, "p_value"
    )
    return verdicts.holm_correction(p_values)


def detectable_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comparison's minimum detectable lift and the per-arm sample size to detect a 10% lift."""
    return verdicts.minimum_detectable_lift(Inputs(spark, data_dir).rows())


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics per arm for linear and logarithmic axes."""
    rows = explode_by_conditions(Inputs(spark, data_dir).rows(), "axis", _AXIS_FILTERS)
    return profiles.box_stats(rows, by=["axis"])


def box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every box plot data point with its user ID and an outlier flag."""
    rows = explode_by_conditions(Inputs(spark, data_dir).rows(), "axis", _AXIS_FILTERS)
    points = profiles.box_points(rows, by=["axis"])
    return points.select(*COHORT_KEYS, USER, "axis", ARM, VALUE, "is_outlier")


def revenue_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-arm histograms of all revenue values and of winsorized positive values."""
    rows = Inputs(spark, data_dir).rows()
    selections = {"all": rows, "positive_winsorized": winsorize(positive_only(rows), 1)}
    combined = union_all(
        df.withColumn("selection", lit(name)) for name, df in selections.items()
    )
    return profiles.revenue_histogram(combined, by=["selection"])


def experiment_dashboard(
    spark: SparkSession, data_dir: str, options: DashboardOptions | None = None
) -> DataFrame:
    """Publish every dashboard panel from the stored reports and return the headline metrics."""
    totals = Inputs(spark, data_dir)["report_rows"]
    output_dir = new_run_folder(spark, "dashboard")
    return dashboard.panel_headline_metrics(
        dashboard.publish_dashboard(totals, output_dir, options)
    )


def events_to_dashboard(
    spark: SparkSession, data_dir: str, options: DashboardOptions | None = None
) -> DataFrame:
    """Refresh all tables from raw events, publish the dashboard and return its metrics with experiment titles."""
    inputs = Inputs(spark, data_dir)
    store = inputs.new_store()
    titles = inputs["experiment_titles"]
    refresh_tables(store, inputs.events(), *inputs.days())
    totals = checkpoint(store.cohorts.read())
    output_dir = f"{store.root}/dashboard"
    panels = dashboard.publish_dashboard(
        totals, output_dir, options, store.srm_report(), titles
    )
    metrics = catalog.with_titles(dashboard.panel_headline_metrics(panels), titles)
    return metrics.select(EXPERIMENT, "title", ARM, "panel", "position", "figure")
