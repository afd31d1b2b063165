"""Cumulative revenue and significance time series over an experiment's cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftledger.columns import ACQUISITION_DATE, COHORT_KEYS, EXPERIMENT
from liftledger.operators import significance
from liftledger.operators.curves import cumulative_curve
from liftledger.operators.expanding import BOUND_COLUMNS, LOOK_KEYS
from liftledger.plans.rank_history import RankHistory
from liftledger.queries.inputs import Inputs
from liftledger.scaling import broadcast_if_small
from liftledger.session import new_run_folder


def cumulative_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative users, revenue and ARPU per arm across cohorts."""
    return cumulative_curve(Inputs(spark, data_dir).rows(), unique_members=True)


def cumulative_arpu_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative ARPU per arm from winsorized ad revenue."""
    curve = cumulative_curve(
        Inputs(spark, data_dir).rows("ad"), winsor_pct=1, unique_members=True
    )
    return curve.select(
        *LOOK_KEYS, "cumulative_users", "cumulative_revenue", "cumulative_arpu"
    )


def welch_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test against the baseline after each cohort."""
    return significance.welch_over_time(Inputs(spark, data_dir).rows()).drop(
        "prob_beats_baseline"
    )


def welch_over_time_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Welch's t-test after each cohort, recomputing winsorization bounds for each pair of arms."""
    interim_results = significance.welch_over_time(
        Inputs(spark, data_dir).rows(), winsor_pct=1
    )
    return interim_results.select(
        *LOOK_KEYS, *BOUND_COLUMNS, "p_value", "prob_beats_baseline"
    )


def mann_whitney_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test against the baseline after each cohort."""
    return significance.mann_whitney_over_time(Inputs(spark, data_dir).rows()).drop(
        "method"
    )


def extend_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the Mann-Whitney series without each experiment's latest cohort, then add it incrementally."""
    rows = Inputs(spark, data_dir).rows()
    latest_cohorts = broadcast_if_small(
        rows.groupBy(EXPERIMENT).agg(F.max(ACQUISITION_DATE).alias(ACQUISITION_DATE))
    )
    history = RankHistory(spark, new_run_folder(spark, "rank-history"))
    history.update(rows.join(latest_cohorts, COHORT_KEYS, "left_anti"))
    history.update(rows)
    return history.read().drop("method")


def mann_whitney_over_time_winsorized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Mann-Whitney U test after each cohort, recomputing winsorization bounds for each pair of arms."""
    interim_results = significance.mann_whitney_over_time(
        Inputs(spark, data_dir).rows(), winsor_pct=1
    )
    return interim_results.select(*LOOK_KEYS, "u", "p_value")


def prob_beats_baseline_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that an arm's IAP ARPU exceeds the baseline's after each cohort."""
    interim_results = significance.welch_over_time(Inputs(spark, data_dir).rows("iap"))
    return significance.prob_beats_baseline_over_time(interim_results)


def significance_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each arm first reached significance, how often it was significant and whether it stayed so."""
    interim_results = significance.welch_over_time(Inputs(spark, data_dir).rows())
    return significance.significance_crossings(interim_results)


def sequential_test_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an always-valid sequential p-value alongside the Welch p-value after each cohort."""
    interim_results = significance.welch_over_time(Inputs(spark, data_dir).rows())
    return significance.sequential_test(interim_results)
