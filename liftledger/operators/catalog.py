"""Experiment catalog with titles and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, when

from liftledger.columns import ACQUISITION_DATE, ARM, EXPERIMENT, USER, VARIANT_KEYS
from liftledger.operators.arms import BASELINE
from liftledger.operators.ordering import with_row_number

UNKNOWN_TITLE = "Unknown title"


def with_titles(experiments: DataFrame, titles: DataFrame | None) -> DataFrame:
    """Add each experiment's ``title``, defaulting to ``UNKNOWN_TITLE`` when it is missing."""
    if titles is None:
        return experiments.withColumn("title", lit(UNKNOWN_TITLE))
    return experiments.join(titles, EXPERIMENT, "left").fillna({"title": UNKNOWN_TITLE})


def experiment_overview(srm: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """Summarize each experiment's dates, duration, users and variants from the SRM report.

    The end date is ``p99_seen``, so late-arriving users do not extend it.
    """
    return with_titles(srm, titles).selectExpr(
        EXPERIMENT,
        "title",
        "first_seen AS start_date",
        "p99_seen AS end_date",
        "datediff(p99_seen, first_seen) + 1 AS duration_days",
        "coalesce(aggregate(counts, 0L, (total, users) -> total + users), 0) AS total_users",
        "array_size(counts) AS arms",
    )


def list_experiments(totals: DataFrame, titles: DataFrame | None = None) -> DataFrame:
    """List experiments that have cohorts, with row numbers and counts of cohorts awaiting revenue."""
    variant_cohorts = totals.groupBy(*VARIANT_KEYS, ACQUISITION_DATE).agg(
        F.min("last_day").alias("last_day")
    )
    cohort_stats = variant_cohorts.groupBy(EXPERIMENT).agg(
        count_distinct(ARM).alias("arms"),
        F.min(ARM).alias(BASELINE),
        count_distinct(ACQUISITION_DATE).alias("cohorts"),
        count_distinct(when(col("last_day") < 0, col(ACQUISITION_DATE))).alias(
            "waiting_cohorts"
        ),
        F.min(ACQUISITION_DATE).alias("first_cohort"),
        F.max(ACQUISITION_DATE).alias("last_cohort"),
    )
    user_counts = totals.groupBy(EXPERIMENT).agg(count_distinct(USER).alias("users"))
    summary = cohort_stats.join(user_counts, EXPERIMENT)
    numbered = with_row_number(with_titles(summary, titles), [], [EXPERIMENT])
    return numbered.select(EXPERIMENT, "position", "title", *summary.columns[1:])
