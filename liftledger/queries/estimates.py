"""Estimation queries: sketches, bootstrap confidence intervals and predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import ACQUISITION_DATE, USER
from liftledger.operators import bootstrap, prediction, sketches
from liftledger.operators.metrics import select_metrics
from liftledger.plans.models import train_and_evaluate
from liftledger.queries.inputs import Inputs
from liftledger.session import new_run_folder

PERCENTILES = (25, 50, 75, 90, 97, 99)


def approx_cumulative_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct active users per arm."""
    return sketches.approx_active_users(Inputs(spark, data_dir)["user_events"])


def approx_variant_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate revenue percentiles per arm and metric in a single scan."""
    metrics = select_metrics(Inputs(spark, data_dir)["report_rows"])
    return sketches.approx_variant_quantiles(metrics, PERCENTILES, ["metric"])


def approx_winsorized_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ARPU and lift with revenue winsorized at approximate bounds."""
    return sketches.approx_winsorized_arpu(Inputs(spark, data_dir).rows())


def bootstrap_arpu_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each arm's ARPU difference from the baseline."""
    return bootstrap.bootstrap_arpu_interval(Inputs(spark, data_dir).rows())


def predict_user_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict day 3-13 revenue from days 0-2, and score held-out users."""
    inputs = Inputs(spark, data_dir)
    examples = prediction.build_revenue_examples(inputs.events(), inputs.latest_day())
    model_path = new_run_folder(spark, "revenue-model")
    predictions = train_and_evaluate(
        examples, prediction.train_revenue_model, model_path
    )
    return predictions.select(
        ACQUISITION_DATE, USER, "actual_revenue", "predicted_revenue"
    )


def payer_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to predict next-week payers from install-day data, and score held-out users."""
    inputs = Inputs(spark, data_dir)
    examples = prediction.build_payer_examples(inputs.events(), inputs.latest_day())
    model_path = new_run_folder(spark, "payer-model")
    predictions = train_and_evaluate(examples, prediction.train_payer_model, model_path)
    return predictions.select(ACQUISITION_DATE, USER, "paid", "probability")
