"""Compare arms and campaigns on revenue, retention, conversion and progression from raw events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from liftledger.columns import VARIANT_KEYS
from liftledger.operators import adjustments, engagement, significance
from liftledger.operators.acquisitions import cohort_members
from liftledger.operators.cohorts import with_member_totals
from liftledger.operators.revenue import daily_ad_revenue
from liftledger.operators.scorecards import scorecard, segment_scorecard
from liftledger.queries.inputs import Inputs
from liftledger.scaling import checkpoint


def _first_week_revenue(inputs: Inputs, attributes: Sequence[str]) -> DataFrame:
    return engagement.fixed_horizon_revenue(
        inputs.members(attributes), inputs.revenue()
    )


def events_to_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's ARPU and Welch's t-test from raw events, without intermediate tables."""
    inputs = Inputs(spark, data_dir)
    totals = checkpoint(with_member_totals(inputs.earning_members(), inputs.revenue()))
    scorecard_df = scorecard(totals, quartiles=False)
    return scorecard_df.selectExpr(
        *VARIANT_KEYS, "users", "total_revenue revenue", "arpu", "std_dev", "p_value"
    )


def fixed_horizon_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms on first-week revenue, so every member has the same observation window."""
    inputs = Inputs(spark, data_dir)
    members = engagement.filter_mature_members(
        inputs.members(), inputs.latest_day(), engagement.DAYS_PER_WEEK
    )
    scorecard_df = scorecard(
        checkpoint(engagement.fixed_horizon_revenue(members, inputs.revenue()))
    )
    return scorecard_df.select(*VARIANT_KEYS, "members", "arpu", "median", "p_value")


def scorecard_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare arms on first-week revenue within each country, to show how the effect varies."""
    return segment_scorecard(
        _first_week_revenue(Inputs(spark, data_dir), ["country"]), "country"
    )


def scorecard_as_known_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point-in-time scorecard for each past day."""
    inputs = Inputs(spark, data_dir)
    return significance.scorecard_as_known_daily(
        cohort_members(inputs.enrolled), inputs.revenue()
    )


def arpu_by_age_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's retention and lifetime value curves by days since acquisition."""
    inputs = Inputs(spark, data_dir)
    members = cohort_members(inputs.enrolled)
    user_events = inputs["user_events"]
    return engagement.arpu_by_age_day(
        members, user_events, inputs.revenue(), inputs.latest_day()
    )


def arpu_curve_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each arm's day-90 cumulative ARPU from its first two weeks."""
    inputs = Inputs(spark, data_dir)
    members = cohort_members(inputs.enrolled)
    return engagement.arpu_curve_forecast(
        members, inputs.revenue(), inputs.latest_day()
    )


def payer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each arm's payer conversion rate and time to first purchase."""
    inputs = Inputs(spark, data_dir)
    return engagement.payer_conversion(inputs.members(), inputs["currency_events"])


def product_revenue_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IAP revenue by product and arm, to distinguish an offer's lift from cannibalization."""
    inputs = Inputs(spark, data_dir)
    return engagement.product_revenue_by_arm(
        inputs.earning_members(), inputs["currency_events"]
    )


def ad_engagement_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ad viewers, impressions and ad revenue for each arm."""
    inputs = Inputs(spark, data_dir)
    return engagement.ad_engagement_by_arm(
        inputs.members(), daily_ad_revenue(inputs["ad_events"])
    )


def progress_funnel_by_arm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the game progression funnel for each arm."""
    inputs = Inputs(spark, data_dir)
    daily_ad = daily_ad_revenue(inputs["ad_events"])
    return engagement.progress_funnel_by_arm(inputs.members(), daily_ad)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-week revenue from new users by campaign and install week."""
    inputs = Inputs(spark, data_dir)
    return engagement.campaign_revenue(inputs.acquisitions(["name"]), inputs.revenue())


def rebalanced_arpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-week ARPU with each arm reweighted to the experiment's country and medium mix."""
    dimensions = ["country", "medium"]
    return adjustments.rebalanced_arpu(
        _first_week_revenue(Inputs(spark, data_dir), dimensions), dimensions
    )


def covariate_adjusted_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each arm's effect on first-week revenue, controlling for country."""
    revenue = _first_week_revenue(Inputs(spark, data_dir), ["country"])
    return adjustments.covariate_adjusted_effect(revenue, "country")
