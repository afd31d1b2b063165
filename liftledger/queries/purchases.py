"""Purchase deduplication and spender ranking queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from liftledger.operators import revenue
from liftledger.queries.inputs import Inputs


def dedup_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated purchases with the number of times each was logged."""
    return revenue.dedup_purchases(Inputs(spark, data_dir)["currency_events"])


def ranked_spenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's paying users by spend."""
    daily_spend = revenue.daily_iap_revenue(Inputs(spark, data_dir)["currency_events"])
    return revenue.rank_spenders(daily_spend)


def duplicate_purchase_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the revenue impact of deduplication and the likely duplicates it misses."""
    return revenue.duplicate_purchase_impact(Inputs(spark, data_dir)["currency_events"])
