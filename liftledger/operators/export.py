"""Export each experiment's users and their revenue by calendar day for external analysis.

Most users generate revenue on only a few days, so it is stored in sparse date-to-amount maps until
``calendar_revenue_pivot`` zero-fills the missing days in the final step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from liftledger.columns import AD, DAY, IAP, REVENUE_DATASETS, USER
from liftledger.functions.scalars import all_not_null, sum_or_zero
from liftledger.operators.acquisitions import experiment_members
from liftledger.operators.coverage import union_datasets

# Maps each revenue dataset to the dates of its export columns D0, D1, etc.
Calendars = Mapping[str, Sequence[date]]


def daily_amounts(daily_ad: DataFrame, daily_iap: DataFrame) -> DataFrame:
    """Sum ``amount`` by dataset, user and day, dropping rows with a null user or day."""
    combined = union_datasets(
        {
            AD: daily_ad.selectExpr(USER, DAY, "revenue_sum AS amount"),
            IAP: daily_iap.selectExpr(USER, DAY, "total_usd_revenue AS amount"),
        }
    )
    valid_rows = combined.filter(all_not_null(USER, DAY))
    return valid_rows.groupBy(USER, DAY, "dataset").agg(
        sum_or_zero("amount").alias("amount")
    )


def build_calendars(amounts: DataFrame) -> Calendars:
    """Collect each dataset's distinct dates in ascending order."""
    days = sorted(amounts.select(DAY, "dataset").distinct().collect())
    return {
        name: [day for day, dataset in days if dataset == name]
        for name in REVENUE_DATASETS
    }


def experiment_revenue_export(
    acquisitions: DataFrame, amounts: DataFrame, experiment: int | None = None
) -> DataFrame:
    """Join each experiment's users to their revenue history, including pre-enrollment revenue."""
    entries_sql = f"collect_list(({DAY}, amount))"
    history_cols = [
        expr(
            f"map_from_entries({entries_sql} FILTER (WHERE dataset = '{name}')) AS {name}_days"
        )
        for name in REVENUE_DATASETS
    ]
    users = experiment_members(acquisitions, experiment)
    return users.join(amounts, USER, "left").groupBy(*users.columns).agg(*history_cols)


def calendar_revenue_pivot(export: DataFrame, calendars: Calendars) -> DataFrame:
    """Convert each dataset's revenue map to a dense array over its calendar, and add totals."""
    columns = []
    for name, days in calendars.items():
        date_literals = ", ".join(f"DATE'{day}'" for day in days)
        columns += [
            f"""if(cardinality({name}_days) > 0,
                   transform(array({date_literals})::array<date>, day -> coalesce({name}_days[day], 0)),
                   array_repeat(0D, {len(days)})) AS {name}_by_day""",
            f"""coalesce(aggregate(map_values({name}_days), 0D, (total, day) -> total + day), 0)
                AS total_{name}_revenue""",
        ]
    dense = export.selectExpr("*", *columns).drop(
        *[f"{name}_days" for name in calendars]
    )
    return dense.withColumn(
        "total_revenue", expr("total_ad_revenue + total_iap_revenue")
    )
