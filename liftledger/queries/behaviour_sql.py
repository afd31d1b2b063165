"""DuckDB SQL equivalents of the ``behaviour`` queries, except ``covariate_adjusted_effect``."""

from liftledger.queries.shared_sql import (
    EVENT_CTES,
    MAX_PROGRESS_AGGS,
    LATEST_DAY,
    VARIANT,
    normal_p_value_sql,
    sample_stats_sql,
    member_totals_sql,
    welch,
    welch_by_arm_sql,
)


def _first_week_totals_sql(members_table: str = "members", keep: str = "true") -> str:
    return member_totals_sql(
        f"(SELECT *, 6 AS last_day FROM {members_table} WHERE {keep})"
    )


def _join_member_events_sql(events_table: str) -> str:
    return f"""members m LEFT JOIN {events_table} e
               ON e.user_pseudo_id = m.user_pseudo_id AND e.event_date >= m.acquisition_date"""


EVENTS_TO_SCORECARD = f"""{EVENT_CTES}, totals AS {member_totals_sql("earning")}
    SELECT s.*, p_value
    FROM (SELECT {VARIANT}, count(DISTINCT user_pseudo_id) AS users, sum(value) AS revenue,
                 avg(value) AS arpu, stddev_samp(value) AS std_dev
          FROM totals GROUP BY 1, 2) s
    JOIN {welch_by_arm_sql("totals")} USING ({VARIANT})"""

FIXED_HORIZON_SCORECARD = f"""{EVENT_CTES},
    totals AS {_first_week_totals_sql(keep=f"acquisition_date + 6 <= {LATEST_DAY}")}
    SELECT {VARIANT}, n_b AS members, mean_b AS arpu, median, p_value
    FROM (SELECT {VARIANT}, median(value) AS median FROM totals GROUP BY 1, 2)
    JOIN {welch_by_arm_sql("totals")} USING ({VARIANT})"""

SCORECARD_BY_COUNTRY = f"""{EVENT_CTES}, totals AS {_first_week_totals_sql()},
    baselines AS (
        SELECT {VARIANT}, country, {sample_stats_sql("a")} FROM totals GROUP BY 1, 2, 3
        QUALIFY experiment_group = min(experiment_group) OVER (PARTITION BY experiment_number)),
    pairs AS (
        SELECT b.*, n_a, mean_a, var_a
        FROM (SELECT {VARIANT}, country, {sample_stats_sql("b")} FROM totals GROUP BY 1, 2, 3) b
        LEFT JOIN baselines a
          ON a.experiment_number = b.experiment_number AND a.experiment_group < b.experiment_group
         AND a.country IS NOT DISTINCT FROM b.country)
    SELECT experiment_number, country, experiment_group, n_b AS members, mean_b AS arpu, p_value
    FROM {welch("pairs")}"""

SCORECARD_AS_KNOWN_DAILY = f"""{EVENT_CTES},
    days AS (
        SELECT experiment_number, unnest(generate_series(
                   min(acquisition_date), max(acquisition_date), INTERVAL 1 DAY))::DATE as_of_date
        FROM members GROUP BY 1),
    followed AS (
        SELECT {VARIANT}, user_pseudo_id, acquisition_date, as_of_date,
               (as_of_date - acquisition_date)::INTEGER AS last_day
        FROM members JOIN days USING (experiment_number)),
    known AS (
        SELECT * REPLACE (if(last_day < 0, NULL, value) AS value) FROM {member_totals_sql("followed")})
    SELECT {VARIANT}, as_of_date, n_b AS members, mean_b AS arpu, p_value
    FROM {welch_by_arm_sql("known", "experiment_number, as_of_date")}"""

ARPU_BY_AGE_DAY = f"""{EVENT_CTES},
    lived AS (
        SELECT *, acquisition_date + age_day AS event_date
        FROM (SELECT {VARIANT}, user_pseudo_id, acquisition_date,
                     unnest(range({LATEST_DAY} - acquisition_date + 1))::INTEGER AS age_day
              FROM members)),
    visits AS (SELECT DISTINCT user_pseudo_id, event_date, true AS active FROM user_log)
    SELECT *, sum(day_arpu) OVER (PARTITION BY {VARIANT} ORDER BY age_day) AS cumulative_arpu
    FROM (SELECT {VARIANT}, age_day, count(*) AS members, count(active) AS active_members,
                 avg(coalesce(ad_revenue + iap_revenue, 0)) AS day_arpu
          FROM lived LEFT JOIN visits USING (user_pseudo_id, event_date)
          LEFT JOIN revenue USING (user_pseudo_id, event_date) GROUP BY 1, 2, 3)"""

ARPU_CURVE_FORECAST = f"""{EVENT_CTES},
    followed AS (
        SELECT *, unnest(range(14))::INTEGER AS last_day FROM members
        WHERE acquisition_date + 13 <= {LATEST_DAY}),
    points AS (
        SELECT {VARIANT}, ln(1 + last_day) AS x, count(*) AS n, avg(value) AS y
        FROM {member_totals_sql("followed")} GROUP BY ALL)
    SELECT {VARIANT}, max(n) AS members, arg_max(y, x) AS arpu_d13,
           regr_intercept(y, x) AS intercept, regr_slope(y, x) AS slope,
           intercept + slope * ln(91) AS forecast_d90
    FROM points GROUP BY 1, 2"""

PAYER_CONVERSION = f"""{EVENT_CTES},
    waits AS (
        SELECT {VARIANT}, min(event_date) - acquisition_date AS days
        FROM {_join_member_events_sql("(FROM priced WHERE price_usd > 0)")}
        GROUP BY {VARIANT}, m.user_pseudo_id, acquisition_date),
    arms AS (
        SELECT {VARIANT}, count(*) AS members, count(days) AS payers,
               count(days) / count(*) AS conversion, avg(days) AS mean_days_to_pay
        FROM waits GROUP BY 1, 2),
    scored AS (
        SELECT *, first(members) OVER lower AS n_a, first(payers) OVER lower AS k_a,
               (payers + k_a) / (members + n_a) AS pooled,
               (conversion - k_a / n_a)
                   / sqrt(nullif(pooled * (1 - pooled), 0) * (1 / members + 1 / n_a)) AS z
        FROM arms WINDOW lower AS (PARTITION BY experiment_number ORDER BY experiment_group
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT * EXCLUDE (n_a, k_a, pooled, z), {normal_p_value_sql("z")} AS p_value FROM scored"""

AD_ENGAGEMENT_BY_ARM = f"""{EVENT_CTES}
    SELECT {VARIANT}, count(DISTINCT member) AS members,
           count(DISTINCT member) FILTER (viewed) AS viewers,
           count(DISTINCT (member, event_date)) FILTER (viewed) AS viewer_days,
           count(*) FILTER (viewed) AS impressions, coalesce(sum(amount), 0) AS ad_revenue,
           1000 * ad_revenue / nullif(impressions, 0) AS ecpm
    FROM (SELECT {VARIANT}, m.user_pseudo_id || acquisition_date AS member, event_date,
                 new_event_name = 'ad_impression' AS viewed, ad_revenue AS amount
          FROM {_join_member_events_sql("ad_log")})
    GROUP BY 1, 2"""

PROGRESS_FUNNEL_BY_ARM = f"""{EVENT_CTES}
    SELECT {VARIANT}, max_world, max_level, count(*) AS stopped_here,
           (sum(count(*)) OVER (PARTITION BY {VARIANT}
                                ORDER BY max_world DESC NULLS LAST, max_level DESC NULLS LAST))
               ::BIGINT AS reached,
           reached / sum(count(*)) OVER (PARTITION BY {VARIANT}) AS reached_share
    FROM (SELECT {VARIANT}, {MAX_PROGRESS_AGGS} FROM {_join_member_events_sql("ad_log")}
          GROUP BY {VARIANT}, m.user_pseudo_id, acquisition_date)
    GROUP BY 1, 2, 3, 4"""

CAMPAIGN_REVENUE = f"""{EVENT_CTES}
    SELECT name, date_trunc('week', acquisition_date)::DATE AS week_start, count(*) AS acquisitions,
           sum(total_ad_revenue) AS ad_revenue, sum(total_iap_revenue) AS iap_revenue,
           avg(value) AS arpu
    FROM {_first_week_totals_sql("acquisitions")} GROUP BY 1, 2"""

_RAKING_STEPS = ", ".join(
    f"""step_{step + 1} AS MATERIALIZED (
        SELECT * REPLACE (weight * count(*) OVER (PARTITION BY experiment_number, {dimension})
                          / sum(weight) OVER (PARTITION BY {VARIANT}, {dimension}) AS weight)
        FROM step_{step})"""
    for step, dimension in enumerate(["country", "medium"] * 20)
)

REBALANCED_ARPU = f"""{EVENT_CTES},
    step_0 AS (SELECT {VARIANT}, country, medium, value, 1::DOUBLE AS weight FROM {_first_week_totals_sql()}),
    {_RAKING_STEPS}
    SELECT {VARIANT}, count(*) AS members, avg(value) AS arpu,
           sum(weight * value) / sum(weight) AS weighted_arpu
    FROM step_40 GROUP BY 1, 2"""

PRODUCT_REVENUE_BY_ARM = f"""{EVENT_CTES},
    counted AS (
        FROM earning JOIN purchases USING (user_pseudo_id)
        WHERE event_date - acquisition_date BETWEEN 0 AND last_day),
    cells AS (
        SELECT experiment_number, a.experiment_group, product_id, members,
               count(DISTINCT (user_pseudo_id, acquisition_date))
                   FILTER (c.experiment_group = a.experiment_group AND price_usd > 0) AS buyers,
               sum(if(c.experiment_group = a.experiment_group, price_usd, 0)) AS revenue
        FROM (SELECT {VARIANT}, count(*) AS members FROM earning GROUP BY ALL) a
        JOIN counted c USING (experiment_number) GROUP BY 1, 2, 3, 4)
    SELECT *, revenue / members AS arpu,
           round(arpu - first(revenue / members) OVER products, 9) AS arpu_difference
    FROM cells
    WINDOW products AS (PARTITION BY experiment_number, product_id ORDER BY experiment_group)"""
