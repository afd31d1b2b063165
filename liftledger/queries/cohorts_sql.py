"""DuckDB SQL equivalents of the queries in ``cohorts``."""

from liftledger.queries.shared_sql import (
    EVENT_CTES,
    MEMBER,
    event_ctes,
    member_totals_sql,
)

_TOTALS_COLUMNS = f"{MEMBER}, last_day, total_ad_revenue, total_iap_revenue"

GENERATE_COHORTS = f"{EVENT_CTES} SELECT {MEMBER} FROM members"

_MEMBERS_WITH_HORIZON = """(
    SELECT members.*, coalesce(last_seen - acquisition_date, -1)::INTEGER AS last_day
    FROM members LEFT JOIN ends USING (experiment_number))"""

REFRESH_ALL_TABLES = f"""{EVENT_CTES}
    SELECT {_TOTALS_COLUMNS}, value AS total_revenue FROM {member_totals_sql(_MEMBERS_WITH_HORIZON)}"""

REFRESH_BUCKETED_STORE = REFRESH_ALL_TABLES

_STATUS_CTES = """
    cohorts AS (
        SELECT experiment_number, acquisition_date, last_seen, count(*) AS members
        FROM members LEFT JOIN ends USING (experiment_number) GROUP BY ALL),
    blocked AS (
        SELECT experiment_number, acquisition_date, min(event_date) AS blocking_date
        FROM (SELECT *, unnest(generate_series(acquisition_date, last_seen, INTERVAL 1 DAY))::DATE
                        AS event_date
              FROM cohorts)
        WHERE event_date NOT IN (SELECT event_date FROM loaded_days WHERE dataset = 'ad')
           OR event_date NOT IN (SELECT event_date FROM loaded_days WHERE dataset = 'iap')
        GROUP BY ALL),
    status AS (
        SELECT experiment_number, acquisition_date, members,
               CASE WHEN last_seen IS NULL THEN 'no_srm_row'
                    WHEN blocking_date IS NULL THEN 'complete' ELSE 'waiting' END AS status,
               (last_seen - acquisition_date)::INTEGER AS max_days,
               coalesce(blocking_date - acquisition_date - 1, max_days, -1)::INTEGER AS last_day,
               blocking_date
        FROM cohorts LEFT JOIN blocked USING (experiment_number, acquisition_date)),
    covered AS (
        SELECT m.*, last_day FROM members m JOIN status USING (experiment_number, acquisition_date))
"""

COHORT_STATUS = f"{EVENT_CTES}, {_STATUS_CTES} SELECT * FROM status"

ENRICH_COHORTS = f"""{EVENT_CTES}, {_STATUS_CTES}
    SELECT {_TOTALS_COLUMNS}, value AS total_revenue FROM {member_totals_sql("covered")}"""

_AS_LOADED_FILTERS = [
    f"""event_date IN (SELECT l.event_date FROM loaded_days l
                       WHERE l.dataset = '{dataset}' AND l.loaded_at >= received_at)"""
    for dataset in ("acquisitions", "ad", "iap")
]

REFRESH_AS_LOADED = f"""{event_ctes(*_AS_LOADED_FILTERS)}, {_STATUS_CTES}
    SELECT {_TOTALS_COLUMNS} FROM {member_totals_sql("covered")}"""

_LOADED_DAY_FILTERS = [
    f"event_date IN (SELECT event_date FROM loaded_days WHERE dataset = '{dataset}')"
    for dataset in ("acquisitions", "ad", "iap")
]

REBUILD_COHORTS_AFTER_RELOAD = f"""
    SELECT {_TOTALS_COLUMNS}, previous_revenue
    FROM ({event_ctes(*_LOADED_DAY_FILTERS)}, {_STATUS_CTES} FROM {member_totals_sql("covered")})
    LEFT JOIN (SELECT experiment_number, acquisition_date, user_pseudo_id,
                      total_ad_revenue + total_iap_revenue AS previous_revenue
               FROM ({REFRESH_AS_LOADED}))
    USING (experiment_number, acquisition_date, user_pseudo_id)"""

_LEDGER = """
    SELECT experiment_number, acquisition_date, user_pseudo_id,
           (event_date - acquisition_date)::INTEGER AS age_day, experiment_group,
           ad_revenue, iap_revenue
    FROM earning JOIN revenue USING (user_pseudo_id) WHERE age_day BETWEEN 0 AND last_day"""

COHORT_REVENUE_LEDGER = f"{EVENT_CTES} {_LEDGER}"

_RESUME_EVENT_FILTER = (
    "event_date >= '2025-05-12' OR epoch(received_at) < epoch(DATE '2025-05-12')"
)

EXTEND_LEDGER = f"""{event_ctes(ads=_RESUME_EVENT_FILTER, currency=_RESUME_EVENT_FILTER)}
    SELECT *, if(acquisition_date + age_day < '2025-05-12', 1, 2) AS run_number FROM ({_LEDGER})"""

MEMBER_DAILY_REVENUE = (
    f"{EVENT_CTES} SELECT * FROM revenue SEMI JOIN members USING (user_pseudo_id)"
)

COHORT_REVENUE_WIDE = f"""{EVENT_CTES}
    SELECT {MEMBER}, last_day,
           list(coalesce(ad_revenue, 0) ORDER BY event_date) AS ad_by_age,
           list(coalesce(iap_revenue, 0) ORDER BY event_date) AS iap_by_age,
           list_sum(ad_by_age) AS total_ad_revenue, list_sum(iap_by_age) AS total_iap_revenue,
           total_ad_revenue + total_iap_revenue AS total_revenue
    FROM (SELECT *, acquisition_date + unnest(range(last_day + 1))::INTEGER AS event_date
          FROM earning)
    LEFT JOIN revenue USING (user_pseudo_id, event_date) GROUP BY 1, 2, 3, 4, 5"""


def _calendar_pivot_sql(source: str, amount_col: str) -> str:
    return f"""(
        SELECT user_pseudo_id, list(coalesce({amount_col}, 0) ORDER BY event_date) AS {source}_days
        FROM (SELECT DISTINCT user_pseudo_id,
                     unnest((SELECT list(DISTINCT event_date) FROM daily_{source} d
                             WHERE d.user_pseudo_id IS NOT NULL)) AS event_date
              FROM acquisitions)
        LEFT JOIN daily_{source} USING (user_pseudo_id, event_date) GROUP BY 1)"""


EXPORT_ROWS = f"""
    SELECT experiment_number, user_pseudo_id, experiment_group,
           coalesce(ad_days, []) AS ad_by_day, coalesce(list_sum(ad_days), 0) AS total_ad_revenue,
           coalesce(iap_days, []) AS iap_by_day,
           coalesce(list_sum(iap_days), 0) AS total_iap_revenue,
           total_ad_revenue + total_iap_revenue AS total_revenue
    FROM (SELECT DISTINCT experiment_number, user_pseudo_id, experiment_group FROM acquisitions
          WHERE experiment_number IS NOT NULL)
    LEFT JOIN {_calendar_pivot_sql("ad", "revenue_sum")} USING (user_pseudo_id)
    LEFT JOIN {_calendar_pivot_sql("iap", "total_usd_revenue")} USING (user_pseudo_id)"""

EXPORT_EXPERIMENT_REVENUE = f"{EVENT_CTES} {EXPORT_ROWS}"

REVENUE_RECONCILIATION = f"""{EVENT_CTES}
    SELECT event_date,
           CASE WHEN user_pseudo_id IS NULL THEN 'no_user'
                WHEN user_pseudo_id NOT IN (SELECT user_pseudo_id FROM members) THEN 'not_member'
                ELSE ['uncovered', 'once', 'repeated'][least(spans, 2) + 1] END AS category,
           count(*) AS user_days, sum(ad_revenue) AS ad_revenue, sum(iap_revenue) AS iap_revenue
    FROM (SELECT *, (SELECT count(*) FROM earning m
                     WHERE m.user_pseudo_id = r.user_pseudo_id
                       AND r.event_date - m.acquisition_date BETWEEN 0 AND m.last_day) AS spans
          FROM revenue r)
    GROUP BY 1, 2"""
