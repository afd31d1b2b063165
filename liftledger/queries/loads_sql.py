"""DuckDB SQL equivalents of the ``loads`` queries."""

from liftledger.queries.shared_sql import EVENT_CTES, MAX_PROGRESS_AGGS

LOAD_DAILY_ACQUISITIONS = f"{EVENT_CTES} SELECT * FROM acquisitions"
LOAD_DAILY_AD_REVENUE = f"{EVENT_CTES} SELECT * FROM daily_ad"
LOAD_DAILY_IAP_REVENUE = f"{EVENT_CTES} SELECT * FROM daily_iap"

_VOLUME_CTES = """WITH
    distinct_rows AS (
        SELECT 'acquisitions' AS dataset, * EXCLUDE (received_at), count(*) AS copies,
               new_event_name = 'new_user' AS is_key
        FROM user_events GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'ad' AS dataset, * EXCLUDE (received_at), count(*) AS copies,
               new_event_name = 'ad_impression' AS is_key
        FROM ad_events GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'iap' AS dataset, * EXCLUDE (received_at), count(*) AS copies,
               price_usd IS NOT NULL AS is_key
        FROM currency_events GROUP BY ALL),
    calendar AS (
        SELECT unnest(['acquisitions', 'ad', 'iap']) AS dataset, event_date
        FROM (SELECT unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY))::DATE
                     AS event_date
              FROM distinct_rows)),
    volumes AS (
        SELECT dataset, event_date, coalesce(sum(copies), 0)::BIGINT AS event_count,
               count(DISTINCT user_pseudo_id) AS users,
               coalesce(sum(copies) FILTER (user_pseudo_id IS NULL), 0)::BIGINT AS no_user_events,
               coalesce(sum(copies) FILTER (is_key), 0)::BIGINT AS key_events,
               event_count - count(copies) AS repeated_events
        FROM calendar LEFT JOIN distinct_rows USING (dataset, event_date) GROUP BY 1, 2)"""

SCAN_EVENT_DAYS = f"{_VOLUME_CTES} SELECT * FROM volumes"

PENDING_DAYS = f"""{_VOLUME_CTES}
    SELECT dataset, event_date, event_count AS waiting_events,
           EXISTS (FROM loaded_days l WHERE l.dataset = v.dataset AND l.event_date > v.event_date)
           AS is_gap
    FROM volumes v ANTI JOIN loaded_days USING (dataset, event_date)"""

LOAD_PENDING_DAYS = f"""{EVENT_CTES}
    SELECT * FROM (
        SELECT 'ad' AS dataset, event_date, user_pseudo_id, coalesce(revenue_sum, 0) AS revenue
        FROM daily_ad
        UNION ALL SELECT 'iap', * FROM daily_iap)
    ANTI JOIN loaded_days USING (dataset, event_date)"""

RELOAD_LATE_DAYS = """
    SELECT event_date, user_pseudo_id, sum(ad_revenue) AS revenue_sum,
           count(*) FILTER (new_event_name = 'ad_impression') AS ad_impression_count,
           sum(ad_revenue) FILTER (received_at <= loaded_at) AS previous_revenue_sum,
           CASE WHEN bool_and(received_at > loaded_at) THEN 'inserted'
                WHEN bool_or(received_at > loaded_at) THEN 'updated'
                ELSE 'same' END AS change
    FROM ad_events JOIN loaded_days USING (event_date) WHERE dataset = 'ad' GROUP BY 1, 2"""

LATE_EVENT_LOSS = f"""{EVENT_CTES},
    units AS (
        SELECT 'acquisitions' AS dataset, event_date, min(received_at) AS arrived, 0 AS amount
        FROM user_log WHERE new_event_name = 'new_user' AND user_pseudo_id IS NOT NULL
        GROUP BY event_date, user_pseudo_id
        UNION ALL SELECT 'ad', event_date, received_at, ad_revenue FROM ad_log
        UNION ALL SELECT 'iap', event_date, min(received_at), price_usd FROM priced
        GROUP BY event_date, user_pseudo_id, product_id, minute_bucket, price_usd)
    SELECT dataset, event_date, count(arrived) AS units,
           count(*) FILTER (arrived > loaded_at) AS late_units,
           coalesce(sum(amount) FILTER (arrived > loaded_at), 0) AS late_revenue
    FROM loaded_days LEFT JOIN units USING (dataset, event_date)
    WHERE dataset IN ('acquisitions', 'ad', 'iap') GROUP BY 1, 2"""

UPSERT_USER_TOTALS = f"""{EVENT_CTES}
    SELECT user_pseudo_id, min(event_date) AS first_date, max(event_date) AS last_date,
           count(price_usd) AS purchases, coalesce(sum(ad_revenue), 0) AS total_ad_revenue,
           coalesce(sum(price_usd), 0) AS total_iap_revenue, {MAX_PROGRESS_AGGS}
    FROM (FROM ad_log UNION ALL BY NAME FROM purchases)
    WHERE user_pseudo_id IS NOT NULL GROUP BY 1"""
