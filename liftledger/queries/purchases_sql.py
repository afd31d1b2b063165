"""DuckDB SQL equivalents of the ``purchases`` queries."""

from liftledger.queries.shared_sql import EVENT_CTES

DEDUP_PURCHASES = f"{EVENT_CTES} SELECT * FROM purchases"

RANKED_SPENDERS = f"""{EVENT_CTES}
    SELECT *, row_number() OVER (
        PARTITION BY event_date ORDER BY total_usd_revenue DESC, user_pseudo_id NULLS FIRST)
        AS position
    FROM (SELECT * REPLACE (round(total_usd_revenue, 6) AS total_usd_revenue) FROM daily_iap)"""

DUPLICATE_PURCHASE_IMPACT = f"""{EVENT_CTES},
    timed AS (
        SELECT event_date, user_pseudo_id, product_id, price_usd, minute_bucket, count(*) AS copies,
               min(event_timestamp) AS earliest, max(event_timestamp) AS latest
        FROM priced GROUP BY ALL),
    marked AS (
        SELECT *, lag(minute_bucket) OVER same = minute_bucket - 1
                  AND earliest - lag(latest) OVER same < 60000000 AS is_repeat
        FROM timed
        WINDOW same AS (PARTITION BY event_date, user_pseudo_id, product_id, price_usd
                        ORDER BY minute_bucket))
    SELECT event_date, product_id, sum(copies)::BIGINT AS logged_rows,
           sum(copies * price_usd) AS logged_revenue, count(*) AS purchases,
           sum(price_usd) AS revenue, count(*) FILTER (is_repeat) AS boundary_repeats
    FROM marked GROUP BY 1, 2"""
