"""DuckDB SQL equivalents of the final results of the ``streams`` queries."""

from liftledger.queries.csv_files_sql import FOLDER_CTES
from liftledger.queries.enrollment_sql import SRM_PLANNED_SPLIT
from liftledger.queries.scorecards_sql import SCORECARD_WELCH
from liftledger.queries.shared_sql import (
    ARM_SIZES,
    EVENT_CTES,
    MEMBER,
    VARIANT,
    event_ctes,
    srm_test_sql,
    member_totals_sql,
)

_IN_TIME = "epoch(received_at) < epoch(event_date + 4)"
_KEPT = event_ctes(_IN_TIME, _IN_TIME, _IN_TIME)

STREAM_DAILY_ACQUISITIONS = f"""{_KEPT}
    SELECT * EXCLUDE (mobile_model_name, operating_system_version) FROM acquisitions"""

STREAM_DAILY_AD_REVENUE = f"{_KEPT} SELECT * FROM daily_ad"

STREAM_DAILY_IAP_REVENUE = f"""{_KEPT}
    SELECT event_date, user_pseudo_id, count(*) AS purchases, sum(price_usd) AS total_usd_revenue
    FROM purchases GROUP BY 1, 2"""

STREAM_DAY_ZERO_REVENUE = f"""{_KEPT}
    SELECT acquisition_date, user_pseudo_id, count(*) AS purchases, sum(price_usd) AS iap_revenue
    FROM acquisitions JOIN purchases USING (user_pseudo_id)
    WHERE event_date = acquisition_date GROUP BY 1, 2"""

_CLOSED_THROUGH = (
    "DATE '1970-01-01' + floor(epoch(max(received_at)) / 86400)::INTEGER - 4"
)
_ON_CLOSED_DAYS = f"""{_IN_TIME} AND event_date <= (
    SELECT {_CLOSED_THROUGH} FROM user_events WHERE {_IN_TIME} AND user_pseudo_id IS NOT NULL)"""
_AS_FAR_AS_CLOSED = f"""(
    SELECT members.*, greatest(-1, least(
        coalesce(last_seen - acquisition_date, -1),
        coalesce((SELECT {_CLOSED_THROUGH} FROM ad_log) - acquisition_date, -1),
        coalesce((SELECT {_CLOSED_THROUGH} FROM priced) - acquisition_date, -1)))::INTEGER last_day
    FROM members LEFT JOIN ends USING (experiment_number))"""

REFRESH_FROM_STREAMS = f"""{event_ctes(_ON_CLOSED_DAYS, _IN_TIME, _IN_TIME)}
    SELECT {MEMBER}, last_day, total_ad_revenue, total_iap_revenue, value AS total_revenue
    FROM {member_totals_sql(_AS_FAR_AS_CLOSED)}"""

# An empty user ID is read from CSV as null, so it matches no revenue and does not affect the
# experiment's end date.
STREAM_REPORT_FOLDER = f"""{event_ctes(_ON_CLOSED_DAYS, _IN_TIME, _IN_TIME)},
    filed AS (
        SELECT * REPLACE (nullif(user_pseudo_id, '') AS user_pseudo_id) FROM acquisitions
        WHERE experiment_number IS NOT NULL)
    FROM (
        WITH members AS (FROM filed WHERE experiment_group IS NOT NULL),
        ends AS (
            SELECT experiment_number, max(acquisition_date) AS last_seen FROM filed
            WHERE user_pseudo_id IS NOT NULL
            GROUP BY 1 HAVING count(DISTINCT experiment_group) >= 2)
        SELECT {MEMBER}, last_day, total_ad_revenue, total_iap_revenue, value AS total_revenue
        FROM {member_totals_sql(_AS_FAR_AS_CLOSED)})"""

STREAM_SRM_MONITOR = f"""{EVENT_CTES}
    SELECT sizes.*, p_value, srm_flag FROM {ARM_SIZES} sizes
    LEFT JOIN {srm_test_sql(ARM_SIZES, "experiment_number")} USING (experiment_number)"""

STREAM_PLANNED_SPLIT_MONITOR = SRM_PLANNED_SPLIT

STREAM_MEMBER_REVENUE = f"""{EVENT_CTES}
    SELECT {MEMBER}, coalesce(sum(ad_revenue), 0) AS total_ad_revenue,
           count(*) FILTER (new_event_name = 'ad_impression') AS impressions,
           max(event_date - acquisition_date)::INTEGER AS last_age_day
    FROM members JOIN ad_log USING (user_pseudo_id)
    WHERE event_date >= acquisition_date GROUP BY 1, 2, 3, 4"""

STREAM_COHORT_TOTALS = f"""{EVENT_CTES}
    SELECT {MEMBER}, last_day, total_ad_revenue, total_iap_revenue FROM {member_totals_sql("earning")}"""

STREAM_SCORECARD = f"""
    SELECT {VARIANT}, n, arpu, std_dev, lift_pct, p_value FROM ({SCORECARD_WELCH})
    JOIN (SELECT {VARIANT}, count(*) AS n FROM report_rows GROUP BY 1, 2) USING ({VARIANT})"""

STREAM_REVENUE_FILES = f"""{FOLDER_CTES}
    SELECT dataset, file_date AS event_date, count(r.line_id) AS good_lines,
           count(l.line_id) - count(r.line_id) AS bad_lines,
           count(DISTINCT user_pseudo_id) AS users, coalesce(sum(ad + iap), 0) AS revenue
    FROM files f LEFT JOIN csv_lines l ON l.file_id = f.file_id
    LEFT JOIN (SELECT * EXCLUDE (dataset) FROM revenue_lines) r ON r.line_id = l.line_id
    WHERE usable AND dataset IN ('ad', 'iap') GROUP BY dataset, file_date"""
