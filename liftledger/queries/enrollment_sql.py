"""DuckDB SQL equivalents of the ``enrollment`` queries."""

from liftledger.queries.shared_sql import (
    ARM_SIZES,
    ENROLLMENT_DATES,
    EVENT_CTES,
    MEMBER,
    SRM_ROWS,
    VARIANT,
    upper_gamma_sql,
    srm_test_sql,
)

NEW_USER_LISTING = f"""
    SELECT user_pseudo_id, {VARIANT}, name, medium, country FROM user_events
    WHERE new_event_name = 'new_user' AND event_date BETWEEN '2025-03-31' AND '2025-06-22'"""

ASSIGNMENT_AUDIT = f"""
    SELECT {VARIANT}, name, count(*) AS event_count,
           row_number() OVER (ORDER BY experiment_number NULLS FIRST, experiment_group NULLS FIRST,
                                       name NULLS FIRST) AS position
    FROM ({NEW_USER_LISTING}) GROUP BY 1, 2, 3"""

ACQUISITION_DAY_EVENTS = f"""
    SELECT event_date, user_pseudo_id, new_event_name, {VARIANT}, name, medium, country
    FROM user_events
    SEMI JOIN (FROM user_events WHERE new_event_name = 'new_user')
    USING (event_date, user_pseudo_id)"""

CONFLICTING_ASSIGNMENTS = f"""{EVENT_CTES},
    seen AS (
        SELECT DISTINCT event_date AS acquisition_date, user_pseudo_id,
               experiment_number AS seen_number, experiment_group AS seen_group
        FROM user_log WHERE experiment_number IS NOT NULL AND experiment_group IS NOT NULL)
    SELECT acquisition_date, user_pseudo_id, {VARIANT}, count(seen_group) AS pairs_seen,
           count(*) FILTER (seen_number = experiment_number AND seen_group = experiment_group) > 0
           AS pair_occurred
    FROM members LEFT JOIN seen USING (acquisition_date, user_pseudo_id)
    GROUP BY 1, 2, 3, 4 HAVING pairs_seen > 1 OR NOT pair_occurred"""

REPEAT_ENROLLMENTS = f"""{EVENT_CTES}
    SELECT a.experiment_number AS from_experiment, a.experiment_group AS from_group,
           b.experiment_number AS to_experiment, b.experiment_group AS to_group,
           count(*) AS moves, count(DISTINCT a.user_pseudo_id) AS users,
           avg(b.acquisition_date - a.acquisition_date) AS mean_gap_days
    FROM members b ASOF JOIN members a
      ON a.user_pseudo_id = b.user_pseudo_id AND b.acquisition_date > a.acquisition_date
    GROUP BY ALL"""

UNASSIGNED_BY_CAMPAIGN = f"""{EVENT_CTES},
    marked AS (
        SELECT name, experiment_number IS NULL OR experiment_group IS NULL AS lacking,
               EXISTS (FROM user_log e
                       WHERE e.user_pseudo_id = a.user_pseudo_id
                         AND e.event_date > a.acquisition_date
                         AND e.experiment_number IS NOT NULL AND e.experiment_group IS NOT NULL)
               AS later
        FROM acquisitions a)
    SELECT name, count(*) AS acquisitions, count(*) FILTER (lacking) AS unassigned,
           unassigned / count(*) AS unassigned_share,
           count(*) FILTER (lacking AND later) AS assigned_later
    FROM marked GROUP BY 1"""

DELAYED_ENROLLMENTS = f"""{EVENT_CTES}
    SELECT {MEMBER}, p99_seen, (acquisition_date - p99_seen)::INTEGER AS delay_days
    FROM acquisitions JOIN {ENROLLMENT_DATES} USING (experiment_number) WHERE delay_days > 5"""

SRM_REPORT = f"{EVENT_CTES} {SRM_ROWS}"

EXPERIMENT_OVERVIEW = f"""{EVENT_CTES}
    SELECT experiment_number, coalesce(title, 'Unknown title') AS title, first_seen AS start_date,
           p99_seen AS end_date, (p99_seen - first_seen + 1)::INTEGER AS duration_days,
           sum(users)::BIGINT AS total_users, count(*)::INTEGER AS arms
    FROM {ARM_SIZES} JOIN {ENROLLMENT_DATES} USING (experiment_number)
    LEFT JOIN experiment_titles USING (experiment_number)
    GROUP BY ALL HAVING count(*) >= 2"""

SRM_PLANNED_SPLIT = f"""{EVENT_CTES},
    sizes AS {ARM_SIZES},
    plans AS (
        SELECT {VARIANT}, share FROM planned_splits
        WHERE share > 0 AND experiment_number IN (SELECT experiment_number FROM sizes)
        UNION ALL SELECT {VARIANT}, 1 FROM sizes
        WHERE experiment_number NOT IN (
            SELECT experiment_number FROM planned_splits WHERE share > 0)),
    arms AS (
        SELECT {VARIANT}, coalesce(sizes.users, 0) AS users,
               coalesce(share / sum(share) OVER own, 0) AS planned_share,
               planned_share * coalesce(sum(sizes.users) FILTER (share > 0) OVER own, 0)
                   AS expected_users
        FROM sizes FULL JOIN plans USING ({VARIANT})
        WINDOW own AS (PARTITION BY experiment_number)),
    tests AS (
        SELECT experiment_number, count(*) FILTER (planned_share > 0) AS planned,
               count(*) > planned AS strays,
               if(planned >= 2, sum(pow(users - expected_users, 2) / nullif(expected_users, 0)),
                  NULL) AS chi_square
        FROM arms GROUP BY 1)
    SELECT arms.*, chi_square, p_value, if(strays OR p_value < 0.05, 'FAIL', 'OK') AS srm_flag
    FROM arms
    JOIN (SELECT *, {upper_gamma_sql("(planned - 1) / 2", "chi_square / 2")} AS p_value FROM tests)
    USING (experiment_number)"""

_DAILY_ARM_SIZES = f"""(
    SELECT {VARIANT}, d.acquisition_date,
           count(DISTINCT user_pseudo_id) FILTER (m.acquisition_date <= d.acquisition_date) AS users
    FROM members m JOIN (SELECT DISTINCT experiment_number, acquisition_date FROM members) d
    USING (experiment_number) GROUP BY 1, 2, 3)"""

SRM_OVER_TIME = f"""{EVENT_CTES}
    SELECT experiment_number, acquisition_date, users, chi_square, p_value, srm_flag
    FROM {srm_test_sql(_DAILY_ARM_SIZES, "experiment_number, acquisition_date")}"""

_SEGMENT_ARM_SIZES = f"""(
    SELECT experiment_number, dimension, segment, a.experiment_group,
           count(DISTINCT user_pseudo_id) FILTER (m.experiment_group = a.experiment_group) AS users
    FROM (SELECT *, unnest(['medium', 'country', 'operating_system_version']) AS dimension,
                 unnest([medium, country, operating_system_version]) AS segment
          FROM members) m
    JOIN (SELECT DISTINCT {VARIANT} FROM members) a USING (experiment_number)
    GROUP BY 1, 2, 3, 4)"""

SRM_BY_SEGMENT = f"""{EVENT_CTES}
    SELECT experiment_number, dimension, segment, users, chi_square, p_value, srm_flag
    FROM {srm_test_sql(_SEGMENT_ARM_SIZES, "experiment_number, dimension, segment")}"""
