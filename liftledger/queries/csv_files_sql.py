"""DuckDB SQL equivalents of the queries in ``csv_files``."""

from liftledger.queries.cohorts_sql import EXPORT_ROWS
from liftledger.queries.scorecards_sql import scorecard_sql
from liftledger.queries.shared_sql import (
    ARM_SIZES,
    ENROLLMENT_DATES,
    EVENT_CTES,
    MEMBER,
    SRM_ROWS,
    VARIANT,
    sample_stats_sql,
    welch,
)

# <EXP> is a placeholder for the regex matching the experiment number in a report path.
_FOLDER_CTES_TEMPLATE = r"""WITH
    raw_text AS (
        SELECT file_id, NULL AS line_id, header AS text FROM csv_files
        UNION ALL SELECT file_id, line_id, line FROM csv_lines),
    split AS (
        SELECT file_id, line_id, list_transform(
            regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
        FROM raw_text WHERE regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)+')),
    named AS (
        SELECT file_id, split_part(path, '/', 1) AS dataset,
               try_cast(regexp_extract(path, '\d{4}-\d\d-\d\d') AS DATE) AS file_date,
               try_cast(regexp_extract(path, '^reports/(.+)/', 1) AS BIGINT) AS experiment_number,
               if(dataset = 'reports',
                  coalesce(try_cast(regexp_extract(path, '_D(\d+)', 1) AS INTEGER), -1), NULL)
                  AS last_day
        FROM csv_files
        WHERE file_date IS NOT NULL AND (dataset != 'reports' OR experiment_number IS NOT NULL)
          AND regexp_full_match(path,
            '((acquisitions|ad|iap)/\d{4}-\d\d-\d\d|reports/<EXP>/\d{4}-\d\d-\d\d(_D\d{1,9})?)'
            || '\.csv')),
    files AS (
        SELECT file_id, path, header, dataset, file_date, experiment_number, last_day,
               fields AS names,
               coalesce(CASE dataset
                   WHEN 'acquisitions' THEN fields = [
                       'user_pseudo_id', 'experiment_number', 'experiment_group', 'name', 'medium',
                       'country', 'mobile_model_name', 'operating_system_version']
                   WHEN 'ad' THEN fields = [
                       'user_pseudo_id', 'revenue_sum', 'ad_impression_count', 'max_time_in_game',
                       'max_session_number', 'max_world', 'max_level']
                   WHEN 'iap' THEN fields = ['user_pseudo_id', 'total_usd_revenue']
                   WHEN 'reports' THEN list_has_all(fields, ['user_pseudo_id', 'experiment_group'])
                                       AND list_unique(fields) = len(fields) END, false) AS usable
        FROM csv_files LEFT JOIN named USING (file_id)
        LEFT JOIN (FROM split WHERE line_id IS NULL) USING (file_id)),
    cells AS (
        SELECT file_id, line_id, unnest(names) AS name, nullif(unnest(fields), '') AS cell
        FROM split JOIN files USING (file_id)
        WHERE usable AND line_id IS NOT NULL AND len(fields) = len(names)),
    good AS (
        FROM files JOIN (
            SELECT file_id, line_id, map(list(name), list(cell)) AS field,
                   coalesce(sum(try_cast(cell AS DOUBLE))
                            FILTER (name SIMILAR TO 'AdRev_D\d+'), 0) AS ad_cells,
                   coalesce(sum(try_cast(cell AS DOUBLE))
                            FILTER (name SIMILAR TO 'IAPRev_D\d+'), 0) AS iap_cells
            FROM cells GROUP BY 1, 2
            HAVING bool_and(CASE
                WHEN cell IS NULL THEN true
                WHEN name SIMILAR TO 'experiment_(number|group)'
                  OR name SIMILAR TO 'ad_impression_count|max_(session_number|world|level)'
                THEN cell SIMILAR TO '-?\d+(\.0)?' AND try_cast(cell AS BIGINT) IS NOT NULL
                WHEN name SIMILAR TO 'revenue_sum|max_time_in_game|total_(usd_|ad_|iap_)?revenue'
                  OR name SIMILAR TO '(AdRev|IAPRev)_D\d+'
                THEN cell SIMILAR TO '-?\d+(\.\d+)?([eE][-+]?\d+)?'
                ELSE true END)) USING (file_id)),
    acquisition_lines AS (
        SELECT line_id, file_date AS acquisition_date, field['user_pseudo_id'] AS user_pseudo_id,
               field['experiment_number']::BIGINT AS experiment_number,
               field['experiment_group']::BIGINT AS experiment_group,
               field['name'] AS name, field['medium'] AS medium, field['country'] AS country,
               field['mobile_model_name'] AS mobile_model_name,
               field['operating_system_version'] AS operating_system_version
        FROM good WHERE dataset = 'acquisitions'),
    acquisitions AS (FROM acquisition_lines WHERE user_pseudo_id IS NOT NULL),
    revenue_lines AS (
        SELECT dataset, line_id, file_date AS event_date, field['user_pseudo_id'] AS user_pseudo_id,
               coalesce(field['revenue_sum']::DOUBLE, 0) AS ad,
               coalesce(field['ad_impression_count']::BIGINT, 0) AS impressions,
               coalesce(field['total_usd_revenue']::DOUBLE, 0) AS iap
        FROM good WHERE dataset IN ('ad', 'iap')),
    reports AS (
        SELECT *, file_date AS acquisition_date, field['user_pseudo_id'] AS user_pseudo_id,
               field['experiment_group']::BIGINT AS experiment_group
        FROM good WHERE dataset = 'reports')"""

FOLDER_CTES = _FOLDER_CTES_TEMPLATE.replace("<EXP>", r"\d{1,9}")
ANY_EXPERIMENT_FOLDER_CTES = _FOLDER_CTES_TEMPLATE.replace("<EXP>", r"-?\d+")

FILE_INVENTORY = f"""{FOLDER_CTES}
    SELECT file_id, path, dataset, file_date, experiment_number, last_day,
           CASE WHEN dataset IS NULL THEN 'misnamed' WHEN header IS NULL THEN 'empty'
                WHEN NOT usable THEN 'bad_header' WHEN line_count = 0 THEN 'no_rows'
                ELSE 'ok' END AS status,
           line_count, good_lines
    FROM (SELECT *, (SELECT count(*) FROM csv_lines l WHERE l.file_id = f.file_id) AS line_count,
                 (SELECT count(*) FROM good g WHERE g.file_id = f.file_id) AS good_lines
          FROM files f)"""

IMPORT_ACQUISITION_FILES = f"{FOLDER_CTES} SELECT * FROM acquisition_lines"

SRM_REPORT_FROM_FILES = f"{FOLDER_CTES} {SRM_ROWS}"

IMPORT_REVENUE_FILES = f"""{FOLDER_CTES},
    present AS (
        SELECT file_date AS event_date, bool_or(dataset = 'ad') AS has_ad,
               bool_or(dataset = 'iap') AS has_iap
        FROM files WHERE usable GROUP BY 1)
    SELECT event_date, user_pseudo_id, sum(ad) FILTER (has_ad) AS ad_revenue,
           (sum(impressions) FILTER (has_ad))::BIGINT AS ad_impressions,
           sum(iap) FILTER (has_iap) AS iap_revenue
    FROM revenue_lines JOIN present USING (event_date)
    WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2"""

IMPORT_REPORT_LEDGER = f"""{FOLDER_CTES}
    SELECT line_id, split_part(name, '_D', 2)::INTEGER AS age_day, experiment_number,
           acquisition_date, user_pseudo_id, experiment_group,
           coalesce(sum(cell::DOUBLE) FILTER (name LIKE 'Ad%'), 0) AS ad_revenue,
           coalesce(sum(cell::DOUBLE) FILTER (name LIKE 'IAP%'), 0) AS iap_revenue
    FROM reports JOIN cells USING (line_id) WHERE name SIMILAR TO '(AdRev|IAPRev)_D[0-9]+'
    GROUP BY ALL HAVING ad_revenue != 0 OR iap_revenue != 0"""

UNION_REPORT_FILES = f"""{FOLDER_CTES}
    SELECT line_id, experiment_number, acquisition_date,
           (SELECT count(DISTINCT f.file_date) FROM files f
            WHERE f.usable AND f.experiment_number = r.experiment_number
              AND f.file_date < r.file_date)::INTEGER AS cohort_index,
           user_pseudo_id, experiment_group, last_day,
           coalesce(field['total_ad_revenue']::DOUBLE, 0) AS total_ad_revenue,
           coalesce(field['total_iap_revenue']::DOUBLE, 0) AS total_iap_revenue,
           total_ad_revenue + total_iap_revenue AS total_revenue
    FROM reports r"""

REPORT_TOTALS_CHECK = f"""{FOLDER_CTES}
    SELECT line_id, name AS total_name, path, coalesce(try_cast(cell AS DOUBLE), 0) AS stored_value,
           CASE name WHEN 'total_ad_revenue' THEN ad_cells WHEN 'total_iap_revenue' THEN iap_cells
                     WHEN 'total_revenue' THEN ad_cells + iap_cells END AS expected_value
    FROM reports JOIN cells USING (line_id) WHERE abs(stored_value - expected_value) > 0.000001"""

REPORT_CELLS_CHECK = f"""{FOLDER_CTES},
    day_cells AS (
        SELECT line_id, path, user_pseudo_id, split_part(name, '_D', 2)::INTEGER AS age_day,
               file_date + age_day AS event_date, if(name LIKE 'Ad%', 'ad', 'iap') AS dataset,
               coalesce(cell::DOUBLE, 0) AS stored_value
        FROM reports JOIN cells USING (line_id) WHERE name SIMILAR TO '(AdRev|IAPRev)_D[0-9]+')
    SELECT c.line_id, path, age_day, event_date, dataset, stored_value,
           coalesce(sum(ad + iap), 0) AS daily_value
    FROM day_cells c
    JOIN (SELECT dataset, file_date AS event_date FROM files WHERE usable)
    USING (dataset, event_date)
    LEFT JOIN revenue_lines USING (dataset, event_date, user_pseudo_id)
    GROUP BY ALL HAVING abs(stored_value - daily_value) > 0.000001"""

REPORT_MEMBERS_CHECK = f"""{FOLDER_CTES},
    sides AS (
        SELECT {MEMBER}, true AS acquired FROM acquisition_lines
        WHERE experiment_number IS NOT NULL AND experiment_group IS NOT NULL
        UNION ALL SELECT {MEMBER}, false FROM reports),
    counts AS (
        SELECT {MEMBER}, count(*) FILTER (acquired) AS acquired_lines,
               count(*) FILTER (NOT acquired) AS reported_lines
        FROM sides GROUP BY ALL HAVING acquired_lines != reported_lines)
    SELECT *, CASE
        WHEN NOT EXISTS (FROM files f WHERE usable AND f.experiment_number = c.experiment_number
                                        AND file_date = acquisition_date) THEN 'no_report'
        WHEN NOT EXISTS (FROM files WHERE usable AND dataset = 'acquisitions'
                                      AND file_date = acquisition_date) THEN 'no_acquisition_file'
        WHEN EXISTS (
            FROM sides s
            WHERE s.experiment_number = c.experiment_number AND s.user_pseudo_id = c.user_pseudo_id
              AND s.acquisition_date = c.acquisition_date
              AND if(acquired, acquired_lines, reported_lines) = 0) THEN 'other_arm'
        WHEN reported_lines < acquired_lines THEN 'missing' ELSE 'surplus' END AS finding
    FROM counts c"""

REPAIR_REPORT_FILES = f"""{FOLDER_CTES},
    day_cells AS (
        SELECT line_id, user_pseudo_id, try_cast(split_part(name, '_D', 2) AS INTEGER) AS age_day,
               file_date + age_day AS event_date, if(name LIKE 'Ad%', 'ad', 'iap') AS dataset,
               coalesce(cell::DOUBLE, 0) AS stored
        FROM reports JOIN cells USING (line_id)
        WHERE name SIMILAR TO '(AdRev|IAPRev)_D[0-9]+' AND age_day <= last_day),
    compared AS (
        SELECT line_id, age_day, dataset, coalesce(amount, 0) AS daily,
               usable IS TRUE AND abs(stored - daily) > 0.000001 AS changed,
               if(changed, daily, stored) AS final
        FROM day_cells
        LEFT JOIN (SELECT dataset, file_date AS event_date, usable FROM files)
        USING (dataset, event_date)
        LEFT JOIN (SELECT dataset, event_date, user_pseudo_id, sum(ad + iap) AS amount
                   FROM revenue_lines GROUP BY ALL) USING (dataset, event_date, user_pseudo_id)),
    listed AS (
        SELECT line_id, count(*) FILTER (changed) AS changes,
               list(final ORDER BY age_day) FILTER (dataset = 'ad') AS ad_list,
               list(final ORDER BY age_day) FILTER (dataset = 'iap') AS iap_list
        FROM compared GROUP BY 1)
    SELECT line_id, path, user_pseudo_id, experiment_group,
           coalesce(changes, 0)::INTEGER AS changed_cells,
           coalesce(ad_list, []) AS ad_cells, coalesce(iap_list, []) AS iap_cells,
           coalesce(if(repaired, list_sum(ad_list), field['total_ad_revenue']::DOUBLE), 0)
               AS total_ad_revenue,
           coalesce(if(repaired, list_sum(iap_list), field['total_iap_revenue']::DOUBLE), 0)
               AS total_iap_revenue,
           if(repaired, total_ad_revenue + total_iap_revenue,
              coalesce(field['total_revenue']::DOUBLE, 0)) AS total_revenue
    FROM (SELECT *, max(changes) OVER (PARTITION BY file_id) > 0 AS repaired
          FROM reports LEFT JOIN listed USING (line_id))"""

RECONCILE_REPORT_MEMBERS = f"""{FOLDER_CTES},
    homes AS (
        SELECT experiment_number, file_date AS acquisition_date, path, last_day, names FROM files
        WHERE usable AND dataset = 'reports'
          AND file_date IN (SELECT file_date FROM files WHERE usable AND dataset = 'acquisitions')
        QUALIFY row_number() OVER (
            PARTITION BY experiment_number, file_date ORDER BY last_day DESC, path DESC) = 1),
    stored AS (
        SELECT {MEMBER}, line_id, path, ad_cells, iap_cells,
               coalesce(field['total_revenue']::DOUBLE, 0) AS total_revenue FROM reports),
    sides AS (
        SELECT *, count(*) OVER member = 2 * count(path) OVER member AS agreed
        FROM (FROM stored UNION ALL BY NAME
              SELECT {MEMBER}, line_id FROM acquisition_lines WHERE experiment_group IS NOT NULL)
        SEMI JOIN homes USING (experiment_number, acquisition_date)
        WINDOW member AS (PARTITION BY {MEMBER})),
    wanted AS (SELECT {MEMBER}, line_id FROM sides WHERE path IS NULL AND NOT agreed),
    taken_over AS (
        SELECT w.line_id, path, user_pseudo_id, w.experiment_group, ad_cells, iap_cells,
               total_revenue
        FROM wanted w JOIN stored s USING (experiment_number, acquisition_date, user_pseudo_id)
        QUALIFY row_number() OVER (PARTITION BY w.line_id
            ORDER BY s.experiment_group IS DISTINCT FROM w.experiment_group, s.line_id) = 1),
    newcomers AS (
        FROM wanted JOIN homes USING (experiment_number, acquisition_date)
        ANTI JOIN taken_over USING (line_id)),
    earned AS (
        SELECT line_id, sum(ad) AS ad, sum(iap) AS iap
        FROM newcomers JOIN (
            SELECT dataset, event_date, user_pseudo_id, sum(ad) AS ad, sum(iap) AS iap
            FROM revenue_lines GROUP BY ALL) USING (user_pseudo_id)
        WHERE abs(ad + iap) > 0.000001 AND event_date - acquisition_date BETWEEN 0 AND last_day
          AND list_contains(
              names, if(dataset = 'ad', 'AdRev_D', 'IAPRev_D') || (event_date - acquisition_date))
        GROUP BY 1)
    SELECT path, user_pseudo_id, experiment_group, ad_cells, iap_cells, total_revenue FROM (
        FROM stored ANTI JOIN homes USING (experiment_number, acquisition_date)
        UNION ALL BY NAME FROM sides WHERE agreed AND path IS NOT NULL
        UNION ALL BY NAME FROM taken_over
        UNION ALL BY NAME
        SELECT path, user_pseudo_id, experiment_group, coalesce(ad, 0) AS ad_cells,
               coalesce(iap, 0) AS iap_cells, ad_cells + iap_cells AS total_revenue
        FROM newcomers LEFT JOIN earned USING (line_id))"""

SCORECARD_FROM_FILES = f"""{FOLDER_CTES},
    assigned AS (
        SELECT {VARIANT}, user_pseudo_id, coalesce(field['total_ad_revenue']::DOUBLE, 0) AS ad,
               coalesce(field['total_iap_revenue']::DOUBLE, 0) AS iap, ad + iap AS value
        FROM reports WHERE experiment_group IS NOT NULL)
    {scorecard_sql("assigned")}"""

_CUMULATIVE_STATS = f"""(
    SELECT looks.*, {sample_stats_sql("b", "m.experiment_group = looks.experiment_group")},
           {sample_stats_sql("a", "m.experiment_group = baseline AND baseline < looks.experiment_group")}
    FROM looks LEFT JOIN members m
      ON m.experiment_number = looks.experiment_number AND m.acquisition_date <= looks.file_date
    GROUP BY ALL)"""

DASHBOARD_FROM_FILES = f"""{FOLDER_CTES},
    members AS (
        SELECT {VARIANT}, acquisition_date, coalesce(field['total_ad_revenue']::DOUBLE, 0)
               + coalesce(field['total_iap_revenue']::DOUBLE, 0) AS value
        FROM reports WHERE experiment_group IS NOT NULL),
    looks AS (
        SELECT *, min(experiment_group) OVER (PARTITION BY experiment_number) AS baseline,
               (row_number() OVER (PARTITION BY {VARIANT} ORDER BY file_date) - 1)::INTEGER
                   AS cohort_index
        FROM (SELECT DISTINCT {VARIANT} FROM members)
        JOIN (SELECT DISTINCT experiment_number, file_date FROM files WHERE usable)
        USING (experiment_number)),
    headers AS (
        SELECT experiment_number, first_seen, p99_seen, sum(users)::BIGINT AS total_users,
               count(*)::INTEGER AS arms
        FROM {ARM_SIZES} JOIN {ENROLLMENT_DATES} USING (experiment_number)
        GROUP BY ALL HAVING count(*) >= 2)
    SELECT experiment_number, coalesce(title, 'Unknown title') AS title, first_seen AS start_date,
           p99_seen AS end_date, (p99_seen - first_seen + 1)::INTEGER AS duration_days, total_users,
           arms, experiment_group, cohort_index, n_b AS members, mean_b AS arpu, p_value
    FROM {welch(_CUMULATIVE_STATS)} LEFT JOIN headers USING (experiment_number)
    LEFT JOIN experiment_titles USING (experiment_number)"""

EXPORT_FROM_FILES = f"""{FOLDER_CTES},
    daily_ad AS (
        SELECT event_date, user_pseudo_id, sum(ad) AS revenue_sum
        FROM revenue_lines WHERE dataset = 'ad' GROUP BY 1, 2),
    daily_iap AS (
        SELECT event_date, user_pseudo_id, sum(iap) AS total_usd_revenue
        FROM revenue_lines WHERE dataset = 'iap' GROUP BY 1, 2)
    {EXPORT_ROWS}"""

_UNREPORTED_ACQUISITIONS = """(
    FROM (SELECT *, 'reports/' || experiment_number || '/' || acquisition_date AS stem
          FROM acquisition_lines)
    WHERE stem IS NOT NULL AND experiment_group IS NOT NULL
      AND NOT EXISTS (FROM csv_files WHERE starts_with(path, stem) AND ends_with(path, '.csv')))"""

GENERATE_MISSING_REPORT_FILES = f"""{FOLDER_CTES}
    SELECT line_id, stem || '.csv' AS report_path, user_pseudo_id, {VARIANT} FROM {_UNREPORTED_ACQUISITIONS}"""

UPDATE_REPORT_FILES = f"""{FOLDER_CTES},
    ends AS (
        SELECT experiment_number, max(acquisition_date) AS last_seen FROM acquisitions
        GROUP BY 1 HAVING count(DISTINCT experiment_group) >= 2),
    wanted AS (
        SELECT file_id, file_date, file_date
               + unnest(range(last_day + 1, last_seen - file_date + 1))::INTEGER AS event_date
        FROM files JOIN ends USING (experiment_number)),
    ready AS (
        SELECT file_date AS event_date, count(*) = 2 AS is_ready FROM files
        WHERE dataset IN ('ad', 'iap') GROUP BY 1),
    added AS (
        SELECT file_id, event_date FROM wanted LEFT JOIN ready USING (event_date)
        QUALIFY bool_and(is_ready IS TRUE) OVER (PARTITION BY file_id ORDER BY event_date))
    SELECT line_id,
           'reports/' || split_part(path, '/', 2) || '/' || file_date
               || '_D' || (max(event_date) - file_date) || '.csv' AS new_path,
           user_pseudo_id, experiment_group, ad_cells + coalesce(sum(ad), 0) AS total_ad_revenue,
           iap_cells + coalesce(sum(iap), 0) AS total_iap_revenue,
           total_ad_revenue + total_iap_revenue AS total_revenue
    FROM reports JOIN added USING (file_id)
    LEFT JOIN (SELECT * EXCLUDE (dataset, line_id) FROM revenue_lines)
    USING (event_date, user_pseudo_id)
    GROUP BY line_id, path, file_date, user_pseudo_id, experiment_group, ad_cells, iap_cells"""

REFRESH_REPORT_FOLDER = f"""{ANY_EXPERIMENT_FOLDER_CTES},
    lines AS (
        SELECT line_id, experiment_number, acquisition_date, user_pseudo_id, experiment_group,
               last_day, ad_cells, iap_cells,
               coalesce(field['total_ad_revenue']::DOUBLE, 0) AS stored_ad,
               coalesce(field['total_iap_revenue']::DOUBLE, 0) AS stored_iap
        FROM reports
        UNION ALL
        SELECT line_id, experiment_number, acquisition_date, user_pseudo_id, experiment_group,
               -1, 0, 0, 0, 0
        FROM {_UNREPORTED_ACQUISITIONS}),
    ends AS (
        SELECT experiment_number, max(acquisition_date) AS last_seen FROM acquisitions
        GROUP BY 1 HAVING count(DISTINCT experiment_group) >= 2),
    wanted AS (
        SELECT line_id, user_pseudo_id, acquisition_date
               + unnest(range(last_day + 1, last_seen - acquisition_date + 1))::INTEGER
                   AS event_date
        FROM lines JOIN ends USING (experiment_number)),
    ready AS (
        SELECT file_date FROM files WHERE dataset IN ('ad', 'iap') GROUP BY 1 HAVING count(*) = 2),
    added AS (
        SELECT w.line_id, count(DISTINCT event_date) AS days, coalesce(sum(ad), 0) AS ad,
               coalesce(sum(iap), 0) AS iap
        FROM (FROM wanted QUALIFY bool_and(event_date IN (FROM ready))
                  OVER (PARTITION BY line_id ORDER BY event_date)) w
        LEFT JOIN revenue_lines USING (event_date, user_pseudo_id) GROUP BY 1)
    SELECT line_id, experiment_number, acquisition_date, user_pseudo_id, experiment_group,
           (last_day + coalesce(days, 0))::INTEGER AS last_day,
           coalesce(ad_cells + ad, stored_ad) AS total_ad_revenue,
           coalesce(iap_cells + iap, stored_iap) AS total_iap_revenue
    FROM lines LEFT JOIN added USING (line_id)"""

WRITE_DAILY_FILES = f"""{EVENT_CTES}
    SELECT path, nullif(user_pseudo_id, '') AS user_pseudo_id, {VARIANT},
           nullif(COLUMNS('^(name|medium|country|mobile_model_name|operating_system_.*)$'), ''),
           revenue_sum, ad_impression_count, max_time_in_game, max_session_number, max_world,
           max_level, total_usd_revenue
    FROM (SELECT 'acquisitions/' || acquisition_date || '.csv' AS path, * FROM acquisitions
          UNION ALL BY NAME SELECT 'ad/' || event_date || '.csv' AS path, * FROM daily_ad
          UNION ALL BY NAME SELECT 'iap/' || event_date || '.csv' AS path, * FROM daily_iap)"""
