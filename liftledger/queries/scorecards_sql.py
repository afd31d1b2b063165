"""DuckDB SQL equivalents of the ``scorecards`` queries."""

from liftledger.queries.series_sql import CUMULATIVE_REVENUE_CURVE, WELCH_OVER_TIME
from liftledger.queries.shared_sql import (
    MEMBER,
    VARIANT,
    lift,
    mann_whitney,
    pair_with_baseline_sql,
    quantile_sql,
    report_values_sql,
    sample_stats_sql,
    welch,
    welch_by_arm_sql,
    winsorize_sql,
)

_REPORT_VALUES = report_values_sql()
_QUARTILES = f"{quantile_sql('0.25')} AS q1, {quantile_sql('0.5')} AS median, {quantile_sql('0.75')} AS q3"


def _summary_sql(relation: str, by: str = "experiment_number") -> str:
    return f"""(
        SELECT *, {lift(by)}
        FROM (SELECT {by}, experiment_group, count(*) AS n, count(DISTINCT user_pseudo_id) AS users,
                     sum(value) AS total_revenue, sum(ad) AS ad_revenue, sum(iap) AS iap_revenue,
                     avg(value) AS arpu, stddev_samp(value) AS std_dev, {_QUARTILES}
              FROM {relation} GROUP BY {by}, experiment_group))"""


def scorecard_sql(relation: str) -> str:
    """Build the main scorecard query for a relation with user ID, ``ad``, ``iap`` and ``value`` columns."""
    return f"""
        SELECT s.* EXCLUDE (n), p_value, prob_beats_baseline
        FROM {_summary_sql(relation)} s JOIN {welch_by_arm_sql(relation)} USING ({VARIANT})"""


SCORECARD_WELCH = scorecard_sql(_REPORT_VALUES)

CORRECTED_SIGNIFICANCE = f"""
    SELECT {VARIANT}, p_value,
           if(p_value IS NULL, NULL, least(1, max(scaled) OVER smaller)) AS adjusted_p_value,
           coalesce(adjusted_p_value < 0.05, false) AS significant
    FROM (SELECT *, p_value * count(p_value) OVER (
                        PARTITION BY experiment_number ORDER BY p_value DESC) AS scaled
          FROM {welch_by_arm_sql(_REPORT_VALUES)} WHERE n_a IS NOT NULL)
    WINDOW smaller AS (PARTITION BY experiment_number ORDER BY p_value)"""

# The factor is the sum of the standard normal quantiles at 0.975 and 0.8.
DETECTABLE_LIFT = f"""
    SELECT {VARIANT}, n_a AS n_baseline, n_b AS n_variant,
           100 * 2.8015852181129683e0 * sqrt(spread) / nullif(abs(mean_a), 0)
               AS detectable_lift_pct,
           ceil(nullif(var_a + var_b, 0) * pow(2.8015852181129683e0 / nullif(0.1 * mean_a, 0), 2))
               ::BIGINT AS members_needed
    FROM {welch_by_arm_sql(_REPORT_VALUES)} WHERE n_a IS NOT NULL"""

SCORECARD_MANN_WHITNEY = f"""
    SELECT {VARIANT}, baseline_group, n_baseline, n_variant, u, p_value
    FROM {mann_whitney(pair_with_baseline_sql(_REPORT_VALUES), f"{VARIANT}, baseline_group")}"""

SCORECARD_WINSORIZED = f"""WITH pooled AS {winsorize_sql(_REPORT_VALUES, "experiment_number")}
    SELECT {VARIANT}, total_revenue, ad_revenue, iap_revenue, arpu, std_dev, lift_pct, p_value,
           prob_beats_baseline
    FROM {_summary_sql("pooled")}
    JOIN {welch_by_arm_sql(winsorize_sql("pooled", VARIANT))} USING ({VARIANT})"""

SCORECARD_PAYERS = f"""
    WITH pooled AS {winsorize_sql(report_values_sql("iap", "value > 0"), "experiment_number")}
    SELECT {VARIANT}, users, total_revenue AS iap_revenue, arpu, median, lift_pct, p_value
    FROM {_summary_sql("pooled")}
    LEFT JOIN {mann_whitney(pair_with_baseline_sql(winsorize_sql("pooled", VARIANT)), VARIANT)} USING ({VARIANT})"""

SCORECARD_DISPLAY = f"""
    SELECT {VARIANT}, format('${{:,.2f}}', total_revenue) AS total_revenue,
           format('${{:,.2f}}', ad_revenue) AS ad_revenue,
           format('${{:,.2f}}', iap_revenue) AS iap_revenue, printf('$%.2f', arpu) AS arpu,
           coalesce(printf('$%.2f', std_dev), '—') AS std_dev,
           if(experiment_group = min(experiment_group) OVER (PARTITION BY experiment_number),
              '0.00%', coalesce(printf('%+.2f%%', lift_pct), '—')) AS lift,
           if(p_value < 0.0001, '<0.0001', coalesce(printf('%.3f', p_value), '—')) AS p_value,
           coalesce(printf('%.1f%%', 100 * prob_beats_baseline), '—') AS prob_beats_baseline
    FROM ({SCORECARD_WELCH})"""

_OPTION_KEYS = "experiment_number, metric, positive_only, winsor_pct"
_TAIL_FRACTION = "winsor_pct * 0.01"

SCORECARD_OPTION_GRID = f"""WITH
    metrics AS (
        SELECT * REPLACE (unnest([ad, iap, ad + iap]) AS value),
               unnest(['ad', 'iap', 'total']) AS metric
        FROM {_REPORT_VALUES}),
    filtered AS (
        SELECT *, unnest(if(value > 0, [false, true], [false])) AS positive_only FROM metrics),
    chosen AS (SELECT *, unnest([0, 1, 2, 3]) AS winsor_pct FROM filtered),
    pooled AS {winsorize_sql("chosen", _OPTION_KEYS, _TAIL_FRACTION)},
    per_arm AS {winsorize_sql("pooled", f"{_OPTION_KEYS}, experiment_group", _TAIL_FRACTION)}
    SELECT {_OPTION_KEYS}, experiment_group, n, arpu, lift_pct, p_value
    FROM {_summary_sql("pooled", _OPTION_KEYS)}
    JOIN {welch_by_arm_sql("per_arm", _OPTION_KEYS)} USING ({_OPTION_KEYS}, experiment_group)"""

REVENUE_SUMMARY = f"""WITH
    metrics AS (
        SELECT * REPLACE (unnest([ad + iap, ad]) AS value), unnest(['total', 'ad']) AS metric
        FROM {report_values_sql(keep="last_day >= 0")})
    SELECT experiment_number, metric, experiment_group, users, total_revenue AS revenue, arpu,
           std_dev, lift_pct
    FROM {_summary_sql("metrics", "experiment_number, metric")}"""

LIST_EXPERIMENTS = """
    SELECT experiment_number, row_number() OVER (ORDER BY experiment_number) AS position,
           coalesce(min(title), 'Unknown title') AS title,
           count(DISTINCT experiment_group) AS arms, min(experiment_group) AS baseline_group,
           count(DISTINCT acquisition_date) AS cohorts,
           count(DISTINCT acquisition_date) FILTER (last_day < 0) AS waiting_cohorts,
           min(acquisition_date) AS first_cohort, max(acquisition_date) AS last_cohort,
           count(DISTINCT user_pseudo_id) AS users
    FROM report_rows LEFT JOIN experiment_titles USING (experiment_number) GROUP BY 1"""

WINSORIZE_ROWS = f"""WITH
    raw AS (SELECT *, value AS raw_value FROM {_REPORT_VALUES}),
    pooled AS (SELECT *, value AS pooled_value FROM {winsorize_sql("raw", "experiment_number")})
    SELECT {MEMBER}, raw_value AS value, pooled_value, clipped.value AS arm_value
    FROM {winsorize_sql("pooled", VARIANT)} clipped"""

COHORT_RANK_TESTS = f"""
    SELECT experiment_number, acquisition_date, experiment_group, n_baseline, n_variant, u, method,
           p_value
    FROM {mann_whitney(pair_with_baseline_sql(report_values_sql(keep="value > 0")), f"{VARIANT}, acquisition_date")}
    WHERE u IS NOT NULL"""

AA_SPLIT_TESTS = f"""WITH
    splits AS (
        SELECT *, unnest(range(1, 33))::INTEGER AS split_number FROM {_REPORT_VALUES}
        QUALIFY experiment_group = min(experiment_group) OVER (PARTITION BY experiment_number)),
    halves AS (
        SELECT experiment_number, split_number, {sample_stats_sql("a", "low")}, {sample_stats_sql("b", "NOT low")}
        FROM (SELECT *, regexp_full_match(substr(user_pseudo_id, split_number, 1), '[0-7]') AS low
              FROM splits)
        GROUP BY 1, 2)
    SELECT experiment_number, split_number, n_a, n_b, p_value,
           coalesce(p_value < 0.05, false) AS false_alarm
    FROM {welch("halves")}"""

_BOX_PLOT_CTES = f"""WITH
    kept AS (
        SELECT *, 'linear' AS axis FROM {_REPORT_VALUES} WHERE value >= 0
        UNION ALL SELECT *, 'log' FROM {_REPORT_VALUES} WHERE value >= 0.01),
    fenced AS (
        SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM kept JOIN (SELECT {VARIANT}, axis, {_QUARTILES} FROM kept GROUP BY 1, 2, 3)
        USING ({VARIANT}, axis))"""

BOX_POINTS = f"""{_BOX_PLOT_CTES}
    SELECT experiment_number, acquisition_date, user_pseudo_id, axis, experiment_group, value,
           NOT inside AS is_outlier
    FROM fenced"""

BOX_STATS = f"""{_BOX_PLOT_CTES}
    SELECT {VARIANT}, axis, count(*) AS n, min(value) AS min_value, q1, median, q3,
           max(value) AS max_value, min(value) FILTER (inside) AS lower_whisker,
           max(value) FILTER (inside) AS upper_whisker, count(*) FILTER (NOT inside) AS outliers
    FROM fenced GROUP BY ALL"""

REVENUE_HISTOGRAM = f"""WITH
    kept AS (
        SELECT {VARIANT}, 'all' AS selection, value FROM {_REPORT_VALUES} WHERE value >= 0
        UNION ALL SELECT {VARIANT}, 'positive_winsorized', value
        FROM {winsorize_sql(report_values_sql(keep="value > 0"), "experiment_number")}),
    binned AS (
        SELECT *, max(value) OVER (PARTITION BY experiment_number, selection) AS top,
               if(top = 0, 1, least(100, 1 + floor(100 * value / top)))::INTEGER AS bin
        FROM kept)
    SELECT experiment_number, selection, experiment_group, bin, (bin - 1) * top / 100 AS bin_start,
           bin * top / 100 AS bin_end, count(*) AS n
    FROM binned GROUP BY ALL"""

EXPERIMENT_DASHBOARD = f"""
    SELECT {VARIANT}, 'arpu' AS panel, 0 AS position, avg(value) AS figure
    FROM {_REPORT_VALUES} GROUP BY 1, 2
    UNION ALL SELECT {VARIANT}, 'box', unnest([1, 2, 3]), unnest([q1, median, q3])
    FROM ({BOX_STATS}) WHERE axis = 'linear'
    UNION ALL SELECT {VARIANT}, 'histogram', bin, n
    FROM ({REVENUE_HISTOGRAM}) WHERE selection = 'all'
    UNION ALL SELECT {VARIANT}, 'curve', cohort_index, cumulative_revenue
    FROM ({CUMULATIVE_REVENUE_CURVE})
    UNION ALL SELECT {VARIANT}, 'p_value', cohort_index, p_value FROM ({WELCH_OVER_TIME})"""
