"""DuckDB SQL equivalents of the ``series`` queries."""

from liftledger.queries.shared_sql import (
    VARIANT,
    mann_whitney,
    pair_with_baseline_sql,
    report_values_sql,
    sample_stats_sql,
    welch,
    winsorize_sql,
)

_LOOK_KEYS = f"{VARIANT}, cohort_index"


def _cumulative_curve_sql(relation: str) -> str:
    return f"""
        SELECT {_LOOK_KEYS}, acquisition_date,
               'D' || cohort_index || ' – '
                   || (min(acquisition_date) OVER (PARTITION BY experiment_number) + cohort_index)
                   AS label,
               count(DISTINCT user_pseudo_id) AS new_users, sum(value) AS revenue_sum,
               (sum(count(*)) OVER so_far)::BIGINT AS cumulative_users,
               sum(sum(value)) OVER so_far AS cumulative_revenue,
               cumulative_revenue / cumulative_users AS cumulative_arpu
        FROM {relation} GROUP BY {_LOOK_KEYS}, acquisition_date
        WINDOW so_far AS (PARTITION BY {VARIANT} ORDER BY cohort_index)"""


CUMULATIVE_REVENUE_CURVE = _cumulative_curve_sql(report_values_sql())

CUMULATIVE_ARPU_WINSORIZED = f"""
    SELECT {_LOOK_KEYS}, cumulative_users, cumulative_revenue, cumulative_arpu
    FROM ({_cumulative_curve_sql(winsorize_sql(report_values_sql("ad"), "experiment_number"))})"""


def _interim_analysis_ctes(value_expr: str = "ad + iap", clipped: bool = False) -> str:
    """Build CTEs for interim analyses (``looks``), cumulative ``samples``, and Welch and Mann-Whitney tests."""
    sample_stats = f"""(
        SELECT {_LOOK_KEYS}, {sample_stats_sql("a", "in_baseline")}, {sample_stats_sql("b", "NOT in_baseline")}
               {", min(lower_bound) AS lower_bound, min(upper_bound) AS upper_bound" * clipped}
        FROM looks LEFT JOIN samples USING ({_LOOK_KEYS}) GROUP BY {_LOOK_KEYS})"""
    return f"""WITH
        observed AS {report_values_sql(value_expr)},
        pairs AS {pair_with_baseline_sql("observed")},
        looks AS (
            FROM (SELECT DISTINCT {VARIANT} FROM pairs)
            JOIN (SELECT DISTINCT experiment_number, cohort_index FROM observed)
            USING (experiment_number)),
        raw AS (
            SELECT looks.*, in_baseline, value FROM looks JOIN pairs USING ({VARIANT})
            WHERE pairs.cohort_index <= looks.cohort_index),
        samples AS (FROM {winsorize_sql("raw", _LOOK_KEYS) if clipped else "raw"}),
        welch_looks AS {welch(sample_stats)},
        rank_looks AS (FROM looks LEFT JOIN {mann_whitney("samples", _LOOK_KEYS)} USING ({_LOOK_KEYS}))"""


WELCH_OVER_TIME = f"""{_interim_analysis_ctes()}
    SELECT {_LOOK_KEYS}, n_a AS n_baseline, n_b AS n_variant, t, df, p_value FROM welch_looks"""

WELCH_OVER_TIME_WINSORIZED = f"""{_interim_analysis_ctes(clipped=True)}
    SELECT {_LOOK_KEYS}, lower_bound, upper_bound, p_value, prob_beats_baseline FROM welch_looks"""

MANN_WHITNEY_OVER_TIME = f"""{_interim_analysis_ctes()}
    SELECT {_LOOK_KEYS}, coalesce(n_baseline, 0) AS n_baseline, coalesce(n_variant, 0) AS n_variant,
           u, p_value
    FROM rank_looks"""

MANN_WHITNEY_OVER_TIME_WINSORIZED = f"""{_interim_analysis_ctes(clipped=True)}
    SELECT {_LOOK_KEYS}, u, p_value FROM rank_looks"""

PROB_BEATS_BASELINE_OVER_TIME = f"""{_interim_analysis_ctes("iap")}
    SELECT {_LOOK_KEYS}, prob_beats_baseline,
           CASE WHEN prob_beats_baseline > 1e-9 AND prob_beats_baseline < 1 - 1e-9
                THEN ln(prob_beats_baseline / (1 - prob_beats_baseline)) END AS logit
    FROM welch_looks"""

SIGNIFICANCE_CROSSINGS = f"""{_interim_analysis_ctes()}
    SELECT {VARIANT}, count(p_value) AS looks,
           count(*) FILTER (p_value < 0.05) AS significant_looks,
           min(cohort_index) FILTER (p_value < 0.05) AS first_significant,
           nullif(coalesce(max(cohort_index) FILTER (p_value IS NULL OR p_value >= 0.05), -1),
                  max(cohort_index)) + 1 AS significant_since,
           min(cohort_index) FILTER (prob_beats_baseline > 0.95) AS first_likely_better
    FROM welch_looks GROUP BY 1, 2"""

SEQUENTIAL_TEST_OVER_TIME = f"""{_interim_analysis_ctes()},
    ratios AS (
        SELECT *, 1 / n_a + 1 / n_b AS v, v / (v + 0.01) AS r,
               pow((df + r * t * t) / (df + t * t), (df + 1) / 2) / sqrt(r) AS inverse_ratio
        FROM welch_looks)
    SELECT {_LOOK_KEYS}, p_value,
           min(if(inverse_ratio > 1, 1, inverse_ratio))
               OVER (PARTITION BY {VARIANT} ORDER BY cohort_index) AS sequential_p_value
    FROM ratios"""

EXTEND_RANK_HISTORY = MANN_WHITNEY_OVER_TIME
