"""Shared DuckDB SQL for the ``*_sql`` modules: CTEs, quantiles and statistical tests.

The queries favor readability over performance and share no code with the Spark operators.
"""

VARIANT = "experiment_number, experiment_group"
MEMBER = "experiment_number, acquisition_date, user_pseudo_id, experiment_group"


def event_ctes(users: str = "true", ads: str = "true", currency: str = "true") -> str:
    """Build the ``WITH`` clause of event CTEs, filtering each event table by its predicate."""
    return f"""WITH
    user_log AS (FROM user_events WHERE event_date IS NOT NULL AND ({users})),
    ad_log AS (FROM ad_events WHERE event_date IS NOT NULL AND ({ads})),
    priced AS (
        SELECT *, (event_timestamp - (event_timestamp % 60000000 + 60000000) % 60000000)
                  // 60000000 AS minute_bucket
        FROM currency_events
        WHERE event_date IS NOT NULL AND price_usd IS NOT NULL AND ({currency})),
    acquisitions AS (
        SELECT event_date AS acquisition_date, user_pseudo_id,
               max(experiment_number) AS experiment_number,
               max(experiment_group) AS experiment_group,
               min(name) AS name, min(medium) AS medium, min(country) AS country,
               min(mobile_model_name) AS mobile_model_name,
               min(operating_system_version) AS operating_system_version
        FROM user_log WHERE user_pseudo_id IS NOT NULL
        GROUP BY 1, 2 HAVING bool_or(new_event_name = 'new_user')),
    members AS (
        FROM acquisitions WHERE experiment_number IS NOT NULL AND experiment_group IS NOT NULL),
    ends AS (
        SELECT experiment_number, max(acquisition_date) AS last_seen
        FROM acquisitions WHERE experiment_number IS NOT NULL
        GROUP BY 1 HAVING count(DISTINCT experiment_group) >= 2),
    earning AS (
        SELECT members.*, (last_seen - acquisition_date)::INTEGER AS last_day
        FROM members JOIN ends USING (experiment_number)),
    purchases AS (
        SELECT event_date, user_pseudo_id, product_id, minute_bucket, price_usd, count(*) AS copies
        FROM priced GROUP BY ALL),
    daily_iap AS (
        SELECT event_date, user_pseudo_id, sum(price_usd) AS total_usd_revenue
        FROM purchases GROUP BY ALL),
    daily_ad AS (
        SELECT event_date, user_pseudo_id, sum(ad_revenue) AS revenue_sum,
               count(*) FILTER (new_event_name = 'ad_impression') AS ad_impression_count,
               max(time_in_game) AS max_time_in_game, max(session_number) AS max_session_number,
               {MAX_PROGRESS_AGGS}
        FROM ad_log GROUP BY 1, 2),
    revenue AS (
        SELECT user_pseudo_id, event_date, coalesce(sum(revenue_sum), 0) AS ad_revenue,
               coalesce(sum(total_usd_revenue), 0) AS iap_revenue
        FROM (FROM daily_ad UNION ALL BY NAME FROM daily_iap) GROUP BY 1, 2)"""


_PROGRESS_ORDER = "ORDER BY max_world DESC NULLS LAST, max_level DESC NULLS LAST"
MAX_PROGRESS_AGGS = f"first(max_world {_PROGRESS_ORDER}) AS max_world, first(max_level {_PROGRESS_ORDER}) AS max_level"
EVENT_CTES = event_ctes()
LATEST_DAY = "(SELECT max(event_date) FROM user_events)"


def member_totals_sql(members: str) -> str:
    """Build a subquery that adds each member's revenue from acquisition through ``last_day``."""
    return f"""(
        SELECT m.*, coalesce(sum(r.ad_revenue), 0) AS total_ad_revenue,
               coalesce(sum(r.iap_revenue), 0) AS total_iap_revenue,
               coalesce(sum(r.ad_revenue) + sum(r.iap_revenue), 0) AS value
        FROM {members} m LEFT JOIN revenue r
          ON r.user_pseudo_id = m.user_pseudo_id
         AND r.event_date BETWEEN m.acquisition_date AND m.acquisition_date + m.last_day
        GROUP BY ALL)"""


def report_values_sql(value_expr: str = "ad + iap", keep: str = "true") -> str:
    """Build a subquery of report rows matching ``keep``, with ``value`` and ``cohort_index``."""
    return f"""(
        SELECT *, coalesce(total_ad_revenue, 0) AS ad, coalesce(total_iap_revenue, 0) AS iap,
               {value_expr} AS value,
               (dense_rank() OVER (PARTITION BY experiment_number ORDER BY acquisition_date) - 1)
                   ::INTEGER AS cohort_index
        FROM report_rows WHERE {keep})"""


def quantile_sql(fraction: str, value_expr: str = "value") -> str:
    """Build an aggregate for the quantile interpolated at sorted position fraction * (n - 1)."""
    position = f"(({fraction}) * (count(*) - 1))"
    lower, upper = (
        f"list_sort(list({value_expr}))[{round_fn}({position})::BIGINT + 1]"
        for round_fn in ("floor", "ceil")
    )
    return f"({lower} + ({upper} - {lower}) * ({position} % 1))"


def winsorize_sql(relation: str, keys: str, tail: str = "0.01") -> str:
    """Build a subquery that clips ``value`` to per-group quantiles and adds the bound columns."""
    return f"""(
        WITH unclipped AS MATERIALIZED (SELECT COLUMNS(lambda c: c NOT LIKE '%_bound') FROM {relation})
        SELECT * REPLACE (least(greatest(value, lower_bound), upper_bound) AS value)
        FROM unclipped JOIN (
            SELECT {keys}, {quantile_sql(tail)} AS lower_bound, {quantile_sql(f"1 - {tail}")} AS upper_bound
            FROM unclipped GROUP BY {keys}) USING ({keys}))"""


def lift(keys: str = "experiment_number") -> str:
    """Build a window expression for percentage ``arpu`` lift over the baseline.

    Expects one row per arm. The baseline is the arm with the lowest ``experiment_group``.
    """
    window = f"OVER (PARTITION BY {keys} ORDER BY experiment_group)"
    return f"""if(row_number() {window} = 1, 0, 100 * (arpu / nullif(first(arpu) {window}, 0) - 1))
               AS lift_pct"""


def upper_gamma_sql(a: str, x: str) -> str:
    """Build SQL for the regularized upper incomplete gamma, by series or continued fraction."""
    a, x = f"({a})", f"({x})"
    return f"""CASE
        WHEN {x} = 0 THEN 1
        WHEN {x} < {a} + 1 THEN 1 - list_sum(list_transform(
            range(200), lambda k: exp(({a} + k) * ln({x}) - {x} - lgamma({a} + k + 1))))
        WHEN {x} > 0 THEN exp({a} * ln({x}) - {x} - lgamma({a})) / list_reduce(
            range(300, 0, -1)::DOUBLE[],
            lambda rest, k: {x} + 2 * k - 1 - {a} - k * (k - {a}) / rest) END"""


def normal_p_value_sql(z: str) -> str:
    """Build SQL for the two-sided p-value of a standard normal statistic."""
    return upper_gamma_sql("0.5", f"pow({z}, 2) / 2")


def sample_stats_sql(suffix: str, condition: str = "true") -> str:
    """Build count, mean and sample variance aggregates over the values matching ``condition``."""
    filtered_arg = f"(value) FILTER ({condition})"
    return f"""count{filtered_arg} AS n_{suffix}, avg{filtered_arg} AS mean_{suffix},
               var_samp{filtered_arg} * (min{filtered_arg} < max{filtered_arg})::INTEGER AS var_{suffix}"""


def welch(sample_stats: str) -> str:
    """Build a subquery for Welch's t-test from the summary statistics of samples ``a`` and ``b``.

    Adds ``t``, ``df``, ``p_value`` and ``prob_beats_baseline`` to each row.
    """
    term = """if(k % 2 = 1, -(p + (k - 1) / 2) * (p + q + (k - 1) / 2), k / 2 * (q - k / 2))
              * x / ((p + k - 1) * (p + k))"""
    return f"""(
        SELECT *, if(t = 0, 1, if(flipped, 1 - beta, beta)) AS p_value,
               if(t < 0, 1 - tails / 2, tails / 2) AS prob_beats_baseline
        FROM (
            SELECT *, {normal_p_value_sql("t")} AS tails,
                   exp(lgamma(p + q) - lgamma(p) - lgamma(q) + p * ln(x) + q * ln(1 - x)) / p
                   / list_reduce(range(600, 0, -1)::DOUBLE[], lambda rest, k: 1 + {term} / rest)
                   AS beta
            FROM (
                SELECT *, t * t < 3 * df / (df + 2) AS flipped,
                       nullif(if(flipped, t * t, df) / (df + t * t), 0) AS x,
                       if(flipped, 0.5, df / 2) AS p, if(flipped, df / 2, 0.5) AS q
                FROM (
                    SELECT *, nullif(var_a / n_a + var_b / n_b, 0) AS spread,
                           (mean_a - mean_b) / sqrt(spread) AS t,
                           pow(spread, 2) / (pow(var_a / n_a, 2) / (n_a - 1)
                                             + pow(var_b / n_b, 2) / (n_b - 1)) AS df
                    FROM {sample_stats}))))"""


def welch_by_arm_sql(relation: str, keys: str = "experiment_number") -> str:
    """Build a subquery for Welch's t-test of each arm (sample ``b``) against the baseline.

    Produces one row per arm. The baseline is the arm with the lowest ``experiment_group``.
    """
    baseline_cols = ", ".join(
        f"first({stat}_b) OVER lower AS {stat}_a" for stat in ("n", "mean", "var")
    )
    return welch(f"""(SELECT *, {baseline_cols}
             FROM (SELECT {keys}, experiment_group, {sample_stats_sql("b")} FROM {relation} GROUP BY ALL)
             WINDOW lower AS (PARTITION BY {keys} ORDER BY experiment_group
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""")


def pair_with_baseline_sql(relation: str) -> str:
    """Build a subquery pairing each treatment arm with baseline rows flagged by ``in_baseline``."""
    return f"""(
        WITH unpaired AS MATERIALIZED (FROM {relation})
        SELECT r.* REPLACE (p.experiment_group AS experiment_group), p.baseline_group,
               r.experiment_group = p.baseline_group AS in_baseline
        FROM unpaired r JOIN (
            SELECT DISTINCT {VARIANT},
                   min(experiment_group) OVER (PARTITION BY experiment_number) AS baseline_group
            FROM unpaired) p
          ON r.experiment_number = p.experiment_number AND p.experiment_group > p.baseline_group
         AND r.experiment_group IN (p.experiment_group, p.baseline_group))"""


def mann_whitney(pairs: str, keys: str) -> str:
    """Build a subquery for the Mann-Whitney U test on the output of ``pair_with_baseline_sql``.

    Produces both sample sizes, ``u``, ``method`` and ``p_value`` for each group.
    """
    # Each step multiplies the generating function of U by (1 - x^(large + i)) / (1 - x^i).
    u_frequencies = """list_reduce(
        list_transform(range(1, small + 1), lambda i: [i::DOUBLE]),
        lambda ways, i: list_transform(range(len(ways)), lambda k: list_sum(list_transform(
            range(k, -1, -i[1]::BIGINT),
            lambda j: ways[j + 1] - if(j >= large + i[1], ways[j + 1 - large - i[1]::BIGINT], 0)))),
        list_transform(range(least(u, product - u)::BIGINT + 1), lambda k: (k = 0)::DOUBLE))"""
    return f"""(
        SELECT *, CASE
            WHEN u IS NULL THEN NULL
            WHEN method = 'exact' THEN least(1, 2 * list_sum({u_frequencies})
                / list_product(list_transform(range(1, small + 1), lambda i: (large + i) / i)))
            WHEN spread <= 0 OR z <= 0 THEN 1
            ELSE {normal_p_value_sql("z")} END AS p_value
        FROM (
            SELECT *, n_baseline + n_variant AS n, n_baseline * n_variant AS product,
                   least(n_baseline, n_variant) AS small, greatest(n_baseline, n_variant) AS large,
                   if(product > 0, rank_sum - n_baseline * (n_baseline + 1) / 2, NULL) AS u,
                   if(ties = 0 AND small <= 8, 'exact', 'normal') AS method,
                   product / 12 * (n + 1 - ties / (n * (n - 1))) AS spread,
                   (abs(u - product / 2) - 0.5) / sqrt(abs(spread)) AS z
            FROM (
                SELECT {keys}, count(*) FILTER (in_baseline) AS n_baseline,
                       count(*) FILTER (NOT in_baseline) AS n_variant,
                       sum(lowest_rank + (tied - 1) / 2) FILTER (in_baseline) AS rank_sum,
                       sum(tied * tied - 1) AS ties
                FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY value) AS lowest_rank,
                             count(*) OVER (PARTITION BY {keys}, value) AS tied
                      FROM {pairs})
                GROUP BY {keys})))"""


def srm_test_sql(arm_counts: str, keys: str) -> str:
    """Build a subquery for the chi-square sample ratio mismatch (SRM) test.

    Expects one ``users`` count per arm. Groups with a single arm are excluded.
    """
    return f"""(
        SELECT *, if(p_value < 0.05, 'FAIL', 'OK') AS srm_flag
        FROM (
            SELECT *, {upper_gamma_sql("(arms - 1) / 2", "chi_square / 2")} AS p_value
            FROM (
                SELECT {keys}, count(*) AS arms, sum(users)::BIGINT AS users,
                       sum(pow(users - expected, 2) / expected) AS chi_square,
                       string_agg(experiment_group, ', ' ORDER BY experiment_group) AS groups,
                       string_agg(users, ', ' ORDER BY experiment_group) AS counts
                FROM (SELECT *, avg(users) OVER (PARTITION BY {keys}) AS expected FROM {arm_counts})
                GROUP BY {keys} HAVING arms >= 2)))"""


ARM_SIZES = f"""(
    SELECT {VARIANT}, count(DISTINCT user_pseudo_id) AS users FROM acquisitions
    WHERE experiment_number IS NOT NULL AND experiment_group IS NOT NULL GROUP BY ALL)"""

ENROLLMENT_DATES = f"""(
    SELECT experiment_number, min(acquisition_date) AS first_seen,
           DATE '1970-01-01'
               + floor({quantile_sql("0.99", "acquisition_date - DATE '1970-01-01'")})::INTEGER
               AS p99_seen,
           max(acquisition_date) AS last_seen
    FROM acquisitions GROUP BY 1)"""

SRM_ROWS = f"""
    SELECT experiment_number, groups, counts, round(p_value, 5) AS p_value, srm_flag,
           first_seen, p99_seen, last_seen,
           if(last_seen - p99_seen > 5, 'YES', 'NO') AS delayed_users_found,
           (last_seen - p99_seen)::INTEGER AS delay_days
    FROM {srm_test_sql(ARM_SIZES, "experiment_number")}
    JOIN {ENROLLMENT_DATES} USING (experiment_number)"""
