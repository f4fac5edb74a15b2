"""DuckDB reference queries for `budget`."""

from panelcast.queries.preparation_sql import KEY_COLUMNS, PANEL, snap_to_zero_sql

TABLE_AUDIT = f"""
    WITH horizons AS (
        SELECT budget_case, try_cast(cutoff AS DATE) AS first_month, horizon FROM budget_cases
        WHERE regexp_full_match(cutoff, '[0-9]{{4}}-[0-9]{{2}}-01')
          AND horizon BETWEEN 1 AND 120 AND valid_months BETWEEN 1 AND 6
    )
    SELECT budget_case, count(*) AS n_rows, count(DISTINCT ({KEY_COLUMNS})) AS n_series,
           count(DISTINCT run_date) AS n_run_dates,
           count(*) - count(DISTINCT ({KEY_COLUMNS}, renewal_month)) AS n_surplus,
           count(*) FILTER (renewal_rate NOT BETWEEN 0 AND 1) AS n_bad_rate,
           count(*) FILTER (expiries IS NULL OR renewal IS NULL) AS n_null_volume,
           count(*) FILTER (NOT abs(renewal - renewal_rate * expiries) <= 0.001) AS n_mismatch,
           sum((renewal_month < first_month
                OR renewal_month >= first_month + to_months(horizon))::INT)::BIGINT
               AS n_outside_horizon
    FROM budget_forecasts LEFT JOIN horizons USING (budget_case) GROUP BY budget_case
"""

_FORECAST_ACTUAL_PAIRS = f"""
    budget_forecasts JOIN ({PANEL}) USING ({KEY_COLUMNS}, renewal_month)
    WHERE renewal IS NOT NULL AND tot_renewal_units IS NOT NULL
"""
_ERROR_TOTALS = """
    count(*) AS n_pairs, sum(renewal) AS forecast_units,
    sum(tot_renewal_units)::BIGINT AS actual_units,
    sum(abs(renewal - tot_renewal_units)) AS abs_error_units
"""

CASE_ACCURACY = f"""
    SELECT budget_case, pnl_group, renewal_month, {_ERROR_TOTALS},
           sqrt(avg(pow(renewal - tot_renewal_units, 2))) AS units_rmse,
           CASE WHEN actual_units > 0 THEN abs_error_units / actual_units END AS wape
    FROM {_FORECAST_ACTUAL_PAIRS} GROUP BY budget_case, pnl_group, renewal_month
"""

WORST_SERIES = f"""
    SELECT budget_case,
           (row_number() OVER (
               PARTITION BY budget_case, pnl_group ORDER BY round(abs_error_units, 4) DESC, {KEY_COLUMNS}
           ))::INT AS place,
           * EXCLUDE (budget_case)
    FROM (SELECT budget_case, {KEY_COLUMNS}, {_ERROR_TOTALS} FROM {_FORECAST_ACTUAL_PAIRS} GROUP BY ALL)
    QUALIFY place <= 10
"""

CASE_COMPARISON = f"""
    WITH sums AS (
        SELECT budget_case, {KEY_COLUMNS}, renewal_month,
               sum(expiries)::BIGINT AS expiries, sum(renewal) AS renewal
        FROM budget_forecasts GROUP BY ALL
    ),
    july AS (SELECT * FROM sums WHERE budget_case = 2023070),
    october AS (SELECT * FROM sums WHERE budget_case = 2023100)
    SELECT {KEY_COLUMNS}, renewal_month,
           CASE WHEN july.budget_case IS NULL THEN 'added'
                WHEN october.budget_case IS NULL THEN 'dropped' ELSE 'both' END AS presence,
           july.expiries AS old_expiries, october.expiries AS new_expiries,
           july.renewal AS old_renewal, october.renewal AS new_renewal,
           {snap_to_zero_sql("coalesce(october.renewal, 0) - coalesce(july.renewal, 0)")} AS renewal_change
    FROM july FULL JOIN october USING ({KEY_COLUMNS}, renewal_month)
    WHERE renewal_month IN (
        SELECT renewal_month FROM july INTERSECT SELECT renewal_month FROM october
    )
"""

CASE_BRIDGE = f"""
    WITH effects AS (
        SELECT *, CASE WHEN old_expiries > 0 AND new_renewal IS NOT NULL
                       THEN old_renewal * (new_expiries - old_expiries) / old_expiries END AS volume
        FROM ({CASE_COMPARISON})
    )
    SELECT pnl_group, renewal_month, count(*) AS n_series,
           coalesce(sum(old_renewal), 0) AS old_renewal,
           coalesce(sum(new_renewal) FILTER (presence = 'added'), 0) AS added_change,
           coalesce(sum(-old_renewal) FILTER (presence = 'dropped'), 0) AS dropped_change,
           coalesce(sum(volume), 0) AS volume_change,
           coalesce(sum(new_renewal - old_renewal - volume), 0) AS rate_change,
           coalesce(sum(renewal_change) FILTER (presence = 'both' AND volume IS NULL), 0)
               AS unexplained_change,
           coalesce(sum(new_renewal), 0) AS new_renewal
    FROM effects GROUP BY pnl_group, renewal_month
"""

_HIERARCHY = "pnl_group, pnl_category, pnl_line, pnl_subline"
HIERARCHY_TOTALS = f"""
    SELECT budget_case, renewal_month,
           (4 - bit_count(grouping({_HIERARCHY})))::INT AS hierarchy_level, {_HIERARCHY},
           count(DISTINCT series) AS n_series, sum(expiries)::BIGINT AS expiries,
           sum(renewal) AS renewal,
           CASE WHEN sum(expiries) > 0 THEN sum(renewal) / sum(expiries) END AS renewal_rate
    FROM (SELECT *, ({KEY_COLUMNS}) AS series FROM budget_forecasts)
    GROUP BY budget_case, renewal_month, ROLLUP ({_HIERARCHY})
"""

LATEST_FORECAST = f"""
    SELECT {KEY_COLUMNS}, renewal_month, budget_case, renewal_rate, expiries, renewal,
           count(DISTINCT budget_case) OVER (PARTITION BY {KEY_COLUMNS}, renewal_month) AS n_cases
    FROM budget_forecasts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY_COLUMNS}, renewal_month
        ORDER BY run_date DESC, budget_case DESC, renewal DESC NULLS LAST,
                 expiries DESC NULLS LAST, renewal_rate DESC
    )
"""

YEAR_OUTLOOK = f"""
    WITH parts AS (
        SELECT company, pnl_group, year(renewal_month) AS in_year, tot_renewal_units AS actual
        FROM ({PANEL}) WHERE renewal_month BETWEEN DATE '2022-01-01' AND DATE '2023-09-30'
        UNION ALL BY NAME
        SELECT company, pnl_group, renewal FROM budget_forecasts
        WHERE budget_case = 2023100
          AND renewal_month BETWEEN DATE '2023-10-01' AND DATE '2023-12-31'
    )
    SELECT company, pnl_group,
           coalesce(sum(actual) FILTER (in_year = 2022), 0)::BIGINT AS prior_year_units,
           coalesce(sum(actual) FILTER (in_year = 2023), 0)::BIGINT AS actual_units,
           coalesce(sum(renewal), 0) AS forecast_units,
           actual_units + forecast_units AS outlook_units,
           CASE WHEN prior_year_units > 0 THEN outlook_units / prior_year_units END AS growth_factor
    FROM parts GROUP BY company, pnl_group
"""
