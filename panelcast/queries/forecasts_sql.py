"""DuckDB SQL equivalents of the queries in `forecasts`, for methods expressible in SQL."""

from panelcast.queries.preparation_sql import (
    KEY_COLUMNS,
    RATE_HISTORY,
    snap_to_zero_sql,
    build_stage_ctes,
    sanitize_rate_sql,
)

# Two samples per series with enough history: the full series, and one that holds out the
# last three months.
SAMPLE_CTES = """
    long_series AS (
        SELECT series_id, list(renewal_rate ORDER BY t) AS y, max(t) AS last_t
        FROM dense WHERE dense_months >= 10 GROUP BY series_id
    ),
    samples AS (
        SELECT *, len(y) - held_out AS n
        FROM (SELECT *, unnest([0, 3]) AS held_out FROM long_series)
    )"""

# Follows the Theta method's definition directly: each grid point applies recursive exponential
# smoothing to its own theta line.
THETA_CTES = f"""
    {SAMPLE_CTES},
    lines AS (
        SELECT series_id, held_out, regr_intercept(y[i], i) AS a, regr_slope(y[i], i) AS b
        FROM (SELECT *, unnest(generate_series(1, n)) AS i FROM samples) GROUP BY ALL
    ),
    grid AS (
        SELECT *, unnest(generate_series(1, 9)) / 10 AS alpha
        FROM (SELECT *, unnest([1, 1.5, 2, 3, 5]::DOUBLE[]) AS theta
              FROM samples JOIN lines USING (series_id, held_out))
    ),
    smoothed AS (
        SELECT *, list_reduce(
            list_transform(
                generate_series(1, n),
                lambda i: {{'i': i, 's': theta * y[i] + (1 - theta) * (a + b * i), 'sse': 0e0}}
            ),
            lambda was, z: {{
                'i': z.i,
                's': alpha * z.s + (1 - alpha) * was.s,
                'sse': was.sse + pow(y[z.i] - (1 - 1 / theta) * (a + b * z.i) - was.s / theta, 2)
            }}
        ) AS state
        FROM grid
    ),
    tied AS (
        SELECT * FROM smoothed
        QUALIFY state.sse <= min(state.sse) OVER (PARTITION BY series_id, held_out) + 1e-12
    ),
    chosen AS (
        SELECT * FROM tied
        QUALIFY row_number() OVER (PARTITION BY series_id, held_out ORDER BY theta, alpha) = 1
    ),
    predicted AS (
        SELECT series_id, held_out, theta, alpha, t, y[n + h] AS actual,
               (1 - 1 / theta) * (a + b * (n + h)) + state.s / theta AS forecast
        FROM (SELECT *, t - last_t AS h FROM chosen JOIN calendar ON t > last_t)
    )"""

THETA_FORECAST = f"""
    WITH {build_stage_ctes()}, {THETA_CTES},
    errors AS (
        SELECT series_id, sqrt(avg(pow(actual - forecast, 2))) AS rmse
        FROM predicted WHERE held_out = 3 GROUP BY series_id
    )
    SELECT series_id, t, renewal_month, {snap_to_zero_sql("forecast")} AS forecast,
           {snap_to_zero_sql("rmse")} AS rmse, theta, alpha
    FROM predicted JOIN errors USING (series_id) JOIN calendar USING (t)
    WHERE held_out = 0
"""

BASELINE_FORECASTS = f"""
    WITH {build_stage_ctes()}, {SAMPLE_CTES},
    predicted AS (
        SELECT series_id, held_out, (last_t + h)::INT AS t, y[n + h] AS actual,
               unnest(['last', 'mean', 'drift']) AS model_name,
               unnest([y[n], list_avg(y[1:n]), y[n] + h * (y[n] - y[1]) / (n - 1)]) AS forecast
        FROM (SELECT *, unnest(generate_series(1, 12)) AS h FROM samples)
    ),
    errors AS (
        SELECT series_id, model_name, sqrt(avg(pow(actual - forecast, 2))) AS rmse
        FROM predicted WHERE held_out = 3 GROUP BY ALL
    )
    SELECT series_id, model_name, t, renewal_month, {snap_to_zero_sql("forecast")} AS forecast,
           {snap_to_zero_sql("rmse")} AS rmse
    FROM predicted JOIN errors USING (series_id, model_name) JOIN calendar USING (t)
    WHERE held_out = 0
"""

FALLBACK_FORECAST = f"WITH {build_stage_ctes()} SELECT * FROM fallback"


def _rates_at_cutoff_sql(cutoff: str) -> str:
    return f"""(
        WITH {build_stage_ctes(cutoff)}, {THETA_CTES}
        SELECT DATE '{cutoff}' AS cutoff, {KEY_COLUMNS}, renewal_month, t - act_max_t AS months_ahead,
               unnest(['Theta', 'Fallback']) AS model_name,
               unnest([{sanitize_rate_sql("forecast")}, trailing_means.renewal_rate]) AS rate
        FROM predicted JOIN trailing_means USING (series_id) JOIN series USING (series_id)
        JOIN calendar USING (t)
        WHERE held_out = 0
    )"""


_BACKTEST_RATES = " UNION ALL ".join(
    map(_rates_at_cutoff_sql, ("2023-04-01", "2023-07-01", "2023-10-01", "2024-01-01"))
)
BACKTEST = f"""
    SELECT cutoff, model_name, months_ahead, count(*) AS n_pairs,
           sqrt(avg(pow(rate - renewal_rate, 2))) AS rate_rmse,
           sum(rate * tot_expiration_units) AS forecast_units,
           sum(tot_renewal_units)::BIGINT AS actual_units,
           sum(abs(rate * tot_expiration_units - tot_renewal_units)) AS abs_error_units
    FROM ({_BACKTEST_RATES}) JOIN ({RATE_HISTORY}) USING ({KEY_COLUMNS}, renewal_month)
    WHERE tot_expiration_units > 0 AND tot_renewal_units IS NOT NULL
    GROUP BY ALL
"""
