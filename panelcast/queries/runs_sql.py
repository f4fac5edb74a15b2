"""DuckDB SQL equivalents of the queries in `runs` whose models can be expressed in SQL."""

from panelcast.queries.datasets_sql import LABELLED_ROWS
from panelcast.queries.forecasts_sql import BASELINE_FORECASTS, THETA_CTES
from panelcast.queries.preparation_sql import (
    KEY_COLUMNS,
    build_stage_ctes,
    sanitize_rate_sql,
)
from panelcast.queries.scoring_sql import JOB_PREDICTIONS


def theta_run_sql(cutoff: str = "2024-04-01", horizon: int = 12) -> str:
    """Build the SQL for the rows published by a single Theta run."""
    return f"""
    WITH {build_stage_ctes(cutoff, horizon)}, {THETA_CTES}
    SELECT {KEY_COLUMNS}, renewal_month, expiries,
           if(forecast IS NULL, renewal_rate, {sanitize_rate_sql("forecast")}) * expiries AS renewal
    FROM fallback JOIN series USING ({KEY_COLUMNS}) JOIN calendar USING (renewal_month)
    LEFT JOIN (SELECT * FROM predicted WHERE held_out = 0) USING (series_id, t)
    """


RESTARTED_TABLE = f"""
    SELECT budget_case, renewal_month, count(*) AS n_rows,
           sum(expiries)::BIGINT AS total_expiries, sum(renewal) AS total_renewal,
           count(DISTINCT run_date) AS n_run_dates
    FROM (
        SELECT * FROM budget_forecasts WHERE budget_case <> 2024040
        UNION ALL BY NAME
        SELECT *, 2024040 AS budget_case, TIMESTAMP '2024-07-11 07:00:00' AS run_date
        FROM ({theta_run_sql()})
    )
    GROUP BY budget_case, renewal_month
"""

RETIRED_CASES = f"""
    SELECT budget_case, if(kept, 'kept', 'retired') AS outcome, count(*) AS rows_before,
           count(*) FILTER (kept) AS n_rows, count(DISTINCT ({KEY_COLUMNS})) FILTER (kept) AS n_series,
           (sum(expiries) FILTER (kept))::BIGINT AS total_expiries,
           sum(renewal) FILTER (kept) AS total_renewal
    FROM (SELECT *, budget_case IN (SELECT budget_case FROM budget_cases) AS kept
          FROM budget_forecasts)
    GROUP BY budget_case, kept
"""

RETURNED_VALUE_FORECAST = f"""
    WITH totals AS (
        SELECT l_suppkey AS series_id, date_trunc('month', l_shipdate)::DATE AS ship_month,
               date_diff('month', DATE '2000-07-01', l_shipdate) AS t,
               sum(l_extendedprice) AS shipped_value,
               sum(if(l_returnflag = 'R', l_extendedprice, 0)) AS returned
        FROM lineitem
        WHERE l_linestatus = 'F' AND isfinite(l_extendedprice) AND l_extendedprice > 0
        GROUP BY ALL
    ),
    calendar AS (
        SELECT max(t) + 1 AS origin, unnest(generate_series(min(t), max(t) + 12)) AS t
        FROM totals WHERE totals.t < 0
    ),
    dense AS (
        SELECT series_id, t, origin, coalesce(returned / shipped_value, 0) AS renewal_rate,
               origin - first_t AS dense_months
        FROM (SELECT series_id, min(t) AS first_t FROM totals GROUP BY ALL)
        JOIN calendar ON t >= first_t AND t < origin LEFT JOIN totals USING (series_id, t)
    ),
    {THETA_CTES},
    means AS (
        SELECT series_id, avg(renewal_rate) AS mean FROM dense WHERE t >= origin - 6 GROUP BY ALL
    )
    SELECT series_id AS l_suppkey, ship_month,
           if(forecast IS NULL, 'Fallback', 'Theta') AS model_name,
           {sanitize_rate_sql("coalesce(forecast, mean)")} AS return_rate, shipped_value,
           return_rate * shipped_value AS returned_value, 2000070::BIGINT AS budget_case
    FROM totals JOIN means USING (series_id) JOIN calendar USING (t)
    LEFT JOIN (SELECT * FROM predicted WHERE held_out = 0) USING (series_id, t)
    WHERE t >= origin
"""

BASELINE_CHAMPIONS = f"""
    WITH tied AS (
        SELECT * FROM ({BASELINE_FORECASTS})
        QUALIFY rmse <= min(rmse) OVER (PARTITION BY series_id) + 1e-12
    ),
    winners AS (
        SELECT * FROM tied QUALIFY model_name = min(model_name) OVER (PARTITION BY series_id)
    ),
    {build_stage_ctes()}
    SELECT {KEY_COLUMNS}, renewal_month, coalesce(model_name, 'Fallback') AS model_name,
           rate AS renewal_rate, expiries, rate * expiries AS renewal
    FROM (
        SELECT *, if(forecast IS NULL, renewal_rate, {sanitize_rate_sql("forecast")}) AS rate
        FROM fallback JOIN series USING ({KEY_COLUMNS}) LEFT JOIN winners USING (series_id, renewal_month)
    )
"""

SLICE_TOTALS = f"""
    SELECT target, slice_id, count(*) AS n_rows, sum(amount) AS total
    FROM (
        SELECT 'forecasts' AS target, budget_case::VARCHAR AS slice_id, renewal AS amount
        FROM budget_forecasts WHERE budget_case <> 2024040
        UNION ALL SELECT 'forecasts', '2024040', renewal FROM ({theta_run_sql()})
        UNION ALL SELECT 'models', model_version, num_rows
        FROM partition_models WHERE model_version <> 'cli'
        UNION ALL SELECT 'models', 'cli', count(*)
        FROM ({LABELLED_ROWS} AND fold_id BETWEEN 1 AND 4) GROUP BY parity
        UNION ALL SELECT 'predictions', job_id, has_diabetes
        FROM patient_predictions WHERE job_id <> 'cli'
        UNION ALL SELECT 'predictions', 'cli', has_diabetes FROM ({JOB_PREDICTIONS})
    )
    GROUP BY target, slice_id
"""
