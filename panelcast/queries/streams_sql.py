"""DuckDB SQL equivalents of the final `streams` results, as batch queries over the full tables."""

from panelcast.queries.datasets_sql import LABELLED_ROWS
from panelcast.queries.preparation_sql import IN_SCOPE_ROWS, KEY_COLUMNS
from panelcast.queries.returns_sql import RANKING_CTES
from panelcast.queries.scoring_sql import EXAMINATIONS, score_rows_sql

MONTHLY_TOTALS = f"""
    SELECT *, if(expiration_units > 0, renewal_units / expiration_units, 0) AS renewal_rate
    FROM (
        SELECT {KEY_COLUMNS}, renewal_month, count(*) AS n_rows,
               sum(expiration_units)::BIGINT AS expiration_units,
               sum(renewal_units)::BIGINT AS renewal_units
        FROM ({IN_SCOPE_ROWS}) GROUP BY ALL
    )
"""

LATE_LOADS = f"""
    SELECT loaded_at::DATE AS load_day, pnl_group, count(*) AS n_rows,
           count(*) FILTER (months >= 2) AS n_late,
           coalesce(sum(renewal_units) FILTER (months >= 2), 0)::BIGINT AS late_renewal_units,
           max(months)::INT AS max_lag, min(renewal_month) FILTER (months >= 2) AS oldest_late_month
    FROM (SELECT *, date_diff('month', renewal_month, loaded_at) AS months FROM ({IN_SCOPE_ROWS}))
    GROUP BY ALL
"""

CURRENT_CHAMPIONS = f"""
    WITH {RANKING_CTES},
    reports AS (SELECT series_ref, count(*) AS n_reports FROM known WHERE tag = 'RMSE' GROUP BY ALL)
    SELECT series_ref, max(model_name) FILTER (model_rnk = 1) AS champion_model, min(rmse) AS rmse,
           count(rmse)::INT AS n_models, n_reports
    FROM ranking JOIN reports USING (series_ref) GROUP BY series_ref, n_reports
"""

STREAMED_PREDICTIONS = f"""
    SELECT 'job-stream' AS job_id, patient_id, class AS has_diabetes, '' AS json_report
    FROM ({score_rows_sql(EXAMINATIONS, "clinic", "clinic_b")})
"""

_LABELLED_WITHIN_FOLLOW_UP = f"""
    {LABELLED_ROWS} AND diagnosed_at BETWEEN recorded_at AND recorded_at + INTERVAL 30 DAY
"""
MONTHLY_ERROR_COUNTS = f"""
    SELECT partition_id, date_trunc('month', diagnosed_at)::DATE AS diagnosis_month,
           count(*) AS num_rows, count(*) FILTER (has_diabetes = 1) AS n_positive,
           count(*) FILTER (has_diabetes <> class) AS n_errors, n_errors / num_rows AS mae
    FROM ({score_rows_sql(_LABELLED_WITHIN_FOLLOW_UP, "parity", "v2")})
    WHERE class IS NOT NULL GROUP BY partition_id, diagnosis_month
"""
