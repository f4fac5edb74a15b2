"""DuckDB SQL equivalents of the queries in `returns`."""

from panelcast.queries.preparation_sql import (
    KEY_COLUMNS,
    RATE_HISTORY,
    snap_to_zero_sql,
    build_stage_ctes,
    sanitize_rate_sql,
)

RANKING_CTES = """
    known AS (
        SELECT * REPLACE (CASE WHEN isfinite(retval) THEN retval END AS retval)
        FROM forecaster_returns
        WHERE model_name IN ('ARIMA', 'Prophet', 'Theta')
          AND series_ref IN (SELECT series_ref FROM series_register)
    ),
    latest_errors AS (
        SELECT series_ref, model_name, retval AS rmse FROM known WHERE tag = 'RMSE'
        QUALIFY return_id = max(return_id) OVER (PARTITION BY series_ref, model_name)
    ),
    ranking AS (
        SELECT *, CASE WHEN rmse IS NOT NULL THEN row_number() OVER (
                      PARTITION BY series_ref ORDER BY rmse NULLS LAST, model_name
                  ) END::INT AS model_rnk
        FROM latest_errors
    )"""

VOLUME_CTES = f"""
    {build_stage_ctes("2024-01-01")}, {RANKING_CTES},
    tagged AS (
        SELECT series_ref, model_name, if(tag = 'RMSE', 'rmse', 'forecast') AS row_kind,
               CASE WHEN model_name = 'ARIMA' THEN calendar.renewal_month
                    WHEN regexp_matches(tag, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND tag >= '0001'
                    THEN try_cast(tag[1:10] AS DATE) END AS renewal_month,
               CASE WHEN isfinite(retval) THEN retval END AS retval, return_id
        FROM forecaster_returns LEFT JOIN calendar
          ON t = CASE WHEN regexp_full_match(tag, '[0-9]+') THEN try_cast(tag AS INT) END
    ),
    decoded AS (
        SELECT * FROM tagged SEMI JOIN known USING (return_id)
        WHERE row_kind = 'rmse' OR renewal_month IS NOT NULL
        QUALIFY return_id = max(return_id) OVER (
            PARTITION BY series_ref, model_name, row_kind, renewal_month
        )
    ),
    keyed AS MATERIALIZED (SELECT * FROM decoded JOIN series_register USING (series_ref)),
    volumes AS (
        SELECT series_ref, model_name, {KEY_COLUMNS}, renewal_month, {sanitize_rate_sql("retval")} AS renewal_rate,
               tot_expiration_units AS expiries, renewal_rate * expiries AS renewal,
               retval, model_rnk
        FROM keyed JOIN panel USING ({KEY_COLUMNS}, renewal_month)
        LEFT JOIN ranking USING (series_ref, model_name)
    ),
    counting_refs AS (
        SELECT * FROM series_register
        QUALIFY row_number() OVER (
            PARTITION BY {KEY_COLUMNS}
            ORDER BY series_ref NOT IN (SELECT series_ref FROM ranking WHERE model_rnk = 1),
                     series_ref
        ) = 1
    ),
    champions AS (
        SELECT * FROM volumes SEMI JOIN counting_refs USING (series_ref) WHERE model_rnk = 1
    )"""

DECODED_RETURNS = f"WITH {VOLUME_CTES} SELECT * FROM decoded"
MODEL_VOLUMES = f"WITH {VOLUME_CTES} SELECT * EXCLUDE (retval, model_rnk) FROM volumes"
MODEL_RANKING = f"WITH {RANKING_CTES} SELECT * FROM ranking"

REJECTED_RETURNS = f"""
    WITH {VOLUME_CTES}
    SELECT return_id,
           CASE WHEN (model_name IN ('ARIMA', 'Prophet', 'Theta')) IS NOT TRUE THEN 'unknown_model'
                WHEN tag IS NULL THEN 'no_tag'
                WHEN tag <> 'RMSE' AND renewal_month IS NULL THEN 'unreadable_tag'
                WHEN return_id NOT IN (SELECT return_id FROM known) THEN 'unknown_series'
           END AS reason,
           series_ref, model_name, tag, retval
    FROM forecaster_returns JOIN (SELECT return_id, renewal_month FROM tagged) USING (return_id)
    WHERE reason IS NOT NULL
"""

MODEL_WINS = f"""
    WITH {RANKING_CTES}
    SELECT model_name, count(*) AS wins, count(*) / sum(count(*)) OVER () AS win_share,
           (row_number() OVER (ORDER BY count(*) DESC, model_name))::INT AS place
    FROM ranking WHERE model_rnk = 1 GROUP BY model_name
"""

PUBLISHED_CHAMPIONS = f"""
    WITH {VOLUME_CTES},
    chosen AS (
        SELECT {KEY_COLUMNS}, renewal_month, renewal_rate, expiries, renewal, model_name FROM champions
        UNION ALL
        SELECT fallback.*, 'Fallback' FROM fallback ANTI JOIN champions USING ({KEY_COLUMNS})
    )
    SELECT {KEY_COLUMNS}, renewal_month, series_ref AS series_id, 1 AS is_primary_product,
           0 AS is_free_revenue, model_name, renewal_rate, expiries, renewal,
           2024010::BIGINT AS budget_case, TIMESTAMP '2024-07-11 06:00:00' AS run_date
    FROM chosen LEFT JOIN counting_refs USING ({KEY_COLUMNS})
"""

UNCOVERED_SERIES = f"""
    WITH {VOLUME_CTES},
    uncovered AS (
        SELECT DISTINCT {KEY_COLUMNS}, dense_months
        FROM dense JOIN series USING (series_id) ANTI JOIN champions USING ({KEY_COLUMNS})
    ),
    returned AS (
        SELECT series_ref, count(*) FILTER (model_rnk = 1) AS champion_rows,
               count(*) FILTER (model_rnk = 1 AND row_kind = 'forecast') AS champion_forecasts
        FROM decoded LEFT JOIN ranking USING (series_ref, model_name) GROUP BY series_ref
    )
    SELECT {KEY_COLUMNS}, dense_months,
           CASE WHEN series_ref IS NULL THEN 'unregistered' WHEN dense_months < 10 THEN 'short'
                WHEN champion_rows IS NULL THEN 'not_returned'
                WHEN champion_rows = 0 THEN 'unscored'
                WHEN champion_forecasts = 0 THEN 'no_forecast' ELSE 'no_exposure' END AS reason,
           coalesce(months, 0) AS fallback_rows
    FROM uncovered LEFT JOIN counting_refs USING ({KEY_COLUMNS}) LEFT JOIN returned USING (series_ref)
    LEFT JOIN (SELECT {KEY_COLUMNS}, count(*) AS months FROM fallback GROUP BY ALL) USING ({KEY_COLUMNS})
"""

ZEROED_FORECASTS = f"""
    WITH {VOLUME_CTES}
    SELECT pnl_group, model_name,
           CASE WHEN retval IS NULL THEN 'missing' WHEN retval < -1e-9 THEN 'below_zero'
                WHEN retval > 1 + 1e-9 THEN 'above_one' ELSE 'valid' END AS verdict,
           count(*) AS n_rows, count(DISTINCT series_ref) AS n_series,
           coalesce(sum(expiries), 0)::BIGINT AS expiries,
           count(*) FILTER (model_rnk = 1) AS champion_rows,
           coalesce(sum(expiries) FILTER (model_rnk = 1), 0)::BIGINT AS champion_expiries
    FROM volumes GROUP BY pnl_group, model_name, verdict
"""

CHAMPION_HINDSIGHT = f"""
    WITH realised AS (
        SELECT series_ref, model_name, model_rnk,
               sqrt(avg(pow(forecast.renewal_rate - observed.renewal_rate, 2))) AS error
        FROM (WITH {VOLUME_CTES} SELECT * FROM volumes) AS forecast
        JOIN ({RATE_HISTORY}) AS observed USING ({KEY_COLUMNS}, renewal_month)
        WHERE renewal_month >= DATE '2024-01-01' AND observed.renewal_rate IS NOT NULL
        GROUP BY ALL HAVING count(*) = 3
    ),
    tied AS (
        SELECT *, count(*) OVER (PARTITION BY series_ref) AS n_models FROM realised
        QUALIFY error <= min(error) OVER (PARTITION BY series_ref) + 1e-12
    ),
    best AS (SELECT * FROM tied QUALIFY model_name = min(model_name) OVER (PARTITION BY series_ref))
    SELECT series_ref, realised.model_name AS champion_model,
           {snap_to_zero_sql("realised.error")} AS champion_error, best.model_name AS best_model,
           {snap_to_zero_sql("best.error")} AS best_error, n_models::INT AS n_models
    FROM realised JOIN best USING (series_ref) WHERE realised.model_rnk = 1
"""
