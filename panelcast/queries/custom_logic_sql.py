"""DuckDB reference queries for `custom_logic`."""

from panelcast.queries.preparation_sql import snap_to_zero_sql, build_stage_ctes

SMOOTHED_FORECAST = f"""
    WITH {build_stage_ctes()},
    levels AS (
        SELECT series_id, last_t, y[-3:] AS held_out,
               list_reduce(y, lambda level, rate: 0.3 * rate + 0.7 * level) AS final_level,
               list_reduce(y[:-4], lambda level, rate: 0.3 * rate + 0.7 * level) AS trial_level
        FROM (SELECT series_id, max(t) AS last_t, list(renewal_rate ORDER BY t) AS y
              FROM dense WHERE dense_months >= 10 GROUP BY series_id)
    ),
    tagged AS (
        SELECT series_id, (last_t + unnest(generate_series(1, 12)))::VARCHAR AS tag,
               final_level AS retval
        FROM levels
        UNION ALL
        SELECT series_id, 'RMSE',
               sqrt(list_avg(list_transform(held_out, lambda rate: pow(rate - trial_level, 2))))
        FROM levels
    )
    SELECT series_id, tag, {snap_to_zero_sql("retval")} AS retval FROM tagged
"""

ZERO_RATE_RUNS = f"""
    WITH {build_stage_ctes()},
    marked AS (
        SELECT *, lag(renewal_rate) OVER in_order AS previous,
               lead(t) OVER in_order IS NULL AS is_last,
               count(*) FILTER (renewal_rate <> 0) OVER in_order AS stretch
        FROM dense WINDOW in_order AS (PARTITION BY series_id ORDER BY t)
    )
    SELECT series_id, min(t) AS first_t, max(t) AS last_t, min(ds) AS first_ds,
           count(*)::INT AS n_months, first(previous ORDER BY t) AS rate_before,
           bool_or(is_last) AS is_open
    FROM marked WHERE renewal_rate = 0 GROUP BY series_id, stretch HAVING count(*) >= 2
"""

AGE_SHIFTED_EXAMINATIONS = """
    SELECT * EXCLUDE (recorded_at) REPLACE (try_cast(age::BIGINT + 100 AS INT) AS age)
    FROM patient_features
"""

_READINGS = (
    "SELECT *, if(pl_glc_conc > 0, pl_glc_conc, NULL) AS reading FROM patient_features"
)

GLUCOSE_STATISTICS = f"""
    SELECT clinic, count(*) AS num_rows, count(DISTINCT patient_id) AS n_patients,
           count(reading) AS n_readings, middle AS median_glucose,
           median(abs(reading - middle)) AS mad_glucose
    FROM (SELECT *, median(reading::DOUBLE) OVER (PARTITION BY clinic) AS middle FROM ({_READINGS}))
    WHERE middle IS NOT NULL GROUP BY clinic, middle
"""

GLUCOSE_SHARES = f"""
    SELECT patient_id, clinic, pl_glc_conc,
           CASE WHEN reading IS NOT NULL
                THEN cume_dist() OVER (PARTITION BY clinic, reading IS NULL ORDER BY reading)
           END AS glucose_share
    FROM ({_READINGS})
"""
