"""DuckDB SQL equivalents of the queries in `preparation`, plus shared stage CTEs."""

from panelcast.sources.schemas import SERIES_KEY, SERIES_KEY_TYPES

KEY_COLUMNS = ", ".join(SERIES_KEY)
KEY_NOT_NULL = " AND ".join(f"{name} IS NOT NULL" for name in SERIES_KEY)

IN_SCOPE_ROWS = """
    SELECT * REPLACE (date_trunc('month', renewal_month)::DATE AS renewal_month)
    FROM renewal_facts
    WHERE is_primary_product = 1 AND is_free_revenue = 0 AND free_trial_flag = 0
      AND customer_type <> 'Not Evaluated' AND renewal_month IS NOT NULL
"""


def sanitize_rate_sql(rate: str) -> str:
    """Return SQL that snaps a rate near 0 or 1 to that bound and zeroes null or out-of-range rates."""
    return f"""CASE WHEN abs({rate} - 1) <= 1e-9 THEN 1 WHEN {rate} > 1e-9 AND {rate} < 1
               THEN {rate} ELSE 0 END"""


def snap_to_zero_sql(value: str) -> str:
    """Return SQL that snaps a near-zero value to 0 to remove floating-point noise."""
    return f"CASE WHEN abs({value}) < 1e-9 THEN 0 ELSE {value} END"


def build_stage_ctes(cutoff: str = "2024-04-01", horizon: int = 12) -> str:
    """Build the common table expressions for all preparation stages."""
    return f"""
    totals AS (
        SELECT {KEY_COLUMNS}, renewal_month,
               sum(expiration_units)::BIGINT AS expired, sum(renewal_units)::BIGINT AS renewed,
               (renewal_month < DATE '{cutoff}')::INT AS is_history
        FROM ({IN_SCOPE_ROWS})
        WHERE renewal_month < DATE '{cutoff}' + INTERVAL {horizon} MONTH
        GROUP BY {KEY_COLUMNS}, renewal_month
    ),
    panel AS (
        SELECT {KEY_COLUMNS}, renewal_month, expired AS tot_expiration_units,
               CASE WHEN is_history = 1 THEN renewed END AS tot_renewal_units,
               nullif(sum(is_history) OVER (PARTITION BY {KEY_COLUMNS}), 0)::BIGINT AS hist_cnt,
               min(renewal_month) OVER () AS st_date, is_history
        FROM totals
    ),
    bounds AS (
        SELECT min(renewal_month) AS first_month,
               date_diff('month', min(renewal_month), max(renewal_month))::INT + 1 AS act_max_t
        FROM panel WHERE is_history = 1
    ),
    calendar AS (
        SELECT (first_month + to_months(t - 1))::DATE AS renewal_month, t, act_max_t,
               act_max_t + 1 AS origin_t
        FROM (SELECT *, unnest(generate_series(1, act_max_t + {horizon}))::INT AS t FROM bounds)
    ),
    series AS (
        SELECT row_number() OVER (
                   ORDER BY {", ".join(f"{name} NULLS FIRST" for name in SERIES_KEY)}
               ) AS series_id, *
        FROM (SELECT DISTINCT {KEY_COLUMNS}, hist_cnt FROM panel)
    ),
    history AS (
        SELECT series_id, t, {KEY_COLUMNS}, renewal_month, tot_expiration_units, tot_renewal_units,
               CASE WHEN tot_expiration_units > 0 THEN tot_renewal_units / tot_expiration_units
                    ELSE 0 END AS renewal_rate,
               series.hist_cnt
        FROM panel JOIN series USING ({KEY_COLUMNS}) JOIN calendar USING (renewal_month)
        WHERE is_history = 1
    ),
    spine AS (
        SELECT series_id, t, strftime(renewal_month, '%Y-%m-%d') AS ds, hist_cnt
        FROM (SELECT series_id, hist_cnt, min(t) AS first_t FROM history GROUP BY ALL)
        JOIN calendar ON t BETWEEN first_t AND act_max_t
    ),
    dense AS (
        SELECT series_id, t, ds, coalesce(renewal_rate, 0) AS renewal_rate, spine.hist_cnt,
               count(*) OVER (PARTITION BY series_id) AS dense_months
        FROM spine LEFT JOIN history USING (series_id, t)
    ),
    trailing_means AS (
        SELECT series_id, {sanitize_rate_sql("avg(renewal_rate)")} AS renewal_rate
        FROM dense JOIN calendar USING (t) WHERE t >= origin_t - 6 GROUP BY series_id
    ),
    fallback AS (
        SELECT {KEY_COLUMNS}, renewal_month, renewal_rate, tot_expiration_units AS expiries,
               renewal_rate * tot_expiration_units AS renewal
        FROM trailing_means JOIN series USING (series_id) JOIN panel USING ({KEY_COLUMNS})
        JOIN calendar USING (renewal_month)
        WHERE t >= origin_t
    )"""


PANEL = f"WITH {build_stage_ctes()} SELECT * FROM panel"
MONTH_CALENDAR = f"WITH {build_stage_ctes()} SELECT * FROM calendar"
SERIES_IDS = f"WITH {build_stage_ctes()} SELECT * FROM series"
RATE_HISTORY = f"WITH {build_stage_ctes()} SELECT * FROM history"
DENSE_HISTORY = f"WITH {build_stage_ctes()} SELECT * FROM dense"

MODEL_INPUT = f"""
    WITH {build_stage_ctes()},
    rounded AS (
        SELECT series_id, t,
               sign(tot_renewal_units) * (
                   (2000 * abs(tot_renewal_units)::HUGEINT + tot_expiration_units)
                   // (2 * tot_expiration_units::HUGEINT)
               ) AS thousandths
        FROM history WHERE tot_expiration_units > 0
    )
    SELECT series_id, t, (row_number() OVER (PARTITION BY series_id ORDER BY t))::INT AS seq_no,
           ds, renewal_rate,
           try_cast(coalesce(thousandths, 0)::DECIMAL(30, 0) * 0.001 AS DECIMAL(7, 3)) AS arima_rate
    FROM dense LEFT JOIN rounded USING (series_id, t)
    WHERE dense_months >= 10
"""

SERIES_ROUTING = f"""
    WITH {build_stage_ctes()},
    months AS (
        SELECT {KEY_COLUMNS}, count(*) FILTER (is_history = 1) AS observed_months,
               count(*) FILTER (is_history = 0) AS future_months,
               (sum(tot_expiration_units) FILTER (is_history = 0))::BIGINT AS future_expiries
        FROM panel GROUP BY ALL
    ),
    lengths AS (SELECT DISTINCT {KEY_COLUMNS}, dense_months FROM dense JOIN series USING (series_id))
    SELECT {KEY_COLUMNS},
           CASE WHEN NOT ({KEY_NOT_NULL}) THEN 'null_key' WHEN observed_months = 0 THEN 'future_only'
                WHEN dense_months < 10 THEN 'fallback' ELSE 'model' END AS route,
           observed_months, coalesce(dense_months, 0) AS dense_months, future_months,
           future_expiries
    FROM months LEFT JOIN lengths USING ({KEY_COLUMNS})
"""

STAGE_REPORT = f"""
    WITH {build_stage_ctes()}
    SELECT 1 AS stage_no, 'source' AS stage_name, count(*) AS n_rows,
           count(DISTINCT ({KEY_COLUMNS})) AS n_series, 17 AS n_columns FROM renewal_facts
    UNION ALL SELECT 2, 'panel', count(*), count(DISTINCT ({KEY_COLUMNS})), 16 FROM panel
    UNION ALL SELECT 3, 'calendar', count(*), NULL, 4 FROM calendar
    UNION ALL SELECT 4, 'series', count(*), count(*), 12 FROM series
    UNION ALL SELECT 5, 'history', count(*), count(DISTINCT series_id), 17 FROM history
    UNION ALL SELECT 6, 'dense', count(*), count(DISTINCT series_id), 6 FROM dense
    UNION ALL SELECT 7, 'model_input', count(*), count(DISTINCT series_id), 6 FROM dense
              WHERE dense_months >= 10
    UNION ALL SELECT 8, 'output', count(*), count(DISTINCT ({KEY_COLUMNS})), 14 FROM fallback
"""

SOURCE_AUDIT = f"""
    SELECT pnl_group,
           CASE WHEN renewal_month IS NULL THEN 'no_month'
                WHEN renewal_month >= DATE '2025-04-01' THEN 'beyond_horizon'
                WHEN customer_type IS NULL OR customer_type = 'Not Evaluated' THEN 'not_evaluated'
                WHEN is_primary_product IS DISTINCT FROM 1 THEN 'not_primary'
                WHEN is_free_revenue IS DISTINCT FROM 0 THEN 'free_revenue'
                WHEN free_trial_flag IS DISTINCT FROM 0 THEN 'free_trial'
                WHEN NOT ({KEY_NOT_NULL}) THEN 'null_key' ELSE 'kept' END AS reason,
           count(*) AS n_rows, sum(expiration_units)::BIGINT AS expiration_units,
           count(*) FILTER (day(renewal_month) > 1) AS n_mid_month,
           count(*) FILTER (expiration_units IS NULL OR renewal_units IS NULL) AS n_null_units,
           count(*) FILTER (expiration_units < 0 OR renewal_units < 0) AS n_negative,
           count(*) FILTER (renewal_units > expiration_units) AS n_over_renewed
    FROM renewal_facts GROUP BY pnl_group, reason
"""

_NORMALIZED_KEY = ", ".join(
    f"lower(rtrim({name}, ' ')) AS {name}" if data_type == "string" else name
    for name, data_type in SERIES_KEY_TYPES.items()
)
LOOSE_KEY_PANEL = f"""
    WITH folded AS (
        SELECT ({KEY_COLUMNS}) AS spelling, {_NORMALIZED_KEY}, renewal_month, expiration_units, renewal_units,
               renewal_month < DATE '2024-04-01' AS is_history
        FROM ({IN_SCOPE_ROWS}) WHERE renewal_month < DATE '2025-04-01'
    )
    SELECT {KEY_COLUMNS}, renewal_month, sum(expiration_units)::BIGINT AS tot_expiration_units,
           (sum(renewal_units) FILTER (is_history))::BIGINT AS tot_renewal_units,
           nullif(sum(is_history::INT) OVER (PARTITION BY {KEY_COLUMNS}), 0)::BIGINT AS hist_cnt,
           count(DISTINCT spelling) AS n_spellings
    FROM folded WHERE customer_type <> 'not evaluated'
    GROUP BY {KEY_COLUMNS}, renewal_month, is_history
"""

MERGED_TOTALS = f"""
    SELECT {KEY_COLUMNS}, renewal_month, sum(expiration_units)::BIGINT AS expiration_units,
           sum(renewal_units)::BIGINT AS renewal_units, count(*) AS n_rows,
           min(delivery) AS first_delivery, max(delivery) AS last_delivery
    FROM (
        SELECT *, CASE WHEN loaded_at < TIMESTAMP '2024-04-01' THEN 1
                       WHEN loaded_at < TIMESTAMP '2024-06-01' THEN 2 ELSE 3 END AS delivery
        FROM ({IN_SCOPE_ROWS})
    )
    GROUP BY {KEY_COLUMNS}, renewal_month
"""
