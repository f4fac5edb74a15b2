"""DuckDB SQL equivalent of the query in `naive_bayes`."""

from panelcast.queries.datasets_sql import FEATURE_NAMES, FEATURE_VALUES, LABELLED_ROWS
from panelcast.queries.preparation_sql import snap_to_zero_sql

_UNNEST_FEATURES = (
    f"unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS value"
)

BAYES_PROBABILITIES = f"""
    WITH training AS ({LABELLED_ROWS} AND fold_id BETWEEN 1 AND 4),
    priors AS (
        SELECT clinic, count(*) AS trained_rows, avg(has_diabetes) AS share
        FROM training GROUP BY ALL
    ),
    normals AS (
        SELECT clinic, feature, has_diabetes, avg(value) AS mean, var_pop(value) + 0.01 AS variance
        FROM (SELECT *, {_UNNEST_FEATURES} FROM training) WHERE value IS NOT NULL
        GROUP BY clinic, feature, has_diabetes
        QUALIFY count(*) OVER (PARTITION BY clinic, feature) = 2
    ),
    held_out AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no FROM patient_features WHERE fold_id = 0
    ),
    evidence AS (
        SELECT row_no,
               sum((0.5 - has_diabetes) * (ln(variance) + pow(value - mean, 2) / variance)) AS odds
        FROM (SELECT *, {_UNNEST_FEATURES} FROM held_out) JOIN normals USING (clinic, feature)
        GROUP BY row_no
    ),
    scored AS (
        SELECT *, CASE WHEN share IN (0, 1) THEN share ELSE
                      1 / (1 + (1 - share) / share * exp(least(-coalesce(odds, 0), 600)))
                  END AS chance
        FROM held_out LEFT JOIN priors USING (clinic) LEFT JOIN evidence USING (row_no)
    )
    SELECT patient_id, clinic, {snap_to_zero_sql("chance")} AS probability, trained_rows FROM scored
"""
