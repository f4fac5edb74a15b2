"""DuckDB SQL equivalents of the queries in `scoring`, plus model CTEs reused by other queries."""

from panelcast.queries.datasets_sql import (
    FEATURE_NAMES,
    FEATURE_VALUES,
    LABELLED_ROWS,
    PARITY,
)
from panelcast.queries.preparation_sql import snap_to_zero_sql

_ARTEFACT_SCHEMA = """{
    "format": "INT", "base": "DOUBLE",
    "features": [{"name": "VARCHAR", "shift": "DOUBLE", "min": "DOUBLE", "max": "DOUBLE"}],
    "trees": [[{"leaf": "DOUBLE", "feature": "INT", "threshold": "DOUBLE",
                "yes": "INT", "no": "INT", "missing": "INT"}]]
}"""

MODEL_CTES = f"""
    parsed AS (
        SELECT *, try(from_json(model_artefact, '{_ARTEFACT_SCHEMA}')) AS model FROM partition_models
    ),
    trees AS (
        SELECT model_version, partition_id, model.features AS scalers,
               generate_subscripts(model.trees, 1) AS tree_no, unnest(model.trees) AS tree
        FROM parsed
    ),
    nodes AS (
        SELECT * EXCLUDE (scalers), scalers[node.feature + 1] AS scaler
        FROM (SELECT * EXCLUDE (tree), len(tree) AS tree_size,
                     generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree) AS node FROM trees)
    ),
    broken AS (
        SELECT model_version, partition_id FROM trees WHERE coalesce(len(tree), 0) = 0
        UNION ALL
        SELECT model_version, partition_id FROM nodes
        WHERE node.leaf IS NULL AND (
            node.feature BETWEEN 0 AND 7 AND node.threshold IS NOT NULL
            AND node.yes BETWEEN node_no + 1 AND tree_size - 1
            AND node.no BETWEEN node_no + 1 AND tree_size - 1
            AND node.missing BETWEEN node_no + 1 AND tree_size - 1
        ) IS NOT TRUE
    ),
    usable AS (
        SELECT * FROM parsed ANTI JOIN broken USING (model_version, partition_id)
        WHERE model.format = 1 AND model.base IS NOT NULL AND model.trees IS NOT NULL
          AND list_sort({FEATURE_NAMES}) = list_sort(list_transform(
              model.features, lambda f: if(f.shift + f.min + f.max IS NULL, '', f.name)
          ))
    )"""


def score_rows_sql(source_sql: str, partition_expr: str, *versions: str) -> str:
    """Build SQL that traverses every tree to compute `margin` and `class` per row and version."""
    return f"""
    WITH RECURSIVE {MODEL_CTES},
    inputs AS MATERIALIZED (
        SELECT *, row_number() OVER () AS row_no, {partition_expr} AS partition_id,
               {FEATURE_VALUES} AS x
        FROM (SELECT *, unnest({list(versions)}) AS model_version FROM ({source_sql}))
    ),
    walks AS (
        SELECT row_no, x, model_version, partition_id, tree_no, node, scaler
        FROM inputs SEMI JOIN usable USING (model_version, partition_id)
        JOIN nodes USING (model_version, partition_id) WHERE node_no = 0
        UNION ALL
        SELECT row_no, x, model_version, partition_id, tree_no, node, scaler
        FROM (
            SELECT * EXCLUDE (node, scaler),
                   x[list_position({FEATURE_NAMES}, scaler.name)] + scaler.shift AS value,
                   CASE WHEN value IS NULL THEN node.missing
                        WHEN if(scaler.max = scaler.min, 0,
                                (value - scaler.min) / (scaler.max - scaler.min)) < node.threshold
                        THEN node.yes ELSE node.no END AS node_no
            FROM walks WHERE node.leaf IS NULL
        )
        JOIN nodes USING (model_version, partition_id, tree_no, node_no)
    )
    SELECT inputs.*, base + coalesce(leaves, 0) AS margin, (margin > 0)::INT AS class
    FROM inputs
    LEFT JOIN (SELECT model_version, partition_id, model.base AS base FROM usable)
         USING (model_version, partition_id)
    LEFT JOIN (SELECT row_no, sum(node.leaf) AS leaves FROM walks GROUP BY row_no) USING (row_no)
    """


EXAMINATIONS = "SELECT * FROM patient_features"
_HELD_OUT_ROWS = f"{LABELLED_ROWS} AND fold_id = 0"
_ERROR_METRICS = """
    count(*) AS num_rows, avg(abs(has_diabetes - class)) AS mae,
    avg(pow(has_diabetes - class, 2)) AS mse,
    if(min(has_diabetes) = max(has_diabetes), (mse = 0)::DOUBLE, 1 - mse / var_pop(has_diabetes))
        AS r2
"""

JOB_PREDICTIONS = f"""
    SELECT 'job-2407' AS job_id, patient_id, class AS has_diabetes, '' AS json_report
    FROM ({score_rows_sql(EXAMINATIONS, PARITY, "v2")})
"""

RESCORED_JOBS = f"""
    SELECT job_id, count(*) AS n_rows, count(DISTINCT patient_id) AS n_patients,
           count(*) FILTER (has_diabetes = 1) AS n_positive,
           count(*) FILTER (has_diabetes IS NULL) AS n_unscored
    FROM (
        SELECT job_id, patient_id, has_diabetes FROM patient_predictions WHERE job_id <> 'cli'
        UNION ALL
        SELECT 'cli', patient_id, class FROM ({score_rows_sql(EXAMINATIONS, PARITY, "cli")})
    )
    GROUP BY job_id
"""

SHARED_PREDICTIONS = f"""
    SELECT patient_id, has_diabetes, class AS prediction
    FROM ({score_rows_sql(LABELLED_ROWS, "'all'", "shared")})
"""

CLINIC_PREDICTIONS = f"""
    SELECT patient_id, clinic, 1 / (1 + exp(-margin)) AS probability, class AS prediction
    FROM ({score_rows_sql(EXAMINATIONS, "clinic", "clinic_b")})
"""

PARTITION_ERRORS = f"""
    SELECT partition_id, num_rows, mae, mse, {snap_to_zero_sql("r2")} AS r2,
           json_object('num_rows', num_rows, 'metrics', json_object(
               'MAE', printf('%.2f', round(mae, 2)), 'MSE', printf('%.2f', round(mse, 2)),
               'R2', printf('%.2f', round({snap_to_zero_sql("r2")}, 2))
           ))::VARCHAR AS partition_metadata
    FROM (SELECT partition_id, {_ERROR_METRICS} FROM ({score_rows_sql(_HELD_OUT_ROWS, "parity", "v2")})
          WHERE class IS NOT NULL GROUP BY partition_id)
"""

GLOBAL_ERRORS = f"""
    WITH classified AS (
        SELECT * FROM ({score_rows_sql(_HELD_OUT_ROWS, "clinic", "clinic_a", "clinic_b")})
        WHERE class IS NOT NULL
    ),
    averaged AS (
        SELECT model_version, count(*) AS n_partitions,
               avg(mae) AS mean_mae, avg(mse) AS mean_mse, avg(r2) AS mean_r2
        FROM (SELECT model_version, {_ERROR_METRICS} FROM classified GROUP BY model_version, clinic)
        GROUP BY model_version
    ),
    pooled AS (SELECT model_version, {_ERROR_METRICS} FROM classified GROUP BY model_version)
    SELECT model_version, n_partitions, num_rows, mean_mae, mean_mse,
           {snap_to_zero_sql("mean_r2")} AS mean_r2, mae AS pooled_mae, mse AS pooled_mse,
           {snap_to_zero_sql("r2")} AS pooled_r2
    FROM averaged JOIN pooled USING (model_version)
"""

_NUMBERED_HELD_OUT_ROWS = (
    f"SELECT *, row_number() OVER () AS pair_no FROM ({_HELD_OUT_ROWS})"
)
VERSION_COMPARISON = f"""
    WITH classes AS (
        SELECT pair_no, clinic, has_diabetes,
               max(class) FILTER (model_version = 'clinic_a') AS a,
               max(class) FILTER (model_version = 'clinic_b') AS b
        FROM ({score_rows_sql(_NUMBERED_HELD_OUT_ROWS, "clinic", "clinic_a", "clinic_b")}) GROUP BY ALL
    )
    SELECT clinic, count(*) AS num_rows, sum(abs(a - has_diabetes))::BIGINT AS errors_a,
           sum(abs(b - has_diabetes))::BIGINT AS errors_b, sum(abs(a - b))::BIGINT AS n_disagree,
           if(errors_b IS NULL OR errors_a <= errors_b, 'clinic_a', 'clinic_b') AS better_version
    FROM classes WHERE coalesce(a, b) IS NOT NULL GROUP BY clinic
"""

CALIBRATION = f"""
    SELECT model_version, least(floor(p * 10) + 1, 10)::INT AS band, count(*) AS num_rows,
           avg(p) AS mean_probability, avg(has_diabetes) AS positive_share,
           avg(pow(p - has_diabetes, 2)) AS brier_score
    FROM (SELECT *, 1 / (1 + exp(-margin)) AS p
          FROM ({score_rows_sql(_HELD_OUT_ROWS, "clinic", "clinic_a", "clinic_b")}))
    WHERE p IS NOT NULL GROUP BY ALL
"""
