"""DuckDB SQL equivalents of the queries in `monitoring`."""

from panelcast.queries.datasets_sql import CLINIC_VALUES, FEATURE_NAMES
from panelcast.queries.scoring_sql import MODEL_CTES


def _json_number_sql(json_path: str, data_type: str) -> str:
    value = f"try_cast(json_extract_string(metadata, '{json_path}') AS DOUBLE)"
    return f"""CASE WHEN json_type(metadata, '{json_path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND try_cast({value} AS {data_type}) = {value}
                    THEN try_cast({value} AS {data_type}) END"""


METADATA_REPORT = f"""
    SELECT partition_id, model_version, num_rows, metadata IS NOT NULL AS metadata_ok,
           {_json_number_sql("$.num_rows", "BIGINT")} AS meta_num_rows,
           {_json_number_sql("$.hyper_parameters.eta", "DOUBLE")} AS eta,
           {_json_number_sql("$.hyper_parameters.max_depth", "INT")} AS max_depth,
           meta_num_rows = num_rows AS rows_agree, length(model_artefact) AS artefact_chars
    FROM (
        SELECT *, CASE WHEN try(json_type(partition_metadata)) = 'OBJECT'
                       THEN partition_metadata END AS metadata
        FROM partition_models
    )
"""

PROMOTED_MODELS = f"""
    WITH {MODEL_CTES}
    SELECT partition_id, model_version, num_rows, partition_metadata,
           sha256(model_artefact) AS artefact_sha256
    FROM partition_models WHERE model_version NOT IN ('clinic_a', 'cli')
    UNION ALL
    SELECT partition_id, 'clinic_a', num_rows, partition_metadata, sha256(model_artefact)
    FROM usable WHERE model_version = 'clinic_b'
"""

MODEL_COVERAGE = f"""
    WITH {MODEL_CTES},
    models AS (
        SELECT partition_id AS clinic, model_version, partition_models.num_rows AS trained_rows,
               len(model.trees)::INT AS n_trees
        FROM partition_models LEFT JOIN usable USING (model_version, partition_id)
        WHERE model_version = 'clinic_b'
    )
    SELECT clinic,
           CASE WHEN model_version IS NULL THEN 'no_model' WHEN n_trees IS NULL THEN 'damaged'
                WHEN size IS NULL THEN 'no_data' ELSE 'covered' END AS coverage,
           coalesce(size, 0) AS n_rows, trained_rows, n_trees
    FROM (SELECT clinic, count(*) AS size FROM patient_features GROUP BY clinic)
    FULL JOIN models USING (clinic)
"""

FEATURE_USAGE = f"""
    WITH {MODEL_CTES},
    splits AS (
        SELECT model_version, partition_id, scaler.name AS feature, node_no
        FROM nodes SEMI JOIN usable USING (model_version, partition_id) WHERE node.leaf IS NULL
    )
    SELECT model_version, feature, count(DISTINCT partition_id) AS n_models,
           count(node_no) AS n_splits, count(*) FILTER (node_no = 0) AS n_root_splits,
           n_splits / nullif(sum(n_splits) OVER (PARTITION BY model_version), 0) AS split_share
    FROM (SELECT DISTINCT model_version, unnest({FEATURE_NAMES}) AS feature FROM usable)
    LEFT JOIN splits USING (model_version, feature)
    GROUP BY model_version, feature
"""

RANGE_DRIFT = f"""
    WITH {MODEL_CTES},
    ranges AS (
        SELECT clinic, scaler.name AS feature, scaler.shift AS shift,
               scaler.min AS trained_min, scaler.max AS trained_max
        FROM (SELECT partition_id AS clinic, unnest(model.features) AS scaler
              FROM usable WHERE model_version = 'clinic_b')
    )
    SELECT clinic, feature, trained_min, trained_max, count(value) AS n_values,
           count(*) FILTER (value + shift < trained_min) AS n_below,
           count(*) FILTER (value + shift > trained_max) AS n_above,
           (n_below + n_above) / nullif(n_values, 0) AS outside_share
    FROM ({CLINIC_VALUES}) JOIN ranges USING (clinic, feature)
    GROUP BY clinic, feature, trained_min, trained_max
"""

JOB_ACCURACY = """
    WITH pairs AS (
        SELECT job_id, predicted.has_diabetes AS guess, diagnosed.has_diabetes AS truth
        FROM patient_predictions AS predicted JOIN patient_diagnoses AS diagnosed USING (patient_id)
        WHERE guess IN (0, 1) AND truth IN (0, 1)
    )
    SELECT job_id, model_version, n_rows, count(guess) AS n_pairs,
           count(*) FILTER (guess = 1 AND truth = 1) AS true_pos,
           count(*) FILTER (guess = 1 AND truth = 0) AS false_pos,
           count(*) FILTER (guess = 0 AND truth = 1) AS false_neg,
           count(*) FILTER (guess = 0 AND truth = 0) AS true_neg, avg(abs(guess - truth)) AS mae
    FROM (SELECT job_id, count(*) AS n_rows FROM patient_predictions GROUP BY job_id)
    LEFT JOIN scoring_jobs USING (job_id) LEFT JOIN pairs USING (job_id)
    GROUP BY job_id, model_version, n_rows
"""

LATEST_PREDICTIONS = """
    SELECT patient_id, job_id, model_version, has_diabetes
    FROM patient_predictions JOIN scoring_jobs USING (job_id)
    WHERE has_diabetes IS NOT NULL AND started_at IS NOT NULL AND job_id <> 'cli'
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id ORDER BY started_at DESC, job_id DESC, has_diabetes DESC
    )
"""
