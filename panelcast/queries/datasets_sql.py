"""DuckDB SQL equivalents of the queries in `datasets`."""

from panelcast.queries.preparation_sql import snap_to_zero_sql
from panelcast.sources.schemas import FEATURE_TYPES, FEATURES

PARITY = "abs(patient_id % 2)::VARCHAR"
LABELLED_ROWS = f"""
    SELECT *, {PARITY} AS parity
    FROM patient_features JOIN patient_diagnoses USING (patient_id) WHERE has_diabetes IN (0, 1)
"""


def present(feature: str) -> str:
    """Return SQL that casts a feature to DOUBLE, with NULL for missing or non-finite values."""
    return f"CASE WHEN isfinite({feature}::DOUBLE) THEN {feature}::DOUBLE END"


FEATURE_NAMES = str(list(FEATURES))
FEATURE_VALUES = f"[{', '.join(map(present, FEATURES))}]"
CLINIC_VALUES = f"""
    SELECT clinic, unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS value
    FROM patient_features
"""

_RECORD_TYPES = {"patient_id": "bigint", **FEATURE_TYPES, "has_diabetes": "int"}
_TYPE_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": "-?[0-9]+([.][0-9]+)?",
}
_TYPED_FIELDS = ", ".join(
    f"try_cast(fields[{position}] AS {data_type}) AS {name}"
    for position, (name, data_type) in enumerate(_RECORD_TYPES.items(), 1)
)
_WELL_FORMED = " AND ".join(
    f"""(fields[{position}] = ''
         OR regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[data_type]}') AND {name} IS NOT NULL)"""
    for position, (name, data_type) in enumerate(_RECORD_TYPES.items(), 1)
)
ACCEPTED_RECORDS = f"""
    WITH split AS (
        SELECT line_id, list_transform(
                   string_split(line_text, ','), lambda field: trim(field, ' ' || chr(9) || chr(13))
               ) AS fields
        FROM patient_lines
    )
    SELECT * EXCLUDE (fields) FROM (SELECT line_id, fields, {_TYPED_FIELDS} FROM split)
    WHERE len(fields) = 10 AND {_WELL_FORMED}
      AND patient_id IS NOT NULL AND coalesce(has_diabetes, 0) IN (0, 1)
"""

TRAINING_SET = f"""
    SELECT patient_id, {", ".join(FEATURES)}, clinic, fold_id, has_diabetes
    FROM ({LABELLED_ROWS}) WHERE fold_id BETWEEN 1 AND 4
"""

NUMBERED_ROWS = f"""
    SELECT partition_id, row_number() OVER (PARTITION BY partition_id ORDER BY patient_id) AS n_row,
           patient_id, count(*) OVER (PARTITION BY partition_id) AS num_rows
    FROM (SELECT patient_id, {PARITY} AS partition_id FROM patient_features)
"""


def _scale_feature_sql(feature: str) -> str:
    train_min, train_max = (
        f"{agg_func}({feature}) FILTER (fold_id > 0) OVER (PARTITION BY parity)"
        for agg_func in ("min", "max")
    )
    return f"""CASE WHEN {train_max} = {train_min} THEN abs({feature}) * 0
                    ELSE ({feature} - {train_min}) / ({train_max} - {train_min}) END AS {feature}"""


SCALED_FEATURES = f"""
    WITH shifted AS (
        SELECT * REPLACE (age::BIGINT + 10 AS age)
        FROM ({LABELLED_ROWS}) WHERE fold_id BETWEEN 0 AND 4
    ),
    cleaned AS (
        SELECT * REPLACE ({", ".join(f"{present(name)} AS {name}" for name in FEATURES)})
        FROM shifted
    )
    SELECT patient_id, parity AS partition_id, fold_id, {", ".join(map(_scale_feature_sql, FEATURES))}
    FROM cleaned
"""

CLINIC_STATISTICS = f"""
    SELECT clinic, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
           count(*) FILTER (value = 0) AS n_zero,
           {snap_to_zero_sql("min(value)")} AS min_value, {snap_to_zero_sql("max(value)")} AS max_value,
           {snap_to_zero_sql("avg(value)")} AS mean_value, {snap_to_zero_sql("stddev_pop(value)")} AS stddev_value
    FROM ({CLINIC_VALUES}) GROUP BY clinic, feature
"""

FEATURE_STABILITY = f"""
    WITH readings AS (
        SELECT clinic, year(recorded_at) >= 2024 AS recent,
               unnest({FEATURE_NAMES}) AS feature, unnest({FEATURE_VALUES}) AS value
        FROM patient_features WHERE recorded_at IS NOT NULL
    ),
    standardised AS (
        SELECT *, coalesce(value - avg(value) FILTER (NOT recent) OVER own, 0)
                  / greatest(stddev_pop(value) FILTER (NOT recent) OVER own, 1e-6) AS z,
               CASE WHEN value IS NULL THEN 3
                    ELSE least(greatest(floor(2 * z + 1e-6), -3), 2) END AS own_band
        FROM readings WINDOW own AS (PARTITION BY clinic, feature)
    ),
    shares AS (
        SELECT clinic, feature, count(*) FILTER (NOT recent) AS n_earlier,
               count(*) FILTER (recent) AS n_recent,
               (count(*) FILTER (NOT recent AND own_band = band) + 0.5) / (n_earlier + 3.5) AS p,
               (count(*) FILTER (recent AND own_band = band) + 0.5) / (n_recent + 3.5) AS q
        FROM (SELECT *, unnest(range(-3, 4)) AS band FROM standardised)
        GROUP BY clinic, feature, band
    )
    SELECT clinic, feature, n_earlier, n_recent,
           CASE WHEN n_earlier > 0 AND n_recent > 0 THEN sum((q - p) * ln(q / p)) END
               AS stability_index
    FROM shares GROUP BY clinic, feature, n_earlier, n_recent
"""
