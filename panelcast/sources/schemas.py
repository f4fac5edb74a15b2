"""Schemas of the tables that the jobs read and write."""

from __future__ import annotations

from collections.abc import Mapping


def _ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


# Composite key of a renewal series, in the sort order used to assign series IDs.
SERIES_KEY_TYPES = {
    "pnl_group": "string",
    "pnl_category": "string",
    "pnl_line": "string",
    "pnl_subline": "string",
    "product_period": "string",
    "expirations": "string",
    "number_of_periods": "int",
    "company": "string",
    "customer_type": "string",
    "fin_region": "string",
}
SERIES_KEY = tuple(SERIES_KEY_TYPES)
PRODUCT_HIERARCHY = SERIES_KEY[:4]

# Features measured during a patient's examination.
FEATURE_TYPES = {
    "num_times_prg": "int",
    "pl_glc_conc": "int",
    "blood_p": "int",
    "skin_thick": "int",
    "two_hour_ser_ins": "int",
    "bmi": "double",
    "di_ped_func": "double",
    "age": "int",
}
FEATURES = tuple(FEATURE_TYPES)

RENEWAL_FACTS = (
    f"{_ddl(SERIES_KEY_TYPES)}, renewal_month date, expiration_units bigint, renewal_units bigint, "
    "is_primary_product int, is_free_revenue int, free_trial_flag int, loaded_at timestamp_ntz"
)
MONTHLY_TOTALS = (
    f"{_ddl(SERIES_KEY_TYPES)}, renewal_month date, expiration_units bigint, renewal_units bigint, "
    "n_rows bigint, first_delivery int, last_delivery int"
)
FORECASTER_RETURNS = (
    "return_id bigint, series_ref bigint, model_name string, tag string, retval double"
)
PUBLISHED_MEASURES = (
    "renewal_month date, series_id bigint, is_primary_product int, is_free_revenue int, "
    "model_name string, renewal_rate double, expiries {unit_type}, renewal double, "
    "budget_case bigint, run_date timestamp_ntz"
)
SERIES_KEY_COLUMNS = _ddl(SERIES_KEY_TYPES)
PATIENT_FEATURES = (
    f"patient_id bigint, {_ddl(FEATURE_TYPES)}, "
    "clinic string, fold_id int, recorded_at timestamp_ntz"
)
PATIENT_DIAGNOSES = "patient_id bigint, has_diabetes int, diagnosed_at timestamp_ntz"
PARTITION_MODELS = (
    "partition_id string, model_version string, num_rows bigint, "
    "partition_metadata string, model_artefact string"
)
