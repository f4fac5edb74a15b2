"""Ingestion jobs that prepare patient data for modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.models.features import add_partition_row_numbers
from panelcast.operators.models.settings import ModelSpec
from panelcast.sources.datasets import require_columns
from panelcast.sources.records import parse_records
from panelcast.sources.schemas import FEATURE_TYPES, FEATURES
from panelcast.sources.scratch import materialize
from panelcast.sources.stages import StageStore
from panelcast.sources.tables import replace_table

RECORD_TYPES = {"patient_id": "bigint", **FEATURE_TYPES, "has_diabetes": "int"}


def load_patients(lines: DataFrame, output_dir: str) -> DataFrame:
    """Parse raw records into the `features`, `diagnoses` and `rejected` tables in `output_dir`.

    Returns the valid records with their `line_id`. A rerun overwrites all three tables.
    """
    rejection_rules = {
        "no_patient_id": F.isnull("patient_id"),
        "unknown_label": ~F.col("has_diabetes").isin(0, 1),
    }
    require_columns(lines, ["line_id", "line_text"], "the table of lines")
    parsed = parse_records(lines, "line_text", RECORD_TYPES, rejection_rules)
    rejected_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    records = materialize(parsed.withColumn("line_text", rejected_text)).rows
    valid_records = records.filter(F.isnull("reason"))
    StageStore(lines.sparkSession, output_dir).keep_all(
        features=valid_records.select("patient_id", *FEATURES),
        diagnoses=valid_records.select("patient_id", "has_diabetes"),
        rejected=records.filter(F.isnotnull("reason")).select(*lines.columns, "reason"),
    )
    return valid_records.select("line_id", *RECORD_TYPES)


def store_partitioned(
    df: DataFrame, id_column: str, num_partitions: int, path: str
) -> DataFrame:
    """Assign rows to partitions by id, add per-partition row numbers, and write to `path`."""
    require_columns(df, [id_column], "the dataset")
    numbered = add_partition_row_numbers(df, ModelSpec(num_partitions, id_column))
    return replace_table(numbered, path).rows
