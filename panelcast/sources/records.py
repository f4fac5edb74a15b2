"""Strict parsing of comma-separated numeric records from a string column."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.labels import first_matching_label

TRIM_CHARS = " \t\r"
INTEGER_PATTERN = r"\A-?[0-9]+\z"
NUMERIC_PATTERNS = {
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "double": r"\A-?[0-9]+(\.[0-9]+)?\z",
}


def parse_records(
    df: DataFrame,
    text_col: str,
    field_types: Mapping[str, str],
    reject_rules: Mapping[str, Column],
) -> DataFrame:
    """Parse `text_col` into typed columns and add a rejection `reason` for invalid records.

    Quoting is not supported and empty fields become null. Spark's CSV reader would also accept
    exponents, plus signs and non-ASCII digits. `reject_rules` maps additional rejection reasons
    to their conditions.
    """
    parsed_cols, parse_errors = {}, {}
    for index, (name, data_type) in enumerate(field_types.items()):
        field = F.btrim(F.get("_fields", index), F.lit(TRIM_CHARS))
        parsed_cols[name] = F.when(
            field.rlike(NUMERIC_PATTERNS[data_type]), field.try_cast(data_type)
        )
        parse_errors[f"bad_{name}"] = F.isnull(name) & (field != "")
    reject_reason = first_matching_label(
        {
            "null_line": F.isnull(text_col),
            "blank_line": F.btrim(text_col, F.lit(TRIM_CHARS)) == "",
            "wrong_field_count": F.size("_fields") != len(field_types),
            **parse_errors,
            **reject_rules,
        }
    )
    return (
        df.withColumn("_fields", F.split(text_col, ","))
        .withColumns(parsed_cols)
        .withColumn("reason", reject_reason)
        .drop("_fields")
    )
