"""Strict parsing of JSON string columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from panelcast.functions.arrays import let
from panelcast.functions.numbers import finite_or_null

STANDARD_JSON_ONLY = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse `text` into a struct, returning null unless it is exactly one JSON object.

    `schema_ddl` lists the struct's fields, for example 'a int, b string'.

    Spark ignores content after a value's closing bracket and returns partial results for truncated
    input. To detect both, the text is wrapped in an array whose second element is a sentinel that
    must also parse. The sentinel contains a hash of the text, so the input cannot forge it.
    """
    checksum = F.xxhash64(text)
    envelope = F.from_json(
        F.concat(
            F.lit("["), text, F.lit(',{"_seal":'), checksum.cast("string"), F.lit("}]")
        ),
        ArrayType(StructType.fromDDL(f"{schema_ddl}, _seal string")),
        STANDARD_JSON_ONLY,
    )

    def extract_object(items: Column) -> Column:
        checksum_matches = F.get(items, 1)["_seal"] == checksum.cast("string")
        return F.when(checksum_matches, items[0].dropFields("_seal"))

    # `from_json` tolerates syntax errors inside a field, but `json_object_keys` does not.
    return F.when(F.json_object_keys(text).isNotNull(), let(envelope, extract_object))


def variant_to_number(value: Column, data_type: str) -> Column:
    """Cast a variant to 'double' or an integer type; null unless it is a number that fits."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    if data_type == "double":
        return F.when(is_number, finite_or_null(value.try_cast("double")))
    int_value = value.try_cast(data_type)
    return F.when(is_number & (int_value == value.try_cast("double")), int_value)
