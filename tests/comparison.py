"""Helpers to query Parquet tables with DuckDB and compare results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def run_sql(sql: str, data_dir: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect(config={"memory_limit": "6GB"}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by non-float columns first, so that rounding errors cannot reorder them."""
    columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )

    def sort_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (0, 0) if value is None else (1, value)

    rows = zip(*[table[name].to_pylist() for name in columns], strict=True)
    return sorted(rows, key=lambda row: tuple(map(sort_key, row)))


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-9)
    return found == expected


def assert_same_rows(found: pa.Table, expected: pa.Table) -> None:
    found_columns, expected_columns = (
        [(field.name, field.type) for field in table.schema]
        for table in (found, expected)
    )
    assert (
        found_columns == expected_columns
    ), f"{found_columns} instead of {expected_columns}"
    assert len(found) == len(expected), f"{len(found)} rows instead of {len(expected)}"
    for row, expected_row in zip(
        _sorted_rows(found), _sorted_rows(expected), strict=True
    ):
        assert all(
            map(_values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
