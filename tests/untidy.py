"""Copy the input tables and inject extra data quality issues. All added rows are synthetic."""

import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from panelcast.sources.schemas import FEATURES

NAN, INFINITY = float("nan"), float("inf")

# Per table: the columns to inject nulls into, and whether duplicate rows are allowed.
FAULTS = {
    "renewal_facts": (
        ["pnl_group", "renewal_month", "expiration_units", "renewal_units"],
        True,
    ),
    "budget_cases": ([], False),
    "series_register": (["company"], False),
    "forecaster_returns": (["series_ref", "model_name", "tag", "retval"], False),
    "budget_forecasts": (["expiries", "renewal"], True),
    "patient_lines": (["line_text"], False),
    "patient_features": ([*FEATURES, "clinic", "fold_id"], True),
    "patient_diagnoses": (["has_diabetes"], True),
    "partition_models": (["num_rows", "partition_metadata"], False),
    "scoring_jobs": ([], False),
    "lineitem": (["l_suppkey", "l_shipdate", "l_extendedprice", "l_returnflag"], True),
    "patient_predictions": (["has_diabetes", "json_report"], True),
}

# Per table: column overrides, each applied to extra copies of a few sampled rows.
EDGE_CASE_OVERRIDES = {
    "renewal_facts": [
        {"company": ""},
        {"company": "NULL", "fin_region": None},
        {"company": "\U0001f600"},
        {"company": "～"},
        {"customer_type": "not evaluated  "},
        {"renewal_month": date(2018, 2, 17)},
        {"renewal_units": 10**12},
        {"expiration_units": -(10**6)},
    ],
    "forecaster_returns": [
        {"model_name": "ARIMA", "tag": tag}
        for tag in (
            "00000000000000000075",
            "75\n",
            "+75",
            "99999999999",
            "0",
            "3",
            "٧٥",
        )
    ]
    + [
        {"model_name": "Theta", "tag": tag}
        for tag in (
            "2024-02-30",
            "2024-2-1  ",
            "2024-03-15",
            "2023-06-01x",
            "0000-01-01",
            "rmse",
        )
    ]
    + [{"tag": "RMSE", "retval": value} for value in (NAN, -INFINITY, -1.0, 0.0)],
    "budget_forecasts": [
        {"renewal_rate": NAN},
        {"renewal": NAN, "renewal_month": date(2023, 12, 1)},
        {"renewal_month": date(2023, 11, 15)},
        {"pnl_line": ""},
        {"expiries": -5},
    ],
    "patient_lines": [
        {"line_text": text}
        for text in (
            " 7 ,\t1,2,3,4,5,-0.5,00.25,-0030,01\r",
            "7,,,,,,,,,",
            ",1,2,3,4,5,6,7,8,1",
            "7,2147483648,2,3,4,5,6,7,8,1",
            "7,1,2,3,4,5,6.,7,8,1",
            "7,1,2,3,4,5,1e3,7,8,1",
            "7,1,2,3,4,5,6,7,8,2",
            "7,1,2,3,4,5,6,7,8,1\n",
            "7,1,2,3,4,5,6,7,8,1,",
        )
    ],
    "patient_features": [
        {"age": 2**31 - 1},
        {"bmi": INFINITY, "di_ped_func": -INFINITY},
        {"bmi": NAN},
        {"clinic": ""},
        {"clinic": "no readings", "pl_glc_conc": -3},
    ],
    "lineitem": [
        *[
            {"l_extendedprice": price, "l_linestatus": "F"}
            for price in (NAN, INFINITY, -5.0)
        ],
        *[
            {
                "l_suppkey": -1,
                "l_shipdate": datetime(2000, month, 9),
                "l_linestatus": "F",
            }
            for month in (5, 8)
        ],
    ],
    "patient_predictions": [{"job_id": ""}, {"job_id": "a/b=c*"}, {"has_diabetes": 7}],
}


def roughen(name: str, rows: list[dict]) -> list[dict]:
    rng = random.Random(name)
    nullable_columns, allow_duplicates = FAULTS[name]
    extra_rows = [
        row | overrides
        for overrides in EDGE_CASE_OVERRIDES.get(name, [])
        for row in rng.sample(rows, 3)
    ]
    if allow_duplicates:
        extra_rows += rng.choices(rows, k=len(rows) // 20)
    else:
        id_column = next(iter(rows[0]))
        extra_rows = [
            row | {id_column: 10**15 + index} for index, row in enumerate(extra_rows)
        ]
    if name == "renewal_facts":
        late_rows = rng.sample(rows, 20)
        extra_rows += [
            row | {"loaded_at": row["loaded_at"] + timedelta(days=700)}
            for row in late_rows
        ]
    rows = [
        row | {column: None for column in nullable_columns if rng.random() < 0.02}
        for row in rows
    ] + extra_rows
    rng.shuffle(rows)
    return rows


def write_tables(
    source_dir: str, output_dir: Path, transform: Callable[[str, list], list]
) -> str:
    for name in FAULTS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        transformed_table = pa.Table.from_pylist(
            transform(name, table.to_pylist()), table.schema
        )
        pq.write_table(transformed_table, output_dir / f"{name}.parquet")
    return str(output_dir)
