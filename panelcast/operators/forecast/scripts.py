"""Run unmodified standalone forecasting scripts over all series.

A script receives three extra arguments: the origin's period, the horizon and the number of
validation months. It reads `series_id,t,rate` lines from stdin, with each series complete and in
time order. It writes `series_id,tag,value` lines to stdout, where the tag is a period or 'RMSE'.

Each task launches one subprocess per batch of series, so thousands can run in parallel.
"""

from __future__ import annotations

import subprocess
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.months import month_number, month_start
from panelcast.functions.numbers import finite_or_null
from panelcast.operators.balance import repartition_small_input
from panelcast.operators.forecast.calendar import period
from panelcast.operators.forecast.contest import rank_models
from panelcast.operators.forecast.requests import DATE_PATTERN
from panelcast.operators.forecast.returns import ERROR_TAG, PERIOD_TAG_PATTERN
from panelcast.operators.forecast.series import dense_rates, has_min_history

# Command placeholder that is replaced with the executor's Python interpreter.
PYTHON_PLACEHOLDER = "{python}"
OUTPUT_FIELDS = {"series_id": pa.int64(), "tag": pa.string(), "retval": pa.float64()}
# RMSEs within this tolerance of the minimum tie with it.
TIE_TOLERANCE = 1e-12
MAX_ERROR_TEXT_LENGTH = 2000


@dataclass(frozen=True)
class Script:
    """A named command that every executor can run. With `dates`, yyyy-MM-dd replaces periods."""

    name: str
    command: Sequence[str]
    dates: bool = False

    @classmethod
    def from_python(
        cls, name: str, file: Path, *arguments: str, dates: bool = False
    ) -> Script:
        """Create a script from a single Python file, shipping its source with the job."""
        return cls(
            name, (PYTHON_PLACEHOLDER, "-c", file.read_text(), *arguments), dates
        )


def _parse_script_output(script: Script, stdout: bytes) -> pa.Table:
    if not stdout:
        return pa.schema(OUTPUT_FIELDS).empty_table()
    error_prefix = f"{script.name} printed a line that is not series_id,tag,value"
    try:
        table = csv.read_csv(
            pa.BufferReader(stdout),
            csv.ReadOptions(column_names=list(OUTPUT_FIELDS), use_threads=False),
            csv.ParseOptions(ignore_empty_lines=False),
            csv.ConvertOptions(column_types=OUTPUT_FIELDS),
        )
    except pa.ArrowInvalid as error:
        raise ValueError(f"{error_prefix}: {error}") from None
    tag_pattern = f"^{ERROR_TAG}$|" + (
        f"^{DATE_PATTERN}" if script.dates else PERIOD_TAG_PATTERN
    )
    is_valid = pc.and_(
        table["series_id"].is_valid(),
        pc.match_substring_regex(table["tag"], tag_pattern),
    )
    if invalid_rows := table.filter(pc.invert(is_valid))[:1].to_pylist():
        raise ValueError(f"{error_prefix}: {invalid_rows[0]}")
    return table


def run_script(
    series: DataFrame, script: Script, arguments: Sequence[int]
) -> DataFrame:
    """Run a script on the series with enough history and return its parsed output.

    The output columns are `series_id`, `tag`, `retval` and `line_no`. The job fails if the script
    fails or if an output line does not match the three-field format.
    """

    def format_line(rate: Column, position: Column) -> Column:
        month = (F.col("origin") - F.col("dense_months") + position).cast("int")
        time = month_start(month) if script.dates else period(month)
        return F.concat_ws(",", "series_id", time, F.concat(rate, F.lit("\n")))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        command = [
            sys.executable if arg == PYTHON_PLACEHOLDER else arg
            for arg in script.command
        ]
        for batch in batches:
            lines = "".join(batch["lines"].to_pylist()).encode()
            process = subprocess.run(
                [*command, *map(str, arguments)], input=lines, capture_output=True
            )
            if process.returncode:
                stderr = process.stderr.decode(errors="replace")[
                    -MAX_ERROR_TEXT_LENGTH:
                ]
                raise RuntimeError(
                    f"{script.name} ended with status {process.returncode}: {stderr}"
                )
            table = _parse_script_output(script, process.stdout)
            line_numbers = pa.array(range(len(table)), pa.int64())
            yield from table.append_column("line_no", line_numbers).to_batches()

    lines = F.array_join(F.transform(dense_rates(), format_line), "").alias("lines")
    eligible = repartition_small_input(series.filter(has_min_history())).select(lines)
    return eligible.mapInArrow(
        process_partition, "series_id bigint, tag string, retval double, line_no bigint"
    )


def rank_script_models(
    series: DataFrame, scripts: Sequence[Script], outputs: Sequence[DataFrame]
) -> DataFrame:
    """Rank the scripts per series from their outputs, keeping the last line for duplicate tags."""
    tag, candidates, joined = F.col("tag"), [], series
    for index, (script, output) in enumerate(zip(scripts, outputs, strict=True)):
        time = (
            month_number(tag.substr(1, 10).cast("date"))
            if script.dates
            else tag.cast("int")
        )
        latest = output.groupBy(
            "series_id", F.when(tag != ERROR_TAG, time).alias("month")
        ).agg(finite_or_null(F.max_by("retval", "line_no")).alias("forecast"))
        is_rmse = F.isnull("month")
        result = F.struct(
            F.max(F.when(is_rmse, F.col("forecast"))).alias("rmse"),
            F.collect_list(F.when(~is_rmse, F.struct("month", "forecast"))).alias(
                "forecasts"
            ),
        )
        result_column = f"_answer_{index}"
        series_results = latest.groupBy("series_id").agg(result.alias(result_column))
        joined = joined.join(series_results, "series_id", "left")
        candidates.append(_build_candidate(script, F.col(result_column)))
    eligible_candidates = F.when(has_min_history(), F.array(candidates))
    ranked = rank_models(joined, eligible_candidates, tolerance=TIE_TOLERANCE)
    return ranked.select(*series.columns, "candidates")


def _build_candidate(script: Script, result: Column) -> Column:
    offset = F.lit(0) if script.dates else F.col("calendar_start") - 1
    forecasts = F.transform(
        F.sort_array(result["forecasts"]),
        lambda entry: entry.withField("month", entry["month"] + offset),
    )
    return F.struct(
        F.lit(script.name).alias("model_name"),
        result["rmse"].alias("rmse"),
        forecasts.alias("forecasts"),
    )
