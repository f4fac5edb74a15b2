"""Column expressions over texts and spans. A span is a struct of `start` and exclusive `end`."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.arrays import let

# Words are delimited by ASCII whitespace only.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def matches(text: Column, pattern: str) -> Column:
    """Return all non-overlapping matches of a regular expression, from left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def constant(value: Any, data_type: str) -> Column:
    """Build a large or nested literal, sent to Spark as one JSON string instead of per value."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    The stride doubles on each pass. Appending to an accumulator would take quadratic time.
    """

    def apply_pass(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(acc[i - stride], x)),
        )

    def scan(array: Column) -> Column:
        max_exponent = F.log2(F.size(array) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_exponent), array, apply_pass)

    return let(values, scan)


def span(start: Column, end: Column) -> Column:
    """Build a span struct from its bounds."""
    return F.struct(start.alias("start"), end.alias("end"))


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted by `start`."""

    def merge(starts: Column, max_ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(max_ends, i - 1))
        )
        merged_ends = F.filter(
            max_ends, lambda end, i: F.coalesce(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(merged_starts, merged_ends, span)

    bounds = let(spans, lambda s: span(s["start"], prefix_scan(s["end"], F.greatest)))
    return let(bounds, lambda b: merge(b["start"], b["end"]))


def replace_spans(tokens: Column, spans: Column, mask: str) -> Column:
    """Concatenate tokens, replacing each span with `mask`. Spans must be sorted and disjoint."""

    def join_with_mask(array: Column, masked_spans: Column) -> Column:
        def join_range(start: Column, end: Column) -> Column:
            segment = F.transform(F.sequence(start, end - 1), lambda i: array[i])
            return F.when(start < end, F.array_join(segment, "")).otherwise("")

        starts = F.array_prepend(masked_spans["end"], 0)
        ends = F.array_append(masked_spans["start"], F.size(array))
        return F.array_join(F.zip_with(starts, ends, join_range), mask)

    return let(tokens, lambda array: let(spans, lambda s: join_with_mask(array, s)))
