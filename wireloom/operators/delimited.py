"""Parse comma-delimited lines into typed columns, for both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.text import (
    cell_text,
    counter,
    empty_as_null,
    split_fields_exact,
    split_fields_fast,
    strip,
)
from wireloom.functions.times import log_time
from wireloom.layouts import Field
from wireloom.operators.projection import with_pinned_column


def _with_split_fields(
    lines: DataFrame, text: Column, positions: Sequence[int], n_fields: int
) -> DataFrame:
    """Add ``_cells``, using the slower exact split only for lines with a quote in a requested field."""
    requested_text = F.concat_ws(
        "", *(F.get("_rough", position) for position in positions)
    )
    cells = F.when(requested_text.contains('"'), split_fields_exact(text)).otherwise(
        F.col("_rough")
    )
    fast_split = with_pinned_column(lines, "_rough", split_fields_fast(text, n_fields))
    return with_pinned_column(fast_split, "_cells", cells).drop("_rough")


def with_fields(
    lines: DataFrame,
    line: str,
    fields: Sequence[Field],
    *,
    quoted: bool = True,
    count_to: int = 0,
) -> DataFrame:
    """Add one typed column per field. Empty, missing and malformed fields become null instead of raising an error.

    With ``quoted=False``, every comma is a delimiter and quotes are literal text. If ``count_to`` is set, also add
    ``field_count``, the number of fields in the line, capped at that value.
    """
    positions = [field.position for field in fields]
    n_fields = max(count_to, max(positions) + 1)
    stripped = lines.withColumn("_text", strip(F.col(line)))
    if quoted:
        split, parse_cell = (
            _with_split_fields(stripped, F.col("_text"), positions, n_fields),
            cell_text,
        )
    else:
        split, parse_cell = (
            with_pinned_column(stripped, "_cells", F.split("_text", ",", n_fields + 1)),
            empty_as_null,
        )
    columns = {
        field.name: parse_cell(F.get("_cells", field.position)) for field in fields
    }
    if count_to:
        columns["field_count"] = F.least(F.array_size("_cells"), F.lit(count_to))
    counters = {
        field.name: counter(F.col(field.name))
        for field in fields
        if field.kind == "counter"
    }
    parsed = split.withColumns(columns).withColumns(counters).drop("_text", "_cells")
    for field in fields:
        if field.kind == "time":
            parsed = with_pinned_column(parsed, field.name, log_time(F.col(field.name)))
    return parsed
