"""A projection that acts as an optimisation barrier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pinned_column(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add or replace a column that is evaluated exactly once per row and never inlined into downstream operators.

    Catalyst pushes a filter below a plain projection by inlining the projected expression, however expensive,
    at every reference. It cannot do so with the output of a generator, while filters on other columns are
    still pushed down to the scan.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
