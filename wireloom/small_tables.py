"""Helpers for tables small enough to embed in a query plan: configuration and size-checked lookup tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it requires no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def try_broadcast_copy(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return a copy of ``df`` with a broadcast hint, or ``None`` if it exceeds the row or byte limit.

    At most ``max_rows + 1`` rows are collected. The copy is a snapshot, so it cannot grow after the size check.
    """
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return None
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))
