"""Lookup tables that map flow endpoints to dense indices for one-hot labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.operators.flows import explode_endpoints, explode_entities
from wireloom.operators.ordering import with_global_row_number


def local_entities(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Return the distinct endpoints that contain ``marker``, as ``entity``."""
    return explode_entities(flows, marker).select("entity").distinct()


def external_peers(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Return the distinct endpoints that do not contain ``marker``, as ``peer``."""
    return (
        explode_endpoints(flows, "peer")
        .filter(~F.col("peer").contains(marker))
        .select("peer")
        .distinct()
    )


def build_index(df: DataFrame, first: int = 0) -> DataFrame:
    """Assign a sequential ``<name>_index`` to the first column's values, which must already be distinct.

    Rows are ordered by any remaining columns, then by value in code point order.
    """
    name, *sort_cols = df.columns
    index_col = f"{name}_index"
    return with_global_row_number(df, [*sort_cols, name], index_col, first).select(
        name, F.col(index_col).cast("int")
    )


def top_entities(
    flows: DataFrame, limit: int = 1000, marker: str = ENTITY_MARKER
) -> DataFrame:
    """Index only the top ``limit`` entities by flow count, to keep one-hot labels narrow."""
    sort_order = [F.desc("flows"), F.asc("entity")]
    flow_counts = (
        explode_entities(flows, marker)
        .groupBy("entity")
        .agg(F.count("*").alias("flows"))
    )
    ranked = with_global_row_number(
        flow_counts.orderBy(*sort_order).limit(limit), sort_order, "entity_index"
    )
    return ranked.select("entity", F.col("entity_index").cast("int"), "flows")
