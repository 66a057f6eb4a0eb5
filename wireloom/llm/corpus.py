"""Table schemas and shared document DataFrame utilities for the text operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.operators.ordering import with_global_row_number
from wireloom.small_tables import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS
from wireloom.workspace import checkpointed, materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

MAX_ID_BLOCKS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per ``doc_id``. A row without one is no document; of rows that share one, the greatest text stays.

    Repeats are found by shuffling the ids alone, and settled once. While they are few enough to broadcast, no other
    text moves, however often the result is read.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter(F.col("count") > 1).select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    ids = broadcast_if_small(materialize(duplicate_ids, "repeated-ids"))
    unique_docs, duplicate_docs = (
        docs.join(ids, docs["doc_id"] == ids["doc_id"], how) for how in ("anti", "semi")
    )
    max_row = F.max_by(
        F.struct("*"), F.struct("text", F.xxhash64(F.to_json(F.struct("*"))))
    )
    return unique_docs.union(
        checkpointed(
            duplicate_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is within the row and byte limits."""
    n_rows, n_bytes = df.agg(
        F.count("*"), F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return (
        F.broadcast(df)
        if n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES
        else df
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the materialized DataFrame ``excluded`` on ``doc_id``."""
    ids = broadcast_if_small(excluded.select("doc_id"))
    return docs.join(ids, docs["doc_id"] == ids["doc_id"], "anti")


def filter_and_enrich(
    docs: DataFrame,
    annotations_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    keep: Callable[[Column], Column] = lambda annotation: F.lit(True),
) -> DataFrame:
    """Left-join ``annotations_df`` on ``doc_id``, filter by ``keep``, and add or replace columns.

    ``keep`` and ``build_columns`` receive the matching annotation row as a struct, or null if there is none. Nesting it
    in a struct avoids column name collisions, so ``docs`` may have any other columns.
    """
    name = "facts" + "_" * max(map(len, docs.columns))
    row = F.col(name)
    joined = docs.join(
        annotations_df.select(F.struct("*").alias(name)),
        F.col("doc_id") == row["doc_id"],
        "left",
    )
    return joined.filter(keep(row)).withColumns(build_columns(row)).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def get_block_starts(docs: DataFrame, block_size: int) -> list[int]:
    """Return the first ``doc_id`` of each block of ``block_size`` documents, in ascending order.

    The block size is increased if needed to produce at most MAX_ID_BLOCKS blocks.
    """
    numbered_ids = with_global_row_number(docs.select("doc_id"), ["doc_id"], "place")
    block_size = max(block_size, math.ceil(docs.count() / MAX_ID_BLOCKS))
    return sorted(
        row.doc_id
        for row in numbered_ids.filter(F.col("place") % block_size == 0).collect()
    )


def block_index(starts: Sequence[int]) -> Column:
    """Binary-search ``starts`` for the index of the block containing each row's ``doc_id``."""
    # Use a single literal that the optimiser constant-folds into an array, instead of one expression per ID.
    ids = F.split(F.lit(",".join(map(str, starts or [0]))), ",").cast("array<bigint>")
    strides = F.lit(
        [2**power for power in reversed(range(len(starts).bit_length() + 1))]
    )

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(ids, index + stride) <= F.col("doc_id"), index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
