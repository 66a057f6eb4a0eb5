"""Streaming sinks for Kafka topics, the console and Parquet directories.

A job either *appends* immutable rows or publishes *updates*, which are new versions of running totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from wireloom.functions.json_text import to_json_object
from wireloom.sources.storage import (
    make_folder,
    parse_partition_value,
    replace_partitions,
)

BATCH_ID_COLUMN = "batch_id"


class Output(Protocol):
    """A sink that creates append-mode or update-mode stream writers for a named output."""

    def append(self, df: DataFrame, name: str) -> DataStreamWriter: ...

    def update(self, df: DataFrame, name: str) -> DataStreamWriter: ...


def to_kafka_rows(df: DataFrame) -> DataFrame:
    """Convert to the Kafka sink schema. If there is no ``msg_value`` column, serialize each row as a JSON value."""
    if "msg_value" in df.columns:
        return df.select(
            F.col("msg_key").alias("key"), F.col("msg_value").alias("value")
        )
    return df.select(to_json_object(*df.columns).alias("value"))


@dataclass(frozen=True)
class TopicOutput:
    """Kafka sink with one topic per output name. Delivery is at-least-once: retried batches may produce duplicates."""

    servers: str

    def append(self, df: DataFrame, name: str) -> DataStreamWriter:
        writer = to_kafka_rows(df).writeStream.format("kafka")
        return writer.option("kafka.bootstrap.servers", self.servers).option(
            "topic", name
        )

    def update(self, df: DataFrame, name: str) -> DataStreamWriter:
        return self.append(df, name).outputMode("update")


@dataclass(frozen=True)
class ConsoleOutput:
    """Console sink that prints the first rows of each micro-batch for debugging."""

    def append(self, df: DataFrame, name: str) -> DataStreamWriter:
        return (
            df.select(F.lit(name).alias("output"), "*")
            .writeStream.format("console")
            .option("truncate", False)
        )

    def update(self, df: DataFrame, name: str) -> DataStreamWriter:
        return self.append(df, name).outputMode("update")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch to its own partition. Retries overwrite the partition, so the write is idempotent."""
    replace_partitions(
        df.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)), path, BATCH_ID_COLUMN
    )


def read_batches(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read all rows written by :func:`write_batch`, including their ``batch_id``."""
    make_folder(spark, path)
    schema_ddl = schema if isinstance(schema, str) else schema.toDDL()
    return spark.read.schema(f"{schema_ddl}, {BATCH_ID_COLUMN} bigint").parquet(path)


def get_latest_versions(batches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest row and a ``versions`` count for each key in the output of :func:`read_batches`."""
    value_columns = [
        name for name in batches_df.columns if name not in (*keys, BATCH_ID_COLUMN)
    ]
    if (
        len(
            {
                parse_partition_value(path, BATCH_ID_COLUMN)
                for path in batches_df.inputFiles()
            }
        )
        == 1
    ):
        # Keys are unique within a batch, so a backlog processed in a single batch needs no shuffle.
        return batches_df.select(
            *keys, *value_columns, F.lit(1).cast("bigint").alias("versions")
        )
    latest_values = (
        F.max_by(name, BATCH_ID_COLUMN).alias(name) for name in value_columns
    )
    return batches_df.groupBy(*keys).agg(*latest_values, F.count("*").alias("versions"))


@dataclass(frozen=True)
class FileOutput:
    """Parquet sink with one table per output name under ``folder``. Every row is written exactly once."""

    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def append(self, df: DataFrame, name: str) -> DataStreamWriter:
        return df.writeStream.format("parquet").option("path", self.path(name))

    def update(self, df: DataFrame, name: str) -> DataStreamWriter:
        path = self.path(name)
        make_folder(df.sparkSession, path)
        writer = df.writeStream.outputMode("update")
        return writer.foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, path, batch_id)
        )
