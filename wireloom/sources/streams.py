"""Streaming sources for raw log lines and keyed messages.

Kafka sources require Spark's Kafka connector on the classpath. Input that expires before it is read, through
topic retention or log file cleanup, is skipped so that a job can still recover after a long outage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = "msg_key string, msg_value string"

# By default, the file source skips files modified more than a week before the newest file it has seen.
_FILE_OPTIONS = {"ignoreMissingFiles": "true", "maxFileAge": "36500d"}


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to messages identified by topic, partition and offset."""
    return kafka_df.select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("arrived_at"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("msg_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("msg_value"),
    )


def topic_messages(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream keyed messages from a Kafka topic."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    return from_kafka_rows(spark.readStream.format("kafka").options(**options).load())


def stream_topic_lines(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest"
) -> DataFrame:
    """Stream raw lines from a Kafka topic, one per message."""
    messages = topic_messages(spark, servers, topic, starting_offsets)
    message_id = F.concat_ws(":", "partition", "offset")
    return messages.select(
        message_id.alias("message_id"), "arrived_at", F.col("msg_value").alias("line")
    )


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. The source is not replayable, so use it for debugging only."""
    socket_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return socket_df.select(
        F.col("timestamp").alias("arrived_at"), F.col("value").alias("line")
    )


def stream_file_lines(
    spark: SparkSession, folder: str, after: int | None = None
) -> DataFrame:
    """Stream lines from text files in a folder, optionally only those modified later than ``after`` (epoch ms).

    Files must be fully written when they appear in the folder.
    """
    text_df = spark.readStream.options(**_FILE_OPTIONS).text(folder)
    arrived_at = F.col("_metadata.file_modification_time")
    if after is not None:
        text_df = text_df.filter(arrived_at > F.timestamp_millis(F.lit(after)))
    return text_df.select(arrived_at.alias("arrived_at"), F.col("value").alias("line"))


def stream_parquet(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Stream Parquet files from a folder recursively, without partition discovery."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **_FILE_OPTIONS
    )
    return reader.parquet(folder)


def folder_messages(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """Stream messages from a file-backed topic under ``folder``."""
    arrived_at = F.col("_metadata.file_modification_time").alias("arrived_at")
    messages = stream_parquet(spark, f"{folder}/{topic}", MESSAGE_SCHEMA)
    return messages.select(F.lit(topic).alias("topic"), arrived_at, "*")
