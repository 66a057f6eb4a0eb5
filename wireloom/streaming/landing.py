"""Write topics to tables by landing JSON messages and transcoding delimited ones.

Both use Spark's file sink, which stores each message exactly once across restarts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.json_text import is_json_object
from wireloom.functions.times import utc_day
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC, LogType
from wireloom.operators.changelog import DAY_PARTITION
from wireloom.operators.messages import (
    JsonTopic,
    decode_delimited,
    minute_topic,
    record_topic,
)
from wireloom.sources.outputs import FileOutput
from wireloom.streaming.runner import StreamingQueryGroup

LANDED_TOPICS = (minute_topic(TRAFFIC), minute_topic(THREAT), record_topic(THREAT))
QUARANTINE = "quarantine"

# Maps a topic name to its message stream: ``topic``, ``msg_key``, ``msg_value`` and any identifier columns.
Subscribe = Callable[[str], DataFrame]


def make_topic_subscriber(messages: DataFrame) -> Subscribe:
    """Return a subscriber that filters a multi-topic stream by topic name."""
    return lambda topic: messages.filter(F.col("topic") == topic)


@dataclass(frozen=True)
class LandingZone:
    """Manages one landing table per topic, partitioned by event date, plus a quarantine table."""

    spark: SparkSession
    folder: str

    def start(self, query_group: StreamingQueryGroup, subscribe: Subscribe) -> None:
        """Append messages that are valid JSON objects to their topic's table and quarantine the rest."""
        output = FileOutput(self.folder)
        is_valid = is_json_object(F.col("msg_value"))
        streams = [subscribe(topic.name) for topic in LANDED_TOPICS]
        for topic, messages in zip(LANDED_TOPICS, streams, strict=True):
            decoded_df = topic.decode(messages.filter(is_valid)).withColumn(
                DAY_PARTITION, utc_day(topic.time_member)
            )
            query_group.start(
                f"land_{topic.name}",
                output.append(decoded_df, topic.name).partitionBy(DAY_PARTITION),
            )
        invalid_df = reduce(DataFrame.unionByName, streams).filter(~is_valid)
        query_group.start(f"land_{QUARANTINE}", output.append(invalid_df, QUARANTINE))

    def table(self, topic: JsonTopic, *id_fields: str) -> DataFrame:
        """Read a topic's landing table. Any ``id_fields``, given as DDL like ``"offset bigint"``, come first."""
        schema = ", ".join([*id_fields, topic.schema, f"{DAY_PARTITION} date"])
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{topic.name}")

    def quarantine(self, *id_fields: str) -> DataFrame:
        """Read the quarantined messages with their raw key and value."""
        schema = ", ".join(
            [*id_fields, "topic string, msg_key string, msg_value string"]
        )
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{QUARANTINE}")

    def changelog(self, log_type: LogType) -> DataFrame:
        """Read a landed minute topic with the schema that the vector jobs expect."""
        return self.table(minute_topic(log_type)).withColumnRenamed(
            "window", "window_start"
        )

    def threats(self) -> DataFrame:
        """Read the landed threat records with the schema that the vector jobs expect."""
        return self.table(record_topic(THREAT)).withColumn(
            "receive_time", F.col(THREAT.timestamp_column)
        )


def resolve_binary_format(spark: SparkSession, preferred: str = "avro") -> str:
    """Return the preferred format if its data source is available, else ``parquet``, which also embeds a schema."""
    try:
        spark.read.format(preferred).schema("probe int").load([])
    except AnalysisException:
        return "parquet"
    return preferred


def start_transcoding(
    query_group: StreamingQueryGroup,
    subscribe: Subscribe,
    folder: str,
    file_format: str,
) -> None:
    """Decode both delimited topics with their declared schemas and write each to a table under ``folder``."""
    for log_type in LOG_TYPES:
        topic = log_type.delimited_topic
        writer = decode_delimited(subscribe(topic), log_type).writeStream.format(
            file_format
        )
        query_group.start(
            f"transcode_{topic}", writer.option("path", f"{folder}/{topic}")
        )


def read_transcoded(
    spark: SparkSession,
    folder: str,
    file_format: str,
    log_type: LogType,
    *id_fields: str,
) -> DataFrame:
    """Read a topic's transcoded table. Any ``id_fields``, given as DDL like ``"offset bigint"``, come first."""
    field_types = record_topic(log_type).members
    schema = ", ".join(
        [
            *id_fields,
            *(f"`{field.name}` {field_types[field.name]}" for field in log_type.fields),
        ]
    )
    return (
        spark.read.format(file_format)
        .schema(schema)
        .load(f"{folder}/{log_type.delimited_topic}")
    )
