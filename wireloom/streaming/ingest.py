"""Streaming ingestion of raw firewall lines into typed records and a changelog of per-host minute totals."""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.addresses import LOCAL_NETWORK
from wireloom.functions.measures import total
from wireloom.functions.text import strip
from wireloom.layouts import LogType
from wireloom.operators.firewall import parse_records
from wireloom.operators.messages import minute_topic, record_topic
from wireloom.sources.outputs import (
    FileOutput,
    Output,
    get_latest_versions,
    read_batches,
)
from wireloom.sources.streams import MESSAGE_SCHEMA
from wireloom.streaming.lateness import (
    ALLOWED_LATENESS,
    watermark_time_to_epoch,
    with_watermark_column,
)
from wireloom.streaming.runner import StreamingQueryGroup

FUTURE_RECORDS_COLUMN = "ahead_records"


def with_clock_skew_guard(log_type: LogType) -> LogType:
    """Return a copy of the log type that guards against records whose event time is later than their arrival time.

    These records count toward their event-time minute and ``FUTURE_RECORDS_COLUMN``, but do not advance the
    watermark. This prevents one fast clock from making every other host's records late.
    """
    return replace(log_type, measures=(*log_type.measures, FUTURE_RECORDS_COLUMN))


def live_minute_totals(
    records: DataFrame, log_type: LogType, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Compute running totals per host and minute, for output in update mode.

    A window is finalized and evicted from state once an earlier batch has seen a record ``lateness`` past its end.
    """
    timestamped_df = records.dropna(subset=log_type.timestamp_column)
    is_trusted = None
    if FUTURE_RECORDS_COLUMN in log_type.measures:
        is_trusted = F.col(log_type.timestamp_column) <= F.col("arrived_at")
        timestamped_df = timestamped_df.withColumn(
            FUTURE_RECORDS_COLUMN, (~is_trusted).cast("bigint")
        )
    return (
        with_watermark_column(
            timestamped_df, log_type.timestamp_column, "clock", lateness, is_trusted
        )
        .groupBy(F.window("clock", "1 minute"), "local_address")
        .agg(*(total(measure).alias(measure) for measure in log_type.measures))
        .withColumn("window_unix_ts", watermark_time_to_epoch("window.start"))
        .withColumn("window", F.timestamp_seconds("window_unix_ts"))
    )


def start_ingest(
    query_group: StreamingQueryGroup,
    lines: DataFrame,
    log_type: LogType,
    output: Output,
    network: str = LOCAL_NETWORK,
    lateness: timedelta = ALLOWED_LATENESS,
) -> None:
    """Publish every record, even if late or missing a timestamp, and every update to the per-host minute totals.

    The two outputs are separate queries, so each resumes independently and one log type never blocks another.
    """
    records = parse_records(lines, log_type, network)
    records_topic = record_topic(log_type)
    totals_topic = minute_topic(log_type)
    totals = live_minute_totals(records, log_type, lateness)
    query_group.start(
        totals_topic.name, output.update(totals_topic.encode(totals), totals_topic.name)
    )
    query_group.start(
        records_topic.name,
        output.append(records_topic.encode(records), records_topic.name),
    )


def read_published_totals(
    spark: SparkSession, output: FileOutput, log_type: LogType
) -> DataFrame:
    """Read the latest totals per host and minute from a published changelog, with a count of their ``versions``."""
    topic = minute_topic(log_type)
    changelog = topic.decode(
        read_batches(spark, output.path(topic.name), MESSAGE_SCHEMA)
    )
    return get_latest_versions(
        changelog.drop("window"), ["local_address", "window_unix_ts"]
    ).select(
        "local_address",
        F.timestamp_seconds("window_unix_ts").alias("window_start"),
        "window_unix_ts",
        *log_type.measures,
        "versions",
    )


def parse_deduplicated_records(
    lines: DataFrame, log_type: LogType, network: str = LOCAL_NETWORK
) -> DataFrame:
    """Parse and deduplicate lines, no matter how late a duplicate arrives. Write the result in update mode.

    Unlike ``dropDuplicates``, an aggregation merges duplicates before the shuffle, so a device that keeps repeating
    one line cannot overload a task. A line is new if it was first and last seen in the same batch.
    State grows with the number of distinct lines, since a duplicate may arrive at any time.
    """
    digest = F.unhex(F.sha2(strip(F.col("line")), 256))
    records = parse_records(
        lines.select(digest.alias("line_digest"), "line"), log_type, network
    )
    return (
        records.withColumn("batch_time", F.current_timestamp())
        .groupBy(*records.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select(*records.columns)
    )
