"""Queries that convert raw firewall and flow lines to typed records, per-minute totals and messages."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.jobs.flow_export import PseudonymStore, export_flows
from wireloom.jobs.records import quarantine_damaged, store_records
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC
from wireloom.operators import firewall, flows
from wireloom.operators.messages import record_topic
from wireloom.sources.tables import read_table
from wireloom.workspace import new_scratch_path


def _read_firewall_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "firewall_log").select("message_id", "line")


def traffic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the traffic lines as typed records, each attributed to a local host."""
    return store_records(
        _read_firewall_lines(spark, data_dir),
        TRAFFIC,
        new_scratch_path(spark, "traffic_records"),
    )


def threat_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the threat lines as typed records, each attributed to a local host."""
    return store_records(
        _read_firewall_lines(spark, data_dir),
        THREAT,
        new_scratch_path(spark, "threat_records"),
    )


def traffic_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connections and bytes per local host and minute from raw lines in batch mode."""
    return firewall.minute_totals(
        firewall.parse_records(_read_firewall_lines(spark, data_dir), TRAFFIC), TRAFFIC
    )


def threat_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count threats per local host and minute from raw lines in batch mode."""
    return firewall.minute_totals(
        firewall.parse_records(_read_firewall_lines(spark, data_dir), THREAT), THREAT
    )


def record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize traffic and threat records as keyed JSON messages for downstream consumers."""
    lines = _read_firewall_lines(spark, data_dir)
    messages = (
        record_topic(log_type).encode(
            firewall.parse_records(lines, log_type).withColumn(
                "topic", F.lit(log_type.record_topic)
            ),
            "message_id",
            "topic",
        )
        for log_type in LOG_TYPES
    )
    return reduce(DataFrame.unionByName, messages)


def syslog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed firewall lines and count all lines by arrival hour and validation result."""
    return quarantine_damaged(
        read_table(spark, data_dir, "firewall_log"),
        new_scratch_path(spark, "quarantine"),
    )


def plain_split_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines that a naive comma split parses incorrectly, to identify data that needs a backfill."""
    return firewall.find_naive_parse_mismatches(_read_firewall_lines(spark, data_dir))


def flow_file_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the traffic records as pseudonymised daily flow files and return the exported flows."""
    output_dir = new_scratch_path(spark, "flow_export")
    pseudonyms = PseudonymStore(spark, f"{output_dir}/pseudonyms")
    return export_flows(
        _read_firewall_lines(spark, data_dir),
        f"{output_dir}/flows",
        pseudonyms,
        f"{output_dir}/set_aside",
    )


def flow_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines from the compact flow files into typed flow records."""
    return flows.parse_flows(read_table(spark, data_dir, "flow_lines"))


def network_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate network-wide flow counts and bytes per minute."""
    return flows.network_minute_totals(flow_records(spark, data_dir))


def earliest_network_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network totals for the 20 earliest minutes, in order, to preview a new capture."""
    return flows.earliest_minutes(network_minute_totals(spark, data_dir))
