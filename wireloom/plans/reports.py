"""Reporting and detection queries over firewall traffic and threat records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.analytics import spread, threats, traffic
from wireloom.layouts import TRAFFIC
from wireloom.operators.firewall import parse_mixed_records, parse_records
from wireloom.sources.tables import read_table
from wireloom.streaming.lateness import ALLOWED_LATENESS


def _read_traffic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_records(read_table(spark, data_dir, "firewall_log"), TRAFFIC)


def _read_mixed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_mixed_records(read_table(spark, data_dir, "firewall_log"))


def host_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, peers and threats per host and day."""
    return traffic.host_daily_profile(_read_mixed_records(spark, data_dir))


def subnet_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily traffic totals at the host, subnet and site levels."""
    return traffic.subnet_rollup(_read_traffic_records(spark, data_dir))


def application_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and blocked connections by direction, application and protocol."""
    return traffic.application_mix(_read_traffic_records(spark, data_dir))


def hourly_top_talkers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hosts by bytes transferred in each hour."""
    return traffic.top_talkers(read_table(spark, data_dir, "traffic_changelog"))


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ingestion lag to validate the streaming jobs' allowed lateness."""
    return traffic.ingest_lag_profile(
        _read_mixed_records(spark, data_dir), ALLOWED_LATENESS
    )


def scan_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sources that probe many ports or hosts in a five-minute window without a response."""
    return threats.scans(_read_traffic_records(spark, data_dir))


def threat_signature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's threat signatures by the number of affected hosts."""
    return threats.signature_ranking(read_table(spark, data_dir, "threat_store"))


def threat_traffic_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the affected host's traffic in the ten minutes before and after each severe threat."""
    return threats.traffic_context(_read_mixed_records(spark, data_dir))


def threat_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the local hosts that a critical threat could have reached and their earliest exposure times."""
    return spread.threat_spread(_read_mixed_records(spark, data_dir))
