"""Named queries over LDAP server logs: events, sessions and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.analytics.directory import login_failures, peak_concurrency, unit_usage
from wireloom.analytics.threats import account_attribution
from wireloom.jobs.session_files import write_daily_sessions
from wireloom.layouts import THREAT
from wireloom.operators.firewall import parse_records
from wireloom.operators.ldap_events import parse_events, parse_logins
from wireloom.operators.ldap_sessions import (
    sessionise,
    filter_closed_sessions,
    daily_sessions,
    login_attempts,
    find_unmatched_events,
)
from wireloom.plans import site
from wireloom.sources.tables import read_table, stream_table
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.streaming.sessions import SessionStream
from wireloom.workspace import checkpointed, new_scratch_path


def ldap_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse connection open, identity and close events from the LDAP server logs."""
    return parse_events(read_table(spark, data_dir, "ldap_log"), site.DIRECTORY_LOG)


def ldap_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the closed sessions, write them as daily CSV files and return them."""
    sessions = checkpointed(daily_sessions(ldap_events(spark, data_dir)))
    write_daily_sessions(sessions, new_scratch_path(spark, "daily_sessions"))
    return sessions


def stream_ldap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise the log stream, emitting each session when the file containing its close event arrives."""
    session_stream = SessionStream(
        spark, new_scratch_path(spark, "session_stream"), site.DIRECTORY_LOG
    )
    with StreamingQueryGroup(
        spark, f"{session_stream.folder}/checkpoints"
    ) as query_group:
        session_stream.start(query_group, stream_table(spark, data_dir, "ldap_log"))
    return session_stream.closed_sessions()


def ldap_unmatched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events that match no closed session, which indicate missing log lines or leaked connections."""
    return find_unmatched_events(ldap_events(spark, data_dir))


def ldap_unit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise sessions, accounts, clients and durations per day and organisational unit."""
    return unit_usage(daily_sessions(ldap_events(spark, data_dir)))


def ldap_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent connections per server and hour."""
    return peak_concurrency(
        filter_closed_sessions(sessionise(ldap_events(spark, data_dir)))
    )


def ldap_login_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count login attempts and failures per client and day to detect password guessing."""
    logins = parse_logins(read_table(spark, data_dir, "ldap_log"), site.DIRECTORY_LOG)
    return login_failures(login_attempts(ldap_events(spark, data_dir), logins))


def threat_account_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each threat to the LDAP account last seen on its host at the time of the threat."""
    threats = parse_records(read_table(spark, data_dir, "firewall_log"), THREAT)
    return account_attribution(
        threats, filter_closed_sessions(sessionise(ldap_events(spark, data_dir)))
    )
