"""Commands for the batch jobs on logs and vector tables, and for the named queries."""

from __future__ import annotations

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from wireloom.cli import options
from wireloom.cli.options import Option, command, deliver, hours, seconds
from wireloom.functions.times import TimeRange
from wireloom.jobs import flow_export
from wireloom.jobs.changelogs import CurrentTotals, compact
from wireloom.jobs.records import quarantine_damaged, store_records
from wireloom.jobs.retention import EVENT_TIME_COLUMNS, ExpiringStore
from wireloom.jobs.session_files import write_daily_sessions
from wireloom.jobs.vector_store import VectorStore
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC
from wireloom.operators.changelog import collect_host_series, recent_series
from wireloom.operators.flows import (
    earliest_minutes,
    network_minute_totals,
    parse_flows,
)
from wireloom.operators.ldap_events import parse_events
from wireloom.operators.ldap_sessions import daily_sessions
from wireloom.operators.vectors import severity_counts
from wireloom.plans.catalog import named_queries
from wireloom.sources.files import read_lines, read_numbered_lines
from wireloom.sources.storage import write_new_table
from wireloom.sources.tables import read_table
from wireloom.streaming.landing import LandingZone

_TEXT_INPUT = Option(
    "--input", "text files, folders or globs", nargs="+", required=True
)
_TABLE_OUTPUT = Option("--output", "new Parquet table", required=True)


@command(
    options.LOG_TYPE,
    _TEXT_INPUT,
    _TABLE_OUTPUT,
    options.NETWORK,
    Option(
        "--plain-split", "split at every comma, even inside quotes", action="store_true"
    ),
    Option(
        "--by-day",
        "partition the table by the UTC day of its records",
        action="store_true",
    ),
    options.TIME_ZONE,
)
def records(spark: SparkSession, args: Namespace) -> None:
    """Parse firewall log files into a table of typed records."""
    lines = read_lines(spark, args.input)
    log_type = options.get_site_log_type(args)
    store_records(
        lines,
        log_type,
        args.output,
        args.network,
        quoted=not args.plain_split,
        by_day=args.by_day,
    )


@command(
    _TEXT_INPUT,
    Option("--output", "folder of the daily flow files", required=True),
    Option("--pseudonyms", "folder of the saved address dictionary", required=True),
    Option(
        "--set-aside",
        "new Parquet table for the records without a valid receive time",
        required=True,
    ),
    options.NETWORK,
)
def export_flows(spark: SparkSession, args: Namespace) -> None:
    """Export firewall logs as pseudonymised daily flow files, overwriting the days that they cover."""
    pseudonyms = flow_export.PseudonymStore(spark, args.pseudonyms, args.network)
    flow_export.export_flows(
        read_lines(spark, args.input), args.output, pseudonyms, args.set_aside
    )


@command(
    Option(
        "--input",
        "Parquet table of raw lines with message_id, arrived_at and line",
        required=True,
    ),
    Option("--quarantine", "new Parquet table for the damaged lines", required=True),
    options.NETWORK,
    options.REPORT,
)
def validate(spark: SparkSession, args: Namespace) -> None:
    """Quarantine malformed firewall lines, and report counts of all lines by hour and validation result."""
    deliver(
        quarantine_damaged(
            spark.read.parquet(args.input), args.quarantine, args.network
        ),
        args.output,
    )


@command(_TEXT_INPUT, options.HEADER, _TABLE_OUTPUT)
def flow_records(spark: SparkSession, args: Namespace) -> None:
    """Load headerless flow files into a typed table, recording each flow's source folder, file and line number."""
    lines = read_numbered_lines(spark, args.input, "folder")
    write_new_table(
        parse_flows(lines, options.get_flow_fields(spark, args)), args.output
    )


@command(
    _TEXT_INPUT,
    options.HEADER,
    Option("--output", "new Parquet table for the totals of all minutes"),
)
def network_totals(spark: SparkSession, args: Namespace) -> None:
    """Sum the flows and bytes of flow files by minute, and print the 20 earliest minutes."""
    totals = network_minute_totals(
        parse_flows(read_lines(spark, args.input), options.get_flow_fields(spark, args))
    )
    deliver(
        earliest_minutes(
            write_new_table(totals, args.output) if args.output else totals
        ),
        None,
    )


@command(options.LANDED, options.VECTORS, *options.RANGES)
def refresh_vectors(spark: SparkSession, args: Namespace) -> None:
    """Write the traffic, threat and severity vectors for the time range preceding the run time."""
    landing_zone = LandingZone(spark, args.landed)
    tables = (
        landing_zone.changelog(TRAFFIC),
        landing_zone.changelog(THREAT),
        landing_zone.threats(),
    )
    VectorStore(spark, args.vectors).refresh(*tables, options.get_ranges(args))


@command(
    options.VECTORS,
    Option("--address", "host to look up", required=True),
    Option("--start", "ISO start of the one range wanted", type=datetime.fromisoformat),
    options.REPORT,
)
def look_up_severity(spark: SparkSession, args: Namespace) -> None:
    """Fetch one host's stored severity vectors."""
    vectors = VectorStore(spark, args.vectors).look_up_severity(
        args.address, args.start
    )
    deliver(severity_counts(vectors).orderBy("range_start"), args.output)


@command(
    options.LANDED,
    options.RUN_TIME,
    options.TIME_ZONE,
    Option("--last", "seconds to look back", type=seconds, default="600"),
    options.REPORT,
)
def recent_activity(spark: SparkSession, args: Namespace) -> None:
    """List each host's connection counts over the lookback period, in chronological order."""
    period = TimeRange.before(options.get_run_time(args), args.last)
    deliver(
        collect_host_series(
            recent_series(LandingZone(spark, args.landed).changelog(TRAFFIC), period)
        ),
        args.output,
    )


@command(options.LANDED, _TABLE_OUTPUT)
def compact_changelogs(spark: SparkSession, args: Namespace) -> None:
    """Compact both landing zone changelogs to one row per host and minute."""
    compact(
        {
            log_type: LandingZone(spark, args.landed).changelog(log_type)
            for log_type in LOG_TYPES
        },
        args.output,
    )


@command(
    options.LOG_TYPE,
    Option(
        "--delivery",
        "Parquet table of changelog rows with stored_at and window_start",
        required=True,
    ),
    Option("--totals", "folder of the table of current totals", required=True),
)
def merge_totals(spark: SparkSession, args: Namespace) -> None:
    """Merge a changelog batch into the current totals, and list the superseded folders."""
    totals = CurrentTotals(spark, args.totals, options.get_log_type(args))
    totals.merge(spark.read.parquet(args.delivery))
    for path in totals.table.superseded_paths():
        print(path)


@command(
    Option("--store", "folder of the expiring tables and their archive", required=True),
    Option("--add", "folder with more rows for the three tables, to be stored first"),
    Option("--retention", "hours for which rows are kept", type=hours, default="24"),
    options.RUN_TIME,
    options.TIME_ZONE,
)
def expire(spark: SparkSession, args: Namespace) -> None:
    """Replace expired changelog and threat rows with hourly rollups, and list the superseded folders."""
    store = ExpiringStore(spark, args.store)
    for name in EVENT_TIME_COLUMNS if args.add else ():
        store.add(name, read_table(spark, args.add, name))
    store.expire(options.get_run_time(args), args.retention)
    for path in store.superseded_paths():
        print(path)


@command(
    Option(
        "--logs", "one folder of rotated files per server", nargs="+", required=True
    ),
    Option("--output", "folder for the daily CSV files", required=True),
    *options.DIRECTORY,
)
def ldap_sessions(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct LDAP sessions from rotated logs and write them as daily CSV files."""
    events = parse_events(
        read_numbered_lines(spark, args.logs, "log_dir"),
        options.get_directory_log(args),
    )
    write_daily_sessions(daily_sessions(events), args.output)


@command(
    Option("name", "one of: %(choices)s", choices=named_queries(), metavar="NAME"),
    Option("--tables", "folder of the site's Parquet tables", required=True),
    options.REPORT,
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the site's tables."""
    deliver(named_queries()[args.name](spark, args.tables), args.output)


COMMANDS = (
    records,
    export_flows,
    validate,
    flow_records,
    network_totals,
    refresh_vectors,
    look_up_severity,
    recent_activity,
    compact_changelogs,
    merge_totals,
    expire,
    ldap_sessions,
    query,
)
