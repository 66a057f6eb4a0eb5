"""Helpers for declaring CLI commands, and their shared options."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wireloom.functions.addresses import ENTITY_MARKER, LOCAL_NETWORK
from wireloom.functions.times import time_zone
from wireloom.layouts import FLOW_FIELDS, LOG_TYPES, Field, LogType
from wireloom.operators.ldap_events import DirectoryLog
from wireloom.operators.vectors import Ranges, Schedule
from wireloom.sources.files import read_flow_header

Job = Callable[[SparkSession, Namespace], None]

_ROWS_SHOWN = 50


class Option:
    """A command-line flag and its ``argparse`` settings."""

    def __init__(self, flag: str, description: str, **settings: Any) -> None:
        self.flag = flag
        self.settings = {
            "help": description
            + (" (default: %(default)s)" if "default" in settings else ""),
            **settings,
        }


@dataclass(frozen=True)
class Command:
    """A job exposed as a CLI subcommand."""

    name: str
    summary: str
    options: tuple[Option, ...]
    run: Job


def command(*options: Option) -> Callable[[Job], Command]:
    """Return a decorator that turns a function into a command named after it, with its docstring as help text."""
    return lambda func: Command(
        func.__name__.replace("_", "-"), func.__doc__, options, func
    )


def seconds(text: str) -> timedelta:
    return timedelta(seconds=int(text))


def hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


LOG_TYPE = Option(
    "--type",
    "kind of firewall line",
    required=True,
    choices=[log_type.name for log_type in LOG_TYPES],
)
NETWORK = Option(
    "--network", "pattern that local addresses wholly match", default=LOCAL_NETWORK
)
MARKER = Option(
    "--marker",
    "text that marks local hosts among a flow's endpoints",
    default=ENTITY_MARKER,
)
HEADER = Option(
    "--header",
    "file whose first line names the flow files' columns, if not the usual 15",
)
LANDED = Option("--landed", "folder of the landed tables", required=True)
VECTORS = Option("--vectors", "folder of the vector tables", required=True)
REPORT = Option(
    "--output",
    "new Parquet table for the whole result; without it the first rows are printed",
)
TIME_ZONE = Option(
    "--time-zone",
    "the site's zone, like +08:00 or Asia/Taipei",
    type=time_zone,
    default="UTC",
)
RUN_TIME = Option(
    "--run-time",
    "ISO time, the site's unless it has an offset; else now",
    type=datetime.fromisoformat,
)
SCHEDULE = (
    Option("--span", "hours that a range lasts", type=hours, default="6"),
    Option("--hop", "hours between the starts of ranges", type=hours, default="3"),
    Option(
        "--offset",
        "hours after the site's midnight at which a day's first range starts",
        type=hours,
        default="0",
    ),
    TIME_ZONE,
)
BACKFILL = Option(
    "--backfill", "make every scheduled range of the whole history", action="store_true"
)
RANGES = (RUN_TIME, BACKFILL, *SCHEDULE)
DIRECTORY = (
    Option("--server", "start of the directory server's host name", required=True),
    Option("--year", "year in which the logs begin", type=int, required=True),
    Option(
        "--rollover-month",
        "months up to this one lie in the next year",
        type=int,
        default=0,
    ),
)


def get_log_type(args: Namespace) -> LogType:
    return next(log_type for log_type in LOG_TYPES if log_type.name == args.type)


def get_site_log_type(args: Namespace) -> LogType:
    return get_log_type(args).logged_in(args.time_zone)


def get_flow_fields(spark: SparkSession, args: Namespace) -> tuple[Field, ...]:
    return read_flow_header(spark, args.header) if args.header else FLOW_FIELDS


def get_run_time(args: Namespace) -> datetime:
    run_time = args.run_time or datetime.now(UTC)
    return run_time if run_time.tzinfo else run_time.replace(tzinfo=args.time_zone)


def get_schedule(args: Namespace) -> Schedule:
    return Schedule(args.span, args.hop, args.offset).in_zone(args.time_zone)


def get_ranges(args: Namespace) -> Ranges:
    return (
        get_schedule(args)
        if args.backfill
        else get_schedule(args).range_of_run(get_run_time(args))
    )


def get_directory_log(args: Namespace) -> DirectoryLog:
    return DirectoryLog(args.server, args.year, args.rollover_month)


def deliver(df: DataFrame, path: str | None) -> None:
    """Write a DataFrame to a new Parquet table, or show its first rows if no path is given."""
    if path:
        df.write.parquet(path)
    else:
        df.show(_ROWS_SHOWN, truncate=False)
