"""Commands for the streaming jobs."""

from __future__ import annotations

import time
from argparse import Namespace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.cli import options
from wireloom.cli.options import Option, command, seconds
from wireloom.jobs.vector_store import VectorStore
from wireloom.layouts import THREAT, TRAFFIC
from wireloom.operators.firewall import parse_records
from wireloom.operators.flows import parse_flows
from wireloom.operators.messages import record_topic, vector_topic
from wireloom.sources import streams
from wireloom.sources.files import read_lines
from wireloom.sources.outputs import (
    ConsoleOutput,
    FileOutput,
    Output,
    TopicOutput,
    get_latest_versions,
    read_batches,
)
from wireloom.sources.storage import list_files, get_or_create_setting
from wireloom.streaming import counts, landing
from wireloom.streaming.chain import run_pipeline
from wireloom.streaming.ingest import (
    parse_deduplicated_records,
    with_clock_skew_guard,
    start_ingest,
)
from wireloom.streaming.matching import ShardCounts, threat_session_matches
from wireloom.streaming.runner import StreamingQueryGroup, drain_updates
from wireloom.streaming.scoring import VectorScorer
from wireloom.streaming.sessions import SessionStream
from wireloom.streaming.vectors import SeveritySnapshots, start_vector_feed

_KAFKA, _SOCKET = "kafka://", "socket://"

_LINE_SOURCE = Option(
    "--source",
    "kafka://SERVERS/TOPIC, socket://HOST:PORT or a folder of text files",
    required=True,
)
_TOPIC_SOURCE = Option(
    "--source", "kafka://SERVERS, or the folder that a job publishes to", required=True
)
_OUTPUT = Option("--output", "kafka://SERVERS, console or a folder", required=True)
_OUTPUT_FOLDER = Option("--output", "folder to write to", required=True)
_HOSTS = Option("--hosts", "text file with one listed host per line", required=True)
_LATENESS = Option(
    "--lateness", "seconds by which a record may be late", type=seconds, default="600"
)
_OPTIONAL_LATENESS = Option(
    "--lateness",
    "seconds after which a window is closed; never if left out",
    type=seconds,
)
_SHARDS = (
    Option(
        "--traffic-shards",
        "tasks for a session's traffic; fixed at first start",
        type=int,
        default=ShardCounts.traffic,
    ),
    Option(
        "--threat-shards",
        "tasks for a session's threats; fixed at first start",
        type=int,
        default=ShardCounts.threat,
    ),
)
_ROTATED_LOGS = Option(
    "--logs", "glob of the rotated files, one folder per server", required=True
)
_PERIODS = Option(
    "--periods", "new Parquet table for all periods; without it the first are printed"
)
_WINDOWS = Option(
    "--windows",
    "keep totals per second in the --output folder, and write all windows to this new table",
)
_CHANGES_ONLY = Option(
    "--changes-only",
    "publish only the windows that change, as with --lateness",
    action="store_true",
)
_START_AT = Option(
    "--start-at",
    "message at which a first start begins",
    choices=["oldest", "newest"],
    default="oldest",
)
_GUARD_CLOCKS = Option(
    "--guard-clocks",
    "let no record that is ahead of its arrival close a minute",
    action="store_true",
)
_RUN_OPTIONS = (
    Option("--checkpoints", "shared folder from which the job resumes", required=True),
    Option(
        "--every",
        "seconds between batches; without it the job drains what is there and stops",
        type=seconds,
    ),
)


def open_lines(
    spark: SparkSession, source: str, newest_marker: str | None = None
) -> DataFrame:
    """Return a streaming DataFrame of raw lines for a ``--source`` value.

    With ``newest_marker``, the first run skips existing data. Directory sources persist the start position in that file.
    """
    if source.startswith(_KAFKA):
        servers, topic = source.removeprefix(_KAFKA).split("/", 1)
        return streams.stream_topic_lines(
            spark, servers, topic, "latest" if newest_marker else "earliest"
        )
    if source.startswith(_SOCKET):
        host, port = source.removeprefix(_SOCKET).rsplit(":", 1)
        return streams.stream_socket_lines(spark, host, int(port))
    if newest_marker:
        latest_mtime = max(
            (file.modified for file in list_files(spark, f"{source}/*")), default=None
        )
        return streams.stream_file_lines(
            spark,
            source,
            after=get_or_create_setting(spark, newest_marker, latest_mtime),
        )
    return streams.stream_file_lines(spark, source)


def open_topics(spark: SparkSession, source: str) -> landing.Subscribe:
    """Return a function that subscribes to topics in the given ``--source``."""
    if source.startswith(_KAFKA):
        return partial(streams.topic_messages, spark, source.removeprefix(_KAFKA))
    return partial(streams.folder_messages, spark, source)


def open_output(target: str) -> Output:
    """Return the Kafka, console or file sink for an ``--output`` value."""
    if target.startswith(_KAFKA):
        return TopicOutput(target.removeprefix(_KAFKA))
    return ConsoleOutput() if target == "console" else FileOutput(target)


def _create_stream_run(spark: SparkSession, args: Namespace) -> StreamingQueryGroup:
    return StreamingQueryGroup(spark, args.checkpoints, args.every)


def _publish_updates(df: DataFrame, name: str, args: Namespace) -> None:
    with _create_stream_run(df.sparkSession, args) as queries:
        queries.start(name, open_output(args.output).update(df, name))


def _publish_rows(df: DataFrame, name: str, args: Namespace) -> None:
    with _create_stream_run(df.sparkSession, args) as queries:
        queries.start(name, open_output(args.output).append(df, name))


def _read_flow_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return parse_flows(
        open_lines(spark, args.source), options.get_flow_fields(spark, args)
    )


@command(
    options.LOG_TYPE,
    _LINE_SOURCE,
    _OUTPUT,
    options.NETWORK,
    options.TIME_ZONE,
    _LATENESS,
    _GUARD_CLOCKS,
    _START_AT,
    *_RUN_OPTIONS,
)
def ingest(spark: SparkSession, args: Namespace) -> None:
    """Publish firewall lines as records and as a changelog of per-host minute totals."""
    marker_path = (
        f"{args.checkpoints}/{args.type}.start" if args.start_at == "newest" else None
    )
    lines = open_lines(spark, args.source, marker_path)
    output = open_output(args.output)
    log_type = options.get_site_log_type(args)
    if args.guard_clocks:
        log_type = with_clock_skew_guard(log_type)
    with _create_stream_run(spark, args) as queries:
        start_ingest(queries, lines, log_type, output, args.network, args.lateness)


@command(
    options.LOG_TYPE,
    _LINE_SOURCE,
    _OUTPUT,
    options.NETWORK,
    options.TIME_ZONE,
    *_RUN_OPTIONS,
)
def follow_records(spark: SparkSession, args: Namespace) -> None:
    """Parse a stream of firewall lines and append the typed records to a table."""
    records = parse_records(
        open_lines(spark, args.source), options.get_site_log_type(args), args.network
    )
    _publish_rows(records, f"{args.type}_records", args)


@command(
    options.LOG_TYPE,
    _LINE_SOURCE,
    _OUTPUT,
    options.NETWORK,
    options.TIME_ZONE,
    *_RUN_OPTIONS,
)
def distinct_records(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate firewall lines and publish the parsed records."""
    records = parse_deduplicated_records(
        open_lines(spark, args.source), options.get_site_log_type(args), args.network
    )
    _publish_updates(records, f"distinct_{args.type}_records", args)


@command(_LINE_SOURCE, _OUTPUT, options.NETWORK, _LATENESS, *_SHARDS, *_RUN_OPTIONS)
def match_sessions(spark: SparkSession, args: Namespace) -> None:
    """Join each threat to the traffic record that closes its firewall session."""
    lines = open_lines(spark, args.source)
    if "message_id" not in lines.columns:
        lines = lines.withColumn("message_id", F.xxhash64("arrived_at", "line"))
    shard_counts = get_or_create_setting(
        spark,
        f"{args.checkpoints}/threat_sessions.shards",
        [args.traffic_shards, args.threat_shards],
    )
    matches = threat_session_matches(
        lines,
        network=args.network,
        lateness=args.lateness,
        shards=ShardCounts(*shard_counts),
    )
    _publish_rows(matches, "threat_sessions", args)


@command(_TOPIC_SOURCE, _OUTPUT_FOLDER, *_RUN_OPTIONS)
def land(spark: SparkSession, args: Namespace) -> None:
    """Write minute changelogs and threat records to landing tables, and quarantine malformed messages."""
    with _create_stream_run(spark, args) as queries:
        landing.LandingZone(spark, args.output).start(
            queries, open_topics(spark, args.source)
        )


@command(
    _TOPIC_SOURCE,
    _OUTPUT_FOLDER,
    Option("--format", "file format; Avro if left out and available, else Parquet"),
    *_RUN_OPTIONS,
)
def transcode(spark: SparkSession, args: Namespace) -> None:
    """Convert the delimited traffic and threat topics to a typed binary format."""
    file_format = args.format or landing.resolve_binary_format(spark)
    with _create_stream_run(spark, args) as queries:
        landing.start_transcoding(
            queries, open_topics(spark, args.source), args.output, file_format
        )


@command(_LINE_SOURCE, _OUTPUT_FOLDER, options.NETWORK, _START_AT, *options.RANGES)
def chain(spark: SparkSession, args: Namespace) -> None:
    """Process available firewall lines through topics and landing tables into the three vector tables."""
    lines = open_lines(
        spark,
        args.source,
        f"{args.output}/checkpoints/start" if args.start_at == "newest" else None,
    )
    run_pipeline(
        lines, args.output, options.get_ranges(args), args.network, args.time_zone
    )


@command(options.VECTORS, _OUTPUT, *_RUN_OPTIONS)
def feed(spark: SparkSession, args: Namespace) -> None:
    """Publish newly stored traffic vectors as JSON messages."""
    with _create_stream_run(spark, args) as queries:
        start_vector_feed(
            queries, VectorStore(spark, args.vectors), open_output(args.output)
        )


@command(_TOPIC_SOURCE, _OUTPUT_FOLDER, *_RUN_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Compute an anomaly score for each vector in the feed."""
    with _create_stream_run(spark, args) as queries:
        VectorScorer(spark, args.output).start(
            queries, open_topics(spark, args.source)(vector_topic(TRAFFIC).name)
        )


@command(_TOPIC_SOURCE, _OUTPUT_FOLDER, *options.SCHEDULE, *_RUN_OPTIONS)
def severity_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Update the severity counts for all scheduled ranges as threat records are published."""
    topic = record_topic(THREAT)
    threats = topic.decode(open_topics(spark, args.source)(topic.name))
    with _create_stream_run(spark, args) as queries:
        snapshots = SeveritySnapshots(spark, args.output, options.get_schedule(args))
        snapshots.start(
            queries, threats.withColumn("receive_time", F.col(topic.time_member))
        )


@command(
    _LINE_SOURCE,
    _OUTPUT,
    options.NETWORK,
    options.TIME_ZONE,
    _OPTIONAL_LATENESS,
    _CHANGES_ONLY,
    *_RUN_OPTIONS,
)
def sliding_counts(spark: SparkSession, args: Namespace) -> None:
    """Count traffic records per host in 10-minute windows sliding every 5 minutes. By default, each batch emits all windows."""
    records = parse_records(
        open_lines(spark, args.source), TRAFFIC.logged_in(args.time_zone), args.network
    )
    writer = open_output(args.output).update(
        counts.sliding_counts(records, lateness=args.lateness), "sliding_counts"
    )
    use_complete_mode = args.lateness is None and not args.changes_only
    with _create_stream_run(spark, args) as queries:
        queries.start(
            "sliding_counts",
            writer.outputMode("complete") if use_complete_mode else writer,
        )


@command(
    _LINE_SOURCE,
    _OUTPUT,
    _HOSTS,
    Option(
        "--time",
        "time to count by",
        choices=["receive_time", "arrived_at"],
        default="receive_time",
    ),
    options.HEADER,
    _OPTIONAL_LATENESS,
    _WINDOWS,
    *_RUN_OPTIONS,
)
def trailing_counts(spark: SparkSession, args: Namespace) -> None:
    """Count flows and received bytes per listed host in 10-second windows sliding every second."""
    hosts = read_lines(spark, args.hosts).toDF("host")
    arrivals = counts.listed_host_arrivals(
        _read_flow_stream(spark, args), hosts, args.time
    )
    if not args.windows:
        _publish_updates(
            counts.trailing_counts(arrivals, lateness=args.lateness),
            "trailing_counts",
            args,
        )
        return
    totals = counts.aggregate_by_second(arrivals)
    _publish_updates(totals, "second_totals", args)
    stored_totals = read_batches(
        spark, FileOutput(args.output).path("second_totals"), totals.schema
    )
    options.deliver(
        counts.trailing_counts(get_latest_versions(stored_totals, ["host", "second"])),
        args.windows,
    )


@command(_LINE_SOURCE, _OUTPUT, _HOSTS, options.HEADER, *_RUN_OPTIONS)
def running_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain a cumulative flow count per listed host."""
    hosts = read_lines(spark, args.hosts).toDF("host")
    _publish_updates(
        counts.running_counts(_read_flow_stream(spark, args), hosts),
        "running_counts",
        args,
    )


@command(_LINE_SOURCE, _OUTPUT_FOLDER, options.MARKER, options.HEADER, _PERIODS)
def activity_periods(spark: SparkSession, args: Namespace) -> None:
    """Ingest new flows and report each local host's activity periods to date."""
    bursts = counts.activity_bursts(_read_flow_stream(spark, args), marker=args.marker)
    output = FileOutput(args.output)
    latest_bursts = get_latest_versions(
        drain_updates(bursts, output, "activity_bursts"), ["entity", "tick"]
    )
    options.deliver(counts.activity_periods(latest_bursts), args.periods)


@command(_ROTATED_LOGS, _OUTPUT_FOLDER, *options.DIRECTORY, *_RUN_OPTIONS)
def follow_ldap(spark: SparkSession, args: Namespace) -> None:
    """Emit LDAP sessions as rotated log files arrive."""
    session_stream = SessionStream(spark, args.output, options.get_directory_log(args))
    while True:
        session_stream.take_new_files(args.logs, f"{args.checkpoints}/ldap_files")
        if args.every is None:
            return
        time.sleep(args.every.total_seconds())


COMMANDS = (
    ingest,
    land,
    chain,
    feed,
    score,
    severity_snapshots,
    transcode,
    follow_records,
    distinct_records,
    match_sessions,
    sliding_counts,
    trailing_counts,
    running_counts,
    activity_periods,
    follow_ldap,
)
