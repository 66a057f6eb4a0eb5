"""Streaming queries that process all available input and read their results back from the sink."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC, LogType
from wireloom.operators.firewall import minute_totals, parse_records
from wireloom.operators.flows import parse_flows
from wireloom.plans import site
from wireloom.sources.outputs import FileOutput, get_latest_versions
from wireloom.sources.tables import read_table, stream_table
from wireloom.streaming import counts, landing
from wireloom.streaming.ingest import (
    parse_deduplicated_records,
    with_clock_skew_guard,
    read_published_totals,
    start_ingest,
)
from wireloom.streaming.matching import threat_session_matches
from wireloom.streaming.replay import Replay
from wireloom.streaming.runner import StreamingQueryGroup, drain_updates
from wireloom.workspace import new_scratch_path

_union_by_name = partial(
    reduce, partial(DataFrame.unionByName, allowMissingColumns=True)
)


def _run_update_stream(stream: DataFrame, name: str) -> DataFrame:
    return drain_updates(
        stream, FileOutput(new_scratch_path(stream.sparkSession, name)), name
    )


def _compute_final_totals(stream: DataFrame, name: str, *key_cols: str) -> DataFrame:
    return get_latest_versions(_run_update_stream(stream, name), key_cols).select(
        *stream.columns
    )


def _run_live_ingest(
    spark: SparkSession, data_dir: str, log_type: LogType
) -> DataFrame:
    output = FileOutput(new_scratch_path(spark, f"{log_type.name}_ingest"))
    with StreamingQueryGroup(spark, output.path("checkpoints")) as query_group:
        start_ingest(
            query_group, stream_table(spark, data_dir, "firewall_log"), log_type, output
        )
    return read_published_totals(spark, output, log_type).drop("versions")


def traffic_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming traffic ingestion and return the latest published totals per host and minute."""
    return _run_live_ingest(spark, data_dir, TRAFFIC)


def threat_live_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming threat ingestion and return the latest published count per host and minute."""
    return _run_live_ingest(spark, data_dir, THREAT)


def _run_replayed_ingest(lines: DataFrame, log_type: LogType) -> DataFrame:
    spark = lines.sparkSession
    replay = Replay(lines, "arrived_at", site.DELIVERY_PERIOD)
    output = FileOutput(new_scratch_path(spark, "replayed_ingest"))
    for _ in replay.deliveries():
        with StreamingQueryGroup(spark, output.path("checkpoints")) as query_group:
            start_ingest(query_group, replay.stream(), log_type, output)
    return read_published_totals(spark, output, log_type).drop("window_unix_ts")


def stream_late_minute_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay traffic ingestion, restarting for each 12-hour batch of arrivals so the watermark drops late records."""
    return _run_replayed_ingest(read_table(spark, data_dir, "firewall_log"), TRAFFIC)


def stream_clock_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay traffic ingestion with a clock skew guard so a fast firewall clock cannot make other records late."""
    return _run_replayed_ingest(
        read_table(spark, data_dir, "fleet_log"), with_clock_skew_guard(TRAFFIC)
    ).drop("versions")


def stream_resend_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retransmitted log lines and aggregate traffic per host and minute."""
    records = parse_deduplicated_records(
        stream_table(spark, data_dir, "firewall_log"), TRAFFIC
    )
    return minute_totals(_run_update_stream(records, "distinct_records"), TRAFFIC).drop(
        "window_unix_ts"
    )


def stream_threat_session_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each threat to the traffic record that closes its firewall session."""
    matches = threat_session_matches(stream_table(spark, data_dir, "firewall_log"))
    output = FileOutput(new_scratch_path(spark, "session_match"))
    with StreamingQueryGroup(spark, output.path("checkpoints")) as query_group:
        query_group.start("pairs", output.append(matches, "pairs"))
    return spark.read.schema(matches.schema).parquet(output.path("pairs"))


def message_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the JSON topics into landing tables and return all messages, including quarantined ones."""
    zone = landing.LandingZone(spark, new_scratch_path(spark, "landing"))
    with StreamingQueryGroup(spark, f"{zone.folder}/checkpoints") as query_group:
        zone.start(
            query_group,
            landing.make_topic_subscriber(
                stream_table(spark, data_dir, "topic_messages")
            ),
        )
    landed = [
        zone.table(topic, "message_id bigint", "topic string").withColumns(
            {"landed": F.lit(True), "event_time": F.col(topic.time_member)}
        )
        for topic in landing.LANDED_TOPICS
    ]
    quarantined = zone.quarantine("message_id bigint").withColumn(
        "landed", F.lit(False)
    )
    return _union_by_name([*landed, quarantined]).select(
        "message_id",
        "topic",
        "landed",
        "event_time",
        "local_address",
        *TRAFFIC.measures,
        "threat_id",
        "severity",
    )


def delimited_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcode both delimited topics to a typed binary format and return the written records."""
    output_dir = new_scratch_path(spark, "transcoded")
    file_format = landing.resolve_binary_format(spark)
    subscriber = landing.make_topic_subscriber(
        stream_table(spark, data_dir, "topic_messages")
    )
    with StreamingQueryGroup(spark, f"{output_dir}/checkpoints") as query_group:
        landing.start_transcoding(query_group, subscriber, output_dir, file_format)
    return _union_by_name(
        landing.read_transcoded(
            spark,
            output_dir,
            file_format,
            log_type,
            "message_id bigint",
            "topic string",
        )
        for log_type in LOG_TYPES
    )


def sliding_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count traffic records per host in ten-minute windows that slide every five minutes."""
    records = parse_records(stream_table(spark, data_dir, "firewall_log"), TRAFFIC)
    return _compute_final_totals(
        counts.sliding_counts(records),
        "sliding_counts",
        "local_address",
        "window_start",
    )


def trailing_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flows and received bytes per watched host in trailing ten-second windows that slide every second."""
    flows = parse_flows(stream_table(spark, data_dir, "flow_lines"))
    arrivals = counts.listed_host_arrivals(
        flows, read_table(spark, data_dir, "watched_hosts")
    )
    return counts.trailing_counts(
        _compute_final_totals(
            counts.aggregate_by_second(arrivals), "second_totals", "host", "second"
        )
    )


def running_host_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative flow count per watched host."""
    flows = stream_table(spark, data_dir, "site_flows")
    hosts = read_table(spark, data_dir, "watched_hosts")
    return _compute_final_totals(
        counts.running_counts(flows, hosts), "running_counts", "host"
    )


def stream_activity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each local host's flows, splitting on inactivity gaps longer than five minutes."""
    bursts = counts.activity_bursts(stream_table(spark, data_dir, "site_flows"))
    return counts.activity_periods(
        _compute_final_totals(bursts, "activity_bursts", "entity", "tick")
    )
