"""Stream-stream join of each threat with the traffic record that later closes the same firewall session."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import LOCAL_NETWORK
from wireloom.functions.times import period_number, seconds_between
from wireloom.layouts import (
    DEVICE_SERIAL,
    RECEIVE_TIME,
    SESSION_NUMBER,
    THREAT,
    TRAFFIC,
    LogType,
)
from wireloom.operators.firewall import parse_records
from wireloom.operators.joins import explode_salts, assign_salt
from wireloom.streaming.lateness import ALLOWED_LATENESS, with_watermark_column

_SESSION_KEYS = ["device_serial", "session_number", "source_address"]


@dataclass(frozen=True)
class ShardCounts:
    """Number of shards (salt buckets) for each session's traffic and threat records.

    Stateful streams get no adaptive skew handling and any session can become a hot key, so all sessions are salted:
    a record is assigned to one shard of its own type and replicated to every shard of the other. Shards are part
    of the state key, so the counts must not change for the lifetime of a checkpoint.
    """

    traffic: int = 4
    threat: int = 2


def _prepare_join_side(
    lines: DataFrame,
    log_type: LogType,
    network: str,
    lateness: timedelta,
    shards: ShardCounts,
) -> DataFrame:
    """Parse the records that have a session key, salt them, and watermark them on receive time."""
    fields = tuple(
        dict.fromkeys((RECEIVE_TIME, DEVICE_SERIAL, SESSION_NUMBER, *log_type.fields))
    )
    layout = replace(log_type, fields=fields, time_field=RECEIVE_TIME.name)
    records = parse_records(lines, layout, network).dropna(
        subset=[*_SESSION_KEYS, layout.timestamp_column]
    )
    for side, num_shards in asdict(shards).items():
        salt = (
            assign_salt(num_shards, "message_id")
            if side == log_type.name
            else explode_salts(num_shards)
        )
        records = records.withColumn(f"{side}_shard", salt)
    renamed_df = records.withColumnRenamed("message_id", f"{log_type.name}_message_id")
    return with_watermark_column(
        renamed_df, layout.timestamp_column, f"{log_type.name}_clock", lateness
    )


def threat_session_matches(
    lines: DataFrame,
    lookback: timedelta = timedelta(minutes=1),
    lookahead: timedelta = timedelta(hours=1),
    network: str = LOCAL_NETWORK,
    lateness: timedelta = ALLOWED_LATENESS,
    shards: ShardCounts = ShardCounts(),
) -> DataFrame:
    """Join each threat to its session's traffic records logged from ``lookback`` before to ``lookahead`` after it.

    ``lines`` must have a ``message_id`` column. Each match is appended once, whichever side arrives first, and a
    record is evicted from state once nothing within ``lateness`` can match it. Session numbers are reused, so the
    join key includes a time bucket to avoid comparing all sessions that share a number.
    """
    join_keys = [*_SESSION_KEYS, "threat_shard", "traffic_shard", "stretch"]
    bucket_seconds = 2 * max(int((lookback + lookahead).total_seconds()), 1)
    earliest = F.col("threat_clock") - F.lit(lookback)
    latest = F.col("threat_clock") + F.lit(lookahead)
    threats = (
        _prepare_join_side(lines, THREAT, network, lateness, shards)
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    period_number(earliest, bucket_seconds),
                    period_number(latest, bucket_seconds),
                )
            ),
        )
        .select(
            *join_keys, "threat_message_id", "threat_clock", "local_address", "severity"
        )
    )
    traffic = (
        _prepare_join_side(lines, TRAFFIC, network, lateness, shards)
        .withColumn("stretch", period_number("traffic_clock", bucket_seconds))
        .select(
            *join_keys,
            "traffic_message_id",
            "traffic_clock",
            "action",
            "bytes_sent",
            "bytes_received",
        )
    )
    time_conditions = [
        F.col("traffic_clock") >= earliest,
        F.col("traffic_clock") <= latest,
    ]
    return threats.join(
        traffic, [threats[key] == traffic[key] for key in join_keys] + time_conditions
    ).select(
        "threat_message_id",
        "traffic_message_id",
        "local_address",
        "severity",
        "action",
        "bytes_sent",
        "bytes_received",
        seconds_between("threat_clock", "traffic_clock").alias("delay_seconds"),
    )
