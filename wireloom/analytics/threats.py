"""Threat analytics: signature ranking, surrounding traffic, account attribution and scan detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.measures import null_to_zero
from wireloom.functions.times import DAY, period_start, utc_day
from wireloom.layouts import SEVERE, THREAT, TRAFFIC
from wireloom.operators.firewall import is_log_type
from wireloom.operators.joins import join_as_of
from wireloom.operators.ordering import with_group_row_number
from wireloom.workspace import checkpointed


def signature_ranking(threats: DataFrame) -> DataFrame:
    """Rank the signatures of stored threats within each day by distinct host count, then by record count."""
    signatures = (
        threats.dropna(subset=["receive_time", "threat_id"])
        .groupBy(utc_day("receive_time").alias("log_day"), "threat_id")
        .agg(
            F.count("*").alias("records"),
            F.count_if(F.col("severity").isin(*SEVERE)).alias("severe_records"),
            F.count_distinct("local_address").alias("hosts"),
            F.min("receive_time").alias("first_seen"),
            F.max("receive_time").alias("last_seen"),
        )
    )
    return with_group_row_number(
        signatures,
        ["log_day"],
        [F.desc("hosts"), F.desc("records"), "threat_id"],
        "day_rank",
    )


def traffic_context(
    mixed_records: DataFrame, window: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """For each severe threat, sum its host's connections and sent bytes in the ``window`` before and starting at it.

    To avoid a range join, traffic is aggregated per host and second, and each metric is the difference of two
    running totals. The timeline is partitioned by host and day, which bounds the number of rows per partition.
    """
    seconds = int(window.total_seconds())
    second = F.col("second")
    records = checkpointed(
        mixed_records.dropna(subset=["local_address", "event_time"])
        .filter(is_log_type(TRAFFIC) | F.col("severity").isin(*SEVERE))
        .select(
            "message_id",
            "type",
            "local_address",
            F.unix_seconds("event_time").alias("second"),
            "bytes_sent",
        )
    )
    timeline = (
        records.groupBy("local_address", "second")
        .agg(
            F.count_if(is_log_type(THREAT)).alias("threats"),
            F.count_if(is_log_type(TRAFFIC)).alias("connections"),
            F.sum(F.col("bytes_sent").cast("decimal(19)")).alias("bytes_sent"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    F.floor((second - seconds) / DAY), F.floor((second + seconds) / DAY)
                )
            ),
        )
    )
    day_window = Window.partitionBy("local_address", "day").orderBy("second")

    def sum_between(measure: str, start: int, end: int) -> Column:
        before_start, before_end = (
            null_to_zero(
                F.sum(measure).over(
                    day_window.rangeBetween(Window.unboundedPreceding, offset - 1)
                )
            )
            for offset in (start, end)
        )
        return (before_end - before_start).try_cast("bigint")

    metrics = {
        f"{measure}_{side}": sum_between(measure, start, end)
        for measure in ("connections", "bytes_sent")
        for side, start, end in (("before", -seconds, 0), ("after", 0, seconds))
    }
    context = timeline.withColumns(metrics).filter(
        (F.col("threats") > 0) & (F.col("day") == F.floor(second / DAY))
    )
    return (
        records.filter(is_log_type(THREAT))
        .join(context, ["local_address", "second"])
        .select(
            "message_id",
            "local_address",
            F.timestamp_seconds(second).alias("threat_time"),
            *metrics,
        )
    )


def account_attribution(
    threat_records: DataFrame,
    sessions: DataFrame,
    lookback: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Attribute each threat to the LDAP account that last started a session from its host within ``lookback``."""
    threats = threat_records.dropna(
        subset=["local_address", THREAT.timestamp_column]
    ).select("message_id", "local_address", F.col(THREAT.epoch_column).alias("second"))
    logins = (
        sessions.dropna(subset=["cn", "started_time"])
        .groupBy(
            F.col("source_ip").alias("local_address"),
            F.unix_seconds("started_time").alias("second"),
        )
        .agg(
            F.min(
                F.struct("cn", "ou", F.col("started_time").alias("session_started"))
            ).alias("login")
        )
        .select("local_address", "second", "login.*")
    )
    return join_as_of(
        threats, logins, "local_address", "second", int(lookback.total_seconds())
    ).select(
        "message_id",
        "local_address",
        F.timestamp_seconds("second").alias("threat_time"),
        "cn",
        "ou",
        "session_started",
    )


def scans(
    traffic: DataFrame, window: timedelta = timedelta(minutes=5), min_targets: int = 20
) -> DataFrame:
    """Detect sources that probe many (address, port) pairs in one tumbling window and receive no bytes in response."""
    target_cols = ["destination_address", "destination_port"]
    window_start = period_start(TRAFFIC.timestamp_column, int(window.total_seconds()))
    return (
        traffic.filter(F.col("bytes_received").eqNullSafe(0))
        .dropna(subset=["source_address", *target_cols, TRAFFIC.timestamp_column])
        .groupBy("source_address", window_start.alias("window_start"), *target_cols)
        .count()
        .groupBy("source_address", "window_start")
        .agg(
            F.count("*").alias("targets"),
            F.count_distinct("destination_address").alias("addresses"),
            F.count_distinct("destination_port").alias("ports"),
            F.sum("count").alias("probes"),
        )
        .filter(F.col("targets") >= min_targets)
    )
