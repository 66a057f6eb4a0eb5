"""Reports on firewall traffic volume and log ingestion lag."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import (
    LOCAL_NETWORK,
    direction,
    is_local,
    peer_endpoint,
)
from wireloom.functions.measures import bidirectional_bytes, total, sum_or_zero
from wireloom.functions.times import HOUR, period_start, seconds_between, utc_day
from wireloom.layouts import SEVERITIES, THREAT, TRAFFIC
from wireloom.operators.changelog import compact_changelog
from wireloom.operators.firewall import is_log_type
from wireloom.operators.joins import join_null_safe
from wireloom.operators.ordering import lower_median
from wireloom.workspace import checkpointed

_BYTE_COLUMNS = ("bytes_sent", "bytes_received")


def _count_blocked() -> Column:
    return F.count_if(F.col("action") != "allow").alias("blocked")


def host_daily_profile(
    mixed_records: DataFrame, network: str = LOCAL_NETWORK
) -> DataFrame:
    """Aggregate traffic, distinct peers and threats per host and day."""
    peer = F.when(
        is_log_type(TRAFFIC),
        peer_endpoint(F.col("source_address"), F.col("destination_address"), network),
    )
    severities = F.lit(list(SEVERITIES))
    max_severity_index = (
        F.max(F.array_position(severities, F.col("severity"))).cast("int") - 1
    )
    return (
        mixed_records.dropna(subset=["local_address", "event_time"])
        .groupBy("local_address", utc_day("event_time").alias("log_day"))
        .agg(
            F.count_if(is_log_type(TRAFFIC)).alias("connections"),
            _count_blocked(),
            *(sum_or_zero(name).alias(name) for name in _BYTE_COLUMNS),
            F.count_distinct(peer).alias("peers"),
            F.count_if(is_log_type(THREAT)).alias("threats"),
            F.get(severities, max_severity_index).alias("worst_severity"),
        )
    )


def subnet_rollup(traffic: DataFrame, network: str = LOCAL_NETWORK) -> DataFrame:
    """Roll up daily totals of local hosts at three levels: ``host``, ``subnet`` (up to the last dot) and ``site``."""
    address = F.col("local_address")
    per_host = (
        traffic.filter(
            F.col(TRAFFIC.timestamp_column).isNotNull() & is_local(address, network)
        )
        .groupBy(utc_day(TRAFFIC.timestamp_column).alias("log_day"), address)
        .agg(
            F.count("*").alias("connections"),
            *(sum_or_zero(name).alias(name) for name in _BYTE_COLUMNS),
        )
    )
    levels = {
        "host": address,
        "subnet": F.regexp_replace(address, r"\.[^.]*\z", ""),
        "site": F.lit("all"),
    }
    groups = F.array(
        *(
            F.struct(F.lit(k).alias("level"), name.alias("network"))
            for k, name in levels.items()
        )
    )
    return (
        per_host.select("*", F.inline(groups))
        .groupBy("log_day", "level", "network")
        .agg(
            F.count("*").alias("hosts"),
            *(total(name).alias(name) for name in ("connections", *_BYTE_COLUMNS)),
        )
    )


def application_mix(traffic: DataFrame, network: str = LOCAL_NETWORK) -> DataFrame:
    """Aggregate traffic by direction, application and protocol, with each group's share of its direction's bytes."""
    traffic_direction = direction(
        F.col("source_address"), F.col("destination_address"), network
    )
    mix = checkpointed(
        traffic.groupBy(
            traffic_direction.alias("direction"), "application", "protocol"
        ).agg(
            F.count("*").alias("connections"),
            _count_blocked(),
            F.count_distinct("local_address").alias("hosts"),
            total(bidirectional_bytes(*_BYTE_COLUMNS)).alias("total_bytes"),
        )
    )
    # Safe to broadcast: at most four rows, one per direction.
    per_direction = mix.groupBy("direction").agg(
        total("total_bytes").alias("all_bytes")
    )
    return mix.join(F.broadcast(per_direction), "direction").select(
        *mix.columns, F.try_divide("total_bytes", "all_bytes").alias("byte_share")
    )


def top_talkers(changelog: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` hosts by bytes for each hour of a traffic changelog, with their share of the hourly total."""
    per_host = (
        compact_changelog(changelog.dropna(subset="local_address"), _BYTE_COLUMNS)
        .groupBy(
            period_start("window_start", HOUR).alias("hour_start"), "local_address"
        )
        .agg(total(bidirectional_bytes(*_BYTE_COLUMNS)).alias("total_bytes"))
    )
    per_hour = per_host.groupBy("hour_start").agg(
        total("total_bytes").alias("all_bytes")
    )
    # Filtering on the rank lets each task shuffle only its local top N for each hour.
    rank_window = Window.partitionBy("hour_start").orderBy(
        F.desc("total_bytes"), "local_address"
    )
    ranked = per_host.withColumn("talker_rank", F.row_number().over(rank_window))
    return (
        ranked.filter(F.col("talker_rank") <= top_n)
        .join(per_hour, "hour_start")
        .select(
            "hour_start",
            "talker_rank",
            "local_address",
            "total_bytes",
            F.try_divide("total_bytes", "all_bytes").alias("byte_share"),
        )
    )


def ingest_lag_profile(
    mixed_records: DataFrame, allowed_lateness: timedelta
) -> DataFrame:
    """Summarise ingestion lag (seconds from event time to ``arrived_at``) per log type and arrival hour."""
    keys = ["log_type", "arrival_hour"]
    lag = F.col("lag")
    lag_counts = checkpointed(
        mixed_records.groupBy(
            F.col("type").alias("log_type"),
            period_start("arrived_at", HOUR).alias("arrival_hour"),
            seconds_between("event_time", "arrived_at").alias("lag"),
        ).count()
    )
    summary = lag_counts.groupBy(*keys).agg(
        F.sum("count").alias("records"),
        sum_or_zero(F.when(lag.isNull(), F.col("count"))).alias("timeless"),
        sum_or_zero(
            F.when(lag > allowed_lateness.total_seconds(), F.col("count"))
        ).alias("over_allowance"),
        F.max(lag).alias("max_lag"),
    )
    profile = join_null_safe(
        summary,
        lower_median(lag_counts, keys, "lag", "count", "median_lag"),
        keys,
        "left",
    )
    return profile.select(
        *keys, "records", "timeless", "over_allowance", "median_lag", "max_lag"
    )
