"""Flow-based host behaviour analytics: beaconing, inactivity, new peers and volume spikes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.functions.measures import null_to_zero
from wireloom.functions.times import DAY, HOUR, period_number, utc_day
from wireloom.operators.flows import (
    explode_endpoints,
    explode_entities,
    explode_entities_with_peer,
)
from wireloom.operators.joins import join_lookup, split_hot_keys
from wireloom.operators.ordering import gap_histogram
from wireloom.small_tables import try_broadcast_copy


def detect_beacons(
    flows: DataFrame,
    min_contacts: int = 12,
    min_period: int = 30,
    marker: str = ENTITY_MARKER,
) -> DataFrame:
    """Find local hosts that connect to the same destination and port at regular intervals.

    The period is the median gap in seconds. At least 80% of the gaps must be within 10% of it.
    """
    channel_keys = ["source_ip", "dest_ip", "to_port"]
    local_flows = flows.filter(F.col("source_ip").contains(marker)).dropna(
        subset=channel_keys
    )
    # Partitioning a channel by day costs two extra shuffles, so only do it for hot keys.
    cold_flows, hot_flows = split_hot_keys(local_flows, channel_keys, harmless_rows=DAY)

    def find_beacons(df: DataFrame, by_day: bool) -> DataFrame:
        histogram = gap_histogram(
            df, channel_keys, "start_time", min_gaps=min_contacts - 1, by_day=by_day
        )
        return _find_periodic_channels(histogram, channel_keys, min_period)

    return find_beacons(cold_flows, by_day=False).unionByName(
        find_beacons(hot_flows, by_day=True)
    )


def _find_periodic_channels(
    histogram: DataFrame, channel_keys: list[str], min_period: int
) -> DataFrame:
    """Find periodic channels from their gap histograms. All windows use the same ordering so they share one sort."""
    gap = F.col("gap")
    period = F.col("period_seconds")
    cumulative = (
        Window.partitionBy(*channel_keys)
        .orderBy(gap)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    channel_window = cumulative.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    occurrences = F.sum("occurrences")
    in_upper_half = 2 * occurrences.over(cumulative) >= F.col("gaps")
    return (
        histogram.withColumn("gaps", occurrences.over(channel_window))
        .withColumn("upper_gap", F.when(in_upper_half, gap))
        .withColumn("period_seconds", F.min("upper_gap").over(channel_window))
        .filter((period >= min_period) & (10 * F.abs(gap - period) <= period))
        .withColumn("steady_gaps", occurrences.over(channel_window))
        .filter((gap == period) & (5 * F.col("steady_gaps") >= 4 * F.col("gaps")))
        .select(
            *channel_keys, (F.col("gaps") + 1).alias("contacts"), period, "steady_gaps"
        )
    )


def host_inactivity(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the flow count, last-seen time and longest inactivity gap for each ``host`` in ``hosts``."""
    distinct_hosts = hosts.select("host").dropna().distinct()
    broadcast_df = try_broadcast_copy(distinct_hosts)
    endpoints = explode_endpoints(flows.dropna(subset="start_time"), "host")
    host_flows = join_lookup(
        endpoints,
        distinct_hosts if broadcast_df is None else broadcast_df,
        ["host"],
        "left_semi",
    )
    totals = host_flows.groupBy("host").agg(
        F.count("*").alias("flows"), F.max("start_time").alias("last_seen")
    )
    max_gaps = (
        gap_histogram(host_flows, ["host"], "start_time")
        .groupBy("host")
        .agg(
            F.max("gap").alias("longest_gap_seconds"),
            F.timestamp_seconds(F.max_by("first_from", "gap")).alias("gap_start"),
        )
    )
    return (
        distinct_hosts.join(totals, "host", "left")
        .join(max_gaps, "host", "left")
        .withColumn("flows", null_to_zero("flows"))
    )


def new_peer_counts(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Count each entity's distinct peers per day, and how many of them were first seen that day."""
    contacts = explode_entities_with_peer(flows.dropna(subset="start_time"), marker)
    return (
        contacts.select("entity", "peer", utc_day("start_time").alias("flow_day"))
        .distinct()
        .withColumn(
            "first_day", F.min("flow_day").over(Window.partitionBy("entity", "peer"))
        )
        .groupBy("entity", "flow_day")
        .agg(
            F.count("*").alias("peers"),
            F.count_if(F.col("flow_day") == F.col("first_day")).alias("new_peers"),
        )
    )


def volume_spikes(
    flows: DataFrame,
    baseline_hours: int = 168,
    min_flows: int = 10,
    z_threshold: int = 4,
    marker: str = ENTITY_MARKER,
) -> DataFrame:
    """Find hours where an entity's flow count is over ``z_threshold`` standard deviations above its trailing mean.

    Hours without flows count as 0 without being materialised, and the comparison uses integer arithmetic, so it is
    exact. An entity is only evaluated once it has ``baseline_hours`` of history.
    """
    hourly_counts = (
        explode_entities(flows.dropna(subset="start_time"), marker)
        .groupBy("entity", period_number("start_time", HOUR).alias("hour"))
        .agg(F.count("*").alias("flows"))
    )
    entity_window = Window.partitionBy("entity").orderBy("hour")

    def sum_over_baseline(value: Column) -> Column:
        sum_before_hour, sum_before_baseline = (
            null_to_zero(
                F.sum(value).over(
                    entity_window.rangeBetween(Window.unboundedPreceding, -hours_back)
                )
            )
            for hours_back in (1, baseline_hours + 1)
        )
        return sum_before_hour - sum_before_baseline

    def square(value: Column) -> Column:
        return value.cast("decimal(18)") * value.cast("decimal(18)")

    flow_count = F.col("flows")
    # The excess over the mean is scaled by baseline_hours, and the variance by baseline_hours squared.
    scaled_excess = baseline_hours * flow_count - F.col("sum")
    scaled_variance = baseline_hours * F.col("squares") - square(F.col("sum"))
    baseline_sums = {
        "sum": sum_over_baseline(flow_count),
        "squares": sum_over_baseline(square(flow_count)),
    }
    return (
        hourly_counts.withColumns(
            {
                **baseline_sums,
                "known_for": F.col("hour") - F.min("hour").over(entity_window),
            }
        )
        .filter((flow_count >= min_flows) & (F.col("known_for") >= baseline_hours))
        .filter(
            (scaled_excess > 0)
            & (square(scaled_excess) > z_threshold**2 * scaled_variance)
        )
        .select(
            "entity",
            F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
            "flows",
            (F.col("sum") / baseline_hours).alias("baseline_mean"),
            (F.sqrt(scaled_variance) / baseline_hours).alias("baseline_stddev"),
        )
    )
