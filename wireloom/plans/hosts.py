"""Named queries that analyse local host behaviour and relationships in the site's flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.analytics import behaviour, graph, rhythms, shared_peers, sketches
from wireloom.sources.storage import write_new_table
from wireloom.sources.tables import read_table
from wireloom.workspace import new_scratch_path


def _read_site_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_flows")


def beacon_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect local hosts that connect to the same destination at regular intervals."""
    return behaviour.detect_beacons(_read_site_flows(spark, data_dir))


def watched_host_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watched host's last-seen time and longest period of inactivity."""
    return behaviour.host_inactivity(
        _read_site_flows(spark, data_dir), read_table(spark, data_dir, "watched_hosts")
    )


def new_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct peers and first-seen peers per host and day."""
    return behaviour.new_peer_counts(_read_site_flows(spark, data_dir))


def hourly_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which a host's flow count far exceeds its baseline from the preceding week."""
    return behaviour.volume_spikes(_read_site_flows(spark, data_dir))


def daily_rhythm_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift in each host's hourly activity profile between consecutive active days."""
    return rhythms.daily_profile_drift(_read_site_flows(spark, data_dir))


def host_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of local hosts in the internal traffic graph."""
    return graph.host_components(_read_site_flows(spark, data_dir))


def endpoint_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of every endpoint in the connection graph."""
    return graph.endpoint_rank(_read_site_flows(spark, data_dir))


def shared_peer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of local hosts with similar external peer sets, such as devices of the same model or botnet."""
    return shared_peers.shared_peer_pairs(_read_site_flows(spark, data_dir))


def approx_distinct_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch of each host's daily peers, then estimate distinct peers per day and week from the sketches."""
    daily_sketches = sketches.daily_peer_sketches(_read_site_flows(spark, data_dir))
    return sketches.distinct_peers(
        write_new_table(daily_sketches, new_scratch_path(spark, "peer_sketches"))
    )


def approx_flow_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flow size quantiles per application and day, for setting alert thresholds."""
    return sketches.flow_size_quantiles(_read_site_flows(spark, data_dir))


def approx_heavy_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: external peers that account for at least 0.5% of all external endpoint occurrences."""
    return sketches.heavy_hitter_peers(_read_site_flows(spark, data_dir))
