"""Temporal reachability: how far a critical threat could have spread through later connections between local hosts.

Exposure propagates along *routes*: if ``source`` is exposed at or before ``by``, ``host`` is exposed at ``second``.
A contact is a single-hop route, and a shortcut is a multi-hop route.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import LOCAL_NETWORK, is_local
from wireloom.functions.times import DAY
from wireloom.operators.joins import join_as_of
from wireloom.small_tables import MAX_BROADCAST_ROWS
from wireloom.workspace import checkpointed, checkpoint_and_aggregate

logger = logging.getLogger(__name__)


def _exposure_lookup(hosts: DataFrame, row_count: int, join_key: str) -> DataFrame:
    """Build a lookup of exposure times to join to routes on ``join_key``; broadcast it if ``row_count`` is small."""
    lookup = hosts.select(F.col("host").alias(join_key), F.col("second").alias("since"))
    return F.broadcast(lookup) if row_count <= MAX_BROADCAST_ROWS else lookup


def _traverse_routes(
    routes: DataFrame, sources: DataFrame, output_col: str
) -> DataFrame:
    reachable = routes.join(sources, "source").filter(F.col("since") <= F.col("by"))
    return reachable.select("host", F.col("second").alias(output_col))


def _prune_routes(routes: DataFrame, targets: DataFrame) -> DataFrame:
    can_improve = F.col("since").isNull() | (F.col("second") < F.col("since"))
    return routes.join(targets, "host", "left").filter(can_improve).drop("since")


def _find_relay_contacts(contacts: DataFrame) -> DataFrame:
    """Per host and second, select the contact whose source was most recently contacted, with that time as ``by``."""
    arrivals = contacts.select(
        F.col("host").alias("source"), "second", F.col("second").alias("by")
    ).distinct()
    relayed = join_as_of(contacts.drop("by"), arrivals, "source", "second", DAY).dropna(
        subset="by"
    )
    latest_relays = relayed.groupBy("host", "second").agg(
        F.max(F.struct("by", "source")).alias("before")
    )
    return latest_relays.select("host", "second", "before.*")


def _extend_shortcuts(shortcuts: DataFrame) -> DataFrame:
    """Extend each shortcut backwards by joining it to its predecessor (pointer jumping)."""
    predecessors = shortcuts.select("host", "second", F.struct("by", "source")).toDF(
        "source", "by", "before"
    )
    return checkpointed(
        shortcuts.join(predecessors, ["source", "by"]).select(
            "host", "second", "before.*"
        )
    )


def earliest_exposure(seeds: DataFrame, contacts: DataFrame) -> DataFrame:
    """Compute the earliest ``second`` at which each ``host`` is reachable from a seed along a time-respecting path.

    ``seeds`` has ``host`` and ``second``; ``contacts`` also has ``source``. Each iteration follows contacts only from
    hosts updated in the previous one, until convergence. It also follows shortcuts along chains of relayed contacts.
    These double in length while they improve the result, so a long chain takes a logarithmic number of iterations.
    Contacts that can no longer lower their target's exposure time are pruned after iterations 4, 8, 16 and so on.
    """
    contacts = contacts.dropna().withColumn("by", F.col("second"))
    shortcuts = base_shortcuts = _extend_shortcuts(
        checkpointed(_find_relay_contacts(contacts))
    )
    seeded = (
        seeds.dropna()
        .groupBy("host")
        .agg(F.min("second").alias("second"), F.lit(True).alias("changed"))
    )
    exposed, num_hosts = checkpoint_and_aggregate(seeded, F.count("*"))
    num_changed, iterations = num_hosts, 0
    while num_changed:
        candidates = (
            exposed.select("host", F.col("second").alias("before"))
            .unionByName(
                _traverse_routes(
                    contacts,
                    _exposure_lookup(exposed.filter("changed"), num_changed, "source"),
                    "direct",
                ),
                True,
            )
            .unionByName(
                _traverse_routes(
                    shortcuts,
                    _exposure_lookup(exposed, num_hosts, "source"),
                    "shortcut",
                ),
                True,
            )
        )
        earliest_without_shortcuts = F.least(F.min("before"), F.min("direct"))
        earliest = F.least(earliest_without_shortcuts, F.min("shortcut"))
        updated = candidates.groupBy("host").agg(
            earliest.alias("second"),
            (~earliest.eqNullSafe(F.min("before"))).alias("changed"),
            (~earliest.eqNullSafe(earliest_without_shortcuts)).alias("leapt"),
        )
        metrics = F.struct(F.count("*"), F.count_if("changed"), F.count_if("leapt"))
        exposed, (num_hosts, num_changed, num_shortcut_updates) = (
            checkpoint_and_aggregate(updated, metrics)
        )
        shortcuts = (
            _extend_shortcuts(shortcuts) if num_shortcut_updates else base_shortcuts
        )
        iterations = iterations + 1
        if num_changed and iterations >= 4 and iterations.bit_count() == 1:
            contacts = checkpointed(
                _prune_routes(contacts, _exposure_lookup(exposed, num_hosts, "host"))
            )
    logger.info("exposure settled after %d passes", iterations)
    return exposed.select("host", "second")


def threat_spread(mixed_records: DataFrame, network: str = LOCAL_NETWORK) -> DataFrame:
    """Return each local host that a critical threat could have reached over allowed internal connections, and when."""
    source = F.col("source_address")
    destination = F.col("destination_address")
    is_seed = (F.col("severity") == "critical") & is_local(
        F.col("local_address"), network
    )
    is_contact = (
        (F.col("action") == "allow")
        & is_local(destination, network)
        & is_local(source, network)
    )
    events = checkpointed(
        mixed_records.dropna(subset="event_time")
        .filter(is_seed | is_contact)
        .select(
            F.when(is_contact, source).alias("source"),
            F.when(is_contact, destination)
            .otherwise(F.col("local_address"))
            .alias("host"),
            F.unix_seconds("event_time").alias("second"),
        )
        .distinct()
    )
    seeds = events.filter(F.col("source").isNull()).drop("source")
    exposed = earliest_exposure(seeds, events.filter(F.col("source") != F.col("host")))
    seed_hosts = seeds.select("host", F.lit(True).alias("seeded")).distinct()
    return exposed.join(seed_hosts, "host", "left").select(
        "host",
        F.timestamp_seconds("second").alias("exposed_at"),
        F.col("seeded").isNotNull().alias("is_seed"),
    )
