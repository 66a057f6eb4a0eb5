"""Graph analytics on flows: connected components of local hosts and PageRank of endpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.operators.entities import local_entities
from wireloom.operators.joins import explode_salts, join_lookup, assign_salt
from wireloom.workspace import (
    checkpointed,
    checkpoint_and_aggregate,
    materialize,
    get_partition_count,
)

EDGES_PER_SHARD = 100_000


def _distinct_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    endpoints = F.least(src_col, dst_col).alias("low"), F.greatest(
        src_col, dst_col
    ).alias("high")
    return materialize(
        edges.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints).distinct(),
        "links",
    )


def _compose_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    """Remap each node's leader through ``next_leaders``, keeping the current leader where there is no match."""
    joined = join_lookup(
        leaders, next_leaders.toDF("leader", "final"), ["leader"], "left"
    )
    return joined.select("node", F.coalesce("final", "leader").alias("leader"))


def _choose_leaders(edges: DataFrame) -> DataFrame:
    """Point each node in ``edges`` at the lowest-hash node among itself and its neighbours, then pointer-jump once."""
    min_hash_node = F.when(
        F.xxhash64("low") <= F.xxhash64("high"), F.col("low")
    ).otherwise(F.col("high"))
    candidates = edges.select(
        F.explode(F.array("low", "high")).alias("node"), min_hash_node.alias("leader")
    )
    leaders = candidates.groupBy("node").agg(
        F.min_by("leader", F.xxhash64("leader")).alias("leader")
    )
    return checkpointed(_compose_leaders(leaders, leaders))


def merge_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Reassign each ``node``'s ``leader`` so that components whose leaders are connected by a path are merged.

    ``edges`` has two columns of leaders. Uses randomised contraction: each iteration merges every node into a nearby
    one and keeps only the edges between different components, so the graph shrinks quickly regardless of its diameter.
    """
    remaining_edges = _distinct_edges(edges, *edges.columns)
    leader_mappings = [members]
    while not remaining_edges.isEmpty():
        leader_mappings.append(leaders := _choose_leaders(remaining_edges))
        contracted = remaining_edges.join(leaders.toDF("low", "one"), "low").join(
            leaders.toDF("high", "other"), "high"
        )
        remaining_edges = _distinct_edges(contracted, "one", "other")
    # Compose the mappings in reverse order, so each join is only as large as the graph was at that iteration.
    components = leader_mappings.pop()
    while leader_mappings:
        components = _compose_leaders(leader_mappings.pop(), components)
    return components


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with a ``leader`` that uniquely identifies its connected component."""
    return merge_components(nodes.select("node", F.col("node").alias("leader")), edges)


def host_components(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Return each entity's component in the internal traffic graph, labelled by its smallest member, and its size."""
    internal_flows = flows.filter(
        F.col("source_ip").contains(marker) & F.col("dest_ip").contains(marker)
    )
    entities = local_entities(flows, marker).toDF("node")
    members = checkpointed(
        connected_components(entities, internal_flows.select("source_ip", "dest_ip"))
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return (
        join_lookup(members, components, ["leader"])
        .drop("leader")
        .withColumnRenamed("node", "entity")
    )


def _transition_probabilities(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Compute each edge's transition probability as ``share``, partitioned once for reuse across iterations.

    Every node also gets a zero-weight self-loop, which keeps the node and its shard count in each iteration's result.
    """
    edge_transitions = edges.join(
        nodes.withColumnRenamed("node", "source"), "source"
    ).select(
        "source",
        assign_salt(F.col("shards"), "target").alias("shard"),
        "target",
        (F.col("weight") / F.col("weight_out")).alias("share"),
        F.lit(0).alias("target_shards"),
    )
    self_loops = nodes.select("node", F.lit(0), "node", F.lit(0.0), "shards")
    partitioned = edge_transitions.union(self_loops).repartition(
        get_partition_count(edges.sparkSession), "source", "shard"
    )
    return partitioned.sortWithinPartitions("source", "shard")


def page_rank(
    edges: DataFrame,
    iterations: int = 10,
    damping: float = 0.85,
    links_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute each ``node``'s weighted PageRank ``score`` from distinct ``source``, ``target``, ``weight`` edges.

    Dangling nodes distribute their score evenly over all nodes. The edges of sources with a high out-degree
    are sharded, and only the scores are shuffled between iterations.
    """
    edges = checkpointed(edges)
    out_weight = F.when(F.col("node") == F.col("source"), F.col("weight"))
    shard_count = (F.floor(F.count(out_weight) / links_per_shard) + 1).cast("int")
    endpoints = edges.withColumn("node", F.explode(F.array("source", "target")))
    nodes, node_count = checkpoint_and_aggregate(
        endpoints.groupBy("node").agg(
            F.sum(out_weight).alias("weight_out"), shard_count.alias("shards")
        ),
        F.count("*"),
    )
    scores = nodes.select(
        "node", "shards", F.lit(1 / max(node_count, 1)).alias("score")
    )
    transitions = _transition_probabilities(edges, nodes).persist()
    try:
        for _ in range(iterations if node_count else 0):
            salted = scores.select(
                F.col("node").alias("source"),
                explode_salts(F.col("shards")).alias("shard"),
                "score",
            )
            contributions = (
                transitions.join(salted, ["source", "shard"])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.max("target_shards").alias("shards"),
                    (damping * F.sum(F.col("share") * F.col("score"))).alias("score"),
                )
            )
            contributions, propagated_mass = checkpoint_and_aggregate(
                contributions, F.sum("score")
            )
            # Scores sum to 1, so any mass not propagated along an edge is redistributed uniformly.
            scores = contributions.withColumn(
                "score", F.col("score") + (1 - propagated_mass) / node_count
            )
    finally:
        transitions.unpersist()
    return scores.drop("shards")


def endpoint_rank(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Compute the PageRank of every endpoint, weighting each directed edge by its flow count."""
    source = F.col("source_ip")
    target = F.col("dest_ip")
    edges = flows.filter(source != target).groupBy(
        source.alias("source"), target.alias("target")
    )
    return page_rank(edges.agg(F.count("*").alias("weight"))).select(
        F.col("node").alias("endpoint"),
        F.col("node").contains(marker).alias("is_local"),
        "score",
    )
