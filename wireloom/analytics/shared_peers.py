"""Find host pairs with similar external peer sets, using MinHash LSH for candidates and exact Jaccard to verify them.

Very common peers, such as the DNS resolver, skew some buckets. These are split losslessly by prefix filtering: with
each host's peers sorted by ascending frequency, two hosts can be similar only if their prefixes overlap
(Xiao, Wang, Lin and Yu, 2008).

Common peers also make a constant fraction of all pairs collide in some bucket. Each set therefore carries a small
bitmap of its peers, and pairs that the bitmaps rule out are pruned within the bucket, before they are shuffled.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.operators.flows import explode_entities_with_peer
from wireloom.operators.joins import explode_salts, join_lookup, assign_salt
from wireloom.small_tables import try_broadcast_copy
from wireloom.workspace import checkpointed, materialize, get_partition_count

HOSTS_PER_SHARD = 1000
PEERS_PER_CHUNK = 10_000
MISS_PROBABILITY = 0.001
# Up to this many sets, comparing bitmaps is cheaper than re-bucketing each set by its prefix peers.
_LARGE_BUCKET_SIZE = 256
_PEERS_PER_WORD = 8
_MAX_WORDS = 1024
# Each band uses as many hashes as possible while a pair at the threshold still collides with at least this probability.
_BAND_COLLISION_PROBABILITY = 1 / 16


def _shard_count(hosts: str, per_shard: int) -> Column:
    return F.ceil(F.col(hosts) / per_shard).cast("int")


def _power_of_two_part_count(peers: str, per_part: int) -> Column:
    return F.pow(2, F.ceil(F.log2(F.ceil(F.col(peers) / per_part)))).cast("int")


def _add_column_suffix(df: DataFrame, suffix: str, *kept: str) -> DataFrame:
    return df.toDF(
        *(name if name in kept else f"{name}_{suffix}" for name in df.columns)
    )


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, threshold: Fraction
) -> Column:
    return (
        overlap * threshold.denominator
        >= (size_a + size_b - overlap) * threshold.numerator
    )


def _group_equal_sets(contacts: DataFrame, min_peers: int) -> DataFrame:
    """Return each entity's set ``size``, and the representative (``leader``) and count (``copies``) of equal sets."""
    fingerprint = [
        F.bit_xor(F.xxhash64(F.lit(seed), "peer")).alias(f"hash{seed}")
        for seed in (1, 2)
    ]
    sets = (
        contacts.groupBy("entity")
        .agg(F.count("*").alias("size"), *fingerprint)
        .filter(F.col("size") >= min_peers)
    )
    set_keys = ["size", "hash1", "hash2"]
    leaders = sets.groupBy(*set_keys).agg(
        F.min("entity").alias("leader"), F.count("*").alias("copies")
    )
    return join_lookup(sets, leaders, set_keys).select(
        "entity", "leader", "size", "copies"
    )


def _colocate_peers(peers: DataFrame, peers_per_chunk: int) -> DataFrame:
    """Repartition and sort so that the peers of each set, or of each chunk of a very large set, are contiguous.

    This lets MinHash values be aggregated map-side. Otherwise each peer would be shuffled once per band.
    """
    chunk = assign_salt(_shard_count("size", peers_per_chunk), "peer")
    partitioned = peers.repartition(
        get_partition_count(peers.sparkSession), "leader", chunk
    )
    return checkpointed(partitioned.sortWithinPartitions("leader"))


def _select_prefix_peers(peers: DataFrame, threshold: Fraction) -> DataFrame:
    """Select each set's prefix of least frequent peers. Similar sets always share at least one prefix peer.

    Peers with equal frequency are included or excluded together, which avoids sorting each set.
    """
    size = F.col("size")
    popularity = F.col("popularity")
    peers = join_lookup(
        peers, peers.groupBy("peer").agg(F.count("*").alias("popularity")), ["peer"]
    )
    min_overlap = F.ceil(size * threshold.numerator / threshold.denominator)
    rarer_count = F.sum("count").over(
        Window.partitionBy("leader").orderBy(popularity)
    ) - F.col("count")
    cutoffs = (
        peers.groupBy("leader", size, popularity)
        .count()
        .withColumn("rest", size - rarer_count)
        .filter(F.col("rest") >= min_overlap)
        .groupBy("leader")
        .agg(F.max(popularity).alias("boundary"))
    )
    prefix_peers = join_lookup(peers, cutoffs, ["leader"]).filter(
        popularity.between(2, F.col("boundary"))
    )
    return prefix_peers.select("leader", "peer")


def _band_buckets(peers: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign one LSH ``bucket`` per set and band. MISS_PROBABILITY bounds the miss rate for pairs at the threshold."""
    similarity = min(float(threshold), 0.9)
    rows_per_band = max(
        1, math.floor(math.log(_BAND_COLLISION_PROBABILITY, similarity))
    )
    bands = math.ceil(math.log(MISS_PROBABILITY, 1 - similarity**rows_per_band))
    min_hashes = (
        F.min(F.xxhash64("hash", "band", F.lit(row))) for row in range(rows_per_band)
    )
    banded = peers.select(
        "leader", "size", F.xxhash64("peer").alias("hash")
    ).withColumn("band", explode_salts(bands))
    return (
        banded.groupBy("leader", "size", "band")
        .agg(F.xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _build_bitmaps(peers: DataFrame) -> DataFrame:
    """Build a ``bitmap`` per set, hashing each peer to one bit. Its 64-bit word count is a power of two sized to fit."""
    words = F.least(
        _power_of_two_part_count("size", _PEERS_PER_WORD), F.lit(_MAX_WORDS)
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("peer"), 64)
    )
    bitmap = F.transform(
        F.sequence(F.lit(0), words - 1),
        lambda n: F.nvl(F.try_element_at("filled", n), F.lit(0)),
    )
    return (
        peers.groupBy("leader", "size", assign_salt(words, "peer").alias("word"))
        .agg(F.bit_or(bit).alias("bits"))
        .groupBy("leader", "size")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("filled")
        )
        .select("leader", "size", bitmap.alias("bitmap"))
    )


def _missing_peers_lower_bound(narrow: Column, wide: Column) -> Column:
    """Return a lower bound on the number of peers in bitmap ``wide`` but not in ``narrow``, which must not be longer."""
    unmatched = F.transform(
        wide,
        lambda bits, n: bits.bitwiseAND(
            F.bitwise_not(narrow[n % F.array_size(narrow)])
        ),
    )
    return F.aggregate(unmatched, F.lit(0), lambda acc, bits: acc + F.bit_count(bits))


def _oversized_buckets(entries: DataFrame, max_size: int) -> DataFrame:
    """Return buckets whose size (``holders``) exceeds ``max_size``, broadcast for joining when possible."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("holders"))
    oversized = checkpointed(sizes.filter(F.col("holders") > max_size))
    return try_broadcast_copy(oversized) or oversized


def candidate_buckets(
    peers: DataFrame, threshold: Fraction, hosts_per_shard: int = HOSTS_PER_SHARD
) -> DataFrame:
    """Return one row per set (``leader``) and shared bucket, with the bucket's ``members`` and size (``holders``).

    Buckets still oversized after prefix filtering are sharded, and each pair of shards becomes its own bucket.
    """
    set_cols = ["leader", "size", "bitmap"]
    buckets = (
        _band_buckets(peers, threshold)
        .groupBy("leader", "size")
        .agg(F.collect_list("bucket").alias("buckets"))
    )
    sets = materialize(
        buckets.join(_build_bitmaps(peers), ["leader", "size"]), "banded-sets"
    )
    banded = sets.select(*set_cols, F.explode("buckets").alias("bucket"))
    oversized = _oversized_buckets(banded, min(_LARGE_BUCKET_SIZE, hosts_per_shard))
    split = banded.join(oversized, "bucket", "semi").join(
        _select_prefix_peers(peers, threshold), "leader"
    )
    sub_buckets = materialize(
        split.select(*set_cols, F.xxhash64("bucket", "peer").alias("bucket")),
        "split-buckets",
    )
    sub_buckets = sub_buckets.join(
        _oversized_buckets(sub_buckets, hosts_per_shard), "bucket", "left"
    )
    entries = banded.join(oversized, "bucket", "anti").unionByName(
        sub_buckets, allowMissingColumns=True
    )
    num_shards = F.nvl(_shard_count("holders", hosts_per_shard), F.lit(1))
    shard_pair_key = F.xxhash64(
        "bucket", F.sort_array(F.array(assign_salt(num_shards, "leader"), "shard"))
    )
    return (
        entries.withColumn("shard", explode_salts(num_shards))
        .select(*set_cols, shard_pair_key.alias("bucket"))
        .repartition(get_partition_count(peers.sparkSession), "bucket")
        .groupBy("bucket")
        .agg(
            F.count("*").alias("holders"),
            F.collect_list(F.struct(*set_cols)).alias("members"),
        )
        .filter(F.col("holders") > 1)
        .select("*", F.inline("members"))
    )


def _candidate_pairs(
    peers: DataFrame, threshold: Fraction, hosts_per_shard: int
) -> DataFrame:
    """Return pairs of sets that share a bucket and pass the size and bitmap filters, with the smaller set as ``a``."""
    size_a = F.col("size_a")

    def is_candidate(b: Column) -> Column:
        is_ordered = (size_a < b["size"]) | (
            (size_a == b["size"]) & (F.col("leader_a") < b["leader"])
        )
        max_overlap = b["size"] - _missing_peers_lower_bound(
            F.col("bitmap_a"), b["bitmap"]
        )
        return (
            is_ordered
            & _meets_jaccard_threshold(size_a, size_a, b["size"], threshold)
            & _meets_jaccard_threshold(max_overlap, size_a, b["size"], threshold)
        )

    buckets = _add_column_suffix(
        candidate_buckets(peers, threshold, hosts_per_shard), "a", "members"
    )
    pairs = buckets.select(
        "leader_a", size_a, F.inline(F.filter("members", is_candidate))
    )
    return (
        _add_column_suffix(pairs, "b", "leader_a", "size_a")
        .select("leader_a", "leader_b", size_a, "size_b")
        .distinct()
    )


def _verified(
    candidates: DataFrame, peers: DataFrame, threshold: Fraction, peers_per_chunk: int
) -> DataFrame:
    """Return the candidates that meet the Jaccard threshold, with their exact ``shared_peers`` count.

    Very large sets are intersected chunk by chunk. The chunk count is a power of two chosen per pair, so each set is
    chunked in only a few ways, and pairs of small sets are not chunked at all.
    """
    chunked = checkpointed(
        candidates.withColumn(
            "chunks", _power_of_two_part_count("size_b", peers_per_chunk)
        )
    )
    chunk_counts = chunked.select(
        F.explode(F.array("leader_a", "leader_b")).alias("leader"), "chunks"
    ).distinct()
    sets = (
        join_lookup(peers, chunk_counts, ["leader"])
        .withColumn("chunk", assign_salt(F.col("chunks"), "peer"))
        .repartition("leader", "chunks", "chunk")
        .groupBy("leader", "chunks", "chunk")
        .agg(F.collect_list("peer").alias("peers"))
    )
    return (
        chunked.join(
            _add_column_suffix(sets, "a", "chunks", "chunk"), ["leader_a", "chunks"]
        )
        .join(
            _add_column_suffix(sets, "b", "chunks", "chunk"),
            ["leader_b", "chunks", "chunk"],
        )
        .groupBy(*candidates.columns)
        .agg(
            F.sum(F.array_size(F.array_intersect("peers_a", "peers_b"))).alias(
                "shared_peers"
            )
        )
        .filter(
            _meets_jaccard_threshold(
                F.col("shared_peers"), F.col("size_a"), F.col("size_b"), threshold
            )
        )
    )


def find_similar_sets(
    contacts: DataFrame,
    threshold: Fraction = Fraction(1, 2),
    min_peers: int = 5,
    hosts_per_shard: int = HOSTS_PER_SHARD,
    peers_per_chunk: int = PEERS_PER_CHUNK,
) -> DataFrame:
    """Find ``entity`` pairs whose ``peer`` sets have a Jaccard similarity of at least ``threshold``.

    Reported values are exact. The chance of missing a pair is at most MISS_PROBABILITY. Entities with equal sets,
    such as a fleet of identical devices, are deduplicated for the search and expanded again in the result.
    """
    contacts = checkpointed(contacts.select("entity", "peer").distinct())
    members = checkpointed(_group_equal_sets(contacts, min_peers))
    leaders = members.filter(F.col("entity") == F.col("leader"))
    peers = _colocate_peers(
        contacts.join(leaders, "entity").select("leader", "size", "peer"),
        peers_per_chunk,
    )

    similar_pairs = _verified(
        _candidate_pairs(peers, threshold, hosts_per_shard),
        peers,
        threshold,
        peers_per_chunk,
    )
    identical_pairs = leaders.filter(F.col("copies") > 1).select(
        "leader", "leader", "size", "size", "size"
    )
    members_a = members.select(
        F.col("leader").alias("leader_a"), F.col("entity").alias("one")
    )
    members_b = members.select(
        F.col("leader").alias("leader_b"),
        assign_salt(_shard_count("copies", hosts_per_shard), "entity").alias("shard"),
        F.col("entity").alias("other"),
    )
    overlap = F.col("shared_peers")
    return (
        similar_pairs.union(identical_pairs)
        .join(_add_column_suffix(leaders.select("leader", "copies"), "b"), "leader_b")
        .join(members_a, "leader_a")
        .withColumn("shard", explode_salts(_shard_count("copies_b", hosts_per_shard)))
        .join(members_b, ["leader_b", "shard"])
        .filter(
            (F.col("leader_a") != F.col("leader_b")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("entity_a"),
            F.greatest("one", "other").alias("entity_b"),
            overlap,
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias("jaccard"),
        )
    )


def shared_peer_pairs(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Apply :func:`find_similar_sets` to the external endpoints that each entity shares a flow with."""
    return find_similar_sets(
        explode_entities_with_peer(flows, marker).filter(
            ~F.col("peer").contains(marker)
        )
    )
