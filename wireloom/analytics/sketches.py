"""Approximate aggregations using bounded-size sketches, where exact results would require shuffling every flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.functions.times import utc_day
from wireloom.operators.flows import explode_entities_with_peer
from wireloom.workspace import checkpoint_and_aggregate

# 2^13 HyperLogLog registers: at most 8 KB per host and day, and a standard error of about 1.2%.
_REGISTER_BITS = 13
# At this size, the KLL sketch's rank error is well under 0.1% of a group's rows.
_QUANTILE_SKETCH_SIZE = 8192
_LONG_RANGE = (-(2**63), 2**63 - 1)
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_peer_sketches(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of each entity's peers per day. Stored sketches can be merged across days."""
    # Hash first, because the sketch would skip a peer whose name is an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("peer"), _REGISTER_BITS)
    contacts = explode_entities_with_peer(flows.dropna(subset="start_time"), marker)
    return contacts.groupBy("entity", utc_day("start_time").alias("flow_day")).agg(
        sketch.alias("sketch")
    )


def distinct_peers(sketches: DataFrame) -> DataFrame:
    """Estimate each entity's daily and trailing 7-day distinct peer counts from daily sketches."""
    week_window = (
        Window.partitionBy("entity")
        .orderBy(F.unix_date("flow_day"))
        .rangeBetween(-6, 0)
    )
    return sketches.select(
        "entity",
        "flow_day",
        F.hll_sketch_estimate("sketch").alias("day_peers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(week_window)).alias(
            "week_peers"
        ),
    )


def flow_size_quantiles(flows: DataFrame) -> DataFrame:
    """Compute the flow count and approximate median, p90 and p99 flow size in bytes per application and day.

    The sketch stores integers, so each quantile is an observed flow size. Sizes that overflow 64 bits are clamped to
    the bigint range.
    """
    clamped_size = F.when(F.col("byte_send") < 0, _LONG_RANGE[0]).otherwise(
        _LONG_RANGE[1]
    )
    size = F.coalesce(F.try_add("byte_send", "byte_receive"), clamped_size)
    sketches = (
        flows.dropna(subset=["start_time", "byte_send", "byte_receive"])
        .groupBy("application", utc_day("start_time").alias("flow_day"))
        .agg(
            F.count("*").alias("flows"),
            F.kll_sketch_agg_bigint(size, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        name: F.kll_sketch_get_quantile_bigint("sketch", F.lit(rank))
        for name, rank in _QUANTILES.items()
    }
    return sketches.withColumns(quantiles).drop("sketch")


def heavy_hitter_peers(
    flows: DataFrame, inverse_support: int = 200, marker: str = ENTITY_MARKER
) -> DataFrame:
    """Find external endpoints that account for at least ``1 / inverse_support`` of all external endpoint occurrences.

    A frequent-items sketch yields a few hundred candidates with no false negatives. A second pass counts only
    those candidates, so the long tail of rare peers is never shuffled.
    """
    peer = F.col("peer")
    mentions = flows.select(
        F.explode(F.array("source_ip", "dest_ip")).alias("peer")
    ).filter(~peer.contains(marker))
    (candidates,) = mentions.freqItems(["peer"], support=0.5 / inverse_support).first()
    grouped = mentions.groupBy(F.when(peer.isin(candidates), peer).alias("peer")).agg(
        F.count("*").alias("mentions")
    )
    counts, total_mentions = checkpoint_and_aggregate(grouped, F.sum("mentions"))
    with_total = counts.dropna(subset="peer").withColumn(
        "total_mentions", F.lit(total_mentions).cast("bigint")
    )
    return with_total.filter(
        F.col("mentions") * inverse_support >= F.col("total_mentions")
    )
