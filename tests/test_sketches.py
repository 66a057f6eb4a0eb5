"""Test sketch-based estimates against exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from tests.helpers import utc_time, collect_rows, site_table, run_duckdb_query
from wireloom.analytics.sketches import (
    daily_peer_sketches,
    distinct_peers,
    flow_size_quantiles,
    heavy_hitter_peers,
)
from wireloom.plans import hosts
from wireloom.plans.common_sql import ENTITY_FLOWS, SITE_FLOWS


def test_approx_distinct_peers_are_within_tolerance(spark, any_dir):
    contacts_sql = f"SELECT entity, start_time::DATE, list(peer) FROM {ENTITY_FLOWS} WHERE peer <> entity GROUP BY ALL"
    daily_peers = {
        (entity, day): set(peers)
        for entity, day, peers in run_duckdb_query(any_dir, contacts_sql)[1]
        if day
    }
    estimates = collect_rows(hosts.approx_distinct_peers(spark, any_dir))
    assert {row[:2] for row in estimates} == set(daily_peers)
    for entity, day, *estimated_counts in estimates:
        week_peer_sets = [
            peers
            for (other_entity, other_day), peers in daily_peers.items()
            if other_entity == entity and 0 <= (day - other_day).days <= 6
        ]
        for estimate, exact in zip(
            estimated_counts,
            (len(daily_peers[entity, day]), len(set().union(*week_peer_sets))),
        ):
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_sketch_is_compact_and_accurate(spark):
    flows_df = spark.range(200_000).select(
        F.lit("site_ip_1").alias("source_ip"),
        F.concat(F.lit("ext"), F.col("id") % 150_000).alias("dest_ip"),
        F.timestamp_seconds(F.floor(F.col("id") / 100_000) * 86_400).alias(
            "start_time"
        ),
    )
    sketches_df = daily_peer_sketches(flows_df)
    assert all(len(sketch) < 9000 for (sketch,) in collect_rows(sketches_df, "sketch"))
    estimates = [
        value for row in collect_rows(distinct_peers(sketches_df)) for value in row[2:]
    ]
    for estimate, exact in zip(
        estimates, (100_000, 100_000, 100_000, 150_000), strict=True
    ):
        assert abs(estimate - exact) <= 0.05 * exact


def test_flow_size_quantiles_are_observed_values_within_rank_tolerance(spark, any_dir):
    sizes_sql = f"""
        SELECT application, start_time::DATE, list_sort(list(byte_send + byte_receive)) FROM {SITE_FLOWS}
        WHERE start_time IS NOT NULL AND byte_send + byte_receive IS NOT NULL GROUP BY ALL
    """
    estimates = collect_rows(hosts.approx_flow_size_quantiles(spark, any_dir))
    _, groups = run_duckdb_query(any_dir, sizes_sql)
    for (*group_key, sizes), (application, day, count, *quantiles) in zip(
        groups, estimates, strict=True
    ):
        assert (application, day, count) == (*group_key, len(sizes))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in sizes
            assert bisect_right(sizes, value) >= (probability - 0.002) * count - 1
            assert bisect_left(sizes, value) <= (probability + 0.002) * count + 1


def test_large_flow_sizes_keep_precision_and_are_all_counted(spark):
    flows = [
        {"start_time": utc_time("09:00:00"), "byte_send": size, "byte_receive": 1}
        for size in (0, 2**53, 2**63 - 1)
    ]
    quantiles_df = flow_size_quantiles(site_table(spark, "site_flows", flows))
    assert collect_rows(quantiles_df, "flows", "p50", "p99") == [
        (3, 2**53 + 1, 2**63 - 1)
    ]


def test_detects_heavy_hitter_in_long_tailed_distribution(spark):
    row_id = F.col("id")
    peer = (
        F.when(row_id % 200 == 0, "heavy")
        .when(row_id % 250 == 1, "light")
        .otherwise(row_id.cast("string"))
    )
    flows_df = (
        spark.range(0, 100_000, numPartitions=7)
        .select(F.lit("site_ip_1"), peer)
        .toDF("source_ip", "dest_ip")
    )
    assert collect_rows(heavy_hitter_peers(flows_df)) == [("heavy", 500, 100_000)]
