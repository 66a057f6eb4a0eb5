"""Test similarity searches against brute-force pairwise comparison."""

import logging
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import PandasCogroupedOps
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, collect_rows
from wireloom.analytics import shared_peers
from wireloom.analytics.neighbours import nearest_neighbours
from wireloom.analytics.shared_peers import candidate_buckets, find_similar_sets
from wireloom.small_tables import create_local_table


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(3, 10)])
def test_finds_all_pairs_meeting_jaccard_threshold(spark, threshold):
    rng = random.Random(6)
    base_sets = [
        {f"p{int(rng.paretovariate(0.35))}" for _ in range(rng.randint(4, 60))}
        for _ in range(12)
    ]
    peer_sets = {
        f"h{n}": {peer for peer in sorted(rng.choice(base_sets)) if rng.random() < 0.8}
        | {"resolver", f"own{n}"}
        for n in range(150)
    }
    peer_sets |= {f"fleet{n}": peer_sets["h0"] | peer_sets["h1"] for n in range(12)} | {
        f"copy{n}": peer_sets[f"h{n}"] for n in range(9)
    }
    expected = [
        (
            a,
            b,
            len(peer_sets[a] & peer_sets[b]),
            len(peer_sets[a] & peer_sets[b]) / len(peer_sets[a] | peer_sets[b]),
        )
        for a, b in combinations(
            sorted(host for host in peer_sets if len(peer_sets[host]) >= 5), 2
        )
        if len(peer_sets[a] & peer_sets[b])
        >= threshold * len(peer_sets[a] | peer_sets[b])
    ]
    rows = [(host, peer) for host in peer_sets for peer in peer_sets[host]]
    contacts_df = create_local_table(spark, rows * 2, "entity string, peer string")
    assert_same_rows(
        collect_rows(
            find_similar_sets(
                contacts_df, threshold, hosts_per_shard=5, peers_per_chunk=8
            )
        ),
        expected,
    )


def test_hosts_sharing_only_common_services_rarely_share_a_bucket(spark):
    rng = random.Random(12)
    peer_sets = {f"h{n}": rng.sample(range(500), 12) for n in range(2000)}
    similar_sets = {
        f"twin{n}": peer_sets[f"h{n}"][:8] + [-4 * n - offset for offset in range(1, 5)]
        for n in range(50)
    }
    rows = [
        (host, 12, peer)
        for host, peers in (peer_sets | similar_sets).items()
        for peer in peers
    ]
    contacts_df = create_local_table(spark, rows, "entity string, size int, peer int")
    buckets_df = candidate_buckets(
        contacts_df.withColumnRenamed("entity", "leader"), Fraction(1, 2)
    )
    assert (
        sum(bucket_size - 1 for (bucket_size,) in collect_rows(buckets_df, "holders"))
        < 5000
    )
    actual = collect_rows(find_similar_sets(contacts_df))
    assert len(actual) >= 48 and set(actual) <= {
        (f"h{n}", f"twin{n}", 8, 0.5) for n in range(50)
    }


def test_pairs_sharing_only_popular_peers_are_pruned_before_verification(
    spark, monkeypatch
):
    popular_peers = [f"service{n}" for n in range(8)]
    peer_sets = {
        f"h{n}": popular_peers + [f"own{n}-{i}" for i in range(20 + n % 10)]
        for n in range(400)
    }
    peer_sets["twin"] = peer_sets["h0"] + [f"more{n}" for n in range(28)]
    original_verify = shared_peers._verified
    candidate_counts = []

    def verify_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(shared_peers, "_verified", verify_spy)
    contacts_df = create_local_table(
        spark,
        [(host, peer) for host in peer_sets for peer in peer_sets[host]],
        "entity string, peer string",
    )
    assert collect_rows(find_similar_sets(contacts_df)) == [("h0", "twin", 28, 0.5)]
    assert candidate_counts[0] < 10


def test_only_very_large_sets_are_hashed_across_multiple_tasks(spark, monkeypatch):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    original_band_buckets = shared_peers._band_buckets
    task_counts = {}

    def band_buckets_spy(peers, threshold):
        with_partition_df = peers.withColumn("task", F.spark_partition_id())
        task_counts.update(
            collect_rows(
                with_partition_df.groupBy("leader").agg(
                    F.count_distinct("task").alias("tasks")
                )
            )
        )
        return original_band_buckets(peers, threshold)

    monkeypatch.setattr(shared_peers, "_band_buckets", band_buckets_spy)
    rows = [
        (host, peer) for peer in range(600) for host in (f"h{peer % 30}", "scanner")
    ]
    assert (
        collect_rows(
            find_similar_sets(
                create_local_table(spark_session, rows, "entity string, peer int"),
                peers_per_chunk=50,
            )
        )
        == []
    )
    assert task_counts.pop("scanner") > 1 and set(task_counts.values()) == {1}


def collect_neighbours(spark, profiles, **search_options):
    rows = [(str(index), profile) for index, profile in enumerate(profiles.tolist())]
    neighbours_df = nearest_neighbours(
        create_local_table(spark, rows, "entity string, profile array<double>"),
        **search_options,
    )
    return [
        (int(entity), rank, int(neighbour), cosine)
        for entity, rank, neighbour, cosine in collect_rows(neighbours_df)
    ]


def test_approximate_neighbours_have_high_recall(spark):
    rng = np.random.default_rng(7)
    hourly_distributions = rng.dirichlet(np.full(24, 0.7), 6)
    profiles = np.array(
        [
            rng.multinomial(rng.integers(20, 300), hourly_distributions[n % 6])
            for n in range(900)
        ],
        dtype=float,
    )
    profiles[:300] = profiles[0]
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 2 * np.eye(900)
    fifth_best = np.sort(cosines, axis=1)[:, -5]

    actual = collect_neighbours(
        spark, profiles, members_per_task=30, searchers_per_task=200
    )
    assert sorted(row[:2] for row in actual) == [
        (entity, rank) for entity in range(900) for rank in range(1, 6)
    ]
    assert len({(entity, neighbour) for entity, _, neighbour, _ in actual}) == len(
        actual
    )
    assert [cosine for *_, cosine in actual] == pytest.approx(
        [cosines[a, b] for a, _, b, _ in actual]
    )
    assert (
        np.mean(
            [
                cosine >= fifth_best[entity] - 1e-9
                for entity, _, _, cosine in actual
                if entity >= 300
            ]
        )
        >= 0.93
    )


def test_exhaustive_search_is_exact_when_many_cells_are_merged(spark):
    profiles = np.random.default_rng(9).random((300, 24))
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    exact_neighbours = np.argsort(-unit_vectors @ unit_vectors.T, axis=1)
    actual = sorted(
        collect_neighbours(spark, profiles, thoroughness=1.0, members_per_cell=6)
    )
    assert [row[:3] for row in actual] == [
        (n, rank, exact_neighbours[n, rank]) for n in range(300) for rank in range(1, 6)
    ]


def test_large_search_has_high_recall_with_a_fraction_of_all_comparisons(spark, caplog):
    rng = np.random.default_rng(8)
    hourly_distributions = rng.dirichlet(np.full(24, 0.7), 6)
    profiles = rng.multinomial(
        rng.integers(20, 300, 20_000), hourly_distributions[np.arange(20_000) % 6]
    ).astype(float)
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    fifth_best = np.partition(unit_vectors[:1000] @ unit_vectors.T, -6, axis=1)[:, -6]

    with caplog.at_level(logging.INFO, "wireloom"):
        actual = collect_neighbours(spark, profiles)
    assert len(actual) == 100_000
    assert (
        np.mean(
            [
                cosine >= fifth_best[entity] - 1e-9
                for entity, _, _, cosine in actual
                if entity < 1000
            ]
        )
        >= 0.93
    )
    assert (
        sum(record.args[0] for record in caplog.records if "comparing" in record.msg)
        < 20_000**2 / 6
    )


def test_cogrouped_udfs_do_not_replicate_hosts_per_cell(spark, monkeypatch):
    max_rows_per_host = 2

    def with_row_limit(original_apply):
        def apply_with_row_limit(cogrouped, func, schema):
            def checked_func(hosts, others):
                result = func(hosts, others)
                if len(result) > max_rows_per_host * len(hosts):
                    raise MemoryError(f"{len(result)} rows for {len(hosts)} hosts")
                return result

            return original_apply(cogrouped, checked_func, schema)

        return apply_with_row_limit

    for method_name in ("applyInPandas", "applyInArrow"):
        monkeypatch.setattr(
            PandasCogroupedOps,
            method_name,
            with_row_limit(getattr(PandasCogroupedOps, method_name)),
        )
    profiles = np.random.default_rng(10).random((300, 24))
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    actual = sorted(
        collect_neighbours(
            spark, profiles, count=1, thoroughness=1.0, members_per_cell=4
        )
    )
    assert [row[2] for row in actual] == np.argsort(
        -unit_vectors @ unit_vectors.T, axis=1
    )[:, 1].tolist()


@pytest.mark.parametrize("hosts", [0, 1, 4])
def test_small_input_returns_all_other_hosts_as_neighbours(spark, hosts):
    pairs = {
        (entity, neighbour)
        for entity, _, neighbour, _ in collect_neighbours(spark, np.eye(24)[:hosts])
    }
    assert pairs == {(a, b) for a in range(hosts) for b in range(hosts) if a != b}
