"""Tests for graph algorithms on worst-case inputs: long chains, high-degree nodes and tied timestamps."""

import logging
import random

import numpy as np
import pytest

from tests.helpers import collect_rows
from wireloom.analytics.graph import connected_components, page_rank
from wireloom.analytics.spread import earliest_exposure
from wireloom.small_tables import create_local_table


def test_connected_components_of_chain_star_and_isolated_node(spark):
    chain = [f"c{n}" for n in range(300)]
    star = [f"s{n}" for n in range(200)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star),
        ("alone", "alone"),
        ("alone", None),
    ]
    nodes_df = create_local_table(
        spark, [(node,) for node in (*chain, *star, "alone")], "node string"
    )
    components = {}
    for node, component_id in collect_rows(
        connected_components(
            nodes_df, create_local_table(spark, edges, "a string, b string")
        )
    ):
        components.setdefault(component_id, set()).add(node)
    assert sorted(components.values(), key=len) == [{"alone"}, set(star), set(chain)]


def test_page_rank_with_sharded_hub_matches_power_iteration(spark):
    rng = np.random.default_rng(1)
    weights = rng.integers(1, 5, (30, 30)) * (rng.random((30, 30)) < 0.05)
    weights[0, :] = 1
    np.fill_diagonal(weights, 0)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / 30
    )
    expected = np.full(30, 1 / 30)
    for _ in range(4):
        expected = 0.15 / 30 + 0.85 * expected @ transition_matrix
    edges = [
        (int(src), int(dst), int(weights[src, dst]))
        for src, dst in zip(*weights.nonzero())
    ]
    scores_df = page_rank(
        create_local_table(spark, edges, "source int, target int, weight int"),
        4,
        links_per_shard=4,
    )
    assert [score for _, score in collect_rows(scores_df)] == pytest.approx(expected)


def test_exposure_follows_only_time_respecting_paths_of_any_length(spark):
    rng = random.Random(5)
    # Node names descend along the chain, and each group of five hops shares a timestamp.
    chain = [f"c{900 - n}" for n in range(400)]
    contacts = [
        (src, dst, 10 + n // 5) for n, (src, dst) in enumerate(zip(chain, chain[1:]))
    ]
    contacts += [
        (f"r{rng.randrange(60)}", f"r{rng.randrange(60)}", rng.randrange(100))
        for _ in range(200)
    ]
    contacts += [(chain[0], "too early", 9), (chain[50], "r1", 20)]
    seeds = {chain[0]: 10, "r1": 90}

    expected, changed = dict(seeds), True
    while changed:
        updates = [
            (dst, t)
            for src, dst, t in contacts
            if expected.get(src, 1e9) <= t < expected.get(dst, 1e9)
        ]
        expected.update(sorted(updates, key=lambda update: -update[1]))
        changed = bool(updates)

    exposed_df = earliest_exposure(
        create_local_table(spark, seeds.items(), "host string, second bigint"),
        create_local_table(
            spark,
            [*contacts, (chain[0], "timeless", None)],
            "source string, host string, second bigint",
        ),
    )
    assert dict(collect_rows(exposed_df)) == expected


@pytest.mark.parametrize("partitions", [2, 24])
def test_chain_converges_in_logarithmic_iterations_for_any_partition_count(
    spark, caplog, partitions
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    chain_df = create_local_table(
        session,
        [(n, n + 1, n) for n in range(24)],
        "source int, host int, second bigint",
    )
    with caplog.at_level(logging.INFO, "wireloom"):
        exposed_df = earliest_exposure(
            create_local_table(session, [(0, 0)], "host int, second bigint"), chain_df
        )
    # The first five iterations add 1, 2, 4, 8 and 9 hops; the sixth confirms convergence.
    assert exposed_df.count() == 25 and "after 6 passes" in caplog.text
