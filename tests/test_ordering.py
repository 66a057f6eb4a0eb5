"""Tests for skew-resistant operators against single-machine reference implementations."""

import random
import statistics
from collections import Counter
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import functions as F

from tests.helpers import utc_time, collect_rows, site_table
from wireloom.operators.flows import DatedFiles, FileCalendar, with_listed_host
from wireloom.operators.joins import join_as_of, split_hot_keys
from wireloom.operators.ordering import (
    gap_histogram,
    lower_median,
    with_global_row_number,
    with_group_row_number,
)
from wireloom.small_tables import try_broadcast_copy, create_local_table


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(0, 3000, numPartitions=5).withColumn(
        "key", F.nullif(F.col("id") % 3, F.lit(0))
    )
    assert collect_rows(
        with_global_row_number(df, [F.desc("id")], "n", first=10), "id", "n"
    ) == [(n, 3009 - n) for n in range(3000)]
    assert collect_rows(with_group_row_number(df, ["key"], ["id"], "n"), "id", "n") == [
        (n, n // 3 + 1) for n in range(3000)
    ]


def test_lower_median_handles_wide_value_ranges(spark):
    rng = random.Random(1)
    groups = {
        key: [
            rng.choice([3, rng.randint(-9, 9), rng.randint(-(10**6), 10**6), 10**12])
            for _ in range(key or 40)
        ]
        for key in (None, *range(1, 30))
    }
    rows = [
        (key, value) for key, values in groups.items() for value in (*values, None)
    ] + [(99, None)]
    histogram_df = (
        create_local_table(spark, rows, "key int, value bigint")
        .groupBy("key", "value")
        .count()
    )
    medians = dict(
        collect_rows(lower_median(histogram_df, ["key"], "value", "count", "median"))
    )
    assert medians == {
        key: statistics.median_low(values) for key, values in groups.items()
    }


def test_gap_histogram_within_and_across_days(spark):
    rng = random.Random(2)
    seconds_by_key = {
        key: [rng.randint(-3, 3) * 43_200 + rng.randint(-4, 4) for _ in range(key * 4)]
        for key in range(12)
    }
    rows = [
        (key, utc_time("1970-01-01") + timedelta(seconds=s + 0.5))
        for key in seconds_by_key
        for s in seconds_by_key[key]
    ]
    expected = []
    for key, seconds in seconds_by_key.items():
        gaps = [
            (later - earlier, earlier)
            for earlier, later in pairwise(sorted(set(seconds)))
        ]
        for gap, count in Counter(gap for gap, _ in gaps).items():
            expected.append(
                (key, gap, count, min(start for length, start in gaps if length == gap))
            )
    events_df = create_local_table(spark, [*rows, (0, None)], "key int, time timestamp")
    assert collect_rows(gap_histogram(events_df, ["key"], "time")) == sorted(expected)
    assert collect_rows(
        gap_histogram(events_df, ["key"], "time", by_day=False)
    ) == sorted(expected)


def test_gap_histogram_excludes_keys_below_min_gaps(spark):
    seconds_by_key = {1: [0, 5, 5, 5], 2: [-5, 0, 5], None: [0, 1, 3]}
    rows = [
        (key, utc_time("1970-01-01") + timedelta(seconds=s))
        for key in seconds_by_key
        for s in seconds_by_key[key]
    ]
    events_df = create_local_table(spark, rows, "key int, time timestamp")
    for by_day in (True, False):
        histogram_df = gap_histogram(
            events_df, ["key"], "time", min_gaps=2, by_day=by_day
        )
        assert collect_rows(histogram_df) == [
            (2, 5, 2, -5),
            (None, 1, 1, 0),
            (None, 2, 1, 1),
        ]


def test_as_of_join(spark):
    rng = random.Random(3)
    history = {(rng.choice("ab"), rng.randint(-60, 60)) for _ in range(14)}
    probes = [(key, second) for key in "aabc" for second in range(-70, 80)]

    def find_latest_match(key, second):
        return max(
            (
                event_time
                for event_key, event_time in history
                if event_key == key and 0 <= second - event_time <= 10
            ),
            default=None,
        )

    joined_df = join_as_of(
        create_local_table(spark, probes, "key string, second bigint"),
        create_local_table(
            spark,
            [(key, event_time, event_time) for key, event_time in history],
            "key string, second bigint, seen bigint",
        ),
        "key",
        "second",
        lookback=10,
    )
    assert collect_rows(joined_df) == [
        (*probe, find_latest_match(*probe)) for probe in sorted(probes)
    ]


def test_split_hot_keys_isolates_all_rows_of_each_hot_key(spark):
    key = F.when(F.col("id") >= 2000, F.col("id")).when(F.col("id") >= 1000, 0)
    df = spark.range(5000).withColumn("key", key)
    regular_df, hot_df = split_hot_keys(df, ["key"], harmless_rows=10)
    assert collect_rows(regular_df.unionByName(hot_df)) == collect_rows(df)
    hot_key_counts = dict(collect_rows(hot_df.groupBy("key").count()))
    assert (
        hot_key_counts[None] == hot_key_counts[0] == 1000 and len(hot_key_counts) < 300
    )
    assert [
        split_df.count() for split_df in split_hot_keys(df, ["key"], harmless_rows=2500)
    ] == [5000, 0]


def test_broadcast_respects_row_and_size_limits(spark):
    assert try_broadcast_copy(spark.range(5), max_rows=5).count() == 5
    assert try_broadcast_copy(spark.range(6), max_rows=5) is None
    assert (
        try_broadcast_copy(
            spark.range(40).select(F.repeat(F.lit("x"), 2**20).alias("wide"))
        )
        is None
    )


def test_lookup_results_match_with_and_without_broadcast(spark):
    records = [
        {"file_name": name, "source_ip": source, "dest_ip": "other", "byte_send": n}
        for name in ("a_1-2", "a_1-32", "a_1-3")
        for n, source in enumerate(["listed"] * 20 + ["Listed", None])
    ]
    flows_df = site_table(spark, "site_flows", records)
    hosts_df = site_table(
        spark, "watched_hosts", [{"host": host} for host in ("listed", "listed", None)]
    )
    for broadcast_limit in (0, 100):
        assert collect_rows(
            with_listed_host(flows_df, hosts_df, broadcast_limit)
            .groupBy("host")
            .count()
        ) == [("listed", 60), ("other", 6)]
        dated_files = DatedFiles(
            flows_df,
            FileCalendar(r"a_(\d+-\d+)", 2020),
            max_broadcast_rows=broadcast_limit,
        )
        assert collect_rows(
            dated_files.rows_of(flows_df).groupBy("file_day").count()
        ) == [(day, 22) for day in dated_files.days()]
        assert [day.day for day in dated_files.days()] == [2, 3]
