"""Test streaming jobs across micro-batches, restarts and batch retries."""

import json
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.helpers import (
    FileStreamSource,
    utc_time,
    firewall_rows,
    delete_last_commit,
    collect_rows,
    site_table,
    threat_line,
    traffic_line,
)
from wireloom.layouts import THREAT, TRAFFIC
from wireloom.operators.firewall import parse_records
from wireloom.operators.flows import with_listed_host
from wireloom.operators.messages import minute_topic
from wireloom.small_tables import create_local_table
from wireloom.sources.files import read_lines
from wireloom.sources.outputs import (
    FileOutput,
    to_kafka_rows,
    get_latest_versions,
    read_batches,
)
from wireloom.sources.streams import from_kafka_rows
from wireloom.streaming import counts, landing
from wireloom.streaming.ingest import (
    parse_deduplicated_records,
    with_clock_skew_guard,
    read_published_totals,
    start_ingest,
)
from wireloom.streaming.matching import ShardCounts, threat_session_matches
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.streaming.vectors import SeveritySnapshots


class RestartHarness:
    """Restarts a streaming job for each input batch, then forces a replay of the last micro-batch."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        self.checkpoints = str(folder / "checkpoints")
        self.output = FileOutput(str(folder / "output"))

    def play(self, table, batches, start_queries):
        source = FileStreamSource(self.spark, self.folder, table)
        for batch in (*batches, None):
            if batch is None:
                delete_last_commit(self.checkpoints)
            else:
                source.deliver(batch)
            with StreamingQueryGroup(self.spark, self.checkpoints) as query_group:
                start_queries(query_group, source.stream())

    def updates(self, table, batches, transform):
        self.play(
            table,
            batches,
            lambda query_group, df: query_group.start(
                "job", self.output.update(transform(df), "job")
            ),
        )
        return read_batches(
            self.spark,
            self.output.path("job"),
            transform(site_table(self.spark, table, [])).schema,
        )

    def state(self, query_name, **options):
        return (
            self.spark.read.format("statestore")
            .options(**options)
            .load(f"{self.checkpoints}/{query_name}")
        )


@pytest.fixture
def rig(spark, tmp_path):
    return RestartHarness(spark, tmp_path)


def test_late_records_are_excluded_from_minute_totals_but_still_published(spark, rig):
    start_times = [
        ["09:00:05", "1969/12/31 23:59:59"],
        ["09:00:40", "09:20:00"],
        ["09:09:59", "09:10:00", "bad"],
    ]
    batches = [
        firewall_rows(traffic_line(start=start) for start in batch)
        for batch in start_times
    ]
    rig.play(
        "firewall_log",
        batches,
        lambda query_group, df: start_ingest(query_group, df, TRAFFIC, rig.output),
    )
    assert collect_rows(
        read_published_totals(spark, rig.output, TRAFFIC),
        "window_start",
        "appearance",
        "versions",
    ) == [
        (utc_time("1969-12-31 23:59:00"), 1, 1),
        (utc_time("09:00:00"), 2, 2),
        (utc_time("09:10:00"), 1, 1),
        (utc_time("09:20:00"), 1, 1),
    ]
    assert spark.read.parquet(rig.output.path(TRAFFIC.record_topic)).count() == 7
    assert rig.state(TRAFFIC.minute_topic).count() == 2
    message_key = (
        spark.read.parquet(rig.output.path(TRAFFIC.minute_topic))
        .filter("batch_id = 2")
        .first()
        .msg_key
    )
    window_fields = {"window": "2020-06-30T09:10:00.000Z", "window_unix_ts": 1593508200}
    assert json.loads(message_key) == {"local_address": "10.0.0.1", **window_fields}


def test_clock_skew_guard_prevents_future_timestamps_from_closing_windows(spark, rig):
    start_times = [
        ["09:20:00", "17:00:00", "09:00:00"],
        ["09:09:59", "09:10:00", "17:00:30"],
    ]
    batches = [
        firewall_rows(traffic_line(start=start) for start in batch)
        for batch in start_times
    ]
    rig.play(
        "fleet_log",
        batches,
        lambda query_group, df: start_ingest(
            query_group, df, with_clock_skew_guard(TRAFFIC), rig.output
        ),
    )
    totals = collect_rows(
        read_published_totals(spark, rig.output, with_clock_skew_guard(TRAFFIC)),
        "window_start",
        "appearance",
        "ahead_records",
    )
    assert totals == [
        (utc_time("09:00:00"), 1, 0),
        (utc_time("09:10:00"), 1, 0),
        (utc_time("09:20:00"), 1, 0),
        (utc_time("17:00:00"), 2, 2),
    ]
    assert spark.read.parquet(rig.output.path(TRAFFIC.record_topic)).count() == 6
    assert rig.state(TRAFFIC.minute_topic).count() == 3


def test_duplicate_lines_are_published_once(rig):
    first = traffic_line(sent=1)
    second = traffic_line(sent=2)
    unused_field_variant = traffic_line(sent=2, more={60: "x"})
    batches = [[first, first], [f" {first}\r\n", second, second, unused_field_variant]]
    published_df = rig.updates(
        "firewall_log",
        map(firewall_rows, batches),
        lambda df: parse_deduplicated_records(df, TRAFFIC),
    )
    assert collect_rows(published_df, "batch_id", "bytes_sent") == [
        (0, 1),
        (1, 2),
        (1, 2),
    ]


def test_session_join_matches_in_either_arrival_order_and_evicts_state(spark, rig):
    batches = [
        firewall_rows(
            [traffic_line(logged="08:58:59"), traffic_line(logged="08:59:00")], 10
        ),
        firewall_rows(
            [
                threat_line(logged="09:00:00"),
                threat_line(logged="09:00:00", more={22: 8}),
            ],
            20,
        ),
        firewall_rows(
            [
                traffic_line(logged=time)
                for time in ("10:00:00", "10:00:01", "20:00:00")
            ],
            30,
        )
        + firewall_rows([threat_line(logged="20:05:00")], 40),
        firewall_rows(["noise"], 50),
    ]

    def start_query(query_group, lines_df):
        query_group.start(
            "pairs", rig.output.append(threat_session_matches(lines_df), "pairs")
        )

    rig.play("firewall_log", batches, start_query)
    pairs_df = spark.read.parquet(rig.output.path("pairs"))
    assert collect_rows(
        pairs_df, "threat_message_id", "traffic_message_id", "delay_seconds"
    ) == [(20, 11, -60), (20, 30, 3600)]
    assert set(
        collect_rows(rig.state("pairs", joinSide="left"), "value.threat_message_id")
    ) == {(40,)}
    assert (
        collect_rows(rig.state("pairs", joinSide="right"), "value.traffic_message_id")
        == [(32,)] * ShardCounts.threat
    )


def test_hot_key_after_restart_is_fully_matched_and_spread_across_partitions(
    spark, rig
):
    batches = [firewall_rows([threat_line()]), firewall_rows([traffic_line()] * 40, 1)]

    def start_query(query_group, lines_df):
        query_group.start(
            "pairs", rig.output.append(threat_session_matches(lines_df), "pairs")
        )

    rig.play("firewall_log", batches, start_query)
    assert collect_rows(
        spark.read.parquet(rig.output.path("pairs")), "traffic_message_id"
    ) == [(n,) for n in range(1, 41)]
    assert (
        len(set(collect_rows(rig.state("pairs", joinSide="right"), "partition_id"))) > 1
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, 10])
def test_host_list_is_snapshotted_at_startup_regardless_of_size(
    spark, rig, max_broadcast_rows
):
    source = FileStreamSource(spark, rig.folder, "site_flows")
    hosts_path = rig.folder / "hosts"
    hosts_path.write_text("a\n")
    attributed_df = with_listed_host(
        source.stream(),
        read_lines(spark, str(hosts_path)).toDF("host"),
        max_broadcast_rows,
    )
    hosts_path.write_text("b\n")
    source.deliver([{"source_ip": source_ip, "dest_ip": "x"} for source_ip in "ab"])
    with StreamingQueryGroup(spark, rig.checkpoints) as query_group:
        query_group.start("booked", rig.output.append(attributed_df, "booked"))
    assert collect_rows(spark.read.parquet(rig.output.path("booked")), "host") == [
        ("a",),
        ("x",),
    ]


def test_running_counts_accumulate_and_publish_only_changes(spark, rig):
    hosts_df = site_table(spark, "watched_hosts", [{"host": "a"}])
    batches = [
        [{"source_ip": "a"}, {"source_ip": "b"}],
        [{"source_ip": "a", "dest_ip": "b"}],
    ]
    published_df = rig.updates(
        "site_flows", batches, lambda df: counts.running_counts(df, hosts_df)
    )
    assert collect_rows(published_df) == [("a", 1, 0), ("a", 2, 1), (None, 1, 0)]


def test_trailing_counts_from_per_second_aggregates_match_raw_flows(spark, rig):
    hosts_df = site_table(spark, "watched_hosts", [{"host": "a"}])
    receive_times = [
        ["09:00:00", "09:00:00.900"],
        ["09:00:00", "09:00:09.999", "09:00:10"],
    ]
    batches = [
        [{"source_ip": "a", "receive_time": utc_time(time)} for time in batch]
        for batch in receive_times
    ]
    per_second_df = rig.updates(
        "site_flows",
        batches,
        lambda df: counts.aggregate_by_second(
            counts.listed_host_arrivals(df, hosts_df)
        ),
    )
    windows = collect_rows(
        counts.trailing_counts(get_latest_versions(per_second_df, ["host", "second"]))
    )
    assert len(windows) == 20 and windows[9:11] == [
        ("a", utc_time("09:00:10"), 4, None),
        ("a", utc_time("09:00:11"), 2, None),
    ]
    all_flows_df = site_table(spark, "site_flows", batches[0] + batches[1])
    assert windows == collect_rows(
        counts.trailing_counts(counts.listed_host_arrivals(all_flows_df, hosts_df))
    )


@pytest.mark.parametrize(("span", "step"), [(10, 1), (10, 3), (5, 5)])
def test_batch_trailing_counts_match_builtin_sliding_windows(spark, span, step):
    seconds = [
        boundary + offset
        for boundary in (-600, 0, 600)
        for offset in (-11, -10, -1, -0.5, 0, 0, 1, 8, 9, 10)
    ]
    flows = [
        (host, second, n if n % 3 else None)
        for host in ("a", "", None)
        for n, second in enumerate(seconds)
    ]
    flows += [
        ("no bytes", 0, None),
        ("too many bytes", -1, 2**62),
        ("too many bytes", 1, 2**62),
    ]
    records = [
        (host, utc_time("1970-01-01") + timedelta(seconds=second), 1, size)
        for host, second, size in flows
    ]
    schema = "host string, second timestamp, flow_count int, byte_receive bigint"
    arrivals_df = create_local_table(spark, [*records, ("a", None, 1, 1)], schema)
    expected_df = arrivals_df.groupBy(
        "host", F.window("second", f"{span} seconds", f"{step} seconds")
    ).agg(F.count("*").alias("flows"), F.try_sum("byte_receive").alias("bytes"))
    durations = timedelta(seconds=span), timedelta(seconds=step)
    assert collect_rows(
        counts.trailing_counts(arrivals_df, *durations)
    ) == collect_rows(expected_df, "host", "window.end", "flows", "bytes")
    assert collect_rows(counts.trailing_counts(arrivals_df.limit(0), *durations)) == []


@pytest.mark.parametrize(
    ("lateness", "expected"), [(None, 2), (timedelta(minutes=10), 1)]
)
def test_sliding_windows_drop_late_records_only_with_watermark(rig, lateness, expected):
    batches = [
        [traffic_line(start="09:00:00"), traffic_line(start="12:00:00")],
        [traffic_line(start="09:04:59")],
    ]

    def count_by_window(lines_df):
        return counts.sliding_counts(
            parse_records(lines_df, TRAFFIC), lateness=lateness
        )

    latest_df = get_latest_versions(
        rig.updates("firewall_log", map(firewall_rows, batches), count_by_window),
        ["window_start"],
    )
    assert collect_rows(latest_df, "window_start", "record_count")[:2] == [
        (utc_time("08:55:00"), expected),
        (utc_time("09:00:00"), expected),
    ]


def test_late_flow_merges_two_activity_periods(rig):
    start_times = [["09:00:00", "09:10:00", "09:15:01"], ["09:05:00"]]
    batches = [
        [
            {"source_ip": "site_ip_1", "start_time": utc_time(t), "byte_send": 2}
            for t in batch
        ]
        for batch in start_times
    ]
    bursts_df = get_latest_versions(
        rig.updates("site_flows", batches, counts.activity_bursts), ["entity", "tick"]
    )
    assert collect_rows(counts.activity_periods(bursts_df).drop("entity")) == [
        (utc_time("09:00:00"), utc_time("09:10:00"), 3, 6),
        (utc_time("09:15:01"), utc_time("09:15:01"), 1, 2),
    ]


def test_severity_snapshots_keep_one_current_record(spark, rig):
    snapshots = SeveritySnapshots(spark, rig.output.folder)
    threats = [
        [("09:00:00", "high"), ("2020-07-05 09:00", "High")],
        [("08:59:59", "low"), ("09:00:00", "high")],
    ]
    batches = [
        [{"receive_time": utc_time(time), "severity": level} for time, level in batch]
        for batch in threats
    ]
    rig.play("threat_store", batches, snapshots.start)
    assert collect_rows(snapshots.read(), "start", "feature") == [
        (utc_time("03:00:00"), [1, 0, 0, 0]),
        (utc_time("06:00:00"), [1, 0, 2, 0]),
        (utc_time("09:00:00"), [0, 0, 2, 0]),
        (utc_time("2020-07-05 06:00"), [0, 0, 0, 0]),
        (utc_time("2020-07-05 09:00"), [0, 0, 0, 0]),
    ]


def test_each_message_is_landed_quarantined_or_transcoded_once(spark, rig):
    landing_zone = landing.LandingZone(spark, rig.output.folder)
    transcoded_path = rig.output.path("copies")
    file_format = landing.resolve_binary_format(spark)

    def make_batch(first_id):
        messages = [
            (
                THREAT.minute_topic,
                '{"window":"2020-06-30T11:00:00+02:00","appearance":"3"}',
            ),
            (THREAT.minute_topic, '{"cut":'),
            (THREAT.delimited_topic, 'soon,THREAT,,a,b,"x,y",low'),
        ]
        return [
            {"message_id": n, "topic": topic, "msg_value": value}
            for n, (topic, value) in enumerate(messages, first_id)
        ]

    def start_queries(query_group, messages_df):
        landing_zone.start(query_group, landing.make_topic_subscriber(messages_df))
        landing.start_transcoding(
            query_group,
            landing.make_topic_subscriber(messages_df),
            transcoded_path,
            file_format,
        )

    rig.play("topic_messages", [make_batch(0), make_batch(10)], start_queries)
    landed_df = landing_zone.table(minute_topic(THREAT), "message_id bigint")
    assert collect_rows(landed_df, "message_id", "window", "appearance") == [
        (n, utc_time("09:00:00"), None) for n in (0, 10)
    ]
    assert collect_rows(
        landing_zone.quarantine("message_id bigint"), "message_id", "msg_value"
    ) == [(n, '{"cut":') for n in (1, 11)]
    assert landing_zone.changelog(TRAFFIC).isEmpty()
    transcoded_df = landing.read_transcoded(
        spark, transcoded_path, file_format, THREAT, "message_id bigint"
    )
    assert collect_rows(transcoded_df, "message_id", "threat_id") == [
        (2, "x,y"),
        (12, "x,y"),
    ]


def test_preferred_format_is_used_when_installed(spark):
    assert landing.resolve_binary_format(spark, preferred="orc") == "orc"


def test_query_failure_stops_other_queries_and_restores_config(spark, rig):
    source = FileStreamSource(spark, rig.folder, "watched_hosts")
    source.deliver([{"host": "a"}])
    original_conf = spark.conf.getAll
    with pytest.raises(StreamingQueryException), StreamingQueryGroup(
        spark, rig.checkpoints, every=timedelta(seconds=1)
    ) as query_group:
        query_group.start("sound", rig.output.append(source.stream(), "sound"))
        query_group.start(
            "failing",
            rig.output.append(
                source.stream().select(F.col("host").cast("int")), "failing"
            ),
        )
    assert not any(query.isActive for query in query_group.queries.values())
    assert spark.conf.getAll == original_conf


def test_messages_convert_to_and_from_kafka_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    # The second value is deliberately not UTF-8.
    kafka_rows = [
        (b"k", "é".encode(), "t", 0, 5, utc_time("09:00:00")),
        (None, b"\xff", "t", 0, 6, utc_time("09:00:00")),
    ]
    messages_df = from_kafka_rows(create_local_table(spark, kafka_rows, schema))
    assert collect_rows(to_kafka_rows(messages_df), "key", "value") == [
        ("k", "é"),
        (None, "�"),
    ]
    assert collect_rows(to_kafka_rows(spark.range(1))) == [('{"id":0}',)]
