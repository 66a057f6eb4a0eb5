"""Boundary tests for the detection thresholds."""

from datetime import timedelta
from itertools import accumulate

from pyspark.sql import functions as F

from tests.helpers import (
    utc_time,
    firewall_rows,
    collect_rows,
    site_table,
    threat_line,
    traffic_line,
)
from wireloom.analytics.behaviour import detect_beacons, volume_spikes
from wireloom.analytics.threats import scans, traffic_context
from wireloom.layouts import TRAFFIC
from wireloom.operators.firewall import parse_mixed_records, parse_records


def make_flows_df(spark, seconds_by_host):
    start = utc_time("23:55:00")
    records = [
        {
            "source_ip": f"site_ip {host}",
            "dest_ip": "out",
            "to_port": "1",
            "start_time": start + timedelta(seconds=s),
        }
        for host, seconds in seconds_by_host.items()
        for s in seconds
    ]
    return site_table(spark, "site_flows", records)


def test_beacon_detection_thresholds(spark):
    gaps_by_host = {
        "twelve contacts": [30] * 11,
        "eleven contacts and a repeat": [30] * 10 + [0],
        "too fast": [29] * 20,
        "four in five": [100] * 10 + [90, 110] + [111] * 3,
        "fewer steady": [100] * 10 + [89, 110] + [111] * 3,
        "lower middle": [100, 110] * 6,
    }
    beacons_df = detect_beacons(
        make_flows_df(
            spark,
            {host: accumulate(gaps, initial=0) for host, gaps in gaps_by_host.items()},
        )
    )
    assert collect_rows(
        beacons_df, "source_ip", "contacts", "period_seconds", "steady_gaps"
    ) == [
        ("site_ip four in five", 16, 100, 12),
        ("site_ip lower middle", 13, 100, 12),
        ("site_ip twelve contacts", 12, 30, 11),
    ]


def test_beacon_detection_handles_null_empty_and_duplicate_input(spark):
    channel = {"source_ip": "site_ip 1", "dest_ip": "out", "to_port": "1"}
    periodic_flows = [
        channel | {"start_time": utc_time("23:55:00") + timedelta(minutes=n)}
        for n in range(12)
    ]
    overrides = [
        {},
        {},
        {"dest_ip": "", "to_port": ""},
        *({name: None} for name in periodic_flows[0]),
    ]
    flows_df = site_table(
        spark,
        "site_flows",
        [flow | override for flow in periodic_flows for override in overrides],
    )
    assert collect_rows(detect_beacons(flows_df)) == [
        ("site_ip 1", "", "", 12, 60, 11),
        ("site_ip 1", "out", "1", 12, 60, 11),
    ]
    assert collect_rows(detect_beacons(site_table(spark, "site_flows", []))) == []


def test_beacon_detection_is_unaffected_by_hot_keys(spark):
    hourly_offsets = range(0, 100 * 3600, 3600)
    skewed_df = make_flows_df(
        spark,
        {"hot": hourly_offsets, "hot and unsteady": [30 * n**2 for n in range(100)]},
    )
    skewed_df = skewed_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(1000)))
    ).drop("copy")
    beacons_df = detect_beacons(
        skewed_df.unionByName(make_flows_df(spark, {"ordinary": hourly_offsets}))
    )
    assert collect_rows(
        beacons_df, "source_ip", "contacts", "period_seconds", "steady_gaps"
    ) == [
        ("site_ip hot", 100, 3600, 99),
        ("site_ip ordinary", 100, 3600, 99),
    ]


def test_volume_spike_thresholds(spark):
    # Four flows every other hour give a mean of 2 and a standard deviation of 2, so the threshold is exactly 10.
    baseline = {hour: 4 for hour in range(0, 168, 2)}
    counts = {
        "on the limit": baseline | {168: 10},
        "above the limit": baseline | {168: 11},
        "known too briefly": {1: 1, 168: 50},
        "silent all week": {0: 1, 169: 10},
        "too few": {0: 1, 169: 9},
    }
    flows_df = make_flows_df(
        spark,
        {
            host: [3600 * h for h in by_hour for _ in range(by_hour[h])]
            for host, by_hour in counts.items()
        },
    )
    assert collect_rows(volume_spikes(flows_df).drop("hour_start")) == [
        ("site_ip above the limit", 11, 2.0, 2.0),
        ("site_ip silent all week", 10, 0.0, 0.0),
    ]


def test_scan_detection_thresholds(spark):
    def make_probe(source, port, start="09:00:00", received=0):
        return traffic_line(source, start=start, received=received, more={25: port})

    lines = [
        make_probe(source, port) for source in ("enough", "short") for port in range(19)
    ]
    lines += [make_probe("enough", "00", "09:04:59"), make_probe("enough", 0)]
    lines += [
        make_probe("short", 0),
        make_probe("short", 20, "09:05:00"),
        make_probe("short", 21, received=""),
        make_probe("short", ""),
    ]
    scans_df = scans(
        parse_records(site_table(spark, "firewall_log", firewall_rows(lines)), TRAFFIC)
    )
    assert collect_rows(scans_df) == [("enough", utc_time("09:00:00"), 20, 1, 20, 21)]


def test_threat_context_window_spans_midnight(spark):
    start_times = [
        utc_time("00:00:00") + timedelta(seconds=offset)
        for offset in (-601, -600, -1, 0, 599, 600)
    ]
    lines = [
        traffic_line(start=f"{start:%Y/%m/%d %H:%M:%S}", sent=10**n)
        for n, start in enumerate(start_times)
    ]
    log_df = site_table(
        spark, "firewall_log", firewall_rows([threat_line(logged="00:00:00"), *lines])
    )
    assert collect_rows(traffic_context(parse_mixed_records(log_df))) == [
        (0, "10.0.0.1", utc_time("00:00:00"), 2, 2, 110, 11_000)
    ]
