"""Tests for firewall log parsing, aggregation and serialization against hand-computed results."""

import json

from tests.helpers import (
    utc_time,
    firewall_rows,
    collect_rows,
    site_table,
    threat_line,
    traffic_line,
)
from wireloom.jobs.records import quarantine_damaged
from wireloom.layouts import THREAT, TRAFFIC
from wireloom.operators.firewall import (
    minute_totals,
    parse_records,
    find_naive_parse_mismatches,
)
from wireloom.operators.messages import record_topic


def make_firewall_log(spark, *lines):
    return site_table(spark, "firewall_log", firewall_rows(lines))


def test_records_are_aggregated_by_local_address(spark):
    log_df = make_firewall_log(
        spark,
        traffic_line("10.1.1.1", "203.0.113.9", "09:00:05", 100, 10),
        traffic_line("203.0.113.9", "10.1.1.1", "09:00:59", 50, 30),
        traffic_line("10.1.1.1", "10.2.2.2", "09:02:00", 2**40, 10),
        traffic_line("110.1.1.1", "203.0.113.9", "09:01:00", 5, ""),
        traffic_line("10.1.1.1", "203.0.113.9", "bad", 1, 1),
    )
    records_df = parse_records(log_df, TRAFFIC)
    assert records_df.count() == 5
    assert collect_rows(minute_totals(records_df, TRAFFIC).drop("window_unix_ts")) == [
        ("10.1.1.1", utc_time("09:00:00"), 2, 40, 150),
        ("10.1.1.1", utc_time("09:02:00"), 1, 10, 2**40),
        ("203.0.113.9", utc_time("09:01:00"), 1, None, 5),
    ]
    assert (
        collect_rows(
            parse_records(log_df, TRAFFIC, network=r"203\..*"), "local_address"
        ).count(("203.0.113.9",))
        == 4
    )


def test_total_is_null_on_bigint_overflow(spark):
    records_df = parse_records(
        make_firewall_log(spark, *[traffic_line(sent=2**63 - 1)] * 2), TRAFFIC
    )
    assert collect_rows(minute_totals(records_df, TRAFFIC), *TRAFFIC.measures) == [
        (2, 20, None)
    ]


def test_quoted_url_does_not_shift_fields_or_change_log_type(spark):
    log_df = make_firewall_log(
        spark, threat_line(more={31: '"example.test/a,TRAFFIC"'})
    )
    assert collect_rows(parse_records(log_df, THREAT), "severity") == [("high",)]
    assert collect_rows(parse_records(log_df, THREAT, quoted=False), "severity") == [
        ("any",)
    ]
    assert parse_records(log_df, TRAFFIC).isEmpty()
    assert collect_rows(
        find_naive_parse_mismatches(log_df), "log_type", "difference", "first_field"
    ) == [
        ("THREAT", "changed", 32),
        ("TRAFFIC", "misrouted", None),
    ]


def test_invalid_lines_are_quarantined_with_first_validation_error(spark, tmp_path):
    status_by_line = {
        " \t": "blank",
        traffic_line(more={3: "traffic"}): "other_type",
        threat_line(logged="bad").removesuffix(","): "short",
        traffic_line("192.0.2.1", start="bad"): "bad_time",
        traffic_line("192.0.2.1", sent="many"): "no_local_end",
        traffic_line(sent="many"): "bad_counter",
        threat_line(): "ok",
    }
    counts_df = quarantine_damaged(
        make_firewall_log(spark, *status_by_line), str(tmp_path / "quarantine")
    )
    assert collect_rows(counts_df) == sorted(
        (utc_time("09:00:00"), status, 1) for status in status_by_line.values()
    )
    quarantined_rows = collect_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        "message_id",
        "line",
        "verdict",
    )
    assert (
        quarantined_rows
        == [
            (message_id, *case)
            for message_id, case in enumerate(status_by_line.items())
        ][:-1]
    )


def test_record_serialization_round_trip(spark):
    edge_case_line = traffic_line(
        "", "", "bad", sent="", more={14: '"é ""x"" \\ \x1f\t/"'}
    )
    records_df = parse_records(
        make_firewall_log(spark, traffic_line(), edge_case_line).drop("arrived_at"),
        TRAFFIC,
    )
    topic = record_topic(TRAFFIC)
    messages_df = topic.encode(records_df, "message_id")
    assert collect_rows(topic.decode(messages_df)) == collect_rows(records_df)
    (_, key, value), (_, edge_case_key, edge_case_value) = collect_rows(messages_df)
    assert (key, edge_case_key) == ('{"local_address":"10.0.0.1"}', "{}")
    assert json.loads(value)["start_time_timestamp"] == "2020-06-30T09:00:05.000Z"
    assert (
        r'"application":"é \"x\" \\ \u001F\t/"' in edge_case_value
        and "bytes_sent" not in edge_case_value
    )
