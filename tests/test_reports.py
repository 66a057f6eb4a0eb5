"""Test report edge cases on small synthetic inputs with hand-computed expected results."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    arrow_table,
    utc_time,
    close_line,
    firewall_rows,
    flow_line,
    accept_line,
    collect_rows,
    threat_line,
    traffic_line,
)
from wireloom.plans import directory, hosts, learning, reports

DAY = date(2020, 6, 30)
NEXT_DAY = date(2020, 7, 1)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, table, records):
        pq.write_table(arrow_table(table, records), tmp_path / f"{table}.parquet")
        return collect_rows(query(spark, str(tmp_path)))

    return run_report


def make_flow_rows(*flows):
    return [
        {
            "file_name": "f",
            "source_ip": src,
            "dest_ip": dst,
            "start_time": time and utc_time(time),
        }
        for src, dst, time in flows
    ]


def test_host_daily_profile(report):
    lines = [
        *[traffic_line(start="23:59:59", sent=5, received="")] * 2,
        traffic_line("192.0.2.7", "10.0.0.1", sent=1, received=2, more={30: "Allow"}),
        traffic_line(destination="", sent=0, received=0, more={30: ""}),
        traffic_line(start="never"),
        *(
            threat_line(severity=level)
            for level in ("informational", "medium", "CRITICAL")
        ),
        threat_line(logged="2020/07/01 00:00:00", severity="High"),
    ]
    assert report(reports.host_daily_profile, "firewall_log", firewall_rows(lines)) == [
        ("10.0.0.1", DAY, 4, 1, 11, 2, 2, 3, "medium"),
        ("10.0.0.1", NEXT_DAY, 0, 0, 0, 0, 0, 1, None),
    ]


def test_subnet_traffic_rollup(report):
    bytes_by_source = {"10.0.1.1": 1, "10.0.1.20": 2, "10.0.10.1": "", "110.0.1.1": 8}
    lines = [
        traffic_line(source, sent=sent, received=1)
        for source, sent in bytes_by_source.items()
    ]
    assert report(
        reports.subnet_traffic_rollup, "firewall_log", firewall_rows([*lines, lines[0]])
    ) == [
        (DAY, "host", "10.0.1.1", 1, 2, 2, 2),
        (DAY, "host", "10.0.1.20", 1, 1, 2, 1),
        (DAY, "host", "10.0.10.1", 1, 1, 0, 1),
        (DAY, "site", "all", 3, 4, 4, 4),
        (DAY, "subnet", "10.0.1", 2, 3, 4, 3),
        (DAY, "subnet", "10.0.10", 1, 1, 0, 1),
    ]


def test_application_mix(report):
    lines = [
        traffic_line(sent=2, received=1, start="never"),
        traffic_line(sent=1, received="", more={14: "DNS", 30: "deny"}),
        traffic_line(destination="10.0.0.2", sent=0, received=0),
        traffic_line("", "10.0.0.2", sent=4, received=0, more={29: ""}),
        traffic_line("192.0.2.1", "", sent=5, received=0),
    ]
    assert report(reports.application_mix, "firewall_log", firewall_rows(lines)) == [
        ("inbound", "dns", None, 1, 0, 1, 4, 1.0),
        ("internal", "dns", "udp", 1, 0, 1, 0, None),
        ("outbound", "DNS", "udp", 1, 1, 1, 1, 0.25),
        ("outbound", "dns", "udp", 1, 0, 1, 3, 0.75),
        ("transit", "dns", "udp", 1, 0, 0, 5, 1.0),
    ]


def test_hourly_top_talkers(report):
    versions = [
        ("z", "09:00:00", 5, 1),
        ("z", "09:00:00", 2, 3),
        ("z", "09:59:00", None, 2),
        (None, "09:00:00", 99, 0),
    ]
    versions += [
        *((f"h{n}", "09:30:00", 1, None) for n in range(2, 12)),
        ("idle", "10:00:00", None, None),
    ]
    columns = ("local_address", "window_start", "bytes_sent", "bytes_received")
    records = [
        dict(zip(columns, (host, utc_time(minute), *byte_counts)))
        for host, minute, *byte_counts in versions
    ]
    tied_rows = [
        (utc_time("09:00:00"), rank, f"h{n}", 1, 0.05)
        for rank, n in enumerate([10, 11, *range(2, 9)], 2)
    ]
    expected = [
        (utc_time("09:00:00"), 1, "z", 10, 0.5),
        *tied_rows,
        (utc_time("10:00:00"), 1, "idle", 0, None),
    ]
    assert report(reports.hourly_top_talkers, "traffic_changelog", records) == expected


def test_ldap_peak_concurrency(report):
    intervals = [
        ("30 23:00:00", "31 09:10:00"),
        ("31 09:10:00", "31 09:10:00"),
        ("31 09:20:00", "31 09:19:59"),
    ]
    intervals += [
        ("31 09:30:00", "31 09:59:59"),
        ("31 09:40:00", "31 09:41:00"),
        ("31 10:00:00", "31 10:00:01"),
    ]
    lines = [
        line
        for n, (start, end) in enumerate(intervals)
        for line in (accept_line(n, time=f"Dec {start}"), close_line(n, f"Dec {end}"))
    ]
    records = [
        {"log_dir": "s", "file_name": "log.1", "line_no": n, "line": line}
        for n, line in enumerate(lines, 1)
    ]
    assert report(directory.ldap_peak_concurrency, "ldap_log", records) == [
        ("s", utc_time("2019-12-30 23:00"), 1, 1, utc_time("2019-12-30 23:00")),
        ("s", utc_time("2019-12-31 09:00"), 3, 2, utc_time("2019-12-31 09:10")),
        ("s", utc_time("2019-12-31 10:00"), 1, 1, utc_time("2019-12-31 10:00")),
    ]


def test_new_peer_counts(report):
    first_day = [
        ("site_ip_1", "a", "23:59:59"),
        ("a", "site_ip_1", "09:00:00"),
        ("site_ip_1", "site_ip_1", "09:00:00"),
    ]
    next_day = [
        ("site_ip_1", peer, "2020-07-01 00:00")
        for peer in ("a", "A", "site_ip_2", None)
    ]
    assert report(
        hosts.new_peer_counts,
        "site_flows",
        make_flow_rows(*first_day, ("site_ip_1", "A", None), *next_day),
    ) == [
        ("site_ip_1", DAY, 1, 1),
        ("site_ip_1", NEXT_DAY, 3, 2),
        ("site_ip_2", NEXT_DAY, 1, 1),
    ]


def test_daily_rhythm_drift(report):
    hours_by_day = {
        "06-01": [0],
        "06-02": [0, 0],
        "06-20": [0] * 3 + [23] * 4,
        "06-21": [1],
    }
    flows = [
        ("site_ip_1", "site_ip_1", f"2020-{day} {hour:02}:59")
        for day in hours_by_day
        for hour in hours_by_day[day]
    ]
    assert report(
        hosts.daily_rhythm_drift,
        "site_flows",
        make_flow_rows(*flows, ("site_ip_2", "a", "09:00:00")),
    ) == [
        ("site_ip_1", date(2020, 6, 2), date(2020, 6, 1), 2, pytest.approx(1)),
        ("site_ip_1", date(2020, 6, 20), date(2020, 6, 2), 7, pytest.approx(0.6)),
        ("site_ip_1", date(2020, 6, 21), date(2020, 6, 20), 1, 0),
    ]


def test_cohort_rhythm_comparison(report):
    start_times = [
        (27, "00:59:00"),
        (27, "00:59:30"),
        (27, "01:00:00"),
        (28, "05:00:00"),
    ]
    records = [
        {
            "folder": "abnormal",
            "file_name": f"a_11_{day}.csv",
            "line": flow_line("user1", "x", f"2018/11/{day} {time}"),
        }
        for day, time in start_times
    ]
    means = report(learning.cohort_rhythm_comparison, "flow_lines", records)
    # Each hourly mean covers 4 machines x 60 minutes and excludes the held-out day and the normal cohort.
    assert len(means) == 72 and {normal for *_, normal in means} == {None}
    assert [abnormal for _, _, abnormal, _ in means[:24]] == pytest.approx(
        [1 / 240, 0.5 / 240] + [0] * 22
    )
