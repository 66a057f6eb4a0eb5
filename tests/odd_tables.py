"""Generators for small edge-case tables. All data is synthetic, and much of it is deliberately malformed."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from tests.helpers import (
    result_line,
    arrow_table,
    bind_line,
    close_line,
    flow_line,
    accept_line,
    threat_line,
    traffic_line,
)

ADDRESSES = (
    ["10.16.0.5"] * 4
    + [f"10.0.{n % 2}.{n}" for n in range(8)]
    + ["192.0.2.9", "110.0.0.1", " 10.0.0.1", "::1"]
)
ENDPOINTS = [f"site_ip_{n}" for n in (1, 1, 1, 2, 3, 10, "é", "😀", "～")] + [
    "SITE_IP_4",
    "",
    None,
]
ENDPOINTS += [f"ext_ip_{n}" for n in range(7)]
MACHINES = [
    "user1",
    "user1",
    "user4",
    "nuser1",
    "nuser8",
    '"user2"',
    "User1",
    "user10",
    "peer",
    "",
]
COUNTERS = [0, 0, 1, 7, 250, -3, 2**40, None]
COUNTER_TEXTS = [
    "0",
    "0",
    "5",
    "007",
    "-2",
    '"12"',
    str(2**40),
    "",
    "+1",
    " 1",
    "1.0",
    "٣",
    str(2**63),
]
SEVERITIES = ["informational", "low", "medium", "high", "critical", "High", "low "]
BAD_TIMES = [
    "",
    "soon",
    "2020/02/30 00:00:00",
    "2020/1/1 9:00:00",
    "2020/01/01 24:00:00",
    "2020-01-01 09:00:00",
]


def _random_time_near(rng, *base_times):
    """Return one of the base times shifted by a zero, boundary-value or random offset."""
    offset = rng.choice(
        [
            0,
            0,
            1,
            -1,
            59,
            60,
            299,
            300,
            301,
            600,
            -600,
            601,
            3600,
            rng.randint(-9000, 9000),
        ]
    )
    return datetime.fromisoformat(rng.choice(base_times)) + timedelta(seconds=offset)


def _random_key(rng, common_keys, rare_key_template):
    """Return a common or rare key. Rare keys have only a row or two, so valid rows cannot mask a malformed one."""
    return (
        rare_key_template.format(rng.randrange(150))
        if rng.random() < 0.4
        else rng.choice(common_keys)
    )


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_log_time(rng, *base_times):
    return (
        rng.choice(BAD_TIMES)
        if rng.random() < 0.08
        else f"{_random_time_near(rng, *base_times):%Y/%m/%d %H:%M:%S}"
    )


def _maybe_corrupt(rng, line):
    corrupted_variants = [
        line[: rng.randrange(len(line))],
        f" {line}\r\n",
        f"{line},surplus",
        "",
        " \t",
        None,
    ]
    return rng.choice(corrupted_variants) if rng.random() < 0.15 else line


def firewall_log(rng):
    base_times = ["2020-01-01 09:00"] * 5 + [
        "2020-01-01 15:00",
        "2020-01-01 00:00",
        "1970-01-01 00:00",
    ]
    lines = [
        traffic_line(start="2020/01/01 09:01:00", received=0, more={25: port})
        for port in range(21)
    ]
    lines.append(threat_line("10.8.8.8", logged="soon", severity="critical"))
    num_fixed_lines = len(lines)
    for _ in range(500):
        endpoints = [_random_key(rng, [*ADDRESSES, ""], "10.9.9.{}") for _ in range(2)]
        overrides = {
            22: rng.choice([1, 2, ""]),
            4: rng.choice(["end", '"a,""b"""', 'x""y', "THREAT", '""']),
        }
        if rng.random() < 0.3:
            overrides[31] = rng.choice(
                ['"a,TRAFFIC"', '"back\\"', "plain", '"never closed']
            )
            line = threat_line(
                *endpoints,
                _random_log_time(rng, *base_times),
                rng.choice(SEVERITIES),
                more=overrides,
            )
        else:
            overrides |= {
                30: rng.choice(["allow", "allow", "deny", ""]),
                14: rng.choice(["dns", "DNS", "dé\tv", ""]),
            }
            start = _random_log_time(rng, *base_times)
            logged = _random_log_time(rng, *base_times)
            line = traffic_line(
                *endpoints,
                start,
                *rng.choices(COUNTER_TEXTS, k=2),
                more=overrides,
                logged=logged,
            )
        lines.append(line)
    lines += rng.choices(lines, k=60)
    for message_id, line in enumerate(lines):
        arrived_at = _random_time_near(
            rng, "2020-01-01 12:00", "2020-01-01 00:00"
        ) + timedelta(milliseconds=rng.randrange(1000))
        yield {
            "message_id": message_id,
            "arrived_at": arrived_at,
            "line": line if message_id < num_fixed_lines else _maybe_corrupt(rng, line),
        }


def flow_lines(rng):
    day_by_file = {
        "a_11_27.csv": 27,
        "b_11_27.csv": 27,
        "a_11_9.csv": 9,
        "a_11_28.csv": 28,
        "a_11_31.csv": 30,
        "a.csv": 9,
    }
    for folder in ("normal", "abnormal", "other"):
        for file_name, day in day_by_file.items():
            for line_no in range(1, 25):
                start = _random_log_time(
                    rng, f"2018-11-{day:02} 00:00", f"2018-11-{day:02} 23:59"
                )
                line = flow_line(
                    *rng.choices(MACHINES, k=2), start, *rng.choices(COUNTER_TEXTS, k=2)
                )
                yield {
                    "folder": folder,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": _maybe_corrupt(rng, line),
                }
    yield {
        "folder": "normal",
        "file_name": "blank_11_20.csv",
        "line_no": 1,
        "line": " ",
    }


def site_flows(rng):
    day_by_file = {
        "f_a_10-18.csv": 18,
        "f_b_10-18.csv": 18,
        "f_a_10-24": 24,
        "f_a_10-30.csv": 30,
        "f_a_10-32": 31,
        "x": 26,
    }
    for _ in range(900):
        name, day = rng.choice(list(day_by_file.items()))
        start = _random_time_near(
            rng,
            f"2019-10-{day} 00:00",
            f"2019-10-{day} 12:00",
            f"2019-10-{day} 12:00",
            "1970-01-01",
        )
        yield {
            "file_name": name,
            "source_ip": _random_key(rng, ENDPOINTS, "site_ip_rare{}"),
            "dest_ip": _random_key(
                rng, ENDPOINTS, rng.choice(["site_ip_rare{}", "ext_ip_1"])
            ),
            "to_port": rng.choice(["53", None]),
            "application": _random_key(rng, ["dns", "DNS", None], "app{}"),
            "start_time": _maybe_null(
                rng, start + timedelta(milliseconds=rng.choice([0, 0, 400]))
            ),
            **{
                name: rng.choice(COUNTERS)
                for name in (
                    "byte_receive",
                    "byte_send",
                    "packet_receive",
                    "packet_send",
                )
            },
        }
    for minute in range(14):
        start = datetime(2019, 10, 18, 23, 55) + timedelta(
            seconds=60 * minute + rng.choice([0, 6])
        )
        yield {
            "file_name": "x",
            "source_ip": "site_ip_b",
            "dest_ip": "c",
            "to_port": "1",
            "start_time": start,
        }


def ldap_log(rng):
    times = [
        "Dec 31 23:59:59",
        "Jan  1 00:00:00",
        "Jan 1 08:59:59",
        "Jan 01 09:00:00",
        "Dec 31 21:00:00",
    ]
    times += ["Feb 29 01:00:00", "jan  1 00:00:00"]
    for log_dir in ("one", "two words"):
        for file_name in (
            "ldap.log.10",
            "ldap.log.9",
            "copy.9",
            "ldap.log.001",
            "ldap.log",
            "ldap.log.2.gz",
        ):
            for line_no in range(1, 95):
                conn_id = rng.choice(["1", "1", "2", "01", str(rng.randrange(40))])
                line = rng.choice(
                    [
                        accept_line(conn_id, rng.choice(ADDRESSES), rng.choice(times)),
                        accept_line(
                            conn_id,
                            rng.choice(ADDRESSES),
                            rng.choice(times),
                            rng.choice(["dirgate", "mirror"]),
                        ),
                        bind_line(
                            conn_id,
                            rng.choice(["u1", "é", "", " u"]),
                            rng.choice(["a,ou=b", "c9", "Gäste"]),
                        ),
                        close_line(conn_id, rng.choice(times)),
                        close_line(conn_id, rng.choice(times)),
                        result_line(
                            conn_id,
                            rng.choice([0, 49, "049", 32]),
                            rng.choice([0, 0, 0, 1]),
                        ),
                        result_line(conn_id, rng.choice([0, 49])),
                        f'{accept_line(conn_id)} dn="cn=all,ou=at once,o=x" closed',
                    ]
                )
                yield {
                    "log_dir": log_dir,
                    "file_name": file_name,
                    "line_no": line_no,
                    "line": _maybe_corrupt(rng, line),
                }


def topic_messages(rng):
    times = [
        "2019-12-30T12:30:00.000Z",
        "2019-12-30T23:30:00+08:00",
        "2019-12-30T12:30:00",
        "2019-02-30T00:00:00Z",
        5,
    ]
    topics = [
        "traffic_windowed_appearance",
        "threat_windowed_appearance",
        "threat_log",
        "Threat_log",
    ]
    for message_id in range(300):
        fields = {
            name: rng.choice(times) for name in ("window", "receive_time_timestamp")
        }
        fields |= {
            name: rng.choice([*ADDRESSES, None])
            for name in ("local_address", "threat_id", "severity")
        }
        for name in ("appearance", "bytes_received", "bytes_sent", "Appearance"):
            fields[name] = rng.choice(
                [1, -5, 2**40, 2**63, 1.0, "12", "", True, None, {"a": [1]}, [1]]
            )
        value = json.dumps(dict(rng.sample(sorted(fields.items(), key=str), 7)))
        topic = rng.choice(topics)
        value = rng.choice(
            [value] * 12
            + [f"[{value}]", value * 2, f"{value},{value}", "{'a':1}", "null", "{}"]
        )
        if message_id % 3 == 0:
            topic = rng.choice(["traffic_log_delimited", "threat_log_delimited"])
            value = ",".join(
                rng.choices([*COUNTER_TEXTS, '"a,b"', 'c"d'], k=rng.randint(5, 17))
            )
        value = _maybe_corrupt(rng, value)
        yield {
            "message_id": message_id,
            "topic": topic,
            "arrived_at": datetime(2019, 12, 30),
            "msg_value": value,
        }


def _generate_stored_rows(rng):
    for doc_id in range(400):
        event_time = _random_time_near(
            rng,
            "2019-12-29 06:00",
            "2019-12-29 09:00",
            "2019-12-29 12:00",
            "2019-12-29 12:00",
            "1970-01-01",
        )
        yield {
            "doc_id": doc_id,
            "stored_at": _random_time_near(rng, "2019-12-29 09:00", "2019-12-29 12:00"),
            "window_start": _maybe_null(rng, event_time),
            "receive_time": _maybe_null(rng, event_time),
            "local_address": _random_key(rng, [*ADDRESSES, "", None], "10.9.9.{}"),
            "threat_id": _random_key(rng, ["A(1)", "a(1)", "É(2)", None], "Rare({})"),
            "severity": _maybe_null(rng, rng.choice(SEVERITIES)),
            **{
                name: rng.choice(COUNTERS)
                for name in ("appearance", "bytes_received", "bytes_sent")
            },
        }


def traffic_changelog(rng):
    yield from _generate_stored_rows(rng)
    for minute in range(360):
        start = datetime(2019, 12, 29, 6) + timedelta(minutes=minute)
        measures = {
            "appearance": 7,
            "bytes_received": 2 + minute % 3,
            "bytes_sent": -1 - minute % 2,
        }
        yield {
            "doc_id": 1000 + minute,
            "stored_at": start,
            "window_start": start,
            "local_address": "busy",
            **measures,
        }


def sample_archive(rng):
    invalid_prefixes = [
        [],
        [],
        [],
        [float("nan")],
        [None],
        [1.5],
        [-0.1, float("nan")],
        [None, 2.0],
    ]
    labels = [
        [1, 0],
        [0, 1],
        [0, 1],
        [0, 0, 1],
        [0, 0],
        [1, 1],
        [1, None],
        [2, 0],
        [1, -1, 1],
        [],
        None,
    ]
    for sample_id in range(90):
        prefix = rng.choice(invalid_prefixes)
        yield {
            "sample_id": sample_id,
            "dataset_id": rng.choice([1, 1, 2, sample_id]),
            "split_name": rng.choice(["train", "test", "Train"]),
            "feature": rng.choice(["appearance", "appearance", "byte_send"]),
            "sample_day": _maybe_null(rng, date(2018, 9, rng.randint(1, 3))),
            "vector": rng.choice(
                [prefix + [0.25] * (1440 - len(prefix))] * 4 + [prefix, None]
            ),
            "one_hot": rng.choice(labels),
        }


def watched_hosts(rng):
    return (
        {"host": host}
        for host in (
            "site_ip_1",
            "site_ip_1",
            "user1",
            "site_ip_2 ",
            "retired",
            "c",
            "",
            None,
        )
    )


BUILDERS = {
    "firewall_log": firewall_log,
    "fleet_log": firewall_log,
    "flow_lines": flow_lines,
    "site_flows": site_flows,
    "ldap_log": ldap_log,
    "topic_messages": topic_messages,
    "traffic_changelog": traffic_changelog,
    "threat_changelog": _generate_stored_rows,
    "threat_store": _generate_stored_rows,
    "sample_archive": sample_archive,
    "watched_hosts": watched_hosts,
}


def write_edge_case_tables(output_dir, seed=1):
    for name, build in BUILDERS.items():
        pq.write_table(
            arrow_table(name, build(random.Random(f"{name}{seed}"))),
            f"{output_dir}/{name}.parquet",
        )
