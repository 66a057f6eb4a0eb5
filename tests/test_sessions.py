"""Test LDAP sessionisation against a sequential reference model. Accounts and addresses are synthetic."""

import csv
import os
import random

import pytest

from tests.helpers import (
    FileStreamSource,
    result_line,
    bind_line,
    close_line,
    delete_last_commit,
    accept_line,
    collect_rows,
    site_table,
    write_lines,
)
from wireloom.cli.main import main
from wireloom.jobs.session_files import read_daily_sessions
from wireloom.operators.ldap_events import DirectoryLog, parse_events, parse_logins
from wireloom.operators.ldap_sessions import (
    sessionise,
    filter_closed_sessions,
    login_attempts,
    find_unmatched_events,
)
from wireloom.sources.files import read_numbered_lines
from wireloom.sources.storage import list_paths
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.streaming.sessions import SessionStream
from wireloom.workspace import get_shared_folder

LOG = DirectoryLog("dirgate", 2019, rollover_month=1)
SESSION_COLUMNS = ("close_file", "close_line_no", "connection_id", "source_ip", "cn")
DIRECTORY_ARGS = ["--server", "dirgate", "--year", "2019", "--rollover-month", "1"]


class ReferenceLog:
    """Random rotated log files, oldest first, with expected sessions and unmatched events computed line by line."""

    def __init__(self, seed):
        self.files = []
        self.sessions = []
        self.problems = []
        self.running = {}
        rng = random.Random(seed)
        for suffix in (11, 10, 9, 2):
            positions = [(f"ldap.log.{suffix}", line_no) for line_no in range(1, 120)]
            self.files.append(
                [self._add_line(rng, *position) for position in positions]
            )
        self.problems += [
            (*session["place"], "never_closed", conn_id)
            for conn_id, session in self.running.items()
        ]

    def _add_line(self, rng, file_name, line_no):
        conn_id = rng.choice(["1", str(rng.randrange(25))])
        position = (file_name, line_no)
        tag = f"{file_name}-{line_no}"
        event_type = rng.choice(["open", "identity", "close"])
        session = self.running.get(conn_id)
        if (event_type == "open") == bool(session):
            self.problems.append(
                (
                    *position,
                    "repeated_open" if session else f"orphan_{event_type}",
                    conn_id,
                )
            )
        elif event_type == "open":
            self.running[conn_id] = {"place": position, "address": tag, "cn": None}
        elif event_type == "identity":
            session["cn"] = tag
        else:
            self.sessions.append(
                (
                    *position,
                    conn_id,
                    session["address"],
                    self.running.pop(conn_id)["cn"],
                )
            )
        line = {
            "open": accept_line(conn_id, tag),
            "identity": bind_line(conn_id, tag),
            "close": close_line(conn_id),
        }[event_type]
        return {
            "log_dir": "server",
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }


@pytest.mark.parametrize("block_lines", [1, 16, 1000])
def test_sessionisation_is_independent_of_block_size(spark, block_lines):
    reference = ReferenceLog(block_lines)
    lines = [line for file in reference.files for line in file]
    events_df = parse_events(site_table(spark, "ldap_log", reversed(lines)), LOG)
    assert collect_rows(
        filter_closed_sessions(sessionise(events_df, block_lines)), *SESSION_COLUMNS
    ) == sorted(reference.sessions)
    assert collect_rows(
        find_unmatched_events(events_df, block_lines).drop("log_dir")
    ) == sorted(reference.problems)


def test_open_sessions_persist_across_batches_restarts_and_retries(spark, tmp_path):
    reference = ReferenceLog(4)
    source = FileStreamSource(spark, tmp_path, "ldap_log")
    session_stream = SessionStream(spark, str(tmp_path / "sessions"), LOG)

    def process_available():
        with StreamingQueryGroup(spark, str(tmp_path / "checkpoints")) as query_group:
            session_stream.start(query_group, source.stream())

    for batch in (reference.files[:1], reference.files[1:3], reference.files[3:]):
        for file in batch:
            source.deliver(file)
        process_available()
    delete_last_commit(tmp_path / "checkpoints")
    process_available()
    assert collect_rows(session_stream.closed_sessions(), *SESSION_COLUMNS) == sorted(
        reference.sessions
    )
    assert collect_rows(session_stream.running_after(2), "connection_id") == [
        (conn_id,) for conn_id in sorted(reference.running)
    ]


@pytest.mark.parametrize("block_lines", [2, 1000])
def test_login_attempt_pairs_first_bind_of_operation_with_next_result(
    spark, block_lines
):
    answered = [
        bind_line(1, "x"),
        accept_line(1),
        result_line(1, 1),
        bind_line(1, "a"),
        bind_line(1, "b"),
        result_line(1, 49),
        result_line(1, 2),
    ]
    unanswered = [
        close_line(1),
        accept_line(1),
        bind_line(1, "c"),
        close_line(1),
        result_line(1, 3),
    ]
    unclosed = [
        accept_line(1, "192.0.2.2"),
        accept_line(1, "192.0.2.3"),
        bind_line(1, "d"),
        result_line(1, 4, operation=1),
        result_line(1),
    ]
    numbered_lines = enumerate([*answered, *unanswered, *unclosed], 1)
    records = [
        {"log_dir": "s", "file_name": "log.1", "line_no": line_no, "line": line}
        for line_no, line in numbered_lines
    ]
    lines_df = site_table(spark, "ldap_log", records)
    attempts_df = login_attempts(
        parse_events(lines_df, LOG), parse_logins(lines_df, LOG), block_lines
    )
    assert collect_rows(attempts_df, "source_ip", "account", "code") == [
        ("192.0.2.1", "cn=a,ou=staff,o=x", "49"),
        ("192.0.2.2", "cn=d,ou=staff,o=x", "0"),
    ]


def collect_login_attempts(spark, lines, block_lines):
    columns = ("log_dir", "file_name", "line_no", "line")
    lines_df = site_table(
        spark, "ldap_log", [dict(zip(columns, line, strict=True)) for line in lines]
    )
    attempts_df = login_attempts(
        parse_events(lines_df, LOG), parse_logins(lines_df, LOG), block_lines
    )
    return collect_rows(attempts_df, "source_ip", "account", "code")


@pytest.mark.parametrize("block_lines", [1, 1000])
def test_login_attempts_handle_null_duplicate_and_merged_lines(spark, block_lines):
    # The malformed lines are synthetic.
    login_lines = [
        accept_line(1),
        bind_line(1, "twice"),
        result_line(1, 49),
        close_line(1),
    ]
    malformed_lines = [
        accept_line(1),
        f"{bind_line(1, 'merged')} conn=1 op=0 RESULT tag=97 err=1 text=",
        None,
        "",
        result_line(1, 2),
    ]
    lines = [
        ("s", "log.3", n, line)
        for n, line in enumerate([*login_lines, *malformed_lines, close_line(1)], 1)
    ] * 2
    lines += [(None, "log.3", n, line) for n, line in enumerate(login_lines, 1)]
    lines += [
        ("s", "log.2", None, accept_line(1)),
        ("s", "log.2", 1, bind_line(1, "unopened")),
        ("s", "log.2", 2, result_line(1)),
    ]
    lines += [
        ("s", "log.2", 3, accept_line(1)),
        ("s", "log.2", 4, bind_line(1, "cut off")),
    ]
    lines += [("s", "log.1", None, close_line(1)), ("s", "log.1", 1, result_line(1))]
    assert collect_login_attempts(spark, lines, block_lines) == [
        ("192.0.2.1", "cn=merged,ou=staff,o=x", "2"),
        ("192.0.2.1", "cn=twice,ou=staff,o=x", "49"),
    ]
    assert collect_login_attempts(spark, [], block_lines) == []


def test_hot_key_handling_does_not_change_login_attempts(spark):
    rng, lines = random.Random(5), []
    for n in range(1200):
        conn_id = rng.choice([1, rng.randrange(12)])
        login_lines = [
            bind_line(conn_id, f"u{n}"),
            result_line(conn_id, n),
            result_line(conn_id, n, operation=1),
        ]
        line = rng.choice(
            [
                accept_line(conn_id, f"client{n}"),
                close_line(conn_id),
                *login_lines,
                *login_lines,
            ]
        )
        lines.append(("s", f"log.{11 - n // 400}", n % 400 + 1, line))
    no_hot_keys, one_hot_key, many_hot_keys = (
        collect_login_attempts(spark, lines, block_lines)
        for block_lines in (5000, 300, 7)
    )
    assert len(no_hot_keys) > 20 and no_hot_keys == one_hot_key == many_hot_keys


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    spark_session = spark.newSession()
    spark_session.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    file_names = ("a b+c%.2", "ldap.log.1")
    for name in file_names:
        write_lines(tmp_path / "my server" / name, range(1, 2001))
    lines_df = read_numbered_lines(
        spark_session, [str(tmp_path / "my server")], "log_dir"
    )
    assert collect_rows(lines_df) == [
        ("my server", name, n, str(n)) for name in file_names for n in range(1, 2001)
    ]


OLDER_LINES = [
    accept_line(1),
    bind_line(1),
    accept_line(1, "192.0.2.9"),
    bind_line(1, " u2", 'a,ou="b",c'),
    close_line(1),
    accept_line(2, "192.0.2.2"),
]
NEWER_LINES = [
    bind_line(2, ou="class9"),
    close_line(2, "Jan  1 00:00:02"),
    close_line(3),
    accept_line(1, time="Jan  2 00:00:04"),
]


def test_daily_file_merge_is_idempotent(spark, tmp_path):
    log_dir = tmp_path / "server1"
    output_dir = tmp_path / "daily"
    write_lines(log_dir / "ldap.log.11", [accept_line(5), close_line(5)])
    write_lines(log_dir / "ldap.log.10", OLDER_LINES)
    write_lines(log_dir / "ldap.log.9", NEWER_LINES)
    write_lines(log_dir / "ldap.log", [close_line(1)])
    for _ in range(2):
        main(
            [
                "ldap-sessions",
                "--logs",
                str(log_dir),
                "--output",
                str(output_dir),
                *DIRECTORY_ARGS,
            ],
            spark,
        )
    actual = [
        (
            path.parent.name,
            row["connection_id"],
            row["source_ip"],
            row["cn"],
            row["ou"],
            row["finished_time"],
        )
        for path in output_dir.glob("log_dir=server1/*/*.csv")
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert sorted(actual) == [
        (
            "record_day=2019-12-31",
            "1",
            "192.0.2.1",
            " u2",
            '"b",c',
            "2019-12-31 23:58:04",
        ),
        ("record_day=2019-12-31", "5", "192.0.2.1", "", "", "2019-12-31 23:58:04"),
        ("record_day=2020-01-02", "2", "192.0.2.2", "", "", "2020-01-01 00:00:02"),
    ]


def test_follow_ldap_processes_text_files_incrementally(spark, tmp_path):
    output_dir = str(tmp_path / "sessions")
    cli_args = [
        "follow-ldap",
        "--logs",
        f"{tmp_path}/logs/*/ldap.log.*",
        "--output",
        output_dir,
        *DIRECTORY_ARGS,
    ]
    for name, lines in (
        ("ldap.log.10", OLDER_LINES),
        ("ldap.log.9", []),
        ("ldap.log.8", NEWER_LINES),
    ):
        path = write_lines(tmp_path / "logs" / "server 1" / name, lines)
        if lines is NEWER_LINES:
            # A file restored from an archive keeps its original modification time.
            os.utime(path, (1e9, 1e9))
        main([*cli_args, "--checkpoints", str(tmp_path / "checkpoints")], spark)
    sessions_df = SessionStream(spark, output_dir, LOG).closed_sessions()
    durations = collect_rows(
        sessions_df, "log_dir", "connection_id", "duration_seconds"
    )
    assert durations == [("server 1", "1", 4), ("server 1", "2", 122)]


def test_servers_with_same_log_directory_name_are_not_merged(spark, tmp_path):
    for server_id in (1, 2):
        lines = [
            accept_line(1, f"192.0.2.{server_id}"),
            bind_line(1, f"u{server_id}"),
            close_line(1),
        ]
        write_lines(tmp_path / f"s{server_id}" / "ldap" / "ldap.log.1", lines)
    output_dir = str(tmp_path / "daily")
    log_dirs = [f"{tmp_path}/s1/ldap", f"{tmp_path}/s2/ldap"]
    main(
        ["ldap-sessions", "--logs", *log_dirs, "--output", output_dir, *DIRECTORY_ARGS],
        spark,
    )
    actual = collect_rows(
        read_daily_sessions(spark, output_dir), "log_dir", "source_ip", "cn"
    )
    assert actual == [("s1/ldap", "192.0.2.1", "u1"), ("s2/ldap", "192.0.2.2", "u2")]


def test_sessions_are_emitted_exactly_once_after_rename_rotation_and_batch_failure(
    spark, tmp_path
):
    log_dir = tmp_path / "s1" / "ldap"
    output_dir = str(tmp_path / "sessions")
    cli_args = [
        "follow-ldap",
        "--logs",
        f"{tmp_path}/s*/ldap/ldap.log*",
        "--output",
        output_dir,
        *DIRECTORY_ARGS,
    ]
    cli_args += ["--checkpoints", str(tmp_path / "checkpoints")]
    for run_no in (1, 2, 3):
        if run_no > 1:
            (log_dir / "ldap.log.1").replace(log_dir / "ldap.log.2")
        write_lines(
            log_dir / "ldap.log.1",
            [
                accept_line(run_no),
                close_line(run_no),
                close_line(9),
                accept_line(9, f"192.0.2.{run_no}"),
            ],
        )
        main(cli_args, spark)
    (tmp_path / "checkpoints" / "ldap_files" / "version=3" / "_SUCCESS").unlink()
    main(cli_args, spark)
    actual = collect_rows(
        SessionStream(spark, output_dir, LOG).closed_sessions(),
        "log_dir",
        "connection_id",
        "source_ip",
    )
    expected = [("1", 1), ("2", 1), ("3", 1), ("9", 1), ("9", 2)]
    assert actual == [
        ("s1/ldap", conn_id, f"192.0.2.{client}") for conn_id, client in expected
    ]
    assert list_paths(spark, get_shared_folder(spark), "wireloom/rotated-lines-*") == []
