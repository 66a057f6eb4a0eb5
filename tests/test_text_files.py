"""Check that the site's raw tables give the same results when exported to their original text file format."""

import random
from collections import defaultdict

import pyarrow.parquet as pq

from tests.helpers import (
    assert_same_rows,
    accept_line,
    collect_rows,
    run_duckdb_query,
    traffic_line,
    write_lines,
)
from wireloom.cli.main import main
from wireloom.jobs.session_files import read_daily_sessions
from wireloom.jobs.training_sets import read_samples
from wireloom.layouts import TRAFFIC
from wireloom.operators.firewall import parse_records
from wireloom.operators.flows import parse_flows
from wireloom.operators.ldap_events import parse_events
from wireloom.operators.series import explode_slots
from wireloom.plans import directory_sql, records_sql, site, training_sql
from wireloom.sources.files import read_numbered_lines


def export_text_files(table_path, folder_column, output_dir):
    """Export a table of numbered lines to text files, with one directory per value of ``folder_column``."""
    lines_by_path = defaultdict(list)
    for row in pq.read_table(table_path).sort_by("line_no").to_pylist():
        lines_by_path[output_dir / row[folder_column] / row["file_name"]].append(
            (row["line"] or "").rstrip("\r\n")
        )
    return sorted(
        {str(write_lines(path, lines).parent) for path, lines in lines_by_path.items()}
    )


def assert_matches(actual_df, data_dir, sql):
    columns, expected = run_duckdb_query(data_dir, sql)
    assert_same_rows(collect_rows(actual_df, *columns), expected)


def test_firewall_records(spark, data_dir, tmp_path):
    lines = (
        pq.read_table(f"{data_dir}/firewall_log.parquet")["line"]
        .drop_null()
        .to_pylist()
    )
    log_path = str(write_lines(tmp_path / "firewall.log", lines))
    output = str(tmp_path / "records")
    main(
        ["records", "--type", "threat", "--input", log_path, "--output", output], spark
    )
    expected_sql = f"SELECT * EXCLUDE (message_id) FROM ({records_sql.THREAT_RECORDS})"
    assert_matches(spark.read.parquet(output), data_dir, expected_sql)


def test_cohort_set(spark, data_dir, tmp_path):
    abnormal_dir, normal_dir = export_text_files(
        f"{data_dir}/flow_lines.parquet", "folder", tmp_path
    )
    output = str(tmp_path / "set")
    date_args = ["--year", "2018", "--test-days", "2018-11-28", "2018-11-29"]
    main(
        [
            "cohort-set",
            "--abnormal",
            abnormal_dir,
            "--normal",
            normal_dir,
            "--samples",
            output,
            *date_args,
        ],
        spark,
    )
    assert_matches(
        explode_slots(read_samples(spark, output), "scaled"),
        data_dir,
        training_sql.COHORT_TRAINING_SET,
    )


def test_directory_sessions(spark, data_dir, tmp_path):
    log_dirs = export_text_files(f"{data_dir}/ldap_log.parquet", "log_dir", tmp_path)
    output = str(tmp_path / "daily")
    log_args = ["--server", "dirgate", "--year", "2019", "--rollover-month", "1"]
    main(["ldap-sessions", "--logs", *log_dirs, "--output", output, *log_args], spark)
    assert_matches(
        read_daily_sessions(spark, output), data_dir, directory_sql.DAILY_SESSIONS
    )


def test_parsers_tolerate_invalid_utf8(spark, tmp_path):
    # Synthetic corruption: random bytes and truncated multi-byte characters around and within otherwise valid lines.
    rng = random.Random(8)
    garbage = [
        rng.randbytes(30).translate(None, b'\r\n,"') + tail
        for tail in (b"\xf0", b"\xe2\x82", b"\x80") * 20
    ]
    templates = [
        traffic_line(more={0: " @", 14: '"@"', 66: "@ "}),
        f"{accept_line(1)} @",
    ]
    lines = [
        line.encode().replace(b"@", noise)
        for noise in garbage
        for line in (*templates, "@")
    ]
    (tmp_path / "log.1").write_bytes(b"\n".join(lines))
    lines_df = read_numbered_lines(spark, [str(tmp_path)], "log_dir")
    assert (
        collect_rows(parse_records(lines_df, TRAFFIC), "bytes_sent", "application")[59][
            0
        ]
        == 100
    )
    assert len(collect_rows(parse_events(lines_df, site.DIRECTORY_LOG))) == 60
    assert len(collect_rows(parse_flows(lines_df))) == 180
