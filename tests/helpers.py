"""Helpers for building synthetic log lines and tables and for comparing results."""

import math
import uuid
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wireloom.sources.streams import stream_parquet
from wireloom.sources.tables import SCHEMAS


def utc_time(text):
    """Parse a UTC timestamp, defaulting the date to 2020-06-30 if only a time is given."""
    return datetime.fromisoformat(text if "-" in text else f"2020-06-30 {text}")


def _to_log_timestamp(time):
    return f"2020/06/30 {time}" if len(time) == 8 and time[2] == ":" else time


def _build_csv_line(n_fields, fields):
    return ",".join(str(fields.get(index, "")) for index in range(n_fields))


def traffic_line(
    source="10.0.0.1",
    destination="192.0.2.9",
    start="09:00:05",
    sent=100,
    received=10,
    *,
    more=None,
    logged=None,
):
    fields = {
        0: "1",
        1: _to_log_timestamp(logged or start),
        2: "FW1",
        3: "TRAFFIC",
        4: "end",
        7: source,
        8: destination,
    }
    fields |= {
        14: "dns",
        22: 7,
        24: 5353,
        25: 53,
        29: "udp",
        30: "allow",
        32: sent,
        33: received,
    }
    return _build_csv_line(
        67,
        fields
        | {35: _to_log_timestamp(start), 44: 2, 45: 1, 46: "aged-out"}
        | (more or {}),
    )


def threat_line(
    source="10.0.0.1",
    destination="192.0.2.9",
    logged="09:00:08",
    severity="high",
    *,
    more=None,
):
    fields = {
        0: "1",
        1: _to_log_timestamp(logged),
        2: "FW1",
        3: "THREAT",
        4: "scan",
        7: source,
        8: destination,
        22: 7,
    }
    return _build_csv_line(
        78,
        fields
        | {31: '"example.test/a,b"', 32: "Probe(1)", 33: "any", 34: severity}
        | (more or {}),
    )


def flow_line(source, destination, start, received=1, sent=1):
    return f"{start},end,{source},22,{destination},80,dns,allow,aged-out,{received},{sent},udp,1,1,{start}"


def accept_line(
    connection_id, address="192.0.2.1", time="Dec 31 23:58:00", server="dirgate1"
):
    return f"{time} {server} slapd[7]: conn={connection_id} fd=9 ACCEPT from IP={address}:5001 (IP=0.0.0.0:389)"


def bind_line(connection_id, cn="u1", ou="staff"):
    return f'Dec 31 23:58:01 dirgate1 slapd[7]: conn={connection_id} op=0 BIND dn="cn={cn},ou={ou},o=x" method=128'


def result_line(connection_id, code=0, operation=0):
    return f"Dec 31 23:58:02 dirgate1 slapd[7]: conn={connection_id} op={operation} RESULT tag=97 err={code} text="


def close_line(connection_id, time="Dec 31 23:58:04"):
    return f"{time} dirgate1 slapd[7]: conn={connection_id} fd=9 closed"


def arrow_table(name, records):
    """Build an Arrow table from dictionaries using the named site table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def site_table(spark, name, records):
    return spark.createDataFrame(arrow_table(name, records), SCHEMAS[name])


def firewall_rows(lines, first_id=0):
    return [
        {"message_id": n, "arrived_at": utc_time("09:30:00"), "line": line}
        for n, line in enumerate(lines, first_id)
    ]


class FileStreamSource:
    """A streaming source for a site table, backed by a directory of Parquet files."""

    def __init__(self, spark, folder, name):
        self._spark = spark
        self._folder = Path(folder) / "inbox"
        self._name = name
        self._folder.mkdir()

    def deliver(self, records):
        pq.write_table(
            arrow_table(self._name, records),
            self._folder / f"{uuid.uuid4().hex}.parquet",
        )

    def stream(self):
        return stream_parquet(self._spark, str(self._folder), SCHEMAS[self._name])


def delete_last_commit(checkpoint_root):
    """Delete each query's latest commit file to simulate a crash between writing a batch and committing it."""
    for commits_dir in {
        path.parent for path in Path(checkpoint_root).glob("*/commits/[0-9]*")
    }:
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return path


def _sort_rows(rows):
    def sort_key(row):
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (value is None, repr(type(value)), 0 if value is None else value)
            for value in floats_last
        ]

    return sorted(rows, key=sort_key)


def _strip_timezone(value):
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def collect_rows(df, *columns):
    """Collect rows as sorted tuples (nulls last), with timestamps as naive UTC datetimes."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(
        zip(
            *(
                [_strip_timezone(value) for value in column.to_pylist()]
                for column in table.columns
            )
        )
    )


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query on the site tables in ``data_dir`` and return the column names and sorted rows."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        result = connection.sql(sql)
        return result.columns, _sort_rows(result.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, allowing a small tolerance for floating-point values."""

    def values_match(left, right):
        both_floats = isinstance(left, float) and isinstance(right, float)
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
            if both_floats
            else left == right
        )

    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"
