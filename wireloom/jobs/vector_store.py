"""Storage for the traffic, threat and severity vector tables, each partitioned by time range."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.times import TimeRange, as_utc
from wireloom.layouts import THREAT, TRAFFIC, LogType
from wireloom.operators.messages import vector_topic
from wireloom.operators.vectors import (
    RANGE_KEY,
    Ranges,
    rolling_vectors,
    severity_vectors,
)
from wireloom.small_tables import create_local_table
from wireloom.sources.storage import (
    LARGE_ROW_WRITE_OPTIONS,
    list_paths,
    make_folder,
    replace_partitions,
)
from wireloom.sources.streams import stream_parquet
from wireloom.workspace import run_concurrently

SEVERITY = "severity"
SEVERITY_SCHEMA = (
    "address string, start timestamp, `end` timestamp, feature array<bigint>"
)


@dataclass(frozen=True)
class VectorStore:
    """Store for the vector tables. Writes overwrite only the affected range partitions, so reruns are idempotent.

    A single range with no vectors is stored as a placeholder row of nulls, which readers filter out. A backfill
    overwrites only the ranges that have rows; ranges whose input has expired are left unchanged.
    """

    spark: SparkSession
    folder: str

    def refresh(
        self,
        traffic: DataFrame,
        threat: DataFrame,
        threat_records: DataFrame,
        ranges: Ranges,
    ) -> None:
        """Refresh all three tables from the two minute changelogs and the threat records."""
        writes = (
            partial(self.write_rolling, traffic, TRAFFIC, ranges),
            partial(self.write_rolling, threat, THREAT, ranges),
            partial(self.write_severity, threat_records, ranges),
        )
        run_concurrently(self.spark, writes)

    def write_rolling(
        self, changelog: DataFrame, log_type: LogType, ranges: Ranges
    ) -> None:
        """Compute and write the rolling vectors for one log type."""
        vectors = rolling_vectors(changelog, log_type.measures, ranges)
        self._replace(vectors, log_type.name, ranges, LARGE_ROW_WRITE_OPTIONS)

    def write_severity(self, threat_records: DataFrame, ranges: Ranges) -> None:
        """Compute and write the severity vectors."""
        # Sort by address so that lookups can use Parquet statistics to skip other hosts.
        vectors = severity_vectors(threat_records, ranges).orderBy(RANGE_KEY, "address")
        self._replace(vectors, SEVERITY, ranges)

    def rolling(self, log_type: LogType) -> DataFrame:
        """Read the rolling vectors for one log type: ``address``, ``start``, ``end`` and ``features``."""
        return self._read(log_type.name, vector_topic(log_type).schema)

    def severity(self) -> DataFrame:
        """Read the severity vectors: ``address``, ``start``, ``end`` and ``feature`` (counts from low to critical)."""
        return self._read(SEVERITY, SEVERITY_SCHEMA)

    def look_up_severity(
        self, address: str, start: datetime | None = None
    ) -> DataFrame:
        """Return one host's severity vectors, optionally filtered to the range that begins at ``start``."""
        vectors = self.severity().filter(F.col("address") == address)
        if start is not None:
            vectors = vectors.filter(F.col(RANGE_KEY) == int(as_utc(start).timestamp()))
        return vectors

    def stream_rolling(self, log_type: LogType) -> DataFrame:
        """Stream rolling vectors as they are written. Overwritten ranges are emitted again."""
        make_folder(self.spark, self._path(log_type.name))
        vectors = stream_parquet(
            self.spark, self._path(log_type.name), vector_topic(log_type).schema
        )
        return vectors.dropna(subset="start")

    def _replace(
        self,
        vectors: DataFrame,
        table_name: str,
        ranges: Ranges,
        options: Mapping[str, str] | None = None,
    ) -> None:
        write = partial(replace_partitions, options=options)
        path = self._path(table_name)
        if not isinstance(ranges, TimeRange):
            write(vectors, path, RANGE_KEY)
            return
        start = int(as_utc(ranges.start).timestamp())
        list_partition_files = partial(
            list_paths, self.spark, path, f"{RANGE_KEY}={start}/*"
        )
        files_before = list_partition_files()
        write(vectors, path, RANGE_KEY)
        if list_partition_files() == files_before:
            placeholder = create_local_table(
                self.spark, [(start,)], f"{RANGE_KEY} bigint"
            )
            write(
                vectors.limit(0).unionByName(placeholder, allowMissingColumns=True),
                path,
                RANGE_KEY,
            )

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}"

    def _read(self, table_name: str, schema: str) -> DataFrame:
        vectors = self.spark.read.schema(f"{schema}, {RANGE_KEY} bigint").parquet(
            self._path(table_name)
        )
        return vectors.dropna(subset="start")
