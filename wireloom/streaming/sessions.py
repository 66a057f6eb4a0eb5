"""Incremental LDAP sessionisation of rotated log files, with open sessions carried over between batches."""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wireloom.functions.times import seconds_between
from wireloom.operators.ldap_events import ROTATION_SUFFIX, DirectoryLog, parse_events
from wireloom.operators.ldap_sessions import (
    RUNNING_SCHEMA,
    SESSION_SCHEMA,
    sessionise,
    filter_closed_sessions,
    prepend_running_sessions,
    running,
)
from wireloom.small_tables import create_local_table
from wireloom.sources.files import read_numbered_lines
from wireloom.sources.outputs import BATCH_ID_COLUMN, read_batches, write_batch
from wireloom.sources.storage import (
    FileState,
    VersionedTable,
    escape_glob,
    list_files,
    list_paths,
    read_first_bytes,
)
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.workspace import ScratchSpace, checkpointed

_LEDGER_SCHEMA = "log_dir string, length bigint, digest string"
_DIGEST_PREFIX_BYTES = 2**16


@dataclass(frozen=True)
class SessionStream:
    """Appends each session to ``<folder>/closed`` exactly once, when its close event arrives.

    Each server's files must arrive complete and oldest first. State between batches is a table of open sessions,
    so a batch is sessionised the same way as a full log: in the JVM and tolerant of skewed connection numbers.
    A batch reads only the state written by the previous batch, so retries are idempotent.
    """

    spark: SparkSession
    folder: str
    log: DirectoryLog

    def start(self, query_group: StreamingQueryGroup, lines: DataFrame) -> None:
        """Start sessionising a stream of lines that already has ``log_dir``, ``file_name`` and ``line_no`` columns."""
        writer = lines.writeStream.foreachBatch(
            lambda batch_df, batch_id: self._advance(batch_df, batch_id - 1, batch_id)
        )
        query_group.start("ldap_sessions", writer)

    def take_new_files(self, pattern: str, ledger_folder: str) -> None:
        """Ingest, as one batch, the rotated files that match a glob and are not yet recorded in the ledger.

        Rotation renames files, so a file is identified by its server, length and a digest of its first bytes. The
        server name is the directory path from the pattern's first wildcard onward. The batch is committed only when
        the ledger is updated, and is aborted if the files are rotated while being read.
        """
        dir_segments = pattern.split("/")[:-1]
        wildcard_indices = [
            index
            for index, segment in enumerate(dir_segments)
            if re.search(r"[*?\[{]", segment)
        ]
        depth = len(dir_segments) - wildcard_indices[0] if wildcard_indices else 1
        ledger = VersionedTable(self.spark, ledger_folder, _LEDGER_SCHEMA)
        files = self._rotated_files(pattern)
        fingerprints = [self._identity(file, depth) for file in files]
        files_df = create_local_table(
            self.spark, fingerprints, f"{_LEDGER_SCHEMA}, path string"
        )
        key_cols = files_df.columns[:-1]
        new_files_df = files_df.join(
            ledger.read(), key_cols, "left_anti"
        ).dropDuplicates(key_cols)
        paths = [escape_glob(row.path) for row in new_files_df.collect()]
        if not paths:
            return
        with ScratchSpace(self.spark, "rotated-lines") as scratch:
            lines = read_numbered_lines(
                self.spark, paths, "log_dir", depth, scratch.keep
            )
            if self._rotated_files(pattern) == files:
                previous_version = max(ledger.complete_versions(), default=-1)
                version = ledger.begin_version()
                self._advance(lines, previous_version, version)
                ledger.replace_parts(
                    ledger.read().union(new_files_df.select(*key_cols)), version
                )

    def closed_sessions(self) -> DataFrame:
        """Read all closed sessions emitted so far."""
        schema = f"{SESSION_SCHEMA}, duration_seconds bigint"
        return read_batches(self.spark, f"{self.folder}/closed", schema).drop(
            BATCH_ID_COLUMN
        )

    def running_after(self, batch_id: int) -> DataFrame:
        """Read the sessions that were still open after the given batch."""
        paths = list_paths(
            self.spark, f"{self.folder}/running", f"{BATCH_ID_COLUMN}={batch_id}"
        )
        if not paths:
            return create_local_table(self.spark, [], RUNNING_SCHEMA)
        return self.spark.read.schema(RUNNING_SCHEMA).parquet(*paths)

    def _rotated_files(self, pattern: str) -> list[FileState]:
        rotation_regex = re.compile(ROTATION_SUFFIX.replace(r"\z", r"\Z"))
        return sorted(
            file
            for file in list_files(self.spark, pattern)
            if rotation_regex.search(file.path)
        )

    def _identity(self, file: FileState, depth: int) -> tuple[str, int, str, str]:
        digest = hashlib.sha256(
            read_first_bytes(self.spark, file.path, _DIGEST_PREFIX_BYTES)
        ).hexdigest()
        return (
            "/".join(file.path.split("/")[-depth - 1 : -1]),
            file.length,
            digest,
            file.path,
        )

    def _advance(self, lines: DataFrame, previous_batch_id: int, batch_id: int) -> None:
        """Process a batch. Closed sessions go under ``previous_batch_id + 1`` so a retry overwrites a failed attempt."""
        sessions = checkpointed(
            sessionise(
                prepend_running_sessions(
                    parse_events(lines, self.log), self.running_after(previous_batch_id)
                )
            )
        )
        duration = seconds_between("started_time", "finished_time")
        write_batch(
            filter_closed_sessions(sessions).withColumn("duration_seconds", duration),
            f"{self.folder}/closed",
            previous_batch_id + 1,
        )
        write_batch(running(sessions), f"{self.folder}/running", batch_id)
