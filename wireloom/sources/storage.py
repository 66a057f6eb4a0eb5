"""Directory listings and partitioned Parquet tables on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.small_tables import create_local_table
from wireloom.workspace import checkpointed, resolve_hadoop_path

# For vector tables. Their zeros compress so well that a default-sized row group would decompress to gigabytes.
LARGE_ROW_WRITE_OPTIONS = {"parquet.block.row.count.limit": "512"}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern. Return an empty list if it does not exist."""
    file_system, glob = resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    return [
        status.getPath().toString() for status in file_system.globStatus(glob) or ()
    ]


class FileState(NamedTuple):
    """A file's path, size in bytes and modification time in epoch milliseconds."""

    path: str
    length: int
    modified: int


def list_files(spark: SparkSession, pattern: str) -> list[FileState]:
    """List the files that match a glob pattern."""
    file_system, glob = resolve_hadoop_path(spark, pattern)
    files = (status for status in file_system.globStatus(glob) or () if status.isFile())
    return [
        FileState(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in files
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    file_system, hadoop_path = resolve_hadoop_path(spark, source)
    if not file_system.rename(hadoop_path, resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the start of a file."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readNBytes(num_bytes))
    finally:
        stream.close()


def get_or_create_setting(spark: SparkSession, path: str, default: Any) -> Any:
    """Read a small JSON setting that must persist across job restarts, first writing ``default`` if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        temp_path = f"{path}.{uuid.uuid4().hex}"
        stream = file_system.create(resolve_hadoop_path(spark, temp_path)[1])
        try:
            stream.write(json.dumps(default).encode())
        finally:
            stream.close()
        move(spark, temp_path, path)
    return json.loads(
        read_first_bytes(spark, path, file_system.getFileStatus(hadoop_path).getLen())
    )


def parse_partition_value(path: str, column: str) -> str:
    """Extract the partition value from the last ``column=value`` segment of a path."""
    return path.rsplit(f"/{column}=", 1)[1].split("/")[0]


def write_new_table(rows: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Write a new Parquet table and read it back. The path must not already exist."""
    output_df = (
        rows.hint("rebalance", *partition_columns) if partition_columns else rows
    )
    output_df.write.partitionBy(*partition_columns).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(
    rows: DataFrame, path: str, *columns: str, options: Mapping[str, str] | None = None
) -> None:
    """Replace only the partitions present in ``rows``, using dynamic partition overwrite.

    The write is idempotent: repeating it, even after a failure, creates no duplicates.
    """
    writer = rows.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", **(options or {})
    )
    writer.partitionBy(*columns).parquet(path)


class VersionedTable:
    """A copy-on-write Parquet table for read-modify-write jobs.

    Overwriting in place would lose data if a job failed between deleting the old files and committing the new
    ones. Instead, each write adds a ``version=N`` directory with only the changed partitions, and each partition
    is read from the latest committed version that contains it. Concurrent writers are not supported.

    ``part_of`` is a date or numeric partition expression. If it is omitted, the table has a single partition.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, part_of: Column | None = None
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._whole = part_of is None
        self._part = (
            F.lit("all") if part_of is None else part_of.cast("string")
        ).alias("part")

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.complete_versions())

    def complete_versions(self) -> set[int]:
        return self._versions("version=*/_SUCCESS")

    def parts(self) -> list[str]:
        """List the non-empty partitions."""
        return sorted(
            part
            for part, path in self._current_parts().items()
            if list_paths(self._spark, path, "part-*")
        )

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current rows of the given partitions (all by default). Empty if nothing has been written yet."""
        partition_paths = self._current_parts()
        return self._scan(
            [
                partition_paths[part]
                for part in (partition_paths if parts is None else parts)
                if part in partition_paths
            ]
        )

    def merge(self, rows: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their existing rows and ``rows``.

        ``rows`` must already be deduplicated or aggregated. Other partitions are neither read nor written.
        """
        partition_paths = self._current_parts()
        if partition_paths:
            rows = checkpointed(rows)
            affected_partitions = [
                row.part for row in rows.select(self._part).distinct().collect()
            ]
            rows = combine(
                rows.unionByName(
                    self._scan(
                        [
                            partition_paths[part]
                            for part in affected_partitions
                            if part in partition_paths
                        ]
                    )
                )
            )
        self.replace_parts(rows)

    def begin_version(self, emptied: Iterable[str] = ()) -> int:
        """Reserve the next version, in which the ``emptied`` partitions are empty unless rows are written to them."""
        version = max(self._versions("version=*"), default=0) + 1
        for subdir in ("", *(f"/part={part}" for part in emptied)):
            make_folder(self._spark, f"{self._path}/version={version}{subdir}")
        return version

    def replace_parts(self, rows: DataFrame, version: int | None = None) -> None:
        """Atomically replace the partitions present in ``rows``.

        Commits a new version, or the given ``version`` reserved by :meth:`begin_version`.
        """
        writer = rows.select("*", self._part).write.partitionBy("part").mode("append")
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(f"{self._path}/version={version or self.begin_version()}")

    def superseded_paths(self) -> list[str]:
        """List the partition directories that readers no longer use, for the site's retention job to delete."""
        latest_version = max(self.complete_versions(), default=0)
        active_paths = set(self._current_parts().values())
        return [
            path
            for version, path in self._part_folders()
            if version <= latest_version and path not in active_paths
        ]

    def _versions(self, pattern: str) -> set[int]:
        return {
            int(parse_partition_value(path, "version"))
            for path in list_paths(self._spark, self._path, pattern)
        }

    def _part_folders(self) -> list[tuple[int, str]]:
        paths = list_paths(self._spark, self._path, "version=*/part=*")
        return sorted(
            (int(parse_partition_value(path, "version")), path) for path in paths
        )

    def _current_parts(self) -> dict[str, str]:
        committed_versions = self.complete_versions()
        if self._whole:
            # An empty version has no partition directory but still supersedes earlier versions.
            committed_versions = {max(committed_versions, default=0)}
        paths = [
            path
            for version, path in self._part_folders()
            if version in committed_versions
        ]
        return {parse_partition_value(path, "part"): path for path in paths}

    def _scan(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_table(self._spark, [], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)
