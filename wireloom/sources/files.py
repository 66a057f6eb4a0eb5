"""Readers for raw log files. Large files are split across tasks, and malformed lines do not raise errors."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wireloom.layouts import Field, flow_fields_from_header
from wireloom.small_tables import try_broadcast_copy, create_local_table
from wireloom.sources.storage import escape_glob
from wireloom.workspace import checkpointed

_PART_PREFIX = "part-"


def _decode_uri(uri: Column | str) -> Column:
    """Percent-decode a file URI reported by Spark, preserving literal plus signs."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files, directories or globs into a single ``line`` column."""
    return spark.read.text(paths if isinstance(paths, str) else list(paths)).select(
        F.col("value").alias("line")
    )


def read_flow_header(spark: SparkSession, path: str) -> tuple[Field, ...]:
    """Parse the flow schema from the first line of a header file."""
    header_row = read_lines(spark, path).first()
    if header_row is None:
        raise ValueError(f"the header file {path} is empty")
    return flow_fields_from_header(header_row.line)


@dataclass(frozen=True)
class FlowFiles:
    """Headerless flow files grouped by folder label. Files are not opened until their lines are read.

    A subdirectory of Spark part files is treated as one logical file named after the subdirectory.
    """

    spark: SparkSession
    uris: Mapping[str, Sequence[str]]

    @classmethod
    def listed(cls, spark: SparkSession, folders: Mapping[str, str]) -> FlowFiles:
        return cls(
            spark,
            {
                label: spark.read.text(path).inputFiles()
                for label, path in folders.items()
            },
        )

    def names(self) -> DataFrame:
        """Return the ``folder`` and ``file_name`` of each file."""
        file_keys = {
            (label, _flow_file_name(uri))
            for label, uris in self.uris.items()
            for uri in uris
        }
        return create_local_table(
            self.spark, sorted(file_keys), "folder string, file_name string"
        )

    def only(self, names_df: DataFrame) -> FlowFiles:
        """Filter to the files in ``names_df``, a subset of the rows returned by :meth:`names`."""
        file_keys = {
            tuple(row) for row in names_df.select("folder", "file_name").collect()
        }
        selected_uris = {
            label: [u for u in uris if (label, _flow_file_name(u)) in file_keys]
            for label, uris in self.uris.items()
        }
        return FlowFiles(self.spark, selected_uris)

    def lines(self) -> DataFrame:
        """Read ``folder``, ``file_name`` and ``line``, adding a null line per file so empty files still count as days."""
        base_name = F.col("_metadata.file_name")
        parent_name = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -2), "/", 1
        )
        name = F.when(base_name.startswith(_PART_PREFIX), parent_name).otherwise(
            base_name
        )
        decoded_name = F.when(name.contains("%"), _decode_uri(name)).otherwise(name)
        scans = (
            self.spark.read.text([escape_glob(unquote(uri)) for uri in uris]).select(
                F.lit(label), decoded_name, "value"
            )
            for label, uris in self.uris.items()
            if uris
        )
        return reduce(
            DataFrame.union,
            scans,
            self.names().withColumn("line", F.lit(None).cast("string")),
        )


def _flow_file_name(uri: str) -> str:
    _, parent, name = uri.rsplit("/", 2)
    return unquote(parent if name.startswith(_PART_PREFIX) else name)


def _min_unique_folder_depth(uris: Iterable[str]) -> int:
    """Return the minimum number of trailing path segments that uniquely identifies each parent directory."""
    folders = {tuple(uri.split("/")[:-1]) for uri in uris}
    depth = 1
    while len({folder[-depth:] for folder in folders}) < len(folders):
        depth += 1
    return depth


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    folder_column: str,
    depth: int | None = None,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Read lines with their ``file_name``, 1-based ``line_no`` and parent directory.

    ``folder_column`` holds the last ``depth`` segments of the directory path, by default the fewest that are unique.

    Lines are numbered within each file split, then offset by the line counts of earlier splits, which avoids
    sorting them. The scan is materialized first because split boundaries depend on the available executors.
    """
    split_keys = ["path", "offset"]
    text_df = spark.read.text(list(paths))
    depth = depth or _min_unique_folder_depth(text_df.inputFiles())
    scan_df = text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )
    lines_df = materialize(scan_df)
    lines_before = F.sum("lines").over(
        Window.partitionBy("path").orderBy("offset")
    ) - F.col("lines")
    segments = F.split(_decode_uri("path"), "/")
    splits_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            *split_keys,
            F.array_join(F.slice(segments, -depth - 1, depth), "/").alias(
                folder_column
            ),
            F.element_at(segments, -1).alias("file_name"),
            (lines_before - F.col("first_place") + 1).alias("shift"),
        )
    )
    broadcast_df = try_broadcast_copy(splits_df)
    numbered_df = lines_df.join(
        splits_df if broadcast_df is None else broadcast_df, split_keys
    )
    return numbered_df.select(
        folder_column,
        "file_name",
        (F.col("place") + F.col("shift")).alias("line_no"),
        "line",
    )
