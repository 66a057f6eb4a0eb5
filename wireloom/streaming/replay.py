"""Replay a stored table in arrival order to reproduce the output of a streaming job."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

from pyspark.sql import DataFrame

from wireloom.functions.times import period_number
from wireloom.sources.storage import (
    list_paths,
    make_folder,
    move,
    parse_partition_value,
)
from wireloom.sources.streams import stream_parquet
from wireloom.workspace import new_scratch_path

# If the table is sorted by arrival time, only a few tasks write each partition; cap file size for parallel reads.
_ROWS_PER_FILE = 100_000


class Replay:
    """Stages rows for replay in a single pass, with one ``delivery`` partition per ``period`` of ``arrival_col``."""

    def __init__(self, df: DataFrame, arrival_col: str, period: timedelta) -> None:
        self._spark = df.sparkSession
        self._schema = df.schema.toDDL()
        scratch_dir = new_scratch_path(self._spark, "replay")
        self._waiting = f"{scratch_dir}/waiting"
        self._inbox = f"{scratch_dir}/inbox"
        delivery_id = period_number(arrival_col, int(period.total_seconds()))
        writer = df.withColumn("delivery", delivery_id).write.option(
            "maxRecordsPerFile", _ROWS_PER_FILE
        )
        writer.partitionBy("delivery").parquet(self._waiting)
        make_folder(self._spark, self._inbox)

    def stream(self) -> DataFrame:
        """Return a stream of all rows delivered so far."""
        return stream_parquet(self._spark, self._inbox, self._schema)

    def deliveries(self) -> Iterator[DataFrame]:
        """Move each staged partition to the stream's input directory, oldest first, and yield its rows."""
        pending_paths = list_paths(self._spark, self._waiting, "delivery=*")
        for delivery_id, path in sorted(
            (int(parse_partition_value(path, "delivery")), path)
            for path in pending_paths
        ):
            move(self._spark, path, f"{self._inbox}/{delivery_id}")
            yield self._spark.read.schema(self._schema).parquet(
                f"{self._inbox}/{delivery_id}"
            )
