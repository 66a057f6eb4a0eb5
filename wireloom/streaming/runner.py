"""Start streaming queries with separate checkpoints and await their termination as a group."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wireloom.functions.times import to_interval_string
from wireloom.sources.outputs import FileOutput, read_batches
from wireloom.workspace import get_partition_count

# Unless the session overrides them: keep state off-heap in RocksDB, use changelog checkpointing, and disable
# row count tracking, which costs a lookup on every write.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# No query here chains stateful operators. Disallowing it makes the late-event watermark cover all earlier batches
# instead of lagging one behind, so results do not depend on whether an empty batch happened to run in between.
_WATERMARK_SETTINGS = {
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}

_QUERY_START_LOCK = threading.Lock()


@contextmanager
def _stream_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the streaming settings. A query copies the session config when it starts."""
    defaults = {
        **_STATE_DEFAULTS,
        "spark.sql.shuffle.partitions": str(get_partition_count(spark)),
    }
    original_conf = {
        key: spark.conf.get(key, None) for key in (*defaults, *_WATERMARK_SETTINGS)
    }
    overrides = {
        key: value for key, value in defaults.items() if original_conf[key] is None
    } | _WATERMARK_SETTINGS
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            if original_conf[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_conf[key])


class StreamingQueryGroup:
    """Context manager that runs a group of streaming queries and waits on exit for all of them to terminate.

    Without ``every``, the queries process all available data and stop; with it, they trigger a micro-batch at that
    interval until stopped. If one query fails, the others are stopped and its error is raised. A later run with
    the same ``checkpoints`` folder resumes each query where it left off.
    """

    def __init__(
        self, spark: SparkSession, checkpoints: str, every: timedelta | None = None
    ) -> None:
        self.spark = spark
        self.queries: dict[str, StreamingQuery] = {}
        self._checkpoints = checkpoints
        self._trigger = (
            {"availableNow": True}
            if every is None
            else {"processingTime": to_interval_string(every)}
        )

    def start(self, name: str, writer: DataStreamWriter) -> None:
        """Start the named query, resuming from its checkpoint if one exists."""
        if name in self.queries:
            raise ValueError(f"two queries named {name} would share one checkpoint")
        writer = writer.option(
            "checkpointLocation", f"{self._checkpoints}/{name}"
        ).trigger(**self._trigger)
        with _QUERY_START_LOCK, _stream_settings(self.spark):
            self.queries[name] = writer.start()

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def __enter__(self) -> StreamingQueryGroup:
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            active_queries = [] if exc_type else list(self.queries.values())
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()


def drain_updates(stream: DataFrame, output: FileOutput, name: str) -> DataFrame:
    """Process all available data in update mode and return every row version written so far."""
    with StreamingQueryGroup(
        stream.sparkSession, output.path("checkpoints")
    ) as query_group:
        query_group.start(name, output.update(stream, name))
    return read_batches(stream.sparkSession, output.path(name), stream.schema)
