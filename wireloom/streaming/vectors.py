"""Streaming queries for the vector tables: a feed of new vectors and continuously updated severity counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.times import utc_day
from wireloom.jobs.vector_store import SEVERITY_SCHEMA, VectorStore
from wireloom.layouts import TRAFFIC, LogType
from wireloom.operators.messages import vector_topic
from wireloom.operators.vectors import RANGE_KEY, Schedule, severity_vectors
from wireloom.sources.outputs import Output
from wireloom.sources.storage import VersionedTable
from wireloom.streaming.runner import StreamingQueryGroup


def start_vector_feed(
    query_group: StreamingQueryGroup,
    store: VectorStore,
    output: Output,
    log_type: LogType = TRAFFIC,
) -> None:
    """Publish newly stored vectors as JSON, one message per host and time range."""
    topic = vector_topic(log_type)
    query_group.start(
        topic.name,
        output.append(topic.encode(store.stream_rolling(log_type)), topic.name),
    )


class SeveritySnapshots:
    """A table holding the latest severity vector per host and hopping window."""

    def __init__(
        self, spark: SparkSession, path: str, window: Schedule = Schedule()
    ) -> None:
        self._table = VersionedTable(
            spark, path, SEVERITY_SCHEMA, part_of=utc_day("start")
        )
        self._schedule = window

    def start(self, query_group: StreamingQueryGroup, threats_df: DataFrame) -> None:
        """Start a query that upserts severity vectors as threats are stored. Late events are never dropped."""
        vectors_df = severity_vectors(threats_df, self._schedule).drop(RANGE_KEY)
        writer = vectors_df.writeStream.outputMode("update")
        query_group.start(
            "severity_snapshots",
            writer.foreachBatch(
                lambda batch_df, _: self._table.merge(batch_df, _get_latest_vectors)
            ),
        )

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_vectors(versions: DataFrame) -> DataFrame:
    """Return the latest vector per host and window.

    Counts never decrease, so the maximum vector is the latest and merging a replayed batch is idempotent.
    """
    return versions.groupBy("address", "start", "end").agg(
        F.max("feature").alias("feature")
    )
