"""End-to-end streaming pipeline from raw lines through JSON messages and landing tables to vector tables."""

from __future__ import annotations

from datetime import UTC, tzinfo
from functools import partial

from pyspark.sql import DataFrame

from wireloom.functions.addresses import LOCAL_NETWORK
from wireloom.jobs.vector_store import VectorStore
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC
from wireloom.operators.vectors import Ranges
from wireloom.sources.outputs import FileOutput
from wireloom.sources.streams import folder_messages
from wireloom.streaming.ingest import start_ingest
from wireloom.streaming.landing import LandingZone
from wireloom.streaming.runner import StreamingQueryGroup


def run_pipeline(
    lines: DataFrame,
    base_dir: str,
    ranges: Ranges,
    network: str = LOCAL_NETWORK,
    zone: tzinfo = UTC,
) -> VectorStore:
    """Process all available firewall lines through every stage, writing output under ``base_dir``.

    Each stage resumes from its checkpoint or overwrites its own range, so rerunning the same call after an
    interruption, or after new lines arrive, brings the vector tables up to date.
    """
    spark = lines.sparkSession
    topic_output = FileOutput(f"{base_dir}/topics")
    landing_zone = LandingZone(spark, f"{base_dir}/landed")
    vector_store = VectorStore(spark, f"{base_dir}/vectors")
    with StreamingQueryGroup(spark, f"{base_dir}/checkpoints") as query_group:
        for log_type in LOG_TYPES:
            start_ingest(
                query_group, lines, log_type.logged_in(zone), topic_output, network
            )
    with StreamingQueryGroup(spark, f"{base_dir}/checkpoints") as query_group:
        landing_zone.start(
            query_group, partial(folder_messages, spark, topic_output.folder)
        )
    vector_store.refresh(
        landing_zone.changelog(TRAFFIC),
        landing_zone.changelog(THREAT),
        landing_zone.threats(),
        ranges,
    )
    return vector_store
