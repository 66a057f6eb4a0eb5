"""Batch and streaming queries for per-minute changelogs and the vector tables derived from them."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.arrays import nonzero_count, argmax, value_sum
from wireloom.functions.times import TimeRange, format_local_time
from wireloom.jobs.changelogs import CurrentTotals, compact
from wireloom.jobs.retention import EVENT_TIME_COLUMNS, ExpiringStore, hourly_totals
from wireloom.jobs.vector_store import SEVERITY, VectorStore
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC, LogType
from wireloom.operators.changelog import recent_series
from wireloom.operators.messages import vector_topic
from wireloom.operators.series import explode_features, explode_slots
from wireloom.operators.vectors import gap_filled_minutes, severity_counts
from wireloom.plans import site
from wireloom.sources.outputs import FileOutput
from wireloom.sources.streams import MESSAGE_SCHEMA, folder_messages
from wireloom.sources.tables import read_table, stream_table
from wireloom.streaming.chain import run_pipeline
from wireloom.streaming.replay import Replay
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.streaming.scoring import VectorScorer
from wireloom.streaming.vectors import SeveritySnapshots, start_vector_feed
from wireloom.workspace import run_concurrently, new_scratch_path


def _changelog(spark: SparkSession, data_dir: str, log_type: LogType) -> DataFrame:
    return read_table(spark, data_dir, f"{log_type.name}_changelog")


def _create_vector_store(spark: SparkSession) -> VectorStore:
    return VectorStore(spark, new_scratch_path(spark, "vectors"))


def _unpivot_features(rolling_df: DataFrame, log_type: LogType) -> DataFrame:
    return rolling_df.select(
        F.lit(log_type.name).alias("vector_table"),
        "address",
        F.col("start").alias("range_start"),
        F.col("end").alias("range_end"),
        explode_features(F.col("features"), log_type.measures, "vector"),
    )


def _read_rolling_vectors(
    store: VectorStore, log_types: Iterable[LogType]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        (
            _unpivot_features(store.rolling(log_type), log_type)
            for log_type in log_types
        ),
    )


def _read_all_vectors(store: VectorStore) -> DataFrame:
    """Union the traffic, threat and severity tables, with one row per vector."""
    name = F.lit(SEVERITY)
    counts = F.col("feature").cast("array<double>")
    return _read_rolling_vectors(store, LOG_TYPES).union(
        store.severity().select(name, "address", "start", "end", name, counts)
    )


def _build_rolling_vectors(
    spark: SparkSession, data_dir: str, log_type: LogType
) -> DataFrame:
    store = _create_vector_store(spark)
    store.write_rolling(
        _changelog(spark, data_dir, log_type), log_type, site.LATEST_RANGE
    )
    slots_df = explode_slots(_read_rolling_vectors(store, [log_type]), "scaled")
    return slots_df.select(
        "address", "feature", "slot", "scaled", "range_start", "range_end"
    )


def traffic_rolling_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write three scaled traffic vectors per host for the last six hours and return their populated slots."""
    return _build_rolling_vectors(spark, data_dir, TRAFFIC)


def threat_rolling_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one scaled threat vector per host for the last six hours and return the populated slots."""
    return _build_rolling_vectors(spark, data_dir, THREAT)


def severity_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each host's threat counts by severity for the last six hours."""
    store = _create_vector_store(spark)
    store.write_severity(read_table(spark, data_dir, "threat_store"), site.LATEST_RANGE)
    return severity_counts(store.severity())


def severity_vector_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write severity vectors for all hosts and time ranges, then look up a single host."""
    store = _create_vector_store(spark)
    store.write_severity(read_table(spark, data_dir, "threat_store"), site.SCHEDULE)
    return severity_counts(store.look_up_severity(site.HOST_OF_INTEREST))


def vector_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill rolling vectors for every scheduled time range and return their populated slots."""
    store = _create_vector_store(spark)
    changelogs = {
        log_type: _changelog(spark, data_dir, log_type) for log_type in LOG_TYPES
    }
    run_concurrently(
        spark,
        (
            partial(store.write_rolling, df, log_type, site.SCHEDULE)
            for log_type, df in changelogs.items()
        ),
    )
    slots_df = explode_slots(_read_rolling_vectors(store, LOG_TYPES), "scaled")
    return slots_df.select(
        F.col("vector_table").alias("log_type"),
        "address",
        "range_start",
        "feature",
        "slot",
        "scaled",
    )


def scheduled_vector_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two scheduled point-in-time refreshes, rerun the last with late-arriving rows, and summarize each vector."""
    store = _create_vector_store(spark)
    tables = [
        read_table(spark, data_dir, name)
        for name in ("traffic_changelog", "threat_changelog", "threat_store")
    ]
    for time_range in (site.PREVIOUS_RANGE, site.LATEST_RANGE):
        store.refresh(
            *(
                table.filter(F.col("stored_at") < F.lit(time_range.end))
                for table in tables
            ),
            time_range,
        )
    store.refresh(*tables, site.LATEST_RANGE)
    vector = F.col("vector")
    return _read_all_vectors(store).select(
        "vector_table",
        "address",
        "range_start",
        "feature",
        F.array_size(vector).alias("vector_length"),
        nonzero_count(vector).alias("nonzero_slots"),
        value_sum(vector).alias("value_sum"),
    )


def syslog_to_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline from raw log lines to the three vector tables and return their populated slots."""
    store = run_pipeline(
        stream_table(spark, data_dir, "firewall_log"),
        new_scratch_path(spark, "chain"),
        site.LIVE_RANGE,
    )
    return explode_slots(
        _read_all_vectors(store).select("vector_table", "address", "feature", "vector"),
        "slot_value",
    )


def site_clock_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming pipeline on local-time logs for all scheduled time ranges and summarize each vector."""
    lines_df = stream_table(spark, data_dir, "firewall_log")
    zone = site.LOCAL_ZONE
    vector = F.col("vector")
    store = run_pipeline(
        lines_df,
        new_scratch_path(spark, "local_chain"),
        site.SCHEDULE.in_zone(zone),
        zone=zone,
    )
    return _read_all_vectors(store).select(
        "vector_table",
        "address",
        "range_start",
        "feature",
        format_local_time("range_start", zone).alias("local_start"),
        nonzero_count(vector).alias("nonzero_slots"),
        value_sum(vector).alias("value_sum"),
        argmax(vector).alias("peak_slot"),
    )


def vector_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and incrementally publish traffic vectors for two time ranges, then summarize the published messages."""
    store = _create_vector_store(spark)
    topic = vector_topic(TRAFFIC)
    sink = FileOutput(new_scratch_path(spark, "feed"))
    for time_range in (site.PREVIOUS_RANGE, site.LATEST_RANGE):
        store.write_rolling(_changelog(spark, data_dir, TRAFFIC), TRAFFIC, time_range)
        with StreamingQueryGroup(spark, sink.path("checkpoints")) as query_group:
            start_vector_feed(query_group, store, sink)
    published_df = topic.decode(
        spark.read.schema(MESSAGE_SCHEMA).parquet(sink.path(topic.name))
    )
    vector = F.col("vector")
    return _unpivot_features(published_df, TRAFFIC).select(
        "address",
        "range_start",
        "feature",
        "range_end",
        F.array_size(vector).alias("vector_length"),
        value_sum(vector).alias("value_sum"),
        argmax(vector).alias("peak_slot"),
    )


def stream_vector_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish traffic vectors for all time ranges and score each against a model built from earlier ranges."""
    store = _create_vector_store(spark)
    sink = FileOutput(new_scratch_path(spark, "feed"))
    scorer = VectorScorer(spark, new_scratch_path(spark, "scoring"))
    store.write_rolling(_changelog(spark, data_dir, TRAFFIC), TRAFFIC, site.SCHEDULE)
    with StreamingQueryGroup(spark, sink.path("checkpoints")) as query_group:
        start_vector_feed(query_group, store, sink)
    with StreamingQueryGroup(spark, sink.path("checkpoints")) as query_group:
        scorer.start(
            query_group, folder_messages(spark, sink.folder, vector_topic(TRAFFIC).name)
        )
    return scorer.scores()


def stream_severity_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the severity counts for all scheduled time ranges as threats are stored."""
    base_path = new_scratch_path(spark, "snapshots")
    snapshots = SeveritySnapshots(spark, f"{base_path}/table", site.SCHEDULE)
    with StreamingQueryGroup(spark, f"{base_path}/checkpoints") as query_group:
        snapshots.start(query_group, stream_table(spark, data_dir, "threat_store"))
    return severity_counts(snapshots.read())


def recent_activity_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's connection counts for the last ten minutes as a time series."""
    return recent_series(
        _changelog(spark, data_dir, TRAFFIC),
        TimeRange.before(site.RUN_TIME, timedelta(minutes=10)),
    )


def gap_filled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's unscaled per-minute traffic for the last six hours, zero-filling missing minutes."""
    return gap_filled_minutes(
        _changelog(spark, data_dir, TRAFFIC), TRAFFIC.measures, site.LATEST_RANGE
    )


def changelog_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact both changelogs to one row per host and minute and write the result."""
    changelogs = {
        log_type: _changelog(spark, data_dir, log_type) for log_type in LOG_TYPES
    }
    compacted_df = compact(changelogs, new_scratch_path(spark, "compacted"))
    return compacted_df.select(
        "log_type", "local_address", "window_start", *TRAFFIC.measures, "versions"
    )


def changelog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the traffic changelog into a table of current totals in 12-hour batches."""
    totals = CurrentTotals(spark, new_scratch_path(spark, "current_totals"), TRAFFIC)
    for batch_df in Replay(
        _changelog(spark, data_dir, TRAFFIC), "stored_at", site.DELIVERY_PERIOD
    ).deliveries():
        totals.merge(batch_df)
    return totals.table.read()


def store_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the retention policy twice and return hourly totals for the archived and retained rows."""
    store = ExpiringStore(spark, new_scratch_path(spark, "expiring_store"))
    run_concurrently(
        spark,
        (
            partial(store.add, name, read_table(spark, data_dir, name))
            for name in EVENT_TIME_COLUMNS
        ),
    )
    for run_time in site.RETENTION_RUNS:
        store.expire(run_time, site.RETENTION)
    retained_df = reduce(
        DataFrame.union,
        (hourly_totals(store.table(name).read(), name) for name in EVENT_TIME_COLUMNS),
    )
    totals_df = (
        store.archive()
        .withColumn("archived", F.lit(True))
        .union(retained_df.withColumn("archived", F.lit(False)))
    )
    return totals_df.select(
        "store_table",
        "local_address",
        "hour_start",
        "archived",
        "stored_rows",
        *TRAFFIC.measures,
    )
