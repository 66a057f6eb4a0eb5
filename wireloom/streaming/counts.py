"""Streaming per-host counts. Each is a plain aggregation, so hot keys are partially aggregated before the shuffle.

All of them also work on batch DataFrames. Streams are written in update mode. By default, no late data is dropped
and every window is retained; pass ``lateness`` to bound the state.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.functions.measures import bidirectional_bytes, total
from wireloom.functions.times import to_interval_string, period_number, period_start
from wireloom.layouts import TRAFFIC
from wireloom.operators.flows import explode_entities, with_listed_host
from wireloom.workspace import get_partition_count

MAX_INACTIVITY_GAP = timedelta(minutes=5)
_TRAILING_MEASURES = ("flow_count", "byte_receive")
_SPANS_PER_BLOCK = 60


def _group_by_window(
    df: DataFrame,
    time_col: str,
    keys: Sequence[str],
    duration: timedelta,
    slide: timedelta,
    lateness: timedelta | None,
) -> GroupedData:
    if lateness is not None:
        df = df.withWatermark(time_col, to_interval_string(lateness))
    return df.groupBy(
        *keys,
        F.window(time_col, to_interval_string(duration), to_interval_string(slide)),
    )


def sliding_counts(
    records: DataFrame,
    duration: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Count traffic records per host in sliding windows of ``duration`` that start every ``slide``."""
    counts = _group_by_window(
        records, TRAFFIC.timestamp_column, ["local_address"], duration, slide, lateness
    ).count()
    return counts.select(
        "local_address",
        F.col("window.start").alias("window_start"),
        F.unix_seconds("window.start").alias("window_unix_ts"),
        F.col("count").alias("record_count"),
    )


def listed_host_arrivals(
    flows: DataFrame, hosts: DataFrame, time_col: str = "receive_time"
) -> DataFrame:
    """Map each flow to its listed ``host`` and ``second``, with a ``flow_count`` of 1 and its ``byte_receive``."""
    return with_listed_host(flows.dropna(subset=time_col), hosts).select(
        "host",
        period_start(time_col, 1).alias("second"),
        F.lit(1).alias("flow_count"),
        "byte_receive",
    )


def aggregate_by_second(arrivals: DataFrame) -> DataFrame:
    """Sum arrivals per host and second. This gives the same trailing counts with a tenth of the state."""
    return arrivals.groupBy("host", "second").agg(
        *(total(name).alias(name) for name in _TRAILING_MEASURES)
    )


def _explode_window_starts(
    totals: DataFrame, duration_seconds: int, slide_seconds: int
) -> DataFrame:
    """Explode each row into one row per window that contains it, setting ``second`` to the window start.

    Before the explode, rows are repartitioned by ``host`` and ``block`` of consecutive windows; rows on a block
    boundary are replicated to both blocks. The window aggregation then needs no further shuffle, and the blocks
    still distribute a hot host across all tasks.
    """
    first_window = (
        F.floor((F.unix_seconds("second") - duration_seconds) / slide_seconds) + 1
    )
    last_window = period_number("second", slide_seconds)

    def get_block_index(window_number: Column) -> Column:
        return F.floor(
            window_number * slide_seconds / (_SPANS_PER_BLOCK * duration_seconds)
        )

    # Each task holds both the partial and final aggregates under a wider key, so triple the usual partition count.
    num_partitions = 3 * get_partition_count(totals.sparkSession)
    window_number_col = F.col("window_number")
    return (
        totals.withColumn(
            "block",
            F.explode(
                F.sequence(get_block_index(first_window), get_block_index(last_window))
            ),
        )
        .repartition(num_partitions, "host", "block")
        .withColumn(
            "window_number", F.explode(F.sequence(first_window, last_window, F.lit(1)))
        )
        .filter(get_block_index(window_number_col) == F.col("block"))
        .withColumn("second", F.timestamp_seconds(window_number_col * slide_seconds))
    )


def trailing_counts(
    arrivals: DataFrame,
    duration: timedelta = timedelta(seconds=10),
    slide: timedelta = timedelta(seconds=1),
    lateness: timedelta | None = None,
) -> DataFrame:
    """Sum flows and received bytes per host over trailing windows of ``duration``, one every ``slide``.

    Apply this to a stream of arrivals to push each window to a consumer, or to the stored output of
    :func:`aggregate_by_second`. Batch input is shuffled without partial aggregation, so sum it per second first.
    """
    duration_seconds = int(duration.total_seconds())
    if arrivals.isStreaming:
        grouped = _group_by_window(
            arrivals, "second", ["host"], duration, slide, lateness
        )
    else:
        exploded_df = _explode_window_starts(
            arrivals, duration_seconds, int(slide.total_seconds())
        )
        grouped = _group_by_window(
            exploded_df, "second", ["host", "block"], slide, slide, lateness=None
        )
    counts = grouped.agg(*(total(name).alias(name) for name in _TRAILING_MEASURES))
    window_end = F.timestamp_seconds(F.unix_seconds("window.start") + duration_seconds)
    return counts.select("host", window_end.alias("window_end"), *_TRAILING_MEASURES)


def running_counts(flows: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return the cumulative flow count for each listed host."""
    return (
        with_listed_host(flows, hosts)
        .groupBy("host")
        .agg(F.count("*").alias("flow_count"))
    )


def activity_bursts(
    flows: DataFrame,
    max_pause: timedelta = MAX_INACTIVITY_GAP,
    marker: str = ENTITY_MARKER,
) -> DataFrame:
    """Aggregate flows per entity and ``tick``, a time bucket of length ``max_pause``, for :func:`activity_periods`.

    Flows in the same bucket are less than ``max_pause`` apart, so they always belong to the same period. Unlike a
    session window, this needs no watermark to emit updates and accepts arbitrarily late flows.
    """
    time_bucket = period_number("start_time", int(max_pause.total_seconds()))
    return (
        explode_entities(flows.dropna(subset="start_time"), marker)
        .groupBy("entity", time_bucket.alias("tick"))
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("flows"),
            total(bidirectional_bytes("byte_send", "byte_receive")).alias(
                "total_bytes"
            ),
        )
    )


def activity_periods(
    bursts: DataFrame, max_pause: timedelta = MAX_INACTIVITY_GAP
) -> DataFrame:
    """Merge the current bursts into activity periods, splitting only on gaps longer than ``max_pause``."""
    entity_window = Window.partitionBy("entity").orderBy("tick")
    gap_micros = F.unix_micros("first_start") - F.unix_micros(
        F.lag("last_start").over(entity_window)
    )
    return (
        bursts.withColumn(
            "after_silence", gap_micros > max_pause // timedelta(microseconds=1)
        )
        .withColumn("period", F.count_if("after_silence").over(entity_window))
        .groupBy("entity", "period")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("flows").alias("flows"),
            total("total_bytes").alias("total_bytes"),
        )
        .drop("period")
    )
