"""Operators for changelogs that hold multiple cumulative versions of the totals per host and minute.

Versions can arrive late, be duplicated, or reset after a restart. A minute's total is therefore the maximum of
each measure, computed independently, rather than the sum of the versions or the latest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.times import TimeRange

DAY_PARTITION = "event_day"


def filter_by_period(df: DataFrame, time_col: str, period: TimeRange) -> DataFrame:
    """Filter to rows within ``period``, with partition pruning if the table is partitioned by day."""
    if DAY_PARTITION in df.columns:
        df = df.filter(period.touches_day(F.col(DAY_PARTITION)))
    return df.filter(period.contains(F.col(time_col)))


def compact_changelog(
    changelog: DataFrame, measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the maximum of each measure per ``local_address`` and ``window_start``, plus any ``extra_aggs``."""
    max_aggs = (F.max(measure).alias(measure) for measure in measures)
    return (
        changelog.dropna(subset="window_start")
        .groupBy("local_address", "window_start")
        .agg(*max_aggs, *extra_aggs)
    )


def recent_series(changelog: DataFrame, period: TimeRange) -> DataFrame:
    """Return each host's counts over a short period, indexed in time order, without gap filling or scaling."""
    minute_counts = compact_changelog(
        filter_by_period(changelog, "window_start", period), ["appearance"]
    )
    host_window = Window.partitionBy("local_address").orderBy("window_start")
    return minute_counts.select(
        F.col("local_address").alias("address"),
        (F.row_number().over(host_window) - 1).alias("series_index"),
        "window_start",
        "appearance",
    )


def collect_host_series(series: DataFrame) -> DataFrame:
    """Collect the output of :func:`recent_series` into one time-ordered array per host."""
    minute_counts = F.sort_array(F.collect_list(F.struct("window_start", "appearance")))
    return series.groupBy("address").agg(minute_counts.alias("series"))
