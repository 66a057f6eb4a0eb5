"""Per-host feature vectors over a single time range, or over all hopping windows in one pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta, tzinfo

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.arrays import validate_vector
from wireloom.functions.times import MINUTE, TimeRange, as_utc, to_interval_string
from wireloom.layouts import VECTOR_SEVERITIES
from wireloom.operators.changelog import filter_by_period
from wireloom.operators.projection import with_pinned_column
from wireloom.operators.series import to_dense_vector, raw_series, scaled_series
from wireloom.workspace import get_partition_count

RANGE_KEY = "start_unix_ts"
_HOST_RANGE_KEYS = (RANGE_KEY, "address")


@dataclass(frozen=True)
class Schedule:
    """Windows of length ``span`` that start every ``hop``, aligned to ``offset`` after midnight UTC."""

    span: timedelta = timedelta(hours=6)
    hop: timedelta = timedelta(hours=3)
    offset: timedelta = timedelta(0)

    @property
    def minutes(self) -> int:
        return self.span // timedelta(minutes=1)

    def in_zone(self, zone: tzinfo) -> Schedule:
        """Return a copy with ``offset`` measured from midnight in ``zone``, ignoring daylight saving time."""
        now = datetime.now(zone)
        return replace(
            self,
            offset=(self.offset - now.utcoffset() + (now.dst() or timedelta(0)))
            % self.hop,
        )

    def range_of_run(self, run_time: datetime) -> TimeRange:
        """Return the time range covered by a run at ``run_time``."""
        return TimeRange.whole_minutes_before(run_time, self.span)


Ranges = TimeRange | Schedule


def _assign_ranges(df: DataFrame, time_col: str, ranges: Ranges) -> DataFrame:
    """Emit each row once per range containing its timestamp, renaming ``local_address`` to ``address``."""
    df = df.withColumnRenamed("local_address", "address")
    if isinstance(ranges, TimeRange):
        # Pin the key, or constant folding would drop it from the partitioning and cause an extra shuffle and sort.
        return with_pinned_column(
            filter_by_period(df, time_col, ranges),
            RANGE_KEY,
            F.unix_seconds(F.lit(as_utc(ranges.start))),
        )
    window = F.window(
        time_col,
        to_interval_string(ranges.span),
        to_interval_string(ranges.hop),
        to_interval_string(ranges.offset),
    )
    return df.withColumn("_range", window).withColumn(
        RANGE_KEY, F.unix_seconds("_range.start")
    )


def _range_bounds(ranges: Ranges) -> list[Column]:
    end = F.col(RANGE_KEY) + ranges.minutes * MINUTE
    return [
        F.timestamp_seconds(RANGE_KEY).alias("start"),
        F.timestamp_seconds(end).alias("end"),
    ]


def _minute_points(
    changelog: DataFrame, measures: Sequence[str], ranges: Ranges
) -> DataFrame:
    """Take each measure's maximum across changelog versions per range, host and minute, and repartition evenly.

    The fixed partition count stops AQE from coalescing partitions that are about to grow a hundredfold.
    Hopping windows use range partitioning; otherwise every task would later write a file for each window.
    """
    slot = F.floor((F.unix_seconds("window_start") - F.col(RANGE_KEY)) / MINUTE).cast(
        "int"
    )
    points = (
        _assign_ranges(changelog, "window_start", ranges)
        .groupBy(*_HOST_RANGE_KEYS, slot.alias("slot"))
        .agg(*(F.max(measure).alias(measure) for measure in measures))
    )
    repartition = (
        points.repartition
        if isinstance(ranges, TimeRange)
        else points.repartitionByRange
    )
    return repartition(get_partition_count(changelog.sparkSession), *_HOST_RANGE_KEYS)


def rolling_vectors(
    changelog: DataFrame, measures: Sequence[str], ranges: Ranges
) -> DataFrame:
    """Build ``features`` per host and range: one gap-filled, min-max scaled per-minute vector for each measure.

    A host with no rows in a range gets no vectors for that range.
    """
    length = ranges.minutes
    series = scaled_series(
        _minute_points(changelog, measures, ranges), _HOST_RANGE_KEYS, measures, length
    )
    # Sort while still sparse so that a write partitioned by time range does not have to sort dense vectors.
    vectors = series.sortWithinPartitions(*_HOST_RANGE_KEYS).withColumns(
        {measure: to_dense_vector(F.col(measure), length) for measure in measures}
    )
    features = F.struct(
        *(
            validate_vector(F.col(measure), length).alias(measure)
            for measure in measures
        )
    )
    return vectors.select(
        "address", *_range_bounds(ranges), features.alias("features"), RANGE_KEY
    )


def gap_filled_minutes(
    changelog: DataFrame, measures: Sequence[str], period: TimeRange
) -> DataFrame:
    """Return each host's unscaled totals for every minute of the period; ``observed`` is false for zero-filled gaps."""
    columns = [*measures, "observed"]
    points = _minute_points(changelog, measures, period).withColumn(
        "observed", F.lit(1)
    )
    series = raw_series(points, _HOST_RANGE_KEYS, columns)
    vectors = series.withColumns(
        {name: to_dense_vector(F.col(name), period.minutes) for name in columns}
    )
    slot = F.col("slot")
    return vectors.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.lit(period.minutes - 1)))
    ).select(
        "address",
        F.timestamp_seconds(F.col(RANGE_KEY) + slot * MINUTE).alias("minute_start"),
        *(F.col(measure)[slot].alias(measure) for measure in measures),
        (F.col("observed")[slot] == 1).alias("observed"),
    )


def severity_vectors(
    threats: DataFrame, ranges: Ranges, levels: Sequence[str] = VECTOR_SEVERITIES
) -> DataFrame:
    """Build ``feature`` per host and range: a vector of threat counts by severity. ``threats`` may be a stream.

    Threats with a severity outside ``levels`` are not counted, but still produce a vector for their host.
    """
    counts = F.array(*(F.count_if(F.col("severity") == level) for level in levels))
    return (
        _assign_ranges(threats, "receive_time", ranges)
        .groupBy(*_HOST_RANGE_KEYS)
        .agg(counts.alias("feature"))
        .select("address", *_range_bounds(ranges), "feature", RANGE_KEY)
    )


def severity_counts(
    vectors: DataFrame, levels: Sequence[str] = VECTOR_SEVERITIES
) -> DataFrame:
    """Flatten severity vectors into a report with one count column per level."""
    return vectors.select(
        "address",
        F.col("start").alias("range_start"),
        F.col("end").alias("range_end"),
        *(
            F.col("feature")[index].alias(f"{level}_count")
            for index, level in enumerate(levels)
        ),
    )
