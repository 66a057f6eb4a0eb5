"""Compute order-dependent results (ranks, medians, gaps) without sorting a whole table or key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.times import DAY
from wireloom.operators.joins import join_null_safe
from wireloom.small_tables import create_local_table
from wireloom.workspace import checkpointed

_MEDIAN_BAND_BITS = 16


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 0
) -> DataFrame:
    """Add consecutive global row numbers in the given order, starting at ``first``.

    Each partition of a distributed sort numbers its own rows; per-partition counts provide the offsets to
    global numbers. The sort is checkpointed because its partition bounds come from a random sample.
    """
    position_cols = {
        "_partition": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = checkpointed(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = []
    for partition_id, min_row_id, count in sorted(partition_stats):
        offsets.append((partition_id, first - min_row_id))
        first += count
    offsets_df = F.broadcast(
        create_local_table(df.sparkSession, offsets, "_partition int, _shift bigint")
    )
    row_number = F.col("_place") + F.col("_shift")
    return sorted_df.join(offsets_df, "_partition").select(
        *df.columns, row_number.alias(output_col)
    )


def with_group_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based ``row_number`` per key, for groups too large for one task."""
    numbered = with_global_row_number(df, [*keys, *order_by], "_number")
    group_starts = numbered.groupBy(*keys).agg(F.min("_number").alias("_start"))
    rank = (F.col("_number") - F.col("_start") + 1).cast("int")
    return join_null_safe(numbered, group_starts, keys).select(
        *df.columns, rank.alias(output_col)
    )


def lower_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact lower median of an integer column per key. Keys with only null values are omitted.

    ``histogram`` has one row per key and value and is read twice: first to find the band of values that contains
    the median, then to search only that band.
    """
    banded = histogram.filter(F.col(value_col).isNotNull()).select(
        *keys,
        value_col,
        weight_col,
        F.shiftright(value_col, _MEDIAN_BAND_BITS).alias("_band"),
    )
    key_window = Window.partitionBy(*keys)
    median_rank = F.shiftright(F.sum(weight_col).over(key_window) + 1, 1)
    weight_below_band = F.sum(weight_col).over(key_window.orderBy("_band")) - F.col(
        weight_col
    )
    median_bands = (
        banded.groupBy(*keys, "_band")
        .agg(F.sum(weight_col).alias(weight_col))
        .withColumn("_rank_in_band", median_rank - weight_below_band)
        .filter(F.col("_rank_in_band").between(1, F.col(weight_col)))
        .drop(weight_col)
    )
    return (
        join_null_safe(banded, median_bands, [*keys, "_band"])
        .withColumn("_reached", F.sum(weight_col).over(key_window.orderBy(value_col)))
        .filter(F.col("_reached") >= F.col("_rank_in_band"))
        .groupBy(*keys)
        .agg(F.min(value_col).alias(output_col))
    )


def gap_histogram(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    min_gaps: int = 1,
    by_day: bool = True,
) -> DataFrame:
    """Build a per-key histogram of the gaps, in seconds, between consecutive distinct timestamps.

    Returns the keys, ``gap``, ``occurrences`` and ``first_from``, the epoch second at which the first such gap
    begins. Keys with fewer than ``min_gaps`` gaps are omitted.

    ``by_day`` distributes a hot key across many tasks, but takes three shuffles instead of one. Disable it only
    for data without hot keys. Either way the result is partitioned by the keys.
    """
    seconds = df.select(*keys, F.unix_seconds(time_col).alias("second")).dropna(
        subset="second"
    )
    gaps = _gaps_by_day(seconds, keys) if by_day else _gaps_by_key(seconds, keys)
    if min_gaps > 1:
        gap_count = F.sum("occurrences").over(Window.partitionBy(*keys))
        gaps = gaps.withColumn("_gaps", gap_count).filter(F.col("_gaps") >= min_gaps)
    # Gaps are already partitioned by key, so sorting them uses less memory than a partial and a final aggregate.
    gap_window = Window.partitionBy(*keys, "gap")
    totals = {
        "occurrences": F.sum("occurrences").over(gap_window),
        "_earliest": F.min("first_end").over(gap_window),
    }
    return (
        gaps.withColumns(totals)
        .filter(F.col("first_end") == F.col("_earliest"))
        .select(
            *keys,
            "gap",
            "occurrences",
            (F.col("first_end") - F.col("gap")).alias("first_from"),
        )
    )


def _gaps_by_key(seconds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per gap by sorting all of a key's timestamps in one task."""
    gap = F.col("second") - F.lag("second").over(
        Window.partitionBy(*keys).orderBy("second")
    )
    gaps = seconds.withColumn("gap", gap).filter(F.col("gap") > 0)
    return gaps.select(
        *keys, "gap", F.lit(1).alias("occurrences"), F.col("second").alias("first_end")
    )


def _gaps_by_day(seconds: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute and pre-aggregate gaps per key and day.

    A day can contain only about 400 distinct gap lengths, and the per-key task needs only these aggregates to add
    the gaps that cross day boundaries.
    """
    day_window = Window.partitionBy(*keys, "day").orderBy("second")
    daily_gaps = (
        seconds.distinct()
        .withColumn("day", F.floor(F.col("second") / DAY))
        .withColumn("gap", F.col("second") - F.lag("second").over(day_window))
        .groupBy(*keys, "day", "gap")
        .agg(
            F.count("*").alias("occurrences"),
            F.min("second").alias("first_end"),
            F.max("second").alias("last_end"),
        )
    )
    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    cross_day_gap = F.col("first_end") - F.max("last_end").over(prior_days_window)
    return daily_gaps.withColumn("gap", F.coalesce("gap", cross_day_gap)).dropna(
        subset="gap"
    )
