"""Watermark helpers that handle devices whose clocks have reset to 1970."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.times import DAY, to_interval_string

ALLOWED_LATENESS = timedelta(minutes=10)

# The initial watermark is 1970-01-01, so Spark drops events at or before that instant as late, even in the first
# batch. The watermark column is therefore shifted forward by the number of days from year 1 to 1970, plus one.
_WATERMARK_OFFSET = 719_163 * DAY


def with_watermark_column(
    df: DataFrame,
    time_col: str,
    watermark_col: str,
    lateness: timedelta,
    is_trusted: Column | None = None,
) -> DataFrame:
    """Add ``watermark_col``, a shifted and watermarked copy of ``time_col`` for use in windows and joins.

    If ``is_trusted`` is given, only rows that satisfy it advance the watermark, which still applies to all rows.
    """
    shifted_time = F.timestamp_seconds(F.unix_seconds(time_col) + _WATERMARK_OFFSET)
    if is_trusted is None:
        return df.withColumn(watermark_col, shifted_time).withWatermark(
            watermark_col, to_interval_string(lateness)
        )
    trusted_time = F.when(is_trusted, shifted_time).otherwise(
        F.timestamp_seconds(F.lit(0))
    )
    watermarked_df = df.withColumn(watermark_col, trusted_time).withWatermark(
        watermark_col, to_interval_string(lateness)
    )
    # Spark identifies the watermarked column by its metadata, so copy it to the replacement column.
    return watermarked_df.withColumn(watermark_col, shifted_time).withMetadata(
        watermark_col, watermarked_df.schema[watermark_col].metadata
    )


def watermark_time_to_epoch(watermark_col: Column | str) -> Column:
    """Convert a shifted watermark timestamp back to the original time in epoch seconds."""
    return F.unix_seconds(watermark_col) - _WATERMARK_OFFSET
