"""Compaction of minute changelogs, either in a single batch or by incremental merges into a table of current totals."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.times import utc_day
from wireloom.layouts import LogType
from wireloom.operators.changelog import DAY_PARTITION, compact_changelog
from wireloom.sources.storage import VersionedTable, write_new_table


def compact(changelogs: Mapping[LogType, DataFrame], path: str) -> DataFrame:
    """Write one row per log type, host and minute, with its ``versions`` count, to a new table."""
    compacted_changelogs = (
        compact_changelog(
            changelog, log_type.measures, F.count("*").alias("versions")
        ).withColumn("log_type", F.lit(log_type.name))
        for log_type, changelog in changelogs.items()
    )
    minute_totals = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), compacted_changelogs
    )
    totals_with_day = minute_totals.withColumn(DAY_PARTITION, utc_day("window_start"))
    return write_new_table(totals_with_day, path, "log_type", DAY_PARTITION)


class CurrentTotals:
    """A table of current totals per host and minute, with the times their first and last versions were stored.

    Merging takes the maximum of each measure, so it is idempotent and independent of batch order.
    Only the day partitions affected by a batch are rewritten.
    """

    def __init__(self, spark: SparkSession, path: str, log_type: LogType) -> None:
        self._measures = log_type.measures
        measures_ddl = ", ".join(f"{measure} bigint" for measure in self._measures)
        schema = (
            f"local_address string, window_start timestamp, {measures_ddl}, "
            "first_stored_at timestamp, last_stored_at timestamp"
        )
        self.table = VersionedTable(
            spark, path, schema, part_of=utc_day("window_start")
        )

    def merge(self, updates: DataFrame) -> None:
        """Atomically upsert changelog rows. A failure partway through leaves the table unchanged."""
        versions = updates.withColumns(
            dict.fromkeys(("first_stored_at", "last_stored_at"), F.col("stored_at"))
        )
        self.table.merge(self._combine(versions), self._combine)

    def _combine(self, versions: DataFrame) -> DataFrame:
        first_stored_at = F.min("first_stored_at").alias("first_stored_at")
        last_stored_at = F.max("last_stored_at").alias("last_stored_at")
        return compact_changelog(
            versions, self._measures, first_stored_at, last_stored_at
        )
