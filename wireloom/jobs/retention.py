"""Expire old rows from the minute changelogs and threat records, and archive their hourly totals."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.measures import sum_or_zero
from wireloom.functions.times import HOUR, as_utc, period_start, utc_day
from wireloom.layouts import TRAFFIC
from wireloom.sources.storage import VersionedTable, make_folder
from wireloom.sources.tables import SCHEMAS
from wireloom.workspace import run_concurrently

# Event time column of each table. Rows with a null event time fall back to ``stored_at``.
EVENT_TIME_COLUMNS = {
    "traffic_changelog": "window_start",
    "threat_changelog": "window_start",
    "threat_store": "receive_time",
}

_TOTALS_SCHEMA = (
    "store_table string, local_address string, hour_start timestamp, stored_rows bigint, appearance bigint, "
    "bytes_received bigint, bytes_sent bigint"
)


def _event_time(table_name: str) -> Column:
    return F.coalesce(EVENT_TIME_COLUMNS[table_name], "stored_at")


def _sum_by_host_hour(subtotals: DataFrame) -> DataFrame:
    sums = (
        sum_or_zero(name).alias(name) for name in ("stored_rows", *TRAFFIC.measures)
    )
    return subtotals.groupBy("store_table", "local_address", "hour_start").agg(*sums)


def hourly_totals(df: DataFrame, table_name: str) -> DataFrame:
    """Aggregate ``stored_rows`` and the measures by host and hour.

    If a minute window has multiple versions, the maximum of each measure is used.
    """
    hour = period_start(_event_time(table_name), HOUR).alias("hour_start")
    group_keys = [F.lit(table_name).alias("store_table"), "local_address", hour]
    measures = dict.fromkeys(TRAFFIC.measures, F.lit(0))
    if "window_start" in df.columns:
        group_keys.append("window_start")
        has_window = F.col("window_start").isNotNull()
        measures |= {
            name: F.max(F.when(has_window, F.col(name)))
            for name in measures
            if name in df.columns
        }
    else:
        measures["appearance"] = F.count("*")
    aggregations = (expr.alias(name) for name, expr in measures.items())
    return _sum_by_host_hour(
        df.groupBy(*group_keys).agg(F.count("*").alias("stored_rows"), *aggregations)
    )


@dataclass(frozen=True)
class ExpiringStore:
    """Store for the tables in EVENT_TIME_COLUMNS, partitioned by day, with an archive of totals for expired rows.

    Expiration writes a new table version. Totals are archived first under that version number and become visible only
    once the version is complete, so interrupted or repeated runs neither lose data nor double-count it.
    """

    spark: SparkSession
    folder: str

    def table(self, name: str) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/{name}",
            SCHEMAS[name],
            part_of=utc_day(_event_time(name)),
        )

    def add(self, name: str, df: DataFrame) -> None:
        """Merge rows into a table, deduplicating by ``doc_id``."""
        self.table(name).merge(df, lambda combined: combined.dropDuplicates(["doc_id"]))

    def expire(self, run_time: datetime, retention: timedelta) -> None:
        """Archive and remove rows older than ``retention``. Newer partitions are neither read nor written."""
        run_concurrently(
            self.spark,
            (
                partial(self._expire, name, as_utc(run_time) - retention)
                for name in EVENT_TIME_COLUMNS
            ),
        )

    def archive(self) -> DataFrame:
        """Return the :func:`hourly_totals` of all expired rows."""
        return _sum_by_host_hour(
            reduce(DataFrame.union, map(self._archived, EVENT_TIME_COLUMNS))
        )

    def superseded_paths(self) -> list[str]:
        """Return the directories that hold expired rows, for an external cleanup process to delete."""
        return [
            path
            for name in EVENT_TIME_COLUMNS
            for path in self.table(name).superseded_paths()
        ]

    def _expire(self, name: str, cutoff: datetime) -> None:
        table = self.table(name)
        days = [day for day in table.parts() if day <= cutoff.date().isoformat()]
        if days:
            df = table.read(days)
            is_expired = _event_time(name) < F.lit(cutoff)
            version = table.begin_version(emptied=days)
            hourly_totals(df.filter(is_expired), name).write.parquet(
                f"{self.folder}/archive/{name}/version={version}"
            )
            table.replace_parts(df.filter(~is_expired), version)

    def _archived(self, name: str) -> DataFrame:
        path = f"{self.folder}/archive/{name}"
        make_folder(self.spark, path)
        totals = self.spark.read.schema(f"{_TOTALS_SCHEMA}, version int").parquet(path)
        return totals.filter(
            F.col("version").isin(self.table(name).complete_versions())
        )
