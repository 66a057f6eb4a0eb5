"""Parse compact flow lines into typed records and aggregate them per minute and host."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.functions.measures import total, sum_or_zero
from wireloom.functions.text import is_blank
from wireloom.functions.times import MINUTE, period_start, utc_day
from wireloom.layouts import FLOW_FIELDS, FLOW_MEASURES, Field
from wireloom.operators.delimited import with_fields
from wireloom.operators.joins import explode_salts, assign_salt
from wireloom.operators.projection import with_pinned_column
from wireloom.small_tables import MAX_BROADCAST_ROWS, try_broadcast_copy
from wireloom.workspace import materialize

_HOST_LIST_SHARDS = 64


@dataclass(frozen=True)
class FileCalendar:
    """Naming convention for daily files. The pattern's first group captures month and day, such as ``10-30``."""

    pattern: str
    year: int

    def file_day(self) -> Column:
        """Parse the date from the ``file_name`` column; null if the name does not match or the date is invalid."""
        month_day = F.regexp_extract("file_name", f"(?d)^(?:{self.pattern})", 1)
        return F.concat(
            F.lit(f"{self.year}-"), F.translate(month_day, "_.", "--")
        ).try_cast("date")


class DatedFiles:
    """A DataFrame's source files whose names contain a valid date; ``files`` lists each with its ``file_day``.

    Matching the file name dominates the per-flow cost of most jobs, so it is done once per file and the result
    is broadcast. Falls back to per-row matching if there are too many files to broadcast.

    ``file_filter`` is an optional predicate on ``file_day`` and, if the input has that column, ``folder``.
    """

    def __init__(
        self,
        df: DataFrame,
        calendar: FileCalendar,
        file_filter: Column | None = None,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
    ) -> None:
        self._calendar = calendar
        self._wanted = file_filter
        self._keys = [name for name in ("folder", "file_name") if name in df.columns]
        listing = self._match(df.select(*self._keys).distinct())
        self._broadcast = try_broadcast_copy(listing, max_broadcast_rows)
        self.files = listing if self._broadcast is None else self._broadcast

    def days(self) -> list[date]:
        """Collect the distinct file dates, sorted. All fall in the calendar's year, so there are at most 366."""
        return sorted(
            row.file_day for row in self.files.select("file_day").distinct().collect()
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to rows from the listed files and add ``file_day``."""
        if self._broadcast is None:
            return self._match(df)
        if self._wanted is not None:
            # Unlike the join, this filter is pushed down to the scan, which skips the row groups of other files.
            df = df.filter(
                F.col("file_name").isin(
                    [row.file_name for row in self._broadcast.collect()]
                )
            )
        return df.join(self._broadcast, self._keys)

    def _match(self, df: DataFrame) -> DataFrame:
        dated = with_pinned_column(df, "file_day", self._calendar.file_day()).dropna(
            subset="file_day"
        )
        return dated if self._wanted is None else dated.filter(self._wanted)


def parse_flows(lines: DataFrame, fields: Sequence[Field] = FLOW_FIELDS) -> DataFrame:
    """Parse each non-blank ``line`` into a flow. Other columns are passed through."""
    return with_fields(lines.filter(~is_blank(F.col("line"))), "line", fields).drop(
        "line"
    )


def clip_to_file_day(flows: DataFrame) -> DataFrame:
    """Keep the flows that start on their ``file_day``. Others are dropped, not moved to their own day."""
    return flows.filter(F.datediff(utc_day("start_time"), "file_day") == 0)


def file_inventory(flows: DataFrame, calendar: FileCalendar) -> DataFrame:
    """Return each file's date and the number of flows that :func:`clip_to_file_day` keeps and drops."""
    daily_counts = flows.groupBy(
        "file_name", utc_day("start_time").alias("start_day")
    ).count()

    def count_flows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("count")))

    return (
        daily_counts.withColumn("file_day", calendar.file_day())
        .groupBy("file_name", "file_day")
        .agg(
            F.sum("count").alias("flows"),
            count_flows_where(F.col("start_day").isNull()).alias("timeless"),
            count_flows_where(F.col("start_day") == F.col("file_day")).alias("in_day"),
        )
        .withColumn("off_day", F.col("flows") - F.col("timeless") - F.col("in_day"))
    )


def explode_endpoints(flows: DataFrame, output_col: str) -> DataFrame:
    """Explode each flow into one row per distinct non-null endpoint, so a flow from a host to itself counts once.

    This turns "source or destination equals the host" into a plain column to group or join on.
    """
    source = F.col("source_ip")
    destination = F.col("dest_ip")
    endpoints = F.array(source, F.when(~destination.eqNullSafe(source), destination))
    return flows.withColumn(output_col, F.explode(endpoints)).dropna(subset=output_col)


def explode_entities(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Apply :func:`explode_endpoints` and keep only the site's own hosts, in the ``entity`` column."""
    return explode_endpoints(flows, "entity").filter(F.col("entity").contains(marker))


def explode_entities_with_peer(
    flows: DataFrame, marker: str = ENTITY_MARKER
) -> DataFrame:
    """Apply :func:`explode_entities` to flows with two distinct endpoints, adding the other one as ``peer``."""
    source = F.col("source_ip")
    destination = F.col("dest_ip")
    peer = F.when(F.col("entity") == source, destination).otherwise(source)
    return explode_entities(flows.filter(source != destination), marker).withColumn(
        "peer", peer
    )


def with_listed_host(
    flows: DataFrame, hosts: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add ``host``: the source if ``hosts`` lists it, otherwise the destination. ``flows`` may be a stream.

    The list is snapshotted at call time; a stream picks up later edits on restart. A list too large to broadcast
    uses a salted join, since stateful streams get no adaptive skew handling.
    """
    snapshot = materialize(
        hosts.select(F.col("host").alias("source_ip")).dropna().distinct(),
        "listed-hosts",
    )
    lookup = snapshot.withColumn("_listed", F.lit(True))
    broadcast_lookup = try_broadcast_copy(lookup, max_broadcast_rows)
    if broadcast_lookup is not None:
        joined = flows.join(broadcast_lookup, "source_ip", "left")
    else:
        salted_flows = flows.withColumn(
            "_shard", assign_salt(_HOST_LIST_SHARDS, *flows.columns)
        )
        replicated_lookup = lookup.withColumn(
            "_shard", explode_salts(_HOST_LIST_SHARDS)
        )
        joined = salted_flows.join(replicated_lookup, ["source_ip", "_shard"], "left")
    host = F.when(F.col("_listed"), F.col("source_ip")).otherwise(F.col("dest_ip"))
    return joined.select(*flows.columns, host.alias("host"))


def measure_sums(measures: Sequence[str]) -> list[Column]:
    """Build aggregates for flow measures: ``appearance`` counts flows, the others are summed with nulls as 0."""
    return [
        (F.count("*") if name == "appearance" else sum_or_zero(name)).alias(name)
        for name in measures
    ]


def entity_minute_sums(
    flows: DataFrame,
    calendar: FileCalendar,
    measures: Sequence[str] = FLOW_MEASURES,
    marker: str = ENTITY_MARKER,
) -> DataFrame:
    """Resample the flows that start on their file's day to totals per entity and minute."""
    entity_flows = explode_entities(
        clip_to_file_day(DatedFiles(flows, calendar).rows_of(flows)), marker
    )
    minute = period_start("start_time", MINUTE).alias("minute_start")
    return entity_flows.groupBy("entity", minute).agg(*measure_sums(measures))


def file_minute_totals(
    flows: DataFrame, measures: Sequence[str], marker: str = ENTITY_MARKER
) -> DataFrame:
    """Aggregate per ``file_name``, ``entity`` and minute of ``start_time``, as the sole input to a discovered set.

    A file with no entities keeps one row with a null ``entity``, so that its day is still counted.
    """
    source, destination = (
        F.when(F.col(c).contains(marker), F.col(c)) for c in ("source_ip", "dest_ip")
    )
    entities = F.when(source != destination, F.array(source, destination)).otherwise(
        F.array(F.nvl(source, destination))
    )
    minute = F.when(
        F.col("entity").isNotNull(), period_start("start_time", MINUTE)
    ).alias("start_time")
    entity_flows = flows.withColumn("entity", F.explode(entities))
    return entity_flows.groupBy("file_name", "entity", minute).agg(
        *measure_sums(measures)
    )


def network_minute_totals(flows: DataFrame) -> DataFrame:
    """Compute network-wide flow counts and byte totals for each minute in which a flow starts."""
    totals = flows.groupBy(F.window("start_time", "1 minute")).agg(
        F.count("*").alias("flow_count"),
        total("byte_receive").alias("byte_receive"),
        total("byte_send").alias("byte_send"),
    )
    return totals.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "flow_count",
        "byte_receive",
        "byte_send",
    )


def earliest_minutes(totals: DataFrame, limit: int = 20) -> DataFrame:
    """Return the first ``limit`` rows of :func:`network_minute_totals` in chronological order."""
    return totals.orderBy("window_start").limit(limit)
