"""Store parsed firewall records and quarantine malformed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import LOCAL_NETWORK
from wireloom.functions.times import HOUR, period_start, utc_day
from wireloom.layouts import LogType
from wireloom.operators.changelog import DAY_PARTITION
from wireloom.operators.firewall import parse_records, with_validation_verdict
from wireloom.sources.storage import write_new_table


def store_records(
    lines: DataFrame,
    log_type: LogType,
    path: str,
    network: str = LOCAL_NETWORK,
    *,
    quoted: bool = True,
    by_day: bool = False,
) -> DataFrame:
    """Write the records of one log type to a new table and return it.

    ``by_day`` partitions the table by day, which enables partition pruning for time range queries.
    """
    records = parse_records(lines, log_type, network, quoted=quoted)
    if by_day:
        records_with_day = records.withColumn(
            DAY_PARTITION, utc_day(log_type.timestamp_column)
        )
        return write_new_table(records_with_day, path, DAY_PARTITION)
    return write_new_table(records, path)


def quarantine_damaged(
    lines: DataFrame, path: str, network: str = LOCAL_NETWORK
) -> DataFrame:
    """Write lines that fail validation to a new table and return counts of all lines by arrival hour and verdict.

    To parse lines only once, each hour's ``ok`` count is derived as its total minus its quarantined lines.
    """
    quarantined = write_new_table(
        with_validation_verdict(lines, network).filter(F.col("verdict") != "ok"), path
    )
    hour = period_start("arrived_at", HOUR).alias("arrival_hour")
    ok_verdict = F.lit("ok").alias("verdict")
    adjustments = F.array(
        F.struct("verdict", F.lit(1).alias("change")),
        F.struct(ok_verdict, F.lit(-1).alias("change")),
    )
    deltas = lines.select(hour, ok_verdict, F.lit(1).alias("change")).union(
        quarantined.select(hour, F.inline(adjustments))
    )
    counts = deltas.groupBy("arrival_hour", "verdict").agg(
        F.sum("change").alias("messages")
    )
    return counts.filter(F.col("messages") > 0)
