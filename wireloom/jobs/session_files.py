"""Read and write LDAP sessions as daily CSV files, for consumers that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wireloom.operators.ldap_sessions import SESSION_SCHEMA

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def write_daily_sessions(sessions: DataFrame, path: str) -> None:
    """Write sessions partitioned by server and record day. Dynamic partition overwrite makes reruns idempotent.

    Each partition is written as one file unless it is large enough to be split.
    """
    partition_columns = ("log_dir", "record_day")
    writer = (
        sessions.hint("rebalance", *partition_columns)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
    )
    writer.option("partitionOverwriteMode", "dynamic").partitionBy(
        *partition_columns
    ).csv(path)


def read_daily_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the daily CSV files with the session schema, so reports do not need to reparse the logs."""
    return (
        spark.read.schema(f"{SESSION_SCHEMA}, record_day date")
        .options(**_CSV_OPTIONS)
        .csv(path)
    )
