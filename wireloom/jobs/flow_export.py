"""Export firewall log lines as pseudonymised daily flow files for the training jobs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER, LOCAL_NETWORK, is_local
from wireloom.functions.times import utc_day
from wireloom.layouts import FLOW_FIELDS, RECEIVE_TIME, TRAFFIC
from wireloom.operators.firewall import parse_records
from wireloom.operators.ordering import with_global_row_number
from wireloom.sources.storage import VersionedTable
from wireloom.workspace import checkpointed, materialize

PEER_MARKER = "ext_ip"

# Maps traffic record columns to flow columns where the names differ.
_FLOW_COLUMN_MAPPING = {
    "threat_content_type": "flow_type",
    "source_port": "from_port",
    "destination_port": "to_port",
    "action": "flow_action",
    "session_end_reason": "session_end",
    "bytes_received": "byte_receive",
    "bytes_sent": "byte_send",
    "protocol": "ip_protocol",
    "packets_received": "packet_receive",
    "packets_sent": "packet_send",
    "start_time_timestamp": "start_time",
}
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy/MM/dd HH:mm:ss",
    "timeZone": "UTC",
    "partitionOverwriteMode": "dynamic",
}


class PseudonymStore:
    """Persistent mapping from each exported ``address`` to its ``pseudonym``.

    Store it separately from the flow files, because it can be used to re-identify their addresses.
    """

    def __init__(
        self, spark: SparkSession, path: str, network: str = LOCAL_NETWORK
    ) -> None:
        self._table = VersionedTable(spark, path, "address string, pseudonym string")
        self._network = network

    def extend(self, addresses: DataFrame) -> DataFrame:
        """Assign pseudonyms to new addresses and return the full mapping.

        Local and external addresses each continue their own sequence, ordered by earliest ``file_day``, then address.
        """
        existing = updated = self._table.read()
        first_seen = (
            addresses.dropna()
            .groupBy("address")
            .agg(F.min("file_day").alias("file_day"))
        )
        new_addresses = checkpointed(first_seen.join(existing, "address", "left_anti"))
        is_local_address = is_local(F.col("address"), self._network)
        for prefix, condition in (
            (ENTITY_MARKER, is_local_address),
            (PEER_MARKER, ~is_local_address),
        ):
            existing_count = existing.filter(
                F.col("pseudonym").startswith(prefix)
            ).count()
            numbered = with_global_row_number(
                new_addresses.filter(condition),
                ["file_day", "address"],
                "number",
                first=existing_count + 1,
            )
            updated = updated.union(
                numbered.select("address", F.concat_ws("_", F.lit(prefix), "number"))
            )
        self._table.replace_parts(updated)
        return self._table.read()


def _write_daily_files(flows: DataFrame, output_path: str) -> None:
    # Flow files are read line by line, so replace line breaks inside fields with spaces.
    columns = (
        F.translate(f.name, "\r\n", "  ").alias(f.name) if f.kind == "text" else f.name
        for f in FLOW_FIELDS
    )
    day = F.col("file_day")
    file_name = F.format_string(
        "flows_%d_%02d-%02d.csv", F.year(day), F.month(day), F.day(day)
    )
    output = flows.hint("rebalance", "file_day").select(
        *columns, F.year(day).alias("year"), file_name.alias("name")
    )
    output.write.mode("overwrite").options(**_CSV_OPTIONS).partitionBy(
        "year", "name"
    ).csv(output_path)


def export_flows(
    lines: DataFrame,
    output_path: str,
    pseudonym_store: PseudonymStore,
    quarantine_path: str,
) -> DataFrame:
    """Write traffic records as flows, partitioned by UTC receive date, and return the flows.

    Each day is a ``year=YYYY/name=flows_YYYY_MM-DD.csv`` directory of headerless CSV part files, which the training
    jobs read as one file. Re-exporting a day overwrites it. Records without a valid receive time are written to a new
    table at ``quarantine_path``. Input columns other than ``line`` are passed through to the result but not the files.
    """
    layout = replace(
        TRAFFIC, fields=(replace(RECEIVE_TIME, kind="time"), *TRAFFIC.fields)
    )
    records = materialize(
        parse_records(lines, layout).withColumn("file_day", utc_day("receive_time")),
        "export",
    )
    records.filter(F.col("file_day").isNull()).drop("file_day").write.parquet(
        quarantine_path
    )
    valid_records = (
        records.dropna(subset="file_day")
        .drop("start_time")
        .withColumnsRenamed(_FLOW_COLUMN_MAPPING)
    )
    address = F.explode(F.array("source_address", "destination_address")).alias(
        "address"
    )
    pseudonyms = pseudonym_store.extend(valid_records.select(address, "file_day"))
    flows = (
        valid_records.join(
            pseudonyms.toDF("source_address", "source_ip"), "source_address", "left"
        )
        .join(
            pseudonyms.toDF("destination_address", "dest_ip"),
            "destination_address",
            "left",
        )
        .select(
            *lines.drop("line").columns,
            "file_day",
            *(field.name for field in FLOW_FIELDS),
        )
    )
    _write_daily_files(flows, output_path)
    return flows
