"""Schemas and readers for the site's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "firewall_log": "message_id bigint, arrived_at timestamp, line string",
    "fleet_log": "message_id bigint, arrived_at timestamp, line string",
    "flow_lines": "folder string, file_name string, line_no bigint, line string",
    "ldap_log": "log_dir string, file_name string, line_no bigint, line string",
    "site_flows": (
        "file_name string, receive_time timestamp, flow_type string, source_ip string, from_port string, "
        "dest_ip string, to_port string, application string, flow_action string, session_end string, "
        "byte_receive bigint, byte_send bigint, ip_protocol string, packet_receive bigint, "
        "packet_send bigint, start_time timestamp"
    ),
    "topic_messages": (
        "message_id bigint, topic string, arrived_at timestamp, msg_key string, msg_value string"
    ),
    "traffic_changelog": (
        "doc_id bigint, stored_at timestamp, window_start timestamp, local_address string, "
        "appearance bigint, bytes_received bigint, bytes_sent bigint"
    ),
    "threat_changelog": (
        "doc_id bigint, stored_at timestamp, window_start timestamp, local_address string, appearance bigint"
    ),
    "threat_store": (
        "doc_id bigint, stored_at timestamp, receive_time timestamp, threat_content_type string, "
        "source_address string, destination_address string, threat_id string, severity string, "
        "local_address string"
    ),
    "sample_archive": (
        "sample_id bigint, dataset_id bigint, split_name string, feature string, sample_day date, "
        "vector array<double>, one_hot array<int>"
    ),
    "watched_hosts": "host string, listed_by string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a single file or a directory."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a stream whose first micro-batch contains all existing rows."""
    # The file source needs a glob to read a single file, and a glob may match nothing; the batch read fails in that case.
    schema = read_table(spark, data_dir, table_name).schema
    return spark.readStream.schema(schema).parquet(
        f"{data_dir}/{{{table_name}.parquet}}"
    )
