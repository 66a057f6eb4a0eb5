"""Encode and decode records, totals and vectors as keyed messages (``msg_key`` and ``msg_value``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.json_text import iso_time, parse_json_fields, to_json_object
from wireloom.functions.text import is_blank
from wireloom.layouts import LogType
from wireloom.operators.delimited import with_fields
from wireloom.operators.projection import with_pinned_column


@dataclass(frozen=True)
class JsonTopic:
    """A topic of JSON messages. ``members`` maps value fields to their types, and ``key`` lists the key fields."""

    name: str
    members: dict[str, str]
    key: tuple[str, ...]
    time_member: str
    keep_nulls: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(f"`{name}` {dtype}" for name, dtype in self.members.items())

    def encode(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Serialise each row to a JSON message, keeping ``passthrough_cols`` as separate columns."""
        key, value = (
            to_json_object(*names, keep_nulls=self.keep_nulls)
            for names in (self.key, self.members)
        )
        return df.select(
            *passthrough_cols, key.alias("msg_key"), value.alias("msg_value")
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        """Replace the message key and value with the parsed value fields. Missing or malformed fields are null."""
        timestamp_cols = [
            name for name, dtype in self.members.items() if dtype == "timestamp"
        ]
        wire_types = {**self.members, **dict.fromkeys(timestamp_cols, "string")}
        parsed = parse_json_fields(
            F.col("msg_value"),
            ", ".join(f"`{n}` {dtype}" for n, dtype in wire_types.items()),
        )
        passthrough_cols = [
            name for name in messages.columns if name not in ("msg_key", "msg_value")
        ]
        decoded = with_pinned_column(messages, "_members", parsed).select(
            *passthrough_cols, "_members.*"
        )
        return decoded.withColumns(
            {name: iso_time(F.col(name)) for name in timestamp_cols}
        )


def record_topic(log_type: LogType) -> JsonTopic:
    """Define the topic with one message per firewall record, keyed by host."""
    fields = {
        field.name: "bigint" if field.kind == "counter" else "string"
        for field in log_type.fields
    }
    fields |= {"local_address": "string", "appearance": "bigint"}
    fields |= {log_type.epoch_column: "bigint", log_type.timestamp_column: "timestamp"}
    return JsonTopic(
        log_type.record_topic, fields, ("local_address",), log_type.timestamp_column
    )


def minute_topic(log_type: LogType) -> JsonTopic:
    """Define the topic with one message per update to a host's totals for the minute starting at ``window``."""
    fields = {"window": "timestamp", "local_address": "string"}
    fields |= dict.fromkeys([*log_type.measures, "window_unix_ts"], "bigint")
    return JsonTopic(
        log_type.minute_topic,
        fields,
        ("local_address", "window", "window_unix_ts"),
        "window",
    )


def vector_topic(log_type: LogType) -> JsonTopic:
    """Define the topic of rolling vectors, one message per host and time range. Reruns republish the same key."""
    features = ", ".join(f"{measure} array<double>" for measure in log_type.measures)
    fields = {
        "address": "string",
        "start": "timestamp",
        "end": "timestamp",
        "features": f"struct<{features}>",
    }
    return JsonTopic(
        f"{log_type.name}_appearance_vector",
        fields,
        ("address", "start"),
        "start",
        keep_nulls=True,
    )


def decode_delimited(messages: DataFrame, log_type: LogType) -> DataFrame:
    """Parse delimited message values into typed columns using ``log_type.packed_fields``. Blank values are dropped."""
    non_blank = messages.filter(~is_blank(F.col("msg_value")))
    return with_fields(non_blank, "msg_value", log_type.packed_fields).drop(
        "msg_key", "msg_value"
    )
