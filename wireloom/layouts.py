"""Positional layouts of firewall log lines and compact flow lines."""

from __future__ import annotations

import re
from dataclasses import dataclass, replace
from datetime import UTC, tzinfo
from typing import Literal


@dataclass(frozen=True)
class Field:
    """A comma-delimited field, with its zero-based position, name and data type."""

    position: int
    name: str
    kind: Literal["text", "counter", "time"] = "text"


@dataclass(frozen=True)
class LogType:
    """A firewall log type, with its field layout and its derived column and topic names."""

    name: str
    width: int
    fields: tuple[Field, ...]
    time_field: str
    measures: tuple[str, ...]
    zone: tzinfo = UTC

    def logged_in(self, zone: tzinfo) -> LogType:
        """Return a copy of this log type for a firewall that logs timestamps in the given time zone."""
        return replace(self, zone=zone)

    @property
    def tag(self) -> str:
        """The value of the ``type`` field for this log type."""
        return self.name.upper()

    @property
    def timestamp_column(self) -> str:
        return f"{self.time_field}_timestamp"

    @property
    def epoch_column(self) -> str:
        return f"{self.time_field}_unix_ts"

    @property
    def record_topic(self) -> str:
        return f"{self.name}_log"

    @property
    def minute_topic(self) -> str:
        return f"{self.name}_windowed_appearance"

    @property
    def delimited_topic(self) -> str:
        return f"{self.name}_log_delimited"

    @property
    def packed_fields(self) -> tuple[Field, ...]:
        """The selected fields renumbered with consecutive positions, as used in the delimited topic."""
        return tuple(
            replace(field, position=position)
            for position, field in enumerate(self.fields)
        )


# Fields at the same position in both firewall log types.
RECEIVE_TIME = Field(1, "receive_time")
DEVICE_SERIAL = Field(2, "device_serial")
TYPE = Field(3, "type")
SESSION_NUMBER = Field(22, "session_number")
COMMON_FIELDS = (
    TYPE,
    Field(4, "threat_content_type"),
    Field(7, "source_address"),
    Field(8, "destination_address"),
)

TRAFFIC = LogType(
    name="traffic",
    width=67,
    fields=(
        *COMMON_FIELDS,
        Field(14, "application"),
        Field(24, "source_port"),
        Field(25, "destination_port"),
        Field(29, "protocol"),
        Field(30, "action"),
        Field(32, "bytes_sent", "counter"),
        Field(33, "bytes_received", "counter"),
        Field(35, "start_time"),
        Field(44, "packets_sent", "counter"),
        Field(45, "packets_received", "counter"),
        Field(46, "session_end_reason"),
    ),
    time_field="start_time",
    measures=("appearance", "bytes_received", "bytes_sent"),
)

THREAT = LogType(
    name="threat",
    width=78,
    fields=(
        RECEIVE_TIME,
        *COMMON_FIELDS,
        Field(32, "threat_id"),
        Field(34, "severity"),
    ),
    time_field="receive_time",
    measures=("appearance",),
)

LOG_TYPES = (TRAFFIC, THREAT)

# Firewall severity levels in ascending order. Severity vectors exclude ``informational``.
SEVERITIES = ("informational", "low", "medium", "high", "critical")
VECTOR_SEVERITIES = SEVERITIES[1:]
SEVERE = ("high", "critical")

FLOW_FIELDS = (
    Field(0, "receive_time", "time"),
    Field(1, "flow_type"),
    Field(2, "source_ip"),
    Field(3, "from_port"),
    Field(4, "dest_ip"),
    Field(5, "to_port"),
    Field(6, "application"),
    Field(7, "flow_action"),
    Field(8, "session_end"),
    Field(9, "byte_receive", "counter"),
    Field(10, "byte_send", "counter"),
    Field(11, "ip_protocol"),
    Field(12, "packet_receive", "counter"),
    Field(13, "packet_send", "counter"),
    Field(14, "start_time", "time"),
)

# Additive flow measures; ``appearance`` is the flow count.
FLOW_MEASURES = (
    "appearance",
    *(field.name for field in FLOW_FIELDS if field.kind == "counter"),
)

_HEADER_ALIASES = {"type": "flow_type", "action": "flow_action"}


def column_name(label: str) -> str:
    """Snake-case a header label: ``Threat/Content Type`` becomes ``threat_content_type``."""
    return re.sub(r"[\s/-]+", "_", label.strip().lower())


def flow_fields_from_header(header: str) -> tuple[Field, ...]:
    """Parse a header line such as ``receive time,type,source ip,...`` into a field layout.

    Known columns keep their types regardless of position; unknown columns default to text.
    """
    field_types = {field.name: field.kind for field in FLOW_FIELDS}
    names = [
        _HEADER_ALIASES.get(name, name) for name in map(column_name, header.split(","))
    ]
    if "" in names or len(set(names)) < len(names):
        raise ValueError(f"a header needs distinct, non-empty labels: {header!r}")
    return tuple(
        Field(position, name, field_types.get(name, "text"))
        for position, name in enumerate(names)
    )
