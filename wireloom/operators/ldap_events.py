"""Parse connection events from LDAP server logs."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.times import syslog_time

OPEN = "open"
IDENTITY = "identity"
CLOSE = "close"
BIND, RESULT = "bind", "result"

# Log line patterns for an accepted connection, a bind and a closed connection.
_OPEN_PATTERN = r"(.*)\s{server}.*\sconn=(\d+)\s.*\sfrom\sIP=(.*):(\d+)\s\(.*"
_IDENTITY_PATTERN = r'.*\sconn=(\d+)\s.*dn="cn=([^,]*).*,ou=([^\d]+),o=.*".*'
_CLOSE_PATTERN = r"(.*)\s{server}.*\sconn=(\d+)\s.*\sclosed.*"
# Log line patterns for a login request and the server's response.
_BIND_PATTERN = r'(.*)\s{server}.*\sconn=(\d+)\sop=(\d+)\sBIND\sdn="([^"]*)"'
_RESULT_PATTERN = r".*\s{server}.*\sconn=(\d+)\sop=(\d+)\sRESULT\stag=97\serr=(\d+)\s"

_LINE_KEYS = ("log_dir", "file_name", "line_no")

ROTATION_SUFFIX = r"\.([0-9]+)\z"


@dataclass(frozen=True)
class DirectoryLog:
    """Settings for parsing an LDAP server's log.

    ``server`` is the host name prefix. The log begins in ``year``, and months up to ``rollover_month``
    (1 for January, 0 for none) belong to the following year.
    """

    server: str
    year: int
    rollover_month: int = 0


def _extract_groups(
    kind: str, substring: str, pattern: str, groups: tuple[int, ...], separator: str
) -> Column:
    """Extract capture groups from a match at the start of the line; null or all empty if there is no match.

    The greedy patterns are expensive, so each runs at most once per line, and only on lines that contain
    ``substring``. Only the last group may contain ``separator``.
    """
    line = F.col("line")
    joined = F.regexp_replace(
        line, f"(?d)^(?:{pattern})?(?s:.*)", separator.join(f"${n}" for n in groups)
    )
    captures = F.when(line.contains(substring), F.split(joined, separator, len(groups)))
    return F.struct(F.lit(kind).alias("event_kind"), captures.alias("captures"))


def _match_lines(lines: DataFrame, candidates: Column) -> DataFrame:
    rotated = lines.filter(F.col("file_name").rlike(ROTATION_SUFFIX))
    return rotated.select(*_LINE_KEYS, F.inline(candidates)).filter(
        F.col("captures")[0] != ""
    )


def parse_events(lines: DataFrame, config: DirectoryLog) -> DataFrame:
    """Parse open, identity and close events from lines with ``log_dir``, ``file_name`` and ``line_no``.

    Only rotated files are parsed; the one without a numeric suffix is still being written. A line yields one event
    per matching pattern. Events with an unparseable timestamp are kept with a null ``event_time``.
    """
    server = re.escape(config.server)
    candidates = F.array(
        _extract_groups(
            OPEN, "IP=", _OPEN_PATTERN.format(server=server), (2, 1, 3, 4), "\n"
        ),
        _extract_groups(IDENTITY, 'dn="cn=', _IDENTITY_PATTERN, (1, 2, 3), ","),
        _extract_groups(
            CLOSE, "closed", _CLOSE_PATTERN.format(server=server), (2, 1), "\n"
        ),
    )
    kind = F.col("event_kind")
    captures = F.col("captures")
    return _match_lines(lines, candidates).select(
        *_LINE_KEYS,
        kind,
        captures[0].alias("connection_id"),
        F.when(
            kind != IDENTITY,
            syslog_time(captures[1], config.year, config.rollover_month),
        ).alias("event_time"),
        F.when(kind == OPEN, captures[2]).alias("source_ip"),
        F.when(kind == OPEN, captures[3]).alias("source_port"),
        F.when(kind == IDENTITY, captures[1]).alias("cn"),
        F.when(kind == IDENTITY, captures[2]).alias("ou"),
    )


def parse_logins(lines: DataFrame, config: DirectoryLog) -> DataFrame:
    """Parse binds (with ``account``) and their results (with ``code``), by the same rules as :func:`parse_events`."""
    server = re.escape(config.server)
    candidates = F.array(
        _extract_groups(
            BIND, "BIND", _BIND_PATTERN.format(server=server), (2, 3, 1, 4), "\n"
        ),
        _extract_groups(
            RESULT, "tag=97", _RESULT_PATTERN.format(server=server), (1, 2, 3), "\n"
        ),
    )
    kind = F.col("event_kind")
    captures = F.col("captures")
    return _match_lines(lines, candidates).select(
        *_LINE_KEYS,
        kind,
        captures[0].alias("connection_id"),
        captures[1].alias("operation"),
        F.when(
            kind == BIND, syslog_time(captures[2], config.year, config.rollover_month)
        ).alias("event_time"),
        F.when(kind == BIND, captures[3]).alias("account"),
        F.when(kind == RESULT, captures[2]).alias("code"),
    )
