"""Time expressions. They operate on epoch seconds, so results are UTC regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta, tzinfo
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
HOURS_PER_DAY = DAY // HOUR
MINUTES_PER_DAY = DAY // MINUTE

_TIME_PATTERN = r"\d\d:\d\d:\d\d"
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


def _cast_to_timestamp(*parts: Column, zone: tzinfo = UTC) -> Column:
    """Cast the concatenated parts to a timestamp. Casting validates it and is several times faster than pattern parsing."""
    return F.concat(*parts, F.lit("Z" if zone == UTC else f" {zone}")).try_cast(
        "timestamp"
    )


def log_time(text: Column, zone: tzinfo = UTC) -> Column:
    """Parse a strict ``yyyy/MM/dd HH:mm:ss`` timestamp in the given time zone. Return null for invalid input."""
    is_well_formed = text.rlike(rf"\A(?!0000)\d{{4}}/\d\d/\d\d {_TIME_PATTERN}\z")
    return F.when(
        is_well_formed,
        _cast_to_timestamp(F.replace(text, F.lit("/"), F.lit("-")), zone=zone),
    )


def syslog_time(text: Column, year: int, rollover_month: int = 0) -> Column:
    """A time such as ``Jan  2 03:04:05``, or null if it is unreadable.

    Syslog writes no year. Months up to ``rollover_month`` are taken to lie in the year after ``year``.
    """
    prefixes = [
        f"{year + (month <= rollover_month)}-{month}-"
        for month in range(1, len(_MONTHS) + 1)
    ]
    year_and_month = F.map_from_arrays(F.lit(list(_MONTHS)), F.lit(prefixes))[
        F.substring(text, 1, 3)
    ]
    is_well_formed = text.rlike(rf"\A\w{{3}} [ \d]?\d {_TIME_PATTERN}\z")
    return F.when(
        is_well_formed,
        _cast_to_timestamp(year_and_month, F.ltrim(F.substr(text, F.lit(5)))),
    )


def period_number(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / period_seconds)


def period_start(timestamp: Column | str, period_seconds: int) -> Column:
    """Truncate a timestamp to the start of its minute, hour or other period."""
    return F.timestamp_seconds(
        period_number(timestamp, period_seconds) * period_seconds
    )


def utc_day(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, HOUR), HOURS_PER_DAY).cast("int")


def minute_of_day(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, MINUTE), MINUTES_PER_DAY).cast("int")


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, truncating each to the second. The result is negative if ``end`` is earlier."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def time_zone(name: str) -> tzinfo:
    """Parse a time zone such as ``UTC``, ``UTC+08:00``, ``+08:00`` or ``Asia/Taipei``."""
    if "/" in name:
        return ZoneInfo(name)
    return datetime.strptime(name.removeprefix("UTC") or "Z", "%z").tzinfo


def format_local_time(timestamp: Column | str, zone: tzinfo) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the given time zone."""
    utc_timestamp = F.timestamp_add(
        "SECOND", F.unix_seconds(timestamp), F.lit("1970-01-01").cast("timestamp_ntz")
    )
    return F.convert_timezone(F.lit("UTC"), F.lit(str(zone)), utc_timestamp).cast(
        "string"
    )


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{int(duration.total_seconds())} seconds"


@dataclass(frozen=True)
class TimeRange:
    """A half-open time interval from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: datetime
    end: datetime

    @classmethod
    def before(cls, end: datetime, duration: timedelta) -> TimeRange:
        """Return the range of length ``duration`` that ends at ``end``."""
        return cls(as_utc(end) - duration, as_utc(end))

    @classmethod
    def whole_minutes_before(cls, end: datetime, duration: timedelta) -> TimeRange:
        """Like :meth:`before`, but truncate ``end`` to exclude the incomplete minute."""
        return cls.before(end.replace(second=0, microsecond=0), duration)

    @property
    def minutes(self) -> int:
        return (self.end - self.start) // timedelta(minutes=1)

    def contains(self, timestamp: Column) -> Column:
        return (timestamp >= F.lit(as_utc(self.start))) & (
            timestamp < F.lit(as_utc(self.end))
        )

    def touches_day(self, day: Column) -> Column:
        """Return whether a date is between the range's UTC start and end dates (inclusive), for partition pruning."""
        return day.between(as_utc(self.start).date(), as_utc(self.end).date())
