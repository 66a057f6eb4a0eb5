"""Strict JSON encoding and decoding of message keys and values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wireloom.functions.text import empty_as_null, strip

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
}
_ISO_MINUTE = r"(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_SECONDS = r":\d\d(?:\.\d+)?"
_ISO_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# Match a flat object of integers and short strings without escapes, which covers nearly every message.
_PLAIN_STRING = r'"[^"\\\x00-\x1F]{0,4096}+"'
_PLAIN_MEMBER = rf"{_PLAIN_STRING}: ?+(?:{_PLAIN_STRING}|0|-?+[1-9][0-9]{{0,18}}+)"
_PLAIN_OBJECT = rf"\A\{{{_PLAIN_MEMBER}(?:, ?+{_PLAIN_MEMBER})*+\}}\z"


def to_json_object(*columns: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize columns to a compact JSON object with UTC timestamps. Omit null fields unless ``keep_nulls`` is set."""
    return F.to_json(
        F.struct(*columns),
        {"timeZone": "UTC", "ignoreNullFields": str(not keep_nulls).lower()},
    )


def parse_json_fields(text: Column, schema: str) -> Column:
    """Parse a JSON object with the given schema. A field of the wrong type becomes null without affecting the others."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one complete JSON object, using a regex fast path for simple objects."""
    return F.when(text.rlike(_PLAIN_OBJECT), True).otherwise(parses_as_object(text))


def parses_as_object(text: Column) -> Column:
    """Return whether the text parses as one complete JSON object with no trailing content.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is parsed as the
    first element of an array that must end with a sentinel the text cannot contain: its own hash.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.from_json(
        F.concat(F.lit('{"elements":['), text, F.lit(","), sentinel, F.lit("]}")),
        "elements array<string>, fault string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"},
    )

    def is_well_formed(parsed: Column) -> Column:
        return parsed["fault"].isNull() & (
            F.slice(parsed["elements"], 2, 2) == F.array(sentinel)
        )

    return F.coalesce(
        strip(text).startswith("{") & F.exists(F.array(wrapped), is_well_formed),
        F.lit(False),
    )


def iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for invalid input."""
    lenient_pattern = rf"\A{_ISO_MINUTE}({_ISO_SECONDS})?({_ISO_OFFSET})?\z"
    seconds, offset = (
        empty_as_null(F.regexp_extract(text, lenient_pattern, group))
        for group in (1, 2)
    )
    normalized = F.concat(
        F.substring(text, 1, 16),
        F.coalesce(seconds, F.lit(":00")),
        F.coalesce(offset, F.lit("Z")),
    )
    is_full_format = text.rlike(rf"\A{_ISO_MINUTE}{_ISO_SECONDS}{_ISO_OFFSET}\z")
    return (
        F.when(is_full_format, text)
        .when(text.rlike(lenient_pattern), normalized)
        .try_cast("timestamp")
    )
