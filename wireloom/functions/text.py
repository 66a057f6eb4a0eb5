"""Expressions for parsing comma-delimited text.

A field that starts with ``"`` is quoted: its commas are literal, ``""`` is an escaped quote, and an unterminated
quote extends to the end of the line. Quotes anywhere else, and backslashes, are literal characters.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\r\n"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT = '(?:[^"]++|"")*+'


def strip(line: Column) -> Column:
    """Trim leading and trailing spaces, tabs and line endings."""
    # btrim scans the whole line, so apply it only to the few lines that need it.
    needs_trim = reduce(
        operator.or_,
        (line.startswith(char) | line.endswith(char) for char in WHITE_SPACE),
    )
    return F.when(needs_trim, F.btrim(line, F.lit(WHITE_SPACE))).otherwise(line)


def is_blank(line: Column) -> Column:
    """Return whether a line is null, empty or only whitespace."""
    return line.isNull() | (strip(line) == "")


def split_fields_fast(line: Column, num_fields: int) -> Column:
    """Split a line into its first ``num_fields`` fields plus the remainder, masking each quoted field as ``"``.

    Masking lets a plain split, which is several times faster than a CSV parser, find all field boundaries.
    Unquoted fields are returned unchanged.
    """
    masked = F.regexp_replace(F.concat(F.lit(","), line), f',"{_QUOTED_TEXT}"?', ',"')
    return F.split(
        F.when(line.contains('"'), F.substr(masked, F.lit(2))).otherwise(line),
        ",",
        num_fields + 1,
    )


def split_fields_exact(line: Column) -> Column:
    """Split a line into fields and remove their enclosing quotes. Literal quotes are returned doubled."""
    # Escape quotes outside quoted fields by doubling them, and move text after a closing quote inside the quotes.
    normalized = F.regexp_replace(
        F.concat(F.lit(","), line), f'(,"{_QUOTED_TEXT})("?)([^,"]*+)|(")', "$1$3$2$4$4"
    )
    return F.regexp_extract_all(
        normalized, F.lit(f',"?((?<="){_QUOTED_TEXT}|[^,]*+)[^,]*+'), 1
    )


def cell_text(cell: Column) -> Column:
    """Unescape the quotes in a field from :func:`split_fields_exact`. Return null if it is empty or missing."""
    return F.when(cell != "", F.replace(cell, F.lit('""'), F.lit('"')))


def empty_as_null(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def counter(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a bigint. Return null for invalid input or overflow."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))
