"""Overflow-safe sums of counters.

Counters come from untrusted input. A sum that overflows 64 bits becomes null for that group only; raising an
error instead would let a single forged line block a stream permanently.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: Column | str) -> Column:
    """Sum the non-null values, or return null if there are none."""
    return F.try_sum(value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum the values, treating nulls as 0."""
    return F.try_sum(null_to_zero(value))


def bidirectional_bytes(sent: Column | str, received: Column | str) -> Column:
    """Add a row's sent and received bytes, treating nulls as 0."""
    return F.try_add(null_to_zero(sent), null_to_zero(received))
