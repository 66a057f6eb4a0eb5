"""Parse raw firewall log lines into typed records.

Input is any batch or streaming DataFrame with a ``line`` column. Other columns are passed through.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.addresses import LOCAL_NETWORK, is_local, local_endpoint
from wireloom.functions.measures import total
from wireloom.functions.text import is_blank
from wireloom.functions.times import MINUTE, log_time, period_start
from wireloom.layouts import LOG_TYPES, THREAT, TRAFFIC, TYPE, Field, LogType
from wireloom.operators.delimited import with_fields
from wireloom.operators.projection import with_pinned_column

_COMBINED_FIELDS = tuple(dict.fromkeys(TRAFFIC.fields + THREAT.fields))


def is_log_type(log_type: LogType) -> Column:
    return F.col("type") == log_type.tag


def _local_address(network: str) -> Column:
    return local_endpoint(
        F.col("source_address"), F.col("destination_address"), network
    )


def _event_time_text() -> Column:
    return F.coalesce(
        *(
            F.when(is_log_type(log_type), F.col(log_type.time_field))
            for log_type in LOG_TYPES
        )
    )


def parse_records(
    lines: DataFrame,
    log_type: LogType,
    network: str = LOCAL_NETWORK,
    *,
    quoted: bool = True,
) -> DataFrame:
    """Parse lines of one log type into records with its fields, the local host, a count of 1 and the event time.

    Records with an unparseable time are kept with a null timestamp.
    """
    candidates = lines.filter(F.col("line").contains(log_type.tag))
    parsed = with_fields(candidates, "line", log_type.fields, quoted=quoted).filter(
        is_log_type(log_type)
    )
    records = with_pinned_column(
        parsed,
        log_type.timestamp_column,
        log_time(F.col(log_type.time_field), log_type.zone),
    )
    return records.select(
        *(name for name in parsed.columns if name != "line"),
        _local_address(network).alias("local_address"),
        F.lit(1).cast("bigint").alias("appearance"),
        F.unix_seconds(log_type.timestamp_column).alias(log_type.epoch_column),
        log_type.timestamp_column,
    )


def parse_mixed_records(lines: DataFrame, network: str = LOCAL_NETWORK) -> DataFrame:
    """Parse traffic and threat records in a single pass, for reports that need both.

    ``type`` identifies the log type, and fields specific to the other type are null. ``event_time`` is the start
    time for traffic records and the receive time for threat records.
    """
    parsed = with_fields(lines, "line", _COMBINED_FIELDS).filter(
        is_log_type(TRAFFIC) | is_log_type(THREAT)
    )
    type_specific_fields = {
        field.name: F.when(is_log_type(log_type), F.col(field.name))
        for log_type, other_type in ((TRAFFIC, THREAT), (THREAT, TRAFFIC))
        for field in log_type.fields
        if field not in other_type.fields
    }
    records = parsed.withColumns(
        {
            **type_specific_fields,
            "local_address": _local_address(network),
            "_time": _event_time_text(),
        }
    )
    return with_pinned_column(records, "event_time", log_time(F.col("_time"))).drop(
        "line", "_time"
    )


def minute_totals(records: DataFrame, log_type: LogType) -> DataFrame:
    """Sum the log type's measures per local host and minute, dropping records with a null timestamp."""
    window_start = period_start(log_type.timestamp_column, MINUTE).alias("window_start")
    return (
        records.dropna(subset=log_type.timestamp_column)
        .groupBy("local_address", window_start)
        .agg(*(total(measure).alias(measure) for measure in log_type.measures))
        .withColumn("window_unix_ts", F.unix_seconds("window_start"))
        .select("local_address", "window_start", "window_unix_ts", *log_type.measures)
    )


def with_validation_verdict(
    lines: DataFrame, network: str = LOCAL_NETWORK
) -> DataFrame:
    """Add ``verdict``: the first validation check that each line fails, or ``ok``."""
    parsed = with_fields(
        lines,
        "line",
        _COMBINED_FIELDS,
        count_to=max(log_type.width for log_type in LOG_TYPES),
    )
    parsed = parsed.withColumns(
        {"_time": _event_time_text(), "_host": _local_address(network)}
    )
    expected_field_count = F.coalesce(
        *(F.when(is_log_type(log_type), log_type.width) for log_type in LOG_TYPES)
    )
    counter_null_flags = F.array(
        *(
            F.col(field.name).isNull()
            for field in TRAFFIC.fields
            if field.kind == "counter"
        )
    )
    verdict = (
        F.when(is_blank(F.col("line")), "blank")
        .when(expected_field_count.isNull(), "other_type")
        .when(F.col("field_count") < expected_field_count, "short")
        .when(log_time(F.col("_time")).isNull(), "bad_time")
        .when(~is_local(F.col("_host"), network), "no_local_end")
        .when(
            is_log_type(TRAFFIC) & F.array_contains(counter_null_flags, True),
            "bad_counter",
        )
        .otherwise("ok")
    )
    return with_pinned_column(parsed, "verdict", verdict).select(
        *lines.columns, "verdict"
    )


def _as_text_fields(fields: Sequence[Field], prefix: str) -> list[Field]:
    return list(
        dict.fromkeys(
            replace(f, name=f"{prefix}{f.position}", kind="text") for f in fields
        )
    )


def find_naive_parse_mismatches(lines: DataFrame) -> DataFrame:
    """Find lines misread by a naive parser that routes by substring and splits on every comma.

    Returns one row per mismatched line and ``log_type``. ``difference`` is ``misrouted`` if only the naive parser
    assigns the line to that type, or ``changed`` if it parses an extracted field differently. ``first_field`` is
    the position of the first such field.
    """
    contains_tag = {
        log_type: F.col("line").contains(log_type.tag) for log_type in LOG_TYPES
    }
    # Both parsers split unquoted lines identically, so most lines are ruled out after parsing four fields.
    tag_mismatches = [
        has_tag & ~F.col("type").eqNullSafe(log_type.tag)
        for log_type, has_tag in contains_tag.items()
    ]
    candidates = with_fields(lines, "line", [TYPE]).filter(
        F.col("line").contains('"') | F.array_contains(F.array(*tag_mismatches), True)
    )
    strict_parsed = with_fields(
        candidates, "line", _as_text_fields(_COMBINED_FIELDS, "strict")
    )
    both_parsed = with_fields(
        strict_parsed, "line", _as_text_fields(_COMBINED_FIELDS, "plain"), quoted=False
    )

    def compare_parsers(log_type: LogType) -> Column:
        positions = sorted(field.position for field in log_type.fields)
        diffs = (
            F.when(~F.col(f"strict{pos}").eqNullSafe(F.col(f"plain{pos}")), pos)
            for pos in positions
        )
        return F.struct(
            F.lit(log_type.tag).alias("log_type"),
            contains_tag[log_type].alias("mentioned"),
            F.when(is_log_type(log_type), F.coalesce(*diffs)).alias("first_field"),
        )

    passthrough_cols = [name for name in lines.columns if name != "line"]
    is_misrouted = F.col("mentioned") & ~F.col("type").eqNullSafe(F.col("log_type"))
    difference = F.when(is_misrouted, "misrouted").when(
        F.col("first_field").isNotNull(), "changed"
    )
    return (
        both_parsed.select(
            *passthrough_cols,
            "type",
            F.inline(F.array(*map(compare_parsers, LOG_TYPES))),
        )
        .select(
            *passthrough_cols, "log_type", difference.alias("difference"), "first_field"
        )
        .dropna(subset="difference")
    )
