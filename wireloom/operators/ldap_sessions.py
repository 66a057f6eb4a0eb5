"""Sessionise LDAP connection events.

Per server and connection ID, an open event starts a session unless one is running, the last identity event sets its
account, and a close event ends it and releases the ID. IDs are reused and clocks can jump, so events are ordered by
their position in the rotated files, never by timestamp.

A log can be heavily skewed towards one connection ID. Its events are therefore sorted only within blocks of
lines, and only the state at block boundaries is propagated from one block to the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wireloom.functions.times import utc_day
from wireloom.operators.joins import join_lookup, split_hot_keys
from wireloom.operators.ldap_events import (
    BIND,
    CLOSE,
    IDENTITY,
    OPEN,
    RESULT,
    ROTATION_SUFFIX,
)
from wireloom.workspace import checkpointed

BLOCK_LINES = 65_536

SESSION_SCHEMA = (
    "log_dir string, close_file string, close_line_no bigint, source_ip string, source_port string, "
    "connection_id string, started_time timestamp, cn string, ou string, finished_time timestamp"
)
RUNNING_SCHEMA = (
    "log_dir string, connection_id string, started_time timestamp, source_ip string, source_port string, "
    "cn string, ou string"
)

_CONNECTION_KEYS = ("log_dir", "connection_id")
_BLOCK_KEYS = ("file_order", "file_name", "block")
_IN_BLOCK_SORT_KEYS = ("line_no", "step")


def _is_event_kind(kind: str) -> Column:
    return F.col("event_kind") == kind


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _with_sort_keys(events: DataFrame, block_lines: int) -> DataFrame:
    """Add the event sort keys. Higher rotation suffixes are older, and an open sorts first within a line."""
    return events.withColumns(
        {
            "file_order": -F.regexp_extract("file_name", ROTATION_SUFFIX, 1).try_cast(
                "bigint"
            ),
            "block": F.floor(F.col("line_no") / block_lines),
            "step": F.when(_is_event_kind(OPEN), 0)
            .when(_is_event_kind(CLOSE), 2)
            .otherwise(1),
        }
    )


def sessionise(events: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Aggregate events into one row per session. Sessions that are still running have a null ``close_line_no``."""

    def build_event_struct(kind: str, *columns: str) -> Column:
        position = F.struct("file_order", "file_name", *_IN_BLOCK_SORT_KEYS).alias(
            "place"
        )
        return F.when(_is_event_kind(kind), F.struct(position, *columns))

    # Close events split a connection's events into segments (the "stretch" column). A segment, or any fragment
    # of one, aggregates to its first open, its last identity and its close.
    agg_exprs = (
        F.min("open").alias("open"),
        F.max("identity").alias("identity"),
        F.max("close").alias("close"),
    )
    block_window = Window.partitionBy(*_CONNECTION_KEYS, *_BLOCK_KEYS).orderBy(
        *_IN_BLOCK_SORT_KEYS
    )
    fragments = (
        _with_sort_keys(events, block_lines)
        .withColumn(
            "fragment",
            F.count_if(_is_event_kind(CLOSE)).over(_preceding_rows(block_window)),
        )
        .withColumn(
            "open", build_event_struct(OPEN, "event_time", "source_ip", "source_port")
        )
        .withColumn("identity", build_event_struct(IDENTITY, "cn", "ou"))
        .withColumn("close", build_event_struct(CLOSE, "event_time"))
        .groupBy(*_CONNECTION_KEYS, *_BLOCK_KEYS, "fragment")
        .agg(*agg_exprs)
    )
    # A fragment between two closes in the same block is complete and stays partitioned by block. Only each block's
    # first and last fragments go to the connection's shared partition (null "lane") to be merged.
    is_complete = (F.col("fragment") > 0) & F.col("close").isNotNull()
    merge_window = Window.partitionBy(*_CONNECTION_KEYS, "lane").orderBy(
        *_BLOCK_KEYS, "fragment"
    )
    segments = (
        fragments.withColumn("lane", F.when(is_complete, F.xxhash64(*_BLOCK_KEYS)))
        .withColumn("stretch", F.count("close").over(_preceding_rows(merge_window)))
        .groupBy(*_CONNECTION_KEYS, "lane", "stretch")
        .agg(*agg_exprs)
    )
    account = F.when(F.col("identity.place") > F.col("open.place"), F.col("identity"))
    return segments.filter(F.col("open").isNotNull()).select(
        "log_dir",
        F.col("close.place.file_name").alias("close_file"),
        F.col("close.place.line_no").alias("close_line_no"),
        "open.source_ip",
        "open.source_port",
        "connection_id",
        F.col("open.event_time").alias("started_time"),
        account["cn"].alias("cn"),
        account["ou"].alias("ou"),
        F.col("close.event_time").alias("finished_time"),
    )


def filter_closed_sessions(sessions: DataFrame) -> DataFrame:
    """Return the sessions that have a close event."""
    return sessions.filter(F.col("close_line_no").isNotNull())


def running(sessions: DataFrame) -> DataFrame:
    """Return the state needed to resume the sessions that have not closed."""
    running_sessions = sessions.filter(F.col("close_line_no").isNull())
    return running_sessions.select(
        *_CONNECTION_KEYS, "started_time", "source_ip", "source_port", "cn", "ou"
    )


def prepend_running_sessions(
    events: DataFrame, running_sessions: DataFrame
) -> DataFrame:
    """Add synthetic events that restore :func:`running` sessions. Their file name is null, so they sort first."""
    kinds = F.array_compact(
        F.array(F.lit(OPEN), F.when(F.col("cn").isNotNull(), IDENTITY))
    )
    restored = running_sessions.withColumn("event_kind", F.explode(kinds))
    return events.unionByName(
        restored.withColumnRenamed("started_time", "event_time"),
        allowMissingColumns=True,
    )


def daily_sessions(events: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Return closed sessions, each with the ``record_day`` of the file containing its close event.

    This is the date of the file's first open with a valid timestamp, falling back to the date of the close.
    """
    events = checkpointed(events)
    file_days = (
        events.filter(_is_event_kind(OPEN) & F.col("event_time").isNotNull())
        .groupBy("log_dir", F.col("file_name").alias("close_file"))
        .agg(utc_day(F.min_by("event_time", "line_no")).alias("file_day"))
    )
    sessions = filter_closed_sessions(sessionise(events, block_lines))
    return join_lookup(sessions, file_days, ["log_dir", "close_file"], "left").select(
        *sessions.columns,
        F.coalesce("file_day", utc_day("finished_time")).alias("record_day"),
    )


def find_unmatched_events(
    events: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Find events that belong to no closed session, which indicate missing log lines or leaked connections.

    ``problem`` is ``repeated_open``, ``orphan_identity``, ``orphan_close`` or ``never_closed``.
    """
    group_keys = [*_CONNECTION_KEYS, *_BLOCK_KEYS]
    is_running_after = F.when(~_is_event_kind(IDENTITY), _is_event_kind(OPEN))
    keyed = checkpointed(
        _with_sort_keys(events, block_lines).select(
            *group_keys, *_IN_BLOCK_SORT_KEYS, "event_kind"
        )
    )

    conn_window = Window.partitionBy(*_CONNECTION_KEYS).orderBy(*_BLOCK_KEYS)
    later_closes = F.sum("closes").over(Window.partitionBy(*_CONNECTION_KEYS)) - F.sum(
        "closes"
    ).over(conn_window)
    transition_pos = F.when(
        ~_is_event_kind(IDENTITY), F.pmod("line_no", block_lines) * 3 + F.col("step")
    )
    block_states = (
        keyed.groupBy(*group_keys)
        .agg(
            F.max_by(is_running_after, transition_pos).alias("at_end"),
            F.count_if(_is_event_kind(CLOSE)).alias("closes"),
        )
        .select(
            *_CONNECTION_KEYS,
            "file_name",
            "block",
            F.last("at_end", ignorenulls=True)
            .over(_preceding_rows(conn_window))
            .alias("at_start"),
            (F.col("closes") + later_closes).alias("closes_from_start"),
        )
    )

    join_keys = [*_CONNECTION_KEYS, "file_name", "block"]
    block_window = _preceding_rows(
        Window.partitionBy(*join_keys).orderBy(*_IN_BLOCK_SORT_KEYS)
    )
    is_running = F.coalesce(
        F.last(is_running_after, ignorenulls=True).over(block_window),
        "at_start",
        F.lit(False),
    )
    remaining_closes = F.col("closes_from_start") - F.count_if(
        _is_event_kind(CLOSE)
    ).over(block_window)
    problem = (
        F.when(_is_event_kind(OPEN) & is_running, "repeated_open")
        .when(_is_event_kind(OPEN) & (remaining_closes == 0), "never_closed")
        .when(_is_event_kind(IDENTITY) & ~is_running, "orphan_identity")
        .when(_is_event_kind(CLOSE) & ~is_running, "orphan_close")
    )
    return (
        keyed.join(block_states, join_keys)
        .select(
            "log_dir", "file_name", "line_no", problem.alias("problem"), "connection_id"
        )
        .dropna(subset="problem")
    )


def login_attempts(
    events: DataFrame, logins: DataFrame, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Pair the first bind per session and operation with the first result after it. Includes unclosed sessions.

    Returns the session's ``source_ip``, the bind's ``event_time`` and ``account``, and the result's ``code``.
    Splitting a connection ID into blocks takes several shuffles, so it is done only for hot keys.
    """
    transitions = events.filter(~_is_event_kind(IDENTITY)).drop(
        "event_time", "source_port", "cn", "ou"
    )
    keyed = checkpointed(
        _with_sort_keys(transitions.unionByName(logins, True), block_lines)
    )
    regular_df, hot_df = split_hot_keys(keyed, _CONNECTION_KEYS, block_lines)
    return _attempts_by_connection(regular_df).unionByName(_attempts_by_block(hot_df))


def _attempts_by_connection(events: DataFrame) -> DataFrame:
    """Pair binds with results in a single shuffle by processing all events of a connection ID in one task."""
    line_keys = ("file_order", "file_name", "line_no")
    conn_window = _preceding_rows(
        Window.partitionBy(*_CONNECTION_KEYS).orderBy(*line_keys, "step", "source_ip")
    )
    is_running_after = F.when(
        _is_event_kind(OPEN) | _is_event_kind(CLOSE), _is_event_kind(OPEN)
    )
    is_running = F.coalesce(
        F.last(is_running_after, ignorenulls=True).over(conn_window), F.lit(False)
    )
    client = F.when(_is_event_kind(OPEN) & ~F.col("running"), F.struct("source_ip"))
    # Events without a file name or line number have no effect, except for closes.
    has_position = F.col("file_name").isNotNull() & F.col("line_no").isNotNull()
    logins = (
        events.filter(has_position | _is_event_kind(CLOSE))
        .withColumns(
            {
                "running": is_running,
                "stretch": F.count_if(_is_event_kind(CLOSE)).over(conn_window),
            }
        )
        .withColumn(
            "source_ip", F.last(client, ignorenulls=True).over(conn_window)["source_ip"]
        )
        .filter("running")
        .dropna(subset=[*_CONNECTION_KEYS, "operation"])
    )
    # Sort a result before a bind on the same line so that the two are not paired.
    sort_keys = (*line_keys, F.desc("event_kind"), "event_time", "account", "code")
    op_window = _preceding_rows(
        Window.partitionBy(*_CONNECTION_KEYS, "stretch", "operation").orderBy(
            *sort_keys
        )
    )
    bind = F.when(_is_event_kind(BIND), F.struct("event_time", "account"))
    is_bind_result = _is_event_kind(RESULT) & F.col("bind").isNotNull()
    return (
        logins.withColumn("bind", F.first(bind, ignorenulls=True).over(op_window))
        .withColumn("earlier_answers", F.count_if(is_bind_result).over(op_window))
        .filter(is_bind_result & (F.col("earlier_answers") == 0))
        .select("source_ip", "bind.event_time", "bind.account", "code")
    )


def _attempts_by_block(events: DataFrame) -> DataFrame:
    """Sort events only within blocks and pair them with joins, distributing a connection ID across many tasks."""
    join_keys = [*_CONNECTION_KEYS, "file_name", "block"]
    segment_keys = [*_CONNECTION_KEYS, "stretch"]
    prior_closes = F.sum("closes").over(
        Window.partitionBy(*_CONNECTION_KEYS).orderBy(*_BLOCK_KEYS)
    ) - F.col("closes")
    close_counts = events.groupBy(*_CONNECTION_KEYS, *_BLOCK_KEYS).agg(
        F.count_if(_is_event_kind(CLOSE)).alias("closes")
    )
    closes_in_block = F.count_if(_is_event_kind(CLOSE)).over(
        _preceding_rows(Window.partitionBy(*join_keys).orderBy(*_IN_BLOCK_SORT_KEYS))
    )
    # Close events split a connection's events into segments ("stretch"). A session starts at a segment's first open.
    segmented = events.join(
        close_counts.select(*join_keys, prior_closes.alias("closes_before")), join_keys
    )
    segmented = checkpointed(
        segmented.withColumn("stretch", F.col("closes_before") + closes_in_block)
    )
    position = F.struct("file_order", "file_name", *_IN_BLOCK_SORT_KEYS)

    def find_first_after(
        earlier: DataFrame, keys: list[str], kind: str, *columns: str
    ) -> DataFrame:
        later = join_lookup(
            segmented.filter(_is_event_kind(kind)), earlier, keys
        ).filter(position > F.col("first.place"))
        return later.groupBy(*segment_keys, "operation").agg(
            F.min(F.struct(position.alias("place"), *columns)).alias("first")
        )

    first_open = F.min(F.struct(position.alias("place"), "source_ip")).alias("first")
    opens = (
        segmented.filter(_is_event_kind(OPEN)).groupBy(*segment_keys).agg(first_open)
    )
    binds = find_first_after(
        opens, segment_keys, BIND, "first.source_ip", "event_time", "account"
    )
    bind_cols = ("first.source_ip", "first.event_time", "first.account")
    return find_first_after(
        binds, [*segment_keys, "operation"], RESULT, *bind_cols, "code"
    ).select(*bind_cols, "first.code")
