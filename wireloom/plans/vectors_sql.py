"""DuckDB SQL equivalents of the :mod:`wireloom.plans.vectors` queries. Vectors are built with one row per slot."""

from wireloom.plans.common_sql import THREAT_CHANGELOG, THREAT_STORE, TRAFFIC_CHANGELOG
from wireloom.plans.records_sql import (
    THREAT_MINUTE_SUMS,
    THREAT_RECORDS,
    TRAFFIC_MINUTE_SUMS,
)

_MEASURES = {
    "traffic": ["appearance", "bytes_received", "bytes_sent"],
    "threat": ["appearance"],
}
_PREVIOUS_RANGE_START = "TIMESTAMP '2019-12-29 03:00:00'"
_LATEST_RANGE_START = "TIMESTAMP '2019-12-29 06:00:00'"
_RANGE_END = "range_start + INTERVAL 6 HOUR"


def _overlapping_range_starts_sql(time_column: str) -> str:
    return f"time_bucket(INTERVAL 3 HOUR, {time_column}) - to_hours(unnest([0, 3]))"


def _range_filter_sql(relation: str, time_column: str, range_start: str) -> str:
    return f"""(
FROM (SELECT *, local_address AS address, {range_start} AS range_start FROM {relation})
WHERE {time_column} >= range_start AND {time_column} < {_RANGE_END}
)"""


def _scaled_slots_sql(table: str, changelog: str, range_start: str) -> str:
    """Build SQL for all 360 zero-filled, min-max scaled slots of each rolling vector."""
    measures = _MEASURES[table]
    return f"""(
WITH points AS (
    SELECT address, range_start, date_diff('minute', range_start, window_start) AS slot,
           unnest({measures}) AS feature, unnest([{', '.join(measures)}]) AS amount
    FROM {_range_filter_sql(changelog, 'window_start', range_start)}
), filled AS (
    SELECT address, range_start, feature, slot::INT AS slot, coalesce(max(amount), 0) AS amount
    FROM (
        FROM points UNION ALL BY NAME
        SELECT *, unnest(range(360)) AS slot FROM (SELECT DISTINCT address, range_start, feature FROM points)
    ) GROUP BY ALL
)
SELECT '{table}' AS vector_table, address, range_start, feature, slot,
       coalesce((amount - min(amount) OVER v) / nullif(max(amount) OVER v - min(amount) OVER v, 0), 0) AS scaled
FROM filled WINDOW v AS (PARTITION BY address, range_start, feature)
)"""


def _severity_counts_sql(threat_records: str, range_start: str) -> str:
    return f"""
SELECT address, range_start, {_RANGE_END} AS range_end,
       count(*) FILTER (severity = 'low') AS low_count, count(*) FILTER (severity = 'medium') AS medium_count,
       count(*) FILTER (severity = 'high') AS high_count,
       count(*) FILTER (severity = 'critical') AS critical_count
FROM {_range_filter_sql(threat_records, 'receive_time', range_start)} GROUP BY ALL
"""


def _all_slots_sql(
    traffic_changelog: str, threat_changelog: str, threat_records: str, range_start: str
) -> str:
    return f"""
FROM {_scaled_slots_sql('traffic', traffic_changelog, range_start)} UNION ALL FROM {_scaled_slots_sql('threat', threat_changelog, range_start)}
UNION ALL
SELECT 'severity', address, range_start, 'severity', unnest([0, 1, 2, 3]),
       unnest([low_count, medium_count, high_count, critical_count])
FROM ({_severity_counts_sql(threat_records, range_start)})
"""


def _latest_vectors_sql(table: str, changelog: str) -> str:
    return f"""
SELECT address, feature, slot, scaled, range_start, {_RANGE_END} AS range_end
FROM {_scaled_slots_sql(table, changelog, _LATEST_RANGE_START)} WHERE slot = 0 OR scaled <> 0
"""


TRAFFIC_ROLLING_VECTORS = _latest_vectors_sql("traffic", TRAFFIC_CHANGELOG)
THREAT_ROLLING_VECTORS = _latest_vectors_sql("threat", THREAT_CHANGELOG)
SEVERITY_VECTORS = _severity_counts_sql(THREAT_STORE, _LATEST_RANGE_START)
SEVERITY_SNAPSHOTS = _severity_counts_sql(
    THREAT_STORE, _overlapping_range_starts_sql("receive_time")
)
SINGLE_HOST_SEVERITY_VECTORS = (
    f"FROM ({SEVERITY_SNAPSHOTS}) WHERE address = '10.16.0.5'"
)

BACKFILLED_VECTORS = f"""
SELECT vector_table AS log_type, address, range_start, feature, slot, scaled
FROM (
    FROM {_scaled_slots_sql('traffic', TRAFFIC_CHANGELOG, _overlapping_range_starts_sql('window_start'))}
    UNION ALL FROM {_scaled_slots_sql('threat', THREAT_CHANGELOG, _overlapping_range_starts_sql('window_start'))}
) WHERE slot = 0 OR scaled <> 0
"""

_STORED_TABLES = (TRAFFIC_CHANGELOG, THREAT_CHANGELOG, THREAT_STORE)
_STORED_TABLES_BEFORE_CUTOFF = [
    f"(FROM {table} WHERE stored_at < TIMESTAMP '2019-12-29 09:00:00')"
    for table in _STORED_TABLES
]

REFRESHED_VECTORS = f"""
SELECT vector_table, address, range_start, feature, count(*)::INT AS vector_length,
       (count(*) FILTER (scaled <> 0))::INT AS nonzero_slots, sum(scaled) AS value_sum
FROM ({_all_slots_sql(*_STORED_TABLES_BEFORE_CUTOFF, _PREVIOUS_RANGE_START)} UNION ALL {_all_slots_sql(*_STORED_TABLES, _LATEST_RANGE_START)}) GROUP BY ALL
"""

_LANDED_TABLES = (
    f"({TRAFFIC_MINUTE_SUMS})",
    f"({THREAT_MINUTE_SUMS})",
    f"(SELECT local_address, severity, receive_time_timestamp AS receive_time FROM ({THREAT_RECORDS}))",
)

VECTORS_FROM_SYSLOG = f"""
SELECT vector_table, address, feature, slot, scaled AS slot_value
FROM ({_all_slots_sql(*_LANDED_TABLES, "TIMESTAMP '2020-01-01 09:00:00'")}) WHERE slot = 0 OR scaled <> 0
"""

PUBLISHED_VECTORS = f"""
SELECT address, range_start, feature, {_RANGE_END} AS range_end, count(*)::INT AS vector_length,
       sum(scaled) AS value_sum, first(slot ORDER BY scaled DESC, slot) AS peak_slot
FROM {_scaled_slots_sql('traffic', TRAFFIC_CHANGELOG, f'unnest([{_PREVIOUS_RANGE_START}, {_LATEST_RANGE_START}])')} GROUP BY ALL
"""

RECENT_ACTIVITY_SERIES = f"""
SELECT local_address AS address,
       (row_number() OVER (PARTITION BY local_address ORDER BY window_start) - 1)::INT AS series_index,
       window_start, max(appearance) AS appearance
FROM {TRAFFIC_CHANGELOG}
WHERE window_start >= TIMESTAMP '2019-12-29 11:50:40' AND window_start < TIMESTAMP '2019-12-29 12:00:40'
GROUP BY local_address, window_start
"""

GAP_FILLED_SERIES = f"""
WITH stored AS {_range_filter_sql(TRAFFIC_CHANGELOG, 'window_start', _LATEST_RANGE_START)},
grid AS (
    SELECT address, {_LATEST_RANGE_START} + to_minutes(unnest(range(360))) AS minute_start
    FROM (SELECT DISTINCT address FROM stored)
)
SELECT grid.address, minute_start, coalesce(max(appearance), 0) AS appearance,
       coalesce(max(bytes_received), 0) AS bytes_received, coalesce(max(bytes_sent), 0) AS bytes_sent,
       count(doc_id) > 0 AS observed
FROM grid LEFT JOIN stored
  ON grid.address IS NOT DISTINCT FROM stored.address AND date_trunc('minute', window_start) = minute_start
GROUP BY ALL
"""

COMPACTED_CHANGELOGS = f"""
SELECT log_type, local_address, window_start, max(appearance) AS appearance,
       max(bytes_received) AS bytes_received, max(bytes_sent) AS bytes_sent, count(*) AS versions
FROM (
    SELECT *, 'traffic' AS log_type FROM {TRAFFIC_CHANGELOG}
    UNION ALL BY NAME SELECT *, 'threat' AS log_type FROM {THREAT_CHANGELOG}
) WHERE window_start IS NOT NULL GROUP BY ALL
"""

CURRENT_TOTALS = f"""
SELECT local_address, window_start, max(appearance) AS appearance, max(bytes_received) AS bytes_received,
       max(bytes_sent) AS bytes_sent, min(stored_at) AS first_stored_at, max(stored_at) AS last_stored_at
FROM {TRAFFIC_CHANGELOG} WHERE window_start IS NOT NULL GROUP BY ALL
"""

VECTORS_IN_LOCAL_TIME = f"""
WITH slots AS (
    FROM {_scaled_slots_sql('traffic', _LANDED_TABLES[0], _overlapping_range_starts_sql('window_start'))}
    UNION ALL FROM {_scaled_slots_sql('threat', _LANDED_TABLES[1], _overlapping_range_starts_sql('window_start'))}
    UNION ALL
    SELECT 'severity', address, range_start, 'severity', unnest([0, 1, 2, 3]),
           unnest([low_count, medium_count, high_count, critical_count])
    FROM ({_severity_counts_sql(_LANDED_TABLES[2], _overlapping_range_starts_sql('receive_time'))})
)
SELECT vector_table, address, slots.range_start - INTERVAL 8 HOUR AS range_start, feature,
       strftime(slots.range_start, '%Y-%m-%d %H:%M:%S') AS local_start,
       (count(*) FILTER (scaled <> 0))::INT AS nonzero_slots, sum(scaled) AS value_sum,
       first(slot ORDER BY scaled DESC, slot) AS peak_slot
FROM slots GROUP BY vector_table, address, slots.range_start, feature
"""

RETAINED_AND_ARCHIVED_TOTALS = f"""
WITH stored AS (
    SELECT 'traffic_changelog' AS store_table, * FROM {TRAFFIC_CHANGELOG}
    UNION ALL BY NAME SELECT 'threat_changelog' AS store_table, * FROM {THREAT_CHANGELOG}
    UNION ALL BY NAME SELECT 'threat_store' AS store_table, * FROM {THREAT_STORE}
), minutes AS (
    SELECT store_table, local_address, window_start, coalesce(window_start, receive_time, stored_at) AS row_time,
           count(*) AS stored_rows,
           max(COLUMNS(['appearance', 'bytes_received', 'bytes_sent'])) FILTER (window_start IS NOT NULL)
    FROM stored GROUP BY ALL
)
SELECT store_table, local_address, date_trunc('hour', row_time) AS hour_start,
       row_time < TIMESTAMP '2019-12-28 18:00:00' AS archived, sum(stored_rows)::BIGINT AS stored_rows,
       coalesce(sum(if(store_table = 'threat_store', stored_rows, appearance)), 0)::BIGINT AS appearance,
       coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM minutes GROUP BY ALL
"""
