"""DuckDB SQL equivalents of the queries in :mod:`wireloom.plans.reports`."""

from wireloom.plans.common_sql import (
    FIREWALL_LOG,
    THREAT_STORE,
    TRAFFIC_CHANGELOG,
    is_local,
    lower_median,
)
from wireloom.plans.records_sql import THREAT_RECORDS, TRAFFIC_RECORDS

_RECORDS = f"""(
SELECT *, start_time_timestamp AS event_time FROM ({TRAFFIC_RECORDS})
UNION ALL BY NAME SELECT *, receive_time_timestamp AS event_time FROM ({THREAT_RECORDS})
)"""
_SEVERITIES = "['informational', 'low', 'medium', 'high', 'critical']"
_FROM_SITE = is_local("source_address")
_TO_SITE = is_local("destination_address")

HOST_DAILY_PROFILE = f"""
SELECT local_address, event_time::DATE AS log_day, count(*) FILTER (type = 'TRAFFIC') AS connections,
       count(*) FILTER (action <> 'allow') AS blocked, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received,
       count(DISTINCT if({_FROM_SITE}, destination_address, source_address)) FILTER (type = 'TRAFFIC') AS peers,
       count(*) FILTER (type = 'THREAT') AS threats,
       arg_max(severity, list_position({_SEVERITIES}, severity)) AS worst_severity
FROM {_RECORDS} WHERE local_address IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""

SUBNET_TRAFFIC_ROLLUP = f"""
SELECT log_day, level, network, count(DISTINCT local_address) AS hosts, count(*) AS connections,
       coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
       coalesce(sum(bytes_received), 0)::BIGINT AS bytes_received
FROM (
    SELECT *, start_time_timestamp::DATE AS log_day, unnest(['host', 'subnet', 'site']) AS level,
           unnest([local_address, array_to_string(string_split(local_address, '.')[:3], '.'), 'all']) AS network
    FROM ({TRAFFIC_RECORDS}) WHERE start_time_timestamp IS NOT NULL AND {is_local('local_address')}
) GROUP BY ALL
"""

APPLICATION_MIX = f"""
SELECT *, total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY direction), 0) AS byte_share
FROM (
    SELECT CASE WHEN {_FROM_SITE} AND {_TO_SITE} THEN 'internal' WHEN {_FROM_SITE} THEN 'outbound'
                WHEN {_TO_SITE} THEN 'inbound' ELSE 'transit' END AS direction,
           application, protocol, count(*) AS connections, count(*) FILTER (action <> 'allow') AS blocked,
           count(DISTINCT local_address) AS hosts,
           sum(coalesce(bytes_sent, 0) + coalesce(bytes_received, 0))::BIGINT AS total_bytes
    FROM ({TRAFFIC_RECORDS}) GROUP BY ALL
)
"""

HOURLY_TOP_TALKERS = f"""
WITH minutes AS (
    SELECT local_address, window_start, coalesce(max(bytes_sent), 0) + coalesce(max(bytes_received), 0) AS moved
    FROM {TRAFFIC_CHANGELOG} WHERE local_address IS NOT NULL AND window_start IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT date_trunc('hour', window_start) AS hour_start, local_address, sum(moved)::BIGINT AS total_bytes
    FROM minutes GROUP BY ALL
)
SELECT hour_start,
       (row_number() OVER (PARTITION BY hour_start ORDER BY total_bytes DESC, local_address))::INT AS talker_rank,
       local_address, total_bytes,
       total_bytes / nullif(sum(total_bytes) OVER (PARTITION BY hour_start), 0) AS byte_share
FROM hours QUALIFY talker_rank <= 10
"""

INGEST_LAG_PROFILE = f"""
SELECT type AS log_type, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS records,
       count(*) FILTER (delay IS NULL) AS timeless, count(*) FILTER (delay > 600) AS over_allowance,
       {lower_median('delay')} AS median_lag, max(delay) AS max_lag
FROM (
    SELECT *, date_diff('second', event_time, date_trunc('second', arrived_at)) AS delay
    FROM {_RECORDS} JOIN {FIREWALL_LOG} USING (message_id)
) GROUP BY ALL
"""

SCANS = f"""
SELECT source_address, time_bucket(INTERVAL 5 MINUTE, start_time_timestamp) AS window_start,
       count(DISTINCT (destination_address, destination_port)) AS targets,
       count(DISTINCT destination_address) AS addresses, count(DISTINCT destination_port) AS ports,
       count(*) AS probes
FROM ({TRAFFIC_RECORDS})
WHERE bytes_received = 0 AND start_time_timestamp IS NOT NULL AND source_address IS NOT NULL
  AND destination_address IS NOT NULL AND destination_port IS NOT NULL
GROUP BY ALL HAVING targets >= 20
"""

THREAT_SIGNATURE_RANKING = f"""
SELECT *, (row_number() OVER (PARTITION BY log_day ORDER BY hosts DESC, records DESC, threat_id))::INT AS day_rank
FROM (
    SELECT receive_time::DATE AS log_day, threat_id, count(*) AS records,
           count(*) FILTER (severity IN ('high', 'critical')) AS severe_records,
           count(DISTINCT local_address) AS hosts, min(receive_time) AS first_seen, max(receive_time) AS last_seen
    FROM {THREAT_STORE} WHERE receive_time IS NOT NULL AND threat_id IS NOT NULL GROUP BY ALL
)
"""

THREAT_TRAFFIC_CONTEXT = f"""
SELECT a.message_id, a.local_address, receive_time_timestamp AS threat_time,
       count(*) FILTER (start_time_unix_ts < receive_time_unix_ts) AS connections_before,
       count(*) FILTER (start_time_unix_ts >= receive_time_unix_ts) AS connections_after,
       coalesce(sum(bytes_sent) FILTER (start_time_unix_ts < receive_time_unix_ts), 0)::BIGINT
           AS bytes_sent_before,
       coalesce(sum(bytes_sent) FILTER (start_time_unix_ts >= receive_time_unix_ts), 0)::BIGINT
           AS bytes_sent_after
FROM ({THREAT_RECORDS}) a LEFT JOIN ({TRAFFIC_RECORDS}) b
  ON a.local_address = b.local_address
 AND start_time_unix_ts BETWEEN receive_time_unix_ts - 600 AND receive_time_unix_ts + 599
WHERE severity IN ('high', 'critical') AND a.local_address IS NOT NULL AND receive_time_timestamp IS NOT NULL
GROUP BY ALL
"""

THREAT_SPREAD = f"""
WITH RECURSIVE seeds AS MATERIALIZED (
    SELECT local_address AS host, receive_time_timestamp AS moment FROM ({THREAT_RECORDS})
    WHERE severity = 'critical' AND receive_time_timestamp IS NOT NULL AND {is_local('local_address')}
), contacts AS MATERIALIZED (
    FROM ({TRAFFIC_RECORDS}) WHERE action = 'allow' AND {_FROM_SITE} AND {_TO_SITE}
), reached AS (
    FROM seeds
    UNION
    SELECT destination_address, start_time_timestamp
    FROM reached JOIN contacts ON source_address = host AND start_time_timestamp >= moment
)
SELECT host, min(moment) AS exposed_at, host IN (SELECT host FROM seeds) AS is_seed FROM reached GROUP BY host
"""
