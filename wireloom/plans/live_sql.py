"""DuckDB SQL for the final results of the streaming queries in :mod:`wireloom.plans.live`."""

from wireloom.plans.common_sql import (
    ENTITY_FLOWS,
    FIREWALL_LOG,
    parse_counter,
    fields,
    parse_log_time,
    strip_whitespace,
)
from wireloom.plans.records_sql import (
    FIREWALL_FIELDS,
    FLOW_RECORDS,
    THREAT_RECORDS,
    TRAFFIC_RECORDS,
)

_LISTED_HOST = "CASE WHEN source_ip IN (SELECT host FROM watched_hosts) THEN source_ip ELSE dest_ip END"

MINUTE_SUMS_WITHOUT_LATE_RECORDS = f"""
WITH records AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, arrived_at) AS delivery,
           date_trunc('minute', start_time_timestamp) AS window_start
    FROM ({TRAFFIC_RECORDS}) JOIN {FIREWALL_LOG} USING (message_id) WHERE start_time_timestamp IS NOT NULL
), limits AS (
    SELECT delivery, max(max(start_time_timestamp)) OVER earlier - INTERVAL 10 MINUTE AS closed_until
    FROM records GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT local_address, window_start, count(*) AS appearance, sum(bytes_received)::BIGINT AS bytes_received,
       sum(bytes_sent)::BIGINT AS bytes_sent, count(DISTINCT delivery) AS versions
FROM records JOIN limits USING (delivery)
WHERE closed_until IS NULL OR window_start + INTERVAL 1 MINUTE > closed_until GROUP BY ALL
"""

DEDUPLICATED_MINUTE_SUMS = f"""
SELECT local_address, date_trunc('minute', start_time_timestamp) AS window_start, count(*) AS appearance,
       sum(bytes_received)::BIGINT AS bytes_received, sum(bytes_sent)::BIGINT AS bytes_sent
FROM ({TRAFFIC_RECORDS})
WHERE start_time_timestamp IS NOT NULL
  AND message_id IN (SELECT min(message_id) FROM firewall_log GROUP BY {strip_whitespace('line')})
GROUP BY ALL
"""

THREAT_SESSION_MATCHES = f"""
WITH sessions AS (
    SELECT message_id, f[3] AS device, f[23] AS session_no, epoch({parse_log_time('f[2]')})::BIGINT AS logged
    FROM {FIREWALL_FIELDS}
), threats AS (FROM ({THREAT_RECORDS}) JOIN sessions USING (message_id)),
   traffic AS (FROM ({TRAFFIC_RECORDS}) JOIN sessions USING (message_id))
SELECT a.message_id AS threat_message_id, b.message_id AS traffic_message_id, a.local_address, a.severity,
       b.action, b.bytes_sent, b.bytes_received, b.logged - a.logged AS delay_seconds
FROM threats a JOIN traffic b USING (device, session_no, source_address)
WHERE b.logged - a.logged BETWEEN -60 AND 3600
"""


def _json_counter_sql(field_name: str) -> str:
    return f"if(json_type(j, '$.{field_name}') LIKE '%BIGINT', TRY_CAST(j ->> '{field_name}' AS BIGINT), NULL)"


LANDED_MESSAGES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN json_valid(msg_value) AND {strip_whitespace('msg_value')} LIKE '{{%' THEN msg_value END AS j
    FROM topic_messages
    WHERE topic IN ('traffic_windowed_appearance', 'threat_windowed_appearance', 'threat_log')
)
SELECT message_id, topic, j IS NOT NULL AS landed,
       make_timestamp(epoch_us(TRY_CAST(
           j ->> if(topic = 'threat_log', 'receive_time_timestamp', 'window') AS TIMESTAMPTZ))) AS event_time,
       j ->> 'local_address' AS local_address, {_json_counter_sql('appearance')} AS appearance,
       if(topic LIKE 'traffic%', {_json_counter_sql('bytes_received')}, NULL) AS bytes_received,
       if(topic LIKE 'traffic%', {_json_counter_sql('bytes_sent')}, NULL) AS bytes_sent,
       if(topic = 'threat_log', j ->> 'threat_id', NULL) AS threat_id,
       if(topic = 'threat_log', j ->> 'severity', NULL) AS severity
FROM parsed
"""

TRANSCODED_MESSAGES = f"""
WITH split AS (SELECT *, {fields('msg_value')} AS f FROM topic_messages WHERE {strip_whitespace('msg_value')} <> '')
SELECT message_id, topic, f[1] AS type, f[2] AS threat_content_type, f[3] AS source_address,
       f[4] AS destination_address, f[5] AS application, f[6] AS source_port, f[7] AS destination_port,
       f[8] AS protocol, f[9] AS action, {parse_counter('f[10]')} AS bytes_sent, {parse_counter('f[11]')} AS bytes_received,
       f[12] AS start_time, {parse_counter('f[13]')} AS packets_sent, {parse_counter('f[14]')} AS packets_received,
       f[15] AS session_end_reason
FROM split WHERE topic = 'traffic_log_delimited'
UNION ALL BY NAME
SELECT message_id, topic, f[1] AS receive_time, f[2] AS type, f[3] AS threat_content_type,
       f[4] AS source_address, f[5] AS destination_address, f[6] AS threat_id, f[7] AS severity
FROM split WHERE topic = 'threat_log_delimited'
"""

SLIDING_HOST_COUNTS = f"""
SELECT local_address, window_start, epoch(window_start)::BIGINT AS window_unix_ts, count(*) AS record_count
FROM (
    SELECT local_address,
           time_bucket(INTERVAL 5 MINUTE, start_time_timestamp) - to_minutes(unnest([0, 5])) AS window_start
    FROM ({TRAFFIC_RECORDS}) WHERE start_time_timestamp IS NOT NULL
) GROUP BY ALL
"""

TRAILING_HOST_COUNTS = f"""
SELECT host, window_end, count(*) AS flow_count, sum(byte_receive)::BIGINT AS byte_receive
FROM (
    SELECT {_LISTED_HOST} AS host, receive_time + to_seconds(unnest(range(1, 11))) AS window_end, byte_receive
    FROM ({FLOW_RECORDS}) WHERE receive_time IS NOT NULL
) GROUP BY ALL
"""

RUNNING_HOST_COUNTS = f"""
SELECT host, count(*) AS flow_count FROM (SELECT {_LISTED_HOST} AS host FROM site_flows) GROUP BY host
"""

ACTIVITY_PERIODS = f"""
WITH marked AS (
    SELECT *, start_time > lag(start_time) OVER (PARTITION BY entity ORDER BY start_time)
                           + INTERVAL 300 SECOND AS begins
    FROM {ENTITY_FLOWS} WHERE start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY entity ORDER BY start_time) AS period FROM marked
)
SELECT entity, min(start_time) AS first_start, max(start_time) AS last_start, count(*) AS flows,
       sum(coalesce(byte_send, 0) + coalesce(byte_receive, 0))::BIGINT AS total_bytes
FROM numbered GROUP BY entity, period
"""

MINUTE_SUMS_WITH_CLOCK_SKEW_GUARD = f"""
WITH firewall_log AS (FROM fleet_log),
records AS (
    SELECT *, time_bucket(INTERVAL 12 HOUR, arrived_at) AS delivery, start_time_timestamp > arrived_at AS ahead,
           date_trunc('minute', start_time_timestamp) AS window_start
    FROM ({TRAFFIC_RECORDS}) JOIN {FIREWALL_LOG} USING (message_id) WHERE start_time_timestamp IS NOT NULL
), limits AS (
    SELECT delivery, max(max(start_time_timestamp) FILTER (NOT ahead)) OVER earlier - INTERVAL 10 MINUTE AS closed_until
    FROM records GROUP BY delivery
    WINDOW earlier AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT local_address, window_start, count(*) AS appearance, sum(bytes_received)::BIGINT AS bytes_received,
       sum(bytes_sent)::BIGINT AS bytes_sent, count(*) FILTER (ahead) AS ahead_records
FROM records JOIN limits USING (delivery)
WHERE closed_until IS NULL OR window_start + INTERVAL 1 MINUTE > closed_until GROUP BY ALL
"""
