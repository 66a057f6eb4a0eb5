"""DuckDB SQL equivalents of the queries in :mod:`wireloom.plans.records`."""

from wireloom.plans.common_sql import (
    FIREWALL_LOG,
    parse_counter,
    fields,
    is_local,
    parse_log_time,
    strip_whitespace,
)

FIREWALL_FIELDS = f"(SELECT *, {fields('line')} AS f FROM {FIREWALL_LOG})"

TRAFFIC_RECORDS = f"""
SELECT message_id, f[4] AS type, f[5] AS threat_content_type, f[8] AS source_address,
       f[9] AS destination_address, f[15] AS application, f[25] AS source_port, f[26] AS destination_port,
       f[30] AS protocol, f[31] AS action, {parse_counter('f[33]')} AS bytes_sent,
       {parse_counter('f[34]')} AS bytes_received, f[36] AS start_time, {parse_counter('f[45]')} AS packets_sent,
       {parse_counter('f[46]')} AS packets_received, f[47] AS session_end_reason,
       if({is_local('f[8]')}, f[8], f[9]) AS local_address, 1::BIGINT AS appearance,
       epoch({parse_log_time('f[36]')})::BIGINT AS start_time_unix_ts, {parse_log_time('f[36]')} AS start_time_timestamp
FROM {FIREWALL_FIELDS} WHERE f[4] = 'TRAFFIC'
"""

THREAT_RECORDS = f"""
SELECT message_id, f[2] AS receive_time, f[4] AS type, f[5] AS threat_content_type, f[8] AS source_address,
       f[9] AS destination_address, f[33] AS threat_id, f[35] AS severity,
       if({is_local('f[8]')}, f[8], f[9]) AS local_address, 1::BIGINT AS appearance,
       epoch({parse_log_time('f[2]')})::BIGINT AS receive_time_unix_ts, {parse_log_time('f[2]')} AS receive_time_timestamp
FROM {FIREWALL_FIELDS} WHERE f[4] = 'THREAT'
"""

TRAFFIC_MINUTE_SUMS = f"""
SELECT local_address, date_trunc('minute', start_time_timestamp) AS window_start,
       epoch(date_trunc('minute', start_time_timestamp))::BIGINT AS window_unix_ts, count(*) AS appearance,
       sum(bytes_received)::BIGINT AS bytes_received, sum(bytes_sent)::BIGINT AS bytes_sent
FROM ({TRAFFIC_RECORDS}) WHERE start_time_timestamp IS NOT NULL GROUP BY ALL
"""

THREAT_MINUTE_SUMS = f"""
SELECT local_address, date_trunc('minute', receive_time_timestamp) AS window_start,
       epoch(date_trunc('minute', receive_time_timestamp))::BIGINT AS window_unix_ts, count(*) AS appearance
FROM ({THREAT_RECORDS}) WHERE receive_time_timestamp IS NOT NULL GROUP BY ALL
"""


def _messages_sql(records_query: str, topic: str, timestamp_col: str) -> str:
    """Build SQL that serializes records as JSON messages, merging into an empty object to drop null fields."""
    return f"""
SELECT message_id, '{topic}' AS topic,
       json_merge_patch('{{}}', json_object('local_address', local_address))::VARCHAR AS msg_key,
       json_merge_patch('{{}}', to_json(r), '{{"message_id":null}}')::VARCHAR AS msg_value
FROM (SELECT * REPLACE (strftime({timestamp_col}, '%Y-%m-%dT%H:%M:%S.000Z') AS {timestamp_col}) FROM ({records_query})) r
"""


RECORD_MESSAGES = f"""
{_messages_sql(TRAFFIC_RECORDS, 'traffic_log', 'start_time_timestamp')}
UNION ALL {_messages_sql(THREAT_RECORDS, 'threat_log', 'receive_time_timestamp')}
"""

SYSLOG_VALIDATION = f"""
SELECT date_trunc('hour', arrived_at) AS arrival_hour,
       CASE WHEN coalesce({strip_whitespace('line')}, '') = '' THEN 'blank'
            WHEN coalesce(f[4], '') NOT IN ('TRAFFIC', 'THREAT') THEN 'other_type'
            WHEN len(f) < if(f[4] = 'TRAFFIC', 67, 78) THEN 'short'
            WHEN if(f[4] = 'TRAFFIC', {parse_log_time('f[36]')}, {parse_log_time('f[2]')}) IS NULL THEN 'bad_time'
            WHEN NOT {is_local('f[8]')} AND NOT {is_local('f[9]')} THEN 'no_local_end'
            WHEN f[4] = 'TRAFFIC' AND ({parse_counter('f[33]')} IS NULL OR {parse_counter('f[34]')} IS NULL
                 OR {parse_counter('f[45]')} IS NULL OR {parse_counter('f[46]')} IS NULL) THEN 'bad_counter'
            ELSE 'ok' END AS verdict,
       count(*) AS messages
FROM {FIREWALL_FIELDS} GROUP BY ALL
"""

PLAIN_SPLIT_DIFFERENCES = f"""
WITH kinds(log_type, kept) AS (
    VALUES ('TRAFFIC', [3, 4, 7, 8, 14, 24, 25, 29, 30, 32, 33, 35, 44, 45, 46]),
           ('THREAT', [1, 3, 4, 7, 8, 32, 34])
), readings AS (
    SELECT message_id, log_type, coalesce(f[4] = log_type, false) AS taken,
           string_split({strip_whitespace('line')}, ',') AS plain,
           list_filter(kept, lambda n: f[n + 1] IS DISTINCT FROM nullif(plain[n + 1], ''))[1] AS changed
    FROM {FIREWALL_FIELDS} JOIN kinds ON contains(line, log_type)
)
SELECT message_id, log_type, if(taken, 'changed', 'misrouted') AS difference,
       if(taken, changed, NULL) AS first_field
FROM readings WHERE NOT taken OR changed IS NOT NULL
"""

FLOW_RECORDS = f"""
SELECT folder, file_name, line_no, {parse_log_time('f[1]')} AS receive_time, f[2] AS flow_type, f[3] AS source_ip,
       f[4] AS from_port, f[5] AS dest_ip, f[6] AS to_port, f[7] AS application, f[8] AS flow_action,
       f[9] AS session_end, {parse_counter('f[10]')} AS byte_receive, {parse_counter('f[11]')} AS byte_send,
       f[12] AS ip_protocol, {parse_counter('f[13]')} AS packet_receive, {parse_counter('f[14]')} AS packet_send,
       {parse_log_time('f[15]')} AS start_time
FROM (SELECT *, {fields('line')} AS f FROM flow_lines WHERE {strip_whitespace('line')} <> '')
"""

NETWORK_MINUTE_TOTALS = f"""
SELECT date_trunc('minute', start_time) AS window_start,
       date_trunc('minute', start_time) + INTERVAL 1 MINUTE AS window_end, count(*) AS flow_count,
       sum(byte_receive)::BIGINT AS byte_receive, sum(byte_send)::BIGINT AS byte_send
FROM ({FLOW_RECORDS}) WHERE start_time IS NOT NULL GROUP BY ALL
"""

EARLIEST_NETWORK_MINUTES = f"{NETWORK_MINUTE_TOTALS} ORDER BY window_start LIMIT 20"

EXPORTED_FLOWS = f"""
WITH records AS (
    SELECT *, {parse_log_time('f[2]')} AS receive_time, receive_time::DATE AS file_day
    FROM ({TRAFFIC_RECORDS}) JOIN {FIREWALL_FIELDS} USING (message_id) WHERE receive_time IS NOT NULL
), names AS (
    SELECT address, if({is_local('address')}, 'site_ip_', 'ext_ip_')
           || row_number() OVER (PARTITION BY {is_local('address')} ORDER BY min(file_day), address) AS pseudonym
    FROM (SELECT file_day, unnest([source_address, destination_address]) AS address FROM records)
    WHERE address IS NOT NULL GROUP BY address
)
SELECT message_id, file_day, receive_time, threat_content_type AS flow_type, s.pseudonym AS source_ip,
       source_port AS from_port, d.pseudonym AS dest_ip, destination_port AS to_port, application,
       action AS flow_action, session_end_reason AS session_end, bytes_received AS byte_receive,
       bytes_sent AS byte_send, protocol AS ip_protocol, packets_received AS packet_receive,
       packets_sent AS packet_send, start_time_timestamp AS start_time
FROM records LEFT JOIN names s ON s.address = source_address LEFT JOIN names d ON d.address = destination_address
"""
