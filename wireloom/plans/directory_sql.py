"""DuckDB reference queries for :mod:`wireloom.plans.directory`, ordering each connection's events across all files."""

from wireloom.plans.common_sql import lower_median
from wireloom.plans.records_sql import THREAT_RECORDS

_PARSED_TIMESTAMP = r"""
CASE WHEN regexp_full_match(stamp, '[A-Z][a-z]{2} [ 0-9]?[0-9] \d\d:\d\d:\d\d')
     THEN try_strptime(if(stamp LIKE 'Jan%', '2020 ', '2019 ') || stamp, '%Y %b %d %H:%M:%S')
END"""

LDAP_EVENTS = rf"""
WITH rotated AS (FROM ldap_log WHERE regexp_matches(file_name, '\.[0-9]+$')),
matched AS (
    SELECT *, 'open' AS event_kind,
           unnest(regexp_extract(line, '^(.*)\sdirgate.*\sconn=(\d+)\s.*\sfrom\sIP=(.*):(\d+)\s\(.*',
                                 ['stamp', 'connection_id', 'source_ip', 'source_port']))
    FROM rotated
    UNION ALL BY NAME
    SELECT *, 'identity' AS event_kind,
           unnest(regexp_extract(line, '^.*\sconn=(\d+)\s.*dn="cn=([^,]*).*,ou=([^\d]+),o=.*".*',
                                 ['connection_id', 'cn', 'ou']))
    FROM rotated
    UNION ALL BY NAME
    SELECT *, 'close' AS event_kind,
           unnest(regexp_extract(line, '^(.*)\sdirgate.*\sconn=(\d+)\s.*\sclosed.*', ['stamp', 'connection_id']))
    FROM rotated
)
SELECT log_dir, file_name, line_no, event_kind, connection_id,
       {_PARSED_TIMESTAMP} AS event_time,
       source_ip, source_port, cn, ou
FROM matched WHERE connection_id <> ''
"""

# Annotate each event with whether a session is already open and a running count of its connection's sessions.
_SESSIONISED_EVENTS = rf"""(
WITH placed AS (
    SELECT *, row_number() OVER (
        ORDER BY regexp_extract(file_name, '[0-9]+$')::HUGEINT DESC, file_name, line_no,
                 list_position(['open', 'identity', 'close'], event_kind)) AS place
    FROM ({LDAP_EVENTS})
), stated AS (
    SELECT *, coalesce(lag(nullif(event_kind, 'identity') IGNORE NULLS) OVER c = 'open', false) AS running
    FROM placed WINDOW c AS (PARTITION BY log_dir, connection_id ORDER BY place)
)
SELECT *, count(*) FILTER (event_kind = 'open' AND NOT running) OVER c AS session_no
FROM stated WINDOW c AS (PARTITION BY log_dir, connection_id ORDER BY place)
)"""

DAILY_SESSIONS = f"""
WITH followed AS {_SESSIONISED_EVENTS},
opens AS (FROM followed WHERE event_kind = 'open' AND NOT running),
closes AS (FROM followed WHERE event_kind = 'close' AND running),
identities AS (
    FROM followed WHERE event_kind = 'identity' AND running
    QUALIFY row_number() OVER (PARTITION BY log_dir, connection_id, session_no ORDER BY place DESC) = 1
), files AS (
    SELECT log_dir, file_name, arg_min(event_time, line_no)::DATE AS file_day
    FROM followed WHERE event_kind = 'open' AND event_time IS NOT NULL GROUP BY ALL
)
SELECT c.log_dir, c.file_name AS close_file, c.line_no AS close_line_no, o.source_ip, o.source_port,
       c.connection_id, o.event_time AS started_time, i.cn, i.ou, c.event_time AS finished_time,
       coalesce(file_day, c.event_time::DATE) AS record_day
FROM closes c JOIN opens o USING (log_dir, connection_id, session_no)
LEFT JOIN identities i USING (log_dir, connection_id, session_no)
LEFT JOIN files f ON f.log_dir = c.log_dir AND f.file_name = c.file_name
"""

SESSIONS_WITH_DURATION = f"""
SELECT * EXCLUDE (record_day), date_diff('second', started_time, finished_time) AS duration_seconds
FROM ({DAILY_SESSIONS})
"""

UNMATCHED_EVENTS = f"""
SELECT log_dir, file_name, line_no,
       CASE WHEN event_kind = 'open' AND running THEN 'repeated_open'
            WHEN event_kind = 'open' AND NOT bool_or(event_kind = 'close') OVER s THEN 'never_closed'
            WHEN event_kind <> 'open' AND NOT running THEN 'orphan_' || event_kind END AS problem,
       connection_id
FROM {_SESSIONISED_EVENTS} WINDOW s AS (PARTITION BY log_dir, connection_id, session_no) QUALIFY problem IS NOT NULL
"""

UNIT_USAGE = f"""
SELECT record_day, ou, count(*) AS sessions, count(DISTINCT cn) AS accounts,
       count(DISTINCT source_ip) AS client_addresses, sum(duration)::BIGINT AS total_seconds,
       max(duration) AS longest_seconds, {lower_median('duration')} AS median_seconds
FROM (
    SELECT *, CASE WHEN finished_time >= started_time
                   THEN date_diff('second', started_time, finished_time) END AS duration
    FROM ({DAILY_SESSIONS})
) GROUP BY ALL
"""

PEAK_CONCURRENCY = f"""
WITH timed AS (FROM ({DAILY_SESSIONS}) WHERE finished_time >= started_time),
starts AS (SELECT log_dir, started_time AS moment, count(*) AS opened FROM timed GROUP BY ALL),
levels AS (
    SELECT starts.*, count(*) AS open_now
    FROM starts JOIN timed ON starts.log_dir = timed.log_dir AND moment BETWEEN started_time AND finished_time
    GROUP BY ALL
)
SELECT log_dir, date_trunc('hour', moment) AS hour_start, sum(opened)::BIGINT AS opened,
       max(open_now) AS peak_open, first(moment ORDER BY open_now DESC, moment) AS peak_time
FROM levels GROUP BY ALL
"""

THREAT_ACCOUNTS = f"""
SELECT message_id, local_address, receive_time_timestamp AS threat_time, cn, ou, started_time AS session_started
FROM ({THREAT_RECORDS}) LEFT JOIN (FROM ({DAILY_SESSIONS}) WHERE cn IS NOT NULL)
  ON source_ip = local_address
 AND started_time BETWEEN receive_time_timestamp - INTERVAL 12 HOUR AND receive_time_timestamp
WHERE local_address IS NOT NULL AND receive_time_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY started_time DESC, cn, ou) = 1
"""

LOGIN_FAILURES = rf"""
WITH rotated AS (FROM ldap_log WHERE regexp_matches(file_name, '\.[0-9]+$')),
matched AS (
    FROM ({LDAP_EVENTS}) WHERE event_kind <> 'identity'
    UNION ALL BY NAME
    SELECT *, 'bind' AS event_kind,
           unnest(regexp_extract(line, '^(.*)\sdirgate.*\sconn=(\d+)\sop=(\d+)\sBIND\sdn="([^"]*)"',
                                 ['stamp', 'connection_id', 'operation', 'account']))
    FROM rotated
    UNION ALL BY NAME
    SELECT *, 'result' AS event_kind,
           unnest(regexp_extract(line, '^.*\sdirgate.*\sconn=(\d+)\sop=(\d+)\sRESULT\stag=97\serr=(\d+)\s',
                                 ['connection_id', 'operation', 'code']))
    FROM rotated
), placed AS (
    SELECT *, row_number() OVER (
        ORDER BY regexp_extract(file_name, '[0-9]+$')::HUGEINT DESC, file_name, line_no,
                 list_position(['open', 'result', 'bind', 'close'], event_kind)) AS place
    FROM matched WHERE connection_id <> ''
), stated AS (
    SELECT *, coalesce(lag(if(operation IS NULL, event_kind, NULL) IGNORE NULLS) OVER c = 'open', false) AS running
    FROM placed WINDOW c AS (PARTITION BY log_dir, connection_id ORDER BY place)
), followed AS MATERIALIZED (
    SELECT *, max(place) FILTER (event_kind = 'open' AND NOT running) OVER c AS session
    FROM stated WINDOW c AS (PARTITION BY log_dir, connection_id ORDER BY place)
), binds AS (
    FROM followed WHERE event_kind = 'bind' AND running
    QUALIFY row_number() OVER (PARTITION BY session, operation ORDER BY place) = 1
), attempts AS (
    SELECT o.source_ip, b.stamp, b.account, r.code
    FROM binds b JOIN followed o ON o.place = b.session
    JOIN followed r ON r.session = b.session AND r.operation = b.operation AND r.place > b.place
    WHERE r.event_kind = 'result' AND r.running
    QUALIFY row_number() OVER (PARTITION BY b.place ORDER BY r.place) = 1
)
SELECT source_ip, ({_PARSED_TIMESTAMP})::DATE AS log_day, count(*) AS attempts, count(*) FILTER (code = '0') AS successes,
       count(*) FILTER (code = '49') AS failures, count(DISTINCT account) FILTER (code = '49') AS failed_accounts
FROM attempts GROUP BY ALL
"""
