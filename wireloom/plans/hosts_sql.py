"""DuckDB reference queries for the :mod:`wireloom.plans.hosts` queries that have exact results."""

from wireloom.plans.common_sql import ENTITY_FLOWS, SITE_FLOWS, lower_median

_SECOND = "date_trunc('second', start_time)"

BEACONS = f"""
WITH calls AS (
    SELECT DISTINCT source_ip, dest_ip, to_port, epoch({_SECOND})::BIGINT AS moment FROM {SITE_FLOWS}
    WHERE contains(source_ip, 'site_ip') AND dest_ip IS NOT NULL AND to_port IS NOT NULL
      AND start_time IS NOT NULL
), gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY source_ip, dest_ip, to_port ORDER BY moment) AS gap
    FROM calls
), periods AS (
    SELECT source_ip, dest_ip, to_port, count(*) AS contacts, {lower_median('gap')} AS period_seconds
    FROM gaps GROUP BY ALL
)
SELECT periods.*, count(*) FILTER (10 * abs(gap - period_seconds) <= period_seconds) AS steady_gaps
FROM periods JOIN gaps USING (source_ip, dest_ip, to_port) WHERE contacts >= 12 AND period_seconds >= 30
GROUP BY source_ip, dest_ip, to_port, contacts, period_seconds HAVING 5 * steady_gaps >= 4 * (contacts - 1)
"""

WATCHED_HOST_INACTIVITY_GAPS = f"""
WITH seen AS (
    SELECT host, start_time, {_SECOND} AS moment,
           lead({_SECOND}) OVER (PARTITION BY host ORDER BY start_time) AS following
    FROM (SELECT DISTINCT host FROM watched_hosts WHERE host IS NOT NULL)
    LEFT JOIN (
        SELECT start_time, unnest(list_distinct([source_ip, dest_ip])) AS host
        FROM {SITE_FLOWS} WHERE start_time IS NOT NULL
    ) USING (host)
)
SELECT host, count(start_time) AS flows, max(start_time) AS last_seen, max(gap) AS longest_gap_seconds,
       first(moment ORDER BY gap DESC, moment) FILTER (gap IS NOT NULL) AS gap_start
FROM (SELECT *, nullif(date_diff('second', moment, following), 0) AS gap FROM seen) GROUP BY host
"""

NEW_PEER_COUNTS = f"""
SELECT entity, flow_day, count(*) AS peers, count(*) FILTER (nth = 1) AS new_peers
FROM (
    SELECT *, row_number() OVER (PARTITION BY entity, peer ORDER BY flow_day) AS nth
    FROM (SELECT DISTINCT entity, peer, start_time::DATE AS flow_day FROM {ENTITY_FLOWS})
    WHERE peer <> entity AND flow_day IS NOT NULL
) GROUP BY ALL
"""

_HOURLY_FLOW_COUNTS = f"""(
SELECT entity, date_trunc('hour', start_time) AS hour_start, count(*) AS flows
FROM {ENTITY_FLOWS} WHERE start_time IS NOT NULL GROUP BY ALL
)"""

HOURLY_VOLUME_SPIKES = f"""
WITH baselines AS (
    SELECT *, coalesce(sum(flows) OVER week, 0) AS total, coalesce(sum(flows * flows) OVER week, 0) AS squares,
           min(hour_start) OVER (PARTITION BY entity) AS first_hour
    FROM {_HOURLY_FLOW_COUNTS}
    WINDOW week AS (PARTITION BY entity ORDER BY hour_start
                    RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT entity, hour_start, flows, total / 168 AS baseline_mean,
       sqrt(168 * squares - total * total) / 168 AS baseline_stddev
FROM baselines
WHERE flows >= 10 AND 168 * flows - total > 4 * sqrt(168 * squares - total * total)
  AND first_hour <= hour_start - INTERVAL 168 HOUR
"""

HOURLY_PROFILE_DRIFT = f"""
WITH hours AS (SELECT entity, hour_start::DATE AS flow_day, hour(hour_start) AS h, flows FROM {_HOURLY_FLOW_COUNTS}),
days AS (
    SELECT entity, flow_day, sum(flows)::BIGINT AS flows, sqrt(sum(flows * flows)) AS norm FROM hours GROUP BY ALL
), pairs AS (
    SELECT *, lag(flow_day) OVER e AS previous_day, norm * lag(norm) OVER e AS norms
    FROM days WINDOW e AS (PARTITION BY entity ORDER BY flow_day) QUALIFY previous_day IS NOT NULL
)
SELECT p.entity, p.flow_day, previous_day, p.flows, coalesce(sum(a.flows * b.flows / norms), 0) AS similarity
FROM pairs p JOIN hours a USING (entity, flow_day)
LEFT JOIN hours b ON b.entity = p.entity AND b.flow_day = previous_day AND b.h = a.h GROUP BY ALL
"""

HOST_COMPONENTS = f"""
WITH RECURSIVE ends AS MATERIALIZED (SELECT DISTINCT entity, peer FROM {ENTITY_FLOWS}),
reached AS (
    SELECT entity, entity AS origin FROM ends
    UNION
    SELECT peer, origin FROM reached JOIN ends USING (entity) WHERE contains(peer, 'site_ip') AND peer > origin
)
SELECT entity, min(origin) AS component, count(*) OVER (PARTITION BY min(origin)) AS component_size
FROM reached GROUP BY entity
"""


def _pagerank_iteration_sql(iteration: int) -> str:
    return f"""
scores{iteration} AS MATERIALIZED (
    SELECT endpoint, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(score), 0) FROM scores{iteration - 1} WHERE endpoint NOT IN (SELECT source_ip FROM edges)
    ) / n) AS score
    FROM nodes LEFT JOIN (
        SELECT dest_ip, sum(share * score) AS received
        FROM edges JOIN scores{iteration - 1} ON endpoint = source_ip GROUP BY dest_ip
    ) ON endpoint = dest_ip
)"""


ENDPOINT_PAGERANK = f"""
WITH edges AS MATERIALIZED (
    SELECT source_ip, dest_ip, count(*) / sum(count(*)) OVER (PARTITION BY source_ip) AS share
    FROM site_flows WHERE source_ip <> dest_ip GROUP BY source_ip, dest_ip
), nodes AS MATERIALIZED (
    SELECT *, count(*) OVER () AS n FROM (SELECT source_ip AS endpoint FROM edges UNION SELECT dest_ip FROM edges)
), scores0 AS (SELECT endpoint, 1 / n AS score FROM nodes),
{', '.join(_pagerank_iteration_sql(iteration) for iteration in range(1, 11))}
SELECT endpoint, contains(endpoint, 'site_ip') AS is_local, score FROM scores10
"""

SHARED_PEER_PAIRS = f"""
WITH sets AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS size
    FROM (SELECT DISTINCT entity, peer FROM {ENTITY_FLOWS} WHERE NOT contains(peer, 'site_ip')) QUALIFY size >= 5
)
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS shared_peers,
       count(*) / (a.size + b.size - count(*)) AS jaccard
FROM sets a JOIN sets b ON a.peer = b.peer AND a.entity < b.entity
GROUP BY a.entity, b.entity, a.size, b.size HAVING jaccard >= 0.5
"""

HEAVY_HITTER_PEERS = """
SELECT peer, count(*) AS mentions, (sum(count(*)) OVER ())::BIGINT AS total_mentions
FROM (SELECT unnest([source_ip, dest_ip]) AS peer FROM site_flows) WHERE NOT contains(peer, 'site_ip')
GROUP BY peer QUALIFY 200 * mentions >= total_mentions
"""
