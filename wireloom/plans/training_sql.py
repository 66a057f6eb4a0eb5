"""DuckDB SQL equivalents of the :mod:`wireloom.plans.training` queries. Samples are built with one row per slot."""

from wireloom.plans.common_sql import ENTITY_FLOWS, SITE_FLOWS, file_day
from wireloom.plans.records_sql import FLOW_RECORDS

_COHORT_DAY = file_day(r".*_(\d+_\d+).*", 2018, "_")
_SITE_DAY = file_day(r".*_.*_(\d+-\d+).*", 2019, "-")

_ROSTER = """(
SELECT if(n < 4, 'abnormal', 'normal') AS folder, if(n < 4, 'user' || (n + 1), 'nuser' || (n - 3)) AS entity,
       n::INT AS entity_index
FROM range(12) AS machines(n)
)"""

_COHORT_FILES = f"""(
SELECT *, {_COHORT_DAY} AS sample_day,
       if(sample_day IN (DATE '2018-11-28', DATE '2018-11-29'), 'test', 'train') AS split_name
FROM (SELECT DISTINCT folder, file_name FROM flow_lines) WHERE sample_day IS NOT NULL
)"""

# Joins the "samples" and "points" CTEs to produce 1,440 zero-filled, min-max scaled slots per sample.
_SCALED_SLOTS = """
filled AS (
    SELECT * REPLACE (coalesce(amount, 0) AS amount)
    FROM (SELECT *, unnest(range(1440))::INT AS slot FROM samples)
    LEFT JOIN points USING (feature, entity, sample_day, slot)
)
SELECT feature, entity, sample_day, slot, split_name, entity_index,
       coalesce((amount - min(amount) OVER s) / nullif(max(amount) OVER s - min(amount) OVER s, 0), 0) AS scaled
FROM filled WINDOW s AS (PARTITION BY feature, entity, sample_day)
"""

COHORT_SLOTS = f"""(
WITH samples AS (
    SELECT *, unnest(['appearance', 'byte_receive', 'byte_send']) AS feature
    FROM (SELECT DISTINCT folder, sample_day, split_name FROM {_COHORT_FILES}) JOIN {_ROSTER} USING (folder)
), minutes AS (
    SELECT entity, sample_day, hour(start_time) * 60 + minute(start_time) AS slot,
           [count(*), sum(byte_receive)::BIGINT, sum(byte_send)::BIGINT] AS amounts
    FROM ({FLOW_RECORDS}) JOIN {_COHORT_FILES} USING (folder, file_name) JOIN {_ROSTER} USING (folder)
    WHERE start_time::DATE = sample_day AND entity IN (source_ip, dest_ip) GROUP BY ALL
), points AS (
    SELECT entity, sample_day, slot::INT AS slot, unnest(amounts) AS amount,
           unnest(['appearance', 'byte_receive', 'byte_send']) AS feature
    FROM minutes
), {_SCALED_SLOTS}
)"""

COHORT_TRAINING_SET = f"FROM {COHORT_SLOTS} WHERE slot = 0 OR scaled <> 0"

COHORT_DAY_COVERAGE = f"""
WITH expected AS (
    SELECT sample_day, split_name FROM {_COHORT_FILES}
    UNION SELECT unnest([DATE '2018-11-28', DATE '2018-11-29']), 'test'
    UNION SELECT NULL, 'train'
)
SELECT r.folder AS cohort, entity, entity_index, e.split_name, count(DISTINCT e.sample_day) AS expected_days,
       count(DISTINCT e.sample_day) - count(DISTINCT f.sample_day) AS missing_days
FROM {_ROSTER} r JOIN expected e ON true
LEFT JOIN {_COHORT_FILES} f ON f.folder = r.folder AND f.sample_day = e.sample_day GROUP BY ALL
"""

UPDATED_COHORT_SET = f"""
WITH loads AS (
    SELECT folder, sample_day, if(sample_day < DATE '2018-11-28' AND count(*) = 1, 1, 2) AS load_no
    FROM {_COHORT_FILES} GROUP BY folder, sample_day
)
SELECT feature, entity, sample_day, split_name, load_no, (count(*) FILTER (scaled <> 0))::INT AS nonzero_slots,
       sum(scaled) AS value_sum
FROM {COHORT_SLOTS} JOIN {_ROSTER} USING (entity) JOIN loads USING (folder, sample_day) GROUP BY ALL
"""

LOCAL_ENTITY_DICTIONARY = f"""
SELECT entity, (row_number() OVER (ORDER BY entity) - 1)::INT AS entity_index FROM {ENTITY_FLOWS} GROUP BY entity
"""

EXTERNAL_PEER_DICTIONARY = """
SELECT peer, (row_number() OVER (ORDER BY peer) - 1)::INT AS peer_index
FROM (SELECT source_ip AS peer FROM site_flows UNION SELECT dest_ip FROM site_flows)
WHERE NOT contains(peer, 'site_ip')
"""

CAPPED_ENTITY_DICTIONARY = f"""
SELECT entity, (row_number() OVER (ORDER BY count(*) DESC, entity) - 1)::INT AS entity_index, count(*) AS flows
FROM {ENTITY_FLOWS} GROUP BY entity QUALIFY entity_index < 1000
"""

UPDATED_ENTITY_DICTIONARY = f"""
SELECT entity, (row_number() OVER (ORDER BY load_no, entity) - 1)::INT AS entity_index, load_no
FROM (
    SELECT entity, min(CASE WHEN {_SITE_DAY} <= DATE '2019-10-18' THEN 1
                            WHEN {_SITE_DAY} <= DATE '2019-10-24' THEN 2 ELSE 3 END) AS load_no
    FROM {ENTITY_FLOWS} GROUP BY entity
)
"""

DATED_FILE_INVENTORY = f"""
SELECT file_name, file_day, count(*) AS flows, count(*) FILTER (start_time IS NULL) AS timeless,
       count(*) FILTER (start_time::DATE = file_day) AS in_day,
       count(start_time) FILTER (start_time::DATE IS DISTINCT FROM file_day) AS off_day
FROM (SELECT *, {_SITE_DAY} AS file_day FROM {SITE_FLOWS}) GROUP BY ALL
"""

ENTITY_MINUTE_SUMS = f"""
SELECT entity, date_trunc('minute', start_time) AS minute_start, count(*) AS appearance,
       coalesce(sum(byte_receive), 0)::BIGINT AS byte_receive, coalesce(sum(byte_send), 0)::BIGINT AS byte_send,
       coalesce(sum(packet_receive), 0)::BIGINT AS packet_receive,
       coalesce(sum(packet_send), 0)::BIGINT AS packet_send
FROM {ENTITY_FLOWS} WHERE start_time::DATE = {_SITE_DAY} GROUP BY ALL
"""

DISCOVERED_SLOTS = f"""(
WITH days AS (
    SELECT DISTINCT {_SITE_DAY} AS sample_day FROM site_flows WHERE sample_day IS NOT NULL
), samples AS (
    SELECT *, 'appearance' AS feature,
           if(sample_day IN (DATE '2019-10-30', DATE '2019-10-31'), 'test', 'train') AS split_name
    FROM (SELECT *, unnest((SELECT list(sample_day) FROM days)) AS sample_day FROM ({LOCAL_ENTITY_DICTIONARY}))
), points AS (
    SELECT 'appearance' AS feature, entity, minute_start::DATE AS sample_day, appearance AS amount,
           (hour(minute_start) * 60 + minute(minute_start))::INT AS slot
    FROM ({ENTITY_MINUTE_SUMS})
), {_SCALED_SLOTS}
)"""

DISCOVERED_TRAINING_SET = f"FROM {DISCOVERED_SLOTS} WHERE slot = 0 OR scaled <> 0"

TRAINING_SET_COUNTS = f"""
SELECT split_name, count(DISTINCT entity) AS entities, count(DISTINCT sample_day) AS days, count(*) AS samples,
       count(*) FILTER (nonzero = 0) AS zero_samples, sum(nonzero)::BIGINT AS nonzero_slots
FROM (
    SELECT split_name, entity, sample_day, count(*) FILTER (scaled <> 0) AS nonzero
    FROM {DISCOVERED_SLOTS} GROUP BY ALL
) GROUP BY split_name
"""

_ARCHIVE = """(
SELECT *, list_filter(vector, lambda x: NOT isnan(x)) AS numbers,
       CASE WHEN len(list_filter(one_hot, lambda x: x = 1)) = 1
             AND len(list_filter(one_hot, lambda x: x = 0)) = len(one_hot) - 1
            THEN list_position(one_hot, 1) - 1 END AS entity_index
FROM sample_archive
)"""

FEATURE_VIEW = f"""
SELECT sample_id, dataset_id, len(vector)::INT AS vector_length,
       if(vector IS NULL, NULL, coalesce(list_sum(numbers), 0)) AS value_sum, len(one_hot)::INT AS label_width,
       entity_index
FROM {_ARCHIVE} WHERE feature = 'appearance' AND split_name = 'train'
"""

SAMPLE_VECTOR_AUDIT = f"""
SELECT *, wrong_length + with_nan + out_of_range + bad_one_hot = 0 AS passed
FROM (
    SELECT dataset_id, split_name, feature, count(*) AS samples,
           count(*) FILTER (len(vector) IS DISTINCT FROM 1440) AS wrong_length,
           count(*) FILTER (len(numbers) < len(vector)) AS with_nan,
           count(*) FILTER (list_min(numbers) < 0 OR list_max(numbers) > 1) AS out_of_range,
           count(*) FILTER (entity_index IS NULL) AS bad_one_hot
    FROM {_ARCHIVE} GROUP BY ALL
)
"""

SAMPLE_COMPLETENESS_AUDIT = f"""
WITH dated AS (FROM {_ARCHIVE} WHERE sample_day IS NOT NULL),
splits AS (SELECT dataset_id, split_name, count(DISTINCT sample_day) AS expected_days FROM dated GROUP BY ALL),
entities AS (
    SELECT dataset_id, unnest(range(max(len(one_hot))))::INT AS entity_index FROM dated GROUP BY dataset_id
)
SELECT dataset_id, split_name, feature, entity_index, expected_days, count(sample_id) AS samples,
       expected_days - count(DISTINCT sample_day) AS missing_days,
       missing_days = 0 AND samples = expected_days AS complete
FROM splits JOIN entities USING (dataset_id)
JOIN (SELECT DISTINCT dataset_id, feature FROM dated) USING (dataset_id)
LEFT JOIN dated USING (dataset_id, split_name, feature, entity_index)
GROUP BY dataset_id, split_name, feature, entity_index, expected_days
"""
