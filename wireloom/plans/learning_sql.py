"""DuckDB SQL equivalent of the only query in :mod:`wireloom.plans.learning` that does not use a model."""

from wireloom.plans.training_sql import COHORT_SLOTS

COHORT_PROFILE_COMPARISON = f"""
SELECT feature, slot // 60 AS hour_of_day, avg(scaled) FILTER (entity_index < 4) AS abnormal_mean,
       avg(scaled) FILTER (entity_index >= 4) AS normal_mean
FROM {COHORT_SLOTS} WHERE split_name = 'train' GROUP BY ALL
"""
