"""Daily activity profiles: the distribution of each host's flows by hour of day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.addresses import ENTITY_MARKER
from wireloom.functions.arrays import dot
from wireloom.functions.times import HOURS_PER_DAY, hour_of_day, utc_day
from wireloom.operators.flows import explode_entities


def hourly_profiles(
    flows: DataFrame, *, per_day: bool, marker: str = ENTITY_MARKER
) -> DataFrame:
    """Return the ``flows`` count and a ``profile`` of 24 hourly fractions per entity and, optionally, ``flow_day``."""
    keys: list[Column | str] = (
        ["entity", utc_day("start_time").alias("flow_day")] if per_day else ["entity"]
    )
    hourly_fractions = (
        F.count_if(F.col("hour") == hour) / F.count("*")
        for hour in range(HOURS_PER_DAY)
    )
    return (
        explode_entities(flows.dropna(subset="start_time"), marker)
        .withColumn("hour", hour_of_day("start_time"))
        .groupBy(*keys)
        .agg(F.count("*").alias("flows"), F.array(*hourly_fractions).alias("profile"))
    )


def daily_profile_drift(flows: DataFrame, marker: str = ENTITY_MARKER) -> DataFrame:
    """Compute the cosine similarity between each entity's daily profile and that of its previous active day."""
    entity_window = Window.partitionBy("entity").orderBy("flow_day")
    profile = F.col("profile")
    lag_columns = {
        f"previous_{name}": F.lag(name).over(entity_window)
        for name in ("profile", "length")
    }
    dot_product = dot(profile, F.col("previous_profile"), HOURS_PER_DAY)
    return (
        hourly_profiles(flows, per_day=True, marker=marker)
        .withColumn("length", F.sqrt(dot(profile, profile, HOURS_PER_DAY)))
        .withColumns(
            {"previous_day": F.lag("flow_day").over(entity_window), **lag_columns}
        )
        .dropna(subset="previous_day")
        .withColumn(
            "similarity",
            F.least(
                dot_product / (F.col("length") * F.col("previous_length")), F.lit(1.0)
            ),
        )
        .select("entity", "flow_day", "previous_day", "flows", "similarity")
    )


def cohort_means(samples: DataFrame, cohorts: Sequence[str]) -> DataFrame:
    """Compute each cohort's mean scaled value per feature and hour of day, as ``<cohort>_mean`` columns."""
    means = (
        F.avg(F.when(F.col("cohort") == name, F.col("scaled"))).alias(f"{name}_mean")
        for name in cohorts
    )
    return (
        samples.select(
            "feature", "cohort", F.posexplode("vector").alias("minute", "scaled")
        )
        .groupBy(
            "feature", F.floor(F.col("minute") / 60).cast("int").alias("hour_of_day")
        )
        .agg(*means)
    )
