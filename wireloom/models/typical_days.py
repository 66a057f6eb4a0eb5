"""Estimate typical daily activity vectors conditioned on the host label.

The model is a ridge regression of each hour's mean scaled activity on the one-hot label, fitted separately for
workdays and weekends. With one-hot inputs it has a closed form: the site mean plus a fraction of the host's deviation
from it. That fraction is estimated from the data as the share of between-host variance that is not noise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.measures import null_to_zero
from wireloom.functions.times import HOURS_PER_DAY, is_weekend
from wireloom.workspace import checkpointed, get_partition_count

_HOST_DAY_KEYS = ("entity", "entity_index", "day_kind")
_MINUTES_PER_HOUR = 60
# Fallback weight of the host mean, since noise cannot be estimated from a single day.
_SINGLE_DAY_WEIGHT = 0.5


def _in_split(split_name: str, value: Column) -> Column:
    return F.when(F.col("split_name") == split_name, value)


def _hourly_moments(samples: DataFrame) -> DataFrame:
    """Compute the training mean and variance and the held-out mean per host, day type and hour."""
    samples = checkpointed(
        samples.withColumn(
            "day_kind", F.when(is_weekend("sample_day"), "weekend").otherwise("workday")
        )
    )
    day_counts = samples.groupBy(*_HOST_DAY_KEYS).agg(
        *(
            F.count(_in_split(name, F.lit(1))).alias(f"{name}_days")
            for name in ("train", "test")
        )
    )
    hour = F.floor(F.col("slots") / _MINUTES_PER_HOUR).cast("int").alias("hour_of_day")
    activity = F.col("activity")
    hourly_sums = (
        samples.select(
            "entity_index", "day_kind", "split_name", "sample_day", "series.*"
        )
        .select(
            "entity_index",
            "day_kind",
            "split_name",
            "sample_day",
            F.inline(F.arrays_zip("slots", "values")),
        )
        .groupBy("entity_index", "day_kind", "split_name", "sample_day", hour)
        .agg((F.sum("values") / _MINUTES_PER_HOUR).alias("activity"))
        .groupBy("entity_index", "day_kind", "hour_of_day")
        .agg(
            F.sum(_in_split("train", activity)).alias("sum"),
            F.sum(_in_split("train", activity * activity)).alias("squares"),
            F.sum(_in_split("test", activity)).alias("test_sum"),
        )
    )
    mean = F.try_divide(null_to_zero("sum"), "train_days")
    return (
        day_counts.withColumn(
            "hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_DAY - 1)))
        )
        .join(hourly_sums, ["entity_index", "day_kind", "hour_of_day"], "left")
        .filter(F.col("train_days") > 0)
        .select(
            *_HOST_DAY_KEYS,
            "hour_of_day",
            "train_days",
            mean.alias("mean"),
            F.try_divide(
                null_to_zero("squares") - mean * null_to_zero("sum"),
                F.col("train_days") - 1,
            ).alias("variance"),
            F.try_divide(null_to_zero("test_sum"), "test_days").alias("held_out"),
        )
    )


def estimate_typical_days(samples: DataFrame) -> DataFrame:
    """Estimate ``typical`` scaled activity per host, day type and hour from sparse ``appearance`` samples.

    Only training samples are used for fitting. For evaluation, ``site_typical`` is the baseline prediction without
    the host label, and ``held_out`` is the mean over the host's test days of that type, if there are any.
    """
    moments = checkpointed(_hourly_moments(samples))
    noise_ratio = F.try_divide(
        F.avg(F.col("variance") / F.col("train_days")), F.var_pop("mean")
    )
    weight = F.least(
        F.greatest(F.coalesce(1 - noise_ratio, F.lit(_SINGLE_DAY_WEIGHT)), F.lit(0.0)),
        F.lit(1.0),
    )
    # Small enough to broadcast: at most 48 rows (24 hours x 2 day types).
    prior = moments.groupBy("day_kind", "hour_of_day").agg(
        F.avg("mean").alias("site_typical"), weight.alias("trust")
    )
    typical = F.col("site_typical") + F.col("trust") * (
        F.col("mean") - F.col("site_typical")
    )
    return moments.join(F.broadcast(prior), ["day_kind", "hour_of_day"]).select(
        *_HOST_DAY_KEYS,
        "hour_of_day",
        typical.alias("typical"),
        "site_typical",
        "held_out",
    )


def to_day_vectors(typical_days: DataFrame) -> DataFrame:
    """Convert typical days to the training sample format: one 1,440-minute ``vector`` per host and day type."""
    hours = F.sort_array(F.collect_list(F.struct("hour_of_day", "typical")))["typical"]
    minutes = F.flatten(
        F.transform("hours", lambda value: F.array_repeat(value, _MINUTES_PER_HOUR))
    )
    shuffled = typical_days.repartition(
        get_partition_count(typical_days.sparkSession), *_HOST_DAY_KEYS
    )
    return (
        shuffled.groupBy(*_HOST_DAY_KEYS)
        .agg(hours.alias("hours"))
        .select(*_HOST_DAY_KEYS, minutes.alias("vector"))
    )
