"""Forecast hourly flow counts per application.

The model is seasonal: an application's mean daily volume, for workdays or weekends, times its share for each
hour of the day. Shares are noisy for low-volume applications, so they are shrunk towards the network-wide shares.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.measures import null_to_zero
from wireloom.functions.times import (
    HOUR,
    TimeRange,
    as_utc,
    hour_of_day,
    is_weekend,
    period_start,
    utc_day,
)
from wireloom.workspace import checkpointed

# Weight of the network-wide prior, as a pseudo-count of the application's own flows.
_PRIOR_FLOWS = 2000


def _seasonal_features() -> dict[str, Column]:
    return {
        "weekend": is_weekend(utc_day("hour_start")),
        "hour": hour_of_day("hour_start"),
    }


def forecast_load(
    flows: DataFrame, history: TimeRange, horizon: timedelta
) -> DataFrame:
    """Return ``forecast`` and ``actual`` flow counts per application and hour over ``horizon``.

    The forecast starts at the end of ``history``, which must span whole days.
    """
    start = as_utc(history.start)
    end = as_utc(history.end)
    hourly_counts = checkpointed(
        flows.dropna(subset="application")
        .filter(TimeRange(start, end + horizon).contains(F.col("start_time")))
        .groupBy("application", period_start("start_time", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("actual"))
    )
    train = hourly_counts.filter(history.contains(F.col("hour_start"))).withColumns(
        _seasonal_features()
    )
    app_hour_totals = train.groupBy("application", "weekend", "hour").agg(
        F.sum("actual").alias("at_hour")
    )
    app_volumes = train.groupBy("application", "weekend").agg(
        F.sum("actual").alias("volume")
    )
    network_hour_totals = train.groupBy("weekend", "hour").agg(
        F.sum("actual").alias("flows")
    )
    network_share = F.col("flows") / F.sum("flows").over(Window.partitionBy("weekend"))
    # Small enough to broadcast: at most 48 rows (24 hours x 2 day types).
    prior_shares = network_hour_totals.select(
        "weekend", "hour", network_share.alias("network_share")
    )

    weekend_flags = [
        (start + timedelta(days=n)).weekday() >= 5 for n in range((end - start).days)
    ]
    day_count = F.when(F.col("weekend"), weekend_flags.count(True)).otherwise(
        weekend_flags.count(False)
    )
    share = (null_to_zero("at_hour") + _PRIOR_FLOWS * null_to_zero("network_share")) / (
        F.col("volume") + _PRIOR_FLOWS
    )
    offsets = F.sequence(F.lit(0), F.lit(int(horizon.total_seconds()) - 1), F.lit(HOUR))
    return (
        train.select("application")
        .distinct()
        .withColumn("offset", F.explode(offsets))
        .withColumn(
            "hour_start",
            F.timestamp_seconds(F.unix_seconds(F.lit(end)) + F.col("offset")),
        )
        .withColumns(_seasonal_features())
        .join(F.broadcast(prior_shares), ["weekend", "hour"], "left")
        .join(app_volumes, ["application", "weekend"], "left")
        .join(app_hour_totals, ["application", "weekend", "hour"], "left")
        .join(hourly_counts, ["application", "hour_start"], "left")
        .select(
            "application",
            "hour_start",
            null_to_zero("actual").alias("actual"),
            null_to_zero(F.try_divide(F.col("volume") * share, day_count)).alias(
                "forecast"
            ),
        )
    )
