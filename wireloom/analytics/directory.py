"""Reports on directory sessions, for accounting and capacity planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wireloom.functions.times import HOUR, seconds_between, utc_day
from wireloom.operators.joins import join_null_safe
from wireloom.operators.ordering import lower_median
from wireloom.workspace import checkpointed

# LDAP result codes.
_SUCCESS, _INVALID_CREDENTIALS = "0", "49"


def unit_usage(sessions: DataFrame) -> DataFrame:
    """Aggregate session, account and client counts and durations per record day and organisational unit.

    The duration is null if a session has an unparseable timestamp or ends before it starts.
    """
    keys = ["record_day", "ou"]
    elapsed = seconds_between("started_time", "finished_time")
    durations = checkpointed(
        sessions.select(
            *keys, "cn", "source_ip", F.when(elapsed >= 0, elapsed).alias("duration")
        )
    )
    usage = durations.groupBy(*keys).agg(
        F.count("*").alias("sessions"),
        F.count_distinct("cn").alias("accounts"),
        F.count_distinct("source_ip").alias("client_addresses"),
        F.sum("duration").alias("total_seconds"),
        F.max("duration").alias("longest_seconds"),
    )
    medians = lower_median(
        durations.groupBy(*keys, "duration").count(),
        keys,
        "duration",
        "count",
        "median_seconds",
    )
    return join_null_safe(usage, medians, keys, "left")


def peak_concurrency(sessions: DataFrame) -> DataFrame:
    """Return peak concurrent sessions per server and hour, measured at session starts. Hours without one are omitted.

    Each session emits a +1 delta at its start and a -1 delta one second after its end. A running sum of the deltas
    gives the peak within each hour, which is then offset by the net change of all earlier hours.
    """
    deltas = F.array(
        F.struct(
            F.unix_seconds("started_time").alias("second"), F.lit(1).alias("step")
        ),
        F.struct(
            (F.unix_seconds("finished_time") + 1).alias("second"),
            F.lit(-1).alias("step"),
        ),
    )
    per_second = (
        sessions.filter(F.col("finished_time") >= F.col("started_time"))
        .select("log_dir", F.inline(deltas))
        .groupBy("log_dir", "second")
        .agg(
            F.sum("step").alias("change"), F.count_if(F.col("step") > 0).alias("opened")
        )
        .withColumn("hour", F.floor(F.col("second") / HOUR))
    )
    peak_sort_key = F.struct("level", (-F.col("second")).alias("negated_second"))
    per_hour = (
        per_second.withColumn(
            "level",
            F.sum("change").over(
                Window.partitionBy("log_dir", "hour").orderBy("second")
            ),
        )
        .groupBy("log_dir", "hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
            F.max(F.when(F.col("opened") > 0, peak_sort_key)).alias("peak"),
        )
    )
    already_open = F.sum("change").over(
        Window.partitionBy("log_dir").orderBy("hour")
    ) - F.col("change")
    return per_hour.select(
        "log_dir",
        F.timestamp_seconds(F.col("hour") * HOUR).alias("hour_start"),
        "opened",
        (already_open + F.col("peak.level")).alias("peak_open"),
        F.timestamp_seconds(-F.col("peak.negated_second")).alias("peak_time"),
    ).filter(F.col("opened") > 0)


def login_failures(attempts: DataFrame) -> DataFrame:
    """Count login attempts, successes, invalid-credential failures and distinct failed accounts per client and day."""
    is_failure = F.col("code") == _INVALID_CREDENTIALS
    return attempts.groupBy("source_ip", utc_day("event_time").alias("log_day")).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("code") == _SUCCESS).alias("successes"),
        F.count_if(is_failure).alias("failures"),
        F.count_distinct(F.when(is_failure, F.col("account"))).alias("failed_accounts"),
    )
