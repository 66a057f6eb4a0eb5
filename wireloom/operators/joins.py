"""Join helpers for skewed data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wireloom.operators.projection import with_pinned_column
from wireloom.workspace import (
    checkpointed,
    checkpoint_and_aggregate,
    get_partition_count,
)

_SHARDS_PER_TASK = 16


def assign_salt(num_shards: Column | int, *hash_cols: Column | str) -> Column:
    """Hash each row to a salt in ``[0, num_shards)``, for the skewed side of a salted join."""
    return F.pmod(F.xxhash64(*hash_cols), F.lit(num_shards)).cast("int")


def explode_salts(num_shards: Column | int) -> Column:
    """Generate one row per salt value, for the replicated side of a salted join."""
    return F.explode(F.sequence(F.lit(0), F.lit(num_shards).cast("int") - 1))


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table that was just aggregated to one row per key.

    Adaptive execution splits a hot key only if both sides come straight from a shuffle. Spark would reuse the
    aggregate's partitioning and process the key in one task, so that partitioning is hidden from the planner.
    """
    return df.join(with_pinned_column(lookup, keys[0], F.col(keys[0])), list(keys), how)


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], harmless_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in one task and rows in hot shards. No key appears in both.

    Rows are counted eagerly per hash shard of their keys, which needs only a tiny shuffle. A shard is hot if it
    exceeds both ``harmless_rows`` and twice the mean shard size (an eighth of a task's rows). Only the hot shard
    IDs are broadcast: fewer than eight per task, regardless of row count and key cardinality.
    """
    num_shards = _SHARDS_PER_TASK * get_partition_count(df.sparkSession)
    sharded = df.withColumn("_shard", assign_salt(num_shards, *keys))
    sizes, total_rows = checkpoint_and_aggregate(
        sharded.groupBy("_shard").count(), F.sum("count")
    )
    hot_shards = F.broadcast(
        sizes.filter(
            F.col("count") > max(harmless_rows, 2 * (total_rows or 0) // num_shards)
        )
    )
    regular_df, hot_df = (
        join_lookup(sharded, hot_shards, ["_shard"], how)
        for how in ("left_anti", "left_semi")
    )
    return regular_df.drop("_shard"), hot_df.drop("_shard")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the shared ``keys`` columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def join_as_of(
    probes: DataFrame, history: DataFrame, key: str, time_col: str, lookback: int
) -> DataFrame:
    """As-of join each probe to the latest history row with the same key, at most ``lookback`` seconds earlier.

    ``time_col`` is epoch seconds on both sides, and ``history`` must have at most one row per key and second.
    Unmatched probes get nulls.

    Both sides are unioned and partitioned by key and time bucket of ``lookback`` seconds. A window partition holds
    each second at most once per side, so its size is bounded even for hot keys.
    """
    probes = checkpointed(probes)
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    time_bucket = F.floor(F.col(time_col) / max(lookback, 1))
    bucketed_history = history.select(
        key,
        time_col,
        F.struct(time_col, *value_cols).alias("fact"),
        F.explode(F.array(time_bucket, time_bucket + 1)).alias("stretch"),
    )
    probe_keys = (
        probes.select(key, time_col).distinct().withColumn("stretch", time_bucket)
    )
    is_probe = F.col("fact").isNull()
    bucket_window = Window.partitionBy(key, "stretch").orderBy(time_col, is_probe)
    matches = (
        bucketed_history.unionByName(probe_keys, allowMissingColumns=True)
        .withColumn("latest", F.last("fact", ignorenulls=True).over(bucket_window))
        .filter(is_probe & (F.col("latest")[time_col] >= F.col(time_col) - lookback))
        .select(
            key, time_col, *(F.col("latest")[name].alias(name) for name in value_cols)
        )
    )
    return probes.join(matches, [key, time_col], "left")
