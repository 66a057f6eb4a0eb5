"""Streaming anomaly scoring of traffic vectors against a baseline model that is updated with each new range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wireloom.functions.arrays import nonzero_count, argmax, value_sum
from wireloom.functions.measures import null_to_zero
from wireloom.layouts import TRAFFIC
from wireloom.operators.messages import vector_topic
from wireloom.operators.vectors import RANGE_KEY
from wireloom.sources.storage import VersionedTable, make_folder, replace_partitions
from wireloom.streaming.runner import StreamingQueryGroup
from wireloom.workspace import checkpoint_and_aggregate

_SIGNALS_SCHEMA = f"{RANGE_KEY} bigint, address string, published array<bigint>, `end` timestamp, signals array<double>"
_MOMENTS_SCHEMA = "signal int, vectors bigint, sum double, squares double"
_SCORES_SCHEMA = (
    "address string, range_start timestamp, range_end timestamp, score double, strongest_signal string, "
    "model_vectors bigint"
)
# Standard deviation floor, so a small change in a zero-variance signal does not produce an infinite z-score.
_MIN_STDDEV = 0.05


def _build_signal_columns() -> dict[str, Column]:
    """Build the signals that describe a vector's shape. None depends on the time of day at which the range starts."""
    counts, received, sent = (
        F.col("features")[measure] for measure in TRAFFIC.measures
    )
    active_minutes = nonzero_count(counts)
    return {
        "active_minutes": F.log1p(active_minutes),
        "connection_bursts": F.log1p(active_minutes) - F.log1p(value_sum(counts)),
        "download_bursts": F.log1p(active_minutes) - F.log1p(value_sum(received)),
        "upload_bursts": F.log1p(active_minutes) - F.log1p(value_sum(sent)),
        "lopsided_transfer": F.log1p(value_sum(sent)) - F.log1p(value_sum(received)),
    }


def _get_latest_published(versions: DataFrame) -> DataFrame:
    latest = F.max(F.struct("published", "end", "signals")).alias("newest")
    return (
        versions.groupBy(RANGE_KEY, "address")
        .agg(latest)
        .select(RANGE_KEY, "address", "newest.*")
    )


@dataclass(frozen=True)
class VectorScorer:
    """Maintains one anomaly score per host and range of the vector feed in ``<folder>/scores``.

    A range's model is the mean and standard deviation of each shape signal over all hosts' vectors in the ranges
    that start within ``memory`` before it. The score is the root mean square of a vector's signal z-scores:
    about 1 for a typical vector, and null if there is no earlier range. The model is stored as per-range sums,
    so updating it never rereads old vectors. A republished vector replaces the earlier version, both in the
    scores for its range and in every model built afterwards.
    """

    spark: SparkSession
    folder: str
    memory: timedelta = timedelta(days=7)

    def start(self, query_group: StreamingQueryGroup, messages: DataFrame) -> None:
        """Start a query that scores vector feed messages as they arrive."""
        vectors = vector_topic(TRAFFIC).decode(messages).dropna(subset="start")
        offset = F.col("offset") if "offset" in messages.columns else F.lit(0)
        signals_df = vectors.select(
            F.unix_seconds("start").alias(RANGE_KEY),
            "address",
            F.array(F.unix_micros("arrived_at"), offset).alias("published"),
            "end",
            F.array(*_build_signal_columns().values()).alias("signals"),
        )
        query_group.start(
            "vector_scores", signals_df.writeStream.foreachBatch(self._score)
        )

    def scores(self) -> DataFrame:
        """Read the current scores, each with its top contributing signal."""
        return self._per_range("scores", _SCORES_SCHEMA).drop(RANGE_KEY)

    def _per_range(self, table_name: str, schema: str) -> DataFrame:
        make_folder(self.spark, f"{self.folder}/{table_name}")
        return self.spark.read.schema(f"{schema}, {RANGE_KEY} bigint").parquet(
            f"{self.folder}/{table_name}"
        )

    def _score(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch's signals and recompute moments and scores for the affected ranges. Idempotent."""
        batch_df, range_starts = checkpoint_and_aggregate(
            _get_latest_published(batch_df), F.collect_set(RANGE_KEY)
        )
        signals_table = VersionedTable(
            self.spark,
            f"{self.folder}/signals",
            _SIGNALS_SCHEMA,
            part_of=F.col(RANGE_KEY),
        )
        signals_table.merge(batch_df, _get_latest_published)
        signals_df = signals_table.read(parts=map(str, range_starts))
        value = F.col("value")
        signal_values = signals_df.select(
            RANGE_KEY, F.posexplode("signals").alias("signal", "value")
        ).dropna()
        moments = signal_values.groupBy(RANGE_KEY, "signal").agg(
            F.count("*").alias("vectors"),
            F.sum(value).alias("sum"),
            F.sum(value * value).alias("squares"),
        )
        replace_partitions(moments, f"{self.folder}/moments", RANGE_KEY)

        squared_z_scores = F.zip_with(
            "signals",
            "model",
            lambda x, baseline: ((x - baseline["mean"]) / baseline["deviation"]) ** 2,
        )
        scored_df = signals_df.join(
            F.broadcast(self._models(range_starts)), RANGE_KEY, "left"
        ).withColumn("squares", squared_z_scores)
        scores = scored_df.select(
            "address",
            F.timestamp_seconds(RANGE_KEY).alias("range_start"),
            F.col("end").alias("range_end"),
            F.sqrt(value_sum(F.col("squares")) / F.array_size("squares")).alias(
                "score"
            ),
            F.get(F.lit(list(_build_signal_columns())), argmax(F.col("squares"))).alias(
                "strongest_signal"
            ),
            null_to_zero("model_vectors").alias("model_vectors"),
            RANGE_KEY,
        )
        replace_partitions(scores, f"{self.folder}/scores", RANGE_KEY)

    def _models(self, range_starts: list[int]) -> DataFrame:
        """Build the model for each given range that has history: one small row per range, regardless of host count."""
        moments = self._per_range("moments", _MOMENTS_SCHEMA)
        mean, mean_square = (
            F.sum(name) / F.sum("vectors") for name in ("sum", "squares")
        )
        stddev = F.sqrt(F.greatest(mean_square - mean * mean, F.lit(_MIN_STDDEV**2)))
        sorted_signal_stats = F.sort_array(
            F.collect_list(F.struct("signal", "mean", "deviation"))
        )
        return (
            moments.withColumn(
                "scored_range", F.explode(F.lit(range_starts).cast("array<bigint>"))
            )
            .filter(
                (F.col("scored_range") - F.col(RANGE_KEY)).between(
                    1, self.memory.total_seconds()
                )
            )
            .groupBy("scored_range", "signal")
            .agg(
                F.sum("vectors").alias("vectors"),
                mean.alias("mean"),
                stddev.alias("deviation"),
            )
            .groupBy(F.col("scored_range").alias(RANGE_KEY))
            .agg(
                F.max("vectors").alias("model_vectors"),
                sorted_signal_stats.alias("model"),
            )
        )
