"""Unsupervised models of hourly profiles: k-means clustering of hosts and PCA-based detection of anomalous days."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.arrays import dot
from wireloom.functions.times import HOURS_PER_DAY
from wireloom.workspace import checkpoint_and_aggregate, run_concurrently

_K_MEANS_RUNS = 3


def _mean_profile() -> Column:
    return F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY)))


def _offset_from(centroid: Column) -> Column:
    return F.zip_with("profile", centroid, lambda share, mean: share - mean)


def _fit_best_k_means(points: DataFrame, k: int) -> KMeansModel:
    """Fit with several seeds and return the lowest-cost model, since one run can converge to a poor local optimum."""
    estimators = (
        KMeans(k=k, predictionCol="cluster_id", maxIter=40, seed=seed)
        for seed in range(_K_MEANS_RUNS)
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    return min(models, key=lambda model: model.summary.trainingCost)


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Replace ``profile`` with its k-means ``cluster_id`` and its ``distance`` from the cluster centroid."""
    profiles, row_count = checkpoint_and_aggregate(profiles, F.count("*"))
    if row_count:
        points = profiles.withColumn("features", array_to_vector("profile"))
        clustered = _fit_best_k_means(points, k).transform(points)
    else:
        clustered = profiles.withColumn("cluster_id", F.lit(0))
    # Small enough to broadcast: one row per cluster.
    centroids = clustered.groupBy("cluster_id").agg(_mean_profile().alias("centre"))
    offset = F.col("offset")
    return (
        clustered.join(F.broadcast(centroids), "cluster_id")
        .withColumn("offset", _offset_from(F.col("centre")))
        .withColumn("distance", F.sqrt(dot(offset, offset, HOURS_PER_DAY)))
        .select(*profiles.drop("profile").columns, "cluster_id", "distance")
    )


def reconstruction_residuals(
    profiles: DataFrame, is_held_out: Column, n_components: int = 3
) -> DataFrame:
    """Return each held-out profile's squared reconstruction error under a PCA fitted on the remaining profiles.

    ``residual`` is null unless there are more than ``n_components`` training profiles.
    """
    profiles, train_count = checkpoint_and_aggregate(profiles, F.count_if(~is_held_out))
    train = profiles.filter(~is_held_out)
    test = profiles.filter(is_held_out)
    if train_count <= n_components:
        return test.drop("profile").withColumn("residual", F.lit(None).cast("double"))
    (mean,) = train.agg(_mean_profile()).first()
    model = PCA(k=n_components, inputCol="features").fit(
        train.select(array_to_vector("profile").alias("features"))
    )
    offset = F.col("offset")
    explained = sum(
        dot(offset, F.lit(axis.tolist()), HOURS_PER_DAY) ** 2
        for axis in model.pc.toArray().T
    )
    residual = F.greatest(dot(offset, offset, HOURS_PER_DAY) - explained, F.lit(0.0))
    centred = test.withColumn("offset", _offset_from(F.lit(mean)))
    return centred.withColumn("residual", residual).drop("profile", "offset")
