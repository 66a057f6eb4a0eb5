"""Predict which host produced a day's vectors and whether that host is abnormal.

Hosts differ mainly in when they are active. The model is multinomial naive Bayes over 15-minute bins of each
vector: it trains in one pass, needs few days per host, and is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wireloom.functions.arrays import argmax, value_sum
from wireloom.functions.times import MINUTES_PER_DAY
from wireloom.workspace import checkpointed

_BIN_MINUTES = 15
_SMOOTHING = 0.25


class DayClassifier:
    """Trains on the ``train`` samples of a cohort dataset and scores each entity and day in its ``test`` samples."""

    def __init__(self, samples: DataFrame, features: Sequence[str]) -> None:
        bin_starts = F.sequence(F.lit(1), F.lit(MINUTES_PER_DAY), F.lit(_BIN_MINUTES))
        bins = F.transform(
            bin_starts, lambda start: value_sum(F.slice("vector", start, _BIN_MINUTES))
        )
        concatenated_bins = F.concat(
            *(
                F.max(F.when(F.col("feature") == name, F.col("bins")))
                for name in features
            )
        )
        daily_features = checkpointed(
            samples.withColumn("bins", bins)
            .groupBy("split_name", "cohort", "entity", "entity_index", "sample_day")
            .agg(array_to_vector(concatenated_bins).alias("features"))
        )
        train, test = (
            daily_features.filter(F.col("split_name") == name)
            for name in ("train", "test")
        )
        self._machines = sorted(
            train.select("entity_index", "cohort").distinct().collect()
        )
        if self._machines:
            model = NaiveBayes(labelCol="entity_index", smoothing=_SMOOTHING).fit(train)
            self._judged = model.transform(test).withColumn(
                "chances", vector_to_array("probability")
            )
        else:
            self._judged = test.withColumn("chances", F.array().cast("array<double>"))

    def identities(self) -> DataFrame:
        """Return the predicted host and its probability for each test day. Both are null without training data."""
        entity_indices = F.lit([index for index, _ in self._machines]).cast(
            "array<int>"
        )
        return self._judged.select(
            "entity",
            "sample_day",
            "entity_index",
            F.get(entity_indices, argmax(F.col("chances"))).alias("predicted_index"),
            F.array_max("chances").alias("confidence"),
        )

    def abnormality(self, abnormal_cohort: str) -> DataFrame:
        """Return a ``score`` per test day: the probability that any host in the abnormal cohort produced it."""
        abnormal_indices = (
            index
            for index, (_, cohort) in enumerate(self._machines)
            if cohort == abnormal_cohort
        )
        score = F.least(
            sum((F.col("chances")[index] for index in abnormal_indices), F.lit(0.0)),
            F.lit(1.0),
        )
        return self._judged.select(
            "entity",
            "sample_day",
            (F.col("cohort") == abnormal_cohort).alias("is_abnormal"),
            score.alias("score"),
            (score >= 0.5).alias("predicted"),
        )
