"""Data quality checks and views for inspecting stored datasets before training.

Samples have ``dataset_id``, ``split_name``, ``feature``, ``sample_day``, ``vector`` and ``one_hot``. If they
also have ``entity_index`` and ``label_width``, the audits use those to avoid materializing every one-hot label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.arrays import nan_max, has_nan, one_hot_index
from wireloom.functions.measures import null_to_zero
from wireloom.functions.times import MINUTES_PER_DAY
from wireloom.workspace import checkpointed


def filter_samples(samples: DataFrame, feature: str, split: str) -> DataFrame:
    """Filter samples to one feature and split."""
    return samples.filter(
        (F.col("feature") == feature) & (F.col("split_name") == split)
    )


def _index_and_width(samples: DataFrame) -> tuple[Column, Column]:
    """Return each label's one-hot index (null if the label is invalid) and width."""
    if "label_width" in samples.columns:
        index = F.col("entity_index")
        width = F.col("label_width")
        return F.when(index.between(0, width - 1), index), width
    return one_hot_index(F.col("one_hot")), F.array_size("one_hot")


def audit_vectors(
    samples: DataFrame, expected_length: int = MINUTES_PER_DAY
) -> DataFrame:
    """Count invalid vectors and labels per dataset, split and feature. A sample counts once per failed check."""
    vector = F.col("vector")
    checks = {
        "wrong_length": ~F.array_size(vector).eqNullSafe(expected_length),
        "with_nan": has_nan(vector),
        "out_of_range": (F.array_min(vector) < 0) | (nan_max(vector) > 1),
        "bad_one_hot": _index_and_width(samples)[0].isNull(),
    }
    return (
        samples.groupBy("dataset_id", "split_name", "feature")
        .agg(
            F.count("*").alias("samples"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
        )
        .withColumn("passed", F.greatest(*checks) == 0)
    )


def audit_completeness(samples: DataFrame) -> DataFrame:
    """Check that each entity has exactly one sample for every day in a split and every feature in the dataset.

    A dataset's entity count is its maximum label width. Samples with a null day are ignored, and those with an
    invalid label are not attributed to any entity.
    """
    key_cols = ["dataset_id", "split_name", "feature", "entity_index"]
    index, width = _index_and_width(samples)
    counts = checkpointed(
        samples.dropna(subset="sample_day")
        .withColumn("entity_index", index)
        .groupBy(*key_cols, "sample_day")
        .agg(F.count("*").alias("copies"), F.max(width).alias("width"))
    )
    splits = counts.groupBy("dataset_id", "split_name").agg(
        F.count_distinct("sample_day").alias("expected_days")
    )
    features = counts.select("dataset_id", "feature").distinct()
    widths = (
        counts.groupBy("dataset_id")
        .agg(F.max("width").alias("width"))
        .filter(F.col("width") > 0)
    )
    expected = (
        splits.join(widths, "dataset_id")
        .join(features, "dataset_id")
        .withColumn("entity_index", F.explode(F.sequence(F.lit(0), F.col("width") - 1)))
    )
    actual = counts.groupBy(*key_cols).agg(
        F.sum("copies").alias("samples"), F.count("*").alias("days")
    )
    report = expected.join(actual, key_cols, "left").select(
        *key_cols,
        "expected_days",
        null_to_zero("samples").alias("samples"),
        (F.col("expected_days") - null_to_zero("days")).alias("missing_days"),
    )
    is_complete = (F.col("missing_days") == 0) & (
        F.col("samples") == F.col("expected_days")
    )
    return report.withColumn("complete", is_complete)
