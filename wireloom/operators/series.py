"""Per-minute time series, kept sparse through every shuffle and converted to dense vectors only at the end.

Most hosts are inactive in most minutes. A sparse series is a struct of the populated ``slots``, their ``values``
and ``filler``, the fill value for all other slots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wireloom.functions.arrays import to_dense, nonzero_count
from wireloom.functions.measures import null_to_zero


def _series_struct(slots: Column, values: Column, fill_value: Column) -> Column:
    return F.struct(
        slots.alias("slots"), values.alias("values"), fill_value.alias("filler")
    )


def _collect_points(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    sorted_points = F.sort_array(F.collect_list(F.struct("slot", *measures)))
    filled = points.withColumns(
        {measure: null_to_zero(measure) for measure in measures}
    )
    return filled.groupBy(*keys).agg(sorted_points.alias("points"), *extra_aggs)


def raw_series(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Return one row per key with a sparse series per measure, treating gaps and nulls as 0.

    ``points`` must have at most one row per key and ``slot``, so no collected list exceeds the vector length.
    """
    series = (
        _series_struct(
            F.col("points.slot"), F.col("points")[m], F.lit(0).cast("bigint")
        )
        for m in measures
    )
    return (
        _collect_points(points, keys, measures)
        .select(*keys, *series)
        .toDF(*keys, *measures)
    )


def scaled_series(
    points: DataFrame, keys: Sequence[str], measures: Sequence[str], length: int
) -> DataFrame:
    """Like :func:`raw_series`, but min-max scaled over all ``length`` slots. A constant series becomes all zeros."""
    gap_value = F.when(F.count("*") < length, 0)
    min_aggs = (
        F.least(F.min(m), gap_value).cast("double").alias(f"{m}_low") for m in measures
    )
    max_aggs = (
        F.greatest(F.max(m), gap_value).cast("double").alias(f"{m}_high")
        for m in measures
    )

    def scale_measure(measure: str) -> Column:
        low = F.col(f"{measure}_low")
        high = F.col(f"{measure}_high")

        def scale(value: Column) -> Column:
            return F.when(high > low, (value - low) / (high - low)).otherwise(0.0)

        values = F.transform(F.col("points")[measure], scale)
        return _series_struct(F.col("points.slot"), values, scale(F.lit(0))).alias(
            measure
        )

    return _collect_points(points, keys, measures, *min_aggs, *max_aggs).select(
        *keys, *map(scale_measure, measures)
    )


def zero_series() -> Column:
    """Return an all-zero scaled series, representing a host with no activity."""
    return _series_struct(
        F.array().cast("array<int>"), F.array().cast("array<double>"), F.lit(0.0)
    )


def to_dense_vector(series: Column, length: int) -> Column:
    """Convert a sparse series to a dense vector of ``length`` slots."""
    return to_dense(series["slots"], series["values"], series["filler"], length)


def count_nonzero_slots(series: Column, length: int) -> Column:
    """Count the nonzero slots in a series without materialising the dense vector."""
    gap_count = length - F.array_size(series["slots"])
    return nonzero_count(series["values"]) + F.when(
        series["filler"] != 0, gap_count
    ).otherwise(0)


def explode_features(
    vectors: Column, features: Sequence[str], value_col: str
) -> Column:
    """Unpivot a struct with one field per feature into rows of ``feature`` and ``value_col``."""
    rows = (
        F.struct(F.lit(feature).alias("feature"), vectors[feature].alias(value_col))
        for feature in features
    )
    return F.inline(F.array(*rows))


def explode_slots(vectors: DataFrame, value_col: str) -> DataFrame:
    """Explode ``vector`` into one row per nonzero slot. Slot 0 is always kept so all-zero vectors are not dropped."""
    other_cols = [name for name in vectors.columns if name != "vector"]
    slots = vectors.select(*other_cols, F.posexplode("vector").alias("slot", value_col))
    return slots.filter((F.col("slot") == 0) | (F.col(value_col) != 0))


def explode_sparse_slots(samples: DataFrame, value_col: str, length: int) -> DataFrame:
    """Like :func:`explode_slots`, for a sparse ``series`` column. Only densifies series with a nonzero fill value."""
    series = F.col("series")
    slots, values, has_nonzero_fill = (
        series["slots"],
        series["values"],
        series["filler"] != 0,
    )
    first_slot_missing = ~F.get(slots, 0).eqNullSafe(0)
    slots, values = (
        F.when(first_slot_missing, F.array_prepend(arr, 0)).otherwise(arr)
        for arr in (slots, values)
    )
    slot_value_pairs = F.arrays_zip(
        F.when(has_nonzero_fill, F.sequence(F.lit(0), F.lit(length - 1))).otherwise(
            slots
        ),
        F.when(has_nonzero_fill, to_dense_vector(series, length)).otherwise(values),
    )
    rows = samples.select(
        *samples.drop("series").columns,
        F.inline(slot_value_pairs).alias("slot", value_col),
    )
    return rows.filter((F.col("slot") == 0) | (F.col(value_col) != 0))
