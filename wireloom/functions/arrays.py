"""Expressions over vectors and one-hot labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_dense(
    indices: Column, values: Column, fill_value: Column, length: int
) -> Column:
    """Build a dense array with ``values`` at the given ascending ``indices`` and ``fill_value`` elsewhere.

    Each gap is filled as one run, so the interpreted lambda runs once per value, not once per output element.
    """

    def pad_before(value: Column, i: Column) -> Column:
        gap = F.get(indices, i) - F.coalesce(F.get(indices, i - 1), F.lit(-1)) - 1
        return F.array(F.array_repeat(fill_value, gap), F.array(value))

    last_index = F.coalesce(F.try_element_at(indices, F.lit(-1)), F.lit(-1))
    trailing_padding = F.array_repeat(fill_value, length - 1 - last_index)
    return F.flatten(
        F.concat(F.flatten(F.transform(values, pad_before)), F.array(trailing_padding))
    )


def has_nan(vector: Column) -> Column:
    """Return whether a vector contains a NaN or null element. A null vector returns false."""
    # array_contains returns null when there is no match and the array contains a null element.
    return vector.isNotNull() & F.coalesce(
        F.array_contains(vector, float("nan")), F.lit(True)
    )


def nan_max(vector: Column) -> Column:
    """Return the maximum element, ignoring NaN, which Spark orders above every number."""
    return F.nanvl(
        F.array_max(vector), F.array_max(F.array_remove(vector, float("nan")))
    )


def validate_vector(vector: Column, length: int) -> Column:
    """Return the vector unchanged, or fail the job if it has the wrong length or contains NaN or null."""
    is_valid = (F.array_size(vector) == length) & ~has_nan(vector)
    return F.when(is_valid, vector).otherwise(
        F.raise_error(f"a vector must hold {length} numbers and no NaN")
    )


def nonzero_count(vector: Column) -> Column:
    return F.array_size(F.array_remove(vector, 0.0))


def value_sum(vector: Column) -> Column:
    """Sum a vector's elements, ignoring NaN and null. A null vector returns null."""
    values = F.array_compact(F.array_remove(F.array_remove(vector, 0.0), float("nan")))
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def argmax(vector: Column) -> Column:
    """Return the zero-based index of the first occurrence of the maximum value."""
    return (F.array_position(vector, F.array_max(vector)) - 1).cast("int")


def dot(left: Column, right: Column, length: int) -> Column:
    """Return the dot product of two short vectors, unrolled so that it is compiled rather than interpreted."""
    return sum((left[i] * right[i] for i in range(1, length)), left[0] * right[0])


def one_hot(index: Column, width: Column) -> Column:
    """One-hot encode a zero-based ``index`` as an array of length ``width``."""
    zero = F.lit(0)
    return F.concat(
        F.array_repeat(zero, index),
        F.array(F.lit(1)),
        F.array_repeat(zero, width - index - 1),
    )


def one_hot_index(label: Column) -> Column:
    """Decode a one-hot label to its zero-based index. Return null unless it has exactly one 1 and the rest are 0."""
    is_valid = F.array_remove(label, 0) == F.array(F.lit(1))
    return F.when(is_valid, F.array_position(label, 1) - 1).cast("int")
