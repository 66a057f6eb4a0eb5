"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a Spark SQL expression.

Only the 2 * limit + 1 diagonals centred on the main diagonal can contain a distance within the limit. Each column of
this band is encoded as two bit vectors, marking the cells with a vertical delta of +1 and -1 from the cell above. The
next column is computed from them in a few machine-word operations.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wireloom.llm.corpus import let

MAX_LIMIT = 7
_INITIAL_CHUNK_SIZE = 8


def _power_of_two(exponent: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), exponent)


def _bit_length(number: Column) -> Column:
    return F.length(F.bin(number))


def _search_max_length(
    max_length: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Binary-search for the largest length up to ``max_length`` that satisfies ``predicate``."""

    def try_set_bit(length: Column, exponent: Column) -> Column:
        candidate = length + _power_of_two(exponent)
        return F.when(
            (candidate <= max_length) & predicate(candidate), candidate
        ).otherwise(length)

    return F.aggregate(
        F.sequence(_bit_length(max_length) - 1, F.lit(0)), F.lit(0), try_set_bit
    )


def _strip_common_prefix(pair: Column) -> Column:
    min_length = F.least(F.length(pair[0]), F.length(pair[1]))
    prefix_length = let(
        min_length,
        lambda bound: _search_max_length(
            bound, lambda length: F.startswith(pair[1], F.left(pair[0], length))
        ),
    )
    return let(
        prefix_length,
        lambda length: F.transform(pair, lambda text: F.substr(text, length + 1)),
    )


def _strip_common_affixes(left: Column, right: Column) -> Column:
    """Return both strings reversed, without their common prefix and suffix. This preserves their edit distance."""
    suffixes = let(F.array(left, right), _strip_common_prefix)
    return let(
        F.transform(suffixes, lambda suffix: F.reverse(suffix)), _strip_common_prefix
    )


def _band_state(vertical_pos: Column, vertical_neg: Column, distance: Column) -> Column:
    return F.struct(
        vertical_pos.alias("rising"),
        vertical_neg.alias("falling"),
        distance.alias("distance"),
    )


def _advance_band(
    band: Column, match_mask: Column, target_bit: Column, band_mask: int
) -> Column:
    """Advance the band one column right and one row down. ``distance`` tracks the diagonal of the bottom-right cell."""
    vertical_pos = band["rising"]
    vertical_neg = band["falling"]
    carry_bits = (match_mask.bitwiseAND(vertical_pos) + vertical_pos).bitwiseXOR(
        vertical_pos
    )

    def build_next_state(diagonal_zero: Column) -> Column:
        horizontal_pos = vertical_neg.bitwiseOR(
            F.bitwise_not(diagonal_zero.bitwiseOR(vertical_pos))
        )
        shifted_zero = F.shiftright(diagonal_zero, 1)
        return _band_state(
            diagonal_zero.bitwiseAND(vertical_pos)
            .bitwiseOR(F.bitwise_not(shifted_zero.bitwiseOR(horizontal_pos)))
            .bitwiseAND(band_mask),
            shifted_zero.bitwiseAND(horizontal_pos),
            band["distance"] + (diagonal_zero.bitwiseAND(target_bit) == 0).cast("int"),
        )

    return let(
        carry_bits.bitwiseOR(match_mask).bitwiseOR(vertical_neg).bitwiseAND(band_mask),
        build_next_state,
    )


def _match_masks(
    row_text: Column, column_text: Column, start: Column, count: Column, limit: int
) -> Column:
    """Return a bitmask for each of ``count`` columns from ``start``, marking the band rows that match its character."""
    first_row = F.greatest(start - limit, F.lit(0))

    def build_masks(row_chars: Column) -> Column:
        def build_mask(char: Column, index: Column) -> Column:
            top = start + index - limit - first_row
            bits = [
                F.when(F.get(row_chars, top + row) == char, 2**row).otherwise(0)
                for row in range(2 * limit + 1)
            ]
            return sum(bits[1:], bits[0])

        return F.transform(
            F.split(F.substring(column_text, start + 1, count), ""), build_mask
        )

    return let(
        F.split(F.substring(row_text, first_row + 1, count + 2 * limit), ""),
        build_masks,
    )


def _banded_distance(pair: Column, limit: int) -> Column:
    row_text, column_text = pair[0], pair[1]
    band_mask = 2 ** (2 * limit + 1) - 1
    top_padding_mask = 2**limit - 1

    def compute_distance(lengths: Column) -> Column:
        length_diff = lengths[0] - lengths[1]
        target_bit = _power_of_two(length_diff + limit)

        # Process columns in chunks of doubling size so that pairs exceeding the limit can exit early.
        def process_chunk(band: Column, chunk_index: Column) -> Column:
            chunk_size = _INITIAL_CHUNK_SIZE * _power_of_two(chunk_index)
            start = chunk_size - _INITIAL_CHUNK_SIZE
            next_band = F.aggregate(
                _match_masks(row_text, column_text, start, chunk_size, limit),
                band,
                lambda acc, match_mask: _advance_band(
                    acc, match_mask, target_bit, band_mask
                ),
            )
            return F.when(
                (band["distance"] <= limit) & (start < lengths[1]), next_band
            ).otherwise(band)

        initial_band = _band_state(
            F.lit(band_mask - top_padding_mask),
            F.lit(top_padding_mask),
            F.abs(length_diff),
        )
        return F.aggregate(
            F.sequence(F.lit(0), _bit_length(lengths[1])), initial_band, process_chunk
        )["distance"]

    return let(F.array(F.length(row_text), F.length(column_text)), compute_distance)


def bounded_edit_distance(left: Column, right: Column, limit: int) -> Column:
    """Return the Levenshtein distance in code points, or ``limit + 1`` if it exceeds ``limit`` or an input is null."""
    if not 0 <= limit <= MAX_LIMIT:
        raise ValueError(f"the limit must lie between 0 and {MAX_LIMIT}")
    return F.least(
        let(
            _strip_common_affixes(left, right),
            lambda pair: _banded_distance(pair, limit),
        ),
        F.lit(limit + 1),
    )
