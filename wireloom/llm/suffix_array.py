"""Suffix array construction and vectorised multi-pattern binary search over the words of one shard."""

from __future__ import annotations

import numpy as np


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of the non-negative ``symbols``, in lexicographic order.

    Uses prefix doubling (Larsson and Sadakane, 2007): each round sorts only the suffixes that are still tied, by the
    rank of the suffix that follows their common prefix.
    """
    size = len(symbols)
    suffix_array = np.arange(size)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(size, int(rank.max())) + 1
    tied, depth = np.arange(size), 1
    while len(tied):
        starts = suffix_array[tied]
        keys = rank[starts] * base + rank[np.minimum(starts + depth, size)]
        sort_order = np.argsort(keys)
        starts = starts[sort_order]
        keys = keys[sort_order]
        is_run_start = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(tied * is_run_start[:-1]) + 1
        tied = tied[~(is_run_start[:-1] & is_run_start[1:])]
        depth = 2 * depth
    return suffix_array


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            middle[is_below] + 1,
            middle[~is_below],
        )
    return low


def find_matching_ranges(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    patterns: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each slice of ``patterns``, return the range of ``suffix_array`` whose suffixes start with it.

    ``symbols`` must end with a sentinel that appears in no pattern. Each range is narrowed one symbol at a time.
    """
    low = np.zeros(len(starts), np.int64)
    high = np.full(len(starts), len(suffix_array))
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero((low < high) & (lengths > depth))
        targets = patterns[starts[active] + depth]
        low[active] = _lower_bound(
            symbols[depth:], suffix_array, low[active], high[active], targets
        )
        high[active] = _lower_bound(
            symbols[depth:], suffix_array, low[active], high[active], targets + 1
        )
    return low, high
