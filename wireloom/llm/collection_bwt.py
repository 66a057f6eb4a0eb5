"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array of a string collection.

Implements the algorithm of Bauer, Cox and Rosone (2013), with the LCP extension of Cox et al. (2016). Each iteration
reads one symbol from every string, from the last column to the first, and inserts the suffix starting at that symbol.
An iteration scans the arrays once and never rereads the text, so the state can be checkpointed between iterations.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

from wireloom.llm.batches import to_binary_array, concat_ranges

FILE_SCHEMA = "lengths binary, cursors binary, unread binary, bwt binary, lcp binary"


def _range_minima(
    values: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    # reduceat also reduces from the end of each range to the start of the next. Descending starts make that free.
    order = np.argsort(-first)
    bounds = np.column_stack([first[order], last[order] + 1]).ravel()
    minima = np.empty(len(first), values.dtype)
    minima[order] = np.minimum.reduceat(np.append(values, values[:1]), bounds)[::2]
    return minima


def _expand_by_mask(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    expanded = np.zeros(len(mask), values.dtype)
    expanded[mask] = values
    return expanded


@dataclass
class CollectionBwt:
    """BWT construction state with one row per inserted suffix, in sorted order, starting with the empty suffixes.

    ``bwt`` holds the symbol preceding each suffix, and ``lcp`` the length of its common prefix with the previous row,
    capped at ``depth``. ``lengths`` holds the string lengths in ascending order, ``cursors`` the row of each string's
    longest inserted suffix, and ``unread`` the remaining columns in processing order.
    """

    depth: int
    lengths: np.ndarray
    cursors: np.ndarray
    unread: np.ndarray
    bwt: np.ndarray
    lcp: np.ndarray

    @classmethod
    def start(cls, data: np.ndarray, offsets: np.ndarray, depth: int) -> CollectionBwt:
        """Create the initial state by transposing the strings delimited by ``offsets``.

        The strings must be sorted by ascending length.
        """
        lengths = np.diff(offsets)
        columns = np.arange(lengths[-1])[::-1]
        first_active = lengths.searchsorted(columns, "right")
        unread = data[
            offsets[concat_ranges(first_active, len(lengths) - first_active)]
            + np.repeat(columns, len(lengths) - first_active)
        ]
        lcp = np.zeros(len(lengths), np.min_scalar_type(depth + 1))
        return cls(
            depth,
            lengths,
            np.arange(len(lengths)),
            unread,
            np.zeros(len(lengths), np.uint8),
            lcp,
        )

    @classmethod
    def load(cls, row: pa.RecordBatch, depth: int) -> CollectionBwt:
        """Deserialize the state from a FILE_SCHEMA row."""
        dtypes = (np.int64, np.int64, np.uint8, np.uint8, np.min_scalar_type(depth + 1))
        field_dtypes = zip(fields(cls)[1:], dtypes, strict=True)
        return cls(
            depth,
            *(
                np.frombuffer(row[field.name][0].as_buffer(), dtype).copy()
                for field, dtype in field_dtypes
            ),
        )

    def save(self) -> dict[str, pa.Array]:
        """Serialize the state as the columns of one FILE_SCHEMA row."""
        arrays = {field.name: getattr(self, field.name) for field in fields(self)[1:]}
        return {
            name: to_binary_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }

    def insert_columns(self, start: int, stop: int) -> None:
        """Insert the columns from ``stop - 1`` down to ``start``. All later columns must already be inserted."""
        for column in reversed(range(start, min(stop, self.lengths[-1]))):
            self._insert(waiting=int(self.lengths.searchsorted(column, "right")))

    def _insert(self, waiting: int) -> None:
        """Insert one column, skipping the first ``waiting`` strings, which are too short to reach it."""
        n_strings = len(self.lengths)
        bwt = self.bwt[waiting:]
        lcp = self.lcp[waiting:]
        cursors = self.cursors[waiting:] - waiting
        symbols, self.unread = np.split(self.unread, [len(cursors)])
        bwt[cursors] = symbols

        # LF mapping: a stable sort by symbol gives the order of the suffixes extended by one symbol.
        source_rows = np.argsort(bwt, kind="stable")
        is_cursor = np.zeros(len(bwt), bool)
        is_cursor[cursors] = True
        is_new = is_cursor.take(source_rows)
        new_rows = np.flatnonzero(is_new)
        self.cursors[waiting + np.lexsort((cursors, symbols))] = n_strings + new_rows
        is_existing = np.concatenate([np.ones(n_strings, bool), ~is_new])
        self.bwt, self.lcp = _expand_by_mask(self.bwt, is_existing), _expand_by_mask(
            self.lcp, is_existing
        )

        # Each inserted row and its successor have a new predecessor. If a row and its predecessor start with the same
        # symbol, their LCP is one plus the minimum LCP over the range between their source rows.
        changed = np.concatenate(
            [new_rows[new_rows > 0], new_rows[new_rows + 1 < len(bwt)] + 1]
        )
        changed = changed[bwt[source_rows[changed - 1]] == bwt[source_rows[changed]]]
        min_lcp = _range_minima(lcp, source_rows[changed - 1] + 1, source_rows[changed])
        self.lcp[n_strings + changed] = np.minimum(min_lcp + 1, self.depth)

    def repeated_starts(self) -> np.ndarray:
        """Return a mask, indexed by string and offset, of where repeated substrings of length ``depth`` start.

        All columns must already be inserted.
        """
        n_strings = len(self.lengths)
        matches_previous = self.lcp >= self.depth
        is_repeated = matches_previous | np.append(matches_previous[1:], False)
        proper_suffixes = np.delete(np.arange(len(self.bwt)), self.cursors)
        next_row = np.concatenate(
            [
                np.arange(n_strings),
                proper_suffixes[np.argsort(self.bwt[proper_suffixes], kind="stable")],
            ]
        )
        mask = np.zeros((n_strings, max(self.lengths[-1] - self.depth + 1, 0)), bool)
        rows = self.cursors
        for offset in range(mask.shape[1]):
            mask[:, offset], rows = is_repeated[rows], next_row[rows]
        return mask
