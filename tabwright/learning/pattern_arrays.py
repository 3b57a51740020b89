"""Arrow batches of indicator patterns and points as NumPy arrays, for use inside tasks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa

COUNT_COLUMNS = ("fit_rows", "fit_positive", "held_rows", "held_positive")


def indicator_matrix(patterns: pa.Array, indicators: Sequence[int]) -> np.ndarray:
    """A boolean row per pattern and a column per ascending indicator number; others are ignored."""
    numbers = patterns.flatten().to_numpy()
    rows = np.repeat(np.arange(len(patterns)), patterns.value_lengths().to_numpy())
    known = np.isin(numbers, indicators)
    matrix = np.zeros((len(patterns), max(len(indicators), 1)), dtype=bool)
    matrix[rows[known], np.searchsorted(indicators, numbers[known])] = True
    return matrix


def point_matrix(points: pa.Array) -> np.ndarray:
    """Equally long arrays of numbers as the rows of a matrix."""
    values = points.flatten().to_numpy()
    return values.reshape(len(points), len(values) // max(len(points), 1))


def point_array(matrix: np.ndarray) -> pa.Array:
    """The opposite of ``point_matrix``."""
    starts = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(starts, matrix.ravel())


def distinct_rows(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of a matrix, and each original row's place among them."""
    as_bytes = (
        np.ascontiguousarray(matrix)
        .view(f"V{matrix.itemsize * matrix.shape[1]}")
        .ravel()
    )
    _, first, place = np.unique(as_bytes, return_index=True, return_inverse=True)
    return matrix[first], place


@dataclass(frozen=True)
class Sample:
    """Counted patterns. Column ``c`` of ``matrix`` is ``indicators[c]``, from ``sources[c]``; see ``Trial``."""

    indicators: np.ndarray
    sources: np.ndarray
    matrix: np.ndarray
    fit_rows: np.ndarray
    fit_positive: np.ndarray
    held_rows: np.ndarray
    held_positive: np.ndarray
    keys: np.ndarray | None = None

    @classmethod
    def from_arrow(
        cls, table: pa.Table, indicators: Sequence[int], sources: Sequence[int]
    ) -> Sample:
        """Sort the patterns, so that the rounding of sums does not depend on the order in which they arrive."""
        matrix = indicator_matrix(table["pattern"].combine_chunks(), indicators)
        counts = [table[name].to_numpy() for name in (*COUNT_COLUMNS, "key")]
        order = np.lexsort([*counts, *np.packbits(matrix, axis=1).T])
        numbers = (np.array(values, dtype=np.int32) for values in (indicators, sources))
        return cls(*numbers, matrix[order], *[values[order] for values in counts])

    def where(self, keep: np.ndarray) -> Sample:
        """Some of the patterns."""
        return replace(
            self,
            **{
                name: getattr(self, name)[keep]
                for name in ("matrix", *COUNT_COLUMNS, "keys")
            },
        )

    @cached_property
    def implied_columns(self) -> np.ndarray:
        """The columns that are set whenever the next one is: all but the last of each source."""
        return np.flatnonzero(np.diff(self.sources) == 0)

    @cached_property
    def last_columns(self) -> np.ndarray:
        """``[:, p]`` lists the last column of each source that pattern ``p`` sets, padded with the width."""
        is_last = self.matrix.copy()
        is_last[:, self.implied_columns] &= ~self.matrix[:, self.implied_columns + 1]
        pattern, column = np.nonzero(is_last)
        place = np.arange(len(pattern)) - np.searchsorted(pattern, pattern)
        listed = np.full((place.max(initial=0) + 1, len(is_last)), is_last.shape[1])
        listed[place, pattern] = column
        return listed
