"""Run-length encoding of integer columns, and L1 distances between encoded columns."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Maximum number of sort columns. This is enough to distinguish nearly all rows, and row order does not affect results.
SORT_COLUMNS = 16


class Runs(NamedTuple):
    """A run-length encoded column. Run ``i`` holds ``values[i]`` from the previous run's end to row ``ends[i]`` (exclusive)."""

    ends: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, column: np.ndarray) -> "Runs":
        """Encode a column as maximal runs. An empty column becomes a single zero-length run."""
        if not len(column):
            return cls(np.zeros(1, np.int64), np.zeros(1, np.int64))
        ends = np.append(np.flatnonzero(np.diff(column)) + 1, len(column))
        return cls(ends, column[ends - 1])


def encode_columns(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    values: np.ndarray,
    defaults: np.ndarray,
) -> Iterator[Runs]:
    """Run-length encode each column of a sparse (COO) matrix, filling missing entries with the column's default.

    All columns share one new row order. Rows are sorted lexicographically, sparsest column first, which groups
    equal values into longer runs (Lemire and Kaser, "Reordering Columns for Smaller Indexes").
    """
    n_rows = row_indices.max(initial=-1) + 1
    column_order = np.argsort(col_indices, kind="stable")
    n_entries = np.bincount(col_indices, minlength=len(defaults))
    entries_by_column = [
        column_order[start:end] for start, end in pairwise([0, *np.cumsum(n_entries)])
    ]

    def to_dense(col_idx: int) -> np.ndarray:
        dense = np.full(n_rows, defaults[col_idx])
        dense[row_indices[entries_by_column[col_idx]]] = values[
            entries_by_column[col_idx]
        ]
        return dense

    sort_columns = sorted(np.flatnonzero(n_entries), key=n_entries.__getitem__)[
        :SORT_COLUMNS
    ]
    row_order = np.lexsort([np.arange(n_rows), *map(to_dense, reversed(sort_columns))])
    return (Runs.of(to_dense(col_idx)[row_order]) for col_idx in range(len(defaults)))


def l1_distances(reference: Runs, others: list[Runs]) -> np.ndarray:
    """Return the L1 distance from ``reference`` to each column in ``others``. All columns must have the same length.

    Both columns of a pair are constant between adjacent run boundaries, so each difference is computed once and
    multiplied by the interval length. The other columns are concatenated so that a single merge handles all pairs.
    """
    offsets = np.arange(len(others)) * reference.ends[-1]
    reference_ends = (offsets[:, None] + reference.ends).ravel()
    other_ends = np.concatenate(
        [offset + other.ends for offset, other in zip(offsets, others)]
    )
    boundaries = np.sort(np.concatenate([reference_ends, other_ends]), kind="stable")

    reference_values = np.tile(reference.values, len(others))[
        np.searchsorted(reference_ends, boundaries)
    ]
    other_values = np.concatenate([other.values for other in others])[
        np.searchsorted(other_ends, boundaries)
    ]
    cumulative_distance = np.cumsum(
        np.abs(reference_values - other_values) * np.diff(boundaries, prepend=0)
    )
    return np.diff(
        cumulative_distance[np.searchsorted(boundaries, offsets + reference.ends[-1])],
        prepend=0,
    )
