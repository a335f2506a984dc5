"""A learned index that maps the rank of a token boundary to its offset in the text.

Offsets grow roughly linearly with rank, so a piecewise linear model with few segments approximates them well.
Segments are split until the error is within a bound, and each boundary's residual is stored in one byte.
A lookup interpolates within its segment and adds the residual to get the exact offset. Lookups need neither
the text nor a Python worker, so a persisted index can be reused across any number of later passes.
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    conv,
    element_at,
    greatest,
    lit,
    size,
    substr,
)

from matinee.llm.characters import concat_ranges, shift_array, to_utf8_bytes
from matinee.llm.workers import Columns, map_texts

MAX_ERROR = 127
# Added to each residual so that it can be stored as an unsigned byte.
RESIDUAL_BIAS = 128
# Number of boundaries fitted per chunk, which limits working memory for very long texts.
FITTED_AT_ONCE = 1 << 18

INDEX = (
    "token_index struct<ranks: array<long>, offsets: array<long>, residuals: binary>"
)


def index_tokens(docs: DataFrame, max_error: int = MAX_ERROR) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with a ``token_index`` over all token boundaries in the text.

    A token is a word with its leading ASCII whitespace, or the text's trailing whitespace. The boundary of rank
    ``k`` follows the first ``k`` tokens. The index stores the ``ranks`` and ``offsets`` of the knots (segment
    endpoints) and the ``residuals``. Null or empty text has a single boundary at 0.
    """
    if not 0 <= max_error <= MAX_ERROR:
        raise ValueError(
            f"The error bound must be from 0 to {MAX_ERROR}, so that a residual fits in a byte."
        )
    return map_texts(
        docs,
        "text",
        partial(_build_token_indexes, max_error),
        INDEX,
        keep=["doc_id", "text"],
    )


def n_tokens(index: Column) -> Column:
    """Return the token count of an indexed text, which is the rank of its last boundary."""
    return element_at(index.ranks, -1)


def offset_at_rank(index: Column, rank: Column) -> Column:
    """Return the code point offset of the boundary at ``rank``, which ranges from 0 to :func:`n_tokens`."""
    right = size(F.filter(index.ranks, lambda knot: knot < rank))
    left = greatest(right - 1, lit(0))
    rise, run = (knots[right] - knots[left] for knots in (index.offsets, index.ranks))
    predicted_delta = call_function(
        "div", rise * (rank - index.ranks[left]), greatest(run, lit(1))
    )
    residual = (
        conv(F.hex(substr(index.residuals, rank + 1, lit(1))), 16, 10).cast("long")
        - RESIDUAL_BIAS
    )
    return index.offsets[left] + predicted_delta + residual


def fit_segments(
    offsets: np.ndarray, is_knot: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray]:
    """Add knots until the interpolation error is at most ``max_error``, and return the knot mask and residuals.

    The first and last offsets are always knots. A segment that exceeds the bound is split at its largest error,
    clamped to its middle half so that the number of iterations is logarithmic in its length. Each iteration is
    vectorized across segments.
    """
    is_knot = is_knot.copy()
    residuals = np.zeros(len(offsets), np.int64)
    is_knot[[0, -1]] = True
    knots = np.flatnonzero(is_knot)
    starts, ends = knots[:-1], knots[1:]
    while len(starts):
        lengths = ends - starts
        indices = concat_ranges(starts, lengths)
        flat_starts = np.cumsum(lengths) - lengths
        left, rise, run = (
            np.repeat(values, lengths)
            for values in (starts, offsets[ends] - offsets[starts], lengths)
        )
        residuals[indices] = (
            offsets[indices] - offsets[left] - rise * (indices - left) // run
        )

        packed_errors = np.abs(residuals[indices]) * len(offsets) + indices
        worst_errors, worst_indices = np.divmod(
            np.maximum.reduceat(packed_errors, flat_starts), len(offsets)
        )
        needs_split = worst_errors > max_error
        split_points = np.clip(
            worst_indices, starts + lengths // 4, ends - lengths // 4
        )[needs_split]
        is_knot[split_points] = True
        starts, ends = np.concatenate(
            [starts[needs_split], split_points]
        ), np.concatenate([split_points, ends[needs_split]])
    return is_knot, residuals


def _find_token_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the boundary offsets in the concatenated, space-terminated texts and the index of each text's first boundary."""
    leading_bytes = [
        text.translate(None, bytes(range(0x80, 0xC0))) for text in to_utf8_bytes(texts)
    ]
    content = np.frombuffer(b" ".join([*leading_bytes, b""]), np.uint8)
    is_space = (content == ord(" ")) | ((content >= ord("\t")) & (content <= ord("\r")))
    is_boundary = is_space & shift_array(~is_space)
    starts = np.cumsum([0, *(len(text) + 1 for text in leading_bytes)])
    is_boundary[starts[:-1]] = is_boundary[starts[1:] - 1] = True
    offsets = np.flatnonzero(is_boundary)
    return offsets, np.searchsorted(offsets, starts)


def _build_token_indexes(max_error: int, texts: pa.Array) -> Columns:
    offsets, first_boundaries = _find_token_boundaries(texts)
    is_knot = np.zeros(len(offsets), bool)
    residuals = np.empty(len(offsets), np.uint8)
    is_knot[first_boundaries[:-1]] = is_knot[first_boundaries[1:] - 1] = True
    for start in range(0, len(offsets), FITTED_AT_ONCE):
        chunk = slice(start, start + FITTED_AT_ONCE + 1)
        is_knot[chunk], chunk_residuals = fit_segments(
            offsets[chunk], is_knot[chunk], max_error
        )
        residuals[chunk] = chunk_residuals + RESIDUAL_BIAS

    knots = np.flatnonzero(is_knot)
    first_knots = np.searchsorted(knots, first_boundaries)
    base_indices = np.repeat(first_boundaries[:-1], np.diff(first_knots))
    fields = {
        "ranks": pa.ListArray.from_arrays(first_knots, knots - base_indices),
        "offsets": pa.ListArray.from_arrays(
            first_knots, offsets[knots] - offsets[base_indices]
        ),
        "residuals": pa.array(
            [
                residuals[start:end].tobytes()
                for start, end in pairwise(first_boundaries)
            ]
        ),
    }
    return [pa.StructArray.from_arrays(fields.values(), list(fields))]
