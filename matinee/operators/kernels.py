"""NumPy linear algebra kernels that run on batches partitioned by Spark."""

import struct
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Number of scores processed at a time, sized to fit in the CPU cache.
SCORES_PER_CHUNK = 1 << 17
# Number of sparse product terms summed at a time.
TERMS_PER_CHUNK = 1 << 19
TINY = np.finfo(float).tiny
BOUND_TOLERANCE = 1e-9
# Number of candidate groups per requested match, used when pruning a tile.
GROUPS_PER_MATCH = 12
# Among blocks with similar bounds, a query starts with the one whose midpoint scores highest.
MIDDLE_WEIGHT = 0.02
# Regressions with at most this many unknowns are vectorized, since per-call overhead would otherwise dominate.
FEW_UNKNOWNS = 8
GROUP_TOTALS = "group long, name long, size long, total array<double>, n_moved long"
# The header of a packed array holds the count, the minimum, and either a scale factor or one of three encoding tags.
HEADER, WHOLE, PLAIN, CODED = "<qqq", 0, -1, -2
SCALES = (1, 2, 1_000_000)
PROBED_VALUES = 256

# Pickle the kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert an Arrow column of equal-length lists to a matrix with one row per list."""
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, length)


def to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow list column."""
    return pa.ListArray.from_arrays(
        np.arange(0, matrix.size + 1, matrix.shape[1]), matrix.ravel()
    )


def chunk_row_slices(n_rows: int, n_columns: int) -> list[slice]:
    """Return slices that split a score matrix into row chunks; at least one, even if there are no rows."""
    step = max(SCORES_PER_CHUNK // max(n_columns, 1), 1)
    return [slice(start, start + step) for start in range(0, max(n_rows, 1), step)]


def iter_batch_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows one at a time, since packed batches hold a few large rows."""
    return (
        row
        for batch in batches
        for i in range(len(batch))
        for row in batch.slice(i, 1).to_pylist()
    )


def group_indices_by_value(labels: np.ndarray) -> dict[int, np.ndarray]:
    """Map each label to the indices where it occurs. Labels must be small non-negative integers."""
    order = np.argsort(
        labels.astype(np.min_scalar_type(labels.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(np.diff(labels[order], prepend=-1))
    return dict(zip(labels[order[starts]].tolist(), np.split(order, starts[1:])))


def pack(values: np.ndarray) -> bytes:
    """Losslessly encode a numeric array in as few bytes per value as needed, to reduce shuffle size."""
    if values.dtype.kind != "f":
        return _pack_scaled_integers(values, WHOLE)
    for scale in SCALES:
        if _are_scaled_integers(values[:PROBED_VALUES], scale) and _are_scaled_integers(
            values, scale
        ):
            return _pack_scaled_integers(np.rint(values * scale), scale)
    if len(np.unique(values[:PROBED_VALUES])) > PROBED_VALUES // 2:
        return (
            struct.pack(HEADER, len(values), 0, PLAIN)
            + values.astype("<f8", copy=False).tobytes()
        )
    encoded = pc.dictionary_encode(values)
    dictionary = encoded.dictionary.to_numpy().astype("<f8")
    return (
        struct.pack(HEADER, len(dictionary), 0, CODED)
        + dictionary.tobytes()
        + pack(encoded.indices.to_numpy())
    )


def _are_scaled_integers(values: np.ndarray, scale: int) -> bool:
    return np.abs(values).max(initial=0) < 2**53 / scale and np.array_equal(
        np.rint(values * scale) / scale, values
    )


def _pack_scaled_integers(values: np.ndarray, scale: int) -> bytes:
    ints = values.astype("<i8")
    minimum = ints.min() if len(ints) else 0
    ints -= minimum
    width = (int(ints.view("<u8").max(initial=0)).bit_length() + 7) // 8
    return (
        struct.pack(HEADER, len(ints), minimum, scale)
        + ints.view(np.uint8).reshape(-1, 8)[:, :width].T.copy().data
    )


def unpack(data: bytes) -> np.ndarray:
    """Decode the output of :func:`pack` as doubles or 64-bit integers."""
    (n, minimum, scale), body = (
        struct.unpack_from(HEADER, data),
        memoryview(data)[struct.calcsize(HEADER) :],
    )
    if scale in (PLAIN, CODED):
        values = np.frombuffer(body, "<f8", n)
        return values if scale == PLAIN else values[unpack(body[8 * n :])]
    value_bytes = np.zeros((n, 8), np.uint8)
    for byte_idx in range(len(body) // max(n, 1)):
        value_bytes[:, byte_idx] = np.frombuffer(body, np.uint8, n, byte_idx * n)
    ints = value_bytes.view("<i8")[:, 0]
    ints += minimum
    return ints if scale == WHOLE else ints / scale


def multiply_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Multiply one block of two sparse matrices with Gustavson's row-wise algorithm and yield the nonzero cells.

    Each entry has a ``value`` and an outer index, ``far_end``. Left entries (``is_first``) are joined to right
    entries on ``via`` and ``tile``.
    """
    block = pa.Table.from_batches(batches)
    via, tile, outer, value, is_left = map(
        np.asarray, block.select(["via", "tile", "far_end", "value", "is_first"])
    )
    inner = _encode_inner_index(via, tile)

    right_idx = np.flatnonzero(~is_left)
    right_idx = right_idx[np.argsort(inner[right_idx], kind="stable")]
    (targets, column), right_values = (
        np.unique(outer[right_idx], return_inverse=True),
        value[right_idx],
    )
    n_right = np.bincount(inner[right_idx], minlength=inner.max() + 1)
    right_ends = np.cumsum(n_right)

    left_idx = np.flatnonzero(is_left & (n_right[inner] > 0))
    left_idx = left_idx[np.lexsort((inner[left_idx], outer[left_idx]))]
    split_points = (
        np.flatnonzero(np.diff(np.cumsum(n_right[inner[left_idx]]) // TERMS_PER_CHUNK))
        + 1
    )
    for chunk in np.split(left_idx, split_points):
        (sources, row), n_terms = (
            np.unique(outer[chunk], return_inverse=True),
            n_right[inner[chunk]],
        )
        match_idx = np.repeat(
            right_ends[inner[chunk]] - np.cumsum(n_terms), n_terms
        ) + np.arange(n_terms.sum())
        positions = np.repeat(row * len(targets), n_terms) + column[match_idx]
        cells, sums = _sum_by_position(
            positions, np.repeat(value[chunk], n_terms) * right_values[match_idx]
        )
        row, target_idx = np.divmod(cells, len(targets))
        yield pa.record_batch(
            {
                "source": sources[row],
                "target": targets[target_idx],
                "value": sums.astype(float),
            }
        )


def _encode_inner_index(via: np.ndarray, tile: np.ndarray) -> np.ndarray:
    return np.unique(
        np.unique(via, return_inverse=True)[1] * (tile.max() + 1) + tile,
        return_inverse=True,
    )[1]


def pack_block_for_panels(
    batches: Iterable[pa.RecordBatch], n_target_bands: int
) -> Iterator[pa.RecordBatch]:
    """Pack a block's entries for each output ``panel``, the intersection of a source ``band`` and a target band.

    For each operand, a panel receives the outer indices, the values and the entry count per shared inner index.
    """
    block = pa.Table.from_batches(batches).select(
        ["via", "tile", "far_end", "value", "is_first", "band"]
    )
    via, tile, outer, value, is_left, band = map(np.asarray, block)
    inner = _encode_inner_index(via, tile)
    order = np.argsort(inner)

    def iter_bands(operand_idx: np.ndarray) -> Iterator[tuple[int, tuple]]:
        for band_id, positions in group_indices_by_value(band[operand_idx]).items():
            idx = operand_idx[positions]
            yield band_id, (
                np.bincount(inner[idx], minlength=inner.max() + 1),
                inner[idx],
                outer[idx],
                value[idx],
            )

    right_bands = list(iter_bands(order[~is_left[order]]))
    for source_band, left in iter_bands(order[is_left[order]]):
        for target_band, right in right_bands:
            is_shared = (left[0] > 0) & (right[0] > 0)
            packed = []
            for counts, inner_idx, outer_idx, values in (left, right):
                match_idx = np.flatnonzero(is_shared[inner_idx])
                packed += [
                    pack(outer_idx[match_idx]),
                    pack(values[match_idx]),
                    pack(counts[is_shared]),
                ]
            if is_shared.any():
                panel = pa.array(
                    [source_band * n_target_bands + target_band], pa.int32()
                )
                yield pa.record_batch({"panel": panel, "packed": [packed]})


def multiply_panel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the fully summed nonzero cells of one product panel from the output of :func:`pack_block_for_panels`."""
    blocks = [row["packed"] for row in iter_batch_rows(batches)]
    sources, targets = (
        pa.chunked_array([pc.unique(unpack(block[i])) for block in blocks]).unique()
        for i in (0, 3)
    )
    sums = np.zeros(len(sources) * len(targets))
    for block in blocks:
        source, left_values, n_left, target, right_values, n_right = map(unpack, block)
        row, column = (
            pc.index_in(*args).to_numpy().astype(np.intp)
            for args in ((source, sources), (target, targets))
        )
        row *= len(targets)
        for left_idx, right_idx in _iter_index_pairs(
            np.repeat(n_right, n_left), np.repeat(np.cumsum(n_right), n_left)
        ):
            np.add.at(
                sums,
                row[left_idx] + column[right_idx],
                left_values[left_idx] * right_values[right_idx],
            )
    for start in range(0, len(sums), TERMS_PER_CHUNK):
        cells = start + np.flatnonzero(sums[start : start + TERMS_PER_CHUNK])
        row, column = np.divmod(cells, len(targets))
        yield pa.record_batch(
            {
                "source": sources.take(row),
                "target": targets.take(column),
                "value": sums[cells],
            }
        )


def multiply_at_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one block's contribution to a masked matrix product, evaluated only at the given positions.

    Left entries have a null ``target``, right entries a null ``source``, and mask positions a null ``via``.
    """
    block = pa.Table.from_batches(batches)

    def select_sorted(*columns: str) -> Iterator[np.ndarray]:
        return map(np.asarray, block.select(columns).drop_null().sort_by(columns[0]))

    source, left_via, left_values = select_sorted("source", "via", "value")
    target, right_via, right_values = select_sorted("target", "via", "value")
    mask_target, mask_source = select_sorted("target", "source")
    vias, via_codes = np.unique(
        np.concatenate([left_via, right_via]), return_inverse=True
    )
    left_via, right_via = np.split(via_codes, [len(left_via)])
    starts, ends = (
        np.searchsorted(source, mask_source, side) for side in ("left", "right")
    )

    column = np.zeros(len(vias))
    sums = np.zeros(len(mask_source))
    for target_id in np.intersect1d(mask_target, target):
        right_slice = slice(
            target.searchsorted(target_id), target.searchsorted(target_id, "right")
        )
        mask_slice = slice(
            mask_target.searchsorted(target_id),
            mask_target.searchsorted(target_id, "right"),
        )
        np.add.at(column, right_via[right_slice], right_values[right_slice])
        for mask_idx, left_idx in _iter_index_pairs(
            ends[mask_slice] - starts[mask_slice], ends[mask_slice]
        ):
            np.add.at(
                sums[mask_slice],
                mask_idx,
                left_values[left_idx] * column[left_via[left_idx]],
            )
        column[right_via[right_slice]] = 0
    nonzero = sums != 0
    yield pa.record_batch(
        {
            "source": mask_source[nonzero],
            "target": mask_target[nonzero],
            "value": sums[nonzero],
        }
    )


def _iter_index_pairs(
    n_matches: np.ndarray, ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of index pairs ``(i, j)`` for every ``j`` in ``range(ends[i] - n_matches[i], ends[i])``."""
    split_points = np.flatnonzero(np.diff(np.cumsum(n_matches) // TERMS_PER_CHUNK)) + 1
    for chunk in np.split(np.arange(len(n_matches)), split_points):
        sizes = n_matches[chunk]
        yield np.repeat(chunk, sizes), np.repeat(
            ends[chunk] - np.cumsum(sizes), sizes
        ) + np.arange(sizes.sum())


def _sum_by_position(
    positions: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum terms by position and return the positions and values of the nonzero sums. Dense ranges skip the sort."""
    span = positions.max(initial=0) + 1
    cells, idx = (
        (np.arange(span), positions)
        if span <= 4 * len(positions)
        else np.unique(positions, return_inverse=True)
    )
    sums = np.bincount(idx, terms, len(cells))
    return cells[sums != 0], sums[sums != 0]


def solve_ridge(sums: np.ndarray, length: int, penalty: float) -> np.ndarray:
    """Solve one ridge regression per row, given as the upper triangle of X'X followed by X'y."""
    if length <= FEW_UNKNOWNS:
        return _gaussian_eliminate(
            np.array(sums.T, float, order="C"), length, penalty
        ).T
    rows, columns = np.triu_indices(length)
    gram = np.empty((len(sums), length, length))
    gram[:, rows, columns] = gram[:, columns, rows] = sums[:, :-length]
    return np.linalg.solve(gram + penalty * np.eye(length), sums[:, -length:, None])[
        :, :, 0
    ]


def _gaussian_eliminate(sums: np.ndarray, length: int, penalty: float) -> np.ndarray:
    """Solve one system per column by in-place Gaussian elimination. They are positive definite, so need no pivoting."""
    gram = dict(zip(combinations_with_replacement(range(length), 2), sums))
    rhs = sums[-length:]
    for i in range(length):
        gram[i, i] += penalty
    for i, j in combinations(range(length), 2):
        factor = gram[i, j] / gram[i, i]
        rhs[j] -= factor * rhs[i]
        for k in range(j, length):
            gram[j, k] -= factor * gram[i, k]
        # Clamp the pivot, which can only fall below the penalty through rounding error.
        np.maximum(gram[j, j], penalty, out=gram[j, j])
    for i in reversed(range(length)):
        rhs[i] = (
            rhs[i] - sum(gram[i, j] * rhs[j] for j in range(i + 1, length))
        ) / gram[i, i]
    return rhs


def find_nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of the nearest centroid for each vector, breaking ties by lowest index."""
    nearest = np.empty(len(vectors), np.intp)
    for chunk in chunk_row_slices(len(vectors), len(centroids)):
        components = np.ascontiguousarray(vectors[chunk].T)
        squared_distances, diffs = np.zeros((2, len(centroids), components.shape[1]))
        for vector_coords, centroid_coords in zip(components, centroids.T):
            squared_distances += np.square(
                np.subtract(vector_coords, centroid_coords[:, None], out=diffs),
                out=diffs,
            )
        nearest[chunk] = squared_distances.argmin(axis=0)
    return nearest


def compute_cluster_totals(
    batch: pa.RecordBatch, centroids: np.ndarray, prev_centroids: np.ndarray
) -> pa.RecordBatch:
    """Aggregate ids and vectors by nearest centroid: minimum id, count, vector sum and number reassigned."""
    vectors = to_matrix(batch[1], centroids.shape[1])
    nearest = find_nearest_centroid(vectors, centroids)
    order = np.argsort(nearest, kind="stable")
    clusters, starts, sizes = np.unique(
        nearest[order], return_index=True, return_counts=True
    )
    return pa.record_batch(
        {
            "group": clusters,
            "name": np.minimum.reduceat(batch[0].to_numpy()[order], starts),
            "size": sizes,
            "total": to_lists(np.add.reduceat(vectors[order], starts)),
            "n_moved": np.add.reduceat(
                (nearest != find_nearest_centroid(vectors, prev_centroids))[order],
                starts,
            ),
        }
    )


def compute_score_upper_bounds(
    queries: np.ndarray, lows: np.ndarray, highs: np.ndarray, radii: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the dot product per query and block, given the block's bounding box and radius.

    Within the radius, the vector aligned with the query scores highest. Any other vector scores lower
    in proportion to its squared distance from that optimum, which is at least that of the bounding box.
    """
    norms = np.linalg.norm(queries, axis=1, keepdims=True)
    directions = queries / np.maximum(norms, TINY)
    squared_distances = np.zeros((len(queries), len(radii)))
    for direction, low, high in zip(directions.T, lows.T, highs.T):
        optimum = np.outer(direction, radii)
        squared_distances += (optimum - optimum.clip(low, high)) ** 2
    radius_bounds = norms * (radii - squared_distances / np.maximum(2 * radii, TINY))
    return np.minimum(
        radius_bounds,
        np.maximum(queries, 0) @ highs.T + np.minimum(queries, 0) @ lows.T,
    )


def select_candidate_blocks(
    queries: pa.Table, block_bounds: pa.Table, length: int, only_best: bool
) -> pa.Table:
    """Pair each query with every block whose upper bound reaches its ``to_beat``, or only the most promising one."""
    vectors = to_matrix(queries["vector"], length)
    thresholds = queries["to_beat"].fill_null(-np.inf).to_numpy() - BOUND_TOLERANCE
    lows, highs = (
        to_matrix(block_bounds[corner], length) for corner in ("low", "high")
    )
    matches = []
    for chunk in chunk_row_slices(len(vectors), len(lows)):
        upper_bounds = compute_score_upper_bounds(
            vectors[chunk], lows, highs, block_bounds["radius"].to_numpy()
        )
        if only_best:
            best = (
                upper_bounds + MIDDLE_WEIGHT * vectors[chunk] @ (lows + highs).T / 2
            ).argmax(axis=1, keepdims=True)
            is_selected = np.arange(len(lows)) == best
        else:
            is_selected = upper_bounds >= thresholds[chunk, None]
        matches.append(np.argwhere(is_selected) + (chunk.start, 0))
    query_idx, block_idx = np.concatenate(matches).T
    passthrough = queries.select(
        [name for name in queries.column_names if name not in ("block", "tile")]
    )
    return passthrough.take(query_idx).append_column(
        "block", block_bounds["part"].take(block_idx)
    )


def top_n_in_tile(
    queries: pa.Table, candidates: pa.Table, length: int, n: int
) -> pa.Table:
    """Return each query's top ``n`` candidates by dot product, breaking ties by lowest id.

    The queries' ``excluded`` ids must be among the candidates. Products are summed in a fixed order,
    so a pair's score does not depend on the tile or on which of the two is the query. That is slow, so
    one matrix product first prunes the pairs that miss the cutoff by more than any rounding error. If a
    query has a ``to_beat`` score from another tile, candidates below that score are pruned too.
    """
    candidates = candidates.sort_by("candidate_id")
    ids = candidates["candidate_id"].to_numpy()
    columns = np.ascontiguousarray(to_matrix(candidates["vector"], length).T)
    vectors = to_matrix(queries["vector"], length)
    excluded = queries["excluded"].combine_chunks()
    excluded_row = np.asarray(pc.list_parent_indices(excluded))
    excluded_column = np.searchsorted(ids, np.asarray(pc.list_flatten(excluded)))

    tolerances = BOUND_TOLERANCE * (
        np.abs(vectors) @ np.abs(columns).max(axis=1, initial=0)
    )
    min_scores = (
        queries["to_beat"].to_numpy()
        if "to_beat" in queries.column_names
        else np.full(len(vectors), np.nan)
    )
    matches = []
    for chunk in chunk_row_slices(len(vectors), len(ids)):
        approx_scores = vectors[chunk] @ columns
        excluded_slice = slice(
            *np.searchsorted(excluded_row, [chunk.start, chunk.stop])
        )
        approx_scores[
            excluded_row[excluded_slice] - chunk.start, excluded_column[excluded_slice]
        ] = -np.inf
        thresholds = (
            np.fmax(_top_n_lower_bound(approx_scores, n), min_scores[chunk])
            - tolerances[chunk]
        )
        row, column = _select_top_n_candidates(
            approx_scores, thresholds, tolerances[chunk] == 0, n
        )
        row += chunk.start
        score = _exact_scores(vectors, columns, row, column)
        order = np.lexsort((-score, row))
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        top_idx = order[rank < n]
        matches.append((row[top_idx], rank[rank < n], column[top_idx], score[top_idx]))

    row, rank, column, score = map(np.concatenate, zip(*matches))
    return pa.table(
        {
            "query_id": queries["query_id"].to_numpy()[row],
            "rank": (rank + 1).astype(np.int32),
            "candidate_id": ids[column],
            "score": score,
        }
    )


def _top_n_lower_bound(scores: np.ndarray, n: int) -> np.ndarray:
    """Return a lower bound on each row's ``n``-th highest score: the ``n``-th highest of its column group maxima."""
    n_groups = min(GROUPS_PER_MATCH * n, scores.shape[1])
    if not 0 < n <= n_groups:
        return np.full(len(scores), -np.inf)
    group_size = scores.shape[1] // n_groups
    group_maxima = (
        scores[:, : group_size * n_groups]
        .reshape(len(scores), group_size, n_groups)
        .max(axis=1)
    )
    return np.partition(group_maxima, -n, axis=1)[:, -n]


def _select_top_n_candidates(
    scores: np.ndarray, thresholds: np.ndarray, all_tied: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of finite scores at or above their row's threshold; only the first ``n`` if ``all_tied``."""
    is_candidate = scores >= np.maximum(thresholds, np.finfo(float).min)[:, None]
    is_candidate[all_tied] &= is_candidate[all_tied].cumsum(axis=1) <= n
    cells = np.flatnonzero(is_candidate)
    return np.divmod(cells[np.isfinite(scores.ravel()[cells])], scores.shape[1])


def _exact_scores(
    vectors: np.ndarray, columns: np.ndarray, row: np.ndarray, column: np.ndarray
) -> np.ndarray:
    return sum(x[row] * y[column] for x, y in zip(vectors.T, columns))


def cell_totals_after_users(
    ratings: pa.Table, salted_users: pa.Table, penalties: Sequence[tuple[float, float]]
) -> pa.Table:
    """Fit a block's user effects for each (movie, user) penalty pair and aggregate the residuals.

    The result has row counts by genre, age and ``held``. The later terms and the RMSE depend on the residuals only
    through their marginal totals by genre and by age, so only those are returned, with one total and one sum of squares
    per pair. Genre marginals are stored under a reference age and age marginals under a reference genre; the grand
    total is subtracted in the cell where the two intersect, to avoid double counting. ``salted_users`` supplies the
    effects of users who also have rows in other blocks.
    """
    users, user_idx = np.unique(ratings["user_id"].to_numpy(), return_inverse=True)
    salted_idx = np.searchsorted(users, salted_users["user_id"].to_numpy())
    salted_effects = to_matrix(salted_users["effects"], len(penalties))
    keys = ratings.select(["genre", "year_diff", "held"])
    cell_idx = (
        keys.to_pandas().groupby(keys.column_names, dropna=False).ngroup().to_numpy()
    )
    _, first_rows, sizes = np.unique(cell_idx, return_index=True, return_counts=True)
    cells = keys.take(first_rows)
    groupings = [
        cells.to_pandas().groupby([*key, "held"], dropna=False).ngroup().to_numpy()
        for key in (["genre"], ["year_diff"], [])
    ]
    genre_cells, age_cells, ref_cells = (
        np.unique(ids, return_index=True)[1] for ids in groupings
    )
    genre_idx = np.concatenate(
        [
            genre_cells,
            ref_cells[groupings[2][age_cells]],
            ref_cells,
            np.arange(len(cells)),
        ]
    )
    age_idx = np.concatenate(
        [
            ref_cells[groupings[2][genre_cells]],
            age_cells,
            ref_cells,
            np.arange(len(cells)),
        ]
    )

    centred, movie_total, movie_n, is_test = (
        ratings[name].to_numpy()
        for name in ("centred", "movie_total", "movie_n", "held")
    )
    user_n = np.bincount(user_idx, ~is_test)
    totals, squares = np.zeros((2, len(genre_idx) - len(cells), len(penalties)))
    for i, (movie_penalty, user_penalty) in enumerate(penalties):
        residual = centred - movie_total / (movie_n + movie_penalty)
        effects = np.bincount(user_idx, residual * ~is_test) / (
            np.maximum(user_n, 1) + user_penalty
        )
        effects[salted_idx] = salted_effects[:, i]
        residual -= effects[user_idx]
        by_cell = np.bincount(cell_idx, residual)
        totals[:, i] = np.concatenate(
            [
                sign * np.bincount(ids, by_cell)
                for ids, sign in zip(groupings, (1, 1, -1))
            ]
        )
        squares[-len(ref_cells) :, i] = np.bincount(
            groupings[2], np.bincount(cell_idx, residual**2)
        )
    key_columns = [
        cells["genre"].take(genre_idx),
        cells["year_diff"].take(age_idx),
        cells["held"].take(age_idx),
    ]
    sums = [
        pa.concat_arrays([array, pa.nulls(len(cells), array.type)])
        for array in map(to_lists, (totals, squares))
    ]
    counts = np.concatenate([np.zeros(len(totals), sizes.dtype), sizes])
    return pa.table(
        [*key_columns, counts, *sums],
        ["genre", "age", "held", "n", "totals", "squares"],
    )
