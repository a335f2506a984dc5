"""Task-level operations on the packed tiles in one block of a :class:`~matinee.operators.grid.Grid`."""

import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from matinee.operators.kernels import (
    pack,
    chunk_row_slices,
    group_indices_by_value,
    iter_batch_rows,
    solve_ridge,
    to_lists,
    unpack,
)

# Number of rows a scan buffers before packing them.
PACKED_ROWS = 1 << 20
# Tiles hold no nulls. This sentinel replaces a null rating year (negated for release year), so the age exceeds any real one.
NO_YEAR = 1 << 22

Batches = Iterable[pa.RecordBatch]
Columns = Sequence[np.ndarray]

BLOCK_FIELDS = [("user_block", pa.int32()), ("movie_block", pa.int32())]
PACKED = pa.list_(pa.binary())
FIGURES = pa.list_(pa.float64())
FRAGMENT_SCHEMA = pa.schema([*BLOCK_FIELDS, ("values", PACKED)])
# A tile's rows are sorted by movie. Its route maps its keys to indices in the block's ids, stored on one tile per block.
USER_TILE_SCHEMA = pa.schema(
    [
        *FRAGMENT_SCHEMA,
        *(
            (name, pa.binary())
            for name in ("ids", "route", "user_at", "movie_ids", "movie_sizes")
        ),
    ]
)
MOVIE_ROUTE_SCHEMA = pa.schema(
    [*BLOCK_FIELDS, ("ids", pa.binary()), ("route", pa.binary()), ("n_ids", pa.int64())]
)
MESSAGE_SCHEMA = pa.schema([*BLOCK_FIELDS, ("received", PACKED), ("figures", FIGURES)])
NEW_VALUES_SCHEMA = pa.schema([*FRAGMENT_SCHEMA, ("squares", pa.float64())])
FITTED_SCHEMA = pa.schema(
    [("id", pa.int64()), ("fitted", FIGURES), ("partial", FIGURES)]
)
CELL_SCHEMA = pa.schema([("genre", pa.int64()), ("age", pa.int64()), ("sums", FIGURES)])
ERRORS_SCHEMA = pa.schema(
    [
        ("variant", pa.int32()),
        ("n", pa.int64()),
        ("n_covered", pa.int64()),
        ("squares", pa.float64()),
    ]
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Tile(dict):
    """A tile whose fields are unpacked lazily on first access."""

    def __init__(self, packed: Mapping):
        self.packed = packed
        self.place = {name: packed[name] for name, _ in BLOCK_FIELDS}

    def __missing__(self, name: str):
        data = self.packed[name]
        self[name] = list(map(unpack, data)) if isinstance(data, list) else unpack(data)
        return self[name]

    def from_movies(self) -> Columns:
        """Expand the received per-movie columns to one value per row."""
        return [np.repeat(column, self["movie_sizes"]) for column in self["received"]]

    def from_users(self) -> Columns:
        """Expand the received per-user columns to one value per row."""
        return [column[self["user_at"]] for column in self["received"]]

    def by_movie(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values by movie."""
        if "starts" not in self:
            self["starts"] = np.cumsum(self["movie_sizes"]) - self["movie_sizes"]
        return np.add.reduceat(values, self["starts"])


TileValueUpdater = Callable[[Tile, np.ndarray], np.ndarray]
"""Computes new row values from a tile joined with its movie message and the user value for each row."""


class AlternatingStep(Protocol):
    """One alternating optimization step: fit users with movies fixed, then movies with users fixed."""

    def user_terms(self, tile: Tile) -> Iterable[np.ndarray]:
        """Return the per-row terms to sum by user."""

    def fit_users(self, sums: Columns) -> Columns:
        """Compute each user's parameters from the per-user sums."""

    def describe(self, user_params: Columns) -> float:
        """Return a summary statistic for a block's fitted users."""

    def reply(
        self, tile: Tile, user_params: Columns
    ) -> tuple[Columns, Sequence[float]]:
        """Return the tile's user-to-movie message and the statistics to sum over the block."""

    def movie_sums(self, tile: Tile) -> Iterable[np.ndarray]:
        """Return the per-movie partial sums for a tile joined with its reply."""

    def fit_movies(self, sums: Columns) -> Columns:
        """Compute each movie's parameters from the per-movie sums."""


def pack_tile_fragments(
    batches: Batches, n_movie_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Pack (user block, movie block, user, movie, values...) rows into tile fragments."""

    def pack_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        user_block, movie_block, *columns = (
            column.to_numpy() for column in pa.Table.from_batches(buffer)
        )
        fragments = [
            {
                "user_block": tile_id // n_movie_blocks,
                "movie_block": tile_id % n_movie_blocks,
                "values": [pack(column[row_idx]) for column in columns],
            }
            for tile_id, row_idx in group_indices_by_value(
                user_block.astype(np.int64) * n_movie_blocks + movie_block
            ).items()
        ]
        return pa.RecordBatch.from_pylist(fragments, FRAGMENT_SCHEMA)

    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_rows := n_rows + len(batch)) >= PACKED_ROWS:
            yield pack_buffer(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pack_buffer(buffer)


def merge_tile_fragments(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Merge a user block's fragments into complete tiles."""
    fragments, tiles = defaultdict(list), []
    for fragment in iter_batch_rows(batches):
        fragments[fragment["user_block"], fragment["movie_block"]].append(
            fragment["values"]
        )
    while fragments:
        (user_block, movie_block), parts = fragments.popitem()
        users, movies, *values = (
            np.concatenate(list(map(unpack, column))) for column in zip(*parts)
        )
        order = np.argsort(movies)
        user_ids, user_idx = np.unique(users[order], return_inverse=True)
        movie_ids, movie_sizes = np.unique(movies[order], return_counts=True)
        fields = {
            "user_ids": user_ids,
            "user_at": user_idx,
            "movie_ids": movie_ids,
            "movie_sizes": movie_sizes,
        }
        tiles.append(
            {
                "user_block": user_block,
                "movie_block": movie_block,
                "values": [pack(column[order]) for column in values],
            }
            | {name: pack(field) for name, field in fields.items()}
        )
    return _with_routes(tiles, "user_ids", USER_TILE_SCHEMA)


def to_list_scalar(batches: Batches) -> pa.ListScalar:
    """Concatenate the rows of all batches into a single Arrow list scalar."""
    rows = pa.concat_arrays([batch.to_struct_array() for batch in batches])
    return pa.ListArray.from_arrays([0, len(rows)], rows)[0]


def route_movies(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Build a movie block's routing table from the ``movie_ids`` of its tiles."""
    return _with_routes(list(iter_batch_rows(batches)), "movie_ids", MOVIE_ROUTE_SCHEMA)


def _with_routes(
    tiles: list[dict], key_field: str, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    ids = np.sort(np.concatenate([unpack(tile[key_field]) for tile in tiles]))
    ids = ids[np.append(True, ids[1:] != ids[:-1])]
    for i, tile in enumerate(tiles):
        route = {
            "ids": None if i else pack(ids),
            "route": pack(np.searchsorted(ids, unpack(tile[key_field]))),
        }
        yield pa.RecordBatch.from_pylist([tile | route | {"n_ids": len(ids)}], schema)


def send_movies(routes: pa.Table, movies: pa.Table) -> pa.Table:
    """Build a message per tile from the ``movies`` columns after block and id, zero-filling missing movies."""
    tiles = routes.to_pylist()
    if not tiles:
        return MESSAGE_SCHEMA.empty_table()
    columns = _align_to_ids(_ids(tiles), movies)
    messages = [
        tile.place | {"received": [pack(column[tile["route"]]) for column in columns]}
        for tile in map(Tile, tiles)
    ]
    return pa.Table.from_pylist(messages, MESSAGE_SCHEMA)


def update_tile_values(
    joined_tiles: pa.Table, users: pa.Table, update_fn: TileValueUpdater
) -> pa.Table:
    """Compute the new row ``values`` and their sum of ``squares`` for each tile in a block."""
    tiles = joined_tiles.to_pylist()
    updated_batches = []
    if not tiles:
        return NEW_VALUES_SCHEMA.empty_table()
    (user_values,) = _align_to_ids(_ids(tiles), users)
    for tile in map(Tile, tiles):
        values = update_fn(tile, user_values[tile["route"]][tile["user_at"]])
        row = tile.place | {
            "values": [pack(values)],
            "squares": np.square(values).sum(),
        }
        updated_batches.append(pa.RecordBatch.from_pylist([row], NEW_VALUES_SCHEMA))
    return pa.Table.from_batches(updated_batches)


def residuals(
    age_effects: Mapping[int | None, float], tile: Tile, user_effect: np.ndarray
) -> np.ndarray:
    """Compute model residuals for (rating, year) rows.

    The movie message holds the base score, which excludes age and user effects, and the release year.
    """
    (rating, year, *_), (score, release_year) = tile["values"], tile.from_movies()
    return (
        rating - (score + lookup_by_age(age_effects, year, release_year)) - user_effect
    )


def list_ids(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Explode the packed ``ids`` into one row per ``id``."""
    return (
        pa.record_batch({"id": unpack(row["ids"])}) for row in iter_batch_rows(batches)
    )


def _align_to_ids(ids: np.ndarray, table: pa.Table) -> np.ndarray:
    """Align the columns after block and id to the sorted ``ids``, filling in 0 for ids without a row."""
    table_ids = table[1].to_numpy()
    indices = np.searchsorted(ids, table_ids)
    is_matched = ids.take(indices, mode="clip") == table_ids
    columns = np.zeros((table.num_columns - 2, len(ids)))
    for column, values in zip(columns, table.columns[2:]):
        column[indices[is_matched]] = values.to_numpy()[is_matched]
    return columns


def _ids(tiles: list[dict]) -> np.ndarray:
    return unpack(next(tile["ids"] for tile in tiles if tile["ids"]))


def compute_user_sums(
    tiles: list[dict], step: AlternatingStep, whole: Mapping[int, np.ndarray]
) -> tuple[np.ndarray, Columns]:
    """Return a block's user ids and per-user sums. ``whole`` supplies the global sums for users that span blocks."""
    ids = _ids(tiles)
    if ids[0] in whole:
        return ids, list(np.array([whole[user_id] for user_id in ids]).T)
    sums = defaultdict(lambda: np.zeros(len(ids)))
    for tile in map(Tile, tiles):
        user_idx = tile["route"][tile["user_at"]]
        for i, term in enumerate(step.user_terms(tile)):
            np.add.at(sums[i], user_idx, term.astype(float, copy=False))
    return ids, list(sums.values())


def sum_users(batches: Batches, step: AlternatingStep) -> Iterator[pa.RecordBatch]:
    """Yield the ``partial`` sums for each user in a block."""
    yield _to_fitted_batch(
        "partial", *compute_user_sums(list(iter_batch_rows(batches)), step, {})
    )


def list_users(batches: Batches, step: AlternatingStep) -> Iterator[pa.RecordBatch]:
    """Yield the ``fitted`` parameters for each user in a block."""
    ids, sums = compute_user_sums(list(iter_batch_rows(batches)), step, {})
    yield _to_fitted_batch("fitted", ids, step.fit_users(sums))


def _fit_block_users(
    tiles: list[dict],
    step: AlternatingStep,
    whole: Mapping[int, np.ndarray],
    no_user: int,
) -> tuple[Columns, float]:
    ids, user_columns = compute_user_sums(tiles, step, whole)
    user_columns = step.fit_users(user_columns)
    summary = step.describe(
        [column[:0] for column in user_columns] if ids[0] in whole else user_columns
    )
    return [np.where(ids == no_user, 0, column) for column in user_columns], summary


def answer_movies(
    batches: Batches,
    step: AlternatingStep,
    whole: Mapping[int, np.ndarray],
    no_user: int,
) -> Iterator[pa.RecordBatch]:
    """Fit a block's users and yield each tile's reply. The last reply carries the block's statistics in ``figures``."""
    tiles, totals = list(iter_batch_rows(batches)), 0
    user_params, summary = _fit_block_users(tiles, step, whole, no_user)
    for tile_number, tile in enumerate(map(Tile, tiles), 1):
        columns, stats = step.reply(
            tile, [column[tile["route"]] for column in user_params]
        )
        totals = np.add(totals, stats)
        block_stats = (
            {"figures": [summary, *totals]} if tile_number == len(tiles) else {}
        )
        yield pa.RecordBatch.from_pylist(
            [tile.place | {"received": list(map(pack, columns))} | block_stats],
            MESSAGE_SCHEMA,
        )


def fit_movies(
    batches: Batches, step: AlternatingStep, crowded: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield the ``fitted`` parameters for the movies in a block.

    The hot keys in ``crowded`` get ``partial`` sums instead. Block statistics are emitted as ``partial`` with a null id.
    """
    ids, sums = None, {}
    for tile in map(Tile, iter_batch_rows(batches)):
        ids = tile["ids"] if tile.packed["ids"] else ids
        for i, column in enumerate(step.movie_sums(tile)):
            if i not in sums:
                sums[i] = np.zeros(tile.packed["n_ids"])
            sums[i][tile["route"]] += column
        if tile.packed["figures"] is not None:
            yield pa.RecordBatch.from_pylist(
                [{"partial": tile.packed["figures"]}], FITTED_SCHEMA
            )
    is_hot = np.isin(ids, crowded)
    yield _to_fitted_batch(
        "partial", ids[is_hot], [column[is_hot] for column in sums.values()]
    )
    yield _to_fitted_batch(
        "fitted",
        ids[~is_hot],
        step.fit_movies([column[~is_hot] for column in sums.values()]),
    )


def _to_fitted_batch(name: str, ids: np.ndarray, columns: Columns) -> pa.RecordBatch:
    null_columns = dict.fromkeys(("fitted", "partial"), pa.nulls(len(ids), FIGURES))
    return pa.record_batch(
        {"id": ids, **null_columns, name: to_lists(np.stack(columns, axis=1))},
        schema=FITTED_SCHEMA,
    )


@dataclass(frozen=True)
class RidgeStep:
    """An :class:`AlternatingStep` that fits a ridge regression of each key's residuals on the other side's factors.

    A key's message holds a flag for whether it has a factor vector, then the vector. Its fitted columns are the
    number of rows matched to a vector, the reduction in squared error net of the penalty, and its own vector.
    """

    length: int
    penalty: float
    decimals: int

    def _terms(self, tile: Tile, fixed_factors: Columns) -> Iterator[np.ndarray]:
        (residual,), (has_vector, *vector) = tile["values"], fixed_factors
        yield has_vector
        yield from (
            left * right for left, right in combinations_with_replacement(vector, 2)
        )
        yield from (component * residual for component in vector)

    def user_terms(self, tile: Tile) -> Iterable[np.ndarray]:
        return self._terms(tile, tile.from_movies())

    def movie_sums(self, tile: Tile) -> Iterable[np.ndarray]:
        return map(tile.by_movie, self._terms(tile, tile.from_users()))

    def fit_users(self, sums: Columns) -> Columns:
        n, *equations = sums
        vectors = np.empty((self.length, len(n)))
        for chunk in chunk_row_slices(len(n), len(equations)):
            stacked = np.stack([column[chunk] for column in equations]).T
            vectors[:, chunk] = (
                solve_ridge(stacked, self.length, self.penalty).round(self.decimals).T
            )
        return [
            n,
            sum(
                component * rhs
                for component, rhs in zip(vectors, equations[-self.length :])
            ),
            *vectors,
        ]

    fit_movies = fit_users

    def describe(self, user_params: Columns) -> float:
        return sum(np.square(component).sum() for component in user_params[2:])

    def reply(
        self, tile: Tile, user_params: Columns
    ) -> tuple[Columns, Sequence[float]]:
        return [user_params[0] > 0, *user_params[2:]], []


def compute_regularized_effects(
    residual_sum: np.ndarray, n: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute each key's effect as ``residual_sum / (n + penalty)``, or 0 for keys without rows."""
    return np.divide(
        residual_sum,
        n + penalty,
        out=np.zeros(len(n)),
        where=(n > 0) & (n + penalty != 0),
    )


@dataclass(frozen=True)
class UserEffectsStep:
    """An :class:`AlternatingStep` that fits user effects on (rating, year, holdout flag) rows.

    The movie message holds the release year, the combined movie and genre effect and, if ``ages_before`` is set,
    that effect from the previous iteration. Each user's fitted columns are a count, an effect and its absolute change.
    Training and holdout residuals are summed separately per movie. The statistics are their two sums of squares,
    followed by their two sums for each of ``ages`` and for unknown age.
    """

    mean: float
    penalty: float
    ages: Sequence[int]
    age_effects: np.ndarray
    ages_before: np.ndarray | None

    def _residuals(self, tile: Tile) -> tuple[np.ndarray, Columns]:
        (rating, year, _), (release_year, *offsets) = tile["values"], tile.from_movies()
        min_age = min(self.ages, default=0)
        age_lookup = np.searchsorted(
            self.ages, np.arange(min_age, max(self.ages, default=0) + 2)
        )
        age_idx = age_lookup.take(
            year - release_year.astype(np.int64) - min_age, mode="clip"
        )
        iterations = zip(offsets, (self.age_effects, self.ages_before))
        return age_idx, [
            rating - self.mean - offset - effects[age_idx]
            for offset, effects in iterations
        ]

    def user_terms(self, tile: Tile) -> Iterable[np.ndarray]:
        is_train = 1.0 - tile["values"][2]
        return [
            is_train,
            *(is_train * residual for residual in self._residuals(tile)[1]),
        ]

    def fit_users(self, sums: Columns) -> Columns:
        n, *residual_sums = sums
        effect, *previous = (
            compute_regularized_effects(residual_sum, n, self.penalty)
            for residual_sum in residual_sums
        )
        return [n, effect, np.abs(effect - sum(previous))]

    def describe(self, user_params: Columns) -> float:
        return user_params[2].max(initial=0.0)

    def reply(
        self, tile: Tile, user_params: Columns
    ) -> tuple[Columns, Sequence[float]]:
        (age_idx, partial_residuals), is_holdout = (
            self._residuals(tile),
            tile["values"][2],
        )
        residual = partial_residuals[0] - user_params[1][tile["user_at"]]
        by_age = np.bincount(
            2 * age_idx + is_holdout, residual, 2 * len(self.age_effects)
        )
        by_movie = [
            tile.by_movie(np.where(is_holdout == flag, residual, 0.0))
            for flag in (0, 1)
        ]
        return by_movie, np.concatenate(
            [np.bincount(is_holdout, residual * residual, 2), by_age]
        )

    def movie_sums(self, tile: Tile) -> Iterable[np.ndarray]:
        return tile["received"]

    def fit_movies(self, sums: Columns) -> Columns:
        return sums


@dataclass(frozen=True)
class VariantTotalsStep:
    """The user side of an :class:`AlternatingStep` for model variants, on (rating, year, subset bitmask) rows.

    The movie message holds one effect per variant. Each user's fitted columns are a count and a residual sum per
    subset. ``variants`` maps each subset to its variant, and each variant trains on its first subset.
    """

    means: Sequence[float]
    variants: Sequence[int]

    def _terms(self, tile: Tile, effects: Columns) -> Iterator[np.ndarray]:
        rating, _, mask = tile["values"]
        for subset, variant in enumerate(self.variants):
            is_member = mask >> subset & 1
            yield is_member
            yield np.where(
                is_member, rating - self.means[variant] - effects[variant], 0.0
            )

    def user_terms(self, tile: Tile) -> Iterable[np.ndarray]:
        return self._terms(tile, tile.from_movies())

    def fit_users(self, sums: Columns) -> Columns:
        return sums

    def describe(self, user_params: Columns) -> float:
        return len(user_params[0])

    def cells(
        self, tile: Tile, user_sums: Columns, penalties: Sequence[float]
    ) -> Columns:
        """Aggregate residuals by genre and age after subtracting movie and user effects.

        The movie message holds the effects, followed by the genre and release year.
        """
        *effects, genre, release_year = tile.from_movies()
        for variant, penalty in enumerate(penalties):
            n, residual_sum = user_sums[2 * self.variants.index(variant) :][:2]
            effects[variant] += compute_regularized_effects(residual_sum, n, penalty)[
                tile["user_at"]
            ]
        age = tile["values"][1] - release_year.astype(np.int64)
        return _sum_by_cell(
            genre.astype(np.int64),
            np.where(age > NO_YEAR // 2, NO_YEAR, age),
            *self._terms(tile, effects),
        )


def total_cells(
    batches: Batches,
    step: VariantTotalsStep,
    whole: Mapping[int, np.ndarray],
    no_user: int,
    penalties: Sequence[float],
) -> Iterator[pa.RecordBatch]:
    """Fit a block's users with each variant's penalty and aggregate the residuals by ``genre`` and ``age``."""
    tiles = list(iter_batch_rows(batches))
    cells = None
    user_sums, _ = _fit_block_users(tiles, step, whole, no_user)
    for tile in map(Tile, tiles):
        tile_cells = step.cells(
            tile, [column[tile["route"]] for column in user_sums], penalties
        )
        cells = (
            _sum_by_cell(*map(np.concatenate, zip(cells, tile_cells)))
            if cells
            else tile_cells
        )
    genre, age, *sums = cells
    yield pa.record_batch(
        [genre, age, to_lists(np.stack(sums, axis=1))], schema=CELL_SCHEMA
    )


def total_errors(
    batches: Batches,
    step: VariantTotalsStep,
    whole: Mapping[int, np.ndarray],
    no_user: int,
    penalties: Sequence[float],
    age_effects: Sequence[Mapping[int | None, float]],
    limits: tuple[float, float],
) -> Iterator[pa.RecordBatch]:
    """Fit a block's users for each variant and sum the squared errors on that variant's holdout rows.

    The movie message holds the effects, each variant's base score (excluding age and user effects; NaN for an unseen
    movie) and the release year. A row is covered only if the variant saw both its movie and its user in training.
    Predictions are clamped to ``limits``.
    """
    tiles, totals = list(iter_batch_rows(batches)), []
    user_sums, _ = _fit_block_users(tiles, step, whole, no_user)
    for tile in map(Tile, tiles):
        (rating, year, mask), (*movie_columns, release_year) = (
            tile["values"],
            tile["received"],
        )
        movie_idx = np.repeat(np.arange(len(release_year)), tile["movie_sizes"])
        for i, scores in enumerate(movie_columns[len(penalties) :]):
            train_subset = step.variants.index(i)
            rows = np.flatnonzero(~mask >> train_subset & 1)
            n, total = (
                column[tile["route"][tile["user_at"][rows]]]
                for column in user_sums[2 * train_subset :][:2]
            )
            score = scores[movie_idx[rows]]
            release = release_year[movie_idx[rows]]
            pred = (
                score
                + lookup_by_age(age_effects[i], year[rows], release)
                + compute_regularized_effects(total, n, penalties[i])
            )
            errors = (pred.clip(*limits) - rating[rows])[(n > 0) & ~np.isnan(score)]
            totals.append(
                {
                    "variant": i,
                    "n": len(rows),
                    "n_covered": len(errors),
                    "squares": np.square(errors).sum(),
                }
            )
    yield pa.RecordBatch.from_pylist(totals, ERRORS_SCHEMA)


def _sum_by_cell(genre: np.ndarray, age: np.ndarray, *terms: np.ndarray) -> Columns:
    (genres, genre_idx), (ages, age_idx) = _dictionary_encode(
        genre
    ), _dictionary_encode(age)
    cells, cell_idx = _dictionary_encode(genre_idx * len(ages) + age_idx)
    return [
        genres[cells // len(ages)],
        ages[cells % len(ages)],
        *(np.bincount(cell_idx, term) for term in terms),
    ]


def lookup_by_age(
    values_by_age: Mapping[int | None, float],
    year: np.ndarray,
    release_year: np.ndarray,
) -> np.ndarray:
    """Look up each row's value by movie age, defaulting to 0. Unknown ages use the ``None`` key."""
    ages, age_idx = _dictionary_encode(year - release_year.astype(np.int64))
    return np.array(
        [
            values_by_age.get(None if age > NO_YEAR // 2 else age, 0)
            for age in ages.tolist()
        ]
    )[age_idx]


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)
