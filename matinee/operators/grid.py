"""Block-partitioned ratings for fits that alternate between users and movies.

Users and movies are each hashed into blocks. The ratings of one user block and one movie block form a *tile*, cached
as a single row of packed columns. After that, no rating is shuffled. Each tile receives one message with the values
of its own movies or users, and each key is fully aggregated within its block. A hot key with too many ratings for
one block is split across several, and its partial sums are merged.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import (
    AbstractContextManager,
    ExitStack,
    closing,
    contextmanager,
    nullcontext,
)
from contextvars import ContextVar
from copy import copy
from functools import cache
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    inline,
    lit,
    nullif,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType

from matinee.operators import tiles
from matinee.operators.joins import is_frequent
from matinee.operators.tiles import AlternatingStep
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

# A task holds a whole user block in memory, but streams a movie block tile by tile. Larger blocks need fewer messages.
USER_BLOCK_ROWS = 6_000_000
MOVIE_BLOCK_ROWS = 30_000_000
# Minimum size of blocks that are created only to use all cores.
MIN_BLOCK_ROWS = 100_000
# Approximate sample size for counting hot keys. This affects only the partitioning, never the result.
TALLIED_ROWS = 500_000
# Minimum sampling fraction, so that a key filling half a block is still detected in very large inputs.
MIN_TALLIED_SHARE = 0.001
MAX_ID = 2**63 - 1

KEYS = ("movie_id", "user_id")
PLACE = ["user_block", "movie_block"]

_cached_grids: ContextVar[tuple[tuple[DataFrame, Callable[[], "Grid"]], ...]] = (
    ContextVar("kept_grids", default=())
)


class UserMessages(NamedTuple):
    """Messages from the fitted users to the movie blocks, and the step's summary of users split across blocks."""

    messages: DataFrame
    described: list[float]


class FittedMovies(NamedTuple):
    """A table of ``movie_id`` and ``fitted``, the step's summary of each user block, and its summed statistics."""

    table: DataFrame
    described: list[float]
    totals: np.ndarray


class Grid:
    """Cached tiles built from ``rows``, which must have ``user_id``, ``movie_id`` and non-null numeric columns.

    A null key is fitted like any other, but a null user's fitted values are not sent to the movies. Movie
    blocks receive only the users' messages, unless ``two_sided`` is set, in which case they also store the rows.
    """

    def __init__(self, rows: DataFrame, two_sided: bool = False):
        self._spark, self._cached = rows.sparkSession, []
        self._plan_blocks(rows)
        value_columns = [name for name in rows.columns if name not in KEYS]
        filled_rows = rows.withColumns({key: self._filled(key) for key in KEYS})
        rows_with_blocks = filled_rows.select(
            self._user_block(),
            self._movie_block(),
            "user_id",
            "movie_id",
            *value_columns,
        )
        n_movie_blocks = self._n_blocks["movie_block"]

        def pack_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return tiles.pack_tile_fragments(batches, n_movie_blocks)

        # Unlike a grouped map function, an aggregate UDF preserves the partitioning known to the planner.
        @arrow_udf(ArrayType(from_arrow_schema(tiles.USER_TILE_SCHEMA)))
        def merge_fragments(
            user_block: pa.Array, movie_block: pa.Array, packed: pa.Array
        ) -> pa.Scalar:
            block = pa.table(
                [user_block, movie_block, packed], tiles.FRAGMENT_SCHEMA.names
            )
            return tiles.to_list_scalar(tiles.merge_tile_fragments(block.to_batches()))

        fragments = self._deal(
            rows_with_blocks.mapInArrow(
                pack_fragments, from_arrow_schema(tiles.FRAGMENT_SCHEMA)
            ),
            "user_block",
        )
        blocks = fragments.groupBy("user_block").agg(
            merge_fragments(*tiles.FRAGMENT_SCHEMA.names).alias("tiles")
        )
        fields = [
            f"tile.{name}"
            for name in tiles.USER_TILE_SCHEMA.names
            if name != "user_block"
        ]
        user_tiles = blocks.select("user_block", explode("tiles").alias("tile")).select(
            "user_block", *fields
        )
        try:
            self._by_user = self._keep(user_tiles, "user_block")
            tile_movie_ids = self._deal(
                self._by_user.select(*PLACE, "movie_ids"), "movie_block"
            )
            routes = self._deal(
                _apply_per_block(
                    tile_movie_ids,
                    "movie_block",
                    tiles.MOVIE_ROUTE_SCHEMA,
                    tiles.route_movies,
                ),
                "movie_block",
            )
            self._by_movie = self._keep(
                self._with_rows(routes) if two_sided else routes, "movie_block"
            )
        except BaseException:
            self.close()
            raise

    def close(self) -> None:
        """Unpersist the cached tiles."""
        for table in reversed(self._cached):
            table.unpersist()

    def with_movies(self, movies: DataFrame) -> DataFrame:
        """Join each user-side tile with the non-key columns of ``movies`` for the movies in that tile."""
        n_blocks = self._n_blocks["movie_block"]
        value_columns = [name for name in movies.columns if name != "movie_id"]
        hot_key_blocks = when(
            self._is_crowded("movie_id"), sequence(lit(0), lit(n_blocks - 1))
        )
        block = explode(
            hot_key_blocks.otherwise(array(_hash_to_block(n_blocks, "movie_id")))
        ).alias("movie_block")
        movies_with_blocks = movies.withColumn(
            "movie_id", self._filled("movie_id")
        ).select(block, "movie_id", *value_columns)
        routes = self._by_movie.select(*PLACE, "ids", "route").groupBy("movie_block")
        cogrouped = routes.cogroup(
            self._deal(movies_with_blocks, "movie_block").groupBy("movie_block")
        )
        messages = cogrouped.applyInArrow(
            tiles.send_movies, from_arrow_schema(tiles.MESSAGE_SCHEMA)
        )
        return self._paired(self._by_user.drop("movie_ids"), messages, "user_block")

    def movie_ids(self) -> DataFrame:
        """Return the distinct ``movie_id`` values in the grid."""
        ids = (
            self._by_movie.select("ids")
            .where("ids IS NOT NULL")
            .mapInArrow(tiles.list_ids, "id long")
        )
        return ids.distinct().select(
            nullif("id", lit(self._null["movie_id"])).alias("movie_id")
        )

    def revalued(
        self,
        joined_tiles: DataFrame,
        users: DataFrame,
        update_fn: tiles.TileValueUpdater,
    ) -> tuple["Grid", float]:
        """Return a two-sided grid of the same tiles with one new value per row, and those values' sum of squares.

        The values are computed from the output of :meth:`with_movies` and each user's ``value`` in ``users`` (0 if absent).
        """
        n_regular_blocks = self._n_plain_blocks
        last_block = self._n_blocks["user_block"] - 1
        hot_key_blocks = when(
            self._is_crowded("user_id"),
            sequence(lit(n_regular_blocks), lit(last_block)),
        )
        block = explode(
            hot_key_blocks.otherwise(array(_hash_to_block(n_regular_blocks, "user_id")))
        ).alias("user_block")
        users_with_blocks = users.withColumn("user_id", self._filled("user_id")).select(
            block, "user_id", "value"
        )

        def update_block(block_tiles: pa.Table, block_users: pa.Table) -> pa.Table:
            return tiles.update_tile_values(block_tiles, block_users, update_fn)

        cogrouped = joined_tiles.groupBy("user_block").cogroup(
            self._deal(users_with_blocks, "user_block").groupBy("user_block")
        )
        new_values = cogrouped.applyInArrow(
            update_block, from_arrow_schema(tiles.NEW_VALUES_SCHEMA)
        )
        grid = copy(self)
        layout = self._by_user.drop("values", "movie_ids")
        grid._cached = []
        try:
            cached_tiles = grid._keep(
                self._paired(layout, new_values, "user_block"), "user_block"
            )
            grid._by_user = cached_tiles.drop("squares")
            grid._by_movie = grid._keep(
                grid._with_rows(self._by_movie.select(tiles.MOVIE_ROUTE_SCHEMA.names)),
                "movie_block",
            )
            return grid, cached_tiles.agg(F.sum("squares")).first()[0] or 0.0
        except BaseException:
            grid.close()
            raise

    def with_users(self, user_messages: UserMessages) -> DataFrame:
        """Join each movie-side tile with the message from its users."""
        return self._paired(self._by_movie, user_messages.messages, "movie_block")

    def fit_users(self, joined_tiles: DataFrame, step: AlternatingStep) -> UserMessages:
        """Fit the users from the output of :meth:`with_movies`. The fit runs lazily, when the messages are read."""
        hot_key_sums = self._crowded_sums(joined_tiles, step)
        messages = _apply_per_block(
            joined_tiles,
            "user_block",
            tiles.MESSAGE_SCHEMA,
            tiles.answer_movies,
            step,
            hot_key_sums,
            self._null["user_id"],
        )
        return UserMessages(
            messages,
            (
                [step.describe(_fit_merged_sums(step.fit_users, hot_key_sums))]
                if hot_key_sums
                else []
            ),
        )

    def list_users(self, joined_tiles: DataFrame, step: AlternatingStep) -> DataFrame:
        """Fit the users as :meth:`fit_users` does, and return them as ``user_id`` and ``fitted``."""
        hot_key_sums = self._crowded_sums(joined_tiles, step)
        regular_tiles = joined_tiles.where(col("user_block") < self._n_plain_blocks)
        users = _apply_per_block(
            regular_tiles, "user_block", tiles.FITTED_SCHEMA, tiles.list_users, step
        )
        return self._listed("user_id", users, step.fit_users, hot_key_sums)

    def total_cells(
        self,
        joined_tiles: DataFrame,
        step: tiles.VariantTotalsStep,
        penalties: list[float],
    ) -> DataFrame:
        """Fit the users from the output of :meth:`with_movies` and return per-block ``sums`` by ``genre`` and ``age``."""
        return self.map_users(
            joined_tiles, tiles.CELL_SCHEMA, tiles.total_cells, step, penalties
        )

    def map_users(
        self,
        joined_tiles: DataFrame,
        schema: pa.Schema,
        kernel: Callable,
        step: AlternatingStep,
        *args,
    ) -> DataFrame:
        """Apply ``kernel`` to each user block of the output of :meth:`with_movies`.

        The kernel also receives the step, the hot users' sums, the sentinel ID for a null user, and ``args``.
        """
        hot_key_sums = self._crowded_sums(joined_tiles, step)
        null_user_id = self._null["user_id"]
        return _apply_per_block(
            joined_tiles,
            "user_block",
            schema,
            kernel,
            step,
            hot_key_sums,
            null_user_id,
            *args,
        )

    def fit_movies(
        self, joined_tiles: DataFrame, step: AlternatingStep
    ) -> FittedMovies:
        """Fit the movies from the output of :meth:`with_users` and stage the result."""
        results = stage(
            _apply_per_block(
                joined_tiles,
                "movie_block",
                tiles.FITTED_SCHEMA,
                tiles.fit_movies,
                step,
                self._crowded["movie_id"],
            )
        )
        partial_sums = _group_partial_sums(results)
        block_stats = partial_sums.pop(None, [])
        hot_key_sums = {
            movie_id: np.sum(sums, axis=0) for movie_id, sums in partial_sums.items()
        }
        table = self._listed(
            "movie_id",
            results.where("fitted IS NOT NULL"),
            step.fit_movies,
            hot_key_sums,
        )
        return FittedMovies(
            table,
            [stats[0] for stats in block_stats],
            np.sum([stats[1:] for stats in block_stats], axis=0),
        )

    def _plan_blocks(self, rows: DataFrame) -> None:
        """Choose the block counts, the hot keys to split, and an unused ID per key column as its null sentinel."""
        n_rows, *max_ids = rows.agg(F.count("*"), *map(F.max, KEYS)).first()
        fraction = max(TALLIED_ROWS / max(n_rows, TALLIED_ROWS), MIN_TALLIED_SHARE)
        key_structs = []
        sample = (
            stage(rows.select(*KEYS).sample(fraction, seed=1)) if fraction < 1 else rows
        )
        for key in KEYS:
            frequent = is_frequent(sample, key)
            fields = {
                "key": lit(key),
                "frequent": frequent,
                "which": when(frequent, col(key)),
            }
            key_structs.append(
                struct(*(value.alias(name) for name, value in fields.items()))
            )
        frequent_keys = sample.select(inline(array(*key_structs))).where("frequent")
        key_counts = (
            frequent_keys.groupBy("key", "which")
            .agg((F.count("*") / fraction).alias("n"))
            .collect()
        )

        cores = self._spark.sparkContext.defaultParallelism
        n_blocks = {}
        n_hot_rows = {}
        self._null, self._crowded = {}, {}
        for key, max_id, block_rows in zip(
            KEYS, max_ids, (MOVIE_BLOCK_ROWS, USER_BLOCK_ROWS)
        ):
            n_blocks[key] = max(
                min(
                    n_rows // MIN_BLOCK_ROWS, cores * ceil(n_rows / block_rows / cores)
                ),
                1,
            )
            hot_threshold = max(n_rows / n_blocks[key] / 2, MIN_BLOCK_ROWS)
            hot_key_counts = {
                row.which: row.n
                for row in key_counts
                if row.key == key and row.n > hot_threshold
            }
            self._null[key] = _find_unused_id(rows, key, max_id or 0)
            self._crowded[key] = [
                self._null[key] if hot_id is None else hot_id
                for hot_id in hot_key_counts
            ]
            n_hot_rows[key] = sum(hot_key_counts.values())
        n_hot_blocks = ceil(
            n_blocks["user_id"] * n_hot_rows["user_id"] / max(n_rows, 1)
        )
        self._n_plain_blocks = max(n_blocks["user_id"] - n_hot_blocks, 1)
        self._n_blocks = {
            "movie_block": n_blocks["movie_id"],
            "user_block": self._n_plain_blocks + n_hot_blocks,
        }

    def _filled(self, key: str) -> Column:
        return coalesce(key, lit(self._null[key])).cast("long")

    def _is_crowded(self, key: str) -> Column:
        return col(key).isin(self._crowded[key])

    def _user_block(self) -> Column:
        """Assign a user block. The last blocks are reserved for hot users, so summing them skips all other blocks."""
        n_regular_blocks = self._n_plain_blocks
        hot_key_block = n_regular_blocks + _hash_to_block(
            max(self._n_blocks["user_block"] - n_regular_blocks, 1),
            "movie_id",
            spark_partition_id(),
        )
        return (
            when(self._is_crowded("user_id"), hot_key_block)
            .otherwise(_hash_to_block(n_regular_blocks, "user_id"))
            .alias("user_block")
        )

    def _movie_block(self) -> Column:
        n_blocks = self._n_blocks["movie_block"]
        hot_key_block = when(
            self._is_crowded("movie_id"),
            _hash_to_block(n_blocks, "user_id", spark_partition_id()),
        )
        return hot_key_block.otherwise(_hash_to_block(n_blocks, "movie_id")).alias(
            "movie_block"
        )

    def _deal(self, rows: DataFrame, block_col: str) -> DataFrame:
        # Use at least two partitions, because Spark would reshuffle a single partition for every join.
        return rows.repartitionById(max(self._n_blocks[block_col], 2), block_col)

    def _keep(self, partitioned_df: DataFrame, block_col: str) -> DataFrame:
        cached_df = partitioned_df.sortWithinPartitions(
            *_ordered_block_columns(block_col)
        ).persist()
        self._cached.append(cached_df)
        # Materialize the cache, because the planner only sees its partitioning once it is populated.
        cached_df.count()
        return cached_df

    def _paired(
        self, partitioned_df: DataFrame, messages: DataFrame, block_col: str
    ) -> DataFrame:
        return partitioned_df.join(
            self._deal(messages, block_col).hint("merge"),
            _ordered_block_columns(block_col),
        )

    def _with_rows(self, routes: DataFrame) -> DataFrame:
        return self._paired(
            routes,
            self._by_user.select(*PLACE, "values", "user_at", "movie_sizes"),
            "movie_block",
        )

    def _crowded_sums(
        self, joined_tiles: DataFrame, step: AlternatingStep
    ) -> dict[int, np.ndarray]:
        if not self._crowded["user_id"]:
            return {}
        hot_tiles = joined_tiles.where(col("user_block") >= self._n_plain_blocks)
        partial_sums = _group_partial_sums(
            _apply_per_block(
                hot_tiles, "user_block", tiles.FITTED_SCHEMA, tiles.sum_users, step
            )
        )
        return {user_id: np.sum(sums, axis=0) for user_id, sums in partial_sums.items()}

    def _listed(
        self,
        key: str,
        regular_df: DataFrame,
        fit_fn: Callable,
        whole: dict[int, np.ndarray],
    ) -> DataFrame:
        fitted_df = regular_df.drop("partial")
        if whole:
            hot_key_rows = zip(
                whole, np.transpose(_fit_merged_sums(fit_fn, whole)).tolist()
            )
            fitted_df = fitted_df.union(
                small_frame(self._spark, hot_key_rows, "id long, fitted array<double>")
            )
        return fitted_df.select(nullif("id", lit(self._null[key])).alias(key), "fitted")


@contextmanager
def keeping_grid(rows: DataFrame) -> Iterator[None]:
    """Within this context, :func:`open_grid` builds the grid for ``rows`` on first use and then reuses it."""
    with ExitStack() as cleanup:
        get_grid = cache(lambda: cleanup.enter_context(closing(Grid(rows))))
        cleanup.callback(
            _cached_grids.reset,
            _cached_grids.set((*_cached_grids.get(), (rows, get_grid))),
        )
        yield


def open_grid(rows: DataFrame) -> AbstractContextManager[Grid]:
    """Return a context manager for the grid of ``rows``, which is closed on exit unless :func:`keeping_grid` owns it."""
    for cached_rows, get_grid in _cached_grids.get():
        if cached_rows.sameSemantics(rows) and set(cached_rows.inputFiles()) == set(
            rows.inputFiles()
        ):
            return nullcontext(get_grid())
    return closing(Grid(rows))


def _ordered_block_columns(block_col: str) -> list[str]:
    return sorted(PLACE, key=lambda name: name != block_col)


def _hash_to_block(n_blocks: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(n_blocks)).cast("int")


def _find_unused_id(rows: DataFrame, key: str, max_id: int) -> int:
    if max_id < MAX_ID:
        return max_id + 1
    return next(
        candidate
        for candidate in count(MAX_ID - 1, -1)
        if rows.where(col(key) == candidate).isEmpty()
    )


def _apply_per_block(
    rows: DataFrame, block_col: str, schema: pa.Schema, kernel: Callable, *args
) -> DataFrame:
    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return kernel(batches, *args)

    return rows.groupBy(block_col).applyInArrow(apply_kernel, from_arrow_schema(schema))


def _group_partial_sums(results: DataFrame) -> dict[int | None, list[list[float]]]:
    """Collect the per-block partial sums of each hot key, sorted for a deterministic order."""
    partial_sums = defaultdict(list)
    for key, sums in (
        results.where("partial IS NOT NULL").select("id", "partial").collect()
    ):
        partial_sums[key].append(sums)
    return {key: sorted(sums) for key, sums in partial_sums.items()}


def _fit_merged_sums(fit_fn: Callable, whole: dict[int, np.ndarray]) -> tiles.Columns:
    return fit_fn(list(np.transpose(list(whole.values()))))
