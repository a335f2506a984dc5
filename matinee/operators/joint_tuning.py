"""Joint tuning of all four penalties against the test RMSE of the full model.

Changing the movie or user penalty affects every later term, so each value on those grids needs its
own fit. To evaluate a whole grid in one pass, the ratings are joined to their movie totals once and
partitioned into blocks by user. Each block then fits its user effects for all penalties in NumPy
and returns totals by genres and age, which are enough to fit the last two terms and compute the RMSE.
"""

from collections.abc import Sequence
from contextlib import closing
from itertools import batched, count
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, lit

from matinee.functions.literals import double_sql
from matinee.operators import kernels
from matinee.operators.facts import with_movie_features
from matinee.operators.fitting import fit
from matinee.operators.joins import (
    choose_partition_count,
    left_join,
    skew_aware_join,
    get_shuffle_partitions,
    union_by_name,
)
from matinee.operators.model import NO_PENALTIES, DEFAULT_PENALTIES, TERMS, Penalties
from matinee.operators.tuning import Grids, complete_grids
from matinee.sources.scratch import stage

MIN_IMPROVEMENT = 1e-6
ROWS_PER_BLOCK = 1_000_000
# Users with more rows than this are salted across several blocks to limit skew.
ROWS_PER_PIECE = 25_000
SETTINGS_PER_PASS = 64

BLOCK_TOTALS = "genre long, age int, held boolean, n long, totals array<double>, squares array<double>"


class JointTuningResult(NamedTuple):
    """The result of :func:`tune_jointly`."""

    penalties: Penalties
    n_rounds: int
    start_rmse: float | None
    final_rmse: float | None


def tune_jointly(
    train: DataFrame,
    test: DataFrame,
    movie_features: DataFrame,
    start: Penalties = DEFAULT_PENALTIES,
    grids: Grids | None = None,
    min_improvement: float = MIN_IMPROVEMENT,
) -> JointTuningResult:
    """Run coordinate descent over the penalty grids until no step lowers the RMSE by more than ``min_improvement``."""
    with closing(ErrorSurface(train, test, movie_features)) as surface:
        return _run_coordinate_descent(
            surface,
            Penalties(*map(float, start)),
            complete_grids(grids),
            min_improvement,
        )


def _run_coordinate_descent(
    surface: "ErrorSurface", start: Penalties, grids: Grids, min_improvement: float
) -> JointTuningResult:
    current = start
    for n_rounds in count(1):
        previous = current
        for term in TERMS:
            candidates = [
                current._replace(**{term: penalty}) for penalty in grids[term]
            ]
            errors = surface.errors([*candidates, current])
            if errors[current] is None:
                return JointTuningResult(start, n_rounds, None, None)
            best = min(candidates, key=errors.get)
            if errors[current] - errors[best] > min_improvement:
                current = best
        if current == previous:
            errors = surface.errors([start, current])
            return JointTuningResult(current, n_rounds, errors[start], errors[current])


class ErrorSurface:
    """The full model's unclamped test RMSE as a function of its penalties.

    Every movie in ``test`` must occur in ``train``, which a covered split guarantees.
    """

    def __init__(self, train: DataFrame, test: DataFrame, movie_features: DataFrame):
        self._rows, self._pieces = _partition_into_blocks(train, test, movie_features)
        self._blocks = (
            self._by_block(self._rows).sortWithinPartitions("block").persist()
        )
        # Materialize the cache, since the planner cannot see its partitioning until then.
        self._blocks.count()
        self._errors: dict[Penalties, float | None] = {}
        self._cells: list[tuple[list[tuple[float, float]], DataFrame]] = []

    def errors(self, settings: Sequence[Penalties]) -> dict[Penalties, float | None]:
        """Return the RMSE for each setting, or ``None`` if there are no test rows. Results are memoized."""
        uncached = [
            setting
            for setting in dict.fromkeys(settings)
            if setting not in self._errors
        ]
        for batch in batched(uncached, SETTINGS_PER_PASS):
            pairs, cells = self._cells_for({setting[:2] for setting in batch})
            rmse_by_index = _fit_remaining_terms(
                cells, [(pairs.index(setting[:2]), *setting[2:]) for setting in batch]
            )
            self._errors.update(
                (setting, rmse_by_index.get(index))
                for index, setting in enumerate(batch)
            )
        return {setting: self._errors[setting] for setting in settings}

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self._blocks.unpersist()

    def _by_block(self, df: DataFrame) -> DataFrame:
        return df.repartition(get_shuffle_partitions(df.sparkSession), "block")

    def _cells_for(
        self, required_pairs: set[tuple[float, float]]
    ) -> tuple[list, DataFrame]:
        """Return (movie, user) penalty pairs covering ``required_pairs``, with residual totals by genres and age."""
        for pairs, cells in self._cells:
            if required_pairs <= set(pairs):
                return pairs, cells
        pairs = sorted(required_pairs)
        self._cells.append((pairs, stage(self._total_cells(pairs))))
        return self._cells[-1]

    def _total_cells(self, pairs: list[tuple[float, float]]) -> DataFrame:
        def fit_block(ratings: pa.Table, salted_users: pa.Table) -> pa.Table:
            return kernels.cell_totals_after_users(ratings, salted_users, pairs)

        blocks = self._blocks.groupBy("block").cogroup(
            self._by_block(self._cut_user_effects(pairs)).groupBy("block")
        )
        sums = [
            expr(
                f"array({', '.join(f'sum({name}[{i}])' for i in range(len(pairs)))}) AS {name}"
            )
            for name in ("totals", "squares")
        ]
        block_totals = blocks.applyInArrow(fit_block, BLOCK_TOTALS)
        return block_totals.groupBy("genre", "age", "held").agg(
            F.sum("n").alias("n"), *sums
        )

    def _cut_user_effects(self, pairs: list[tuple[float, float]]) -> DataFrame:
        """Compute the ``effects`` of each salted user, repeated for every block that holds any of their rows."""
        if self._pieces.isEmpty():
            return self._pieces.withColumn("effects", array(lit(0.0)))
        effects_sql = ", ".join(
            f"sum(centred - movie_total / (movie_n + {double_sql(movie_penalty)}))"
            f" / (count(*) + {double_sql(user_penalty)})"
            for movie_penalty, user_penalty in pairs
        )
        by_user = self._rows.filter("is_cut AND NOT held").groupBy("user_id")
        return self._pieces.join(
            by_user.agg(expr(f"array({effects_sql}) AS effects")), "user_id"
        )


def _partition_into_blocks(
    train: DataFrame, test: DataFrame, movie_features: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return all ratings with their movie totals and ``block``, and the blocks of each salted user."""
    model = fit(train, movie_features, NO_PENALTIES, last_term="movie")
    movies = model.term_table("movie", "genres", "release_year")
    genre_ids = movies.groupBy("genres").agg(F.min("movie_id").alias("genre"))
    movies = stage(
        skew_aware_join(movies, genre_ids, "genres", null_safe=True).drop("genres")
    )

    ratings = union_by_name(
        [train.withColumn("held", lit(False)), test.withColumn("held", lit(True))]
    )
    n_salts = F.ceil(F.count("*") / ROWS_PER_PIECE).alias("n_pieces")
    salted_users = stage(ratings.groupBy("user_id").agg(n_salts).filter("n_pieces > 1"))
    n_blocks = max(ceil(model.n / ROWS_PER_BLOCK), 2 * choose_partition_count(train))
    ratings = stage(
        skew_aware_join(
            with_movie_features(ratings, movies), salted_users, "user_id", probe=ratings
        ).selectExpr(
            f"pmod(hash(user_id, pmod(hash(rating_id), n_pieces)), {n_blocks}) AS block",
            "n_pieces IS NOT NULL AS is_cut",
            "user_id",
            "held",
            "genre",
            "year_diff",
            "movie_n",
            f"rating - {double_sql(model.mean)} AS centred",
            "movie_effect * movie_n AS movie_total",
        )
    )
    return ratings, stage(
        ratings.filter("is_cut").select("block", "user_id").distinct()
    )


def _fit_remaining_terms(
    cells: DataFrame, settings: Sequence[tuple[int, float, float]]
) -> dict[int, float]:
    """Fit the genres and age terms and return the test RMSE keyed by setting index.

    Each setting is a tuple of (index into the cells' arrays, genres penalty, age penalty).
    """
    structs = ", ".join(
        f"({index}, {pair_index}, {double_sql(genres_penalty)}, {double_sql(age_penalty)})"
        for index, (pair_index, genres_penalty, age_penalty) in enumerate(settings)
    )
    totals = cells.selectExpr(
        "*", f"inline(array({structs})) AS (setting, place, genre_penalty, age_penalty)"
    ).selectExpr(
        "* EXCEPT (totals, squares)",
        "nvl(totals[place], 0) AS total",
        "nvl(squares[place], 0) AS square",
    )
    by_age = (
        _residual_sums_after_term(totals, "genre")
        .groupBy("setting", "age", "held", "age_penalty")
        .agg(*[F.sum(name).alias(name) for name in ("n", "total", "square")])
    )
    test_totals = _residual_sums_after_term(stage(by_age), "age").filter("held")
    return dict(
        test_totals.groupBy("setting")
        .agg(expr("sqrt(abs(sum(square)) / sum(n))"))
        .collect()
    )


def _residual_sums_after_term(totals: DataFrame, key: str) -> DataFrame:
    """Fit the term for ``key`` and return the residual sums and sums of squares after subtracting its effect."""
    effect = expr(f"sum(total) / (sum(n) + max({key}_penalty)) AS effect")
    effects = totals.filter("NOT held").groupBy("setting", key).agg(effect)
    fitted = left_join(totals, stage(effects), "setting", key, null_safe=True).fillna(
        {"effect": 0.0}
    )
    return fitted.withColumns(
        {
            "square": expr("square - effect * (2 * total - n * effect)"),
            "total": expr("total - n * effect"),
        }
    )
