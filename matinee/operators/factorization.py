"""Matrix factorization: user and movie latent factors whose dot product estimates a rating's residual.

The factors are learned by alternating least squares (ALS). Residuals are partitioned into a grid once,
so each half-step shuffles only packed factors and accumulates every key's normal equations locally.
A hot key, such as a movie with a third of all ratings, is aggregated across many blocks. MLlib's ALS
would process those ratings in a single task, and only supports 32-bit IDs.
"""

from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import combinations_with_replacement
from math import inf
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, expr, lit

from matinee.functions.stars import clamp
from matinee.functions.vectors import dot
from matinee.operators import fitting, kernels, tiles
from matinee.operators.grid import Grid, open_grid
from matinee.operators.joins import skew_aware_join, union_by_name
from matinee.operators.model import MOVIE_TERMS, RatingModel
from matinee.operators.tiles import NO_YEAR, RidgeStep
from matinee.session import freeing_shuffles
from matinee.sources.scratch import stage
from matinee.sources.store import Bundle

# Round well above the floating-point noise from summation order, so runs with the same seed are reproducible.
VECTOR_DECIMALS = 6
# With no signal, the factors decay toward zero and a sweep gains less than this fraction of the squared error.
NEGLIGIBLE_GAIN = 1e-4


class FactorizationSettings(NamedTuple):
    """ALS hyperparameters: rank (``length``), ridge penalty per vector, random seed and stopping criteria.

    Training stops at the first sweep (ALS iteration) that contributes less than the fraction ``tolerance``
    of the total loss reduction so far. It raises an error if that takes more than ``max_sweeps``.
    """

    length: int = 4
    penalty: float = 8.0
    seed: int = 5
    tolerance: float = 0.02
    max_sweeps: int = 50


DEFAULT_FACTORIZATION = FactorizationSettings()


@dataclass(frozen=True)
class Taste:
    """Learned latent factors. ``users`` and ``movies`` each have an ID, a rating count ``n`` and ``factors``."""

    settings: FactorizationSettings
    users: DataFrame
    movies: DataFrame

    def with_affinity(
        self, df: DataFrame, user_factors: DataFrame, user_key: str
    ) -> DataFrame:
        """Add ``affinity``, the dot product of the user and movie factors, or 0 if either is missing."""
        movie_vectors = self.movies.selectExpr("movie_id", "factors AS theirs")
        user_vectors = user_factors.selectExpr(user_key, "factors AS own")
        joined = skew_aware_join(
            skew_aware_join(df, movie_vectors, "movie_id"),
            user_vectors,
            user_key,
            probe=df,
        )
        affinity = coalesce(dot("own", "theirs", self.settings.length), lit(0.0))
        return joined.select(*df.columns, affinity.alias("affinity"))

    def predict(self, model: RatingModel, df: DataFrame) -> DataFrame:
        """Add the effects and two clamped predictions: the additive ``base_pred``, and ``pred`` including affinity.

        Factors are joined to the effect tables first, so ``df`` is joined only once by movie and once by user.
        """
        movies = _join_factors(
            model.term_table("movie", "genres", "release_year"),
            self.movies,
            "movie_id",
            "theirs",
        )
        users = _join_factors(model.term_table("user"), self.users, "user_id", "own")
        with_effects = model.with_trait_effects(
            skew_aware_join(df, stage(movies), "movie_id", null_safe=True)
        )
        joined = skew_aware_join(with_effects, users, "user_id", probe=df)
        score = model.score()
        affinity = coalesce(dot("own", "theirs", self.settings.length), lit(0.0))
        prediction_cols = {
            "affinity": affinity,
            "base_pred": clamp(score),
            "pred": clamp(score + affinity),
        }
        return joined.withColumns(prediction_cols).drop("own", "theirs")

    def fold_in(self, residuals: DataFrame, user_key: str) -> DataFrame:
        """Compute factors for new users from their ``residual`` values, holding the movie factors fixed."""
        joined = skew_aware_join(
            residuals,
            _flatten_factors(self.movies, "movie_id", self.settings),
            "movie_id",
        )
        return _solve_factors_from_rows(joined, user_key, self.settings)

    def describe(self) -> DataFrame:
        """Return the user and movie factors as one DataFrame of ``kind``, ``id``, ``n`` and ``factors``."""
        return union_by_name(
            vectors.selectExpr(f"'{kind}' AS kind", f"{kind}_id AS id", "n", "factors")
            for kind, vectors in {"user": self.users, "movie": self.movies}.items()
        )

    def to_bundle(self, **results: DataFrame) -> Bundle:
        """Bundle the factors and any derived ``results`` for storage."""
        return Bundle(
            {"users": self.users, "movies": self.movies, **results},
            self.settings._asdict(),
        )

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "Taste":
        """Load the factors from a stored bundle."""
        return cls(
            FactorizationSettings(**bundle.values),
            bundle.tables["users"],
            bundle.tables["movies"],
        )


class LazyResiduals(NamedTuple):
    """Deferred residuals for large datasets, computed on the grid's tiles and never materialized as rows."""

    model: RatingModel
    ratings: DataFrame


Residuals = DataFrame | LazyResiduals


def prepare_residuals(model: RatingModel, ratings: DataFrame) -> Residuals:
    """Return the additive model's residuals for iterative factorization: staged, or lazy for large datasets."""
    if model.n >= fitting.MIN_GRID_ROWS:
        return LazyResiduals(model, ratings)
    partial_residual = (col("rating") - model.score(MOVIE_TERMS)).alias("left")
    projected = model.with_movie_effects(ratings).select(
        "user_id", "movie_id", partial_residual
    )
    with_users = skew_aware_join(
        projected, model.term_table("user").drop("user_n"), "user_id", probe=ratings
    )
    return stage(
        with_users.selectExpr(
            "user_id", "movie_id", "left - coalesce(user_effect, 0) AS residual"
        )
    )


def factorize(
    residuals: Residuals, settings: FactorizationSettings = DEFAULT_FACTORIZATION
) -> Taste:
    """Learn latent factors for every user and movie in ``residuals``, which must be staged or lazy.

    The gain is the reduction in loss (squared error plus ridge penalties). It never decreases between sweeps.
    """
    with taste_learner(residuals) as fit:
        return fit(settings)


@contextmanager
def taste_learner(
    residuals: Residuals,
) -> Iterator[Callable[[FactorizationSettings], Taste]]:
    """Yield a function like :func:`factorize` that reuses one grid of ``residuals`` across different settings."""
    is_lazy = isinstance(residuals, LazyResiduals)
    with freeing_shuffles((residuals.ratings if is_lazy else residuals).sparkSession):
        rated, grid, sse = (
            _residual_grid_from_tiles(*residuals)
            if is_lazy
            else _residual_grid_from_rows(residuals)
        )
        with closing(grid):
            yield partial(_run_als, grid, rated, NEGLIGIBLE_GAIN * sse)


def _residual_grid_from_rows(residuals: DataFrame) -> tuple[DataFrame, Grid, float]:
    """Return the rated movies, the residual grid and the sum of squared residuals."""
    rated = stage(
        residuals.groupBy("movie_id").agg(expr("sum(residual * residual) AS squares"))
    )
    sse = rated.agg(F.sum("squares")).first()[0] or 0.0
    return (
        rated,
        Grid(residuals.select("user_id", "movie_id", "residual"), two_sided=True),
        sse,
    )


def _residual_grid_from_tiles(
    model: RatingModel, ratings: DataFrame
) -> tuple[DataFrame, Grid, float]:
    """Like :func:`_residual_grid_from_rows`, but compute the residuals by joining the effects to the rating tiles."""
    age_effects = dict(
        model.effects["year_diff"].select("year_diff", "effect").collect()
    )
    user_effects = (
        model.effects["user"]
        .filter("user_id IS NOT NULL")
        .selectExpr("user_id", "effect AS value")
    )
    with open_grid(fitting.build_grid_rows(ratings)) as grid:
        rated = stage(grid.movie_ids())
        with_effects = model.with_movie_effects(
            rated.withColumn("rating_year", expr("int(NULL)"))
        )
        movie_scores = with_effects.select(
            "movie_id", model.score(("movie", "genres")).alias("score"), "release_year"
        )
        joined = grid.with_movies(
            stage(movie_scores.fillna(-NO_YEAR, ["release_year"]))
        )
        return rated, *grid.revalued(
            joined, user_effects, partial(tiles.residuals, age_effects)
        )


def _run_als(
    grid: Grid, rated: DataFrame, negligible: float, settings: FactorizationSettings
) -> Taste:
    if settings.length < 1 or not settings.penalty > 0 or not settings.tolerance > 0:
        raise ValueError(f"Length, penalty and tolerance must be positive: {settings}.")
    init_sql = ", ".join(
        f"xxhash64(movie_id, {settings.seed}L, {i}) / pow(2, 64)"
        for i in range(settings.length)
    )
    movie_factors = rated.selectExpr("movie_id", f"array({init_sql}) AS factors")
    gain = -inf

    for _ in range(settings.max_sweeps):
        flat_factors = _flatten_factors(
            movie_factors.filter("movie_id IS NOT NULL"), "movie_id", settings
        )
        with_movies = grid.with_movies(flat_factors.selectExpr("1 AS is_known", "*"))
        user_fit = _solve_factors(with_movies, grid.fit_users, settings)
        movie_fit = _solve_factors(grid.with_users(user_fit), grid.fit_movies, settings)
        movie_factors = _extract_factors(movie_fit.table, "movie_id", settings)
        explained = movie_fit.table.selectExpr("sum(fitted[1])").first()[0] or 0.0
        prev_gain = gain
        gain = explained - settings.penalty * sum(
            [*user_fit.described, *movie_fit.described]
        )
        if gain - prev_gain <= max(settings.tolerance * gain, negligible):
            user_factors = _extract_factors(
                _solve_factors(with_movies, grid.list_users, settings),
                "user_id",
                settings,
            )
            return Taste(settings, stage(user_factors), stage(movie_factors))
    raise RuntimeError(
        f"The taste vectors were still improving after {settings.max_sweeps} sweeps."
    )


def _solve_factors[Fitted](
    joined: DataFrame,
    fit: Callable[[DataFrame, RidgeStep], Fitted],
    settings: FactorizationSettings,
) -> Fitted:
    """Run one ALS half-step: solve for one side with ``fit``, given tiles joined to the other side's fixed factors."""
    return fit(joined, RidgeStep(settings.length, settings.penalty, VECTOR_DECIMALS))


def _extract_factors(
    fitted: DataFrame, key: str, settings: FactorizationSettings
) -> DataFrame:
    factors_sql = f"slice(fitted, 3, {settings.length}) AS factors"
    return fitted.selectExpr(key, "bigint(fitted[0]) AS n", factors_sql).filter("n > 0")


def _join_factors(
    effects: DataFrame, vectors: DataFrame, key: str, alias: str
) -> DataFrame:
    return effects.join(
        vectors.filter(f"{key} IS NOT NULL").selectExpr(key, f"factors AS {alias}"),
        key,
        "full",
    )


def _flatten_factors(
    vectors: DataFrame, key: str, settings: FactorizationSettings
) -> DataFrame:
    return vectors.selectExpr(
        key, *[f"factors[{i}] AS x{i}" for i in range(settings.length)]
    )


def _solve_factors_from_rows(
    joined: DataFrame, key: str, settings: FactorizationSettings
) -> DataFrame:
    """Run a one-off ridge solve per ``key`` on residual rows joined to the other side's fixed factors."""
    rank, penalty = settings.length, settings.penalty
    factor_cols = [f"x{i}" for i in range(rank)]
    column_pairs = [
        *combinations_with_replacement(factor_cols, 2),
        *[(factor_col, "residual") for factor_col in factor_cols],
    ]
    sums = expr(
        f"array({', '.join(f'sum({left} * {right})' for left, right in column_pairs)})"
    )

    @arrow_udf("array<double>")
    def solve_ridge(normal_equations: pa.Array) -> pa.Array:
        matrix = kernels.to_matrix(normal_equations, len(column_pairs))
        return kernels.to_lists(
            kernels.solve_ridge(matrix, rank, penalty).round(VECTOR_DECIMALS)
        )

    normal_equations = (
        joined.filter("x0 IS NOT NULL")
        .groupBy(key)
        .agg(count("*").alias("n"), sums.alias("sums"))
    )
    return stage(
        normal_equations.select(key, "n", solve_ridge("sums").alias("factors"))
    )
