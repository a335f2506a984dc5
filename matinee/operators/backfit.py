"""Backfitting: repeat the single-pass fit, refitting each term on the residuals of the other terms.

The passes converge to the joint ridge regression on all four terms. Ratings are partitioned into a grid once.
Each pass fits the user effects on that grid and sums the residuals by movie and by movie age, then refits the
other three terms from those sums. Each movie row holds its movie effect, its genres effect and ``slots``, its
rating counts by age. The static columns of that row stay cached, so only the changing columns are shuffled.
"""

from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matinee.functions.literals import double_sql, double_array_sql
from matinee.operators.fitting import union_with_holdout_flag
from matinee.operators.grid import Grid
from matinee.operators.joins import (
    choose_partition_count,
    left_join,
    skew_aware_join,
    union_by_name,
)
from matinee.operators.model import (
    DEFAULT_PENALTIES,
    Penalties,
    RatingModel,
    regularized_effect_sql,
)
from matinee.operators.tiles import (
    NO_YEAR,
    UserEffectsStep,
    compute_regularized_effects,
)
from matinee.session import freeing_shuffles
from matinee.sources.scratch import stage
from matinee.sources.small import small_frame

N_PASSES = 10
TOLERANCE = 0.01
MAX_PASSES = 500

# Wrapping the join key in a struct lets a null movie_id match itself in a plain equi-join.
MOVIE_KEY = "struct(movie_id) AS movie"
FITTED_COLUMNS = ("movie_effect", "genres_effect", "movie_step", "genres_step")


class NotConvergedError(RuntimeError):
    """Raised when the effects do not converge within the maximum number of passes."""


def compute_error_history(
    train: DataFrame,
    test: DataFrame,
    movie_features: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
    n_passes: int = N_PASSES,
) -> DataFrame:
    """Return the unclamped train and test RMSE and the largest change in any effect for each pass."""
    if n_passes < 1:
        raise ValueError(f"At least one pass is needed, not {n_passes}.")
    spark = train.sparkSession
    with freeing_shuffles(spark), closing(
        _Backfitter(union_with_holdout_flag(train, test), movie_features, penalties)
    ) as fitter:
        history = []
        for pass_no in range(1, n_passes + 1):
            fitter.refit_movies()
            user_change = fitter.refit_users(with_change=True)
            fitter.refit_genres()
            max_change = max(user_change, fitter.refit_ages())
            history.append(
                (pass_no, *fitter.errors(), None if fitter.is_empty else max_change)
            )
    return small_frame(
        spark,
        history,
        "pass_no int, train_rmse double, test_rmse double, max_change double",
    )


def fit_until_converged(
    ratings: DataFrame,
    movie_features: DataFrame,
    penalties: Penalties = DEFAULT_PENALTIES,
    tolerance: float = TOLERANCE,
    max_passes: int = MAX_PASSES,
) -> RatingModel:
    """Backfit until refitting any single term would change none of its effects by more than ``tolerance``.

    Each movie has a single genres value, so the movie and genres terms are collinear and refitting
    them alternately takes dozens of passes. Solving for them jointly takes only a few.
    """
    spark = ratings.sparkSession
    max_change = float("inf")
    with freeing_shuffles(spark), closing(
        _Backfitter(union_with_holdout_flag(ratings), movie_features, penalties)
    ) as fitter:
        for _ in range(max_passes):
            fitter.refit_movies_with_genres()
            fitter.refit_users()
            # After this refit the age effects are exact, and their change bounds the error in the user effects.
            max_change = max(fitter.refit_ages(), fitter.gap())
            if max_change < tolerance:
                return fitter.model()
    raise NotConvergedError(
        f"After {max_passes} passes an effect is still off by {max_change:.3g}; {tolerance} is allowed."
    )


class _Backfitter:
    """Refits one model term at a time on a fixed dataset.

    ``total`` and ``total_held`` are a movie's training and holdout residual sums after all four terms. Arrays
    indexed by age have one column for each of those two splits, with the null age in the last row.
    """

    def __init__(self, df: DataFrame, movie_features: DataFrame, penalties: Penalties):
        self._penalties = Penalties(*penalties)._asdict()
        agg_exprs = {
            "n": "count_if(NOT held)",
            "n_held": "count_if(held)",
            "total": "sum(if(held, 0, rating))",
        }
        by_year = df.groupBy("movie_id", "rating_year").agg(
            *[expr(sql).alias(name) for name, sql in agg_exprs.items()]
        )
        by_movie = by_year.groupBy("movie_id").agg(
            *[F.sum(name).alias(name) for name in agg_exprs],
            expr("collect_list((rating_year, n, n_held)) AS slots"),
        )
        movies = stage(left_join(by_movie, movie_features, "movie_id"))

        exploded = movies.selectExpr("*", "posexplode(slots) AS (place, slot)")
        by_age = exploded.groupBy(expr("slot.rating_year - release_year")).agg(
            F.sum("slot.n"), F.sum("slot.n_held"), expr("sum(if(place = 0, total, 0))")
        )
        stats_by_age = {age: stats for age, *stats in by_age.collect()}
        self._ages = [*sorted(stats_by_age.keys() - {None}), None]
        stats = np.array(
            [stats_by_age.get(age, (0, 0, 0)) for age in self._ages], float
        )
        self._counts = stats[:, :2]
        self.is_empty = not stats_by_age
        self._n = int(self._counts[:, 0].sum())
        self._mean = float(stats[:, 2].sum() / self._n) if self._n else None

        self._age_effects = np.zeros(len(self._ages))
        self._step = None
        self._by_age = np.zeros_like(self._counts)
        self._squares = np.zeros(2)
        ages_sql = f"array({', '.join(map(str, [*self._ages[:-1], NO_YEAR]))})"
        age = f"int(array_position({ages_sql}, coalesce(slot.rating_year - release_year, {NO_YEAR}))) - 1"
        indexed_slots_sql = f"transform(slots, slot -> struct({age} AS age, slot.n AS n, slot.n_held AS n_held))"
        self._movies = movies.withColumn("slots", expr(indexed_slots_sql)).selectExpr(
            "*", MOVIE_KEY
        )
        self._n_partitions = choose_partition_count(movies)
        self._cached = []
        self._fixed = (
            self._movies.drop("total")
            .repartition(self._n_partitions, "movie")
            .sortWithinPartitions("movie")
        )
        self._change(
            total=f"total - n * {double_sql(self._mean or 0.0)}",
            **dict.fromkeys(["total_held", *FITTED_COLUMNS, "sent"], "0D"),
        )
        filled_df = df.fillna(NO_YEAR, ["rating_year"])
        self._grid = Grid(
            filled_df.select("user_id", "movie_id", "rating", "rating_year", "held")
        )

    def close(self) -> None:
        """Close the grid and unpersist the cached movie tables."""
        self._grid.close()
        for df in self._cached:
            df.unpersist()

    def _renew_totals(self, totals: DataFrame) -> None:
        """Update the per-movie residual sums. Both cached tables are co-partitioned, so they join without a shuffle."""
        combined = union_by_name(
            [stage(self._movies.select("movie", *FITTED_COLUMNS)), totals]
        )
        agg_exprs = [F.max(name).alias(name) for name in combined.columns[1:]]
        updated = (
            combined.repartition(self._n_partitions, "movie")
            .groupBy("movie")
            .agg(*agg_exprs)
        )
        updated = updated.sortWithinPartitions("movie")
        if self._cached:
            self._cached.pop().unpersist()
        for df in [updated] if self._cached else [self._fixed, updated]:
            self._cached.append(df.persist())
            # The planner only sees a cache's partitioning once it is materialized.
            df.count()
        self._movies = self._fixed.join(updated.hint("merge"), "movie")

    def _shrunk(self, total: str, n: str, term: str) -> str:
        return regularized_effect_sql(total, n, self._penalties[term])

    def _change(self, **column_exprs: str) -> None:
        self._movies = self._movies.withColumns(
            {name: expr(sql) for name, sql in column_exprs.items()}
        )

    def _add_by_genres(self, name: str, agg_sql: str) -> None:
        by_genres = stage(self._movies.groupBy("genres").agg(expr(agg_sql).alias(name)))
        self._movies = skew_aware_join(
            self._movies.drop(name), by_genres, "genres", null_safe=True
        )

    def _refit_sql(self, term: str) -> str:
        """Build the SQL for the refitted movie or genres effect, holding all other terms fixed."""
        total, n = f"total + n * {term}_effect", "n"
        return (
            self._shrunk(total, n, term)
            if term == "movie"
            else self._shrunk(f"sum({total})", f"sum({n})", term)
        )

    def refit_movies(self) -> None:
        """Refit the movie effects. The residual sums are stale until :meth:`refit_users` runs."""
        effect_sql = self._refit_sql("movie")
        self._change(movie_step=f"{effect_sql} - movie_effect", movie_effect=effect_sql)

    def refit_movies_with_genres(self) -> None:
        """Like :meth:`refit_movies`, but solve for the movie and genres effects jointly.

        A movie's effect absorbs all but the fraction ``shrinkage`` of its residual. The genres term can
        only explain that remainder, so each movie is weighted by its shrinkage in the genres fit.
        """
        self._change(total="total + n * (movie_effect + genres_effect)")
        shrinkage = f"(1 - {self._shrunk('n', 'n', 'movie')})"
        self._add_by_genres(
            "genres_effect",
            self._shrunk(
                f"sum({shrinkage} * total)", f"sum({shrinkage} * n)", "genres"
            ),
        )
        self._change(
            movie_effect=self._shrunk("total - n * genres_effect", "n", "movie")
        )

    def refit_users(self, with_change: bool = False) -> float | None:
        """Refit the user effects and recompute the residual sums. If ``with_change``, return the largest change."""
        prev_age_effects = (
            self._step.age_effects if with_change and self._step else None
        )
        step = UserEffectsStep(
            self._mean or 0.0,
            self._penalties["user"],
            self._ages[:-1],
            self._age_effects,
            prev_age_effects,
        )
        offsets = self._movies.selectExpr(
            "movie_id",
            f"coalesce(release_year, -{NO_YEAR}) AS release_year",
            "movie_effect + genres_effect AS offset",
            *([] if prev_age_effects is None else ["sent"]),
        )
        self._step, self._paired = step, self._grid.with_movies(offsets)
        user_fit = self._grid.fit_users(self._paired, step)
        movie_fit = self._grid.fit_movies(self._grid.with_users(user_fit), step)

        self._renew_totals(
            movie_fit.table.selectExpr(
                MOVIE_KEY, "fitted[0] AS total", "fitted[1] AS total_held"
            )
        )
        self._change(sent="movie_effect + genres_effect")
        if not self.is_empty:
            self._squares, self._by_age = movie_fit.totals[:2], movie_fit.totals[
                2:
            ].reshape(-1, 2)
        return (
            float(max([*user_fit.described, *movie_fit.described], default=0.0))
            if with_change
            else None
        )

    def refit_genres(self) -> None:
        """Refit the genres effects. The residual sums are stale until :meth:`refit_ages` runs."""
        self._add_by_genres("refit", self._refit_sql("genres"))
        self._change(genres_step="refit - genres_effect", genres_effect="refit")
        self._movies = self._movies.drop("refit")

    def refit_ages(self) -> float:
        """Refit the age effects, completing a pass.

        Returns the largest change in any age effect, or in any separately refitted movie or genres effect.
        """
        agg_exprs = ["max(greatest(abs(movie_step), abs(genres_step)))"]
        agg_exprs += [f"sum(slot.n{suffix} * genres_step)" for suffix in ("", "_held")]
        agg_exprs += [
            f"sum(if(place = 0, genres_step * (n{suffix} * genres_step - 2 * total{suffix}), 0))"
            for suffix in ("", "_held")
        ]
        exploded = self._movies.selectExpr("*", "posexplode(slots) AS (place, slot)")
        stats = np.zeros((len(self._ages), len(agg_exprs)))
        for age_index, *values in (
            exploded.groupBy("slot.age").agg(*map(expr, agg_exprs)).collect()
        ):
            stats[age_index] = values
        residual_sums = self._by_age - stats[:, 1:3]
        n = self._counts[:, 0]

        effects = compute_regularized_effects(
            residual_sums[:, 0] + n * self._age_effects, n, self._penalties["year_diff"]
        )
        deltas, self._age_effects = effects - self._age_effects, effects
        self._squares = (
            self._squares
            + stats[:, 3:].sum(axis=0)
            + deltas**2 @ self._counts
            - 2 * deltas @ residual_sums
        )
        age_delta_sql = f"aggregate(slots, 0D, (so_far, slot) -> so_far + slot.n * {double_array_sql(deltas)}[slot.age])"
        self._change(
            total=f"total - n * genres_step - {age_delta_sql}", genres_step="0D"
        )
        return float(max(stats[:, 0].max(), np.abs(deltas).max()))

    def errors(self) -> list[float | None]:
        """Return the training and holdout RMSE. Only valid at the end of a pass."""
        splits = zip(self._squares, self._counts.sum(axis=0))
        return [
            float(np.sqrt(abs(sse) / n)) if n and self._n else None for sse, n in splits
        ]

    def gap(self) -> float:
        """Return the largest change that refitting movies or genres would cause. Only valid at the end of a pass."""
        genres_change_sql = f"abs({self._refit_sql('genres')} - max(genres_effect))"
        movie_change_sql = f"max(abs({self._refit_sql('movie')} - movie_effect))"
        changes = self._movies.groupBy("genres").agg(
            expr(f"greatest({genres_change_sql}, {movie_change_sql}) AS gap")
        )
        return changes.agg(F.max("gap")).first()[0] or 0.0

    def model(self) -> RatingModel:
        """Return the current effects as a model that can be used for scoring and saved without the grid."""
        users = self._grid.list_users(self._paired, self._step)
        movies = self._movies.filter("n > 0")
        age_rows = zip(
            self._ages,
            self._counts[:, 0].astype(int).tolist(),
            self._age_effects.tolist(),
        )
        effects = {
            "movie": stage(
                movies.selectExpr(
                    "movie_id", "genres", "release_year", "n", "movie_effect AS effect"
                )
            ),
            "user": stage(
                users.selectExpr(
                    "user_id", "bigint(fitted[0]) AS n", "fitted[1] AS effect"
                ).filter("n > 0")
            ),
            "genres": movies.groupBy("genres").agg(
                F.sum("n").alias("n"), F.max("genres_effect").alias("effect")
            ),
            "year_diff": small_frame(
                movies.sparkSession, age_rows, "year_diff int, n long, effect double"
            ).filter("n > 0"),
        }
        return RatingModel(self._mean, self._n, self._penalties, effects)
