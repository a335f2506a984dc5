"""Fit the additive model, or several variants of it in shared passes.

A fit scans the ratings three times and joins them twice, by movie and by user. The genres and age
terms are fitted from per-movie, per-year aggregates, so titles and genres are never joined to individual ratings.
On large inputs each join and aggregation would shuffle the ratings, so they are partitioned into a grid once instead.

Variants that differ in their penalties or training rows share those passes. For each key and
variant ``i``, a *totals* table holds the training row count ``n_i`` and the residual sum ``total_i``.
Cross-validation, backtests and model comparisons therefore never duplicate the ratings.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    when,
)

from matinee.functions.literals import double_sql, double_array_sql
from matinee.functions.metrics import rmse
from matinee.functions.stars import MAX_RATING, MIN_RATING, clamp
from matinee.operators.facts import with_movie_age
from matinee.operators.grid import open_grid, keeping_grid
from matinee.operators.joins import left_join, skew_aware_join, union_by_name
from matinee.operators.model import (
    DEFAULT_PENALTIES,
    TERMS,
    TERM_KEYS,
    Penalties,
    RatingModel,
    broadcast_join_by_age,
)
from matinee.operators.tiles import (
    ERRORS_SCHEMA,
    NO_YEAR,
    VariantTotalsStep,
    total_errors,
)
from matinee.sources.scratch import stage

MODEL_INPUT = ["user_id", "movie_id", "rating", "rating_year"]
# At two aggregates per variant, this stays below Spark's 100-column limit for whole-stage code generation.
MAX_VARIANTS = 45
# A grid only pays off from this many training rows. Above the variant limit, its messages are too large for a task.
MIN_GRID_ROWS = 5_000_000
MAX_GRID_VARIANTS = 6

PenaltySelector = Callable[[str, DataFrame, float | None], float]
"""Selects a penalty given the term, the variant's residual totals before that term, and the variant's mean."""


class ModelVariant(NamedTuple):
    """The penalties and row filters for one fit of the model.

    ``learns_from`` is a SQL predicate that selects the training rows. If ``measured_on`` selects held-out
    rows, the totals passed to a penalty selector include ``n_held`` and ``total_held`` as well as ``n`` and ``total``.
    """

    penalties: Penalties | PenaltySelector = DEFAULT_PENALTIES
    learns_from: str = "true"
    measured_on: str | None = None


def fit(
    ratings: DataFrame,
    movie_features: DataFrame | None,
    penalties: Penalties = DEFAULT_PENALTIES,
    last_term: str = TERMS[-1],
) -> RatingModel:
    """Fit the terms up to and including ``last_term``. Only the genres and age terms need ``movie_features``."""
    return MultiVariantFit(
        ratings, movie_features, [ModelVariant(penalties)], last_term
    ).model(0)


def build_grid_rows(
    ratings: DataFrame, variants: Sequence[ModelVariant] = (ModelVariant(),)
) -> DataFrame:
    """Select the grid's input columns: user, movie, rating, year and a bitmask of the variants' row subsets."""
    year = f"coalesce(rating_year, {NO_YEAR}) AS year"
    mask = f"{_TotalsColumns(variants).mask_sql} AS mask"
    return ratings.selectExpr("user_id", "movie_id", "rating", year, mask)


def shared_grid_scope(
    ratings: DataFrame, variants: Sequence[ModelVariant] = (ModelVariant(),)
) -> AbstractContextManager[None]:
    """Return a context in which all fits of these ratings and their downstream steps share one lazily built grid."""
    return keeping_grid(build_grid_rows(ratings, variants))


def union_with_holdout_flag(
    ratings: DataFrame, held_out: DataFrame | None = None
) -> DataFrame:
    """Union the model input columns of both DataFrames, flagging held-out rows in ``held``."""
    splits = (
        [(ratings, False)] if held_out is None else [(ratings, False), (held_out, True)]
    )
    return union_by_name(
        df.select(*MODEL_INPUT, lit(is_held_out).alias("held"))
        for df, is_held_out in splits
    )


class MultiVariantFit:
    """Several model variants, fitted together on construction."""

    def __init__(
        self,
        ratings: DataFrame,
        movie_features: DataFrame | None,
        variants: Sequence[ModelVariant],
        last_term: str = TERMS[-1],
    ):
        self._ratings = ratings
        self._variants = variants
        self._sums = _TotalsColumns(variants)
        self._trait_columns = (
            [] if movie_features is None else ["genres", "release_year"]
        )

        movie_totals = self._sums.of_rows(
            ratings, ["rating"] * len(variants), "movie_id"
        )
        movie_totals = stage(
            movie_totals
            if movie_features is None
            else left_join(movie_totals, movie_features, "movie_id")
        )
        grand_totals = self._sums.rolled_up(movie_totals).first()
        self.sizes = [grand_totals[f"n_{i}"] or 0 for i in range(len(variants))]
        self.means = [
            grand_totals[f"total_{i}"] / n if n else None
            for i, n in enumerate(self.sizes)
        ]
        self._on_grid = (
            max(self.sizes) >= MIN_GRID_ROWS and len(variants) <= MAX_GRID_VARIANTS
        )

        self._totals: dict[str, DataFrame] = {}
        self._penalties: dict[str, list[float]] = {}
        with ExitStack() as cleanup:
            for term, totals in self._totals_in_turn(movie_totals, cleanup):
                self._totals[term] = totals
                self._penalties[term] = [
                    self._choose_penalty(term, i) for i in range(len(variants))
                ]
                if term == last_term:
                    break

    def model(self, i: int) -> RatingModel:
        """Return the fitted model for variant ``i``."""
        effects = {
            term: totals.filter(f"n_{i} > 0").selectExpr(
                *self._describing(term),
                f"n_{i} AS n",
                f"{self._effect_sql(term, i)} AS effect",
            )
            for term, totals in self._totals.items()
        }
        penalties = {
            term: variant_penalties[i]
            for term, variant_penalties in self._penalties.items()
        }
        return RatingModel(self.means[i], self.sizes[i], penalties, effects)

    def score_by(self, df: DataFrame, variant: Column) -> DataFrame:
        """Score rows of this fit's input ratings, each with the variant whose index is given by ``variant``.

        Adds that variant's ``n_train`` and ``mean``, its unclamped ``score``, and the flags ``has_movie`` and
        ``has_user``. The score is accumulated term by term, so each join carries one running sum per row.
        """
        sizes = lit(self.sizes).cast("array<long>")
        means = expr(double_array_sql(self.means))
        scored, score = df, means[variant]
        for term in ("movie", "genres", "year_diff", "user"):
            effects_sql = f"array({', '.join(self._effect_columns(term))}) AS effects"
            table = stage(
                self._effects(term).selectExpr(*self._describing(term), effects_sql)
            )
            scored = _join_term(
                scored, term, table, probe=df if term == "user" else None
            )
            effect = get("effects", variant)
            new_columns = {
                f"has_{term}": effect.isNotNull(),
                "score": score + coalesce(effect, lit(0.0)),
            }
            scored = scored.withColumns(new_columns).drop("effects")
            score = col("score")
        return scored.withColumns({"n_train": sizes[variant], "mean": means[variant]})

    def left_out_errors(self, variant: Column) -> DataFrame:
        """Compute out-of-fold errors, where ``variant`` is the index of the only variant not trained on each rating.

        Returns, per ``variant``, the row count ``n``, the count ``n_covered`` of rows whose movie and user
        were seen in training, and the ``rmse`` of the clamped scores of those covered rows.
        """
        if self._on_grid:
            return self._errors_on_grid()
        is_covered = col("has_movie") & col("has_user")
        grouped = self.score_by(self._ratings, variant).groupBy(
            variant.alias("variant")
        )
        rmse_col = rmse(when(is_covered, clamp(col("score")))).alias("rmse")
        return grouped.agg(
            count("*").alias("n"), count_if(is_covered).alias("n_covered"), rmse_col
        )

    def _errors_on_grid(self) -> DataFrame:
        effect_columns = self._effect_columns("movie")
        age_rows = self._effects("year_diff").collect()
        age_effects = [
            {row.year_diff: row[name] or 0.0 for row in age_rows}
            for name in self._effect_columns("year_diff")
        ]
        terms = zip(
            map(double_sql, self.means), effect_columns, self._effect_columns("genres")
        )
        movies = _join_term(
            self._effects("movie"), "genres", self._effects("genres")
        ).selectExpr(
            "movie_id",
            *[f"coalesce({name}, 0) AS {name}" for name in effect_columns],
            *[
                f"{mean} + {movie} + coalesce({genres}, 0) AS score_{i}"
                for i, (mean, movie, genres) in enumerate(terms)
            ],
            f"coalesce(release_year, -{NO_YEAR}) AS release_year",
        )
        step = VariantTotalsStep(
            [mean or 0.0 for mean in self.means], self._sums.variants
        )
        scoring_args = self._penalties["user"], age_effects, (MIN_RATING, MAX_RATING)
        with open_grid(build_grid_rows(self._ratings, self._variants)) as grid:
            block_errors = grid.map_users(
                grid.with_movies(movies),
                ERRORS_SCHEMA,
                total_errors,
                step,
                *scoring_args,
            )
            rmse_col = expr("sqrt(try_divide(sum(squares), sum(n_covered))) AS rmse")
            return stage(
                block_errors.groupBy("variant").agg(
                    *[F.sum(name).alias(name) for name in ("n", "n_covered")], rmse_col
                )
            )

    def _totals_in_turn(
        self, movie_totals: DataFrame, cleanup: ExitStack
    ) -> Iterator[tuple[str, DataFrame]]:
        """Yield each term with its residual totals. The caller must set a term's penalties before advancing."""
        totals_columns = self._sums
        yield "movie", totals_columns.less(
            movie_totals, [double_sql(mean) for mean in self.means]
        )
        passes = (
            self._passes_on_grid(cleanup) if self._on_grid else self._passes_by_joins()
        )
        yield "user", stage(next(passes))
        genre_age_totals = stage(next(passes))
        yield "genres", stage(totals_columns.rolled_up(genre_age_totals, "genres"))
        yield "year_diff", stage(
            totals_columns.rolled_up(
                self._less(genre_age_totals, "genres"), "year_diff"
            )
        )

    def _less(self, totals: DataFrame, term: str) -> DataFrame:
        joined = left_join(totals, self._effects(term), TERM_KEYS[term], null_safe=True)
        return self._sums.less(joined, self._effect_columns(term))

    def _passes_by_joins(self) -> Iterator[DataFrame]:
        """Yield residual totals by user after the movie term, then by genres and age after the user term."""

        def aggregate_residuals(term: str, *keys: str) -> DataFrame:
            means_and_effects = zip(
                map(double_sql, self.means), self._effect_columns(term)
            )
            residuals = [
                f"rating - {mean} - coalesce({effect}, 0)"
                for mean, effect in means_and_effects
            ]
            return self._sums.of_rows(
                _join_term(self._ratings, term, self._effects(term)), residuals, *keys
            )

        yield aggregate_residuals("movie", "user_id")
        movie_year_totals = with_movie_age(
            self._less(aggregate_residuals("user", "movie_id", "rating_year"), "movie")
        )
        yield self._sums.rolled_up(movie_year_totals, "genres", "year_diff")

    def _passes_on_grid(self, cleanup: ExitStack) -> Iterator[DataFrame]:
        """Yield the same totals as :meth:`_passes_by_joins`, computed on the grid."""
        totals_columns = self._sums
        grid = cleanup.enter_context(
            open_grid(build_grid_rows(self._ratings, self._variants))
        )
        step = VariantTotalsStep(
            [mean or 0.0 for mean in self.means], totals_columns.variants
        )
        effect_columns = self._effect_columns("movie")
        movies = self._effects("movie").withColumns(
            {name: coalesce(name, lit(0.0)) for name in effect_columns}
        )
        users = grid.list_users(
            grid.with_movies(movies.select("movie_id", *effect_columns)), step
        )
        yield users.selectExpr("user_id", *totals_columns.from_array("fitted"))

        genre_ids = stage(
            movies.select("genres")
            .distinct()
            .withColumn("genre", monotonically_increasing_id())
        )
        encoded_movies = skew_aware_join(
            movies, genre_ids, "genres", null_safe=True
        ).fillna(-NO_YEAR, ["release_year"])
        joined_tiles = grid.with_movies(
            encoded_movies.select("movie_id", *effect_columns, "genre", "release_year")
        )
        block_totals = grid.total_cells(joined_tiles, step, self._penalties["user"])
        block_totals = block_totals.selectExpr(
            "genre",
            f"int(nullif(age, {NO_YEAR})) AS year_diff",
            *totals_columns.from_array("sums"),
        )
        yield left_join(
            totals_columns.rolled_up(block_totals, "genre", "year_diff"),
            genre_ids,
            "genre",
        ).drop("genre")

    def _choose_penalty(self, term: str, i: int) -> float:
        penalty_spec = self._variants[i].penalties
        if callable(penalty_spec):
            penalty = penalty_spec(
                term, self._sums.of_variant(self._totals[term], i), self.means[i]
            )
        else:
            penalty = penalty_spec[TERMS.index(term)]
        if not penalty >= 0:
            raise ValueError(
                f"The {term} penalty must not be negative, but is {penalty}."
            )
        return float(penalty)

    def _describing(self, term: str) -> list[str]:
        return [TERM_KEYS[term], *(self._trait_columns if term == "movie" else [])]

    def _effect_sql(self, term: str, i: int) -> str:
        return f"if(n_{i} > 0, total_{i} / (n_{i} + {double_sql(self._penalties[term][i])}), NULL)"

    def _effect_columns(self, term: str) -> list[str]:
        return [f"{term}_effect_{i}" for i in range(len(self._variants))]

    def _effects(self, term: str) -> DataFrame:
        effect_exprs = [
            f"{self._effect_sql(term, i)} AS {name}"
            for i, name in enumerate(self._effect_columns(term))
        ]
        return self._totals[term].selectExpr(*self._describing(term), *effect_exprs)


def _join_term(
    df: DataFrame, term: str, table: DataFrame, probe: DataFrame | None = None
) -> DataFrame:
    if term == "year_diff":
        return broadcast_join_by_age(with_movie_age(df), table)
    return skew_aware_join(
        df, table, TERM_KEYS[term], null_safe=term != "user", probe=probe
    )


class _TotalsColumns:
    """The columns of a totals table: a count and a sum for each variant's training and held-out subsets."""

    def __init__(self, variants: Sequence[ModelVariant]):
        self._sets = [
            (i, f"n{suffix}_{i}", f"total{suffix}_{i}", condition)
            for i, variant in enumerate(variants)
            for suffix, condition in (
                ("", variant.learns_from),
                ("_held", variant.measured_on),
            )
            if condition
        ]
        self.variants = [i for i, *_ in self._sets]

    @property
    def mask_sql(self) -> str:
        """SQL for a bitmask with one bit set for each subset that contains the row."""
        return " + ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, (*_, condition) in enumerate(self._sets)
        )

    def from_array(self, array_col: str) -> list[str]:
        """Return SQL expressions that unpack an array of per-subset counts and sums into columns."""
        columns = []
        for index, (_, n, total, _) in enumerate(self._sets):
            columns += [
                f"bigint({array_col}[{2 * index}]) AS {n}",
                f"{array_col}[{2 * index + 1}] AS {total}",
            ]
        return columns

    def of_rows(self, df: DataFrame, values: Sequence[str], *keys: str) -> DataFrame:
        """Group by ``keys``, counting each subset's rows and summing its variant's value expression."""
        agg_exprs = []
        for i, n, total, condition in self._sets:
            agg_exprs += [
                f"count_if({condition}) AS {n}",
                f"sum(if({condition}, {values[i]}, 0)) AS {total}",
            ]
        return df.groupBy(*keys).agg(*map(expr, agg_exprs))

    def rolled_up(self, totals: DataFrame, *keys: str) -> DataFrame:
        """Roll totals up to coarser grouping keys."""
        agg_exprs = [
            f"sum({name}) AS {name}"
            for _, n, total, _ in self._sets
            for name in (n, total)
        ]
        return totals.groupBy(*keys).agg(*map(expr, agg_exprs))

    def less(self, totals: DataFrame, effects: Sequence[str]) -> DataFrame:
        """Subtract each variant's effect from its totals, once per aggregated row."""
        return totals.withColumns(
            {
                total: expr(f"{total} - {n} * coalesce({effects[i]}, 0)")
                for i, n, total, _ in self._sets
            }
        )

    def of_variant(self, totals: DataFrame, variant: int) -> DataFrame:
        """Select one variant's totals without the index suffix, keeping only keys that have training rows."""
        variant_columns = [
            name for i, n, total, _ in self._sets if i == variant for name in (n, total)
        ]
        return totals.selectExpr(
            *[f"{name} AS {name.rpartition('_')[0]}" for name in variant_columns]
        ).filter("n > 0")
