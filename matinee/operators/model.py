"""The additive rating model.

    prediction = mean + movie effect + user effect + genres effect + age effect

The terms are fitted in that order, once each. A key's effect is the sum of its residuals after the
mean and the earlier terms, divided by its rating count plus the term's penalty, which shrinks
effects with few ratings towards zero. Null is treated as a regular key.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from matinee.functions.literals import double, double_sql
from matinee.functions.stars import clamp
from matinee.operators.facts import with_movie_age
from matinee.operators.joins import left_join, skew_aware_join, union_by_name
from matinee.sources.store import Bundle

# The key column of each term, in fitting order.
TERM_KEYS = {
    "movie": "movie_id",
    "user": "user_id",
    "genres": "genres",
    "year_diff": "year_diff",
}
TERMS = tuple(TERM_KEYS)
# The terms that depend on the movie and the rating year, but not on the user.
MOVIE_TERMS = ("movie", "genres", "year_diff")


class Penalties(NamedTuple):
    """The regularization penalty of each term. The defaults are those of the production model."""

    movie: float = 2.0
    user: float = 5.25
    genres: float = 4.0
    year_diff: float = 340.0

    @classmethod
    def where_chosen(cls, overrides: Mapping[str, float | None]) -> "Penalties":
        """Build penalties from ``overrides``, using the default for any term that is missing or ``None``."""
        return cls(
            **{
                term: penalty
                for term, penalty in overrides.items()
                if penalty is not None
            }
        )


DEFAULT_PENALTIES = Penalties()
NO_PENALTIES = Penalties(0.0, 0.0, 0.0, 0.0)


@dataclass(frozen=True)
class RatingModel:
    """A fitted model.

    ``effects`` has one table of key, ``n`` and ``effect`` per term. The movie table also holds the
    ``genres`` and ``release_year`` that its movies were fitted with.
    """

    mean: float | None
    n: int
    penalties: Mapping[str, float]
    effects: Mapping[str, DataFrame]

    def term_table(self, term: str, *extra_columns: str) -> DataFrame:
        """Return a term's table ready for joining, with columns ``<term>_n`` and ``<term>_effect``."""
        return self.effects[term].selectExpr(
            TERM_KEYS[term],
            f"n AS {term}_n",
            f"effect AS {term}_effect",
            *extra_columns,
        )

    def with_movie_effects(
        self, df: DataFrame, movie_features: DataFrame | None = None
    ) -> DataFrame:
        """Add the movie, genres and age terms to rows with a ``movie_id`` and a ``rating_year``.

        The count and effect are null for keys unseen in training. Pass ``movie_features`` to look up
        the genres and age of unseen movies as well.
        """
        if movie_features is None:
            joined = skew_aware_join(
                df,
                self.term_table("movie", "genres", "release_year"),
                "movie_id",
                null_safe=True,
            )
        else:
            with_features = skew_aware_join(df, movie_features, "movie_id")
            joined = skew_aware_join(
                with_features,
                self.term_table("movie"),
                "movie_id",
                probe=df,
                null_safe=True,
            )
        return self.with_trait_effects(joined)

    def with_trait_effects(self, df: DataFrame) -> DataFrame:
        """Add the genres and age terms to rows with ``genres``, a ``release_year`` and a ``rating_year``."""
        joined = skew_aware_join(
            df, self.term_table("genres"), "genres", null_safe=True
        )
        return broadcast_join_by_age(
            with_movie_age(joined), self.term_table("year_diff")
        )

    def with_effects(
        self, df: DataFrame, movie_features: DataFrame | None = None
    ) -> DataFrame:
        """Apply :meth:`with_movie_effects`, then join the user term on ``user_id``."""
        joined = self.with_movie_effects(df, movie_features)
        return skew_aware_join(joined, self.term_table("user"), "user_id", probe=df)

    def score(self, terms: tuple[str, ...] = TERMS, strict: bool = False) -> Column:
        """Return the mean plus the effects of ``terms``. The effect columns must already be joined.

        An unseen key contributes zero or, if ``strict``, makes the score null.
        """
        effects = [
            f"{term}_effect" if strict else f"coalesce({term}_effect, 0)"
            for term in terms
        ]
        return expr(" + ".join([double_sql(self.mean), *effects]))

    def predict(
        self, df: DataFrame, movie_features: DataFrame | None = None
    ) -> DataFrame:
        """Add the effects and ``pred``, the full score clamped to the rating scale."""
        return self.with_effects(df, movie_features).withColumn(
            "pred", clamp(self.score())
        )

    def levels(self) -> DataFrame:
        """Union all effects into one table of ``term``, ``level`` (the key as a string), ``n`` and ``effect``."""
        return union_by_name(
            table.selectExpr(
                f"'{term}' AS term",
                f"string({TERM_KEYS[term]}) AS level",
                "n",
                "effect",
            )
            for term, table in self.effects.items()
        )

    def describe(self) -> DataFrame:
        """Return :meth:`levels` plus a row for the global mean, with term ``mean`` and level ``all``."""
        levels = self.levels()
        mean = levels.sparkSession.range(1).select(
            lit("mean"), lit("all"), lit(self.n).cast("long"), double(self.mean)
        )
        return levels.union(mean)

    def to_bundle(self) -> Bundle:
        """Convert the model to a bundle for storage."""
        values = {"mean": self.mean, "n": self.n, "penalties": dict(self.penalties)}
        return Bundle(self.effects, values)

    @classmethod
    def from_bundle(cls, bundle: Bundle) -> "RatingModel":
        """Restore a model from a stored bundle, ready for scoring."""
        return cls(effects=bundle.tables, **bundle.values)


def regularized_effect_sql(residual_sum: str, n: str, penalty: float) -> str:
    """Build the SQL for a key's regularized effect from its residual sum and row count ``n``; 0 if it has no rows."""
    return f"coalesce(try_divide({residual_sum}, {n} + {double_sql(penalty)}), 0)"


def broadcast_join_by_age(df: DataFrame, by_age: DataFrame) -> DataFrame:
    """Left join a lookup table with one row per ``year_diff``.

    It is always small enough to broadcast: timestamps span fewer than 600,000 years, regardless of data size.
    """
    return left_join(df, broadcast(by_age), "year_diff", null_safe=True)
