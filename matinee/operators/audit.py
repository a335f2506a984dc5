"""Data quality checks that validate stored ratings against the model's assumptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)

from matinee.functions.dates import utc_year
from matinee.functions.stars import is_finite, is_on_scale
from matinee.operators.joins import skew_aware_join, union_by_name
from matinee.sources.scratch import stage

USER_MOVIE_KEY = ("user_id", "movie_id")
FULL_ROW_KEY = (*USER_MOVIE_KEY, "rating", "rated_at")


def audit(ratings: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Return one row per ``problem`` with the affected ``n_rows``, their ``share`` and their ``first_rating_id``."""
    listed_movies = movie_features.select(
        "movie_id", "release_year", lit(True).alias("listed")
    )
    has_finite_rating = is_finite("rating")
    value_checks = {
        "missing_rating": ~has_finite_rating,
        "off_scale": has_finite_rating & ~is_on_scale(col("rating")),
        "missing_time": isnull("rated_at"),
        "unlisted_movie": isnull("listed"),
        "no_release_year": col("listed") & isnull("release_year"),
        "before_release": utc_year("rated_at") < col("release_year"),
    }
    is_duplicate = col("rating_id") > col("first_id")
    # Duplicate rows share a user-movie pair, so only the duplicate pairs need to be searched.
    duplicate_pairs = stage(_find_duplicate_rows(ratings, USER_MOVIE_KEY))
    duplicate_rows = _find_duplicate_rows(
        duplicate_pairs.drop("first_id"), FULL_ROW_KEY
    )
    problem_counts = union_by_name(
        [
            _count_problems(
                skew_aware_join(ratings, listed_movies, "movie_id"), value_checks
            ),
            _count_problems(duplicate_pairs, {"repeated_pair": is_duplicate}),
            _count_problems(duplicate_rows, {"repeated_row": is_duplicate}),
        ]
    )
    share = try_divide("n_rows", lit(ratings.count()))
    return problem_counts.select(
        "problem", "n_rows", share.alias("share"), "first_rating_id"
    )


def _find_duplicate_rows(ratings: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return all rows with duplicate ``keys``, adding the lowest rating ID of each group as ``first_id``."""
    key_counts = ratings.groupBy(*keys).agg(
        F.min("rating_id").alias("first_id"), count("*").alias("n")
    )
    duplicate_keys = stage(key_counts.filter("n > 1").drop("n"))
    return skew_aware_join(ratings, duplicate_keys, *keys, null_safe=True).filter(
        "first_id IS NOT NULL"
    )


def _count_problems(df: DataFrame, checks: dict) -> DataFrame:
    agg_exprs = [
        struct(
            lit(name).alias("problem"),
            count_if(condition).alias("n_rows"),
            F.min(when(condition, col("rating_id"))).alias("first_rating_id"),
        )
        for name, condition in checks.items()
    ]
    return df.agg(array(*agg_exprs).alias("findings")).select(inline("findings"))
