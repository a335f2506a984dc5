"""Filter ratings and enrich them with movie metadata.

Most operators take a narrow ``ratings`` table and a separate table with one row of features per movie,
and join them only after aggregating. This avoids shuffling titles and genre strings with the ratings.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from matinee.functions.dates import utc_year
from matinee.functions.stars import is_finite
from matinee.functions.text import release_year
from matinee.operators.joins import skew_aware_join

RATING_COLUMNS = ["rating_id", "user_id", "movie_id", "rating", "rated_at"]
FACT_COLUMNS = [
    *RATING_COLUMNS,
    "title",
    "genres",
    "release_year",
    "rating_year",
    "year_diff",
]
PREVIEW_ROWS = 10


def filter_usable_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with a finite ``rating``, including duplicates, and add ``rating_year``."""
    return ratings.filter(is_finite("rating")).withColumn(
        "rating_year", utc_year("rated_at")
    )


def with_release_year(movies: DataFrame) -> DataFrame:
    """Add ``release_year``, parsed from the movie title."""
    return movies.withColumn("release_year", release_year("title"))


def select_movie_features(movies: DataFrame) -> DataFrame:
    """Select the movie features used by the model: ``genres`` and ``release_year``."""
    return with_release_year(movies).select("movie_id", "genres", "release_year")


def with_movie_age(df: DataFrame) -> DataFrame:
    """Add ``year_diff``, the movie's age in the year of the rating. It can be negative."""
    return df.withColumn("year_diff", expr("rating_year - release_year"))


def with_movie_features(df: DataFrame, movie_features: DataFrame) -> DataFrame:
    """Add movie features and age to rows that have a ``rating_year``. Unmatched movies get nulls."""
    return with_movie_age(skew_aware_join(df, movie_features, "movie_id"))


def enrich(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Add title, genres, release year and age to usable ratings. Unmatched movies get nulls."""
    return with_movie_features(ratings, with_release_year(movies))


def preview_ratings(ratings: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` ratings, ordered by ``rating_id``."""
    return ratings.orderBy("rating_id").limit(n_rows)
