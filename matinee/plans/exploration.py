"""Exploratory analysis jobs that compute the tables for rating charts and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from matinee.operators import profile
from matinee.operators.histograms import (
    HISTOGRAM_BINS,
    rating_count_histogram,
    rating_mean_histogram,
)
from matinee.operators.joins import union_by_name
from matinee.operators.profile import (
    GENRES_PER_SIDE,
    LIST_LENGTH,
    RANKED_GENRE_THRESHOLD,
    POPULAR_MOVIE_THRESHOLD,
    aggregate_ratings,
)
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import stage
from matinee.sources.store import Bundle

EXPLORATION = "exploration"


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row with the size, sparsity, mean and value ranges of the rating data.

    ``unrated_share`` is the fraction of all possible user-movie pairs that have no rating.
    """
    data = Dataset(spark, data_dir)
    return profile.summarize_ratings(data.ratings(), data.traits())


def movie_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rated movie with its attributes, rating count and mean rating."""
    data = Dataset(spark, data_dir)
    return profile.catalog(data.ratings(), data.table("movies"))


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating per user."""
    by_user = profile.aggregate_by_user(Dataset(spark, data_dir).ratings())
    return by_user.select("user_id", "n_ratings", "n_movies", "mean_rating")


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, distinct movie count and mean rating per genre combination."""
    data = Dataset(spark, data_dir)
    by_genres = profile.aggregate_by_genres(
        aggregate_ratings(data.ratings(), "movie_id"), data.traits()
    )
    return by_genres.select("genres", "n_ratings", "n_movies", "mean_rating")


def activity_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute log-scale histograms of the rating count per movie, per user and per genre combination.

    ``center`` is the rating count at the bin's midpoint, and ``n_groups`` is the number of keys in the bin.
    """
    data = Dataset(spark, data_dir)
    return rating_count_histogram(
        bins, **profile.aggregate_by_dimension(data.ratings(), data.traits())
    )


def mean_rating_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of the mean rating per movie and per user."""
    ratings = Dataset(spark, data_dir).ratings()
    return rating_mean_histogram(
        bins,
        movie=aggregate_ratings(ratings, "movie_id"),
        user=aggregate_ratings(ratings, "user_id"),
    )


def top_and_bottom_genres(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = RANKED_GENRE_THRESHOLD,
    n: int = GENRES_PER_SIDE
) -> DataFrame:
    """Return the highest- and lowest-rated genre combinations with more than ``more_than`` ratings.

    ``side`` is ``top`` or ``bottom``. Ties share a rank and are all kept.
    """
    ranked = profile.get_top_and_bottom_rated(
        genre_rating_stats(spark, data_dir), more_than, n
    )
    return ranked.select("side", "genres", "rank", "n_ratings", "mean_rating").orderBy(
        desc("side"), "rank"
    )


def top_rated_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    more_than: int = POPULAR_MOVIE_THRESHOLD,
    n: int = LIST_LENGTH
) -> DataFrame:
    """Return the highest-rated movies with more than ``more_than`` ratings."""
    ranked = profile.get_top_rated(movie_catalog(spark, data_dir), more_than, n)
    return ranked.select(
        "movie_id", "title", "rank", "n_ratings", "mean_rating"
    ).orderBy("rank", "movie_id")


def rating_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating by movie age (years between release and rating)."""
    data = Dataset(spark, data_dir)
    by_age = profile.aggregate_by_age(
        aggregate_ratings(data.ratings(), "movie_id", "rating_year"), data.traits()
    )
    return by_age.select("year_diff", "n_ratings", "mean_rating")


def rating_age_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of mean rating against movie age, with its standard error.

    The regression is unweighted, with one point per non-null age.
    """
    return profile.fit_trend_line(rating_by_age(spark, data_dir))


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save all chart tables from the development set, and return their values in long format.

    Validation rows are excluded to avoid leaking them into modelling decisions. ``section`` identifies the
    chart, ``label`` is the bin, genres or age, ``n`` is the count, and ``value`` is the bin center,
    mean rating or coefficient.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    return _union_chart_sections(
        workspace.store.build_bundle(
            EXPLORATION, lambda: Bundle(_build_chart_tables(workspace), {})
        ).tables
    )


def _build_chart_tables(workspace: Workspace) -> dict[str, DataFrame]:
    """Build all chart tables in two passes over the development set: one by user, one by movie and year."""
    ratings = workspace.holdout().dev
    movie_features = workspace.data.traits()
    by_movie_year = stage(aggregate_ratings(ratings, "movie_id", "rating_year"))
    by_user = stage(aggregate_ratings(ratings, "user_id"))
    by_movie = profile.roll_up(by_movie_year, "movie_id")
    by_genres = profile.aggregate_by_genres(by_movie, movie_features)
    by_age = profile.aggregate_by_age(by_movie_year, movie_features)
    return {
        "activity": rating_count_histogram(
            movie=by_movie, user=by_user, genres=by_genres
        ),
        "means": rating_mean_histogram(movie=by_movie, user=by_user),
        "genres": profile.get_top_and_bottom_rated(by_genres),
        "ages": by_age,
        "trend": profile.fit_trend_line(by_age),
    }


def _union_chart_sections(charts: dict[str, DataFrame]) -> DataFrame:
    trend_summary = charts["trend"].agg(
        count("*").alias("n"),
        F.max("slope").alias("slope"),
        F.max("intercept").alias("intercept"),
    )
    coefficients = trend_summary.unpivot(
        "n", ["slope", "intercept"], "name", "coefficient"
    )
    sections = [
        charts["activity"].selectExpr(
            "'activity_' || dimension", "string(bin)", "n_groups", "center"
        ),
        charts["means"].selectExpr(
            "'mean_' || dimension", "string(bin)", "n_groups", "center"
        ),
        charts["genres"].selectExpr("side", "genres", "n_ratings", "mean_rating"),
        charts["ages"].selectExpr(
            "'age'", "string(year_diff)", "n_ratings", "mean_rating"
        ),
        coefficients.selectExpr("'trend'", "name", "n", "coefficient"),
    ]
    return union_by_name(
        section.toDF("section", "label", "n", "value") for section in sections
    )
