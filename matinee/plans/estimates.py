"""Approximate jobs that accept a small, known error to run at much lower cost than their exact counterparts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from matinee.operators import profile, sketches
from matinee.operators.facts import filter_usable_ratings
from matinee.plans.evaluation import predict_validation_ratings
from matinee.plans.splitting import SAMPLE_SEED, sample_ratings
from matinee.plans.workspace import Workspace
from matinee.sources.dataset import Dataset
from matinee.sources.scratch import stage
from matinee.sources.store import Store

HISTORY_AUDIENCE = "history_audience"
AGE_SAMPLE_SIZE = 1_000_000
ACTIVITY_PERCENTS = (10, 25, 50, 75, 90, 99)
ERROR_PERCENTS = (50, 90, 99)
MOST_RATED_SHARE = 0.001


def sampled_rating_by_age(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = AGE_SAMPLE_SIZE,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Estimate the mean rating by movie age from a random sample of exactly ``size`` ratings."""
    by_age = profile.aggregate_ratings(
        sample_ratings(spark, data_dir, size=size, seed=seed), "year_diff"
    )
    return by_age.selectExpr("year_diff", "n_ratings AS n_sampled", "mean_rating")


def approx_dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, movies and user-movie pairs, per year and overall, in one pass.

    ``period`` is a year, ``unknown`` or ``all``. ``n_ratings`` is exact; the other counts have a relative
    error of about 1%.
    """
    return sketches.distinct_counts_by_year(Dataset(spark, data_dir).ratings())


def approx_raters_by_genre(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct users per genre combination in the history, the feed and their union.

    The history sketches are persisted, so later runs with a longer feed only scan the feed.
    """
    dataset = Dataset(spark, data_dir)
    store = Store(spark, output_dir)
    movie_features = dataset.traits()
    history = store.load_or_build(
        HISTORY_AUDIENCE,
        lambda: sketches.build_audience_sketches(dataset.ratings(), movie_features),
    )
    feed = sketches.build_audience_sketches(
        filter_usable_ratings(dataset.table("rating_feed")), movie_features
    )
    return sketches.estimate_audience_growth(history, feed)


def approx_activity_quantiles(
    spark: SparkSession, data_dir: str, *, percents: Sequence[int] = ACTIVITY_PERCENTS
) -> DataFrame:
    """Estimate quantiles of the rating count per movie, user and genre combination."""
    dataset = Dataset(spark, data_dir)
    counts = profile.union_dimensions(
        "n_ratings",
        **profile.aggregate_by_dimension(dataset.ratings(), dataset.traits()),
    )
    quantiles = sketches.approx_quantiles(counts, "dimension", "n_ratings", percents)
    return quantiles.withColumnRenamed("n", "n_groups")


def approx_error_quantiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    percents: Sequence[int] = ERROR_PERCENTS,
) -> DataFrame:
    """Estimate quantiles of the absolute validation error at each rating level."""
    predictions = predict_validation_ratings(Workspace(spark, data_dir, output_dir))
    errors = predictions.selectExpr("rating", "abs(pred - rating) AS error")
    return sketches.approx_quantiles(errors, "rating", "error", percents)


def approx_most_rated_movies(
    spark: SparkSession, data_dir: str, *, share: float = MOST_RATED_SHARE
) -> DataFrame:
    """Return the movies that account for more than ``share`` of all ratings.

    The counts are exact, since map-side aggregation makes counting per movie as cheap as a sketch.
    """
    ratings = Dataset(spark, data_dir).ratings()
    counts = stage(
        profile.aggregate_ratings(ratings, "movie_id").select("movie_id", "n_ratings")
    )
    n_total = counts.agg(F.sum("n_ratings")).first()[0] or 0
    most_rated = counts.filter(col("n_ratings") > share * n_total)
    return most_rated.withColumn("n_total", lit(n_total).cast("long"))
